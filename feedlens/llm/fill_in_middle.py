"""Fill-in-the-middle transformation: move the middle of a text to its end, so that models learn to infill.

A text is cut at two boundaries between its words, drawn by rank from a hash of
seed and id, so that a rerun cuts alike and another seed cuts anew. Boundaries are
kept in a learned index from rank to byte position: text advances almost evenly,
so few line segments predict every boundary to within a byte's range, and a stored
residual corrects each prediction exactly. That takes one byte for a boundary
instead of eight, and finding a cut takes no search through the text.

A null text counts as empty. Empty texts and those that contain a marker stay as
they are, which keeps every output reversible. A null id is hashed as an empty
one, and repeated rows are transformed alike. Each text is handled as a whole, in
memory of about ten times its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.textbytes import SPACES, Texts, text_blocks
from feedlens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Residuals are stored as single signed bytes.
MOST_ERROR = 127


@dataclass
class RankIndex:
    """Byte positions by rank: line segments, sorted by the first rank of each, and a residual for every rank."""

    firsts: np.ndarray
    positions: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    def at(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, "right") - 1
        return self.positions[segment] + _rise(ranks - self.firsts[segment], self.slopes[segment]) + self.residuals[ranks]


def _rise(steps: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    return (steps * slopes).astype(np.int64)


def fit_ranks(positions: np.ndarray, firsts: np.ndarray) -> RankIndex:
    """Fit segments to ``positions``; new texts begin at ``firsts``, where a segment must begin too.

    A segment runs through its first and last position. Where one errs by more
    than a byte holds, it is halved; two positions are always met exactly.
    """
    residuals = np.zeros(len(positions), np.int8)
    done, ends = [], np.append(firsts[1:], len(positions))
    while len(firsts):
        sizes = ends - firsts
        slopes = (positions[ends - 1] - positions[firsts]) / np.maximum(sizes - 1, 1)
        begins = np.cumsum(sizes) - sizes
        steps = np.arange(sizes.sum()) - np.repeat(begins, sizes)
        ranks = steps + np.repeat(firsts, sizes)
        errors = positions[ranks] - np.repeat(positions[firsts], sizes) - _rise(steps, np.repeat(slopes, sizes))
        poor = np.maximum.reduceat(np.abs(errors), begins) > MOST_ERROR
        good = ~np.repeat(poor, sizes)
        residuals[ranks[good]] = errors[good]
        done.append((firsts[~poor], positions[firsts[~poor]], slopes[~poor]))
        middles = firsts[poor] + sizes[poor] // 2
        firsts, ends = np.concatenate([firsts[poor], middles]), np.concatenate([middles, ends[poor]])
    firsts, starts, slopes = map(np.concatenate, zip(*done))
    order = np.argsort(firsts)
    return RankIndex(firsts[order], starts[order], slopes[order], residuals)


def boundaries(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where units end, each text's start before them, and the place of each text's start.

    A unit is a word with the white space before it; white space at the end of a
    text is one too.
    """
    ends_unit = np.zeros(len(texts.data), bool)
    spaces = SPACES[texts.data]
    ends_unit[:-1] = ~spaces[:-1] & spaces[1:]
    ends_unit[texts.offsets[1:][np.diff(texts.offsets) > 0] - 1] = True
    ends = np.flatnonzero(ends_unit) + 1
    before = np.searchsorted(ends, texts.offsets[:-1], "right")
    return np.insert(ends, before, texts.offsets[:-1]), before + np.arange(len(texts))


def _draws(seed: int, key) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12))


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, id_column: str = "doc_id") -> DataFrame:
    """Transform ``percent`` of the texts, ``suffix_first`` percent of those with the suffix in front.

    One row per document: its number of units, the form (plain, psm or spm), code
    points in prefix and middle (null if plain), and the transformed text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            positions, firsts = boundaries(texts)
            units = np.diff(np.append(firsts, len(positions))) - 1
            index = fit_ranks(positions, firsts)
            del positions
            draws = np.array([_draws(seed, key) for key in batch.column(0).to_pylist()], np.int64)
            cuts = np.sort(draws[:, :2] % (units[:, None] + 1), axis=1)
            cuts = index.at(firsts[:, None] + cuts).tolist()
            rows = []
            for (start, stop), (a, b), (_, _, chance, order) in zip(zip(texts.offsets, texts.offsets[1:]), cuts, draws.tolist()):
                text = texts.data[start:stop].tobytes()
                prefix, middle, suffix = text[: a - start], text[a - start : b - start], text[b - start :]
                if not text or chance % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append(("plain", None, None, text))
                    continue
                chars = [len(part.decode()) for part in (prefix, middle)]
                if order % 100 < suffix_first:
                    rows.append(("spm", *chars, b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])))
                else:
                    rows.append(("psm", *chars, b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])))
            form, prefix_chars, middle_chars, output = zip(*rows)
            columns = [batch.column(0), pa.array(units), pa.array(form), pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(id_column, "text")
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that a transformed one was made from."""
    parts = F.split(output, "<[PSM]>")
    return F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's transformed text, and of the text restored from it."""
    found = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"))
