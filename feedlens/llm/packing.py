"""Best-fit packing of tokenized documents into training sequences of fixed length.

Each document is followed by an end token. Longer documents are cut into full
sequences and one shorter first piece. Packing goes in rounds: the longest
pieces still open look for the smallest gap that holds them, ties between equal
pieces and equal gaps are settled by rank, gaps shrink, and the next round
starts.

Lengths are whole numbers up to the capacity, so pieces sorted by length, and
gaps sorted by size, are runs of equal values. A round therefore matches runs,
of which there are at most ``capacity``, whatever the number of documents; the
resulting placements are a small table by length and rank. Every piece then
finds its own place in it in parallel, and takes its token ids there. Ranks are counted within salted parts of
a length, since one length may hold a large share of all rows.

A null or empty text is one end token. Repeated rows are packed each.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm.staging import staged
from feedlens.llm.textbytes import release_memory, text_blocks
from feedlens.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
PART_TOKENS = 8_000_000
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of this length makes the fast encoder run out of stack.
LONGEST_BLANK = 100_000
END_TEXT = "<|endoftext|>"


def encoder(ranks: bytes, vocabulary: str) -> Callable[[str], list[int]]:
    """Encode text with a byte-pair vocabulary, given as the lines of a rank file and as a tokenizer's JSON.

    Both forms give the same ids and the first is much faster, but only the
    second takes ``END_TEXT`` for one token and endures very long blanks.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary
    exact = functools.cache(lambda: Tokenizer.from_str(vocabulary))
    blank = re.compile(rf"\s{{{LONGEST_BLANK}}}")

    def encode(text: str) -> list[int]:
        if END_TEXT in text or (len(text) > LONGEST_BLANK and blank.search(text)):
            return exact().encode(text, add_special_tokens=False).ids
        return fast(text)

    return encode


def token_pieces(docs: DataFrame, ranks: bytes, vocabulary: str, capacity: int = CAPACITY, id_column: str = "doc_id") -> DataFrame:
    """Tokenize documents and cut those beyond ``capacity``: one row per piece with its start, length and token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks, vocabulary)
        for batch, _ in text_blocks(batches):
            rows, found, flat = [], [], array("i")
            for row, text in enumerate(batch.column(1)):
                ids = array("i", encode(text.as_py() or ""))
                ids.append(END_ID)
                first = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    rows.append(row)
                    found.append((piece, start, capacity if piece else first))
                flat += ids
            piece, start, length = np.array(found, np.int64).reshape(-1, 3).T
            tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.array(np.frombuffer(flat, np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), tokens], names=["id", "piece", "start", "length", "ids"])
        del encode  # it grows with use, and idle workers would keep it
        release_memory()

    rows = docs.select(F.col(id_column).alias("id"), "text")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids array<int>")


def match_runs(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best fit, longest pieces first, on runs of equal lengths.

    ``counts`` says how many pieces have each length. Returns rows (length,
    first rank, number, first sequence, offset): the pieces of that length from
    that rank on stand in successive sequences, each at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, number)
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = [gap for gap in gaps if gap >= length]
            if not fitting:
                # What finds no gap opens sequences, as many as are filled by this length alone.
                new = -(-left // (capacity // length))
                gaps[capacity] = [(opened, new)]
                opened += new
                fitting = [capacity]
            gap = min(fitting)
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            taken = min(n, left)
            placed.append((length, rank, taken, first, capacity - gap))
            if taken < n:
                gaps.setdefault(gap, []).append((first + taken, n - taken))
            if gap > length:
                gaps.setdefault(gap - length, []).append((first, taken))
            rank, left = rank + taken, left - taken
    return np.array(placed, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` (id, piece, start, length, ids) a sequence and its offset there."""
    pieces = staged(pieces, "token-pieces")
    runs = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most ``capacity`` rows
    parts = max(1, -(-sum(r["n"] * r["length"] for r in runs) // PART_TOKENS))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("id", "piece", "ids")
    ranked = dealt.withColumn("place", F.row_number().over(within) - 1).join(sizes, ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("place") + F.col("before")).cast("long").alias("rank"))
    # Few runs per length, looked up in place: token ids need not move again.
    placed = match_runs({r["length"]: r["n"] for r in runs}, capacity).tolist()
    table = F.broadcast(pieces.sparkSession.createDataFrame(placed, "run_length long, first long, n long, sequence long, offset long"))
    own = (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("n"))
    return ranked.join(table, own).select(*pieces.columns, (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, folder: str | None = None, capacity: int = CAPACITY, id_column: str = "doc_id") -> DataFrame:
    """Tokenize and pack ``docs``: each piece with its token ids, its sequence and its offset there.

    ``folder`` holds both files of a byte-level vocabulary, by default the one that ``TOKENIZER_DIR`` names.
    """
    files = Path(folder or os.environ["TOKENIZER_DIR"])
    ranks, vocabulary = (files / "byte_bpe_50k.tiktoken").read_bytes(), (files / "byte_bpe_50k.json").read_text()
    return pack(token_pieces(docs, ranks, vocabulary, capacity, id_column), capacity).withColumnRenamed("id", id_column)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        ids = batch.column(at)
        cuts, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
        crc = pa.array([zlib.crc32(flat[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())
        yield batch.set_column(at, "ids_crc32", crc)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of 2,048 tokens; the CRC-32 of its ids stands for each piece."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"))
    kinds = {f.name: f.dataType.simpleString() for f in packed.schema}
    return packed.mapInArrow(_digests, ", ".join("ids_crc32 long" if name == "ids" else f"{name} {kind}" for name, kind in kinds.items()))
