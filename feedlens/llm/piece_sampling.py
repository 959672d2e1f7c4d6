"""Sampled subword segmentation with a SentencePiece vocabulary, and its inverse.

A text can be cut into pieces in many ways. Each way has a weight, the product
of its pieces' probabilities; encoding draws one in proportion to that weight.
A forward pass adds up the weights of all ways to reach each position, a
backward pass then draws piece by piece from the end. The draws are seeded by
the row's key, so a row gets the same segmentation wherever and whenever it is
encoded, and another seed gives another one.

No piece crosses a space, so the lattice of a text is that of its words; the
forward pass runs once per distinct word of a block. A character without a
piece is written as byte pieces, which makes decoding exact for every text.

A null text gives no ids and decodes to the empty text. Rows with equal keys
and texts get equal ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.textbytes import Lookup, Texts, byte_sums, mix, text_blocks, texts_of
from feedlens.sources.tables import read_table

SPACE = 32
SMOOTHING = 0.5


@dataclass
class Vocabulary:
    """Pieces as bytes with a space for the word mark, and tables to look up prefixes by hash."""

    pieces: list[bytes]
    log_weights: np.ndarray
    byte_ids: np.ndarray
    prefixes: Lookup
    ids: np.ndarray

    @classmethod
    def load(cls, path: str, smoothing: float = SMOOTHING) -> Vocabulary:
        """Read a model file. Its scores are merge ranks, so a piece's probability is taken as falling with its rank.

        ``smoothing`` flattens the weights: 0 draws among all ways alike, larger values prefer common pieces.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        pieces, ids, byte_ids, weights = [b""] * n, {}, np.zeros(256, np.int32), np.zeros(n)
        for i in range(n):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                pieces[i] = bytes([int(name[3:5], 16)])
                byte_ids[pieces[i][0]] = i
                weights[i] = -smoothing * np.log(n)
            elif not (model.is_control(i) or model.is_unknown(i)):
                raw = name.replace("▁", " ").encode()
                if b" " not in raw[1:]:
                    pieces[i], ids[raw] = raw, i
                    weights[i] = -smoothing * np.log(3 - model.get_score(i))
        known = {raw[:k]: -1 for raw in ids for k in range(1, len(raw))} | ids
        flat = texts_of(pa.array(list(known), pa.binary()))
        sums, down = byte_sums(flat.data)
        keys = mix((sums[flat.offsets[1:]] - sums[flat.offsets[:-1]]) * down[flat.offsets[:-1]])
        return cls(pieces, weights, byte_ids, Lookup(keys), np.array(list(known.values()), np.int32))

    def edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces found in ``data`` as (begin, end, id), none beyond the ``ends`` given per byte."""
        sums, down = byte_sums(data)
        at, width, found = np.arange(len(data)), 0, []
        while len(at):
            width += 1
            at = at[at + width <= ends[at]]
            place = self.prefixes.find(mix((sums[at + width] - sums[at]) * down[at]))
            hit = place >= 0
            at, ids = at[hit], self.ids[place[hit]]
            whole = ids >= 0
            found.append((at[whole], at[whole] + width, ids[whole]))
        begin, end, ids = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        # Bytes of characters that are no piece of their own.
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        size = np.diff(np.concatenate([lead, [len(data)]]))
        single = np.zeros(len(data), bool)
        single[begin[end - begin == np.repeat(size, size)[begin - (lead[0] if len(lead) else 0)]]] = True
        lone = np.flatnonzero(~np.repeat(single[lead], size))
        return np.concatenate([begin, lone]), np.concatenate([end, lone + 1]), np.concatenate([ids, self.byte_ids[data[lone]]])


def sample_pieces(vocabulary: Vocabulary, texts: Texts, keys: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Draw a segmentation of each text; return all ids end to end and where each text's ids begin."""
    data = np.insert(texts.data, texts.offsets[:-1], SPACE)
    offsets = texts.offsets + np.arange(len(texts.offsets))
    starts = np.flatnonzero(data == SPACE)
    ends = np.concatenate([starts[1:], [len(data)]])
    sums, down = byte_sums(data)
    _, first, which = np.unique(mix((sums[ends] - sums[starts]) * down[starts]), return_index=True, return_inverse=True)

    # The distinct words end to end, each with a node before every byte and one after the last.
    size = ends[first] - starts[first]
    word_end = np.cumsum(size)
    flat = data[np.repeat(starts[first] - (word_end - size), size) + np.arange(int(size.sum()))]
    begin, end, ids = vocabulary.edges(flat, np.repeat(word_end, size))
    word = np.repeat(np.arange(len(size)), size)[begin]
    depth = end - (word_end - size)[word]
    low, high = begin + word, end + word
    total = np.full(int(size.sum()) + len(size), -np.inf)
    width = (end - begin).astype(np.int64)  # no two pieces lead from one node to another
    order = np.argsort((depth * len(total) + high) * 256 + width)
    low, high, ids, depth, width = low[order], high[order], ids[order], depth[order], width[order]
    total[word_end - size + np.arange(len(size))] = 0
    weight = vocabulary.log_weights[ids]
    share = np.empty(len(ids))
    steps = np.concatenate([[0], np.flatnonzero(np.diff(depth)) + 1, [len(depth)]]) if len(depth) else []
    for a, b in zip(steps, steps[1:]):
        value = total[low[a:b]] + weight[a:b]
        cuts = np.flatnonzero(np.diff(high[a:b], prepend=-1))
        sizes = np.diff(np.concatenate([cuts, [b - a]]))
        top = np.maximum.reduceat(value, cuts)
        top[np.isneginf(top)] = 0
        part = np.exp(value - np.repeat(top, sizes))
        whole = np.add.reduceat(part, cuts)
        with np.errstate(divide="ignore"):
            total[high[a + cuts]] = top + np.log(whole)
        share[a:b] = part / np.repeat(np.where(whole > 0, whole, 1), sizes)

    # Per node, the shares of the pieces that lead to it as upper bounds of 32-bit ranges.
    order = np.argsort(high * 256 + width)
    low, high, ids, share = low[order], high[order], ids[order], share[order]
    cuts = np.flatnonzero(np.diff(high, prepend=-1))
    place = np.arange(len(high)) - np.repeat(cuts, np.diff(np.concatenate([cuts, [len(high)]])))
    bound = share.copy()
    for k in range(1, int(place.max(initial=0)) + 1):
        at = np.flatnonzero(place == k)
        bound[at] += bound[at - 1]
    bound = (bound * 2**32).astype(np.uint64)
    bound[np.concatenate([cuts[1:] - 1, [len(high) - 1]]).astype(int) if len(high) else []] = 2**32
    bounds = (high.astype(np.uint64) << np.uint64(33)) + bound

    # Occurrences of a word are drawn side by side, so that they read the same part of the tables.
    word_order = np.argsort(which, kind="stable")
    at, which = starts[word_order], which[word_order]
    text = np.searchsorted(offsets, at, "right") - 1
    mark = mix(mix(keys[text] + np.uint64(seed)) ^ (at - offsets[text]).astype(np.uint64))
    node, root = (word_end + np.arange(len(size)))[which], (word_end - size + np.arange(len(size)))[which]
    count, active, drawn = np.zeros(len(starts), np.int64), word_order, []
    while len(active):
        mark = mix(mark + np.uint64(1))
        edge = np.searchsorted(bounds, (node.astype(np.uint64) << np.uint64(33)) + (mark >> np.uint64(32)), "right")
        drawn.append((active, ids[edge]))
        count[active] += 1
        node = low[edge]
        more = node != root
        active, mark, node, root = active[more], mark[more], node[more], root[more]
    last = np.cumsum(count)
    out = np.zeros(int(count.sum()), np.int32)
    for k, (occurrence, piece) in enumerate(drawn):
        out[last[occurrence] - 1 - k] = piece
    return out, np.concatenate([[0], last])[np.searchsorted(starts, offsets)]


def restore(vocabulary: Vocabulary, ids: np.ndarray, cuts: np.ndarray) -> list[str]:
    """Join pieces back into texts and drop the space that encoding put in front."""
    return [b"".join(map(vocabulary.pieces.__getitem__, ids[a:b].tolist()))[1:].decode() for a, b in zip(cuts, cuts[1:])]


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Return the id of each row and the ids of a sampled segmentation of its text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            ids, cuts = sample_pieces(shared.value, texts, batch.column(2).to_numpy().view(np.uint64), seed)
            mask = batch.column(1).is_null()
            lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids))
            if mask.true_count:
                empty = pa.scalar([], pa.list_(pa.int32()))
                lists = pa.array([empty.as_py() if m else x for m, x in zip(mask.to_pylist(), lists.to_pylist())], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), "text", F.xxhash64(F.col(id_column)).alias("key"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the column ``ids`` by the ``text`` it stands for; other columns stay."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["" if not x else restore(shared.value, np.array(x), np.array([0, len(x)]))[0] for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    schema = ", ".join("text string" if f.name == "ids" else f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, schema)


def default_vocabulary() -> Vocabulary:
    """The 32,000-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as a sampled sequence of pieces."""
    encoded = encode_pieces(read_table(spark, tables_dir, "documents"), default_vocabulary())
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids")
