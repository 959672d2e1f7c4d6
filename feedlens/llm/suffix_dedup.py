"""Removal of passages that repeat across documents, with a distributed sparse suffix array.

A byte goes when it lies in a string of ``WINDOW`` bytes that also starts in a
document with a smaller id. Suffixes are sorted only where a token begins; a
token begins at the least of the hashed ``TOKEN``-byte strings of any window,
so equal windows have their token at the same place and meet in one bucket.
Strings that are frequent in a sample come last in that order, so that common
phrases seldom become tokens and no bucket fills up with one.

Splitters sampled from the texts range-partition the suffixes by their leading
bytes. Each bucket, a range of suffixes at a time, sorts its suffixes locally by multikey quicksort, eight
bytes a key, drops those whose longest common prefix is too short for a common
window, and compares the windows around the rest.

Of equal texts only the one with the smallest id is looked into; the others go
whole. Each block of text first settles its own repeats, so that a passage which
stands in a third of all documents reaches its bucket once per block. Buckets
are closed under equal tokens: no comparison has to look into the next one.

A null or short text loses nothing. Rows without an id neither remove nor lose
anything. Rows that share an id are expected to share the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.staging import broadcast_if_small, staged, whole_groups
from feedlens.llm.textbytes import Texts, mix, rolling_hashes, text_blocks
from feedlens.sources.tables import read_table

WINDOW = 50
TOKEN = 12
BUCKET_BYTES = 12 << 20
#: Bytes of suffixes that a task compares at once, however large its bucket.
RANGE_BYTES = 16 << 20
#: A string with more than this share of all tokens in the sample counts as frequent.
FREQUENT = 1 / 2000
#: Repeats travel in so many rows per bucket at least, each for a part of all documents.
DOCUMENT_PARTS = 256
SAMPLED_TEXTS = 2000


class Pieces:
    """Stretches of text whose windows share one token: the bytes, and where they come from."""

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, token: np.ndarray, doc: np.ndarray, at: np.ndarray):
        # start: first byte in data; token: the token's distance from it; at: first byte in the document.
        self.data, self.start, self.length, self.token, self.doc, self.at = data, start, length, token, doc, at

    def __len__(self) -> int:
        return len(self.start)

    def take(self, which: np.ndarray) -> Pieces:
        return Pieces(self.data, self.start[which], self.length[which], self.token[which], self.doc[which], self.at[which])

    def copy(self) -> Pieces:
        """The same pieces with no bytes in between."""
        ends = np.cumsum(self.length)
        at = np.arange(int(self.length.sum())) + np.repeat(self.start - ends + self.length, self.length)
        return Pieces(self.data[at], ends - self.length, self.length, self.token, self.doc, self.at)

    def leads(self) -> np.ndarray:
        """The first eight bytes of each token."""
        begin = self.start + self.token
        return next(self.keys(begin, begin + 8, 1))

    def keys(self, begin: np.ndarray, end: np.ndarray, n: int) -> Iterator[np.ndarray]:
        """The bytes from ``begin`` to ``end`` as ``n`` big-endian words, which compare like the bytes."""
        padded = np.concatenate([self.data, np.zeros(8 * n + 8, np.uint8)])
        view = np.lib.stride_tricks.sliding_window_view(padded, 8)
        keep = np.array([0] + [(2**64 - 1) ^ (2 ** (64 - 8 * k) - 1) for k in range(1, 9)], np.uint64)
        for k in range(n):
            yield view[begin + 8 * k].view(">u8")[:, 0].astype(np.uint64) & keep[np.clip(end - begin - 8 * k, 0, 8)]


def multikey_groups(keys: Iterator[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by a sequence of keys; return the order and the group of equal rows at each place of it.

    As in multikey quicksort, a further key is looked at only for rows that tie on all before.
    """
    order, group = np.arange(n), np.zeros(n, np.int64)
    open_rows = np.arange(n)
    for key in keys:
        if not len(open_rows):
            continue
        values = key[order[open_rows]]
        by = np.lexsort((values, group[open_rows])) if group[open_rows[-1]] != group[open_rows[0]] else np.argsort(values)
        order[open_rows], values, old = order[open_rows][by], values[by], group[open_rows][by]
        first = np.concatenate([[True], (values[1:] != values[:-1]) | (old[1:] != old[:-1])])
        group[open_rows] = open_rows[first][np.cumsum(first) - 1]
        alone = first & np.concatenate([first[1:], [True]])
        open_rows = open_rows[~alone]
    return order, group


def repeats(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Spans (document, begin, end) whose windows also start in a document with a smaller id; and which pieces to compare further."""
    n = len(pieces)
    end = pieces.start + pieces.length
    longest = int(pieces.length.max(initial=0))
    order, group = multikey_groups((k for k in [*pieces.keys(pieces.start, end, -(-longest // 8)), pieces.length * 256 + pieces.token]), n)
    again = pieces.doc[order] > _least(group, pieces.doc[order])
    gone = order[again]
    return pieces.doc[gone], pieces.at[gone], pieces.at[gone] + pieces.length[gone], order[~again]


def _least(group: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest document of each row's group."""
    if not len(group):
        return docs
    cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    return np.repeat(np.minimum.reduceat(docs, cuts), np.diff(np.concatenate([cuts, [len(group)]])))


def common_prefixes(words: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Bytes that each row shares with the one before it in ``order``, rows given as big-endian words."""
    shared, equal = np.zeros(max(0, len(order) - 1), np.int64), np.ones(max(0, len(order) - 1), bool)
    for word in words:
        differ = word[order][1:] ^ word[order][:-1]
        shared += equal * sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(56, 0, -8))
        equal &= differ == 0
        shared += equal
    return shared


def shared_tokens(pieces: Pieces) -> Pieces:
    """Sort suffixes from their tokens on and keep those that may have a window in common with another document.

    The neighbours in this order share the longest prefix. A common window
    takes as many bytes from the token on as are missing before it.
    """
    if not len(pieces):
        return pieces
    begin = pieces.start + pieces.token
    words = list(pieces.keys(begin, pieces.start + pieces.length, -(-WINDOW // 8)))
    order, _ = multikey_groups(iter(words), len(pieces))
    shared = common_prefixes(words, order)
    longest = np.maximum(np.concatenate([[0], shared]), np.concatenate([shared, [0]]))
    cuts = np.flatnonzero(np.concatenate([[True], shared < TOKEN]))
    docs = pieces.doc[order]
    several = np.minimum.reduceat(docs, cuts) != np.maximum.reduceat(docs, cuts)
    several = np.repeat(several, np.diff(np.concatenate([cuts, [len(order)]])))
    return pieces.take(order[several & (longest >= WINDOW - pieces.token[order])])


def repeated_windows(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare every window of different pieces; return the spans that also start in a smaller document."""
    spans = []
    for part in _portions(pieces):
        runs = part.length - WINDOW + 1
        owner = np.repeat(np.arange(len(part)), runs)
        shift = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
        begin = part.start[owner] + shift
        order, group = multikey_groups(part.keys(begin, begin + WINDOW, -(-WINDOW // 8)), len(begin))
        docs = part.doc[owner]
        again = np.zeros(len(begin), bool)
        again[order] = docs[order] > _least(group, docs[order])
        edge = np.diff(np.concatenate([[0], again.view(np.int8), [0]]))
        cut = np.flatnonzero((owner[1:] != owner[:-1]) & again[1:] & again[:-1]) + 1
        first, last = np.sort(np.concatenate([np.flatnonzero(edge == 1), cut])), np.sort(np.concatenate([np.flatnonzero(edge == -1), cut]))
        at = part.at[owner[first]] + shift[first]
        spans.append((docs[first], at, at + last - first + WINDOW - 1))
    return tuple(np.concatenate(x) for x in zip(*spans)) if spans else (np.zeros(0, np.int64),) * 3


def _portions(pieces: Pieces, most: int = 60_000) -> Iterator[Pieces]:
    """Portions of about ``most`` pieces, cut only between tokens: ``pieces`` come sorted by token."""
    n, low = len(pieces), 0
    while low < n:
        high = min(n, low + most)
        if high < n:
            begin = pieces.start + pieces.token
            same = lambda i, j: bytes(pieces.data[begin[i] : begin[i] + TOKEN]) == bytes(pieces.data[begin[j] : begin[j] + TOKEN])
            while high < n and same(high - 1, high):
                high += 1
        yield pieces.take(np.arange(low, high))
        low = high


def joined(parts: list[Pieces]) -> Pieces:
    offsets = np.cumsum([0, *(len(p.data) for p in parts)])
    columns = zip(*[(p.data, p.start + offset, p.length, p.token, p.doc, p.at) for p, offset in zip(parts, offsets)])
    return Pieces(*map(np.concatenate, columns))


def cut_pieces(texts: Texts, ids: np.ndarray, frequent: np.ndarray) -> Pieces:
    """Cut texts into stretches whose windows share their token.

    ``frequent`` tells by the first 16 bits of its hash whether a string is to come last.
    """
    n = len(texts.data)
    place_bits = max(1, int(n).bit_length())
    none = Pieces(texts.data, *(np.zeros(0, np.int64),) * 5)
    if n < WINDOW:
        return none
    places = np.arange(n - TOKEN + 1, dtype=np.uint64)
    hashes = rolling_hashes(texts.data, TOKEN)
    hashes = (hashes >> np.uint64(1)) | frequent[hashes >> np.uint64(48)]
    least = (hashes >> np.uint64(place_bits) << np.uint64(place_bits)) | places
    del hashes, places
    span, want = 1, WINDOW - TOKEN + 1
    while span * 2 <= want:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: n - WINDOW + 1], least[want - span : want - span + n - WINDOW + 1])
    token = (least & np.uint64((1 << place_bits) - 1)).astype(np.int64)
    sizes = np.diff(texts.offsets)
    inside = np.zeros(n + 1, np.int8)
    whole = sizes >= WINDOW
    np.add.at(inside, texts.offsets[:-1][whole], 1)
    np.add.at(inside, texts.offsets[1:][whole] - WINDOW + 1, -1)
    valid = np.cumsum(inside[: n - WINDOW + 1], dtype=np.int64) > 0
    change = np.concatenate([[True], (token[1:] != token[:-1]) | ~valid[:-1]])
    first = np.flatnonzero(change & valid)
    stop = np.flatnonzero(np.concatenate([(change[1:] | ~valid[1:]), [True]]) & valid)
    doc = np.searchsorted(texts.offsets, first, "right") - 1
    return Pieces(texts.data, first, stop - first + WINDOW, token[first] - first, ids[doc], first - texts.offsets[doc])


def _pack(pieces: Pieces) -> bytes:
    pieces = pieces.copy()
    steps = [np.diff(x, prepend=0).astype(np.int64) for x in (pieces.doc, pieces.at)]
    parts = [np.array([len(pieces)], np.int64), *steps, pieces.length.astype(np.uint8), pieces.token.astype(np.uint8), pieces.data]
    return zstandard.ZstdCompressor(level=4).compress(b"".join(x.tobytes() for x in parts))


def _unpack(payload: bytes) -> Pieces:
    raw = zstandard.ZstdDecompressor().decompress(payload)
    n = int(np.frombuffer(raw, np.int64, 1)[0])
    doc, at = (np.cumsum(np.frombuffer(raw, np.int64, n, 8 + 8 * n * k)) for k in (0, 1))
    length, token = (np.frombuffer(raw, np.uint8, n, 8 + 16 * n + n * k).astype(np.int64) for k in (0, 1))
    return Pieces(np.frombuffer(raw, np.uint8, offset=8 + 18 * n), np.cumsum(length) - length, length, token, doc, at)


def _ranges(payloads: list[bytes]) -> Iterator[Iterator[Pieces]]:
    """The packed pieces of a bucket by ranges of about ``RANGE_BYTES``, cut only between different leading bytes."""
    leads, sizes = zip(*[(pieces.leads(), pieces.length) for pieces in map(_unpack, payloads)])
    every = np.concatenate(leads)
    order = np.argsort(every)
    total = np.cumsum(np.concatenate(sizes)[order])
    cuts = np.unique(every[order][np.searchsorted(total, np.arange(RANGE_BYTES, total[-1], RANGE_BYTES))])
    del every, order, total
    for k in range(len(cuts) + 1):
        inside = [np.searchsorted(cuts, lead, "right") == k for lead in leads]
        if any(own.any() for own in inside):
            yield (_unpack(payload).take(np.flatnonzero(own)).copy() for payload, own in zip(payloads, inside) if own.any())


def _compared(parts: Iterator[Pieces]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All spans that repeat among the pieces of a range; equal pieces are settled as they come."""
    found, waiting, held, settled = [], [], 0, 0
    for part in parts:
        waiting.append(part)
        held += len(part.data)
        if held > 2 * max(RANGE_BYTES, settled):
            pieces = joined(waiting)
            *spans, rest = repeats(pieces)
            found.append(tuple(spans))
            waiting = [pieces.take(np.sort(rest)).copy()]
            held = settled = len(waiting[0].data)
    pieces = shared_tokens(joined(waiting))
    *spans, rest = repeats(pieces)
    return [*found, tuple(spans), repeated_windows(shared_tokens(pieces.take(rest)))]


def _spans(spans: list[tuple[np.ndarray, np.ndarray, np.ndarray]], parts: int) -> pa.RecordBatch:
    """Spans of many documents packed into one row for each of ``parts`` parts of all documents, overlaps joined."""
    doc, low, high = join_spans(*(np.concatenate(x).astype(np.int64) for x in zip(*spans)))
    part = (mix(doc.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    rows = np.stack([doc, low, high])[:, order]
    values = [zstandard.compress(np.diff(rows[:, a:b], prepend=0).tobytes()) for a, b in zip(cuts, [*cuts[1:], len(doc)])]
    return pa.RecordBatch.from_arrays([pa.array(part[order][cuts]), pa.array(values, pa.binary())], names=["part", "spans"])


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack the spans of each part and join those of each document: one row per document, as pairs of positions."""
    for table, cuts in whole_groups(batches, "part"):
        for a, b in zip(cuts, cuts[1:]):
            rows = [np.frombuffer(zstandard.decompress(x), np.int64).reshape(3, -1).cumsum(1) for x in table["spans"][a:b].to_pylist()]
            doc, low, high = join_spans(*np.concatenate(rows, axis=1))
            ends = np.flatnonzero(np.diff(doc, append=doc[-1] - 1)) + 1
            pairs = np.stack([low, high], 1)
            values = [pairs[i:j].tobytes() for i, j in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([pa.array(doc[ends - 1]), pa.array(values, pa.binary())], names=["id", "spans"])


def join_spans(doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans by document and join those that overlap or touch."""
    order = np.lexsort((low, doc))
    doc, low, high = doc[order], low[order], high[order]
    if not len(doc):
        return doc, low, high
    # The furthest end so far, kept apart by document by a growing offset.
    rank = np.cumsum(np.diff(doc, prepend=doc[0]) != 0)
    reach = np.maximum.accumulate(high + rank * (int(high.max()) + 1)) - rank * (int(high.max()) + 1)
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (low[1:] > reach[:-1])])
    return doc[new], low[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(doc) - 1]])]


def _deal(splitters: np.ndarray, frequent: np.ndarray, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            pieces = cut_pieces(texts, batch.column(0).to_numpy(zero_copy_only=False), frequent)
            *spans, rest = repeats(pieces)
            local = _spans([tuple(spans)], parts)
            pieces = pieces.take(np.sort(rest))
            bucket = np.searchsorted(splitters, pieces.leads(), "right")
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(len(splitters) + 2))
            full = np.flatnonzero(np.diff(cuts))
            packed = [_pack(pieces.take(order[cuts[b] : cuts[b + 1]])) for b in full]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([full, np.full(len(local), -1)])), pa.concat_arrays([pa.nulls(len(full), pa.int64()), local.column(0)]), pa.array(packed + local.column(1).to_pylist(), pa.binary())],
                names=["bucket", "part", "payload"],
            )

    return run


def _compare(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "bucket"):
            for a, b in zip(cuts, cuts[1:]):
                rows = table.slice(a, b - a)
                if rows["bucket"][0].as_py() < 0:  # settled within a block
                    yield from rows.select(["part", "payload"]).rename_columns(["part", "spans"]).to_batches()
                    continue
                yield _spans([spans for pieces in _ranges(rows["payload"].to_pylist()) for spans in _compared(pieces)], parts)

    return run


def _sampled(frequent: np.ndarray):
    """Of each block up to about 2,000 tokens: their first eight bytes and the first 16 bits of their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            pieces = cut_pieces(texts, np.zeros(len(texts), np.int64), frequent)
            pieces = pieces.take(np.arange(0, len(pieces), max(1, len(pieces) // 2000)))
            hashes = rolling_hashes(texts.data, TOKEN)[pieces.start + pieces.token] if len(pieces) else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(pieces.leads().view(np.int64)), pa.array((hashes >> np.uint64(48)).astype(np.int32))], names=["lead", "slot"])

    return run


def sampled_order(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """From about ``SAMPLED_TEXTS`` texts: splitters that cut the suffixes into buckets of about ``BUCKET_BYTES`` of text, and the frequent strings."""
    n, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    frequent = np.zeros(1 << 16, np.uint64)
    buckets = -(-size // BUCKET_BYTES)
    if buckets < 2:
        return np.zeros(0, np.uint64), frequent
    sample = staged(rows.sample(min(1.0, SAMPLED_TEXTS / n), seed=11).select("text"), "sampled-texts")
    slots = sample.mapInArrow(_sampled(frequent), "lead long, slot int").toArrow()["slot"].to_numpy()
    counts = np.bincount(slots, minlength=1 << 16)
    frequent[counts > max(8, FREQUENT * len(slots))] = np.uint64(1 << 63)
    leads = np.sort(sample.mapInArrow(_sampled(frequent), "lead long, slot int").toArrow()["lead"].to_numpy().view(np.uint64))
    return np.unique(leads[np.arange(1, buckets) * len(leads) // buckets]) if len(leads) else leads, frequent


def equal_texts(rows: DataFrame) -> DataFrame:
    """Of texts of ``WINDOW`` bytes or more that occur several times, all but the one with the smallest id: id, size."""
    keyed = staged(rows.select("id", F.octet_length("text").cast("long").alias("size"), F.xxhash64("text").alias("key"), F.hash("text").alias("more")).where(F.col("size") >= WINDOW), "text-keys")
    firsts = keyed.groupBy("key", "more", "size").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return staged(keyed.join(broadcast_if_small(staged(firsts, "first-texts")), ["key", "more", "size"]).where("id > first").select("id", "size"), "equal-texts")


def _whole(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = (column.to_numpy() for column in batch.columns)
            yield _spans([(ids, np.zeros(len(ids), np.int64), sizes)], parts)

    return run


def repeated_spans(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Spans of each document that repeat from documents with smaller ids, as packed pairs of positions per id."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), "text").where("id is not null")
    copies = equal_texts(rows)
    rows = rows.join(broadcast_if_small(copies.select("id").distinct()), "id", "left_anti").select("id", "text")
    parts = max(DOCUMENT_PARTS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = rows.mapInArrow(_deal(*sampled_order(rows), parts), "bucket long, part long, payload binary")
    # Spans settled within a block need no bucket of their own and spread by part.
    place = F.when(F.col("bucket") < 0, F.xxhash64("part")).otherwise(F.xxhash64("bucket"))
    found = dealt.repartition(place).sortWithinPartitions("bucket").mapInArrow(_compare(parts), "part long, spans binary")
    found = found.union(copies.mapInArrow(_whole(parts), "part long, spans binary"))
    return found.repartition("part").sortWithinPartitions("part").mapInArrow(_by_document, "id long, spans binary")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes = [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            raw = (text or "").encode()
            pairs = np.frombuffer(spans or b"", np.int64).reshape(-1, 2)
            _, low, high = join_spans(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 1])
            edges = [0, *np.stack([low, high], 1).ravel().tolist(), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append((len(raw), int((high - low).sum()), len(low)))
        columns = np.array(sizes, np.int64).reshape(-1, 3)
        digest = [hashlib.sha256(x).hexdigest() for x in kept]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(columns[:, k]) for k in range(3)), pa.array(digest, pa.string()), pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return per document its size, the bytes removed, the number of removed runs, and the bytes kept with their SHA-256.

    The kept bytes are binary, since a cut may fall inside a character.
    """
    rows = docs.select(F.col(id_column).alias("id"), "text")
    spans = repeated_spans(docs, id_column).withColumnRenamed("id", "_id")
    kind = rows.schema["id"].dataType.simpleString()
    cut = rows.join(spans, rows["id"].cast("long") == F.col("_id"), "left").select("id", "text", "spans")
    return cut.mapInArrow(_cut_out, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are taken out."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
