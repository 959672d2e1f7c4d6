"""Similarity join of documents on five-word shingles by chosen paths.

Two documents are linked when the Jaccard similarity of their shingle sets is
at least the threshold. Candidates come from a chosen-path tree: a node samples
positions of a document's min-wise sketch, and documents that agree there
descend into the same child. Similar documents meet in a leaf with constant
probability, dissimilar ones almost never; independent trees are grown until the
expected recall is reached. Small leaves are compared by brute force on
sketches, and every candidate component is then compared exactly.

Documents with the same shingle set form one class from the start, so groups of
copies of any size take part once. A null or wordless text has no shingles and
is linked to nothing; a text under five words is one shingle. Rows without an id
have no class. Of several texts under one id, one is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.staging import components, staged, whole_groups
from feedlens.llm.textbytes import LOWER, SMALL_BLOCK, SPACES, mix, shingles_of, text_blocks, words_of
from feedlens.sources.tables import read_table

COORDINATES = 128
DEPTH = 3
LEAF_ROWS = 2000
BLOCK_SETS = 500
#: Sketches and trees take memory by rows, however short the texts.
SKETCH_ROWS = 500


def trees_for(recall: float) -> int:
    """How many trees find a pair exactly at the threshold with probability ``recall``.

    Such a pair shares one child per node on average, so it stays together down
    to a leaf as a branching process with Poisson(1) children survives.
    """
    survive = 1.0
    for _ in range(DEPTH):
        survive = 1 - math.exp(-survive)
    return math.ceil(math.log(1 - recall) / math.log(1 - survive))


def sketches(sets: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One-permutation min-wise sketch of each set: the least hash per slot, empty slots borrowing from others."""
    slot = (sets & np.uint64(COORDINATES - 1)).astype(np.int64)
    place = owner * COORDINATES + slot
    order = np.lexsort((sets, place))
    first = np.concatenate([[True], place[order][1:] != place[order][:-1]]) if len(order) else np.zeros(0, bool)
    out = np.zeros(n * COORDINATES, np.uint64)
    filled = np.zeros(n * COORDINATES, bool)
    out[place[order][first]] = sets[order][first]
    filled[place[order][first]] = True
    out, filled = out.reshape(n, -1), filled.reshape(n, -1)
    # An empty slot copies the first occupied one in an order of its own, the same for every set.
    short, step = np.flatnonzero(filled.any(1) & ~filled.all(1)), 0
    lent, lends, empty = out[short], filled[short], ~filled[short]
    while empty.any():
        step += 1
        donor = (mix(np.arange(COORDINATES, dtype=np.uint64) + np.uint64(step * COORDINATES)) % np.uint64(COORDINATES)).astype(np.int64)
        row, column = np.nonzero(empty)
        took = lends[row, donor[column]]
        row, column = row[took], column[took]
        lent[row, column] = lent[row, donor[column]]
        empty[row, column] = False
    out[short] = lent
    return out


def leaves_of(sketch: np.ndarray, trees: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and leaf keys of the chosen paths of each sketch."""
    limit = np.uint64(int(2**64 / (threshold * COORDINATES)))
    marks = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))
    rows, nodes = np.tile(np.arange(len(sketch)), trees), np.repeat(mix(np.arange(trees, dtype=np.uint64) + np.uint64(7919)), len(sketch))
    for _ in range(DEPTH):
        at, coordinate = np.nonzero(mix(nodes[:, None] ^ marks) < limit)
        rows = rows[at]
        nodes = mix(nodes[at] * np.uint64(31) + mix(sketch[rows, coordinate] ^ marks[coordinate]))
    return rows, nodes


def _distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingles of each text, in order."""
    packed = np.unique((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    return packed & np.uint64((1 << 48) - 1), (packed >> np.uint64(48)).astype(np.int64)


def shingle_sets(docs: DataFrame, trees: int, threshold: float) -> DataFrame:
    """Per document (id, text): a 128-bit key of its shingle set, the set's size, a short sketch and its leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, size=SMALL_BLOCK, most_rows=SKETCH_ROWS):
            n = len(texts)
            sets, owner = _distinct(*shingles_of(words_of(texts, SPACES, LOWER), n))
            size = np.bincount(owner, minlength=n)
            ends = np.cumsum(size)
            spread = mix(sets + np.uint64(1))
            keys = []
            for values in (spread, mix(spread)):
                total = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(values, out=total[1:])
                keys.append((total[ends] - total[ends - size]).view(np.int64))
            sketch = sketches(spread, owner, n)
            rows, leaves = leaves_of(sketch[size > 0], trees, threshold)
            rows = np.flatnonzero(size > 0)[rows]
            order = np.argsort(rows, kind="stable")
            cuts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32)
            short = pa.FixedSizeBinaryArray.from_buffers(pa.binary(COORDINATES), n, [None, pa.py_buffer(np.ascontiguousarray((sketch >> np.uint64(8)).astype(np.uint8)))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, keys), pa.array(size), short.cast(pa.binary()), pa.ListArray.from_arrays(pa.array(cuts), pa.array(leaves[order].view(np.int64)))],
                names=["id", "key_a", "key_b", "size", "sketch", "leaves"],
            )

    return docs.mapInArrow(run, "id long, key_a long, key_b long, size long, sketch binary, leaves array<long>")


def _leaf_links(threshold: float):
    """Link the rows of each leaf whose sketches agree about as often as similar sets do, as a forest."""
    # Four standard errors below the threshold, so that hardly any similar pair is missed.
    agree = COORDINATES * threshold - 4 * math.sqrt(COORDINATES * threshold * (1 - threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "leaf"):
            ids = table["id"].to_numpy()
            codes = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for a, b in zip(cuts, cuts[1:]):
                left = np.arange(a, b)
                while len(left) > 1:
                    queue, left = [left[0]], left[1:]
                    while queue and len(left):
                        at = queue.pop()
                        near = (codes[left] == codes[at]).sum(1) >= agree
                        found.append((np.full(near.sum(), ids[at]), ids[left[near]]))
                        queue += list(left[near])
                        left = left[~near]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])

    return run


def candidate_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all sets likely to be similar.

    A leaf beyond ``LEAF_ROWS`` is cut into parts, and every two of them are
    compared in a task of their own, so that all its sets meet.
    """
    rows = sets.select("id", F.explode("leaves").alias("leaf"))
    counts = rows.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / LEAF_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    shared = (
        rows.join(counts, "leaf")
        .select("id", "leaf", parts.alias("parts"), own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .where("parts = 1 or own <> other")
        .select("id", F.xxhash64("leaf", F.least("own", "other"), F.greatest("own", "other")).alias("leaf"))
    )
    full = shared.join(sets.select("id", "sketch"), "id")
    return full.repartition("leaf").sortWithinPartitions("leaf").mapInArrow(_leaf_links(threshold), "a long, b long").distinct()


def _exact_links(threshold: float):
    """Compare all sets of a group with each other: the number of links of each set, and a forest of links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "task"):
            out = []
            for a, b in zip(cuts, cuts[1:]):
                part = table.slice(a, b - a)
                part = part.take(np.unique(part["id"].to_numpy(), return_index=True)[1])
                ids, side = part["id"].to_numpy(), part["side"].to_numpy()
                sets = [np.frombuffer(x, np.uint64) for x in part["shingles"].to_pylist()]
                size = np.array([len(x) for x in sets])
                values, at = np.unique(np.concatenate(sets), return_inverse=True)
                owner = np.repeat(np.arange(len(sets)), size)
                common = np.zeros((len(sets), len(sets)), np.float32)
                order = np.argsort(at, kind="stable")
                at, owner = at[order], owner[order]
                for low in range(0, len(values), 4096):
                    i, j = np.searchsorted(at, [low, low + 4096])
                    has = np.zeros((len(sets), 4096), np.float32)
                    has[owner[i:j], at[i:j] - low] = 1
                    common += has @ has.T
                linked = common >= threshold * (size[:, None] + size - common) - 1e-6
                np.fill_diagonal(linked, False)
                if side.any():  # two blocks of a larger component: pairs within a block are counted where it meets itself
                    linked &= side[:, None] != side
                one, other = np.nonzero(_forest(linked))
                out += [(ids, linked.sum(1), ids), (ids[one], np.zeros(len(one), np.int64), ids[other])]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["id", "links", "other"])

    return run


def _forest(linked: np.ndarray) -> np.ndarray:
    """Of the links, one spanning tree per connected part."""
    tree, left = np.zeros_like(linked), linked.any(1)
    while left.any():
        queue = [int(left.argmax())]
        left[queue[0]] = False
        while queue:
            at = queue.pop()
            new = linked[at] & left
            tree[at] |= new
            left &= ~new
            queue += np.flatnonzero(new).tolist()
    return tree


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_blocks(batches, size=SMALL_BLOCK):
        sets, owner = _distinct(*shingles_of(words_of(texts, SPACES, LOWER), len(texts)))
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([sets[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])], names=["id", "label", "shingles"])


def similarity_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_column: str = "doc_id") -> DataFrame:
    """Link similar documents and return one row per document.

    ``class_id`` is the smallest id that links lead to, ``copies`` how many
    documents share the shingle set, and ``links`` how many different sets are
    similar to it. Comparing a component takes work with the square of its
    number of different texts, since all links are counted.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    named = rows.where("id is not null")
    sets = staged(shingle_sets(named, trees_for(recall), threshold), "shingle-sets")
    kept = staged(
        sets.where("size > 0")
        .groupBy("key_a", "key_b")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min_by(F.struct("sketch", "leaves"), "id").alias("own"))
        .select("key_a", "key_b", "id", "copies", "own.*"),
        "distinct-sets",
    )
    maybe = components(candidate_links(kept, threshold))
    sizes = maybe.groupBy("label").agg(F.count("*").alias("n"))
    texts = named.join(maybe.withColumnRenamed("node", "id"), "id").select("id", "label", "text")
    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = (
        texts.mapInArrow(_shingle_rows, "id long, label long, shingles binary")
        .join(sizes.select("label", blocks.alias("blocks")), "label")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "shingles", F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other")).alias("task"), F.when(F.col("own") > F.col("other"), 2).when(F.col("own") < F.col("other"), 1).otherwise(0).alias("side"))
    )
    exact = staged(met.repartition("task").sortWithinPartitions("task").mapInArrow(_exact_links(threshold), "id long, links long, other long"), "exact-links")
    links = exact.groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(exact.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    found = kept.select("key_a", "key_b", "id", "copies").join(links, "id", "left").join(classes, "id", "left")
    found = found.select("key_a", "key_b", F.coalesce("label", "id").alias("class_id"), "copies", F.coalesce("links", F.lit(0)).alias("links"))
    alone = [F.col("id").alias("class_id"), F.lit(1).cast("long").alias("copies"), F.lit(0).cast("long").alias("links")]
    return (
        sets.where("size > 0").join(found, ["key_a", "key_b"]).select(F.col("id").alias(id_column), "class_id", "copies", "links")
        .union(sets.where("size = 0").select("id", *alone))
        .union(rows.where("id is null").select("id", *alone))
    )


def keep_one_of_each_class(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """Keep of each class of similar documents the one with the smallest id, with all its columns."""
    classes = similarity_classes(docs, threshold, id_column=id_column)
    later = classes.where(F.col(id_column) != F.col("class_id")).select(F.col(id_column).alias("_later")).distinct()
    return docs.join(later, F.col(id_column) == F.col("_later"), "left_anti")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, copies and number of links of every document at a similarity of 0.8 on five-word shingles."""
    return similarity_classes(read_table(spark, tables_dir, "documents"))
