"""Runs a set of query vectors against all vectors of a table, one block of rows at a time.

Rows are dealt into blocks of bounded size. Each block prepares itself once and
then answers the queries as they stream in; the best answers of all blocks are
merged per query. A vector that occurs many times enters a block with its
smallest ids only, as many as a query can return.

Vectors that are null, of another length than most, or hold null or non-finite
components take no part. Rows that share an id count as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
QUERY_BATCH = 128

#: Prepares vectors; the result takes queries and yields, per query, places of candidates and their scores.
Prepare = Callable[[np.ndarray, int], Callable[[np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]]


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """Rows (id, vector) that can be compared: finite and of the usual length, vectors as doubles."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    length = rows.where("vector is not null").agg(F.mode(F.size("vector"))).first()[0]
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") == F.lit(length or 0)) & F.coalesce(finite, F.lit(False)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _few_of_each(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, and of equal vectors those with the smallest ids."""
    ids, first = np.unique(ids, return_index=True)
    vectors = np.ascontiguousarray(vectors[first] + 0.0)
    same = np.unique(vectors.view(np.dtype((np.void, vectors.shape[1] * 8)))[:, 0], return_inverse=True)[1]
    order = np.argsort(same, kind="stable")
    cuts = np.flatnonzero(np.diff(same[order], prepend=-1))
    rank = np.arange(len(ids)) - np.repeat(cuts, np.diff(np.concatenate([cuts, [len(ids)]])))
    keep = np.sort(order[rank < most])
    return ids[keep], vectors[keep]


def _answer(prepare: Prepare, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, ids, search = None, [], np.zeros(0), None
        for batch in batches:
            blocks, is_query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.concatenate([[True], (blocks[1:] != blocks[:-1]) | (is_query[1:] != is_query[:-1])]))
            for a, b in zip(cuts, [*cuts[1:], len(blocks)]):
                part = batch.slice(a, b - a)
                if blocks[a] != block:
                    block, rows, search = blocks[a], [], None
                if not is_query[a]:
                    rows.append((part.column(2).to_numpy(), _matrix(part.column(3))))
                    continue
                if search is None and rows:
                    ids, own = _few_of_each(*(np.concatenate(x) for x in zip(*rows)), k + 1)
                    rows, search = [], prepare(own, k)
                for low in range(0, part.num_rows if search else 0, QUERY_BATCH):
                    some = part.slice(low, QUERY_BATCH)
                    asked, found = some.column(2).to_numpy(), []
                    places = np.searchsorted(ids, asked)
                    mine = np.where(ids[np.minimum(places, len(ids) - 1)] == asked, places, -1)
                    for query, (at, score) in zip(asked, search(_matrix(some.column(3)), mine)):
                        best = np.lexsort((ids[at], -score))[:k]
                        found.append((np.full(len(best), query), ids[at[best]], score[best].astype(float)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    return run


def search_blocks(rows: DataFrame, is_query, prepare: Prepare, k: int) -> DataFrame:
    """The ``k`` best answers to each query: query_id, rank from 1, vec_id, score; equal scores go to the smaller id.

    ``rows`` comes from ``usable``; ``is_query`` is a condition on its ``id``.
    """
    blocks = max(1, -(-rows.count() // BLOCK_VECTORS))
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("is_query"), "id", "vector")
    asked = rows.where(is_query).dropDuplicates(["id"]).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("is_query"), "id", "vector")
    found = dealt.union(asked).repartition("block").sortWithinPartitions("block", "is_query").mapInArrow(_answer(prepare, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
