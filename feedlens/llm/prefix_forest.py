"""Approximate nearest neighbours by inner product with a forest of hash-prefix trees.

Each tree gives every vector a long string of bits, one per random hyperplane,
and keeps the strings as a sorted array. A query descends each tree to the
longest prefix it shares with any vector. From there all trees ascend together,
one bit at a time, until the ranges below their prefixes hold enough
candidates, which are then compared exactly.

Vectors are first given one more component that brings all to the same length;
the angle between them then orders them as the inner product does.

On vectors without structure, neighbours are hardly nearer than others, and
high recall takes a large share of all rows as candidates: 0.9 and more is
reached with ``CANDIDATES`` on random directions of 64 dimensions.

Null, zero and non-finite vectors take no part. Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.vector_search import search_blocks, usable
from feedlens.sources.tables import read_table

TREES = 64
BITS = 32
# Candidates over all trees, repeats included, as a share of a block's vectors; and at least.
CANDIDATES = 0.9
LEAST_CANDIDATES = 6400


class PrefixForest:
    """Sorted bit strings of ``vectors`` in ``TREES`` trees."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors = vectors
        self.single = vectors.astype(np.float32)
        self.planes = np.random.default_rng(23).normal(size=(vectors.shape[1] + 1, TREES * BITS)).astype(np.float32)
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        strings = self.strings(np.column_stack([vectors, rest]))
        self.order = np.argsort(strings, axis=0, kind="stable").T.astype(np.int32)
        self.sorted = np.take_along_axis(strings.T, self.order, 1).copy()
        self.wanted = min(max(CANDIDATES * len(vectors), LEAST_CANDIDATES), TREES * len(vectors))

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        bits = vectors.astype(np.float32) @ self.planes > 0
        return np.packbits(bits.reshape(len(vectors), TREES, BITS), axis=2).view(">u4")[..., 0].astype(np.uint32)

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query and tree, the part of the sorted array to take candidates from."""
        strings = self.strings(np.column_stack([queries, np.zeros(len(queries))])).astype(np.uint64)
        low, high = (np.zeros((len(queries), TREES), np.int64) for _ in range(2))
        at = np.stack([np.searchsorted(self.sorted[t], strings[:, t].astype(np.uint32)) for t in range(TREES)], 1)
        open_queries = np.arange(len(queries))
        for free in range(max(0, BITS - int(len(self.vectors)).bit_length() - 2), BITS + 1):
            first = strings[open_queries] >> np.uint64(free) << np.uint64(free)
            last = first + np.uint64((1 << free) - 1)
            for t in range(TREES):
                low[open_queries, t] = np.searchsorted(self.sorted[t], first[:, t].astype(np.uint32), "left")
                high[open_queries, t] = np.searchsorted(self.sorted[t], last[:, t].astype(np.uint32), "right")
            open_queries = open_queries[(high - low)[open_queries].sum(1) < self.wanted]
            if not len(open_queries):
                break
        # The last step up may double the ranges: of these, what stands nearest in order.
        reach = int(np.ceil(self.wanted / TREES / 2))
        return np.maximum(low, np.minimum(at, high - reach) - reach), np.minimum(high, np.maximum(at, low + reach) + reach)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        low, high = self.ranges(queries)
        for query, mine, a, b in zip(queries, own, low, high):
            near = np.zeros(len(self.vectors), bool)
            for t in range(TREES):
                near[self.order[t, a[t] : b[t]]] = True
            near[mine if mine >= 0 else []] = False
            at = np.flatnonzero(near)
            rough = self.single[at] @ query.astype(np.float32)
            if len(at) > k:  # all that single precision can't rule out
                slack = 1e-5 * (1 + np.abs(rough).max())
                at = at[rough >= np.partition(rough, len(at) - k)[len(at) - k] - slack]
            yield at, self.vectors[at] @ query


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query by inner product: query_id, rank, vec_id, score."""
    rows = usable(vectors, id_column, column).where(F.exists("vector", lambda x: x != 0))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = rows.agg(F.coalesce(F.max(length), F.lit(0.0))).first()[0]

    def prepare(own: np.ndarray, k: int):
        forest = PrefixForest(own, longest)
        return lambda queries, mine: forest.search(queries, mine, k)

    return search_blocks(rows, is_query, prepare, k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)
