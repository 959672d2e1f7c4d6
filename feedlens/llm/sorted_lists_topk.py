"""Exact top-k by inner product over sorted lists, read in order and never at random.

Every component has a list of its values in descending order. A query reads each
list from the end that adds most to its score, all to the same depth. What has
been read of a vector gives a lower and an upper bound of its score, since an
unread value lies between the last one read and the far end of its list. Reading
goes on until few vectors have an upper bound that reaches the k-th best lower
bound; only these are scored in full.

Components are whole numbers, so that scores are exact. Null and non-finite
vectors take no part. Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.vector_search import search_blocks, usable
from feedlens.sources.tables import read_table

DEPTHS = (0.7, 0.85, 0.95)
FEW = 0.05


class SortedLists:
    """The lists of ``vectors`` (whole numbers), with what is known of each vector at each depth."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        ordered = np.sort(vectors, axis=0)
        self.levels = []
        for depth in DEPTHS:
            count = min(len(vectors) - 1, int(depth * len(vectors)))
            # Read from the top for positive weights, from the bottom for negative ones.
            sides = []
            for near, far, read in (
                (ordered[len(vectors) - 1 - count], ordered[0], lambda last: vectors >= last),
                (ordered[count], ordered[-1], lambda last: vectors <= last),
            ):
                seen = read(near)
                sides.append((np.where(seen, vectors, near), np.where(seen, vectors, far)))
            self.levels.append([np.hstack([top, bottom]).T.astype(self._exact(vectors)) for top, bottom in zip(*sides)])

    @staticmethod
    def _exact(vectors: np.ndarray) -> type:
        """Single precision where all sums of products stay whole numbers in it."""
        return np.float32 if vectors.shape[1] * float(np.abs(vectors).max(initial=0)) ** 2 < 2**24 else np.float64

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left = list(range(len(queries)))
        found: dict[int, np.ndarray] = {}
        for upper, lower in self.levels:
            weights = np.hstack([np.maximum(queries[left], 0), np.minimum(queries[left], 0)])
            kind = upper.dtype if float(np.abs(weights).max(initial=0)) ** 2 * queries.shape[1] < 2**24 else np.float64
            most, least = weights.astype(kind) @ upper, weights.astype(kind) @ lower
            for row, query in enumerate(left):
                if own[query] >= 0:
                    most[row, own[query]] = least[row, own[query]] = -np.inf
                n = least.shape[1]
                bar = np.partition(least[row], n - k)[n - k] if n > k else -np.inf
                found[query] = np.flatnonzero((most[row] >= bar) & (most[row] > -np.inf))
            left = [query for query in left if len(found[query]) > max(k, FEW * len(self.vectors))]
            if not left:
                break
        for query in range(len(queries)):
            yield found[query], self.vectors[found[query]] @ queries[query]


def top_scores(vectors: DataFrame, is_query, k: int = 20, steps: int = 64, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products for each query on components turned into ``floor(steps * x)``."""
    rows = usable(vectors, id_column, column).withColumn("vector", F.transform("vector", lambda x: F.floor(x * steps).cast("double")))

    def prepare(own: np.ndarray, k: int):
        lists = SortedLists(own)
        return lambda queries, mine: lists.search(queries, mine, k)

    return search_blocks(rows, is_query, prepare, k).withColumn("score", F.col("score").cast("long"))


def top_quantized_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding with all others."""
    return top_scores(read_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)
