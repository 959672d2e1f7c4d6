"""Vector searches against brute force, with unusable and repeated vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm.prefix_forest import nearest_vectors
from feedlens.llm.sorted_lists_topk import top_scores

UNUSABLE = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 5]


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    drawn = np.random.default_rng(2).normal(size=(1500, 16)).astype(np.float32)
    drawn[100:400] = drawn[100]
    return drawn


@pytest.fixture(scope="module")
def frame(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(2000 + 20 * i, v, "x") for i, v in enumerate(UNUSABLE)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


def best(scores: np.ndarray, own: int, k: int) -> list[int]:
    return [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != own][:k]


def answers(found) -> dict[int, list]:
    rows: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        rows.setdefault(r["query_id"], []).append(r)
    return rows


def test_top_scores_are_exact(frame, vectors):
    whole = np.floor(64 * vectors.astype(float))
    got = answers(top_scores(frame, F.col("id") % 20 == 0))
    assert sorted(got) == list(range(0, 1500, 20))
    for query, rows in got.items():
        expected = best(whole @ whole[query], query, 20)
        assert [r["vec_id"] for r in rows] == expected
        assert [r["score"] for r in rows] == [int(whole[query] @ whole[i]) for i in expected]


def test_forest_recalls_the_nearest(frame, vectors):
    exact = vectors.astype(float)
    got = answers(nearest_vectors(frame, F.col("id") % 20 == 0))
    hits = [len({r["vec_id"] for r in rows} & set(best(exact @ exact[query], query, 20))) for query, rows in got.items()]
    assert len(hits) == 75 and np.mean(hits) >= 0.9 * 20


def test_small_and_empty_tables(frame):
    few = frame.where("vec_id in (0, 1, 2)")
    for search in (top_scores, nearest_vectors):
        assert search(few, F.col("id") == 0).count() == 2
        assert search(frame.where("false"), F.col("id") == 0).count() == 0
        assert search(frame.where("vec_id = 2000"), F.col("id") >= 0).count() == 0
