"""Complaint themes, recurring answers and local labels against plain Python and SQL."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from feedlens.operators.dedup import compact_output
from feedlens.operators.similar_sets import similar_pairs
from feedlens.plans import local_labels, model, themes
from feedlens.schemas import SOURCED_KEY
from feedlens.sources.tables import Tables
from tests.conftest import assert_same_rows, duck, rows_of_spark


def words(comment: str | None) -> frozenset:
    return frozenset(re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", comment or "").lower()))


def brute_force_themes(rows, threshold: float) -> list[tuple]:
    sets = {words(r["user_comment"]) for r in rows} - {frozenset()}
    label = {s: s for s in sets}

    def root(s):
        while label[s] != s:
            s = label[s]
        return s

    for a in sets:
        for b in sets:
            if len(a & b) / len(a | b) >= threshold:
                label[root(a)] = root(b)
    groups = defaultdict(list)
    for r in rows:
        if words(r["user_comment"]):
            groups[root(words(r["user_comment"]))].append(r)
    found = []
    for group in groups.values():
        counts = defaultdict(int)
        for r in group:
            counts[r["user_comment"]] += 1
        theme = min(counts, key=lambda c: (-counts[c], c))
        found.append((theme, len(group), len(counts), len({r["message_id"] for r in group})))
    return sorted(found)


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_complaint_themes_match_brute_force(spark, tables_dir, threshold):
    complaints = compact_output(Tables(spark, tables_dir).output).where("sentiment_type = 'complaint'").collect()
    found = themes.complaint_themes(spark, tables_dir, threshold)
    assert sorted(map(tuple, found.collect())) == brute_force_themes(complaints, threshold)


def test_similar_pairs_at_the_threshold(spark):
    sets = [(i, [f"w{k}" for k in range(n)]) for i, n in enumerate([0, 3, 5, 5, 21, 35, 34, 36])]
    found = {tuple(r) for r in similar_pairs(spark.createDataFrame(sets, "id long, words array<string>"), 0.6).collect()}
    assert found == {(a, b) for a, x in sets for b, y in sets if a < b and x and y and min(len(x), len(y)) / max(len(x), len(y)) >= 0.6}


def test_recurring_answers_match_sql(spark, tables_dir):
    got = themes.recurring_bot_answers(spark, tables_dir)
    assert got.count() > 0
    assert_same_rows(got, duck(tables_dir, themes.RECURRING_BOT_ANSWERS_SQL))


def test_backlog_is_labelled_as_the_scored_feedback_was(spark, tables_dir, tmp_path):
    path = str(tmp_path / "model")
    got = local_labels.label_backlog_locally(spark, tables_dir, model_path=path)
    backlog = model.with_keyword_labels(model.unscored_feedback_null_safe(spark, tables_dir))
    expected = {tuple(r[c] for c in SOURCED_KEY): r["sentiment_type"] for r in backlog.collect()}
    rows = got.collect()
    assert {tuple(r[c] for c in SOURCED_KEY) for r in rows} == set(expected) and len(rows) == len(expected)
    assert sum(r["sentiment_type"] == expected[tuple(r[c] for c in SOURCED_KEY)] for r in rows) >= 0.9 * len(rows)
    again = local_labels.predict_labels(PipelineModel.load(path), got)
    assert rows_of_spark(again) == rows_of_spark(got)


def test_given_labels_replace_the_rules(spark, small_dir):
    given = spark.createDataFrame([("anything", "neutral"), ("else", "angry"), (None, None)], "user_comment string, sentiment_type string")
    assert {r[0] for r in local_labels.label_backlog_locally(spark, small_dir, given).select("sentiment_type").distinct().collect()} == {"neutral"}
    assert local_labels.label_backlog_locally(spark, small_dir, given.where(F.lit(False))).count() == 0
