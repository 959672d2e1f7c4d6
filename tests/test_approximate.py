"""Approximate views: exact counts equal SQL, estimates stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from feedlens.functions.words import comment_words, language_of, language_vocabulary
from feedlens.plans import activity
from feedlens.plans.model import with_unified
from feedlens.sources.tables import read_table
from tests.conftest import _norm, assert_same_rows, duck

EVENT_DELAYS_SQL = """
SELECT e.source, (epoch_us(e.created_at) - epoch_us(m.created_at)) / 1e6 AS delay
FROM (SELECT 'rating' AS source, chat_message_id, created_at FROM fact_chat_msg_feedback
      UNION ALL SELECT 'flag', chat_message_id, created_at FROM fact_chat_manualflag) e
JOIN fact_chat_msg m ON m.id = e.chat_message_id
WHERE e.created_at IS NOT NULL AND m.created_at IS NOT NULL"""

RUN_WAITS_SQL = """
SELECT llm_timestamp AS run, (epoch_us(llm_timestamp) - epoch_us("timestamp")) / 1e6 / 3600.0 AS hours
FROM feedback_sentiment_output WHERE llm_timestamp IS NOT NULL"""

RUN_COUNTS_SQL = """
SELECT llm_timestamp AS run, count(*) AS "rows", count("timestamp") AS timed_rows,
       min((epoch_us(llm_timestamp) - epoch_us("timestamp")) / 1e6 / 3600.0) AS min_hours,
       max((epoch_us(llm_timestamp) - epoch_us("timestamp")) / 1e6 / 3600.0) AS max_hours,
       count(*) FILTER (WHERE (epoch_us(llm_timestamp) - epoch_us("timestamp")) / 1e6 / 3600.0 > 168) AS over_week
FROM feedback_sentiment_output WHERE llm_timestamp IS NOT NULL GROUP BY 1"""

COMMENTERS_SQL = with_unified(
    """SELECT c.activity_id, count(*) AS "rows", count(DISTINCT f.user_id) AS users
FROM unified_feedback f LEFT JOIN fact_chat c ON c.id = f.chat_id
WHERE f.user_id IS NOT NULL GROUP BY c.activity_id"""
)


def rank_within(values: np.ndarray, estimate: float, q: float, tolerance: float = 0.01) -> bool:
    """True when some rank ``estimate`` holds among ``values`` lies within
    ``tolerance`` of the count of the exact rank at ``q``."""
    values = np.sort(values)
    n = len(values)
    below = np.searchsorted(values, estimate, side="left")
    upto = np.searchsorted(values, estimate, side="right")
    target = q * n
    return below - tolerance * n <= target <= upto + tolerance * n


def test_latency_quantiles_within_rank_error(spark, tables_dir):
    got = {r["source"]: r for r in activity.feedback_latency_quantiles(spark, tables_dir).collect()}
    delays = duck(tables_dir, EVENT_DELAYS_SQL)
    assert set(got) == set(delays["source"])
    for source, part in delays.groupby("source"):
        row = got[source]
        assert row["events"] == len(part)
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert rank_within(part["delay"].to_numpy(), row[name], q), (source, name)


def test_distinct_commenters_within_five_percent(spark, tables_dir):
    got = activity.distinct_commenters_approx(spark, tables_dir)
    exact = duck(tables_dir, COMMENTERS_SQL)
    assert_same_rows(got.select("activity_id", "rows"), exact, ["activity_id", "rows"])
    estimates = {r["activity_id"]: r["users"] for r in got.collect()}
    for activity_id, users in zip(exact["activity_id"], exact["users"]):
        key = _norm(activity_id)
        assert abs(estimates[key] - users) <= 0.05 * users, (key, estimates[key], users)


def test_scoring_latency_by_run(spark, tables_dir):
    got = activity.scoring_latency_by_run(spark, tables_dir)
    assert got.columns == ["run", "rows", "timed_rows", "min_hours", "p50_hours", "p90_hours", "max_hours", "over_week"]
    exact = duck(tables_dir, RUN_COUNTS_SQL)
    cols = ["run", "rows", "timed_rows", "min_hours", "max_hours", "over_week"]
    assert_same_rows(got.select(*cols), exact, cols)
    waits = duck(tables_dir, RUN_WAITS_SQL).dropna()
    by_run = {_norm(r["run"]): r for r in got.collect()}
    for run, part in waits.groupby("run"):
        row = by_run[_norm(run)]
        for name, q in [("p50_hours", 0.5), ("p90_hours", 0.9)]:
            assert rank_within(part["hours"].to_numpy(), row[name], q), (run, name)


@pytest.mark.parametrize(
    "comment,language",
    [
        ("The answer is not very helpful", "en"),
        ("La respuesta no es muy útil, gracias", "es"),
        ("¿Por qué?", "es"),
        ("A resposta não é muito boa", "pt"),
        ("Obrigado pela ajuda", "pt"),
        ("   ", "unknown"),
        ("!!! 123 ???", "unknown"),
        ("ok", "unknown"),
        ("perfecto", "unknown"),
        ("GRACIAS, na\u0303o la", "es"),
        ("thank you gracias muy", "unknown"),
        (None, "unknown"),
    ],
)
def test_comment_language_cases(spark, small_dir, comment, language):
    vocabulary = language_vocabulary(read_table(spark, small_dir, "language_words"))
    df = spark.createDataFrame([(comment,)], "c string").withColumn("words", comment_words("c"))
    assert df.select(language_of("words", vocabulary).alias("l")).first()["l"] == language


def test_language_mix_accounts_for_every_row(spark, tables_dir):
    mix = activity.comment_language_mix(spark, tables_dir).collect()
    totals = duck(
        tables_dir,
        with_unified(
            """SELECT count(*) AS n, count(*) FILTER (WHERE source_type = 'message_feedback') AS ratings,
       count(DISTINCT (source_type, user_comment)) AS pairs FROM unified_feedback"""
        ),
    ).iloc[0]
    assert sum(r["comments"] for r in mix) == totals["n"]
    assert sum(r["ratings"] for r in mix) == totals["ratings"]
    assert sum(r["distinct_comments"] for r in mix) == totals["pairs"]
    assert all(r["comments"] == r["ratings"] + r["flags"] for r in mix)
    assert abs(sum(r["share"] for r in mix) - 1.0) < 1e-9
    assert {r["language"] for r in mix} <= {"en", "es", "pt", "unknown"}
