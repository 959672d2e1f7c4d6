"""Repair, relabelling, history and review samples against plain Python and SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlens.operators import unify
from feedlens.operators.dedup import compact_output
from feedlens.plans import history, prompting, review, upkeep
from feedlens.plans.replies import judge_replies
from feedlens.schemas import ASPECTS, CARRIED_COLUMNS, LABEL_COLUMNS, OUTPUT_COLUMNS, SENTIMENT_TYPES, SOURCED_KEY
from feedlens.sources.tables import Tables
from tests.conftest import assert_same_rows, duck, rows_of_spark
from tests.test_hosted_runs import expected_answers, resolved

R = dt.datetime(2026, 2, 2, 13, 0, tzinfo=dt.timezone.utc)


def is_valid(r) -> bool:
    return r["sentiment_score"] is not None and -2 <= r["sentiment_score"] <= 2 and r["sentiment_type"] in SENTIMENT_TYPES and r["aspect"] in ASPECTS


def test_repair_matches_plain_python_and_settles(spark, tables_dir, tmp_path):
    t, path = Tables(spark, tables_dir), str(tmp_path / "output")
    row_of = lambda r: (r["source_type"], r["message_id"], r["user_comment"])
    stored = t.output.collect()
    best, reasons = {}, Counter()
    for r in filter(is_valid, stored):
        order = (r["llm_timestamp"], *[r[c] for c in LABEL_COLUMNS])
        best[row_of(r)] = max(best.get(row_of(r), order), order)
    unified = {row_of(r): r for r in unify.unified_feedback(t).collect()}
    expected = [tuple(r[c] for c in CARRIED_COLUMNS) + best[k][1:] + best[k][:1] for k, r in unified.items() if k in best]
    for r in stored:
        reasons["stale" if row_of(r) not in unified else "superseded" if is_valid(r) else "invalid"] += 1
    reasons["superseded"] -= len(expected)

    repaired = upkeep.repair_sentiment_output(spark, tables_dir, path)
    assert repaired.columns == OUTPUT_COLUMNS
    assert sorted(map(repr, map(tuple, repaired.collect()))) == sorted(map(repr, expected))
    assert Counter(r["reason"] for r in spark.read.parquet(f"{path}.set-aside").collect()) == +reasons
    again, left_out = upkeep.repair_output(unify.unified_feedback(t), repaired)
    assert rows_of_spark(again) == rows_of_spark(repaired) and left_out.count() == 0


def test_relabelling_asks_only_for_outdated_rows(spark, tables_dir, tmp_path):
    t, path = Tables(spark, tables_dir), str(tmp_path / "output")
    key_of = lambda r: tuple(r[c] for c in SOURCED_KEY)
    stored = {key_of(r): r for r in compact_output(t.output).collect()}
    logged = {r["reply_id"]: r["template_id"] for r in t.read("reply_prompts").collect()}
    newest = {}
    for r in judge_replies(t.replies).where("status = 'ok'").orderBy("replied_at", "reply_id").collect():
        newest[key_of(r)] = logged.get(r["reply_id"])
    vocabulary = prompting.language_vocabulary(t.read("language_words"))
    chosen = prompting.with_template(compact_output(t.output), t.read("prompt_templates"), vocabulary).select(*SOURCED_KEY, "chosen.template_id")
    today = {key_of(r): r["template_id"] for r in chosen.collect()}
    answers = expected_answers(spark, tables_dir)

    rows = {key_of(r): r for r in upkeep.relabel_outdated_prompts(spark, tables_dir, run_time=R, output_path=path).collect()}
    assert set(rows) == {k for k in stored if newest.get(k) is None or newest[k] != today[k]}
    assert 0 < len(rows) and any(r["changed"] for r in rows.values()) and not all(r["changed"] for r in rows.values())
    replies = spark.createDataFrame([(i, resolved(answers.get((stored[k]["system_message"] or "", k[3] or "")))[2]) for i, k in enumerate(rows)], "reply_id long, reply string")
    judged = {r["reply_id"]: r for r in judge_replies(replies).collect()}
    table = {key_of(r): r for r in spark.read.parquet(path).collect()}
    assert set(table) == set(stored)
    for i, (k, r) in enumerate(rows.items()):
        before, answer = stored[k], judged[i]
        now = [(answer if answer["status"] == "ok" else before)[c] for c in LABEL_COLUMNS]
        assert (r["old_template_id"], r["template_id"], r["status"]) == (newest.get(k), today[k], answer["status"])
        assert [r[c] for c in LABEL_COLUMNS] == now == [table[k][c] for c in LABEL_COLUMNS]
        assert r["changed"] == (now != [before[c] for c in LABEL_COLUMNS])
        assert table[k]["llm_timestamp"] == (R.replace(tzinfo=None) if answer["status"] == "ok" else before["llm_timestamp"])
    again = upkeep.relabel_outdated_prompts(spark, tables_dir, run_time=R + dt.timedelta(days=1), output_path=path).collect()
    assert {key_of(r) for r in again} == {k for k, r in rows.items() if r["status"] != "ok"}


def seen_by(at: str, tables: type = Tables) -> type:
    """Tables that hold only events up to a time, and those without one."""
    known = f"created_at is null or created_at <= timestamp'{at}'"

    class Seen(tables):
        ratings = property(lambda self: tables.ratings.fget(self).where(known))
        flags = property(lambda self: tables.flags.fget(self).where(known))

    return Seen


@pytest.mark.parametrize("at", ["2024-01-01", "2024-12-24 11:30:00", "2025-08-01", "2027-01-01"])
def test_history_tells_every_earlier_state(spark, tables_dir, at):
    t = Tables(spark, tables_dir)
    versions = history.feedback_versions(t)
    assert_same_rows(history.as_of(versions, F.lit(at).cast("timestamp")), unify.unified_feedback(seen_by(at)(spark, tables_dir)).toPandas())
    assert versions.where("valid_to is null").count() == unify.unified_feedback(t).count()


def test_history_takes_up_late_events(spark, tables_dir, tmp_path):
    full = history.unified_feedback_history(spark, tables_dir, str(tmp_path / "full"))
    assert full.groupBy(*SOURCED_KEY).count().where("count > 1").count() > 0

    class Earlier(Tables):
        ratings = property(lambda self: Tables.ratings.fget(self).where("chat_message_id % 5 > 0 or hash(created_at) % 2 = 0"))

    path = str(tmp_path / "late")
    history.feedback_versions(Earlier(spark, tables_dir)).write.parquet(path)
    t = Tables(spark, tables_dir)
    loaded = t.ratings.where("chat_message_id % 5 = 0 and hash(created_at) % 2 <> 0").select(F.col("chat_message_id").alias("message_id"))
    assert_same_rows(history.update_history(t, path, loaded), full.toPandas())


def test_review_sample_stands_for_all_cases(spark, tables_dir):
    sample = review.label_review_sample(spark, tables_dir, n=7)
    rows = sample.collect()
    strata = duck(tables_dir, review.LABEL_REVIEW_STRATA_SQL)
    drawn, weights = Counter(), defaultdict(float)
    for r in rows:
        drawn[r["sentiment_type"], r["aspect"]] += 1
        weights[r["sentiment_type"], r["aspect"]] += r["weight"]
    assert len({tuple(r)[:5] for r in rows}) == len(rows)
    cases = {(s.sentiment_type, s.aspect): s.cases for s in strata.itertuples()}
    assert drawn == {k: min(7, n) for k, n in cases.items()}
    assert all(abs(weights[k] - n) < 1e-6 for k, n in cases.items())
    assert rows_of_spark(review.label_review_sample(spark, tables_dir, n=7)) == rows_of_spark(sample)
    assert rows_of_spark(review.label_review_sample(spark, tables_dir, n=7, seed=2)) != rows_of_spark(sample)
    assert sum(r["rows"] for r in review.label_review_sample(spark, tables_dir, n=10**6).collect()) == strata["rows"].sum()


def test_returning_users_match_sql(spark, tables_dir):
    assert_same_rows(review.return_after_feedback(spark, tables_dir), duck(tables_dir, review.RETURN_AFTER_FEEDBACK_SQL))
