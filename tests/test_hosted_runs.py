"""Recorded answers, durable classification, and runs that append whole or not at all."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from feedlens.operators import unify
from feedlens.operators.classify import RecordedAnswers, build_request_frame, classify, classify_durably
from feedlens.plans import scoring
from feedlens.plans.replies import judge_replies
from feedlens.schemas import OUTPUT_COLUMNS, SOURCED_KEY
from feedlens.sources import sinks
from feedlens.sources.tables import Tables
from tests.conftest import assert_same_rows, rows_of_spark

cloudpickle.register_pickle_by_value(sys.modules[__name__])

R = dt.datetime(2026, 1, 12, 13, 0, tzinfo=dt.timezone.utc)


def resolved(answers) -> tuple[int, str | None, str | None]:
    """Attempts made, last error and reply, asked one after another."""
    error = None
    for k in range(3):
        answer = answers[k] if answers is not None and k < len(answers) else None
        if answer is not None and answer["error"] is None and answer["reply"] is not None:
            return k + 1, error, answer["reply"]
        error = answer["error"] if answer is not None else None
    return 3, error, None


def expected_answers(spark, tables_dir) -> dict:
    """Per pair of texts what the recorded answer with the largest id brings."""
    last = {}
    for r in Tables(spark, tables_dir).read("hosted_replies").orderBy("record_id").collect():
        last[r["system_message"] or "", r["user_comment"] or ""] = r["answers"]
    return last


def test_hosted_classification_follows_the_recorded_answers(spark, tables_dir):
    recorded = expected_answers(spark, tables_dir)
    rows = scoring.classify_feedback_hosted(spark, tables_dir).collect()
    assert len(rows) == unify.unified_feedback(Tables(spark, tables_dir)).count()
    for r in rows:
        assert (r["attempts"], r["error"], r["reply"]) == resolved(recorded.get((r["system_message"] or "", r["user_comment"] or "")))
    assert {r["attempts"] for r in rows} == {1, 2, 3} and {r["status"] for r in rows} >= {"ok", "no_response", "bad_json"}
    replies = spark.createDataFrame([(i, r["reply"]) for i, r in enumerate(rows)], "reply_id long, reply string")
    judged = {r["reply_id"]: r for r in judge_replies(replies).collect()}
    columns = ["status", "sentiment_score", "sentiment_type", "aspect", "in_domain"]
    assert all([r[c] for c in columns] == [judged[i][c] for c in columns] for i, r in enumerate(rows))


def test_recorded_answers_edge_cases(spark):
    # Records made up for the test: missing attempts, null answers, an error beside a reply, a later record.
    schema = "record_id long, system_message string, user_comment string, answers array<struct<error:string,reply:string>>"
    cases = {
        "none": None,
        "empty": [],
        "null first": [None, (None, "a")],
        "error wins": [("e1", "a"), ("e2", None), (None, "")],
        "all fail": [("e1", None), (None, None), ("e3", None), (None, "too late")],
        "last lacks an error": [("e1", None), ("e2", None)],
    }
    records = [(i, None, comment, answers) for i, (comment, answers) in enumerate(cases.items())] + [(99, "", "none", [(None, "newer")]), (98, None, "none", [(None, "older")])]
    rows = spark.createDataFrame([(None, c) for c in [*cases, "unknown"]], "system_message string, user_comment string")
    requests = build_request_frame(rows, "m")
    found = classify(requests, RecordedAnswers(spark.createDataFrame(records, schema))).join(requests, "request_id").collect()
    assert {r["user_comment"]: (r["attempts"], r["error"], r["reply"]) for r in found} == {
        "none": (1, None, "newer"),
        "empty": (3, None, None),
        "null first": (2, None, "a"),
        "error wins": (3, "e2", ""),
        "all fail": (3, "e3", None),
        "last lacks an error": (3, None, None),
        "unknown": (3, None, None),
    }


def test_weekly_report_counts_and_appends(spark, tables_dir, tmp_path):
    path = str(tmp_path / "output")
    report = scoring.report_weekly_run(spark, tables_dir, run_time=R, output_path=path)
    assert report.columns == ["llm_timestamp", "rows_selected", "rows_scored", "no_response", "bad_json", "missing_keys", "failed", "retried"]
    row = report.first()
    t = Tables(spark, tables_dir)
    new = scoring.unscored(unify.unified_feedback(t), t.output)
    hosted = scoring.classify_feedback_hosted(spark, tables_dir)
    hosted = hosted.join(new.select(*[F.col(c).alias("n_" + c) for c in SOURCED_KEY]), [hosted[c].eqNullSafe(F.col("n_" + c)) for c in SOURCED_KEY]).collect()
    count = lambda test: sum(map(test, hosted))
    assert tuple(row)[1:] == (
        len(hosted),
        count(lambda r: r["status"] == "ok"),
        *[count(lambda r: r["status"] == s) for s in ("no_response", "bad_json", "missing_keys")],
        count(lambda r: r["reply"] is None),
        count(lambda r: r["attempts"] > 1),
    )
    assert row["rows_selected"] == row["rows_scored"] + row["no_response"] + row["bad_json"] + row["missing_keys"] > 0
    appended = spark.read.parquet(path)
    assert appended.columns == OUTPUT_COLUMNS and appended.count() == row["rows_scored"]

    # Only rejected rows and those without a user come back, and each run has its report.
    again = scoring.report_weekly_run(spark, tables_dir, run_time=R + dt.timedelta(days=7), output_path=path).first()
    returning = appended.where("user_id is null").count()
    assert again["rows_selected"] == row["rows_selected"] - row["rows_scored"] + returning
    assert rows_of_spark(scoring.run_reports(spark, path).select("rows_selected", "rows_scored")) == sorted(
        [(row["rows_selected"], row["rows_scored"]), (again["rows_selected"], again["rows_scored"])], key=repr
    )


def test_a_stopped_run_is_appended_whole_or_not_at_all(spark, small_dir, tmp_path):
    path, fresh = str(tmp_path / "output"), str(tmp_path / "fresh")
    scoring.score_new_feedback(spark, small_dir, run_time=R, output_path=fresh)
    (run,) = os.listdir(f"{fresh}.runs")

    def stopped(after_report: bool) -> None:
        """Leave what a run stopped before publishing leaves, with one file moved already if it got that far."""
        left = f"{path}.runs/{run}"
        shutil.copytree(f"{fresh}.runs/{run}", left)
        os.rename(f"{left}/outgoing/_PUBLISHED", f"{left}/outgoing/_SUCCESS")
        files = [f for f in os.listdir(fresh) if f.startswith("part-")]
        for file in files[1:] if after_report else files:
            shutil.copy(f"{fresh}/{file}", f"{left}/outgoing")
        if after_report:
            os.makedirs(path)
            shutil.copy(f"{fresh}/{files[0]}", path)
        else:
            os.remove(f"{left}/report/_SUCCESS")

    stopped(after_report=False)
    sinks.finish_runs(spark, path)
    assert not os.path.exists(path)
    path = str(tmp_path / "later")
    stopped(after_report=True)
    sinks.finish_runs(spark, path)
    sinks.finish_runs(spark, path)
    assert_same_rows(spark.read.parquet(path), spark.read.parquet(fresh).toPandas(), OUTPUT_COLUMNS)


def test_resuming_twice_on_one_path_appends_once(spark, small_dir, tmp_path):
    path = str(tmp_path / "output")
    first = scoring.resume_interrupted_scoring(spark, small_dir, R, path).count()
    assert first > 0
    assert scoring.resume_interrupted_scoring(spark, small_dir, R, path).count() == 0
    assert spark.read.parquet(path).count() == first


class LoggedClassifier:
    """Notes every call in a folder, and breaks the whole task at one comment."""

    def __init__(self, folder: str, breaks_at: str | None = None):
        self.folder, self.breaks_at = folder, breaks_at

    def __call__(self):
        def call(request, system_message, user_comment):
            if user_comment == self.breaks_at:
                raise SystemExit("made-up crash for the test")
            with open(f"{self.folder}/{user_comment}", "a") as file:
                file.write("x")
            return json.dumps({"n": user_comment})

        return call


def test_stopped_classification_repeats_no_saved_call(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    rows = spark.createDataFrame([("m", f"c{i}") for i in range(40)], "system_message string, user_comment string")
    requests = build_request_frame(rows, "m")
    log = str(tmp_path / "log")
    with pytest.raises(Exception):
        classify_durably(requests, LoggedClassifier(str(calls), "c17"), log, chunk_rows=5, delay=0)
    saved = {json.loads(r["reply"])["n"] for f in sinks.committed_folders(spark, log) for r in spark.read.parquet(f).collect()}
    assert 0 < len(saved) < 40
    replies = classify_durably(requests, LoggedClassifier(str(calls)), log, chunk_rows=7, delay=0, calls_at_once=8).collect()
    assert sorted(json.loads(r["reply"])["n"] for r in replies) == sorted(f"c{i}" for i in range(40))
    assert {(calls / name).read_text() for name in saved} == {"x"}
