"""Scoring jobs: selection, classification, reply handling and persistence."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from feedlens.functions.keywords import keyword_label_py
from feedlens.operators import unify
from feedlens.operators.classify import build_request_frame, classify
from feedlens.operators.dedup import compact_output
from feedlens.plans import model, scoring
from feedlens.schemas import CARRIED_COLUMNS, OUTPUT_COLUMNS
from feedlens.sources import sinks
from feedlens.sources.export import load_feedback_export, read_export, require_columns
from feedlens.sources.tables import Tables, table_path
from tests.conftest import _norm, assert_same_rows, rows_of_spark

cloudpickle.register_pickle_by_value(sys.modules[__name__])

R = dt.datetime(2026, 1, 5, 13, 30, tzinfo=dt.timezone.utc)


def test_score_new_feedback_labels_unscored_rows(spark, tables_dir):
    got = scoring.score_new_feedback(spark, tables_dir, run_time=R)
    want = model.with_keyword_labels(model.unscored_feedback(spark, tables_dir)).withColumn("llm_timestamp", F.lit(R))
    assert_same_rows(got, want.select(*OUTPUT_COLUMNS).toPandas(), OUTPUT_COLUMNS)


def test_null_safe_rerun_appends_nothing(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    path = str(tmp_path / "out")
    t.output.write.parquet(path)
    first = scoring.score_incremental(unify.unified_feedback(t), spark.read.parquet(path), path, str(tmp_path / "w1"), run_time=R, null_safe=True, delay=0)
    assert first.scored.count() > 0
    second = scoring.score_incremental(unify.unified_feedback(t), spark.read.parquet(path), path, str(tmp_path / "w2"), run_time=R, null_safe=True, delay=0)
    assert second.scored.count() == 0
    assert second.summary.first()["rows_selected"] == 0


class FlakyClassifier:
    """Fails the first ``failures`` calls of every request, then answers."""

    def __init__(self, failures):
        self.failures = failures

    def __call__(self):
        seen = {}

        def call(request, system_message, user_comment):
            seen[request] = seen.get(request, 0) + 1
            if seen[request] <= self.failures:
                raise ConnectionError("made-up outage for the test")
            return '{"sentiment_score": 0, "sentiment_type": "neutral", "aspect": "praise"}'

        return call


@pytest.mark.parametrize("failures,reply_ok", [(0, True), (2, True), (5, False)])
def test_retry_outcomes(spark, failures, reply_ok):
    rows = spark.createDataFrame([("msg", "a comment"), ("msg", "other")], "system_message string, user_comment string")
    out = classify(build_request_frame(rows, "m"), FlakyClassifier(failures), attempts=3, delay=0).collect()
    assert len(out) == 2
    for r in out:
        assert r["attempts"] == min(failures + 1, 3)
        assert (r["reply"] is not None) == reply_ok
        assert (r["error"] is not None) == (failures > 0)


def test_each_distinct_pair_classified_once(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    rows = unify.unified_feedback(t)
    rows.write.parquet(str(tmp_path / "rows"))
    staged = spark.read.parquet(str(tmp_path / "rows"))
    result = scoring.score_rows(staged, str(tmp_path / "w"), run_time=R, delay=0)
    pairs = staged.select(F.coalesce("system_message", F.lit("")), F.coalesce("user_comment", F.lit(""))).distinct().count()
    assert result.replies.count() == pairs
    assert result.scored.count() + result.rejected.count() == staged.count()


def _export_rows(spark, tables_dir):
    df = load_feedback_export(read_export(spark, table_path(tables_dir, "feedback_export")), keep_position=True)
    return [r.asDict() for r in df.collect()]


def test_score_feedback_file_upserts(spark, tables_dir):
    got = scoring.score_feedback_file(spark, tables_dir, run_time=R)
    from feedlens.sources.export import with_stored_position

    old = with_stored_position(Tables(spark, tables_dir).output).collect()
    winners = {}
    for r in sorted(old, key=lambda r: (r["llm_timestamp"], r["_src_file"], r["_src_row"])):
        winners[(r["user_id"], r["message_id"], r["user_comment"])] = tuple(r[c] for c in OUTPUT_COLUMNS)
    for r in sorted(_export_rows(spark, tables_dir), key=lambda r: (r["_src_file"], r["_src_row"])):
        label = keyword_label_py(r["user_comment"])
        row = tuple(r[c] for c in CARRIED_COLUMNS) + tuple(label) + (R,)
        winners[(r["user_id"], r["message_id"], r["user_comment"])] = row
    import pandas as pd

    want = pd.DataFrame(list(winners.values()), columns=OUTPUT_COLUMNS)
    assert_same_rows(got, want, OUTPUT_COLUMNS)


def test_score_file_is_idempotent_for_keys(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    out = str(tmp_path / "out")
    export = table_path(small_dir, "feedback_export")
    first, _ = scoring.score_file(spark, export, out, t.output, str(tmp_path / "w1"), run_time=R, delay=0)
    n = first.count()
    second, summary = scoring.score_file(spark, export, out, spark.read.parquet(out), str(tmp_path / "w2"), run_time=R, delay=0)
    assert second.count() == n
    assert second.select("user_id", "message_id", "user_comment").distinct().count() == n
    assert summary.first()["rows_read"] == t.export.count()


def test_score_all_and_preview(spark, tables_dir, tmp_path):
    export = table_path(tables_dir, "feedback_export")
    csv = str(tmp_path / "all.csv")
    scored = scoring.score_all(spark, export, csv, str(tmp_path / "w"), delay=0)
    typed = load_feedback_export(read_export(spark, export))
    visible = typed.where(model.has_visible_text("system_message"))
    assert scored.count() == visible.count()
    back = sinks.read_csv(spark, csv, scored.schema)
    assert rows_of_spark(back) == rows_of_spark(scored)

    preview = scoring.score_preview(spark, export, str(tmp_path / "p.csv"), str(tmp_path / "wp"), delay=0)
    head = _export_rows(spark, tables_dir)
    head = sorted(head, key=lambda r: (r["_src_file"], r["_src_row"]))[:5]
    keep = [r for r in head if r["system_message"] and r["user_comment"]]
    assert preview.count() == len(keep)


def test_resume_twice_appends_nothing_more(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    path = str(tmp_path / "out")
    t.output.write.parquet(path)
    unified = unify.unified_feedback(t)
    first = scoring.resume_from_replies(unified, t.replies, spark.read.parquet(path), path, str(tmp_path / "w1"), R)
    assert first.count() > 0
    again = scoring.resume_from_replies(unified, t.replies, spark.read.parquet(path), path, str(tmp_path / "w2"), R)
    assert again.count() == 0


def test_compact_is_idempotent(spark, tables_dir):
    once = compact_output(Tables(spark, tables_dir).output)
    assert rows_of_spark(compact_output(once)) == rows_of_spark(once)


def test_require_columns_names_all_missing(spark):
    df = spark.createDataFrame([("x",)], "system_message string")
    with pytest.raises(ValueError) as err:
        require_columns(df)
    for name in ["timestamp", "user_comment", "user_id", "chat_id", "message_id", "source_type", "user_feedback_type"]:
        assert name in str(err.value)


def test_export_parsing_rules(spark):
    cols = ["timestamp", "system_message", "user_comment", "source_type", "user_id", "chat_id", "message_id", "user_feedback_type"]
    rows = [
        ("2024-06-25 12:28:32", "m", " edge ", "user_flag", " 123", "5", "7", "flag"),
        ("2024-06-25T12:28:32.5Z", "m", "N/A", "user_flag", "N/A", "5", "7", "flag"),
        ("31/02/2025", "m", "c", "user_flag", "", "5", "7", "flag"),
        ("2024-02-30T00:00:00Z", "m", "c", "user_flag", "1", "5", "7", "flag"),
        ("", "", "", "", "", "", "", ""),
    ]
    out = load_feedback_export(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))).collect()
    assert out[0]["user_id"] == 123 and out[0]["parse_ok"] and out[0]["user_comment"] == " edge "
    assert out[0]["timestamp"] == dt.datetime(2024, 6, 25, 12, 28, 32)
    assert out[1]["user_id"] is None and not out[1]["parse_ok"] and out[1]["user_comment"] == "N/A"
    assert out[1]["timestamp"] == dt.datetime(2024, 6, 25, 12, 28, 32, 500000)
    assert out[2]["timestamp"] is None and not out[2]["parse_ok"] and out[2]["user_id"] is None
    assert out[3]["timestamp"] is None and not out[3]["parse_ok"]
    assert out[4]["parse_ok"] and out[4]["system_message"] is None and out[4]["activity_name"] is None


def test_csv_round_trip_keeps_text(spark, tmp_path):
    from feedlens.schemas import OUTPUT_SCHEMA

    # Made-up texts for the test, chosen to break naive CSV handling.
    texts = ['a, "quoted" text', "line one\nline two", "  edge spaces  ", "N/A", "", None, "emoji 😀 and acción", "tab\tend", "cr\r\nlf"]
    rows = [
        (i, 50 + i, 900 + i, dt.datetime(2025, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc), t, t, "user_flag", "flag", -2 + i % 5, "neutral", "praise", R)
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, OUTPUT_SCHEMA)
    back = scoring.export_csv(df, str(tmp_path / "out.csv"))
    assert rows_of_spark(back) == rows_of_spark(df)
    again = scoring.export_csv(df.limit(3), str(tmp_path / "out.csv"))
    assert again.count() == 3


def test_export_csv_of_tables(spark, tables_dir):
    df = Tables(spark, tables_dir).output.select(*OUTPUT_COLUMNS)
    assert rows_of_spark(scoring.export_scored_feedback_csv(spark, tables_dir)) == rows_of_spark(df)


def test_first_export_rows(spark, tables_dir):
    got = scoring.first_export_rows(spark, tables_dir).collect()
    head = sorted(_export_rows(spark, tables_dir), key=lambda r: (r["_src_file"], r["_src_row"]))[:5]
    assert [r["row_position"] for r in got] == list(range(len(head)))
    raw = Tables(spark, tables_dir).export.limit(5).collect()
    assert [r["message_id"] for r in got] == [r["message_id"] for r in raw]


def test_hosted_classifier_falls_back_to_null_after_three_attempts(spark, small_dir):
    from feedlens.operators.classify import HostedChatClassifier

    os.environ.setdefault("FEEDLENS_TEST_KEY", "unused")
    rows = spark.createDataFrame([("m", "c")], "system_message string, user_comment string")
    # An address nothing listens on: every attempt fails at once.
    out = classify(build_request_frame(rows, "m"), HostedChatClassifier("http://127.0.0.1:9/v1", "FEEDLENS_TEST_KEY", 1), delay=0).first()
    assert out["reply"] is None and out["attempts"] == 3 and out["error"]


# Replies by comment, made up for the test: clean and fenced JSON, prose,
# a reply lacking labels, labels outside their domains, and a failing call.
CANNED_REPLIES = {
    "plain": '{"sentiment_score": 1, "sentiment_type": "compliment", "aspect": "praise"}',
    "fenced": '```json\n{"sentiment_score": -1, "sentiment_type": "complaint", "aspect": "speed_or_timing"}\n```',
    "prose": "I would rather not say.",
    "partial": '{"sentiment_score": 1}',
    "wild": '{"sentiment_score": 9, "sentiment_type": "angry", "aspect": "praise"}',
    "": '{"sentiment_score": 0, "sentiment_type": "neutral", "aspect": "completeness"}',
}


class CannedClassifier:
    def __call__(self):
        def call(request, system_message, user_comment):
            if user_comment == "down":
                raise TimeoutError("made-up timeout for the test")
            return CANNED_REPLIES[user_comment]

        return call


@pytest.mark.parametrize("strict", [False, True])
def test_score_rows_splits_every_row_once(spark, tmp_path, strict):
    ts = dt.datetime(2025, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)
    comments = ["plain", "plain", "fenced", "prose", "partial", "wild", "down", None]
    data = [
        (None if i == 1 else 10 + i, 20, 30 + i, ts, c, "bot says hi", "message_feedback", "positive")
        for i, c in enumerate(comments)
    ]
    schema = (
        "user_id long, chat_id long, message_id long, timestamp timestamp, user_comment string, "
        "system_message string, source_type string, user_feedback_type string"
    )
    spark.createDataFrame(data, schema).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    result = scoring.score_rows(rows, str(tmp_path / "w"), CannedClassifier(), run_time=R, strict=strict, delay=0)

    want_scored = {30: (1, "compliment", "praise"), 31: (1, "compliment", "praise"), 32: (-1, "complaint", "speed_or_timing"), 37: (0, "neutral", "completeness")}
    if not strict:
        want_scored[35] = (9, "angry", "praise")
    scored = {r["message_id"]: r for r in result.scored.collect()}
    assert {k: (r["sentiment_score"], r["sentiment_type"], r["aspect"]) for k, r in scored.items()} == want_scored
    assert result.scored.columns == OUTPUT_COLUMNS
    assert scored[31]["user_id"] is None and scored[30]["user_id"] == 10
    assert all(_norm(r["llm_timestamp"]) == _norm(R) for r in scored.values())

    want_rejected = {33: ("bad_json", 1, False), 34: ("missing_keys", 1, False), 36: ("no_response", 3, True)}
    if strict:
        want_rejected[35] = ("ok", 1, False)
    rejected = {r["message_id"]: r for r in result.rejected.collect()}
    assert {k: (r["status"], r["attempts"], r["error"] is not None) for k, r in rejected.items()} == want_rejected
    assert rejected[33]["raw_reply"] == CANNED_REPLIES["prose"]
    assert rejected[36]["raw_reply"] is None and rejected[36]["error"].startswith("TimeoutError")
    assert result.rejected.columns == [*CARRIED_COLUMNS, "status", "in_domain", "raw_reply", "attempts", "error"]

    summary = result.summary.first()
    assert (summary["rows_selected"], summary["rows_scored"], summary["rows_rejected"]) == (8, len(want_scored), len(want_rejected))
    assert summary["classifier_calls"] == 7
    assert result.rows_scored == len(want_scored)


def test_hosted_client_reads_reply_and_sends_key(monkeypatch):
    from feedlens.operators import classify as classify_module

    sent = {}

    class Response:
        def __init__(self, body):
            self.body = body

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return self.body

    def fake_urlopen(req, timeout):
        sent.update(url=req.full_url, data=req.data, auth=req.get_header("Authorization"), timeout=timeout)
        # A made-up chat-completions response for the test.
        return Response(b'{"choices": [{"message": {"content": "{\\"sentiment_score\\": 1}"}}]}')

    monkeypatch.setenv("FEEDLENS_TEST_KEY", "made-up-key")
    monkeypatch.setattr(classify_module.urllib.request, "urlopen", fake_urlopen)
    call = classify_module.HostedChatClassifier("https://models.example/v1/chat", "FEEDLENS_TEST_KEY", 5.0)()
    assert call('{"model": "m"}', "bot text", "comment") == '{"sentiment_score": 1}'
    assert sent == {"url": "https://models.example/v1/chat", "data": b'{"model": "m"}', "auth": "Bearer made-up-key", "timeout": 5.0}


def test_every_row_is_scored_with_and_without_dedupe(spark, tmp_path):
    # Comments made up for the test; one row stands twice.
    schema = "user_id long, chat_id long, message_id long, timestamp timestamp, system_message string, source_type string, user_feedback_type string, user_comment string"
    row = (1, 2, 3, None, "Try again.", "user_flag", "flag")
    rows = spark.createDataFrame([(*row, "too slow"), (*row, "too slow"), (*row, "great help")], schema)
    rows.write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    both = [scoring.score_rows(rows, str(tmp_path / str(dedupe)), dedupe=dedupe, with_time=False, delay=0.0) for dedupe in (True, False)]
    scored = [sorted(map(str, r.scored.collect())) for r in both]
    assert scored[0] == scored[1] and len(scored[0]) == 3
    assert [tuple(r.summary.first())[:3] for r in both] == [(3, 3, 0)] * 2


def test_times_may_have_any_number_of_fraction_digits(spark):
    from feedlens.sources.export import parse_time

    times = spark.createDataFrame([("2025-01-02T03:04:05.1234567891Z",), ("2025-01-02T03:04:05Z\n",)], "t string")
    got = [r[0] for r in times.select(parse_time(F.col("t")).cast("string")).collect()]
    assert got == ["2025-01-02 03:04:05.123456", None]


def test_finetuning_examples_keep_texts_and_the_last_valid_label(spark):
    # Texts and labels made up for the test.
    bot, comment = 'Say "hi"\n\\n %s', "great 🙂\r\n%1$s"
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [
        (bot, comment, 1, "compliment", "praise", day(1)),
        (bot, comment, 2, "compliment", "praise", day(2)),
        (bot, comment, 1, "neutral", "praise", day(2)),
        (bot, comment, 7, "compliment", "praise", day(3)),
        (None, "slow", -1, "complaint", "speed_or_timing", None),
        ("", "slow", -2, "complaint", "speed_or_timing", None),
    ]
    schema = "system_message string, user_comment string, sentiment_score long, sentiment_type string, aspect string, llm_timestamp timestamp"
    got = {tuple(r)[:2]: r for r in scoring.finetuning_examples(spark.createDataFrame(rows, schema)).collect()}
    assert {k: tuple(r)[2:5] for k, r in got.items()} == {(bot, comment): (2, "compliment", "praise"), ("", "slow"): (-1, "complaint", "speed_or_timing")}
    for (bot_text, user_text), row in got.items():
        assert "\n" not in row.example
        system, user, answer = json.loads(row.example)["messages"]
        assert [t["role"] for t in (system, user, answer)] == ["system", "user", "assistant"]
        assert bot_text in user["content"] and user_text in user["content"]
        assert json.loads(answer["content"]) == {"sentiment_score": row.sentiment_score, "sentiment_type": row.sentiment_type, "aspect": row.aspect}
