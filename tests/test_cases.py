"""Hand-built cases for the unifying rules, key handling and persistence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import unify
from feedlens.operators.incremental import unscored
from feedlens.plans import scoring
from feedlens.schemas import FLAGS_SCHEMA, OUTPUT_COLUMNS, OUTPUT_SCHEMA, RATINGS_SCHEMA
from feedlens.sources.tables import Tables

UTC = dt.timezone.utc


def ts(day, hour=0, minute=0, second=0):
    return dt.datetime(2025, 3, day, hour, minute, second, tzinfo=UTC)


BASE = {
    "fact_chat": ("id long, user_id long, activity_id long", [(1, 10, 100), (2, 20, 101), (3, 30, 999), (4, None, 100), (5, 50, 100)]),
    "fact_chat_msg": (
        "id long, chat_id long, user_id long, created_at timestamp, text_content string",
        [
            (1001, 1, 10, ts(1), "reply one"),
            (1002, 2, 21, ts(2), "reply two"),
            (1003, 3, 30, ts(3), None),
            (1004, 4, None, ts(4), " \t"),
            (1005, 77, 10, ts(5), "orphan chat"),
            (1006, 5, 50, ts(6), "reply six"),
        ],
    ),
    "fact_chat_activity": ("id long, name string, display_name string", [(100, "explore", "Explore Paths"), (101, "resume", "Résumé & CV")]),
    "dim_users": ("user_id long, user_type_name string", [(10, "Student"), (21, "Advisor "), (50, "Kiosk")]),
}


def build(spark, path, ratings, flags, output=None):
    for name, (schema, rows) in BASE.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame(ratings, RATINGS_SCHEMA).write.parquet(f"{path}/fact_chat_msg_feedback.parquet")
    spark.createDataFrame(flags, FLAGS_SCHEMA).write.parquet(f"{path}/fact_chat_manualflag.parquet")
    spark.createDataFrame(output or [], OUTPUT_SCHEMA).write.parquet(f"{path}/feedback_sentiment_output.parquet")
    return Tables(spark, path)


def rows_by(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rating_rules(spark, tmp_path):
    ratings = [
        (1001, "meh", ts(1, 1), "negative"),
        (1001, "meh", ts(1, 2), "positive"),  # later flip wins
        (1001, "ok", ts(1, 1), "positive"),
        (1001, "ok", ts(1, 5), None),  # later null rating displaces nothing
        (1001, "tie", ts(1, 3), "negative"),
        (1001, "tie", ts(1, 3), "positive"),  # same instant: larger value wins
        (1001, "Tie", ts(1, 3), "negative"),  # case keeps keys apart
        (1001, "tie ", ts(1, 3), "negative"),  # trailing space keeps keys apart
        (1001, "", ts(1, 4), "negative"),  # empty comment is not admitted
        (1001, " ", ts(1, 4), "negative"),  # white-space comment is admitted
        (1001, "late null time", None, "positive"),
        (1001, "late null time", ts(1, 1), "negative"),  # null times sort last
        (9999, "unknown message", ts(1), "negative"),
        (1005, "chat missing", ts(1), "negative"),
        (None, "no message id", ts(1), "negative"),
    ]
    t = build(spark, str(tmp_path), ratings, [])
    got = rows_by(unify.rating_feedback_rows(t), "user_comment", "user_feedback_type", "user_id", "user_type_name", "activity_name")
    assert got == [
        (" ", "negative", 10, "Student", "explore"),
        ("Tie", "negative", 10, "Student", "explore"),
        ("late null time", "negative", 10, "Student", "explore"),
        ("meh", "positive", 10, "Student", "explore"),
        ("ok", "positive", 10, "Student", "explore"),
        ("tie", "positive", 10, "Student", "explore"),
        ("tie ", "negative", 10, "Student", "explore"),
    ]


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_tie_winner_does_not_depend_on_partitioning(spark, tmp_path, partitions):
    ratings = [(1001, "tie", ts(1, 3), v) for v in ["negative", "positive", "Positive", "thumbs_down", ""]] * 3
    t = build(spark, str(tmp_path), ratings, [])
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = rows_by(unify.rating_feedback_rows(t), "user_feedback_type")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == [("thumbs_down",)]


def test_lookups_differ_between_sources(spark, tmp_path):
    # Chat 2 belongs to user 20 (not in dim_users); its message was shown to user 21.
    ratings = [(1002, "same words", ts(2, 1), "negative")]
    flags = [(1002, "same words", ts(2, 2)), (1003, "no activity", ts(3, 1)), (1004, "null chat user", ts(4, 1))]
    t = build(spark, str(tmp_path), ratings, flags)
    got = rows_by(unify.unified_feedback(t), "source_type", "user_comment", "user_id", "user_type_name", "activity_name", "user_feedback_type")
    assert got == [
        ("message_feedback", "same words", None, None, "resume", "negative"),
        ("user_flag", "no activity", 30, None, None, "flag"),
        ("user_flag", "null chat user", None, None, "Explore Paths", "flag"),
        ("user_flag", "same words", 20, "Advisor ", "Résumé & CV", "flag"),
    ]


def test_null_user_rows_return_unless_null_safe(spark, tmp_path):
    flags = [(1004, "null chat user", ts(4, 1)), (1001, "seen", ts(1, 1))]
    out = [
        (None, 4, 1004, ts(4), "null chat user", "x", "user_flag", "flag", 0, "neutral", "praise", ts(10)),
        (10, 1, 1001, ts(1), "seen", "reply one", "message_feedback", "positive", 1, "compliment", "praise", ts(10)),
    ]
    t = build(spark, str(tmp_path), [], flags, out)
    unified = unify.unified_feedback(t)
    plain = rows_by(unscored(unified, t.output), "user_comment")
    safe = rows_by(unscored(unified, t.output, null_safe=True), "user_comment")
    # The flag key ("seen") was scored as a rating: source type plays no part.
    assert plain == [("null chat user",)]
    assert safe == []


def test_upsert_rating_and_flag_with_one_key(spark, tmp_path):
    ratings = [(1006, "same words", ts(6, 1), "negative")]
    flags = [(1006, "same words", ts(6, 2))]
    old = [(50, 5, 1006, ts(6), "same words", "reply six", "user_flag", "flag", -2, "complaint", "praise", ts(10))]
    t = build(spark, str(tmp_path), ratings, flags, old)
    unified = unify.unified_feedback(t)
    assert unified.count() == 2
    rows = unified.withColumns({"sentiment_score": F.lit(2).cast("long"), "sentiment_type": F.lit("compliment"), "aspect": F.lit("praise"), "llm_timestamp": F.lit(ts(11))})
    rows = rows.withColumns({"_src_file": F.lit("f"), "_src_row": F.when(F.col("source_type") == "user_flag", 1).otherwise(0).cast("long")})
    merged = scoring.upsert_results(rows, t.output, str(tmp_path / "merged"))
    got = merged.collect()
    assert len(got) == 1
    # The new rows beat the old one; among new rows the later position (the flag) wins.
    assert (got[0]["source_type"], got[0]["sentiment_score"]) == ("user_flag", 2)


def test_nothing_to_score_leaves_output_untouched(spark, tmp_path):
    t = build(spark, str(tmp_path / "t"), [], [])
    path = str(tmp_path / "out")
    result = scoring.score_incremental(unify.unified_feedback(t), t.output, path, str(tmp_path / "w"), delay=0)
    assert result.summary.first()["rows_selected"] == 0
    assert not scoring.sinks.path_exists(spark, path)


class AlwaysBroken:
    """A classifier whose every reply is unusable."""

    def __call__(self):
        return lambda request, system_message, user_comment: "Sure! Here you go."


def test_batch_where_every_row_fails(spark, tmp_path):
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    t = build(spark, str(tmp_path / "t"), [(1001, "meh", ts(1, 1), "negative")], [])
    path = str(tmp_path / "out")
    result = scoring.score_incremental(unify.unified_feedback(t), t.output, path, str(tmp_path / "w"), AlwaysBroken(), delay=0)
    assert result.scored.count() == 0
    assert [r["status"] for r in result.rejected.collect()] == ["bad_json"]
    assert not scoring.sinks.path_exists(spark, path)


def test_header_only_csv(spark, tmp_path):
    csv = tmp_path / "empty.csv"
    csv.write_text("timestamp,system_message,user_comment,source_type,user_id,chat_id,message_id,user_feedback_type\n")
    out, summary = scoring.score_file(spark, str(csv), str(tmp_path / "out"), None, str(tmp_path / "w"), fmt="csv", delay=0)
    assert out is None and summary.first()["rows_read"] == 0


def test_csv_with_reordered_columns_and_odd_text(spark, tmp_path):
    from feedlens.sources.export import read_feedback_csv

    csv = tmp_path / "in.csv"
    # Made-up rows: reordered columns, doubled quotes, a newline, edge spaces and N/A.
    csv.write_text(
        'message_id,user_comment,system_message,timestamp,source_type,user_id,chat_id,user_feedback_type\n'
        '7,"said ""no"", twice"," line\nbreak ",2025-06-01T10:00:00Z,user_flag, 12,3,flag\n'
        '8,N/A,text,2025-06-01 10:00:00,message_feedback,N/A,3,positive\n',
        encoding="utf-8",
    )
    rows = sorted(read_feedback_csv(spark, str(csv)).collect(), key=lambda r: r["message_id"])
    assert rows[0]["user_comment"] == 'said "no", twice' and rows[0]["system_message"] == " line\nbreak "
    assert rows[0]["user_id"] == 12 and rows[0]["parse_ok"]
    assert rows[1]["user_comment"] == "N/A" and rows[1]["user_id"] is None and not rows[1]["parse_ok"]
    assert rows[1]["timestamp"] == dt.datetime(2025, 6, 1, 10, 0)
    assert [c for c in rows[0].asDict()][:3] == ["timestamp", "system_message", "user_comment"]


def test_output_columns_in_order(spark, tmp_path):
    t = build(spark, str(tmp_path), [(1001, "please add more", ts(1, 1), "negative")], [])
    result = scoring.score_incremental(unify.unified_feedback(t), t.output, str(tmp_path / "o"), str(tmp_path / "w"), delay=0)
    row = result.scored.select(*OUTPUT_COLUMNS).first()
    assert (row["sentiment_score"], row["sentiment_type"], row["aspect"]) == (1, "suggestion", "completeness")
