"""Streams equal their batch counterparts, whatever the batch boundaries,
and restarts or replays add nothing."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from feedlens.plans import activity, model, replies
from feedlens.schemas import FEEDBACK_KEY, OUTPUT_COLUMNS, REPLIES_SCHEMA, OUTPUT_SCHEMA, SOURCED_KEY
from feedlens.sources.tables import Tables, read_stream_table
from feedlens.streaming import jobs
from tests.conftest import assert_same_rows, duck, rows_of_spark

EVENT_TABLES = ["fact_chat_msg_feedback", "fact_chat_manualflag"]


@pytest.fixture(scope="module")
def split_dir(spark, data_root, tmp_path_factory):
    """The sf0.01 tables with the event tables split into several files (several micro-batches)."""
    src = os.path.join(data_root, "sf0.01")
    dst = str(tmp_path_factory.mktemp("split"))
    for name in os.listdir(src):
        if not name.endswith(".parquet"):
            continue
        df = spark.read.parquet(os.path.join(src, name))
        parts = 4 if name[:-8] in EVENT_TABLES + ["label_replies", "feedback_sentiment_output"] else 1
        # Random placement: events arrive out of time order across batches.
        df.repartition(parts, F.rand(7)).write.parquet(os.path.join(dst, name))
    return dst


def test_unified_stream_equals_batch(spark, split_dir, tmp_path):
    t = Tables(spark, split_dir)
    path, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    jobs.stream_unified(spark, jobs.event_streams(spark, split_dir, 1), t, path, ckpt)
    batches = jobs.read_batches(spark, path).select("_batch").distinct().count()
    assert batches > 1
    got = jobs.current_unified(spark, path)
    assert_same_rows(got, duck(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), model.UNIFIED_FEEDBACK_SQL))
    before = jobs.read_batches(spark, path).count()
    jobs.stream_unified(spark, jobs.event_streams(spark, split_dir, 1), t, path, ckpt)
    assert jobs.read_batches(spark, path).count() == before


def test_compacted_log_tells_the_same_table_and_the_stream_goes_on(spark, split_dir, tmp_path):
    tables = tmp_path / "tables"
    shutil.copytree(split_dir, tables)
    held_back = []
    for name in EVENT_TABLES:
        last = sorted(f for f in os.listdir(tables / f"{name}.parquet") if f.endswith(".parquet"))[-1]
        held_back.append((tables / f"{name}.parquet" / last, tmp_path / f"{name}-{last}"))
        shutil.move(*held_back[-1])
    t, path, ckpt = Tables(spark, str(tables)), str(tmp_path / "table"), str(tmp_path / "ckpt")
    run = lambda: jobs.stream_unified(spark, jobs.event_streams(spark, str(tables), 1), t, path, ckpt)
    run()
    before, batches = rows_of_spark(jobs.current_unified(spark, path)), len(os.listdir(path))
    jobs.compact_log(spark, path, jobs.UNIFIED_LOG_KEY, jobs.UNIFIED_COLUMNS)
    assert len(os.listdir(path)) == 2 < batches
    assert rows_of_spark(jobs.current_unified(spark, path)) == before
    for place, kept in held_back:
        shutil.move(kept, place)
    run()
    assert_same_rows(jobs.current_unified(spark, path), duck(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), model.UNIFIED_FEEDBACK_SQL))
    assert "rocksdb" in "".join(f.read_text(errors="ignore") for f in (tmp_path / "ckpt" / "offsets").iterdir() if f.is_file()).lower()


def test_a_user_who_becomes_known_replaces_the_earlier_row(spark, tmp_path):
    row = (None, "text", "slow", "user_flag", None, None, 4, 5, "flag")
    columns = [c for c in jobs.UNIFIED_COLUMNS if c != "user_id"]
    for batch, user in enumerate([None, 17]):
        rows = spark.createDataFrame([row], ", ".join(f"{c} {'long' if c.endswith('_id') else 'string'}" for c in columns))
        jobs._write_batch(rows.withColumn("user_id", F.lit(user).cast("long")), str(tmp_path), batch)
    assert [r["user_id"] for r in jobs.current_unified(spark, str(tmp_path)).collect()] == [17]


def test_daily_counts_stream(spark, split_dir, tmp_path):
    path, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    jobs.stream_daily_volume(jobs.event_streams(spark, split_dir, 1), path, ckpt)
    got = jobs.latest_per_key(jobs.read_batches(spark, path), ["day"], jobs.DAILY_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(activity.feedback_volume_daily(spark, split_dir))


def test_reply_stream(spark, split_dir, tmp_path):
    stream = read_stream_table(spark, split_dir, "label_replies", REPLIES_SCHEMA, 1)
    labels, rejects = str(tmp_path / "labels"), str(tmp_path / "rejects")
    jobs.stream_replies(stream, labels, rejects, str(tmp_path / "ckpt"))
    got = jobs.latest_per_key(jobs.read_batches(spark, labels).unionByName(jobs.read_batches(spark, rejects)), ["reply_id"], replies.STATUS_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(replies.reply_status_main(spark, split_dir))
    assert jobs.read_batches(spark, labels).where("status <> 'ok'").count() == 0


def test_alert_stream(spark, split_dir, tmp_path):
    stream = read_stream_table(spark, split_dir, "feedback_sentiment_output", OUTPUT_SCHEMA, 1)
    path = str(tmp_path / "alerts")
    jobs.stream_alerts(stream, path, str(tmp_path / "ckpt"))
    got = jobs.latest_per_key(jobs.read_batches(spark, path), FEEDBACK_KEY, jobs.ALERT_COLUMNS)
    rows = [r for r in Tables(spark, split_dir).output.collect() if r["sentiment_score"] == -2]
    want = {}
    for r in rows:
        key = (r["user_id"], r["message_id"], r["user_comment"])
        want.setdefault(key, []).append(r)
    expect = []
    for key, rs in want.items():
        first = min(rs, key=lambda r: (r["llm_timestamp"], tuple(-ord(c) for c in r["source_type"])))
        expect.append((*key, first["source_type"], first["chat_id"], first["aspect"], first["system_message"], first["llm_timestamp"], len(rs)))
    assert sorted(rows_of_spark(got), key=repr) == sorted(expect, key=repr)


def test_scoring_stream_once_per_key(spark, split_dir, tmp_path):
    t = Tables(spark, split_dir)
    work = str(tmp_path)
    append = f"{work}/appended"
    jobs.stream_scoring(spark, jobs.event_streams(spark, split_dir, 1), t, t.output, append, f"{work}/ckpt", delay=0.0)
    got = spark.read.parquet(append)
    assert got.count() == got.select(*SOURCED_KEY).distinct().count()
    old = t.output.select(*[F.col(k).alias("o_" + k) for k in FEEDBACK_KEY])
    assert got.join(old, [got[k].eqNullSafe(old["o_" + k]) for k in FEEDBACK_KEY], "left_semi").count() == 0
    want = model.unscored_feedback_null_safe(spark, split_dir)
    # Every new key arrives, from one source or both.
    assert got.select(*FEEDBACK_KEY).distinct().count() == want.select(*FEEDBACK_KEY).distinct().count()
    n = got.count()
    jobs.stream_scoring(spark, jobs.event_streams(spark, split_dir, 1), t, t.output, append, f"{work}/ckpt", delay=0.0)
    assert spark.read.parquet(append).count() == n


def test_scoring_stream_single_batch_matches_batch_job(spark, small_dir):
    got = jobs.score_feedback_stream(spark, small_dir)
    want = model.with_keyword_labels(model.unscored_feedback_null_safe(spark, small_dir))
    cols = [c for c in OUTPUT_COLUMNS if c != "llm_timestamp"]
    assert rows_of_spark(got.select(*cols)) == rows_of_spark(want.select(*cols))


def test_scoring_stream_restarts_after_a_stop_in_its_first_append(spark, small_dir, tmp_path):
    (tmp_path / "stopped" / "appended" / "_temporary").mkdir(parents=True)
    got = jobs.score_feedback_stream(spark, small_dir, work_dir=str(tmp_path / "stopped"))
    whole = jobs.score_feedback_stream(spark, small_dir, work_dir=str(tmp_path / "whole"))
    assert got.count() == whole.count() > 0
