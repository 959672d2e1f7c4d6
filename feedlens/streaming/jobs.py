"""Streaming jobs: unified feedback upkeep, daily volume, reply triage,
negative alerts and incremental scoring.

Streams that keep state do so in RocksDB, off the JVM heap, and write what
changed to a log of one folder per micro-batch; ``compact_log`` keeps that short.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.calendar import utc_date
from feedlens.functions.replies import STATUS_OK, with_parsed_reply
from feedlens.functions.text import is_nonempty
from feedlens.operators import unify
from feedlens.operators.dedup import keep_latest
from feedlens.plans.replies import STATUS_COLUMNS
from feedlens.schemas import (
    FEEDBACK_KEY,
    FLAGS_SCHEMA,
    OUTPUT_COLUMNS,
    OUTPUT_SCHEMA,
    RATINGS_SCHEMA,
    REPLIES_SCHEMA,
    UNIFIED_COLUMNS,
)
from feedlens.session import scratch_path
from feedlens.sources import sinks
from feedlens.sources.tables import Tables, read_stream_table

BATCH_COLUMN = "_batch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A message has one user, who may become known only later, so the user isn't part of the key.
UNIFIED_LOG_KEY = ["source_type", "message_id", "user_comment"]


def _run_available(stream: DataFrame, checkpoint: str, handler) -> None:
    """Process everything available through ``handler(batch_df, batch_id)`` and stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def _rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB; a restarted one keeps to the store it began with."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _run_stateful(changes: DataFrame, checkpoint: str, handler) -> None:
    """Process everything available, passing on the rows of each batch whose state changed, and stop."""
    with _rocksdb_state(changes.sparkSession):
        query = changes.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own sub-folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by ``_write_batch`` under ``path``, with the batch id."""
    if not sinks.path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(None).cast("long"))
    return spark.read.parquet(path)


def latest_per_key(log: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The current table behind an update log: the row of the newest batch per key."""
    return keep_latest(log.select(*columns, BATCH_COLUMN), keys, [BATCH_COLUMN]).select(*columns)


def compact_log(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> None:
    """Gather the batches below ``path`` into one, keeping the newest row per key; the last batch stays as it is.

    A stream may still replace its last batch, all earlier ones are final. The
    gathered rows join the latest of these first, and only then the others are
    set aside (below ``<path>.compacted``): at every moment the log tells the
    same current table.
    """
    batches = sorted((int(name.split("=")[1]), name) for name in sinks.subfolders(spark, path) if name.startswith(f"{BATCH_COLUMN}="))[:-1]
    if len(batches) < 2:
        return
    final = batches[-1][0]
    gathered = scratch_path(spark, "compacted-log")
    latest_per_key(read_batches(spark, path).where(F.col(BATCH_COLUMN) <= final), keys, columns).write.parquet(gathered)
    sinks.move_files(spark, gathered, f"{path}/{batches[-1][1]}")
    aside = f"{path.rstrip('/')}.compacted/to-{final}"
    for _, name in batches[:-1]:
        sinks.move_folder(spark, f"{path}/{name}", f"{aside}/{name}")


def event_streams(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings and flags as one stream, tagged with their source."""
    ratings = read_stream_table(spark, tables_dir, "fact_chat_msg_feedback", RATINGS_SCHEMA, max_files_per_trigger)
    flags = read_stream_table(spark, tables_dir, "fact_chat_manualflag", FLAGS_SCHEMA, max_files_per_trigger)
    return ratings.select(F.lit("rating").alias("source"), "chat_message_id", "comment", "created_at", "feedback").unionByName(
        flags.select(F.lit("flag").alias("source"), "chat_message_id", "comment", "created_at", F.lit(None).cast("string").alias("feedback"))
    )


# ------------------------------------------------------------ daily volume


def stream_daily_volume(events: DataFrame, path: str, checkpoint: str) -> None:
    """Maintain per-day counts from an event stream; late events update their day.

    A stateful aggregation keeps one row per day (bounded by the calendar,
    so no watermark is needed); each batch logs the days it changed.
    """
    fb = F.col("feedback")
    is_rating = F.col("source") == "rating"
    counts = events.groupBy(utc_date(F.col("created_at")).alias("day")).agg(
        F.count_if(is_rating & (fb == "positive")).alias("positive"),
        F.count_if(is_rating & (fb == "negative")).alias("negative"),
        F.count_if(is_rating & ~F.coalesce(fb.isin("positive", "negative"), F.lit(False))).alias("other_ratings"),
        F.count_if(~is_rating).alias("flags"),
        F.count_if(is_nonempty("comment")).alias("commented"),
    )
    _run_stateful(counts, checkpoint, lambda df, batch_id: _write_batch(df, path, batch_id))


DAILY_COLUMNS = ["day", "positive", "negative", "other_ratings", "flags", "commented"]


def stream_feedback_counts_daily(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily rating and flag volume maintained from the event streams."""
    work = work_dir or scratch_path(spark, "stream-daily-volume")
    stream_daily_volume(event_streams(spark, tables_dir), f"{work}/log", f"{work}/checkpoint")
    return latest_per_key(read_batches(spark, f"{work}/log"), ["day"], DAILY_COLUMNS)


# ------------------------------------------------------------ unified upkeep


def stream_unified(spark: SparkSession, events: DataFrame, tables: Tables, path: str, checkpoint: str) -> None:
    """Keep the unified table current: the newest qualifying event per
    (source, message, comment) lives in the state store; every batch
    re-conforms the keys it changed and logs their new rows."""
    qualifying = events.where(
        is_nonempty("comment")
        & F.col("chat_message_id").isNotNull()
        & ((F.col("source") == "flag") | F.col("feedback").isNotNull())
    )
    newest = qualifying.groupBy("source", "chat_message_id", "comment").agg(
        F.max(F.struct("created_at", "feedback")).alias("w")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select(
            "chat_message_id",
            "comment",
            F.when(F.col("source") == "rating", F.col("w.feedback")).otherwise(F.lit("flag")).alias("feedback"),
            F.when(F.col("source") == "rating", F.lit("message_feedback")).otherwise(F.lit("user_flag")).alias("source_type"),
        )
        rows = unify.conform_events(tagged, tables).select(*UNIFIED_COLUMNS)
        _write_batch(rows, path, batch_id)

    _run_stateful(newest, checkpoint, handle)


def current_unified(spark: SparkSession, path: str) -> DataFrame:
    """The unified table as of the last processed batch."""
    return latest_per_key(read_batches(spark, path), UNIFIED_LOG_KEY, UNIFIED_COLUMNS)


def stream_unified_feedback(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Unified feedback kept current from rating and flag streams."""
    work = work_dir or scratch_path(spark, "stream-unified")
    stream_unified(spark, event_streams(spark, tables_dir), Tables(spark, tables_dir), f"{work}/table", f"{work}/checkpoint")
    return current_unified(spark, f"{work}/table")


# ------------------------------------------------------------ reply triage


def stream_replies(replies: DataFrame, labels_path: str, rejects_path: str, checkpoint: str) -> None:
    """Judge staged replies as they land; usable labels and rejects go to separate tables."""
    judged = with_parsed_reply(replies, "reply", "main", "_p").select("*", "_p.*").drop("_p")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch.where(F.col("status") == STATUS_OK), labels_path, batch_id)
        _write_batch(batch.where(F.col("status") != STATUS_OK), rejects_path, batch_id)
        batch.unpersist()

    _run_available(judged, checkpoint, handle)


def stream_reply_status(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Status and labels of every staged reply, triaged as a stream."""
    work = work_dir or scratch_path(spark, "stream-replies")
    stream = read_stream_table(spark, tables_dir, "label_replies", REPLIES_SCHEMA)
    stream_replies(stream, f"{work}/labels", f"{work}/rejects", f"{work}/checkpoint")
    labels = read_batches(spark, f"{work}/labels")
    rejects = read_batches(spark, f"{work}/rejects")
    # A reply id is judged alone; keep one row per id even if a batch was replayed.
    both = labels.unionByName(rejects)
    return latest_per_key(both, ["reply_id"], STATUS_COLUMNS)


# ------------------------------------------------------------ negative alerts

STREAM_NEGATIVE_ALERTS_SQL = """
SELECT user_id, message_id, user_comment, source_type, chat_id, aspect, system_message, llm_timestamp AS first_alert, alerts
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, message_id, user_comment
                               ORDER BY llm_timestamp ASC NULLS LAST, source_type DESC NULLS LAST, chat_id DESC NULLS LAST,
                                        aspect DESC NULLS LAST, system_message DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY user_id, message_id, user_comment) AS alerts
  FROM feedback_sentiment_output WHERE sentiment_score = -2) AS ranked
WHERE rn = 1"""

ALERT_COLUMNS = ["user_id", "message_id", "user_comment", "source_type", "chat_id", "aspect", "system_message", "first_alert", "alerts"]


def stream_alerts(scored: DataFrame, path: str, checkpoint: str) -> None:
    """One alert per key with a -2 score: the earliest such row (ties to the
    larger source type) and the running count of -2 rows. Rescoring never
    withdraws an alert."""
    first = F.struct(
        (-F.unix_micros("llm_timestamp")).alias("t"),
        F.col("source_type"),
        F.col("chat_id"),
        F.col("aspect"),
        F.col("system_message"),
        F.col("llm_timestamp"),
    )
    alerts = (
        scored.where(F.col("sentiment_score") == -2)
        .groupBy(*FEEDBACK_KEY)
        .agg(F.max(first).alias("w"), F.count(F.lit(1)).alias("alerts"))
        .select(
            *FEEDBACK_KEY,
            F.col("w.source_type").alias("source_type"),
            F.col("w.chat_id").alias("chat_id"),
            F.col("w.aspect").alias("aspect"),
            F.col("w.system_message").alias("system_message"),
            F.col("w.llm_timestamp").alias("first_alert"),
            "alerts",
        )
    )
    _run_stateful(alerts, checkpoint, lambda df, batch_id: _write_batch(df, path, batch_id))


def stream_negative_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alerts for feedback first labelled -2, from the output table read as a stream."""
    work = work_dir or scratch_path(spark, "stream-alerts")
    stream = read_stream_table(spark, tables_dir, "feedback_sentiment_output", OUTPUT_SCHEMA)
    stream_alerts(stream, f"{work}/alerts", f"{work}/checkpoint")
    return latest_per_key(read_batches(spark, f"{work}/alerts"), FEEDBACK_KEY, ALERT_COLUMNS)


# ------------------------------------------------------------ scoring


def stream_scoring(
    spark: SparkSession,
    events: DataFrame,
    tables: Tables,
    existing_output: DataFrame,
    append_path: str,
    checkpoint: str,
    classifier=None,
    **options,
) -> None:
    """Score unified feedback as events arrive, once per key.

    Each batch unifies its own events, drops keys already in the output
    (the given table plus everything this stream appended; nulls equal) and
    scores the rest. Because the check rereads the output, a replayed batch
    finds its rows already there and adds nothing.
    """
    from feedlens.plans.scoring import score_incremental

    def handle(batch: DataFrame, batch_id: int) -> None:
        ratings = batch.where(F.col("source") == "rating").select("chat_message_id", "comment", "created_at", "feedback")
        flags = batch.where(F.col("source") == "flag").select("chat_message_id", "comment", "created_at")
        unified = unify.unified_from_events(tables, ratings, flags)
        output = existing_output.select(*OUTPUT_COLUMNS)
        sinks.finish_runs(spark, append_path)
        if sinks.path_exists(spark, append_path):
            output = output.unionByName(spark.read.schema(OUTPUT_SCHEMA).parquet(append_path).select(*OUTPUT_COLUMNS))
        run_time = dt.datetime.now(dt.timezone.utc)
        score_incremental(unified, output, append_path, sinks.run_folder(append_path, run_time), classifier, run_time, null_safe=True, **options)

    _run_available(events, checkpoint, handle)


def score_feedback_stream(spark: SparkSession, tables_dir: str, classifier=None, work_dir: str | None = None, output_path: str | None = None) -> DataFrame:
    """Incremental scoring as a stream; returns the rows it has appended to ``output_path``, by default a table in ``work_dir``.

    ``work_dir`` keeps the checkpoint: name the same one to go on where an earlier run ended.
    """
    work = work_dir or scratch_path(spark, "stream-scoring")
    output_path = output_path or f"{work}/appended"
    t = Tables(spark, tables_dir)
    stream_scoring(spark, event_streams(spark, tables_dir), t, t.output, output_path, f"{work}/checkpoint", classifier, delay=0.0)
    if not sinks.path_exists(spark, output_path):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output_path).select(*OUTPUT_COLUMNS)
