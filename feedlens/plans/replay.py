"""Rebuild the output table by replaying the weekly incremental job.

The weekly job runs every Monday at 13:00 UTC. At run R it sees the ratings
and flags created before R, unifies them, keeps the rows whose key
(user_id, message_id, user_comment) the output does not hold yet (plain
equality, so null-user rows come back every run), labels them and appends
them stamped R.

Running that loop week by week would scan all events once per week. The
replay instead derives every run's appended rows in one pass:

* each event belongs to the first run after it (run index ``j``);
* per (source, message, comment, j) only the newest event matters;
* a key with a user id is appended once, at the first run any of its
  sources has an event, for every source present at that run;
* a null-user key of one source is appended at every run from its first
  one on, carrying the newest event seen so far (a running max along the
  key's runs, exploded over the runs until its next change).

The runs per key are bounded by the number of weeks, so every window here
works on small partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import keywords
from feedlens.operators import unify
from feedlens.plans.model import with_keyword_labels
from feedlens.schemas import CARRIED_COLUMNS, OUTPUT_COLUMNS, OUTPUT_SCHEMA
from feedlens.session import scratch_path
from feedlens.sources import sinks
from feedlens.sources.tables import Tables

DAY_MICROS = 86_400_000_000
WEEK_MICROS = 7 * DAY_MICROS
# Monday 13:00 UTC as an offset from the epoch (1970-01-01 was a Thursday).
MONDAY_13H_OFFSET = 4 * DAY_MICROS + 13 * 3_600_000_000


def _replay_sql() -> str:
    score, stype, aspect = keywords.sql_case("w.user_comment")
    return f"""
WITH event_times AS (
  SELECT created_at FROM fact_chat_msg_feedback WHERE created_at IS NOT NULL
  UNION ALL SELECT created_at FROM fact_chat_manualflag WHERE created_at IS NOT NULL
),
sched AS (
  SELECT r0, (hi - r0) // {WEEK_MICROS} + 1 AS last_j FROM (
    SELECT (epoch_us(min(created_at)) - {MONDAY_13H_OFFSET}) // {WEEK_MICROS} * {WEEK_MICROS} + {MONDAY_13H_OFFSET} AS r0,
           epoch_us(max(created_at)) AS hi
    FROM event_times) AS b
),
ev AS (
  SELECT 'message_feedback' AS source_type, f.chat_message_id, f.comment, f.created_at, f.feedback,
         (epoch_us(f.created_at) - s.r0) // {WEEK_MICROS} + 1 AS j
  FROM fact_chat_msg_feedback f, sched s
  WHERE f.comment IS NOT NULL AND f.comment <> '' AND f.feedback IS NOT NULL AND f.created_at IS NOT NULL
  UNION ALL
  SELECT 'user_flag', g.chat_message_id, g.comment, g.created_at, 'flag', (epoch_us(g.created_at) - s.r0) // {WEEK_MICROS} + 1
  FROM fact_chat_manualflag g, sched s
  WHERE g.comment IS NOT NULL AND g.comment <> '' AND g.created_at IS NOT NULL
),
conf AS (
  SELECT e.*, m.created_at AS msg_time, m.text_content, m.chat_id,
         CASE WHEN e.source_type = 'message_feedback' THEN u.user_id ELSE c.user_id END AS user_id
  FROM ev e JOIN fact_chat_msg m ON m.id = e.chat_message_id JOIN fact_chat c ON c.id = m.chat_id
  LEFT JOIN dim_users u ON u.user_id = c.user_id
),
firsts AS (
  SELECT source_type, chat_message_id, comment, user_id, min(j) AS first_j FROM conf
  GROUP BY source_type, chat_message_id, comment, user_id
),
key_first AS (
  SELECT user_id, chat_message_id, comment, min(first_j) AS key_j FROM firsts WHERE user_id IS NOT NULL
  GROUP BY user_id, chat_message_id, comment
),
appends AS (
  SELECT f.source_type, f.chat_message_id, f.comment, f.first_j AS run
  FROM firsts f JOIN key_first k ON k.user_id = f.user_id AND k.chat_message_id = f.chat_message_id
    AND k.comment = f.comment AND k.key_j = f.first_j
  UNION ALL
  SELECT f.source_type, f.chat_message_id, f.comment, unnest(range(f.first_j, s.last_j + 1)) AS run
  FROM firsts f, sched s WHERE f.user_id IS NULL
),
w AS (
  SELECT a.run, c.source_type, c.chat_message_id, c.comment AS user_comment, any_value(c.user_id) AS user_id,
         any_value(c.chat_id) AS chat_id, any_value(c.msg_time) AS msg_time, any_value(c.text_content) AS system_message,
         arg_max(c.feedback, (c.created_at, c.feedback)) AS user_feedback_type
  FROM appends a JOIN conf c ON c.source_type = a.source_type AND c.chat_message_id = a.chat_message_id
    AND c.comment = a.comment AND c.j <= a.run
  GROUP BY a.run, c.source_type, c.chat_message_id, c.comment
)
SELECT w.user_id, w.chat_id, w.chat_message_id AS message_id, w.msg_time AS "timestamp", w.user_comment, w.system_message,
       w.source_type, w.user_feedback_type, CAST({score} AS BIGINT) AS sentiment_score, {stype} AS sentiment_type,
       {aspect} AS aspect, make_timestamptz(s.r0 + w.run * {WEEK_MICROS}) AS llm_timestamp
FROM w, sched s"""


def run_schedule(ratings: DataFrame, flags: DataFrame, offset: int = MONDAY_13H_OFFSET, period: int = WEEK_MICROS) -> tuple[int, int]:
    """(first run time in epoch microseconds, index of the last run).

    The first run is the last scheduled time at or before the earliest
    event; the last is the first scheduled time after the latest event.
    Only two scalars reach the driver.
    """
    times = ratings.select("created_at").unionByName(flags.select("created_at"))
    lo, hi = times.agg(F.min(F.unix_micros("created_at")), F.max(F.unix_micros("created_at"))).first()
    if lo is None:
        return 0, -1
    first = (lo - offset) // period * period + offset
    last_index = (hi - first) // period + 1
    return first, last_index


def replay_rows(tables: Tables, first_run: int, last_index: int, period: int = WEEK_MICROS) -> DataFrame:
    """Every row the weekly job would have appended, with ``run`` (index) and ``llm_timestamp``."""
    run_of = ((F.unix_micros("created_at") - F.lit(first_run)) / F.lit(period)).cast("long") + F.lit(1)
    ratings = (
        unify.commented_ratings(tables.ratings)
        .where(F.col("chat_message_id").isNotNull() & F.col("created_at").isNotNull())
        .withColumn("j", run_of)
        .groupBy("chat_message_id", "comment", "j")
        .agg(F.max(unify.newest_event_order()).alias("ev"))
        .select("chat_message_id", "comment", "j", "ev", F.col("ev.feedback").alias("feedback"), F.lit("message_feedback").alias("source_type"))
    )
    flags = (
        unify.commented_flags(tables.flags)
        .where(F.col("chat_message_id").isNotNull() & F.col("created_at").isNotNull())
        .withColumn("j", run_of)
        .groupBy("chat_message_id", "comment", "j")
        .agg(F.max(F.struct(F.col("created_at"), F.lit("flag").alias("feedback"))).alias("ev"))
        .select("chat_message_id", "comment", "j", "ev", F.lit("flag").alias("feedback"), F.lit("user_flag").alias("source_type"))
    )
    rows = unify.conform_events(ratings.unionByName(flags), tables, extra=("j", "ev"))

    # Keys with a user id: appended once, at the key's first run.
    keyed = rows.where(F.col("user_id").isNotNull())
    first_of_key = F.min("j").over(Window.partitionBy("user_id", "message_id", "user_comment"))
    once = keyed.withColumn("first_j", first_of_key).where(F.col("j") == F.col("first_j")).withColumn("run", F.col("j"))

    # Null-user keys: appended every run from the first on, newest event so far.
    w = Window.partitionBy("source_type", "message_id", "user_comment").orderBy("j")
    nulls = (
        rows.where(F.col("user_id").isNull())
        .withColumn("best", F.max("ev").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("until", F.coalesce(F.lead("j").over(w) - F.lit(1), F.lit(last_index)))
        .withColumn("user_feedback_type", F.col("best.feedback"))
        .withColumn("run", F.explode(F.sequence(F.col("j"), F.col("until"))))
    )
    cols = [*CARRIED_COLUMNS, "run"]
    appended = once.select(*cols).unionByName(nulls.select(*cols))
    labelled = with_keyword_labels(appended)
    return labelled.withColumn("llm_timestamp", F.timestamp_micros(F.lit(first_run) + F.col("run") * F.lit(period)))


def replay_into(tables: Tables, output_path: str) -> DataFrame:
    """Replay the weekly job into ``output_path``, one folder a run, going on where an earlier replay stopped.

    All runs are computed in one job; their folders are then moved into place in
    order, each in one step. A folder's name tells the run's time and a digest of
    its rows. So a restart keeps the runs that are there and appends the rest. If
    events were loaded since, the runs from the first changed one on are set
    aside (below ``<output_path>.replaced``) and appended anew.
    """
    spark = tables.spark
    rows = replay_rows(tables, *run_schedule(tables.ratings, tables.flags)).select(*OUTPUT_COLUMNS, "run")
    staged = scratch_path(spark, "replay-rows")
    rows.hint("rebalance", "run").write.partitionBy("run").parquet(staged)
    digest = F.sum(F.xxhash64(*OUTPUT_COLUMNS).cast("decimal(38,0)")) % 10**18
    # One row per week of history.
    runs = spark.read.schema(rows.schema).parquet(staged).groupBy("run").agg(F.first(F.unix_seconds("llm_timestamp")).alias("at"), F.count("*").alias("n"), digest.alias("digest")).orderBy("run").collect()
    wanted = {f"at-{r['at']:012d}-{r['n']}-{abs(r['digest'])}": r["run"] for r in runs}
    there = sinks.subfolders(spark, output_path)
    kept = 0
    while kept < min(len(there), len(wanted)) and there[kept] == list(wanted)[kept]:
        kept += 1
    aside = f"{output_path.rstrip('/')}.replaced/{uuid.uuid4().hex[:12]}"
    for name in reversed(there[kept:]):
        sinks.move_folder(spark, f"{output_path}/{name}", f"{aside}/{name}")
    for name in list(wanted)[kept:]:
        sinks.move_folder(spark, f"{staged}/run={wanted[name]}", f"{output_path}/{name}")
    if not wanted:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(*[f"{output_path}/{name}" for name in wanted])


def replay_weekly_scoring(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Rebuild the output table from nothing, as if the weekly job had run every Monday."""
    if output_path is None:
        output_path = scratch_path(spark, "replay-weekly") + "/output"
    return replay_into(Tables(spark, tables_dir), output_path)


REPLAY_WEEKLY_SCORING_SQL = _replay_sql()
