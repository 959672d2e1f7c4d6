"""Reports over the scored feedback, the tables behind the dashboard.

Every report first reduces the output table to one row per feedback key,
keeping the most recently scored row (``compact_output``), so rescored or
re-appended keys count once. Groups keep stored values as they are: case
variants and out-of-domain labels are their own groups and null is a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.calendar import utc_day_number, utc_week_start
from feedlens.operators.dedup import compact_output
from feedlens.sources.tables import Tables

COMPACT_OUTPUT_CTE = """scored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY user_id, message_id, user_comment
             ORDER BY llm_timestamp DESC NULLS LAST, source_type DESC NULLS LAST, user_id DESC NULLS LAST,
                      chat_id DESC NULLS LAST, message_id DESC NULLS LAST, "timestamp" DESC NULLS LAST,
                      user_comment DESC NULLS LAST, system_message DESC NULLS LAST,
                      user_feedback_type DESC NULLS LAST, sentiment_score DESC NULLS LAST,
                      sentiment_type DESC NULLS LAST, aspect DESC NULLS LAST) AS rn
    FROM feedback_sentiment_output) AS ranked
  WHERE rn = 1
)"""

COMPACT_SENTIMENT_OUTPUT_SQL = "WITH " + COMPACT_OUTPUT_CTE + "\nSELECT * FROM scored"

ASPECT_SENTIMENT_REPORT_SQL = "WITH " + COMPACT_OUTPUT_CTE + """
SELECT aspect, count(*) AS "rows", count(*) FILTER (WHERE sentiment_score < 0) AS negative_rows,
       CAST(coalesce(sum(sentiment_score), 0) AS BIGINT) AS score_sum, avg(sentiment_score) AS mean_score
FROM scored GROUP BY aspect"""

SENTIMENT_BY_SOURCE_TYPE_SQL = "WITH " + COMPACT_OUTPUT_CTE + """
SELECT source_type, sentiment_type, count(*) AS "rows",
       count(*) / sum(count(*)) OVER (PARTITION BY source_type) AS share,
       avg(sentiment_score) AS mean_score
FROM scored GROUP BY source_type, sentiment_type"""

SENTIMENT_BY_ACTIVITY_SQL = "WITH " + COMPACT_OUTPUT_CTE + """
SELECT a.id AS activity_id, a.name AS activity_name, count(*) AS "rows",
       count(*) FILTER (WHERE s.sentiment_type = 'complaint') AS complaints,
       count(*) FILTER (WHERE s.sentiment_type = 'complaint') / count(*) AS complaint_share,
       avg(s.sentiment_score) AS mean_score
FROM scored s LEFT JOIN fact_chat c ON c.id = s.chat_id LEFT JOIN fact_chat_activity a ON a.id = c.activity_id
GROUP BY a.id, a.name"""

SENTIMENT_BY_USER_TYPE_SQL = "WITH " + COMPACT_OUTPUT_CTE + """
SELECT u.user_type_name AS user_type_name, count(*) AS "rows", count(DISTINCT s.user_id) AS users,
       count(*) FILTER (WHERE s.sentiment_type = 'complaint') AS complaints, avg(s.sentiment_score) AS mean_score
FROM scored s LEFT JOIN dim_users u ON u.user_id = s.user_id
GROUP BY u.user_type_name"""

WEEKLY_SENTIMENT_TREND_SQL = "WITH " + COMPACT_OUTPUT_CTE + """
SELECT date_trunc('week', "timestamp") AS week, aspect, count(*) AS "rows",
       count(*) FILTER (WHERE sentiment_score < 0) AS negative_rows, avg(sentiment_score) AS mean_score
FROM scored GROUP BY 1, 2"""

SENTIMENT_DRIFT_BY_ASPECT_SQL = "WITH " + COMPACT_OUTPUT_CTE + """,
weekly AS (
  SELECT aspect, date_trunc('week', "timestamp") AS week, avg(sentiment_score) AS mean_score
  FROM scored WHERE "timestamp" IS NOT NULL AND aspect IS NOT NULL
  GROUP BY 1, 2 HAVING count(sentiment_score) > 0
)
SELECT aspect, week, mean_score,
       lag(week) OVER (PARTITION BY aspect ORDER BY week) AS previous_week,
       lag(mean_score) OVER (PARTITION BY aspect ORDER BY week) AS previous_mean,
       mean_score - lag(mean_score) OVER (PARTITION BY aspect ORDER BY week) AS change
FROM weekly"""

ROLLING_COMPLAINT_RATE_SQL = "WITH " + COMPACT_OUTPUT_CTE + """,
daily AS (
  SELECT CAST("timestamp" AS DATE) AS day, count(*) AS "rows", count(*) FILTER (WHERE sentiment_type = 'complaint') AS complaints
  FROM scored WHERE "timestamp" IS NOT NULL GROUP BY 1
)
SELECT d.day, d."rows", d.complaints,
       (SELECT sum(e."rows") FROM daily e WHERE e.day BETWEEN d.day - 6 AND d.day) AS rows_7d,
       (SELECT sum(e.complaints) FROM daily e WHERE e.day BETWEEN d.day - 6 AND d.day) AS complaints_7d,
       (SELECT sum(e.complaints) FROM daily e WHERE e.day BETWEEN d.day - 6 AND d.day)
         / (SELECT sum(e."rows") FROM daily e WHERE e.day BETWEEN d.day - 6 AND d.day) AS rate_7d
FROM daily d"""

NEGATIVE_FEEDBACK_ALERTS_SQL = "WITH " + COMPACT_OUTPUT_CTE + """
SELECT s.user_id, s.message_id, s.user_comment, s.chat_id, s."timestamp", s.system_message, s.source_type,
       s.aspect, a.name AS activity_name, s.llm_timestamp
FROM scored s LEFT JOIN fact_chat c ON c.id = s.chat_id LEFT JOIN fact_chat_activity a ON a.id = c.activity_id
WHERE s.sentiment_score = -2"""


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output table reduced to one row per key, latest scoring kept."""
    return compact_output(Tables(spark, tables_dir).output)


def _mean_score() -> F.Column:
    return F.avg("sentiment_score").alias("mean_score")


def sentiment_report(scored: DataFrame, by: list) -> DataFrame:
    """Rows, negative rows, score sum and mean score per group."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sentiment_score") < 0).alias("negative_rows"),
        F.coalesce(F.sum("sentiment_score"), F.lit(0)).cast("long").alias("score_sum"),
        _mean_score(),
    )


def aspect_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which aspects users complain about most."""
    return sentiment_report(scored_rows(spark, tables_dir), ["aspect"])


def sentiment_by_source_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How ratings and flags split across sentiment types."""
    scored = scored_rows(spark, tables_dir)
    groups = scored.groupBy("source_type", "sentiment_type").agg(F.count(F.lit(1)).alias("rows"), _mean_score())
    totals = scored.groupBy(F.col("source_type").alias("t_source_type")).agg(F.count(F.lit(1)).alias("source_rows"))
    return groups.join(totals, groups["source_type"].eqNullSafe(totals["t_source_type"]), "inner").select(
        "source_type", "sentiment_type", "rows", (F.col("rows") / F.col("source_rows")).alias("share"), "mean_score"
    )


def _with_activity(scored: DataFrame, tables: Tables) -> DataFrame:
    chats = tables.chats.select(F.col("id").alias("c_id"), F.col("activity_id").alias("c_activity_id"))
    acts = tables.activities.select(F.col("id").alias("activity_id"), F.col("name").alias("activity_name"))
    return scored.join(chats, scored["chat_id"] == chats["c_id"], "left").join(
        acts, F.col("c_activity_id") == acts["activity_id"], "left"
    )


def sentiment_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints and mean sentiment per chat activity."""
    t = Tables(spark, tables_dir)
    df = _with_activity(compact_output(t.output), t)
    complaint = F.col("sentiment_type") == "complaint"
    return df.groupBy("activity_id", "activity_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(complaint).alias("complaints"),
        (F.count_if(complaint) / F.count(F.lit(1))).alias("complaint_share"),
        _mean_score(),
    )


def sentiment_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment and complaints per user type, as stored."""
    t = Tables(spark, tables_dir)
    scored = compact_output(t.output)
    users = t.users.select(F.col("user_id").alias("u_user_id"), "user_type_name")
    df = scored.join(users, scored["user_id"] == users["u_user_id"], "left")
    return df.groupBy("user_type_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("sentiment_type") == "complaint").alias("complaints"),
        _mean_score(),
    )


def weekly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, negative rows and mean score per aspect and week of the rated message."""
    scored = scored_rows(spark, tables_dir).withColumn("week", utc_week_start(F.col("timestamp")))
    return scored.groupBy("week", "aspect").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("sentiment_score") < 0).alias("negative_rows"), _mean_score()
    )


def sentiment_drift_by_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of the mean score per aspect."""
    from pyspark.sql import Window

    scored = scored_rows(spark, tables_dir).withColumn("week", utc_week_start(F.col("timestamp")))
    weekly = (
        scored.where(F.col("week").isNotNull() & F.col("aspect").isNotNull())
        .groupBy("aspect", "week")
        .agg(_mean_score(), F.count("sentiment_score").alias("scores"))
        .where(F.col("scores") > 0)
    )
    # One row per (aspect, week) after the aggregation: each window partition
    # holds one aspect's weeks, a number bounded by the calendar.
    w = Window.partitionBy("aspect").orderBy("week")
    return weekly.select(
        "aspect",
        "week",
        "mean_score",
        F.lag("week").over(w).alias("previous_week"),
        F.lag("mean_score").over(w).alias("previous_mean"),
        (F.col("mean_score") - F.lag("mean_score").over(w)).alias("change"),
    )


def rolling_complaint_rate(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Daily complaint share over a trailing window of ``days`` days, by message date.

    Each day's counts are spread to the ``days`` days whose window holds it
    and summed there, so no single-partition window over all days is needed.
    """
    scored = scored_rows(spark, tables_dir).where(F.col("timestamp").isNotNull())
    daily = scored.groupBy(utc_day_number(F.col("timestamp")).alias("d")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("sentiment_type") == "complaint").alias("complaints")
    )
    spread = (
        daily.select(F.explode(F.sequence(F.col("d"), F.col("d") + F.lit(days - 1))).alias("d"), F.col("rows").alias("r"), F.col("complaints").alias("c"))
        .groupBy("d")
        .agg(F.sum("r").alias("rows_7d"), F.sum("c").alias("complaints_7d"))
    )
    return daily.join(spread, "d", "inner").select(
        F.date_from_unix_date(F.col("d")).alias("day"),
        "rows",
        "complaints",
        F.col("rows_7d").cast("long").alias("rows_7d"),
        F.col("complaints_7d").cast("long").alias("complaints_7d"),
        (F.col("complaints_7d") / F.col("rows_7d")).alias("rate_7d"),
    )


def negative_alerts(scored: DataFrame, tables: Tables) -> DataFrame:
    df = _with_activity(scored.where(F.col("sentiment_score") == -2), tables)
    return df.select(
        "user_id", "message_id", "user_comment", "chat_id", "timestamp", "system_message", "source_type", "aspect",
        "activity_name", "llm_timestamp",
    )


def negative_feedback_alerts(spark: SparkSession, tables_dir: str, alerts_path: str | None = None) -> DataFrame:
    """Scored rows with score -2, with their activity, written to an alerts table."""
    t = Tables(spark, tables_dir)
    alerts = negative_alerts(compact_output(t.output), t)
    if alerts_path is None:
        from feedlens.session import scratch_path

        alerts_path = scratch_path(spark, "negative-alerts")
    alerts.write.mode("overwrite").parquet(alerts_path)
    return spark.read.parquet(alerts_path)


__all__ = [
    "aspect_sentiment_report",
    "sentiment_by_source_type",
    "sentiment_by_activity",
    "sentiment_by_user_type",
    "weekly_sentiment_trend",
    "sentiment_drift_by_aspect",
    "rolling_complaint_rate",
    "negative_feedback_alerts",
]
