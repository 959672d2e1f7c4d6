"""Volume, coverage and cost views of the feedback.

Who leaves feedback, on which activities and messages, how fast, in which
language, and how much classifier work the next run will need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.calendar import seconds_between, utc_date
from feedlens.functions.text import is_nonempty, text_or_empty
from feedlens.functions.words import comment_words, language_of, language_vocabulary
from feedlens.operators import unify
from feedlens.operators.incremental import unscored
from feedlens.plans.model import with_unified
from feedlens.schemas import FLAG_SOURCE, RATING_SOURCE
from feedlens.sources.tables import Tables

USER_FEEDBACK_COUNTS_SQL = with_unified(
    """SELECT f.user_id, u.user_type_name, count(*) AS "rows",
       count(*) FILTER (WHERE f.source_type = 'message_feedback') AS ratings, count(*) FILTER (WHERE f.source_type = 'user_flag') AS flags,
       count(*) FILTER (WHERE f.source_type = 'message_feedback' AND f.user_feedback_type = 'negative') AS negative,
       count(DISTINCT f.message_id) AS messages, min(f."timestamp") AS first_message, max(f."timestamp") AS last_message
FROM unified_feedback f LEFT JOIN dim_users u ON u.user_id = f.user_id
GROUP BY f.user_id, u.user_type_name"""
)

REPEAT_COMPLAINERS_SQL = with_unified(
    """SELECT user_id, count(DISTINCT message_id) AS flagged_messages, count(*) AS flags, count(DISTINCT chat_id) AS chats
FROM unified_feedback WHERE source_type = 'user_flag' AND user_id IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT message_id) >= 3"""
)

_CHAT_OF = "LEFT JOIN fact_chat c ON c.id = f.chat_id"

FEEDBACK_COVERAGE_BY_ACTIVITY_SQL = with_unified(
    """SELECT c.activity_id, count(*) AS messages,
       count(*) FILTER (WHERE r.message_id IS NOT NULL) AS rated, count(*) FILTER (WHERE g.message_id IS NOT NULL) AS flagged,
       count(*) FILTER (WHERE r.message_id IS NOT NULL OR g.message_id IS NOT NULL) AS either,
       count(*) FILTER (WHERE r.message_id IS NOT NULL OR g.message_id IS NOT NULL) / count(*) AS coverage
FROM fact_chat_msg m JOIN fact_chat c ON c.id = m.chat_id
LEFT JOIN (SELECT DISTINCT message_id FROM unified_feedback WHERE source_type = 'message_feedback') r ON r.message_id = m.id
LEFT JOIN (SELECT DISTINCT message_id FROM unified_feedback WHERE source_type = 'user_flag') g ON g.message_id = m.id
GROUP BY c.activity_id"""
)

FEEDBACK_TYPE_MIX_BY_ACTIVITY_SQL = with_unified(
    f"""SELECT c.activity_id, count(*) AS "rows",
       count(*) FILTER (WHERE f.source_type = 'message_feedback' AND f.user_feedback_type = 'positive') AS positive,
       count(*) FILTER (WHERE f.source_type = 'message_feedback' AND f.user_feedback_type = 'negative') AS negative,
       count(*) FILTER (WHERE f.source_type = 'message_feedback' AND f.user_feedback_type IS DISTINCT FROM 'positive'
                AND f.user_feedback_type IS DISTINCT FROM 'negative') AS other_ratings,
       count(*) FILTER (WHERE f.source_type = 'user_flag') AS flags
FROM unified_feedback f {_CHAT_OF} GROUP BY c.activity_id"""
)

TOP_FLAGGED_MESSAGES_SQL = with_unified(
    """SELECT CAST(row_number() OVER (ORDER BY flags DESC, message_id) AS INTEGER) AS "rank", * FROM (
  SELECT message_id, any_value(chat_id) AS chat_id, any_value(system_message) AS system_message,
         count(*) AS flags, count(DISTINCT user_id) AS users
  FROM unified_feedback WHERE source_type = 'user_flag' GROUP BY message_id
  ORDER BY flags DESC, message_id LIMIT 20) AS top"""
)

MOST_COMMON_COMMENTS_SQL = with_unified(
    """SELECT CAST(row_number() OVER (ORDER BY "rows" DESC, user_comment) AS INTEGER) AS "rank", * FROM (
  SELECT user_comment, count(*) AS "rows", count(*) FILTER (WHERE source_type = 'message_feedback') AS ratings,
         count(*) FILTER (WHERE source_type = 'user_flag') AS flags
  FROM unified_feedback GROUP BY user_comment ORDER BY "rows" DESC, user_comment LIMIT 20) AS top"""
)

FEEDBACK_VOLUME_DAILY_SQL = """
WITH ev AS (
  SELECT created_at, feedback, comment, 'rating' AS kind FROM fact_chat_msg_feedback
  UNION ALL SELECT created_at, NULL, comment, 'flag' FROM fact_chat_manualflag
)
SELECT CAST(created_at AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'rating' AND feedback = 'positive') AS positive,
       count(*) FILTER (WHERE kind = 'rating' AND feedback = 'negative') AS negative,
       count(*) FILTER (WHERE kind = 'rating' AND (feedback IS NULL OR feedback NOT IN ('positive', 'negative'))) AS other_ratings,
       count(*) FILTER (WHERE kind = 'flag') AS flags,
       count(*) FILTER (WHERE comment IS NOT NULL AND comment <> '') AS commented
FROM ev GROUP BY 1"""

SCORING_COST_ESTIMATE_SQL = with_unified(
    """SELECT source_type, count(*) AS "rows",
       count(DISTINCT (coalesce(system_message, ''), coalesce(user_comment, ''))) AS distinct_pairs,
       CAST(sum(coalesce(length(system_message), 0) + coalesce(length(user_comment), 0)) AS BIGINT) AS chars,
       max(coalesce(length(system_message), 0) + coalesce(length(user_comment), 0)) AS max_chars
FROM unified_feedback s
WHERE NOT EXISTS (SELECT 1 FROM feedback_sentiment_output o
                  WHERE o.user_id = s.user_id AND o.message_id = s.message_id AND o.user_comment = s.user_comment)
GROUP BY source_type"""
)


def _with_chat_activity(df: DataFrame, tables: Tables) -> DataFrame:
    chats = tables.chats.select(F.col("id").alias("c_id"), F.col("activity_id"))
    return df.join(chats, df["chat_id"] == chats["c_id"], "left").drop("c_id")


def user_feedback_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feedback volume per user, to expose shared and test accounts."""
    t = Tables(spark, tables_dir)
    df = unify.unified_feedback(t)
    is_rating = F.col("source_type") == RATING_SOURCE
    counts = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_rating).alias("ratings"),
        F.count_if(F.col("source_type") == FLAG_SOURCE).alias("flags"),
        F.count_if(is_rating & (F.col("user_feedback_type") == "negative")).alias("negative"),
        F.count_distinct("message_id").alias("messages"),
        F.min("timestamp").alias("first_message"),
        F.max("timestamp").alias("last_message"),
    )
    users = t.users.select(F.col("user_id").alias("u_user_id"), "user_type_name")
    return counts.join(users, counts["user_id"] == users["u_user_id"], "left").select(
        "user_id", "user_type_name", "rows", "ratings", "flags", "negative", "messages", "first_message", "last_message"
    )


def repeat_complainers(spark: SparkSession, tables_dir: str, m: int = 3) -> DataFrame:
    """Users who flagged at least ``m`` different bot messages."""
    flags = unify.flag_feedback_rows(Tables(spark, tables_dir)).where(F.col("user_id").isNotNull())
    return (
        flags.groupBy("user_id")
        .agg(
            F.count_distinct("message_id").alias("flagged_messages"),
            F.count(F.lit(1)).alias("flags"),
            F.count_distinct("chat_id").alias("chats"),
        )
        .where(F.col("flagged_messages") >= m)
    )


def feedback_coverage_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity, how many bot messages drew any usable rating or flag."""
    t = Tables(spark, tables_dir)
    unified = unify.unified_feedback(t)
    per_message = unified.groupBy(F.col("message_id").alias("u_message_id")).agg(
        F.max(F.col("source_type") == RATING_SOURCE).alias("rated"),
        F.max(F.col("source_type") == FLAG_SOURCE).alias("flagged"),
    )
    msg = t.messages.select("id", "chat_id")
    chats = t.chats.select(F.col("id").alias("c_id"), "activity_id")
    df = msg.join(chats, msg["chat_id"] == chats["c_id"], "inner").join(
        per_message, msg["id"] == per_message["u_message_id"], "left"
    )
    rated = F.coalesce(F.col("rated"), F.lit(False))
    flagged = F.coalesce(F.col("flagged"), F.lit(False))
    return df.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(rated).alias("rated"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(rated | flagged).alias("either"),
        (F.count_if(rated | flagged) / F.count(F.lit(1))).alias("coverage"),
    )


def feedback_type_mix_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity id, positive, negative and other ratings and flags."""
    t = Tables(spark, tables_dir)
    df = _with_chat_activity(unify.unified_feedback(t), t)
    is_rating = F.col("source_type") == RATING_SOURCE
    kind = F.col("user_feedback_type")
    return df.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_rating & (kind == "positive")).alias("positive"),
        F.count_if(is_rating & (kind == "negative")).alias("negative"),
        F.count_if(is_rating & ~F.coalesce(kind.isin("positive", "negative"), F.lit(False))).alias("other_ratings"),
        F.count_if(F.col("source_type") == FLAG_SOURCE).alias("flags"),
    )


def distinct_commenters_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users with usable feedback per activity (HyperLogLog++).

    ``rsd`` 0.01 keeps the estimate within 5% of the exact count with far
    more than 95% probability, at a few kilobytes of state per group.
    """
    t = Tables(spark, tables_dir)
    df = _with_chat_activity(unify.unified_feedback(t).where(F.col("user_id").isNotNull()), t)
    return df.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("user_id", rsd).alias("users")
    )


def top_flagged_messages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` bot messages flagged under the most distinct comments."""
    flags = unify.flag_feedback_rows(Tables(spark, tables_dir))
    per_message = flags.groupBy("message_id").agg(
        F.first("chat_id").alias("chat_id"),
        F.first("system_message").alias("system_message"),
        F.count(F.lit(1)).alias("flags"),
        F.count_distinct("user_id").alias("users"),
    )
    # orderBy + limit runs as a distributed top-k; only k rows reach the rank window.
    top = per_message.orderBy(F.desc("flags"), F.asc("message_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("flags"), F.asc("message_id"))).cast("int")
    return top.select(rank.alias("rank"), "message_id", "chat_id", "system_message", "flags", "users")


def most_common_comments(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent comment texts, exactly as stored."""
    t = Tables(spark, tables_dir)
    df = unify.unified_feedback(t)
    per_comment = df.groupBy("user_comment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("source_type") == RATING_SOURCE).alias("ratings"),
        F.count_if(F.col("source_type") == FLAG_SOURCE).alias("flags"),
    )
    top = per_comment.orderBy(F.desc("rows"), F.asc("user_comment")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("user_comment"))).cast("int")
    return top.select(rank.alias("rank"), "user_comment", "rows", "ratings", "flags")


def daily_volume(ratings: DataFrame, flags: DataFrame) -> DataFrame:
    """Per UTC day of the event: ratings by value, flags, and commented events."""
    ev = ratings.select("created_at", "comment", "feedback", F.lit(True).alias("is_rating")).unionByName(
        flags.select("created_at", "comment", F.lit(None).cast("string").alias("feedback"), F.lit(False).alias("is_rating"))
    )
    fb = F.col("feedback")
    return ev.groupBy(utc_date(F.col("created_at")).alias("day")).agg(
        F.count_if(F.col("is_rating") & (fb == "positive")).alias("positive"),
        F.count_if(F.col("is_rating") & (fb == "negative")).alias("negative"),
        F.count_if(F.col("is_rating") & ~F.coalesce(fb.isin("positive", "negative"), F.lit(False))).alias("other_ratings"),
        F.count_if(~F.col("is_rating")).alias("flags"),
        F.count_if(is_nonempty("comment")).alias("commented"),
    )


def feedback_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of raw rating and flag events, by rating value."""
    t = Tables(spark, tables_dir)
    return daily_volume(t.ratings, t.flags)


def feedback_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of the delay from message to feedback, per source.

    ``percentile_approx`` with ``accuracy`` 10000 keeps the rank error
    below 0.01% of the events, well inside the 1% asked for.
    """
    t = Tables(spark, tables_dir)
    ev = t.ratings.select(F.lit("rating").alias("source"), "chat_message_id", "created_at").unionByName(
        t.flags.select(F.lit("flag").alias("source"), "chat_message_id", "created_at")
    )
    msg = t.messages.select(F.col("id").alias("m_id"), F.col("created_at").alias("m_created_at"))
    df = (
        ev.join(msg, ev["chat_message_id"] == msg["m_id"], "inner")
        .where(F.col("created_at").isNotNull() & F.col("m_created_at").isNotNull())
        .withColumn("delay", seconds_between(F.col("created_at"), F.col("m_created_at")))
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("source").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "source", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def scoring_latency_by_run(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per scoring run of the output table: how long its rows waited since their message.

    A run is one ``llm_timestamp``. ``rows`` counts every stored row of the
    run and ``timed_rows`` those with a message time; the wait of a timed
    row is run time minus message time, in hours. ``p50_hours`` and
    ``p90_hours`` come from ``percentile_approx`` (rank error below 0.01% of
    the run's rows at ``accuracy`` 10000), so a run holding most of the
    table is summarised in bounded memory. ``over_week`` counts rows that
    waited longer than one weekly cycle, the feedback a weekly schedule
    delivers late.
    """
    out = Tables(spark, tables_dir).output.select("timestamp", "llm_timestamp")
    hours = seconds_between(F.col("llm_timestamp"), F.col("timestamp")) / F.lit(3600.0)
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (
        out.where(F.col("llm_timestamp").isNotNull())
        .groupBy(F.col("llm_timestamp").alias("run"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("timestamp").alias("timed_rows"),
            F.min(hours).alias("min_hours"),
            q.alias("q"),
            F.max(hours).alias("max_hours"),
            F.count_if(hours > F.lit(7 * 24.0)).alias("over_week"),
        )
        .select("run", "rows", "timed_rows", "min_hours", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"), "max_hours", "over_week")
    )


def scoring_cost_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct text pairs and characters waiting for the next weekly run, per source."""
    t = Tables(spark, tables_dir)
    rows = unscored(unify.unified_feedback(t), t.output, null_safe=False)
    length = F.coalesce(F.length("system_message"), F.lit(0)) + F.coalesce(F.length("user_comment"), F.lit(0))
    return rows.groupBy("source_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(text_or_empty("system_message"), text_or_empty("user_comment")).alias("distinct_pairs"),
        F.sum(length).cast("long").alias("chars"),
        F.max(length).cast("long").alias("max_chars"),
    )


UNSCORED_BACKLOG_BY_WEEK_SQL = with_unified(
    """SELECT date_trunc('week', "timestamp") AS week, source_type, count(*) AS "rows",
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_rows
FROM unified_feedback s
WHERE NOT EXISTS (SELECT 1 FROM feedback_sentiment_output o
                  WHERE o.user_id IS NOT DISTINCT FROM s.user_id AND o.message_id IS NOT DISTINCT FROM s.message_id
                    AND o.user_comment IS NOT DISTINCT FROM s.user_comment)
GROUP BY 1, 2"""
)


def unscored_backlog_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified rows not yet scored (nulls equal), per week of the rated message and source.

    Old weeks in this list are feedback that the weekly job keeps missing,
    for example because every classifier attempt for it failed.
    """
    from feedlens.functions.calendar import utc_week_start

    t = Tables(spark, tables_dir)
    rows = unscored(unify.unified_feedback(t), t.output, null_safe=True)
    return rows.groupBy(utc_week_start(F.col("timestamp")).alias("week"), "source_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("user_id").isNull()).alias("null_user_rows")
    )


def comment_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of unified feedback comments per language, by the words of ``language_words`` they hold.

    Detection runs once per distinct comment and is joined back by counts,
    so repeated canned comments cost one evaluation.
    """
    t = Tables(spark, tables_dir)
    df = unify.unified_feedback(t)
    per_comment = df.groupBy("source_type", "user_comment").agg(F.count(F.lit(1)).alias("n"))
    language = language_of("words", language_vocabulary(t.read("language_words")))
    langs = per_comment.withColumn("words", comment_words("user_comment")).withColumn("language", language)
    counts = langs.groupBy("language").agg(
        F.sum("n").cast("long").alias("comments"),
        F.sum(F.when(F.col("source_type") == RATING_SOURCE, F.col("n")).otherwise(0)).cast("long").alias("ratings"),
        F.sum(F.when(F.col("source_type") == FLAG_SOURCE, F.col("n")).otherwise(0)).cast("long").alias("flags"),
        F.count(F.lit(1)).alias("distinct_comments"),
    )
    total = Window.partitionBy()
    return counts.withColumn("share", F.col("comments") / F.sum("comments").over(total))
