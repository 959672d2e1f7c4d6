"""Data-quality checks on the raw events, the unified model and the output table.

They surface what the jobs silently lose or duplicate: events whose message
or chat is missing, replayed events, failed lookups, late events that a
cursor on message time would miss, keys shared by ratings and flags,
re-appended null-user keys, stale or invalid output rows and texts labelled
inconsistently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.calendar import whole_seconds_between
from feedlens.functions.normalize import normalize_comment
from feedlens.functions.text import has_visible_text, is_whitespace_only
from feedlens.operators import unify
from feedlens.operators.dedup import compact_output
from feedlens.operators.incremental import absent, key_match
from feedlens.plans.model import with_unified
from feedlens.plans.reports import COMPACT_OUTPUT_CTE
from feedlens.schemas import ASPECTS, FEEDBACK_KEY, FLAG_SOURCE, OUTPUT_COLUMNS, RATING_SOURCE, SENTIMENT_TYPES, SOURCED_KEY
from feedlens.sources.export import load_feedback_export
from feedlens.sources.tables import Tables

_TYPES_SQL = ", ".join(f"'{v}'" for v in SENTIMENT_TYPES)
_ASPECTS_SQL = ", ".join(f"'{v}'" for v in ASPECTS)

EVENTS_CTE = """events AS (
  SELECT 'rating' AS source, chat_message_id, comment, created_at, feedback FROM fact_chat_msg_feedback
  UNION ALL
  SELECT 'flag' AS source, chat_message_id, comment, created_at, CAST(NULL AS VARCHAR) AS feedback FROM fact_chat_manualflag
)"""

ORPHAN_FEEDBACK_EVENTS_SQL = "WITH " + EVENTS_CTE + """
SELECT e.source, e.chat_message_id, e.comment, e.created_at,
       CASE WHEN m.id IS NULL THEN 'no_message' ELSE 'no_chat' END AS reason
FROM events e LEFT JOIN fact_chat_msg m ON m.id = e.chat_message_id LEFT JOIN fact_chat c ON c.id = m.chat_id
WHERE c.id IS NULL"""

REPEATED_FEEDBACK_EVENTS_SQL = "WITH " + EVENTS_CTE + """
SELECT source, chat_message_id, comment, created_at, feedback, count(*) AS copies
FROM events GROUP BY ALL HAVING count(*) >= 2"""

LOOKUP_MISS_RATES_SQL = with_unified(
    """SELECT source_type, count(*) AS "rows",
       count(*) FILTER (WHERE user_id IS NULL) AS null_user, count(*) FILTER (WHERE user_type_name IS NULL) AS null_user_type,
       count(*) FILTER (WHERE activity_name IS NULL) AS null_activity,
       count(*) FILTER (WHERE system_message IS NULL OR NOT regexp_matches(system_message, '{visible}')) AS blank_message,
       count(*) FILTER (WHERE length(user_comment) > 0 AND NOT regexp_matches(user_comment, '{visible}')) AS blank_comment,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) AS null_user_share,
       count(*) FILTER (WHERE user_type_name IS NULL) / count(*) AS null_user_type_share,
       count(*) FILTER (WHERE activity_name IS NULL) / count(*) AS null_activity_share
FROM unified_feedback GROUP BY source_type"""
)

LATE_FEEDBACK_EVENTS_SQL = "WITH " + EVENTS_CTE + """,
lagged AS (
  SELECT e.source, e.chat_message_id, e.comment, e.created_at AS event_time, m.created_at AS message_time,
         CAST(trunc((epoch_us(e.created_at) - epoch_us(m.created_at)) / 1000000.0) AS BIGINT) AS lag_seconds
  FROM events e JOIN fact_chat_msg m ON m.id = e.chat_message_id
  WHERE e.created_at IS NOT NULL AND m.created_at IS NOT NULL
)
SELECT *, CASE WHEN lag_seconds < 0 THEN 'early' ELSE 'late' END AS kind
FROM lagged WHERE lag_seconds > 7 * 86400 OR lag_seconds < 0"""

MESSAGE_USER_MISMATCH_SQL = """
SELECT m.id AS message_id, m.chat_id, c.user_id AS chat_user_id, m.user_id AS message_user_id,
       uc.user_type_name AS chat_user_type, um.user_type_name AS message_user_type
FROM fact_chat_msg m JOIN fact_chat c ON c.id = m.chat_id
LEFT JOIN dim_users uc ON uc.user_id = c.user_id LEFT JOIN dim_users um ON um.user_id = m.user_id
WHERE m.user_id IS DISTINCT FROM c.user_id"""

NULL_USER_REAPPENDS_SQL = """
SELECT message_id, user_comment, count(*) AS appends, min(llm_timestamp) AS first_scored,
       max(llm_timestamp) AS last_scored,
       count(DISTINCT (sentiment_score, sentiment_type, aspect)) AS labels
FROM feedback_sentiment_output WHERE user_id IS NULL
GROUP BY message_id, user_comment HAVING count(*) >= 2"""

STALE_OUTPUT_KEYS_SQL = with_unified(
    """SELECT o.* FROM feedback_sentiment_output o
WHERE NOT EXISTS (SELECT 1 FROM unified_feedback s
                  WHERE s.source_type IS NOT DISTINCT FROM o.source_type AND s.user_id IS NOT DISTINCT FROM o.user_id
                    AND s.message_id IS NOT DISTINCT FROM o.message_id AND s.user_comment IS NOT DISTINCT FROM o.user_comment)"""
)

RATING_FLIPS_SQL = """
SELECT chat_message_id, comment, count(*) AS ratings, count(DISTINCT feedback) AS "values",
       arg_max(feedback, (created_at IS NOT NULL, created_at, feedback)) AS final_feedback
FROM fact_chat_msg_feedback
WHERE comment IS NOT NULL AND comment <> '' AND feedback IS NOT NULL
GROUP BY chat_message_id, comment HAVING count(DISTINCT feedback) >= 2"""

SAME_INSTANT_TIES_SQL = """
WITH q AS (
  SELECT 'rating' AS source, chat_message_id, comment, created_at, feedback FROM fact_chat_msg_feedback
  WHERE comment IS NOT NULL AND comment <> '' AND feedback IS NOT NULL
  UNION ALL
  SELECT 'flag', chat_message_id, comment, created_at, NULL FROM fact_chat_manualflag
  WHERE comment IS NOT NULL AND comment <> ''
), latest AS (
  SELECT source, chat_message_id, comment, max(created_at) AS latest FROM q GROUP BY ALL
)
SELECT l.source, l.chat_message_id, l.comment, l.latest, count(*) AS tied,
       CASE WHEN l.source = 'flag' THEN 1 ELSE count(DISTINCT q.feedback) END AS distinct_values,
       max(q.feedback) AS winner
FROM latest l JOIN q ON q.source = l.source AND q.chat_message_id IS NOT DISTINCT FROM l.chat_message_id
  AND q.comment IS NOT DISTINCT FROM l.comment AND q.created_at = l.latest
GROUP BY l.source, l.chat_message_id, l.comment, l.latest HAVING count(*) >= 2"""

INVALID_OUTPUT_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN sentiment_score IS NULL THEN 'score_null'
                 WHEN sentiment_score NOT BETWEEN -2 AND 2 THEN 'score_range'
                 WHEN sentiment_type IS NULL OR sentiment_type NOT IN ({_TYPES_SQL}) THEN 'type'
                 WHEN aspect IS NULL OR aspect NOT IN ({_ASPECTS_SQL}) THEN 'aspect' END AS reason
  FROM feedback_sentiment_output) AS judged
WHERE reason IS NOT NULL"""

DUPLICATE_FEEDBACK_KEYS_SQL = with_unified(
    """SELECT user_id, message_id, user_comment,
       max(CASE WHEN source_type = 'message_feedback' THEN user_feedback_type END) AS rating_type
FROM unified_feedback GROUP BY user_id, message_id, user_comment
HAVING count(*) FILTER (WHERE source_type = 'message_feedback') > 0 AND count(*) FILTER (WHERE source_type = 'user_flag') > 0"""
)

LABEL_CONSISTENCY_SAME_TEXT_SQL = "WITH " + COMPACT_OUTPUT_CTE + """
SELECT system_message, user_comment, count(*) AS "rows",
       count(DISTINCT (sentiment_score, sentiment_type, aspect)) AS labelings,
       min(sentiment_score) AS min_score, max(sentiment_score) AS max_score
FROM scored GROUP BY system_message, user_comment
HAVING count(DISTINCT (sentiment_score, sentiment_type, aspect)) > 1"""

COMMENT_VARIANT_GROUPS_SQL = with_unified(
    """SELECT normalized_comment, count(DISTINCT user_comment) AS variants, count(*) AS "rows"
FROM (SELECT user_comment,
             trim(regexp_replace(lower(nfc_normalize(user_comment)),
                  '[\\t\\n\\x{0b}\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+',
                  ' ', 'g'), ' ') AS normalized_comment
      FROM unified_feedback) AS n
WHERE normalized_comment <> ''
GROUP BY normalized_comment HAVING count(DISTINCT user_comment) > 1"""
)


def _export_model_diff_sql() -> str:
    from feedlens.plans.model import SQL_WS_CLASS
    from feedlens.sources.export import load_export_cte

    same = " AND ".join(
        f"e.{c} IS NOT DISTINCT FROM m.{c}"
        for c in ['"timestamp"', "system_message", "activity_name", "user_type_name", "chat_id", "user_feedback_type"]
    )
    key = " AND ".join(f"e.{k} IS NOT DISTINCT FROM m.{k}" for k in SOURCED_KEY)
    return with_unified(
        f"""SELECT e.source_type, e.user_id, e.message_id, e.user_comment,
       CASE WHEN bool_or(m.message_id IS NOT NULL) THEN 'both' ELSE 'export_only' END AS side,
       count(*) AS export_rows,
       CASE WHEN bool_or(m.message_id IS NOT NULL) THEN bool_and({same}) END AS same_values
FROM exported e LEFT JOIN unified_feedback m ON {key}
GROUP BY e.source_type, e.user_id, e.message_id, e.user_comment
UNION ALL
SELECT m.source_type, m.user_id, m.message_id, m.user_comment, 'model_only', 0, NULL
FROM unified_feedback m WHERE NOT EXISTS (SELECT 1 FROM exported e WHERE {key})""",
        load_export_cte(SQL_WS_CLASS) + ",\nexported AS (SELECT * FROM typed_export WHERE parse_ok)",
    )


EXPORT_MODEL_DIFF_SQL = _export_model_diff_sql()


def _visible_sql() -> str:
    from feedlens.plans.model import SQL_VISIBLE_CHAR

    return SQL_VISIBLE_CHAR


LOOKUP_MISS_RATES_SQL = LOOKUP_MISS_RATES_SQL.replace("{visible}", _visible_sql())


def _events(t: Tables) -> DataFrame:
    ratings = t.ratings.select(F.lit("rating").alias("source"), "chat_message_id", "comment", "created_at", "feedback")
    flags = t.flags.select(
        F.lit("flag").alias("source"), "chat_message_id", "comment", "created_at", F.lit(None).cast("string").alias("feedback")
    )
    return ratings.unionByName(flags)


def orphan_feedback_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events the unifying job loses because their message, or its chat, is missing."""
    t = Tables(spark, tables_dir)
    ev = _events(t)
    msg = t.messages.select(F.col("id").alias("m_id"), F.col("chat_id").alias("m_chat_id"))
    chat = t.chats.select(F.col("id").alias("c_id"))
    joined = ev.join(msg, ev["chat_message_id"] == msg["m_id"], "left").join(chat, F.col("m_chat_id") == chat["c_id"], "left")
    return joined.where(F.col("c_id").isNull()).select(
        "source",
        "chat_message_id",
        "comment",
        "created_at",
        F.when(F.col("m_id").isNull(), F.lit("no_message")).otherwise(F.lit("no_chat")).alias("reason"),
    )


def repeated_feedback_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events loaded more than once with identical values, with their copy count."""
    ev = _events(Tables(spark, tables_dir))
    cols = ["source", "chat_message_id", "comment", "created_at", "feedback"]
    return ev.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def lookup_miss_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the share of unified rows whose user, user type or activity lookup missed."""
    df = unify.unified_feedback(Tables(spark, tables_dir))
    n = F.count(F.lit(1))
    return df.groupBy("source_type").agg(
        n.alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("user_type_name").isNull()).alias("null_user_type"),
        F.count_if(F.col("activity_name").isNull()).alias("null_activity"),
        F.count_if(~F.coalesce(has_visible_text("system_message"), F.lit(False))).alias("blank_message"),
        F.count_if(is_whitespace_only("user_comment")).alias("blank_comment"),
        (F.count_if(F.col("user_id").isNull()) / n).alias("null_user_share"),
        (F.count_if(F.col("user_type_name").isNull()) / n).alias("null_user_type_share"),
        (F.count_if(F.col("activity_name").isNull()) / n).alias("null_activity_share"),
    )


def late_feedback_events(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Events given more than ``days`` days after their message, or before it."""
    t = Tables(spark, tables_dir)
    ev = _events(t).where(F.col("created_at").isNotNull())
    msg = t.messages.select(F.col("id").alias("m_id"), F.col("created_at").alias("message_time")).where(
        F.col("message_time").isNotNull()
    )
    joined = ev.join(msg, ev["chat_message_id"] == msg["m_id"], "inner").withColumn(
        "lag_seconds", whole_seconds_between(F.col("created_at"), F.col("message_time"))
    )
    return joined.where((F.col("lag_seconds") > days * 86400) | (F.col("lag_seconds") < 0)).select(
        "source",
        "chat_message_id",
        "comment",
        F.col("created_at").alias("event_time"),
        "message_time",
        "lag_seconds",
        F.when(F.col("lag_seconds") < 0, F.lit("early")).otherwise(F.lit("late")).alias("kind"),
    )


def message_user_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose user differs from their chat's user, with both user types."""
    t = Tables(spark, tables_dir)
    msg = t.messages.select(F.col("id").alias("message_id"), "chat_id", F.col("user_id").alias("message_user_id"))
    chat = t.chats.select(F.col("id").alias("c_id"), F.col("user_id").alias("chat_user_id"))
    uc = t.users.select(F.col("user_id").alias("uc_id"), F.col("user_type_name").alias("chat_user_type"))
    um = t.users.select(F.col("user_id").alias("um_id"), F.col("user_type_name").alias("message_user_type"))
    df = (
        msg.join(chat, msg["chat_id"] == chat["c_id"], "inner")
        .where(~F.col("message_user_id").eqNullSafe(F.col("chat_user_id")))
        .join(uc, F.col("chat_user_id") == uc["uc_id"], "left")
        .join(um, F.col("message_user_id") == um["um_id"], "left")
    )
    return df.select("message_id", "chat_id", "chat_user_id", "message_user_id", "chat_user_type", "message_user_type")


def null_user_reappends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-user output keys appended more than once: wasted classifier calls."""
    out = Tables(spark, tables_dir).output.where(F.col("user_id").isNull())
    return (
        out.groupBy("message_id", "user_comment")
        .agg(
            F.count(F.lit(1)).alias("appends"),
            F.min("llm_timestamp").alias("first_scored"),
            F.max("llm_timestamp").alias("last_scored"),
            F.count_distinct(F.struct("sentiment_score", "sentiment_type", "aspect")).alias("labels"),
        )
        .where(F.col("appends") >= 2)
    )


def stale_output_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output rows whose (source, key) no longer exists in the unified feedback."""
    t = Tables(spark, tables_dir)
    return absent(t.output.select(*OUTPUT_COLUMNS), unify.unified_feedback(t), SOURCED_KEY, null_safe=True)


def rating_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages re-rated with the same comment where the rating value changed, and the final value."""
    ratings = unify.commented_ratings(Tables(spark, tables_dir).ratings)
    return (
        ratings.groupBy("chat_message_id", "comment")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("feedback").alias("values"),
            F.max(unify.newest_event_order()).alias("w"),
        )
        .where(F.col("values") >= 2)
        .select("chat_message_id", "comment", "ratings", "values", F.col("w.feedback").alias("final_feedback"))
    )


def same_instant_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose newest events share one instant, where only the tie rule picks the winner."""
    t = Tables(spark, tables_dir)
    ratings = unify.commented_ratings(t.ratings).select(F.lit("rating").alias("source"), "chat_message_id", "comment", "created_at", "feedback")
    flags = unify.commented_flags(t.flags).select(
        F.lit("flag").alias("source"), "chat_message_id", "comment", "created_at", F.lit(None).cast("string").alias("feedback")
    )
    per_instant = (
        ratings.unionByName(flags)
        .where(F.col("created_at").isNotNull())
        .groupBy("source", "chat_message_id", "comment", "created_at")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("feedback").alias("nd"), F.max("feedback").alias("mx"))
    )
    latest = per_instant.groupBy("source", "chat_message_id", "comment").agg(
        F.max(F.struct("created_at", "n", "nd", "mx")).alias("w")
    )
    return latest.where(F.col("w.n") >= 2).select(
        "source",
        "chat_message_id",
        "comment",
        F.col("w.created_at").alias("latest"),
        F.col("w.n").alias("tied"),
        F.when(F.col("source") == "flag", F.lit(1)).otherwise(F.col("w.nd")).cast("long").alias("distinct_values"),
        F.col("w.mx").alias("winner"),
    )


def invalid_rows(out: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("sentiment_score").isNull(), F.lit("score_null"))
        .when(~F.col("sentiment_score").between(-2, 2), F.lit("score_range"))
        .when(~F.coalesce(F.col("sentiment_type").isin(SENTIMENT_TYPES), F.lit(False)), F.lit("type"))
        .when(~F.coalesce(F.col("aspect").isin(ASPECTS), F.lit(False)), F.lit("aspect"))
    )
    return out.select(*OUTPUT_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def invalid_output_rows(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Output rows whose labels break the score range or vocabularies, written to a quarantine table."""
    bad = invalid_rows(Tables(spark, tables_dir).output)
    if quarantine_path is None:
        from feedlens.session import scratch_path

        quarantine_path = scratch_path(spark, "invalid-output")
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def duplicate_feedback_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys present both as a rating and as a flag, which an upsert would collapse."""
    df = unify.unified_feedback(Tables(spark, tables_dir))
    is_rating = F.col("source_type") == RATING_SOURCE
    return (
        df.groupBy(*FEEDBACK_KEY)
        .agg(
            F.count_if(is_rating).alias("ratings"),
            F.count_if(F.col("source_type") == FLAG_SOURCE).alias("flags"),
            F.max(F.when(is_rating, F.col("user_feedback_type"))).alias("rating_type"),
        )
        .where((F.col("ratings") > 0) & (F.col("flags") > 0))
        .select(*FEEDBACK_KEY, "rating_type")
    )


def label_consistency_same_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text pairs whose scored rows carry different labels."""
    scored = compact_output(Tables(spark, tables_dir).output)
    return (
        scored.groupBy("system_message", "user_comment")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("sentiment_score", "sentiment_type", "aspect")).alias("labelings"),
            F.min("sentiment_score").alias("min_score"),
            F.max("sentiment_score").alias("max_score"),
        )
        .where(F.col("labelings") > 1)
    )


def comment_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments equal up to case, Unicode form or white space that still count as different keys."""
    df = unify.unified_feedback(Tables(spark, tables_dir))
    per_comment = df.groupBy("user_comment").agg(F.count(F.lit(1)).alias("n"))
    normalized = per_comment.withColumn("normalized_comment", normalize_comment(F.col("user_comment")))
    return (
        normalized.where(F.col("normalized_comment") != "")
        .groupBy("normalized_comment")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("variants") > 1)
    )


def export_model_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the flat export with the unified table, key by key.

    One full outer join on the key (nulls equal) lines every export row up
    with its model row, and one aggregation per key counts the export rows
    and checks their values; keys on one side only come out of the same
    join, so the unified table is built and the export read once each.
    """
    t = Tables(spark, tables_dir)
    compared = ["timestamp", "system_message", "activity_name", "user_type_name", "chat_id", "user_feedback_type"]
    export = load_feedback_export(t.export).where(F.col("parse_ok")).select(*SOURCED_KEY, *compared, F.lit(True).alias("e_hit"))
    model = unify.unified_feedback(t)
    m = model.select(*[F.col(c).alias("m_" + c) for c in SOURCED_KEY + compared], F.lit(True).alias("m_hit"))
    joined = export.join(m, key_match(export, m, SOURCED_KEY, ["m_" + k for k in SOURCED_KEY], True), "full")
    same = None
    for c in compared:
        eq = F.col(c).eqNullSafe(F.col("m_" + c))
        same = eq if same is None else same & eq
    per_key = joined.groupBy(*[F.coalesce(F.col(k), F.col("m_" + k)).alias(k) for k in SOURCED_KEY]).agg(
        F.count("e_hit").alias("export_rows"),
        F.bool_or(F.col("e_hit") & F.col("m_hit")).alias("hit"),
        F.bool_and(F.when(F.col("e_hit"), same)).alias("same"),
    )
    return per_key.select(
        *SOURCED_KEY,
        F.when(F.col("export_rows") == 0, F.lit("model_only"))
        .when(F.col("hit"), F.lit("both"))
        .otherwise(F.lit("export_only"))
        .alias("side"),
        F.col("export_rows").cast("long").alias("export_rows"),
        F.when(F.col("hit"), F.col("same")).alias("same_values"),
    )
