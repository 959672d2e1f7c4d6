"""The unified feedback model and the selections built on it.

Each job takes a Spark session and a folder of tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their own names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import keywords
from feedlens.functions.prompts import DEFAULT_MODEL, MAX_TOKENS, SYSTEM_INSTRUCTION, TEMPERATURE, render_prompt
from feedlens.functions.text import has_visible_text, is_nonempty, pair_id, text_or_empty
from feedlens.operators import unify
from feedlens.operators.incremental import unscored
from feedlens.schemas import SOURCED_KEY, UNIFIED_COLUMNS
from feedlens.sources.tables import Tables

# ---------------------------------------------------------------- SQL forms

# Common table expressions that define ``unified_feedback`` from the six
# source tables: join first, then keep the newest event per key and source.
UNIFIED_FEEDBACK_CTES = """
rating_rows AS (
  SELECT m.created_at AS "timestamp", m.text_content AS system_message, f.comment AS user_comment,
         'message_feedback' AS source_type, a.name AS activity_name, u.user_type_name AS user_type_name,
         u.user_id AS user_id, m.chat_id AS chat_id, m.id AS message_id, f.feedback AS user_feedback_type,
         f.created_at AS event_time
  FROM fact_chat_msg_feedback f
  JOIN fact_chat_msg m ON m.id = f.chat_message_id
  JOIN fact_chat c ON c.id = m.chat_id
  LEFT JOIN fact_chat_activity a ON a.id = c.activity_id
  LEFT JOIN dim_users u ON u.user_id = c.user_id
  WHERE f.comment IS NOT NULL AND f.comment <> '' AND f.feedback IS NOT NULL
),
flag_rows AS (
  SELECT m.created_at AS "timestamp", m.text_content AS system_message, g.comment AS user_comment,
         'user_flag' AS source_type, a.display_name AS activity_name, u.user_type_name AS user_type_name,
         c.user_id AS user_id, m.chat_id AS chat_id, m.id AS message_id, 'flag' AS user_feedback_type,
         g.created_at AS event_time
  FROM fact_chat_manualflag g
  JOIN fact_chat_msg m ON m.id = g.chat_message_id
  JOIN fact_chat c ON c.id = m.chat_id
  LEFT JOIN fact_chat_activity a ON a.id = c.activity_id
  LEFT JOIN dim_users u ON u.user_id = m.user_id
  WHERE g.comment IS NOT NULL AND g.comment <> ''
),
ranked_rows AS (
  SELECT *, row_number() OVER (
           PARTITION BY source_type, user_id, message_id, user_comment
           ORDER BY event_time DESC NULLS LAST, user_feedback_type DESC) AS rn
  FROM (SELECT * FROM rating_rows UNION ALL SELECT * FROM flag_rows) AS both_sources
),
unified_feedback AS (
  SELECT "timestamp", system_message, user_comment, source_type, activity_name, user_type_name,
         user_id, chat_id, message_id, user_feedback_type
  FROM ranked_rows WHERE rn = 1
)"""


def with_unified(select_sql: str, extra_ctes: str = "") -> str:
    """A complete SQL statement: the unified CTEs, optional extra CTEs, then ``select_sql``."""
    ctes = UNIFIED_FEEDBACK_CTES + ((",\n" + extra_ctes) if extra_ctes else "")
    return "WITH " + ctes + "\n" + select_sql


UNIFIED_FEEDBACK_SQL = with_unified("SELECT * FROM unified_feedback")
RATING_FEEDBACK_ROWS_SQL = with_unified("SELECT * FROM unified_feedback WHERE source_type = 'message_feedback'")
FLAG_FEEDBACK_ROWS_SQL = with_unified("SELECT * FROM unified_feedback WHERE source_type = 'user_flag'")
COMMENTED_RATINGS_SQL = """
SELECT chat_message_id, comment, created_at, feedback FROM fact_chat_msg_feedback
WHERE comment IS NOT NULL AND comment <> '' AND feedback IS NOT NULL"""
COMMENTED_FLAGS_SQL = """
SELECT chat_message_id, comment, created_at FROM fact_chat_manualflag
WHERE comment IS NOT NULL AND comment <> ''"""
UNSCORED_FEEDBACK_SQL = with_unified(
    """SELECT * FROM unified_feedback s
WHERE NOT EXISTS (SELECT 1 FROM feedback_sentiment_output o
                  WHERE o.user_id = s.user_id AND o.message_id = s.message_id AND o.user_comment = s.user_comment)"""
)
UNSCORED_FEEDBACK_NULL_SAFE_SQL = with_unified(
    """SELECT * FROM unified_feedback s
WHERE NOT EXISTS (SELECT 1 FROM feedback_sentiment_output o
                  WHERE o.user_id IS NOT DISTINCT FROM s.user_id AND o.message_id IS NOT DISTINCT FROM s.message_id
                    AND o.user_comment IS NOT DISTINCT FROM s.user_comment)"""
)
# White space (Unicode White_Space or U+001C..U+001F) as an RE2 class, and
# its complement, a character that is not white space.
_SQL_WS_CHARS = (
    "\\t\\n\\x{0b}\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1c}-\\x{1f}"
)
SQL_WS_CLASS = "[" + _SQL_WS_CHARS + "]"
SQL_VISIBLE_CHAR = "[^" + _SQL_WS_CHARS + "]"
SCORABLE_FEEDBACK_SQL = with_unified(
    f"""SELECT * FROM unified_feedback
WHERE system_message IS NOT NULL AND regexp_matches(system_message, '{SQL_VISIBLE_CHAR}')
  AND user_comment IS NOT NULL AND user_comment <> ''"""
)
_score_case, _type_case, _aspect_case = keywords.sql_case("user_comment")
KEYWORD_LABELS_SQL = with_unified(
    f"""SELECT source_type, user_id, message_id, user_comment,
       CAST({_score_case} AS BIGINT) AS sentiment_score, {_type_case} AS sentiment_type, {_aspect_case} AS aspect
FROM unified_feedback"""
)
# The request id is SHA-256 of the first text's length, the first text and the
# second text, joined with NUL characters (see ``pair_id``).
DISTINCT_CLASSIFIER_REQUESTS_SQL = with_unified(
    """SELECT sha256(concat_ws(chr(0), CAST(length(system_message) AS VARCHAR), system_message, user_comment)) AS request_id,
       system_message, user_comment, "rows"
FROM (SELECT coalesce(system_message, '') AS system_message, coalesce(user_comment, '') AS user_comment, count(*) AS "rows"
      FROM unified_feedback GROUP BY 1, 2) AS pairs"""
)



def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _classifier_requests_sql() -> str:
    from feedlens.functions.prompts import PROMPT_TEMPLATE

    head, rest = PROMPT_TEMPLATE.split("%1$s")
    middle, tail = rest.split("%2$s")
    prompt = f"{_sql_text(head)} || coalesce(system_message, '') || {_sql_text(middle)} || coalesce(user_comment, '') || {_sql_text(tail)}"
    return with_unified(
        f"""SELECT source_type, user_id, message_id, user_comment, coalesce(system_message, '') AS system_message,
       {_sql_text(DEFAULT_MODEL)} AS model, CAST({MAX_TOKENS} AS INTEGER) AS max_tokens,
       CAST({TEMPERATURE} AS DOUBLE) AS temperature, {_sql_text(SYSTEM_INSTRUCTION)} AS system_instruction,
       {prompt} AS prompt
FROM unified_feedback"""
    )


CLASSIFIER_REQUESTS_SQL = _classifier_requests_sql()

# ---------------------------------------------------------------- jobs


def unified_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the unified feedback as view ``user_feedback_and_flags`` and return it."""
    return unify.publish_model(unify.unified_feedback(Tables(spark, tables_dir)))


def rating_feedback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest commented rating per looked-up user, message and comment."""
    return unify.rating_feedback_rows(Tables(spark, tables_dir)).select(*UNIFIED_COLUMNS)


def flag_feedback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest commented flag per chat user, message and comment."""
    return unify.flag_feedback_rows(Tables(spark, tables_dir)).select(*UNIFIED_COLUMNS)


def commented_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating events the unifying job admits (non-empty comment, a rating value)."""
    return unify.commented_ratings(Tables(spark, tables_dir).ratings)


def commented_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag events the unifying job admits (non-empty comment)."""
    return unify.commented_flags(Tables(spark, tables_dir).flags)


def unscored_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified rows not in the output table, compared with plain equality
    (rows with a null user id are selected on every run)."""
    t = Tables(spark, tables_dir)
    return unscored(unify.unified_feedback(t), t.output, null_safe=False)


def unscored_feedback_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified rows not in the output table, null user ids matching each other."""
    t = Tables(spark, tables_dir)
    return unscored(unify.unified_feedback(t), t.output, null_safe=True)


def scorable(df: DataFrame) -> DataFrame:
    """Rows worth a classifier call: visible bot text and a non-empty comment."""
    return df.where(F.coalesce(has_visible_text("system_message"), F.lit(False)) & is_nonempty("user_comment"))


def scorable_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified rows with a visible bot message and a non-empty comment."""
    return scorable(unify.unified_feedback(Tables(spark, tables_dir)))


def with_keyword_labels(df: DataFrame) -> DataFrame:
    label = keywords.keyword_label("user_comment")
    return df.withColumns(
        {"sentiment_score": label["sentiment_score"], "sentiment_type": label["sentiment_type"], "aspect": label["aspect"]}
    )


def keyword_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unified row labelled by the offline keyword rules (JVM-side CASE)."""
    df = unify.unified_feedback(Tables(spark, tables_dir))
    return with_keyword_labels(df).select(*SOURCED_KEY, "sentiment_score", "sentiment_type", "aspect")


def distinct_requests(df: DataFrame) -> DataFrame:
    """Distinct (system_message, user_comment) pairs with a stable id and row count."""
    return (
        df.select(text_or_empty("system_message").alias("system_message"), text_or_empty("user_comment").alias("user_comment"))
        .groupBy("system_message", "user_comment")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(pair_id("system_message", "user_comment").alias("request_id"), "system_message", "user_comment", "rows")
    )


def distinct_classifier_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct text pairs that need a classifier call, with how many rows share each."""
    return distinct_requests(unify.unified_feedback(Tables(spark, tables_dir)))


def build_requests(df: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """One classifier request per row: instruction, prompt and call settings."""
    return df.select(
        *SOURCED_KEY,
        text_or_empty("system_message").alias("system_message"),
        F.lit(model).alias("model"),
        F.lit(MAX_TOKENS).cast("int").alias("max_tokens"),
        F.lit(TEMPERATURE).cast("double").alias("temperature"),
        F.lit(SYSTEM_INSTRUCTION).alias("system_instruction"),
        render_prompt("system_message", "user_comment").alias("prompt"),
    )


def classifier_requests(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """The classifier request of every unified row."""
    return build_requests(unify.unified_feedback(Tables(spark, tables_dir)), model)
