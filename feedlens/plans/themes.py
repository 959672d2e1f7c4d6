"""What users keep saying and what the bot keeps answering: each problem and each wording once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.words import comment_words
from feedlens.operators import unify
from feedlens.operators.dedup import compact_output
from feedlens.operators.similar_sets import components, similar_pairs
from feedlens.plans.model import with_unified
from feedlens.schemas import FLAG_SOURCE, RATING_SOURCE
from feedlens.session import staged
from feedlens.sources.tables import Tables

# White space at either end, by the Unicode property.
_EDGES = r"(?U)\A\s+|\s+\z"


def comment_themes(comments: DataFrame, threshold: float) -> DataFrame:
    """The theme of each distinct comment in ``comments`` (user_comment): (user_comment, theme_id).

    Comments with the same words form one set from the start; sets are linked
    when they share at least ``threshold`` of their words, directly or by way of
    others. Comments without words have no theme.
    """
    worded = comments.distinct().withColumn("words", comment_words("user_comment")).where(F.size("words") > 0)
    worded = staged(worded.withColumn("id", F.sha2(F.array_join("words", " "), 256)), "comment-words")
    linked = components(similar_pairs(worded.groupBy("id").agg(F.first("words").alias("words")), threshold))
    return worded.join(linked, worded["id"] == linked["node"], "left").select("user_comment", F.coalesce("label", "id").alias("theme_id"))


def complaint_themes(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    """Complaints that say nearly the same, gathered under the most frequent wording."""
    scored = compact_output(Tables(spark, tables_dir).output)
    complaints = staged(scored.where("sentiment_type = 'complaint' and user_comment is not null").select("user_comment", "message_id"), "complaints")
    themed = complaints.join(comment_themes(complaints.select("user_comment"), threshold), "user_comment")
    per_comment = themed.groupBy("theme_id", "user_comment").agg(F.count("*").alias("n"))
    wordings = per_comment.groupBy("theme_id").agg(
        F.min_by("user_comment", F.struct(-F.col("n"), "user_comment")).alias("theme"), F.sum("n").alias("rows"), F.count("*").alias("wordings")
    )
    messages = themed.groupBy("theme_id").agg(F.count_distinct("message_id").alias("messages"))
    return wordings.join(messages, "theme_id").select("theme", "rows", "wordings", "messages")


# Unicode White_Space characters, as a class for DuckDB.
_SQL_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
RECURRING_BOT_ANSWERS_SQL = with_unified(
    """SELECT a.answer, a.sent, coalesce(f.positive, 0) AS positive, coalesce(f.negative, 0) AS negative, coalesce(f.flags, 0) AS flags,
       coalesce(f.disliked, 0) AS disliked, coalesce(f.disliked, 0) / a.sent AS disliked_share
FROM (SELECT answer, count(*) AS sent FROM answers GROUP BY answer HAVING count(*) > 1) a
LEFT JOIN (
  SELECT w.answer, count(*) FILTER (WHERE u.user_feedback_type = 'positive' AND u.source_type = 'message_feedback') AS positive,
         count(*) FILTER (WHERE u.user_feedback_type = 'negative' AND u.source_type = 'message_feedback') AS negative,
         count(*) FILTER (WHERE u.source_type = 'user_flag') AS flags,
         count(DISTINCT u.message_id) FILTER (WHERE u.source_type = 'user_flag' OR u.user_feedback_type = 'negative') AS disliked
  FROM unified_feedback u JOIN answers w ON w.id = u.message_id GROUP BY w.answer) f ON f.answer = a.answer""",
    f"""answers AS (
  SELECT * FROM (SELECT id, regexp_replace(text_content, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g') AS answer FROM fact_chat_msg) AS trimmed
  WHERE answer <> '')""",
)


def recurring_bot_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot answers that several messages carry, with the feedback on them.

    Answers are counted by digest, so long texts aren't shuffled; those that recur
    then fetch their wording from one of their messages.
    """
    t = Tables(spark, tables_dir)
    answer = lambda text: F.regexp_replace(text, _EDGES, "")
    worded = t.messages.select("id", answer("text_content").alias("answer")).where("answer <> ''")
    recurring = worded.groupBy(F.sha2("answer", 256).alias("digest")).agg(F.count("*").alias("sent"), F.min("id").alias("first_id")).where("sent > 1")

    rating = lambda value: F.count_if((F.col("source_type") == RATING_SOURCE) & (F.col("user_feedback_type") == value))
    feedback = (
        unify.unified_feedback(t)
        .groupBy(F.sha2(answer("system_message"), 256).alias("digest"), "message_id")
        .agg(rating("positive").alias("positive"), rating("negative").alias("negative"), F.count_if(F.col("source_type") == FLAG_SOURCE).alias("flags"))
        .groupBy("digest")
        .agg(*[F.sum(c).alias(c) for c in ("positive", "negative", "flags")], F.count_if(F.col("negative") + F.col("flags") > 0).alias("disliked"))
    )
    texts = worded.withColumnRenamed("id", "first_id")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("positive", "negative", "flags", "disliked")]
    found = recurring.join(feedback, "digest", "left").join(texts, "first_id").select("answer", "sent", *counts)
    return found.withColumn("disliked_share", F.col("disliked") / F.col("sent"))
