"""Checks on what the labels are worth: cases for people to review, and whether unhappy users come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.replies import label_in_domain
from feedlens.operators.dedup import compact_output
from feedlens.plans.reports import COMPACT_OUTPUT_CTE
from feedlens.schemas import LABEL_COLUMNS, SENTIMENT_TYPES
from feedlens.session import staged
from feedlens.sources.tables import Tables

#: Chats of one user are dealt over so many parts, as a shared account may own a large share.
USER_PARTS = 16

LABEL_REVIEW_STRATA_SQL = "WITH " + COMPACT_OUTPUT_CTE + """
SELECT sentiment_type, aspect, count(*) AS cases, sum("rows") AS "rows" FROM (
  SELECT system_message, user_comment, sentiment_score, sentiment_type, aspect, count(*) AS "rows" FROM scored
  WHERE sentiment_score BETWEEN -2 AND 2 AND sentiment_type IN ('complaint', 'suggestion', 'compliment', 'neutral')
    AND aspect IN ('response_quality', 'completeness', 'speed_or_timing', 'interface_or_functionality', 'praise')
  GROUP BY ALL) AS cases
GROUP BY ALL"""

RETURN_AFTER_FEEDBACK_SQL = "WITH " + COMPACT_OUTPUT_CTE + """,
firsts AS (
  SELECT sentiment_type, user_id, "timestamp" AS at, chat_id FROM scored
  WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND sentiment_type IN ('complaint', 'suggestion', 'compliment', 'neutral')
  QUALIFY row_number() OVER (PARTITION BY sentiment_type, user_id ORDER BY "timestamp", chat_id) = 1
)
SELECT sentiment_type, count(*) AS users, count(*) FILTER (WHERE came_back) AS returned, count(*) FILTER (WHERE came_back) / count(*) AS return_rate
FROM (
  SELECT f.sentiment_type, EXISTS (
    SELECT 1 FROM fact_chat c JOIN fact_chat_msg m ON m.chat_id = c.id
    WHERE c.user_id = f.user_id AND c.id <> f.chat_id AND m.created_at > f.at AND m.created_at <= f.at + INTERVAL 720 HOURS) AS came_back
  FROM firsts f WHERE f.at + INTERVAL 720 HOURS <= (SELECT max(created_at) FROM fact_chat_msg)) AS seen
GROUP BY sentiment_type"""


def label_review_sample(spark: SparkSession, tables_dir: str, n: int = 50, seed: int = 1) -> DataFrame:
    """Draw ``n`` labelled cases of each sentiment type and aspect for people to check.

    A case is a pair of texts with its labels, however many rows share it. Its
    draw is a hash of seed and content, so the same rows give the same sample in
    any order. ``weight`` says how many cases of its kind each one stands for.
    """
    case, stratum = ["system_message", "user_comment", *LABEL_COLUMNS], ["sentiment_type", "aspect"]
    valid = compact_output(Tables(spark, tables_dir).output).where(label_in_domain(*map(F.col, LABEL_COLUMNS)))
    cases = staged(valid.groupBy(*case).agg(F.count("*").alias("rows")), "labelled-cases")
    # A null and an empty text must not draw alike.
    draw = F.xxhash64(F.lit(seed), F.to_json(F.struct(*case)))
    drawn = cases.withColumn("place", F.row_number().over(Window.partitionBy(*stratum).orderBy(draw, *case))).where(F.col("place") <= n)
    sizes = cases.groupBy(*stratum).agg(F.count("*").alias("cases"))
    return drawn.join(sizes, stratum).select(*case, "rows", (F.col("cases") / F.least("cases", F.lit(n))).alias("weight"))


def return_after_feedback(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per sentiment type, how many users had another chat within ``days`` after their first such feedback.

    Users whose time isn't over yet by the latest message are left out.
    """
    t = Tables(spark, tables_dir)
    later = F.make_dt_interval(F.lit(0), F.lit(24 * days))
    scored = compact_output(t.output).where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("sentiment_type").isin(SENTIMENT_TYPES))
    latest = t.messages.agg(F.max("created_at")).first()[0]
    firsts = scored.groupBy("sentiment_type", "user_id").agg(F.min(F.struct("timestamp", "chat_id")).alias("first")).select("sentiment_type", "user_id", "first.*")
    firsts = staged(firsts.where(F.col("timestamp") + later <= F.lit(latest)), "first-feedback")

    part = lambda chat: F.pmod(F.xxhash64(chat), F.lit(USER_PARTS)).cast("int")
    chats = t.chats.select(F.col("id").alias("other_chat"), "user_id").where("user_id is not null")
    messages = t.messages.select(F.col("chat_id").alias("other_chat"), "created_at").where("created_at is not null")
    visits = messages.join(chats, "other_chat").withColumn("part", part("other_chat"))
    dealt = firsts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(USER_PARTS - 1))))
    in_time = (F.col("created_at") > F.col("timestamp")) & (F.col("created_at") <= F.col("timestamp") + later) & (F.col("other_chat") != F.col("chat_id"))
    back = dealt.join(visits.withColumnsRenamed({"user_id": "visitor", "part": "visit_part"}), (F.col("user_id") == F.col("visitor")) & (F.col("part") == F.col("visit_part")) & in_time, "left_semi")
    back = back.select("sentiment_type", "user_id").distinct().withColumn("back", F.lit(1))
    counts = firsts.join(back, ["sentiment_type", "user_id"], "left").groupBy("sentiment_type").agg(F.count("*").alias("users"), F.count("back").alias("returned"))
    return counts.withColumn("return_rate", F.col("returned") / F.col("users"))
