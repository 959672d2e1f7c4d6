"""Jobs over staged classifier replies (``label_replies``).

A scoring run stages one row per classifier call: the feedback key, the
model, how many attempts were made, the last error and the raw reply. These
jobs judge the replies (status, labels, domain), pick one reply per key, and
summarise how well each model and run behaved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.calendar import utc_date
from feedlens.functions.replies import REJECT_STATUSES, STATUS_OK, bad_label_fields, with_parsed_reply
from feedlens.functions.text import has_visible_text
from feedlens.operators import unify
from feedlens.operators.dedup import keep_latest
from feedlens.operators.incremental import key_match
from feedlens.schemas import FEEDBACK_KEY, SOURCED_KEY
from feedlens.sources.tables import Tables

LATEST_REPLY_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_type, user_id, message_id, user_comment
                               ORDER BY replied_at DESC NULLS LAST, reply_id DESC) AS rn,
         count(*) OVER (PARTITION BY source_type, user_id, message_id, user_comment) AS calls
  FROM label_replies) AS ranked
WHERE rn = 1"""


def _retry_outcomes_sql() -> str:
    from feedlens.plans.model import SQL_VISIBLE_CHAR

    return f"""
SELECT model, attempts, count(*) AS calls, count(*) FILTER (WHERE reply IS NULL) AS failed,
       count(*) FILTER (WHERE error IS NOT NULL) AS with_error,
       count(*) FILTER (WHERE reply IS NOT NULL AND NOT regexp_matches(reply, '{SQL_VISIBLE_CHAR}')) AS empty,
       count(*) FILTER (WHERE reply IS NULL) / count(*) AS failed_share
FROM label_replies GROUP BY model, attempts"""


RETRY_OUTCOMES_SQL = _retry_outcomes_sql()

REPLY_COLUMNS = ["reply_id", "user_id", "message_id", "user_comment", "source_type", "model", "attempts", "error", "reply", "replied_at"]
STATUS_COLUMNS = ["reply_id", "status", "sentiment_score", "sentiment_type", "aspect", "in_domain"]


def judge_replies(replies: DataFrame, style: str = "main") -> DataFrame:
    """Add status, the three labels and in_domain, cleaning in ``style``."""
    return with_parsed_reply(replies, "reply", style, "_p").select(
        *replies.columns,
        F.col("_p.status").alias("status"),
        F.col("_p.sentiment_score").alias("sentiment_score"),
        F.col("_p.sentiment_type").alias("sentiment_type"),
        F.col("_p.aspect").alias("aspect"),
        F.col("_p.in_domain").alias("in_domain"),
    )


def reply_status(replies: DataFrame, style: str = "main") -> DataFrame:
    return judge_replies(replies, style).select(*STATUS_COLUMNS)


def reply_status_main(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and labels of every staged reply under the main job's cleaning."""
    return reply_status(Tables(spark, tables_dir).replies, "main")


def reply_status_mini(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and labels under the preview job's cleaning (fence ends removed independently)."""
    return reply_status(Tables(spark, tables_dir).replies, "mini")


def reply_status_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and labels under the whole-file job's lenient cleaning."""
    return reply_status(Tables(spark, tables_dir).replies, "full")


def split_replies(replies: DataFrame, style: str = "main") -> tuple[DataFrame, DataFrame]:
    """(usable labels, rejects): every reply lands in exactly one of the two."""
    judged = judge_replies(replies, style)
    return judged.where(F.col("status") == STATUS_OK), judged.where(F.col("status").isin(REJECT_STATUSES))


def parsed_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies that parse into a complete label, beside their feedback key."""
    ok, _ = split_replies(Tables(spark, tables_dir).replies)
    return ok.select(
        "reply_id", *SOURCED_KEY, "model", "replied_at", "sentiment_score", "sentiment_type", "aspect", "in_domain"
    )


def rejected_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of replies that yield no label, stored as they came, with the reason."""
    _, rejects = split_replies(Tables(spark, tables_dir).replies)
    return rejects.select(*REPLY_COLUMNS, "status")


def labels_out_of_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed labels outside the score range or vocabularies, with the offending fields."""
    ok, _ = split_replies(Tables(spark, tables_dir).replies)
    return ok.where(~F.col("in_domain")).select(
        "reply_id",
        "model",
        "sentiment_score",
        "sentiment_type",
        "aspect",
        bad_label_fields(F.col("sentiment_score"), F.col("sentiment_type"), F.col("aspect")).alias("bad_fields"),
    )


def reply_cleaning_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies whose status differs between the three cleaning styles.

    Shows what switching the production job to the preview or whole-file
    cleaning would rescue (or break), reply by reply.
    """
    r = Tables(spark, tables_dir).replies
    judged = with_parsed_reply(with_parsed_reply(with_parsed_reply(r, "reply", "main", "m"), "reply", "mini", "n"), "reply", "full", "f")
    return judged.where(
        (F.col("m.status") != F.col("n.status")) | (F.col("m.status") != F.col("f.status"))
    ).select(
        "reply_id",
        "model",
        "reply",
        F.col("m.status").alias("main_status"),
        F.col("n.status").alias("mini_status"),
        F.col("f.status").alias("full_status"),
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """The newest reply per (source_type, user_id, message_id, user_comment),
    ties to the larger reply_id, with ``calls`` = replies for the key."""
    return keep_latest(replies.select(*REPLY_COLUMNS), SOURCED_KEY, ["replied_at", "reply_id"], count_as="calls")


def latest_reply_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reply per feedback key and source: the most recent, usable or not."""
    return latest_replies(Tables(spark, tables_dir).replies)


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, outright failures, errors and empty replies per model and attempt count."""
    r = Tables(spark, tables_dir).replies
    return (
        r.groupBy("model", "attempts")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("reply").isNull()).alias("failed"),
            F.count_if(F.col("error").isNotNull()).alias("with_error"),
            F.count_if(F.col("reply").isNotNull() & ~F.coalesce(has_visible_text("reply"), F.lit(False))).alias("empty"),
        )
        .withColumn("failed_share", F.col("failed") / F.col("calls"))
    )


def reply_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies per model and status under the main cleaning, with each status's share of the model."""
    judged = judge_replies(Tables(spark, tables_dir).replies)
    per_status = judged.groupBy("model", "status").agg(
        F.count(F.lit(1)).alias("replies"), F.count_if(F.col("in_domain")).alias("in_domain")
    )
    per_model = judged.groupBy("model").agg(F.count(F.lit(1)).alias("model_replies"))
    return (
        per_status.join(per_model, per_status["model"].eqNullSafe(per_model["model"]), "inner")
        .select(
            per_status["model"],
            "status",
            "replies",
            "in_domain",
            (F.col("replies") / F.col("model_replies")).alias("share"),
        )
    )


def scoring_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run (UTC date of the replies): calls, distinct keys, statuses, retries and failures."""
    judged = judge_replies(Tables(spark, tables_dir).replies).withColumn("run_date", utc_date(F.col("replied_at")))
    status = F.col("status")
    # Distinct keys with nulls counted: a struct of the key is never null itself.
    return judged.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct(F.struct(*SOURCED_KEY)).alias("keys"),
        F.count_if(status == "ok").alias("ok"),
        F.count_if(status == "no_response").alias("no_response"),
        F.count_if(status == "bad_json").alias("bad_json"),
        F.count_if(status == "missing_keys").alias("missing_keys"),
        F.count_if((status == "ok") & ~F.col("in_domain")).alias("out_of_domain"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(F.col("reply").isNull()).alias("failed"),
    )


def latest_ok_per_model(replies: DataFrame) -> DataFrame:
    """Per model and feedback key, the newest reply whose status is ok."""
    ok = judge_replies(replies).where(F.col("status") == STATUS_OK)
    cols = ["model", *SOURCED_KEY, "replied_at", "reply_id", "sentiment_score", "sentiment_type", "aspect"]
    return keep_latest(ok.select(*cols), ["model", *SOURCED_KEY], ["replied_at", "reply_id"])


def _model_pairs(replies: DataFrame, model_a: str | None = None, model_b: str | None = None) -> DataFrame:
    """Keys labelled by two models, side by side.

    Each key has at most one row per model here, so the self-join emits at
    most (models choose 2) rows per key; the number of models is tiny.
    """
    latest = latest_ok_per_model(replies)
    a = latest.select(*[F.col(c).alias("a_" + c) for c in latest.columns])
    b = latest.select(*[F.col(c).alias("b_" + c) for c in latest.columns])
    if model_a is not None:
        a = a.where(F.col("a_model") == model_a)
        b = b.where(F.col("b_model") == model_b)
        pair_cond = F.lit(True)
    else:
        pair_cond = F.col("a_model") < F.col("b_model")
    cond = key_match(a, b, ["a_" + k for k in SOURCED_KEY], ["b_" + k for k in SOURCED_KEY], null_safe=True)
    return a.join(b, cond & pair_cond, "inner")


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of models: shared keys and how often score, type, aspect and all three agree."""
    pairs = _model_pairs(Tables(spark, tables_dir).replies)
    same_score = F.col("a_sentiment_score").eqNullSafe(F.col("b_sentiment_score"))
    same_type = F.col("a_sentiment_type").eqNullSafe(F.col("b_sentiment_type"))
    same_aspect = F.col("a_aspect").eqNullSafe(F.col("b_aspect"))
    return (
        pairs.groupBy(F.col("a_model").alias("model_a"), F.col("b_model").alias("model_b"))
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.count_if(same_score).alias("same_score"),
            F.count_if(same_type).alias("same_type"),
            F.count_if(same_aspect).alias("same_aspect"),
            F.count_if(same_score & same_type & same_aspect).alias("same_all"),
        )
        .withColumn("agreement", F.col("same_all") / F.col("keys"))
    )


def model_confusion_matrix(
    spark: SparkSession, tables_dir: str, model_a: str = "hosted-large-v1", model_b: str = "hosted-large-v2"
) -> DataFrame:
    """Keys per (aspect by model a, aspect by model b)."""
    pairs = _model_pairs(Tables(spark, tables_dir).replies, model_a, model_b)
    return pairs.groupBy(F.col("a_aspect").alias("aspect_a"), F.col("b_aspect").alias("aspect_b")).agg(
        F.count(F.lit(1)).alias("keys")
    )


def processing_state(unified: DataFrame, output: DataFrame, replies: DataFrame) -> DataFrame:
    """Each unified row with state scored / rejected / pending, the last scoring
    time and the number of staged replies for its key and source."""
    scored = output.groupBy(*[F.col(k).alias("o_" + k) for k in FEEDBACK_KEY]).agg(
        F.max("llm_timestamp").alias("last_scored")
    ).withColumn("o_hit", F.lit(True))
    latest = latest_replies(replies)
    latest = judge_replies(latest.select(*REPLY_COLUMNS, "calls")).select(
        *[F.col(k).alias("r_" + k) for k in SOURCED_KEY],
        F.col("status").alias("last_status"),
        F.col("error").alias("last_error"),
        F.col("replied_at").alias("last_attempt"),
        "calls",
    )
    joined = unified.join(
        scored, key_match(unified, scored, FEEDBACK_KEY, ["o_" + k for k in FEEDBACK_KEY], True), "left"
    ).join(latest, key_match(unified, latest, SOURCED_KEY, ["r_" + k for k in SOURCED_KEY], True), "left")
    state = (
        F.when(F.col("o_hit"), F.lit("scored"))
        .when(F.col("last_status").isNotNull() & (F.col("last_status") != STATUS_OK), F.lit("rejected"))
        .otherwise(F.lit("pending"))
    )
    return joined.select(
        *[unified[c] for c in unified.columns],
        state.alias("state"),
        "last_scored",
        "last_status",
        "last_error",
        "last_attempt",
        F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
    )


def per_row_processing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unified row with its processing state."""
    t = Tables(spark, tables_dir)
    df = processing_state(unify.unified_feedback(t), t.output, t.replies)
    return df.select(*SOURCED_KEY, "state", "last_scored", "calls")


def rescore_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscored rows whose last classifier attempt was rejected: the next retry run's work list."""
    t = Tables(spark, tables_dir)
    df = processing_state(unify.unified_feedback(t), t.output, t.replies)
    return df.where(F.col("state") == "rejected").select(
        *SOURCED_KEY, "system_message", "last_status", "last_error", "last_attempt", "calls"
    )
