"""Upkeep of the scored output: repair it after the feedback changed, relabel it after the prompt changed.

Both jobs write a whole new version of the table and switch over once it is
complete. What they take out or ask anew stays on record beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.prompts import DEFAULT_MODEL, fill_template, request_json
from feedlens.functions.replies import STATUS_OK, label_in_domain, with_parsed_reply
from feedlens.functions.text import pair_id, text_or_empty
from feedlens.functions.words import language_vocabulary
from feedlens.operators import unify
from feedlens.operators.classify import RecordedAnswers, classify
from feedlens.operators.dedup import compact_output
from feedlens.plans.prompting import with_template
from feedlens.plans.scoring import utc_run_time
from feedlens.schemas import CARRIED_COLUMNS, LABEL_COLUMNS, OUTPUT_COLUMNS, SOURCED_KEY
from feedlens.session import scratch_path, staged
from feedlens.sources import sinks
from feedlens.sources.tables import Tables

# A message has one chat and so one user, so these tell a row of either source.
_ROW = ["source_type", "message_id", "user_comment"]


def repair_output(unified: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Today's version of a scored table, and the stored rows it leaves out with the reason.

    Each unified row takes the latest valid label stored for it. Left out are
    rows whose feedback is gone (``stale``), whose labels break a rule
    (``invalid``), and those with a later label beside them (``superseded``).
    """
    stored = staged(stored.select(*OUTPUT_COLUMNS).withColumn("row", F.monotonically_increasing_id()), "stored-output")
    valid = stored.where(label_in_domain(*map(F.col, LABEL_COLUMNS)))
    last = valid.groupBy(*_ROW).agg(F.max(F.struct("llm_timestamp", *LABEL_COLUMNS, "row")).alias("last"))
    repaired = staged(unified.select(*CARRIED_COLUMNS).join(last, _ROW), "repaired-output")

    known = unified.select(*_ROW, F.lit(True).alias("known"))
    left_out = stored.join(repaired.select(F.col("last.row").alias("row")), "row", "left_anti").join(known, _ROW, "left")
    reason = F.when(F.col("known").isNull(), "stale").when(~label_in_domain(*map(F.col, LABEL_COLUMNS)), "invalid").otherwise("superseded")
    return repaired.select(*CARRIED_COLUMNS, "last.*").select(*OUTPUT_COLUMNS), left_out.select(*OUTPUT_COLUMNS, reason.alias("reason"))


def repair_sentiment_output(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Bring the scored output in line with today's feedback and return it.

    The new version replaces ``output_path`` (by default a table below the
    checkpoint folder); rows left out go to ``<output_path>.set-aside``.
    """
    t = Tables(spark, tables_dir)
    output_path = output_path or f"{scratch_path(spark, 'repaired')}/output"
    unified = staged(unify.unified_feedback(t), "unified-feedback")
    repaired, left_out = repair_output(unified, t.output)
    left_out.write.mode("append").parquet(f"{output_path.rstrip('/')}.set-aside")
    sinks.replace_table(repaired, output_path)
    return spark.read.schema(repaired.schema).parquet(output_path)


def _labelled_by(t: Tables, staged_replies: DataFrame | None) -> DataFrame:
    """The template of the newest usable reply for each feedback row: its key and ``old_template_id``."""
    logged = t.read("reply_prompts").select("reply_id", "template_id")
    replies = t.replies.select(*SOURCED_KEY, "reply", "replied_at", "reply_id").join(logged, "reply_id", "left").select(*SOURCED_KEY, "reply", "replied_at", "reply_id", "template_id")
    if staged_replies is not None:
        replies = replies.unionByName(staged_replies.select(*replies.columns))
    usable = with_parsed_reply(replies, "reply", "main", "p").where(F.col("p.status") == STATUS_OK)
    return usable.groupBy(*SOURCED_KEY).agg(F.max_by("template_id", F.struct("replied_at", "reply_id")).alias("old_template_id"))


def relabel_outdated_prompts(
    spark: SparkSession, tables_dir: str, classifier=None, run_time: dt.datetime | None = None, output_path: str | None = None, **calls
) -> DataFrame:
    """Label again all stored feedback that today's prompt for its language didn't label, and show what changed.

    Without a ``classifier`` the answers recorded in ``hosted_replies`` stand in
    for the model. The output with the labels that now stand replaces
    ``output_path``. Replies are kept in ``<output_path>.replies`` with the
    template they answered, so another run asks only for rows without a usable one.
    """
    t = Tables(spark, tables_dir)
    run_time = utc_run_time(run_time)
    output_path = (output_path or f"{scratch_path(spark, 'relabelled')}/output").rstrip("/")
    log = f"{output_path}.replies"
    earlier = spark.read.parquet(log) if sinks.path_exists(spark, log) else None
    stored = staged(compact_output(spark.read.parquet(output_path) if sinks.path_exists(spark, output_path) else t.output), "stored-output")

    old = _labelled_by(t, earlier).select(*[F.col(c).alias("o_" + c) for c in SOURCED_KEY], "old_template_id")
    chosen = with_template(stored, t.read("prompt_templates"), language_vocabulary(t.read("language_words")))
    chosen = chosen.join(old, [chosen[c].eqNullSafe(old["o_" + c]) for c in SOURCED_KEY], "left").withColumn("template_id", F.col("chosen.template_id"))
    outdated = staged(chosen.where(F.coalesce(F.col("old_template_id") != F.col("template_id"), F.lit(True))), "outdated-rows")

    request_id = F.concat_ws(":", pair_id("system_message", "user_comment"), F.col("template_id"))
    texts = [text_or_empty(c).alias(c) for c in ("system_message", "user_comment")]
    asked = outdated.select(request_id.alias("request_id"), *texts, F.col("chosen.template").alias("template")).dropDuplicates(["request_id"])
    requests = asked.withColumn("request", request_json(fill_template("template", "system_message", "user_comment"), DEFAULT_MODEL))
    replies = classify(requests, classifier or RecordedAnswers(t.read("hosted_replies")), **calls)
    judged = staged(with_parsed_reply(replies, "reply", "main", "p").select("request_id", "reply", "p"), "new-replies")

    usable = F.col("p.status") == STATUS_OK
    stands = {c: F.when(usable, F.col(f"p.{c}")).otherwise(F.col(c)) for c in LABEL_COLUMNS}
    differs = [~F.col(c).eqNullSafe(F.col(f"now.{c}")) for c in LABEL_COLUMNS]
    relabelled = outdated.withColumn("request_id", request_id).join(judged, "request_id").withColumn("now", F.struct(*[value.alias(c) for c, value in stands.items()]))
    relabelled = staged(relabelled.withColumn("changed", differs[0] | differs[1] | differs[2]), "relabelled-rows")

    columns = [F.lit(run_time).alias("replied_at"), F.lit(None).cast("long").alias("reply_id"), "template_id"]
    relabelled.select(*SOURCED_KEY, "reply", *columns).write.mode("append").parquet(log)
    new = relabelled.select(*CARRIED_COLUMNS, "now.*", F.when(usable, F.lit(run_time)).otherwise(F.col("llm_timestamp")).alias("llm_timestamp"))
    keys = outdated.select(*[F.col(c).alias("k_" + c) for c in SOURCED_KEY])
    kept = stored.join(keys, [stored[c].eqNullSafe(keys["k_" + c]) for c in SOURCED_KEY], "left_anti")
    sinks.replace_table(kept.select(*OUTPUT_COLUMNS).unionByName(new.select(*OUTPUT_COLUMNS)), output_path)
    return relabelled.select(*SOURCED_KEY, "old_template_id", "template_id", "p.status", "now.*", "changed")
