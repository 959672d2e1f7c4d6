"""Prompts from stored templates and from examples, and the prompts that staged replies saw.

A template belongs to a version and a language. New feedback gets the newest
template in the language of its comment; the audit log tells which prompt an
earlier reply answered, so that labels from different prompts can be told apart.
Examples are labelled comments with much the same words as the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.prompts import fill_template, render_prompt, with_examples
from feedlens.functions.replies import label_in_domain
from feedlens.functions.text import text_or_empty
from feedlens.functions.words import comment_words, language_of, language_vocabulary
from feedlens.operators import unify
from feedlens.operators.dedup import compact_output
from feedlens.operators.incremental import unscored
from feedlens.operators.similar_sets import nearest_sets
from feedlens.plans.replies import judge_replies
from feedlens.schemas import LABEL_COLUMNS, SOURCED_KEY
from feedlens.session import staged
from feedlens.sources.tables import Tables

FALLBACK_LANGUAGE = "en"


def newest_templates(templates: DataFrame) -> DataFrame:
    """Per language the template released last, ties to the larger id: (language, chosen)."""
    chosen = F.struct("released_at", "template_id", "version", "template")
    return templates.groupBy("language").agg(F.max(chosen).alias("chosen"))


def with_template(rows: DataFrame, templates: DataFrame, vocabulary: dict[str, list[str]], comment: str = "user_comment") -> DataFrame:
    """Add ``language`` of the comment and ``chosen``, the newest template in it or else in English."""
    newest = newest_templates(templates)
    own = newest.withColumnRenamed("chosen", "own_template")
    other = newest.select(F.col("language").alias("other_language"), F.col("chosen").alias("other_template"))
    found = rows.withColumn("words", comment_words(comment)).withColumn("language", language_of("words", vocabulary)).join(own, "language", "left")
    wanted = F.when(F.col("own_template").isNull(), FALLBACK_LANGUAGE)
    found = found.withColumn("wanted", wanted).join(other, F.col("wanted") == F.col("other_language"), "left")
    return found.select(*rows.columns, "language", F.coalesce("own_template", "other_template").alias("chosen"))


def multilingual_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prompt of each unified row from the newest template in its comment's language."""
    t = Tables(spark, tables_dir)
    rows = unify.unified_feedback(t).select(*SOURCED_KEY, "system_message")
    chosen = with_template(rows, t.read("prompt_templates"), language_vocabulary(t.read("language_words")))
    prompt = fill_template("chosen.template", "system_message", "user_comment")
    return chosen.select(*SOURCED_KEY, "language", "chosen.template_id", "chosen.version", F.when(F.col("chosen").isNotNull(), prompt).alias("prompt"))


def prompt_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged reply with its labels and the prompt it answered, as far as that was logged."""
    t = Tables(spark, tables_dir)
    logged = t.read("reply_prompts").select("reply_id", "template_id")
    templates = t.read("prompt_templates").select("template_id", "version", "language", "template")
    messages = t.messages.select(F.col("id").alias("message_id"), F.struct("text_content").alias("message"))
    joined = judge_replies(t.replies).join(logged, "reply_id", "left").join(templates, "template_id", "left").join(messages, "message_id", "left")
    # A message may exist and have no text; only a missing one leaves the prompt unknown.
    prompt = F.when(F.col("message").isNotNull(), fill_template("template", "message.text_content", "user_comment"))
    labels = ["status", "sentiment_score", "sentiment_type", "aspect"]
    return joined.select("reply_id", "model", "replied_at", "template_id", "version", "language", prompt.alias("prompt"), *labels)


def labelled_examples(scored: DataFrame) -> DataFrame:
    """One example per set of words among the validly labelled rows of ``scored``: (name, words).

    ``name`` holds the comment and its labels, from the row scored last. Of rows
    scored at one time the first comment counts, and its largest labels.
    """
    valid = scored.where(label_in_domain(*map(F.col, LABEL_COLUMNS))).withColumn("words", comment_words("user_comment")).where(F.size("words") > 0)
    score, *others = LABEL_COLUMNS
    labels = F.struct("llm_timestamp", F.col(score).cast("long").alias(score), *others)
    per_comment = valid.groupBy("words", "user_comment").agg(F.max(labels).alias("last"))
    newest_first = F.struct(F.coalesce(-F.unix_micros("last.llm_timestamp"), F.lit(2**63 - 1)), "user_comment")
    shown = F.struct("user_comment", *[F.col(f"last.{c}").alias(c) for c in LABEL_COLUMNS])
    return per_comment.groupBy("words").agg(F.min_by(shown, newest_first).alias("name"))


def few_shot_requests(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """A prompt for each distinct pair of texts not scored yet, with the ``k`` labelled comments most like it."""
    t = Tables(spark, tables_dir)
    waiting = unscored(unify.unified_feedback(t), t.output, null_safe=True)
    pairs = waiting.select(*[text_or_empty(c).alias(c) for c in ("system_message", "user_comment")]).distinct()
    pairs = staged(pairs.withColumn("words", comment_words("user_comment")).withColumn("id", F.array_join("words", " ")), "waiting-texts")
    asked = pairs.where(F.size("words") > 0).select("id", "words").distinct()
    nearest = nearest_sets(asked, staged(labelled_examples(compact_output(t.output)), "labelled-examples"), k)
    found = pairs.join(nearest.select("id", F.col("nearest.name").alias("found")), "id", "left")
    shown = found.withColumn("examples", F.coalesce("found", F.array().cast(nearest.select("nearest.name").schema[0].dataType)))
    return shown.select("system_message", "user_comment", "examples", with_examples(render_prompt("system_message", "user_comment"), "examples").alias("prompt"))
