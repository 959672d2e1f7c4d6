"""Scoring jobs: select rows, classify each distinct text pair once, validate
the replies, and append or upsert the labelled rows.

Every job stages its intermediate results (selected rows, raw replies,
and the judged rows in two folders, scored and rejected) as Parquet below a
work folder in the shared checkpoint location. Staging cuts the lineage, so the classifier is called
once per request even though its replies feed several outputs, and a job
that appends to the very table it selected from still returns the rows it
appended.

A run that appends keeps its rejects and a one-row report beside the table, and
adds its rows only when both are written (see ``sources.sinks``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.keywords import sql_case
from feedlens.functions.prompts import DEFAULT_MODEL, chat_example
from feedlens.functions.replies import REJECT_STATUSES, STATUS_NO_RESPONSE, STATUS_OK, label_in_domain, with_parsed_reply
from feedlens.functions.text import pair_id, text_or_empty
from feedlens.operators import unify
from feedlens.operators.classify import KeywordClassifier, RecordedAnswers, build_request_frame, classify, classify_durably
from feedlens.operators.dedup import compact_output, keep_latest
from feedlens.operators.filters import drop_blank_messages, project_scored, require_both_texts, usable_reply
from feedlens.operators.incremental import absent, key_match, unscored
from feedlens.plans.model import SQL_VISIBLE_CHAR, SQL_WS_CLASS
from feedlens.plans.replies import latest_replies
from feedlens.schemas import CARRIED_COLUMNS, FEEDBACK_KEY, OUTPUT_COLUMNS, OUTPUT_SCHEMA, SCORED_COLUMNS_NO_TIME, SOURCED_KEY
from feedlens.session import scratch_path
from feedlens.sources import sinks
from feedlens.sources.export import (
    POSITION_FILE,
    POSITION_ROW,
    first_rows,
    load_export_cte,
    load_feedback_export,
    read_export,
    with_stored_position,
)
from feedlens.sources.tables import Tables, table_path

LOAD_FEEDBACK_EXPORT_SQL = "WITH " + load_export_cte(SQL_WS_CLASS) + "\nSELECT * FROM typed_export"

_score, _type, _aspect = sql_case("user_comment")
# Whole-file scoring with the offline classifier, whose bare-JSON replies always parse.
SCORE_ALL_FEEDBACK_FILE_SQL = "WITH " + load_export_cte(SQL_WS_CLASS) + f"""
SELECT user_id, chat_id, message_id, "timestamp", user_comment, system_message, source_type, user_feedback_type,
       CAST({_score} AS BIGINT) AS sentiment_score, {_type} AS sentiment_type, {_aspect} AS aspect
FROM typed_export
WHERE system_message IS NOT NULL AND regexp_matches(system_message, '{SQL_VISIBLE_CHAR}')"""

EXPORT_SCORED_FEEDBACK_CSV_SQL = "SELECT * FROM feedback_sentiment_output"


SUMMARY_SCHEMA = (
    "rows_selected long, rows_scored long, rows_rejected long, classifier_calls long, llm_timestamp timestamp, "
    "no_response long, bad_json long, missing_keys long, failed long, retried long"
)
REPORT_COLUMNS = ["llm_timestamp", "rows_selected", "rows_scored", *REJECT_STATUSES, "failed", "retried"]


def utc_run_time(at: dt.datetime | None = None) -> dt.datetime:
    """The run's scoring time, one value for every row of the run (UTC)."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def _stage(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` to ``path`` and read it back, with its row count.

    The count is observed while writing, so it costs no extra job.
    """
    observation = Observation()
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), int(observation.get["rows"])


@dataclass
class ScoringResult:
    """Staged outputs of one scoring run."""

    scored: DataFrame
    rejected: DataFrame
    replies: DataFrame
    summary: DataFrame
    rows_scored: int = 0


def score_rows(
    rows: DataFrame,
    work_dir: str,
    classifier=None,
    run_time: dt.datetime | None = None,
    style: str = "main",
    with_time: bool = True,
    strict: bool = False,
    dedupe: bool = True,
    model: str = DEFAULT_MODEL,
    attempts: int = 3,
    delay: float = 2.0,
    keep: list[str] | None = None,
    reply_log: str | None = None,
    **calls,
) -> ScoringResult:
    """Classify staged ``rows`` and split them into scored rows and rejects.

    ``rows`` should already be staged (read from storage) so that the
    selection is fixed. Scored rows carry the eight carried columns, the
    three labels and, with ``with_time``, ``llm_timestamp`` = run time. With
    ``strict`` a parsed label outside its domain is rejected too. ``keep``
    names extra columns of ``rows`` to carry into both outputs. With a
    ``reply_log`` replies are saved there as they come, and a run started again
    asks nothing twice. ``calls`` are further options of ``classify``.
    """
    run_time = utc_run_time(run_time)
    spark = rows.sparkSession
    classifier = classifier or KeywordClassifier()
    keep = keep or []
    if not dedupe:
        rows, _ = _stage(rows.withColumn("_row_id", F.monotonically_increasing_id().cast("string")), f"{work_dir}/rows")
    requests = build_request_frame(rows, model, dedupe)
    # Raw replies and their verdicts are staged together: the classifier runs
    # once per request and each reply is parsed once, however often it is joined.
    calls |= {"attempts": attempts, "delay": delay}
    raw = classify_durably(requests, classifier, reply_log, **calls) if reply_log else classify(requests, classifier, **calls)
    replies, n_calls = _stage(with_parsed_reply(raw, "reply", style, "p"), f"{work_dir}/replies")
    judged = replies.select("request_id", F.col("reply").alias("raw_reply"), "attempts", "error", "p")
    rid = F.col("_row_id") if not dedupe else pair_id("system_message", "user_comment")
    joined = rows.withColumn("request_id", rid).join(judged, "request_id", "left")
    # Scored rows and rejects come from one join and one write, split into
    # two folders by outcome; each side is read back from its folder alone.
    outcome = F.when(usable_reply(strict=strict), F.lit("scored")).otherwise(F.lit("rejected")).alias("outcome")
    labelled = project_scored(
        joined,
        [*CARRIED_COLUMNS, *keep, F.coalesce("p.status", F.lit(STATUS_NO_RESPONSE)).alias("status"), F.coalesce("p.in_domain", F.lit(False)).alias("in_domain"), "raw_reply", "attempts", "error", outcome],
        "p",
        run_time if with_time else None,
    )
    observation = Observation()
    rejected = F.col("outcome") == "rejected"
    counts = {
        "scored": F.col("outcome") == "scored",
        "rejected": rejected,
        **{status: rejected & (F.col("status") == status) for status in REJECT_STATUSES},
        "failed": F.col("raw_reply").isNull(),
        "retried": F.col("attempts") > 1,
    }
    labelled.observe(observation, *[F.count_if(when).alias(name) for name, when in counts.items()]).write.mode("overwrite").partitionBy("outcome").parquet(f"{work_dir}/judged")
    counted = {name: int(observation.get[name]) for name in counts}
    judged_rows = spark.read.schema(labelled.schema).parquet(f"{work_dir}/judged")
    scored = judged_rows.where(F.col("outcome") == "scored").select(
        *CARRIED_COLUMNS, "sentiment_score", "sentiment_type", "aspect", *(["llm_timestamp"] if with_time else []), *keep
    )
    rejected = judged_rows.where(F.col("outcome") == "rejected").select(
        *CARRIED_COLUMNS, "status", "in_domain", "raw_reply", "attempts", "error", *keep
    )
    return ScoringResult(scored, rejected, replies, _summary(spark, run_time, n_calls, counted), counted["scored"])


def _summary(spark: SparkSession, run_time: dt.datetime, calls: int = 0, counted: dict[str, int] | None = None) -> DataFrame:
    """One row of counts about a run, all 0 if nothing was counted."""
    counted = counted or {}
    of = lambda name: counted.get(name, 0)
    row = (of("scored") + of("rejected"), of("scored"), of("rejected"), calls, run_time, *map(of, [*REJECT_STATUSES, "failed", "retried"]))
    return spark.createDataFrame([row], SUMMARY_SCHEMA)


def score_incremental(
    unified: DataFrame,
    existing_output: DataFrame,
    append_path: str,
    work_dir: str,
    classifier=None,
    run_time: dt.datetime | None = None,
    null_safe: bool = False,
    **options,
) -> ScoringResult:
    """Score unified rows whose key is not yet in ``existing_output`` and append them.

    ``append_path`` is usually the folder ``existing_output`` was read from;
    that is safe because the selection is staged before anything is written.
    Nothing is appended when nothing is new or nothing scores. ``work_dir``
    keeps the report and the rejects, and what is left to append after a stop.
    """
    spark = unified.sparkSession
    run_time = utc_run_time(run_time)
    selected, n_selected = _stage(unscored(unified, existing_output, null_safe=null_safe), f"{work_dir}/selected")
    if n_selected:
        result = score_rows(selected, work_dir, classifier, run_time, **options)
    else:
        empty = spark.createDataFrame([], OUTPUT_SCHEMA)
        result = ScoringResult(empty, empty, empty, _summary(spark, run_time))
    if result.rows_scored:
        result.scored.select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(f"{work_dir}/outgoing")
    result.summary.write.mode("overwrite").parquet(f"{work_dir}/report")
    sinks.publish_run(spark, work_dir, append_path)
    return result


def _work(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


def _scored_so_far(t: Tables, output_path: str | None) -> DataFrame:
    """The folder's output table and what earlier runs appended at ``output_path``, stopped runs finished first."""
    if output_path is None:
        return t.output
    sinks.finish_runs(t.spark, output_path)
    if not sinks.path_exists(t.spark, output_path) or output_path.rstrip("/") == table_path(t.base, "feedback_sentiment_output"):
        return t.output
    return t.output.select(*OUTPUT_COLUMNS).unionByName(t.spark.read.schema(OUTPUT_SCHEMA).parquet(output_path))


def score_new(t: Tables, output_path: str | None, classifier=None, run_time: dt.datetime | None = None, **options) -> ScoringResult:
    """One weekly run: score the unified rows that neither the output table nor ``output_path`` holds, and append them there."""
    run_time = utc_run_time(run_time)
    existing = _scored_so_far(t, output_path)
    output_path = output_path or f"{_work(t.spark, 'scored-feedback')}/output"
    return score_incremental(unify.unified_feedback(t), existing, output_path, sinks.run_folder(output_path, run_time), classifier, run_time, **options)


def score_new_feedback(spark: SparkSession, tables_dir: str, classifier=None, run_time: dt.datetime | None = None, output_path: str | None = None) -> DataFrame:
    """Weekly job: label unified rows whose key is not in the output table yet, append them, and return them.

    They go to ``output_path``, by default a new table below the checkpoint
    folder; name the output table itself to add to it.
    """
    return score_new(Tables(spark, tables_dir), output_path, classifier, run_time, delay=0.0).scored.select(*OUTPUT_COLUMNS)


def report_weekly_run(spark: SparkSession, tables_dir: str, classifier=None, run_time: dt.datetime | None = None, output_path: str | None = None, **options) -> DataFrame:
    """Run the weekly scoring with a hosted model and return its report: rows selected, scored and rejected by reason.

    Without a ``classifier`` the answers recorded in ``hosted_replies`` stand in
    for the model. Reports of all runs stay beside the output (``run_reports``).
    """
    t = Tables(spark, tables_dir)
    return score_new(t, output_path, classifier or RecordedAnswers(t.read("hosted_replies")), run_time, **options).summary.select(*REPORT_COLUMNS)


def run_reports(spark: SparkSession, output_path: str) -> DataFrame:
    """The report of every completed run that appended to ``output_path``."""
    done = [f"{f}/report" for f in sinks.run_folders(spark, output_path) if sinks.path_exists(spark, f"{f}/report/_SUCCESS")]
    reports = spark.read.schema(SUMMARY_SCHEMA).parquet(*done) if done else spark.createDataFrame([], SUMMARY_SCHEMA)
    return reports.select(*REPORT_COLUMNS)


def upsert_results(new_rows: DataFrame, existing: DataFrame | None, path: str) -> DataFrame:
    """Merge scored rows into an output table, one row per (user_id, message_id, user_comment).

    A new row beats an old one; among new rows the later position in their
    input wins; among old rows the later ``llm_timestamp`` wins, then the
    later stored row. The new version replaces ``path`` only once fully
    written.
    """
    new_part = new_rows.select(
        *OUTPUT_COLUMNS,
        F.struct(F.lit(1).alias("gen"), F.col("llm_timestamp").alias("t"), F.col(POSITION_FILE).alias("f"), F.col(POSITION_ROW).alias("r")).alias("_order"),
    )
    parts = new_part
    if existing is not None:
        old = with_stored_position(existing.select(*OUTPUT_COLUMNS))
        old_part = old.select(
            *OUTPUT_COLUMNS,
            F.struct(F.lit(0).alias("gen"), F.col("llm_timestamp").alias("t"), F.col(POSITION_FILE).alias("f"), F.col(POSITION_ROW).alias("r")).alias("_order"),
        )
        parts = old_part.unionByName(new_part)
    merged = keep_latest(parts, FEEDBACK_KEY, ["_order"]).select(*OUTPUT_COLUMNS)
    sinks.replace_table(merged, path)
    return new_rows.sparkSession.read.parquet(path)


def score_file(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    existing_output: DataFrame | None,
    work_dir: str,
    classifier=None,
    run_time: dt.datetime | None = None,
    fmt: str = "parquet",
    **options,
) -> tuple[DataFrame | None, DataFrame]:
    """Label every row of a flat export and upsert into the output table.

    Returns (output table after the run or ``existing_output`` when nothing
    was written, one-row summary of rows read and rows scored).
    """
    export = load_feedback_export(read_export(spark, export_path, fmt), keep_position=True)
    rows, n_rows = _stage(export, f"{work_dir}/selected")
    summary_schema = "rows_read long, rows_scored long"
    if n_rows == 0:
        return existing_output, spark.createDataFrame([(0, 0)], summary_schema)
    result = score_rows(rows, work_dir, classifier, run_time, keep=[POSITION_FILE, POSITION_ROW], **options)
    scored = result.rows_scored
    summary = spark.createDataFrame([(n_rows, scored)], summary_schema)
    if scored == 0:
        return existing_output, summary
    return upsert_results(result.scored, existing_output, output_path), summary


def score_feedback_file(spark: SparkSession, tables_dir: str, classifier=None, run_time: dt.datetime | None = None, output_path: str | None = None) -> DataFrame:
    """Label the whole feedback export, upsert it into the output table, and return that.

    The new version is written to ``output_path``, by default below the
    checkpoint folder; a table already there is the one that is updated. The
    run's report lies beside it.
    """
    t = Tables(spark, tables_dir)
    work = _work(spark, "score-feedback-file")
    existing = spark.read.schema(OUTPUT_SCHEMA).parquet(output_path) if output_path and sinks.path_exists(spark, output_path) else t.output
    output_path = output_path or f"{work}/output"
    table, summary = score_file(spark, table_path(tables_dir, "feedback_export"), output_path, existing, work, classifier, run_time, delay=0.0)
    summary.write.parquet(f"{sinks.run_folder(output_path, utc_run_time(run_time))}/report")
    return table.select(*OUTPUT_COLUMNS)


def score_all(
    spark: SparkSession, export_path: str, csv_path: str, work_dir: str, classifier=None, fmt: str = "parquet", **options
) -> DataFrame:
    """Whole-file scoring: drop blank bot messages, classify, clean replies
    leniently, and overwrite a CSV of eleven columns (no scoring time).
    The previous file stays when nothing scores."""
    export = load_feedback_export(read_export(spark, export_path, fmt))
    rows, _ = _stage(drop_blank_messages(export), f"{work_dir}/selected")
    result = score_rows(rows, work_dir, classifier, style="full", with_time=False, **options)
    if result.rows_scored:
        sinks.write_csv(result.scored.select(*SCORED_COLUMNS_NO_TIME), csv_path)
    return result.scored.select(*SCORED_COLUMNS_NO_TIME)


def score_all_feedback_file(spark: SparkSession, tables_dir: str, classifier=None) -> DataFrame:
    """Label the whole export (blank bot messages dropped) into an eleven-column CSV."""
    work = _work(spark, "score-all-feedback-file")
    return score_all(spark, table_path(tables_dir, "feedback_export"), f"{work}/scored.csv", work, classifier, delay=0.0)


def score_preview(
    spark: SparkSession, export_path: str, csv_path: str, work_dir: str, classifier=None, n: int = 5, fmt: str = "parquet", **options
) -> DataFrame:
    """Quick check: the first ``n`` export rows by stored position, rows
    lacking either text skipped, replies cleaned the preview way. Writes the
    scored rows to ``csv_path`` and every row with its raw reply beside it
    to ``csv_path``\\_replies."""
    head = first_rows(read_export(spark, export_path, fmt), n)
    typed = load_feedback_export(head.drop("row_position"), keep_position=True)
    rows, _ = _stage(require_both_texts(typed), f"{work_dir}/selected")
    result = score_rows(rows, work_dir, classifier, style="mini", with_time=False, keep=[POSITION_FILE, POSITION_ROW], **options)
    scored = result.scored.select(*SCORED_COLUMNS_NO_TIME)
    if result.rows_scored:
        sinks.write_csv(scored, csv_path)
    shown = rows.withColumn("request_id", pair_id("system_message", "user_comment")).join(
        result.replies.select("request_id", F.col("reply").alias("raw_reply")), "request_id", "left"
    )
    sinks.write_csv(shown.select(*CARRIED_COLUMNS, "raw_reply"), f"{csv_path}_replies")
    return scored


def score_feedback_preview(spark: SparkSession, tables_dir: str, classifier=None, n: int = 5) -> DataFrame:
    """Label the first five export rows as a quick check (eleven columns)."""
    work = _work(spark, "score-feedback-preview")
    return score_preview(spark, table_path(tables_dir, "feedback_export"), f"{work}/preview.csv", work, classifier, n, delay=0.0)


def resume_from_replies(
    unified: DataFrame, replies: DataFrame, existing_output: DataFrame, append_path: str, work_dir: str, run_time: dt.datetime | None = None
) -> DataFrame:
    """Finish a stopped run from staged replies, without calling the classifier.

    Per (source, key) the newest staged reply counts; when it parses under
    the main cleaning and the key is not yet in the output (nulls equal),
    the unified row of that source is appended with its labels.
    """
    latest = with_parsed_reply(latest_replies(replies), "reply", "main", "p").select(*SOURCED_KEY, "p")
    valid = latest.where(F.col("p.status") == STATUS_OK).select(
        *[F.col(k).alias("r_" + k) for k in SOURCED_KEY],
        F.col("p.sentiment_score").alias("sentiment_score"),
        F.col("p.sentiment_type").alias("sentiment_type"),
        F.col("p.aspect").alias("aspect"),
    )
    matched = unified.join(valid, key_match(unified, valid, SOURCED_KEY, ["r_" + k for k in SOURCED_KEY], True), "inner")
    new = absent(matched, existing_output, FEEDBACK_KEY, null_safe=True)
    rows = new.select(*CARRIED_COLUMNS, "sentiment_score", "sentiment_type", "aspect", F.lit(utc_run_time(run_time)).alias("llm_timestamp"))
    staged, n_staged = _stage(rows, f"{work_dir}/scored")
    if n_staged:
        sinks.append_results(staged, append_path)
    return staged


def resume_interrupted_scoring(spark: SparkSession, tables_dir: str, run_time: dt.datetime | None = None, output_path: str | None = None) -> DataFrame:
    """Append rows whose newest staged reply is valid and whose key is not yet scored, at ``output_path`` as ``score_new_feedback`` does."""
    t = Tables(spark, tables_dir)
    existing = _scored_so_far(t, output_path)
    work = _work(spark, "resume-scoring")
    return resume_from_replies(unify.unified_feedback(t), t.replies, existing, output_path or f"{work}/appended", work, run_time)


def compact_table(df: DataFrame, path: str) -> DataFrame:
    """Rewrite an output table with one row per key, the most recently scored winning."""
    sinks.replace_table(compact_output(df), path)
    return df.sparkSession.read.parquet(path)


def compact_sentiment_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (user_id, message_id, user_comment) of the output table, latest scoring kept."""
    work = _work(spark, "compact-output")
    return compact_table(Tables(spark, tables_dir).output, f"{work}/output").select(*OUTPUT_COLUMNS)


def classify_feedback_hosted(spark: SparkSession, tables_dir: str, classifier=None, attempts: int = 3, delay: float = 2.0) -> DataFrame:
    """Label each unified row with a hosted model, up to three attempts per pair of texts.

    Without a ``classifier`` the answers recorded in ``hosted_replies`` stand in
    for the model; pass a ``HostedChatClassifier`` to ask one, with a fixed wait
    after each failure. A row whose attempts all fail keeps a null reply.
    """
    t = Tables(spark, tables_dir)
    work = _work(spark, "classify-feedback")
    rows, _ = _stage(unify.unified_feedback(t), f"{work}/selected")
    answers = classify(build_request_frame(rows, DEFAULT_MODEL), classifier or RecordedAnswers(t.read("hosted_replies")), attempts, delay)
    replies, _ = _stage(with_parsed_reply(answers, "reply", "main", "p"), f"{work}/replies")
    joined = rows.withColumn("request_id", pair_id("system_message", "user_comment")).join(replies, "request_id")
    return joined.select(*SOURCED_KEY, "system_message", "attempts", "error", "reply", "p.*")


def load_feedback_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the export; rows whose ids or time do not parse go to a quarantine table too."""
    typed = load_feedback_export(Tables(spark, tables_dir).export)
    work = _work(spark, "load-export")
    staged, _ = _stage(typed, f"{work}/typed")
    staged.where(~F.col("parse_ok")).write.mode("overwrite").parquet(f"{work}/quarantine")
    return staged


def first_export_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` export rows in stored order, unparsed, with their 0-based position."""
    head = first_rows(read_export(spark, table_path(tables_dir, "feedback_export")), n)
    from feedlens.schemas import EXPORT_COLUMNS

    return head.select("row_position", *EXPORT_COLUMNS)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write an output table as UTF-8 CSV with a header (replacing an earlier
    export only once fully written) and return the file read back, typed."""
    sinks.write_csv(df.select(*OUTPUT_COLUMNS), path)
    return sinks.read_csv(df.sparkSession, path, OUTPUT_SCHEMA)


def export_scored_feedback_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the scored output as CSV and read it back; equal to the table row for row."""
    work = _work(spark, "export-csv")
    return export_csv(Tables(spark, tables_dir).output, f"{work}/feedback_sentiment_output.csv")


def finetuning_examples(scored: DataFrame) -> DataFrame:
    """One chat example per distinct pair of texts, with the labels it was given last.

    Rows with a label outside its domain are left out. Equal times are settled
    by the larger score, then by the later type and aspect.
    """
    labels = ["sentiment_score", "sentiment_type", "aspect"]
    texts = [text_or_empty(c).alias(c) for c in ("system_message", "user_comment")]
    last = scored.where(label_in_domain(*[F.col(c) for c in labels])).groupBy(*texts).agg(F.max(F.struct("llm_timestamp", *labels)).alias("last"))
    rows = last.select("system_message", "user_comment", *[f"last.{c}" for c in labels])
    return rows.withColumn("example", chat_example("system_message", "user_comment", F.struct(*labels)))


def export_finetuning_data(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Write labelled feedback as JSON lines for fine-tuning a chat model, and return the examples.

    The lines replace those at ``export_path`` once all are written; without a
    path they go below the checkpoint folder.
    """
    examples, _ = _stage(finetuning_examples(compact_output(Tables(spark, tables_dir).output)), _work(spark, "finetuning-examples"))
    sinks.replace_table(examples.select("example"), export_path or f"{_work(spark, 'finetuning-export')}/examples", fmt="text")
    return examples
