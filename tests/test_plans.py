"""Physical plans: filters and column pruning reach the Parquet scans, dedup
combines map-side, and no plan pairs rows without a key or leaves the JVM
row by row."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from feedlens.plans import activity, model, quality, replies, reports

LAZY_JOBS = [
    model.unified_feedback,
    model.unscored_feedback,
    model.unscored_feedback_null_safe,
    model.keyword_labels,
    model.distinct_classifier_requests,
    model.classifier_requests,
    replies.reply_status_main,
    replies.model_agreement,
    replies.per_row_processing_state,
    reports.aspect_sentiment_report,
    reports.sentiment_by_activity,
    reports.sentiment_drift_by_aspect,
    reports.rolling_complaint_rate,
    quality.orphan_feedback_events,
    quality.lookup_miss_rates,
    quality.same_instant_ties,
    quality.label_consistency_same_text,
    quality.export_model_diff,
    activity.user_feedback_counts,
    activity.feedback_coverage_by_activity,
    activity.top_flagged_messages,
    activity.feedback_latency_quantiles,
    activity.scoring_cost_estimate,
]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def scan_details(plan: str, table: str) -> list[str]:
    """The formatted-plan blocks of every scan of ``table``."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    return [b for b in blocks if b.startswith("(") and "Scan parquet" in b.splitlines()[0] and f"/{table}.parquet" in b]


def test_unified_feedback_prunes_and_pushes_down(spark, small_dir):
    plan = plan_text(model.unified_feedback(spark, small_dir))
    (ratings,) = scan_details(plan, "fact_chat_msg_feedback")
    assert "ReadSchema: struct<chat_message_id:bigint,comment:string,created_at:timestamp,feedback:string>" in ratings
    assert "IsNotNull(comment)" in ratings and "IsNotNull(feedback)" in ratings and "IsNotNull(chat_message_id)" in ratings
    (flags,) = scan_details(plan, "fact_chat_manualflag")
    # Flags need only the key columns: the time is not read at all.
    assert "ReadSchema: struct<chat_message_id:bigint,comment:string>" in flags
    (messages,) = scan_details(plan, "fact_chat_msg")
    assert "ReadSchema: struct<id:bigint,chat_id:bigint,user_id:bigint,created_at:timestamp,text_content:string>" in messages
    assert "IsNotNull(id)" in messages
    (chats,) = scan_details(plan, "fact_chat")
    assert "ReadSchema: struct<id:bigint,user_id:bigint,activity_id:bigint>" in chats


def test_each_source_table_is_scanned_once(spark, small_dir):
    plan = plan_text(model.unified_feedback(spark, small_dir))
    for table in ["fact_chat_msg_feedback", "fact_chat_manualflag", "fact_chat_msg", "fact_chat", "fact_chat_activity", "dim_users"]:
        assert len(scan_details(plan, table)) == 1, table


@pytest.mark.parametrize(
    "job,extra",
    [
        (quality.export_model_diff, ["feedback_export"]),
        (replies.per_row_processing_state, ["feedback_sentiment_output", "label_replies"]),
    ],
)
def test_jobs_over_the_unified_table_build_it_once(spark, small_dir, job, extra):
    plan = plan_text(job(spark, small_dir))
    for table in ["fact_chat_msg_feedback", "fact_chat_manualflag", "fact_chat_msg", "fact_chat", *extra]:
        assert len(scan_details(plan, table)) == 1, table


def test_newest_event_is_combined_before_the_shuffle(spark, small_dir):
    plan = plan_text(model.unified_feedback(spark, small_dir), "simple")
    # A partial aggregate below the exchange means a hot key is collapsed
    # inside each map task before any row moves.
    assert re.search(r"partial_max\(struct\(created_at", plan)
    lines = plan.splitlines()
    partial = next(i for i, line in enumerate(lines) if "partial_max(struct(created_at" in line)
    assert any("Exchange hashpartitioning(chat_message_id" in line for line in lines[:partial])


def test_daily_volume_reads_only_time_comment_and_value(spark, small_dir):
    plan = plan_text(activity.feedback_volume_daily(spark, small_dir))
    (ratings,) = scan_details(plan, "fact_chat_msg_feedback")
    assert "ReadSchema: struct<comment:string,created_at:timestamp,feedback:string>" in ratings
    (flags,) = scan_details(plan, "fact_chat_manualflag")
    assert "ReadSchema: struct<comment:string,created_at:timestamp>" in flags


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_keyless_joins_or_row_udfs(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir), "simple")
    for operator in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]:
        assert operator not in plan, f"{job.__name__} plans {operator}"
