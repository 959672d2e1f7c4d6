"""Reports, quality checks and activity views, each checked against its SQL form."""

from __future__ import annotations

import pytest

from feedlens.plans import activity, quality, replies, reports, scoring
from feedlens.streaming import jobs as streams
from tests.conftest import assert_same_rows, duck

CASES = [
    (scoring.compact_sentiment_output, reports.COMPACT_SENTIMENT_OUTPUT_SQL),
    (reports.aspect_sentiment_report, reports.ASPECT_SENTIMENT_REPORT_SQL),
    (reports.sentiment_by_source_type, reports.SENTIMENT_BY_SOURCE_TYPE_SQL),
    (reports.sentiment_by_activity, reports.SENTIMENT_BY_ACTIVITY_SQL),
    (reports.sentiment_by_user_type, reports.SENTIMENT_BY_USER_TYPE_SQL),
    (reports.weekly_sentiment_trend, reports.WEEKLY_SENTIMENT_TREND_SQL),
    (reports.sentiment_drift_by_aspect, reports.SENTIMENT_DRIFT_BY_ASPECT_SQL),
    (reports.rolling_complaint_rate, reports.ROLLING_COMPLAINT_RATE_SQL),
    (reports.negative_feedback_alerts, reports.NEGATIVE_FEEDBACK_ALERTS_SQL),
    (quality.orphan_feedback_events, quality.ORPHAN_FEEDBACK_EVENTS_SQL),
    (quality.repeated_feedback_events, quality.REPEATED_FEEDBACK_EVENTS_SQL),
    (quality.lookup_miss_rates, quality.LOOKUP_MISS_RATES_SQL),
    (quality.late_feedback_events, quality.LATE_FEEDBACK_EVENTS_SQL),
    (quality.message_user_mismatch, quality.MESSAGE_USER_MISMATCH_SQL),
    (quality.null_user_reappends, quality.NULL_USER_REAPPENDS_SQL),
    (quality.stale_output_keys, quality.STALE_OUTPUT_KEYS_SQL),
    (quality.rating_flips, quality.RATING_FLIPS_SQL),
    (quality.same_instant_ties, quality.SAME_INSTANT_TIES_SQL),
    (quality.invalid_output_rows, quality.INVALID_OUTPUT_ROWS_SQL),
    (quality.duplicate_feedback_keys, quality.DUPLICATE_FEEDBACK_KEYS_SQL),
    (quality.label_consistency_same_text, quality.LABEL_CONSISTENCY_SAME_TEXT_SQL),
    (quality.comment_variant_groups, quality.COMMENT_VARIANT_GROUPS_SQL),
    (activity.user_feedback_counts, activity.USER_FEEDBACK_COUNTS_SQL),
    (activity.repeat_complainers, activity.REPEAT_COMPLAINERS_SQL),
    (activity.feedback_coverage_by_activity, activity.FEEDBACK_COVERAGE_BY_ACTIVITY_SQL),
    (activity.feedback_type_mix_by_activity, activity.FEEDBACK_TYPE_MIX_BY_ACTIVITY_SQL),
    (activity.top_flagged_messages, activity.TOP_FLAGGED_MESSAGES_SQL),
    (activity.most_common_comments, activity.MOST_COMMON_COMMENTS_SQL),
    (activity.feedback_volume_daily, activity.FEEDBACK_VOLUME_DAILY_SQL),
    (activity.scoring_cost_estimate, activity.SCORING_COST_ESTIMATE_SQL),
    (replies.latest_reply_per_key, replies.LATEST_REPLY_PER_KEY_SQL),
    (replies.retry_outcomes, replies.RETRY_OUTCOMES_SQL),
    (scoring.load_feedback_export_job, scoring.LOAD_FEEDBACK_EXPORT_SQL),
    (scoring.score_all_feedback_file, scoring.SCORE_ALL_FEEDBACK_FILE_SQL),
    (scoring.export_scored_feedback_csv, scoring.EXPORT_SCORED_FEEDBACK_CSV_SQL),
    (quality.export_model_diff, quality.EXPORT_MODEL_DIFF_SQL),
    (streams.stream_negative_alerts, streams.STREAM_NEGATIVE_ALERTS_SQL),
    (activity.unscored_backlog_by_week, activity.UNSCORED_BACKLOG_BY_WEEK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))
