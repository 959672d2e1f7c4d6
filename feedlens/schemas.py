"""Column lists, key definitions and label vocabularies shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the unified feedback table, in table order.
UNIFIED_COLUMNS = [
    "timestamp",
    "system_message",
    "user_comment",
    "source_type",
    "activity_name",
    "user_type_name",
    "user_id",
    "chat_id",
    "message_id",
    "user_feedback_type",
]

# Columns carried from a unified row into the scored output, in output order.
CARRIED_COLUMNS = [
    "user_id",
    "chat_id",
    "message_id",
    "timestamp",
    "user_comment",
    "system_message",
    "source_type",
    "user_feedback_type",
]

LABEL_COLUMNS = ["sentiment_score", "sentiment_type", "aspect"]

# Scored output without and with the scoring time.
SCORED_COLUMNS_NO_TIME = CARRIED_COLUMNS + LABEL_COLUMNS
OUTPUT_COLUMNS = SCORED_COLUMNS_NO_TIME + ["llm_timestamp"]

# Required columns of a flat feedback file (the carried columns).
REQUIRED_EXPORT_COLUMNS = [
    "timestamp",
    "system_message",
    "user_comment",
    "source_type",
    "user_id",
    "chat_id",
    "message_id",
    "user_feedback_type",
]
EXPORT_COLUMNS = [
    "timestamp",
    "system_message",
    "user_comment",
    "source_type",
    "activity_name",
    "user_type_name",
    "user_id",
    "chat_id",
    "message_id",
    "user_feedback_type",
]

# The feedback key used for dedup, incremental selection and upsert.
FEEDBACK_KEY = ["user_id", "message_id", "user_comment"]
# The key of a unified row: the feedback key within one source.
SOURCED_KEY = ["source_type", "user_id", "message_id", "user_comment"]

RATING_SOURCE = "message_feedback"
FLAG_SOURCE = "user_flag"
FLAG_FEEDBACK_TYPE = "flag"

# Allowed label values, as the classifier prompt states them.
SCORE_MIN, SCORE_MAX = -2, 2
SENTIMENT_TYPES = ["complaint", "suggestion", "compliment", "neutral"]
ASPECTS = [
    "response_quality",
    "completeness",
    "speed_or_timing",
    "interface_or_functionality",
    "praise",
]

UNIFIED_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("system_message", T.StringType()),
        T.StructField("user_comment", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("activity_name", T.StringType()),
        T.StructField("user_type_name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("user_feedback_type", T.StringType()),
    ]
)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("user_comment", T.StringType()),
        T.StructField("system_message", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("user_feedback_type", T.StringType()),
        T.StructField("sentiment_score", T.LongType()),
        T.StructField("sentiment_type", T.StringType()),
        T.StructField("aspect", T.StringType()),
        T.StructField("llm_timestamp", T.TimestampType()),
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("chat_message_id", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("feedback", T.StringType()),
    ]
)

FLAGS_SCHEMA = T.StructType(
    [
        T.StructField("chat_message_id", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

REPLIES_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("user_comment", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("reply", T.StringType()),
        T.StructField("replied_at", T.TimestampType()),
    ]
)
