"""Batch and stream scans of the warehouse tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns a job uses are selected, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SOURCE_TABLES = [
    "fact_chat",
    "fact_chat_msg",
    "fact_chat_msg_feedback",
    "fact_chat_manualflag",
    "fact_chat_activity",
    "dim_users",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table of a table folder."""
    return spark.read.parquet(table_path(base, name))


def read_stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of a table folder as a stream of newly arriving files.

    The folder may hold the table as a single file or as a directory of part
    files; new files that match are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A directory dataset is streamed as is; a single file is matched by name
    # inside its folder, since the file source lists folders.
    path = table_path(base, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


class Tables:
    """Lazy access to the tables of one folder, projected to the used columns."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def chats(self) -> DataFrame:
        return self.read("fact_chat").select("id", "user_id", "activity_id")

    @property
    def messages(self) -> DataFrame:
        return self.read("fact_chat_msg").select("id", "chat_id", "user_id", "created_at", "text_content")

    @property
    def ratings(self) -> DataFrame:
        return self.read("fact_chat_msg_feedback").select("chat_message_id", "comment", "created_at", "feedback")

    @property
    def flags(self) -> DataFrame:
        return self.read("fact_chat_manualflag").select("chat_message_id", "comment", "created_at")

    @property
    def activities(self) -> DataFrame:
        return self.read("fact_chat_activity").select("id", "name", "display_name")

    @property
    def users(self) -> DataFrame:
        return self.read("dim_users").select("user_id", "user_type_name")

    @property
    def output(self) -> DataFrame:
        return self.read("feedback_sentiment_output")

    @property
    def replies(self) -> DataFrame:
        return self.read("label_replies")

    @property
    def export(self) -> DataFrame:
        return self.read("feedback_export")
