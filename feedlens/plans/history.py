"""The unified feedback as it stood at any time: every row with its earlier versions.

A rating can be given again with another value; then the row changes, and the
version before it ends. Versions are rebuilt only for messages that newly loaded
events belong to, since a late event may split a version that looked settled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators import unify
from feedlens.schemas import FLAG_FEEDBACK_TYPE, FLAG_SOURCE, RATING_SOURCE, UNIFIED_COLUMNS
from feedlens.session import scratch_path
from feedlens.sources import sinks
from feedlens.sources.tables import Tables


def _changes(ratings: DataFrame, flags: DataFrame) -> DataFrame:
    """Per (source, message, comment) the instants at which its value changed, until when each value held.

    Of events at one instant the largest value counts. Events without a time
    come before all others.
    """
    rated = unify.commented_ratings(ratings).select("chat_message_id", "comment", "created_at", "feedback", F.lit(RATING_SOURCE).alias("source_type"))
    flagged = unify.commented_flags(flags).select("chat_message_id", "comment", "created_at", F.lit(FLAG_FEEDBACK_TYPE).alias("feedback"), F.lit(FLAG_SOURCE).alias("source_type"))
    key = ["source_type", "chat_message_id", "comment"]
    instants = rated.unionByName(flagged).where("chat_message_id is not null").groupBy(*key, "created_at").agg(F.max("feedback").alias("feedback"))
    in_time = Window.partitionBy(*key).orderBy(F.asc_nulls_first("created_at"))
    before = F.lag("feedback").over(in_time)
    changed = instants.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("feedback"))).drop("before")
    return changed.withColumnRenamed("created_at", "valid_from").withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*key).orderBy(F.asc_nulls_first("valid_from"))))


def feedback_versions(tables: Tables, ratings: DataFrame | None = None, flags: DataFrame | None = None) -> DataFrame:
    """Every version of every unified row, from all events or only those given."""
    changes = _changes(tables.ratings if ratings is None else ratings, tables.flags if flags is None else flags)
    return unify.conform_events(changes, tables, extra=("valid_from", "valid_to")).select(*UNIFIED_COLUMNS, "valid_from", "valid_to")


def as_of(history: DataFrame, at: Column) -> DataFrame:
    """The unified rows as they stood at one time."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*UNIFIED_COLUMNS)


def update_history(tables: Tables, path: str, messages: DataFrame) -> DataFrame:
    """Rebuild the versions at ``path`` for ``messages`` (message_id), those of newly loaded events; keep all others."""
    spark = tables.spark
    touched = messages.select(F.col("message_id").alias("touched")).distinct()
    of_touched = lambda events: events.join(touched, F.col("chat_message_id") == F.col("touched"), "left_semi")
    fresh = feedback_versions(tables, of_touched(tables.ratings), of_touched(tables.flags))
    kept = spark.read.schema(fresh.schema).parquet(path).join(touched, F.col("message_id") == F.col("touched"), "left_anti")
    sinks.replace_table(kept.unionByName(fresh), path)
    return spark.read.schema(fresh.schema).parquet(path)


def unified_feedback_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the unified feedback with all versions of its rows to ``path``, by default below the checkpoint folder."""
    versions = feedback_versions(Tables(spark, tables_dir))
    path = path or f"{scratch_path(spark, 'feedback-history')}/versions"
    sinks.replace_table(versions, path)
    return spark.read.schema(versions.schema).parquet(path)
