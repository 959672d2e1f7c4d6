"""Unify ratings and flags into one deduplicated feedback table.

Both halves follow one plan:

1. admit events: a rating needs a non-empty comment and a rating value, a
   flag a non-empty comment (white-space-only comments are admitted);
2. keep the newest event per (message, comment). The feedback key
   (user, message, comment) is a function of (message, comment) once the
   message and chat are joined, so the dedup runs *before* the joins as a
   plain aggregation with map-side partial aggregation. A hot message or a
   repeated comment collapses inside each map task instead of piling up in
   one reducer;
3. join the surviving events to their message and the message's chat
   (inner: events lacking either are lost), then look up the activity and
   the user type (left: a miss keeps the row).

The halves differ on purpose. A rating row takes user id and user type
from the *chat's* user, looked up in ``dim_users`` (both null on a miss),
and the activity ``name``. A flag row takes the chat's user id as is, the
user type of the *message's* user and the activity ``display_name``.

Ratings and flags travel through the joins as one union, so the message and
chat tables are shuffled once, not once per half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import is_nonempty
from feedlens.schemas import FLAG_FEEDBACK_TYPE, FLAG_SOURCE, RATING_SOURCE, UNIFIED_COLUMNS
from feedlens.sources.tables import Tables


def commented_ratings(ratings: DataFrame) -> DataFrame:
    """Rating events with a non-empty comment and a non-null rating value; repeats stay."""
    return ratings.where(is_nonempty("comment") & F.col("feedback").isNotNull())


def commented_flags(flags: DataFrame) -> DataFrame:
    """Flag events with a non-empty comment; repeats stay."""
    return flags.where(is_nonempty("comment"))


def newest_event_order() -> Column:
    """Ordering struct for 'newest event wins': later time first, null times last,
    then the larger rating value. ``max`` of it picks the winner."""
    return F.struct(F.col("created_at"), F.col("feedback"))


def latest_rating_events(ratings: DataFrame) -> DataFrame:
    """The winning rating per (chat_message_id, comment), tagged as a rating."""
    return (
        commented_ratings(ratings)
        .where(F.col("chat_message_id").isNotNull())
        .groupBy("chat_message_id", "comment")
        .agg(F.max(newest_event_order()).alias("w"))
        .select(
            "chat_message_id",
            "comment",
            F.col("w.feedback").alias("feedback"),
            F.lit(RATING_SOURCE).alias("source_type"),
        )
    )


def latest_flag_events(flags: DataFrame) -> DataFrame:
    """One flag per (chat_message_id, comment): every other column follows from the message."""
    return (
        commented_flags(flags)
        .where(F.col("chat_message_id").isNotNull())
        .select("chat_message_id", "comment")
        .distinct()
        .select(
            "chat_message_id",
            "comment",
            F.lit(FLAG_FEEDBACK_TYPE).alias("feedback"),
            F.lit(FLAG_SOURCE).alias("source_type"),
        )
    )


def conform_events(events: DataFrame, tables: Tables, extra: tuple[str, ...] = ()) -> DataFrame:
    """Join deduplicated, source-tagged events to messages, chats, activities
    and users and project them to the unified feedback columns (plus the
    ``extra`` event columns, passed through)."""
    msg = tables.messages.select(
        F.col("id").alias("m_id"),
        F.col("chat_id").alias("m_chat_id"),
        F.col("user_id").alias("m_user_id"),
        F.col("created_at").alias("m_created_at"),
        F.col("text_content").alias("m_text"),
    )
    chat = tables.chats.select(
        F.col("id").alias("c_id"), F.col("user_id").alias("c_user_id"), F.col("activity_id").alias("c_activity_id")
    )
    activity = tables.activities.select(
        F.col("id").alias("a_id"), F.col("name").alias("a_name"), F.col("display_name").alias("a_display_name")
    )
    users = tables.users.select(F.col("user_id").alias("u_user_id"), F.col("user_type_name").alias("u_type"))

    is_rating = F.col("source_type") == RATING_SOURCE
    joined = (
        events.join(msg, events["chat_message_id"] == msg["m_id"], "inner")
        .join(chat, F.col("m_chat_id") == chat["c_id"], "inner")
        .join(activity, F.col("c_activity_id") == activity["a_id"], "left")
        .withColumn("lookup_user_id", F.when(is_rating, F.col("c_user_id")).otherwise(F.col("m_user_id")))
        .join(users, F.col("lookup_user_id") == users["u_user_id"], "left")
    )
    return joined.select(
        F.col("m_created_at").alias("timestamp"),
        F.col("m_text").alias("system_message"),
        F.col("comment").alias("user_comment"),
        F.col("source_type"),
        F.when(is_rating, F.col("a_name")).otherwise(F.col("a_display_name")).alias("activity_name"),
        F.col("u_type").alias("user_type_name"),
        F.when(is_rating, F.col("u_user_id")).otherwise(F.col("c_user_id")).alias("user_id"),
        F.col("m_chat_id").alias("chat_id"),
        F.col("m_id").alias("message_id"),
        F.col("feedback").alias("user_feedback_type"),
        *extra,
    )


def rating_feedback_rows(tables: Tables) -> DataFrame:
    """The rating half of the unified feedback."""
    return conform_events(latest_rating_events(tables.ratings), tables)


def flag_feedback_rows(tables: Tables) -> DataFrame:
    """The flag half of the unified feedback."""
    return conform_events(latest_flag_events(tables.flags), tables)


def unified_feedback(tables: Tables) -> DataFrame:
    """Ratings and flags in one table, newest event per key within each source.

    The key (user_id, message_id, user_comment) is unique within a source but
    not across sources: a rating and a flag with the same key are two rows.
    """
    events = latest_rating_events(tables.ratings).unionByName(latest_flag_events(tables.flags))
    return conform_events(events, tables).select(*UNIFIED_COLUMNS)


def unified_from_events(tables: Tables, ratings: DataFrame | None, flags: DataFrame | None) -> DataFrame:
    """Unified rows built from the given event frames (either may be None)."""
    parts = []
    if ratings is not None:
        parts.append(latest_rating_events(ratings))
    if flags is not None:
        parts.append(latest_flag_events(flags))
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    return conform_events(events, tables).select(*UNIFIED_COLUMNS)


def publish_model(df: DataFrame, name: str = "user_feedback_and_flags", path: str | None = None) -> DataFrame:
    """Expose the unified table as a temporary view, or write it as a table at ``path``.

    A view is replaced atomically in the catalog; a written table is replaced
    only after the new version is complete (see ``sinks.replace_table``).
    """
    if path is None:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    from feedlens.sources.sinks import replace_table

    replace_table(df, path)
    return df.sparkSession.read.parquet(path)
