"""Row filters and projections of the scoring chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.replies import STATUS_OK
from feedlens.functions.text import is_blank, is_nonempty


def drop_blank_messages(df: DataFrame, column: str = "system_message") -> DataFrame:
    """Drop rows whose bot message is null or only white space (any Unicode space)."""
    return df.where(~is_blank(column))


def require_both_texts(df: DataFrame) -> DataFrame:
    """Keep rows whose bot message and comment are both non-empty (white space counts as text)."""
    return df.where(is_nonempty("system_message") & is_nonempty("user_comment"))


def fill_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project to ``schema`` by name; absent columns become typed nulls."""
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def usable_reply(status: str = "p.status", strict: bool = False, in_domain: str = "p.in_domain") -> Column:
    """True for a row whose reply parsed cleanly; with ``strict`` its labels
    must also lie in their domains. Never null, so every row is either usable
    or rejected."""
    usable = F.col(status) == STATUS_OK
    if strict:
        usable = usable & F.col(in_domain)
    return F.coalesce(usable, F.lit(False))


def split_failures(judged: DataFrame, status: str = "p.status", strict: bool = False, in_domain: str = "p.in_domain") -> tuple[DataFrame, DataFrame]:
    """(usable rows, rejected rows) by reply status; with ``strict`` a label
    outside its domain is rejected as well. Every row lands in exactly one."""
    usable = usable_reply(status, strict, in_domain)
    return judged.where(usable), judged.where(~usable)


def project_scored(df: DataFrame, carried: list[str | Column], label: str = "p", scored_at=None) -> DataFrame:
    """The carried columns, the three labels flattened from struct ``label``
    (extra reply keys are not carried) and, when given, the scoring time."""
    cols = [*carried, F.col(f"{label}.sentiment_score").alias("sentiment_score"), F.col(f"{label}.sentiment_type").alias("sentiment_type"), F.col(f"{label}.aspect").alias("aspect")]
    if scored_at is not None:
        cols.append(F.lit(scored_at).alias("llm_timestamp"))
    return df.select(*cols)


def is_empty_batch(df: DataFrame) -> bool:
    """True when there is nothing to do; jobs then leave their outputs untouched."""
    return df.isEmpty()
