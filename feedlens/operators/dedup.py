"""Keeping one row per key with an explicit, total order.

Every 'latest row wins' rule is written as ``max`` over an ordering struct
followed by the row itself. ``max`` is an ordinary aggregate, so Spark
combines map-side before the shuffle and a key holding a large share of the
rows never has to be sorted or buffered in one task, unlike a
``row_number`` window. Struct comparison is field by field with null lowest,
which gives 'descending, nulls last' for every ordering field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.schemas import FEEDBACK_KEY, OUTPUT_COLUMNS


def keep_latest(df: DataFrame, keys: list[str], order: list[Column | str], count_as: str | None = None) -> DataFrame:
    """One row per ``keys`` (nulls equal): the one that is largest by ``order``.

    ``order`` fields compare in turn, each descending with nulls last; the
    remaining columns break any tie that is left, so the result does not
    depend on partitioning. ``count_as`` adds the group's row count.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    cols = df.columns
    payload = F.struct(*[F.col(f"`{c}`") for c in cols])
    aggs = [F.max(F.struct(F.struct(*order_cols).alias("o"), payload.alias("row"))).alias("w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*[F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(keys)]).agg(*aggs)
    out = [F.col(f"w.row.`{c}`").alias(c) for c in cols]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out)


def compact_output(out: DataFrame) -> DataFrame:
    """One row per (user_id, message_id, user_comment) of a scored output table:
    latest ``llm_timestamp``, then ``source_type`` descending, then the
    remaining columns in table order, each descending with nulls last."""
    # The row itself, in table order, follows the ordering fields as the tie-break.
    return keep_latest(out.select(*OUTPUT_COLUMNS), FEEDBACK_KEY, ["llm_timestamp", "source_type"])
