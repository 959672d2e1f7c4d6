"""Selecting rows that still need work, by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.schemas import FEEDBACK_KEY


def key_match(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str], null_safe: bool):
    """Join condition comparing keys pairwise, with ``<=>`` when ``null_safe``."""
    conds = [
        left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk] for lk, rk in zip(left_keys, right_keys)
    ]
    return reduce(lambda a, b: a & b, conds)


def distinct_keys(df: DataFrame, keys: list[str], prefix: str = "k_") -> DataFrame:
    """Distinct key tuples, renamed with ``prefix``. The distinct runs with
    map-side partial aggregation, so keys repeated many times (for example
    re-appended null-user rows) collapse before the shuffle."""
    return df.select(*[F.col(k).alias(prefix + k) for k in keys]).distinct()


def unscored(src: DataFrame, out: DataFrame, null_safe: bool = False, keys: list[str] = FEEDBACK_KEY) -> DataFrame:
    """Rows of ``src`` whose key is not in ``out`` (a left anti join).

    With ``null_safe=False`` keys compare with plain equality, as a
    warehouse ``NOT EXISTS`` does: a null never matches, so rows with a null
    user id are selected again on every run. ``null_safe=True`` matches null
    with null, which makes reruns idempotent. The key leaves out the source
    type, so a rating whose key was scored as a flag is not selected.
    """
    out_keys = distinct_keys(out, keys)
    if not null_safe:
        out_keys = out_keys.dropna()
    cond = key_match(src, out_keys, keys, ["k_" + k for k in keys], null_safe)
    return src.join(out_keys, cond, "left_anti")


def present(src: DataFrame, other: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Rows of ``src`` whose key occurs in ``other`` (a left semi join)."""
    other_keys = distinct_keys(other, keys)
    cond = key_match(src, other_keys, keys, ["k_" + k for k in keys], null_safe)
    return src.join(other_keys, cond, "left_semi")


def absent(src: DataFrame, other: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Rows of ``src`` whose key does not occur in ``other`` (a left anti join)."""
    other_keys = distinct_keys(other, keys)
    cond = key_match(src, other_keys, keys, ["k_" + k for k in keys], null_safe)
    return src.join(other_keys, cond, "left_anti")
