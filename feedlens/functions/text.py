"""Text predicates and normal forms as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F. Java's (?U)\s covers the first.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_STRIP = r"(?U)\A" + WS_CLASS + r"+|" + WS_CLASS + r"+\z"
_VISIBLE = r"(?U)[^\s\x{1c}-\x{1f}]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_(c), _STRIP, "")


def has_visible_text(c: str | Column) -> Column:
    """True when the text holds any character that is not white space; null stays null."""
    return col_(c).rlike(_VISIBLE)


def is_blank(c: str | Column) -> Column:
    """True when the text is null or only white space (never null itself)."""
    return F.coalesce(~has_visible_text(c), F.lit(True))


def is_whitespace_only(c: str | Column) -> Column:
    """True for a non-empty text made only of white space; false for null or empty."""
    return F.coalesce((F.length(col_(c)) > 0) & ~has_visible_text(c), F.lit(False))


def is_nonempty(c: str | Column) -> Column:
    """True when the text is neither null nor the empty string (never null).

    Written as two plain comparisons so that, used as a filter, both reach
    the Parquet scan as pushed filters.
    """
    return col_(c).isNotNull() & (col_(c) != "")


def text_or_empty(c: str | Column) -> Column:
    """Null text becomes the empty string, so prompts never read 'null'."""
    return F.coalesce(col_(c).cast("string"), F.lit(""))


def pair_id(a: str | Column, b: str | Column) -> Column:
    """A stable identifier of a pair of texts (null taken as empty).

    The first text's length prefixes the concatenation, so different pairs
    never render the same input to the hash.
    """
    left, right = text_or_empty(a), text_or_empty(b)
    return F.sha2(F.concat_ws("\u0000", F.length(left).cast("string"), left, right), 256)
