"""Cleaning and strict parsing of classifier replies, as column expressions.

A reply should be one JSON object with the keys ``sentiment_score``,
``sentiment_type`` and ``aspect``. Models often wrap it in Markdown code
fences, so three cleaning styles are offered:

``main``    trim; only when the text opens with a fence, drop a leading
            ```json or ``` and a trailing ```, then trim again (case-sensitive)
``mini``    trim; drop a leading ```json or ``` and, independently, a
            trailing ```; trim again (case-sensitive)
``full``    trim; drop fences of any case at the start or end of every line
            with the white space beside them; trim; drop a leading word
            ``json`` of any case; trim

After cleaning, every style applies the same strict parse, giving a status:
``no_response`` (null or empty), ``bad_json`` (not exactly one strict JSON
object), ``missing_keys`` (a label key absent; a key holding null is
present) or ``ok``. Extra keys are ignored and a repeated key keeps its last
value. The score is kept as a long when it is an integer literal or a string
holding an optionally signed integer, else null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.text import WS_CLASS, col_, strip_ws
from feedlens.schemas import ASPECTS, LABEL_COLUMNS, SCORE_MIN, SCORE_MAX, SENTIMENT_TYPES

FENCE = "```"
# One opening fence, with or without the word json, and a closing one; case-sensitive.
_FENCE_ENDS = r"\A```(?:json)?|```\z"
# A fence with the word json may be followed by a bare one.
_OPENING_FENCES = r"\A(?:```json)?(?:```)?"
_CLOSING_FENCE = r"```\z"
# Fences of any case at line edges, with the white space beside them.
_FENCE_LINES = r"(?imdU)^```(?:json)?" + WS_CLASS + r"*|" + WS_CLASS + r"*```$"
# The word json in front, in any case, with the white space after it.
_LEADING_JSON = r"(?iU)\Ajson" + WS_CLASS + "*"

STATUS_OK = "ok"
STATUS_NO_RESPONSE = "no_response"
STATUS_BAD_JSON = "bad_json"
STATUS_MISSING_KEYS = "missing_keys"
REJECT_STATUSES = [STATUS_NO_RESPONSE, STATUS_BAD_JSON, STATUS_MISSING_KEYS]

_CORRUPT = "_corrupt_record"
_LABEL_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in LABEL_COLUMNS] + [T.StructField(_CORRUPT, T.StringType())]
)
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _main_trimmed(text: Column) -> Column:
    return F.when(text.startswith(FENCE), strip_ws(F.regexp_replace(F.regexp_replace(text, _OPENING_FENCES, ""), _CLOSING_FENCE, ""))).otherwise(text)


def _mini_trimmed(text: Column) -> Column:
    return strip_ws(F.regexp_replace(text, _FENCE_ENDS, ""))


def _full_trimmed(text: Column) -> Column:
    return strip_ws(F.regexp_replace(strip_ws(F.regexp_replace(text, _FENCE_LINES, "")), _LEADING_JSON, ""))


# Cleaning of an already trimmed reply, per style.
_TRIMMED = {"main": _main_trimmed, "mini": _mini_trimmed, "full": _full_trimmed}


def clean_main(reply: str | Column) -> Column:
    return _main_trimmed(strip_ws(reply))


def clean_mini(reply: str | Column) -> Column:
    return _mini_trimmed(strip_ws(reply))


def clean_full(reply: str | Column) -> Column:
    return _full_trimmed(strip_ws(reply))


CLEANERS = {"main": clean_main, "mini": clean_mini, "full": clean_full}


def parse_cleaned(text: str | Column) -> Column:
    """Strictly parse a cleaned reply into status, labels and ``in_domain``.

    Returns a struct with fields status, sentiment_score (long),
    sentiment_type, aspect and in_domain (boolean, never null). Labels are
    null unless the status is ok.
    """
    text = col_(text)
    parsed = F.from_json(text, _LABEL_TEXT_SCHEMA, _STRICT_JSON)
    keys = F.json_object_keys(text)
    return _labels(_status(text, parsed, keys, _stands_alone(text)), parsed)


def _stands_alone(text: Column) -> Column:
    """Whether ``text`` is one JSON value with nothing behind it.

    The JSON functions read one value and ignore the rest. Wrapped in a list
    and in an object, the text must fill exactly one place of each: a stray
    bracket that closes the list early leaves the object broken.
    """
    one_item = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return one_item & (F.json_object_keys(F.concat(F.lit('{"r":'), text, F.lit("}"))) == F.array(F.lit("r")))


def _status(text: Column, parsed: Column, keys: Column, alone: Column) -> Column:
    one_object = F.coalesce(
        parsed[_CORRUPT].isNull()
        & keys.isNotNull()
        & text.endswith("}")
        & alone,
        F.lit(False),
    )
    has_keys = F.coalesce(
        F.array_contains(keys, "sentiment_score")
        & F.array_contains(keys, "sentiment_type")
        & F.array_contains(keys, "aspect"),
        F.lit(False),
    )
    return (
        F.when(text.isNull() | (text == ""), F.lit(STATUS_NO_RESPONSE))
        .when(~one_object, F.lit(STATUS_BAD_JSON))
        .when(~has_keys, F.lit(STATUS_MISSING_KEYS))
        .otherwise(F.lit(STATUS_OK))
    )


def _labels(status: Column, parsed: Column) -> Column:
    ok = status == STATUS_OK
    raw_score = parsed["sentiment_score"]
    score = F.when(ok & raw_score.rlike(_INTEGER_TEXT), raw_score.try_cast("long"))
    sentiment_type = F.when(ok, parsed["sentiment_type"])
    aspect = F.when(ok, parsed["aspect"])
    return F.struct(
        status.alias("status"),
        score.alias("sentiment_score"),
        sentiment_type.alias("sentiment_type"),
        aspect.alias("aspect"),
        label_in_domain(score, sentiment_type, aspect, ok).alias("in_domain"),
    )


def label_in_domain(score: Column, sentiment_type: Column, aspect: Column, ok: Column | None = None) -> Column:
    """True when the score lies in -2..2 and both labels are in their vocabularies (case-sensitive)."""
    cond = score.between(SCORE_MIN, SCORE_MAX) & sentiment_type.isin(SENTIMENT_TYPES) & aspect.isin(ASPECTS)
    if ok is not None:
        cond = ok & cond
    return F.coalesce(cond, F.lit(False))


def parse_reply(reply: str | Column, style: str = "main") -> Column:
    """Clean ``reply`` in the given style and parse it strictly (see module doc).

    A single expression; prefer ``with_parsed_reply`` on DataFrames, which
    evaluates the cleaning and the JSON parse once per row.
    """
    return parse_cleaned(CLEANERS[style](reply))


def with_parsed_reply(df: DataFrame, reply: str = "reply", style: str = "main", out: str = "p") -> DataFrame:
    """Add struct column ``out`` (status, labels, in_domain) parsed from ``reply``.

    The cleaned text, the parsed object and the key list are computed in
    separate projections. Spark keeps projections apart when merging them
    would repeat an expensive expression, so each regex and each JSON parse
    runs once per row instead of once per reference.
    """
    trimmed, clean, parsed, keys, alone, status = (
        f"__{out}_{n}" for n in ("trimmed", "clean", "parsed", "keys", "alone", "status")
    )
    staged = (
        df.withColumn(trimmed, strip_ws(F.col(reply)))
        .withColumn(clean, _TRIMMED[style](F.col(trimmed)))
        .withColumn(parsed, F.from_json(F.col(clean), _LABEL_TEXT_SCHEMA, _STRICT_JSON))
        .withColumn(keys, F.json_object_keys(F.col(clean)))
        .withColumn(alone, _stands_alone(F.col(clean)))
    )
    staged = staged.withColumn(status, _status(F.col(clean), F.col(parsed), F.col(keys), F.col(alone)))
    return staged.withColumn(out, _labels(F.col(status), F.col(parsed))).drop(trimmed, clean, parsed, keys, alone, status)


def bad_label_fields(score: Column, sentiment_type: Column, aspect: Column) -> Column:
    """Names of the labels that are null or outside their domain, in label order."""
    return F.filter(
        F.array(
            F.when(~F.coalesce(score.between(SCORE_MIN, SCORE_MAX), F.lit(False)), F.lit("sentiment_score")),
            F.when(~F.coalesce(sentiment_type.isin(SENTIMENT_TYPES), F.lit(False)), F.lit("sentiment_type")),
            F.when(~F.coalesce(aspect.isin(ASPECTS), F.lit(False)), F.lit("aspect")),
        ),
        lambda x: x.isNotNull(),
    )
