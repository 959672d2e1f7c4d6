"""The flat feedback export: all-text cells turned into typed columns.

An export holds the ten unified-feedback columns as text, in any order.
Empty cells mean null. Ids are the integer value of the text after trimming
white space; the timestamp is ISO-8601 with ``T`` or a space between date
and time, an optional fraction and an optional ``Z``, read as UTC. A
non-empty id or time that does not parse becomes null and marks the row
with ``parse_ok = false`` so it can be quarantined. Texts are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.text import strip_ws
from feedlens.schemas import EXPORT_COLUMNS, REQUIRED_EXPORT_COLUMNS

ID_COLUMNS = ["user_id", "chat_id", "message_id"]
TEXT_COLUMNS = ["system_message", "user_comment", "source_type", "activity_name", "user_type_name", "user_feedback_type"]
_ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)Z?\z"
_INTEGER = r"^[+-]?[0-9]+\z"
POSITION_FILE, POSITION_ROW = "_src_file", "_src_row"


def _sql_id(name: str, ws: str) -> str:
    trimmed = f"regexp_replace(NULLIF({name}, ''), '^{ws}+|{ws}+$', '', 'g')"
    return f"CASE WHEN regexp_matches({trimmed}, '^[+-]?[0-9]+$') THEN TRY_CAST({trimmed} AS BIGINT) END"


def load_export_cte(ws_class: str) -> str:
    """SQL common table expression ``typed_export`` stating the typing rules
    over a ``feedback_export`` table of text columns."""
    iso = _ISO_TIME.replace("\\", "\\")
    ts = f"CASE WHEN regexp_matches(NULLIF(\"timestamp\", ''), '{iso}') THEN TRY_CAST(regexp_replace(\"timestamp\", '{iso}', '\\1T\\2Z') AS TIMESTAMPTZ) END"
    ids = {n: _sql_id(n, ws_class) for n in ID_COLUMNS}
    ok = " AND ".join(
        [f"(NULLIF(\"timestamp\", '') IS NULL OR ({ts}) IS NOT NULL)"] + [f"(NULLIF({n}, '') IS NULL OR ({ids[n]}) IS NOT NULL)" for n in ID_COLUMNS]
    )
    texts = ", ".join(f"NULLIF({n}, '') AS {n}" for n in TEXT_COLUMNS if n not in ("user_feedback_type",))
    return f"""typed_export AS (
  SELECT {ts} AS "timestamp", {texts},
         {ids['user_id']} AS user_id, {ids['chat_id']} AS chat_id, {ids['message_id']} AS message_id,
         NULLIF(user_feedback_type, '') AS user_feedback_type, {ok} AS parse_ok
  FROM feedback_export
)"""


def require_columns(df: DataFrame, names: list[str] = REQUIRED_EXPORT_COLUMNS) -> None:
    """Raise one ValueError naming every required column that ``df`` lacks; extras pass."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add the stored position of each row: source file path and row index in it.

    Parquet scans expose the exact row index; other formats fall back to the
    row's order within its (unsplit) file.
    """
    meta = df.select("_metadata").schema["_metadata"].dataType
    row = F.col("_metadata.row_index") if "row_index" in meta.fieldNames() else F.monotonically_increasing_id()
    return df.withColumn(POSITION_FILE, F.col("_metadata.file_path")).withColumn(POSITION_ROW, row)


def _empty_as_null(c: Column) -> Column:
    return F.when(c != "", c)


def parse_id(c: Column) -> Column:
    trimmed = strip_ws(c)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("long"))


def parse_time(c: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; null when it does not parse or is impossible."""
    iso = F.regexp_replace(c, _ISO_TIME, "$1T$2Z")
    return F.when(c.rlike(_ISO_TIME), iso.try_cast("timestamp"))


def load_feedback_export(df: DataFrame, keep_position: bool = False) -> DataFrame:
    """Type an all-text export; absent metadata columns become null.

    Returns the unified-feedback columns plus ``parse_ok``; with
    ``keep_position`` also the stored position columns (which must already
    be present, see ``with_stored_position``).
    """
    require_columns(df)
    cols = []
    ok_parts = []
    for name in EXPORT_COLUMNS:
        if name not in df.columns:
            cols.append(F.lit(None).cast("long" if name in ID_COLUMNS else "string").alias(name))
            continue
        raw = _empty_as_null(F.col(f"`{name}`").cast("string"))
        if name in ID_COLUMNS:
            parsed = parse_id(raw)
        elif name == "timestamp":
            parsed = parse_time(raw)
        else:
            cols.append(raw.alias(name))
            continue
        cols.append(parsed.alias(name))
        ok_parts.append(raw.isNull() | parsed.isNotNull())
    ok = ok_parts[0]
    for part in ok_parts[1:]:
        ok = ok & part
    extra = [POSITION_FILE, POSITION_ROW] if keep_position else []
    typed = df.select(*cols, ok.alias("parse_ok"), *extra)
    return typed.select(
        "timestamp", "system_message", "user_comment", "source_type", "activity_name", "user_type_name",
        *ID_COLUMNS, "user_feedback_type", "parse_ok", *extra,
    )


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan an export (Parquet of text columns, or CSV with a header) with stored positions."""
    if fmt == "csv":
        from feedlens.sources.sinks import CSV_OPTIONS

        reader = spark.read.format("csv")
        for key in ("header", "encoding", "quote", "escape", "multiLine", "ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"):
            reader = reader.option(key, CSV_OPTIONS[key])
        # Every cell is text; empty cells become null on load.
        df = reader.option("nullValue", "").option("emptyValue", "").load(path)
    else:
        df = spark.read.parquet(path)
    return with_stored_position(df)


def read_feedback_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat feedback CSV (header, quoted commas, doubled quotes,
    multi-line cells) into typed columns, checking the required columns."""
    return load_feedback_export(read_export(spark, path, "csv"))


def first_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by stored position (files in name order, then rows),
    with a 0-based ``row_position``. Nothing is filtered or parsed first.

    Positions alone tell which files hold these rows; the texts are read from
    those files only.
    """
    order = [F.col(POSITION_FILE), F.col(POSITION_ROW)]
    files = {r[0] for r in df.select(*order).orderBy(*order).limit(n).collect()}
    held = df.where(F.col(POSITION_FILE).isin(sorted(files))) if files else df.limit(0)
    first = held.orderBy(*order).limit(n)
    return first.withColumn("row_position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
