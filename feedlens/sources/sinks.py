"""Sinks: append, replace-after-write and CSV export.

Plain Parquet folders have no transactions. A run that appends therefore writes
all it has to say into a folder of its own first, its report last, and only then
moves the new files into the table (``publish_run``). A run stopped before its
report has changed nothing; one stopped later is finished by ``finish_runs``,
which the next run starts with. Likewise a table is replaced by
writing the new version next to it and swapping folders only after the write
succeeded; the previous version is kept beside it (``<path>.previous-<id>``)
for the owner to remove. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Options that make a CSV round trip exact: quotes doubled, multi-line
# fields, white space kept, empty string distinct from null, UTC stamps.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "quoteAll": "false",
}


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` whose write Spark has committed."""
    found = [f"{path.rstrip('/')}/{name}" for name in subfolders(spark, path)]
    return [f for f in found if path_exists(spark, f"{f}/_SUCCESS")]


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a non-empty Parquet table."""
    return path_exists(spark, path) and not spark.read.parquet(path).isEmpty()


def append_results(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table without deduplication."""
    df.write.mode("append").parquet(path)


def run_folder(path: str, run_time: dt.datetime) -> str:
    """A new folder beside the table at ``path`` for one run that appends to it."""
    return f"{path.rstrip('/')}.runs/{run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def publish_run(spark: SparkSession, folder: str, path: str) -> None:
    """Move the rows in ``folder``/outgoing into the table at ``path``, if the run's report is complete.

    Files keep the unique names that Spark gave them, so moving what a stopped
    attempt has left adds nothing twice.
    """
    if path_exists(spark, f"{folder}/report/_SUCCESS") and path_exists(spark, f"{folder}/outgoing/_SUCCESS"):
        move_files(spark, f"{folder}/outgoing", path)


def move_files(spark: SparkSession, folder: str, path: str) -> None:
    """Move the part files of a written folder into the table at ``path``, and mark the folder as published when all are there."""
    fs, source = _fs(spark, folder)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    target = hadoop_path(path)
    fs.mkdirs(target)
    for file in fs.listStatus(source):
        name = file.getPath().getName()
        if name.startswith("part-") and not fs.rename(file.getPath(), hadoop_path(target, name)):
            raise OSError(f"could not move {file.getPath()} into {path}")
    fs.rename(hadoop_path(source, "_SUCCESS"), hadoop_path(source, "_PUBLISHED"))


def run_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of all runs that appended to the table at ``path``, oldest first."""
    runs = f"{path.rstrip('/')}.runs"
    return [f"{runs}/{name}" for name in subfolders(spark, runs)]


def finish_runs(spark: SparkSession, path: str) -> None:
    """Append what runs stopped after their report have left to append."""
    for folder in run_folders(spark, path):
        publish_run(spark, folder, path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, making the target's parent first; nothing may stand at ``target`` yet."""
    fs, to = _fs(spark, target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(spark._jvm.org.apache.hadoop.fs.Path(source), to):
        raise OSError(f"could not move {source} to {target}")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it doesn't exist."""
    fs, parent = _fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(parent) if f.isDirectory()) if fs.exists(parent) else []


def _swap_in(spark: SparkSession, staged: str, path: str) -> str | None:
    fs, target = _fs(spark, path)
    _, new = _fs(spark, staged)
    previous = None
    if fs.exists(target):
        previous = f"{path.rstrip('/')}.previous-{uuid.uuid4().hex[:12]}"
        if not fs.rename(target, spark._jvm.org.apache.hadoop.fs.Path(previous)):
            raise OSError(f"could not move {path} aside")
    if not fs.rename(new, target):
        if previous is not None:
            fs.rename(spark._jvm.org.apache.hadoop.fs.Path(previous), target)
        raise OSError(f"could not move the new version into {path}")
    return previous


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> str | None:
    """Write ``df`` as the new content of ``path`` and switch over only on success.

    Safe when ``df`` reads ``path`` itself: the new version is fully written
    to a sibling folder before the old one is moved aside. Returns where the
    previous version was kept, or None if there was none.
    """
    spark = df.sparkSession
    staged = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(staged)
    return _swap_in(spark, staged, path)


def write_csv(df: DataFrame, path: str) -> str | None:
    """Overwrite a CSV export with a header, replacing it only once fully written."""
    return replace_table(df, path, fmt="csv", options=CSV_OPTIONS)


# Stands in for a quoted empty cell while reading, so that it stays apart
# from an unquoted empty cell (null); it is turned back into "" afterwards.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV written by ``write_csv`` (or any RFC 4180 file with a header).

    An unquoted empty cell reads as null and a quoted empty cell as the
    empty string. Columns are read as text and, when ``schema`` is given,
    cast by *name*, so reordered columns in the file still land in place.
    """
    from pyspark.sql import functions as F

    reader = spark.read.format("csv")
    for key, value in CSV_OPTIONS.items():
        if key not in ("quoteAll", "emptyValue"):
            reader = reader.option(key, value)
    df = reader.option("emptyValue", _EMPTY_MARK).load(path)
    texts = {c: F.when(F.col(f"`{c}`") != _EMPTY_MARK, F.col(f"`{c}`")).otherwise(
        F.when(F.col(f"`{c}`").isNotNull(), F.lit(""))) for c in df.columns}
    if schema is None:
        return df.select(*[texts[c].alias(c) for c in df.columns])
    cols = []
    for field in schema.fields:
        if field.name in texts:
            c = texts[field.name]
            if field.dataType.typeName() == "timestamp":
                c = F.try_to_timestamp(c, F.lit(CSV_TIMESTAMP_FORMAT))
            elif field.dataType.typeName() != "string":
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
