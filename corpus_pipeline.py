"""Prepares a corpus of documents for training, stage by stage.

Toxic documents go, lines that repeat earlier ones are cut, of similar documents
one stays, credentials are blanked out, and what is left is packed into training
sequences. Every stage works on all that the one before kept, and its result is
written out before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import jaccard_join, line_dedup, packing, secret_scan, toxicity
from feedlens.llm.staging import staged
from feedlens.sources.tables import read_table


def _measured(docs: DataFrame, before: DataFrame) -> DataFrame:
    """Bring the character count up to date with a changed text."""
    if "n_chars" not in before.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(before.schema["n_chars"].dataType))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(toxicity.labelled_documents(docs, labels)))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured(line_dedup.drop_repeated_lines(docs), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.keep_one_of_each_class(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured(secret_scan.redact_secrets(docs, secret_scan.trained_filter(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", cut_repeated_lines),
    ("similarity join", keep_one_of_similar),
    ("secret scan", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
