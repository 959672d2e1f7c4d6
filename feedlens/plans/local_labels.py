"""A text classifier of our own for the backlog, trained on feedback already scored.

It learns the sentiment type from the words and word pairs of the comment and
costs no hosted call. The trained pipeline is saved, so later runs can load it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import text_or_empty
from feedlens.operators import unify
from feedlens.operators.incremental import absent
from feedlens.plans.model import with_keyword_labels
from feedlens.schemas import FEEDBACK_KEY, SENTIMENT_TYPES, SOURCED_KEY
from feedlens.session import scratch_path, staged
from feedlens.sources.tables import Tables

TEXT, LABEL = "user_comment", "sentiment_type"


def _texts(rows: DataFrame) -> DataFrame:
    return rows.withColumn(TEXT, text_or_empty(TEXT))


def train_labeller(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Fit the classifier on ``labelled`` (user_comment, sentiment_type).

    Equal comments are counted first, so a comment sent a million times is one
    row with a weight.
    """
    counted = _texts(labelled).groupBy(TEXT, LABEL).agg(F.count("*").cast("double").alias("weight"))
    index = StringIndexer(inputCol=LABEL, outputCol="label", handleInvalid="skip").fit(counted)
    stages = [
        index,
        RegexTokenizer(inputCol=TEXT, outputCol="words", pattern=r"[\p{L}\p{M}]+", gaps=False),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=features, binary=True),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=features, binary=True),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-5, maxIter=60),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=index.labels),
    ]
    return Pipeline(stages=stages).fit(staged(counted, "labelled-comments"))


def predict_labels(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with their predicted sentiment type; equal comments get equal ones."""
    # The stage that turns known labels into numbers serves training only.
    return PipelineModel(model.stages[1:]).transform(_texts(rows)).select(*[c for c in rows.columns if c != LABEL], F.col("predicted").alias(LABEL))


def label_backlog_locally(spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None, model_path: str | None = None) -> DataFrame:
    """Predict the sentiment type of all unscored feedback from feedback already scored.

    ``labelled`` (user_comment, sentiment_type) gives trusted labels; without it
    the keyword rules label the scored rows. The model is saved at
    ``model_path``, by default below the checkpoint folder. Nothing is predicted
    when there is nothing to learn from.
    """
    t = Tables(spark, tables_dir)
    unified = staged(unify.unified_feedback(t).select(*SOURCED_KEY), "feedback-keys")
    backlog = absent(unified, t.output, FEEDBACK_KEY)
    if labelled is None:
        waiting = backlog.select(*[F.col(c).alias("w_" + c) for c in FEEDBACK_KEY]).distinct()
        scored = unified.join(waiting, [unified[c].eqNullSafe(F.col("w_" + c)) for c in FEEDBACK_KEY], "left_anti")
        labelled = with_keyword_labels(scored)
    labelled = labelled.where(F.col(LABEL).isin(SENTIMENT_TYPES)).select(TEXT, LABEL)
    if labelled.isEmpty():
        return spark.createDataFrame([], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in unified.schema) + f", {LABEL} string")
    model = train_labeller(labelled)
    model.write().save(model_path or scratch_path(spark, "local-labeller"))
    return predict_labels(model, backlog).select(*SOURCED_KEY, LABEL)
