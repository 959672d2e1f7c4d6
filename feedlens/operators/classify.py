"""Distributed classifier calls.

A classifier is a picklable *factory*: calling it on an executor returns a
function ``(request_json, system_message, user_comment) -> reply text``.
Each task builds one client and keeps it for all its rows. Calls run inside
``mapInPandas`` over Arrow batches, with a per-row retry loop, so one failing
row never fails the task. ``calls_at_once`` limits the calls under way in the
whole cluster; tasks share it, each with threads of its own.

The reply frame must be written out before it is used twice: Spark
re-executes lazy plans, and every re-execution would call the model again.
``classify_durably`` does so chunk by chunk, and asks nothing twice after a stop.

``RecordedAnswers`` stands in for a model with a table of answers given earlier.
"""

from __future__ import annotations

import json
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import keywords
from feedlens.functions.prompts import render_prompt, request_json
from feedlens.functions.text import pair_id, text_or_empty
from feedlens.sources import sinks

REPLY_SCHEMA = "request_id string, reply string, attempts int, error string"


class KeywordClassifier:
    """Offline stand-in for a hosted model: replies from the keyword rules."""

    name = "keyword-rules"

    def __call__(self) -> Callable[[str, str, str], str]:
        return keywords.keyword_reply


class HostedChatClassifier:
    """A chat-completions style HTTP endpoint that returns the reply text.

    ``api_key`` is read on the executor from the environment variable named by
    ``api_key_env``; it is never shipped in the task closure.
    """

    def __init__(self, url: str, api_key_env: str, timeout: float = 30.0):
        self.url = url
        self.api_key_env = api_key_env
        self.timeout = timeout
        self.name = url

    def __call__(self) -> Callable[[str, str, str], str]:
        import os

        key = os.environ.get(self.api_key_env, "")
        url, timeout = self.url, self.timeout

        def call(request: str, system_message: str, user_comment: str) -> str:
            req = urllib.request.Request(
                url,
                data=request.encode("utf-8"),
                headers={"Content-Type": "application/json", "Authorization": f"Bearer {key}"},
            )
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                body = json.loads(resp.read().decode("utf-8"))
            return body["choices"][0]["message"]["content"]

        return call


class RecordedAnswers:
    """Answers from a table (record_id, system_message, user_comment, answers) instead of a live model.

    ``answers`` lists what each attempt brought, as (error, reply); of several
    records of one pair of texts the largest ``record_id`` counts. An attempt
    fails if its answer is missing, holds an error or lacks a reply.
    """

    name = "recorded-answers"

    def __init__(self, records: DataFrame):
        self.records = records

    def replies(self, requests: DataFrame, attempts: int = 3) -> DataFrame:
        """One reply row per request, as ``classify`` gives, found by a join."""
        texts = ["system_message", "user_comment"]
        last = self.records.groupBy(*[text_or_empty(c).alias(c) for c in texts]).agg(F.max_by("answers", "record_id").alias("answers"))
        tried = F.transform(F.sequence(F.lit(1), F.lit(attempts)), lambda k: F.get("answers", k - 1))
        worked = F.array_position(F.transform("tried", lambda a: a["error"].isNull() & a["reply"].isNotNull()), True).cast("int")
        failed = F.when(F.col("worked") > 0, F.col("worked") - 1).otherwise(attempts)
        return (
            requests.select("request_id", *texts)
            .join(last, texts, "left")
            .withColumn("tried", tried)
            .withColumn("worked", worked)
            .select(
                "request_id",
                F.when(F.col("worked") > 0, F.get("tried", F.col("worked") - 1)["reply"]).alias("reply"),
                F.when(F.col("worked") > 0, F.col("worked")).otherwise(attempts).alias("attempts"),
                F.get("tried", failed - 1)["error"].alias("error"),
            )
        )


def call_with_retry(fn, request, system_message, user_comment, attempts: int, delay: float):
    """(reply, attempts made, last error). Any exception is retried, with a
    fixed wait after each failure; after the last failure the reply is null.
    An empty or unparsable reply is a reply, not a failure."""
    error = None
    for attempt in range(1, attempts + 1):
        try:
            reply = fn(request, system_message, user_comment)
            return (None if reply is None else str(reply)), attempt, error
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if delay:
                time.sleep(delay)
    return None, attempts, error


def build_request_frame(rows: DataFrame, model: str, dedupe: bool = True) -> DataFrame:
    """Requests keyed by the pair id of (system_message, user_comment).

    With ``dedupe`` equal text pairs are requested once: the classifier runs
    at temperature 0 and sees only the two texts, so their replies would be
    equal anyway. Without it every row is a request of its own, named by its
    ``_row_id``.
    """
    pair = [text_or_empty("system_message").alias("system_message"), text_or_empty("user_comment").alias("user_comment")]
    if dedupe:
        texts = rows.select(*pair).distinct().withColumn("request_id", pair_id("system_message", "user_comment"))
    else:
        texts = rows.select(*pair, F.col("_row_id").alias("request_id"))
    return texts.withColumn("request", request_json(render_prompt("system_message", "user_comment"), model))


def classify(
    requests: DataFrame,
    classifier: Callable[[], Callable[[str, str, str], str]] | RecordedAnswers,
    attempts: int = 3,
    delay: float = 2.0,
    partitions: int | None = None,
    calls_at_once: int | None = None,
) -> DataFrame:
    """One reply row per request: request_id, reply, attempts, error.

    Requests are spread round-robin over ``partitions`` tasks (by default the
    cluster's parallelism): classifier calls are slow per row, so the number of
    calls under way, not the data size, decides the throughput. That is one a
    task unless ``calls_at_once`` allows more; then the client must be safe to
    call from several threads.
    """
    if isinstance(classifier, RecordedAnswers):
        return classifier.replies(requests, attempts)
    tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
    if calls_at_once:
        tasks = min(tasks, calls_at_once)
    threads = max(1, (calls_at_once or tasks) // tasks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = classifier()
        with ThreadPoolExecutor(threads) as pool:
            call = lambda request: call_with_retry(fn, *request, attempts, delay)
            for pdf in batches:
                out = list((pool.map if threads > 1 else map)(call, zip(pdf["request"], pdf["system_message"], pdf["user_comment"])))
                yield pd.DataFrame(
                    {
                        "request_id": pdf["request_id"].values,
                        "reply": [o[0] for o in out],
                        "attempts": pd.array([o[1] for o in out], dtype="int32"),
                        "error": [o[2] for o in out],
                    }
                )

    frame = requests.select("request_id", "request", "system_message", "user_comment").repartition(tasks)
    return frame.mapInPandas(run, REPLY_SCHEMA)


def classify_durably(requests: DataFrame, classifier, log_path: str, chunk_rows: int = 100_000, **options) -> DataFrame:
    """Classify in chunks, each saved below ``log_path`` before the next begins, and return all replies.

    Started again with the same log, it asks only what no saved chunk answers,
    whatever the chunk size was. A chunk counts once Spark has committed it.
    """
    spark = requests.sparkSession

    def saved() -> DataFrame:
        chunks = sinks.committed_folders(spark, log_path)
        return spark.read.schema(REPLY_SCHEMA).parquet(*chunks) if chunks else spark.createDataFrame([], REPLY_SCHEMA)

    open_path = f"{log_path.rstrip('/')}.open-{uuid.uuid4().hex[:12]}"
    requests.join(saved(), "request_id", "left_anti").write.parquet(open_path)
    left = spark.read.schema(requests.schema).parquet(open_path)
    chunks = -(-left.count() // chunk_rows)
    for k in range(chunks):
        chunk = left.where(F.pmod(F.xxhash64("request_id"), F.lit(chunks)) == k)
        classify(chunk, classifier, **options).write.parquet(f"{log_path}/chunk-{uuid.uuid4().hex}")
    return requests.select("request_id").join(saved(), "request_id")
