"""The unified feedback model and the selections over it, checked against SQL."""

from __future__ import annotations

import pytest

from feedlens.plans import model
from tests.conftest import assert_same_rows, duck

CASES = [
    (model.unified_feedback, model.UNIFIED_FEEDBACK_SQL),
    (model.rating_feedback_rows, model.RATING_FEEDBACK_ROWS_SQL),
    (model.flag_feedback_rows, model.FLAG_FEEDBACK_ROWS_SQL),
    (model.commented_ratings, model.COMMENTED_RATINGS_SQL),
    (model.commented_flags, model.COMMENTED_FLAGS_SQL),
    (model.unscored_feedback, model.UNSCORED_FEEDBACK_SQL),
    (model.unscored_feedback_null_safe, model.UNSCORED_FEEDBACK_NULL_SAFE_SQL),
    (model.scorable_feedback, model.SCORABLE_FEEDBACK_SQL),
    (model.keyword_labels, model.KEYWORD_LABELS_SQL),
    (model.classifier_requests, model.CLASSIFIER_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))


def test_distinct_requests(spark, tables_dir):
    df = model.distinct_classifier_requests(spark, tables_dir)
    assert_same_rows(df, duck(tables_dir, model.DISTINCT_CLASSIFIER_REQUESTS_SQL))
    ids = df.select("request_id").distinct().count()
    assert ids == df.count()


def test_unified_known_count(spark, data_root):
    import os

    df = model.unified_feedback(spark, os.path.join(data_root, "sf0.01"))
    assert df.count() == duck(os.path.join(data_root, "sf0.01"), "SELECT count(*) AS n FROM (" + model.UNIFIED_FEEDBACK_SQL + ")")["n"][0]
    assert spark.catalog.tableExists("user_feedback_and_flags")


def test_result_does_not_depend_on_partition_count(spark, data_root):
    import os

    from tests.conftest import rows_of_spark

    path = os.path.join(data_root, "sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of_spark(model.unified_feedback(spark, path)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]
