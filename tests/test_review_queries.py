"""Small review queries on a table built by hand."""

from datetime import datetime

import pytest
from pyspark.ml.feature import HashingTF

from sentiment_engine.operators import reviews as rv
from sentiment_engine.plans import reviews
from sentiment_engine.sources.tables import SCHEMAS

from .compare import moved_before_grouping

WHEN = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up reviews, some without a text or a usable rating, and requests."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [("Fine lamp", 5.0), ("", 3.0), ("Broke", 1.0), (None, 4.0), ("No stars", None), ("Not a number", float("nan")), ("Odd stars", 50.0)]
    values = {"created_at": WHEN, "ingested_at": WHEN, "helpful_votes": 0, "product_id": "P"}
    rows = [[{**values, "review_id": i, "text": text, "rating": rating}.get(f.name) for f in SCHEMAS["product_reviews"]] for i, (text, rating) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMAS["product_reviews"]).write.parquet(f"{path}/product_reviews.parquet")
    requests = [(1, "The lamp, the LAMP is bright!", "web", WHEN), (2, "the of", "web", WHEN), (3, None, "app", WHEN)]
    spark.createDataFrame(requests, SCHEMAS["score_requests"]).write.parquet(f"{path}/score_requests.parquet")
    return path


def test_labels_and_shape(spark, folder):
    assert [tuple(r) for r in reviews.label_distribution(spark, folder).collect()] == [(1, 3, 0.75), (0, 1, 0.25)]
    shape = {r["stage"]: (r["rows"], r["width"]) for r in reviews.review_table_shape(spark, folder).collect()}
    assert shape == {"raw": (7, 11), "kept": (4, 3), "features": (4, 1000)}


def test_schema(spark, folder):
    found = [tuple(r) for r in reviews.describe_review_schema(spark, folder).orderBy("position").collect()]
    assert found == [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(SCHEMAS["product_reviews"])]


def test_scoring_stop_words_and_counts(spark, folder):
    kept = {r["review_id"]: r["filtered"] for r in reviews.remove_custom_stop_words_reviews(spark, folder).collect()}
    assert kept[0] == ["fine", "lamp"] and kept[5] == ["not", "number"] and kept[1] == [] and kept[3] is None
    counts = dict(reviews.dense_hashed_counts(spark, folder).collect())
    expected = [0.0] * 1000
    for word in ("lamp", "lamp", "bright"):
        expected[HashingTF(numFeatures=1000).indexOf(word)] += 1
    assert counts[1] == expected and counts[2] == [0.0] * 1000 and counts[3] is None


def test_versions_in_one_large_file_are_not_sorted_where_they_are_read(spark):
    df = spark.createDataFrame([(i % 20, i, f"text {i}") for i in range(60)], "review_id long, ingested_at long, text string").coalesce(1)
    latest = rv.latest_versions(df)
    assert moved_before_grouping(latest)
    assert sorted(map(tuple, latest.collect())) == [(i, 40 + i, f"text {40 + i}") for i in range(20)]
