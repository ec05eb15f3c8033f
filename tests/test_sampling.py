"""Sampling, balancing and splitting: sizes, laws and independence of partitioning."""

import pytest
from pyspark.sql import functions as F

from sentiment_engine.operators import sampling

from .compare import moved_before_grouping


def table(spark, pos, neg, parts=1):
    rows = [(i, 1) for i in range(pos)] + [(1000 + i, 0) for i in range(neg)]
    return spark.createDataFrame(rows, "line_no long, label int").repartition(parts)


@pytest.mark.parametrize("pos,neg,expect", [(8, 3, (8, 8)), (3, 8, (3, 3))])
def test_balance_sizes(spark, pos, neg, expect):
    out = sampling.balance_classes(table(spark, pos, neg), ["line_no"], "label", 1, 42)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert (counts[1], counts[0]) == expect
    assert out.select("draw_id").distinct().count() == out.count()


def test_balance_edge_cases(spark):
    out = sampling.balance_classes(table(spark, 8, 0), ["line_no"], "label", 1, 42)
    assert out.count() == 8
    with pytest.raises(ValueError):
        sampling.balance_classes(table(spark, 0, 4), ["line_no"], "label", 1, 42)


def test_split_sizes_and_partition_independence(spark):
    a = sampling.train_test_split(table(spark, 11, 0, 1), ["line_no"], 0.2, 42)
    b = sampling.train_test_split(table(spark, 11, 0, 4), ["line_no"], 0.2, 42)
    sa = {r["line_no"]: r["split"] for r in a.collect()}
    sb = {r["line_no"]: r["split"] for r in b.collect()}
    assert sa == sb and sum(v == "test" for v in sa.values()) == 3 and len(sa) == 11


def test_exact_and_at_most(spark):
    t = table(spark, 11, 0)
    with pytest.raises(ValueError):
        sampling.sample_exact(t, 20, ["line_no"], 42)
    assert sampling.sample_at_most(t, 20, ["line_no"], 42).count() == 11
    five = sampling.sample_exact(t, 5, ["line_no"], 42)
    again = sampling.sample_exact(table(spark, 11, 0, 3), 5, ["line_no"], 42)
    assert sorted(r[0] for r in five.select("line_no").collect()) == \
        sorted(r[0] for r in again.select("line_no").collect())


def test_copies_are_drawn_one_by_one(spark):
    # A key repeated far more often than the copy chunk, plus plain rows.
    hot = [(1, "same")] * 10_000
    rows = hot + [(i, "x") for i in range(2, 2002)]
    df = spark.createDataFrame(rows, "k long, v string")
    numbered = sampling.number_copies(df, ["k"])
    assert numbered.count() == len(rows)
    assert numbered.select("k", "copy_no").distinct().count() == len(rows)
    kept = sampling.bernoulli_copies(df, 0.1, 42, "t", ["k"])
    n_hot = kept.filter(F.col("k") == 1).count()
    assert 800 < n_hot < 1200
    again = sampling.bernoulli_copies(df.repartition(5), 0.1, 42, "t", ["k"])
    assert again.filter(F.col("k") == 1).count() == n_hot and again.count() == kept.count()


def test_copies_of_one_large_file_are_not_sorted_where_they_are_read(spark):
    df = spark.createDataFrame([(i // 2, "same") for i in range(40)], "k long, v string").coalesce(1)
    numbered = sampling.number_copies(df, ["k"])
    assert moved_before_grouping(numbered)
    assert sorted(map(tuple, numbered.collect())) == [(k, "same", copy) for k in range(20) for copy in (1, 2)]
