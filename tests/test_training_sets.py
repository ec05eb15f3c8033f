"""Training-set preparation laws on the feature and text exports."""

import math

from pyspark.sql import functions as F

from sentiment_engine.plans.lines import prepared_dense_rows, prepared_sequence_rows
from sentiment_engine.sources.tables import feature_lines, text_lines


def test_dense_rows_are_balanced_and_split(spark, data_dir):
    rows = prepared_dense_rows(feature_lines(spark, f"{data_dir}/sf0.01")).cache()
    per_label = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    assert per_label[0] == per_label[1]
    m = rows.count()
    assert rows.filter(F.col("split") == "test").count() == math.ceil(0.2 * m)
    assert rows.select("draw_id").distinct().count() == m
    assert rows.filter(F.size("features") != 1000).count() == 0
    assert rows.filter(F.col("label") == 1).select("line_no").distinct().count() == per_label[1]


def test_sequence_rows_cap_and_encode(spark, data_dir):
    rows, vocab = prepared_sequence_rows(text_lines(spark, f"{data_dir}/sf0.01"), n=500)
    rows = rows.cache()
    assert rows.count() == 500 and rows.select("line_no").distinct().count() == 500
    assert rows.filter(F.size("ids") != 100).count() == 0
    assert rows.filter(F.col("split") == "test").count() == 100
    ids = {r["token_id"] for r in vocab.collect()}
    assert min(ids) == 2 and max(ids) == len(ids) + 1


def test_feature_lines_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(i, f"(1000,[{i},999],[1.5,{i}.0])", str(i % 2)) for i in range(40)]
    lines = spark.createDataFrame(rows, "line_no long, features string, label string").mapInPandas(count, "line_no long, features string, label string")
    found = prepared_dense_rows(lines).collect()
    assert len(found) == 40 and read.value == 40
    assert all({k: v for k, v in enumerate(r["features"]) if v} == {k: v for k, v in ((r["line_no"], 1.5), (999, float(r["line_no"]))) if v} for r in found)
