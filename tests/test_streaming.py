"""Streaming jobs: restarts resume without losing or repeating rows."""

import os
import random
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from sentiment_engine.operators import reviews as rv
from sentiment_engine.sources.tables import REVIEWS_SCHEMA, reviews
from sentiment_engine.streaming import jobs


def _split_into_files(spark, folder, out, parts):
    """Write the review table as several files, oldest ingestion first."""
    order = Window.orderBy("ingested_at", "review_id")
    df = reviews(spark, folder).withColumn("__part", F.ntile(parts).over(order))
    paths = []
    for p in range(1, parts + 1):
        path = f"{out}/src/part{p:02d}"
        df.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_ingest_resumes_after_stop(spark, data_dir):
    base = tempfile.mkdtemp(prefix="ingest-")
    folder = f"{data_dir}/sf0.001"
    _split_into_files(spark, folder, base, 3)
    landing = f"{base}/landing"
    os.makedirs(landing)
    table, quarantine, ckpt = f"{base}/table", f"{base}/quarantine", f"{base}/ckpt"
    # First run sees one file, the restart sees the rest.
    for p in (1, 2, 3):
        src = f"{base}/src/part{p:02d}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(f"{src}/{name}", f"{landing}/p{p}-{name}")
        if p == 1 or p == 3:
            stream = jobs.read_stream(spark, landing, REVIEWS_SCHEMA, "*.parquet", files_per_batch=1)
            jobs.ingest_reviews(stream, table, quarantine, ckpt)
    got = jobs.read_batches(spark, table)
    expected = rv.label_reviews(reviews(spark, folder))
    assert got.count() == expected.count()
    assert got.select("review_id", "ingested_at", "label").exceptAll(
        expected.select("review_id", "ingested_at", "label")).count() == 0
    assert jobs.read_batches(spark, quarantine).count() == rv.quarantined(reviews(spark, folder)).count()


def _daily_expected(rows):
    usable = rv.drop_missing(rows.dropDuplicates(["review_id", "ingested_at"]))
    late = (F.unix_micros("ingested_at") - F.unix_micros("created_at")) > 48 * 3_600_000_000
    return usable.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.when(~late, 1)).alias("reviews"),
        F.count(F.when(~late & (F.col("rating") >= 3), 1)).alias("positive"),
        F.count(F.when(late, 1)).alias("late_rows"))


def test_daily_counts_take_every_row_once(spark, data_dir):
    """A folder table whose oldest file arrives last, with a restart in between and a replayed file."""
    base = tempfile.mkdtemp(prefix="daily-")
    folder = f"{data_dir}/odd"
    landing = f"{base}/landing"
    os.makedirs(landing)
    parts = _split_into_files(spark, folder, base, 3)
    for step, names in enumerate([[2, 1], [0, 2]]):
        for p in names:
            for name in os.listdir(parts[p]):
                if name.endswith(".parquet"):
                    os.link(f"{parts[p]}/{name}", f"{landing}/{step}{p}-{name}")
        stream = jobs.read_table_stream(spark, landing, REVIEWS_SCHEMA)
        jobs.count_daily_sentiment(stream, f"{base}/t", f"{base}/k", f"{base}/c")
    got, expected = jobs.daily_totals(spark, f"{base}/t"), _daily_expected(reviews(spark, folder))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_a_table_stored_as_one_file_streams(spark, data_dir):
    base = tempfile.mkdtemp(prefix="file-")
    stream = jobs.read_table_stream(spark, f"{data_dir}/sf0.001/product_reviews.parquet", REVIEWS_SCHEMA)
    jobs.ingest_reviews(stream, f"{base}/t", f"{base}/q", f"{base}/c")
    assert jobs.read_batches(spark, f"{base}/t").count() == rv.label_reviews(reviews(spark, f"{data_dir}/sf0.001")).count()


def test_alerts_are_the_same_whatever_the_batches(spark):
    # Made-up reviews of a few products with good and bad times, replayed rows and unusable ones.
    rng = random.Random(11)
    start, rows = datetime(2024, 1, 1), []
    for i in range(900):
        bad = (i // 150) % 2 and rng.random() < 0.6
        row = (i if rng.random() < 0.95 else i - 1, rng.choice("aaabc"), rng.choice([None, "x", "x", "x", "x"]), 1.0 if bad or rng.random() < 0.15 else 5.0, start + timedelta(minutes=i))
        rows += [row] * rng.choice([1, 1, 1, 2])
    expected, labels = [], {}
    for review_id, product, text, rating, at in dict.fromkeys(rows):
        if text:
            own = labels.setdefault(product, [])
            before = len(own) >= 20 and sum(own[-20:]) <= 13
            own.append(int(rating >= 3))
            if len(own) >= 20 and sum(own[-20:]) <= 13 and not before:
                expected.append((product, review_id, at, sum(own[-20:])))
    assert len(expected) > 3
    schema = "review_id long, product_id string, text string, rating double, ingested_at timestamp"
    for cuts in ([0, 900], [0, 137, 138, 500, 820, 5000]):
        base = tempfile.mkdtemp(prefix="alerts-")
        for a, b in zip(cuts, [*cuts[1:], 5000]):
            part = spark.createDataFrame(rows[a:b], schema) if rows[a:b] else None
            if part is not None:
                # Each run stops after the files it finds; the next resumes.
                part.coalesce(1).write.mode("append").parquet(f"{base}/landing")
                jobs.alert_downturns(jobs.read_stream(spark, f"{base}/landing", part.schema, "*.parquet"), f"{base}/table", f"{base}/checkpoint")
        got = jobs.read_batches(spark, f"{base}/table").select("product_id", "review_id", "alerted_at", "positive")
        assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_daily_keys_take_few_files(spark):
    """Ten days of made-up reviews, which every task of a batch has some of."""
    base = tempfile.mkdtemp(prefix="daily-files-")
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 10 * 86_400)
    rows = spark.range(2000).select(F.col("id").alias("review_id"), at.alias("ingested_at"), at.alias("created_at"), F.lit("fine").alias("text"), F.lit(5.0).alias("rating"))
    rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in REVIEWS_SCHEMA]).write.parquet(f"{base}/in")
    jobs.count_daily_sentiment(jobs.read_stream(spark, f"{base}/in", REVIEWS_SCHEMA), f"{base}/table", f"{base}/keys", f"{base}/checkpoint")
    files = [name for _, _, names in os.walk(f"{base}/keys") for name in names if name.endswith(".parquet")]
    assert len(files) <= 10 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r["reviews"] for r in jobs.daily_totals(spark, f"{base}/table").collect()} == {200}
