"""Structured Streaming jobs over review and request files.

Each job reads a folder of Parquet files as a stream with an explicit schema
and keeps its progress (and any state) in a checkpoint folder, so a stop and
restart resumes where it left off. Sinks write through ``foreachBatch`` into
one sub-folder per micro-batch id, overwriting that folder: Spark replays an
uncommitted batch with the same id and the same rows, so a replay replaces
its own earlier partial output and no row is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.dates import utc_day
from ..functions.labels import sentiment_name, threshold_score, usable_rating
from ..functions.text import clean_text
from ..operators import reviews as rv

LATE_HOURS = 48


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a folder; files are taken oldest first."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream over a stored table, which may be one file or a folder of files."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(where).isDirectory():
        return read_stream(spark, path, schema)
    folder, _, name = path.rpartition("/")
    return read_stream(spark, folder, schema, name)


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:010d}"


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Everything a ``foreachBatch`` sink has written, without the batch column."""
    return spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*").drop("batch_id")


def ingest_reviews(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                   available_now: bool = True):
    """Label and clean arriving review rows; append kept rows and set-aside rows.

    Kept rows get review_id, ingested_at, label and clean_text; rows with a
    null text or a null or NaN rating go, whole, to the quarantine table with
    their reason. Late rows are processed like any other.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kept = rv.label_reviews(batch).select("review_id", "ingested_at", "label",
                                               clean_text("text").alias("clean_text"))
        kept.write.mode("overwrite").parquet(_batch_dir(table, batch_id))
        rv.quarantined(batch).write.mode("overwrite").parquet(_batch_dir(quarantine, batch_id))
        batch.unpersist()

    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def count_daily_sentiment(stream: DataFrame, table: str, keys: str, checkpoint: str, available_now: bool = True):
    """Count positive and negative reviews per UTC day of writing, each (review_id, ingested_at) once.

    However late a file arrives, its rows count. Every batch stores its new
    keys by day of ingestion and its own counts; ``daily_totals`` adds the
    counts up. A batch compares its rows with the keys that earlier batches
    stored for the same days only, so the work follows the batch's size, and a
    replayed batch replaces what it wrote before. Usable rows ingested more
    than 48 hours after being written count as ``late_rows`` instead of in
    ``reviews`` and ``positive``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        usable = F.col("text").isNotNull() & usable_rating("rating")
        rows = (batch.select("review_id", "ingested_at", "created_at", "rating", usable.alias("usable"))
                .withColumn("ingest_day", utc_day("ingested_at")).dropDuplicates(["review_id", "ingested_at"]))
        if batch_id:
            first, last = rows.agg(F.min("ingest_day"), F.max("ingest_day")).first()
            seen = (spark.read.schema("review_id long, ingested_at timestamp, batch_id long, ingest_day date")
                    .option("basePath", keys).parquet(keys)
                    .filter((F.col("batch_id") < batch_id) & F.col("ingest_day").between(first, last)))
            rows = rows.join(seen.drop("batch_id"), ["review_id", "ingested_at", "ingest_day"], "left_anti")
        rows.persist()
        # Each task writes few days, so there is about one file a day and not one for each task and day.
        rows.select("review_id", "ingested_at", "ingest_day").repartitionByRange("ingest_day", "review_id").write.mode("overwrite").partitionBy("ingest_day").parquet(_batch_dir(keys, batch_id))
        late = (F.unix_micros("ingested_at") - F.unix_micros("created_at")) > F.lit(LATE_HOURS * 3_600_000_000)
        counts = (rows.filter("usable").groupBy(utc_day("created_at").alias("day"))
                  .agg(F.count(F.when(~late, 1)).alias("reviews"),
                       F.count(F.when(~late & (F.col("rating") >= 3), 1)).alias("positive"),
                       F.count(F.when(late, 1)).alias("late_rows")))
        counts.write.mode("overwrite").parquet(_batch_dir(table, batch_id))
        rows.unpersist()

    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """Counts per day over all batches that ``count_daily_sentiment`` has written."""
    return read_batches(spark, table).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("reviews", "positive", "late_rows")])


def score_stream(stream: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                 available_now: bool = True):
    """Score arriving requests with a fixed sequence pipeline, each exactly once."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = model.transform(batch.select("request_id", "received_at", "text"))
        scored = scored.withColumn("score", F.when(F.col("text").isNull(), F.lit(None)).otherwise(F.col("score")))
        pred = threshold_score("score")
        out = scored.select("request_id", "received_at", "score", pred.alias("prediction"),
                            sentiment_name(pred).alias("sentiment"))
        out.write.mode("overwrite").parquet(_batch_dir(table, batch_id))

    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


RECENT = 20  # latest reviews of a product that count
FEW_POSITIVE = 13  # a downturn has at most so many positive ones among them
WATCH_STATE = "last long, ids array<long>, labels array<long>, falling boolean"


def watch_product(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts of one product from its new reviews; the state holds its latest labels and what was read last."""
    last, ids, labels, falling = state.get if state.exists else (None, [], [], False)
    ids, labels = set(ids), list(labels)
    rows = pd.concat(batches).drop_duplicates(["at", "review_id"]).sort_values(["at", "review_id"])
    alerts = []
    for at, review_id, label in zip(rows["at"].tolist(), rows["review_id"].tolist(), rows["label"].tolist()):
        if last is not None and (at < last or (at == last and review_id in ids)):
            continue  # read before
        ids = ids | {review_id} if at == last else {review_id}
        last, labels = at, [*labels[-RECENT + 1:], label]
        before, falling = falling, len(labels) == RECENT and sum(labels) <= FEW_POSITIVE
        if falling and not before:
            alerts.append((key[0], review_id, at, sum(labels)))
    state.update((last, sorted(ids), labels, falling))
    yield pd.DataFrame(alerts, columns=["product_id", "review_id", "at", "positive"])


def alert_downturns(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Raise an alert when a product's latest reviews turn bad, once per downturn.

    Reviews must arrive in order of ingestion; those of one product with the
    same time are ordered by id if they arrive together. A row that was read
    before is ignored. Each product keeps twenty labels and the ids of its
    newest reviews, however many it has.
    """
    usable = rv.label_reviews(stream).select("product_id", "review_id", F.unix_micros("ingested_at").alias("at"), F.col("label").cast("long").alias("label"))
    alerts = usable.groupBy("product_id").applyInPandasWithState(
        watch_product, "product_id string, review_id long, at long, positive int", WATCH_STATE, "append", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("product_id", "review_id", F.timestamp_micros("at").alias("alerted_at"), "positive").write.mode("overwrite").parquet(_batch_dir(table, batch_id))

    return _run(alerts.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint, available_now)
