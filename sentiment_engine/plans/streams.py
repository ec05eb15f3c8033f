"""Streaming queries over a data folder, run until the available files are done.

Checkpoints and sink tables live under the shared working folder, one set per
input folder, so running a query again resumes from its checkpoint and adds
only files that arrived since.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from .. import __version__
from ..session import folder_key, work_path
from ..sources.tables import REVIEWS_SCHEMA, SCORE_REQUESTS_SCHEMA, table_path
from ..streaming import jobs
from .models import sequence_model_path


def _out(spark: SparkSession, folder: str, *parts: str) -> str:
    return work_path(spark, folder_key(folder), f"v{__version__}", "streams", *parts)


def ingest_reviews_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled, cleaned review rows appended as review files arrive."""
    stream = jobs.read_table_stream(spark, table_path(folder, "product_reviews"), REVIEWS_SCHEMA)
    table, quarantine = _out(spark, folder, "ingested_reviews"), _out(spark, folder, "ingest_quarantine")
    jobs.ingest_reviews(stream, table, quarantine, _out(spark, folder, "ingest_checkpoint"))
    return jobs.read_batches(spark, table).select("review_id", "ingested_at", "label", "clean_text")


def stream_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Running daily positive and negative counts, late arrivals apart."""
    stream = jobs.read_table_stream(spark, table_path(folder, "product_reviews"), REVIEWS_SCHEMA)
    table = _out(spark, folder, "daily_sentiment")
    jobs.count_daily_sentiment(stream, table, _out(spark, folder, "daily_keys"), _out(spark, folder, "daily_checkpoint"))
    return jobs.daily_totals(spark, table).select("day", "reviews", "positive", "late_rows")


def alert_falling_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each time a product's latest reviews turned bad."""
    stream = jobs.read_table_stream(spark, table_path(folder, "product_reviews"), REVIEWS_SCHEMA)
    table = _out(spark, folder, "downturn_alerts")
    jobs.alert_downturns(stream, table, _out(spark, folder, "downturn_checkpoint"))
    return jobs.read_batches(spark, table)


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests scored exactly once, as they arrive, by the saved sequence pipeline."""
    model = PipelineModel.load(f"{sequence_model_path(spark, folder)}/model")
    stream = jobs.read_table_stream(spark, table_path(folder, "score_requests"), SCORE_REQUESTS_SCHEMA)
    table = _out(spark, folder, "scored_request_stream")
    jobs.score_stream(stream, model, table, _out(spark, folder, "score_checkpoint"))
    return jobs.read_batches(spark, table).select("request_id", "received_at", "score", "prediction", "sentiment")
