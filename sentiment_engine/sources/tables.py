"""Explicit schemas and readers for the tables the jobs consume.

Every reader passes a schema, so a scan never infers types and column pruning
and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("helpful_votes", T.IntegerType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

FEATURE_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("features", T.StringType()),
    T.StructField("label", T.StringType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("example_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SCHEMAS = {
    "product_reviews": REVIEWS_SCHEMA,
    "feature_lines": FEATURE_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
}

# The preprocessing job needs only these two columns of a review table.
REQUIRED_REVIEW_COLUMNS = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or directory from any Hadoop file system URI."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables with its explicit schema."""
    return scan_parquet(spark, table_path(folder, name), SCHEMAS[name])


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_reviews")


def feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_lines")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column, in stored order: position, name and SQL type name."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
