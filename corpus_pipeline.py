"""Prepares a document corpus for training: from raw documents to packed token sequences.

Each stage reads the documents that the one before it kept, so later and
dearer stages see less. ``docs`` must be a table as read from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiment_engine.llm import benchmark_leaks, exact_copies, language_id, near_copies, packing
from sentiment_engine.session import fresh_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or far from every learned language."""
    model = language_id.fit_languages(docs)
    return language_id.predict_language(docs, model).filter("not lang_rejected").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts, ignoring white space."""
    return exact_copies.drop_copies(docs, as_read=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of their five-word runs."""
    return near_copies.keep_one_each(docs, n=5, percent=80, as_read=True)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter one."""
    return benchmark_leaks.remove_leaks(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the rest and give each piece its place in a training sequence."""
    return packing.pack_documents(docs).drop("row")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of a data folder; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
