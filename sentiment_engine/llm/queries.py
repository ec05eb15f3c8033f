"""Each corpus operator applied to its whole table of a data folder.

Every function takes the session and the folder and returns digests of the
operator's results, so runs can be compared without storing texts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiment_engine.llm import (
    benchmark_leaks, exact_copies, language_id, licenses, near_copies, neighbours, packing, personal_data, text_quality)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of the exact kinds, their digest, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in personal_data.EXACT],
                        F.sha2(personal_data.joined(F.col("base")), 256).alias("base_sha256"),
                        personal_data.joined(F.col("spans")).alias("spans"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the equal one that stays, ignoring white space."""
    return exact_copies.group_copies(table(spark, folder, "documents")).drop("row")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the group of documents that share nine tenths of their word triples."""
    return near_copies.link_documents(table(spark, folder, "documents"), n=3, percent=90, as_read=True).drop("row", "class")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a third of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = language_id.fold(F.col("doc_id"), 3) == 1
    model = language_id.fit_languages(docs.filter(~held_out))
    return language_id.predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; labels of a quarter of the documents are held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = language_id.fold(F.col("doc_id"), 4) == 2
    model = text_quality.fit_quality(docs, table(spark, folder, "labels").filter(~held_out))
    score = F.col("quality_score")
    return text_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's token pieces in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents")).drop("row")


def leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and the items' digest."""
    marked = benchmark_leaks.mark_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    n_hit = benchmark_leaks.leaked_words()
    return marked.select("doc_id", F.col("leak_words").alias("n_words"), n_hit.alias("n_hit"), F.size("leak_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))
