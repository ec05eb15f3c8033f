"""Queries over the raw review table, each a function of (spark, data folder).

Outputs that must be kept (exports, quarantine, curated tables) are written
under the package's area of the shared checkpoint folder, one sub-folder per
input folder, so repeated runs overwrite their own results only.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import with_dense_counts
from ..functions.text import clean_text, remove_scoring_stop_words, remove_stop_words, split_words, tokenize
from ..functions.vectors import format_sparse
from ..operators import associations
from ..operators import features as feat
from ..operators import profiles
from ..operators import reviews as rv
from ..operators import sampling, themes
from ..session import folder_key, spread, work_path
from ..sources import exports
from ..sources.tables import REVIEWS_SCHEMA, describe_schema, reviews, score_requests

log = logging.getLogger(__name__)

SEED = 42
BUCKETS = 1000


def _out(spark: SparkSession, folder: str, *parts: str) -> str:
    return work_path(spark, folder_key(folder), *parts)


def clean_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's text as lower-case ASCII letters and whitespace."""
    return reviews(spark, folder).select("review_id", "ingested_at", clean_text("text").alias("clean_text"))


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text split at every whitespace character (TF-IDF path)."""
    return spread(reviews(spark, folder)).select("review_id", "ingested_at", tokenize(clean_text("text")).alias("tokens"))


def split_review_words(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text split at whitespace runs (sequence path and scoring tools)."""
    return spread(reviews(spark, folder)).select("review_id", "ingested_at", split_words(clean_text("text")).alias("words"))


def remove_stop_words_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens without the default English stop words."""
    return spread(reviews(spark, folder)).select(
        "review_id", "ingested_at", remove_stop_words(tokenize(clean_text("text"))).alias("filtered"))


def remove_custom_stop_words_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Words without the scoring tool's 14 stop words."""
    return spread(reviews(spark, folder)).select(
        "review_id", "ingested_at", remove_scoring_stop_words(split_words(clean_text("text"))).alias("filtered"))


def _kept_with_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return rv.with_text_features(spread(rv.label_reviews(reviews(spark, folder))))


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied hash buckets and token counts of every usable review."""
    kept = _kept_with_tokens(spark, folder)
    counted = feat.with_term_counts(kept, "filtered", BUCKETS)
    return counted.select("review_id", "ingested_at", "indices", "counts")


def fit_idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and IDF of all 1,000 buckets; the fitted weights are saved."""
    kept = _kept_with_tokens(spark, folder)
    model = feat.fit_idf(feat.with_tf_vector(kept, "filtered", BUCKETS))
    model.write().overwrite().save(_out(spark, folder, "idf_model"))
    return feat.idf_table(spark, model)


def format_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed term counts of each usable review as export vector text."""
    counted = feat.with_term_counts(_kept_with_tokens(spark, folder), "filtered", BUCKETS)
    return counted.select("review_id", "ingested_at", format_sparse("indices", "counts", BUCKETS).alias("features"))


def preprocess_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The preprocessing job: labelled clean text and TF-IDF arrays, with exports written."""
    return spark.read.parquet(f"{preprocess_reviews_path(spark, folder)}/prepared")


def preprocess_reviews_path(spark: SparkSession, folder: str) -> str:
    """Run the preprocessing job and return the folder that it wrote."""
    from ..apps.preprocess import run_preprocess

    path = _out(spark, folder, "preprocess")
    run_preprocess(spark, rv_path(folder), path)
    return path


def rv_path(folder: str) -> str:
    from ..sources.tables import table_path

    return table_path(folder, "product_reviews")


def dense_hashed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """1,000 raw hashed word counts per request, as the single-text dense scorer built them."""
    req = score_requests(spark, folder).select(
        "request_id", remove_scoring_stop_words(split_words(clean_text("text"))).alias("words"))
    return with_dense_counts(req, "words", "counts", BUCKETS).select("request_id", "counts")


def drop_missing_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a text and a rating that is a number, all columns unchanged."""
    return rv.drop_missing(reviews(spark, folder))


def label_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows with their binary label from the star rating."""
    return rv.label_reviews(reviews(spark, folder)).select("review_id", "ingested_at", "rating", "label")


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label among usable reviews, largest class first."""
    counts = rv.label_reviews(reviews(spark, folder)).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.withColumn("share", F.col("rows") / total).orderBy(F.desc("rows"), "label")


def describe_review_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the stored review table with their Spark SQL types."""
    from ..sources.tables import table_path

    return describe_schema(spark.read.parquet(table_path(folder, "product_reviews")))


def review_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and width at each preparation stage, counted in one pass."""
    raw = reviews(spark, folder)
    counts = raw.agg(F.count(F.lit(1)).alias("raw"), F.count(F.when(rv.keep_condition(), 1)).alias("kept"))
    stages = F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("rows"), F.lit(len(raw.columns)).alias("width")),
        F.struct(F.lit("kept").alias("stage"), F.col("kept").alias("rows"), F.lit(3).alias("width")),
        F.struct(F.lit("features").alias("stage"), F.col("kept").alias("rows"), F.lit(BUCKETS).alias("width")))
    return counts.select(F.inline(stages))


def dedupe_exact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct review row once; replayed copies collapse."""
    return rv.dedupe_exact(reviews(spark, folder))


def quarantine_bad_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the preprocessing job drops, with the reason; written in full to a table."""
    path = _out(spark, folder, "quarantine_reviews")
    rv.quarantined(reviews(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("review_id", "ingested_at", "reason")


def upsert_latest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the review table into the curated latest-version table."""
    from ..operators.upsert import LatestTable

    table = LatestTable(spark, _out(spark, folder, "curated_reviews"), key="review_id", version="ingested_at")
    table.merge(reviews(spark, folder))
    return table.read()


def sentiment_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Review count, positive share and mean rating per product, latest versions only."""
    return profiles.sentiment_by_product(rv.usable_latest(reviews(spark, folder), ["product_id"]))


def sentiment_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Positive share per normalised category and UTC month of writing."""
    return profiles.sentiment_by_category_month(
        rv.usable_latest(reviews(spark, folder), ["category", "created_at"]))


def negated_word_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of positive reviews per word, used after 'not' and otherwise."""
    latest = rv.usable_latest(reviews(spark, folder), ["text"])
    return profiles.negated_word_sentiment(rv.with_words(latest))


def typical_phrases_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 two-word phrases that most set negative reviews apart from positive ones, and the reverse."""
    latest = rv.usable_latest(reviews(spark, folder), ["text"])
    return associations.typical_phrases(rv.with_words(spread(latest)).select("label", "words"), k=50)


def complaint_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Theme of each negative review by its wording; the words typical of each theme are written as a table."""
    negative = rv.usable_latest(reviews(spark, folder), ["text"]).filter("label = 0").select("review_id", "text")
    found = themes.find_themes(negative, k=10, seed=SEED)
    path = _out(spark, folder, "complaint_themes")
    found.write.mode("overwrite").parquet(f"{path}/reviews")
    found = spark.read.parquet(f"{path}/reviews")
    associations.typical_words(found.filter("theme is not null"), "theme").write.mode("overwrite").parquet(f"{path}/words")
    return found.select("review_id", "theme", "distance")


def top_terms_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent non-stop-word terms of each label."""
    return profiles.top_terms_by_class(_kept_with_tokens(spark, folder), k=20)


def hash_bucket_load(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words and occurrences per hash bucket."""
    return profiles.hash_bucket_load(_kept_with_tokens(spark, folder), "filtered", BUCKETS)


def token_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of review length in words, and the share over 100."""
    kept = spread(rv.label_reviews(reviews(spark, folder)))
    lengths = kept.select(F.size(split_words(clean_text("text"))).alias("words"))
    return profiles.length_quantiles(lengths, "words")


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated count of distinct cleaned words, with the exact row count."""
    words = spread(reviews(spark, folder).filter(F.col("text").isNotNull())).select(
        split_words(clean_text("text")).alias("words"))
    return profiles.approx_distinct_words(words, "words")


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words making up at least 0.5% of all filtered tokens."""
    return profiles.frequent_words(_kept_with_tokens(spark, folder), "filtered", 0.005, 0.001)


def duplicate_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised texts used by at least two distinct reviews."""
    return profiles.duplicate_texts(spread(reviews(spark, folder)))


def late_review_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay profile per month of writing."""
    return profiles.late_profile(reviews(spark, folder))


def export_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded 1% sample written as one headed CSV file, read back."""
    sample = sampling.bernoulli_copies(reviews(spark, folder), 0.01, SEED, "export-sample",
                                       ["review_id", "ingested_at"])
    path = _out(spark, folder, "review_sample_csv")
    exports.write_single_csv(sample, path)
    return exports.read_csv(spark, path, REVIEWS_SCHEMA)


def sample_reviews_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled reviews drawn at 10% for label 1 and 20% for label 0."""
    labelled = rv.label_reviews(reviews(spark, folder))
    rate = F.when(F.col("label") == 1, F.lit(0.1)).otherwise(F.lit(0.2))
    sample = sampling.bernoulli_copies(labelled, rate, SEED, "sample-by-class", ["review_id", "ingested_at"])
    path = _out(spark, folder, "review_class_sample")
    sample.select("review_id", "ingested_at", "label").write.mode("overwrite").parquet(path)
    kept = spark.read.parquet(path)
    for row in kept.groupBy("label").count().orderBy("label").collect():
        log.info("sample_reviews_by_class kept %d rows of label %d", row["count"], row["label"])
    return kept
