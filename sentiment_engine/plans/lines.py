"""Queries over the two training exports: feature lines and cleaned-text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..functions.vectors import parse_vector, with_parsed_vector
from ..operators import lines as ln
from ..operators import profiles
from ..operators import reviews as rv
from ..operators import sampling
from ..operators import vocabulary as vc
from ..session import folder_key, spread, stored, work_path
from ..sources.tables import feature_lines, reviews, score_requests, text_lines

SEED = 42
SAMPLE_ROWS = 50_000
MAX_WORDS = 10_000
SEQUENCE_LENGTH = 100
TEST_SHARE = 0.2


def _out(spark: SparkSession, folder: str, *parts: str) -> str:
    return work_path(spark, folder_key(folder), *parts)


def clean_feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Usable feature lines with label and 1,000 weights placed by index."""
    return ln.clean_feature_lines(spread(feature_lines(spark, folder)))


def feature_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable feature lines with the first failing reason; raw lines quarantined."""
    path = _out(spark, folder, "quarantine_feature_lines")
    ln.feature_line_rejects(feature_lines(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("line_no", "reason")


def clean_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Usable cleaned-text lines with a 0/1 label."""
    return ln.clean_text_lines(text_lines(spark, folder))


def text_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable text lines with the first failing reason; raw lines quarantined."""
    path = _out(spark, folder, "quarantine_text_lines")
    ln.text_line_rejects(text_lines(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("line_no", "reason")


def parse_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's vector text as 1,000 numbers by index, or null."""
    return with_parsed_vector(spread(feature_lines(spark, folder)), "features", "features", 1000, "indexed") \
        .select("line_no", "features")


def parse_feature_vectors_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's vector values packed to the front, indices ignored, or null."""
    return feature_lines(spark, folder).select("line_no", parse_vector("features", 1000, "packed").alias("features"))


def _kept_text_words(spark: SparkSession, folder: str) -> DataFrame:
    return ln.with_line_words(spread(ln.clean_text_lines(text_lines(spark, folder))))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences, lines and first appearance of every word of the valid text lines."""
    return vc.line_word_counts(_kept_text_words(spark, folder))


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 9,998 most frequent words with ids 2..9,999; saved and read back."""
    vocab = vc.fit_vocabulary(vc.line_word_counts(_kept_text_words(spark, folder)), MAX_WORDS)
    path = _out(spark, folder, "vocabulary")
    vocab.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def encode_text_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid text line as 100 vocabulary ids, zero-padded in front."""
    lines = _kept_text_words(spark, folder)
    vocab = vc.vocabulary_rows(vc.fit_vocabulary(vc.line_word_counts(lines), MAX_WORDS))
    return lines.select("line_no", "label", vc.id_sequence("words", vocab, SEQUENCE_LENGTH).alias("ids"))


def oov_rate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per request source, the share of words the text-line vocabulary lacks."""
    from ..functions.text import clean_text, split_words

    vocab = vc.fit_vocabulary(vc.line_word_counts(_kept_text_words(spark, folder)), MAX_WORDS)
    req = score_requests(spark, folder).filter(F.col("text").isNotNull()).select(
        "request_id", "source", split_words(clean_text("text")).alias("words"))
    per_req = req.select("request_id", "source", F.size("words").alias("n"))
    words = req.select("source", F.explode("words").alias("word"))
    known = words.join(F.broadcast(vocab.select("word")), "word", "left_anti") \
        .groupBy("source").agg(F.count(F.lit(1)).alias("oov_words"))
    totals = per_req.groupBy("source").agg(F.count(F.lit(1)).alias("requests"), F.sum("n").alias("words"))
    out = totals.join(known, "source", "left").fillna(0, ["oov_words"])
    return out.select("source", "requests", F.col("words").cast("long"), F.col("oov_words").cast("long"),
                      F.when(F.col("words") == 0, F.lit(0.0))
                      .otherwise(F.col("oov_words") / F.col("words")).alias("oov_share"))


def vocabulary_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of writing, the share of review words that the text-line vocabulary knows."""
    slim = reviews(spark, folder).select("review_id", "ingested_at", "created_at", "text")
    latest = rv.latest_versions(slim).filter("text is not null")
    texts = rv.with_words(latest.withColumn("month", utc_month("created_at")))
    return profiles.vocabulary_coverage(texts, fit_vocabulary(spark, folder))


def conflicting_text_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised texts that occur with both labels."""
    return ln.conflicting_text_labels(ln.clean_text_lines(text_lines(spark, folder)))


def sample_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly 50,000 random valid feature lines; fails when fewer exist."""
    kept = ln.valid_feature_lines(feature_lines(spark, folder)).select("line_no", "label")
    return sampling.sample_exact(kept, SAMPLE_ROWS, ["line_no"], SEED)


def sample_at_most_rows(spark: SparkSession, folder: str) -> DataFrame:
    """At most 50,000 random valid text lines; smaller inputs pass whole."""
    kept = ln.clean_text_lines(text_lines(spark, folder))
    return sampling.sample_at_most(kept, SAMPLE_ROWS, ["line_no"], SEED)


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feature lines with class 0 replaced by draws up to the class 1 count."""
    kept = ln.valid_feature_lines(feature_lines(spark, folder)).select("line_no", "label")
    return sampling.balance_classes(kept, ["line_no"], "label", 1, SEED).select("draw_id", "line_no", "label")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Valid text lines split with exactly ceil(0.2 n) test lines."""
    kept = ln.clean_text_lines(text_lines(spark, folder)).select("line_no", "label")
    return sampling.train_test_split(kept, ["line_no"], TEST_SHARE, SEED)


def prepared_dense_rows(lines: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Validate, balance and split all feature lines for the dense model.

    Vectors are only validated up front, and the valid lines stored, as
    balancing reads them several times. The 1,000-wide arrays are built at
    the end, once per output row, instead of for every input line.
    """
    kept = stored(ln.valid_feature_lines(lines).select("line_no", "label", "features"), "valid-lines")
    balanced = sampling.balance_classes(kept, ["line_no"], "label", 1, seed)
    split = sampling.train_test_split(balanced, ["draw_id"], test_share, seed, salt="dense-split")
    return with_parsed_vector(split, "features", "features", ln.VECTOR_SIZE, "indexed")


def prepare_dense_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Dense training and test rows, written as a table for training."""
    rows = prepared_dense_rows(feature_lines(spark, folder))
    path = _out(spark, folder, "dense_training_set")
    rows.select("draw_id", "line_no", "label", "split", "features").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepared_sequence_rows(lines: DataFrame, n: int | None = SAMPLE_ROWS, seed: int = SEED,
                           max_words: int = MAX_WORDS, length: int = SEQUENCE_LENGTH,
                           test_share: float = TEST_SHARE):
    """Validate, cap at ``n`` (None: take all), fit the vocabulary, encode and split text lines."""
    kept = ln.clean_text_lines(lines)
    capped = ln.with_line_words(sampling.sample_at_most(kept, n, ["line_no"], seed) if n else kept)
    vocab = vc.vocabulary_rows(vc.fit_vocabulary(vc.line_word_counts(capped), max_words))
    encoded = capped.select("line_no", "label", vc.id_sequence("words", vocab, length).alias("ids"))
    rows = sampling.train_test_split(encoded, ["line_no"], test_share, seed)
    return rows.select("line_no", "label", "split", "ids"), vc.vocabulary_table(lines.sparkSession, vocab)


def prepare_sequence_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence training and test rows and the vocabulary, written as tables."""
    rows, vocab = prepared_sequence_rows(text_lines(spark, folder))
    vocab_path = _out(spark, folder, "sequence_vocabulary")
    vocab.write.mode("overwrite").parquet(vocab_path)
    path = _out(spark, folder, "sequence_training_set")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
