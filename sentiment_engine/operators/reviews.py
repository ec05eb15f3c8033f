"""Row-level preparation of the raw review table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import rating_label, usable_rating
from ..functions.text import clean_text, remove_stop_words, split_words, tokenize
from ..session import dealt

REVIEW_COLUMNS = ["review_id", "product_id", "user_id", "category", "rating", "title", "text",
                  "helpful_votes", "verified", "created_at", "ingested_at"]


def keep_condition(text_col: str = "text", rating_col: str = "rating"):
    """A review is usable when it has a text and a rating that is a number."""
    return F.col(text_col).isNotNull() & usable_rating(rating_col)


def drop_missing(df: DataFrame, text_col: str = "text", rating_col: str = "rating") -> DataFrame:
    """Keep rows with a text and a rating that is neither null nor NaN.

    Written as plain predicates rather than ``dropna`` so the null test reaches
    the Parquet scan as a pushed filter.
    """
    return df.filter(keep_condition(text_col, rating_col))


def with_label(df: DataFrame, rating_col: str = "rating", threshold: float = 3.0,
               label_col: str = "label") -> DataFrame:
    return df.withColumn(label_col, rating_label(rating_col, threshold))


def label_reviews(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Usable rows with their binary label."""
    return with_label(drop_missing(df), threshold=threshold)


def quarantine_reason():
    """First reason a review cannot be used, or null when it can."""
    return (F.when(F.col("text").isNull(), F.lit("text_null"))
            .when(F.col("rating").isNull(), F.lit("rating_null"))
            .when(F.isnan("rating"), F.lit("rating_nan")))


def quarantined(df: DataFrame) -> DataFrame:
    """Rows the preprocessing job drops, each with the first reason that applies."""
    return df.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())


def with_text_features(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add clean_text, tokens (TF-IDF path) and filtered tokens (stop words out)."""
    return (df.withColumn("clean_text", clean_text(text_col))
            .withColumn("tokens", tokenize("clean_text"))
            .withColumn("filtered", remove_stop_words("tokens")))


def with_words(df: DataFrame, text_col: str = "text", out_col: str = "words") -> DataFrame:
    """Add the cleaned words split at whitespace runs (sequence path)."""
    return df.withColumn(out_col, split_words(clean_text(text_col)))


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns.

    Grouping keys treat null as equal to null and normalise NaN, so replayed
    copies collapse. The map-side partial aggregation collapses a group of
    copies inside each input partition before the shuffle, so even a group
    holding a large share of the table arrives at its reducer as one row per
    map task.
    """
    return df.distinct()


def latest_versions(df: DataFrame, key: str = "review_id", version: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest version column.

    Rows equal in key and version are identical, so the maximum of the row
    struct ordered by version first is that row. A grouped ``max`` combines
    map-side, so a key with very many rows does not pile up in one task the way
    a ``row_number`` window would.
    """
    others = [c for c in df.columns if c not in (key, version)]
    packed = F.struct(F.col(version).alias(version), *[F.col(c) for c in others])
    latest = dealt(df).groupBy(key).agg(F.max(packed).alias("__latest"))
    return latest.select(key, *[F.col("__latest")[c].alias(c) for c in [version] + others]) \
        .select(*df.columns)


def usable_latest(df: DataFrame, columns: list[str] | None = None, threshold: float = 3.0) -> DataFrame:
    """The latest version of each review, kept when usable, with its label.

    Only ``columns`` (plus key, version and rating) travel through the
    shuffle; unless ``text`` itself is asked for, it is reduced to a flag
    before the shuffle, so the scan reads and moves no review text.
    """
    if columns is None:
        return label_reviews(latest_versions(df), threshold)
    cols = list(dict.fromkeys(["review_id", "ingested_at", "rating", *columns]))
    if "text" in cols:
        slim, has_text = df.select(*cols), F.col("text").isNotNull()
    else:
        slim, has_text = df.select(*cols, F.col("text").isNotNull().alias("__has_text")), F.col("__has_text")
    latest = latest_versions(slim)
    kept = latest.filter(has_text & usable_rating("rating"))
    return with_label(kept, threshold=threshold).drop("__has_text")
