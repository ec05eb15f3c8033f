"""Validation of the two CSV training exports, one line per row.

The exports were made by concatenating part files, so header lines recur,
labels arrive as '1', '1.0', ' 1 ' or junk, and vector text may be broken.
Each validator splits the lines into kept rows and rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import binary_label
from ..functions.text import clean_text, split_words
from ..functions.vectors import valid_vector, with_parsed_vector

VECTOR_SIZE = 1000


def feature_line_reason(size: int = VECTOR_SIZE):
    """First reason a feature line is unusable, null when it is usable."""
    return (F.when(F.col("label") == "label", F.lit("header"))
            .when(F.col("label").isNull(), F.lit("label_null"))
            .when(binary_label("label").isNull(), F.lit("label_invalid"))
            .when(F.col("features").isNull(), F.lit("features_null"))
            .when(~valid_vector("features", size), F.lit("features_invalid")))


def valid_feature_lines(lines: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Usable feature lines with line_no and label (0/1), vectors validated only."""
    return (lines.withColumn("label", binary_label("label"))
            .filter(F.col("label").isNotNull() & valid_vector("features", size)))


def clean_feature_lines(lines: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Usable feature lines: line_no, label (0/1) and ``size`` weights by index."""
    kept = valid_feature_lines(lines, size)
    return with_parsed_vector(kept, "features", "features", size, "indexed").select("line_no", "label", "features")


def feature_line_rejects(lines: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Unusable feature lines with their raw text and the first failing reason."""
    return (lines.withColumn("reason", feature_line_reason(size))
            .filter(F.col("reason").isNotNull()))


def text_line_reason():
    """First reason a cleaned-text line is unusable, null when it is usable."""
    return (F.when(F.col("text").isNull(), F.lit("text_null"))
            .when(F.col("label").isNull(), F.lit("label_null"))
            .when(F.col("label") == "label", F.lit("header"))
            .when(binary_label("label").isNull(), F.lit("label_invalid")))


def clean_text_lines(lines: DataFrame) -> DataFrame:
    """Usable text lines: line_no, text as stored, label (0/1)."""
    return (lines.filter(F.col("text").isNotNull())
            .withColumn("label", binary_label("label"))
            .filter(F.col("label").isNotNull())
            .select("line_no", "text", "label"))


def text_line_rejects(lines: DataFrame) -> DataFrame:
    """Unusable text lines with their raw text and the first failing reason."""
    return lines.withColumn("reason", text_line_reason()).filter(F.col("reason").isNotNull())


def with_line_words(df: DataFrame, text_col: str = "text", out_col: str = "words") -> DataFrame:
    """Cleaned words of each line, split at whitespace runs."""
    return df.withColumn(out_col, split_words(clean_text(text_col)))


def conflicting_text_labels(kept: DataFrame) -> DataFrame:
    """Normalised texts that occur with both labels, with line counts per label."""
    normalised = F.array_join(split_words(clean_text("text")), " ")
    return (kept.withColumn("text", normalised)
            .groupBy("text")
            .agg(F.count(F.when(F.col("label") == 0, 1)).alias("lines_label0"),
                 F.count(F.when(F.col("label") == 1, 1)).alias("lines_label1"))
            .filter((F.col("lines_label0") > 0) & (F.col("lines_label1") > 0)))
