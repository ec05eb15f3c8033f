"""Column expressions for ratings, labels and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent. Suffixes such as the 'd' of '1d' are not numbers here.
PLAIN_NUMBER = "^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?$"

POSITIVE = "Positive"
NEGATIVE = "Negative"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_rating(rating: Column | str) -> Column:
    """True when a rating is neither null nor NaN."""
    r = _col(rating)
    return r.isNotNull() & ~F.isnan(r)


def rating_label(rating: Column | str, threshold: float = 3.0) -> Column:
    """1 when the rating reaches the threshold, else 0. Apply only to usable
    ratings: NaN compares as larger than every number in Spark."""
    return F.when(_col(rating) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def plain_number(text: Column | str) -> Column:
    """The value of a trimmed plain decimal number, null for anything else."""
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def binary_label(text: Column | str) -> Column:
    """0 or 1 for label text whose plain-number value is 0 or 1, else null.

    Accepts '1', '1.0', ' 1 ' and '1e0'; rejects '0.5', '2', '1d' and junk.
    """
    v = plain_number(text)
    return F.when(v == 0.0, F.lit(0)).when(v == 1.0, F.lit(1)).cast("int")


def threshold_score(score: Column | str, cutoff: float = 0.5) -> Column:
    """1 when the score is strictly above the cut-off, else 0; null stays null."""
    s = _col(score)
    return F.when(s.isNull(), F.lit(None)).otherwise((s > F.lit(cutoff)).cast("int"))


def sentiment_name(prediction: Column | str) -> Column:
    """'Positive' for class 1, 'Negative' for class 0, null for null."""
    p = _col(prediction)
    return F.when(p == 1, F.lit(POSITIVE)).when(p == 0, F.lit(NEGATIVE))
