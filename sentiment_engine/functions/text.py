"""Column expressions for cleaning and splitting review text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation or as native higher-order functions, never in Python.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters both models split on: space, tab, newline,
# vertical tab, form feed and carriage return (Java regex spelling).
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Everything but the ASCII letters a-z and those six whitespace characters.
NOT_LETTER_OR_SPACE = "[^a-z \\t\\n\\x0B\\f\\r]"

# Stop words of the single-text scoring tool.
SCORING_STOP_WORDS = ["the", "is", "and", "a", "an", "in", "on", "at", "to", "for", "of",
                      "this", "that", "it"]


def default_stop_words() -> list[str]:
    """Spark ML's default English stop-word list (181 words)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Lower-case, then delete every character but a-z and the six whitespace
    characters. Nothing is trimmed or collapsed; null stays null."""
    return F.regexp_replace(F.lower(_col(text)), NOT_LETTER_OR_SPACE, "")


def tokenize(clean: Column | str) -> Column:
    """Split at every single whitespace character.

    Leading and inner empty tokens stay and trailing ones go; empty text gives
    one empty token and all-whitespace text an empty array, the behaviour of
    Spark ML's ``Tokenizer`` on already lower-cased text.
    """
    c = _col(clean)
    trimmed = F.regexp_replace(c, WHITESPACE_CLASS + "+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, WHITESPACE_CLASS)))


def split_words(clean: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, in order, no empty words."""
    return F.filter(F.split(_col(clean), WHITESPACE_CLASS + "+"), lambda w: w != "")


def remove_words(tokens: Column | str, words: list[str], case_sensitive: bool = False) -> Column:
    """Drop every token equal to one of ``words``, keeping order and repeats.

    The list becomes an ``IN`` set, which Spark turns into a hash lookup.
    """
    if not words:
        return _col(tokens)
    if case_sensitive:
        return F.filter(_col(tokens), lambda t: ~t.isin(words))
    lowered = sorted({w.lower() for w in words})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(lowered))


def remove_stop_words(tokens: Column | str) -> Column:
    """Drop Spark's default English stop words, compared case-insensitively."""
    return remove_words(tokens, default_stop_words())


def remove_scoring_stop_words(words: Column | str) -> Column:
    """Drop the 14 stop words of the single-text scoring tool."""
    return remove_words(words, SCORING_STOP_WORDS, case_sensitive=True)


def normalised_text(text: Column | str) -> Column:
    """Cleaned words joined by single spaces: case, punctuation and spacing
    differences vanish, so equal normalised texts are the same wording."""
    return F.array_join(split_words(clean_text(text)), " ")
