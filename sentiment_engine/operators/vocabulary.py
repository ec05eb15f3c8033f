"""Word counts, the bounded sequence vocabulary, and id-sequence encoding.

Id 0 is padding and id 1 an unknown word; the most frequent words get ids
from 2 upward. The vocabulary has at most ``max_words - 2`` rows, a bound
fixed by a parameter, so it can go to every task as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAD_ID = 0
UNKNOWN_ID = 1
DEFAULT_MAX_WORDS = 10_000
DEFAULT_LENGTH = 100
# Places of words are packed as line number times this plus position.
LINE_STEP = 1 << 31


def word_counts(df: DataFrame, words_col: str, order_cols: list[str]) -> DataFrame:
    """Per distinct word: occurrences, rows holding it, and its first appearance.

    ``order_cols`` order the rows; the first appearance is the smallest
    (order_cols..., position) at which the word occurs. One explode emits each
    word occurrence with its position and each distinct word of a row once,
    so a single grouping by word, combined map-side, gives all three results
    and a very common word never gathers its raw rows in one task.
    """
    return _count_words(df, words_col, order_cols, F.struct(*[F.col(c) for c in order_cols], F.col("position")))


def _count_words(df: DataFrame, words_col: str, order_cols: list[str], place: Column) -> DataFrame:
    """Word counts with the smallest ``place``, an expression over ``order_cols`` and ``position``."""
    words = F.col(words_col)
    entries = F.concat(
        F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("position"),
                                                 F.lit(1).alias("o"), F.lit(0).alias("r"))),
        F.transform(F.array_distinct(words),
                    lambda w: F.struct(w.alias("word"), F.lit(None).cast("int").alias("position"),
                                       F.lit(0).alias("o"), F.lit(1).alias("r"))))
    exploded = df.select(*[F.col(c) for c in order_cols], F.inline(entries))
    first = F.min(F.when(F.col("o") == 1, place))
    return (exploded.groupBy("word")
            .agg(F.sum("o").cast("long").alias("occurrences"), F.sum("r").cast("long").alias("rows"),
                 first.alias("first")))


def line_word_counts(lines_with_words: DataFrame, words_col: str = "words") -> DataFrame:
    """Word counts of text-export lines, with first line number and position.

    Line number and position travel as one decimal, which Spark aggregates by
    hash; a struct would make it sort every word occurrence.
    """
    step = F.lit(LINE_STEP).cast("decimal(10,0)")
    place = (F.col("line_no").cast("decimal(19,0)") * step + F.col("position").cast("decimal(10,0)")).cast("decimal(38,0)")
    counts = _count_words(lines_with_words, words_col, ["line_no"], place)
    position = F.pmod("first", step)
    return counts.select("word", "occurrences", F.col("rows").alias("lines"),
                         ((F.col("first") - position) / step).cast("long").alias("first_line_no"),
                         position.cast("int").alias("first_position"))


def fit_vocabulary(counts: DataFrame, max_words: int = DEFAULT_MAX_WORDS,
                   first_cols: list[str] | None = None) -> DataFrame:
    """The ``max_words - 2`` most frequent words with ids 2, 3, ...

    Ties go to the word whose first appearance comes earlier. The top-k is a
    bounded ``ORDER BY ... LIMIT``: each partition keeps its best k and only
    those are merged.
    """
    first_cols = first_cols or ["first_line_no", "first_position"]
    order = [F.desc("occurrences"), *[F.asc(c) for c in first_cols], F.asc("word")]
    top = counts.orderBy(*order).limit(max(max_words - 2, 0))
    ranked = top.withColumn("token_id", (F.row_number().over(Window.orderBy(*order)) + 1).cast("int"))
    return ranked.select("word", "token_id", "occurrences")


def vocabulary_rows(vocab: DataFrame) -> list[tuple[str, int, int]]:
    """A fitted vocabulary as rows; ``max_words`` bounds how many there are."""
    return [(r["word"], int(r["token_id"]), int(r["occurrences"])) for r in vocab.collect()]


def vocabulary_table(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, "word string, token_id int, occurrences bigint")


def id_sequence(words: Column | str, vocab: list, length: int = DEFAULT_LENGTH) -> Column:
    """The last ``length`` words as ids, with zeros in front up to ``length``.

    Words are looked up where their row is, so nothing is shuffled. ``vocab``
    has rows of word, id and count. A null array gives a null sequence.
    """
    words = F.col(words) if isinstance(words, str) else words
    known = pa.array([word for word, *_ in vocab], pa.string())
    ids = np.array([i for _, i, *_ in vocab] + [UNKNOWN_ID], np.int32)

    @F.arrow_udf("array<int>")
    def encode(rows: pa.Array) -> pa.Array:
        found = pc.fill_null(pc.index_in(rows.flatten().cast(pa.string()), known), -1).to_numpy(zero_copy_only=False)
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(rows)), sizes)
        out = np.full((len(rows), length), PAD_ID, np.int32)
        out[row, length - ends[row] + np.arange(len(row))] = ids[found]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * length, pa.int32()), pa.array(out.ravel()), mask=rows.is_null())

    return encode(F.when(F.size(words) > length, F.slice(words, -length, length)).otherwise(words))
