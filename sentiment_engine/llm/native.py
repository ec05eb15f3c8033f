"""Column helpers for operators that stay inside Spark's JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiment_engine.session import stored

SPANS = "array<struct<start:int,end:int,value:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expression once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def match_spans(text: Column, pattern: Column) -> Column:
    """All leftmost, non-overlapping matches with code-point positions, ends exclusive.

    Java's matcher gives the matches; splitting at the same pattern gives the
    gaps between them, and the running sum of both lengths gives positions.
    The gaps are only cut when something matched. Appending copies a list, so
    n matches are placed in blocks of about the root of n, and these are joined.
    """
    def place(found: Column, gaps: Column, at: Column, first: Column, last: Column) -> Column:
        return F.aggregate(
            F.sequence(first, last), F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")),
            lambda acc, i: let(
                acc["at"] + F.char_length(F.get(gaps, i)),
                lambda start: F.struct(
                    (start + F.char_length(F.get(found, i))).alias("at"),
                    F.array_append(acc["spans"], F.struct(
                        start.alias("start"), (start + F.char_length(F.get(found, i))).alias("end"),
                        F.get(found, i).alias("value"))).alias("spans"))))

    def place_all(found: Column, gaps: Column, block: Column) -> Column:
        last = F.size(found) - 1
        return F.aggregate(
            F.sequence(F.lit(0), last, block), F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks")),
            lambda acc, first: let(
                place(found, gaps, acc["at"], first, F.least(first + block - 1, last)),
                lambda part: F.struct(part["at"].alias("at"), F.array_append(acc["blocks"], part["spans"]).alias("blocks"))),
            lambda acc: F.flatten(acc["blocks"]))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)),
               lambda found: F.when(F.size(found) == 0, F.array().cast(SPANS)).otherwise(
                   let(F.split(text, pattern, -1), lambda gaps: let(
                       F.ceil(F.sqrt(F.size(found))).cast("int"), lambda block: place_all(found, gaps, block)))))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Number the rows, so that rows without a usable key can be told apart.

    The numbers depend on how Spark splits the input, which follows the cores
    present: store the result before reading it twice.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def lasting_numbers(df: DataFrame, name: str, as_read: bool) -> DataFrame:
    """Number the rows so that they keep their numbers however often they are read.

    With ``as_read``, ``df`` must be a Parquet table just as read from files,
    at most with columns or rows left out. A row's number is then its file's and
    its place there. Anything else is numbered once and stored.
    """
    if not as_read:
        return stored(numbered(df, name), "numbered-rows")
    # Spark writes the slashes behind a scheme in two ways.
    path = lambda c: F.regexp_replace(c, r"^([A-Za-z0-9+.-]+):/+", "$1:/")
    files = df.sparkSession.createDataFrame(list(enumerate(sorted(df.inputFiles()))), "number long, path string")
    place, file, number = (free_name(df, f"{name}_{c}") for c in ("place", "file", "number"))
    rows = df.select("*", F.col("_metadata.row_index").alias(place), path(F.col("_metadata.file_path")).alias(file))
    known = rows.join(F.broadcast(files.select(F.col("number").alias(number), path(F.col("path")).alias(file))), file, "left")
    return known.withColumn(name, F.when(F.col(number).isNull(), F.raise_error(F.lit("a row comes from an unknown file")).cast("long"))
                            .otherwise(F.shiftleft(number, 33) + F.col(place))).select(*df.columns, name)


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join each of ``rows`` with its group's row; ``groups`` has ``key`` and ``group_size``, its number of rows.

    A group that holds over a thousandth of all rows would crowd one task. There
    are under a thousand of them, so they go to all tasks instead.
    """
    large = F.col("group_size") * 1000 > rows.count()
    crowds = F.broadcast(groups.filter(large))
    return rows.join(crowds, key).unionByName(
        rows.join(crowds.select(key), key, "left_anti").join(groups.filter(~large), key))
