"""Exact de-duplication by content-defined chunk recipes, with built-in functions only.

White space is ignored. A text is cut where its own content says so, so an
edit moves only the cuts near it. Chunks are deduplicated, and once it is
verified that no two share a SHA-256 digest, the digest is a chunk's name. A
text is the ordered list of its chunks' names: its recipe. Only recipes are
compared, and a passage that many texts share moves once, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiment_engine.llm.native import free_name, join_groups, lasting_numbers, numbered
from sentiment_engine.session import stored

WHITE_SPACE = r"[\x20\x09-\x0D]++"
# A cut follows a vowel, a consonant of the second half of the alphabet and a
# stop, once a chunk has 512 characters; none is longer than 4,096.
CHUNK = r"(?s).{512,4096}?(?:[aeiou][n-z][.,;:!?]|$)|.{1,4096}"


def squeeze(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def recipe(squeezed: Column) -> Column:
    """Ordered digests of the chunks; an empty text has an empty recipe."""
    return F.transform(F.regexp_extract_all(squeezed, F.lit(CHUNK), F.lit(0)),
                       lambda chunk: F.unhex(F.sha2(chunk, 256)))


def chunk_store(docs: DataFrame) -> DataFrame:
    """Each different chunk once: ``digest``, ``chunk`` and its number of ``uses``.

    With the recipes this restores every squeezed text, at the cost of storing
    shared passages once.
    """
    chunks = F.regexp_extract_all(squeeze(F.col("text")), F.lit(CHUNK), F.lit(0))
    return (docs.select(F.explode(chunks).alias("chunk")).groupBy(F.unhex(F.sha2("chunk", 256)).alias("digest"), "chunk")
            .agg(F.count(F.lit(1)).alias("uses")))


def verify_chunks(docs: DataFrame) -> None:
    """Make sure that no two different chunks share a digest, so that digests can stand for chunks.

    Copies of a chunk are dropped where they are read, before anything moves.
    """
    shared = chunk_store(docs).groupBy("digest").count().filter("count > 1")
    if not shared.isEmpty():
        raise ValueError("different chunks have the same SHA-256 digest, so recipes can't tell texts apart")


def group_copies(docs: DataFrame) -> DataFrame:
    """One row per input row: ``row``, ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Of equal
    texts the row with the most characters stays, then the smallest
    ``doc_id`` (a null one last), then the first row. Null and empty texts are
    equal. Texts of any length are cut into chunks of at most 4,096 characters.
    An empty table gives no rows.
    """
    return group_rows(numbered(docs.select("doc_id", "text"), "row"))


def group_rows(docs: DataFrame) -> DataFrame:
    """``group_copies`` for rows that have their number in ``row``."""
    verify_chunks(docs)
    rows = (docs.withColumn("squeezed", squeeze(F.col("text")))
            .select("row", "doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("size"),
                    F.sha2("squeezed", 256).alias("text_sha256"), recipe(F.col("squeezed")).alias("recipe")))
    rows = stored(rows, "recipes")  # what follows reads these small rows, not the texts again
    best = F.min(F.struct((-F.col("size")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"),
                          "doc_id", "row"))
    groups = rows.groupBy("recipe").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    return (join_groups(rows, stored(groups, "recipe-groups"), "recipe")
            .select("row", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, as_read: bool = False) -> DataFrame:
    """The rows of ``docs`` that stay when each group of equal texts keeps one row, all columns unchanged.

    ``as_read`` says that ``docs`` comes straight from files (see ``lasting_numbers``).
    """
    row = free_name(docs, "row")
    rows = lasting_numbers(docs, row, as_read)
    dropped = group_rows(rows.select(F.col(row).alias("row"), "doc_id", "text")).filter(~F.col("kept")).select(F.col("row").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)
