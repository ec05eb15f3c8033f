"""A Merkle manifest of a document table: one root digest, and a proof for every document.

Documents are the leaves of one tree per source, in the order of their ids;
the sources' roots are the leaves of a tree above. Places are found without
sorting the documents: ids are merged into bitmaps of 64, whose counts are
summed into a directory, and a document's place is the directory's entry plus
the bits before its own. Places say which nodes share a run, so every level is
one grouping by run. Built-in functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiment_engine.session import stored

RUN = 16  # nodes under one parent
RUN_BITS = 4
NO_ID = -(1 << 58)  # bitmap of documents without an id, before all others
# A directory adds up at most 2^14 bitmaps or 2^20 blocks in one task, and at most 2^24 blocks of a source at its top.
DIRECTORY_BITS = (14, 20)


def field(value: Column) -> Column:
    """A value with its length in bytes, so that no two rows write the same; null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: str) -> Column:
    """SHA-256 of a document's id, source, language, length and the text in column ``text``."""
    return F.sha2(F.concat(*[field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars", text)]), 256)


def rows_before(counts: DataFrame, bits: tuple[int, ...] = DIRECTORY_BITS) -> DataFrame:
    """Add to each ``tree`` and ``key`` the ``rows`` of the tree's smaller keys (``before``) and of all (``size``)."""
    earlier = lambda *scope: F.coalesce(F.sum("rows").over(
        Window.partitionBy("tree", *scope).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if not bits:
        return counts.withColumn("before", earlier()).withColumn("size", F.sum("rows").over(Window.partitionBy("tree")))
    block = F.shiftright("key", bits[0]).alias("block")
    above = rows_before(counts.groupBy("tree", block).agg(F.sum("rows").alias("rows")).withColumnRenamed("block", "key"), bits[1:])
    above = above.select("tree", F.col("key").alias("block"), F.col("before").alias("above"), "size")
    return (counts.withColumn("block", block).withColumn("before", earlier("block")).join(above, ["tree", "block"])
            .withColumn("before", F.col("before") + F.col("above")).drop("block", "above"))


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``position`` in its tree, by ``doc_id``, and the tree's ``size``."""
    keyed = leaves.withColumn("key", F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID)))
    bit = F.expr("shiftleft(1L, cast(doc_id & 63 as int))")
    bitmaps = keyed.groupBy("tree", "key").agg(F.coalesce(F.bit_or(bit), F.lit(0)).alias("bits"), F.count(F.lit(1)).alias("rows"))
    directory = rows_before(bitmaps)
    unique = F.bit_count("bits") == F.col("rows")
    ranked = keyed.join(directory.filter(unique), ["tree", "key"]).withColumn(
        "position", F.col("before") + F.expr("bit_count(bits & ~shiftleft(-1L, cast(doc_id & 63 as int)))"))
    # Bits can't tell rows of one id apart, nor rows without an id.
    repeated = keyed.join(directory.filter(~unique), ["tree", "key"]).withColumn(
        "position", F.col("before") + F.row_number().over(Window.partitionBy("tree", "key").orderBy("doc_id", "node")) - 1)
    return ranked.unionByName(repeated).select(*leaves.columns, "position", "size")


def place_trees(roots: DataFrame) -> DataFrame:
    """Number the rows of ``roots`` by ``tree``, counting within ranges of names, as leaves of one tree named ''."""
    ranges = stored(roots.repartitionByRange("tree").withColumn("range", F.spark_partition_id()), "manifest-trees")
    counts = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("rows")).select(F.lit("").alias("tree"), F.col("range").cast("long").alias("key"), "rows")
    offsets = rows_before(counts, ()).select(F.col("key").cast("int").alias("range"), "before", "size")
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy("tree")) - 1
    return ranges.join(offsets, "range").select(F.lit("").alias("tree"), "node", F.struct(F.col("tree").alias("name")).alias("item"), place.alias("position"), "size")


def build_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Runs of nodes, level by level, until every tree is one node, and those nodes.

    ``nodes`` has ``tree``, ``position``, ``size``, ``node`` and ``item``, which
    only the lowest level keeps. A tree that is one node already passes on.
    """
    levels, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        slot = F.struct("position", "node", *(["item"] if not levels else []))
        runs = stored(nodes.groupBy("tree", F.shiftright("position", RUN_BITS).alias("run")).agg(
            F.first("size").alias("size"), F.sort_array(F.collect_list(slot)).alias("slots")), "manifest-runs")
        levels.append(runs)
        nodes = runs.select("tree", F.col("run").alias("position"), F.ceil(F.col("size") / RUN).alias("size"),
                            F.when(F.col("size") == 1, F.col("slots.node")[0]).otherwise(F.sha2(F.array_join("slots.node", ""), 256)).alias("node"))
        if largest <= RUN:
            return levels, nodes.select("tree", "node")
        largest = -(-largest // RUN)


def add_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level's nodes with their ``path``: per level up to the root, the digests ``left`` and ``right`` in the run.

    ``tops`` has the ``path`` that continues above each ``tree``. Nodes of a run
    share what lies above them, so long paths are joined once per run.
    """
    above = tops.withColumn("run", F.lit(0).cast("long"))
    for runs in reversed(levels):
        nodes = runs.join(above, ["tree", "run"]).select("*", F.posexplode("slots").alias("slot", "own"))
        beside = F.struct(F.array_join(F.slice("slots.node", F.lit(1), F.col("slot")), "").alias("left"),
                          F.array_join(F.slice("slots.node", F.col("slot") + 2, F.lit(RUN)), "").alias("right"))
        path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(beside), F.col("path")))
        nodes = nodes.select("tree", "own", path.alias("path"))
        above = nodes.select("tree", F.col("own.position").alias("run"), "path")
    return nodes


def prove_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """One row per document: its digests, and whether what was received leads to the same root.

    ``docs`` needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``.
    Column ``received`` holds the texts as they arrived elsewhere; their leaves
    are folded with the untouched neighbours' digests into ``folded_root``, and
    ``verified`` says if that is ``root``. Other columns are ignored.

    ``proof_sha256`` is the digest of the neighbours' digests from leaf to root,
    ``subroot`` the source's root. Nulls count as values of their own; a null
    source is a source, before all others. Rows of one id, or without one, are
    leaves in the order of their digests. Texts of any length are hashed whole.
    An empty table gives no rows.
    """
    same = F.col(received).eqNullSafe(F.col("text"))
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest("text").alias("node"),
        F.when(~same, leaf_digest(received)).alias("changed")), "manifest-leaves")
    placed = place_leaves(leaves).withColumn("item", F.struct("doc_id", "changed"))
    levels, subroots = build_levels(placed)
    source_levels, top = build_levels(place_trees(subroots))
    found = top.first()
    root = F.lit(found["node"] if found else None).cast("string")

    no_path = F.array().cast("array<struct<left:string,right:string>>")
    sources = add_paths(source_levels, top.select("tree", no_path.alias("path")))
    tops = sources.select(F.col("own.item.name").alias("tree"), "path", F.col("own.node").alias("subroot"))
    proofs = add_paths(levels, tops.drop("subroot")).join(tops.select("tree", "subroot"), "tree")
    folded = F.aggregate("path", F.coalesce("own.item.changed", "own.node"), lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))
    return proofs.select(
        F.col("own.item.doc_id").alias("doc_id"), F.col("own.node").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), ""), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
