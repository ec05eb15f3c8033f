"""Documents linked by the overlap of their word n-grams, found exactly.

A document is the set of its distinct n-grams. Hashing the n-grams into a
fixed number of groups turns each set into a point of group counts. The sum of
two points' smaller coordinates bounds the overlap of the sets, so most pairs
are dismissed by their points alone.

1. Every set is listed under its rarest n-grams: as many as two linked sets
   cannot avoid sharing one of. (Rarity only orders the n-grams; any order
   gives right results.)
2. Within each list, sets are compared with a growing number of leaders by
   their smallest member in each of 128 ranges of hashes. A member in which two
   sets differ changes one range at most, so linked sets differ in few. Two
   sets that link end up joined through a leader, and a crowd of near copies
   needs only a few leaders.
3. Sets joined this way form small clusters. A cluster's points are searched
   as a tree of boxes, and surviving pairs are verified on the sets
   themselves. Large clusters are cut into parts that are compared pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiment_engine.llm.components import connected_components
from sentiment_engine.llm.native import free_name, join_groups, lasting_numbers
from sentiment_engine.llm.words import BETWEEN_SPACES, hash_words, mix, small_batches
from sentiment_engine.session import ensure_checkpoint_dir, stored

GROUPS = 64  # coordinates of a point
RANGES = 128  # of hashes, whose smallest members are compared
LEAF = 64  # points under one box
RARITY_BUCKETS = 1 << 16  # counters that order n-grams by rarity
FILTER_BITS = 50_000_017  # rows that a filter sent to all tasks tells apart, in 6 MB; with more rows it lets more through
PART_VOLUME = 2_000_000  # n-grams of a cluster that one task may hold for each side of a comparison


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as sorted 64-bit hashes; fewer than n words count as one n-gram."""
    words, first = hash_words(texts, BETWEEN_SPACES)
    factors = [np.uint64(2 * i * 0x632BE59BD9B4E019 + 0x9E3779B97F4A7C15 & 2**64 - 1) for i in range(n)]
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i, factor in enumerate(factors):
        grams += words[i:len(words) - n + 1 + i] * factor if len(grams) else grams
    grams = mix(grams)
    for a, b in zip(first, first[1:]):
        if b - a >= n:
            yield np.unique(grams[a:b - n + 1])
        elif b > a:
            yield mix(np.array([sum(int(w) * int(f) for w, f in zip(words[a:b], factors)) + int(b - a) & 2**64 - 1], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def key_of(grams: np.ndarray) -> int:
    """A signed 64-bit name for a set."""
    return int(mix(np.array([mix(grams + np.uint64(1)).sum(dtype=np.uint64)]))[0].view(np.int64)) if len(grams) else 0


def point_of(grams: np.ndarray) -> np.ndarray:
    """Counts of the set's members by group."""
    return np.bincount((grams >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS).astype(np.int32)


def difference_limit(size_a, size_b, percent: int):
    """Most members in which two linked sets of these sizes can differ."""
    return (100 - percent) * (size_a + size_b) // (100 + percent)


def minima_of(grams: np.ndarray) -> bytes:
    """One byte of the smallest member in each of RANGES equal ranges; 0 for an empty range."""
    at = np.append(np.searchsorted(grams, np.arange(RANGES, dtype=np.uint64) << np.uint64(57)), len(grams))
    found = at[1:] > at[:-1]
    out = np.zeros(RANGES, np.uint8)
    out[found] = (grams[at[:-1][found]] >> np.uint64(30)).astype(np.uint8)
    return out.tobytes()


@lru_cache
def most_ranges(percent: int) -> int:
    """Ranges in which two linked sets can differ: more happen once in 10^12 pairs, like an equal hash of different n-grams.

    Each range differs with a chance of at most one less the similarity.
    """
    chance, left, k = 1 - percent / 100, 1.0, 0
    while left > 1e-12:
        left -= math.comb(RANGES, k) * chance**k * (1 - chance) ** (RANGES - k)
        k += 1
    return k


def shared_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop n-grams listed for one set only; rows come sorted by n-gram. A batch's first and last rows stay."""
    for batch in batches:
        grams = batch["gram"].to_numpy()
        same = np.concatenate([[True], grams[1:] == grams[:-1], [True]])
        yield batch.filter(pa.array(same[1:] | same[:-1]))


def leader_edges(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Join the sets under each n-gram through leaders; rows come sorted by n-gram.

    Linked sets differ in at most ``limit`` ranges: no more than the members in
    which they differ, and no more than ``most_ranges``. A set becomes a leader
    unless one is within half of that. Every leader within the limit and half
    of the largest partner's is in a set's reach. If x and y link, y's leader
    is thus in reach of x. Leaders joined before count as one, so an n-gram
    with m sets yields fewer than 2 m edges.
    """
    gram, used, names, leaders = None, 0, [0] * 16, np.zeros((16, RANGES), np.uint8)
    joined = np.zeros(16, np.int64)  # the first leader that each leader is joined to
    for batch in batches:
        grams, nodes, sizes = (batch[c].to_pylist() for c in ("gram", "node", "size"))
        minima = np.frombuffer(b"".join(batch["minima"].to_pylist()), np.uint8).reshape(-1, RANGES)
        found = set()
        for g, node, n, own in zip(grams, nodes, sizes, minima):
            if g != gram:
                gram, used = g, 0
            largest = n * 100 // percent  # a partner's size
            limit = min(difference_limit(n, largest, percent), most_ranges(percent))
            reach = limit + min(difference_limit(largest, largest * 100 // percent, percent), most_ranges(percent)) // 2
            if used:
                apart = (leaders[:used] != own).sum(1)
                reached = np.unique(joined[:used][apart <= reach])
                found.update((node, names[i]) for i in reached.tolist())
                if len(reached) > 1:
                    joined[:used][np.isin(joined[:used], reached)] = reached[0]
            if not used or apart.min() > limit // 2:
                if used == len(names):
                    leaders, names, joined = np.vstack([leaders, leaders]), names * 2, np.concatenate([joined, joined])
                leaders[used], names[used], joined[used] = own, node, reached[0] if used and len(reached) else used
                used += 1
        if found:
            a, b = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def link_sets(names: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of similarity ``percent`` or more; pairs already connected are not tried.

    ``side`` marks the two parts of a comparison, between which alone links are
    sought if there are two.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort([side, sizes])
    names, sets, sizes, side = names[order], [sets[i] for i in order], sizes[order], side[order]
    points = np.array([point_of(s) for s in sets])
    starts = np.arange(0, len(sets), LEAF)
    upper = np.maximum.reduceat(points, starts)  # the boxes' far corners
    last = np.maximum.reduceat(sizes, starts)
    both, root, links = side.min() != side.max(), np.arange(len(sets)), []
    for i in range(len(sets)):
        # Smallest overlap with a set of size m: percent / (100 + percent) * (n + m).
        near = (100 + percent) * np.minimum(upper, points[i]).sum(1) >= percent * (sizes[i] + np.minimum(sizes[starts], sizes[i]))
        near &= (last * 100 >= sizes[i] * percent) & (starts <= i)
        js = (starts[near][:, None] + np.arange(LEAF)).ravel()
        js = js[js < i]
        js = js[(root[js] != root[i]) & (sizes[js] * 100 >= sizes[i] * percent)]
        if both:
            js = js[side[js] != side[i]]
        js = js[(100 + percent) * np.minimum(points[js], points[i]).sum(1) >= percent * (sizes[js] + sizes[i])]
        for j in js:
            if root[j] != root[i]:
                places = np.searchsorted(sets[i], sets[j])
                places[places == len(sets[i])] = 0
                shared = int((sets[i][places] == sets[j]).sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((int(names[i]), int(names[j])))
                    root[root == root[j]] = root[i]
    return links


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80, as_read: bool = False) -> DataFrame:
    """One row per input row: ``row``, ``doc_id``, ``n_shingles``, ``component_id`` and ``class``.

    Two documents link if their sets' Jaccard similarity is at least
    ``percent`` in a hundred. ``component_id`` is the smallest ``doc_id``
    reachable by links, itself included (null only if all are null). Rows that
    reach each other share a ``class``, which no others have, even if ids are
    null or repeated. Null, empty and blank texts have no n-grams, no class and
    link with nothing. ``docs`` needs ``doc_id`` and ``text``; ``as_read`` says
    that it comes straight from files (see ``lasting_numbers``).
    """
    return link_rows(lasting_numbers(docs.select("doc_id", "text"), "row", as_read), n, percent)


def link_rows(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """``link_documents`` for rows that always have the same number in ``row``."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)

    def describe(batches):
        rarity = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in small_batches(batches):
            sets = list(ngram_sets(batch["text"], n))
            if any(map(len, sets)):
                rarity += np.bincount((np.concatenate(sets) & np.uint64(RARITY_BUCKETS - 1)).astype(np.int64), minlength=RARITY_BUCKETS)
            yield pa.RecordBatch.from_arrays([
                batch["row"], batch["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([key_of(s) for s in sets], pa.int64()), pa.array([minima_of(s) for s in sets], pa.binary()),
                pa.nulls(len(sets), pa.int64())], names)
        used = np.flatnonzero(rarity)
        yield pa.RecordBatch.from_arrays([
            pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.int64()), pa.array(rarity[used]),
            pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.binary()), pa.array(used, pa.int64())], names)

    names = ["row", "doc_id", "n_shingles", "node", "minima", "bucket"]
    table = stored(rows.mapInArrow(describe, "row long, doc_id long, n_shingles long, node long, minima binary, bucket long"), "set-minima")
    members = table.filter("bucket is null").drop("bucket")
    rarity = np.zeros(RARITY_BUCKETS, np.int64)
    for r in table.filter("bucket is not null").groupBy("bucket").agg(F.sum("n_shingles").alias("n")).collect():
        rarity[r["bucket"]] = r["n"]  # at most RARITY_BUCKETS rows
    shared_rarity = spark.sparkContext.broadcast(rarity)

    def list_rarest(batches):
        for batch in small_batches(batches):
            # Copies within the batch are listed once.
            sets = {key_of(s): s for s in ngram_sets(batch["text"], n) if len(s)}
            grams, nodes = [], []
            for node, grams_ in sets.items():
                size = len(grams_)
                weight = shared_rarity.value[(grams_ & np.uint64(RARITY_BUCKETS - 1)).astype(np.int64)]
                grams.append(grams_[np.lexsort([grams_, weight])[:size - -(-size * percent // 100) + 1]])
                nodes.append(np.full(len(grams[-1]), node))
            if grams:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(nodes))], ["gram", "node"])

    minima = members.groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("minima").alias("minima"))
    shared = stored(rows.mapInArrow(list_rarest, "gram long, node long").repartition("gram").distinct().sortWithinPartitions("gram")
                    .mapInArrow(shared_rows, "gram long, node long"), "shared-grams")
    # Near copies share many rare n-grams. Of those that list the same sets, one is enough.
    lists = shared.groupBy("gram").agg(F.bit_xor(F.xxhash64("node")).alias("sets"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    joined = (shared.join(lists.groupBy("sets", "n").agg(F.min("gram").alias("gram")), "gram", "left_semi").join(minima, "node").repartition("gram").sortWithinPartitions("gram", "node")
              .mapInArrow(lambda batches: leader_edges(batches, percent), "a long, b long"))
    clusters = connected_components(joined).withColumnRenamed("component", "cluster")

    # One document per distinct set of a cluster, with its n-grams.
    wanted = members.join(clusters, "node").groupBy("cluster", "node").agg(F.min("row").alias("row"), F.first("n_shingles").alias("size"))

    wanted = stored(wanted, "clustered-sets")
    bit = F.col("row") % FILTER_BITS + 1
    bits = np.zeros((FILTER_BITS // 32768 + 1, 4096), np.uint8)
    # At most FILTER_BITS / 32768 rows of 4 KB.
    for r in wanted.groupBy(F.bitmap_bucket_number(bit).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect():
        bits[r["n"] - 1] = np.frombuffer(r["bits"], np.uint8)
    likely = spark.sparkContext.broadcast(bits.ravel())

    def read_sets(batches):
        for batch in batches:
            at = batch["row"].to_numpy() % FILTER_BITS
            for part in small_batches([batch.filter(pa.array((likely.value[at >> 3] >> (at & 7)) & 1 == 1))]):
                yield pa.RecordBatch.from_arrays([part["row"], pa.array([s.tobytes() for s in ngram_sets(part["text"], n)], pa.binary())], ["row", "grams"])

    volume = wanted.groupBy("cluster").agg(F.ceil(F.sum("size") / PART_VOLUME).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    sets = (rows.select("row", "text").mapInArrow(read_sets, "row long, grams binary")
            .join(wanted.drop("size"), "row").join(volume, "cluster").withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("cluster", "node", "grams", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def verify(group: pa.Table) -> pa.Table:
        sets_ = [np.frombuffer(g.as_buffer(), np.uint64) for g in group["grams"]]  # not copied
        links = link_sets(group["node"].to_numpy(), sets_, group["part"].to_numpy(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = sets.groupBy("cluster", "low", "high").applyInArrow(verify, "a long, b long")
    # Copies of one text share a node, so they need no links.
    classes = connected_components(links)
    members = members.join(classes, "node", "left").withColumn("class", F.coalesce(
        "component", F.when(F.col("n_shingles") > 0, F.col("node"))))
    members = stored(members.select("row", "doc_id", "n_shingles", "class"), "linked-documents")
    smallest = members.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("group_size"))
    alone = members.filter("class is null").withColumn("component_id", F.col("doc_id"))
    return join_groups(members.filter("class is not null"), stored(smallest, "classes"), "class").drop("group_size").unionByName(alone).select(
        "row", "doc_id", "n_shingles", "component_id", "class")


def keep_one_each(docs: DataFrame, n: int = 5, percent: int = 80, as_read: bool = False) -> DataFrame:
    """``docs`` with one row of each group of linked documents: that of the smallest ``doc_id``, then the first."""
    row = free_name(docs, "row")
    rows = lasting_numbers(docs, row, as_read)
    found = stored(link_rows(rows.select(F.col(row).alias("row"), "doc_id", "text"), n, percent).filter("n_shingles > 0"), "linked-rows")
    best = found.groupBy("class").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("best"))
    # Each row but its class's best goes, so only the best need to be known.
    dropped = found.select("row").join(best.select(F.col("best").alias("row")), "row", "left_anti").select(F.col("row").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)
