"""Approximate nearest neighbours by inner product, from one small-world graph per shard.

Each graph is hierarchical: every layer holds a sixteenth of the vectors of the
layer below. A search starts at the best vector of the top layer and follows
links towards better ones, layer by layer. Links are flat arrays of vector
numbers, so many queries move through a graph at once. Vectors are dealt to
shards by a hash; each shard answers every query, and the answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiment_engine.session import stored

SHARD_ROWS = 16_384  # different vectors in one graph
QUERY_ROWS = 32_768  # queries that one task answers
LAYER = 16  # a layer is this many times smaller than the one below
LINKS = 32  # links of a vector in each layer
CANDIDATES = 64  # nearest vectors among which links are chosen
TOP = 64  # the top layer is compared whole
BATCH = 256  # vectors or queries handled together
STEPS = 4  # vectors whose links are followed at once


def usable(vector: Column) -> Column:
    """Not null, no null or infinite components or NaN, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def layer_sizes(n: int) -> list[int]:
    """How many vectors each layer has, from the bottom; the first so many of the graph are in it."""
    sizes = [n]
    while sizes[-1] > TOP:
        sizes.append(-(-sizes[-1] // LAYER))
    return sizes


def best(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of each row's n greatest scores, greatest first."""
    if scores.shape[1] > n:
        places = np.argpartition(scores, -n, 1)[:, -n:]
    else:
        places = np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    return np.take_along_axis(places, np.argsort(-np.take_along_axis(scores, places, 1), 1, kind="stable"), 1)


def choose_links(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, n: int) -> np.ndarray:
    """For each vector, n of its candidates (nearest first, -1 for none), preferring different directions.

    A candidate comes first if no earlier choice is nearer to it than the
    vector itself; the nearest others fill what is left.
    """
    near = vectors[candidates]
    to_own = np.einsum("bcd,bd->bc", near, vectors[own])
    between = near @ near.transpose(0, 2, 1)
    exists, chosen = candidates >= 0, np.zeros(candidates.shape, bool)
    for c in range(candidates.shape[1]):
        hidden = (chosen[:, :c] & (between[:, c, :c] > to_own[:, c, None])).any(1)
        chosen[:, c] = exists[:, c] & ~hidden
    order = np.argsort(np.where(chosen, 0, np.where(exists, 1, 2)), 1, kind="stable")[:, :n]
    links = np.take_along_axis(candidates, order, 1)
    return np.pad(links, ((0, 0), (0, n - links.shape[1])), constant_values=-1)


def link_layer(vectors: np.ndarray) -> np.ndarray:
    """Links of one layer: each vector joins with near ones that were there before it, and they with it."""
    n = len(vectors)
    pairs = []
    for at in range(0, n, BATCH):
        own = np.arange(at, min(at + BATCH, n))
        scores = vectors[own] @ vectors[:own[-1] + 1].T
        scores[np.arange(own[-1] + 1) >= own[:, None]] = -np.inf
        near = best(scores, CANDIDATES)
        near[np.isneginf(np.take_along_axis(scores, near, 1))] = -1
        links = choose_links(vectors, own, near, LINKS // 2)
        pairs.append(np.stack([np.repeat(own, links.shape[1]), links.ravel()], 1)[links.ravel() >= 0])
    a, b = np.concatenate([np.concatenate(pairs), np.concatenate(pairs)[:, ::-1]]).T
    scores = np.concatenate([np.einsum("nd,nd->n", vectors[a[i:i + 65536]], vectors[b[i:i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0)])
    order = np.lexsort([-scores, a])
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    near = np.full((n, CANDIDATES), -1)
    near[a[place < CANDIDATES], place[place < CANDIDATES]] = b[place < CANDIDATES]
    return np.concatenate([choose_links(vectors, np.arange(i, min(i + BATCH, n)), near[i:i + BATCH], LINKS) for i in range(0, n, BATCH)])


def build_graph(shard: pa.Table) -> pa.Table:
    """Number the vectors of a shard and add their links in all layers they are in, bottom first."""
    shard = shard.sort_by("place")
    vectors = matrix(shard).astype(np.float32)
    # One more component gives all vectors the same length; the largest inner product is then the smallest distance.
    squares = np.einsum("nd,nd->n", vectors, vectors)
    vectors = np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]])
    links = [link_layer(vectors[:n]) for n in layer_sizes(len(vectors))]
    flat = [np.concatenate([layer[i] for layer in links if i < len(layer)]) for i in range(len(vectors))]
    return shard.set_column(shard.column_names.index("place"), "place", pa.array(np.arange(len(vectors)), pa.int64())).append_column(
        "links", pa.array(flat, pa.list_(pa.int32())))


def follow(links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` best vectors that each query finds in a layer from its starts (-1 for none)."""
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for no vector
    rows = np.arange(len(queries))[:, None]
    seen[:, -1] = True

    def score(active, ids):
        return np.where(ids < 0, -np.inf, np.einsum("qkd,qd->qk", vectors[ids], queries[active]))

    found = np.full((len(queries), width), -1)
    found[:, :starts.shape[1]] = starts[:, :width]
    scores, todo = score(rows[:, 0], found), found >= 0
    seen[rows, found] = True
    active = rows[:, 0]
    while len(active):
        here = best(np.where(todo[active], scores[active], -np.inf), STEPS)
        ids = np.where(np.take_along_axis(todo[active], here, 1), np.take_along_axis(found[active], here, 1), -1)
        todo[active[:, None], here] = False
        ahead = np.sort(np.where(ids[:, :, None] < 0, -1, links[ids]).reshape(len(active), -1), 1)
        ahead[:, 1:][ahead[:, 1:] == ahead[:, :-1]] = -1
        ahead[seen[active[:, None], ahead]] = -1
        seen[active[:, None], ahead] = True
        all_ids = np.hstack([found[active], ahead])
        all_scores = np.hstack([scores[active], score(active, ahead)])
        all_todo = np.hstack([todo[active], ahead >= 0])
        kept = best(all_scores, width)
        found[active], scores[active], todo[active] = (np.take_along_axis(x, kept, 1) for x in (all_ids, all_scores, all_todo))
        active = active[todo[active].any(1)]
    return found


def unreached(links: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Vectors from which all those can be reached that ``starts`` don't lead to."""
    reached, extra = np.zeros(len(links) + 1, bool), []
    reached[-1] = True
    while True:
        while len(starts):
            reached[starts] = True
            ahead = np.unique(links[starts])
            starts = ahead[~reached[ahead]]
        left = np.flatnonzero(~reached)
        if not len(left):
            return np.array(extra, int)
        extra.append(left[0])
        starts = left[:1]


def search_graph(shard: pa.Table, queries: pa.Table, n: int, width: int) -> pa.Table:
    """The n nearest different vectors of a shard for each query, with their ids and exact scores."""
    names = ["query_id", "score", "ids"]
    kinds = [pa.int64(), pa.float64(), pa.list_(pa.int64())]
    if not shard.num_rows or not queries.num_rows:
        return pa.Table.from_arrays([pa.array([], k) for k in kinds], names)
    shard = shard.sort_by("place")
    exact, sizes = matrix(shard), layer_sizes(shard.num_rows)
    vectors, flat = exact.astype(np.float32), shard["links"].combine_chunks()
    at, links = flat.offsets.to_numpy(), flat.flatten().to_numpy().astype(np.int64)
    layers = [links[at[:size, None] - at[0] + np.arange(layer * LINKS, (layer + 1) * LINKS)] for layer, size in enumerate(sizes)]
    strays = unreached(layers[0], np.arange(sizes[-1]))
    wanted, ids, first = matrix(queries), shard["ids"].combine_chunks(), np.array([i[0] for i in shard["ids"].to_pylist()])
    out = []
    for i in range(0, len(wanted), BATCH):
        exact_queries = wanted[i:i + BATCH].astype(np.float64)
        part = exact_queries.astype(np.float32)
        found = best(part @ vectors[:sizes[-1]].T, LAYER)
        for layer in layers[-2:0:-1]:
            found = follow(layer, vectors, part, found, LAYER)
        start = np.hstack([found, np.tile(strays, (len(part), 1))])
        found = follow(layers[0], vectors, part, start, max(width, start.shape[1]))
        scores = np.where(found < 0, -np.inf, np.einsum("qkd,qd->qk", exact[found].astype(np.float64), exact_queries))
        order = np.lexsort([first[found], -scores], axis=1)[:, :n]
        nodes, scores = np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)
        real = nodes >= 0
        names_ = np.repeat(queries["vec_id"].to_numpy()[i:i + BATCH], real.sum(1))
        out.append(pa.Table.from_arrays([pa.array(names_, pa.int64()), pa.array(scores[real]), ids.take(pa.array(nodes[real]))], names))
    return pa.concat_tables(out).cast(pa.schema(list(zip(names, kinds))))


def nearest(vectors: DataFrame, queries: DataFrame, n: int = 20, width: int = 160) -> DataFrame:
    """The ``n`` nearest ``vectors`` of each of ``queries``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    Nearness is the largest inner product in double precision, ties go to the
    smaller ``vec_id``, and a query's own id is never among its answers. Rows
    without an id take no part, nor do unusable vectors (see ``usable``).
    Components that shorter vectors lack count as zero. An id that is repeated
    is answered, and found, once, by the best of its vectors. Equal vectors
    share a place in the graph, which keeps their ``n + 1`` smallest ids: no
    query can need more. A greater ``width`` finds more of the true neighbours
    and takes longer. Empty tables give no rows.

    Every query visits every graph, so the work grows with queries times
    shards; within a graph it grows with the logarithm of its size.
    """
    prepare = lambda df: df.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    known = prepare(vectors)
    length = known.agg(F.max(F.size("vector"))).first()[0] or 0
    kind = dict(known.dtypes)["vector"]
    zeros = F.array_repeat(F.lit(0), length).cast(kind)
    even = lambda df: df.withColumn("vector", F.slice(F.concat("vector", zeros), 1, max(length, 1)))
    different = stored(even(known).withColumn("copy", F.dense_rank().over(smallest)).filter(F.col("copy") <= n + 1)
                       .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    wanted = stored(even(prepare(queries).withColumn("vector", F.col("vector").cast(kind))).distinct(), "vector-queries")
    shards = max(1, -(-different.count() // SHARD_ROWS))
    parts = max(1, -(-wanted.count() // QUERY_ROWS))

    mixed = F.xxhash64("vector")
    graphs = (different.select("ids", "vector", mixed.alias("place"), F.pmod(F.xxhash64(mixed), F.lit(shards)).alias("shard"))
              .groupBy("shard").applyInArrow(build_graph, f"ids array<long>, vector {kind}, place long, shard long, links array<int>"))
    everywhere = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    asked = wanted.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn("shard", everywhere(shards))
    answers = (stored(graphs, "vector-graphs").withColumn("part", everywhere(parts)).groupBy("shard", "part").cogroup(asked.groupBy("shard", "part"))
               .applyInArrow(lambda shard, part: search_graph(shard, part, n + 1, width), "query_id long, score double, ids array<long>"))
    nearer = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.select("query_id", "score", F.explode("ids").alias("vec_id")).filter("vec_id != query_id").repartition("query_id")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearer)).filter(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score"))
