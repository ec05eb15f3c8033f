"""Repeatable sampling, balancing and splitting.

Every draw is a hash of (seed, salt, row key) (see ``functions.draws``), so a
result never depends on file layout, partitioning or task retries.

Exact-size draws need each row's rank in a random order. A global
``row_number`` window would move the whole table into one task, so ranks are
computed in two steps: rows fall into 2**16 buckets by the top bits of their
random key, a histogram of the buckets (bounded, broadcast) gives each bucket's
starting offset, and ``row_number`` runs only within a bucket. Random keys are
uniform, so buckets are even and no task receives a hot bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.draws import order_key, uniform
from ..session import dealt

RANK_BUCKET_BITS = 16
# Copies of one row are drawn in chunks of this many, so a row repeated a
# huge number of times is spread over many tasks instead of one.
COPY_CHUNK = 4096
# A class pool up to this many rows is broadcast when drawing from it.
BROADCAST_POOL_ROWS = 10_000


def _cols(keys) -> list[Column]:
    return [F.col(k) for k in keys]


def bernoulli(df: DataFrame, rate: Column | float, seed: int, salt: str, keys: list[str]) -> DataFrame:
    """Keep each row with probability ``rate``, drawn from its unique key."""
    r = rate if isinstance(rate, Column) else F.lit(float(rate))
    return df.filter(uniform(seed, salt, *_cols(keys)) < r)


def number_copies(df: DataFrame, keys: list[str], copy_col: str = "copy_no") -> DataFrame:
    """Give exact copies distinct numbers 1..c, so (keys, copy_no) is unique.

    Rows equal in ``keys`` must be identical copies. They are counted by a
    grouping that combines map-side (safe for a key holding a large share of
    the table) and re-expanded. A key with more than ``COPY_CHUNK`` copies is
    expanded in chunks that are spread over tasks first, so no single task
    regenerates a huge group.
    """
    others = [c for c in df.columns if c not in keys]
    grouped = dealt(df).groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies"),
                                     *[F.first(c).alias(c) for c in others])
    few = grouped.filter(F.col("__copies") <= COPY_CHUNK).withColumn(
        copy_col, F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
    many = (grouped.filter(F.col("__copies") > COPY_CHUNK)
            .withColumn("__chunk", F.explode(F.sequence(
                F.lit(0).cast("long"), F.floor((F.col("__copies") - 1) / COPY_CHUNK).cast("long"))))
            .repartition(*_cols(keys), F.col("__chunk"))
            .withColumn(copy_col, F.explode(F.sequence(
                F.col("__chunk") * COPY_CHUNK + 1,
                F.least(F.col("__copies"), (F.col("__chunk") + 1) * COPY_CHUNK))))
            .drop("__chunk"))
    return few.unionByName(many).drop("__copies").select(*df.columns, copy_col)


def bernoulli_copies(df: DataFrame, rate: Column | float, seed: int, salt: str,
                     keys: list[str]) -> DataFrame:
    """Keep each row with probability ``rate`` when rows may be exact copies.

    Copies cannot be told apart by content, so they are numbered first
    (``number_copies``) and copy i of a key is kept when the draw for
    (seed, salt, key, i) falls below the rate: each copy is drawn on its own,
    independently of partitioning.
    """
    numbered = number_copies(df, keys, "__copy_no")
    return bernoulli(numbered, rate, seed, salt, keys + ["__copy_no"]).drop("__copy_no")


def with_draw_rank(df: DataFrame, keys: list[str], seed: int, salt: str,
                   rank_col: str = "draw_rank", total_col: str | None = "draw_total",
                   bucket_bits: int = RANK_BUCKET_BITS) -> DataFrame:
    """Add each row's 1-based rank in a seeded random order, and the row count.

    ``keys`` must identify rows uniquely; ties in the random key fall back to
    the key columns.
    """
    k = order_key(seed, salt, *_cols(keys))
    staged = df.withColumn("__k", k).withColumn("__b", F.shiftrightunsigned(F.col("__k"), 63 - bucket_bits))
    hist = staged.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (hist.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
               .withColumn("__total", F.sum("__n").over(Window.partitionBy()))
               .select("__b", "__before", "__total"))
    within = Window.partitionBy("__b").orderBy("__k", *keys)
    ranked = (staged.join(F.broadcast(offsets), "__b")
              .withColumn(rank_col, F.col("__before") + F.row_number().over(within)))
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("__total"))
    return ranked.drop("__k", "__b", "__before", "__total")


def sample_exact(df: DataFrame, n: int, keys: list[str], seed: int = 42,
                 salt: str = "sample-exact") -> DataFrame:
    """Exactly ``n`` distinct rows, every n-subset equally likely.

    Raises ``ValueError`` when the input has fewer than ``n`` rows.
    """
    total = df.count()
    if total < n:
        raise ValueError(f"cannot draw {n} rows from {total}")
    ranked = with_draw_rank(df, keys, seed, salt, total_col=None)
    return ranked.filter(F.col("draw_rank") <= n).drop("draw_rank")


def sample_at_most(df: DataFrame, n: int, keys: list[str], seed: int = 42,
                   salt: str = "sample-at-most") -> DataFrame:
    """All rows when there are at most ``n``, else exactly ``n`` random rows."""
    ranked = with_draw_rank(df, keys, seed, salt, total_col=None)
    return ranked.filter(F.col("draw_rank") <= n).drop("draw_rank")


def train_test_split(df: DataFrame, keys: list[str], test_share: float = 0.2, seed: int = 42,
                     salt: str = "split", split_col: str = "split") -> DataFrame:
    """Label ``ceil(test_share * n)`` random rows 'test' and the rest 'train'."""
    ranked = with_draw_rank(df, keys, seed, salt)
    # Same arithmetic as Python's math.ceil on the float product.
    n_test = F.ceil(F.lit(float(test_share)) * F.col("draw_total"))
    return (ranked.withColumn(split_col, F.when(F.col("draw_rank") <= n_test, F.lit("test"))
                              .otherwise(F.lit("train")))
            .drop("draw_rank", "draw_total"))


def split_by_key(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42,
                 salt: str = "split-key", split_col: str = "split") -> DataFrame:
    """Put each distinct key on the 'test' side with probability ``test_share``.

    All rows of one key land on one side, and no shuffle is needed.
    """
    return df.withColumn(split_col, F.when(uniform(seed, salt, F.col(key)) < F.lit(test_share),
                                           F.lit("test")).otherwise(F.lit("train")))


def balance_classes(df: DataFrame, keys: list[str], label_col: str = "label", anchor: int = 1,
                    seed: int = 42, salt: str = "balance") -> DataFrame:
    """Keep the anchor class and replace the other class with as many draws,
    with replacement, as the anchor class has rows.

    Adds a unique ``draw_id``. Raises ``ValueError`` when the anchor class is
    empty; returns the input (with ids) when the other class is empty.
    """
    other = 1 - anchor
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    n_anchor, n_other = counts.get(anchor, 0), counts.get(other, 0)
    if n_anchor == 0:
        raise ValueError(f"class {anchor} is empty; nothing to balance against")
    anchors = with_draw_rank(df.filter(F.col(label_col) == anchor), keys, seed, salt + "-anchor",
                             total_col=None)
    kept = anchors.withColumn("draw_id", F.col("draw_rank").cast("long")).drop("draw_rank")
    if n_other == 0:
        return kept
    pool = with_draw_rank(df.filter(F.col(label_col) == other), keys, seed, salt + "-pool",
                          rank_col="__pool_rank", total_col=None)
    draws = anchors.select(
        (F.col("draw_rank") + F.lit(n_anchor)).cast("long").alias("draw_id"),
        (F.floor(uniform(seed, salt + "-draw", F.col("draw_rank")) * F.lit(n_other)) + 1)
        .cast("long").alias("__pick"))
    if n_other <= BROADCAST_POOL_ROWS:
        pool = F.broadcast(pool)
    picked = (draws.join(pool, draws["__pick"] == pool["__pool_rank"])
              .drop("__pick", "__pool_rank"))
    return kept.unionByName(picked.select(*kept.columns))
