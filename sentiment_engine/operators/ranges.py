"""Running totals over a whole table in sorted order, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def with_totals_before(df: DataFrame, group: str, order: str, values: list[str]) -> DataFrame:
    """Add ``<value>_before`` for each of ``values``: its sum over the group's rows with a smaller ``order``.

    ``order`` must not repeat within a ``group``. The table is sorted into
    ranges; each range adds up its own rows and gets the totals of those before
    it from a table with one row per range and group.
    """
    ranges = stored(df.repartitionByRange(group, order).withColumn("__range", F.spark_partition_id()), "ranges")
    before = lambda *scope: Window.partitionBy(*scope).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0))
    offsets = ranges.groupBy(F.col(group).alias("__group"), F.col("__range").alias("__part")).agg(*[F.sum(c).alias(c) for c in values])
    offsets = offsets.select("__group", "__part", *[total(c, before("__group").orderBy("__part")).alias(f"__{c}") for c in values])
    within = before(group, "__range").orderBy(order)
    return (ranges.join(offsets, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__range") == F.col("__part")))
            .withColumns({f"{c}_before": total(c, within) + F.col(f"__{c}") for c in values})
            .select(*df.columns, *[f"{c}_before" for c in values]))
