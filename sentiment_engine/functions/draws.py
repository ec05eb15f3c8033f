"""Seeded random draws that depend only on a row's key.

Spark's ``rand`` and ``DataFrame.sample`` depend on how rows fall into
partitions, so a re-run on other files, or a task retried after a lost
executor, could draw different rows. Here every draw is a 64-bit hash of the
seed, a salt naming the operation, and the row's key, so the same input and
seed always give the same draws and independent operations use different salts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2 ** 53)


def draw_hash(seed: int, salt: str, *keys: Column) -> Column:
    """A 64-bit hash of seed, salt and key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A double uniform on [0, 1), with 53 random bits."""
    return F.shiftrightunsigned(draw_hash(seed, salt, *keys), 11).cast("double") / F.lit(TWO_POW_53)


def order_key(seed: int, salt: str, *keys: Column) -> Column:
    """A non-negative long whose order is a uniformly random permutation."""
    return F.shiftrightunsigned(draw_hash(seed, salt, *keys), 1)
