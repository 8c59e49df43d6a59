"""Join operators.

Spark picks the physical join from runtime sizes (AQE).  Key sets are always joined, never collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_set(df: DataFrame, column: str | Column, name: str = "key") -> DataFrame:
    """Distinct non-NULL values of one column (map-side de-duplicated)."""
    c = F.col(column) if isinstance(column, str) else column
    return df.select(c.alias(name)).where(F.col(name).isNotNull()).distinct()


def anti_join(df: DataFrame, keys: DataFrame, on: str, key: str = "key") -> DataFrame:
    """Rows of ``df`` whose ``on`` value is not among the keys; NULL ``on`` rows stay."""
    return df.join(keys, df[on] == keys[key], "left_anti")


def with_membership(df: DataFrame, keys: DataFrame, on: str, flag: str, key: str = "key") -> DataFrame:
    """Add a boolean ``flag``: whether ``on`` is among the (distinct) keys."""
    marked = keys.select(F.col(key).alias("__member_key"), F.lit(True).alias(flag))
    return (df.join(marked, df[on] == marked["__member_key"], "left")
            .drop("__member_key").fillna({flag: False}))


MAP_BITS = 32_768  # bits in one row of bitmap_construct_agg


def with_possible_membership(df: DataFrame, keys: DataFrame, on: Column, flag: str, key: str = "key") -> DataFrame:
    """Add a boolean ``flag``, false only where the long ``on`` is certainly not among the keys.

    Every executor gets the keys as bitmaps of their hashes, about two bytes a key, so that
    wide rows need no shuffle however many keys there are.  Some 6 % of the other rows are
    flagged as well and need an exact join.  NULL counts as a value.
    """
    n_maps = max(1, math.ceil(16 * keys.count() / MAP_BITS))
    bit = lambda value: F.pmod(F.xxhash64(value), F.lit(n_maps * MAP_BITS))
    maps = (keys.select(bit(F.col(key)).alias("bit")).groupBy(F.floor(F.col("bit") / MAP_BITS).alias("__map"))
            .agg(F.bitmap_construct_agg(F.col("bit") % MAP_BITS).alias("__bits")))
    place = bit(on) % MAP_BITS
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (df.join(F.broadcast(maps), F.floor(bit(on) / MAP_BITS) == F.col("__map"), "left")
            .withColumn(flag, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))).drop("__map", "__bits"))
