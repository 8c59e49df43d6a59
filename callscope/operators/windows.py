"""Ranking and per-group attachments.

Per-group counts and maxima are computed as aggregates joined back on the key,
which map-side combines before the shuffle; only true rank orderings use a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.session import fresh_scratch_path, materialize


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """``rank()`` (ties share a rank, gaps follow) within each group of ``keys``."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(*order)))


def dense_rank_non_null(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Dense rank of ``value`` ascending within ``keys``; NULL values get a NULL rank.

    The rank is taken as in :func:`skew_safe_rank` over the distinct non-NULL
    (keys, value) pairs and joined back, so repeated rows of a group never enter a
    window and a group with very many values is ranked across several tasks.
    """
    ranked = _value_ranks(df.where(F.col(value).isNotNull()), keys, value, name, dense=True)
    cond = df[value] == ranked["__v"]
    for k in keys:
        cond = cond & df[k].eqNullSafe(ranked[f"__k_{k}"])
    return df.join(ranked, cond, "left").drop("__v", *[f"__k_{k}" for k in keys])


def attach_group_aggregates(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Attach per-group aggregates to every row (``agg() OVER (PARTITION BY keys)``).

    Rows with a NULL key form their own group, as in a window partition.
    """
    agg = df.groupBy(*keys).agg(*aggs)
    renamed = agg.select(*[F.col(k).alias(f"__g_{k}") for k in keys],
                         *[c for c in agg.columns if c not in keys])
    cond = None
    for k in keys:
        eq = df[k].eqNullSafe(renamed[f"__g_{k}"])
        cond = eq if cond is None else cond & eq
    return df.join(renamed, cond, "left").drop(*[f"__g_{k}" for k in keys])


def latest_per_key(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows carrying the greatest ``ts`` of their ``key``, all ties kept.

    The newest time per key is a partial aggregate; the rows are then matched back
    on (key, newest time), so even a key holding a large share of the rows never
    has to be sorted in one task.
    """
    newest = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key"))
              .agg(F.max(ts).alias("__newest")))
    cond = (F.col(key) == F.col("__key")) & (F.col(ts) == F.col("__newest"))
    return df.join(newest, cond, "left_semi")


def skew_safe_rank(df: DataFrame, keys: Sequence[str], value: str, name: str, dense: bool = False) -> DataFrame:
    """``rank()`` (or ``dense_rank()``) of ``value`` ascending within ``keys``, NULLs
    last, without holding any group in one task.

    Ranks depend only on the distinct values of a group and how often each occurs,
    so rows are first reduced to (keys, value, count).  These are ranked within
    buckets that follow the order of the values, such as the day of a time; adding
    the rows (or values) of the group's earlier buckets gives the rank, which is
    joined back to the rows on (keys, value).
    """
    ranked = _value_ranks(df, keys, value, name, dense)
    cond = df[value].eqNullSafe(ranked["__v"])
    for k in keys:
        cond = cond & df[k].eqNullSafe(ranked[f"__k_{k}"])
    return df.join(ranked, cond, "left").drop("__v", *[f"__k_{k}" for k in keys])


def in_order(df: DataFrame, keys: Sequence[str], name: str, path: str) -> DataFrame:
    """Write ``df`` at ``path`` sorted ascending by ``keys``, with ``name`` numbering the rows
    1, 2, 3, ... without gaps, and read it back.

    Rows are sorted by ranges of the keys, each in a task of its own, and stored with
    their place within the range.  The sizes of the ranges, one number each, then turn
    places into positions.
    """
    spark = df.sparkSession
    place = F.monotonically_increasing_id()  # range number in the upper bits, place in the lower 33
    rows = materialize(df.orderBy(*keys).withColumn("__place", place), fresh_scratch_path(spark, "sorted"))
    part = F.shiftright("__place", 33)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
             .select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    position = F.col("__before") + F.col("__place").bitwiseAND((1 << 33) - 1) + 1
    numbered = rows.withColumn("__part", part).join(F.broadcast(sizes), "__part").withColumn(name, position)
    return materialize(numbered.select(*df.columns, name).sortWithinPartitions(name), path)


def _ordered_bucket(kind: str, value: Column) -> Column:
    """A coarser value that never decreases where ``value`` grows."""
    if kind.startswith("timestamp"):
        return F.to_date(value)
    return F.left(value, F.lit(6)) if kind == "string" else F.floor(value / F.lit(1 << 20))


def _value_ranks(df: DataFrame, keys: Sequence[str], value: str, name: str, dense: bool) -> DataFrame:
    """One row per distinct (keys, value): the keys as ``__k_<key>``, the value as
    ``__v`` and its rank as ``name``."""
    counted = (df.groupBy(*keys, F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__bucket", _ordered_bucket(dict(df.dtypes)[value], F.col("__v")))
               .withColumn("__w", (F.lit(1) if dense else F.col("__n")).cast("long")))
    before = (Window.partitionBy(*keys, "__bucket").orderBy(F.asc_nulls_last("__v"))
              .rowsBetween(Window.unboundedPreceding, -1))
    local = counted.withColumn("__local", F.coalesce(F.sum("__w").over(before), F.lit(0)))
    sizes = counted.groupBy(*keys, "__bucket").agg(F.sum("__w").alias("__size"))
    earlier = (Window.partitionBy(*keys).orderBy(F.asc_nulls_last("__bucket"))
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(earlier), F.lit(0)))
               .select(*[F.col(k).alias(f"__o_{k}") for k in keys], F.col("__bucket").alias("__o_bucket"), "__offset"))
    same_bucket = F.col("__bucket").eqNullSafe(F.col("__o_bucket"))
    for k in keys:
        same_bucket = same_bucket & F.col(k).eqNullSafe(F.col(f"__o_{k}"))
    return (local.join(offsets, same_bucket)
            .select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__v",
                    (F.col("__local") + F.col("__offset") + 1).cast("int").alias(name)))
