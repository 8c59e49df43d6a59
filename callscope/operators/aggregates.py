"""Aggregation operators.

Distinct counts are the commonest measure in these reports.  Several
``COUNT(DISTINCT x) FILTER (cond)`` over one frame would make Catalyst expand every
row once per distinct measure; instead the frame is first reduced to one row per
(group, entity) with one 0/1 flag per measure, and the flags are then counted.  Both
steps are ordinary hash aggregates with map-side partial aggregation, so a group or
an entity that holds a large share of the rows is combined before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.timeframes import col


def conditional_distinct_counts(df: DataFrame, keys: Sequence[str], entity: str | Column,
                                measures: Mapping[str, Column | None]) -> DataFrame:
    """Per group of ``keys``: for each measure, distinct non-NULL ``entity`` values
    of the rows that satisfy its condition (``None`` = every row).

    Every group present in ``df`` appears, with 0 where nothing qualifies.
    """
    ent = col(entity)
    flags = {f"__m{i}": (F.lit(True) if cond is None else cond) for i, cond in enumerate(measures.values())}
    per_entity = (
        df.select(*keys, ent.alias("__entity"), *[c.alias(n) for n, c in flags.items()])
        .groupBy(*keys, "__entity")
        .agg(*[F.max(F.coalesce(F.col(n), F.lit(False)).cast("int")).alias(n) for n in flags])
    )
    return per_entity.groupBy(*keys).agg(*[
        F.count(F.when(F.col("__entity").isNotNull() & (F.col(n) == 1), F.lit(1))).alias(name)
        for n, name in zip(flags, measures)
    ])


PERCENTILE_LABELS = (
    # Labels of the percentile rows, as the call-back report names them (the last one
    # is spelled differently on purpose).
    (0.10, "percentil_10"), (0.20, "percentil_20"), (0.30, "percentil_30"),
    (0.40, "percentil_40"), (0.50, "percentil_50"), (0.60, "percentil_60"),
    (0.70, "percentil_70"), (0.80, "percentil_80"), (0.90, "percentil_90"),
    (0.95, "percentil_95"), (0.99, "percentile_99"),
)


def grouped_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                        labels: Sequence[tuple[float, str]] = PERCENTILE_LABELS,
                        out: str = "value", label_col: str = "percentile") -> DataFrame:
    """Exact, linearly interpolated percentiles; one row per group and percentile.

    ``percentile`` keeps a value -> count map per group and merges partial maps, so
    its memory is bounded by the distinct values of a group, not its rows.
    """
    ps = [p for p, _ in labels]
    names = F.array(*[F.lit(n) for _, n in labels])
    agg = df.groupBy(*keys).agg(F.percentile(F.col(value), F.lit(ps)).alias("__q"))
    return (agg.select(*keys, F.posexplode("__q").alias("__i", out))
            .select(*keys, F.element_at(names, F.col("__i") + 1).alias(label_col), out))
