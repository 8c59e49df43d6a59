"""Set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_aligned(frames: Sequence[tuple[DataFrame, Mapping[str, Column]]],
                  columns: Sequence[tuple[str, str]]) -> DataFrame:
    """``UNION ALL`` of frames projected to one typed column list.

    ``columns`` lists (name, type); each frame supplies an expression per name or
    falls back to a same-named column, else NULL.  Nothing is de-duplicated.
    """
    projected = []
    for df, exprs in frames:
        cols = []
        for name, dtype in columns:
            if name in exprs:
                e = exprs[name]
            elif name in df.columns:
                e = F.col(name)
            else:
                e = F.lit(None)
            cols.append(e.cast(dtype).alias(name))
        projected.append(df.select(*cols))
    out = projected[0]
    for p in projected[1:]:
        out = out.unionByName(p)
    return out
