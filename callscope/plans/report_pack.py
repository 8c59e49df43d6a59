"""Publish reports as tables in their reading order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.windows import in_order
from callscope.plans import orders, tickets

#: Columns that the reports of the weekly pack are sorted by, with their types.
PACK_COLUMNS = {"order_week": "date", "outcome": "string", "issue_v2": "string"}
PACK = {
    "weekly_contact_rate": ("order_week", "outcome"),
    "weekly_contact_rate_excl_test": ("order_week", "outcome"),
    "calls_per_cancelled_order": ("order_week",),
    "recent_hot_issue_comments": ("issue_v2",),
    "hot_issue_comments": ("issue_v2",),
}


def ordered_report_pack(reports: Mapping[str, tuple[DataFrame, Sequence[str]]], root: str) -> DataFrame:
    """Write each report as the table ``{root}/{name}``, sorted ascending by its columns.

    A table has the report's own columns and ``position`` (1, 2, 3, ...), by which a reader
    restores the order whatever way its files are read; a report without rows becomes an
    empty table.  Returns a row per report row: report, position and the values that the
    reports are sorted by, NULL where one isn't sorted by that column.
    """
    published = []
    for name, (rows, keys) in reports.items():
        table = in_order(rows, keys, "position", f"{root}/{name}")
        published.append(table.select(F.lit(name).alias("report"), "position", *[
            (F.col(c) if c in keys else F.lit(None)).cast(kind).alias(c) for c, kind in PACK_COLUMNS.items()]))
    return reduce(DataFrame.unionByName, published)


_PACK_SQL = {
    "weekly_contact_rate": orders.WEEKLY_CONTACT_RATE_SQL,
    "weekly_contact_rate_excl_test": orders.WEEKLY_CONTACT_RATE_EXCL_TEST_SQL,
    "calls_per_cancelled_order": orders.CALLS_PER_CANCELLED_ORDER_SQL,
    "recent_hot_issue_comments": tickets.RECENT_HOT_ISSUE_COMMENTS_SQL,
    "hot_issue_comments": tickets.HOT_ISSUE_COMMENTS_SQL,
}
ORDERED_REPORT_PACK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, row_number() OVER (ORDER BY {', '.join(f'{k} NULLS FIRST' for k in keys)}) AS position, "
    + ", ".join(f"CAST({c if c in keys else 'NULL'} AS {'DATE' if kind == 'date' else 'VARCHAR'}) AS {c}" for c, kind in PACK_COLUMNS.items())
    + f"\nFROM ({_PACK_SQL[name]})" for name, keys in PACK.items())
