"""Data-quality jobs: leg validation with quarantine, reference integrity between
tables, and collapsing repeated link rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.sets import union_aligned
from callscope.plans.calls import LEG_COLUMNS
from callscope.sources.tables import SupportTables

# Validation rules of a call leg, as (rule name, condition that breaks it).
def leg_rules() -> list[tuple[str, F.Column]]:
    conv = F.col("customer_crt_id")
    return [
        ("no_conversation", conv.isNull() | (conv == "")),
        ("no_dial_time", F.col("dialed_time").isNull()),
        ("no_disposition", F.col("system_disposition").isNull()),
        ("negative_duration", (F.col("leg_table") == "disposed")
         & ((F.col("talk_time") < 0) | (F.col("hold_time") < 0))),
    ]


def _all_legs(t: SupportTables) -> DataFrame:
    """Both leg tables with their own durations (NULL for abandoned legs)."""
    columns = [c for c in LEG_COLUMNS if c[0] != "local_created_at"]
    return union_aligned([
        (t.disposed_calls, {"leg_table": F.lit("disposed"), "customer_crt_id": F.col("customerCRTId")}),
        (t.abandoned_calls, {"leg_table": F.lit("abandoned"), "customer_crt_id": F.col("customerCRTId")}),
    ], columns)


def broken_rules(legs: DataFrame) -> DataFrame:
    """Each leg with the list of rules it breaks (empty when clean)."""
    checks = [F.when(cond, F.lit(name)) for name, cond in leg_rules()]
    return legs.withColumn("broken", F.filter(F.array(*checks), lambda r: r.isNotNull()))


def call_leg_quarantine(t: SupportTables, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean legs to ``clean_path`` and broken legs, one row per broken rule, to
    ``quarantine_path``; return the quarantined (leg_table, id, rule) rows."""
    checked = broken_rules(_all_legs(t))
    clean = checked.where(F.size("broken") == 0).drop("broken")
    broken = checked.where(F.size("broken") > 0).select("*", F.explode("broken").alias("rule")).drop("broken")
    clean.write.mode("overwrite").parquet(clean_path)
    broken.write.mode("overwrite").parquet(quarantine_path)
    return t.spark.read.parquet(quarantine_path).select("leg_table", "id", "rule")


CALL_LEG_QUARANTINE_SQL = """
WITH legs AS (
  SELECT 'disposed' AS leg_table, id, customerCRTId, dialed_time, system_disposition, talk_time, hold_time
  FROM disposed_calls
  UNION ALL
  SELECT 'abandoned', id, customerCRTId, dialed_time, system_disposition, NULL, NULL FROM abandoned_calls)
SELECT leg_table, id, 'no_conversation' AS rule FROM legs WHERE customerCRTId IS NULL OR customerCRTId = ''
UNION ALL SELECT leg_table, id, 'no_dial_time' FROM legs WHERE dialed_time IS NULL
UNION ALL SELECT leg_table, id, 'no_disposition' FROM legs WHERE system_disposition IS NULL
UNION ALL SELECT leg_table, id, 'negative_duration' FROM legs
  WHERE leg_table = 'disposed' AND (talk_time < 0 OR hold_time < 0)
"""

# References between tables, as (child table, child column, parent tables, parent column).
REFERENCES = (
    ("caller_responses", "order_id", ("spot_orders",), "id"),
    ("caller_responses", "driver_id", ("drivers",), "id"),
    ("spot_orders", "driver_id", ("drivers",), "id"),
    ("spot_orders", "geo_region_id", ("geo_regions",), "id"),
    ("spot_orders", "cancel_reason_id", ("cancel_reasons",), "id"),
    ("outbound_call_dispositions", "disposition_id", ("disposed_calls", "abandoned_calls"), "id"),
    ("outbound_request_logs", "source_id", ("caller_responses",), "customer_crt_id"),
    ("sf_case_cc_details", "case_cc_id", ("sf_cases",), "id"),
    ("sf_case_cc_details", "crn", ("spot_orders",), "order_id"),
    ("test_driver_ids", "id", ("drivers",), "id"),
)


def _relation_name(child: str, column: str, parents: tuple[str, ...], parent_column: str) -> str:
    parent = parents[0] if len(parents) == 1 else "legs"
    return f"{child}.{column}->{parent}.{parent_column}"


def reference_integrity_report(t: SupportTables) -> DataFrame:
    """For each reference between tables: non-NULL references and those that match
    nothing.  Child values are counted per distinct value before meeting the parent
    keys, so a value repeated across many rows (a hot driver) is one join row."""
    parts = []
    for child, column, parents, parent_column in REFERENCES:
        values = (t.table(child).where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__n")))
        keys = None
        for p in parents:
            k = t.table(p).select(F.col(parent_column).alias("__k"))
            keys = k if keys is None else keys.unionByName(k)
        keys = keys.where(F.col("__k").isNotNull()).distinct().withColumn("__found", F.lit(True))
        joined = values.join(keys, F.col("__v") == F.col("__k"), "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("references"),
            F.coalesce(F.sum(F.when(F.col("__found").isNull(), F.col("__n"))), F.lit(0)).cast("long")
            .alias("unmatched"))
            .select(F.lit(_relation_name(child, column, parents, parent_column)).alias("relation"),
                    "references", "unmatched"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _integrity_sql() -> str:
    parts = []
    for child, column, parents, parent_column in REFERENCES:
        parent = " UNION ALL ".join(f"SELECT {parent_column} AS k FROM {p}" for p in parents)
        parts.append(
            f"SELECT '{_relation_name(child, column, parents, parent_column)}' AS relation, "
            f"count(*) AS \"references\", "
            f"count(*) FILTER (WHERE {column} NOT IN (SELECT k FROM ({parent}) WHERE k IS NOT NULL)) AS unmatched "
            f"FROM {child} WHERE {column} IS NOT NULL")
    return "\nUNION ALL\n".join(parts) + "\n"


REFERENCE_INTEGRITY_REPORT_SQL = _integrity_sql()


def disposition_link_dedup(t: SupportTables) -> DataFrame:
    """Distinct request-to-leg links (NULLs equal) and how often each occurs."""
    return (t.outbound_call_dispositions
            .groupBy("outbound_request_log_id", "disposition_id", "disposition_type")
            .agg(F.count(F.lit(1)).alias("copies")))


DISPOSITION_LINK_DEDUP_SQL = """
SELECT outbound_request_log_id, disposition_id, disposition_type, count(*) AS copies
FROM outbound_call_dispositions GROUP BY 1, 2, 3
"""
