"""Approximate distinct counts for dashboards over the full history.

Each group keeps a HyperLogLog sketch (Apache DataSketches, built into Spark).
Sketches are built per task and merged, so memory per group is bounded however
many rows a group holds.  Small groups stay in the sketch's exact coupon mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import map_value, phone_suffix
from callscope.functions.timeframes import local_date
from callscope.sources.tables import SupportTables

# log2 of the sketch's register count: a relative standard error of about 0.6%.
SKETCH_LG_K = 15


def approx_distinct(column: str | Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Whole-number estimate of the distinct non-NULL values of a column."""
    c = F.col(column) if isinstance(column, str) else column
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))).cast("long")


def approx_daily_distinct_conversations(t: SupportTables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct conversations per local response day and city."""
    r = t.caller_responses.where(F.col("customer_crt_id").isNotNull())
    return (r.groupBy(local_date("response_ts").alias("local_date"),
                      map_value("caller_info", "user_city").alias("city"))
            .agg(approx_distinct("customer_crt_id", lg_k).alias("approx_conversations")))


def approx_distinct_phones_daily(t: SupportTables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct phone numbers (last ten characters) reached per local day
    and campaign across both leg tables, with the exact number of legs."""
    legs = (t.disposed_calls.select("phone", "created_at", "campaign_id")
            .unionByName(t.abandoned_calls.select("phone", "created_at", "campaign_id"))
            .where(F.col("phone").isNotNull()))
    return (legs.groupBy(local_date("created_at").alias("local_date"), "campaign_id")
            .agg(approx_distinct(phone_suffix("phone"), lg_k).alias("approx_phones"),
                 F.count(F.lit(1)).alias("exact_legs")))
