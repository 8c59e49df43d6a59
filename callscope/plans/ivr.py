"""Phone-menu (IVR) reports: keys pressed on abandoned calls, drop and transit flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import contains_ci, keypress_steps as step_columns, ratio
from callscope.functions.timeframes import local_date, week_start
from callscope.operators.rules import drop_ivr_completion
from callscope.operators.windows import attach_group_aggregates, skew_safe_rank
from callscope.sources.tables import SupportTables

DRIVER = 1


def keypress_steps(t: SupportTables) -> DataFrame:
    """First, third and last key and the number of steps of every abandoned leg."""
    a = t.abandoned_calls
    steps = step_columns("dtmf_inputs")
    d = F.col("dtmf_inputs")
    return a.select("id", "dtmf_inputs", *[c.alias(n) for n, c in steps.items()],
                    (d.isNull() | (d == "")).alias("no_input"))


KEYPRESS_STEPS_SQL = """
SELECT id, dtmf_inputs, left(dtmf_inputs, 1) AS first_step, substring(dtmf_inputs, 3, 1) AS second_step,
       right(dtmf_inputs, 1) AS last_step,
       CAST(length(dtmf_inputs) - length(replace(dtmf_inputs, ',', '')) + 1 AS INTEGER) AS total_steps,
       (dtmf_inputs IS NULL OR dtmf_inputs = '') AS no_input
FROM abandoned_calls
"""

_FLOW_COLUMNS = ("order_id", "call_sequence", "total_attempts", "call_id", "call_list_id", "dtmf_inputs", "ivr",
                 "first_step", "second_step", "last_step", "total_steps", "geo_region_id", "region_name")


def abandoned_driver_flow(t: SupportTables, ivr_word: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Abandoned legs paired with the driver IVR responses of their conversation on an
    IVR whose name contains ``ivr_word`` (and not 'customer'), for orders with a
    region; with each call's sequence and the attempts per order.  ``extra`` names
    further leg columns to carry along."""
    responses = t.caller_responses.where(
        contains_ci("ivr", ivr_word) & ~contains_ci("ivr", "customer") & (F.col("caller_type") == DRIVER)
    ).select(F.col("customer_crt_id").alias("__conv"), "order_id", "ivr")
    orders = t.spot_orders.where(F.col("geo_region_id").isNotNull()).select(
        F.col("id").alias("__oid"), "geo_region_id")
    regions = t.geo_regions.select(F.col("id").alias("__rid"), F.col("name").alias("region_name"))
    legs = t.abandoned_calls.select("customerCRTId", "call_id", "call_list_id", "dtmf_inputs", *extra)
    rows = (legs.join(responses, F.col("customerCRTId") == F.col("__conv"))
            .join(orders, F.col("order_id") == F.col("__oid"))
            .join(regions, F.col("geo_region_id") == F.col("__rid"), "left"))
    rows = attach_group_aggregates(rows, ["order_id"], F.count("call_id").alias("total_attempts"))
    rows = skew_safe_rank(rows, ["order_id"], "call_id", "call_sequence")
    steps = step_columns("dtmf_inputs")
    return rows.select(
        "order_id", F.col("call_sequence").cast("int").alias("call_sequence"), "total_attempts", "call_id",
        "call_list_id", "dtmf_inputs", "ivr", *[c.alias(n) for n, c in steps.items()], "geo_region_id",
        "region_name", *extra)


def ivr_drop_detail(t: SupportTables) -> DataFrame:
    """Abandoned driver calls on the drop IVR with sequence, keys and completion flags."""
    rows = abandoned_driver_flow(t, "drop")
    flags = drop_ivr_completion("first_step", "last_step", "total_steps")
    return rows.select(*_FLOW_COLUMNS, *[c.alias(n) for n, c in flags.items()])


_FLOW_SQL = """
WITH k AS (
  SELECT cr.order_id, ac.call_id, ac.call_list_id, ac.dtmf_inputs, cr.ivr, o.geo_region_id, g.name AS region_name
  FROM abandoned_calls ac
  JOIN caller_responses cr ON ac.customerCRTId = cr.customer_crt_id
  JOIN spot_orders o ON cr.order_id = o.id
  LEFT JOIN geo_regions g ON o.geo_region_id = g.id
  WHERE cr.ivr ILIKE '%{word}%' AND NOT cr.ivr ILIKE '%customer%' AND cr.caller_type = 1
    AND o.geo_region_id IS NOT NULL),
f AS (
  SELECT order_id,
         CAST(rank() OVER (PARTITION BY order_id ORDER BY call_id ASC NULLS LAST) AS INTEGER) AS call_sequence,
         count(call_id) OVER (PARTITION BY order_id) AS total_attempts,
         call_id, call_list_id, dtmf_inputs, ivr,
         left(dtmf_inputs, 1) AS first_step, substring(dtmf_inputs, 3, 1) AS second_step,
         right(dtmf_inputs, 1) AS last_step,
         CAST(length(dtmf_inputs) - length(replace(dtmf_inputs, ',', '')) + 1 AS INTEGER) AS total_steps,
         geo_region_id, region_name
  FROM k)"""

IVR_DROP_DETAIL_SQL = _FLOW_SQL.format(word="drop") + """
SELECT *,
       CASE WHEN total_steps > 1 AND ((first_step = '1' AND last_step IN ('1', '2', '3', '4', '5', '6'))
                                      OR (first_step = '2' AND last_step IN ('1', '9'))) THEN 1 ELSE 0 END
         AS complete_string,
       CASE WHEN (first_step = '1' AND last_step IN ('1', '2', '3', '4'))
                 OR (first_step = '2' AND last_step IN ('1', '9')) THEN 1 ELSE 0 END AS auto_resolved
FROM f
"""


def ivr_drop_summary(t: SupportTables) -> DataFrame:
    """One-row summary of the drop IVR: share of one-time and repeat callers, each
    split into no input, completed flow and drop-off; and the repeat callers."""
    d = ivr_drop_detail(t)
    has_call = F.col("call_id").isNotNull()
    one, rep = F.col("total_attempts") == 1, F.col("total_attempts") > 1
    keys = F.col("dtmf_inputs")
    no_input, some_input = keys == "", keys != ""
    done, dropped = F.col("complete_string") == 1, F.col("complete_string") == 0
    total = F.count("call_id")

    def pct(cond):
        return F.try_divide(F.count(F.when(has_call & cond, 1)) * F.lit(100.0), total)

    summary = d.agg(
        total.alias("total_calls"),
        pct(one).alias("pct_one_time_callers"),
        pct(one & no_input).alias("pct_one_time_callers_no_input"),
        pct(one & some_input & done).alias("pct_one_time_callers_flow_complete"),
        pct(one & some_input & dropped).alias("pct_one_time_callers_dropoff"),
        pct(rep).alias("pct_repeated_callers"),
        pct(rep & no_input).alias("pct_repeated_callers_no_input"),
        pct(rep & some_input & done).alias("pct_repeated_callers_flow_complete"),
        pct(rep & some_input & dropped).alias("pct_repeated_callers_dropoff"),
        F.count_distinct(F.when(rep, F.col("call_list_id"))).alias("total_repeat_users"),
        F.count(F.lit(1)).alias("__rows"))
    return summary.where(F.col("__rows") > 0).select(F.lit("IVR Drop").alias("order_status"),
                                                      *[c for c in summary.columns if c != "__rows"])


IVR_DROP_SUMMARY_SQL = "WITH d AS (" + IVR_DROP_DETAIL_SQL + """)
SELECT 'IVR Drop' AS order_status, count(call_id) AS total_calls,
       (count(call_id) FILTER (WHERE total_attempts = 1)) * 100.0 / nullif(count(call_id), 0) AS pct_one_time_callers,
       (count(call_id) FILTER (WHERE total_attempts = 1 AND dtmf_inputs = '')) * 100.0 / nullif(count(call_id), 0)
         AS pct_one_time_callers_no_input,
       (count(call_id) FILTER (WHERE total_attempts = 1 AND dtmf_inputs <> '' AND complete_string = 1)) * 100.0
         / nullif(count(call_id), 0) AS pct_one_time_callers_flow_complete,
       (count(call_id) FILTER (WHERE total_attempts = 1 AND dtmf_inputs <> '' AND complete_string = 0)) * 100.0
         / nullif(count(call_id), 0) AS pct_one_time_callers_dropoff,
       (count(call_id) FILTER (WHERE total_attempts > 1)) * 100.0 / nullif(count(call_id), 0) AS pct_repeated_callers,
       (count(call_id) FILTER (WHERE total_attempts > 1 AND dtmf_inputs = '')) * 100.0 / nullif(count(call_id), 0)
         AS pct_repeated_callers_no_input,
       (count(call_id) FILTER (WHERE total_attempts > 1 AND dtmf_inputs <> '' AND complete_string = 1)) * 100.0
         / nullif(count(call_id), 0) AS pct_repeated_callers_flow_complete,
       (count(call_id) FILTER (WHERE total_attempts > 1 AND dtmf_inputs <> '' AND complete_string = 0)) * 100.0
         / nullif(count(call_id), 0) AS pct_repeated_callers_dropoff,
       count(DISTINCT call_list_id) FILTER (WHERE total_attempts > 1) AS total_repeat_users
FROM d HAVING count(*) > 0
"""


def ivr_transit_sample(t: SupportTables, n: int = 100) -> DataFrame:
    """Up to ``n`` abandoned driver calls on the transit IVR.

    Sequence and attempts are computed over the whole flow first.  The rows shown
    are the first ``n`` in the order of all columns, so the choice is repeatable; the
    ordered limit keeps only ``n`` rows per task before merging.
    """
    rows = abandoned_driver_flow(t, "transit")
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in _FLOW_COLUMNS]).limit(n)


def ivr_flow_by_city(t: SupportTables) -> DataFrame:
    """Drop-IVR outcomes per local week (of the abandoned leg) and city: calls, the
    shares (0-1) with no input, with a completed flow and from repeat callers (orders
    with more than one attempt over all history), and the repeat callers' lists.

    Attempts per order are counted over the whole flow before the rows are grouped,
    so a repeat caller whose attempts span two weeks counts as repeat in both.
    """
    d = abandoned_driver_flow(t, "drop", extra=("created_at",))
    flags = drop_ivr_completion("first_step", "last_step", "total_steps")
    d = d.select("*", flags["complete_string"].alias("complete_string"),
                 week_start(local_date("created_at")).alias("week"))
    has_call = F.col("call_id").isNotNull()
    keys = F.col("dtmf_inputs")
    repeat = F.col("total_attempts") > 1
    calls = F.count("call_id")

    def share(cond):
        return ratio(F.count(F.when(has_call & cond, 1)), calls)

    return d.groupBy("week", "region_name").agg(
        calls.alias("calls"),
        share(keys == "").alias("no_input_share"),
        share((keys != "") & (F.col("complete_string") == 1)).alias("flow_complete_share"),
        share(repeat).alias("repeat_caller_share"),
        F.count_distinct(F.when(repeat, F.col("call_list_id"))).alias("repeat_users"))


IVR_FLOW_BY_CITY_SQL = _FLOW_SQL.format(word="drop").replace(
    "SELECT cr.order_id, ac.call_id,", "SELECT ac.created_at, cr.order_id, ac.call_id,").replace(
    "         geo_region_id, region_name\n  FROM k)", "         geo_region_id, region_name, created_at\n  FROM k)") + """
SELECT CAST(date_trunc('week', CAST(created_at + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS week, region_name,
       count(call_id) AS calls,
       (count(call_id) FILTER (WHERE dtmf_inputs = ''))::DOUBLE / nullif(count(call_id), 0) AS no_input_share,
       (count(call_id) FILTER (WHERE dtmf_inputs <> '' AND total_steps > 1
          AND ((first_step = '1' AND last_step IN ('1', '2', '3', '4', '5', '6'))
               OR (first_step = '2' AND last_step IN ('1', '9')))))::DOUBLE / nullif(count(call_id), 0)
         AS flow_complete_share,
       (count(call_id) FILTER (WHERE total_attempts > 1))::DOUBLE / nullif(count(call_id), 0) AS repeat_caller_share,
       count(DISTINCT call_list_id) FILTER (WHERE total_attempts > 1) AS repeat_users
FROM f GROUP BY 1, 2
"""
