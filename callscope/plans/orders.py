"""Order reports: volumes per local day, region and vehicle; outcomes; contact rates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import map_value, ratio, rounded_ratio
from callscope.functions.timeframes import (epoch_in_local_days, epoch_local_date, local_midnight_epoch,
                                            month_start, previous_weeks, trailing_days, week_start)
from callscope.operators.aggregates import conditional_distinct_counts
from callscope.operators.joins import anti_join, key_set, with_membership
from callscope.operators.rules import (OUTCOME_COMPLETED, PLATFORM_CANCEL_REASONS, TWO_WHEELER_VEHICLE,
                                       order_outcome)
from callscope.operators.windows import dense_rank_non_null, latest_per_key
from callscope.sources.tables import SupportTables

COMPLETED, CANCELLED = 4, 5
NORMAL_ORDER_TYPE = 0


def eligible_orders(orders: DataFrame, start: date | None = None, end: date | None = None,
                    drop_deleted: bool = False, statuses: Sequence[int] = (COMPLETED, CANCELLED)) -> DataFrame:
    """Normal orders that ended completed or cancelled, picked up in local ``[start, end)``."""
    cond = (F.col("order_type") == NORMAL_ORDER_TYPE) & F.col("status").isin(*statuses)
    if drop_deleted:
        cond = cond & F.col("deleted_at").isNull()
    if start is not None and end is not None:
        cond = cond & epoch_in_local_days("pickup_time", start, end)
    return orders.where(cond)


def _pickup_counts(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    return conditional_distinct_counts(orders, keys, "order_id", {
        "total_orders": None,
        "completed_orders": F.col("status") == COMPLETED,
        "cancelled_orders": F.col("status") == CANCELLED,
    })


def daily_order_counts(t: SupportTables, as_of: date, days: int = 5) -> DataFrame:
    """Distinct CRNs per local pickup day over the ``days`` days before ``as_of``:
    total, completed and cancelled.  Soft-deleted orders are left out."""
    start, end = trailing_days(as_of, days)
    orders = (eligible_orders(t.spot_orders, start, end, drop_deleted=True)
              .withColumn("pickup_date", epoch_local_date("pickup_time")))
    return _pickup_counts(orders, ["pickup_date"])


DAILY_ORDER_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST((pickup_time + 19800) // 86400 AS INTEGER) AS pickup_date,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 4) AS completed_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 5) AS cancelled_orders
FROM spot_orders
WHERE order_type = 0 AND status IN (4, 5) AND deleted_at IS NULL
  AND pickup_time + 19800 >= epoch(TIMESTAMP '2024-03-20 00:00:00')
  AND pickup_time + 19800 <  epoch(TIMESTAMP '2024-03-25 00:00:00')
GROUP BY 1
"""


def daily_region_order_counts(t: SupportTables, as_of: date, days: int = 5) -> DataFrame:
    """The daily order counts per region; orders of unknown or missing regions drop out."""
    start, end = trailing_days(as_of, days)
    regions = t.geo_regions.select(F.col("id").alias("region_key"), F.col("name").alias("region_name"))
    orders = (eligible_orders(t.spot_orders, start, end, drop_deleted=True)
              .join(regions, F.col("geo_region_id") == F.col("region_key"))
              .withColumn("pickup_date", epoch_local_date("pickup_time")))
    return _pickup_counts(orders, ["pickup_date", "geo_region_id", "region_name"])


DAILY_REGION_ORDER_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST((o.pickup_time + 19800) // 86400 AS INTEGER) AS pickup_date,
       o.geo_region_id, g.name AS region_name,
       count(DISTINCT o.order_id) AS total_orders,
       count(DISTINCT o.order_id) FILTER (WHERE o.status = 4) AS completed_orders,
       count(DISTINCT o.order_id) FILTER (WHERE o.status = 5) AS cancelled_orders
FROM spot_orders o JOIN geo_regions g ON o.geo_region_id = g.id
WHERE o.order_type = 0 AND o.status IN (4, 5) AND o.deleted_at IS NULL
  AND o.pickup_time + 19800 >= epoch(TIMESTAMP '2024-03-20 00:00:00')
  AND o.pickup_time + 19800 <  epoch(TIMESTAMP '2024-03-25 00:00:00')
GROUP BY 1, 2, 3
"""


def vehicle_order_counts(t: SupportTables, as_of: date, days: int = 5) -> DataFrame:
    """The order counts per vehicle type over the whole window."""
    start, end = trailing_days(as_of, days)
    orders = eligible_orders(t.spot_orders, start, end, drop_deleted=True).where(F.col("vehicle_id").isNotNull())
    return _pickup_counts(orders, ["vehicle_id"])


VEHICLE_ORDER_COUNTS_SQL = """
SELECT vehicle_id,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 4) AS completed_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 5) AS cancelled_orders
FROM spot_orders
WHERE order_type = 0 AND status IN (4, 5) AND deleted_at IS NULL AND vehicle_id IS NOT NULL
  AND pickup_time + 19800 >= epoch(TIMESTAMP '2024-03-20 00:00:00')
  AND pickup_time + 19800 <  epoch(TIMESTAMP '2024-03-25 00:00:00')
GROUP BY 1
"""


def _with_outcome(orders: DataFrame, platform_reasons: Sequence[int]) -> DataFrame:
    return (orders.withColumn("order_week", week_start(epoch_local_date("pickup_time")))
            .withColumn("outcome", order_outcome("status", "cancel_reason_id", platform_reasons)))


def order_outcome_labels(t: SupportTables, platform_reasons: Sequence[int] = PLATFORM_CANCEL_REASONS) -> DataFrame:
    """Every eligible order (any time, deleted included) with its local pickup week and
    its outcome: completed, or cancelled with or without platform attribution."""
    orders = _with_outcome(eligible_orders(t.spot_orders), platform_reasons)
    return orders.select("id", "order_id", "order_week", "outcome")


ORDER_OUTCOME_LABELS_SQL = """
SELECT id, order_id,
       CAST(date_trunc('week', DATE '1970-01-01' + CAST((pickup_time + 19800) // 86400 AS INTEGER)) AS DATE) AS order_week,
       CASE WHEN status = 5 AND cancel_reason_id IS NOT NULL AND cancel_reason_id NOT IN (68, 70, 79, 80)
              THEN 'cancelled without attribution platform'
            WHEN status = 5 THEN 'cancelled with attribution platform'
            ELSE 'completed' END AS outcome
FROM spot_orders
WHERE order_type = 0 AND status IN (4, 5)
"""


def driverless_orders(t: SupportTables, as_of: date, weeks: int = 1,
                      platform_reasons: Sequence[int] = PLATFORM_CANCEL_REASONS) -> DataFrame:
    """Eligible orders of the previous ``weeks`` local weeks that never got a driver.

    One row per IVR response on the order (at least one).  The reason is shown only
    when it is not platform-attributed.
    """
    start, end = previous_weeks(as_of, weeks)
    orders = _with_outcome(eligible_orders(t.spot_orders, start, end).where(F.col("driver_id").isNull()),
                           platform_reasons)
    reasons = t.cancel_reasons.select(F.col("id").alias("reason_id"), F.col("name").alias("reason_name"))
    calls = t.caller_responses.select(F.col("order_id").alias("call_order_id")).where(F.col("call_order_id").isNotNull())
    non_platform = F.col("cancel_reason_id") == F.col("reason_id")
    non_platform = non_platform & ~F.col("reason_id").isin(*platform_reasons)
    return (orders.join(reasons, non_platform, "left")
            .join(calls, F.col("id") == F.col("call_order_id"), "left")
            .select("order_week", "outcome", F.col("id").alias("order_key"), "reason_name", "reason_id"))


DRIVERLESS_ORDERS_SQL = """
WITH o AS (
  SELECT *, CAST(date_trunc('week', DATE '1970-01-01' + CAST((pickup_time + 19800) // 86400 AS INTEGER)) AS DATE) AS order_week
  FROM spot_orders
  WHERE order_type = 0 AND status IN (4, 5) AND driver_id IS NULL
    AND pickup_time + 19800 >= epoch(TIMESTAMP '2024-03-18 00:00:00')
    AND pickup_time + 19800 <  epoch(TIMESTAMP '2024-03-25 00:00:00'))
SELECT o.order_week,
       CASE WHEN o.status = 5 AND o.cancel_reason_id IS NOT NULL AND o.cancel_reason_id NOT IN (68, 70, 79, 80)
              THEN 'cancelled without attribution platform'
            WHEN o.status = 5 THEN 'cancelled with attribution platform'
            ELSE 'completed' END AS outcome,
       o.id AS order_key, r.name AS reason_name, r.id AS reason_id
FROM o
LEFT JOIN cancel_reasons r ON o.cancel_reason_id = r.id AND r.id NOT IN (68, 70, 79, 80)
LEFT JOIN caller_responses c ON c.order_id = o.id
"""


def non_two_wheeler_customers(t: SupportTables, cutoff: date) -> DataFrame:
    """Customers with a completed order on a vehicle other than a two-wheeler, in a
    local pickup month starting on or before ``cutoff``."""
    next_month = (cutoff.replace(day=1) + timedelta(days=32)).replace(day=1)
    bound = local_midnight_epoch(next_month)
    o = t.spot_orders
    kept = o.where((F.col("status") == COMPLETED) & F.col("vehicle_id").isNotNull()
                   & (F.col("vehicle_id") != TWO_WHEELER_VEHICLE) & (F.col("pickup_time") < F.lit(bound))
                   & F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    return kept.select("customer_id").distinct()


NON_TWO_WHEELER_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id FROM spot_orders
WHERE status = 4 AND vehicle_id IS NOT NULL AND vehicle_id <> 97 AND order_id IS NOT NULL
  AND customer_id IS NOT NULL
  AND date_trunc('month', DATE '1970-01-01' + CAST((pickup_time + 19800) // 86400 AS INTEGER)) <= DATE '2024-02-29'
"""


_CHANNEL_MEASURES = ("inbound", "outbound", "non_ivr", "non_ivr_inbound", "non_ivr_outbound")


def _calls_per_order(calls: DataFrame) -> DataFrame:
    """Per order: distinct conversations, overall and by channel and IVR use."""
    channel = map_value("caller_info", "channel")
    non_ivr = F.col("ivr") == "none"
    return conditional_distinct_counts(calls.where(F.col("order_id").isNotNull()), ["order_id"], "customer_crt_id", {
        "n": None,
        "n_inbound": channel == "inbound",
        "n_outbound": channel == "outbound",
        "n_non_ivr": non_ivr,
        "n_non_ivr_inbound": non_ivr & (channel == "inbound"),
        "n_non_ivr_outbound": non_ivr & (channel == "outbound"),
    })


def _contact_rates(orders: DataFrame, calls: DataFrame, platform_reasons: Sequence[int]) -> DataFrame:
    calls = calls.join(key_set(orders, "id", "__oid"), F.col("order_id") == F.col("__oid"), "left_semi")
    per_order = _calls_per_order(calls).withColumnRenamed("order_id", "__order")
    enriched = (_with_outcome(orders, platform_reasons).select("id", "order_week", "outcome")
                .join(per_order, F.col("id") == F.col("__order"), "left")
                .fillna(0, subset=["n", *[f"n_{m}" for m in _CHANNEL_MEASURES]]))
    total = F.count(F.lit(1))
    aggs = [total.alias("total_orders"),
            F.count(F.when(F.col("n") > 0, 1)).alias("orders_with_calls"),
            F.count(F.when(F.col("n_non_ivr") > 0, 1)).alias("orders_with_non_ivr_calls"),
            F.avg(F.when(F.col("n") > 0, F.col("n"))).alias("avg_enquiries")]
    aggs += [F.avg(F.when(F.col(f"n_{m}") > 0, F.col("n"))).alias(f"avg_{m}_enquiries") for m in _CHANNEL_MEASURES]
    aggs += [ratio(F.count(F.when(F.col("n") > 0, 1)), total).alias("perc_orders_with_calls")]
    aggs += [ratio(F.count(F.when(F.col(f"n_{m}") > 0, 1)), total).alias(f"perc_orders_with_{m}_calls")
             for m in _CHANNEL_MEASURES]
    return enriched.groupBy("order_week", "outcome").agg(*aggs)


def weekly_contact_rate(t: SupportTables, start: date, end: date,
                        platform_reasons: Sequence[int] = PLATFORM_CANCEL_REASONS) -> DataFrame:
    """Per local pickup week and outcome: orders, orders with calls, average
    conversations per contacted order and the share of orders contacted, overall and
    by channel and IVR use.  Every average uses the order's total conversations."""
    return _contact_rates(eligible_orders(t.spot_orders, start, end), t.caller_responses, platform_reasons)


WEEKLY_CONTACT_RATE_SQL_TEMPLATE = """
WITH o AS (
  SELECT id,
         CAST(date_trunc('week', DATE '1970-01-01' + CAST((pickup_time + 19800) // 86400 AS INTEGER)) AS DATE) AS order_week,
         CASE WHEN status = 5 AND cancel_reason_id IS NOT NULL AND cancel_reason_id NOT IN (68, 70, 79, 80)
                THEN 'cancelled without attribution platform'
              WHEN status = 5 THEN 'cancelled with attribution platform'
              ELSE 'completed' END AS outcome
  FROM spot_orders
  WHERE order_type = 0 AND status IN (4, 5)
    AND pickup_time + 19800 >= epoch(TIMESTAMP '{start} 00:00:00')
    AND pickup_time + 19800 <  epoch(TIMESTAMP '{end} 00:00:00') {extra}),
c AS (
  SELECT order_id,
         count(DISTINCT customer_crt_id) AS n,
         count(DISTINCT customer_crt_id) FILTER (WHERE caller_info['channel'] = 'inbound') AS n_in,
         count(DISTINCT customer_crt_id) FILTER (WHERE caller_info['channel'] = 'outbound') AS n_out,
         count(DISTINCT customer_crt_id) FILTER (WHERE ivr = 'none') AS n_ni,
         count(DISTINCT customer_crt_id) FILTER (WHERE ivr = 'none' AND caller_info['channel'] = 'inbound') AS n_ni_in,
         count(DISTINCT customer_crt_id) FILTER (WHERE ivr = 'none' AND caller_info['channel'] = 'outbound') AS n_ni_out
  FROM caller_responses WHERE order_id IS NOT NULL GROUP BY order_id),
j AS (
  SELECT o.order_week, o.outcome, coalesce(n, 0) AS n, coalesce(n_in, 0) AS n_in, coalesce(n_out, 0) AS n_out,
         coalesce(n_ni, 0) AS n_ni, coalesce(n_ni_in, 0) AS n_ni_in, coalesce(n_ni_out, 0) AS n_ni_out
  FROM o LEFT JOIN c ON c.order_id = o.id)
SELECT order_week, outcome, count(*) AS total_orders,
       count(*) FILTER (WHERE n > 0) AS orders_with_calls,
       count(*) FILTER (WHERE n_ni > 0) AS orders_with_non_ivr_calls,
       avg(n) FILTER (WHERE n > 0) AS avg_enquiries,
       avg(n) FILTER (WHERE n_in > 0) AS avg_inbound_enquiries,
       avg(n) FILTER (WHERE n_out > 0) AS avg_outbound_enquiries,
       avg(n) FILTER (WHERE n_ni > 0) AS avg_non_ivr_enquiries,
       avg(n) FILTER (WHERE n_ni_in > 0) AS avg_non_ivr_inbound_enquiries,
       avg(n) FILTER (WHERE n_ni_out > 0) AS avg_non_ivr_outbound_enquiries,
       (count(*) FILTER (WHERE n > 0))::DOUBLE / count(*) AS perc_orders_with_calls,
       (count(*) FILTER (WHERE n_in > 0))::DOUBLE / count(*) AS perc_orders_with_inbound_calls,
       (count(*) FILTER (WHERE n_out > 0))::DOUBLE / count(*) AS perc_orders_with_outbound_calls,
       (count(*) FILTER (WHERE n_ni > 0))::DOUBLE / count(*) AS perc_orders_with_non_ivr_calls,
       (count(*) FILTER (WHERE n_ni_in > 0))::DOUBLE / count(*) AS perc_orders_with_non_ivr_inbound_calls,
       (count(*) FILTER (WHERE n_ni_out > 0))::DOUBLE / count(*) AS perc_orders_with_non_ivr_outbound_calls
FROM j GROUP BY order_week, outcome
"""

WEEKLY_CONTACT_RATE_SQL = WEEKLY_CONTACT_RATE_SQL_TEMPLATE.format(start="2024-01-01", end="2024-03-25", extra="")


def weekly_contact_rate_excl_test(t: SupportTables, as_of: date,
                                  platform_reasons: Sequence[int] = PLATFORM_CANCEL_REASONS) -> DataFrame:
    """The weekly contact rate of the previous local week without orders of listed
    test drivers.  Orders with no driver stay; the driver test flag is not used."""
    start, end = previous_weeks(as_of, 1)
    orders = anti_join(eligible_orders(t.spot_orders, start, end), key_set(t.test_driver_ids, "id"), "driver_id")
    return _contact_rates(orders, t.caller_responses, platform_reasons)


WEEKLY_CONTACT_RATE_EXCL_TEST_SQL = WEEKLY_CONTACT_RATE_SQL_TEMPLATE.format(
    start="2024-03-18", end="2024-03-25",
    extra="AND (driver_id IS NULL OR driver_id NOT IN (SELECT id FROM test_driver_ids))")


def weekly_contact_rate_by_region(t: SupportTables, start: date, end: date) -> DataFrame:
    """Per local week and region: eligible orders and the share with any call and
    with a non-IVR call.  Unknown regions form one group with a NULL id and name."""
    regions = t.geo_regions.select(F.col("id").alias("region_key"), F.col("name").alias("region_name"))
    wanted = key_set(eligible_orders(t.spot_orders, start, end), "id", "__oid")
    calls = t.caller_responses.join(wanted, F.col("order_id") == F.col("__oid"), "left_semi")
    per_order = conditional_distinct_counts(calls, ["order_id"], "customer_crt_id", {
        "n": None, "m": F.col("ivr") == "none"}).withColumnRenamed("order_id", "__order")
    orders = (eligible_orders(t.spot_orders, start, end)
              .withColumn("order_week", week_start(epoch_local_date("pickup_time")))
              .join(regions, F.col("geo_region_id") == F.col("region_key"), "left")
              .select("id", "order_week", F.col("region_key").alias("geo_region_id"), "region_name")
              .join(per_order, F.col("id") == F.col("__order"), "left"))
    total = F.count(F.lit(1))
    with_calls = F.count(F.when(F.col("n") > 0, 1))
    with_non_ivr = F.count(F.when(F.col("m") > 0, 1))
    return orders.groupBy("order_week", "geo_region_id", "region_name").agg(
        total.alias("total_orders"), with_calls.alias("orders_with_calls"),
        with_non_ivr.alias("orders_with_non_ivr_calls"),
        ratio(with_calls, total).alias("perc_orders_with_calls"),
        ratio(with_non_ivr, total).alias("perc_orders_with_non_ivr_calls"))


WEEKLY_CONTACT_RATE_BY_REGION_SQL = """
WITH o AS (
  SELECT o.id, g.id AS geo_region_id, g.name AS region_name,
         CAST(date_trunc('week', DATE '1970-01-01' + CAST((o.pickup_time + 19800) // 86400 AS INTEGER)) AS DATE) AS order_week
  FROM spot_orders o LEFT JOIN geo_regions g ON o.geo_region_id = g.id
  WHERE o.order_type = 0 AND o.status IN (4, 5)
    AND o.pickup_time + 19800 >= epoch(TIMESTAMP '2024-01-01 00:00:00')
    AND o.pickup_time + 19800 <  epoch(TIMESTAMP '2024-03-25 00:00:00')),
c AS (
  SELECT order_id, count(DISTINCT customer_crt_id) AS n,
         count(DISTINCT customer_crt_id) FILTER (WHERE ivr = 'none') AS m
  FROM caller_responses WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_week, geo_region_id, region_name, count(*) AS total_orders,
       count(*) FILTER (WHERE n > 0) AS orders_with_calls,
       count(*) FILTER (WHERE m > 0) AS orders_with_non_ivr_calls,
       (count(*) FILTER (WHERE n > 0))::DOUBLE / count(*) AS perc_orders_with_calls,
       (count(*) FILTER (WHERE m > 0))::DOUBLE / count(*) AS perc_orders_with_non_ivr_calls
FROM o LEFT JOIN c ON c.order_id = o.id
GROUP BY 1, 2, 3
"""


def calls_per_cancelled_order(t: SupportTables, as_of: date, weeks: int = 4) -> DataFrame:
    """Per cancel reason and local week: cancelled orders that had a call, the newest
    call legs of their conversations, and legs per order (2 places, half up)."""
    start, end = previous_weeks(as_of, weeks)
    reasons = t.cancel_reasons.select(F.col("id").alias("reason_key"), F.col("name").alias("reason_name"))
    orders = (eligible_orders(t.spot_orders, start, end, statuses=(CANCELLED,))
              .withColumn("order_week", week_start(epoch_local_date("pickup_time")))
              .join(reasons, F.col("cancel_reason_id") == F.col("reason_key"), "left")
              .select("id", "order_week", "reason_name"))
    calls = (t.caller_responses.where(F.col("order_id").isNotNull())
             .select(F.col("order_id").alias("call_order_id"), "customer_crt_id"))
    with_calls = orders.join(calls, F.col("id") == F.col("call_order_id"), "left")
    conversations = key_set(with_calls, "customer_crt_id", "conv")
    legs = (t.disposed_calls.select("id", "customerCRTId", "created_at")
            .unionByName(t.abandoned_calls.select("id", "customerCRTId", "created_at")))
    legs = legs.join(conversations, F.col("customerCRTId") == F.col("conv"), "left_semi")
    newest = latest_per_key(legs, "customerCRTId", "created_at").select(
        F.col("customerCRTId").alias("leg_conv"), F.col("id").alias("leg_id"))
    rows = with_calls.join(newest, F.col("customer_crt_id") == F.col("leg_conv"), "left")
    agg = rows.groupBy("reason_name", "order_week").agg(
        F.count_distinct("call_order_id").alias("total_orders"),
        F.count_distinct("leg_id").alias("total_calls"))
    return agg.withColumn("calls_per_order", rounded_ratio("total_calls", "total_orders", 1, 2, 10))


CALLS_PER_CANCELLED_ORDER_SQL = """
WITH o AS (
  SELECT o.id, r.name AS reason_name,
         CAST(date_trunc('week', DATE '1970-01-01' + CAST((o.pickup_time + 19800) // 86400 AS INTEGER)) AS DATE) AS order_week
  FROM spot_orders o LEFT JOIN cancel_reasons r ON o.cancel_reason_id = r.id
  WHERE o.status = 5 AND o.order_type = 0
    AND o.pickup_time + 19800 >= epoch(TIMESTAMP '2024-02-26 00:00:00')
    AND o.pickup_time + 19800 <  epoch(TIMESTAMP '2024-03-25 00:00:00')),
legs AS (
  SELECT id, customerCRTId, created_at FROM disposed_calls
  UNION ALL SELECT id, customerCRTId, created_at FROM abandoned_calls),
latest AS (
  SELECT id, customerCRTId FROM (
    SELECT *, rank() OVER (PARTITION BY customerCRTId ORDER BY created_at DESC) AS rk FROM legs
    WHERE customerCRTId IS NOT NULL) WHERE rk = 1)
SELECT o.reason_name, o.order_week,
       count(DISTINCT c.order_id) AS total_orders,
       count(DISTINCT l.id) AS total_calls,
       CASE WHEN count(DISTINCT c.order_id) = 0 THEN NULL
            ELSE round(count(DISTINCT l.id)::DECIMAL(18,0) / count(DISTINCT c.order_id)::DECIMAL(18,0), 2)::DECIMAL(10,2) END
         AS calls_per_order
FROM o LEFT JOIN caller_responses c ON c.order_id = o.id
       LEFT JOIN latest l ON l.customerCRTId = c.customer_crt_id
GROUP BY 1, 2
"""


def cancelled_order_call_rate_by_region(t: SupportTables,
                                        platform_reasons: Sequence[int] = PLATFORM_CANCEL_REASONS) -> DataFrame:
    """Per local week, region and attribution: cancelled orders and the share that
    had at least one IVR response."""
    regions = t.geo_regions.select(F.col("id").alias("region_key"), F.col("name").alias("region_name"))
    called = key_set(t.caller_responses, "order_id")
    orders = _with_outcome(eligible_orders(t.spot_orders, statuses=(CANCELLED,)), platform_reasons)
    orders = with_membership(orders, called, "id", "has_call")
    orders = orders.join(regions, F.col("geo_region_id") == F.col("region_key"), "left")
    cancelled = F.count_distinct("id")
    with_call = F.count_distinct(F.when(F.col("has_call"), F.col("id")))
    return orders.groupBy("order_week", "geo_region_id", "region_name", "outcome").agg(
        cancelled.alias("cancelled_orders"), with_call.alias("with_call"),
        ratio(with_call, cancelled).alias("call_rate"))


CANCELLED_ORDER_CALL_RATE_BY_REGION_SQL = """
WITH o AS (
  SELECT o.id, o.geo_region_id, g.name AS region_name,
         CAST(date_trunc('week', DATE '1970-01-01' + CAST((o.pickup_time + 19800) // 86400 AS INTEGER)) AS DATE) AS order_week,
         CASE WHEN o.cancel_reason_id IS NOT NULL AND o.cancel_reason_id NOT IN (68, 70, 79, 80)
                THEN 'cancelled without attribution platform'
              ELSE 'cancelled with attribution platform' END AS outcome,
         EXISTS (SELECT 1 FROM caller_responses c WHERE c.order_id = o.id) AS has_call
  FROM spot_orders o LEFT JOIN geo_regions g ON o.geo_region_id = g.id
  WHERE o.status = 5 AND o.order_type = 0)
SELECT order_week, geo_region_id, region_name, outcome,
       count(DISTINCT id) AS cancelled_orders,
       count(DISTINCT id) FILTER (WHERE has_call) AS with_call,
       (count(DISTINCT id) FILTER (WHERE has_call))::DOUBLE / count(DISTINCT id) AS call_rate
FROM o GROUP BY 1, 2, 3, 4
"""


def reorder_after_contact(t: SupportTables, as_of: date, days: int = 30,
                          platform_reasons: Sequence[int] = PLATFORM_CANCEL_REASONS) -> DataFrame:
    """Per local month, outcome and whether the order had a call: orders that had
    ``days`` days to be followed before ``as_of``, and the share whose customer ordered
    again within that time.

    A customer's next order is found by the rank of its time, so a busy customer is
    never held in one task.
    """
    eligible = _with_outcome(eligible_orders(t.spot_orders), platform_reasons).where(
        F.col("customer_id").isNotNull() & F.col("pickup_time").isNotNull())
    times = dense_rank_non_null(eligible.select("customer_id", "pickup_time").distinct(), ["customer_id"], "pickup_time", "place")
    following = times.select("customer_id", (F.col("place") - 1).alias("place"), F.col("pickup_time").alias("next_time"))
    reordered = (times.join(following, ["customer_id", "place"], "left")
                 .select("customer_id", "pickup_time", F.coalesce(F.col("next_time") - F.col("pickup_time") <= days * 86_400, F.lit(False))
                         .alias("reordered")))
    counted = eligible.where(F.col("pickup_time") < local_midnight_epoch(as_of - timedelta(days=days)))
    rows = with_membership(counted, key_set(t.caller_responses, "order_id"), "id", "contacted").join(
        reordered, ["customer_id", "pickup_time"])
    again = F.count(F.when(F.col("reordered"), 1))
    return rows.groupBy(month_start(epoch_local_date("pickup_time")).alias("month"), "outcome", "contacted").agg(
        F.count(F.lit(1)).alias("orders"), again.alias("reordered_orders"), (again / F.count(F.lit(1))).alias("reorder_rate"))


REORDER_AFTER_CONTACT_SQL = """
WITH o AS (
  SELECT *, CASE WHEN status = 5 AND cancel_reason_id IS NOT NULL AND cancel_reason_id NOT IN (68, 70, 79, 80)
                   THEN 'cancelled without attribution platform'
                 WHEN status = 5 THEN 'cancelled with attribution platform' ELSE 'completed' END AS outcome
  FROM spot_orders
  WHERE order_type = 0 AND status IN (4, 5) AND customer_id IS NOT NULL AND pickup_time IS NOT NULL),
c AS (
  SELECT o.*, id IN (SELECT order_id FROM caller_responses WHERE order_id IS NOT NULL) AS contacted,
         EXISTS (SELECT 1 FROM o n WHERE n.customer_id = o.customer_id AND n.pickup_time > o.pickup_time
                 AND n.pickup_time <= o.pickup_time + 2592000) AS reordered
  FROM o WHERE pickup_time + 19800 < epoch(TIMESTAMP '2024-02-24 00:00:00'))
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST((pickup_time + 19800) // 86400 AS INTEGER)) AS DATE) AS month,
       outcome, contacted, count(*) AS orders, count(*) FILTER (WHERE reordered) AS reordered_orders,
       (count(*) FILTER (WHERE reordered))::DOUBLE / count(*) AS reorder_rate
FROM c GROUP BY 1, 2, 3
"""
