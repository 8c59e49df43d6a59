"""Inbound call reports: conversation counts, handle time, IVR-response attributes,
call legs and their reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import handle_time_seconds, map_value, ratio
from callscope.functions.timeframes import (epoch_micros, local_date, local_hour, month_start, to_local,
                                            trailing_days, ts_in_local_days, week_start)
from callscope.operators.aggregates import conditional_distinct_counts
from callscope.operators.joins import key_set, with_membership
from callscope.operators.rules import TWO_WHEELER_VEHICLE, vehicle_label
from callscope.operators.rules import queue_stage_coarse as coarse_rule
from callscope.operators.rules import queue_stage_fine as fine_rule
from callscope.operators.sets import union_aligned
from callscope.operators.windows import dense_rank_non_null, latest_per_key, rank_within, skew_safe_rank
from callscope.sources.tables import SupportTables

DRIVER, CUSTOMER = 1, 2


def daily_call_counts(t: SupportTables, as_of: date, days: int = 5) -> DataFrame:
    """Conversations per local response day over the ``days`` days before ``as_of``:
    from drivers or customers, from drivers, and from customers."""
    start, end = trailing_days(as_of, days)
    rows = (t.caller_responses.where(ts_in_local_days("response_ts", start, end))
            .withColumn("day", local_date("response_ts")))
    ct = F.col("caller_type")
    return conditional_distinct_counts(rows, ["day"], "customer_crt_id", {
        "total_calls": ct.isin(DRIVER, CUSTOMER),
        "partner_calls": ct == DRIVER,
        "customer_calls": ct == CUSTOMER,
    })


DAILY_CALL_COUNTS_SQL = """
SELECT CAST(response_ts + INTERVAL 330 MINUTE AS DATE) AS day,
       count(DISTINCT customer_crt_id) FILTER (WHERE caller_type IN (1, 2)) AS total_calls,
       count(DISTINCT customer_crt_id) FILTER (WHERE caller_type = 1) AS partner_calls,
       count(DISTINCT customer_crt_id) FILTER (WHERE caller_type = 2) AS customer_calls
FROM caller_responses
WHERE response_ts + INTERVAL 330 MINUTE >= TIMESTAMP '2024-03-20 00:00:00'
  AND response_ts + INTERVAL 330 MINUTE <  TIMESTAMP '2024-03-25 00:00:00'
GROUP BY 1
"""


def _leg_ms(table: str) -> Column:
    return F.col("talk_time") + F.col("hold_time") if table == "disposed" else F.lit(0)


def _leg_durations(t: SupportTables, window: Column | None) -> DataFrame:
    """Per conversation: summed leg duration in ms (NULL when no leg has one)."""
    frames = []
    for name, df in (("disposed", t.disposed_calls), ("abandoned", t.abandoned_calls)):
        legs = df if window is None else df.where(window)
        frames.append(legs.where(F.col("customerCRTId").isNotNull())
                      .select(F.col("customerCRTId").alias("__conv"), _leg_ms(name).cast("long").alias("ms")))
    legs = frames[0].unionByName(frames[1])
    return legs.groupBy("__conv").agg(F.sum("ms").alias("leg_ms"))


# Handle-time segments, in report order.  Each is a condition on the IVR response and
# its order's and driver's vehicles; the segments overlap.
def _segments() -> dict[str, Column]:
    order, driver, customer = F.col("order_id"), F.col("driver_id"), F.col("customer_id")
    ov, dv = F.col("order_vehicle"), F.col("driver_vehicle")
    nor = order.isNull()
    return {
        "all": F.lit(True),
        "or": order.isNotNull(),
        "or_two_wheeler": order.isNotNull() & (ov == TWO_WHEELER_VEHICLE),
        "or_trucks": order.isNotNull() & (ov != TWO_WHEELER_VEHICLE),
        "nor": nor,
        "nor_partner": nor & driver.isNotNull(),
        "nor_partner_two_wheeler": nor & driver.isNotNull() & (dv == TWO_WHEELER_VEHICLE),
        "nor_partner_trucks": nor & driver.isNotNull() & (dv != TWO_WHEELER_VEHICLE),
        "nor_customer": nor & customer.isNotNull(),
        "unknown": nor & driver.isNull() & customer.isNull(),
    }


def handle_time_by_segment(t: SupportTables, start: date, end: date) -> DataFrame:
    """One row: conversations and average handle time (s) for ten overlapping segments.

    Responses and legs both come from the closed local window ``[start, end]`` and are
    paired on the conversation; every pair repeats its leg's duration.  The pairs are
    never built: per conversation, the segment's duration is its number of responses
    times the summed leg duration, which is the same sum.
    """
    resp_window = ts_in_local_days("created_at", start, end, closed=True)
    responses = t.caller_responses.where(resp_window & F.col("customer_crt_id").isNotNull())
    order_vehicle = t.spot_orders.select(F.col("id").alias("__oid"), F.col("vehicle_id").alias("order_vehicle"))
    driver_vehicle = t.drivers.select(F.col("id").alias("__did"), F.col("vehicle_id").alias("driver_vehicle"))
    responses = (responses.join(order_vehicle, F.col("order_id") == F.col("__oid"), "left")
                 .join(driver_vehicle, F.col("driver_id") == F.col("__did"), "left"))
    segs = _segments()
    per_conv = responses.groupBy(F.col("customer_crt_id").alias("__conv")).agg(
        *[F.count(F.when(cond, 1)).alias(f"r_{s}") for s, cond in segs.items()])
    paired = per_conv.join(_leg_durations(t, resp_window), "__conv")
    aggs = []
    for s in segs:
        n = F.col(f"r_{s}")
        calls = F.count(F.when(n > 0, 1))
        total = F.sum(F.when(n > 0, n * F.col("leg_ms")))
        aggs += [calls.alias(f"{s}_calls"), handle_time_seconds(total, calls).alias(f"{s}_aht")]
    return paired.agg(*aggs)


# Milliseconds per call to seconds, 2 places, half away from zero, in exact integers.
_SQL_AHT = "(sign({ms}) * ((abs({ms}) + 5) // 10))::DECIMAL(20,2) * 0.01::DECIMAL(20,2)"


def _handle_time_sql() -> str:
    conds = {
        "all": "TRUE", "or": "order_id IS NOT NULL", "or_two_wheeler": "order_id IS NOT NULL AND ovid = 97",
        "or_trucks": "order_id IS NOT NULL AND ovid <> 97", "nor": "order_id IS NULL",
        "nor_partner": "order_id IS NULL AND driver_id IS NOT NULL",
        "nor_partner_two_wheeler": "order_id IS NULL AND driver_id IS NOT NULL AND dvid = 97",
        "nor_partner_trucks": "order_id IS NULL AND driver_id IS NOT NULL AND dvid <> 97",
        "nor_customer": "order_id IS NULL AND customer_id IS NOT NULL",
        "unknown": "order_id IS NULL AND driver_id IS NULL AND customer_id IS NULL",
    }
    cols = []
    for s, c in conds.items():
        calls = f"count(DISTINCT customer_crt_id) FILTER (WHERE {c})"
        total = f"sum(ms) FILTER (WHERE {c})"
        cols.append(f"{calls} AS {s}_calls")
        cols.append(f"{_SQL_AHT.format(ms=f'({total}) // nullif({calls}, 0)')} AS {s}_aht")
    return """
WITH r AS (
  SELECT c.customer_crt_id, c.order_id, c.driver_id, c.customer_id, o.vehicle_id AS ovid, d.vehicle_id AS dvid
  FROM caller_responses c
  LEFT JOIN spot_orders o ON c.order_id = o.id LEFT JOIN drivers d ON c.driver_id = d.id
  WHERE c.created_at + INTERVAL 330 MINUTE BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-03-01 00:00:00'),
l AS (
  SELECT customerCRTId, CAST(talk_time + hold_time AS BIGINT) AS ms, created_at FROM disposed_calls
  UNION ALL SELECT customerCRTId, CAST(0 AS BIGINT), created_at FROM abandoned_calls),
p AS (
  SELECT r.*, l.ms FROM r JOIN l ON r.customer_crt_id = l.customerCRTId
  WHERE l.created_at + INTERVAL 330 MINUTE BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-03-01 00:00:00')
SELECT """ + ",\n       ".join(cols) + "\nFROM p\n"


HANDLE_TIME_BY_SEGMENT_SQL = _handle_time_sql()


def daily_handle_time_trend(t: SupportTables) -> DataFrame:
    """Conversations and average handle time per local day (of the response write
    time) and order/no-order segment, over all history."""
    responses = (t.caller_responses.where(F.col("customer_crt_id").isNotNull())
                 .select(F.col("customer_crt_id").alias("__conv"), local_date("created_at").alias("local_date"),
                         F.when(F.col("order_id").isNotNull(), "OR").otherwise("NOR").alias("segment"))
                 .groupBy("__conv", "local_date", "segment").agg(F.count(F.lit(1)).alias("responses")))
    paired = responses.join(_leg_durations(t, None), "__conv")
    calls = F.count(F.lit(1))
    total = F.sum(F.col("responses") * F.col("leg_ms"))
    return paired.groupBy("local_date", "segment").agg(
        calls.alias("calls"), handle_time_seconds(total, calls).alias("aht"))


DAILY_HANDLE_TIME_TREND_SQL = """
WITH l AS (
  SELECT customerCRTId, CAST(talk_time + hold_time AS BIGINT) AS ms FROM disposed_calls
  UNION ALL SELECT customerCRTId, CAST(0 AS BIGINT) FROM abandoned_calls),
p AS (
  SELECT CAST(c.created_at + INTERVAL 330 MINUTE AS DATE) AS local_date,
         CASE WHEN c.order_id IS NOT NULL THEN 'OR' ELSE 'NOR' END AS segment,
         c.customer_crt_id, l.ms
  FROM caller_responses c JOIN l ON c.customer_crt_id = l.customerCRTId)
SELECT local_date, segment, count(DISTINCT customer_crt_id) AS calls,
       {aht} AS aht
FROM p GROUP BY 1, 2
""".format(aht=_SQL_AHT.format(ms="(sum(ms) // count(DISTINCT customer_crt_id))"))


def _leg_conversations(t: SupportTables) -> DataFrame:
    return (key_set(t.disposed_calls, "customerCRTId", "conv")
            .unionByName(key_set(t.abandoned_calls, "customerCRTId", "conv")).distinct())


def unmatched_conversations(t: SupportTables, start: date, end: date) -> DataFrame:
    """Conversations of the closed local window with no leg in either leg table."""
    window = ts_in_local_days("created_at", start, end, closed=True)
    per_conv = (t.caller_responses.where(window & F.col("customer_crt_id").isNotNull())
                .groupBy("customer_crt_id")
                .agg(F.count(F.lit(1)).alias("responses"), F.min("response_ts").alias("first_response_ts")))
    legs = _leg_conversations(t)
    return per_conv.join(legs, F.col("customer_crt_id") == F.col("conv"), "left_anti")


UNMATCHED_CONVERSATIONS_SQL = """
SELECT customer_crt_id, count(*) AS responses, min(response_ts) AS first_response_ts
FROM caller_responses
WHERE customer_crt_id IS NOT NULL
  AND created_at + INTERVAL 330 MINUTE BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-03-01 00:00:00'
  AND customer_crt_id NOT IN (SELECT customerCRTId FROM disposed_calls WHERE customerCRTId IS NOT NULL)
  AND customer_crt_id NOT IN (SELECT customerCRTId FROM abandoned_calls WHERE customerCRTId IS NOT NULL)
GROUP BY 1
"""

LEG_COLUMNS = (
    ("leg_table", "string"), ("id", "bigint"), ("customer_crt_id", "string"), ("created_at", "timestamp_ntz"),
    ("local_created_at", "timestamp_ntz"), ("dialed_time", "timestamp_ntz"), ("campaign_id", "int"),
    ("call_type", "string"), ("system_disposition", "string"), ("hangup_desc", "string"), ("phone", "string"),
    ("talk_time", "int"), ("hold_time", "int"), ("dtmf_inputs", "string"),
)


def conversation_legs_union(t: SupportTables) -> DataFrame:
    """Both leg tables as one typed leg table, tagged by origin; abandoned legs carry
    zero talk and hold time, disposed legs an empty key string."""
    common = {"customer_crt_id": F.col("customerCRTId"), "local_created_at": to_local("created_at")}
    return union_aligned([
        (t.disposed_calls, {**common, "leg_table": F.lit("disposed"), "dtmf_inputs": F.lit("")}),
        (t.abandoned_calls, {**common, "leg_table": F.lit("abandoned"), "talk_time": F.lit(0),
                             "hold_time": F.lit(0)}),
    ], LEG_COLUMNS)


CONVERSATION_LEGS_UNION_SQL = """
SELECT 'disposed' AS leg_table, id, customerCRTId AS customer_crt_id, created_at,
       created_at + INTERVAL 330 MINUTE AS local_created_at, dialed_time, campaign_id, call_type,
       system_disposition, hangup_desc, phone, talk_time, hold_time, '' AS dtmf_inputs
FROM disposed_calls
UNION ALL
SELECT 'abandoned', id, customerCRTId, created_at, created_at + INTERVAL 330 MINUTE, dialed_time, campaign_id,
       call_type, system_disposition, hangup_desc, phone, 0, 0, dtmf_inputs
FROM abandoned_calls
"""


def caller_info_fields(t: SupportTables) -> DataFrame:
    """Channel, city and stored stage read out of each response's attribute map, with
    local time parts."""
    r = t.caller_responses
    day = local_date("response_ts")
    return r.select(
        "id", "customer_crt_id",
        map_value("caller_info", "channel").alias("channel"),
        map_value("caller_info", "user_city").alias("user_city"),
        map_value("caller_info", "order_call_stage").alias("order_call_stage"),
        to_local("response_ts").alias("local_ts"), day.alias("local_date"),
        local_hour("response_ts").alias("local_hour"),
        week_start(day).alias("local_week"), month_start(day).alias("local_month"))


CALLER_INFO_FIELDS_SQL = """
SELECT id, customer_crt_id, caller_info['channel'] AS channel, caller_info['user_city'] AS user_city,
       caller_info['order_call_stage'] AS order_call_stage,
       response_ts + INTERVAL 330 MINUTE AS local_ts,
       CAST(response_ts + INTERVAL 330 MINUTE AS DATE) AS local_date,
       CAST(hour(response_ts + INTERVAL 330 MINUTE) AS INTEGER) AS local_hour,
       CAST(date_trunc('week', CAST(response_ts + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS local_week,
       CAST(date_trunc('month', CAST(response_ts + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS local_month
FROM caller_responses
"""


def resolve_region_vehicle(calls: DataFrame, orders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add the region and vehicle of each call: its order's when the order exists
    (even if they are NULL there), else the calling driver's."""
    o = orders.select(F.col("id").alias("__oid"), F.col("geo_region_id").alias("__o_region"),
                      F.col("vehicle_id").alias("__o_vehicle"))
    d = drivers.select(F.col("id").alias("__did"), F.col("geo_region_id").alias("__d_region"),
                       F.col("vehicle_id").alias("__d_vehicle"))
    found = F.col("__oid").isNotNull()
    return (calls.join(o, F.col("order_id") == F.col("__oid"), "left")
            .join(d, F.col("driver_id") == F.col("__did"), "left")
            .withColumn("geo_region_id", F.when(found, F.col("__o_region")).otherwise(F.col("__d_region")))
            .withColumn("vehicle_id", F.when(found, F.col("__o_vehicle")).otherwise(F.col("__d_vehicle")))
            .withColumn("source", F.when(found, "order").otherwise("driver"))
            .drop("__oid", "__o_region", "__o_vehicle", "__did", "__d_region", "__d_vehicle"))


def call_region_vehicle_resolution(t: SupportTables) -> DataFrame:
    """Region and vehicle of every driver call, from its order or else its driver."""
    calls = t.caller_responses.where(F.col("driver_id").isNotNull()).select("id", "driver_id", "order_id")
    return resolve_region_vehicle(calls, t.spot_orders, t.drivers).select(
        "id", "driver_id", "order_id", "geo_region_id", "vehicle_id", "source")


CALL_REGION_VEHICLE_RESOLUTION_SQL = """
SELECT c.id, c.driver_id, c.order_id,
       CASE WHEN o.id IS NOT NULL THEN o.geo_region_id ELSE d.geo_region_id END AS geo_region_id,
       CASE WHEN o.id IS NOT NULL THEN o.vehicle_id ELSE d.vehicle_id END AS vehicle_id,
       CASE WHEN o.id IS NOT NULL THEN 'order' ELSE 'driver' END AS source
FROM caller_responses c
LEFT JOIN spot_orders o ON c.order_id = o.id
LEFT JOIN drivers d ON c.driver_id = d.id
WHERE c.driver_id IS NOT NULL
"""


def queue_stage_coarse(t: SupportTables) -> DataFrame:
    """Coarse trip-stage label of every IVR response from its queue name."""
    return t.caller_responses.select("id", "queue_name", coarse_rule("queue_name").alias("vicinity_state"))


QUEUE_STAGE_COARSE_SQL = """
SELECT id, queue_name,
       CASE WHEN queue_name ILIKE '%accept%' THEN 'accept_vicinity'
            WHEN queue_name ILIKE '%start%' THEN 'start_vicinity'
            WHEN queue_name ILIKE '%end%' THEN 'end_vicinity'
            WHEN queue_name ILIKE '%transit%' THEN 'transit_vicinity'
            WHEN queue_name ILIKE '%nor%' THEN 'nor_vicinity'
            WHEN queue_name ILIKE '%drop%' THEN 'drop_vicinity'
            WHEN queue_name ILIKE '%Default_Unknown%' THEN 'default_unknown'
            WHEN queue_name ILIKE '%none%' THEN 'none_vicinity'
            ELSE 'other_vicinity' END AS vicinity_state
FROM caller_responses
"""


def queue_stage_fine(t: SupportTables, unknown_label: str = "unknown_vicinity") -> DataFrame:
    """Fine trip-stage label of every IVR response."""
    return t.caller_responses.select("id", "queue_name", "ivr",
                                     fine_rule("queue_name", "ivr", "caller_info", unknown_label).alias("vicinity"))


FINE_STAGE_SQL_EXPR = """coalesce(caller_info['order_call_stage'],
         CASE WHEN queue_name ILIKE '%nor%' THEN 'nor'
              WHEN queue_name ILIKE '%start_trip_vicinity%' THEN 'start_trip_vicinity'
              WHEN queue_name ILIKE '%end_trip_vicinity%' THEN 'end_trip_vicinity'
              WHEN queue_name ILIKE '%start_trip%' THEN 'start_trip'
              WHEN queue_name ILIKE '%end_trip%' THEN 'end_trip'
              WHEN queue_name ILIKE '%end_job%' THEN 'end_job'
              WHEN queue_name ILIKE '%accept_vicinity%' THEN 'accept_vicinity'
              WHEN queue_name ILIKE '%transit%' AND (ivr ILIKE '%transit_partner%' OR ivr ILIKE '%none%')
                THEN 'start_end_transit'
              WHEN queue_name ILIKE '%transit%' AND ivr ILIKE '%accept_vicinity_no_waypoint%'
                THEN 'accept_start_transit'
              WHEN queue_name ILIKE '%transit%' THEN 'transit_vicinity'
              WHEN queue_name ILIKE '%unknown%' THEN 'unknown_vicinity'
              ELSE 'unknown' END)"""

QUEUE_STAGE_FINE_SQL = f"SELECT id, queue_name, ivr, {FINE_STAGE_SQL_EXPR} AS vicinity FROM caller_responses"


def latest_leg_per_conversation(t: SupportTables) -> DataFrame:
    """The newest leg or legs of every conversation across both leg tables, ties kept."""
    legs = union_aligned([
        (t.disposed_calls, {"leg_table": F.lit("disposed")}),
        (t.abandoned_calls, {"leg_table": F.lit("abandoned")}),
    ], (("customerCRTId", "string"), ("leg_table", "string"), ("id", "bigint"), ("campaign_id", "int"),
        ("created_at", "timestamp_ntz")))
    newest = latest_per_key(legs.where(F.col("customerCRTId").isNotNull()), "customerCRTId", "created_at")
    return newest.select(F.col("customerCRTId").alias("customer_crt_id"), "leg_table",
                         F.col("id").alias("call_id"), "campaign_id", "created_at")


LATEST_LEG_PER_CONVERSATION_SQL = """
WITH legs AS (
  SELECT customerCRTId, 'disposed' AS leg_table, id, campaign_id, created_at FROM disposed_calls
  UNION ALL SELECT customerCRTId, 'abandoned', id, campaign_id, created_at FROM abandoned_calls)
SELECT customerCRTId AS customer_crt_id, leg_table, id AS call_id, campaign_id, created_at FROM (
  SELECT *, max(created_at) OVER (PARTITION BY customerCRTId) AS newest FROM legs
  WHERE customerCRTId IS NOT NULL) WHERE created_at = newest
"""


def call_sequence_per_order(t: SupportTables) -> DataFrame:
    """Position of each response among the responses on its order (ties share a rank),
    with the number of responses and conversations per order."""
    r = t.caller_responses.where(F.col("order_id").isNotNull()).select("id", "order_id", "response_ts",
                                                                        "customer_crt_id")
    per_order = r.groupBy(F.col("order_id").alias("__order")).agg(
        F.count(F.lit(1)).alias("responses_on_order"),
        F.count_distinct("customer_crt_id").alias("conversations_on_order"))
    ranked = skew_safe_rank(r, ["order_id"], "response_ts", "call_sequence")
    return (ranked.join(per_order, F.col("order_id") == F.col("__order"))
            .select("id", "order_id", "response_ts", F.col("call_sequence").cast("int").alias("call_sequence"),
                    "responses_on_order", "conversations_on_order", (F.col("call_sequence") > 1).alias("is_repeat")))


CALL_SEQUENCE_PER_ORDER_SQL = """
SELECT id, order_id, response_ts,
       CAST(rank() OVER (PARTITION BY order_id ORDER BY response_ts ASC NULLS LAST) AS INTEGER) AS call_sequence,
       count(*) OVER (PARTITION BY order_id) AS responses_on_order,
       (SELECT count(DISTINCT c2.customer_crt_id) FROM caller_responses c2 WHERE c2.order_id = c.order_id)
         AS conversations_on_order,
       rank() OVER (PARTITION BY order_id ORDER BY response_ts ASC NULLS LAST) > 1 AS is_repeat
FROM caller_responses c WHERE order_id IS NOT NULL
"""


def late_response_report(t: SupportTables, lag_seconds: int = 3_600) -> DataFrame:
    """Per local response day: responses, responses written more than ``lag_seconds``
    after they happened, and the largest delay in whole seconds."""
    r = t.caller_responses
    delay_us = F.timestamp_diff("MICROSECOND", F.col("response_ts"), F.col("created_at"))
    return (r.withColumn("local_date", local_date("response_ts")).groupBy("local_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(delay_us > F.lit(lag_seconds * 1_000_000), 1)).alias("late_responses"),
        F.max(F.timestamp_diff("SECOND", F.col("response_ts"), F.col("created_at"))).alias("max_delay_seconds")))


LATE_RESPONSE_REPORT_SQL = """
SELECT CAST(response_ts + INTERVAL 330 MINUTE AS DATE) AS local_date, count(*) AS responses,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(response_ts) > 3600000000) AS late_responses,
       max(CAST(trunc((epoch_us(created_at) - epoch_us(response_ts)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM caller_responses GROUP BY 1
"""


def top_calling_drivers(t: SupportTables, k: int = 10) -> DataFrame:
    """Each local week's drivers with the most conversations; ties at the cut are kept.

    The ``rank() <= k`` filter lets Spark cut each week to its top rows inside every
    map task before the shuffle, so only the leaders of each week are moved.
    """
    r = t.caller_responses.where(F.col("driver_id").isNotNull() & F.col("customer_crt_id").isNotNull())
    per_driver = conditional_distinct_counts(
        r.withColumn("week", week_start(local_date("response_ts"))), ["week", "driver_id"], "customer_crt_id",
        {"conversations": None})
    ranked = rank_within(per_driver, ["week"], [F.col("conversations").desc()], "rank")
    return ranked.where(F.col("rank") <= k).select("week", "driver_id", "conversations",
                                                   F.col("rank").cast("int").alias("rank"))


TOP_CALLING_DRIVERS_SQL = """
SELECT week, driver_id, conversations, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY week ORDER BY conversations DESC) AS rk FROM (
    SELECT CAST(date_trunc('week', CAST(response_ts + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS week, driver_id,
           count(DISTINCT customer_crt_id) AS conversations
    FROM caller_responses WHERE driver_id IS NOT NULL AND customer_crt_id IS NOT NULL GROUP BY 1, 2))
WHERE rk <= 10
"""


def hourly_call_profile(t: SupportTables) -> DataFrame:
    """Conversations per local weekday (1 = Monday) and hour over all history, with the
    number of days seen in each slot and the average per day."""
    r = t.caller_responses.select(
        (F.weekday(local_date("response_ts")) + 1).cast("int").alias("weekday"),
        local_hour("response_ts").alias("hour"), local_date("response_ts").alias("__day"), "customer_crt_id")
    agg = r.groupBy("weekday", "hour").agg(
        F.count_distinct("customer_crt_id").alias("conversations"), F.count_distinct("__day").alias("days"))
    return agg.withColumn("avg_per_day", ratio("conversations", "days"))


HOURLY_CALL_PROFILE_SQL = """
SELECT CAST(isodow(response_ts + INTERVAL 330 MINUTE) AS INTEGER) AS weekday,
       CAST(hour(response_ts + INTERVAL 330 MINUTE) AS INTEGER) AS hour,
       count(DISTINCT customer_crt_id) AS conversations,
       count(DISTINCT CAST(response_ts + INTERVAL 330 MINUTE AS DATE)) AS days,
       count(DISTINCT customer_crt_id)::DOUBLE
         / nullif(count(DISTINCT CAST(response_ts + INTERVAL 330 MINUTE AS DATE)), 0) AS avg_per_day
FROM caller_responses GROUP BY 1, 2
"""


def abandon_rate_by_queue_daily(t: SupportTables) -> DataFrame:
    """Per local day and queue: conversations and the share with an abandoned leg."""
    abandoned = key_set(t.abandoned_calls, "customerCRTId", "key")
    r = (t.caller_responses.where(F.col("customer_crt_id").isNotNull())
         .select(local_date("response_ts").alias("local_date"), "queue_name", "customer_crt_id"))
    per_conv = r.distinct()
    per_conv = with_membership(per_conv, abandoned, "customer_crt_id", "is_abandoned")
    agg = conditional_distinct_counts(per_conv, ["local_date", "queue_name"], "customer_crt_id", {
        "conversations": None, "abandoned": F.col("is_abandoned")})
    return agg.withColumn("abandon_rate", ratio("abandoned", "conversations"))


ABANDON_RATE_BY_QUEUE_DAILY_SQL = """
WITH r AS (
  SELECT CAST(response_ts + INTERVAL 330 MINUTE AS DATE) AS local_date, queue_name, customer_crt_id,
         customer_crt_id IN (SELECT customerCRTId FROM abandoned_calls WHERE customerCRTId IS NOT NULL) AS ab
  FROM caller_responses WHERE customer_crt_id IS NOT NULL)
SELECT local_date, queue_name, count(DISTINCT customer_crt_id) AS conversations,
       count(DISTINCT customer_crt_id) FILTER (WHERE ab) AS abandoned,
       (count(DISTINCT customer_crt_id) FILTER (WHERE ab))::DOUBLE / count(DISTINCT customer_crt_id) AS abandon_rate
FROM r GROUP BY 1, 2
"""


def report_append_with_load_time(t: SupportTables, target: str, as_of: date, loaded_at) -> DataFrame:
    """Append the daily call counts for ``as_of`` to ``target`` stamped with the load
    time, creating the table when missing; return the whole table read back."""
    from callscope.sources.sinks import append_with_load_time

    return append_with_load_time(daily_call_counts(t, as_of, 5), target, loaded_at)


def weekly_handle_time_by_vehicle(t: SupportTables) -> DataFrame:
    """Average handle time and conversations per local week (of the response write
    time), order/no-order segment and vehicle type (the order's vehicle for calls on
    an order, else the calling driver's), for staffing by fleet."""
    order_vehicle = t.spot_orders.select(F.col("id").alias("__oid"), F.col("vehicle_id").alias("order_vehicle"))
    driver_vehicle = t.drivers.select(F.col("id").alias("__did"), F.col("vehicle_id").alias("driver_vehicle"))
    on_order = F.col("order_id").isNotNull()
    vehicle = F.when(on_order, F.col("order_vehicle")).otherwise(F.col("driver_vehicle"))
    responses = (t.caller_responses.where(F.col("customer_crt_id").isNotNull())
                 .join(order_vehicle, F.col("order_id") == F.col("__oid"), "left")
                 .join(driver_vehicle, F.col("driver_id") == F.col("__did"), "left")
                 .select(F.col("customer_crt_id").alias("__conv"),
                         week_start(local_date("created_at")).alias("week"),
                         F.when(on_order, "OR").otherwise("NOR").alias("segment"),
                         vehicle_label(vehicle).alias("vehicle_name"))
                 .groupBy("__conv", "week", "segment", "vehicle_name").agg(F.count(F.lit(1)).alias("responses")))
    paired = responses.join(_leg_durations(t, None), "__conv")
    calls = F.count(F.lit(1))
    total = F.sum(F.col("responses") * F.col("leg_ms"))
    return paired.groupBy("week", "segment", "vehicle_name").agg(
        calls.alias("calls"), handle_time_seconds(total, calls).alias("aht"))


WEEKLY_HANDLE_TIME_BY_VEHICLE_SQL = """
WITH l AS (
  SELECT customerCRTId, CAST(talk_time + hold_time AS BIGINT) AS ms FROM disposed_calls
  UNION ALL SELECT customerCRTId, CAST(0 AS BIGINT) FROM abandoned_calls),
r AS (
  SELECT c.customer_crt_id,
         CAST(date_trunc('week', CAST(c.created_at + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS week,
         CASE WHEN c.order_id IS NOT NULL THEN 'OR' ELSE 'NOR' END AS segment,
         CASE WHEN c.order_id IS NOT NULL THEN o.vehicle_id ELSE d.vehicle_id END AS vid
  FROM caller_responses c LEFT JOIN spot_orders o ON c.order_id = o.id LEFT JOIN drivers d ON c.driver_id = d.id),
p AS (
  SELECT week, segment, CASE WHEN vid IS NULL THEN 'ND' WHEN vid = 97 THEN '2w' ELSE 'Trucks' END AS vehicle_name,
         customer_crt_id, l.ms
  FROM r JOIN l ON r.customer_crt_id = l.customerCRTId)
SELECT week, segment, vehicle_name, count(DISTINCT customer_crt_id) AS calls,
       {aht} AS aht
FROM p GROUP BY 1, 2, 3
""".format(aht=_SQL_AHT.format(ms="(sum(ms) // count(DISTINCT customer_crt_id))"))


def agent_handle_time(t: SupportTables) -> DataFrame:
    """Per local week (of the leg's creation) and agent: legs from both leg tables,
    connected legs and the connect rate, distinct conversations, and the average
    handle time (talk + hold, s) per connected leg, for coaching and staffing.

    Legs are first reduced to one row per (week, agent, conversation) and then to
    one row per (week, agent); both are partial aggregates, so a busy agent or a
    long conversation is combined map-side before any shuffle.
    """
    frames = []
    for name, df in (("disposed", t.disposed_calls), ("abandoned", t.abandoned_calls)):
        frames.append(df.where(F.col("user_id").isNotNull()).select(
            week_start(local_date("created_at")).alias("week"), "user_id",
            F.col("customerCRTId").alias("__conv"),
            (F.col("system_disposition") == "CONNECTED").alias("__connected"),
            _leg_ms(name).cast("long").alias("__ms")))
    legs = frames[0].unionByName(frames[1])
    per_conv = legs.groupBy("week", "user_id", "__conv").agg(
        F.count(F.lit(1)).alias("__legs"), F.count(F.when(F.col("__connected"), 1)).alias("__conn"),
        F.sum("__ms").alias("__ms"))
    per_agent = per_conv.groupBy("week", "user_id").agg(
        F.sum("__legs").alias("legs"), F.sum("__conn").alias("connected_legs"),
        F.count("__conv").alias("conversations"), F.sum("__ms").alias("__ms"))
    return per_agent.select(
        "week", "user_id", "legs", "connected_legs", ratio("connected_legs", "legs").alias("connect_rate"),
        "conversations", handle_time_seconds("__ms", "connected_legs").alias("aht"))


AGENT_HANDLE_TIME_SQL = """
WITH l AS (
  SELECT user_id, created_at, customerCRTId, system_disposition, CAST(talk_time + hold_time AS BIGINT) AS ms
  FROM disposed_calls
  UNION ALL SELECT user_id, created_at, customerCRTId, system_disposition, CAST(0 AS BIGINT) FROM abandoned_calls)
SELECT CAST(date_trunc('week', CAST(created_at + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS week, user_id,
       count(*) AS legs, count(*) FILTER (WHERE system_disposition = 'CONNECTED') AS connected_legs,
       (count(*) FILTER (WHERE system_disposition = 'CONNECTED'))::DOUBLE / count(*) AS connect_rate,
       count(DISTINCT customerCRTId) AS conversations,
       {aht} AS aht
FROM l WHERE user_id IS NOT NULL GROUP BY 1, 2
""".format(aht=_SQL_AHT.format(
    ms="(sum(ms) // nullif(count(*) FILTER (WHERE system_disposition = 'CONNECTED'), 0))"))


def agent_first_contact_resolution(t: SupportTables, days: int = 7) -> DataFrame:
    """Per local week (of the leg) and agent: conversations the agent connected with,
    those whose caller is known (the driver or customer of the IVR response), those
    whose caller started another conversation within ``days`` days, and the share
    resolved at first contact (no such repeat) among the known-caller ones.

    A caller's next conversation is found without a per-caller window: the distinct
    start times of each caller get a dense rank that spans several tasks for a busy
    caller, and each start meets the start of the next rank by a join.
    """
    ct = F.col("caller_type")
    caller = (F.when(ct == DRIVER, F.concat(F.lit("driver:"), F.col("driver_id").cast("string")))
              .when(ct == CUSTOMER, F.concat(F.lit("customer:"), F.col("customer_id").cast("string"))))
    starts = (t.caller_responses.where(F.col("customer_crt_id").isNotNull() & F.col("response_ts").isNotNull())
              .select(F.col("customer_crt_id").alias("__conv"), caller.alias("__caller"), "response_ts")
              .where(F.col("__caller").isNotNull())
              .groupBy("__conv", "__caller").agg(F.min("response_ts").alias("__start")))
    ranked = dense_rank_non_null(starts.select("__caller", "__start").distinct(), ["__caller"], "__start", "__r")
    following = ranked.select(F.col("__caller").alias("__nc"), (F.col("__r") - 1).alias("__nr"),
                              F.col("__start").alias("__next"))
    repeats = (ranked.join(following, (F.col("__caller") == F.col("__nc")) & (F.col("__r") == F.col("__nr")), "left")
               .select("__caller", "__start",
                       F.coalesce(F.col("__next") <= F.timestamp_add("DAY", F.lit(days), F.col("__start")),
                                  F.lit(False)).cast("int").alias("__repeat")))
    per_conv = (starts.join(repeats, ["__caller", "__start"])
                .groupBy("__conv").agg(F.max("__repeat").alias("__repeat")))
    handled = (t.disposed_calls.select("user_id", "customerCRTId", "created_at", "system_disposition")
               .unionByName(t.abandoned_calls.select("user_id", "customerCRTId", "created_at", "system_disposition"))
               .where(F.col("user_id").isNotNull() & F.col("customerCRTId").isNotNull()
                      & (F.col("system_disposition") == "CONNECTED"))
               .select(week_start(local_date("created_at")).alias("week"), "user_id",
                       F.col("customerCRTId").alias("__conv"))
               .distinct())
    rows = handled.join(per_conv, "__conv", "left")
    known = F.count("__repeat")
    repeated = F.count(F.when(F.col("__repeat") == 1, 1))
    return rows.groupBy("week", "user_id").agg(
        F.count(F.lit(1)).alias("conversations"), known.alias("known_caller_conversations"),
        repeated.alias("repeat_conversations"),
        (F.lit(1.0) - F.try_divide(repeated.cast("double"), known.cast("double"))).alias(
            "first_contact_resolution_rate"))


AGENT_FIRST_CONTACT_RESOLUTION_SQL = """
WITH s AS (
  SELECT customer_crt_id AS conv,
         CASE WHEN caller_type = 1 THEN 'driver:' || CAST(driver_id AS VARCHAR)
              WHEN caller_type = 2 THEN 'customer:' || CAST(customer_id AS VARCHAR) END AS caller,
         min(response_ts) AS start
  FROM caller_responses WHERE customer_crt_id IS NOT NULL AND response_ts IS NOT NULL
  GROUP BY 1, 2 HAVING caller IS NOT NULL),
c AS (
  SELECT conv, max(CASE WHEN EXISTS (SELECT 1 FROM s s2 WHERE s2.caller = s.caller AND s2.start > s.start
                                       AND s2.start <= s.start + INTERVAL 7 DAY) THEN 1 ELSE 0 END) AS rep
  FROM s GROUP BY 1),
h AS (
  SELECT DISTINCT CAST(date_trunc('week', CAST(created_at + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS week,
         user_id, customerCRTId AS conv
  FROM (SELECT user_id, customerCRTId, created_at, system_disposition FROM disposed_calls
        UNION ALL SELECT user_id, customerCRTId, created_at, system_disposition FROM abandoned_calls)
  WHERE user_id IS NOT NULL AND customerCRTId IS NOT NULL AND system_disposition = 'CONNECTED')
SELECT week, user_id, count(*) AS conversations, count(rep) AS known_caller_conversations,
       count(*) FILTER (WHERE rep = 1) AS repeat_conversations,
       1.0 - (count(*) FILTER (WHERE rep = 1))::DOUBLE / nullif(count(rep), 0) AS first_contact_resolution_rate
FROM h LEFT JOIN c USING (conv) GROUP BY 1, 2
"""
