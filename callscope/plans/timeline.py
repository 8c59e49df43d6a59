"""Everything that happened around each order, for support investigations."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.timeframes import ntz_literal
from callscope.operators.windows import skew_safe_rank
from callscope.session import fresh_scratch_path, materialize
from callscope.sources.tables import SupportTables


def _events(rows: DataFrame, event: str, at: str | Column = "created_at", source: str = "id") -> DataFrame:
    return rows.select("order_key", F.lit(event).alias("event"), F.col(source).alias("source_row"),
                       (F.col(at) if isinstance(at, str) else at).alias("event_time"))


def order_events(t: SupportTables) -> DataFrame:
    """One row per order and event around it: order_key, event, source_row, event_time.

    Events reach an order by its key, by the conversations of its IVR responses, by the
    call-back requests of these, or by its public reference.  A call leg that is found
    both ways counts once.
    """
    orders = t.spot_orders.select(F.col("id").alias("order_key"), "id", "order_id", "created_at", "pickup_time")
    picked_up = F.timestamp_add("SECOND", F.col("pickup_time"), ntz_literal(datetime(1970, 1, 1)))
    responses = t.caller_responses.select(F.col("order_id").alias("order_key"), "id", "customer_crt_id", "response_ts")
    responses = responses.join(orders.select("order_key"), "order_key", "left_semi")
    talks = responses.where(F.col("customer_crt_id").isNotNull()).select("order_key", F.col("customer_crt_id").alias("talk")).distinct()
    requests = talks.join(t.outbound_request_logs, F.col("talk") == F.col("source_id")).select("order_key", "id", "created_at")
    dials = (requests.select("order_key", F.col("id").alias("request"))
             .join(t.outbound_call_dispositions, F.col("request") == F.col("outbound_request_log_id"))
             .select("order_key", F.col("disposition_id").alias("dial")).distinct())
    tickets = (orders.select("order_key", "order_id")
               .join(t.sf_case_cc_details, F.col("order_id") == F.col("crn")).select("order_key", "id", "created_at"))
    found = [_events(orders, "booked"), _events(orders, "pickup", picked_up), _events(responses, "response", "response_ts"),
             _events(requests, "callback_request"), _events(tickets, "ticket")]
    for event, legs in (("disposed_leg", t.disposed_calls), ("abandoned_leg", t.abandoned_calls)):
        legs = legs.select("id", "customerCRTId", "created_at")
        own = talks.join(legs, F.col("talk") == F.col("customerCRTId")).select("order_key", "id", "created_at")
        called_back = dials.join(legs, F.col("dial") == F.col("id")).select("order_key", "id", "created_at")
        found.append(_events(own.unionByName(called_back).distinct(), event))
    return reduce(DataFrame.unionByName, found)


def order_support_timeline(t: SupportTables) -> DataFrame:
    """The events of every order with ``event_no``, their place in time order; equal times
    share a number, and events without a time have none.

    Events are stored once and numbered from counts per order and time, so an order with
    very many events is spread over several tasks.
    """
    events = materialize(order_events(t), fresh_scratch_path(t.spark, "order-events"))
    numbered = skew_safe_rank(events, ["order_key"], "event_time", "event_no")
    return numbered.withColumn("event_no", F.when(F.col("event_time").isNotNull(), F.col("event_no").cast("long")))


ORDER_SUPPORT_TIMELINE_SQL = """
WITH response AS (SELECT o.id AS order_key, r.id, r.customer_crt_id, r.response_ts
                  FROM spot_orders o JOIN caller_responses r ON r.order_id = o.id),
request AS (SELECT DISTINCT r.order_key, q.id, q.created_at FROM response r JOIN outbound_request_logs q ON q.source_id = r.customer_crt_id),
leg AS (SELECT 'disposed_leg' AS event, id, customerCRTId, created_at FROM disposed_calls UNION ALL
        SELECT 'abandoned_leg', id, customerCRTId, created_at FROM abandoned_calls),
event AS (
  SELECT id AS order_key, 'booked' AS event, id AS source_row, created_at AS event_time FROM spot_orders
  UNION ALL SELECT id, 'pickup', id, TIMESTAMP '1970-01-01' + to_seconds(pickup_time) FROM spot_orders
  UNION ALL SELECT order_key, 'response', id, response_ts FROM response
  UNION ALL SELECT order_key, 'callback_request', id, created_at FROM request
  UNION ALL SELECT o.id, 'ticket', d.id, d.created_at FROM spot_orders o JOIN sf_case_cc_details d ON d.crn = o.order_id
  UNION ALL (
    SELECT r.order_key, l.event, l.id, l.created_at FROM response r JOIN leg l ON l.customerCRTId = r.customer_crt_id
    UNION
    SELECT r.order_key, l.event, l.id, l.created_at FROM request r
    JOIN outbound_call_dispositions m ON m.outbound_request_log_id = r.id JOIN leg l ON l.id = m.disposition_id))
SELECT order_key, event, source_row, event_time,
       CASE WHEN event_time IS NOT NULL THEN rank() OVER (PARTITION BY order_key ORDER BY event_time NULLS LAST) END AS event_no
FROM event
"""
