"""Typed IVR responses from the phone system's raw JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.timeframes import utc_time
from callscope.session import materialize
from callscope.sources.tables import SupportTables

#: Values that a message holds itself, with their types, and those of its caller_info.
FIELDS = {"version": "int", "customer_crt_id": "string", "order_id": "bigint", "driver_id": "bigint",
          "caller_type": "int", "ivr": "string", "queue_name": "string"}
CALLER_FIELDS = ("channel", "user_city", "order_call_stage")


def json_object(text: Column) -> Column:
    """The text as a variant if it is one valid JSON object and nothing else, or NULL.

    A JSON parser stops at the end of a value and would accept whatever follows.  The text
    is therefore read as the first of two array elements; the second is a digest of the
    text, which the text itself can't supply.
    """
    mark = F.sha2(text, 256)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    first = F.try_variant_get(both, "$[0]", "variant")
    alone = F.try_variant_get(both, "$[1]", "string") == mark
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def feed_messages(feed: DataFrame) -> DataFrame:
    """Raw messages with ``message`` (the object, or NULL) and ``id``, which is NULL unless
    the message can be used: one JSON object whose id is a whole number."""
    number = F.try_variant_get("message", "$.id", "variant")
    return feed.withColumn("message", json_object(F.col("payload"))).withColumn(
        "id", F.when(F.schema_of_variant(number) == "BIGINT", F.try_variant_get("message", "$.id", "bigint")))


def typed_responses(messages: DataFrame) -> DataFrame:
    """One row per response id: its message with the highest version, then the highest seq."""
    info = F.try_variant_get("message", "$.caller_info", "variant")
    info = F.when(F.schema_of_variant(info) == "STRING", json_object(F.try_variant_get("message", "$.caller_info", "string"))).otherwise(info)
    rows = messages.where(F.col("id").isNotNull()).withColumn("info", info).select(
        "id", "seq", *[F.try_variant_get("message", f"$.{name}", kind).alias(name) for name, kind in FIELDS.items()],
        *[F.try_variant_get("info", f"$.{name}", "string").alias(name) for name in CALLER_FIELDS],
        utc_time(F.try_variant_get("message", "$.response_ts", "string")).alias("response_ts"))
    values = [*FIELDS, *CALLER_FIELDS, "response_ts"]
    newest = F.struct(F.coalesce("version", F.lit(0)), "seq")
    return rows.groupBy("id").agg(F.max_by(F.struct(*values), newest).alias("row")).select("id", "row.*")


def response_feed_ingest(t: SupportTables, responses: str, quarantine: str) -> DataFrame:
    """Write the typed responses to the path ``responses`` and messages that can't be used,
    unchanged, to ``quarantine``; returns the typed responses.

    Each message is read on its own and the newest of an id is found by an aggregate, so
    late, repeated and reordered deliveries end in the same table.
    """
    messages = feed_messages(t.ivr_response_feed)
    materialize(messages.where(F.col("id").isNull()).select("seq", "received_at", "payload"), quarantine)
    return materialize(typed_responses(messages), responses)


RESPONSE_FEED_INGEST_SQL = """
WITH good AS (
  SELECT seq, payload::JSON AS m FROM ivr_response_feed
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT') END),
typed AS (
  SELECT *, CASE json_type(m, '$.caller_info') WHEN 'OBJECT' THEN m->'$.caller_info'
                 WHEN 'VARCHAR' THEN (m->>'$.caller_info')::JSON END AS info FROM good)
SELECT (m->>'$.id')::BIGINT AS id, (m->>'$.version')::INTEGER AS version, m->>'$.customer_crt_id' AS customer_crt_id,
       (m->>'$.order_id')::BIGINT AS order_id, (m->>'$.driver_id')::BIGINT AS driver_id,
       (m->>'$.caller_type')::INTEGER AS caller_type, m->>'$.ivr' AS ivr, m->>'$.queue_name' AS queue_name,
       info->>'$.channel' AS channel, info->>'$.user_city' AS user_city, info->>'$.order_call_stage' AS order_call_stage,
       (m->>'$.response_ts')::TIMESTAMPTZ AT TIME ZONE 'UTC' AS response_ts
FROM typed
QUALIFY row_number() OVER (PARTITION BY (m->>'$.id')::BIGINT
                           ORDER BY coalesce((m->>'$.version')::INTEGER, 0) DESC, seq DESC) = 1
"""
