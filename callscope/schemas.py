"""Declared schemas of the input tables.

Times are ``timestamp_ntz`` values that hold UTC; local time is UTC + 5:30.
Attribute bags (``caller_info``, ``extra_data``) are ``map<string,string>``.
"""

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS, _B = T.TimestampNTZType(), T.BooleanType()
_MAP = T.MapType(T.StringType(), T.StringType(), True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_LEG_COMMON = (
    ("id", _L), ("customerCRTId", _S), ("created_at", _TS), ("dialed_time", _TS),
    ("campaign_id", _I), ("user_id", _S), ("dailer_id", _S), ("call_type", _S),
    ("system_disposition", _S), ("hangup_desc", _S), ("phone", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "spot_orders": _struct(
        ("id", _L), ("order_id", _S), ("customer_id", _L), ("status", _I),
        ("order_type", _I), ("pickup_time", _L), ("created_at", _TS),
        ("deleted_at", _TS), ("driver_id", _L), ("vehicle_id", _I),
        ("geo_region_id", _I), ("cancel_reason_id", _I)),
    "drivers": _struct(("id", _L), ("vehicle_id", _I), ("geo_region_id", _I), ("is_test", _B)),
    "test_driver_ids": _struct(("id", _L)),
    "geo_regions": _struct(("id", _I), ("name", _S)),
    "cancel_reasons": _struct(("id", _I), ("name", _S), ("attribution", _S), ("source", _S)),
    "caller_responses": _struct(
        ("id", _L), ("customer_crt_id", _S), ("order_id", _L), ("driver_id", _L),
        ("customer_id", _L), ("caller_type", _I), ("ivr", _S), ("queue_name", _S),
        ("caller_info", _MAP), ("response_ts", _TS), ("created_at", _TS)),
    "disposed_calls": _struct(*_LEG_COMMON, ("talk_time", _I), ("hold_time", _I)),
    "abandoned_calls": _struct(*_LEG_COMMON, ("dtmf_inputs", _S), ("call_id", _S), ("call_list_id", _S)),
    "outbound_request_logs": _struct(
        ("id", _L), ("mobile", _S), ("status", _I), ("status_reason", _S),
        ("order_call_stage", _S), ("source_type", _S), ("source_id", _S), ("created_at", _TS)),
    "outbound_call_dispositions": _struct(
        ("outbound_request_log_id", _L), ("disposition_id", _L), ("disposition_type", _S)),
    "sf_cases": _struct(("id", _L), ("status", _S), ("created_at", _TS), ("closed_at", _TS), ("case_type", _S)),
    "sf_case_cc_details": _struct(
        ("id", _L), ("case_cc_id", _L), ("created_at", _TS), ("extra_data", _MAP),
        ("order_stage_v2", _S), ("issue_v2", _S), ("actions_taken_v2", _S),
        ("raised_by", _S), ("geo_region_name", _S), ("crn", _S)),
    "agent_sessions": _struct(("id", _L), ("user_id", _S), ("start", _TS), ("end", _TS)),
    "ivr_response_feed": _struct(("seq", _L), ("received_at", _TS), ("payload", _S)),
}
