"""Small hand-built cases, one per semantic trap of the reports.

All rows here are made up for the tests.
"""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from callscope.plans import calls, ivr, orders, outbound, test_drivers, tickets
from callscope.schemas import SCHEMAS
from callscope.sources.tables import SupportTables


def bundle(spark, **tables):
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    return SupportTables.from_frames(spark, frames)


def utc(*args):
    return datetime(*args)


def test_local_day_starts_at_1830_utc(spark):
    t = bundle(spark, caller_responses=[
        {"id": 1, "response_ts": utc(2024, 1, 1, 18, 29, 59), "created_at": utc(2024, 1, 1, 18, 29, 59)},
        {"id": 2, "response_ts": utc(2024, 1, 1, 18, 30, 0), "created_at": utc(2024, 1, 1, 18, 30, 0)}])
    got = {r.id: r.local_date for r in calls.caller_info_fields(t).collect()}
    assert got == {1: date(2024, 1, 1), 2: date(2024, 1, 2)}


def test_closing_midnight_is_in_closed_windows_only(spark):
    midnight = utc(2024, 3, 24, 18, 30)  # local 2024-03-25 00:00
    t = bundle(spark,
               caller_responses=[{"id": 1, "customer_crt_id": "c1", "caller_type": 1, "response_ts": midnight,
                                  "created_at": utc(2024, 2, 29, 18, 30)}],
               disposed_calls=[{"id": 9, "customerCRTId": "c1", "created_at": utc(2024, 2, 29, 18, 30),
                                "talk_time": 1000, "hold_time": 0}],
               sf_case_cc_details=[{"id": 5, "created_at": midnight, "issue_v2": "x",
                                    "actions_taken_v2": "Escalate To L2"}])
    assert calls.daily_call_counts(t, date(2024, 3, 25)).count() == 0
    assert calls.handle_time_by_segment(t, date(2024, 2, 1), date(2024, 3, 1)).first().all_calls == 1
    assert tickets.escalation_share(t, date(2024, 3, 25)).first().escalate_count == 1


def test_resolution_rounds_each_end_before_subtracting(spark):
    t = bundle(spark, sf_cases=[{"id": 1, "created_at": utc(2024, 1, 1, 0, 0, 0, 400000),
                                 "closed_at": utc(2024, 1, 1, 0, 0, 10, 600000)}])
    r = tickets.ticket_resolution_flags(t).first()
    assert (r.resolution_seconds, r.fcr, r.resolved_in_four_hours) == (11, 0, 1)


def test_cancellation_without_reason_is_attributed(spark):
    t = bundle(spark, spot_orders=[{"id": 1, "status": 5, "order_type": 0, "pickup_time": 1706000000,
                                    "created_at": utc(2024, 1, 1)}])
    assert orders.order_outcome_labels(t).first().outcome == "cancelled with attribution platform"


def _callback_bundle(spark, requests, links=(), disposed=(), abandoned=(), responses=(), order_rows=(), drivers=()):
    return bundle(spark, outbound_request_logs=list(requests), outbound_call_dispositions=list(links),
                  disposed_calls=list(disposed), abandoned_calls=list(abandoned),
                  caller_responses=list(responses), spot_orders=list(order_rows), drivers=list(drivers))


REQ_TIME = utc(2024, 3, 10, 4, 0, 0)
CONTEXT = [{"id": 1, "customer_crt_id": "s1", "order_id": 7, "caller_type": 1, "ivr": "drop_ivr",
            "caller_info": {"user_city": "Alpha", "channel": "inbound"}, "response_ts": REQ_TIME,
            "created_at": REQ_TIME}]
ORDER = [{"id": 7, "order_id": "CRN000000000007", "status": 4, "vehicle_id": 97, "created_at": REQ_TIME}]


def _leg(i, seconds, disposition):
    return {"id": i, "customerCRTId": "s1", "created_at": REQ_TIME + timedelta(seconds=seconds),
            "dialed_time": REQ_TIME + timedelta(seconds=seconds), "campaign_id": 38,
            "system_disposition": disposition, "phone": "+91 98765 43210", "talk_time": 0, "hold_time": 0}


def test_null_status_request_is_eligible(spark):
    t = _callback_bundle(spark, [{"id": 100, "mobile": "m1", "status": None, "source_id": "s1",
                                  "created_at": REQ_TIME}], responses=CONTEXT, order_rows=ORDER)
    facts = outbound.outbound_attempt_facts(t, date(2024, 3, 1), date(2024, 3, 25)).collect()
    assert [r.flag for r in facts] == [1]


def test_request_without_vehicle_is_a_fact_but_not_in_the_funnel(spark):
    no_vehicle = [{**ORDER[0], "vehicle_id": None}]
    t = _callback_bundle(spark, [{"id": 100, "mobile": "m1", "status": 1, "source_id": "s1", "created_at": REQ_TIME}],
                         responses=CONTEXT, order_rows=no_vehicle)
    assert outbound.outbound_attempt_facts(t, date(2024, 3, 1), date(2024, 3, 25)).count() == 1
    assert outbound.outbound_funnel(t, date(2024, 3, 1), date(2024, 3, 25)).count() == 0


def test_undialled_request_gives_null_stage_counts(spark):
    t = _callback_bundle(spark, [{"id": 100, "mobile": None, "status": 1, "source_id": "s1", "created_at": REQ_TIME}],
                         responses=CONTEXT, order_rows=ORDER)
    r = outbound.outbound_funnel(t, date(2024, 3, 1), date(2024, 3, 25)).first()
    assert (r.total_requests, r.unique_requests, r.unique_requests_dialed) == (1, 1, None)
    assert (r.unique_mobile_numbers_requested, r.unique_mobile_numbers_dialed) == (0, None)


def test_connection_after_a_failed_first_dial_has_no_connected_tat(spark):
    links = [{"outbound_request_log_id": 100, "disposition_id": 1}, {"outbound_request_log_id": 100, "disposition_id": 2}]
    legs = [_leg(1, 30, "BUSY"), _leg(2, 90, "CONNECTED")]
    t = _callback_bundle(spark, [{"id": 100, "mobile": "m1", "status": 1, "source_id": "s1", "created_at": REQ_TIME}],
                         links=links, disposed=legs, responses=CONTEXT, order_rows=ORDER)
    r = outbound.outbound_turnaround(t, date(2024, 3, 1), date(2024, 3, 25)).first()
    assert (r.first_dialed_tat, r.second_dialed_tat) == (30, 90)
    assert (r.first_attempted_tat, r.second_attempted_tat) == (30, 90)
    assert (r.first_connected_tat, r.second_connected_tat, r.third_connected_tat) == (None, None, None)


def test_connect_percentiles_interpolate_then_truncate(spark):
    rows = [(v,) for v in (1, 2, 4)]
    df = spark.createDataFrame(rows, "connected_attempts int")
    for k in outbound.FUNNEL_KEYS:
        df = df.withColumn(k, F.lit("k") if k != "date" else F.lit(date(2024, 3, 1)))
    df = df.withColumn("hour", F.lit(3)).withColumn("system_disposition", F.lit("CONNECTED"))
    got = {r.percentile: r.connected_attempts for r in outbound.connect_percentiles_from_facts(df).collect()}
    assert (got["percentil_10"], got["percentil_50"], got["percentile_99"]) == (1, 2, 3)


def test_dial_rank_is_dense_and_null_for_missing_times(spark):
    links = [{"outbound_request_log_id": 100, "disposition_id": i} for i in (1, 2, 3, 4)]
    legs = [_leg(1, 5, "BUSY"), _leg(2, 5, "BUSY"), _leg(3, 7, "CONNECTED"), {**_leg(4, 9, "BUSY"), "dialed_time": None}]
    t = _callback_bundle(spark, [{"id": 100, "mobile": "m1", "status": 1, "source_id": "s1", "created_at": REQ_TIME}],
                         links=links, disposed=legs, responses=CONTEXT, order_rows=ORDER)
    ranks = sorted((r.disposed_call_id, r.call_rank)
                   for r in outbound.outbound_attempt_facts(t, date(2024, 3, 1), date(2024, 3, 25)).collect())
    assert ranks == [(1, 1), (2, 1), (3, 2), (4, None)]


def test_newest_legs_keep_ties(spark):
    same = utc(2024, 3, 1)
    t = bundle(spark, disposed_calls=[{"id": 1, "customerCRTId": "c", "created_at": same},
                                      {"id": 2, "customerCRTId": "c", "created_at": same - timedelta(hours=1)}],
               abandoned_calls=[{"id": 3, "customerCRTId": "c", "created_at": same}])
    got = sorted((r.leg_table, r.call_id) for r in calls.latest_leg_per_conversation(t).collect())
    assert got == [("abandoned", 3), ("disposed", 1)]


def test_order_region_wins_even_when_null(spark):
    t = bundle(spark, caller_responses=[{"id": 1, "driver_id": 5, "order_id": 7, "created_at": REQ_TIME}],
               spot_orders=[{"id": 7, "geo_region_id": None, "vehicle_id": 97, "created_at": REQ_TIME}],
               drivers=[{"id": 5, "geo_region_id": 3, "vehicle_id": 99}])
    r = calls.call_region_vehicle_resolution(t).first()
    assert (r.geo_region_id, r.vehicle_id, r.source) == (None, 97, "order")


def test_call_counts_under_every_served_region(spark):
    t = bundle(spark, drivers=[{"id": 5, "is_test": True}],
               spot_orders=[{"id": 1, "driver_id": 5, "geo_region_id": 1, "vehicle_id": 97, "created_at": REQ_TIME},
                            {"id": 2, "driver_id": 5, "geo_region_id": 2, "vehicle_id": 97, "created_at": REQ_TIME}],
               caller_responses=[{"id": 9, "driver_id": 5, "ivr": "none", "queue_name": "x", "created_at": REQ_TIME}])
    got = sorted((r.geo_id, r.total_calls, r.total_non_ivr_calls) for r in test_drivers.test_driver_ivr_split(t).collect())
    assert got == [(1, 1, 1), (2, 1, 1)]


def test_drop_ivr_steps_and_flags(spark):
    keys = ["", "1", "1,5", "2,9"]
    t = bundle(spark,
               abandoned_calls=[{"id": i, "customerCRTId": f"c{i}", "created_at": REQ_TIME, "dtmf_inputs": k,
                                 "call_id": f"call{i}"} for i, k in enumerate(keys)],
               caller_responses=[{"id": i, "customer_crt_id": f"c{i}", "order_id": 7, "caller_type": 1,
                                  "ivr": "Drop_IVR", "created_at": REQ_TIME} for i in range(4)],
               spot_orders=[{"id": 7, "geo_region_id": 99, "created_at": REQ_TIME}])
    rows = sorted(ivr.ivr_drop_detail(t).collect(), key=lambda r: r.call_id)
    assert [r.total_steps for r in rows] == [1, 1, 2, 2]
    assert [r.complete_string for r in rows] == [0, 0, 1, 1]
    assert [r.auto_resolved for r in rows] == [0, 1, 0, 1]
    assert {r.region_name for r in rows} == {None}
    summary = ivr.ivr_drop_summary(t).first()
    assert summary.pct_repeated_callers == 100.0 and summary.total_calls == 4


def test_missing_crn_gets_a_placeholder_of_the_given_width(spark):
    t = _callback_bundle(spark, [{"id": 100, "mobile": "m1", "status": 1, "source_id": "s1", "created_at": REQ_TIME}],
                         responses=[{**CONTEXT[0], "order_id": None}])
    r = outbound.outbound_call_context(t, date(2024, 3, 1), date(2024, 3, 25), crn_width=8).first()
    assert r.crn == "CRN00000"


def test_issue_splitting(spark):
    t = bundle(spark, sf_case_cc_details=[{"id": i, "created_at": REQ_TIME, "issue_v2": v}
                                          for i, v in enumerate(["a;b", "a;;b", "", None, "a;"])])
    got = {}
    for r in tickets.ticket_issue_rows(t).collect():
        got.setdefault(r.id, []).append(r.reason)
    assert got == {0: ["a", "b"], 1: ["a", "", "b"], 4: ["a", ""]}


@pytest.mark.parametrize("talk,expected", [(2009, "1.00"), (2010, "1.01")])
def test_handle_time_rounds_half_up_in_decimals(spark, talk, expected):
    t = bundle(spark,
               caller_responses=[{"id": i, "customer_crt_id": f"c{i}", "order_id": None, "driver_id": None,
                                  "customer_id": 1, "created_at": utc(2024, 2, 10)} for i in (1, 2)],
               disposed_calls=[{"id": 1, "customerCRTId": "c1", "created_at": utc(2024, 2, 10), "talk_time": talk,
                                "hold_time": 0},
                               {"id": 2, "customerCRTId": "c2", "created_at": utc(2024, 2, 10), "talk_time": 0,
                                "hold_time": 0}])
    r = calls.handle_time_by_segment(t, date(2024, 2, 1), date(2024, 3, 1)).first()
    assert (r.all_calls, str(r.all_aht)) == (2, expected)
    assert (r.or_calls, r.or_aht) == (0, None)


def test_duplicate_responses_repeat_leg_duration(spark):
    t = bundle(spark,
               caller_responses=[{"id": i, "customer_crt_id": "c", "created_at": utc(2024, 2, 10)} for i in (1, 2)],
               disposed_calls=[{"id": 1, "customerCRTId": "c", "created_at": utc(2024, 2, 10), "talk_time": 1000,
                                "hold_time": 0}])
    r = calls.handle_time_by_segment(t, date(2024, 2, 1), date(2024, 3, 1)).first()
    assert (r.all_calls, str(r.all_aht)) == (1, "2.00")


def test_inbound_average_uses_all_conversations_of_the_order(spark):
    pickup = 1709000000
    t = bundle(spark, spot_orders=[{"id": 7, "status": 4, "order_type": 0, "pickup_time": pickup, "created_at": REQ_TIME}],
               caller_responses=[{"id": i, "customer_crt_id": f"c{i}", "order_id": 7, "ivr": "x",
                                  "caller_info": {"channel": ch}, "created_at": REQ_TIME}
                                 for i, ch in enumerate(["inbound", "outbound", "outbound"])])
    r = orders.weekly_contact_rate(t, date(2024, 1, 1), date(2024, 3, 25)).first()
    assert (r.avg_inbound_enquiries, r.avg_outbound_enquiries, r.perc_orders_with_inbound_calls) == (3.0, 3.0, 1.0)


def test_leg_id_in_both_tables_gives_two_fact_rows(spark):
    links = [{"outbound_request_log_id": 100, "disposition_id": 1}]
    t = _callback_bundle(spark, [{"id": 100, "mobile": "m1", "status": 1, "source_id": "s1", "created_at": REQ_TIME}],
                         links=links, disposed=[_leg(1, 30, "BUSY")], abandoned=[_leg(1, 40, "CALL_DROP")],
                         responses=CONTEXT, order_rows=ORDER)
    assert outbound.outbound_attempt_facts(t, date(2024, 3, 1), date(2024, 3, 25)).count() == 2


def test_stage_rules_differ_by_ladder(spark):
    t = bundle(spark, caller_responses=[{"id": 1, "queue_name": "start_transit", "ivr": None, "created_at": REQ_TIME}],
               outbound_request_logs=[{"id": 1, "order_call_stage": "start_transit", "created_at": REQ_TIME}])
    assert calls.queue_stage_coarse(t).first().vicinity_state == "start_vicinity"
    assert calls.queue_stage_fine(t).first().vicinity == "transit_vicinity"
    assert outbound.outbound_requests(t, date(2024, 3, 1), date(2024, 3, 25)).first().vicinity == "transit"


def test_exclusion_keeps_driverless_and_unlisted_flagged_drivers(spark):
    pickup = 1710900000  # local 2024-03-20
    t = bundle(spark, spot_orders=[{"id": i, "status": 4, "order_type": 0, "pickup_time": pickup, "driver_id": d,
                                    "created_at": REQ_TIME} for i, d in ((1, None), (2, 5), (3, 6))],
               drivers=[{"id": 5, "is_test": True}, {"id": 6, "is_test": False}],
               test_driver_ids=[{"id": 6}, {"id": 6}])
    r = orders.weekly_contact_rate_excl_test(t, date(2024, 3, 25)).first()
    assert r.total_orders == 2


def test_first_contact_repeat_uses_the_next_distinct_start_within_seven_days(spark):
    base = utc(2024, 1, 8, 6, 0)  # a Monday, local 11:30
    week = timedelta(days=7)
    # Driver 1 is a hot caller: c1 and c2 start together (a tie is no repeat), c3 starts
    # exactly seven days later (a repeat of both), c4 more than seven days after c3.
    starts = {"c1": base, "c2": base, "c3": base + week, "c4": base + 2 * week + timedelta(seconds=1)}
    responses = [{"id": i, "customer_crt_id": conv, "caller_type": 1, "driver_id": 1, "response_ts": ts}
                 for i, (conv, ts) in enumerate(starts.items())]
    # c5 has no known caller; a later response of c3 does not move its start.
    responses += [{"id": 10, "customer_crt_id": "c5", "caller_type": 0, "response_ts": base},
                  {"id": 11, "customer_crt_id": "c3", "caller_type": 1, "driver_id": 1,
                   "response_ts": base + 3 * week}]
    legs = [{"id": 20 + i, "customerCRTId": conv, "user_id": "a1", "created_at": base,
             "system_disposition": "CONNECTED"} for i, conv in enumerate(["c1", "c2", "c3", "c4", "c5"])]
    legs.append({"id": 30, "customerCRTId": "c4", "user_id": "a1", "created_at": base,
                 "system_disposition": "CONNECTED"})
    t = bundle(spark, caller_responses=responses, disposed_calls=legs)
    r = calls.agent_first_contact_resolution(t).first()
    assert (r.conversations, r.known_caller_conversations, r.repeat_conversations) == (5, 4, 2)
    assert r.first_contact_resolution_rate == pytest.approx(0.5)
