"""Physical plans: window bounds reach the Parquet scan; no Cartesian products,
nested-loop joins or Python UDFs anywhere."""

import pytest

from callscope import jobs

LAZY_REPORTS = [
    "daily_order_counts", "daily_region_order_counts", "vehicle_order_counts", "driverless_orders",
    "order_outcome_labels", "non_two_wheeler_customers", "weekly_contact_rate", "weekly_contact_rate_excl_test",
    "weekly_contact_rate_by_region", "calls_per_cancelled_order", "cancelled_order_call_rate_by_region",
    "daily_call_counts", "handle_time_by_segment", "daily_handle_time_trend", "unmatched_conversations",
    "conversation_legs_union", "caller_info_fields", "call_region_vehicle_resolution", "queue_stage_coarse",
    "queue_stage_fine", "latest_leg_per_conversation", "call_sequence_per_order", "late_response_report",
    "top_calling_drivers", "hourly_call_profile", "abandon_rate_by_queue_daily", "keypress_steps",
    "ivr_drop_detail", "ivr_drop_summary", "ivr_transit_sample", "test_driver_cohort",
    "test_driver_calls_by_stage", "test_driver_stage_totals", "test_driver_ivr_split", "test_list_flag_mismatch",
    "ticket_issue_rows", "tickets_by_reason", "tickets_by_raiser_reason", "tickets_by_region", "escalation_share",
    "escalation_percentages", "recent_hot_issue_comments", "hot_issue_comments", "escalation_rate",
    "ticket_resolution_flags", "ticket_resolution_sla", "ticket_backlog_daily", "fcr_rate_by_issue_month",
    "weekly_escalation_trend", "frequent_issue_tokens", "outbound_requests", "outbound_call_legs",
    "outbound_call_context", "outbound_attempt_facts", "outbound_funnel", "outbound_turnaround",
    "outbound_connect_percentiles", "outbound_tat_by_city_daily", "approx_first_dial_tat_percentiles",
    "repeat_callback_mobiles", "reference_integrity_report", "disposition_link_dedup",
    "approx_daily_distinct_conversations", "approx_distinct_phones_daily", "weekly_handle_time_by_vehicle",
    "callback_retry_gap", "ticket_reopen_rate", "agent_handle_time", "ivr_flow_by_city", "callback_dial_sla",
    "agent_first_contact_resolution", "escalation_comment_terms",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_plan_stays_in_the_jvm_without_pair_joins(spark, sf_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir))
    for node in FORBIDDEN:
        assert node not in plan, node


@pytest.mark.parametrize("name,column", [
    ("daily_order_counts", "pickup_time"), ("daily_call_counts", "response_ts"),
    ("handle_time_by_segment", "created_at"), ("outbound_requests", "created_at"),
    ("escalation_rate", "created_at"), ("driverless_orders", "pickup_time"),
])
def test_window_bounds_are_pushed_to_the_scan(spark, sf_dir, name, column):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any(f"GreaterThanOrEqual({column}," in line for line in pushed), pushed
    assert any(f"LessThan{'OrEqual' if name in ('handle_time_by_segment', 'escalation_rate') else ''}({column},"
               in line for line in pushed), pushed


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = plan_text(jobs.daily_order_counts(spark, sf_dir))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("customer_id" not in line and "geo_region_id" not in line for line in schema)
