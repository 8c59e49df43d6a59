import pytest

from callscope import jobs
from callscope.plans import calls
from tests.compare import assert_same_rows

CASES = [
    (jobs.daily_call_counts, calls.DAILY_CALL_COUNTS_SQL),
    (jobs.handle_time_by_segment, calls.HANDLE_TIME_BY_SEGMENT_SQL),
    (jobs.daily_handle_time_trend, calls.DAILY_HANDLE_TIME_TREND_SQL),
    (jobs.unmatched_conversations, calls.UNMATCHED_CONVERSATIONS_SQL),
    (jobs.conversation_legs_union, calls.CONVERSATION_LEGS_UNION_SQL),
    (jobs.caller_info_fields, calls.CALLER_INFO_FIELDS_SQL),
    (jobs.call_region_vehicle_resolution, calls.CALL_REGION_VEHICLE_RESOLUTION_SQL),
    (jobs.queue_stage_coarse, calls.QUEUE_STAGE_COARSE_SQL),
    (jobs.queue_stage_fine, calls.QUEUE_STAGE_FINE_SQL),
    (jobs.latest_leg_per_conversation, calls.LATEST_LEG_PER_CONVERSATION_SQL),
    (jobs.call_sequence_per_order, calls.CALL_SEQUENCE_PER_ORDER_SQL),
    (jobs.late_response_report, calls.LATE_RESPONSE_REPORT_SQL),
    (jobs.top_calling_drivers, calls.TOP_CALLING_DRIVERS_SQL),
    (jobs.hourly_call_profile, calls.HOURLY_CALL_PROFILE_SQL),
    (jobs.abandon_rate_by_queue_daily, calls.ABANDON_RATE_BY_QUEUE_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    rows = assert_same_rows(job(spark, sf_dir), duck, sql)
    assert rows, "expected a non-empty result"
