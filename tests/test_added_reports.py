import pytest

from callscope import jobs
from callscope.plans import calls, ivr, orders, outbound, staffing, tickets
from tests.compare import assert_same_rows

CASES = [
    (jobs.weekly_handle_time_by_vehicle, calls.WEEKLY_HANDLE_TIME_BY_VEHICLE_SQL),
    (jobs.callback_retry_gap, outbound.CALLBACK_RETRY_GAP_SQL),
    (jobs.ticket_reopen_rate, tickets.TICKET_REOPEN_RATE_SQL),
    (jobs.agent_handle_time, calls.AGENT_HANDLE_TIME_SQL),
    (jobs.ivr_flow_by_city, ivr.IVR_FLOW_BY_CITY_SQL),
    (jobs.callback_dial_sla, outbound.CALLBACK_DIAL_SLA_SQL),
    (jobs.agent_first_contact_resolution, calls.AGENT_FIRST_CONTACT_RESOLUTION_SQL),
    (jobs.reorder_after_contact, orders.REORDER_AFTER_CONTACT_SQL),
    (jobs.agent_occupancy, staffing.AGENT_OCCUPANCY_SQL),
    (jobs.peak_concurrent_calls, staffing.PEAK_CONCURRENT_CALLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    rows = assert_same_rows(job(spark, sf_dir), duck, sql)
    assert rows, "expected a non-empty result"
