"""Events of an order are found by every route, each once, and numbered in time order."""

from datetime import datetime, timedelta

import duckdb
import pytest

from callscope import jobs
from callscope.plans.timeline import ORDER_SUPPORT_TIMELINE_SQL, order_support_timeline
from callscope.schemas import SCHEMAS
from tests.compare import assert_same_rows
from tests.conftest import DATA_ROOT
from tests.test_edge_cases import bundle

AT = datetime(2024, 3, 1, 9)


def test_each_event_counts_once_and_equal_times_share_a_number(spark):
    later = [AT + timedelta(hours=h) for h in range(9)]
    t = bundle(spark,
               spot_orders=[{"id": 1, "order_id": "CRN1", "created_at": AT, "pickup_time": 1709287200}, {"id": 2, "order_id": "CRN1", "created_at": AT}],
               caller_responses=[{"id": 10, "order_id": 1, "customer_crt_id": "c", "response_ts": later[2], "created_at": AT},
                                 {"id": 11, "order_id": 1, "customer_crt_id": "c", "response_ts": None, "created_at": AT},
                                 {"id": 12, "order_id": None, "customer_crt_id": "d", "response_ts": AT, "created_at": AT},
                                 {"id": 13, "order_id": 1, "customer_crt_id": None, "response_ts": later[2], "created_at": AT}],
               outbound_request_logs=[{"id": 20, "source_id": "c", "created_at": later[3]}, {"id": 21, "source_id": None, "created_at": AT}],
               outbound_call_dispositions=[{"outbound_request_log_id": 20, "disposition_id": 30}] * 2 + [{"outbound_request_log_id": 20, "disposition_id": 31}],
               disposed_calls=[{"id": 30, "customerCRTId": "c", "created_at": later[4]}, {"id": 32, "customerCRTId": None, "created_at": AT}],
               abandoned_calls=[{"id": 30, "customerCRTId": "x", "created_at": later[5]}, {"id": 31, "customerCRTId": "C", "created_at": later[6]}],
               sf_case_cc_details=[{"id": 40, "crn": "CRN1", "created_at": later[7]}, {"id": 41, "crn": None, "created_at": AT}])
    rows = {(r.order_key, r.event, r.source_row): r.event_no for r in order_support_timeline(t).collect()}
    assert rows == {(1, "booked", 1): 1, (1, "pickup", 1): 2, (1, "response", 10): 3, (1, "response", 11): None, (1, "response", 13): 3,
                    (1, "callback_request", 20): 5, (1, "disposed_leg", 30): 6, (1, "abandoned_leg", 30): 7, (1, "abandoned_leg", 31): 8,
                    (1, "ticket", 40): 9, (2, "booked", 2): 1, (2, "pickup", 2): None, (2, "ticket", 40): 2}


def test_a_busy_order_is_spread_over_tasks(spark):
    rows = [{"id": i, "order_id": 1, "customer_crt_id": f"c{i}", "response_ts": AT + timedelta(minutes=i), "created_at": AT} for i in range(5000)]
    t = bundle(spark, spot_orders=[{"id": 1, "created_at": AT - timedelta(days=1)}], caller_responses=rows)
    numbers = {r.source_row: r.event_no for r in order_support_timeline(t).where("event = 'response'").collect()}
    assert numbers == {i: i + 2 for i in range(5000)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    path = DATA_ROOT / folder
    if not path.exists():
        pytest.skip("no such tables next to the scale folders")
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    assert assert_same_rows(jobs.order_support_timeline(spark, str(path)), con, ORDER_SUPPORT_TIMELINE_SQL)
