import pytest

from callscope import jobs
from callscope.plans import orders
from tests.compare import assert_same_rows

CASES = [
    (jobs.daily_order_counts, orders.DAILY_ORDER_COUNTS_SQL),
    (jobs.daily_region_order_counts, orders.DAILY_REGION_ORDER_COUNTS_SQL),
    (jobs.vehicle_order_counts, orders.VEHICLE_ORDER_COUNTS_SQL),
    (jobs.driverless_orders, orders.DRIVERLESS_ORDERS_SQL),
    (jobs.order_outcome_labels, orders.ORDER_OUTCOME_LABELS_SQL),
    (jobs.non_two_wheeler_customers, orders.NON_TWO_WHEELER_CUSTOMERS_SQL),
    (jobs.weekly_contact_rate, orders.WEEKLY_CONTACT_RATE_SQL),
    (jobs.weekly_contact_rate_excl_test, orders.WEEKLY_CONTACT_RATE_EXCL_TEST_SQL),
    (jobs.weekly_contact_rate_by_region, orders.WEEKLY_CONTACT_RATE_BY_REGION_SQL),
    (jobs.calls_per_cancelled_order, orders.CALLS_PER_CANCELLED_ORDER_SQL),
    (jobs.cancelled_order_call_rate_by_region, orders.CANCELLED_ORDER_CALL_RATE_BY_REGION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    rows = assert_same_rows(job(spark, sf_dir), duck, sql)
    assert rows, "expected a non-empty result"
