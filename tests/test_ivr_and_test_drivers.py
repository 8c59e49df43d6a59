import pytest

from callscope import jobs
from callscope.plans import ivr, test_drivers
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.keypress_steps, ivr.KEYPRESS_STEPS_SQL),
    (jobs.ivr_drop_detail, ivr.IVR_DROP_DETAIL_SQL),
    (jobs.ivr_drop_summary, ivr.IVR_DROP_SUMMARY_SQL),
    (jobs.test_driver_cohort, test_drivers.TEST_DRIVER_COHORT_SQL),
    (jobs.test_driver_calls_by_stage, test_drivers.TEST_DRIVER_CALLS_BY_STAGE_SQL),
    (jobs.test_driver_stage_totals, test_drivers.TEST_DRIVER_STAGE_TOTALS_SQL),
    (jobs.test_list_flag_mismatch, test_drivers.TEST_LIST_FLAG_MISMATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    rows = assert_same_rows(job(spark, sf_dir), duck, sql)
    assert rows, "expected a non-empty result"


def test_transit_sample_is_a_repeatable_subset_of_the_flow(spark, sf_dir, duck):
    sample = jobs.ivr_transit_sample(spark, sf_dir)
    first, second = spark_rows(sample), spark_rows(jobs.ivr_transit_sample(spark, sf_dir))
    assert first == second
    _, flow = duck_rows(duck, ivr._FLOW_SQL.format(word="transit") + " SELECT * FROM f")
    assert len(first) == min(100, len(flow))
    remaining = list(flow)
    for row in first:
        remaining.remove(row)
