import math
from datetime import date

import pytest

from callscope import jobs
from callscope.plans import outbound
from callscope.sources.tables import SupportTables
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (jobs.outbound_requests, outbound.OUTBOUND_REQUESTS_SQL),
    (jobs.outbound_call_legs, outbound.OUTBOUND_CALL_LEGS_SQL),
    (jobs.outbound_call_context, outbound.OUTBOUND_CALL_CONTEXT_SQL),
    (jobs.outbound_attempt_facts, outbound.OUTBOUND_ATTEMPT_FACTS_SQL),
    (jobs.outbound_funnel, outbound.OUTBOUND_FUNNEL_SQL),
    (jobs.outbound_turnaround, outbound.OUTBOUND_TURNAROUND_SQL),
    (jobs.outbound_connect_percentiles, outbound.OUTBOUND_CONNECT_PERCENTILES_SQL),
    (jobs.outbound_tat_by_city_daily, outbound.OUTBOUND_TAT_BY_CITY_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    rows = assert_same_rows(job(spark, sf_dir), duck, sql)
    assert rows, "expected a non-empty result"


def test_funnel_stages_never_grow(spark, sf_dir):
    for r in jobs.outbound_funnel(spark, sf_dir).collect():
        chain = [r.total_requests, r.unique_requests, r.unique_requests_dialed, r.unique_requests_attempted,
                 r.unique_requests_connected]
        present = [v for v in chain if v is not None]
        assert present == sorted(present, reverse=True)


def test_percentiles_never_decrease(spark, sf_dir):
    groups = {}
    for r in jobs.outbound_connect_percentiles(spark, sf_dir).collect():
        groups.setdefault(tuple(r[:10]), {})[r.percentile] = r.connected_attempts
    order = [name for _, name in outbound.PERCENTILE_LABELS]
    for values in groups.values():
        seq = [values[name] for name in order]
        assert seq == sorted(seq)


def test_approximate_percentiles_meet_rank_bounds(spark, sf_dir, duck):
    _, exact = duck_rows(duck, f"""
        WITH t AS ({outbound._turnaround_sql(outbound._facts_sql('1900-01-01', '2100-01-01'))})
        SELECT id, date, city, min(first_dialed_tat) FROM t GROUP BY 1, 2, 3
        HAVING min(first_dialed_tat) IS NOT NULL""")
    values = {}
    for _, day, city, v in exact:
        values.setdefault((day, city), []).append(v)
    out = jobs.approx_first_dial_tat_percentiles(spark, sf_dir).collect()
    assert len(out) == len(values)
    for r in out:
        vs = sorted(values[(r.date, r.city)])
        n = len(vs)
        assert r.requests == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x < v for x in vs) <= math.ceil((p + 0.01) * n)
            assert sum(x <= v for x in vs) >= math.floor((p - 0.01) * n)


def test_daily_load_replaces_its_dates(spark, sf_dir, duck, tmp_path):
    t = SupportTables(spark, sf_dir)
    target = str(tmp_path / "load")
    first = outbound.outbound_daily_load(t, target, date(2024, 3, 25), start=date(2024, 3, 1))
    assert_same_rows(first, duck, outbound.OUTBOUND_FUNNEL_SQL)
    counts = {name: spark.read.parquet(f"{target}/{name}").count()
              for name in (outbound.FUNNEL_TABLE, outbound.TURNAROUND_TABLE, outbound.PERCENTILE_TABLE)}
    outbound.outbound_daily_load(t, target, date(2024, 3, 25), start=date(2024, 3, 1))
    again = {name: spark.read.parquet(f"{target}/{name}").count() for name in counts}
    assert again == counts
    turnaround = spark.read.parquet(f"{target}/{outbound.TURNAROUND_TABLE}")
    assert_same_rows(turnaround.select(*outbound.turnaround_from_facts(
        outbound.outbound_attempt_facts(t, date(2024, 3, 1), date(2024, 3, 25))).columns), duck,
        outbound.OUTBOUND_TURNAROUND_SQL)
    assert outbound.next_start(spark, target, date(2024, 3, 1)) == date(2024, 3, 25)
    resumed = outbound.outbound_daily_load(t, target, date(2024, 3, 27))
    dates = {r.date for r in resumed.collect()}
    assert dates <= {date(2024, 3, 25), date(2024, 3, 26)}
    total = spark.read.parquet(f"{target}/{outbound.FUNNEL_TABLE}")
    assert total.where("date < '2024-03-25'").count() == counts[outbound.FUNNEL_TABLE]
