"""Loads that fail or run again, and results that must not depend on settings."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from callscope.functions.text import rounded_ratio
from callscope.functions.timeframes import epoch_micros, epoch_seconds_rounded
from callscope.operators.graph import connected_components
from callscope.operators.windows import dense_rank_non_null, skew_safe_rank
from callscope.plans import models, outbound, test_drivers
from callscope.schemas import SCHEMAS
from callscope.sources.load_log import LoadLog
from callscope.sources.tables import SupportTables

TABLES = (outbound.FUNNEL_TABLE, outbound.TURNAROUND_TABLE, outbound.PERCENTILE_TABLE)


def dates(spark, root):
    return {name: {r.date for r in spark.read.parquet(f"{root}/{name}").select("date").distinct().collect()} for name in TABLES}


def test_a_failed_load_is_done_again_in_full(spark, sf_dir, tmp_path, monkeypatch):
    t, whole, root = SupportTables(spark, sf_dir), str(tmp_path / "whole"), str(tmp_path / "broken")
    outbound.outbound_daily_load(t, whole, date(2024, 3, 4))
    outbound.outbound_daily_load(t, root, date(2024, 3, 3))
    replace = outbound._replace_dates
    for failing in TABLES:
        def broken(df, path, start, as_of, failing=failing):
            if path.endswith(failing):
                raise OSError("the store is full")
            return replace(df, path, start, as_of)

        monkeypatch.setattr(outbound, "_replace_dates", broken)
        with pytest.raises(OSError):
            outbound.outbound_daily_load(t, root, date(2024, 3, 4))
        monkeypatch.undo()
        assert outbound.next_start(spark, root, date(2024, 3, 1)) == date(2024, 3, 3)
    outbound.outbound_daily_load(t, root, date(2024, 3, 4))
    assert dates(spark, root) == dates(spark, whole)


def test_dates_of_a_failed_load_are_found_after_later_loads(spark, sf_dir, tmp_path, monkeypatch):
    t, whole, root = SupportTables(spark, sf_dir), str(tmp_path / "whole"), str(tmp_path / "broken")
    outbound.outbound_daily_load(t, root, date(2024, 3, 4))
    replace = outbound._replace_dates

    def broken(df, path, start, as_of):
        if path.endswith(outbound.TURNAROUND_TABLE):
            raise OSError("the store is full")
        return replace(df, path, start, as_of)

    monkeypatch.setattr(outbound, "_replace_dates", broken)
    with pytest.raises(OSError):
        outbound.outbound_daily_load(t, root, date(2024, 3, 9))
    monkeypatch.undo()
    outbound.outbound_daily_load(t, root, date(2024, 3, 3), start=date(2024, 3, 1))
    outbound.outbound_daily_load(t, root, date(2024, 3, 10), start=date(2024, 3, 8))
    assert outbound.next_start(spark, root, date(2024, 3, 1)) == date(2024, 3, 4)
    outbound.outbound_daily_load(t, root, date(2024, 3, 11))
    outbound.outbound_daily_load(t, whole, date(2024, 3, 11))
    assert dates(spark, root) == dates(spark, whole)
    assert outbound.outbound_daily_load(t, root, date(2024, 3, 11)).count() == 0


def test_load_log_agrees_with_a_log_of_single_days(spark, tmp_path, monkeypatch):
    rng, default, day = random.Random(2), date(2024, 3, 1), timedelta(days=1)
    for _ in range(300):
        events, begun, finished = [], set(), set()
        for n in range(rng.randrange(12)):
            start = default + rng.randrange(20) * day
            until, done = start + rng.randrange(1, 8) * day, rng.random() < 0.5
            days = {start + i * day for i in range((until - start).days)}
            events.append((n, start, until, done))
            begun = begun - days if done else begun | days
            finished |= {until - day} if done else set()
        log = LoadLog(spark, str(tmp_path / "log"))
        monkeypatch.setattr(log, "_events", lambda events=events: events)
        assert log.next_start(default) == (min(begun) if begun else max(finished) + day if finished else default)


def test_a_rerun_empties_dates_that_lost_their_rows_and_an_empty_window_works(spark, sf_dir, tmp_path):
    t, root = SupportTables(spark, sf_dir), str(tmp_path)
    assert outbound.outbound_daily_load(t, root, date(2023, 1, 5), start=date(2023, 1, 1)).count() == 0
    start, as_of = date(2024, 3, 1), date(2024, 3, 7)
    outbound.outbound_daily_load(t, root, as_of, start=start)
    names = ("outbound_call_dispositions", "disposed_calls", "abandoned_calls", "caller_responses", "spot_orders", "drivers")
    fewer = SupportTables.from_frames(spark, {
        **{name: t.table(name) for name in names},
        "outbound_request_logs": t.outbound_request_logs.where("created_at < timestamp_ntz'2024-03-02 00:00:00'")})
    again = outbound.outbound_daily_load(fewer, root, as_of, start=start)
    assert sorted(map(str, again.collect())) == sorted(map(str, outbound.outbound_funnel(fewer, start, as_of).collect()))
    assert all(max(found) <= date(2024, 3, 2) for found in dates(spark, root).values())


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_with_hot_keys(spark, reuse):
    rng = random.Random(6)
    rows = [(rng.choice([1, 2, 3, None, rng.randrange(9999)]), rng.randrange(200_000), None) for _ in range(15_000)]
    df = spark.createDataFrame(rows, "k int, v long, t timestamp_ntz").withColumn(
        "t", F.timestamp_add("MINUTE", F.col("v").cast("int"), F.lit("2024-01-01").cast("timestamp_ntz")))
    df = df.withColumn("s", F.when(F.col("v") % 7 > 0, F.lpad(F.col("v").cast("string"), 9, "0")))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        for value in ("v", "t", "s"):
            order = f"over (partition by k order by {value} nulls last)"
            expected = df.withColumn("r", F.expr(f"rank() {order}")).withColumn(
                "d", F.expr(f"if({value} is null, null, dense_rank() {order})"))
            actual = dense_rank_non_null(skew_safe_rank(df, ["k"], value, "r"), ["k"], value, "d")
            assert actual.select(expected.columns).exceptAll(expected).isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_ratios_are_rounded_once(spark):
    cases = [(1, 20_001, 100, "0.00"), (1, 20_000, 100, "0.01"), (1, 8, 1, "0.13"), (1, 3, 100, "33.33"), (0, 5, 1, "0.00"), (7, 2, 1, "3.50")]
    for num, den, scale, expected in cases:
        df = spark.createDataFrame([(num, den)], "n long, d long")
        assert str(df.select(rounded_ratio("n", "d", scale)).first()[0]) == expected
    assert spark.createDataFrame([(1, 0)], "n long, d long").select(rounded_ratio("n", "d")).first()[0] is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_epochs_ignore_the_session_zone(spark, zone):
    times = [datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 30, 0, 500_000), datetime(1969, 12, 31, 23, 59, 59, 250_000)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(x,) for x in times], "t timestamp_ntz")
        got = [tuple(r) for r in df.select(epoch_micros("t"), epoch_seconds_rounded("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    micros = [(x - datetime(1970, 1, 1)) // timedelta(microseconds=1) for x in times]
    assert [m for m, _ in got] == micros and got[0][1] == micros[0] // 10**6 and got[1][1] == micros[1] // 10**6 + 1


def test_attributes_as_json_text_give_the_same_report(spark, sf_dir):
    t = SupportTables(spark, sf_dir)
    texts = SupportTables.from_frames(spark, {name: t.table(name) for name in SCHEMAS if name != "caller_responses"} | {
        "caller_responses": t.caller_responses.withColumn("caller_info", F.to_json("caller_info"))})
    run = lambda tables: sorted(map(str, outbound.outbound_call_context(tables, date(2024, 3, 1), date(2024, 3, 9)).collect()))
    assert run(texts) == run(t) != []


def test_equal_responses_and_legs_of_a_conversation_give_one_context_row(spark):
    when = datetime(2024, 3, 2)
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    rows = lambda name, own, n: spark.createDataFrame(
        [tuple((own | {"id": i, "created_at": when}).get(f) for f in SCHEMAS[name].names) for i in range(n)], SCHEMAS[name])
    t = SupportTables.from_frames(spark, empty | {
        "outbound_request_logs": rows("outbound_request_logs", {"source_id": "c"}, 1),
        "caller_responses": rows("caller_responses", {"customer_crt_id": "c", "caller_type": 1, "ivr": "x"}, 1000),
        "abandoned_calls": rows("abandoned_calls", {"customerCRTId": "c", "dtmf_inputs": "1,2"}, 1000)})
    assert outbound.outbound_call_context(t, None, None).count() == 1


def test_comments_in_any_script_are_read(spark):
    # Made-up ticket details: only the comment, one Devanagari word, tells escalations apart.
    rows = [(i, i, datetime(2024, 1, 1) + timedelta(hours=i), {"Action_Comments__c": "वापसी अ" if i % 3 == 0 else "समय ब"},
             "transit", "Late", "Escalate To Ops" if i % 3 == 0 else "Called", "Customer", "North", None) for i in range(300)]
    t = SupportTables.from_frames(spark, {"sf_case_cc_details": spark.createDataFrame(rows, SCHEMAS["sf_case_cc_details"])})
    assert all(r.escalated == r.predicted_escalated for r in models.escalation_classifier(t, holdout_days=3).collect())


def test_forecast_has_every_city_and_day_and_uses_old_history(spark):
    daily = [("a", date(2024, 1, 1) + timedelta(days=i), 10) for i in range(100)] + [("old", date(2024, 1, 1), 50), (None, date(2024, 1, 2), 1)]
    history = spark.createDataFrame(daily, "city string, local_date date, conversations long")
    rows = models.call_volume_forecast(None, 14, history=history).collect()
    assert len(rows) == 3 * 14 and all(r.forecast_conversations == pytest.approx(10) for r in rows if r.city == "a")
    assert sum(r.forecast_conversations > 0 for r in rows if r.city == "old") == 2


def test_long_chains_and_lone_members_settle(spark):
    chain = [(i, f"k{i}") for i in range(150)] + [(i + 1, f"k{i}") for i in range(149)] + [(9000, "x"), (9001, "x"), (9002, "own")]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "member long, key string")).collect()))
    assert {found[i] for i in range(150)} == {0} and (found[9000], found[9001], found[9002]) == (9000, 9000, 9002)


def test_stage_totals_of_one_region_and_vehicle(spark, sf_dir):
    t = SupportTables(spark, sf_dir)
    split = test_drivers.test_driver_calls_by_stage(t).collect()
    region, vehicle = next((r[0], r[1]) for r in split if r[0] is not None and r[1] is not None)
    assert sum(r.total_calls for r in test_drivers.test_driver_stage_totals(t, region=region, vehicle=vehicle).collect()) == sum(
        r.total_calls for r in split if (r[0], r[1]) == (region, vehicle))
