from datetime import date, datetime

from pyspark.sql import functions as F

from callscope import jobs
from callscope.plans import calls, identity, outbound, quality, sketches
from callscope.sources.tables import SupportTables
from tests.compare import assert_same_rows, duck_rows


def test_quarantine_rows_and_tables(spark, sf_dir, duck, tmp_path):
    t = SupportTables(spark, sf_dir)
    clean, held = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    rows = assert_same_rows(quality.call_leg_quarantine(t, clean, held), duck, quality.CALL_LEG_QUARANTINE_SQL)
    assert rows
    total = t.disposed_calls.count() + t.abandoned_calls.count()
    distinct_held = spark.read.parquet(held).select("leg_table", "id").distinct().count()
    assert spark.read.parquet(clean).count() + distinct_held == total


def test_reference_integrity(spark, sf_dir, duck):
    rows = assert_same_rows(jobs.reference_integrity_report(spark, sf_dir), duck,
                            quality.REFERENCE_INTEGRITY_REPORT_SQL)
    assert len(rows) == len(quality.REFERENCES)


def test_link_dedup_keeps_every_copy(spark, sf_dir, duck):
    out = jobs.disposition_link_dedup(spark, sf_dir)
    assert_same_rows(out, duck, quality.DISPOSITION_LINK_DEDUP_SQL)
    assert out.agg(F.sum("copies")).first()[0] == SupportTables(spark, sf_dir).outbound_call_dispositions.count()


def test_repeat_callback_mobiles(spark, sf_dir, duck):
    assert assert_same_rows(jobs.repeat_callback_mobiles(spark, sf_dir), duck, outbound.REPEAT_CALLBACK_MOBILES_SQL)


def test_append_with_load_time_appends_and_creates(spark, sf_dir, duck, tmp_path):
    t = SupportTables(spark, sf_dir)
    target = str(tmp_path / "daily_calls")
    first_time, second_time = datetime(2024, 3, 25, 9, 0), datetime(2024, 3, 26, 9, 0)
    once = calls.report_append_with_load_time(t, target, date(2024, 3, 25), first_time)
    report = calls.daily_call_counts(t, date(2024, 3, 25))
    assert once.count() == report.count()
    twice = calls.report_append_with_load_time(t, target, date(2024, 3, 25), second_time)
    got = sorted(tuple(r) for r in twice.collect())
    base = sorted(tuple(r) for r in report.collect())
    assert got == sorted([(*r, first_time) for r in base] + [(*r, second_time) for r in base])


def _within(estimate, exact, rel=0.05):
    if exact <= 100:
        return estimate == exact
    return abs(estimate - exact) <= rel * exact


def test_approx_conversations_within_bounds(spark, sf_dir, duck):
    _, exact = duck_rows(duck, """
        SELECT CAST(response_ts + INTERVAL 330 MINUTE AS DATE), caller_info['user_city'], count(DISTINCT customer_crt_id)
        FROM caller_responses WHERE customer_crt_id IS NOT NULL GROUP BY 1, 2""")
    truth = {(d, c): n for d, c, n in exact}
    out = jobs.approx_daily_distinct_conversations(spark, sf_dir).collect()
    assert len(out) == len(truth)
    for r in out:
        assert _within(r.approx_conversations, truth[(r.local_date, r.city)])


def test_approx_phones_within_bounds(spark, sf_dir, duck):
    _, exact = duck_rows(duck, """
        WITH l AS (SELECT phone, created_at, campaign_id FROM disposed_calls
                   UNION ALL SELECT phone, created_at, campaign_id FROM abandoned_calls)
        SELECT CAST(created_at + INTERVAL 330 MINUTE AS DATE), campaign_id, count(DISTINCT right(phone, 10)), count(*)
        FROM l WHERE phone IS NOT NULL GROUP BY 1, 2""")
    truth = {(d, c): (n, legs) for d, c, n, legs in exact}
    out = jobs.approx_distinct_phones_daily(spark, sf_dir).collect()
    assert len(out) == len(truth)
    for r in out:
        n, legs = truth[(r.local_date, r.campaign_id)]
        assert r.exact_legs == legs
        assert _within(r.approx_phones, n)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for member, key in pairs:
        find(member)
        by_key.setdefault(key, []).append(member)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in parent:
        groups.setdefault(find(m), []).append(m)
    return {m: (min(ms), len(ms)) for ms in groups.values() for m in ms}


def test_identity_clusters_match_union_find(spark, sf_dir):
    t = SupportTables(spark, sf_dir)
    pairs = [(r.member, r.key) for r in identity.contact_memberships(t).collect()]
    expected = _union_find(pairs)
    got = {r.customer_crt_id: (r.cluster_id, r.cluster_size) for r in jobs.contact_identity_clusters(spark, sf_dir).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_components_link_through_chains(spark):
    # A chain a-b-c-d through three keys, a separate pair, and a lone member.
    rows = [("d", "k3"), ("c", "k3"), ("c", "k2"), ("b", "k2"), ("b", "k1"), ("a", "k1"),
            ("x", "k9"), ("y", "k9"), ("z", "k7"), (None, "k1"), ("q", None)]
    df = spark.createDataFrame(rows, "member string, key string")
    from callscope.operators.graph import connected_components
    got = {r.member: r.component for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "z"}
