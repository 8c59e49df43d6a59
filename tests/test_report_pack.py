"""Reports are stored in reading order, with positions without gaps, empty ones too."""

import random

from callscope import jobs
from callscope.operators.windows import in_order
from callscope.plans.report_pack import ORDERED_REPORT_PACK_SQL, ordered_report_pack
from tests.compare import assert_same_rows


def test_positions_have_no_gaps_across_ranges(spark, tmp_path):
    rng = random.Random(1)
    words = [None, "", "a", "B", "é", "😀", "￿", "hot"]
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([*words, "hot", "hot"]), i) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all ranges apart
    try:
        out = in_order(spark.createDataFrame(rows, "k int, s string, v int").repartition(7), ["k", "s"], "position", str(tmp_path / "t"))
        assert out.columns == ["k", "s", "v", "position"]
        found = [tuple(r) for r in out.orderBy("position").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert [r[3] for r in found] == list(range(1, 3001)) and sorted(r[:3] for r in found if r[0] and r[1]) == sorted(r for r in rows if r[0] and r[1])
    keys = [(r[0] or 0, (r[1] is not None, r[1] or "")) for r in found]
    assert keys == sorted(keys)


def test_a_report_without_rows_is_an_empty_table(spark, tmp_path):
    some = spark.createDataFrame([("b", 1), ("a", 2)], "issue_v2 string, n int")
    pack = ordered_report_pack({"some": (some, ["issue_v2"]), "none": (some.limit(0), ["issue_v2"])}, str(tmp_path))
    assert sorted(map(tuple, pack.collect())) == [("some", 1, None, None, "a"), ("some", 2, None, None, "b")]
    empty = spark.read.parquet(str(tmp_path / "none"))
    assert empty.columns == ["issue_v2", "n", "position"] and empty.count() == 0


def test_weekly_pack(spark, sf_dir, duck):
    assert assert_same_rows(jobs.ordered_report_pack(spark, sf_dir), duck, ORDERED_REPORT_PACK_SQL)
