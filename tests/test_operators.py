"""Operators against brute-force versions on small made-up rows with NULLs,
repeated values and one hot group."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callscope.operators.aggregates import conditional_distinct_counts
from callscope.operators.windows import dense_rank_non_null, latest_per_key, skew_safe_rank


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    groups = ["hot"] * 8 + ["a", "b", None]
    return [(rng.choice(groups), rng.choice([None] + list(range(40))), rng.choice(["x", "y", None]))
            for _ in range(4000)]


@pytest.mark.parametrize("dense", [False, True])
def test_skew_safe_rank_equals_window_rank(spark, rows, dense):
    df = spark.createDataFrame(rows, "g string, v int, c string")
    fn = F.dense_rank() if dense else F.rank()
    expected = df.withColumn("r", fn.over(Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last())))
    got = skew_safe_rank(df, ["g"], "v", "r", dense=dense)
    assert Counter(map(tuple, got.select("g", "v", "c", "r").collect())) == Counter(map(tuple, expected.collect()))


def test_dense_rank_non_null_equals_window_dense_rank(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int, c string")
    with_value = df.where(F.col("v").isNotNull())
    expected = (with_value.withColumn("r", F.dense_rank().over(Window.partitionBy("g").orderBy("v")))
                .unionByName(df.where(F.col("v").isNull()).withColumn("r", F.lit(None).cast("int"))))
    got = dense_rank_non_null(df, ["g"], "v", "r")
    assert Counter(map(tuple, got.select("g", "v", "c", "r").collect())) == Counter(map(tuple, expected.collect()))


def test_conditional_distinct_counts_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int, c string")
    got = {r.g: (r.all, r.xs) for r in conditional_distinct_counts(
        df, ["g"], "v", {"all": None, "xs": F.col("c") == "x"}).collect()}
    expected = {}
    for g, v, c in rows:
        seen = expected.setdefault(g, (set(), set()))
        if v is not None:
            seen[0].add(v)
            if c == "x":
                seen[1].add(v)
    assert got == {g: (len(a), len(b)) for g, (a, b) in expected.items()}


def test_latest_per_key_keeps_ties(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int, c string")
    got = Counter(map(tuple, latest_per_key(df, "g", "v").collect()))
    top = {}
    for g, v, _ in rows:
        if g is not None and v is not None:
            top[g] = max(top.get(g, v), v)
    expected = Counter(r for r in rows if r[0] is not None and r[1] is not None and r[1] == top[r[0]])
    assert got == expected
