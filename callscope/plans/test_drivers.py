"""Test driver accounts: the cohort, their calls per stage, and list reconciliation.

A test driver is flagged on the driver record, listed in a pasted ID table, or both.
The two sources disagree, so each report states which one it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.joins import key_set
from callscope.operators.rules import queue_stage_coarse, queue_stage_fine
from callscope.plans.calls import FINE_STAGE_SQL_EXPR, resolve_region_vehicle
from callscope.sources.tables import SupportTables


def test_driver_cohort(t: SupportTables) -> DataFrame:
    """Drivers flagged as test accounts or present in the test list."""
    listed = key_set(t.test_driver_ids, "id", "__listed").withColumn("listed", F.lit(True))
    d = t.drivers.join(listed, F.col("id") == F.col("__listed"), "left")
    flagged = F.coalesce(F.col("is_test"), F.lit(False))
    listed_flag = F.coalesce(F.col("listed"), F.lit(False))
    return d.where(flagged | listed_flag).select(
        "id", "vehicle_id", "geo_region_id", flagged.alias("flagged"), listed_flag.alias("listed"))


TEST_DRIVER_COHORT_SQL = """
SELECT id, vehicle_id, geo_region_id, coalesce(is_test, FALSE) AS flagged,
       id IN (SELECT id FROM test_driver_ids) AS listed
FROM drivers
WHERE coalesce(is_test, FALSE) OR id IN (SELECT id FROM test_driver_ids)
"""


def _test_driver_calls(t: SupportTables, unknown_label: str) -> DataFrame:
    cohort = test_driver_cohort(t).select(F.col("id").alias("__cohort"))
    calls = (t.caller_responses.join(cohort, F.col("driver_id") == F.col("__cohort"), "left_semi")
             .select("id", "driver_id", "order_id",
                     queue_stage_fine("queue_name", "ivr", "caller_info", unknown_label).alias("vicinity")))
    return resolve_region_vehicle(calls, t.spot_orders, t.drivers)


def test_driver_calls_by_stage(t: SupportTables, unknown_label: str = "unknown_vicinity") -> DataFrame:
    """Calls of test driver accounts per resolved region, vehicle and fine stage."""
    calls = _test_driver_calls(t, unknown_label)
    return calls.groupBy("geo_region_id", "vehicle_id", "vicinity").agg(
        F.count_distinct("id").alias("total_calls"))


_TEST_CALLS_SQL = f"""
WITH cohort AS (
  SELECT id FROM drivers WHERE coalesce(is_test, FALSE) OR id IN (SELECT id FROM test_driver_ids)),
c AS (
  SELECT c.id,
         CASE WHEN o.id IS NOT NULL THEN o.geo_region_id ELSE d.geo_region_id END AS geo_region_id,
         CASE WHEN o.id IS NOT NULL THEN o.vehicle_id ELSE d.vehicle_id END AS vehicle_id,
         {FINE_STAGE_SQL_EXPR} AS vicinity
  FROM caller_responses c
  LEFT JOIN spot_orders o ON c.order_id = o.id
  LEFT JOIN drivers d ON c.driver_id = d.id
  WHERE c.driver_id IN (SELECT id FROM cohort))"""

TEST_DRIVER_CALLS_BY_STAGE_SQL = _TEST_CALLS_SQL + """
SELECT geo_region_id, vehicle_id, vicinity, count(DISTINCT id) AS total_calls FROM c GROUP BY 1, 2, 3
"""


def test_driver_stage_totals(t: SupportTables, region: int | None = None, vehicle: int | None = None,
                             unknown_label: str = "unknown_vicinity") -> DataFrame:
    """Test driver calls per fine stage, optionally for one resolved region and vehicle."""
    calls = _test_driver_calls(t, unknown_label)
    if region is not None:
        calls = calls.where(F.col("geo_region_id") == F.lit(region))
    if vehicle is not None:
        calls = calls.where(F.col("vehicle_id") == F.lit(vehicle))
    return calls.groupBy("vicinity").agg(F.count_distinct("id").alias("total_calls"))


TEST_DRIVER_STAGE_TOTALS_SQL = _TEST_CALLS_SQL + """
SELECT vicinity, count(DISTINCT id) AS total_calls FROM c GROUP BY 1
"""


def test_driver_ivr_split(t: SupportTables) -> DataFrame:
    """Per region and vehicle of any order of each flagged test driver, and coarse
    stage: calls in total, through an IVR and without one.

    A call counts under every (region, vehicle) its driver served.  Calls are counted
    per driver and stage first and only those counts meet the driver's distinct
    (region, vehicle) pairs, so the calls-by-pairs product is never built.  Call ids
    are unique and belong to one driver, so the sums are the distinct counts.
    """
    drivers = t.drivers.where(F.col("is_test") == F.lit(True)).select(F.col("id").alias("driver"))
    served = (t.spot_orders.join(drivers, F.col("driver_id") == F.col("driver"), "left_semi").select(F.col("driver_id").alias("__sd"), F.col("geo_region_id").alias("geo_id"),
                                   F.col("vehicle_id").alias("veh_id")).distinct())
    pairs = drivers.join(served, F.col("driver") == F.col("__sd"), "left").drop("__sd")
    ivr = F.col("ivr")
    calls = (t.caller_responses.join(drivers, F.col("driver_id") == F.col("driver"), "left_semi")
             .groupBy(F.col("driver_id").alias("__cd"), queue_stage_coarse("queue_name").alias("vicinity_state"))
             .agg(F.count("id").alias("n"), F.count(F.when(ivr != "none", F.col("id"))).alias("n_ivr"),
                  F.count(F.when(ivr == "none", F.col("id"))).alias("n_non_ivr")))
    rows = (pairs.join(calls, F.col("driver") == F.col("__cd"), "left")
            .withColumn("vicinity_state", F.coalesce(F.col("vicinity_state"), F.lit("other_vicinity"))))
    return rows.groupBy("geo_id", "veh_id", "vicinity_state").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_calls"),
        F.coalesce(F.sum("n_ivr"), F.lit(0)).cast("long").alias("total_ivr_calls"),
        F.coalesce(F.sum("n_non_ivr"), F.lit(0)).cast("long").alias("total_non_ivr_calls"))


def test_list_flag_mismatch(t: SupportTables) -> DataFrame:
    """Driver ids on which the test list and the test flag disagree, with the number
    of times each is listed."""
    listed = t.test_driver_ids.groupBy(F.col("id").alias("__lid")).agg(F.count(F.lit(1)).alias("times_listed"))
    drivers = t.drivers.select(F.col("id").alias("__did"), F.coalesce(F.col("is_test"), F.lit(False)).alias("flag"))
    from_list = (listed.join(drivers, F.col("__lid") == F.col("__did"), "left")
                 .where(F.col("__did").isNull() | ~F.col("flag"))
                 .select(F.col("__lid").alias("id"),
                         F.when(F.col("__did").isNull(), "listed_unknown_driver")
                         .otherwise("listed_not_flagged").alias("mismatch"), "times_listed"))
    unlisted = (drivers.where(F.col("flag")).join(listed, F.col("__did") == F.col("__lid"), "left_anti")
                .select(F.col("__did").alias("id"), F.lit("flagged_not_listed").alias("mismatch"),
                        F.lit(0).cast("long").alias("times_listed")))
    return from_list.unionByName(unlisted)


TEST_LIST_FLAG_MISMATCH_SQL = """
WITH l AS (SELECT id, count(*) AS times_listed FROM test_driver_ids GROUP BY id)
SELECT l.id, CASE WHEN d.id IS NULL THEN 'listed_unknown_driver' ELSE 'listed_not_flagged' END AS mismatch,
       l.times_listed
FROM l LEFT JOIN drivers d ON d.id = l.id
WHERE d.id IS NULL OR NOT coalesce(d.is_test, FALSE)
UNION ALL
SELECT d.id, 'flagged_not_listed', CAST(0 AS BIGINT) FROM drivers d
WHERE d.is_test AND d.id NOT IN (SELECT id FROM test_driver_ids)
"""
