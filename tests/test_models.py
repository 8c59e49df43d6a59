from datetime import timedelta

from pyspark.sql import functions as F

from callscope import jobs
from callscope.plans import models
from callscope.sources.tables import SupportTables


def test_escalation_classifier_on_held_out_details(spark, sf_dir):
    scored = jobs.escalation_classifier(spark, sf_dir)
    rows = scored.collect()
    assert rows
    assert all(0.0 <= r.escalation_probability <= 1.0 for r in rows)
    accuracy = sum(r.escalated == r.predicted_escalated for r in rows) / len(rows)
    share = sum(r.escalated for r in rows) / len(rows)
    assert accuracy >= max(share, 1 - share) - 0.03
    mean_p = sum(r.escalation_probability for r in rows) / len(rows)
    assert abs(mean_p - share) < 0.08


def test_escalation_classifier_learns_a_planted_signal(spark):
    # Made-up ticket details: comments that say "refund" are escalated, others not.
    from callscope.schemas import SCHEMAS
    from datetime import datetime
    rows = []
    for i in range(400):
        hot = i % 3 == 0
        rows.append((i, i, datetime(2024, 1, 1) + timedelta(hours=i),
                     {"Action_Comments__c": "customer wants refund now" if hot else "asked about eta"},
                     "transit", "Late delivery", "Escalate To Ops" if hot else "Called back",
                     "Customer", "North", None))
    details = spark.createDataFrame(rows, SCHEMAS["sf_case_cc_details"])
    t = SupportTables.from_frames(spark, {"sf_case_cc_details": details})
    out = models.escalation_classifier(t, holdout_days=4).collect()
    assert out
    assert all(r.escalated == r.predicted_escalated for r in out)


def test_forecast_tracks_held_out_days(spark, sf_dir):
    t = SupportTables(spark, sf_dir)
    daily = models.daily_city_conversations(t)
    last = daily.select(F.max("local_date")).scalar()
    cut = daily.select(F.date_sub(last, 14)).first()[0]
    history = daily.where(F.col("local_date") <= F.lit(cut))
    forecast = models.call_volume_forecast(t, 14, 4, history=history)
    actual = daily.where(F.col("local_date") > F.lit(cut)).withColumnRenamed("local_date", "forecast_date")
    joined = forecast.join(actual, ["city", "forecast_date"], "left").fillna(0, subset=["conversations"]).collect()
    assert joined
    assert all(r.lower <= r.forecast_conversations <= r.upper for r in joined)
    error = sum(abs(r.forecast_conversations - r.conversations) for r in joined)
    total = sum(r.conversations for r in joined)
    assert error <= total
    days = {r.forecast_date for r in forecast.collect()}
    assert days == {cut + timedelta(days=i) for i in range(1, 15)}


def test_connect_model_is_calibrated(spark, sf_dir):
    out = jobs.callback_connect_model(spark, sf_dir).collect()
    assert out
    dials = sum(r.dials for r in out)
    observed = sum(r.observed_connect_rate * r.dials for r in out) / dials
    predicted = sum(r.connect_probability * r.dials for r in out) / dials
    assert abs(observed - predicted) < 0.1
