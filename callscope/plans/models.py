"""Predictive jobs on Spark MLlib: ticket issues and escalation, call volume, call-back connects.

Every model trains and scores on Spark: features are built with MLlib
transformers (hashing for free text, so no vocabulary is collected), and
logistic regression fits with distributed tree aggregation.  Models are evaluated
on a time split: train on the earlier part of the history, score the later part.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import map_value, split_tokens
from callscope.functions.timeframes import local_date
from callscope.operators.rules import is_escalated
from callscope.plans.outbound import outbound_attempt_facts
from callscope.plans.tickets import COMMENT_KEY, comment_words
from callscope.session import fresh_scratch_path, materialize
from callscope.sources.tables import SupportTables


def _categorical(columns: list[str]) -> tuple[list, list[str]]:
    indexes, vectors = [f"{c}__i" for c in columns], [f"{c}__v" for c in columns]
    return [StringIndexer(inputCols=[f"{c}__s" for c in columns], outputCols=indexes, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexes, outputCols=vectors, handleInvalid="keep")], vectors


def _as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    for c in columns:
        text = F.col(c).cast("string")
        df = df.withColumn(f"{c}__s", F.when(text.isNull() | (F.trim(text) == ""), F.lit("(none)")).otherwise(text))
    return df


def _time_split(df: DataFrame, ts: str, holdout_days: int) -> tuple[DataFrame, DataFrame]:
    cutoff = df.select(F.max(ts)).scalar()
    boundary = F.timestamp_add("DAY", F.lit(-holdout_days), cutoff)
    return df.where(F.col(ts) < boundary), df.where(F.col(ts) >= boundary)


# Issues of untagged ticket details --------------------------------------------------------
HELD_OUT = 10  # one tagged detail in so many measures quality instead of being learnt from


def issue_learning_rows(t: SupportTables) -> DataFrame:
    """Per ticket detail: its distinct issues, what is known about it as words, and whether
    it is held out."""
    d = t.sf_case_cc_details
    known = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), F.lower(F.trim(c))))
             for c in ("order_stage_v2", "raised_by", "geo_region_name", "actions_taken_v2")]
    comment = F.coalesce(comment_words(map_value("extra_data", COMMENT_KEY)), F.array().cast("array<string>"))
    issues = F.array_distinct(F.filter(F.transform(F.split("issue_v2", ";"), lambda i: F.regexp_replace(i, r"^\s+|\s+$", "")), lambda i: i != ""))
    return d.select("id", F.coalesce(issues, F.array().cast("array<string>")).alias("issues"),
                    F.concat(F.array_compact(F.array(*known)), comment).alias("words"),
                    (F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0).alias("held_out"))


def _name_issues(rows: DataFrame, train: DataFrame, features: int) -> DataFrame:
    """``rows`` with the likeliest issue (``named``) and the model's probability of it.

    A detail with several issues is an example of each.  The model keeps one number per
    issue and hashed word, whatever the number of details.
    """
    labels = StringIndexer(inputCol="issue", outputCol="label", stringOrderType="frequencyDesc")
    model = Pipeline(stages=[HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True), labels,
                             NaiveBayes()]).fit(train.select("words", F.explode("issues").alias("issue")))
    hashing, indexed, bayes = model.stages
    scored = bayes.transform(hashing.transform(rows))
    return (IndexToString(inputCol="prediction", outputCol="named", labels=indexed.labels).transform(scored)
            .withColumn("likely", F.array_max(vector_to_array("probability"))).drop("features", "rawPrediction", "probability", "prediction"))


def untagged_ticket_issues(t: SupportTables, quality: str, features: int = 1 << 13) -> DataFrame:
    """A likely issue for every ticket detail saved without one, and the chance that it applies.

    Learns from tagged details how often each issue comes with the words of a comment and
    with a stage, action, raiser and region.  The chance is the share of held-out details
    named with about the same certainty whose own issues include the named one.  Where the
    model isn't clearly better on these than naming the commonest issue every time, that
    issue is named instead.  Writes the shares of both to the path ``quality``.  Without
    tagged details issue and confidence are NULL.
    """
    rows = issue_learning_rows(t)
    tagged = rows.where(F.size("issues") > 0)
    counts = tagged.select(F.explode("issues").alias("issue")).groupBy("issue").agg(F.count(F.lit(1)).alias("n"))
    top, all_tagged = counts.orderBy(F.desc("n"), "issue").first(), tagged.count()
    untagged = rows.where(F.size("issues") == 0)
    common, share = (top.issue, top.n / all_tagged) if top else (None, None)
    named = untagged.select(F.col("id").alias("detail_id"), F.lit(common).cast("string").alias("issue"),
                            F.lit(share).cast("double").alias("confidence"))

    train, level = tagged.where(~F.col("held_out")), F.floor(F.col("likely") * 10)
    results = []
    if not train.isEmpty():
        scored = _name_issues(rows, train, features)
        right, usual = F.array_contains("issues", F.col("named")).cast("int"), F.array_contains("issues", F.lit(common)).cast("int")
        results = (scored.where(F.col("held_out") & (F.size("issues") > 0)).groupBy(level.alias("level")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(right).alias("right"), F.sum(usual).alias("usual"),
            F.sum(F.abs(right - usual)).alias("differ")).collect())  # at most 11 rows
    n, right, usual, differ = (sum(r[c] for r in results) for c in ("n", "right", "usual", "differ"))
    better = right - usual > 2 * differ**0.5
    measured = [(n, right / n if n else None, usual / n if n else None, better)]
    materialize(t.spark.createDataFrame(measured, "held_out long, model_accuracy double, commonest_accuracy double, model_used boolean"), quality)
    if not better:
        return named
    chance = F.lit(right / n)
    for r in results:  # a level with few details leans on the overall share
        chance = F.when(level == r.level, F.lit((r.right + 5 * right / n) / (r.n + 5))).otherwise(chance)
    return scored.where(F.size("issues") == 0).select(F.col("id").alias("detail_id"), F.col("named").alias("issue"), chance.alias("confidence"))


# Ticket escalation ------------------------------------------------------------------------
ESCALATION_CATEGORIES = ["order_stage_v2", "raised_by", "geo_region_name"]


def escalation_training_rows(t: SupportTables) -> DataFrame:
    """Ticket details with their escalation label and the model inputs."""
    d = t.sf_case_cc_details
    return _as_text(d.select(
        "id", "created_at", *ESCALATION_CATEGORIES,
        F.coalesce(map_value("extra_data", COMMENT_KEY), F.lit("")).alias("comment"),
        F.coalesce(split_tokens("issue_v2"), F.array().cast("array<string>")).alias("issues"),
        is_escalated("actions_taken_v2").cast("double").alias("label")), ESCALATION_CATEGORIES)


def escalation_pipeline(features: int = 1 << 12, reg: float = 0.3) -> Pipeline:
    cat_stages, cat_vectors = _categorical(ESCALATION_CATEGORIES)
    return Pipeline(stages=[
        RegexTokenizer(inputCol="comment", outputCol="comment_words", pattern=r"[^\p{L}\p{M}\p{N}]+", minTokenLength=1),
        HashingTF(inputCol="comment_words", outputCol="comment_tf", numFeatures=features),
        HashingTF(inputCol="issues", outputCol="issue_tf", numFeatures=1 << 12),
        *cat_stages,
        VectorAssembler(inputCols=["comment_tf", "issue_tf", *cat_vectors], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg),
    ])


def escalation_classifier(t: SupportTables, holdout_days: int = 14) -> DataFrame:
    """Escalation probability of each ticket detail of the last ``holdout_days`` days,
    from a model trained on the details before them; with the actual outcome."""
    rows = escalation_training_rows(t)
    train, score = _time_split(rows, "created_at", holdout_days)
    model = escalation_pipeline().fit(train)
    scored = model.transform(score)
    return scored.select("id", "created_at", (F.col("label") == 1).alias("escalated"),
                         vector_to_array("probability")[1].alias("escalation_probability"),
                         (F.col("prediction") == 1).alias("predicted_escalated"))


def daily_city_conversations(t: SupportTables) -> DataFrame:
    """Distinct conversations per local response day and city."""
    r = t.caller_responses.where(F.col("customer_crt_id").isNotNull())
    return (r.groupBy(map_value("caller_info", "user_city").alias("city"),
                      local_date("response_ts").alias("local_date"))
            .agg(F.count_distinct("customer_crt_id").alias("conversations")))


def call_volume_forecast(t: SupportTables, horizon_days: int = 14, half_life_weeks: int = 4,
                         history: DataFrame | None = None) -> DataFrame:
    """Daily conversations per city for the ``horizon_days`` after the last day of
    history: the weighted average of the same weekday over the whole history (days
    with no calls count as 0), in which a week counts half as much as the one
    ``half_life_weeks`` after it, with the weighted spread as a band."""
    daily = (daily_city_conversations(t) if history is None else history).where(F.col("local_date").isNotNull())
    span = daily.agg(F.min("local_date").alias("first"), F.max("local_date").alias("last"))
    weight = F.pow(F.lit(0.5), F.datediff("last", "day") / F.lit(7.0 * half_life_weeks))
    days = span.select("last", F.explode(F.sequence("first", "last")).alias("day")).select("day", weight.alias("w"))
    weekdays = days.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("w").alias("total"))
    calls = (daily.join(days, F.col("local_date") == F.col("day")).groupBy("city", F.weekday("day").alias("weekday"))
             .agg(F.sum(F.col("w") * F.col("conversations")).alias("sum"),
                  F.sum(F.col("w") * F.col("conversations") * F.col("conversations")).alias("squares")))
    horizon = (span.select(F.explode(F.expr(f"sequence(date_add(last, 1), date_add(last, {horizon_days}))")).alias("forecast_date"))
               .withColumn("weekday", F.weekday("forecast_date")).join(weekdays, "weekday", "left"))
    cities = daily.select("city").distinct().withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    rows = (cities.join(horizon, "weekday").alias("h")
            .join(calls.alias("c"), F.col("h.city").eqNullSafe(F.col("c.city")) & (F.col("h.weekday") == F.col("c.weekday")), "left"))
    mean = F.coalesce(F.col("sum") / F.col("total"), F.lit(0.0))
    spread = F.sqrt(F.greatest(F.coalesce(F.col("squares") / F.col("total"), F.lit(0.0)) - mean * mean, F.lit(0.0)))
    return rows.select("h.city", "forecast_date", mean.alias("forecast_conversations"),
                       F.greatest(mean - spread, F.lit(0.0)).alias("lower"), (mean + spread).alias("upper"))


CONNECT_FEATURES = ["hour", "city", "vicinity", "vehicle_name", "call_rank"]


def connect_training_rows(t: SupportTables) -> DataFrame:
    """One row per dial of a request (fan-out from context rows removed), labelled
    with whether it connected."""
    facts = outbound_attempt_facts(t, None, None).where(F.col("call_rank").isNotNull())
    dials = facts.select("id", "disposed_call_id", "dialed_time_ist", *CONNECT_FEATURES,
                         F.coalesce(F.col("system_disposition") == "CONNECTED", F.lit(False)).cast("double").alias("label")).distinct()
    return _as_text(dials, CONNECT_FEATURES)


def callback_connect_model(t: SupportTables, holdout_days: int = 14) -> DataFrame:
    """Chance that a call-back dial connects, for every hour, city, stage, vehicle and
    dial number ever dialled, from a model fitted on the dials before the last
    ``holdout_days``; with the observed rate of all dials and of those later ones."""
    rows = materialize(connect_training_rows(t), fresh_scratch_path(t.spark, "connect-dials"))
    train, later = _time_split(rows, "dialed_time_ist", holdout_days)
    stages, vectors = _categorical(CONNECT_FEATURES)
    model = Pipeline(stages=[*stages, VectorAssembler(inputCols=vectors, outputCol="features"),
                             LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                                regParam=0.01)]).fit(train)
    marked = train.withColumn("later", F.lit(False)).union(later.withColumn("later", F.lit(True)))
    scored = model.transform(marked).withColumn("p", vector_to_array("probability")[1])
    return scored.groupBy(*CONNECT_FEATURES).agg(
        F.count(F.lit(1)).alias("dials"), F.avg("label").alias("observed_connect_rate"),
        F.avg("p").alias("connect_probability"), F.count(F.when(F.col("later"), 1)).alias("later_dials"),
        F.avg(F.when(F.col("later"), F.col("label"))).alias("later_connect_rate"))


__all__ = ["escalation_classifier", "call_volume_forecast", "callback_connect_model", "daily_city_conversations",
           "escalation_training_rows", "escalation_pipeline", "connect_training_rows"]
