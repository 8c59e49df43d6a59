"""Outbound call-back pipeline.

A driver or customer asks for a call-back from the IVR (a request).  Agents dial
the requester (legs of the call-back campaign, in either leg table), linked to the
request through ``outbound_call_dispositions``.  The pipeline builds one fact row
per request, link, leg and context row of the originating conversation, then three
reports from those facts: the funnel, the turnaround times and the percentiles of
the dial at which requests connect.

All steps are lazy joins and aggregates; the key sets that narrow each table
(window requests, their links, their conversations) are semi joins, never
collected lists.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.text import map_value, phone_suffix
from callscope.functions.timeframes import (epoch_seconds_rounded, local_date, local_hour, to_local,
                                            truncate_to_second, ts_from_local_day, ts_in_local_days)
from callscope.operators.aggregates import PERCENTILE_LABELS, grouped_percentiles
from callscope.operators.joins import key_set
from callscope.operators.rules import (ATTEMPTED_DISPOSITIONS, EXCLUDED_REQUEST_STATUSES, caller_label,
                                       order_link_label, order_status_label, request_stage, vehicle_label)
from callscope.operators.sets import union_aligned
from callscope.operators.windows import dense_rank_non_null
from callscope.session import fresh_scratch_path, materialize, path_exists
from callscope.sources.load_log import LoadLog
from callscope.sources.tables import SupportTables

CALLBACK_CAMPAIGN = 38
DRIVER = 1
CRN_WIDTH = 15

FUNNEL_KEYS = ("date", "city", "ivr", "vicinity", "call_type_modified", "order_status", "vehicle_name",
               "call_raisedby", "vehicle_id")


def _request_window(requests: DataFrame, start: date | None, as_of: date | None) -> DataFrame:
    if start is not None and as_of is not None:
        return requests.where(ts_in_local_days("created_at", start, as_of))
    if start is not None:
        return requests.where(ts_from_local_day("created_at", start))
    if as_of is not None:
        return requests.where(~ts_from_local_day("created_at", as_of))
    return requests


def outbound_requests(t: SupportTables, start: date | None, as_of: date | None) -> DataFrame:
    """Call-back requests created in local ``[start, as_of)`` with local time (to the
    second), rounded epoch, local date and hour, and a stage label.  A missing bound
    leaves that side open."""
    r = _request_window(t.outbound_request_logs, start, as_of)
    local = to_local("created_at")
    return r.select(
        "id", "mobile", "status", "status_reason", "created_at", "order_call_stage", "source_type", "source_id",
        truncate_to_second(local).alias("requested_time_ist"),
        epoch_seconds_rounded("created_at").alias("epoch_requested_time"),
        F.to_date(local).alias("date"), F.hour(local).alias("hour"),
        request_stage("order_call_stage").alias("vicinity"))


_REQUESTS_SQL = """
  SELECT id, mobile, status, status_reason, created_at, order_call_stage, source_type, source_id,
         date_trunc('second', created_at + INTERVAL 330 MINUTE) AS requested_time_ist,
         (epoch_us(created_at) + 500000) // 1000000 AS epoch_requested_time,
         CAST(created_at + INTERVAL 330 MINUTE AS DATE) AS date,
         CAST(hour(created_at + INTERVAL 330 MINUTE) AS INTEGER) AS hour,
         CASE WHEN order_call_stage ILIKE '%accept%' THEN 'accept'
              WHEN order_call_stage ILIKE '%transit%' THEN 'transit'
              WHEN order_call_stage ILIKE '%start%' THEN 'start'
              WHEN order_call_stage ILIKE '%drop%' THEN 'drop'
              WHEN order_call_stage ILIKE '%end%' THEN 'end'
              WHEN order_call_stage ILIKE '%nor%' THEN 'nor'
              WHEN order_call_stage ILIKE '%unknown%' THEN 'unable_to_fetch_location'
              ELSE 'other' END AS vicinity
  FROM outbound_request_logs
  WHERE created_at + INTERVAL 330 MINUTE >= TIMESTAMP '{start} 00:00:00'
    AND created_at + INTERVAL 330 MINUTE <  TIMESTAMP '{as_of} 00:00:00'"""

OUTBOUND_REQUESTS_SQL = _REQUESTS_SQL.format(start="2024-03-01", as_of="2024-03-25")


def _window_links(t: SupportTables, requests: DataFrame) -> DataFrame:
    ids = key_set(requests, "id", "__req")
    return t.outbound_call_dispositions.join(ids, F.col("outbound_request_log_id") == F.col("__req"), "left_semi")


def outbound_call_legs(t: SupportTables, start: date | None, as_of: date | None,
                       campaign: int = CALLBACK_CAMPAIGN, requests: DataFrame | None = None,
                       links: DataFrame | None = None) -> DataFrame:
    """Call-back campaign legs of both leg tables linked to the window's requests and
    created from ``start`` on, with local dial time, rounded dial epoch and phone
    suffix.  A leg linked several times appears once per table it is found in."""
    if links is None:
        requests = outbound_requests(t, start, as_of) if requests is None else requests
        links = _window_links(t, requests)
    linked = key_set(links, "disposition_id", "__leg")
    frames = []
    for name, legs in (("disposed_calls", t.disposed_calls), ("abandoned_calls", t.abandoned_calls)):
        legs = legs.where(F.col("campaign_id") == F.lit(campaign))
        if start is not None:
            legs = legs.where(ts_from_local_day("created_at", start))
        frames.append((legs.join(linked, F.col("id") == F.col("__leg"), "left_semi"),
                       {"leg_table": F.lit(name)}))
    dial_local = to_local("dialed_time")
    columns = {
        "disposed_call_id": F.col("id"), "dial_time": F.col("dialed_time"), "call_date": F.to_date(dial_local),
        "dialed_time_ist": dial_local, "dialed_epoch_ts": epoch_seconds_rounded("dialed_time"),
        "customer_crt_id": F.col("customerCRTId"), "hangup_details": F.col("hangup_desc"),
        "phone": phone_suffix("phone"),
    }
    return union_aligned([(df, {**extra, **columns}) for df, extra in frames], (
        ("leg_table", "string"), ("disposed_call_id", "bigint"), ("created_at", "timestamp_ntz"),
        ("dial_time", "timestamp_ntz"), ("call_date", "date"), ("dialed_time_ist", "timestamp_ntz"),
        ("user_id", "string"), ("dailer_id", "string"), ("dialed_epoch_ts", "bigint"), ("call_type", "string"),
        ("customer_crt_id", "string"), ("campaign_id", "int"), ("system_disposition", "string"),
        ("hangup_details", "string"), ("phone", "string")))


_LEGS_SQL = """
  WITH req AS ({requests}),
  links AS (SELECT DISTINCT disposition_id FROM outbound_call_dispositions
            WHERE outbound_request_log_id IN (SELECT id FROM req) AND disposition_id IS NOT NULL),
  legs AS (
    SELECT 'disposed_calls' AS leg_table, id, created_at, dialed_time, user_id, dailer_id, call_type, customerCRTId,
           campaign_id, system_disposition, hangup_desc, phone FROM disposed_calls
    UNION ALL
    SELECT 'abandoned_calls', id, created_at, dialed_time, user_id, dailer_id, call_type, customerCRTId,
           campaign_id, system_disposition, hangup_desc, phone FROM abandoned_calls)
  SELECT leg_table, id AS disposed_call_id, created_at, dialed_time AS dial_time,
         CAST(dialed_time + INTERVAL 330 MINUTE AS DATE) AS call_date,
         dialed_time + INTERVAL 330 MINUTE AS dialed_time_ist, user_id, dailer_id,
         (epoch_us(dialed_time) + 500000) // 1000000 AS dialed_epoch_ts, call_type,
         customerCRTId AS customer_crt_id, campaign_id, system_disposition, hangup_desc AS hangup_details,
         right(phone, 10) AS phone
  FROM legs
  WHERE id IN (SELECT disposition_id FROM links) AND campaign_id = 38
    AND created_at + INTERVAL 330 MINUTE >= TIMESTAMP '{start} 00:00:00'"""

OUTBOUND_CALL_LEGS_SQL = _LEGS_SQL.format(requests=OUTBOUND_REQUESTS_SQL, start="2024-03-01")


def outbound_call_context(t: SupportTables, start: date | None, as_of: date | None,
                          requests: DataFrame | None = None, crn_width: int = CRN_WIDTH) -> DataFrame:
    """Context of each request's originating conversation: city, channel, IVR, keys
    pressed, order, vehicle and caller labels.  A conversation may have several
    context rows (one per distinct combination, e.g. per abandoned leg's keys)."""
    requests = outbound_requests(t, start, as_of) if requests is None else requests
    sources = key_set(requests, "source_id", "__src")
    calls = (t.caller_responses.join(sources, F.col("customer_crt_id") == F.col("__src"), "left_semi")
             .select("customer_crt_id", "order_id", "driver_id", "queue_name", "caller_type", "ivr",
                     map_value("caller_info", "user_city").alias("city"),
                     map_value("caller_info", "channel").alias("channel")).distinct())
    orders = t.spot_orders.select(F.col("id").alias("__oid"), F.col("vehicle_id").alias("order_vehicle"),
                                  F.col("status").alias("order_status_code"), F.col("order_id").alias("crn"))
    # Only the distinct keys of the window's conversations meet the responses.
    keys = (t.abandoned_calls.join(sources, F.col("customerCRTId") == F.col("__src"), "left_semi")
            .select(F.col("customerCRTId").alias("__ac"), "dtmf_inputs").distinct())
    drivers = t.drivers.select(F.col("id").alias("__did"), F.col("vehicle_id").alias("driver_vehicle"))
    rows = (calls.join(orders, F.col("order_id") == F.col("__oid"), "left")
            .join(keys, F.col("customer_crt_id") == F.col("__ac"), "left")
            .join(drivers, F.col("driver_id") == F.col("__did"), "left")
            .select(F.col("customer_crt_id").alias("source_id"), "order_id", "driver_id", "queue_name", "caller_type",
                    "ivr", "city", "channel", "order_vehicle", "order_status_code", "dtmf_inputs", "driver_vehicle", "crn")
            .distinct())
    vehicle = (F.when(F.col("order_id").isNull() & (F.col("caller_type") == DRIVER), F.col("driver_vehicle"))
               .otherwise(F.col("order_vehicle")))
    dtmf = F.col("dtmf_inputs")
    placeholder = F.rpad(F.lit("CRN"), crn_width, "0")
    return rows.select(
        "source_id", "driver_id", "queue_name", F.coalesce(F.col("ivr"), F.lit("ivr_null")).alias("ivr"), "city",
        "channel", vehicle.alias("vehicle_id"),
        F.when(dtmf.isNull() | (dtmf == ""), F.lit("NoDTMFFound")).otherwise(dtmf).alias("dtmf_inputs"),
        caller_label("caller_type").alias("call_raisedby"), order_status_label("order_status_code").alias("order_status"),
        order_link_label("order_id").alias("call_type_modified"), vehicle_label(vehicle).alias("vehicle_name"),
        "order_id", F.coalesce(F.col("crn"), placeholder).alias("crn"))


_CONTEXT_SQL = """
  WITH req AS ({requests}),
  d AS (
    SELECT DISTINCT c.customer_crt_id AS source_id, c.order_id, c.driver_id, c.queue_name, c.caller_type, c.ivr,
           c.caller_info['user_city'] AS city, c.caller_info['channel'] AS channel, o.vehicle_id AS order_vehicle,
           o.status AS order_status_code, a.dtmf_inputs, dr.vehicle_id AS driver_vehicle, o.order_id AS crn
    FROM caller_responses c
    LEFT JOIN spot_orders o ON c.order_id = o.id
    LEFT JOIN abandoned_calls a ON c.customer_crt_id = a.customerCRTId
    LEFT JOIN drivers dr ON c.driver_id = dr.id
    WHERE c.customer_crt_id IN (SELECT source_id FROM req WHERE source_id IS NOT NULL)),
  v AS (SELECT *, CASE WHEN order_id IS NULL AND caller_type = 1 THEN driver_vehicle ELSE order_vehicle END AS vid
        FROM d)
  SELECT source_id, driver_id, queue_name, coalesce(ivr, 'ivr_null') AS ivr, city, channel, vid AS vehicle_id,
         CASE WHEN dtmf_inputs IS NULL OR dtmf_inputs = '' THEN 'NoDTMFFound' ELSE dtmf_inputs END AS dtmf_inputs,
         CASE WHEN caller_type = 0 THEN 'Unknown' WHEN caller_type = 1 THEN 'Driver'
              WHEN caller_type = 2 THEN 'Customer' ELSE 'ND' END AS call_raisedby,
         CASE WHEN order_status_code IS NULL THEN 'NOR' WHEN order_status_code = 4 THEN 'Completed'
              ELSE 'Cancelled' END AS order_status,
         CASE WHEN order_id IS NULL THEN 'NOR' ELSE 'OR' END AS call_type_modified,
         CASE WHEN vid IS NULL THEN 'ND' WHEN vid = 97 THEN '2w' ELSE 'Trucks' END AS vehicle_name,
         order_id, coalesce(crn, 'CRN000000000000') AS crn
  FROM v"""

OUTBOUND_CALL_CONTEXT_SQL = _CONTEXT_SQL.format(requests=OUTBOUND_REQUESTS_SQL)

FACT_COLUMNS = ("id", "mobile", "status", "date", "hour", "vicinity", "epoch_requested_time", "disposed_call_id",
                "system_disposition", "hangup_details", "dialed_time_ist", "dialed_epoch_ts", "city", "ivr",
                "channel", "vehicle_id", "call_raisedby", "order_status", "call_type_modified", "vehicle_name",
                "flag", "attempted", "call_rank", "connected_attempts")


def outbound_attempt_facts(t: SupportTables, start: date | None, as_of: date | None, ranked: bool = True) -> DataFrame:
    """One row per request, link, leg and context row; requests with no match keep
    one row.  Adds eligibility (``flag``), ``attempted``, the dense dial rank within
    the request and the rank of connected dials; both are NULL unless ``ranked``."""
    requests = outbound_requests(t, start, as_of)
    window_links = _window_links(t, requests)
    links = window_links.select(F.col("outbound_request_log_id").alias("__req"), "disposition_id")
    legs = outbound_call_legs(t, start, as_of, links=window_links).select(
        F.col("disposed_call_id"), "system_disposition", "hangup_details", "dialed_time_ist", "dialed_epoch_ts")
    context = outbound_call_context(t, start, as_of, requests=requests).select(
        F.col("source_id").alias("__src"), "city", "ivr", "channel", "vehicle_id", "call_raisedby", "order_status",
        "call_type_modified", "vehicle_name")
    dials = (requests.join(links, F.col("id") == F.col("__req"), "left")
             .join(legs, F.col("disposition_id") == F.col("disposed_call_id"), "left"))
    # The rank depends only on the request's distinct dial times (a request has a
    # handful of linked legs), so it is taken over those before the context rows
    # multiply the dials, and joined back.
    dials = (dense_rank_non_null(dials, ["id"], "dialed_time_ist", "call_rank") if ranked
             else dials.withColumn("call_rank", F.lit(None).cast("int")))
    facts = dials.join(context, F.col("source_id") == F.col("__src"), "left")
    disposition = F.col("system_disposition")
    status = F.col("status")
    return facts.select(
        *[c for c in FACT_COLUMNS[:20]],
        F.when(status.isin(*EXCLUDED_REQUEST_STATUSES), 0).otherwise(1).alias("flag"),
        F.when(disposition.isin(*ATTEMPTED_DISPOSITIONS), 1).otherwise(0).alias("attempted"),
        "call_rank",
        F.when(disposition == "CONNECTED", F.col("call_rank")).otherwise(0).cast("int").alias("connected_attempts"))


_FACTS_SQL = """
  WITH req AS ({requests}),
  legs AS ({legs}),
  ctx AS ({context}),
  dials AS (
    SELECT r.*, l.disposed_call_id, l.system_disposition, l.hangup_details, l.dialed_time_ist, l.dialed_epoch_ts
    FROM req r
    LEFT JOIN outbound_call_dispositions m ON m.outbound_request_log_id = r.id
    LEFT JOIN legs l ON m.disposition_id = l.disposed_call_id),
  ranked AS (
    SELECT *, CASE WHEN dialed_time_ist IS NOT NULL
                   THEN CAST(dense_rank() OVER (PARTITION BY id ORDER BY dialed_time_ist ASC NULLS LAST) AS INTEGER)
              END AS call_rank
    FROM dials)
  SELECT d.id, d.mobile, d.status, d.date, d.hour, d.vicinity, d.epoch_requested_time, d.disposed_call_id,
         d.system_disposition, d.hangup_details, d.dialed_time_ist, d.dialed_epoch_ts, c.city, c.ivr, c.channel,
         c.vehicle_id, c.call_raisedby, c.order_status, c.call_type_modified, c.vehicle_name,
         CASE WHEN d.status IN (2, 5) THEN 0 ELSE 1 END AS flag,
         CASE WHEN d.system_disposition IN ('CONNECTED', 'CALL_DROP', 'CALL_NOT_PICKED', 'BUSY', 'CALL_HANGUP')
              THEN 1 ELSE 0 END AS attempted,
         d.call_rank,
         CAST(CASE WHEN d.system_disposition = 'CONNECTED' THEN d.call_rank ELSE 0 END AS INTEGER) AS connected_attempts
  FROM ranked d LEFT JOIN ctx c ON c.source_id = d.source_id"""


def _facts_sql(start: str, as_of: str) -> str:
    requests = _REQUESTS_SQL.format(start=start, as_of=as_of)
    return _FACTS_SQL.format(requests=requests, legs=_LEGS_SQL.format(requests=requests, start=start),
                             context=_CONTEXT_SQL.format(requests=requests))


OUTBOUND_ATTEMPT_FACTS_SQL = _facts_sql("2024-03-01", "2024-03-25")


def keyed(facts: DataFrame, *extra: str) -> DataFrame:
    """Facts with a value in every column that segments the funnel."""
    cond = None
    for k in (*FUNNEL_KEYS, *extra):
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return facts.where(cond)


def funnel_from_facts(facts: DataFrame) -> DataFrame:
    """Requests and mobiles at each funnel stage per day and segment.

    Three aggregation steps replace nine distinct counts: facts -> one row per
    (segment, request, mobile) with a flag per stage -> one row per (segment,
    mobile) with the number of requests at each stage -> the segment totals.  A
    request has one mobile, so summing requests per mobile gives distinct requests.
    """
    keys = list(FUNNEL_KEYS)
    eligible = F.col("flag") == 1
    dialled = eligible & F.col("disposed_call_id").isNotNull()
    stages = {
        "requested": eligible,
        "dialed": dialled,
        "attempted": dialled & (F.col("attempted") == 1),
        "connected": dialled & (F.col("attempted") == 1) & (F.col("system_disposition") == "CONNECTED"),
    }
    per_request = keyed(facts).groupBy(*keys, "id", "mobile").agg(
        *[F.max(F.when(c, 1).otherwise(0)).alias(f"s_{s}") for s, c in stages.items()])
    per_mobile = per_request.groupBy(*keys, "mobile").agg(
        F.count(F.lit(1)).alias("n_total"), *[F.sum(f"s_{s}").alias(f"n_{s}") for s in stages])
    mobile = F.col("mobile").isNotNull()

    def requests_at(stage: str):
        return F.nullif(F.sum(f"n_{stage}"), F.lit(0)).cast("long")

    def mobiles_at(stage: str):
        reached = F.count(F.when(mobile & (F.col(f"n_{stage}") > 0), 1))
        return F.when(F.sum(f"n_{stage}") > 0, reached).cast("long")

    return per_mobile.groupBy(*keys).agg(
        F.sum("n_total").cast("long").alias("total_requests"),
        requests_at("requested").alias("unique_requests"),
        requests_at("dialed").alias("unique_requests_dialed"),
        requests_at("attempted").alias("unique_requests_attempted"),
        requests_at("connected").alias("unique_requests_connected"),
        *[mobiles_at(s).alias(f"unique_mobile_numbers_{s}") for s in stages])


def outbound_funnel(t: SupportTables, start: date | None, as_of: date | None) -> DataFrame:
    """The call-back funnel of the requests of local ``[start, as_of)``."""
    return funnel_from_facts(outbound_attempt_facts(t, start, as_of))


def _funnel_sql(facts_sql: str) -> str:
    keys = ", ".join(FUNNEL_KEYS)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in FUNNEL_KEYS)
    stage = {
        "": "flag = 1",
        "_dialed": "flag = 1 AND disposed_call_id IS NOT NULL",
        "_attempted": "flag = 1 AND disposed_call_id IS NOT NULL AND attempted = 1",
        "_connected": "flag = 1 AND disposed_call_id IS NOT NULL AND attempted = 1 AND system_disposition = 'CONNECTED'",
    }
    mobile_names = {"": "requested", "_dialed": "dialed", "_attempted": "attempted", "_connected": "connected"}
    cols = [f"count(DISTINCT id) AS total_requests"]
    cols += [f"nullif(count(DISTINCT id) FILTER (WHERE {c}), 0) AS unique_requests{s}" for s, c in stage.items()]
    cols += [f"CASE WHEN count(*) FILTER (WHERE {c}) > 0 THEN count(DISTINCT mobile) FILTER (WHERE {c}) END"
             f" AS unique_mobile_numbers_{mobile_names[s]}" for s, c in stage.items()]
    return (f"WITH f AS ({facts_sql})\nSELECT {keys},\n       " + ",\n       ".join(cols)
            + f"\nFROM f WHERE {not_null}\nGROUP BY {keys}\n")


OUTBOUND_FUNNEL_SQL = _funnel_sql(OUTBOUND_ATTEMPT_FACTS_SQL)

_ORDINALS = ("first", "second", "third")
_OUTCOMES = ("dialed", "attempted", "connected")


def turnaround_from_facts(facts: DataFrame) -> DataFrame:
    """Seconds from request to the 1st, 2nd and 3rd dial, attempt and connection per
    eligible request; an outcome's later values are blank when its first is."""
    keys = [*FUNNEL_KEYS, "id", "hour"]
    tat = F.col("dialed_epoch_ts") - F.col("epoch_requested_time")
    rank = F.col("call_rank")
    outcome = {"dialed": F.lit(True), "attempted": F.col("attempted") == 1,
               "connected": F.col("system_disposition") == "CONNECTED"}
    aggs = [F.max(F.when(rank == 1, 1)).alias("__has_first")]
    for o, cond in outcome.items():
        for n, ordinal in enumerate(_ORDINALS, start=1):
            aggs.append(F.min(F.when((rank == n) & cond, tat)).alias(f"{ordinal}_{o}_tat"))
    grouped = keyed(facts.where(F.col("flag") == 1), "id", "hour").groupBy(*keys).agg(*aggs)
    grouped = grouped.where(F.col("__has_first") == 1)
    out = [F.col(k) for k in keys]
    for o in _OUTCOMES:
        first = F.col(f"first_{o}_tat")
        out.append(first)
        out += [F.when(first.isNotNull(), F.col(f"{ordinal}_{o}_tat")).alias(f"{ordinal}_{o}_tat")
                for ordinal in _ORDINALS[1:]]
    return grouped.select(*out)


def outbound_turnaround(t: SupportTables, start: date | None, as_of: date | None) -> DataFrame:
    """Turnaround times of the eligible requests of local ``[start, as_of)``."""
    return turnaround_from_facts(outbound_attempt_facts(t, start, as_of))


def _turnaround_sql(facts_sql: str) -> str:
    keys = ", ".join([*FUNNEL_KEYS, "id", "hour"])
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in (*FUNNEL_KEYS, "id", "hour"))
    cond = {"dialed": "TRUE", "attempted": "attempted = 1", "connected": "system_disposition = 'CONNECTED'"}
    inner, outer = [], []
    for o in _OUTCOMES:
        for n, ordinal in enumerate(_ORDINALS, start=1):
            inner.append(f"min(dialed_epoch_ts - epoch_requested_time) FILTER (WHERE call_rank = {n} AND {cond[o]})"
                         f" AS {ordinal}_{o}_tat")
            outer.append(f"{ordinal}_{o}_tat" if n == 1 else
                         f"CASE WHEN first_{o}_tat IS NOT NULL THEN {ordinal}_{o}_tat END AS {ordinal}_{o}_tat")
    return (f"WITH f AS ({facts_sql}),\ng AS (SELECT {keys}, " + ", ".join(inner)
            + f"\n  FROM f WHERE flag = 1 AND {not_null} GROUP BY {keys}"
            + "\n  HAVING count(*) FILTER (WHERE call_rank = 1) > 0)\n"
            + f"SELECT {keys}, " + ", ".join(outer) + "\nFROM g\n")


OUTBOUND_TURNAROUND_SQL = _turnaround_sql(OUTBOUND_ATTEMPT_FACTS_SQL)


def connect_percentiles_from_facts(facts: DataFrame) -> DataFrame:
    """Percentiles of the dial number at which requests connect, per segment and hour.

    Every connected fact row counts (fan-out included, no eligibility filter).  The
    interpolated value is rounded to 9 places and then truncated to an integer.
    """
    keys = [*FUNNEL_KEYS, "hour"]
    connected = keyed(facts.where((F.col("system_disposition") == "CONNECTED")
                                   & F.col("connected_attempts").isNotNull()), "hour")
    q = grouped_percentiles(connected, keys, "connected_attempts", PERCENTILE_LABELS, out="__q")
    return q.select(*keys, "percentile", F.round(F.col("__q"), 9).cast("long").alias("connected_attempts"))


def outbound_connect_percentiles(t: SupportTables, start: date | None, as_of: date | None) -> DataFrame:
    """Connect-dial percentiles of the requests of local ``[start, as_of)``."""
    return connect_percentiles_from_facts(outbound_attempt_facts(t, start, as_of))


def _percentiles_sql(facts_sql: str) -> str:
    keys = ", ".join([*FUNNEL_KEYS, "hour"])
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in (*FUNNEL_KEYS, "hour"))
    ps = ", ".join(str(p) for p, _ in PERCENTILE_LABELS)
    names = ", ".join(f"'{name}'" for _, name in PERCENTILE_LABELS)
    return (f"WITH f AS ({facts_sql}),\n"
            f"c AS (SELECT * FROM f WHERE system_disposition = 'CONNECTED' AND connected_attempts IS NOT NULL"
            f" AND {not_null}),\n"
            f"q AS (SELECT {keys}, quantile_cont(connected_attempts, [{ps}]) AS qs FROM c GROUP BY {keys})\n"
            f"SELECT {keys}, unnest([{names}]) AS percentile,"
            f" unnest(list_transform(qs, lambda x: CAST(trunc(round(x, 9)) AS BIGINT))) AS connected_attempts\nFROM q\n")


OUTBOUND_CONNECT_PERCENTILES_SQL = _percentiles_sql(OUTBOUND_ATTEMPT_FACTS_SQL)


def first_dial_values(t: SupportTables, start: date | None, as_of: date | None) -> DataFrame:
    """Seconds to the first dial per eligible request, local date and city.  The first
    dial is the earliest, so no dial is ranked."""
    facts = keyed(outbound_attempt_facts(t, start, as_of, ranked=False).where(F.col("flag") == 1), "id", "hour")
    return (facts.groupBy("id", "date", "city").agg(F.min(F.col("dialed_epoch_ts") - F.col("epoch_requested_time")).alias("tat"))
            .where(F.col("tat").isNotNull()))


def outbound_tat_by_city_daily(t: SupportTables, start: date | None, as_of: date | None) -> DataFrame:
    """Daily median and 90th percentile of first-dial turnaround per city."""
    values = first_dial_values(t, start, as_of)
    agg = values.groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("requests"), F.percentile(F.col("tat"), F.lit([0.5, 0.9])).alias("__q"))
    return agg.select("date", "city", "requests", F.col("__q")[0].alias("p50_first_dial_tat"),
                      F.col("__q")[1].alias("p90_first_dial_tat"))


OUTBOUND_TAT_BY_CITY_DAILY_SQL = f"""
WITH t AS ({OUTBOUND_TURNAROUND_SQL}),
v AS (SELECT id, date, city, min(first_dialed_tat) AS tat FROM t GROUP BY 1, 2, 3 HAVING min(first_dialed_tat) IS NOT NULL)
SELECT date, city, count(*) AS requests, quantile_cont(tat, 0.5) AS p50_first_dial_tat,
       quantile_cont(tat, 0.9) AS p90_first_dial_tat
FROM v GROUP BY 1, 2
"""


def approx_first_dial_tat_percentiles(t: SupportTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of first-dial turnaround per local day
    and city over all requests; each is an actual value with rank error below
    ``1 / accuracy``.  ``requests`` is exact."""
    values = first_dial_values(t, None, None)
    agg = values.groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("tat", [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return agg.select("date", "city", "requests", *[F.col("__q")[i].cast("long").alias(n)
                                                    for i, n in enumerate(("p50", "p90", "p99"))])


# Daily load --------------------------------------------------------------------------

FUNNEL_TABLE, TURNAROUND_TABLE, PERCENTILE_TABLE = "outbound_funnel", "outbound_turnaround", "outbound_percentiles"
LOG_TABLE = "outbound_load_log"


def next_start(spark: SparkSession, root: str, default_start: date) -> date:
    """The first date that the tables under ``root`` lack in full: the earliest that a run
    left unfinished, else the day after the newest finished one, else ``default_start``."""
    return LoadLog(spark, f"{root}/{LOG_TABLE}").next_start(default_start)


def _replace_dates(df: DataFrame, path: str, start: date, as_of: date) -> DataFrame:
    """Put the rows of local ``[start, as_of)`` in the place of those at ``path``, and
    return the whole table.  Dates that have no rows any more are emptied."""
    spark = df.sparkSession
    rows = materialize(df, fresh_scratch_path(spark, "daily-load"))
    table = spark.read.schema(df.schema)
    if path_exists(spark, path):
        old = table.parquet(path).where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(as_of)))
        gone = old.select("date").distinct().join(rows.select("date").distinct(), "date", "left_anti")
        for day in gone.collect():  # at most one row a day
            rows.drop("date").limit(0).write.mode("overwrite").parquet(f"{path}/date={day.date}")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))
    return table.parquet(path).select(df.columns)


def outbound_daily_load(t: SupportTables, target_root: str, as_of: date, start: date | None = None,
                        default_start: date = date(2024, 3, 1)) -> DataFrame:
    """Build the attempt facts once and write the funnel, turnaround and percentile
    tables under ``target_root``, each partitioned by local date.

    A run replaces its dates in every table and leaves other dates alone.  Each write
    commits its partitions only when the whole write succeeds.  The run logs its dates
    before the first write and again after the last, so that one without ``start`` resumes
    at the earliest date that any failed run left behind, however many runs came since.
    Returns the funnel rows of the run's dates, read back from the table; none where all
    dates before ``as_of`` are loaded already.
    """
    spark = t.spark
    root = target_root.rstrip("/")
    if start is None:
        start = min(next_start(spark, root, default_start), as_of)
    log = LoadLog(spark, f"{root}/{LOG_TABLE}")
    log.begin(start, as_of)
    facts = materialize(outbound_attempt_facts(t, start, as_of), fresh_scratch_path(spark, "attempt-facts"))
    funnel = _replace_dates(funnel_from_facts(facts), f"{root}/{FUNNEL_TABLE}", start, as_of)
    _replace_dates(turnaround_from_facts(facts), f"{root}/{TURNAROUND_TABLE}", start, as_of)
    _replace_dates(connect_percentiles_from_facts(facts), f"{root}/{PERCENTILE_TABLE}", start, as_of)
    log.finish(start, as_of)
    return funnel.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(as_of)))


def repeat_callback_mobiles(t: SupportTables) -> DataFrame:
    """Mobiles that asked for a call-back more than once on the same local day."""
    r = t.outbound_request_logs.where(F.col("mobile").isNotNull())
    return (r.groupBy("mobile", local_date("created_at").alias("local_date"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status").isin(*EXCLUDED_REQUEST_STATUSES), 1)).alias("excluded_requests"),
                 F.min("created_at").alias("first_request_at"), F.max("created_at").alias("last_request_at"))
            .where(F.col("requests") >= 2))


REPEAT_CALLBACK_MOBILES_SQL = """
SELECT mobile, CAST(created_at + INTERVAL 330 MINUTE AS DATE) AS local_date, count(*) AS requests,
       count(*) FILTER (WHERE status IN (2, 5)) AS excluded_requests,
       min(created_at) AS first_request_at, max(created_at) AS last_request_at
FROM outbound_request_logs WHERE mobile IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""


# Retry spacing: the gap before each repeat dial, in buckets of minutes, in order.
RETRY_GAP_BUCKETS = ((5, "under 5 min"), (15, "5-15 min"), (30, "15-30 min"), (60, "30-60 min"),
                     (None, "60 min or more"))


def callback_retry_gap(t: SupportTables) -> DataFrame:
    """Connect rate of repeat call-back dials by the time since the request's previous
    dial, to tune retry spacing.  Each dial (request, leg) counts once; the previous
    dial is the request's dial of the rank before, found by a join, not a window."""
    facts = outbound_attempt_facts(t, None, None).where(F.col("call_rank").isNotNull())
    dials = facts.select("id", "disposed_call_id", "call_rank", "dialed_epoch_ts", "system_disposition").distinct()
    previous = (dials.groupBy(F.col("id").alias("__pid"), (F.col("call_rank") + 1).alias("__next"))
                .agg(F.max("dialed_epoch_ts").alias("__prev_ts")))
    repeats = dials.join(previous, (F.col("id") == F.col("__pid")) & (F.col("call_rank") == F.col("__next")))
    gap_minutes = (F.col("dialed_epoch_ts") - F.col("__prev_ts")) / F.lit(60.0)
    bucket = None
    for limit, label in RETRY_GAP_BUCKETS:
        cond = F.lit(True) if limit is None else gap_minutes < limit
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    connected = F.count(F.when(F.col("system_disposition") == "CONNECTED", 1))
    return (repeats.withColumn("gap_bucket", bucket).groupBy("gap_bucket")
            .agg(F.count(F.lit(1)).alias("dials"), connected.alias("connected"),
                 (connected / F.count(F.lit(1))).alias("connect_rate")))


CALLBACK_RETRY_GAP_SQL = f"""
WITH f AS ({_facts_sql('1900-01-01', '2100-01-01')}),
d AS (SELECT DISTINCT id, disposed_call_id, call_rank, dialed_epoch_ts, system_disposition FROM f
      WHERE call_rank IS NOT NULL),
p AS (SELECT id, call_rank + 1 AS nxt, max(dialed_epoch_ts) AS prev_ts FROM d GROUP BY 1, 2),
r AS (SELECT d.*, (d.dialed_epoch_ts - p.prev_ts) / 60.0 AS gap FROM d JOIN p ON d.id = p.id AND d.call_rank = p.nxt)
SELECT CASE WHEN gap < 5 THEN 'under 5 min' WHEN gap < 15 THEN '5-15 min' WHEN gap < 30 THEN '15-30 min'
            WHEN gap < 60 THEN '30-60 min' ELSE '60 min or more' END AS gap_bucket,
       count(*) AS dials, count(*) FILTER (WHERE system_disposition = 'CONNECTED') AS connected,
       (count(*) FILTER (WHERE system_disposition = 'CONNECTED'))::DOUBLE / count(*) AS connect_rate
FROM r GROUP BY 1
"""


# First-dial time limits of the call-back service level, in seconds (15, 30, 60 min).
DIAL_SLA_LIMITS = ((900, "within_15m_share"), (1800, "within_30m_share"), (3600, "within_60m_share"))


def callback_dial_sla(t: SupportTables, limits=DIAL_SLA_LIMITS) -> DataFrame:
    """Service level of the call-backs per local request day and city over all
    requests: eligible requests, those dialled at all, and the shares (0-1) first
    dialled within each time limit.  Requests never dialled count in the total, so
    the shares are of all eligible requests.  A request whose conversation shows two
    cities counts in both, as in the turnaround reports."""
    facts = outbound_attempt_facts(t, None, None, ranked=False).where(F.col("flag") == 1)
    first_tat = F.col("dialed_epoch_ts") - F.col("epoch_requested_time")
    per_request = facts.groupBy("id", "date", "city").agg(F.min(first_tat).alias("__tat"))
    tat = F.col("__tat")
    requests = F.count(F.lit(1))
    return per_request.groupBy("date", "city").agg(
        requests.alias("requests"), F.count("__tat").alias("dialled_requests"),
        *[(F.count(F.when(tat <= limit, 1)) / requests).alias(name) for limit, name in limits])


CALLBACK_DIAL_SLA_SQL = f"""
WITH f AS ({_facts_sql('1900-01-01', '2100-01-01')}),
r AS (SELECT id, date, city, min(CASE WHEN call_rank = 1 THEN dialed_epoch_ts - epoch_requested_time END) AS tat
      FROM f WHERE flag = 1 GROUP BY 1, 2, 3)
SELECT date, city, count(*) AS requests, count(tat) AS dialled_requests,
       (count(*) FILTER (WHERE tat <= 900))::DOUBLE / count(*) AS within_15m_share,
       (count(*) FILTER (WHERE tat <= 1800))::DOUBLE / count(*) AS within_30m_share,
       (count(*) FILTER (WHERE tat <= 3600))::DOUBLE / count(*) AS within_60m_share
FROM r GROUP BY 1, 2
"""
