"""Support ticket reports: issues, raisers, regions, escalations, resolution times
and backlog.

A ticket (``sf_cases`` row) has detail rows; a detail's ``issue_v2`` is a
``;``-separated issue list, split into untrimmed tokens where a report works per
issue.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.text import map_value, ratio, rounded_ratio, split_tokens
from callscope.functions.timeframes import (epoch_seconds_rounded, local_date, month_start, to_local,
                                            trailing_days, ts_in_local_days, week_start)
from callscope.operators.aggregates import conditional_distinct_counts
from callscope.operators.rules import RESOLUTION_LIMITS, is_escalated, resolution_flags
from callscope.operators.windows import rank_within
from callscope.sources.tables import SupportTables

OPEN, CLOSED = "Open", "Closed"
RAISERS = ("Customer", "Partner")
COMMENT_KEY = "Action_Comments__c"


def _issue_tokens(details: DataFrame) -> DataFrame:
    """One row per detail and issue token, with the token's position from 1."""
    return details.select("*", F.posexplode(split_tokens("issue_v2")).alias("__pos", "reason"))


def ticket_issue_rows(t: SupportTables) -> DataFrame:
    """One row per ticket detail and issue token."""
    return _issue_tokens(t.sf_case_cc_details).select(
        "id", "case_cc_id", (F.col("__pos") + 1).cast("int").alias("position"), "reason")


_TOKENS_SQL = """
  SELECT d.*, unnest(range(1, len(string_split(d.issue_v2, ';')) + 1)) AS position,
         unnest(string_split(d.issue_v2, ';')) AS reason
  FROM sf_case_cc_details d WHERE d.issue_v2 IS NOT NULL AND d.issue_v2 <> ''"""

TICKET_ISSUE_ROWS_SQL = f"""
SELECT id, case_cc_id, CAST(position AS INTEGER) AS position, reason FROM ({_TOKENS_SQL})
"""


def _case_tokens(t: SupportTables) -> DataFrame:
    cases = t.sf_cases.select(F.col("id").alias("case_id"), F.col("status"),
                              F.col("created_at").alias("case_created_at"), F.col("closed_at"))
    details = t.sf_case_cc_details.select("case_cc_id", "issue_v2", "raised_by", "geo_region_name")
    return _issue_tokens(cases.join(details, F.col("case_id") == F.col("case_cc_id")))


def tickets_by_reason(t: SupportTables) -> DataFrame:
    """Tickets per issue token: total, open, closed, raised by partners and by customers."""
    status, raiser = F.col("status"), F.col("raised_by")
    return conditional_distinct_counts(_case_tokens(t), ["reason"], "case_id", {
        "total_tickets": None,
        "total_open_tickets": status == OPEN,
        "total_closed_tickets": status == CLOSED,
        "total_partner_tickets": raiser == "Partner",
        "total_customer_tickets": raiser == "Customer",
    })


_CASE_TOKENS_SQL = f"""
WITH k AS (
  SELECT c.id AS case_id, c.status, c.created_at AS case_created_at, c.closed_at, t.raised_by, t.geo_region_name,
         t.reason
  FROM sf_cases c JOIN ({_TOKENS_SQL}) t ON t.case_cc_id = c.id)"""

TICKETS_BY_REASON_SQL = _CASE_TOKENS_SQL + """
SELECT reason, count(DISTINCT case_id) AS total_tickets,
       count(DISTINCT case_id) FILTER (WHERE status = 'Open') AS total_open_tickets,
       count(DISTINCT case_id) FILTER (WHERE status = 'Closed') AS total_closed_tickets,
       count(DISTINCT case_id) FILTER (WHERE raised_by = 'Partner') AS total_partner_tickets,
       count(DISTINCT case_id) FILTER (WHERE raised_by = 'Customer') AS total_customer_tickets
FROM k GROUP BY reason
"""


def tickets_by_raiser_reason(t: SupportTables) -> DataFrame:
    """Tickets per raiser (customer or partner) and issue token."""
    status = F.col("status")
    rows = _case_tokens(t).where(F.col("raised_by").isin(*RAISERS))
    return conditional_distinct_counts(rows, ["raised_by", "reason"], "case_id", {
        "total_tickets": status.isin(OPEN, CLOSED),
        "total_open_tickets": status == OPEN,
        "total_closed_tickets": status == CLOSED,
    })


TICKETS_BY_RAISER_REASON_SQL = _CASE_TOKENS_SQL + """
SELECT raised_by, reason,
       count(DISTINCT case_id) FILTER (WHERE status IN ('Open', 'Closed')) AS total_tickets,
       count(DISTINCT case_id) FILTER (WHERE status = 'Open') AS total_open_tickets,
       count(DISTINCT case_id) FILTER (WHERE status = 'Closed') AS total_closed_tickets
FROM k WHERE raised_by IN ('Customer', 'Partner') GROUP BY 1, 2
"""


def tickets_by_region(t: SupportTables) -> DataFrame:
    """Tickets with an issue raised by customers or partners, per region name."""
    status, raiser = F.col("status"), F.col("raised_by")
    rows = _case_tokens(t).where(raiser.isin(*RAISERS))
    return conditional_distinct_counts(rows, ["geo_region_name"], "case_id", {
        "total_open_close_tickets": status.isin(OPEN, CLOSED),
        "total_open_tickets": status == OPEN,
        "total_closed_tickets": status == CLOSED,
        "total_tickets": None,
        "total_customer": raiser == "Customer",
        "total_partner": raiser == "Partner",
    })


TICKETS_BY_REGION_SQL = _CASE_TOKENS_SQL + """
SELECT geo_region_name,
       count(DISTINCT case_id) FILTER (WHERE status IN ('Open', 'Closed')) AS total_open_close_tickets,
       count(DISTINCT case_id) FILTER (WHERE status = 'Open') AS total_open_tickets,
       count(DISTINCT case_id) FILTER (WHERE status = 'Closed') AS total_closed_tickets,
       count(DISTINCT case_id) AS total_tickets,
       count(DISTINCT case_id) FILTER (WHERE raised_by = 'Customer') AS total_customer,
       count(DISTINCT case_id) FILTER (WHERE raised_by = 'Partner') AS total_partner
FROM k WHERE raised_by IN ('Customer', 'Partner') GROUP BY 1
"""


def _recent_details(t: SupportTables, as_of: date, days: int) -> DataFrame:
    start, end = trailing_days(as_of, days)
    return (t.sf_case_cc_details.where(ts_in_local_days("created_at", start, end, closed=True))
            .withColumn("escalated", is_escalated("actions_taken_v2")))


def escalation_share(t: SupportTables, as_of: date, days: int = 7) -> DataFrame:
    """Escalated details per unsplit issue list in the closed local window before
    ``as_of``, and their fraction of all escalations."""
    per_issue = conditional_distinct_counts(_recent_details(t, as_of, days), ["issue_v2"], "id", {
        "escalate_count": F.col("escalated")})
    grand_total = per_issue.select(F.sum("escalate_count")).scalar()
    return per_issue.withColumn("escalate_share", ratio("escalate_count", grand_total))


_ESCALATION_WINDOW_SQL = """
WITH w AS (
  SELECT *, coalesce(actions_taken_v2 ILIKE '%Escalate To%', FALSE) AS escalated FROM sf_case_cc_details
  WHERE created_at + INTERVAL 330 MINUTE BETWEEN TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{end} 00:00:00'),
g AS (
  SELECT issue_v2, count(DISTINCT id) FILTER (WHERE escalated) AS escalate_count, count(DISTINCT id) AS total_count
  FROM w GROUP BY issue_v2)"""

ESCALATION_SHARE_SQL = _ESCALATION_WINDOW_SQL.format(start="2024-03-18", end="2024-03-25") + """
SELECT issue_v2, escalate_count, escalate_count::DOUBLE / nullif(sum(escalate_count) OVER (), 0) AS escalate_share
FROM g
"""


def escalation_percentages(t: SupportTables, as_of: date, days: int = 7) -> DataFrame:
    """Per unsplit issue list: escalations, their percent of all escalations, all
    details, and escalations as a percent of all details (2 places, half up)."""
    per_issue = conditional_distinct_counts(_recent_details(t, as_of, days), ["issue_v2"], "id", {
        "escalate_count": F.col("escalated"), "total_count": None})
    all_escalations = per_issue.select(F.sum("escalate_count")).scalar()
    all_details = per_issue.select(F.sum("total_count")).scalar()
    return per_issue.select(
        "issue_v2", "escalate_count",
        rounded_ratio("escalate_count", all_escalations, 100, 2, 10).alias("escal_percn"), "total_count",
        rounded_ratio("escalate_count", all_details, 100, 2, 10).alias("total_percn"))


ESCALATION_PERCENTAGES_SQL = _ESCALATION_WINDOW_SQL.format(start="2024-03-18", end="2024-03-25") + """
SELECT issue_v2, escalate_count,
       round(100 * escalate_count::DECIMAL(38,10) / nullif(sum(escalate_count) OVER (), 0), 2)::DECIMAL(10,2)
         AS escal_percn,
       total_count,
       round(100 * escalate_count::DECIMAL(38,10) / nullif(sum(total_count) OVER (), 0), 2)::DECIMAL(10,2)
         AS total_percn
FROM g
"""


def recent_hot_issue_comments(t: SupportTables, as_of: date, days: int = 5, threshold: int = 500) -> DataFrame:
    """Comments of escalated details of the last ``days`` local days, for issue lists
    with more than ``threshold`` escalated details in that window."""
    escalated = _recent_details(t, as_of, days).where(F.col("escalated"))
    hot = (escalated.where(F.col("issue_v2").isNotNull()).groupBy(F.col("issue_v2").alias("__hot"))
           .agg(F.count_distinct("id").alias("__n")).where(F.col("__n") > threshold))
    return (escalated.join(hot, F.col("issue_v2") == F.col("__hot"), "left_semi")
            .select("issue_v2", map_value("extra_data", COMMENT_KEY).alias("ticket_comment")))


RECENT_HOT_ISSUE_COMMENTS_SQL_TEMPLATE = """
WITH e AS (
  SELECT * FROM sf_case_cc_details
  WHERE coalesce(actions_taken_v2 ILIKE '%Escalate To%', FALSE)
    AND created_at + INTERVAL 330 MINUTE BETWEEN TIMESTAMP '2024-03-20 00:00:00' AND TIMESTAMP '2024-03-25 00:00:00')
SELECT issue_v2, extra_data['Action_Comments__c'] AS ticket_comment FROM e
WHERE issue_v2 IN (SELECT issue_v2 FROM e WHERE issue_v2 IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) > {threshold})
"""
RECENT_HOT_ISSUE_COMMENTS_SQL = RECENT_HOT_ISSUE_COMMENTS_SQL_TEMPLATE.format(threshold=500)


def hot_issue_comments(t: SupportTables, start: date, end: date, threshold: int = 1000) -> DataFrame:
    """Comments of escalated details of tickets opened in the closed local window, for
    issue lists with more than ``threshold`` escalated tickets."""
    cases = t.sf_cases.where(ts_in_local_days("created_at", start, end, closed=True)).select(
        F.col("id").alias("case_id"))
    pairs = (t.sf_case_cc_details.where(is_escalated("actions_taken_v2"))
             .join(cases, F.col("case_cc_id") == F.col("case_id")))
    hot = (pairs.where(F.col("issue_v2").isNotNull()).groupBy(F.col("issue_v2").alias("__hot"))
           .agg(F.count_distinct("case_id").alias("__n")).where(F.col("__n") > threshold))
    return (pairs.join(hot, F.col("issue_v2") == F.col("__hot"), "left_semi")
            .select("issue_v2", map_value("extra_data", COMMENT_KEY).alias("ticket_comment")))


HOT_ISSUE_COMMENTS_SQL_TEMPLATE = """
WITH p AS (
  SELECT d.*, c.id AS case_id FROM sf_case_cc_details d JOIN sf_cases c ON d.case_cc_id = c.id
  WHERE coalesce(d.actions_taken_v2 ILIKE '%Escalate To%', FALSE)
    AND c.created_at + INTERVAL 330 MINUTE BETWEEN TIMESTAMP '2024-03-06 00:00:00' AND TIMESTAMP '2024-03-10 00:00:00')
SELECT issue_v2, extra_data['Action_Comments__c'] AS ticket_comment FROM p
WHERE issue_v2 IN (SELECT issue_v2 FROM p WHERE issue_v2 IS NOT NULL GROUP BY 1
                   HAVING count(DISTINCT case_id) > {threshold})
"""
HOT_ISSUE_COMMENTS_SQL = HOT_ISSUE_COMMENTS_SQL_TEMPLATE.format(threshold=1000)


def comment_words(comment: str | Column) -> Column:
    """Distinct lower-cased words of a comment: runs of letters, marks and digits of any script."""
    found = F.regexp_extract_all(comment, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.array_distinct(F.transform(found, F.lower))


def escalation_comment_terms(t: SupportTables, k: int = 20) -> DataFrame:
    """The ``k`` words (ties stay) that set the escalated comments of each unsplit issue list
    apart from all others.

    A word's score is the number of the issue's comments that hold it, times the logarithm
    of how much more often they do than comments overall.  Only words above the overall
    share count.  Spark cuts each issue to its best words before it shuffles them.
    """
    comments = (t.sf_case_cc_details.where(is_escalated("actions_taken_v2"))
                .select("issue_v2", map_value("extra_data", COMMENT_KEY).alias("comment"))
                .where(F.col("issue_v2").isNotNull() & F.col("comment").isNotNull()))
    per_issue = comments.groupBy(F.col("issue_v2").alias("__issue")).agg(F.count(F.lit(1)).alias("n"))
    everything = comments.agg(F.count(F.lit(1)).alias("all")).scalar()
    words = (comments.select("issue_v2", F.explode(comment_words("comment")).alias("word"))
             .groupBy("issue_v2", "word").agg(F.count(F.lit(1)).alias("comments"))
             .withColumn("everywhere", F.sum("comments").over(Window.partitionBy("word")))
             .join(per_issue, F.col("issue_v2") == F.col("__issue")).withColumn("everything", everything))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("comments", "everything", "everywhere", "n")}
    lift = (F.col("comments") / F.col("n")) / (F.col("everywhere") / F.col("everything"))
    scored = words.where(wide["comments"] * wide["everything"] > wide["everywhere"] * wide["n"]).select(
        "issue_v2", "word", "comments", F.round(F.col("comments") * F.log(lift), 9).alias("score"))
    return rank_within(scored, ["issue_v2"], [F.desc("score")], "rank").where(F.col("rank") <= k)


ESCALATION_COMMENT_TERMS_SQL = """
WITH c AS (
  SELECT row_number() OVER () AS row, issue_v2, extra_data['Action_Comments__c'] AS comment FROM sf_case_cc_details
  WHERE actions_taken_v2 ILIKE '%Escalate To%' AND issue_v2 IS NOT NULL AND extra_data['Action_Comments__c'] IS NOT NULL),
w AS (SELECT DISTINCT row, issue_v2, lower(unnest(regexp_extract_all(comment, '[\\p{L}\\p{M}\\p{N}]+'))) AS word FROM c),
p AS (SELECT issue_v2, word, count(*) AS comments FROM w GROUP BY 1, 2),
s AS (
  SELECT p.issue_v2, word, comments, sum(comments) OVER (PARTITION BY word) AS everywhere, n, (SELECT count(*) FROM c) AS everything
  FROM p JOIN (SELECT issue_v2, count(*) AS n FROM c GROUP BY 1) i ON i.issue_v2 = p.issue_v2),
r AS (
  SELECT issue_v2, word, comments,
         round(comments * ln((comments::DOUBLE / n) / (everywhere::DOUBLE / everything)), 9) AS score
  FROM s WHERE comments * everything > everywhere * n)
SELECT issue_v2, word, comments, score, CAST(rank() OVER (PARTITION BY issue_v2 ORDER BY score DESC) AS INTEGER) AS rank
FROM r QUALIFY rank() OVER (PARTITION BY issue_v2 ORDER BY score DESC) <= 20
"""


def escalation_rate(t: SupportTables, as_of: date, days: int = 5) -> DataFrame:
    """One value: escalated details over all details of the closed local window."""
    d = _recent_details(t, as_of, days)
    return d.agg(ratio(F.count_distinct(F.when(F.col("escalated"), F.col("id"))), F.count_distinct("id"))
                 .alias("escalation_rate"))


ESCALATION_RATE_SQL = """
SELECT (count(DISTINCT id) FILTER (WHERE coalesce(actions_taken_v2 ILIKE '%Escalate To%', FALSE)))::DOUBLE
         / nullif(count(DISTINCT id), 0) AS escalation_rate
FROM sf_case_cc_details
WHERE created_at + INTERVAL 330 MINUTE BETWEEN TIMESTAMP '2024-03-20 00:00:00' AND TIMESTAMP '2024-03-25 00:00:00'
"""


def _resolution_seconds():
    return epoch_seconds_rounded("closed_at") - epoch_seconds_rounded("created_at")


def ticket_resolution_flags(t: SupportTables) -> DataFrame:
    """Resolution time of every ticket in whole seconds, with cumulative flags for
    closing within 10 s, 4 hours, 1 day and 2 days."""
    c = t.sf_cases.withColumn("resolution_seconds", _resolution_seconds())
    flags = resolution_flags("resolution_seconds")
    return c.select("id", "resolution_seconds", *[flags[name].alias(name) for name, _ in RESOLUTION_LIMITS])


_SQL_RESOLUTION = ("((epoch_us(closed_at) + 500000) // 1000000) - ((epoch_us(created_at) + 500000) // 1000000)")

TICKET_RESOLUTION_FLAGS_SQL = f"""
WITH c AS (SELECT id, {_SQL_RESOLUTION} AS resolution_seconds FROM sf_cases)
SELECT id, resolution_seconds,
       CASE WHEN resolution_seconds <= 10 THEN 1 ELSE 0 END AS fcr,
       CASE WHEN resolution_seconds <= 14400 THEN 1 ELSE 0 END AS resolved_in_four_hours,
       CASE WHEN resolution_seconds <= 86400 THEN 1 ELSE 0 END AS resolved_in_a_day,
       CASE WHEN resolution_seconds <= 172800 THEN 1 ELSE 0 END AS resolved_in_2_day
FROM c
"""


def ticket_resolution_sla(t: SupportTables, start: date, end: date) -> DataFrame:
    """Tickets opened in local ``[start, end]`` (whole days) per month, region, stage,
    issue, raiser, order and resolution flags, with the order's region, vehicle and
    creation time (tickets whose order is unknown drop out)."""
    cases = (t.sf_cases.where(ts_in_local_days("created_at", start, end + timedelta(days=1), closed=True))
             .withColumn("resolution_seconds", _resolution_seconds()))
    flags = resolution_flags("resolution_seconds")
    cases = cases.select(F.col("id").alias("case_id"), month_start(local_date("created_at")).alias("month"),
                         *[flags[name].alias(name) for name, _ in RESOLUTION_LIMITS])
    details = t.sf_case_cc_details.select("case_cc_id", "geo_region_name", "order_stage_v2", "issue_v2",
                                          "raised_by", "crn")
    flag_cols = ["resolved_in_four_hours", "resolved_in_a_day", "resolved_in_2_day", "fcr"]
    grouped = (cases.join(details, F.col("case_id") == F.col("case_cc_id"), "left")
               .groupBy("month", "geo_region_name", "order_stage_v2", "issue_v2", "raised_by", "crn", *flag_cols)
               .agg(F.count(F.lit(1)).alias("tickets")))
    orders = t.spot_orders.select(F.col("order_id").alias("__crn"), "geo_region_id", "vehicle_id",
                                  F.col("created_at").alias("order_created"))
    return grouped.join(orders, F.col("crn") == F.col("__crn")).drop("__crn")


TICKET_RESOLUTION_SLA_SQL = f"""
WITH c AS (
  SELECT id, CAST(date_trunc('month', CAST(created_at + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS month,
         {_SQL_RESOLUTION} AS d
  FROM sf_cases
  WHERE created_at + INTERVAL 330 MINUTE BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-03-01 00:00:00'),
g AS (
  SELECT c.month, dd.geo_region_name, dd.order_stage_v2, dd.issue_v2, dd.raised_by, dd.crn,
         CASE WHEN d <= 14400 THEN 1 ELSE 0 END AS resolved_in_four_hours,
         CASE WHEN d <= 86400 THEN 1 ELSE 0 END AS resolved_in_a_day,
         CASE WHEN d <= 172800 THEN 1 ELSE 0 END AS resolved_in_2_day,
         CASE WHEN d <= 10 THEN 1 ELSE 0 END AS fcr,
         count(*) AS tickets
  FROM c LEFT JOIN sf_case_cc_details dd ON dd.case_cc_id = c.id
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
SELECT g.*, o.geo_region_id, o.vehicle_id, o.created_at AS order_created
FROM g JOIN spot_orders o ON g.crn = o.order_id
"""


def _day_bucket(ts: str) -> F.Column:
    """The first local day D for which ``ts`` is at or before the end of D."""
    return F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), to_local(ts)))


def ticket_backlog_daily(t: SupportTables, start: date, end: date) -> DataFrame:
    """Tickets still open at the end of each local day in ``[start, end]``, with the
    tickets opened and closed that day.

    Open at the end of D = created by then minus created-and-closed by then.  Each
    ticket contributes to two cumulative counts bucketed by day, so the job is two
    aggregations over the tickets and a running sum over the days of the range.
    """
    c = t.sf_cases
    n_days = (end - start).days + 1
    spine = c.sparkSession.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("local_date"))
    lo, hi = F.lit(start), F.lit(end)

    def cumulative(bucket: F.Column, name: str) -> DataFrame:
        return (c.select(bucket.alias("__b")).where(F.col("__b").isNotNull())
                .select(F.greatest("__b", lo).alias("__b")).where(F.col("__b") <= hi)
                .groupBy(F.col("__b").alias("local_date")).agg(F.count(F.lit(1)).alias(name)))

    created = cumulative(_day_bucket("created_at"), "created_by")
    done = F.when(F.col("closed_at").isNotNull(), _day_bucket(F.greatest("created_at", "closed_at")))
    resolved = cumulative(done, "resolved_by")
    opened = (c.select(local_date("created_at").alias("local_date")).groupBy("local_date")
              .agg(F.count(F.lit(1)).alias("opened")))
    closed = (c.where(F.col("closed_at").isNotNull()).select(local_date("closed_at").alias("local_date"))
              .groupBy("local_date").agg(F.count(F.lit(1)).alias("closed")))
    days = (spine.join(created, "local_date", "left").join(resolved, "local_date", "left")
            .join(opened, "local_date", "left").join(closed, "local_date", "left")
            .fillna(0, subset=["created_by", "resolved_by", "opened", "closed"]))
    running = Window.orderBy("local_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("local_date",
                       (F.sum("created_by").over(running) - F.sum("resolved_by").over(running)).alias("open_tickets"),
                       "opened", "closed")


def _backlog_sql() -> str:
    return """
WITH days AS (
  SELECT CAST(d AS DATE) AS local_date
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) g(d))
SELECT local_date,
       (SELECT count(*) FROM sf_cases c
        WHERE c.created_at <= CAST(local_date + 1 AS TIMESTAMP) - INTERVAL 330 MINUTE
          AND (c.closed_at IS NULL OR c.closed_at > CAST(local_date + 1 AS TIMESTAMP) - INTERVAL 330 MINUTE))
         AS open_tickets,
       (SELECT count(*) FROM sf_cases c WHERE CAST(c.created_at + INTERVAL 330 MINUTE AS DATE) = local_date) AS opened,
       (SELECT count(*) FROM sf_cases c WHERE CAST(c.closed_at + INTERVAL 330 MINUTE AS DATE) = local_date) AS closed
FROM days
"""


TICKET_BACKLOG_DAILY_SQL = _backlog_sql()


def fcr_rate_by_issue_month(t: SupportTables) -> DataFrame:
    """Per local month of ticket creation and issue token: tickets, and tickets
    resolved at first contact and within four hours, a day and two days."""
    rows = _case_tokens(t).withColumn(
        "resolution_seconds", epoch_seconds_rounded("closed_at") - epoch_seconds_rounded("case_created_at"))
    flags = resolution_flags("resolution_seconds")
    rows = rows.withColumn("month", month_start(local_date("case_created_at")))
    agg = conditional_distinct_counts(rows, ["month", "reason"], "case_id", {
        "tickets": None,
        "fcr_tickets": flags["fcr"] == 1,
        "four_hour_tickets": flags["resolved_in_four_hours"] == 1,
        "one_day_tickets": flags["resolved_in_a_day"] == 1,
        "two_day_tickets": flags["resolved_in_2_day"] == 1,
    })
    return agg.withColumn("fcr_rate", ratio("fcr_tickets", "tickets"))


FCR_RATE_BY_ISSUE_MONTH_SQL = _CASE_TOKENS_SQL + """,
r AS (
  SELECT *, CAST(date_trunc('month', CAST(case_created_at + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS month,
         ((epoch_us(closed_at) + 500000) // 1000000) - ((epoch_us(case_created_at) + 500000) // 1000000) AS d
  FROM k)
SELECT month, reason, count(DISTINCT case_id) AS tickets,
       count(DISTINCT case_id) FILTER (WHERE d <= 10) AS fcr_tickets,
       count(DISTINCT case_id) FILTER (WHERE d <= 14400) AS four_hour_tickets,
       count(DISTINCT case_id) FILTER (WHERE d <= 86400) AS one_day_tickets,
       count(DISTINCT case_id) FILTER (WHERE d <= 172800) AS two_day_tickets,
       (count(DISTINCT case_id) FILTER (WHERE d <= 10))::DOUBLE / count(DISTINCT case_id) AS fcr_rate
FROM r GROUP BY 1, 2
"""


def weekly_escalation_trend(t: SupportTables) -> DataFrame:
    """Per local week and unsplit issue list: details, escalated details and the rate."""
    d = t.sf_case_cc_details.withColumn("week", week_start(local_date("created_at")))
    agg = conditional_distinct_counts(d, ["week", "issue_v2"], "id", {
        "details": None, "escalated": is_escalated("actions_taken_v2")})
    return agg.withColumn("escalation_rate", ratio("escalated", "details"))


WEEKLY_ESCALATION_TREND_SQL = """
SELECT CAST(date_trunc('week', CAST(created_at + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS week, issue_v2,
       count(DISTINCT id) AS details,
       count(DISTINCT id) FILTER (WHERE coalesce(actions_taken_v2 ILIKE '%Escalate To%', FALSE)) AS escalated,
       (count(DISTINCT id) FILTER (WHERE coalesce(actions_taken_v2 ILIKE '%Escalate To%', FALSE)))::DOUBLE
         / count(DISTINCT id) AS escalation_rate
FROM sf_case_cc_details GROUP BY 1, 2
"""


def frequent_issue_tokens(t: SupportTables, share: float = 0.05) -> DataFrame:
    """Issue tokens making up at least ``share`` of a local month's token mentions.

    Counts are exact: tokens per month are few, so a partial hash aggregate is
    already as cheap as a sketch, and exact counts meet any error bound.
    """
    tokens = _issue_tokens(t.sf_case_cc_details).withColumn("month", month_start(local_date("created_at")))
    per_token = tokens.groupBy("month", "reason").agg(F.count(F.lit(1)).alias("approx_count"))
    per_month = tokens.groupBy(F.col("month").alias("__m")).agg(F.count(F.lit(1)).alias("__n"))
    return (per_token.join(per_month, F.col("month") == F.col("__m"))
            .where(F.col("approx_count") >= F.col("__n") * F.lit(share))
            .select("month", "reason", "approx_count"))


def ticket_reopen_rate(t: SupportTables) -> DataFrame:
    """Per local month of ticket creation and issue token: closed tickets, those with
    a detail row written after the close (reopened), and the reopen rate."""
    rows = _case_tokens(t).where(F.col("closed_at").isNotNull())
    later = (t.sf_case_cc_details.select(F.col("case_cc_id").alias("__case"), F.col("created_at").alias("__at")))
    cases = t.sf_cases.where(F.col("closed_at").isNotNull()).select(F.col("id").alias("__cid"), "closed_at")
    reopened = (cases.join(later, (F.col("__cid") == F.col("__case")) & (F.col("__at") > F.col("closed_at")),
                           "left_semi").select(F.col("__cid").alias("__reopened")).withColumn("reopened", F.lit(True)))
    rows = (rows.join(reopened, F.col("case_id") == F.col("__reopened"), "left")
            .withColumn("month", month_start(local_date("case_created_at"))))
    agg = conditional_distinct_counts(rows, ["month", "reason"], "case_id", {
        "closed_tickets": None, "reopened_tickets": F.coalesce(F.col("reopened"), F.lit(False))})
    return agg.withColumn("reopen_rate", ratio("reopened_tickets", "closed_tickets"))


TICKET_REOPEN_RATE_SQL = _CASE_TOKENS_SQL + """,
r AS (
  SELECT k.*, CAST(date_trunc('month', CAST(case_created_at + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS month,
         EXISTS (SELECT 1 FROM sf_case_cc_details d WHERE d.case_cc_id = k.case_id AND d.created_at > k.closed_at)
           AS reopened
  FROM k WHERE closed_at IS NOT NULL)
SELECT month, reason, count(DISTINCT case_id) AS closed_tickets,
       count(DISTINCT case_id) FILTER (WHERE reopened) AS reopened_tickets,
       (count(DISTINCT case_id) FILTER (WHERE reopened))::DOUBLE / count(DISTINCT case_id) AS reopen_rate
FROM r GROUP BY 1, 2
"""
