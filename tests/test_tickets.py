from datetime import date

import pytest

from callscope import jobs
from callscope.plans import tickets
from callscope.sources.tables import SupportTables
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (jobs.ticket_issue_rows, tickets.TICKET_ISSUE_ROWS_SQL),
    (jobs.tickets_by_reason, tickets.TICKETS_BY_REASON_SQL),
    (jobs.tickets_by_raiser_reason, tickets.TICKETS_BY_RAISER_REASON_SQL),
    (jobs.tickets_by_region, tickets.TICKETS_BY_REGION_SQL),
    (jobs.escalation_share, tickets.ESCALATION_SHARE_SQL),
    (jobs.escalation_percentages, tickets.ESCALATION_PERCENTAGES_SQL),
    (jobs.escalation_comment_terms, tickets.ESCALATION_COMMENT_TERMS_SQL),
    (jobs.escalation_rate, tickets.ESCALATION_RATE_SQL),
    (jobs.ticket_resolution_flags, tickets.TICKET_RESOLUTION_FLAGS_SQL),
    (jobs.ticket_resolution_sla, tickets.TICKET_RESOLUTION_SLA_SQL),
    (jobs.ticket_backlog_daily, tickets.TICKET_BACKLOG_DAILY_SQL),
    (jobs.fcr_rate_by_issue_month, tickets.FCR_RATE_BY_ISSUE_MONTH_SQL),
    (jobs.weekly_escalation_trend, tickets.WEEKLY_ESCALATION_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    rows = assert_same_rows(job(spark, sf_dir), duck, sql)
    assert rows, "expected a non-empty result"


@pytest.mark.parametrize("job,sql", [
    (jobs.recent_hot_issue_comments, tickets.RECENT_HOT_ISSUE_COMMENTS_SQL),
    (jobs.hot_issue_comments, tickets.HOT_ISSUE_COMMENTS_SQL),
])
def test_hot_comments_at_standard_thresholds(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def _busiest(duck, sql):
    _, rows = duck_rows(duck, sql)
    return max(n for (n,) in rows)


def test_hot_comments_at_low_thresholds(spark, sf_dir, duck):
    t = SupportTables(spark, sf_dir)
    top = _busiest(duck, """
        SELECT count(DISTINCT id) FROM sf_case_cc_details
        WHERE coalesce(actions_taken_v2 ILIKE '%Escalate To%', FALSE) AND issue_v2 IS NOT NULL
          AND created_at + INTERVAL 330 MINUTE BETWEEN TIMESTAMP '2024-03-20' AND TIMESTAMP '2024-03-25'
        GROUP BY issue_v2""")
    recent = tickets.recent_hot_issue_comments(t, date(2024, 3, 25), 5, top - 1)
    sql = tickets.RECENT_HOT_ISSUE_COMMENTS_SQL_TEMPLATE.format(threshold=top - 1)
    assert assert_same_rows(recent, duck, sql)
    top = _busiest(duck, """
        SELECT count(DISTINCT c.id) FROM sf_case_cc_details d JOIN sf_cases c ON d.case_cc_id = c.id
        WHERE coalesce(d.actions_taken_v2 ILIKE '%Escalate To%', FALSE) AND d.issue_v2 IS NOT NULL
          AND c.created_at + INTERVAL 330 MINUTE BETWEEN TIMESTAMP '2024-03-06' AND TIMESTAMP '2024-03-10'
        GROUP BY d.issue_v2""")
    hot = tickets.hot_issue_comments(t, date(2024, 3, 6), date(2024, 3, 10), top - 1)
    assert assert_same_rows(hot, duck, tickets.HOT_ISSUE_COMMENTS_SQL_TEMPLATE.format(threshold=top - 1))


def test_frequent_tokens_meet_the_share_bounds(spark, sf_dir, duck):
    share = 0.05
    out = {(r.month, r.reason): r.approx_count for r in jobs.frequent_issue_tokens(spark, sf_dir).collect()}
    _, exact = duck_rows(duck, """
        SELECT CAST(date_trunc('month', CAST(created_at + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS month, reason,
               count(*) AS n, sum(count(*)) OVER (PARTITION BY 1) AS total
        FROM (""" + tickets._TOKENS_SQL + """) GROUP BY 1, 2""")
    totals = {}
    for month, _, n, _ in exact:
        totals[month] = totals.get(month, 0) + n
    assert out
    for month, reason, n, _ in exact:
        big = totals[month]
        if n >= share * big:
            assert (month, reason) in out
        if n < (share - 0.01) * big:
            assert (month, reason) not in out
        if (month, reason) in out:
            assert abs(out[(month, reason)] - n) <= 0.01 * big
