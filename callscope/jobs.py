"""Batch entry points: each reads the tables stored under ``path`` and runs one
report with its standard parameters, returning a lazy DataFrame.

The standard reporting dates below describe the quarter the reports cover; every
report function in ``callscope.plans`` takes its dates as arguments.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from callscope.plans import (calls, feed, identity, ivr, models, orders, outbound, quality, report_pack, sketches,
                             staffing, test_drivers, tickets, timeline)
from callscope.session import fresh_scratch_path
from callscope.streaming import jobs as streams
from callscope.sources.tables import SupportTables

AS_OF = date(2024, 3, 25)
QUARTER_START = date(2024, 1, 1)
MONTH_START, MONTH_END = date(2024, 2, 1), date(2024, 3, 1)
CUTOFF_MONTH = date(2024, 2, 29)
HOT_WINDOW = (date(2024, 3, 6), date(2024, 3, 10))
SLA_MONTH = (date(2024, 2, 1), date(2024, 2, 29))
QUARTER_END = date(2024, 3, 31)
CALLBACK_START = date(2024, 3, 1)


def _tables(spark: SparkSession, path: str) -> SupportTables:
    return SupportTables(spark, path)


# Orders
def daily_order_counts(spark: SparkSession, path: str) -> DataFrame:
    """Orders per local pickup day over the five days before the reporting date."""
    return orders.daily_order_counts(_tables(spark, path), AS_OF, 5)


def daily_region_order_counts(spark: SparkSession, path: str) -> DataFrame:
    """Orders per local pickup day and region over the five days before the reporting date."""
    return orders.daily_region_order_counts(_tables(spark, path), AS_OF, 5)


def vehicle_order_counts(spark: SparkSession, path: str) -> DataFrame:
    """Orders per vehicle over the five days before the reporting date."""
    return orders.vehicle_order_counts(_tables(spark, path), AS_OF, 5)


def driverless_orders(spark: SparkSession, path: str) -> DataFrame:
    """Orders of the previous local week that never got a driver."""
    return orders.driverless_orders(_tables(spark, path), AS_OF, 1)


def order_outcome_labels(spark: SparkSession, path: str) -> DataFrame:
    """Outcome label of every eligible order."""
    return orders.order_outcome_labels(_tables(spark, path))


def non_two_wheeler_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customers with a completed non-two-wheeler order up to the cutoff month."""
    return orders.non_two_wheeler_customers(_tables(spark, path), CUTOFF_MONTH)


def weekly_contact_rate(spark: SparkSession, path: str) -> DataFrame:
    """Weekly contact rates of the quarter up to the reporting date."""
    return orders.weekly_contact_rate(_tables(spark, path), QUARTER_START, AS_OF)


def weekly_contact_rate_excl_test(spark: SparkSession, path: str) -> DataFrame:
    """Contact rates of the previous local week without orders of listed test drivers."""
    return orders.weekly_contact_rate_excl_test(_tables(spark, path), AS_OF)


def weekly_contact_rate_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Weekly contact rates per region of the quarter up to the reporting date."""
    return orders.weekly_contact_rate_by_region(_tables(spark, path), QUARTER_START, AS_OF)


def calls_per_cancelled_order(spark: SparkSession, path: str) -> DataFrame:
    """Calls per cancelled order, per cancel reason and week, for the last four weeks."""
    return orders.calls_per_cancelled_order(_tables(spark, path), AS_OF, 4)


def order_support_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Bookings, pickups, calls, call-backs and tickets of every order, in time order."""
    return timeline.order_support_timeline(_tables(spark, path))


def cancelled_order_call_rate_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Share of cancelled orders with a call, per week, region and attribution."""
    return orders.cancelled_order_call_rate_by_region(_tables(spark, path))


# Inbound calls
def daily_call_counts(spark: SparkSession, path: str) -> DataFrame:
    """Conversations per local day over the five days before the reporting date."""
    return calls.daily_call_counts(_tables(spark, path), AS_OF, 5)


def handle_time_by_segment(spark: SparkSession, path: str) -> DataFrame:
    """Conversations and average handle time per segment for February."""
    return calls.handle_time_by_segment(_tables(spark, path), MONTH_START, MONTH_END)


def daily_handle_time_trend(spark: SparkSession, path: str) -> DataFrame:
    """Average handle time per local day and order/no-order segment."""
    return calls.daily_handle_time_trend(_tables(spark, path))


def unmatched_conversations(spark: SparkSession, path: str) -> DataFrame:
    """February conversations with no call leg."""
    return calls.unmatched_conversations(_tables(spark, path), MONTH_START, MONTH_END)


def conversation_legs_union(spark: SparkSession, path: str) -> DataFrame:
    """Both call-leg tables as one typed, tagged leg table."""
    return calls.conversation_legs_union(_tables(spark, path))


def caller_info_fields(spark: SparkSession, path: str) -> DataFrame:
    """Attribute-map fields and local time parts of every IVR response."""
    return calls.caller_info_fields(_tables(spark, path))


def call_region_vehicle_resolution(spark: SparkSession, path: str) -> DataFrame:
    """Region and vehicle of every driver call."""
    return calls.call_region_vehicle_resolution(_tables(spark, path))


def queue_stage_coarse(spark: SparkSession, path: str) -> DataFrame:
    """Coarse trip stage of every IVR response."""
    return calls.queue_stage_coarse(_tables(spark, path))


def queue_stage_fine(spark: SparkSession, path: str) -> DataFrame:
    """Fine trip stage of every IVR response."""
    return calls.queue_stage_fine(_tables(spark, path))


def latest_leg_per_conversation(spark: SparkSession, path: str) -> DataFrame:
    """Newest call legs of every conversation, ties kept."""
    return calls.latest_leg_per_conversation(_tables(spark, path))


def call_sequence_per_order(spark: SparkSession, path: str) -> DataFrame:
    """Sequence of each IVR response on its order."""
    return calls.call_sequence_per_order(_tables(spark, path))


def late_response_report(spark: SparkSession, path: str) -> DataFrame:
    """Responses written over an hour late, per local day."""
    return calls.late_response_report(_tables(spark, path))


def top_calling_drivers(spark: SparkSession, path: str) -> DataFrame:
    """Top ten drivers by conversations in each local week."""
    return calls.top_calling_drivers(_tables(spark, path))


def hourly_call_profile(spark: SparkSession, path: str) -> DataFrame:
    """Conversations by local weekday and hour."""
    return calls.hourly_call_profile(_tables(spark, path))


def abandon_rate_by_queue_daily(spark: SparkSession, path: str) -> DataFrame:
    """Share of conversations with an abandoned leg, per local day and queue."""
    return calls.abandon_rate_by_queue_daily(_tables(spark, path))


# Phone menu
def keypress_steps(spark: SparkSession, path: str) -> DataFrame:
    """Keys pressed on every abandoned leg, as steps."""
    return ivr.keypress_steps(_tables(spark, path))


def ivr_drop_detail(spark: SparkSession, path: str) -> DataFrame:
    """Abandoned driver calls on the drop IVR with completion flags."""
    return ivr.ivr_drop_detail(_tables(spark, path))


def ivr_drop_summary(spark: SparkSession, path: str) -> DataFrame:
    """Outcome summary of the drop IVR."""
    return ivr.ivr_drop_summary(_tables(spark, path))


def ivr_transit_sample(spark: SparkSession, path: str) -> DataFrame:
    """A repeatable preview of a hundred abandoned driver calls on the transit IVR."""
    return ivr.ivr_transit_sample(_tables(spark, path), 100)


# Test driver accounts
def test_driver_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Drivers flagged as test accounts or listed as such."""
    return test_drivers.test_driver_cohort(_tables(spark, path))


def test_driver_calls_by_stage(spark: SparkSession, path: str) -> DataFrame:
    """Test driver calls per resolved region, vehicle and fine stage."""
    return test_drivers.test_driver_calls_by_stage(_tables(spark, path))


def test_driver_stage_totals(spark: SparkSession, path: str) -> DataFrame:
    """Test driver calls per fine stage, with no region or vehicle filter."""
    return test_drivers.test_driver_stage_totals(_tables(spark, path))


def test_driver_ivr_split(spark: SparkSession, path: str) -> DataFrame:
    """Flagged test driver calls per served region, vehicle and coarse stage."""
    return test_drivers.test_driver_ivr_split(_tables(spark, path))


def test_list_flag_mismatch(spark: SparkSession, path: str) -> DataFrame:
    """Disagreements between the test list and the driver test flag."""
    return test_drivers.test_list_flag_mismatch(_tables(spark, path))


# Tickets
def ticket_issue_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per ticket detail and issue token."""
    return tickets.ticket_issue_rows(_tables(spark, path))


def tickets_by_reason(spark: SparkSession, path: str) -> DataFrame:
    """Tickets per issue token."""
    return tickets.tickets_by_reason(_tables(spark, path))


def tickets_by_raiser_reason(spark: SparkSession, path: str) -> DataFrame:
    """Tickets per raiser and issue token."""
    return tickets.tickets_by_raiser_reason(_tables(spark, path))


def tickets_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Tickets per region name."""
    return tickets.tickets_by_region(_tables(spark, path))


def escalation_share(spark: SparkSession, path: str) -> DataFrame:
    """Escalations per issue list in the last week and their share."""
    return tickets.escalation_share(_tables(spark, path), AS_OF, 7)


def escalation_percentages(spark: SparkSession, path: str) -> DataFrame:
    """Escalation percentages per issue list in the last week."""
    return tickets.escalation_percentages(_tables(spark, path), AS_OF, 7)


def recent_hot_issue_comments(spark: SparkSession, path: str) -> DataFrame:
    """Comments on escalations of issue lists escalated over 500 times in five days."""
    return tickets.recent_hot_issue_comments(_tables(spark, path), AS_OF, 5, 500)


def hot_issue_comments(spark: SparkSession, path: str) -> DataFrame:
    """Comments on escalations of issue lists with over 1,000 escalated tickets."""
    return tickets.hot_issue_comments(_tables(spark, path), *HOT_WINDOW, 1000)


def escalation_comment_terms(spark: SparkSession, path: str) -> DataFrame:
    """Words that set each issue's escalated comments apart."""
    return tickets.escalation_comment_terms(_tables(spark, path))


def escalation_rate(spark: SparkSession, path: str) -> DataFrame:
    """Share of ticket details escalated in the last five days."""
    return tickets.escalation_rate(_tables(spark, path), AS_OF, 5)


def ticket_resolution_flags(spark: SparkSession, path: str) -> DataFrame:
    """Resolution time and flags of every ticket."""
    return tickets.ticket_resolution_flags(_tables(spark, path))


def ticket_resolution_sla(spark: SparkSession, path: str) -> DataFrame:
    """Resolution flags of February tickets per order and segment."""
    return tickets.ticket_resolution_sla(_tables(spark, path), *SLA_MONTH)


def ticket_backlog_daily(spark: SparkSession, path: str) -> DataFrame:
    """Open tickets at the end of each day of the quarter."""
    return tickets.ticket_backlog_daily(_tables(spark, path), QUARTER_START, QUARTER_END)


def fcr_rate_by_issue_month(spark: SparkSession, path: str) -> DataFrame:
    """First-contact resolution rates per month and issue token."""
    return tickets.fcr_rate_by_issue_month(_tables(spark, path))


def weekly_escalation_trend(spark: SparkSession, path: str) -> DataFrame:
    """Escalation rate per local week and issue list."""
    return tickets.weekly_escalation_trend(_tables(spark, path))


def frequent_issue_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Issue tokens with at least 5% of a month's mentions."""
    return tickets.frequent_issue_tokens(_tables(spark, path), 0.05)


def ordered_report_pack(spark: SparkSession, path: str) -> DataFrame:
    """The weekly reports, published under the checkpoint folder in their reading order."""
    reports = (weekly_contact_rate, weekly_contact_rate_excl_test, calls_per_cancelled_order, recent_hot_issue_comments,
               hot_issue_comments)
    frames = {report.__name__: (report(spark, path), report_pack.PACK[report.__name__]) for report in reports}
    return report_pack.ordered_report_pack(frames, fresh_scratch_path(spark, "report-pack"))


# Outbound call-backs
def outbound_requests(spark: SparkSession, path: str) -> DataFrame:
    """Call-back requests of March up to the reporting date."""
    return outbound.outbound_requests(_tables(spark, path), CALLBACK_START, AS_OF)


def outbound_call_legs(spark: SparkSession, path: str) -> DataFrame:
    """Call-back dial legs linked to those requests."""
    return outbound.outbound_call_legs(_tables(spark, path), CALLBACK_START, AS_OF)


def outbound_call_context(spark: SparkSession, path: str) -> DataFrame:
    """Context of the conversations the requests came from."""
    return outbound.outbound_call_context(_tables(spark, path), CALLBACK_START, AS_OF)


def outbound_attempt_facts(spark: SparkSession, path: str) -> DataFrame:
    """One fact row per request, link, leg and context row."""
    return outbound.outbound_attempt_facts(_tables(spark, path), CALLBACK_START, AS_OF)


def outbound_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Call-back funnel per day and segment."""
    return outbound.outbound_funnel(_tables(spark, path), CALLBACK_START, AS_OF)


def outbound_turnaround(spark: SparkSession, path: str) -> DataFrame:
    """Turnaround of the first three dials, attempts and connections per request."""
    return outbound.outbound_turnaround(_tables(spark, path), CALLBACK_START, AS_OF)


def outbound_connect_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Percentiles of the dial number at which call-backs connect."""
    return outbound.outbound_connect_percentiles(_tables(spark, path), CALLBACK_START, AS_OF)


def outbound_tat_by_city_daily(spark: SparkSession, path: str) -> DataFrame:
    """Daily median and 90th percentile first-dial turnaround per city."""
    return outbound.outbound_tat_by_city_daily(_tables(spark, path), CALLBACK_START, AS_OF)


def approx_first_dial_tat_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate first-dial turnaround percentiles per day and city, all history."""
    return outbound.approx_first_dial_tat_percentiles(_tables(spark, path))


def outbound_daily_load(spark: SparkSession, path: str) -> DataFrame:
    """Daily call-back load into a new set of report tables under the checkpoint
    folder; returns the funnel rows written."""
    target = fresh_scratch_path(spark, "outbound-load")
    return outbound.outbound_daily_load(_tables(spark, path), target, AS_OF, default_start=CALLBACK_START)



def repeat_callback_mobiles(spark: SparkSession, path: str) -> DataFrame:
    """Mobiles asking for a call-back more than once a day."""
    return outbound.repeat_callback_mobiles(_tables(spark, path))


# Loads and data quality
def report_append_with_load_time(spark: SparkSession, path: str) -> DataFrame:
    """Append the daily call counts to a new report table, stamped with the local
    time of the run, and read the table back."""
    target = fresh_scratch_path(spark, "daily-call-counts")
    loaded_at = datetime.now(timezone.utc).replace(tzinfo=None) + timedelta(hours=5, minutes=30)
    return calls.report_append_with_load_time(_tables(spark, path), target, AS_OF, loaded_at)


def call_leg_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Validate the call legs into new clean and quarantine tables; returns the
    quarantined legs with the rules they break."""
    root = fresh_scratch_path(spark, "leg-quality")
    return quality.call_leg_quarantine(_tables(spark, path), f"{root}/clean", f"{root}/quarantine")


def response_feed_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Typed IVR responses from the raw message feed, in new response and quarantine tables."""
    root = fresh_scratch_path(spark, "response-feed")
    return feed.response_feed_ingest(_tables(spark, path), f"{root}/responses", f"{root}/quarantine")


def reference_integrity_report(spark: SparkSession, path: str) -> DataFrame:
    """Unmatched references per relation between tables."""
    return quality.reference_integrity_report(_tables(spark, path))


def disposition_link_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Distinct request-to-leg links with their copy counts."""
    return quality.disposition_link_dedup(_tables(spark, path))


# Approximate and graph reports
def approx_daily_distinct_conversations(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct conversations per local day and city."""
    return sketches.approx_daily_distinct_conversations(_tables(spark, path))


def approx_distinct_phones_daily(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct phones reached per local day and campaign."""
    return sketches.approx_distinct_phones_daily(_tables(spark, path))


def contact_identity_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Conversations grouped by shared phones and call-back mobiles."""
    return identity.contact_identity_clusters(_tables(spark, path))



# Streams: each runs over everything available, then returns its result table.
def _stream(spark: SparkSession, name: str, start, read) -> DataFrame:
    root = fresh_scratch_path(spark, f"stream-{name}")
    streams.run_to_end(start(root))
    return read(spark, root)


def call_counts_stream(spark: SparkSession, path: str) -> DataFrame:
    """Daily conversation counts maintained from the response stream."""
    return _stream(spark, "call-counts", lambda root: streams.start_call_counts(spark, path, root),
                   streams.read_call_counts)


def escalation_rate_stream(spark: SparkSession, path: str) -> DataFrame:
    """Daily escalation rate maintained from the ticket-detail stream."""
    return _stream(spark, "escalation-rate", lambda root: streams.start_escalation_rate(spark, path, root),
                   streams.read_escalation_rate)


def driver_call_sessions_stream(spark: SparkSession, path: str) -> DataFrame:
    """Driver IVR sessions (30-minute silence) maintained from the response stream."""
    return _stream(spark, "driver-sessions", lambda root: streams.start_driver_sessions(spark, path, root),
                   streams.read_driver_sessions)


def disposition_link_dedup_stream(spark: SparkSession, path: str) -> DataFrame:
    """Distinct request-to-leg links passed on once from the link stream."""
    return _stream(spark, "link-dedup", lambda root: streams.start_link_dedup(spark, path, root),
                   streams.read_link_dedup)


def outbound_request_stream_archive(spark: SparkSession, path: str) -> DataFrame:
    """Call-back requests landed from the stream in a date-partitioned table."""
    return _stream(spark, "request-archive", lambda root: streams.start_request_archive(spark, path, root),
                   streams.read_request_archive)


def outbound_funnel_stream(spark: SparkSession, path: str) -> DataFrame:
    """The call-back funnel over all requests, maintained from the request stream."""
    tables = _tables(spark, path)
    return _stream(spark, "funnel", lambda root: streams.start_outbound_funnel(spark, path, tables, root),
                   streams.read_outbound_funnel)


def overdue_callbacks_stream(spark: SparkSession, path: str) -> DataFrame:
    """Call-back requests not dialled within 15 minutes, maintained from four streams."""
    return _stream(spark, "overdue-callbacks", lambda root: streams.start_overdue_callbacks(spark, path, root),
                   streams.read_overdue_callbacks)


# Models
def escalation_classifier(spark: SparkSession, path: str) -> DataFrame:
    """Escalation probability of the last two weeks' ticket details."""
    return models.escalation_classifier(_tables(spark, path))


def untagged_ticket_issues(spark: SparkSession, path: str) -> DataFrame:
    """A likely issue for every ticket detail that has none; measured quality goes to a new table."""
    return models.untagged_ticket_issues(_tables(spark, path), fresh_scratch_path(spark, "issue-quality"))


def call_volume_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Two-week forecast of daily conversations per city."""
    return models.call_volume_forecast(_tables(spark, path))


def callback_connect_model(spark: SparkSession, path: str) -> DataFrame:
    """Connect probability of call-back dials per hour, city, stage, vehicle and dial."""
    return models.callback_connect_model(_tables(spark, path))



# Further reports
def weekly_handle_time_by_vehicle(spark: SparkSession, path: str) -> DataFrame:
    """Average handle time per local week, order/no-order segment and vehicle type."""
    return calls.weekly_handle_time_by_vehicle(_tables(spark, path))


def callback_retry_gap(spark: SparkSession, path: str) -> DataFrame:
    """Connect rate of repeat call-back dials by the gap since the previous dial."""
    return outbound.callback_retry_gap(_tables(spark, path))


def ticket_reopen_rate(spark: SparkSession, path: str) -> DataFrame:
    """Closed tickets with later detail rows, per month and issue token."""
    return tickets.ticket_reopen_rate(_tables(spark, path))


def agent_handle_time(spark: SparkSession, path: str) -> DataFrame:
    """Legs, connect rate, conversations and handle time per agent and local week."""
    return calls.agent_handle_time(_tables(spark, path))


def ivr_flow_by_city(spark: SparkSession, path: str) -> DataFrame:
    """Drop-IVR no-input, completion and repeat-caller shares per city and week."""
    return ivr.ivr_flow_by_city(_tables(spark, path))


def callback_dial_sla(spark: SparkSession, path: str) -> DataFrame:
    """Share of call-back requests first dialled within 15, 30 and 60 minutes per day and city."""
    return outbound.callback_dial_sla(_tables(spark, path))


def agent_first_contact_resolution(spark: SparkSession, path: str) -> DataFrame:
    """Per agent and week, conversations whose caller did not start another within 7 days."""
    return calls.agent_first_contact_resolution(_tables(spark, path))


def reorder_after_contact(spark: SparkSession, path: str) -> DataFrame:
    """Share of orders followed by another within thirty days, with and without a call."""
    return orders.reorder_after_contact(_tables(spark, path), AS_OF)


def agent_occupancy(spark: SparkSession, path: str) -> DataFrame:
    """Logged-in, busy and idle time per agent and week."""
    return staffing.agent_occupancy(_tables(spark, path))


def peak_concurrent_calls(spark: SparkSession, path: str) -> DataFrame:
    """Most calls in progress at once in each local hour."""
    return staffing.peak_concurrent_calls(_tables(spark, path))
