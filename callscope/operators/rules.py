"""Rule-based labels.  Each rule list is evaluated in order and the first match wins.

Substring tests ignore case, and ``_`` inside a pattern matches any single
character (the rules are SQL ``ILIKE`` patterns).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions.text import contains_ci, map_value
from callscope.functions.timeframes import col

# Stage words of a call-back request's stored stage, in rule order, each giving
# itself as the label; 'unknown' means the location could not be fetched.
REQUEST_STAGE_WORDS = ("accept", "transit", "start", "drop", "end", "nor")

# Queue-name words of the coarse stage, in rule order; each gives '<word>_vicinity'.
COARSE_QUEUE_WORDS = ("accept", "start", "end", "transit", "nor", "drop")

# Queue-name patterns of the fine stage that give themselves as the label, in order.
FINE_QUEUE_PATTERNS = ("start_trip_vicinity", "end_trip_vicinity", "start_trip", "end_trip",
                       "end_job", "accept_vicinity")

# Platform-attributed cancel reasons.
PLATFORM_CANCEL_REASONS = (68, 70, 79, 80)

# Dispositions that count as an attempted dial.
ATTEMPTED_DISPOSITIONS = ("CONNECTED", "CALL_DROP", "CALL_NOT_PICKED", "BUSY", "CALL_HANGUP")

# Request statuses that make a call-back request ineligible.
EXCLUDED_REQUEST_STATUSES = (2, 5)

TWO_WHEELER_VEHICLE = 97

OUTCOME_COMPLETED = "completed"
OUTCOME_UNATTRIBUTED = "cancelled without attribution platform"
OUTCOME_ATTRIBUTED = "cancelled with attribution platform"


def first_match(rules: Iterable[tuple[Column, Column | str]], default: Column | str | None) -> Column:
    """``CASE WHEN`` chain built from (condition, label) pairs."""
    expr = None
    for cond, label in rules:
        lab = F.lit(label) if isinstance(label, str) else label
        expr = F.when(cond, lab) if expr is None else expr.when(cond, lab)
    dflt = F.lit(default) if isinstance(default, str) or default is None else default
    return dflt if expr is None else expr.otherwise(dflt)


def request_stage(stage: str | Column = "order_call_stage") -> Column:
    """Stage label of a call-back request from its stored stage text."""
    s = col(stage)
    rules = [(contains_ci(s, w), w) for w in REQUEST_STAGE_WORDS]
    rules.append((contains_ci(s, "unknown"), "unable_to_fetch_location"))
    return first_match(rules, "other")


def queue_stage_coarse(queue: str | Column = "queue_name") -> Column:
    """Coarse trip stage of an IVR response from its queue name."""
    q = col(queue)
    rules = [(contains_ci(q, w), f"{w}_vicinity") for w in COARSE_QUEUE_WORDS]
    rules += [(contains_ci(q, "Default_Unknown"), "default_unknown"),
              (contains_ci(q, "none"), "none_vicinity")]
    return first_match(rules, "other_vicinity")


def queue_stage_fine(queue: str | Column = "queue_name", ivr: str | Column = "ivr",
                     caller_info: str | Column = "caller_info",
                     unknown_label: str = "unknown_vicinity") -> Column:
    """Fine trip stage: the stored stage when present, else rules over queue and IVR."""
    q, i = col(queue), col(ivr)
    transit = contains_ci(q, "transit")
    rules = [(contains_ci(q, "nor"), "nor")]
    rules += [(contains_ci(q, p), p) for p in FINE_QUEUE_PATTERNS]
    rules += [
        (transit & (contains_ci(i, "transit_partner") | contains_ci(i, "none")), "start_end_transit"),
        (transit & contains_ci(i, "accept_vicinity_no_waypoint"), "accept_start_transit"),
        (transit, "transit_vicinity"),
        (contains_ci(q, "unknown"), unknown_label),
    ]
    return F.coalesce(map_value(caller_info, "order_call_stage"), first_match(rules, "unknown"))


def order_outcome(status: str | Column = "status", reason: str | Column = "cancel_reason_id",
                  platform_reasons: Sequence[int] = PLATFORM_CANCEL_REASONS) -> Column:
    """Completed, or cancelled with or without platform attribution.

    A cancellation with no reason counts as attributed (``NULL NOT IN`` is unknown).
    """
    s, r = col(status), col(reason)
    return first_match([
        ((s == 5) & r.isNotNull() & ~r.isin(*platform_reasons), OUTCOME_UNATTRIBUTED),
        (s == 5, OUTCOME_ATTRIBUTED),
    ], OUTCOME_COMPLETED)


def caller_label(caller_type: str | Column = "caller_type") -> Column:
    c = col(caller_type)
    return first_match([(c == 0, "Unknown"), (c == 1, "Driver"), (c == 2, "Customer")], "ND")


def order_status_label(status: str | Column = "status") -> Column:
    s = col(status)
    return first_match([(s.isNull(), "NOR"), (s == 4, "Completed")], "Cancelled")


def order_link_label(order_id: str | Column = "order_id") -> Column:
    return F.when(col(order_id).isNull(), F.lit("NOR")).otherwise(F.lit("OR"))


def vehicle_label(vehicle_id: str | Column = "vehicle_id") -> Column:
    v = col(vehicle_id)
    return first_match([(v.isNull(), "ND"), (v == TWO_WHEELER_VEHICLE, "2w")], "Trucks")


def drop_ivr_completion(first: str | Column, last: str | Column, steps: str | Column) -> dict[str, Column]:
    """Completion flags of the drop IVR flow from its first and last keys."""
    f, l, n = col(first), col(last), col(steps)
    one_done = (f == "1") & l.isin("1", "2", "3", "4", "5", "6")
    two_done = (f == "2") & l.isin("1", "9")
    auto_one = (f == "1") & l.isin("1", "2", "3", "4")
    return {
        "complete_string": F.when((n > 1) & (one_done | two_done), 1).otherwise(0),
        "auto_resolved": F.when(auto_one | two_done, 1).otherwise(0),
    }


RESOLUTION_LIMITS = (
    # Flag name and the largest resolution time, in seconds, that sets it.
    ("fcr", 10), ("resolved_in_four_hours", 14_400),
    ("resolved_in_a_day", 86_400), ("resolved_in_2_day", 172_800),
)


def resolution_flags(seconds: str | Column) -> dict[str, Column]:
    """Cumulative 0/1 flags for closing within each limit; NULL time gives 0."""
    s = col(seconds)
    return {name: F.when(s <= limit, 1).otherwise(0) for name, limit in RESOLUTION_LIMITS}


def is_escalated(actions: str | Column = "actions_taken_v2") -> Column:
    """A ticket detail whose actions include an escalation; NULL actions are not."""
    return F.coalesce(contains_ci(actions, "Escalate To"), F.lit(False))
