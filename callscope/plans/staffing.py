"""Agents' time and phone lines: who is busy when, and how many calls run at once.

Both reports sweep over the moments at which something begins or ends.  Moments are first
summed per agent or hour and time, so repeated and simultaneous ones meet before the
running count, which sees one agent's week or one hour of calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.timeframes import LOCAL_OFFSET_SECONDS, epoch_micros
from callscope.sources.tables import SupportTables

SECOND = 1_000_000
HOUR, WEEK = 3600 * SECOND, 7 * 24 * 3600 * SECOND
MONDAY = 4 * 24 * 3600 * SECOND  # 1970-01-05, the first Monday of the epoch


def _local_micros(ts: str) -> Column:
    return epoch_micros(ts) + F.lit(LOCAL_OFFSET_SECONDS * SECOND)


def _calls(t: SupportTables) -> DataFrame:
    """Agent, begin and end of each call in local microseconds."""
    length = (F.col("talk_time").cast("long") + F.col("hold_time")) * 1000
    return (t.disposed_calls.select("user_id", _local_micros("dialed_time").alias("begin"), length.alias("length"))
            .where(F.col("begin").isNotNull() & (F.col("length") > 0))
            .select("user_id", "begin", (F.col("begin") + F.col("length")).alias("end")))


def _cut(spans: DataFrame, size: int, shift: int = 0) -> DataFrame:
    """Spans cut at the borders of periods of ``size``; ``period`` is the period's begin."""
    first, last = (F.floor((c - F.lit(shift)) / F.lit(size)) for c in (F.col("begin"), F.col("end") - 1))
    return (spans.withColumn("period", F.explode(F.transform(F.sequence(first, last), lambda n: n * F.lit(size) + F.lit(shift))))
            .withColumn("begin", F.greatest("begin", "period")).withColumn("end", F.least("end", F.col("period") + size)))


def _moments(spans: DataFrame, *keys: str, count: str) -> DataFrame:
    """One row where a span begins (+1) and one where it ends (-1)."""
    edges = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias(count)), F.struct(F.col("end").alias("at"), F.lit(-1).alias(count)))
    return spans.select(*keys, F.inline(edges))


def agent_occupancy(t: SupportTables) -> DataFrame:
    """Logged-in, busy and idle seconds and occupancy per agent and local week.

    Overlapping sessions and calls count once; calls outside all sessions don't count.
    """
    sessions = (t.agent_sessions.select("user_id", _local_micros("start").alias("begin"), _local_micros("end").alias("end"))
                .where(F.col("user_id").isNotNull() & (F.col("end") > F.col("begin"))))
    keys = ["user_id", "period"]
    logins = _moments(_cut(sessions, WEEK, MONDAY), *keys, count="sessions").withColumn("calls", F.lit(0))
    calls = _moments(_cut(_calls(t).where(F.col("user_id").isNotNull()), WEEK, MONDAY), *keys, count="calls")
    moments = (logins.unionByName(calls.withColumn("sessions", F.lit(0))).groupBy(*keys, "at")
               .agg(F.sum("sessions").alias("sessions"), F.sum("calls").alias("calls")))
    order = Window.partitionBy(*keys).orderBy("at")
    swept = moments.select(*keys, F.sum("sessions").over(order).alias("sessions"), F.sum("calls").over(order).alias("calls"),
                           (F.lead("at").over(order) - F.col("at")).alias("lasts"))
    seconds = lambda when: F.sum(F.when(when, F.col("lasts")).otherwise(0)) / SECOND
    logged, busy = F.col("sessions") > 0, (F.col("sessions") > 0) & (F.col("calls") > 0)
    return (swept.groupBy(*keys).agg(seconds(logged).alias("logged_in_seconds"), seconds(busy).alias("busy_seconds"))
            .where("logged_in_seconds > 0")
            .select("user_id", F.date_from_unix_date((F.col("period") / (24 * HOUR)).cast("int")).alias("week"), "logged_in_seconds",
                    "busy_seconds", (F.col("logged_in_seconds") - F.col("busy_seconds")).alias("idle_seconds"),
                    (F.col("busy_seconds") / F.col("logged_in_seconds")).alias("occupancy")))


def peak_concurrent_calls(t: SupportTables) -> DataFrame:
    """Most calls in progress at one moment of each local hour, when that was first, and
    the time that calls spent in the hour.  A call's last moment is not part of it."""
    calls = _cut(_calls(t), HOUR)
    spent = calls.groupBy("period").agg((F.sum(F.col("end") - F.col("begin")) / SECOND).alias("call_seconds"))
    moments = _moments(calls, "period", count="calls").groupBy("period", "at").agg(F.sum("calls").alias("calls"))
    running = moments.select("period", "at", F.sum("calls").over(Window.partitionBy("period").orderBy("at")).alias("calls"))
    peaks = running.groupBy("period").agg(F.max(F.struct("calls", -F.col("at"))).alias("peak"))
    moment = lambda micros: F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))
    return peaks.join(spent, "period").select(
        moment(F.col("period")).alias("hour_start"), F.col("peak.calls").alias("peak_calls"),
        moment(-F.col("peak")["col2"]).alias("peak_at"), "call_seconds")


_CALLS_SQL = """
  SELECT user_id, epoch_us(dialed_time) + 19800000000 AS b,
         epoch_us(dialed_time) + 19800000000 + (talk_time::BIGINT + hold_time) * 1000 AS e
  FROM disposed_calls WHERE dialed_time IS NOT NULL AND talk_time::BIGINT + hold_time > 0"""

# Between two neighbouring moments nothing changes, so each stretch counts whole or not at all.
AGENT_OCCUPANCY_SQL = f"""
WITH c AS ({_CALLS_SQL}),
s AS (SELECT user_id, epoch_us("start") + 19800000000 AS b, epoch_us("end") + 19800000000 AS e
      FROM agent_sessions WHERE user_id IS NOT NULL AND "end" > "start"),
m AS (SELECT user_id, unnest([b, e]) AS x FROM s UNION SELECT user_id, unnest([b, e]) FROM c WHERE user_id IS NOT NULL
      UNION SELECT user_id, unnest(range((b - 345600000000) // 604800000000 * 604800000000 + 345600000000, e, 604800000000)) FROM s),
g AS (SELECT user_id, x AS b, lead(x) OVER (PARTITION BY user_id ORDER BY x) AS e FROM m),
f AS (SELECT g.*, EXISTS (SELECT 1 FROM c WHERE c.user_id = g.user_id AND c.b <= g.b AND c.e >= g.e) AS busy
      FROM g WHERE EXISTS (SELECT 1 FROM s WHERE s.user_id = g.user_id AND s.b <= g.b AND s.e >= g.e))
SELECT user_id, CAST(date_trunc('week', make_timestamp(b)) AS DATE) AS week, sum(e - b) / 1e6 AS logged_in_seconds,
       coalesce(sum(e - b) FILTER (WHERE busy), 0) / 1e6 AS busy_seconds, coalesce(sum(e - b) FILTER (WHERE NOT busy), 0) / 1e6 AS idle_seconds,
       coalesce(sum(e - b) FILTER (WHERE busy), 0) / sum(e - b) AS occupancy
FROM f GROUP BY 1, 2
"""

PEAK_CONCURRENT_CALLS_SQL = f"""
WITH c AS ({_CALLS_SQL}),
h AS (SELECT greatest(b, p) AS b, least(e, p + 3600000000) AS e, p
      FROM (SELECT b, e, unnest(range(b // 3600000000 * 3600000000, e, 3600000000)) AS p FROM c)),
n AS (SELECT x.p, x.b, count(*) AS n FROM (SELECT DISTINCT p, b FROM h) x JOIN h ON h.p = x.p AND h.b <= x.b AND h.e > x.b GROUP BY 1, 2)
SELECT make_timestamp(p) AS hour_start, max(n) AS peak_calls, make_timestamp(arg_min(b, (-n, b))) AS peak_at,
       any_value(t.s) AS call_seconds
FROM n JOIN (SELECT p, sum(e - b) / 1e6 AS s FROM h GROUP BY 1) t USING (p) GROUP BY p
"""
