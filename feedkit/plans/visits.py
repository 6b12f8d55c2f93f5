"""What users do over time: visits that end with a pause, and how far they get towards buying."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkit.operators.running import running_totals

PAUSE = timedelta(minutes=30)
FUNNEL = ("view", "click", "purchase")
FUNNEL_TIME = timedelta(hours=24)
# Since 1970, by the wall clock: no time zone of the session shifts it.
MICROSECONDS = """unix_date(CAST(ts AS DATE)) * 86400000000L
    + (hour(ts) * 60 + minute(ts)) * 60000000L + CAST(extract(SECOND FROM ts) * 1000000 AS BIGINT)"""


def user_sessions(events: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """One row per visit: user_id, session_start, session_end and its number of events.

    An event belongs to the visit of the one before if it follows within ``pause``, exactly
    ``pause`` included. Exact repeats of a row count once; events without a user or a time are
    left out. A user with many events is spread over tasks by time.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()
    # Events at one moment are counted together, so a burst is one row from here on.
    moments = known.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("events"))
    spaced = running_totals(moments, [F.col("ts")], by=["user_id"], previous={"before": F.col("ts")})
    starts = F.when(F.col("before").isNull() | (F.col("ts") - F.col("before") > F.lit(pause)), F.col("ts"))
    visits = running_totals(spaced, [F.col("ts")], by=["user_id"], latest={"session_start": starts})
    return visits.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.sum("events").alias("events")).select("user_id", "session_start", "session_end", "events")


def purchase_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL, within: timedelta = FUNNEL_TIME) -> DataFrame:
    """One row per user with an event of the first step: user_id, steps_reached (the most first
    steps taken in order, at rising times, all ``within`` that time of the first) and
    reached_at (the earliest time at which that many were taken).

    Time is cut into spans of length ``within``. A span is looked at together with the one
    before it, which holds every run that ends in it, so no task gathers a user's whole history.
    """
    seconds = int(within.total_seconds())
    if seconds != within.total_seconds() or seconds < 1:
        raise ValueError("within must be whole seconds, one at least")
    moments = (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps))
        .select("user_id", "ts", "event_type").distinct()
        .withColumn("at", F.expr(MICROSECONDS))
    )
    span = F.floor(F.col("at") / (seconds * 1_000_000)).cast("bigint")
    rows = moments.withColumn("own", span).withColumn("span", F.explode(F.array("own", F.col("own") + 1)))
    # For each event, the latest first step from which a run leads to it: a later one is never worse.
    earlier = Window.partitionBy("user_id", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("from_0", F.when(F.col("event_type") == steps[0], F.col("at")))
    for k in range(1, len(steps)):
        begun = F.max(f"from_{k - 1}").over(earlier)
        rows = rows.withColumn(f"from_{k}", F.when(F.col("event_type") == steps[k], begun))
    reached = F.lit(None).cast("int")
    for k in range(len(steps)):
        reached = F.when(F.col("at") - F.col(f"from_{k}") <= seconds * 1_000_000, F.lit(k + 1)).otherwise(reached)
    return (
        rows.where("span = own").withColumn("steps_reached", reached).where("steps_reached IS NOT NULL")
        .groupBy("user_id").agg(F.max(F.struct("steps_reached", (-F.col("at")).alias("before"), "ts")).alias("best"))
        .select("user_id", "best.steps_reached", F.col("best.ts").alias("reached_at"))
    )


USER_SESSIONS_SQL = """
WITH known AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
  SELECT user_id, ts, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts FROM known
), numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM numbered GROUP BY user_id, visit
"""

PURCHASE_FUNNEL_SQL = """
WITH first AS (SELECT user_id, ts FROM events WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL
), second AS (
  SELECT f.user_id, f.ts AS began, e.ts FROM first f JOIN events e
  ON e.user_id = f.user_id AND e.event_type = 'click' AND e.ts > f.ts AND e.ts <= f.ts + INTERVAL 24 HOUR
), third AS (
  SELECT s.user_id, e.ts FROM second s JOIN events e
  ON e.user_id = s.user_id AND e.event_type = 'purchase' AND e.ts > s.ts AND e.ts <= s.began + INTERVAL 24 HOUR
), reached AS (
  SELECT user_id, 1 AS steps, ts FROM first UNION ALL SELECT user_id, 2, ts FROM second UNION ALL SELECT user_id, 3, ts FROM third
)
SELECT user_id, max(steps) AS steps_reached, min(ts) FILTER (steps = top) AS reached_at
FROM (SELECT *, max(steps) OVER (PARTITION BY user_id) AS top FROM reached) GROUP BY user_id
"""
