"""Dashboard activity: sessions with an idle gap, and sign-in lockouts.

Both analyses follow each account's events in time order.  The events lie in sorted ranges of bounded
size, and what one range leaves open goes on to the next (see ``ordered.carry``).  So a busy account, such as
a shared ``admin`` login, spreads over many tasks, even if all its events fall into one minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientlens.operators import ordered

DEFAULT_GAP_SECONDS = 900
DEFAULT_FAILURE_LIMIT = 3
EVENT_COLUMNS = ["UserName", "EventTime", "EventID", "Action", "Success"]


def unique_events(activity: DataFrame) -> DataFrame:
    """One row per event: repeated rows of an ``EventID`` are identical copies.

    A plain ``distinct`` over the columns the analyses use is a hash aggregate
    with map-side combining (``dropDuplicates`` on one key would sort instead).
    """
    return activity.select(*EVENT_COLUMNS).distinct()


def _seconds_interval(seconds: int) -> Column:
    return F.expr(f"INTERVAL '{int(seconds)}' SECOND")


IN_ORDER = ["UserName", "EventTime", "EventID"]


def session_events(activity: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Unique events with ``SessionStart``, the first event time of their session.

    A session starts at an account's first event and at every event more than
    ``gap_seconds`` after the account's previous event (ordered by time, then id).
    """
    events = ordered.in_tasks(ordered.in_ranges(unique_events(activity), IN_ORDER))
    events = ordered.carry(events, "UserName", {"_before": F.col("EventTime")}, skip_own=True)
    starts = F.col("_before").isNull() | (F.col("EventTime") - F.col("_before") > _seconds_interval(gap_seconds))
    events = ordered.carry(events, "UserName", {"SessionStart": F.when(starts, F.col("EventTime"))})
    return events.select(*EVENT_COLUMNS, "SessionStart")


def activity_sessions(activity: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per session: account, first and last event time, number of events."""
    return (session_events(activity, gap_seconds)
            .groupBy("UserName", "SessionStart")
            .agg(F.max("EventTime").alias("SessionEnd"),
                 F.count(F.lit(1)).alias("Events"))
            .select("UserName", "SessionStart", "SessionEnd",
                    F.col("Events").cast("bigint").alias("Events")))


def interval_seconds(interval: Column) -> Column:
    """Seconds of a day-time interval as a double."""
    return interval.cast("decimal(20,6)").cast("double")


def session_summary_by_user(activity: DataFrame,
                            gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per account: sessions, events, failed sign-ins, longest session, first and last event."""
    sessions = activity_sessions(activity, gap_seconds)
    per_user = sessions.groupBy("UserName").agg(
        F.count(F.lit(1)).alias("Sessions"),
        F.sum("Events").alias("Events"),
        F.max(interval_seconds(F.col("SessionEnd") - F.col("SessionStart")))
        .alias("LongestSessionSeconds"),
        F.min("SessionStart").alias("FirstEvent"),
        F.max("SessionEnd").alias("LastEvent"),
    )
    failed = (unique_events(activity).groupBy("UserName")
              .agg(F.count_if((F.col("Action") == "login") & (F.col("Success") == F.lit(False)))
                   .alias("FailedLogins")))
    return (per_user.join(failed, "UserName", "left")
            .select("UserName", F.col("Sessions").cast("bigint").alias("Sessions"),
                    F.col("Events").cast("bigint").alias("Events"),
                    F.coalesce("FailedLogins", F.lit(0)).cast("bigint").alias("FailedLogins"),
                    "LongestSessionSeconds", "FirstEvent", "LastEvent"))


def login_attempts(activity: DataFrame) -> DataFrame:
    """Unique sign-in attempts with a known outcome."""
    return (unique_events(activity)
            .filter((F.col("Action") == "login") & F.col("Success").isNotNull())
            .select("UserName", "EventTime", "EventID", "Success"))


def failure_runs(attempts: DataFrame) -> DataFrame:
    """Each attempt with ``FailureRun``: failures in a row up to and including it.

    A success resets the run to 0.
    """
    rows = ordered.number_rows(ordered.in_tasks(ordered.in_ranges(attempts, IN_ORDER)), "_number")
    rows = ordered.carry(rows, "UserName", {"_known": F.lit(True)}, skip_own=True)
    # Runs are counted from the last success, or from before the account's first attempt.
    restart = F.when(F.col("Success"), F.col("_number")).when(F.col("_known").isNull(), F.col("_number") - 1)
    rows = ordered.carry(rows, "UserName", {"_restart": restart})
    return rows.select("UserName", "EventTime", "EventID", "Success", (F.col("_number") - F.col("_restart")).alias("FailureRun"))


def login_lockouts(activity: DataFrame, limit: int = DEFAULT_FAILURE_LIMIT) -> DataFrame:
    """Accounts locked by ``limit`` failed sign-ins in a row, at the locking attempt."""
    first = (failure_runs(login_attempts(activity))
             .filter(F.col("FailureRun") >= limit)
             .groupBy("UserName")
             .agg(F.min(F.struct("EventTime", "EventID")).alias("_lock")))
    return first.select("UserName", F.col("_lock.EventTime").alias("LockedAt"),
                        F.col("_lock.EventID").alias("LockEventID"))
