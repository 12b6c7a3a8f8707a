"""Scalar column expressions over trip records.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation.  Day and duration arithmetic works on epoch seconds, which
makes it independent of the session time zone: a day is always a UTC day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.period import Period

SECONDS_PER_DAY = 86400

PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"
DISTANCE = "trip_distance"
TOTAL = "total_amount"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column = PICKUP) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def month_key(day: str | Column = "pickup_date") -> Column:
    """``YYYYMM`` as an integer, e.g. 201509 for any day of September 2015."""
    d = _col(day)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def duration_seconds(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Whole seconds between two instants, each first cut to whole epoch seconds.

    From 10:00:00.9 to 10:00:01.1 this is one second.
    """
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def duration_minutes(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Trip minutes as the summary measures them; fractions of a minute are kept."""
    return duration_seconds(start, end) / F.lit(60.0)


def positive(c: str | Column) -> Column:
    """Strictly above zero; NULL is not positive (the filter drops it)."""
    return _col(c) > 0


def ends_after_start(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Dropoff strictly after pickup; equal, reversed or NULL times fail."""
    return _col(end) > _col(start)


def is_valid_trip() -> Column:
    """The summary's three validity rules together: distance, total and times.

    The result is NULL when an input is NULL, and ``where`` drops NULL, so a
    NULL in any checked column makes the trip invalid.  The two column-to-literal
    comparisons are pushed down to the Parquet scan.
    """
    return positive(DISTANCE) & positive(TOTAL) & ends_after_start()


def bad_distance() -> Column:
    """Never-null flag: the distance is NULL or not above zero."""
    return F.coalesce(~positive(DISTANCE), F.lit(True))


def bad_total() -> Column:
    """Never-null flag: the total charged is NULL or not above zero."""
    return F.coalesce(~positive(TOTAL), F.lit(True))


def bad_times() -> Column:
    """Never-null flag: a time is NULL, or the dropoff is not after the pickup."""
    return F.coalesce(~ends_after_start(), F.lit(True))


def pickup_in_period(period: Period, ts: str | Column = PICKUP) -> Column:
    """The pickup's UTC day lies in the period, both ends included.

    Written as a range of instants on the raw column so Catalyst
    pushes it into the scan (Parquet row-group statistics, JDBC WHERE).
    """
    c = _col(ts)
    return (c >= F.lit(period.start_instant)) & (c <= F.lit(period.last_instant))


def day_partitions_in_period(period: Period, day_col: str = "pickup_day") -> Column:
    """The same test on a day partition column, which prunes whole partitions."""
    return F.col(day_col).between(F.lit(period.first), F.lit(period.last))


def day_runs(days) -> list[tuple]:
    """Group days into maximal runs of consecutive days, as (first, last) pairs."""
    runs: list[list] = []
    for d in sorted(set(days)):
        if runs and (d - runs[-1][1]).days == 1:
            runs[-1][1] = d
        else:
            runs.append([d, d])
    return [(a, b) for a, b in runs]


def pickup_on_days(days, ts: str | Column = PICKUP) -> Column:
    """The pickup's UTC day is one of ``days``.

    Consecutive days merge into one range of instants, so the filter stays a
    short disjunction of ranges that Catalyst pushes into the scan.
    """
    cond = F.lit(False)
    for first, last in day_runs(days):
        cond = cond | pickup_in_period(Period(first, last), ts)
    return cond


def day_partitions_on_days(days, day_col: str = "pickup_day") -> Column:
    """The pickup day partition is one of ``days``."""
    cond = F.lit(False)
    for first, last in day_runs(days):
        cond = cond | day_partitions_in_period(Period(first, last), day_col)
    return cond
