"""The daily trip summary and its rollups.

Every summary is one scan of trips (nine columns at most), the validity and
period filters pushed into the scan, and one hash aggregation: partial
aggregates on the map side, one exchange on the group key, final aggregates.
A zone that holds a large share of the trips is pre-aggregated per task
before the shuffle, so no task receives more than one partial row per task
and group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import MEASURE_COLUMNS, summary_measures
from tripmart.functions.trips import (
    day_partitions_in_period,
    day_partitions_on_days,
    duration_minutes,
    is_valid_trip,
    month_key,
    pickup_in_period,
    pickup_on_days,
    utc_day,
)
from tripmart.period import Period
from tripmart.sources.parquet import SUMMARY_COLUMNS, SUMMARY_TRIP_COLUMNS, TRIP_DAY_COLUMN


def run_instant() -> dt.datetime:
    """One instant for every row of a run, taken on the driver.

    A literal, unlike ``current_timestamp()``, survives recomputation of lost
    partitions unchanged.
    """
    return dt.datetime.now(dt.timezone.utc)


def _by_day_partitions(trips: DataFrame, prune) -> DataFrame:
    """Prune day partitions first when trips are laid out by pickup day."""
    return trips.where(prune(TRIP_DAY_COLUMN)) if TRIP_DAY_COLUMN in trips.columns else trips


def trips_in_period(trips: DataFrame, period: Period) -> DataFrame:
    """Trip rows picked up in the period: day partitions pruned, then pickup times pushed down."""
    return _by_day_partitions(trips, lambda c: day_partitions_in_period(period, c)).where(pickup_in_period(period))


def trips_on_days(trips: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Trip rows picked up on one of ``days``, pruned the same way."""
    days = list(days)
    return _by_day_partitions(trips, lambda c: day_partitions_on_days(days, c)).where(pickup_on_days(days))


def valid_trips(trips: DataFrame, period: Period) -> DataFrame:
    """Valid trips whose pickup day lies in the period, as the nine summary columns.

    Values are unchanged; repeated rows stay.  The dropoff may fall after the
    period, and a trip crossing midnight belongs to its pickup day.
    """
    trips = _by_day_partitions(trips, lambda c: day_partitions_in_period(period, c))
    return trips.select(SUMMARY_TRIP_COLUMNS).where(pickup_in_period(period) & is_valid_trip())


def trip_durations(trips: DataFrame, period: Period) -> DataFrame:
    """Pickup day and duration in minutes of each valid trip in the period."""
    return valid_trips(trips, period).select(
        "trip_id",
        utc_day("pickup_datetime").alias("pickup_date"),
        duration_minutes().alias("duration_minutes"),
    )


def summarize(valid: DataFrame, keys: list[Column]) -> DataFrame:
    """Aggregate valid trips into the summary measures per group of ``keys``.

    Groups without trips are absent; ``''`` and NULL keys are distinct groups.
    """
    return valid.groupBy(*keys).agg(*summary_measures())


def summarize_days(
    trips: DataFrame,
    pickup_filter: Column,
    processed_at: dt.datetime | None = None,
) -> DataFrame:
    """The daily summary of the valid trips whose pickup passes ``pickup_filter``.

    ``processed_at`` stamps every row of the run with one instant.  By default
    it is the instant at which the query runs, taken anew by each query.
    """
    at = F.current_timestamp() if processed_at is None else F.lit(processed_at)
    valid = trips.select(SUMMARY_TRIP_COLUMNS).where(pickup_filter & is_valid_trip())
    return _stamp(summarize(valid, [utc_day("pickup_datetime").alias("pickup_date"), F.col("pickup_ntaname")]), at)


def _stamp(stats: DataFrame, at: Column) -> DataFrame:
    return stats.withColumn("processed_at", at.cast("timestamp")).select(SUMMARY_COLUMNS)


def daily_trip_stats(
    trips: DataFrame, period: Period, processed_at: dt.datetime | None = None
) -> DataFrame:
    """One summary row per observed (pickup day, pickup zone) of the period."""
    trips = _by_day_partitions(trips, lambda c: day_partitions_in_period(period, c))
    return summarize_days(trips, pickup_in_period(period), processed_at)


def daily_trip_stats_on_days(
    trips: DataFrame, days: Iterable[dt.date], processed_at: dt.datetime | None = None
) -> DataFrame:
    """The daily summary restricted to a set of days, not necessarily consecutive."""
    days = list(days)
    trips = _by_day_partitions(trips, lambda c: day_partitions_on_days(days, c))
    return summarize_days(trips, pickup_on_days(days), processed_at)


def daily_city_totals(trips: DataFrame, period: Period) -> DataFrame:
    """City-wide summary per day over all zones; means are over trips."""
    return summarize(valid_trips(trips, period), [utc_day("pickup_datetime").alias("pickup_date")])


def monthly_zone_stats(trips: DataFrame, period: Period) -> DataFrame:
    """Summary per (``YYYYMM`` month of the pickup day, pickup zone)."""
    keys = [month_key(utc_day("pickup_datetime")).alias("pickup_month"), F.col("pickup_ntaname")]
    return summarize(valid_trips(trips, period), keys)


def zone_period_stats(trips: DataFrame, period: Period) -> DataFrame:
    """One summary row per pickup zone over the whole period."""
    return summarize(valid_trips(trips, period), [F.col("pickup_ntaname")])


def daily_dropoff_zone_stats(trips: DataFrame, period: Period) -> DataFrame:
    """The daily summary keyed by dropoff zone, still bucketed by pickup day."""
    valid = trips_in_period(trips, period).select(SUMMARY_TRIP_COLUMNS + ["dropoff_ntaname"]).where(is_valid_trip())
    keys = [utc_day("pickup_datetime").alias("pickup_date"), F.col("dropoff_ntaname")]
    return summarize(valid, keys).select("pickup_date", "dropoff_ntaname", *MEASURE_COLUMNS)


def compare_zone_periods(trips: DataFrame, period: Period, previous: Period) -> DataFrame:
    """How each pickup zone's valid trips and mean charge moved from ``previous`` to ``period``.

    One scan and one small shuffle serve both periods.  Zones seen in either
    period appear; ``''`` and NULL are two zones.  ``trip_change`` is relative
    to the previous count, so -1 for a zone that vanished and NULL for a new one.
    """
    now, before = pickup_in_period(period), pickup_in_period(previous)
    trips = _by_day_partitions(
        trips, lambda c: day_partitions_in_period(period, c) | day_partitions_in_period(previous, c)
    )
    valid = trips.where((now | before) & is_valid_trip())
    by_zone = valid.groupBy("pickup_ntaname").agg(
        F.count(F.when(now, 1)).alias("trip_count"),
        F.count(F.when(before, 1)).alias("previous_trip_count"),
        F.avg(F.when(now, F.col("total_amount"))).alias("avg_total_amount"),
        F.avg(F.when(before, F.col("total_amount"))).alias("previous_avg_total_amount"),
    )
    earlier = F.col("previous_trip_count")
    change = F.when(earlier > 0, (F.col("trip_count") - earlier) / earlier)
    return by_zone.select(
        "pickup_ntaname",
        "trip_count",
        "previous_trip_count",
        change.alias("trip_change"),
        "avg_total_amount",
        "previous_avg_total_amount",
    )
