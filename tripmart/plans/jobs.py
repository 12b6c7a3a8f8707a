"""Runnable reports over a folder of Parquet tables.

Each job takes a Spark session and a folder holding ``trips.parquet``,
``trip_stats.parquet`` (a stored summary exported as Parquet) and
``refresh_requests.parquet``, reads only the tables it needs, and returns a
lazy DataFrame.  Period arguments are ISO dates and are validated before
anything is read; the defaults are periods of the bundled example tables
(July to September 2015), with the documented example week
2015-09-01..2015-09-07 for the per-day summaries.

Jobs that write a table take the target as an argument and live in
:mod:`tripmart.plans.refresh`, :mod:`tripmart.sources.mart` and
:mod:`tripmart.plans.jdbc_refresh`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import approx, arrivals, audit, checks, demand, quality, requests, stats, totals
from tripmart.period import Period
from tripmart.sources.parquet import read_refresh_requests, read_trip_stats, read_trips

EXAMPLE_FIRST = "2015-09-01"
EXAMPLE_LAST = "2015-09-07"
QUARTER_FIRST = "2015-07-01"
QUARTER_LAST = "2015-09-30"


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, os.path.join(tables_dir, "trips.parquet"))


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trip_stats(spark, os.path.join(tables_dir, "trip_stats.parquet"))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_refresh_requests(spark, os.path.join(tables_dir, "refresh_requests.parquet"))


def daily_trip_stats(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = EXAMPLE_FIRST,
    last_date: str = EXAMPLE_LAST,
) -> DataFrame:
    """The daily summary of a period: one row per (pickup day, pickup zone)."""
    period = Period(first_date, last_date)
    return stats.daily_trip_stats(_trips(spark, tables_dir), period)


def valid_trips(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = EXAMPLE_FIRST,
    last_date: str = EXAMPLE_LAST,
) -> DataFrame:
    """The valid trips of a period, as the nine columns the summary reads."""
    period = Period(first_date, last_date)
    return stats.valid_trips(_trips(spark, tables_dir), period)


def trip_durations(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = EXAMPLE_FIRST,
    last_date: str = EXAMPLE_LAST,
) -> DataFrame:
    """Pickup day and minutes of each valid trip of a period."""
    period = Period(first_date, last_date)
    return stats.trip_durations(_trips(spark, tables_dir), period)


def control_totals(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = EXAMPLE_FIRST,
    last_date: str = EXAMPLE_LAST,
) -> DataFrame:
    """Summary rows and trips behind them for a period, computed from trips."""
    period = Period(first_date, last_date)
    return checks.control_totals(stats.daily_trip_stats(_trips(spark, tables_dir), period))


def stored_totals(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = "2015-08-01",
    last_date: str = "2015-09-03",
) -> DataFrame:
    """Summary rows and trips of a period as stored."""
    period = Period(first_date, last_date)
    return checks.stored_totals(_stored(spark, tables_dir), period)


def reconcile_period(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = EXAMPLE_FIRST,
    last_date: str = EXAMPLE_LAST,
) -> DataFrame:
    """Computed against stored control totals of a period, with ``ok``."""
    period = Period(first_date, last_date)
    expected = checks.control_totals(stats.daily_trip_stats(_trips(spark, tables_dir), period))
    return checks.reconcile(expected, checks.stored_totals(_stored(spark, tables_dir), period))


def daily_city_totals(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = QUARTER_FIRST,
    last_date: str = QUARTER_LAST,
) -> DataFrame:
    """City-wide daily summary over all zones."""
    return stats.daily_city_totals(_trips(spark, tables_dir), Period(first_date, last_date))


def monthly_zone_stats(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = QUARTER_FIRST,
    last_date: str = QUARTER_LAST,
) -> DataFrame:
    """Monthly summary per pickup zone."""
    return stats.monthly_zone_stats(_trips(spark, tables_dir), Period(first_date, last_date))


def zone_period_stats(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = EXAMPLE_FIRST,
    last_date: str = EXAMPLE_LAST,
) -> DataFrame:
    """One summary row per pickup zone over the whole period."""
    return stats.zone_period_stats(_trips(spark, tables_dir), Period(first_date, last_date))


def daily_dropoff_zone_stats(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = EXAMPLE_FIRST,
    last_date: str = EXAMPLE_LAST,
) -> DataFrame:
    """Daily summary keyed by dropoff zone."""
    return stats.daily_dropoff_zone_stats(_trips(spark, tables_dir), Period(first_date, last_date))


def compare_zone_periods(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = EXAMPLE_FIRST,
    last_date: str = EXAMPLE_LAST,
) -> DataFrame:
    """Trips and charges per pickup zone in a period, next to the equally long one before it."""
    period = Period(first_date, last_date)
    return stats.compare_zone_periods(_trips(spark, tables_dir), period, period.before())


def approx_duration_percentiles(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = EXAMPLE_FIRST,
    last_date: str = EXAMPLE_LAST,
) -> DataFrame:
    """Approximate median and 90th percentile of trip minutes per (day, zone)."""
    return approx.approx_duration_percentiles(_trips(spark, tables_dir), Period(first_date, last_date))


def approx_distinct_trips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct trip ids per pickup day, over all trips."""
    return approx.approx_distinct_trips_per_day(_trips(spark, tables_dir))


def trip_validity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and rule breaks per pickup day, over all trips."""
    return quality.trip_validity_counts(_trips(spark, tables_dir))


def invalid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid trip row with the rules it breaks."""
    return quality.invalid_trips(_trips(spark, tables_dir))


def duplicate_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids that arrive more than once, and how many versions they carry."""
    return quality.duplicate_trip_ids(_trips(spark, tables_dir))


def zone_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone spellings that differ only by case, outer blanks or Unicode form."""
    return quality.zone_name_variants(_trips(spark, tables_dir))


def mart_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summary keys that occur more than once."""
    return quality.mart_duplicate_keys(_stored(spark, tables_dir))


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per day loaded after that day's 03:00 UTC run."""
    return arrivals.late_arrivals_by_day(_trips(spark, tables_dir))


def stale_mart_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose stored summary predates trips that arrived later."""
    return arrivals.stale_days(_trips(spark, tables_dir), _stored(spark, tables_dir))


def audit_trip_stats(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = QUARTER_FIRST,
    last_date: str = "2015-09-03",
) -> DataFrame:
    """Every stored key of a period classified against a fresh recomputation."""
    period = Period(first_date, last_date)
    return audit.audit_trip_stats(_trips(spark, tables_dir), _stored(spark, tables_dir), period)


def resolve_refresh_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw refresh request resolved to its period, or rejected."""
    return requests.resolve_requests(_requests(spark, tables_dir))


def period_has_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each accepted refresh request, whether its period holds a valid trip."""
    resolved = requests.resolve_requests(_requests(spark, tables_dir))
    return requests.period_has_trips(_trips(spark, tables_dir), resolved)


def refresh_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What applying each refresh request in order does: rejected, failed_empty or refreshed."""
    return requests.request_outcomes(_trips(spark, tables_dir), _requests(spark, tables_dir))


def daily_reconciliation(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = EXAMPLE_FIRST,
    last_date: str = EXAMPLE_LAST,
) -> DataFrame:
    """Computed against stored control totals for every day of a period."""
    period = Period(first_date, last_date)
    computed = stats.daily_trip_stats(_trips(spark, tables_dir), period)
    return checks.reconcile_by_day(computed, _stored(spark, tables_dir), period)


def trip_summary_levels(
    spark: SparkSession, tables_dir: str, first_date: str = QUARTER_FIRST, last_date: str = QUARTER_LAST
) -> DataFrame:
    """The summary of a period by day, month and zone, each alone and combined, from one scan of its trips."""
    period = Period(first_date, last_date)
    return totals.summary_levels(totals.load_day_totals(stats.trips_in_period(_trips(spark, tables_dir), period)))


def trips_in_progress(
    spark: SparkSession, tables_dir: str, first_date: str = EXAMPLE_FIRST, last_date: str = EXAMPLE_LAST
) -> DataFrame:
    """Per hour of a period, how many trips were under way at once: at most, since when, and on average."""
    return demand.trips_in_progress(_trips(spark, tables_dir), Period(first_date, last_date))


def forecast_zone_demand(
    spark: SparkSession, tables_dir: str, first_date: str = "2015-09-24", last_date: str = "2015-09-30"
) -> DataFrame:
    """Expected trips per day and pickup zone of a week, from trips known when it begins."""
    return demand.forecast_zone_demand(_trips(spark, tables_dir), Period(first_date, last_date))
