"""The daily summary on hand-built rows with a known result."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EDGE_ROWS, EDGE_SUMMARY, trip_record, trips_frame, ts
from tripmart.functions.measures import MEASURE_COLUMNS
from tripmart.functions.trips import duration_minutes, utc_day
from tripmart.operators import checks, stats
from tripmart.period import Period

SEPT_1_2 = Period("2015-09-01", "2015-09-02")


def _summary_rows(df):
    return sorted(
        (tuple(r) for r in df.select("pickup_date", "pickup_ntaname", *MEASURE_COLUMNS).collect()),
        key=lambda r: (r[0], r[1] is None, r[1] or ""),
    )


def _expected():
    return sorted(EDGE_SUMMARY, key=lambda r: (r[0], r[1] is None, r[1] or ""))


@pytest.mark.parametrize("partitions", [None, 1, 7])
def test_edge_rows_summary(spark, partitions):
    result = stats.daily_trip_stats(trips_frame(spark, partitions=partitions), SEPT_1_2)
    assert _summary_rows(result) == _expected()


def test_processed_at_is_one_instant(spark):
    at = dt.datetime(2015, 9, 3, 3, 0, tzinfo=dt.timezone.utc)
    result = stats.daily_trip_stats(trips_frame(spark), SEPT_1_2, processed_at=at)
    assert {r[0] for r in result.select("processed_at").collect()} == {at.replace(tzinfo=None)}


def test_default_processed_at_is_shared_and_recent(spark):
    result = stats.daily_trip_stats(trips_frame(spark), SEPT_1_2)
    instants = {r[0] for r in result.select("processed_at").collect()}
    assert len(instants) == 1
    assert abs((dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - instants.pop()).total_seconds()) < 600


def test_control_totals(spark):
    totals = checks.totals_of(checks.control_totals(stats.daily_trip_stats(trips_frame(spark), SEPT_1_2)))
    assert totals == checks.Totals(5, 7)


def test_empty_period_totals_are_zero(spark):
    empty = stats.daily_trip_stats(trips_frame(spark), Period("2016-01-01", "2016-01-02"))
    assert empty.count() == 0
    assert checks.totals_of(checks.control_totals(empty)) == checks.Totals(0, 0)


def test_sum_of_counts_is_number_of_valid_trips(spark):
    trips = trips_frame(spark)
    period = Period("2015-08-31", "2015-09-03")
    assert stats.daily_trip_stats(trips, period).agg(F.sum("trip_count")).first()[0] == stats.valid_trips(
        trips, period
    ).count()


def test_valid_trips_keep_duplicates_and_values(spark):
    rows = stats.valid_trips(trips_frame(spark), SEPT_1_2).collect()
    assert sorted(r.trip_id for r in rows) == [1, 2, 3, 4, 5, 5, 6]
    assert len(rows[0]) == 9


def test_sub_second_duration_uses_whole_seconds(spark):
    df = spark.createDataFrame(
        [(ts("2015-09-01 10:00:00.900000"), ts("2015-09-01 10:00:01.100000"))], "p timestamp, d timestamp"
    )
    assert df.select(duration_minutes("p", "d")).first()[0] == pytest.approx(1 / 60)


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(ts("2015-09-01 02:00:00"),), (ts("2015-09-01 23:30:00"),)], "p timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        days = [r[0] for r in df.select(utc_day("p")).collect()]
        result = stats.daily_trip_stats(trips_frame(spark), SEPT_1_2)
        got = sorted((r[0], r[1] or "", r[2]) for r in result.select("pickup_date", "pickup_ntaname", "trip_count").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert days == [dt.date(2015, 9, 1), dt.date(2015, 9, 1)]
    assert got == sorted((r[0], r[1] or "", r[2]) for r in EDGE_SUMMARY)


def test_period_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "trips")
    trips_frame(spark).write.parquet(path)
    from tripmart.sources.parquet import read_trips

    plan = stats.daily_trip_stats(read_trips(spark, path), SEPT_1_2)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(pickup_datetime), IsNotNull(trip_distance), IsNotNull(total_amount)" in plan or (
        "GreaterThanOrEqual(pickup_datetime" in plan and "GreaterThan(trip_distance,0.0)" in plan
    )
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") == 1


def test_rollups_recombine_to_daily_totals(spark):
    trips = trips_frame(spark, rows=EDGE_ROWS * 3)
    period = Period("2015-08-31", "2015-09-03")
    city = {r.pickup_date: r.trip_count for r in stats.daily_city_totals(trips, period).collect()}
    daily = stats.daily_trip_stats(trips, period).groupBy("pickup_date").agg(F.sum("trip_count").alias("n"))
    assert city == {r.pickup_date: r.n for r in daily.collect()}


def test_day_partitioned_trips_prune_whole_days(spark, sf01, tmp_path):
    from tripmart.sources.parquet import read_trips, read_trips_by_day, write_trips_by_day

    flat = read_trips(spark, os.path.join(sf01, "trips.parquet"))
    path = str(tmp_path / "by_day")
    write_trips_by_day(flat, path)
    by_day = read_trips_by_day(spark, path)
    assert by_day.count() == flat.count()
    week = Period("2015-09-01", "2015-09-07")
    at = dt.datetime(2015, 9, 8, tzinfo=dt.timezone.utc)
    pruned = stats.daily_trip_stats(by_day, week, processed_at=at)
    assert sorted(map(repr, pruned.collect())) == sorted(map(repr, stats.daily_trip_stats(flat, week, processed_at=at).collect()))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_day" in plan
    assert stats.valid_trips(by_day, week).count() == stats.valid_trips(flat, week).count()


def test_a_hot_day_is_split_over_several_writers(spark, tmp_path):
    from tripmart.sources.parquet import TRIPS_SCHEMA, write_trips_by_day

    hot = [trip_record((i, "2015-09-01 10:00:00", "2015-09-01 10:10:00", 1, 1.0, 5.0, 1.0, 6.0, "A")) for i in range(3000)]
    rest = [
        trip_record((10000 + i, f"2015-09-{2 + i % 20:02d} 10:00:00", f"2015-09-{2 + i % 20:02d} 10:10:00", 1, 1.0, 5.0, 1.0, 6.0, "A"))
        for i in range(6000)
    ]
    trips = spark.createDataFrame(hot + rest, TRIPS_SCHEMA).repartition(8)
    path = tmp_path / "by_day"
    keys = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    old = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set(keys[0], "4096")
    spark.conf.set(keys[1], "1024")
    try:
        write_trips_by_day(trips, str(path))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    hot_files = [f for f in os.listdir(path / "pickup_day=2015-09-01") if f.endswith(".parquet")]
    assert len(hot_files) > 1
    from tripmart.sources.parquet import read_trips_by_day

    assert read_trips_by_day(spark, str(path)).count() == 9000
