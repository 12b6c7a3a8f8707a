"""Totals per load date, the summaries derived from them, and sums that do not depend on row order."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import  spark_rows
from tests.fixtures import EDGE_ROWS, trip_record
from tripmart.functions.measures import MEASURE_COLUMNS, steady_mean, steady_sum
from tripmart.operators.stats import daily_trip_stats
from tripmart.period import Period
from tripmart.sources.parquet import TRIPS_SCHEMA, read_trips

LATE = [
    (20, "2015-09-01 18:00:00", "2015-09-01 18:20:00", 1, 2.5, 9.1, 0.7, 9.8, "A"),
    (21, "2015-09-02 18:00:00", "2015-09-02 18:20:00", 1, 2.5, 9.1, None, 9.8, "new"),
]
ALL = Period("2015-08-01", "2015-09-30")


def _summary(df):
    return spark_rows(df.select("pickup_date", "pickup_ntaname", *MEASURE_COLUMNS))[1]


def _trips(spark, late):
    records = [trip_record(r) for r in EDGE_ROWS] + [trip_record(r, "2015-09-06 05:00:00") for r in late]
    return spark.createDataFrame(records, TRIPS_SCHEMA)


def test_sums_have_the_same_bits_in_any_order(spark):
    pick = random.Random(4)
    values = [round(pick.uniform(-50, 900), 2) for _ in range(5000)] + [None] * 9
    got = set()
    for parts in (1, 3, 7):
        pick.shuffle(values)
        df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
        got.add(tuple(df.agg(steady_sum(F.col("x")), steady_mean(F.col("x"))).first()))
    exact = sum(round(v * 100) for v in values if v is not None) / 100
    assert got == {(exact, exact / 5000)}


@pytest.mark.parametrize("values", [[], [None], [1e300, 1.0], [0.1234567891, 2.0], [float("inf"), 1.0], [-7.35]])
def test_unusual_values_keep_their_precision(spark, values):
    total, mean = spark.createDataFrame([(v,) for v in values], "x double").agg(steady_sum(F.col("x")), steady_mean(F.col("x"))).first()
    known = [v for v in values if v is not None]
    assert (total, mean) == ((pytest.approx(sum(known), rel=1e-15), pytest.approx(sum(known) / len(known))) if known else (None, None))


def test_refreshes_store_the_same_bits_however_trips_are_dealt(spark, sf01):
    trips = read_trips(spark, f"{sf01}/trips.parquet")
    period = Period("2015-09-01", "2015-09-07")
    a, b = (
        {tuple(r) for r in daily_trip_stats(t, period).drop("processed_at").collect()}
        for t in (trips.repartition(2), trips.repartition(13, "trip_id"))
    )
    assert a == b
