"""Parquet readers with declared schemas.

Reading with a declared schema skips inference, fixes the column types the
jobs rely on, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.functions.trips import utc_day

# Trip records as the source system delivers them.
TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("pickup_ntaname", T.StringType()),
        T.StructField("dropoff_ntaname", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The nine trip columns the daily summary reads.
SUMMARY_TRIP_COLUMNS = [
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "pickup_ntaname",
]

# One summary row per (pickup_date, pickup_ntaname): the mart's fixed schema.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("pickup_date", T.DateType()),
        T.StructField("pickup_ntaname", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("avg_distance", T.DoubleType()),
        T.StructField("avg_fare_amount", T.DoubleType()),
        T.StructField("avg_tip_amount", T.DoubleType()),
        T.StructField("avg_total_amount", T.DoubleType()),
        T.StructField("avg_duration_minutes", T.DoubleType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

# Raw refresh requests as submitted to the scheduler.
REFRESH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("first_date", T.StringType()),
        T.StructField("last_date", T.StringType()),
    ]
)


# Partition column of the day-partitioned trip layout: the UTC pickup day.
TRIP_DAY_COLUMN = "pickup_day"


TRIPS_BY_DAY_SCHEMA = T.StructType(TRIPS_SCHEMA.fields + [T.StructField(TRIP_DAY_COLUMN, T.DateType())])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trip records from Parquet, with the declared column types."""
    return spark.read.schema(TRIPS_SCHEMA).parquet(path)


def read_trips_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Trip records written by :func:`write_trips_by_day`, with their ``pickup_day`` column.

    The summaries filter on that partition column too, so a period read
    lists and opens only the period's day folders.
    """
    return spark.read.schema(TRIPS_BY_DAY_SCHEMA).parquet(path)


def write_trips_by_day(trips: DataFrame, path: str) -> None:
    """Lay trip records out by UTC pickup day, so period reads skip whole days.

    Source feeds arrive in arrival order, and late rows widen every file's
    pickup-time range, so a one-day read would otherwise touch weeks of row
    groups.  Rows are rebalanced on the day: adaptive execution (on by
    default) splits a day that holds a large share of the rows into several
    files instead of one task writing it all.
    """
    by_day = trips.select(*TRIPS_SCHEMA.fieldNames()).withColumn(TRIP_DAY_COLUMN, utc_day("pickup_datetime"))
    by_day.hint("rebalance", TRIP_DAY_COLUMN).write.mode("errorifexists").partitionBy(TRIP_DAY_COLUMN).parquet(path)


def read_trip_stats(spark: SparkSession, path: str) -> DataFrame:
    """Summary rows stored as plain Parquet (an exported or earlier mart)."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def read_refresh_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REFRESH_REQUESTS_SCHEMA).parquet(path)
