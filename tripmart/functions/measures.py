"""The summary's aggregate measures, shared by every rollup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.trips import duration_seconds

# Measure columns of every summary, in output order.
MEASURE_COLUMNS = [
    "trip_count",
    "passenger_count",
    "avg_distance",
    "avg_fare_amount",
    "avg_tip_amount",
    "avg_total_amount",
    "avg_duration_minutes",
]


# Trip values from here on are broken meters; sums of totals can be larger.
ORDINARY = 1e6


def steady_sum(value: Column, ordinary: float = ORDINARY) -> Column:
    """A sum of doubles with the same bits in any row order and any grouping into partial sums.

    Values are added up as whole millionths, which is exact for all that have
    six decimals or fewer and lie below ``ordinary``.  What that leaves of
    other values is added as doubles, so none loses precision.  NULLs are
    skipped; without a value the sum is NULL.
    """
    whole = F.when(F.abs(value) < ordinary, F.rint(value * 1e6)).when(value.isNotNull(), 0.0)
    return F.sum(whole.cast("bigint")) / F.lit(1e6) + F.sum(value - whole / 1e6)


def steady_mean(value: Column) -> Column:
    """The mean over non-NULL values, from a :func:`steady_sum`; NULL without any."""
    return (steady_sum(value) / F.nullif(F.count(value), F.lit(0))).cast("double")


def summary_measures(counted: Column | None = None) -> list[Column]:
    """Count, passenger sum and five unweighted means over the group's trips.

    Rows count as often as they occur; with ``counted``, only those for which
    it is true.  Sums and means skip NULLs and give NULL when every input is
    NULL.  Results do not depend on row order: see :func:`steady_sum`; the
    duration mean averages whole seconds and divides by 60 once.
    """

    def of(value: Column) -> Column:
        return value if counted is None else F.when(counted, value)

    return [
        F.count(of(F.lit(1))).cast("long").alias("trip_count"),
        F.sum(of(F.col("passenger_count"))).cast("long").alias("passenger_count"),
        steady_mean(of(F.col("trip_distance"))).alias("avg_distance"),
        steady_mean(of(F.col("fare_amount"))).alias("avg_fare_amount"),
        steady_mean(of(F.col("tip_amount"))).alias("avg_tip_amount"),
        steady_mean(of(F.col("total_amount"))).alias("avg_total_amount"),
        (F.avg(of(duration_seconds())) / F.lit(60.0)).cast("double").alias("avg_duration_minutes"),
    ]
