"""Replacing, deleting and rerunning periods in the summary table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tripmart.operators.checks import  Totals
from tripmart.operators.stats import daily_trip_stats
from tripmart.period import Period, PeriodError
from tripmart.sources import mart

LOADED = Period("2015-08-31", "2015-09-03")


def _totals(spark, table):
    row = mart.read_mart(spark, table).agg(F.count(F.lit(1)), F.sum("trip_count")).first()
    return Totals(row[0], row[1] or 0)


def _content(spark, table):
    cols = [c for c in mart.read_mart(spark, table).columns if c != "processed_at"]
    return sorted(
        (tuple(r) for r in mart.read_mart(spark, table).select(cols).collect()),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


def _without(rows, pred):
    return [r for r in rows if not pred(r)]


@pytest.mark.parametrize("first,last", [("2015-09-02", "2015-09-01"), ("2015-13-01", "2015-09-02")])
def test_bad_period_is_rejected(first, last):
    with pytest.raises(PeriodError):
        Period(first, last)


def test_rows_are_ordered_by_zone_inside_each_file(spark, database, sf01):
    import glob
    import os

    import pyarrow.parquet as pq

    from tripmart.sources.parquet import read_trip_stats

    target = f"{database}.layout"
    mart.write_partitioned(spark, read_trip_stats(spark, os.path.join(sf01, "trip_stats.parquet")), target)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").where("col_name = 'Location'").first()[1]
    files = glob.glob(location.replace("file:", "") + "/pickup_month=*/pickup_date=*/*.parquet")
    assert len(files) == spark.table(target).select("pickup_date").distinct().count()
    for f in files:
        zones = pq.read_table(f, columns=["pickup_ntaname"]).column(0).to_pylist()
        key = [(z is not None, z) for z in zones]
        assert key == sorted(key), f
