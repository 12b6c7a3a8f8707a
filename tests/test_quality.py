"""Data-quality and lateness reports on hand-built rows with known answers."""

import datetime as dt

import pytest

from tests.fixtures import trip_record, trips_frame, ts
from tripmart.operators import  stats
from tripmart.period import Period
from tripmart.sources.parquet import SUMMARY_SCHEMA

def _naive(text):
    return ts(text).replace(tzinfo=None)


ROW = (1, "2015-09-01 10:00:00", "2015-09-01 10:10:00", 1, 1.0, 5.0, 1.0, 6.0, "A")


def _with(zone=None, trip_id=1, loaded="2015-09-02 00:00:00", **changes):
    values = dict(zip(["trip_id", "pickup", "dropoff", "pax", "dist", "fare", "tip", "total", "zone"], ROW))
    values.update(trip_id=trip_id, zone=zone, **changes)
    return trip_record(tuple(values.values()), loaded)


def _stored(spark, rows):
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)



def test_reconcile_by_day_lists_every_calendar_day(spark):
    from tripmart.operators.checks import reconcile_by_day

    period = Period("2015-09-01", "2015-09-04")
    computed = stats.daily_trip_stats(trips_frame(spark), period)

    def row(day, zone, n):
        return (day, zone, n, 1, 1.0, 1.0, 1.0, 1.0, 1.0, ts("2015-09-05 03:00:00"))

    stored = _stored(
        spark,
        [
            row(dt.date(2015, 9, 1), "A", 2),
            row(dt.date(2015, 9, 1), "B", 1),
            row(dt.date(2015, 9, 2), "A", 5),
            row(dt.date(2015, 8, 31), "A", 1),
        ],
    )
    got = {r.pickup_date: tuple(r)[1:] for r in reconcile_by_day(computed, stored, period).collect()}
    assert got == {
        dt.date(2015, 9, 1): (2, 3, 2, 3, True),
        dt.date(2015, 9, 2): (3, 4, 1, 5, False),
        dt.date(2015, 9, 3): (1, 1, 0, 0, False),
        dt.date(2015, 9, 4): (0, 0, 0, 0, True),
    }
