"""Small hand-built trip rows with a known summary.

Every row exercises one rule: period edges, midnight crossings, NULL
measures, empty and NULL zones, a duplicate, and each way to be invalid.
"""

from __future__ import annotations

import datetime as dt

from tripmart.sources.parquet import TRIPS_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# id, pickup, dropoff, passengers, distance, fare, tip, total, zone
EDGE_ROWS = [
    (1, "2015-09-01 00:00:00", "2015-09-01 00:10:00", 1, 2.0, 10.0, 2.0, 12.0, "A"),
    (2, "2015-09-01 23:50:00", "2015-09-02 00:20:00", 3, 4.0, 20.0, None, 20.0, "A"),
    (3, "2015-09-01 12:00:00", "2015-09-01 12:00:30", None, 0.5, 3.0, None, 3.0, "B"),
    (4, "2015-09-02 23:59:59", "2015-09-03 00:05:59", 0, 1.0, -5.0, 6.0, 1.0, ""),
    (5, "2015-09-02 08:00:00", "2015-09-02 08:15:00", 2, 3.0, 12.0, 3.0, 15.0, "A"),
    (5, "2015-09-02 08:00:00", "2015-09-02 08:15:00", 2, 3.0, 12.0, 3.0, 15.0, "A"),
    (6, "2015-09-02 09:00:00", "2015-09-02 09:03:00", 1, 1.0, 5.0, 1.0, 6.0, None),
    (7, "2015-09-01 10:00:00", "2015-09-01 10:05:00", 1, 0.0, 5.0, 1.0, 6.0, "A"),
    (8, "2015-09-01 10:00:00", "2015-09-01 10:05:00", 1, None, 5.0, 1.0, 6.0, "A"),
    (9, "2015-09-01 10:00:00", "2015-09-01 10:05:00", 1, 1.0, 0.0, 0.0, 0.0, "A"),
    (10, "2015-09-01 10:00:00", "2015-09-01 10:00:00", 1, 1.0, 5.0, 1.0, 6.0, "A"),
    (11, "2015-09-01 10:00:00", "2015-09-01 09:59:00", 1, 1.0, 5.0, 1.0, 6.0, "A"),
    (12, "2015-08-31 23:59:59", "2015-09-01 00:09:59", 1, 1.0, 5.0, 1.0, 6.0, "A"),
    (13, "2015-09-03 00:00:00", "2015-09-03 00:10:00", 1, 1.0, 5.0, 1.0, 6.0, "A"),
]

# Expected summary of 2015-09-01..2015-09-02, without processed_at:
# day, zone, trips, passengers, distance, fare, tip, total, minutes
EDGE_SUMMARY = [
    (dt.date(2015, 9, 1), "A", 2, 4, 3.0, 15.0, 2.0, 16.0, 20.0),
    (dt.date(2015, 9, 1), "B", 1, None, 0.5, 3.0, None, 3.0, 0.5),
    (dt.date(2015, 9, 2), "", 1, 0, 1.0, -5.0, 6.0, 1.0, 6.0),
    (dt.date(2015, 9, 2), "A", 2, 4, 3.0, 12.0, 3.0, 15.0, 15.0),
    (dt.date(2015, 9, 2), None, 1, 1, 1.0, 5.0, 1.0, 6.0, 3.0),
]


def trip_record(row, loaded_at: str = "2015-09-04 00:00:00"):
    trip_id, pickup, dropoff, pax, dist, fare, tip, total, zone = row
    return (
        trip_id,
        ts(pickup) if pickup else None,
        ts(dropoff) if dropoff else None,
        pax,
        dist,
        fare,
        tip,
        total,
        "card",
        zone,
        "Z",
        ts(loaded_at),
    )


def trips_frame(spark, rows=EDGE_ROWS, partitions: int | None = None):
    df = spark.createDataFrame([trip_record(r) for r in rows], TRIPS_SCHEMA)
    return df.repartition(partitions) if partitions else df
