"""A summary table that changes at once and can be restored."""

import datetime as dt

import pytest
from tripmart.operators.checks import day_digests, differing_days
from tripmart.operators.stats import daily_trip_stats
from tripmart.period import Period

FIRST, SECOND = Period("2015-09-01", "2015-09-02"), Period("2015-09-02", "2015-09-03")


def test_digests_see_values_nulls_and_repeats(spark):
    day, schema = dt.date(2015, 9, 1), "pickup_date date, a string, b string, x double"
    rows = [(day, "", None, 1.0), (day, None, "", 1.0), (day, "z", "z", 2.0)]
    base = spark.createDataFrame(rows, schema)
    assert differing_days(base, spark.createDataFrame(rows[::-1], schema).repartition(3)) == []
    changed = [
        rows + rows[:1], rows[1:], [(day, "", "", 1.0), *rows[1:]], [(day, None, "", 1.0)] * 2 + rows[2:],
        [*rows[:2], (day, "z", "z", 2.0000001)],
    ]
    for other in changed:
        assert differing_days(base, spark.createDataFrame(other, schema)) == [day]
    assert differing_days(base, base.limit(0)) == [day] and day_digests(base.limit(0)).count() == 0
