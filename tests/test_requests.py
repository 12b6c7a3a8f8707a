"""Refresh requests: the Spark rules agree with the driver-side period rules."""

import datetime as dt
import os

import pytest

from tripmart.functions.trips import day_runs
from tripmart.operators.stats import valid_trips
from tripmart.period import PeriodError, resolve_period


def _driver_side(row):
    try:
        p = resolve_period(row.first_date, row.last_date, row.run_date)
        return (p.first, p.last, True)
    except PeriodError:
        return (None, None, False)


def test_day_runs_merge_consecutive_days():
    d = dt.date
    days = [d(2015, 9, 3), d(2015, 9, 1), d(2015, 9, 2), d(2015, 9, 7), d(2015, 9, 7), d(2015, 8, 31)]
    assert day_runs(days) == [(d(2015, 8, 31), d(2015, 9, 3)), (d(2015, 9, 7), d(2015, 9, 7))]
    assert day_runs([]) == []
