"""Period arguments and the default-date rules."""

import datetime as dt

import pytest

from tripmart.period import Period, PeriodError, resolve_period

RUN = dt.date(2015, 9, 2)


def test_both_bounds():
    assert resolve_period("2015-09-01", "2015-09-07", RUN) == Period(dt.date(2015, 9, 1), dt.date(2015, 9, 7))


def test_only_first_is_one_day():
    assert resolve_period("2015-09-05", "", RUN) == Period.single_day("2015-09-05")


def test_neither_is_the_previous_day():
    assert resolve_period(None, "", RUN) == Period.single_day(dt.date(2015, 9, 1))


def test_only_last_starts_at_default():
    assert resolve_period("", "2015-09-03", RUN) == Period("2015-09-01", "2015-09-03")
    with pytest.raises(PeriodError):
        resolve_period("", "2015-08-20", RUN)


@pytest.mark.parametrize(
    "bad", ["2015-13-01", "2015-09-31", "2015-02-29", "09/01/2015", "2015-9-1", "yesterday", " 2015-09-01", "2015-09-01 ", "20150901"]
)
def test_malformed_bounds_are_rejected(bad):
    with pytest.raises(PeriodError):
        resolve_period(bad, "", RUN)
    with pytest.raises(PeriodError):
        Period(bad, "2015-09-30")


def test_reversed_period_is_rejected():
    with pytest.raises(PeriodError):
        Period("2015-09-02", "2015-09-01")


def test_days_and_instants():
    p = Period("2015-08-31", "2015-09-01")
    assert p.days() == [dt.date(2015, 8, 31), dt.date(2015, 9, 1)]
    assert p.last_instant - p.start_instant == dt.timedelta(days=2, microseconds=-1)
    assert p.start_instant.tzinfo is dt.timezone.utc
