"""Inclusive periods of calendar days, the unit of recomputation.

A period is validated on the Spark driver before any data is read or written.
Bounds must be ISO dates written exactly as ``YYYY-MM-DD``; a reversed range
is an error.  ``resolve_period`` applies the scheduler's default-date rules
for a single request; ``tripmart.operators.requests`` applies the same rules
to a whole table of requests with Spark column expressions.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

# A bound must be exactly four digits, dash, two digits, dash, two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATE = re.compile(ISO_DATE_PATTERN)


class PeriodError(ValueError):
    """A period bound is malformed, impossible, or the range is reversed."""


def parse_day(text: str) -> dt.date:
    """Parse one bound written exactly as ``YYYY-MM-DD`` into a real date."""
    if not isinstance(text, str) or not _ISO_DATE.match(text):
        raise PeriodError(f"date must be written as YYYY-MM-DD, got {text!r}")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as error:
        raise PeriodError(f"not a calendar date: {text!r}") from error


def _as_day(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        raise PeriodError(f"a period bound is a day, not an instant: {value!r}")
    if isinstance(value, dt.date):
        return value
    return parse_day(value)


@dataclass(frozen=True)
class Period:
    """Closed range of UTC calendar days ``[first, last]``."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        first, last = _as_day(self.first), _as_day(self.last)
        if first > last:
            raise PeriodError(f"first day {first} is after last day {last}")
        object.__setattr__(self, "first", first)
        object.__setattr__(self, "last", last)

    @classmethod
    def of(cls, first: dt.date | str, last: dt.date | str | None = None) -> "Period":
        """Build a period; a missing last day makes a one-day period."""
        return cls(first, first if last is None else last)

    @classmethod
    def single_day(cls, day: dt.date | str) -> "Period":
        return cls(day, day)

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[dt.date]:
        return [self.first + dt.timedelta(days=i) for i in range(self.n_days)]

    def before(self) -> "Period":
        """The equally long period that ends the day before this one begins."""
        length = dt.timedelta(days=self.n_days)
        return Period(self.first - length, self.last - length)

    @property
    def start_instant(self) -> dt.datetime:
        """First instant of the period: midnight UTC of the first day."""
        return dt.datetime.combine(self.first, dt.time(0), tzinfo=dt.timezone.utc)

    @property
    def last_instant(self) -> dt.datetime:
        """Last instant of the period, to the microsecond; the last day can be the last of the calendar."""
        return dt.datetime.combine(self.last, dt.time.max, tzinfo=dt.timezone.utc)

    def __contains__(self, day: dt.date) -> bool:
        return self.first <= day <= self.last

    def __str__(self) -> str:
        return f"{self.first.isoformat()}..{self.last.isoformat()}"


def _given(text: str | None) -> bool:
    return text is not None and text != ""


def default_day(run_date: dt.date) -> dt.date:
    """The day a scheduled run recomputes: the day before its run date."""
    return run_date - dt.timedelta(days=1)


def resolve_period(first_date: str | None, last_date: str | None, run_date: dt.date) -> Period:
    """Resolve raw period arguments by the scheduler's default-date rules.

    A bound is absent when it is ``None`` or ``''``.  With both bounds the
    period is ``[first, last]``; with only the first it is ``[first, first]``;
    with neither it is ``[default, default]``; with only the last it is
    ``[default, last]``, where ``default`` is the day before ``run_date``.
    Raises :class:`PeriodError` for a malformed bound or a reversed range.
    """
    default = default_day(run_date)
    first = parse_day(first_date) if _given(first_date) else None
    last = parse_day(last_date) if _given(last_date) else None
    if first is None:
        return Period(default, last if last is not None else default)
    return Period(first, last if last is not None else first)
