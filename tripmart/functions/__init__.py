"""Column expressions and aggregate measures used by every summary job."""

from tripmart.functions.measures import summary_measures
from tripmart.functions.trips import (
    bad_distance,
    bad_times,
    bad_total,
    duration_minutes,
    duration_seconds,
    ends_after_start,
    is_valid_trip,
    month_key,
    pickup_in_period,
    positive,
    utc_day,
)

__all__ = [
    "bad_distance",
    "bad_times",
    "bad_total",
    "duration_minutes",
    "duration_seconds",
    "ends_after_start",
    "is_valid_trip",
    "month_key",
    "pickup_in_period",
    "positive",
    "summary_measures",
    "utc_day",
]
