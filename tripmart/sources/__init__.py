"""Readers and writers: Parquet tables, the summary table, and JDBC."""

from tripmart.sources.parquet import (
    REFRESH_REQUESTS_SCHEMA,
    SUMMARY_SCHEMA,
    TRIPS_SCHEMA,
    read_refresh_requests,
    read_trip_stats,
    read_trips,
)

__all__ = [
    "REFRESH_REQUESTS_SCHEMA",
    "SUMMARY_SCHEMA",
    "TRIPS_SCHEMA",
    "read_refresh_requests",
    "read_trip_stats",
    "read_trips",
]
