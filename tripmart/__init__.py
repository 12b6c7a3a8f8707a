"""Daily trip summaries on Spark.

``tripmart`` turns raw taxi trip records into a daily summary table (the
"mart"): one row per pickup day and pickup zone with trip counts, passenger
totals and mean distance, fare, tip, total and duration.  A refresh recomputes
an inclusive period of days, replaces exactly those days in the stored table
so reruns and backfills are safe, then reads the period back and reconciles
the stored control totals with the computed ones.

Subpackages:

* ``tripmart.functions`` - column expressions (validity rules, UTC day,
  duration, month key, zone-name canonical form) and aggregate measures.
* ``tripmart.sources`` - readers for the Parquet tables (and a layout of
  trips by pickup day), the JDBC source and sink, and the partitioned
  summary table.
* ``tripmart.operators`` - DataFrame transformations: summaries, rollups,
  control totals, data-quality reports, arrival lateness, request handling.
* ``tripmart.plans`` - end-to-end jobs: refresh, scheduled and incremental
  runs, backfills, JDBC refresh, reports over a table folder, and the
  command line (``python -m tripmart``).
* ``tripmart.streaming`` - Structured Streaming versions of the summary.
"""

from tripmart.period import Period, PeriodError, resolve_period

__all__ = ["Period", "PeriodError", "resolve_period"]
