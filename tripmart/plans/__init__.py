"""End-to-end jobs.

* ``refresh`` - refresh a period, the scheduled previous-day run, backfills,
  stale-day refreshes (full scan or from an arrival mark), request replay.
* ``jdbc_refresh`` - the refresh with trips and the summary in a database.
* ``jobs`` - read-only reports over a folder of Parquet tables.
* ``submit`` - the command line for ``spark-submit``.
"""
