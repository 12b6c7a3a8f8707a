"""A summary table whose days are exchanged all at once, and can be restored.

Rows are stored by day and version and never overwritten.  A second small
table, ``<table>_states``, lists which version of each day counts; each change
adds one state, with the whole list.  Readers follow the newest state, so they
see the table before a change or after it, and never a mixture.  Undoing a
change adds a state that lists the versions from before it.

One job writes at a time.  A run that fails before its state is added leaves
the table as it was, and the next run overwrites what it had begun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.checks import materialized, require_same_content
from tripmart.operators.stats import run_instant
from tripmart.sources.mart import conform
from tripmart.sources.parquet import SUMMARY_COLUMNS, SUMMARY_SCHEMA

_STATE = "made_at timestamp, previous long, days array<struct<pickup_date: date, version: long>>, state long"


def _states(table: str) -> str:
    return f"{table}_states"


def ensure_versioned(spark: SparkSession, table: str) -> None:
    """Create the summary table and its list of states if they are absent."""
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SUMMARY_SCHEMA.fields)
    by_version = "USING parquet OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({types}, version LONG) {by_version} (pickup_date, version)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_states(table)} ({_STATE}) {by_version} (state)")


def _state(spark: SparkSession, table: str, number: int | None = None) -> Row | None:
    """A state by number, or the newest; only its own partition is read."""
    spark.catalog.refreshTable(_states(table))
    known = [int(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {_states(table)}").collect()]
    if not known:
        return None
    return spark.table(_states(table)).where(F.col("state") == (max(known) if number is None else number)).first()


def _add_state(spark: SparkSession, table: str, number: int, previous: int | None, days: list) -> None:
    row = spark.createDataFrame([(run_instant(), previous, sorted(days), number)], _STATE)
    row.coalesce(1).write.insertInto(_states(table), overwrite=True)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The summary rows that count now."""
    spark.catalog.refreshTable(table)
    state = _state(spark, table)
    # One small row for each calendar day.
    listed = spark.createDataFrame(state.days if state else [], "pickup_date date, version long")
    return spark.table(table).join(F.broadcast(listed), ["pickup_date", "version"]).select(SUMMARY_COLUMNS)


def replace_days(spark: SparkSession, table: str, rows: DataFrame, days: Iterable[dt.date] | None = None) -> int:
    """Make these days hold exactly ``rows``, and return the number of the new state.

    By default the days are those of ``rows``.  The new rows are written aside
    and compared with what was computed before they count.
    """
    ensure_versioned(spark, table)
    before = _state(spark, table)
    number = before.state + 1 if before else 1
    with materialized(conform(rows)) as new:
        covered = {r[0] for r in new.select("pickup_date").distinct().collect()}
        replaced = covered if days is None else set(days)
        if covered - replaced:
            raise ValueError(f"new rows dated outside the days being replaced: {sorted(covered - replaced)}")
        versioned = new.withColumn("version", F.lit(number)).select(spark.table(table).columns)
        by_day = versioned.repartition("pickup_date").sortWithinPartitions("pickup_date", "pickup_ntaname")
        by_day.write.insertInto(table, overwrite=True)
        spark.catalog.refreshTable(table)
        written = spark.table(table).where((F.col("version") == number) & F.col("pickup_date").isin(sorted(covered)))
        require_same_content(new, written.select(SUMMARY_COLUMNS), "the new version")
    kept = [(d.pickup_date, d.version) for d in (before.days if before else []) if d.pickup_date not in replaced]
    _add_state(spark, table, number, before.state if before else None, kept + [(day, number) for day in covered])
    return number


def undo(spark: SparkSession, table: str) -> int:
    """Take back the newest change; called again, the one before it.

    Replaced rows come back as they were stored.  Neither trips nor summary
    rows are read.  Returns the number of the new state.
    """
    now = _state(spark, table)
    if now is None or now.previous is None:
        raise ValueError(f"{table} has no change to undo")
    then = _state(spark, table, now.previous)
    _add_state(spark, table, now.state + 1, then.previous, [(d.pickup_date, d.version) for d in then.days])
    return now.state + 1
