"""The summary table ("mart"): a catalog table of Parquet files.

Layout: partitioned by ``pickup_month`` (``YYYYMM``) and then ``pickup_date``,
rows ordered by day and zone inside each file.  Reads of a period prune to its
day partitions; a month can be read through ``pickup_month`` alone.

Replacing a period must leave every other day untouched, including the other
days of the same month, and must clear days of the period that the new rows
lack.  The table is declared with dynamic partition overwrite, so an
overwriting insert replaces only the day partitions it writes; days of the
period without new rows are then dropped through the catalog.  Rows are only
ever removed by these table statements, never by deleting files.

Writes send each day's rows to a single task (one file per day), and the
table must be managed (no ``LOCATION``) so that dropping a partition also
removes its data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.trips import month_key
from tripmart.period import Period
from tripmart.sources.parquet import SUMMARY_COLUMNS, SUMMARY_SCHEMA

PARTITION_COLUMNS = ["pickup_month", "pickup_date"]
# Physical column order of the table: data columns, then partition columns.
STORAGE_COLUMNS = [c for c in SUMMARY_COLUMNS if c != "pickup_date"] + PARTITION_COLUMNS
PARTITIONED_COLUMNS = SUMMARY_COLUMNS + ["pickup_month"]

_DROP_BATCH = 500


def _ddl_columns() -> str:
    types = {f.name: f.dataType.simpleString() for f in SUMMARY_SCHEMA.fields}
    types["pickup_month"] = "int"
    return ", ".join(f"{c} {types[c].upper()}" for c in STORAGE_COLUMNS)


def ensure_mart(spark: SparkSession, table: str) -> None:
    """Create the summary table if it is absent; an existing table is left alone."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns()}) USING parquet "
        "OPTIONS ('partitionOverwriteMode' = 'dynamic') "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})"
    )


def conform(df: DataFrame) -> DataFrame:
    """Cast to the summary schema, in its column order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA.fields])


def layout_by_day(df: DataFrame, n_writers: int | None = None) -> DataFrame:
    """Add ``pickup_month`` and send each day to one writer, rows ordered by day and zone.

    ``n_writers`` caps the number of write tasks; without it the session's
    shuffle width applies.  Hash partitioning by day never splits a day.
    """
    df = conform(df).withColumn("pickup_month", month_key("pickup_date"))
    by_day = df.repartition(n_writers, "pickup_date") if n_writers else df.repartition("pickup_date")
    return by_day.sortWithinPartitions("pickup_month", "pickup_date", "pickup_ntaname").select(
        STORAGE_COLUMNS
    )


def read_mart(spark: SparkSession, table: str) -> DataFrame:
    """Every stored summary row, in the summary's column order.

    The file listing is taken anew: a stream or another session may have
    replaced files since this session last read the table.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table).select(SUMMARY_COLUMNS)


def read_period(spark: SparkSession, table: str, period: Period) -> DataFrame:
    """Stored rows whose day lies in the period; only its day partitions are read."""
    day = F.col("pickup_date")
    return read_mart(spark, table).where(day.between(F.lit(period.first), F.lit(period.last)))


def _in_table_order(df: DataFrame, table: str) -> DataFrame:
    """``insertInto`` matches columns by position: follow the table's own order."""
    return df.select(df.sparkSession.table(table).columns)


def append_rows(df: DataFrame, table: str, n_writers: int | None = None) -> None:
    """Append summary rows without deleting anything; keys may then repeat."""
    _in_table_order(layout_by_day(df, n_writers), table).write.insertInto(table, overwrite=False)


def overwrite_days(df: DataFrame, table: str, n_writers: int | None = None) -> None:
    """Replace exactly the day partitions that ``df`` has rows for.

    Dynamic partition overwrite is also forced for the statement itself, so
    a table created without the option can never lose its other days.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        _in_table_order(layout_by_day(df, n_writers), table).write.insertInto(table, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def drop_days(spark: SparkSession, table: str, days: Iterable[dt.date]) -> None:
    """Remove every stored row of the given days; absent days are ignored."""
    present = {r[0].rpartition("pickup_date=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    specs = [
        f"PARTITION (pickup_month = {d.year * 100 + d.month}, pickup_date = DATE'{d.isoformat()}')"
        for d in sorted(set(days))
        if d.isoformat() in present
    ]
    for i in range(0, len(specs), _DROP_BATCH):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs[i:i + _DROP_BATCH])}")


def delete_period(spark: SparkSession, table: str, period: Period) -> None:
    """Remove every stored row of the period, whatever its zone; other days stay.

    The statement completes before this returns.
    """
    drop_days(spark, table, period.days())


def replace_days(
    spark: SparkSession,
    table: str,
    new_rows: DataFrame,
    days: Iterable[dt.date],
    days_with_rows: Iterable[dt.date],
) -> None:
    """Make the given days hold exactly ``new_rows``.

    ``days_with_rows`` are the days ``new_rows`` covers; the caller has
    checked that they are a subset of ``days``.  Days with new rows are
    overwritten first, then the remaining days are dropped, so a crash in
    between leaves old rows that a rerun replaces.
    """
    days = set(days)
    present = set(days_with_rows)
    if present - days:
        raise ValueError(f"new rows dated outside the days being replaced: {sorted(present - days)}")
    if present:
        overwrite_days(new_rows, table, n_writers=len(present))
    drop_days(spark, table, days - present)


def write_partitioned(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Write summary rows as a new month/day partitioned table and read it back.

    Returns the stored rows with ``pickup_month`` as the last column.
    """
    ensure_mart(spark, table)
    overwrite_days(df, table)
    return spark.table(table).select(PARTITIONED_COLUMNS)
