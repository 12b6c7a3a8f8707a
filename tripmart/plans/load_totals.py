"""Keep the totals table current, and refresh the summary from it.

Each run reads only trips loaded since the last stored load date.  The
days they touch are then recomputed from totals alone, so a late trip costs a
few small rows and not another scan of its day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.stats import run_instant
from tripmart.operators.totals import TOTALS_COLUMNS, load_day_totals, summary_from_totals
from tripmart.period import Period
from tripmart.plans.refresh import RefreshResult, replace_with_checks
from tripmart.sources.parquet import SUMMARY_COLUMNS

_TYPES = {"pickup_date": "DATE", "pickup_ntaname": "STRING", "loaded_date": "DATE"}


def ensure_totals_table(spark: SparkSession, table: str) -> None:
    """Create the totals table if it is absent: one partition for each load date."""
    columns = ", ".join(f"{c} {_TYPES.get(c, 'DOUBLE' if c.endswith('_sum') else 'BIGINT')}" for c in TOTALS_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        "OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY (loaded_date)"
    )


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    spark.catalog.refreshTable(table)
    return spark.table(table).select(TOTALS_COLUMNS)


def add_loaded_trips(spark: SparkSession, trips: DataFrame, table: str, through: dt.date) -> list[dt.date]:
    """Add the totals of trips loaded after the last stored date, up to the end of ``through``.

    ``through`` must be over: trips loaded on it later are not seen again.
    Stored rows never change.  A run that failed is repeated as a whole, since
    a date is stored at once or not at all.  Returns the pickup days of the
    new trips.
    """
    ensure_totals_table(spark, table)
    last = read_totals(spark, table).agg(F.max("loaded_date")).first()[0]
    new = trips.where(F.col("loaded_at") <= F.lit(Period.single_day(through).last_instant))
    if last is not None:
        if last >= through:
            return []
        new = new.where(F.col("loaded_at") > F.lit(Period.single_day(last).last_instant))
    totals = load_day_totals(new).select(spark.table(table).columns)
    totals.repartition("loaded_date").sortWithinPartitions("loaded_date", "pickup_date").write.insertInto(table, overwrite=True)
    added = read_totals(spark, table)
    added = added if last is None else added.where(F.col("loaded_date") > F.lit(last))
    return sorted(r[0] for r in added.select("pickup_date").distinct().collect())


def refresh_from_totals(
    spark: SparkSession, totals_table: str, table: str, days: list[dt.date], processed_at: dt.datetime | None = None
) -> RefreshResult | None:
    """Replace these days of the summary by what the totals give; trips are not read."""
    at = processed_at or run_instant()
    held = read_totals(spark, totals_table).where(F.col("pickup_date").isin(days))
    stats = summary_from_totals(held).withColumn("processed_at", F.lit(at)).select(SUMMARY_COLUMNS)
    return replace_with_checks(spark, table, stats, days, False, "days with new trips", at)


def update_summary(
    spark: SparkSession, trips: DataFrame, totals_table: str, table: str, through: dt.date
) -> RefreshResult | None:
    """Bring totals and summary up to the trips loaded by the end of ``through``."""
    return refresh_from_totals(spark, totals_table, table, add_loaded_trips(spark, trips, totals_table, through))
