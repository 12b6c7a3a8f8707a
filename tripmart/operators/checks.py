"""Control totals, materialisation and the checks a refresh runs.

Control totals are the number of summary rows and the number of trips behind
them.  A refresh takes them from the computed rows before writing and from
the stored table after writing, and requires both pairs to match.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.period import Period


class EmptyPeriodError(RuntimeError):
    """The period holds no valid trip, so there is nothing to write."""


class ReconciliationError(RuntimeError):
    """The stored control totals differ from the computed ones."""


@dataclass(frozen=True)
class Totals:
    rows: int
    trips: int


def control_totals(stats: DataFrame, count_col: str = "trip_count") -> DataFrame:
    """One row: ``row_count`` summary rows and ``trip_count`` trips behind them.

    No rows give 0 and 0, never NULL.
    """
    return stats.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.coalesce(F.sum(count_col), F.lit(0)).cast("long").alias("trip_count"),
    )


def stored_totals(stored: DataFrame, period: Period) -> DataFrame:
    """Control totals of the stored rows dated in the period, duplicates as stored."""
    in_period = F.col("pickup_date").between(F.lit(period.first), F.lit(period.last))
    return control_totals(stored.where(in_period))


def totals_of(frame: DataFrame) -> Totals:
    row = frame.first()
    return Totals(int(row["row_count"]), int(row["trip_count"]))


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare two one-row control totals: expected (computed) and stored.

    Returns one row with the four numbers and ``ok``, true exactly when both
    pairs are equal.  Only counts are compared.  The two inputs are stacked
    and folded with one aggregate, so no join is needed.
    """
    side = F.col("side")
    stacked = expected.select(F.lit("expected").alias("side"), "row_count", "trip_count").unionByName(
        stored.select(F.lit("stored").alias("side"), "row_count", "trip_count")
    )

    def pick(which: str, c: str):
        return F.coalesce(F.max(F.when(side == which, F.col(c))), F.lit(0)).cast("long")

    folded = stacked.agg(
        pick("expected", "row_count").alias("expected_rows"),
        pick("expected", "trip_count").alias("expected_trips"),
        pick("stored", "row_count").alias("stored_rows"),
        pick("stored", "trip_count").alias("stored_trips"),
    )
    ok = (F.col("expected_rows") == F.col("stored_rows")) & (
        F.col("expected_trips") == F.col("stored_trips")
    )
    return folded.withColumn("ok", F.coalesce(ok, F.lit(False)))


def require_non_empty(totals: Totals, period: Period) -> None:
    """Fail when the whole period has no valid trip; single empty days pass."""
    if totals.rows == 0:
        raise EmptyPeriodError(f"no valid trips in period {period}; nothing was written")


def require_match(expected: Totals, stored: Totals, what: str = "period") -> None:
    """Fail loudly, naming all four numbers, when stored totals differ from expected."""
    if expected != stored:
        raise ReconciliationError(
            f"reconciliation failed for {what}: computed {expected.rows} rows and "
            f"{expected.trips} trips, stored {stored.rows} rows and {stored.trips} trips"
        )


def assert_reconciled(result: DataFrame) -> None:
    """Raise :class:`ReconciliationError` unless the ``reconcile`` row is ok."""
    row = result.first()
    require_match(
        Totals(row["expected_rows"], row["expected_trips"]),
        Totals(row["stored_rows"], row["stored_trips"]),
    )


def day_digests(rows: DataFrame, day: str = "pickup_date") -> DataFrame:
    """Per day the number of rows and a digest of their content: ``(day, rows, digest)``.

    Equal digests mean equal values in every column, each row as often, in any
    order.  NULL differs from an empty string.  The digest adds up two 64-bit hashes of each
    row, so one small row per task and day is shuffled.
    """
    values = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]
    hashes = [F.sum(F.xxhash64(*salt, *values).cast("decimal(20,0)")) for salt in ([], [F.lit("second")])]
    digest = F.concat_ws(" ", *(h.cast("string") for h in hashes)).alias("digest")
    return rows.groupBy(F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("rows"), digest)


def differing_days(left: DataFrame, right: DataFrame, day: str = "pickup_date") -> list:
    """Days whose rows differ between two tables of the same columns, in content or in how often they occur."""
    a, b = day_digests(left, day).alias("a"), day_digests(right.select(left.columns), day).alias("b")
    same = F.col("a.digest").eqNullSafe(F.col("b.digest")) & F.col("a.rows").eqNullSafe(F.col("b.rows"))
    # One small row for each calendar day.
    found = a.join(b, F.col("a.day").eqNullSafe(F.col("b.day")), "full").where(~same)
    return sorted((r[0] for r in found.select(F.coalesce("a.day", "b.day")).collect()), key=str)


def require_same_content(computed: DataFrame, stored: DataFrame, what: str, day: str = "pickup_date") -> None:
    """Fail when any day's stored rows differ from the computed ones, also where counts and totals agree."""
    if days := differing_days(computed, stored, day):
        raise ReconciliationError(f"stored rows of {what} differ from the computed ones on {', '.join(map(str, days))}")


@contextmanager
def materialized(
    df: DataFrame,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> Iterator[DataFrame]:
    """Compute ``df`` once for several actions, and always release it.

    A lost cached block is recomputed from the plan's source, so ``df`` must
    not read a table the same job overwrites.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def reconcile_by_day(computed: DataFrame, stored: DataFrame, period: Period) -> DataFrame:
    """Control totals per day of the period: computed against stored, with ``ok``.

    Every calendar day of the period appears, so a day missing on one side
    or on both shows zeros.  The computed summary, the stored rows and the
    calendar are stacked and folded by day; both sides hold at most a few
    rows per day, so no join is needed.
    """
    day = F.col("pickup_date")
    in_period = day.between(F.lit(period.first), F.lit(period.last))

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.where(in_period).groupBy("pickup_date").agg(
            F.lit(name).alias("side"),
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("trip_count"), F.lit(0)).alias("trips"),
        )

    calendar = computed.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(period.first), F.lit(period.last), F.expr("INTERVAL 1 DAY"))).alias("pickup_date"),
        F.lit("calendar").alias("side"),
        F.lit(0).cast("long").alias("rows"),
        F.lit(0).cast("long").alias("trips"),
    )
    stacked = side(computed, "expected").unionByName(side(stored, "stored")).unionByName(calendar)

    def total(which: str, c: str):
        return F.coalesce(F.sum(F.when(F.col("side") == which, F.col(c))), F.lit(0)).cast("long")

    folded = stacked.groupBy("pickup_date").agg(
        total("expected", "rows").alias("expected_rows"),
        total("expected", "trips").alias("expected_trips"),
        total("stored", "rows").alias("stored_rows"),
        total("stored", "trips").alias("stored_trips"),
    )
    ok = (F.col("expected_rows") == F.col("stored_rows")) & (F.col("expected_trips") == F.col("stored_trips"))
    return folded.withColumn("ok", ok)
