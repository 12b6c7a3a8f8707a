"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document leaves its queue at
a virtual time: the tokens of its source up to and including it, divided by
the source's weight.  Sorted by that time, every prefix of the mix holds the
sources in proportion to their weights, and the mix ends at its token budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Running sums are taken within slices of a source's hash order, then over the
# slices, so that no task holds a whole source.  The power of two of their number.
SLICE_BITS = 14


ADDED = ("mix_size", "source_size", "weight", "target", "repeats", "mix_time")


def source_targets(sizes: DataFrame, budget_share: float, max_repeats: int) -> DataFrame:
    """Share out the budget: (source, weight, source_size) gains target.

    A source can give max_repeats times its size at most; what its weight
    would give beyond that goes to the others by weight.  So all queues run
    up to one virtual time, except those that are used up before it.
    """
    most = F.col("source_size") * F.lit(max_repeats)
    used_up_at = most / F.col("weight")
    before = Window.orderBy("used_up_at", "_source").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("used_up_at", "_source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(budget_share)
    ranked = sizes.withColumn("used_up_at", used_up_at).withColumn(
        "end_here", (budget - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(rest)
    )
    # end_here is when the budget ends if just the sources before this one are used up by
    # then.  It holds from the right row on and only falls after it.
    ends_at = F.coalesce(
        F.max(F.when(F.col("end_here") <= F.col("used_up_at"), F.col("end_here"))).over(everything),
        F.max("used_up_at").over(everything),
    )
    target = F.least(most.cast("double"), F.col("weight") * ends_at)
    return ranked.withColumn("target", target).drop("used_up_at", "end_here")


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: tuple[float, ...],
    source: str = "source",
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Give each document its place in the mix.

    Sources in order of their names, null last, take the weights in turn.  The
    budget is budget_share times the summed size of all documents.  Adds:
    mix_size, source_size, weight and target (of the document's source), repeats
    (how often the mix takes the document, 0 to max_repeats) and mix_time (the
    virtual time of its first copy; later copies follow by source_size /
    weight each).  write_out turns that into the mix itself.

    Documents are taken whole, so a source misses its target by half a document
    at most.  The order within a source is a hash of the row's values, so
    reruns agree; equal rows are interchangeable.  Documents of size 0 are taken
    with their neighbours, or once if their whole source has no size.  An empty table gives an empty mix.
    Columns of the added names are replaced.
    """
    kept = docs.drop(*ADDED)
    hashed = [c for c, kind in kept.dtypes if "map<" not in kind]
    rows = kept.withColumn("mix_size", size.cast("bigint")).withColumn("_order", F.xxhash64(F.lit(seed), *hashed))
    rows = rows.withColumn("_slice", F.shiftrightunsigned("_order", 64 - SLICE_BITS))

    slices = rows.groupBy(F.col(source).alias("_source"), "_slice").agg(F.sum("mix_size").alias("_slice_size"))
    sizes = slices.groupBy("_source").agg(F.sum("_slice_size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(cycle, turn % len(weights)))
    targets = source_targets(weighted, budget_share, max_repeats).withColumnRenamed("_source", "_of")
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.withColumn("_before", F.coalesce(F.sum("_slice_size").over(earlier), F.lit(0)))
    placed = placed.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).withColumnRenamed("_slice", "_at")

    joined = rows.join(placed, rows[source].eqNullSafe(placed["_source"]) & (rows["_slice"] == placed["_at"]))
    so_far = Window.partitionBy("_source", "_at").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn("_done", F.col("_before") + F.sum("mix_size").over(so_far))
    middle = F.col("_done") - F.col("mix_size") / 2
    copies = F.floor((F.col("target") - middle) / F.col("source_size")) + 1
    copies = F.when(F.col("source_size") == 0, 1).otherwise(F.greatest(F.lit(0), F.least(copies, F.lit(max_repeats))))
    out = out.withColumns({"repeats": copies.cast("int"), "mix_time": F.col("_done") / F.col("weight")})
    return out.select(*kept.columns, *ADDED)


def write_out(mix: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, all sorted by virtual time."""
    copy = F.explode(F.sequence(F.lit(0), F.col("repeats") - 1))
    copies = mix.where("repeats > 0").withColumn("_copy", copy)
    copies = copies.withColumn("mix_time", F.col("mix_time") + F.col("_copy") * F.col("source_size") / F.col("weight"))
    return copies.orderBy("mix_time").drop("_copy", *ADDED)
