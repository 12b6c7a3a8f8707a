"""Remove lines that occur earlier in the corpus, also with one letter changed, added or missing.

Near-equal lines are found by their deletion neighbourhood: a line is written
out without each of its letters in turn, and two lines within one edit share
such a variant.  Lines within one edit also share their first or last half, so
only lines that share a half are written out, and only without letters of the
other half.  Lines that met by a variant are then compared themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.storage import written
from tripmart.llm.text import NOT_WHITE_SPACE, let

# Shorter lines are compared exactly: one edit can turn one short line into another.
LEAST_NEAR = 20
# Lines that are sent to every executor rather than shuffled: 32 MB at most.
BROADCAST_ROWS = 1_000_000


def _half_keys(line: Column) -> Column:
    """Hashes of the first and last half; of both halvings for an even length, as lengths may differ by one."""
    n = F.length(line)

    def of(half: Column) -> Column:
        return F.array(
            F.xxhash64(F.lit("first"), half, F.substring(line, F.lit(1), half)),
            F.xxhash64(F.lit("last"), half, F.substring(line, n - half + 1, half)),
        )

    half = F.floor(n / 2).cast("int")
    keys = F.when(n % 2 == 0, F.concat(of(half), of(half - 1))).otherwise(of(half))
    return F.when(n >= LEAST_NEAR, keys).otherwise(F.array().cast("array<bigint>"))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every line with a word: its digest (p, q), and its place (doc, row, at), row being a hash of the text."""
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("row"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    worded = rows.where(F.col("line").rlike(NOT_WHITE_SPACE))
    return worded.withColumns({"p": F.xxhash64("line"), "q": F.xxhash64(F.lit("second"), "line")})


def _near_earlier(distinct: DataFrame) -> DataFrame:
    """Of distinct lines (line, place, head, tail), the places of those that have an earlier line within one edit.

    head and tail say whether another line shares the first or the last half.
    """
    n = F.length("line")
    half = F.floor(n / 2).cast("int") - 1

    def without(i: Column) -> Column:
        rest = F.concat(F.substring("line", F.lit(1), i - 1), F.substring(F.col("line"), i + 1, n))
        return F.struct(i.alias("gap"), F.xxhash64(rest).alias("variant"))

    gaps = F.sequence(F.when(F.col("tail"), 1).otherwise(half + 1), F.when(F.col("head"), n).otherwise(n - half))
    whole = F.array(F.struct(F.lit(0).alias("gap"), F.xxhash64("line").alias("variant")))
    written_out = distinct.select("place", F.explode(F.concat(whole, F.transform(gaps, without))).alias("v")).select("place", "v.*")
    # One letter changed: the same variant with the same gap.  One letter less: the variant is a line itself.
    alike, same = Window.partitionBy("variant"), Window.partitionBy("variant", "gap")
    is_whole = F.col("gap") == 0
    met = written_out.repartition("variant").select(
        "place",
        F.when(~is_whole, F.min("place").over(same)).alias("changed"),
        F.min(F.when(is_whole, F.col("place"))).over(alike).alias("shorter"),
        F.when(is_whole, F.min(F.when(~is_whole, F.col("place"))).over(alike)).alias("longer"),
    )
    pairs = met.select("place", F.explode(F.array("changed", "shorter", "longer")).alias("earlier")).where("earlier < place").distinct()
    later, earlier = distinct.select("place", "line"), distinct.select(F.col("place").alias("earlier"), F.col("line").alias("other"))
    compared = pairs.join(later, "place").join(earlier, "earlier")
    return compared.where(F.levenshtein("line", "other", 1).between(0, 1)).select("place").distinct()


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from each text the lines that an earlier document, or an earlier line of the same text, has.

    Lines come in order of key (null first), then place.  A line goes if an
    earlier one equals it, or if both have LEAST_NEAR letters or more and
    differ by one letter changed, added or missing; so the earliest of a group
    stays.  Lines without a word stay where they are.  Adds n_lines (lines with
    a word) and n_removed.  Null texts stay null, with 0 lines.  Every row is
    returned: repeated rows are one document, and get the same text.  Columns
    of the two names are replaced.
    """
    kept = docs.drop("n_lines", "n_removed")
    lines = _lines(kept, key, text)
    place = F.struct("doc", "row", "at")
    slim = lines.select("p", "q", place.alias("place"), _half_keys(F.col("line")).alias("halves"))
    classes = slim.groupBy("p", "q").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves"))
    classes = written(classes, "lines")

    # Lines that share half of their letters with another distinct line.
    halves = classes.select("p", "q", "first", F.posexplode("halves").alias("side", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1")
    sides = [F.max(F.col("side") % 2 == i).alias(name) for i, name in enumerate(("head", "tail"))]
    candidates = written(halves.join(shared, "half").groupBy("p", "q", "first").agg(*sides), "shared-halves")
    few = F.broadcast(candidates) if candidates.count() <= BROADCAST_ROWS else candidates
    texts = lines.join(few, ["p", "q"]).where(place == F.col("first")).select("line", F.col("first").alias("place"), "head", "tail").distinct()
    near = _near_earlier(texts).select(F.col("place").alias("first"), F.lit(True).alias("near"))

    # A class is cut after its first line, or as a whole if a near-equal line comes before it.
    cut = classes.join(near, "first", "left").where("n > 1 or near").select("p", "q", "first", "near")
    gone = slim.select("p", "q", "place").join(cut, ["p", "q"]).where("near or place > first")
    by_text = gone.groupBy(F.col("place.doc").alias("_doc"), F.col("place.row").alias("_row")).agg(F.collect_set("place.at").alias("_gone"))
    joined = kept.withColumn("_text_row", F.xxhash64(text)).join(
        by_text, F.col(key).eqNullSafe(F.col("_doc")) & (F.col("_text_row") == F.col("_row")), "left"
    )

    def without(parts: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_gone"))
        return F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n")

    n_lines = F.size(F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(NOT_WHITE_SPACE)))
    shorter = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(let(F.split(text, "\n"), without))
    added = {"n_lines": n_lines, "n_removed": F.coalesce(F.size("_gone"), F.lit(0)), "_shorter": shorter}
    out = joined.withColumns(added).withColumn(text, F.col("_shorter"))
    return out.select(*kept.columns, "n_lines", "n_removed")
