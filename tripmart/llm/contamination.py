"""Find test texts inside training documents with a distributed positional index.

A test text is looked for in windows of a few words.  The index holds the
postings (term, document, position) of the two rarest terms of each window,
dealt over the cluster by document.  Where both lists meet within a stretch of
the document, the stretch is read and compared with the windows of the test:
word by word for exact phrases, in any order for near ones.  Common words
never need a list, and no list is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of ASCII letters and digits and of anything beyond ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Terms, positions or documents that are sent to every executor rather than shuffled: 64 MB at most.
BROADCAST_ROWS = 1_000_000


def terms(text: Column) -> Column:
    """The words of a text in order, with A-Z as a-z; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), NO_WORD), "")


def _small(rows: DataFrame) -> DataFrame:
    """rows, to be broadcast if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _windows(words: Column, size: int) -> Column:
    """All runs of so many words; the whole text if it has fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.transform(starts, lambda s: F.slice(words, s, size))


def _rare_positions(tests: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """(term, test, at): for each window of a test, where its two rarest terms stand.

    Windows with a term that no document has are left out.
    """
    placed = tests.select("test", F.posexplode("words").alias("at", "term"))
    sought = _small(placed.select("term").distinct())
    lists = docs.select(F.explode("words").alias("term")).join(sought, "term").groupBy("term").agg(F.count("*").alias("n"))
    ranked = placed.join(lists, "term", "left").select("test", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term").alias("x"))
    in_order = ranked.groupBy("test").agg(F.array_sort(F.collect_list("x"), lambda a, b: a["at"] - b["at"]).alias("words"))
    rarest = F.transform(_windows(F.col("words"), window), lambda w: F.slice(F.array_sort(w), 1, 2))
    found = F.array_distinct(F.flatten(F.filter(rarest, lambda w: w[0]["n"] > 0)))
    return in_order.select("test", F.explode(found).alias("x")).select("test", "x.at", "x.term")


def _covered(runs: Column) -> Column:
    """How many positions these runs (first, last) cover together."""
    start = F.struct(F.lit(-1).alias("upto"), F.lit(0).alias("n"))

    def add(so_far: Column, run: Column) -> Column:
        new = F.greatest(run["last"] - F.greatest(run["first"] - 1, so_far["upto"]), F.lit(0))
        return F.struct(F.greatest(so_far["upto"], run["last"]).alias("upto"), (so_far["n"] + new).alias("n"))

    return F.aggregate(F.array_sort(runs), start, add, lambda x: x["n"].cast("bigint"))


def find_test_texts(
    docs: DataFrame,
    tests: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    test_key: str = "item_id",
    test_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """Which test texts each document holds: (key, n_words, n_hit, items, near_items).

    A test is cut into all its runs of window words; one with fewer words is a
    single run.  items are the keys of the tests that have a run in the
    document word for word, and n_hit counts the document's words inside such
    runs.  near_items are those with all words of a run, in any order, in one
    stretch of the document; stretches are 64 words long, or 4 windows if that
    is more, and start at every half of that.  Both are sorted as strings.
    Every row of docs is returned.  Texts that are null or without words hold
    nothing; a test without key marks words but is not listed.
    """
    half = max(32, 2 * window)
    named = tests.select(F.col(test_key).cast("string").alias("name"), terms(F.col(test_text)).alias("words"))
    distinct = named.where(F.size("words") > 0).groupBy("words").agg(F.collect_set("name").alias("names"))
    sought = written(distinct.withColumn("test", F.monotonically_increasing_id()), "tests")

    # Results depend on the text alone, but copies keep apart by their keys.
    mark = F.struct(F.xxhash64(key, text).alias("p"), F.xxhash64(text, F.lit("second"), key).alias("q"))
    marked = docs.select(F.col(key).alias("key"), mark.alias("doc"), F.col(text).alias("text"))
    read = marked.select("doc", terms(F.col("text")).alias("words"))
    rare = _small(written(_rare_positions(sought, read, window), "rare-terms"))
    postings = read.select("doc", F.posexplode("words").alias("position", "term")).join(rare, "term")
    stretch = F.explode(F.array(F.floor(F.col("position") / half), F.floor(F.col("position") / half) - 1))
    met = postings.select("doc.p", "doc.q", "test", "at", stretch.alias("stretch")).groupBy("p", "q", "test", "stretch")
    short = sought.where(F.size("words") == 1).select("test", F.lit(True).alias("short"))
    both = met.agg(F.min("at").alias("a"), F.max("at").alias("b")).join(F.broadcast(short), "test", "left").where("a < b or short")
    near = both.groupBy("p", "q").agg(F.collect_list(F.struct("test", "stretch")).alias("met"))
    candidates = written(near, "candidates")

    # Read the stretches, and compare them with the windows of their tests.
    texts = read.select("doc.p", "doc.q", "words").join(_small(candidates), ["p", "q"])

    def cut(x: Column) -> Column:
        first = F.greatest(x["stretch"] * half, F.lit(0)).cast("int")
        return F.struct(x["test"].alias("test"), first.alias("first"), F.slice("words", first + 1, 2 * half).alias("part"))

    parts = texts.select("p", "q", F.explode(F.transform("met", cut)).alias("x")).select("p", "q", "x.*").distinct()
    windows = sought.select("test", "names", _windows(F.col("words"), window).alias("windows"))
    compared = parts.join(_small(windows), "test")
    size = F.size(F.col("windows")[0])

    def runs(part: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(part) - size, F.lit(0)))
        same = F.filter(starts, lambda i: F.array_contains("windows", F.slice(part, i + 1, size)))
        return F.transform(same, lambda i: F.struct((i + F.col("first")).alias("first"), (i + F.col("first") + size - 1).alias("last")))

    is_near = F.exists("windows", lambda w: F.size(F.array_except(w, F.col("part"))) == 0)
    judged = compared.select("p", "q", "names", runs(F.col("part")).alias("runs"), is_near.alias("near")).where("near")
    exact = F.when(F.size("runs") > 0, F.col("names"))
    found = judged.groupBy("p", "q").agg(
        _covered(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(exact)))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("near_items"),
    )
    counted = marked.select("key", "doc.p", "doc.q", F.size(terms(F.col("text"))).cast("bigint").alias("n_words"))
    none = F.array().cast("array<string>")
    return counted.join(found, ["p", "q"], "left").select(
        F.col("key").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )
