"""Judge documents by a table of thresholds, compiled into one projection.

Every ratio is a Spark expression over the text, so the table costs one pass
and no user functions.  Repeated passages are found by the hashes of word
windows within a text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import NOT_WHITE_SPACE, let, words

SYMBOLS = "[#*$%&|<>]"
PASSAGE_WORDS = 8

# Frequent short words of English, German, French and Spanish.
STOP_WORDS = tuple(
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass "
    "le la les de des du et en un une est que qui dans pour pas au sur ce il elle avec ne se plus par "
    "el los las y del que una por con no para su al lo como más o pero sus le ha me si sin".split()
)


@dataclass(frozen=True)
class Rule:
    """A measure has to lie between two bounds, both included; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


BASE_RULES = (Rule("n_words", 20, None), Rule("repeat_ratio", None, 0.3))
RULES = (
    Rule("mean_word_length", 2.5, 14),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("duplicate_line_ratio", None, 0.5),
    Rule("bullet_line_ratio", None, 0.9),
    Rule("ellipsis_line_ratio", None, 0.3),
)


def repeated_words(hashes: Column, width: int = PASSAGE_WORDS) -> Column:
    """Words that lie in a window of so many words found twice or more; from the hashes of a text's words."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            def twice(x: Column, j: Column) -> Column:
                return F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
                    F.get(s, j + 1)["h"] == x["h"], F.lit(False)
                )

            return F.sort_array(F.transform(F.filter(s, twice), lambda x: x["i"]))

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda i, j: F.least(F.coalesce(F.get(at, j + 1) - i, F.lit(width)), F.lit(width)))
            return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

        found = let(let(ordered, repeated), length)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)

    def joined(step: int) -> Callable[[Column], Column]:
        """Each hash with the one so many places on: together they cover a longer window."""

        def pairs(hashes: Column) -> Column:
            n = F.size(hashes) - step
            return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, step + 1, n), lambda a, b: F.xxhash64(a, b))

        return pairs

    windows, size = hashes, 1
    while size < width:
        step = min(size, width - size)
        windows, size = let(windows, joined(step)), size + step
    return F.when(F.size(hashes) > width, let(windows, covered)).otherwise(0)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _holds(rules: tuple[Rule, ...]) -> Column:
    kept = F.lit(True)
    for r in rules:
        if r.least is not None:
            kept = kept & (F.col(r.measure) >= r.least)
        if r.most is not None:
            kept = kept & (F.col(r.measure) <= r.most)
    return kept


def judge_documents(
    docs: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Add the measures of each text and its verdict: base_failed, and kept.

    Measures: n_words, word_chars, n_symbols, n_lines (lines with a word),
    n_dup_lines (equal to an earlier one), n_repeat_words and the ratios that
    the rules name.  stop_word_ratio counts running words, so that a text of any
    length can reach it.  A ratio over nothing is 0.  A null text counts as empty,
    and fails the base rules for its length.  Every row is returned; columns
    of the added names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(NOT_WHITE_SPACE))

    def share_of_lines(pattern: str) -> Column:
        return _ratio(F.size(F.filter("_lines", lambda x: x.rlike(pattern))), F.col("n_lines"))

    read = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    read = read.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    counted = read.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_symbols": F.when(whole.rlike(SYMBOLS), F.regexp_count(whole, F.lit(SYMBOLS))).otherwise(0).cast("bigint"),
            "n_lines": F.size("_lines").cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": repeated_words(F.col("_hashes")).cast("bigint"),
        }
    )
    measured = counted.withColumns(
        {
            "repeat_ratio": _ratio(F.col("n_repeat_words"), F.col("n_words")),
            "mean_word_length": _ratio(F.col("word_chars"), F.col("n_words")),
            "symbol_ratio": _ratio(F.col("n_symbols"), F.col("word_chars")),
            "stop_word_ratio": _ratio(F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))), F.col("n_words")),
            "duplicate_line_ratio": _ratio(F.col("n_dup_lines"), F.col("n_lines")),
            "bullet_line_ratio": share_of_lines(r"^\s*[-*•‣▪]"),
            "ellipsis_line_ratio": share_of_lines(r"(\.\.\.|…)\s*$"),
        }
    )
    judged = measured.withColumn("base_failed", ~_holds(base))
    return judged.withColumn("kept", ~F.col("base_failed") & _holds(rules)).drop("_words", "_lines", "_hashes")
