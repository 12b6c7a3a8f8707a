"""Rearrange texts for fill-in-the-middle training, and restore them.

A text is cut into units by one match of the whole text against (unit)*.  The
match remembers where every repetition ended, so the number of units and the
places of both cuts are read off it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_POINT = r"(?s:.)"
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")


def _draws(key: Column) -> list[Column]:
    """Four even numbers below 2^32 for each key, the same in every run."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def cuts(text: Column, first: Column, second: Column, unit: str = CODE_POINT) -> Column:
    """Where to cut a text in three: (n, prefix_end, middle_end).

    n is its number of units, and the ends are in code points.  The cuts come
    after first % (n + 1) and second % (n + 1) units, the smaller one first.
    A text that does not consist of units has nulls.
    """
    whole = regex.compile(f"({unit})*")

    def cut(text: str, a: int, b: int) -> tuple[int | None, int | None, int | None]:
        match = whole.fullmatch(text)
        if match is None:
            return None, None, None
        ends = match.ends(1)
        n = len(ends)
        low, high = sorted((a % (n + 1), b % (n + 1)))
        return n, ends[low - 1] if low else 0, ends[high - 1] if high else 0

    def run(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in columns:
            found = pd.DataFrame(map(cut, *batch), columns=["n", "prefix_end", "middle_end"])
            yield found.astype("Int64")

    return F.pandas_udf(run, "n long, prefix_end long, middle_end long")(F.coalesce(text, F.lit("")), first, second)


def rearrange(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    unit: str = CODE_POINT,
) -> DataFrame:
    """Add n_units, form, prefix_end, middle_end and infilled to each document.

    form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or
    plain; infilled is the text in that form, with a mark before each part.
    Plain are plain_percent of the documents, and all texts that are null or
    empty, hold a mark themselves or do not consist of units; of the rest
    suffix_first_percent are spm.  Plain texts have no ends.  Form and cuts
    depend on key and text alone; rows without key share their draws.  Columns
    of the five names are replaced.
    """
    added = ["n_units", "form", "prefix_end", "middle_end", "infilled"]
    kept = docs.drop(*added)
    first, second, third, fourth = _draws(F.col(key))
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.greatest(*(F.contains(whole, F.lit(m)) for m in MARKS))
    cut = kept.withColumn("_cut", cuts(F.col(text), first, second, unit))
    n, start, stop = (F.col(f"_cut.{x}") for x in ("n", "prefix_end", "middle_end"))
    plain = (whole == "") | marked | (third % 100 >= 100 - plain_percent) | n.isNull()
    form = F.when(plain, "plain").when(fourth % 100 < suffix_first_percent, "spm").otherwise("psm")
    placed = cut.withColumns({"n_units": n, "form": form})
    is_plain = F.col("form") == "plain"
    ends = {"prefix_end": F.when(~is_plain, start), "middle_end": F.when(~is_plain, stop)}
    prefix = F.concat(F.lit(PREFIX), F.substring(whole, F.lit(1), start))
    middle = F.concat(F.lit(MIDDLE), F.substring(whole, start + 1, stop - start))
    suffix = F.concat(F.lit(SUFFIX), F.substring(whole, stop + 1, F.length(whole)))
    by_form = F.when(is_plain, whole).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
    out = placed.withColumns(ends | {"infilled": by_form.otherwise(F.concat(prefix, suffix, middle))})
    return out.select(*kept.columns, *added)


def restore(infilled: Column, form: Column) -> Column:
    """The text that was rearranged into this form."""
    parts = F.split(infilled, "|".join(MARKS))
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", infilled).otherwise(F.concat(prefix, parts[3], suffix))
