"""Column expressions on text that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once, however often body refers to it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for an empty or null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE + "+"), "")


def count_words(text: Column) -> Column:
    """The number of words of a text as a bigint; 0 for null."""
    return F.size(words(text)).cast("bigint")
