"""Column expressions shared by the operators that stay within Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Between words: a space or one of the control characters from tab to carriage return.
BLANK = r"[\x20\x09-\x0D]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for a row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column, blank: str = BLANK) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), blank), "")


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case, all else as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def grams(hashes: Column, size: int, make: Callable[[Column, Column], Column] = lambda h, _: h) -> Column:
    """``make(hash, place)`` of every run of ``size`` consecutive word hashes, in order; none where there are fewer."""
    last = F.size(hashes) - size
    one = lambda i: make(F.xxhash64(*(F.get(hashes, i + k) for k in range(size))), i)
    return F.transform(F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")), one)
