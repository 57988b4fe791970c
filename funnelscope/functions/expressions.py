"""Column expressions shared by every operator.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation and are safe under ANSI mode and any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time text must read yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm:ss.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Money is summed exactly in this type, then returned as a double, so that a
# total does not depend on partitioning or summation order.
MONEY_SUM_TYPE = "decimal(18,4)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends of a time text.
WHITE_SPACE = " \t\n\r\f\x0b"


NTZ_EPOCH = "1970-01-01 00:00:00"


def parse_time_text(c: str | Column, formats=()) -> Column:
    """Strict time rule: trimmed text in one of three ISO forms, a real date and time.

    Anything else (empty, day-first dates, impossible dates, notes) is null,
    unless it matches one of the optional extra ``formats`` (Spark datetime
    patterns such as ``"M/d/yyyy HH:mm"``), tried in order. Extra formats are
    parsed as UTC and turned back into naive times, so a time that falls in a
    daylight-saving gap of the session zone is not shifted.
    """
    text = F.btrim(col_of(c).cast("string"), F.lit(WHITE_SPACE))
    strict = F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz")).cast("timestamp_ntz")
    if not formats:
        return strict
    extra = [
        instant_to_naive(F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{fmt} X"))) for fmt in formats
    ]
    return F.coalesce(strict, *extra)


def instant_to_naive(instant: Column) -> Column:
    """The naive time with the same microseconds since the epoch as a zoned instant."""
    epoch = F.lit(NTZ_EPOCH).cast("timestamp_ntz")
    return plus_micros(epoch, F.unix_micros(instant))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed elapsed microseconds from ``start`` to ``end``; null if either is null.

    Naive times are subtracted as plain interval arithmetic. (``timestamp_diff``
    goes through the session time zone and is off by an hour for a time that
    falls in a daylight-saving gap of that zone.)
    """
    seconds = (col_of(end) - col_of(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def plus_micros(naive: str | Column, micros: str | Column) -> Column:
    """A naive time moved by a signed number of microseconds."""
    seconds = col_of(micros).cast("decimal(20,0)") / F.lit(1_000_000)
    return col_of(naive) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed elapsed hours as a fraction."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def floor_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed, rounded down (minus 12 hours is -1)."""
    return F.floor(micros_between(start, end) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def round_half_even(x: str | Column, digits: int) -> Column:
    """Scale, round half to even, scale back: 1.015 -> 1.01, 0.125 -> 0.12."""
    scale = float(10**digits)
    return F.rint(col_of(x) * F.lit(scale)) / F.lit(scale)


def pct(num: str | Column, den: str | Column, empty: Column | None = None) -> Column:
    """num / den x 100; ``empty`` (default 0.0) when the denominator is zero or null."""
    fallback = F.lit(0.0) if empty is None else empty
    n, d = col_of(num).cast("double"), col_of(den).cast("double")
    return F.when(d != 0, n / d * F.lit(100.0)).otherwise(fallback)


def money_sum(x: str | Column) -> Column:
    """Exact sum of a money column as a double, 0 when empty or all null."""
    return F.coalesce(F.sum(col_of(x).cast(MONEY_SUM_TYPE)).cast("double"), F.lit(0.0))


def money_sum_or_null(x: str | Column) -> Column:
    """Exact sum of a money column as a double, null when empty or all null."""
    return F.sum(col_of(x).cast(MONEY_SUM_TYPE)).cast("double")


def money_mean(x: str | Column) -> Column:
    """Mean of the non-null values, from the exact sum; null when there is none."""
    c = col_of(x)
    return money_sum_or_null(c) / F.count(c).cast("double")


def first_known(value: str | Column, order: str | Column = "event_seq") -> Column:
    """The value on the lowest ``order`` among rows where the value is not null."""
    v = col_of(value)
    return F.min_by(v, F.when(v.isNotNull(), col_of(order)))


def count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")

