"""Column utilities for shading and display: min-max scaling and money/count text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import col_of


def minmax_scale(df: DataFrame, column: str, out: str = "scaled") -> DataFrame:
    """Scale ``column`` to 0..1 over the whole frame; null for null input or a constant column.

    The min/max pair is a one-row broadcast aggregate.
    """
    bounds = df.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    scaled = F.when(span != 0, (F.col(column) - F.col("_lo")) / span)
    return df.crossJoin(F.broadcast(bounds)).withColumn(out, scaled).drop("_lo", "_hi")


def money_text(x: str | Column, decimals: int = 0) -> Column:
    """'$1,235' or '$1,234.50'; '-$' for negative amounts; '' for null.

    Whole dollars are rounded half to even first, so the text does not depend
    on how the formatter rounds.
    """
    v = col_of(x).cast("double")
    shown = F.rint(F.abs(v)) if decimals == 0 else F.abs(v)
    text = F.format_number(shown, decimals)
    sign = F.when(v < 0, F.lit("-$")).otherwise(F.lit("$"))
    return F.coalesce(F.concat(sign, text), F.lit(""))


def count_text(x: str | Column) -> Column:
    """A whole number with comma thousands separators; '' for null."""
    return F.coalesce(F.format_number(col_of(x).cast("bigint"), 0), F.lit(""))


def percent_text(x: str | Column, decimals: int = 1) -> Column:
    """'12.3%'; '' for null."""
    return F.coalesce(F.concat(F.format_number(col_of(x).cast("double"), decimals), F.lit("%")), F.lit(""))


def hours_text(x: str | Column, decimals: int = 1) -> Column:
    """'3.5h'; '' for null."""
    return F.coalesce(F.concat(F.format_number(col_of(x).cast("double"), decimals), F.lit("h")), F.lit(""))


FORMATTERS = {
    "money": lambda c: money_text(c, 0),
    "money_cents": lambda c: money_text(c, 2),
    "count": count_text,
    "percent": percent_text,
    "hours": hours_text,
}


def format_report(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Render the columns named in ``spec`` as display text; other columns pass through.

    ``spec`` maps a column to one of: money ('$1,235'), money_cents
    ('$1,234.50'), count ('1,024'), percent ('12.3%'), hours ('3.5h').
    """
    unknown = {k: v for k, v in spec.items() if v not in FORMATTERS}
    if unknown:
        raise ValueError(f"unknown formats: {unknown}")
    return df.select(*[FORMATTERS[spec[c]](c).alias(c) if c in spec else F.col(c) for c in df.columns])


def format_rep_report(reps: DataFrame) -> DataFrame:
    """Rep performance as display text for export."""
    return reps.select(
        "sales_rep",
        "rank",
        money_text("revenue").alias("revenue_text"),
        money_text("avg_deal").alias("avg_deal_text"),
        count_text("deals").alias("deals_text"),
        money_text("avg_discount", 2).alias("avg_discount_text"),
    )


def rep_revenue_scaled(reps: DataFrame) -> DataFrame:
    return minmax_scale(reps.select("sales_rep", "revenue"), "revenue")
