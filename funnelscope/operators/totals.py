"""Counts and sums of journeys from which most reports follow, for any choice of journeys.

Journeys are added up once by the columns that a choice can look at. Choices that
overlap then share these totals, and every figure of a report is computed from the
totals that a choice takes in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import MONEY_SUM_TYPE, count_where, pct
from funnelscope.operators.funnel import FUNNEL_STEPS, any_checkout, any_purchase, carted, checked_out, purchased, viewed


def totals_by(journeys: DataFrame, *keys: str | Column, **also: Column) -> DataFrame:
    """Totals of the journeys for each combination of ``keys``, and the aggregates ``also``."""
    high = any_purchase() & (F.col("high_discount_flag") == 1)
    counts = {
        "views": viewed(),
        "carts": carted(),
        "checkouts": checked_out(),
        "purchases": purchased(),
        "buyers": any_purchase(),
        "started": any_checkout(),
        "abandoned": any_checkout() & ~any_purchase(),
        "priced": any_purchase() & F.col("final_price").isNotNull(),
        "discounted": any_purchase() & F.col("discount").isNotNull(),
        "high_buyers": high,
        "high_discounted": high & F.col("discount").isNotNull(),
    }
    sums = {"revenue": ("final_price", any_purchase()), "discount": ("discount", any_purchase()), "high_revenue": ("final_price", high), "high_discount": ("discount", high)}
    return journeys.groupBy(*keys).agg(
        *(value.alias(name) for name, value in also.items()),
        *(count_where(condition).alias(name) for name, condition in counts.items()),
        *(F.coalesce(F.sum(F.when(condition, F.col(c)).cast(MONEY_SUM_TYPE)), F.lit(0)).alias(name) for name, (c, condition) in sums.items()),
    )


TOTALS = ("views", "carts", "checkouts", "purchases", "buyers", "started", "abandoned", "priced", "discounted", "high_buyers", "high_discounted", "revenue", "discount", "high_revenue", "high_discount")


def added_up(totals: DataFrame, keys: list[str], details: list[str]) -> DataFrame:
    """Totals for each combination of ``keys``, and within it for each value of each of ``details``.

    ``detail`` names the column that a row stands for, or is ``all``. Values that are
    null have no row of their own.
    """
    names = F.coalesce(*(F.when(F.grouping(c) == 0, F.lit(c)) for c in details), F.lit("all"))
    sums = [F.sum(c).alias(c) for c in TOTALS]
    sets = [[*map(F.col, keys)], *([*map(F.col, keys), F.col(d)] for d in details)]
    found = totals.groupingSets(sets, *keys, *details).agg(*sums, names.alias("detail"))
    return found.where(" AND ".join(f"(detail <> '{d}' OR `{d}` IS NOT NULL)" for d in details))


def ratio(part: str, whole: str) -> Column:
    """``part / whole``, null where there is nothing to divide by."""
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def average_deal() -> Column:
    return F.coalesce(ratio("revenue", "purchases"), F.lit(0.0))


def discount_share() -> Column:
    """Discounts in percent of what the deals would have brought without them."""
    gross = F.col("revenue") + F.col("discount")
    return F.when(gross > 0, F.col("discount").cast("double") / gross.cast("double") * 100.0).otherwise(0.0)


def steps() -> Column:
    """The funnel's steps in order, each with its conversion."""
    return F.array(*(F.struct(pct(part, whole).alias("rate"), F.lit(i).alias("place"), F.lit(step).alias("step")) for i, (step, part, whole) in enumerate(FUNNEL_STEPS)))
