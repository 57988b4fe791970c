"""Funnel reports: stage counts, conversion, abandonment and their trends.

A stage counts for a journey only when its own time and all earlier stage
times are set ("strict"); time order is ignored. Every report is one
aggregation (partial on each partition, then a small final merge), optionally
grouped by extra columns ``by`` so one job yields a report per segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import count_where, money_sum, pct, round_half_even


def viewed() -> Column:
    return F.col("product_view_at").isNotNull()


def carted() -> Column:
    return viewed() & F.col("add_to_cart_at").isNotNull()


def checked_out() -> Column:
    return carted() & F.col("checkout_at").isNotNull()


def purchased() -> Column:
    """Strict purchase: all four stage times set."""
    return checked_out() & F.col("purchase_at").isNotNull()


def any_purchase() -> Column:
    return F.col("purchase_at").isNotNull()


def any_checkout() -> Column:
    return F.col("checkout_at").isNotNull()


FUNNEL_STAGES = (("Product_View", "views"), ("Add_to_Cart", "carts"), ("Checkout", "checkouts"), ("Purchase", "purchases"))
# Step labels; the arrow is U+2192 with one space on each side.
FUNNEL_STEPS = (
    ("View → Cart", "carts", "views"),
    ("Cart → Checkout", "checkouts", "carts"),
    ("Checkout → Purchase", "purchases", "checkouts"),
)


def funnel_count_columns() -> list[Column]:
    return [
        count_where(viewed()).alias("views"),
        count_where(carted()).alias("carts"),
        count_where(checked_out()).alias("checkouts"),
        count_where(purchased()).alias("purchases"),
        count_where(any_purchase()).alias("any_purchases"),
    ]


def revenue_columns() -> list[Column]:
    """Revenue and discount over purchasers (prices are already null for others)."""
    return [
        money_sum(F.when(any_purchase(), F.col("final_price"))).alias("revenue"),
        money_sum(F.when(any_purchase(), F.col("discount"))).alias("total_discount"),
    ]


def _grouped(df: DataFrame, by):
    by = [by] if isinstance(by, str) else list(by)
    return (df.groupBy(*by) if by else df.groupBy()), by


def funnel_counts(journeys: DataFrame, by=()) -> DataFrame:
    """Strict stage counts plus all purchasers."""
    g, by = _grouped(journeys, by)
    return g.agg(*funnel_count_columns())


def conversion_vs_target(journeys: DataFrame, target: float = 5.0, by=()) -> DataFrame:
    """Strict purchases per view in percent, and its gap to ``target`` in points."""
    counts = funnel_counts(journeys, by)
    by = [by] if isinstance(by, str) else list(by)
    conv = pct("purchases", "views")
    return counts.select(
        *by,
        conv.alias("conversion_pct"),
        F.lit(float(target)).alias("target_pct"),
        (conv - F.lit(float(target))).alias("gap_points"),
    )


def funnel_breakdown(journeys: DataFrame, by=()) -> DataFrame:
    """Four rows per group: strict count and share of viewers (one decimal)."""
    counts = funnel_counts(journeys, by)
    by = [by] if isinstance(by, str) else list(by)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("stage"), F.lit(i + 1).alias("stage_order"), F.col(c).alias("journeys"))
            for i, (name, c) in enumerate(FUNNEL_STAGES)
        ]
    )
    share = F.when(
        F.col("views") > 0, round_half_even(F.col("r.journeys").cast("double") / F.col("views").cast("double") * F.lit(100.0), 1)
    )
    return counts.select(*by, "views", F.explode(rows).alias("r")).select(
        *by, "r.stage", "r.stage_order", "r.journeys", share.alias("pct_of_views")
    )


def stage_conversion(journeys: DataFrame, by=()) -> DataFrame:
    """Three rows per group: each strict count as a percent of the one before."""
    counts = funnel_counts(journeys, by)
    by = [by] if isinstance(by, str) else list(by)
    rows = F.array(
        *[
            F.struct(F.lit(step).alias("step"), F.lit(i + 1).alias("step_order"), pct(num, den).alias("conversion_pct"))
            for i, (step, num, den) in enumerate(FUNNEL_STEPS)
        ]
    )
    return counts.select(*by, F.explode(rows).alias("r")).select(*by, "r.step", "r.step_order", "r.conversion_pct")


def funnel_bottleneck(journeys: DataFrame, by=()) -> DataFrame:
    """The step with the lowest conversion; the earliest step wins a tie."""
    steps = stage_conversion(journeys, by)
    by = [by] if isinstance(by, str) else list(by)
    pick = F.min_by(
        F.struct("step", "step_order", "conversion_pct"), F.struct("conversion_pct", "step_order")
    ).alias("b")
    g = steps.groupBy(*by) if by else steps.groupBy()
    return g.agg(pick).select(*by, "b.step", "b.step_order", "b.conversion_pct")


def checkout_abandonment_columns() -> list[Column]:
    return [
        count_where(any_checkout()).alias("started"),
        count_where(any_checkout() & F.col("purchase_at").isNull()).alias("abandoned"),
        count_where(purchased()).alias("completed"),
    ]


def checkout_abandonment(journeys: DataFrame, by=()) -> DataFrame:
    """Checkouts started and abandoned, strict completions, abandonment rate."""
    g, by = _grouped(journeys, by)
    return g.agg(*checkout_abandonment_columns()).withColumn("abandonment_pct", pct("abandoned", "started"))


def funnel_trend(journeys: DataFrame, by) -> DataFrame:
    """Strict counts, revenue and conversion per value of ``by`` (null keys dropped)."""
    g, by = _grouped(journeys.where(F.col(by).isNotNull()) if isinstance(by, str) else journeys, by)
    return g.agg(*funnel_count_columns(), revenue_columns()[0]).withColumn(
        "conversion_pct", pct("purchases", "views")
    )


def monthly_funnel_trend(journeys: DataFrame) -> DataFrame:
    return funnel_trend(journeys, "order_month")


def country_funnel_breakdown(journeys: DataFrame) -> DataFrame:
    return funnel_trend(journeys, "country")


def weekly_abandonment_trend(journeys: DataFrame) -> DataFrame:
    """Abandonment per order week, for weeks with at least one checkout."""
    return checkout_abandonment(journeys.where(F.col("order_week").isNotNull()), "order_week").where(
        F.col("started") > 0
    )


def signup_cohort_conversion(journeys: DataFrame) -> DataFrame:
    """Strict counts, revenue and conversion per signup month (``yyyy-MM``); no row without a signup date."""
    cohort = F.date_format(F.to_date(F.col("signup_date")), "yyyy-MM")
    return funnel_trend(journeys.withColumn("signup_month", cohort), "signup_month")



# Bands of customer age at order (days from signup to order), in report order:
# (label, first day, last day); None means unbounded.
AGE_BANDS = (("before signup", None, -1), ("0-30", 0, 30), ("31-90", 31, 90), ("91-365", 91, 365), ("over 365", 366, None))


def _in_band(age: Column, lo, hi) -> Column:
    cond = age.isNotNull()
    if lo is not None:
        cond = cond & (age >= lo)
    if hi is not None:
        cond = cond & (age <= hi)
    return cond


def customer_age_conversion(journeys: DataFrame) -> DataFrame:
    """Strict counts, revenue and conversion per band of customer age at order.

    Journeys without an age (no signup date) are in no band.
    """
    age = F.col("customer_age_days")
    label, order = None, None
    for i, (name, lo, hi) in enumerate(AGE_BANDS, start=1):
        cond = _in_band(age, lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return (
        journeys.withColumns({"age_band": label, "band_order": order.cast("int")})
        .where(F.col("age_band").isNotNull())
        .groupBy("age_band", "band_order")
        .agg(*funnel_count_columns(), revenue_columns()[0])
        .withColumn("conversion_pct", pct("purchases", "views"))
    )
