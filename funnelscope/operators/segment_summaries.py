"""The executive summary of every deal status, country, sales rep and channel at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import pct, round_half_even
from funnelscope.functions.quantiles import exact_quantiles
from funnelscope.operators.filters import DIMENSION_COLUMNS, SEGMENT_COLUMNS, purchasers
from funnelscope.operators.performance import NOT_AVAILABLE
from funnelscope.operators.summary import SUMMARY_COLUMNS
from funnelscope.operators.totals import added_up, average_deal, discount_share, ratio, steps, totals_by

KEYS = ["dimension", "segment"]


def _in_segments(rows: DataFrame) -> DataFrame:
    """Each row once for every segment that it belongs to."""
    segments = F.array(*(F.struct(F.lit(c).alias("dimension"), F.col(c).alias("segment")) for c in SEGMENT_COLUMNS))
    return rows.select("*", F.explode(segments).alias("of")).select("*", "of.*").where("segment IS NOT NULL").drop("of")


def _top(detail: str, value: Column, among: str, revenue: Column) -> Column:
    """The name of the best-selling value of a column, with one of its figures; the first by name of equals."""
    rank = F.when((F.col("detail") == detail) & (F.col(among) > 0), F.struct(-revenue, F.col(detail)))
    return F.min_by(F.struct(F.col(detail).alias("name"), value.alias("value")), rank)


def segment_summaries(journeys: DataFrame) -> DataFrame:
    """One row for each non-null value of each segment column, with the figures of the executive summary, unrounded.

    Journeys are added up by all four columns first, so only these totals are dealt
    to segments. The journeys' hours are dealt for the medians.
    """
    totals = added_up(_in_segments(totals_by(journeys, *SEGMENT_COLUMNS)), KEYS, list(DIMENSION_COLUMNS))
    money = F.col("revenue").cast("double")
    whole = F.col("detail") == "all"
    conversion = ratio("buyers", "views") * 100.0
    figures = {
        "conversion_pct": pct("purchases", "views"),
        "purchases": F.col("purchases"),
        "visitors": F.col("views"),
        "bottleneck": F.array_min(steps()),
        "revenue": money,
        "discount_rate_pct": discount_share(),
        "total_discount": F.col("discount").cast("double"),
        "avg_deal": average_deal(),
        "high_discount_deals": F.col("high_buyers"),
    }
    found = totals.withColumn("seen", F.col("views") + F.col("buyers")).groupBy(*KEYS).agg(
        *(F.max(F.when(whole, value)).alias(name) for name, value in figures.items()),
        _top("sales_rep", money, "buyers", round_half_even(money, 2)).alias("rep"),
        _top("acquisition", conversion, "seen", money).alias("channel"),
        _top("country", money, "buyers", round_half_even(money, 2)).alias("place"),
    )
    hours = _in_segments(purchasers(journeys).select(*SEGMENT_COLUMNS, "total_funnel_hours"))
    medians = exact_quantiles(hours, "total_funnel_hours", [0.5], KEYS).select(*KEYS, F.col("q0").alias("median"))
    name = lambda top: F.coalesce(F.col(f"{top}.name"), F.lit(NOT_AVAILABLE))
    named = {
        "bottleneck_step": F.col("bottleneck.step"),
        "bottleneck_pct": F.col("bottleneck.rate"),
        "top_rep": name("rep"),
        "top_rep_revenue": F.col("rep.value"),
        "top_channel": name("channel"),
        "top_channel_conversion_pct": F.col("channel.value"),
        "top_country": name("place"),
        "median_funnel_hours": F.coalesce("median", F.lit(0.0)),
    }
    return found.join(medians, KEYS, "left").withColumns(named).select(*KEYS, *SUMMARY_COLUMNS)
