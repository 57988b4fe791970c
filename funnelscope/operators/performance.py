"""Rankings and breakdowns by sales rep, channel and country.

Each report is one grouped aggregation over journeys. Ranks are taken with a
window over the aggregated rows, whose number is the number of distinct keys,
not of journeys. Rows with a null key are in no group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.expressions import (
    MONEY_SUM_TYPE,
    count_where,
    money_mean,
    money_sum,
    pct,
    round_half_even,
)
from funnelscope.functions.quantiles import exact_quantiles
from funnelscope.operators.funnel import any_checkout, any_purchase, funnel_count_columns, purchased, revenue_columns, viewed
from funnelscope.operators.journey import IN_PROGRESS, LOST, NEW, WON

NOT_AVAILABLE = "N/A"


def _ranked(df: DataFrame, value: str, key: str, partition_by=()) -> DataFrame:
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def rep_performance(buyers: DataFrame) -> DataFrame:
    """Per rep: revenue, mean deal, deals, mean discount (two decimals), ranked by revenue."""
    agg = (
        buyers.where(F.col("sales_rep").isNotNull())
        .groupBy("sales_rep")
        .agg(
            round_half_even(money_sum("final_price"), 2).alias("revenue"),
            round_half_even(money_mean("final_price"), 2).alias("avg_deal"),
            F.count("final_price").alias("deals"),
            round_half_even(money_mean("discount"), 2).alias("avg_discount"),
        )
    )
    return _ranked(agg, "revenue", "sales_rep")


def country_performance(buyers: DataFrame) -> DataFrame:
    """Per country: revenue (two decimals), deals and distinct customers.

    Journeys are unique per customer, so distinct customers is a plain count.
    """
    return (
        buyers.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            round_half_even(money_sum("final_price"), 2).alias("revenue"),
            F.count("final_price").alias("deals"),
            F.count("customer_id").alias("unique_customers"),
        )
    )


def top_countries(buyers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest revenue; ties by country."""
    ranked = _ranked(country_performance(buyers), "revenue", "country")
    return ranked.where(F.col("rank") <= k).select("rank", "country", "revenue", "deals", "unique_customers")


def channel_performance(journeys: DataFrame) -> DataFrame:
    """Per channel: viewers, purchasers (any purchase), revenue, conversion and mean deal."""
    agg = (
        journeys.where(F.col("acquisition").isNotNull())
        .groupBy("acquisition")
        .agg(
            count_where(viewed()).alias("views"),
            count_where(any_purchase()).alias("purchases"),
            revenue_columns()[0],
        )
        .where((F.col("views") > 0) | (F.col("purchases") > 0))
    )
    out = agg.select(
        "acquisition",
        "views",
        "purchases",
        "revenue",
        F.when(
            F.col("views") > 0,
            round_half_even(F.col("purchases").cast("double") / F.col("views").cast("double") * F.lit(100.0), 2),
        ).alias("conversion_pct"),
        F.when(F.col("purchases") > 0, round_half_even(F.col("revenue") / F.col("purchases").cast("double"), 2))
        .otherwise(F.lit(0.0))
        .alias("avg_deal"),
    )
    return _ranked(out, "revenue", "acquisition")


def _top(df: DataFrame, key: str, value: str, name: str, value_name: str) -> DataFrame:
    """One row: the rank-1 key and value, or 'N/A' and null for an empty report."""
    return df.agg(
        F.coalesce(F.min_by(key, "rank"), F.lit(NOT_AVAILABLE)).alias(name),
        F.min_by(value, "rank").alias(value_name),
    )


def top_performers(journeys: DataFrame) -> DataFrame:
    """Top rep, channel and country by revenue; one row, also when a report is empty."""
    buyers = journeys.where(any_purchase())
    rep = _top(rep_performance(buyers), "sales_rep", "revenue", "top_rep", "top_rep_revenue")
    channel = _top(channel_performance(journeys), "acquisition", "conversion_pct", "top_channel", "top_channel_conversion_pct")
    country = _top(top_countries(buyers), "country", "revenue", "top_country", "top_country_revenue")
    return rep.crossJoin(channel).crossJoin(country)


def rep_scorecard(journeys: DataFrame) -> DataFrame:
    """Per rep: funnel counts, status mix, revenue and median funnel hours of purchasers."""
    status = F.col("deal_status")
    agg = (
        journeys.where(F.col("sales_rep").isNotNull())
        .groupBy("sales_rep")
        .agg(
            F.count(F.lit(1)).alias("journeys"),
            count_where(viewed()).alias("views"),
            count_where(any_checkout()).alias("checkouts_any"),
            count_where(purchased()).alias("purchases"),
            count_where(any_purchase()).alias("any_purchases"),
            count_where(status == WON).alias("won"),
            count_where(status == LOST).alias("lost"),
            count_where(status == IN_PROGRESS).alias("in_progress"),
            count_where(status == NEW).alias("new"),
            revenue_columns()[0],
        )
    )
    buyers = journeys.where(F.col("sales_rep").isNotNull() & any_purchase())
    medians = exact_quantiles(buyers, "total_funnel_hours", [0.5], "sales_rep").select(
        "sales_rep", F.col("q0").alias("median_funnel_hours")
    )
    return agg.join(medians, "sales_rep", "left").withColumn("conversion_pct", pct("purchases", "views"))


def channel_country_revenue(buyers: DataFrame) -> DataFrame:
    """Revenue, deals and customers per (channel, country), with the share of the channel's revenue.

    The channel total includes purchasers without a country.
    """
    per_pair = (
        buyers.where(F.col("acquisition").isNotNull())
        .groupBy("acquisition", "country")
        .agg(
            money_sum("final_price").alias("revenue"),
            F.count("final_price").alias("deals"),
            F.count("customer_id").alias("customers"),
        )
    )
    channel_total = (
        F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).over(Window.partitionBy("acquisition")).cast("double")
    )
    return (
        per_pair.withColumn("channel_revenue", channel_total)
        .where(F.col("country").isNotNull())
        .select(
            "acquisition",
            "country",
            "revenue",
            "deals",
            "customers",
            F.when(F.col("channel_revenue") != 0, F.col("revenue") / F.col("channel_revenue") * F.lit(100.0)).alias(
                "share_of_channel_pct"
            ),
        )
    )


def segment_cube(journeys: DataFrame, dims=("deal_status", "country", "sales_rep", "acquisition")) -> DataFrame:
    """Funnel and revenue figures for every combination of 'All or one value' per dimension.

    Journeys are first added up by all dimensions together, so that ``cube`` makes
    one row per grouping set of each such sum, not of each journey. A grouped
    dimension whose value is null is not a selectable value and is dropped; such
    journeys still count towards 'All'.
    """
    dims = list(dims)
    cells = journeys.groupBy(*dims).agg(*funnel_count_columns(), *revenue_columns())
    agg = cells.cube(*dims).agg(
        *[F.sum(c).alias(c) for c in ("views", "carts", "checkouts", "purchases", "any_purchases")],
        *[money_sum(c).alias(c) for c in ("revenue", "total_discount")],
        *[F.grouping(d).alias(f"_all_{d}") for d in dims],
    )
    selectable: Column = F.lit(True)
    for d in dims:
        selectable = selectable & ((F.col(f"_all_{d}") == 1) | F.col(d).isNotNull())
    return agg.where(selectable).select(
        *dims,
        "views",
        "carts",
        "checkouts",
        "purchases",
        "any_purchases",
        "revenue",
        "total_discount",
        pct("purchases", "views").alias("conversion_pct"),
    )


def rep_channel_matrix(journeys: DataFrame) -> DataFrame:
    """Per (rep, channel): journeys, strict funnel counts, revenue and conversion.

    ``channel_rank`` orders each rep's channels by revenue (descending, ties
    by channel); the window is partitioned by rep, so it holds one rep's
    channels at a time.
    """
    agg = (
        journeys.where(F.col("sales_rep").isNotNull() & F.col("acquisition").isNotNull())
        .groupBy("sales_rep", "acquisition")
        .agg(
            F.count(F.lit(1)).alias("journeys"),
            count_where(viewed()).alias("views"),
            count_where(purchased()).alias("purchases"),
            count_where(any_purchase()).alias("any_purchases"),
            revenue_columns()[0],
        )
        .withColumn("conversion_pct", pct("purchases", "views"))
    )
    w = Window.partitionBy("sales_rep").orderBy(F.col("revenue").desc(), F.col("acquisition").asc())
    return agg.withColumn("channel_rank", F.row_number().over(w).cast("int"))
