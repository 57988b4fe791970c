"""Executive summary: one row combining the headline figures of the other reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import count_where, pct
from funnelscope.functions.quantiles import exact_quantiles
from funnelscope.operators.filters import purchasers
from funnelscope.operators.funnel import funnel_bottleneck, funnel_counts
from funnelscope.operators.performance import top_performers
from funnelscope.operators.revenue import revenue_overview
from funnelscope.session import materialize

# Journey columns the summary's parts read.
SUMMARY_INPUT_COLUMNS = (
    "customer_id",
    "product_view_at",
    "add_to_cart_at",
    "checkout_at",
    "purchase_at",
    "sales_rep",
    "acquisition",
    "country",
    "final_price",
    "discount",
    "total_funnel_hours",
    "high_discount_flag",
)

SUMMARY_COLUMNS = (
    "conversion_pct",
    "purchases",
    "visitors",
    "bottleneck_step",
    "bottleneck_pct",
    "revenue",
    "top_rep",
    "top_rep_revenue",
    "top_channel",
    "top_channel_conversion_pct",
    "top_country",
    "discount_rate_pct",
    "total_discount",
    "avg_deal",
    "median_funnel_hours",
    "high_discount_deals",
)


def executive_summary(journeys: DataFrame) -> DataFrame:
    """One row, also on empty input.

    Every part is a global (ungrouped) aggregate, which always yields one
    row, so the parts are joined without losing the row when a report is
    empty. The parts read the journeys several times, so the needed columns
    are first written once to the shared checkpoint folder.
    """
    journeys = materialize(journeys.select(*SUMMARY_INPUT_COLUMNS))
    counts = funnel_counts(journeys).select(
        pct("purchases", "views").alias("conversion_pct"), "purchases", F.col("views").alias("visitors")
    )
    bottleneck = funnel_bottleneck(journeys).select(
        F.col("step").alias("bottleneck_step"), F.col("conversion_pct").alias("bottleneck_pct")
    )
    money = revenue_overview(journeys).select("revenue", "discount_rate_pct", "total_discount", "avg_deal")
    top = top_performers(journeys).drop("top_country_revenue")
    buyers = purchasers(journeys)
    median = exact_quantiles(buyers, "total_funnel_hours", [0.5]).select(
        F.coalesce(F.col("q0"), F.lit(0.0)).alias("median_funnel_hours")
    )
    flagged = buyers.agg(count_where(F.col("high_discount_flag") == 1).alias("high_discount_deals"))
    speed = median.crossJoin(flagged)
    return counts.crossJoin(bottleneck).crossJoin(money).crossJoin(top).crossJoin(speed).select(*SUMMARY_COLUMNS)
