"""Funnel velocity: durations of purchasers, trimmed distributions, buyer-speed segments.

Quantiles are exact with linear interpolation (position q x (n-1)), computed
by a distributed selection (``functions.quantiles``) that never holds a whole
group in one task. Bounds over a whole table (trim bounds, tertile edges) are
one-row results attached with a broadcast join; per-group bounds are joined
back on the group key, whose number of distinct values is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import money_mean, money_sum, round_half_even
from funnelscope.functions.quantiles import exact_quantiles
from funnelscope.session import materialize

# Step labels of the long table; the arrow is U+2192 without spaces.
VELOCITY_STAGES = (
    ("View→Cart", "view_to_cart_hours"),
    ("Cart→Checkout", "cart_to_checkout_hours"),
    ("Checkout→Purchase", "checkout_to_purchase_hours"),
)
DURATION_COLUMNS = ("view_to_cart_hours", "cart_to_checkout_hours", "checkout_to_purchase_hours", "total_funnel_hours")


def velocity_medians(buyers: DataFrame) -> DataFrame:
    """Median of each duration over purchasers, nulls skipped; one row."""
    stacked = buyers.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("duration"), F.col(c).alias("hours")) for c in DURATION_COLUMNS]))
    ).select("col.*")
    med = exact_quantiles(stacked, "hours", [0.5], by="duration")
    return med.agg(*[F.max(F.when(F.col("duration") == c, F.col("q0"))).alias(c) for c in DURATION_COLUMNS])


def velocity_long(buyers: DataFrame, keep=("customer_id",)) -> DataFrame:
    """Three rows per purchaser: (stage, hours); null hours are kept."""
    rows = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(c).alias("hours")) for stage, c in VELOCITY_STAGES])
    return buyers.select(*keep, F.explode(rows).alias("r")).select(*keep, "r.stage", "r.hours")


def _attached(rows: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """Rows with the statistics of their group, or of the whole table."""
    return rows.join(F.broadcast(stats), by) if by else rows.crossJoin(F.broadcast(stats))


def velocity_trim(buyers: DataFrame, lo: float = 0.05, hi: float = 0.95, by=()) -> DataFrame:
    """Long rows whose hours lie between the pooled ``lo`` and ``hi`` quantiles, inclusive.

    With ``by``, the quantiles are those of each group. The long rows are
    materialized once: the bounds and the filter both read them.
    """
    by = [by] if isinstance(by, str) else list(by)
    long = materialize(velocity_long(buyers, (*by, "customer_id")).where(F.col("hours").isNotNull()))
    bounds = exact_quantiles(long, "hours", [lo, hi], by).select(*by, F.col("q0").alias("_lo"), F.col("q1").alias("_hi"))
    return _attached(long, bounds, by).where(F.col("hours").between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")


def velocity_box_stats(buyers: DataFrame, by=()) -> DataFrame:
    """Per stage of the trimmed durations: count, quartiles, whiskers and outliers."""
    by = [by] if isinstance(by, str) else list(by)
    keys = [*by, "stage"]
    trimmed = velocity_trim(buyers, by=by)
    quart = exact_quantiles(trimmed, "hours", [0.25, 0.5, 0.75], by=keys)
    quart = quart.select(
        *keys,
        "n",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    h = F.col("hours")
    return (
        _attached(trimmed, quart, keys)
        .groupBy(*keys, "n", "q1", "median", "q3", "iqr")
        .agg(
            F.min(F.when(h >= low_fence, h)).alias("lower_whisker"),
            F.max(F.when(h <= high_fence, h)).alias("upper_whisker"),
            F.count_if((h < low_fence) | (h > high_fence)).cast("bigint").alias("outliers"),
        )
        .drop("iqr")
    )


def speed_segments(buyers: DataFrame, min_rows: int = 11, by=()) -> DataFrame:
    """Fast, Medium or Slow Buyers by tertile edges of total funnel hours.

    Needs at least ``min_rows`` purchasers (null hours counted); otherwise no
    rows. A value on an edge takes the faster label. With ``by``, edges and the
    guard are computed within each group.
    """
    by = [by] if isinstance(by, str) else list(by)
    h = F.col("total_funnel_hours")
    # The purchasers are read three times (guard counts, edges, labels).
    buyers = materialize(buyers)
    g = buyers.groupBy(*by) if by else buyers.groupBy()
    counts = g.agg(F.count(F.lit(1)).alias("_n"))
    edges = exact_quantiles(buyers, "total_funnel_hours", [1 / 3, 2 / 3], by).select(
        *by, F.col("q0").alias("_e1"), F.col("q1").alias("_e2")
    )
    stats = (counts.join(edges, by) if by else counts.crossJoin(edges)).where(F.col("_n") >= min_rows)
    joined = _attached(buyers, stats, by)
    e1, e2 = F.col("_e1"), F.col("_e2")
    label = F.when(h <= e1, F.lit("Fast Buyers")).when(h <= e2, F.lit("Medium Buyers")).otherwise(F.lit("Slow Buyers"))
    order = F.when(h <= e1, F.lit(1)).when(h <= e2, F.lit(2)).otherwise(F.lit(3))
    return (
        joined.where(h.isNotNull())
        .withColumn("speed_segment", label)
        .withColumn("segment_order", order.cast("int"))
        .drop("_n", "_e1", "_e2")
    )


def speed_summary(buyers: DataFrame, min_rows: int = 11, by=(), rounded: bool = True) -> DataFrame:
    """Per non-empty segment: mean deal, revenue, deals, median hours, mean discount rate (two decimals, unless not ``rounded``)."""
    shown = (lambda x: round_half_even(x, 2)) if rounded else (lambda x: x)
    by = [by] if isinstance(by, str) else list(by)
    keys = by + ["speed_segment", "segment_order"]
    needed = [*by, "customer_id", "total_funnel_hours", "final_price", "discount_rate"]
    seg = materialize(speed_segments(buyers.select(*needed), min_rows, by))
    sums = seg.groupBy(*keys).agg(
        shown(money_mean("final_price")).alias("avg_deal_value"),
        shown(money_sum("final_price")).alias("revenue"),
        F.count("final_price").alias("purchases"),
        shown(money_mean("discount_rate")).alias("avg_discount_pct"),
    )
    medians = exact_quantiles(seg, "total_funnel_hours", [0.5], keys).select(
        *keys, shown(F.col("q0")).alias("median_hours")
    )
    return sums.join(medians, keys, "left").select(
        *keys, "avg_deal_value", "revenue", "purchases", "median_hours", "avg_discount_pct"
    )


def speed_insight(summary: DataFrame, margin: float = 1.1) -> DataFrame:
    """Whether fast or slow buyers bring larger deals; null when either segment is absent."""
    one = summary.agg(
        F.max(F.when(F.col("speed_segment") == "Fast Buyers", F.col("avg_deal_value"))).alias("fast_avg_deal"),
        F.max(F.when(F.col("speed_segment") == "Slow Buyers", F.col("avg_deal_value"))).alias("slow_avg_deal"),
    )
    fast, slow = F.col("fast_avg_deal"), F.col("slow_avg_deal")
    m = F.lit(float(margin))
    verdict = (
        F.when(fast.isNull() | slow.isNull(), F.lit(None).cast("string"))
        .when(fast > slow * m, F.lit("fast"))
        .when(slow > fast * m, F.lit("slow"))
        .otherwise(F.lit("neutral"))
    )
    return one.withColumn("verdict", verdict)
