"""Approximate counterparts of the exact quantile and distinct-count reports.

``percentile_approx`` keeps a fixed-size summary per group (Greenwald-Khanna
with ``accuracy`` controlling the rank error, 1/accuracy of n), and
``approx_count_distinct`` keeps a HyperLogLog++ sketch of fixed size; both
merge partial summaries from every partition, so memory per group does not
grow with the data. Use them where an exact quantile's value buffer would be
too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.operators.velocity import velocity_long

# Rank error of percentile_approx is at most n / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.005

VELOCITY_QUANTILES = (("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95))


def approx_distinct_customers_by_channel(events: DataFrame) -> DataFrame:
    """Per raw channel value: estimated distinct customers and the exact number of events.

    ``events`` holds one row per event number.
    """
    return (
        events.where(F.col("acquisition").isNotNull())
        .groupBy("acquisition")
        .agg(
            F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("approx_customers"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def approx_high_discount_threshold(journeys: DataFrame, q: float = 0.9) -> DataFrame:
    """Approximate ``q`` quantile of positive discounts and the journeys above it."""
    positive = F.when(F.col("discount") > 0, F.col("discount"))
    thr = journeys.agg(
        F.count(positive).alias("positives"),
        F.coalesce(F.percentile_approx(positive, q, ACCURACY), F.lit(0.0)).cast("double").alias("threshold"),
    )
    flagged = journeys.crossJoin(F.broadcast(thr)).agg(
        F.count_if(F.col("discount") > F.col("threshold")).cast("bigint").alias("flagged")
    )
    return thr.crossJoin(flagged)


def approx_speed_tertiles(buyers: DataFrame, min_rows: int = 11) -> DataFrame:
    """Approximate tertile edges of total funnel hours; no row below ``min_rows`` purchasers."""
    h = F.col("total_funnel_hours")
    out = buyers.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(h).alias("n"),
        F.percentile_approx(h, [1 / 3, 2 / 3], ACCURACY).alias("_e"),
    )
    return out.where(F.col("_all") >= min_rows).select(
        "n", F.col("_e")[0].cast("double").alias("e1"), F.col("_e")[1].cast("double").alias("e2")
    )


def approx_velocity_quantiles(buyers: DataFrame) -> DataFrame:
    """Approximate percentiles of each step's non-null hours, one row per stage."""
    long = velocity_long(buyers).where(F.col("hours").isNotNull())
    qs = [q for _, q in VELOCITY_QUANTILES]
    agg = long.groupBy("stage").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("hours", qs, ACCURACY).alias("_p")
    )
    return agg.select(
        "stage", "n", *[F.col("_p")[i].cast("double").alias(name) for i, (name, _) in enumerate(VELOCITY_QUANTILES)]
    )
