"""Revenue and discount reports over journeys and purchasers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import count_where, money_mean, money_sum
from funnelscope.operators.funnel import purchased, revenue_columns

NORMAL_DISCOUNTS = "Normal Discounts"
HIGH_DISCOUNTS = "High Discounts (Top 10%)"


def _by(by):
    return [by] if isinstance(by, str) else list(by)


def revenue_overview(journeys: DataFrame, by=()) -> DataFrame:
    """Revenue and discount over all purchasers; average deal over strict purchases.

    The discount rate is total discount / (revenue + total discount); ratios
    are 0 unless their denominator is positive.
    """
    by = _by(by)
    g = journeys.groupBy(*by) if by else journeys.groupBy()
    agg = g.agg(*revenue_columns(), count_where(purchased()).alias("purchases"))
    gross = F.col("revenue") + F.col("total_discount")
    return agg.select(
        *by,
        "revenue",
        "total_discount",
        "purchases",
        F.when(F.col("purchases") > 0, F.col("revenue") / F.col("purchases").cast("double"))
        .otherwise(F.lit(0.0))
        .alias("avg_deal"),
        F.when(gross > 0, F.col("total_discount") / gross * F.lit(100.0)).otherwise(F.lit(0.0)).alias("discount_rate_pct"),
    )


def monthly_revenue(buyers: DataFrame) -> DataFrame:
    """Revenue per order month among purchasers; months without purchasers are absent."""
    return (
        buyers.where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(money_sum("final_price").alias("revenue"))
    )


def discount_histogram(buyers: DataFrame, bins: int = 20, by=()) -> DataFrame:
    """Purchasers per equal-width bin of discount rate, from the least to the greatest rate.

    Bin k covers [m + (k-1)w, m + kw); the greatest value falls in the last
    bin, and when all values are equal everything is in bin 1. The bin is
    taken from the lower edges themselves, so a value on an edge is never
    moved by the rounding of a division. Equal rates are counted first, and only
    these counts are binned. With ``by``, each group has bins of its own.
    """
    by = _by(by)
    values = buyers.groupBy(*by, F.col("discount_rate").alias("x")).agg(F.count(F.lit(1)).alias("n")).where(F.col("x").isNotNull())
    bounds = values.groupBy(*by).agg(F.min("x").alias("lo"), F.max("x").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )

    def lower(k):
        return F.col("lo") + (k - F.lit(1)).cast("double") * F.col("w")

    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1, F.lit(1)), F.lit(bins)).cast("int")
    down = F.when((guess > 1) & (F.col("x") < lower(guess)), guess - 1).otherwise(guess)
    up = F.when((down < bins) & (F.col("x") >= lower(down + 1)), down + 1).otherwise(down)
    joined = values.join(bounds, by) if by else values.crossJoin(F.broadcast(bounds))
    binned = joined.withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(up).cast("int")
    )
    counted = binned.groupBy(*by, "bin", "lo", "w", "hi").agg(F.sum("n").alias("purchasers"))
    same = F.col("hi") == F.col("lo")
    return counted.select(
        *by,
        "bin",
        F.when(same, F.col("lo")).otherwise(lower(F.col("bin"))).alias("lower"),
        F.when(same, F.col("lo")).otherwise(lower(F.col("bin") + 1)).alias("upper"),
        F.col("purchasers").cast("bigint"),
    )


def discount_impact(buyers: DataFrame) -> DataFrame:
    """Normal versus high discounts: purchases, revenue and mean discount.

    Both rows appear when there is any purchaser (an empty class shows 0, 0,
    null); there are no rows without purchasers.
    """
    high = F.col("high_discount_flag") == 1
    normal = ~high | F.col("high_discount_flag").isNull()

    def cls(name, cond):
        return F.struct(
            F.lit(name).alias("category"),
            count_where(cond).alias("purchases"),
            money_sum(F.when(cond, F.col("final_price"))).alias("revenue"),
            money_mean(F.when(cond, F.col("discount"))).alias("avg_discount"),
        )

    agg = buyers.agg(F.count(F.lit(1)).alias("n"), F.array(cls(NORMAL_DISCOUNTS, normal), cls(HIGH_DISCOUNTS, high)).alias("rows"))
    return agg.where(F.col("n") > 0).select(F.explode("rows").alias("r")).select("r.*")


def quarterly_discount_report(buyers: DataFrame) -> DataFrame:
    """Per order quarter: revenue, discounts, discount rate, high-discount deals, mean rate."""
    agg = (
        buyers.where(F.col("order_quarter").isNotNull())
        .groupBy("order_quarter")
        .agg(
            F.count(F.lit(1)).alias("purchasers"),
            money_sum("final_price").alias("revenue"),
            money_sum("discount").alias("total_discount"),
            count_where(F.col("high_discount_flag") == 1).alias("high_discount_deals"),
            money_mean("discount_rate").alias("mean_discount_rate"),
        )
    )
    gross = F.col("revenue") + F.col("total_discount")
    return agg.select(
        "order_quarter",
        "purchasers",
        "revenue",
        "total_discount",
        F.when(gross > 0, F.col("total_discount") / gross * F.lit(100.0)).otherwise(F.lit(0.0)).alias("discount_rate_pct"),
        "high_discount_deals",
        "mean_discount_rate",
    )



def abandoned_checkout_value(journeys: DataFrame) -> DataFrame:
    """Per order week: checkouts without a purchase and the list value they leave on the table.

    Takes journeys with their own (unmasked) prices, since prepared journeys
    keep prices for purchasers only. Weeks without an abandoned checkout are
    absent.
    """
    abandoned = F.col("checkout_at").isNotNull() & F.col("purchase_at").isNull()
    return (
        journeys.where(F.col("order_week").isNotNull())
        .groupBy("order_week")
        .agg(
            count_where(abandoned).alias("abandoned"),
            F.count(F.when(abandoned, F.col("list_price"))).alias("priced"),
            money_sum(F.when(abandoned, F.col("list_price"))).alias("list_value"),
        )
        .where(F.col("abandoned") > 0)
    )
