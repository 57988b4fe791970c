"""Reports that look past the journey: who closed a deal, what was offered, what came later.

Journeys keep one row per customer. These reports go back to the events where
that hides something, and aggregate them per customer before anything is joined,
so a customer with a large share of all events costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.expressions import count_where, money_sum, pct, round_half_even
from funnelscope.operators.funnel import carted, checked_out, purchased, viewed
from funnelscope.operators.journey import (
    IN_PROGRESS,
    LOST,
    NEW,
    STAGE_TIME_COLUMNS,
    WON,
    as_timestamp,
    deal_status_column,
    discount_rate_column,
)

# A discount rate above this many percent needs approval.
APPROVAL_RATE = 20.0


def delivery_lead_time(buyers: DataFrame, long_days: int = 7) -> DataFrame:
    """Per country and order month: purchasers, median days to delivery, share above ``long_days``."""
    days = F.col("days_to_delivery")
    known = F.count(days)
    return (
        buyers.where(F.col("country").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("country", "order_month")
        .agg(
            F.count(F.lit(1)).alias("purchasers"),
            known.alias("with_delivery"),
            # Whole days: equal ones share a counter, so a large group stays small.
            F.percentile(days, F.lit(0.5)).alias("median_days"),
            pct(F.count_if(days > long_days), known, F.lit(None).cast("double")).alias("over_week_pct"),
        )
    )


def latest_offer() -> Column:
    """List price and discount at a customer's latest checkout; null without one."""
    return F.max_by(F.struct("list_price", "discount"), F.when(F.col("checkout_at").isNotNull(), F.struct("checkout_at", "event_seq")))


def discount_band() -> Column:
    """None, up to the rate that needs no approval, above it, or unknown."""
    unknown = F.col("discount").isNull() | F.col("list_price").isNull() | (F.col("list_price") <= 0)
    return (
        F.when(unknown, F.lit("unknown"))
        .when(F.col("discount") <= 0, F.lit("none"))
        .when(discount_rate_column() <= APPROVAL_RATE, F.lit("up to 20%"))
        .otherwise(F.lit("above 20%"))
    )


def discount_conversion_effect(events: DataFrame) -> DataFrame:
    """Checkouts, purchases and revenue by the discount offered at a customer's latest checkout."""
    checkouts = (
        events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            latest_offer().alias("offer"),
            F.max("purchase_at").alias("purchase_at"),
            F.max("final_price").alias("final_price"),
        )
        .where(F.col("offer").isNotNull())
        .select("offer.*", "purchase_at", "final_price")
    )
    bought = F.col("purchase_at").isNotNull()
    return (
        checkouts.groupBy(discount_band().alias("discount_band"))
        .agg(F.count(F.lit(1)).alias("checkouts"), count_where(bought).alias("purchases"), money_sum(F.when(bought, F.col("final_price"))).alias("revenue"))
        .select("discount_band", "checkouts", "purchases", pct("purchases", "checkouts").alias("conversion_pct"), "revenue", (F.col("revenue") / F.col("checkouts")).alias("revenue_per_checkout"))
    )


def closing_rep_report(events: DataFrame) -> DataFrame:
    """Deals and revenue per rep: those closed (the rep on the latest purchase) and those opened (the first known rep)."""
    rep = F.col("sales_rep")
    closing = F.when(F.col("purchase_at").isNotNull() & rep.isNotNull(), F.struct("purchase_at", "event_seq"))
    deals = (
        events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min_by(rep, F.when(rep.isNotNull(), F.col("event_seq"))).alias("opener"),
            F.max_by(rep, closing).alias("closer"),
            F.max("purchase_at").alias("purchase_at"),
            F.max("final_price").alias("final_price"),
        )
        .where(F.col("purchase_at").isNotNull())
    )
    credit = lambda who, closed: F.struct(F.col(who).alias("sales_rep"), F.lit(closed).alias("closed"))
    credits = deals.select("opener", "final_price", F.explode(F.array(credit("opener", False), credit("closer", True))).alias("credit"))
    closed = F.col("closed")
    return (
        credits.select("opener", "final_price", "credit.*")
        .where(rep.isNotNull())
        .groupBy("sales_rep")
        .agg(
            count_where(closed).alias("closed_deals"),
            money_sum(F.when(closed, F.col("final_price"))).alias("closed_revenue"),
            count_where(~closed).alias("opened_deals"),
            money_sum(F.when(~closed, F.col("final_price"))).alias("opened_revenue"),
            count_where(closed & (F.col("opener") != rep)).alias("taken_over"),
        )
    )


def abandoned_cart_followups(events: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Carts without a checkout or purchase of the same customer within ``hours``, and the next one after that.

    Each cart needs the first checkout or purchase from its own time on. That is
    in the cart's own hour, or it is the first of a later hour. So customers are
    split by hour, and only one row an hour is ordered per customer. Event times
    have whole seconds, which bounds what an hour can hold.
    """
    own = events.where(F.col("customer_id").isNotNull())
    hour = lambda time: F.date_trunc("hour", time).cast("timestamp_ntz").alias("hour")
    cart = F.col("add_to_cart_at")
    carts = own.where(cart.isNotNull()).select("event_seq", "customer_id", "add_to_cart_at", hour(cart)).dropDuplicates(["event_seq"])
    moment = lambda column, follows: F.struct(F.col(column).alias("time"), F.lit(follows).alias("follows"))
    moments = own.select("customer_id", F.inline(F.array(moment("add_to_cart_at", False), moment("checkout_at", True), moment("purchase_at", True))))
    by_hour = moments.where(F.col("time").isNotNull()).groupBy("customer_id", hour(F.col("time"))).agg(F.collect_set(F.when(F.col("follows"), F.col("time"))).alias("times"))
    later = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    by_hour = by_hour.withColumn("later", F.min(F.array_min("times")).over(later))
    following = F.coalesce(F.array_min(F.filter("times", lambda t: t >= cart)), F.col("later"))
    limit = cart + F.make_dt_interval(hours=F.lit(hours))
    return (
        carts.join(by_hour, ["customer_id", "hour"])
        .withColumn("recovered_at", following)
        .where((limit <= as_timestamp(as_of)) & (F.col("recovered_at").isNull() | (F.col("recovered_at") > limit)))
        .select("event_seq", "customer_id", "add_to_cart_at", "recovered_at")
    )


def purchase_event_reconciliation(events: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per month: revenue with every purchase event as a deal, beside ``monthly``, the revenue of journeys."""
    bought = events.where(F.col("customer_id").isNotNull() & F.col("purchase_at").isNotNull())
    month = F.date_format(F.coalesce("order_date", "purchase_at"), "yyyy-MM")
    deals = bought.select("event_seq", month.alias("order_month"), "final_price").dropDuplicates(["event_seq"])
    by_event = deals.groupBy("order_month").agg(F.count(F.lit(1)).alias("purchase_events"), money_sum("final_price").alias("event_revenue"))
    return (
        by_event.join(monthly, "order_month", "full")
        .na.fill(0, ["purchase_events", "event_revenue", "journey_deals", "journey_revenue"])
        .select(
            "order_month", "purchase_events", "event_revenue", "journey_deals", "journey_revenue",
            round_half_even(F.col("event_revenue") - F.col("journey_revenue"), 2).alias("hidden_revenue"),
        )
    )


def revenue_distribution(buyers: DataFrame) -> DataFrame:
    """Size range and revenue share of each tenth of deals, largest first.

    Deals of the same price are interchangeable here, so they are counted per
    price and only the prices are put in order; a price that lies across an edge
    is divided by its count.
    """
    prices = buyers.where(F.col("final_price").isNotNull()).groupBy("final_price").agg(F.count(F.lit(1)).alias("deals"))
    running = Window.orderBy(F.desc("final_price"))
    everything = Window.partitionBy()
    placed = prices.select("final_price", "deals", F.sum("deals").over(running).alias("last"), F.sum("deals").over(everything).alias("n"))
    edge = lambda tenth: F.expr(f"({tenth}) * n div 10")
    first = F.col("last") - F.col("deals")
    tenths = placed.withColumn("tenth", F.explode(F.sequence(F.lit(1), F.lit(10)))).withColumn(
        "deals", F.least("last", edge("tenth")) - F.greatest(first, edge("tenth - 1"))
    )
    worth = F.col("final_price").cast("decimal(18,4)") * F.col("deals").cast("decimal(18,0)")
    per_tenth = tenths.where("deals > 0").groupBy("tenth").agg(
        F.sum("deals").alias("deals"), F.max("final_price").alias("largest"), F.min("final_price").alias("smallest"), F.sum(worth).alias("worth")
    )
    share = lambda part: pct(part, F.sum("worth").over(everything), F.lit(None).cast("double"))
    return per_tenth.select(
        "tenth", "deals", "largest", "smallest", F.col("worth").cast("double").alias("revenue"),
        share("worth").alias("revenue_share_pct"), share(F.sum("worth").over(Window.orderBy("tenth"))).alias("cumulative_share_pct"),
    )


def month_end_pipeline_history(events: DataFrame, first: str, last: str) -> DataFrame:
    """Status, funnel and revenue at the start of each month from ``first`` to ``last``, by the events that had arrived before.

    A customer's events are reduced to one row for each month in which any
    arrived; each such row, with all before it, holds until the next.
    """
    spark: SparkSession = events.sparkSession
    next_month = F.add_months(F.trunc(F.to_date("ingested_at"), "month"), 1)
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    values = (*STAGE_TIME_COLUMNS, "final_price")
    arrived = (
        events.where(F.col("customer_id").isNotNull() & (F.col("ingested_at") < as_timestamp(last)))
        .groupBy("customer_id", F.greatest(next_month, start).alias("known"))
        .agg(*(F.max(c).alias(c) for c in values))
    )
    in_order = Window.partitionBy("customer_id").orderBy("known")
    until = F.coalesce(F.add_months(F.lead("known").over(in_order), -1), end)
    states = arrived.select(*(F.max(c).over(in_order).alias(c) for c in values), "known", until.alias("until"))
    months = lambda a, b: F.explode(F.transform(F.sequence(a, b, F.expr("interval 1 month")), lambda d: d.cast("timestamp_ntz"))).alias("as_of")
    seen = states.select("*", months(F.col("known"), F.col("until"))).withColumn("status", deal_status_column(F.col("as_of")))
    counts = {
        "journeys": F.count(F.lit(1)),
        **{name: count_where(F.col("status") == status) for name, status in (("won", WON), ("lost", LOST), ("in_progress", IN_PROGRESS), ("new", NEW))},
        "views": count_where(viewed()),
        "carts": count_where(carted()),
        "checkouts": count_where(checked_out()),
        "purchases": count_where(purchased()),
        "revenue": money_sum(F.when(F.col("purchase_at").isNotNull(), F.col("final_price"))),
    }
    found = seen.groupBy("as_of").agg(*(c.alias(name) for name, c in counts.items()))
    return spark.range(1).select(months(start, end)).join(found, "as_of", "left").na.fill(0, list(counts))
