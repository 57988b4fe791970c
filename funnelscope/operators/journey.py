"""Journey building: one row per customer and its derived columns.

``customer_journey`` collapses typed events into one row per customer. It is a
single ``groupBy`` whose partial aggregation runs before the shuffle, so a hot
customer (a shared guest account with a large share of all rows) reaches the
final aggregation as one pre-combined row per input partition. Both reducers
(maximum, and the value on the lowest event number) are idempotent, so
re-delivered copies of an event need no separate de-duplication shuffle.

The remaining functions are narrow projections that add the columns of the
prepared journey table; ``prepare_journeys`` chains them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.expressions import (
    MICROS_PER_HOUR,
    first_known,
    floor_days_between,
    hours_between,
    micros_between,
    round_half_even,
)
from funnelscope.session import materialize
from funnelscope.sources.events import ATTRIBUTE_COLUMNS, PRICE_COLUMNS

STAGE_TIME_COLUMNS = ("product_view_at", "add_to_cart_at", "checkout_at", "purchase_at")
MAX_TIME_COLUMNS = STAGE_TIME_COLUMNS + ("order_date", "expected_delivery_date")

JOURNEY_COLUMNS = (
    "customer_id",
    "product_view_at",
    "add_to_cart_at",
    "checkout_at",
    "purchase_at",
    "order_date",
    "expected_delivery_date",
    "signup_date",
    "sales_rep",
    "acquisition",
    "country",
    "list_price",
    "discount",
    "final_price",
)

PREPARED_COLUMNS = JOURNEY_COLUMNS + (
    "deal_status",
    "view_to_cart_hours",
    "cart_to_checkout_hours",
    "checkout_to_purchase_hours",
    "total_funnel_hours",
    "expected_price",
    "revenue_loss",
    "discount_rate",
    "high_discount_flag",
    "optimized_price",
    "recovered_revenue",
    "days_to_delivery",
    "customer_age_days",
    "order_month",
    "order_quarter",
    "order_week",
)

# Deal statuses, in the order the rules are tried.
WON, LOST, IN_PROGRESS, NEW = "Won", "Lost", "In Progress", "New"


def as_timestamp(value) -> Column:
    """A naive timestamp literal from a datetime, a date or an ISO text."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def customer_journey(events: DataFrame, order_by: str = "event_seq") -> DataFrame:
    """One row per non-null customer: latest times and prices, first known attributes.

    Times and prices take the greatest value, each column on its own. Signup
    date, rep, channel and country take the value on the lowest ``order_by``
    among the customer's rows where that column is set.
    """
    aggs = [F.max(c).alias(c) for c in MAX_TIME_COLUMNS]
    aggs.append(first_known("signup_date", order_by).alias("signup_date"))
    aggs += [first_known(c, order_by).alias(c) for c in ATTRIBUTE_COLUMNS]
    aggs += [F.max(c).alias(c) for c in PRICE_COLUMNS]
    return (
        events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*aggs)
        .select(*JOURNEY_COLUMNS)
    )


def backfilled_order_date() -> Column:
    """The order date, else the purchase time, else the latest earlier stage time."""
    return F.coalesce(
        F.col("order_date"),
        F.col("purchase_at"),
        F.greatest("checkout_at", "add_to_cart_at", "product_view_at"),
    )


def order_date_backfill(journeys: DataFrame) -> DataFrame:
    """Fill a missing order date from the purchase time or the latest earlier stage."""
    return journeys.withColumn("order_date", backfilled_order_date())


def deal_status_column(as_of, lost_after_days: int = 3) -> Column:
    """Won, Lost, In Progress or New; the first matching rule wins.

    Lost means a checkout more than ``lost_after_days`` whole days before
    ``as_of``: whole days are rounded down, so 3 days means at least 96 hours.
    """
    lost_after_us = (lost_after_days + 1) * 24 * MICROS_PER_HOUR
    return (
        F.when(F.col("purchase_at").isNotNull(), F.lit(WON))
        .when(
            F.col("checkout_at").isNotNull()
            & (micros_between("checkout_at", as_timestamp(as_of)) >= F.lit(lost_after_us)),
            F.lit(LOST),
        )
        .when(F.col("product_view_at").isNotNull() & F.col("checkout_at").isNull(), F.lit(IN_PROGRESS))
        .otherwise(F.lit(NEW))
    )


def deal_status(journeys: DataFrame, as_of, lost_after_days: int = 3) -> DataFrame:
    return journeys.withColumn("deal_status", deal_status_column(as_of, lost_after_days))


def stage_durations(journeys: DataFrame) -> DataFrame:
    """Signed hours between stages; null when either end is missing."""
    return journeys.withColumns(
        {
            "view_to_cart_hours": hours_between("product_view_at", "add_to_cart_at"),
            "cart_to_checkout_hours": hours_between("add_to_cart_at", "checkout_at"),
            "checkout_to_purchase_hours": hours_between("checkout_at", "purchase_at"),
            "total_funnel_hours": hours_between("product_view_at", "purchase_at"),
        }
    )


def mask_prices(journeys: DataFrame) -> DataFrame:
    """Prices only count for purchasers: null them elsewhere."""
    bought = F.col("purchase_at").isNotNull()
    return journeys.withColumns({c: F.when(bought, F.col(c)) for c in PRICE_COLUMNS})


def discount_rate_column() -> Column:
    """Discount as a percent of list price, two decimals; 0 without a positive list price."""
    lp = F.col("list_price")
    rate = round_half_even(F.col("discount") / lp * F.lit(100.0), 2)
    return F.when(lp > 0, rate).otherwise(F.lit(0.0))


def journey_pricing(journeys: DataFrame, uplift: float = 1.05) -> DataFrame:
    """Masked prices, revenue loss, discount rate, optimized price and recoverable revenue."""
    masked = mask_prices(journeys)
    recovered = F.col("optimized_price") - F.col("final_price")
    return (
        masked.withColumns(
            {
                "expected_price": F.col("list_price"),
                "revenue_loss": F.col("list_price") - F.col("final_price"),
                "discount_rate": discount_rate_column(),
                "optimized_price": F.col("list_price") * F.lit(uplift),
            }
        ).withColumn("recovered_revenue", F.when(recovered < 0, F.lit(0.0)).otherwise(recovered))
    )


def discount_threshold(journeys: DataFrame, q: float = 0.9) -> DataFrame:
    """One row: the ``q`` quantile of positive (masked) discounts, 0 when none is positive."""
    positive = F.when(F.col("discount") > 0, F.col("discount"))
    # Discounts are amounts in cents: equal ones share a counter, so one aggregate holds them all.
    return journeys.select(F.coalesce(F.percentile(positive, F.lit(q)), F.lit(0.0)).alias("discount_threshold"))


def high_discount_flag(journeys: DataFrame, q: float = 0.9, threshold: DataFrame | None = None) -> DataFrame:
    """Flag discounts strictly above the threshold of all journeys; null discount is 0.

    The threshold is a one-row aggregate attached as a scalar subquery: it is
    computed once, travels as a single value, and is pruned from the plan of
    any report that does not use the flag.
    """
    thr = (discount_threshold(journeys, q) if threshold is None else threshold).scalar()
    flag = F.when(F.col("discount") > F.col("discount_threshold"), F.lit(1)).otherwise(F.lit(0))
    return journeys.withColumn("discount_threshold", thr).withColumn("high_discount_flag", flag.cast("bigint"))


def day_gaps(journeys: DataFrame) -> DataFrame:
    """Whole days, rounded down, from order to delivery and from signup to order."""
    return journeys.withColumns(
        {
            "days_to_delivery": floor_days_between("order_date", "expected_delivery_date"),
            "customer_age_days": floor_days_between("signup_date", "order_date"),
        }
    )


def order_periods(journeys: DataFrame) -> DataFrame:
    """Month ``yyyy-MM``, quarter ``yyyyQn`` and Monday-to-Sunday week labels."""
    d = F.to_date(F.col("order_date"))
    monday = F.trunc(d, "week")
    week = F.concat_ws(
        "/", F.date_format(monday, "yyyy-MM-dd"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd")
    )
    return journeys.withColumns(
        {
            "order_month": F.date_format(d, "yyyy-MM"),
            "order_quarter": F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string")),
            "order_week": F.when(d.isNotNull(), week),
        }
    )


def prepare_journeys(events: DataFrame, as_of, high_discount_q: float = 0.9) -> DataFrame:
    """Typed events to the prepared journey table, one row per customer.

    The discount threshold is computed over all journeys before any filter.
    """
    journeys = order_date_backfill(customer_journey(events))
    priced = journey_pricing(journeys)
    return (
        priced.transform(deal_status, as_of)
        .transform(stage_durations)
        .transform(high_discount_flag, high_discount_q)
        .transform(day_gaps)
        .transform(order_periods)
        .select(*PREPARED_COLUMNS)
    )


def surrogate_ids(journeys: DataFrame, min_digits: int = 6, partitions: int | None = None) -> DataFrame:
    """Dense ``ORD_``/``EVT_`` identifiers by ascending customer id.

    A global row number would run in one task. Instead the keys are range
    partitioned, numbered within each partition, and shifted by the count of
    all earlier partitions. The range-partitioned keys are checkpointed first,
    so that the per-partition counts and the numbering see the same partition
    boundaries even if a task is retried.
    """
    spark = journeys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = materialize(
        journeys.select("customer_id")
        .repartitionByRange(n, "customer_id")
        .sortWithinPartitions("customer_id")
        .withColumn("part", F.spark_partition_id())
        .withColumn("row_in_part", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    counts = keys.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    offsets = counts.select(
        "part",
        (F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).fillna(0, ["offset"])
    pos = keys.join(F.broadcast(offsets), "part").select(
        "customer_id", (F.col("offset") + F.col("row_in_part")).alias("position")
    )
    digits = F.format_string(f"%0{min_digits}d", F.col("position"))
    return pos.select(
        "customer_id",
        F.concat(F.lit("ORD_"), digits).alias("order_id"),
        F.concat(F.lit("EVT_"), digits).alias("event_id"),
    )
