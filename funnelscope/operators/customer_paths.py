"""Reports on the order and timing of a customer's events, which journeys do not keep.

One customer, such as a shared guest account, may hold a large part of all events.
No report gathers the events of a customer in one place: they are first reduced
within stretches of time, and only what is left of these is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.expressions import MICROS_PER_DAY, MONEY_SUM_TYPE, first_known, micros_between
from funnelscope.operators.funnel import FUNNEL_STAGES
from funnelscope.operators.journey import STAGE_TIME_COLUMNS, as_timestamp
from funnelscope.session import materialize, spread
from funnelscope.sources.events import ATTRIBUTE_COLUMNS

STAGE_NAMES = ("view", "cart", "checkout", "purchase")


def _known(events: DataFrame) -> DataFrame:
    return events.where("customer_id IS NOT NULL")


def last_stage_time() -> Column:
    """The latest of an event's stage times."""
    return F.greatest(*STAGE_TIME_COLUMNS)


def customer_sessions(events: DataFrame) -> DataFrame:
    """Visits: runs of a customer's events without more than 24 hours between two of them.

    ``events`` has one row for each event. Events of one calendar day always lie in
    one visit, so they are added up by day, and days are then joined to visits.
    """
    at = F.col("at")
    furthest = F.greatest(*(F.when(F.col(c).isNotNull(), F.lit(i)) for i, c in enumerate(STAGE_TIME_COLUMNS, 1)))
    price = F.when(F.col("purchase_at").isNotNull(), F.col("final_price")).cast(MONEY_SUM_TYPE)
    sums = lambda start, end, n, stage, revenue: [F.min(start).alias("start"), F.max(end).alias("end"), F.sum(n).alias("n"), F.max(stage).alias("stage"), F.sum(revenue).alias("revenue")]
    days = _known(events).withColumn("at", last_stage_time()).where(at.isNotNull()).groupBy("customer_id", F.to_date(at).alias("day")).agg(*sums(at, at, F.lit(1), furthest, price))
    order = Window.partitionBy("customer_id").orderBy("day")
    apart = F.coalesce(micros_between(F.lag("end").over(order), F.col("start")) > MICROS_PER_DAY, F.lit(True))
    visits = days.withColumn("first", apart.cast("int")).withColumn("visit", F.sum("first").over(order))
    found = visits.groupBy("customer_id", "visit").agg(*sums("start", "end", "n", "stage", "revenue"))
    return found.select(
        "customer_id",
        F.col("start").alias("session_start"),
        F.col("end").alias("session_end"),
        F.col("n").alias("events"),
        F.element_at(F.array(*map(F.lit, STAGE_NAMES)), F.col("stage")).alias("furthest_stage"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def time_ordered_funnel(events: DataFrame, window_days=(1, 7, 30)) -> DataFrame:
    """Customers who pass the stages in order of time, the last within so many days of the first.

    From a view, the earliest cart, then the earliest checkout and purchase after it
    are the best choice. Time is cut into stretches as long as the longest window: a
    view needs the events of its own stretch and the next. Equal times of a customer
    are one row, which bounds a stretch by its seconds.
    """
    longest = max(window_days) * MICROS_PER_DAY
    times = F.array(*(F.struct(F.lit(name).alias("stage"), F.col(c).alias("at")) for name, c in zip(STAGE_NAMES, STAGE_TIME_COLUMNS)))
    rows = _known(events).select("customer_id", F.explode(times).alias("t")).select("customer_id", "t.*").where("at IS NOT NULL")
    stretch = F.floor(micros_between(as_timestamp("1970-01-01"), "at") / F.lit(longest))
    rows = rows.withColumn("own", stretch).withColumn("stretch", F.explode(F.array("own", F.col("own") - 1)))
    moments = spread(rows, "customer_id", "stretch").groupBy("customer_id", "stretch", "own", "at").agg(*(F.bool_or(F.col("stage") == s).alias(s) for s in STAGE_NAMES))

    onward = Window.partitionBy("customer_id", "stretch").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    following = lambda stage, *then: F.min(F.when(F.col(stage), F.struct("at", *then))).over(onward)
    ways = moments.withColumn("to_purchase", following("purchase")).withColumn("to_checkout", following("checkout", "to_purchase")).withColumn("to_cart", following("cart", "to_checkout"))
    ends = ("at", "to_cart.at", "to_cart.to_checkout.at", "to_cart.to_checkout.to_purchase.at")
    spans = [F.min(micros_between("at", end)).alias(c) for end, (_, c) in zip(ends, FUNNEL_STAGES)]
    best = ways.where(F.col("view") & (F.col("own") == F.col("stretch"))).groupBy("customer_id").agg(*spans)

    counts = best.agg(*(F.count_if(F.col(c) <= days * MICROS_PER_DAY).alias(f"{c}_{days}") for days in window_days for _, c in FUNNEL_STAGES))
    share = lambda c, days: F.try_divide(F.col(f"{c}_{days}").cast("double"), F.col(f"views_{days}").cast("double")) * 100.0
    cells = [
        F.struct(F.lit(days).alias("window_days"), F.lit(stage).alias("stage"), F.col(f"{c}_{days}").alias("customers"), share(c, days).alias("conversion_pct"))
        for days in window_days
        for stage, c in FUNNEL_STAGES
    ]
    return counts.select(F.explode(F.array(*cells)).alias("r")).select("r.*")


def time_to_purchase_curve(events: DataFrame, as_of) -> DataFrame:
    """Share of viewers who have bought after so many days, per channel (Kaplan-Meier estimate).

    Customers who have not bought yet count as long as they were watched. Time runs
    from the first view to the first purchase at or after it, or to ``as_of``.
    """
    end = as_timestamp(as_of)
    until = lambda c: F.when(F.col(c) <= end, F.col(c))
    viewers = _known(events).groupBy("customer_id").agg(F.min(until("product_view_at")).alias("first_view"), first_known("acquisition").alias("acquisition"))
    viewers = viewers.where("first_view IS NOT NULL AND acquisition IS NOT NULL")
    bought = _known(events).select("customer_id", until("purchase_at").alias("bought_at")).where("bought_at IS NOT NULL").distinct()
    bought = bought.join(viewers.select("customer_id", "first_view"), "customer_id").where("bought_at >= first_view").groupBy("customer_id").agg(F.min("bought_at").alias("bought_at"))
    day = F.floor(micros_between("first_view", F.coalesce("bought_at", end)) / F.lit(MICROS_PER_DAY)).cast("int")
    days = viewers.join(bought, "customer_id", "left").groupBy("acquisition", day.alias("day")).agg(F.count(F.lit(1)).alias("n"), F.count("bought_at").alias("purchases"))
    order = Window.partitionBy("acquisition").orderBy("day")
    left = 1 - F.col("purchases") / F.col("at_risk")
    return (
        days.withColumn("at_risk", F.sum("n").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("purchased_pct", 100.0 * (1 - F.product(left).over(order.rowsBetween(Window.unboundedPreceding, 0))))
        .where("purchases > 0")
        .select("acquisition", "day", "at_risk", "purchases", "purchased_pct")
    )


def purchase_attributes_as_of(events: DataFrame) -> DataFrame:
    """Each purchase event with the rep, channel and country in force at its time.

    These are the values on the customer's latest events up to then, each looked up on
    its own; the highest event number wins among equal times. Events are put in order
    within a day once. Only the purchases and the last row of each day are stored, and
    the values at the end of a day are carried on to later days.
    """
    roles = F.array(
        F.struct(F.coalesce(last_stage_time(), "signup_date").alias("at"), F.lit(False).alias("asks")),
        F.struct(F.col("purchase_at").alias("at"), F.lit(True).alias("asks")),
    )
    rows = _known(events).select("customer_id", "event_seq", "final_price", *ATTRIBUTE_COLUMNS, F.inline(roles)).withColumn("day", F.to_date("at"))
    rows = rows.withColumns({c: F.when(~F.col("asks"), F.col(c)) for c in ATTRIBUTE_COLUMNS}).where(F.col("at").isNotNull() & (F.col("asks") | F.coalesce(*ATTRIBUTE_COLUMNS).isNotNull()))

    in_order = Window.partitionBy("customer_id", "day").orderBy("at", "asks", "event_seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    known = {c: F.last(c, ignorenulls=True).over(so_far) for c in ATTRIBUTE_COLUMNS}
    latest = rows.withColumns({**known, "asked": F.max("asks").over(so_far), "ends_day": F.lead("asks").over(in_order).isNull()})
    latest = materialize(latest.where("asks OR ends_day"))

    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = {f"before_{c}": F.last(c, ignorenulls=True).over(earlier) for c in ATTRIBUTE_COLUMNS}
    carried = latest.where("ends_day").withColumns(before).where("asked").select("customer_id", "day", *before)
    return latest.where("asks").join(carried, ["customer_id", "day"]).select(
        "event_seq", "customer_id", F.col("at").alias("purchase_at"), "final_price", *(F.coalesce(c, f"before_{c}").alias(c) for c in ATTRIBUTE_COLUMNS)
    )
