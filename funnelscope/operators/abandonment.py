"""What abandoned checkouts have in common."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.expressions import count_where, first_known
from funnelscope.operators.deals import discount_band, latest_offer
from funnelscope.sources.events import ATTRIBUTE_COLUMNS

TRAITS = ("acquisition", "country", "sales_rep", "discount_band", "checkout_hour", "checkout_weekday")


def abandonment_drivers(events: DataFrame, most: int = 3, last_rank: int = 100) -> DataFrame:
    """Combinations of up to ``most`` traits with the most abandoned checkouts beyond the usual rate.

    Checkouts are first counted by all traits together, so that only these counts
    are added up for each choice of traits. Equal excesses share a rank: the ranks
    come from the highest distinct excesses, and no task orders all combinations.
    """
    customers = (
        events.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*(first_known(c).alias(c) for c in ATTRIBUTE_COLUMNS), latest_offer().alias("offer"), F.max("checkout_at").alias("checkout_at"), F.max("purchase_at").alias("purchase_at"))
        .where("checkout_at IS NOT NULL")
        .select("*", "offer.*")
    )
    traits = {"discount_band": discount_band(), "checkout_hour": F.hour("checkout_at"), "checkout_weekday": F.weekday("checkout_at") + 1}
    cells = customers.withColumns(traits).groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("checkouts"), count_where(F.col("purchase_at").isNull()).alias("abandoned"))

    chosen = [list(c) for n in range(1, most + 1) for c in combinations(TRAITS, n)]
    sums = cells.groupingSets(chosen, *TRAITS).agg(
        F.sum("checkouts").alias("checkouts"), F.sum("abandoned").alias("abandoned"), *(F.grouping(c).alias(f"any_{c}") for c in TRAITS)
    )
    for c in TRAITS:
        sums = sums.where((F.col(f"any_{c}") == 1) | F.col(c).isNotNull())
    whole = cells.agg(F.struct(F.sum("checkouts").alias("checkouts"), F.sum("abandoned").alias("abandoned")).alias("all")).scalar()
    exact = lambda c: c.cast("decimal(19,0)")
    beyond = exact(F.col("abandoned")) * exact(whole["checkouts"]) - exact(F.col("checkouts")) * exact(whole["abandoned"])
    found = sums.select(*TRAITS, "checkouts", "abandoned", beyond.alias("beyond"), (F.col("abandoned") - F.col("checkouts") * whole["abandoned"] / whole["checkouts"]).alias("excess")).where("beyond > 0")

    highest = found.groupBy("beyond").agg(F.count(F.lit(1)).alias("equal")).orderBy(F.desc("beyond")).limit(last_rank)
    above = Window.orderBy(F.desc("beyond")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = highest.select("beyond", (F.coalesce(F.sum("equal").over(above), F.lit(0)) + 1).alias("rank")).where(F.col("rank") <= last_rank)
    return found.join(F.broadcast(ranks), "beyond").select("rank", *TRAITS, "checkouts", "abandoned", "excess")
