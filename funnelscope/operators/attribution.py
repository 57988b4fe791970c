"""Revenue credit for all channels that customers touched, not only the first.

A customer's touches form a path from channel to channel that ends in a purchase or
not. All paths together give the chance of each move. What a channel is worth is the
share of purchases that would be lost if everybody who came to it left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.expressions import MONEY_SUM_TYPE
from funnelscope.operators.customer_paths import last_stage_time


def channel_moves(events: DataFrame) -> DataFrame:
    """How often customers moved from ``source`` (null: start) to ``target`` (null: the path's end).

    ``bought`` tells purchases from other ends, and ``revenue`` is what they brought.
    ``events`` has one row for each event. Touches are put in order within days, and
    only the first and last of each day across days, so a customer may have very many.
    """
    known = events.where("customer_id IS NOT NULL")
    buyers = known.groupBy("customer_id").agg(F.max("purchase_at").alias("purchase_at"), F.max("final_price").cast(MONEY_SUM_TYPE).alias("price")).where("purchase_at IS NOT NULL")
    touches = known.select("customer_id", "event_seq", last_stage_time().alias("at"), "acquisition").where("at IS NOT NULL AND acquisition IS NOT NULL")
    touches = touches.join(buyers, "customer_id", "left").where("purchase_at IS NULL OR at <= purchase_at").withColumn("day", F.to_date("at"))

    order = F.struct("at", "event_seq")
    before = F.lag("acquisition").over(Window.partitionBy("customer_id", "day").orderBy("at", "event_seq"))
    nothing = F.lit(None).cast(MONEY_SUM_TYPE)
    within = touches.select(before.alias("source"), F.col("acquisition").alias("target"), F.lit(False).alias("bought"), nothing.alias("revenue")).where("source IS NOT NULL")

    days = touches.groupBy("customer_id", "day").agg(
        F.min_by("acquisition", order).alias("first"), F.max_by("acquisition", order).alias("last"), F.max("purchase_at").isNotNull().alias("bought"), F.max("price").alias("price")
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    move = lambda source, target, bought, revenue: F.struct(source.alias("source"), target.alias("target"), bought.alias("bought"), revenue.alias("revenue"))
    arrive = move(F.col("before"), F.col("first"), F.lit(False), nothing)
    leave = F.when(F.col("ends"), move(F.col("last"), F.lit(None).cast("string"), F.col("bought"), F.col("price")))
    between = days.withColumns({"before": F.lag("last").over(by_day), "ends": F.lead("day").over(by_day).isNull()})
    between = between.select(F.explode(F.array_compact(F.array(arrive, leave))).alias("m")).select("m.*")
    return within.unionByName(between).groupBy("source", "target", "bought").agg(F.count(F.lit(1)).alias("moves"), F.sum("revenue").cast("double").alias("revenue"))


def _credit(moves: pd.DataFrame) -> pd.DataFrame:
    channels = sorted(moves["target"].dropna().unique())
    place = {c: i for i, c in enumerate(channels)}
    start = len(channels)
    chance, buys, touches = np.zeros((start + 1, start + 1)), np.zeros(start + 1), np.zeros(start, dtype=np.int64)
    for source, target, bought, n in moves[["source", "target", "bought", "moves"]].itertuples(index=False):
        origin = place.get(source, start)
        if target in place:
            chance[origin, place[target]] = n
            touches[place[target]] += n
        elif bought:
            buys[origin] = n
    out = np.zeros(start + 1)
    for source, n in zip(moves["source"], moves["moves"]):
        out[place.get(source, start)] += n
    # Expected visits of each state from each other one, until the path ends.
    visits = np.linalg.inv(np.eye(start + 1) - chance / out[:, None])
    success = visits @ (buys / out)
    if success[start] > 0:
        # Purchases over a channel: the chance to get there at all, times the chance to buy from there.
        effect = visits[start, :start] / np.diag(visits)[:start] * success[:start] / success[start]
        credit = effect / effect.sum() * moves["revenue"].sum()
    else:
        effect, credit = np.full(start, None), np.zeros(start)
    return pd.DataFrame({"acquisition": channels, "touches": touches, "removal_effect": effect, "credited_revenue": credit})


def channel_attribution(events: DataFrame) -> DataFrame:
    """Touches, removal effect and credited revenue of every channel on a customer's path.

    The chances are solved in one task, from at most one row for each pair of channels.
    """

    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = [part for part in parts if len(part)]
        if filled:
            yield _credit(pd.concat(filled))

    return channel_moves(events).coalesce(1).mapInPandas(solve, "acquisition string, touches bigint, removal_effect double, credited_revenue double")
