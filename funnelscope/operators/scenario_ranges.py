"""How sure a what-if gain is, given chance in which customers came."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import MONEY_SUM_TYPE
from funnelscope.operators.filters import strict_purchase
from funnelscope.operators.scenario import apply_scenario, scenario_projection, valid_scenarios

#: Deals drawn one by one, draws in all, and draws that a task makes together.
SINGLE_DEALS, DRAWS, BLOCK = 1000, 4000, 100
PARTS = ("C", "S", "R", "D")


def _drawn_totals(journeys: DataFrame, seed: int) -> DataFrame:
    """C, S, R and D of each draw, in which every journey counts a Poisson(1) number of times.

    The largest deals are drawn one by one. The sum over all others is normal to a
    good approximation, with the mean and covariance that follow from their sums and
    sums of products. So journeys are only added up, however many draws there are.
    """
    bought = F.col("purchase_at").isNotNull()
    money = lambda c: F.coalesce(F.when(bought, F.col(c)).cast("double"), F.lit(0.0))
    figures = [F.col("checkout_at").isNotNull().cast("double"), strict_purchase().cast("double"), money("final_price"), money("discount")]
    own = journeys.select("customer_id", *(x.alias(c) for x, c in zip(figures, PARTS)))
    own = own.where("C > 0 OR R != 0 OR D != 0").withColumn("size", F.struct(F.greatest(F.abs("R"), F.abs("D")).alias("money"), "customer_id"))
    large = own.orderBy(F.desc("size")).limit(SINGLE_DEALS)
    large = large.agg(F.min("size").alias("least"), F.sort_array(F.collect_list(F.array(*PARTS))).alias("large"))
    # Exact sums do not depend on the order of rows.
    exact = lambda c: F.col(c).cast(MONEY_SUM_TYPE)
    total = lambda x: F.coalesce(F.sum(x).cast("double"), F.lit(0.0))
    others = own.where(F.col("size") < large.select("least").scalar())
    others = others.agg(F.array(*(total(exact(c)) for c in PARTS)).alias("total"), F.array(*(total(exact(a) * exact(b)) for a in PARTS for b in PARTS)).alias("products"))

    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for block, single, total, spread in part[["block", "large", "total", "products"]].itertuples(index=False):
                random = np.random.default_rng((seed, block))
                single = np.array([list(x) for x in single]).reshape(-1, len(PARTS))
                sums = random.poisson(1.0, (BLOCK, len(single))) @ single
                values, axes = np.linalg.eigh(np.array(list(spread)).reshape(len(PARTS), -1))
                sums += np.array(list(total)) + random.standard_normal((BLOCK, len(PARTS))) * np.sqrt(np.maximum(values, 0)) @ axes.T
                checkouts = np.maximum(np.rint(sums[:, 0]), 0)
                purchases = np.clip(np.rint(sums[:, 1]), 0, checkouts)
                yield pd.DataFrame({"C": checkouts.astype(np.int64), "S": purchases.astype(np.int64), "R": sums[:, 2], "D": sums[:, 3]})

    one = large.select("large").crossJoin(others)
    blocks = one.select(F.explode(F.sequence(F.lit(1), F.lit(DRAWS // BLOCK))).alias("block"), "large", "total", "products")
    return blocks.repartition(8, "block").mapInPandas(draw, "C bigint, S bigint, R double, D double")


def scenario_gain_intervals(journeys: DataFrame, scenarios: DataFrame, seed: int = 1) -> DataFrame:
    """Each valid scenario's total gain, with the range that holds 95% of it over chance in the customers.

    The same journeys and seed give the same range.
    """
    gains = apply_scenario(_drawn_totals(journeys, seed).crossJoin(F.broadcast(valid_scenarios(scenarios))))
    ends = gains.groupBy("scenario_id").agg(F.percentile("total_gain", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    known = scenario_projection(journeys, scenarios).select("scenario_id", "total_gain")
    return known.join(ends, "scenario_id").select("scenario_id", "total_gain", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
