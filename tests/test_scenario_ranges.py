"""Ranges of what-if gains against draws of every single journey."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelscope.operators import scenario_ranges


@pytest.mark.parametrize("single", [20, 1000])
def test_equals_drawing_all_journeys(spark, monkeypatch, single):
    monkeypatch.setattr(scenario_ranges, "SINGLE_DEALS", single)
    random = np.random.default_rng(3)
    rows = []
    for i in range(900):
        checkout, bought = random.random() < 0.8, random.random() < 0.5
        price = float(np.round(random.lognormal(4, 1), 2))
        rows.append((i, checkout, bought, 4000.0 if i == 0 else price, float(np.round(price / 5, 2))))
    time = lambda c: F.when(F.col(c), F.lit("2024-01-01").cast("timestamp_ntz"))
    journeys = spark.createDataFrame(rows, "customer_id long, checkout boolean, bought boolean, final_price double, discount double")
    journeys = journeys.select("customer_id", time("checkout").alias("checkout_at"), time("bought").alias("purchase_at"), "final_price", "discount")
    journeys = journeys.withColumns({c: F.lit("2024-01-01").cast("timestamp_ntz") for c in ("product_view_at", "add_to_cart_at")})
    scenarios = spark.createDataFrame([("x", 10, 20, 30), ("bad", 90, 0, 0)], "scenario_id string, conv_improve int, disc_reduce int, vel_improve int")

    checkout, bought, price, discount = (np.array([r[i] for r in rows], dtype=float) for i in (1, 2, 3, 4))
    weights = random.poisson(1.0, (20_000, len(rows)))
    c, s, r, d = (weights @ x for x in (checkout, checkout * bought, bought * price, bought * discount))
    gains = np.minimum(c, s + np.floor(c * 10 / 100)) * r / s - r + d * 0.2 + r * 0.3 * 0.5
    low, high = np.percentile(gains, [2.5, 97.5])

    found = scenario_ranges.scenario_gain_intervals(journeys, scenarios).collect()
    assert [x["scenario_id"] for x in found] == ["x"]
    assert found[0]["low"] < found[0]["total_gain"] < found[0]["high"]
    assert abs(found[0]["low"] - low) < 0.1 * (high - low) and abs(found[0]["high"] - high) < 0.1 * (high - low)
    assert scenario_ranges.scenario_gain_intervals(journeys.repartition(5), scenarios).collect() == found
