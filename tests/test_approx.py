"""Approximate reports against exact order statistics and exact distinct counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from funnelscope.operators import approx, journey, velocity
from funnelscope.plans import jobs


def _within_rank(value, values, q):
    s = sorted(values)
    n = len(s)
    return any(v == value and abs(i - q * n) <= 0.01 * n + 1 for i, v in enumerate(s, start=1))


def test_velocity_quantiles_rank_error(spark, small_dir):
    buyers = jobs.buyers(spark, small_dir)
    long = velocity.velocity_long(buyers).where(F.col("hours").isNotNull()).collect()
    by_stage = {}
    for r in long:
        by_stage.setdefault(r.stage, []).append(r.hours)
    rows = approx.approx_velocity_quantiles(buyers).collect()
    assert {r.stage for r in rows} == set(by_stage)
    for r in rows:
        assert r.n == len(by_stage[r.stage])
        for name, q in approx.VELOCITY_QUANTILES:
            assert _within_rank(r[name], by_stage[r.stage], q), (r.stage, name)


def test_speed_tertiles_rank_error(spark, small_dir):
    buyers = jobs.buyers(spark, small_dir)
    hours = [r[0] for r in buyers.select("total_funnel_hours").collect() if r[0] is not None]
    row = approx.approx_speed_tertiles(buyers).first()
    assert row.n == len(hours) and row.e1 <= row.e2
    assert _within_rank(row.e1, hours, 1 / 3) and _within_rank(row.e2, hours, 2 / 3)


def test_high_discount_threshold_rank_error(spark, odd_dir):
    masked = journey.mask_prices(jobs.journeys(spark, odd_dir))
    positives = [r[0] for r in masked.select("discount").collect() if r[0] is not None and r[0] > 0]
    row = approx.approx_high_discount_threshold(masked).first()
    assert row.positives == len(positives)
    assert _within_rank(row.threshold, positives, 0.9)
    assert row.flagged == sum(1 for d in positives if d > row.threshold)


def test_distinct_customers_within_three_percent(spark, odd_dir):
    events = jobs.typed_funnel_events(spark, odd_dir)
    exact = {
        r.acquisition: (r.c, r.e)
        for r in events.where(F.col("acquisition").isNotNull())
        .groupBy("acquisition")
        .agg(F.countDistinct("customer_id").alias("c"), F.count(F.lit(1)).alias("e"))
        .collect()
    }
    got = approx.approx_distinct_customers_by_channel(events).collect()
    assert {r.acquisition for r in got} == set(exact)
    for r in got:
        c, e = exact[r.acquisition]
        assert r.events == e
        assert abs(r.approx_customers - c) <= 0.03 * c


def test_no_tertiles_below_guard(spark):
    few = spark.createDataFrame([(float(i),) for i in range(10)], "total_funnel_hours double")
    assert approx.approx_speed_tertiles(few).count() == 0
