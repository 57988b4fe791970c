"""Laws the reports must keep, on the odd tables (nulls, copies, repeated keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from funnelscope.operators import filters, funnel, journey, performance, revenue
from funnelscope.plans import jobs
from tests.frames import differences, spark_rows


def test_funnel_never_rises(spark, odd_dir):
    fc = funnel.funnel_counts(jobs.all_time(spark, odd_dir)).first()
    assert fc.views >= fc.carts >= fc.checkouts >= fc.purchases
    assert fc.any_purchases >= fc.purchases


def test_statuses_sum_to_journeys(spark, odd_dir):
    prepared = jobs.prepared(spark, odd_dir)
    total = sum(r.journeys for r in filters.status_counts(prepared).collect())
    assert total == prepared.count()


def test_journeys_ignore_partitioning_and_copies(spark, odd_dir):
    events = jobs.events(spark, odd_dir)
    base = spark_rows(journey.customer_journey(events))
    shuffled = events.repartition(7, F.rand(3)).union(events.limit(50))
    assert differences(spark_rows(journey.customer_journey(shuffled)), base) == []


def test_grouped_report_equals_filtered(spark, odd_dir):
    v = jobs.all_time(spark, odd_dir)
    by_channel = {r.acquisition: r for r in funnel.funnel_counts(v, "acquisition").collect()}
    for channel in ["Paid", "Organic"]:
        one = funnel.funnel_counts(v.where(F.col("acquisition") == channel)).first()
        assert tuple(one) == tuple(by_channel[channel])[1:]


def test_cube_grand_total(spark, odd_dir):
    v = jobs.all_time(spark, odd_dir)
    cube = performance.segment_cube(v)
    dims = ("deal_status", "country", "sales_rep", "acquisition")
    total = cube.where(F.coalesce(*[F.col(d).isNotNull() for d in dims]).isNull() | ~F.greatest(*[F.col(d).isNotNull() for d in dims])).first()
    fc = funnel.funnel_counts(v).first()
    ro = revenue.revenue_overview(v).first()
    assert (total.views, total.carts, total.checkouts, total.purchases, total.any_purchases) == tuple(fc)
    assert (total.revenue, total.total_discount) == (ro.revenue, ro.total_discount)


def test_months_sum_to_totals(spark, odd_dir):
    v = jobs.all_time(spark, odd_dir)
    months = funnel.monthly_funnel_trend(v).agg(*[F.sum(c) for c in ("views", "purchases")]).first()
    fc = funnel.funnel_counts(v).first()
    assert (months[0], months[1]) == (fc.views, fc.purchases)
