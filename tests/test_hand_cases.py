"""Hand-computed cases on small event tables built here (all values are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelscope.operators import filters, funnel, journey, performance, revenue, scenario, velocity
from funnelscope.sources.events import MissingColumnsError, typed_events
from tests.fixtures import EDGE_AS_OF, EDGE_ROWS, raw_events


@pytest.fixture(scope="module")
def edge(spark):
    raw = raw_events(spark, EDGE_ROWS)
    prepared = journey.prepare_journeys(typed_events(raw), EDGE_AS_OF).cache()
    return raw, prepared


def by_customer(df):
    return {r["customer_id"]: r for r in df.collect()}


def test_journey_rows(edge):
    _, prepared = edge
    j = by_customer(prepared)
    assert sorted(j) == [1, 2, 3, 4, 5, 6, 7, 8]
    c1 = j[1]
    assert c1.deal_status == "Won" and c1.sales_rep == "A" and c1.country == "US"
    assert (c1.view_to_cart_hours, c1.cart_to_checkout_hours, c1.checkout_to_purchase_hours) == (2.0, 1.0, 0.5)
    assert c1.total_funnel_hours == 3.5
    assert (c1.days_to_delivery, c1.customer_age_days) == (3, 29)
    assert c1.discount_rate == 10.0 and c1.recovered_revenue == pytest.approx(15.0)
    assert c1.signup_date == dt.datetime(2024, 2, 1)
    c2 = j[2]
    assert c2.deal_status == "Won" and c2.days_to_delivery == -1 and c2.discount_rate == 25.0
    assert c2.high_discount_flag == 1
    assert sum(r.high_discount_flag for r in j.values()) == 1
    c3, c4 = j[3], j[4]
    assert c3.deal_status == "Lost" and c3.list_price is None and c3.discount_rate == 0.0
    assert c4.deal_status == "New"
    assert j[5].deal_status == "In Progress" and j[5].order_date == dt.datetime(2024, 3, 8, 9)
    assert j[6].deal_status == "New"
    assert j[7].deal_status == "New" and j[7].order_date is None
    c8 = j[8]
    assert c8.deal_status == "Won" and c8.sales_rep == "B" and c8.country is None
    assert (c8.list_price, c8.discount, c8.final_price) == (300.0, 20.0, 300.0)
    assert c8.view_to_cart_hours == -23.0 and c8.discount_rate == 6.67


def test_threshold_is_interpolated(edge):
    raw, _ = edge
    masked = journey.mask_prices(journey.customer_journey(typed_events(raw)))
    assert journey.discount_threshold(masked).first()[0] == pytest.approx(44.0)


def test_reports(edge, spark):
    raw, prepared = edge
    v = filters.all_time(prepared)
    assert v.count() == 7
    rc = filters.record_counts(raw, prepared, v).first()
    assert (rc.event_rows, rc.journeys, rc.filtered_journeys) == (11, 8, 7)
    fc = funnel.funnel_counts(v).first()
    assert (fc.views, fc.carts, fc.checkouts, fc.purchases, fc.any_purchases) == (5, 4, 4, 2, 3)
    assert funnel.conversion_vs_target(v).first().conversion_pct == 40.0
    steps = {r.step: r.conversion_pct for r in funnel.stage_conversion(v).collect()}
    assert steps == {"View → Cart": 80.0, "Cart → Checkout": 100.0, "Checkout → Purchase": 50.0}
    assert funnel.funnel_bottleneck(v).first().step == "Checkout → Purchase"
    ro = revenue.revenue_overview(v).first()
    assert (ro.revenue, ro.total_discount, ro.avg_deal) == (540.0, 80.0, 270.0)
    assert ro.discount_rate_pct == pytest.approx(12.903, abs=1e-3)
    ab = funnel.checkout_abandonment(v).first()
    assert (ab.started, ab.abandoned, ab.abandonment_pct) == (4, 2, 50.0)
    buyers = filters.purchasers(v)
    med = velocity.velocity_medians(buyers).first()
    assert (med.view_to_cart_hours, med.cart_to_checkout_hours, med.checkout_to_purchase_hours) == (-10.5, 1.0, 14.25)
    assert med.total_funnel_hours == 4.75
    reps = {r.sales_rep: r for r in performance.rep_performance(buyers).collect()}
    assert (reps["B"].revenue, reps["B"].deals, reps["B"].avg_discount, reps["B"].rank) == (450.0, 2, 35.0, 1)
    assert (reps["A"].revenue, reps["A"].deals, reps["A"].avg_discount, reps["A"].rank) == (90.0, 1, 10.0, 2)
    ch = {r.acquisition: r for r in performance.channel_performance(v).collect()}
    assert (ch["Ads"].views, ch["Ads"].purchases, ch["Ads"].revenue, ch["Ads"].conversion_pct) == (3, 2, 390.0, 66.67)
    assert (ch["Referral"].views, ch["Referral"].purchases, ch["Referral"].conversion_pct) == (0, 1, None)
    assert (ch["Organic"].views, ch["Organic"].purchases, ch["Organic"].conversion_pct) == (2, 0, 0.0)
    assert "Direct" not in ch
    countries = {r.country: r.revenue for r in performance.country_performance(buyers).collect()}
    assert countries == {"KE": 150.0, "US": 90.0}
    months = {r.order_month: r.revenue for r in revenue.monthly_revenue(buyers).collect()}
    assert months == {"2024-01": 300.0, "2024-02": 150.0, "2024-03": 90.0}


def test_default_scenario(edge, spark):
    _, prepared = edge
    scen = spark.createDataFrame([("baseline_default", 10, 20, 15)], "scenario_id string, conv_improve int, disc_reduce int, vel_improve int")
    p = scenario.scenario_projection(filters.all_time(prepared), scen).first()
    assert p.new_purchases == 2
    assert (p.conversion_impact, p.discount_impact, p.velocity_impact, p.total_gain) == (0.0, 16.0, 40.5, 56.5)


def test_status_rules_at_96_hours(spark):
    rows = [
        (1, "checkout", None, None, "2024-03-06 00:00:00", None, None, None, None, None, None, None, None, None, None),
        (2, "checkout", None, None, "2024-03-06 00:00:01", None, None, None, None, None, None, None, None, None, None),
    ]
    j = by_customer(journey.prepare_journeys(typed_events(raw_events(spark, rows)), EDGE_AS_OF))
    assert (j[1].deal_status, j[2].deal_status) == ("Lost", "New")


def _buyers(spark, hours):
    rows = [(i + 1, float(100 * h), float(h)) for i, h in enumerate(hours)]
    return spark.createDataFrame(rows, "customer_id bigint, final_price double, total_funnel_hours double").withColumn(
        "discount_rate", F.lit(0.0)
    )


def test_speed_segments_by_value_tertiles(spark):
    buyers = _buyers(spark, [1, 2, 3, 4, 4, 6, 7, 8, 9, 10, 11, 12])
    summary = {r.speed_segment: r for r in velocity.speed_summary(buyers).collect()}
    assert (summary["Fast Buyers"].purchases, summary["Fast Buyers"].avg_deal_value, summary["Fast Buyers"].median_hours) == (5, 280.0, 3.0)
    assert (summary["Medium Buyers"].purchases, summary["Medium Buyers"].avg_deal_value, summary["Medium Buyers"].median_hours) == (3, 700.0, 7.0)
    assert (summary["Slow Buyers"].purchases, summary["Slow Buyers"].avg_deal_value, summary["Slow Buyers"].median_hours) == (4, 1050.0, 10.5)
    assert velocity.speed_insight(velocity.speed_summary(buyers)).first().verdict == "slow"


def test_speed_segments_guard_and_ties(spark):
    assert velocity.speed_segments(_buyers(spark, [1, 2, 3, 4, 4, 6, 7, 8, 9, 10])).count() == 0
    same = _buyers(spark, [5] * 12)
    labels = {r.speed_segment for r in velocity.speed_segments(same).collect()}
    assert labels == {"Fast Buyers"}
    assert velocity.speed_insight(velocity.speed_summary(same)).first().verdict is None


def test_empty_input(spark):
    empty = journey.prepare_journeys(typed_events(raw_events(spark, [])), EDGE_AS_OF)
    v = filters.all_time(empty)
    fc = funnel.funnel_counts(v).first()
    assert (fc.views, fc.purchases, fc.any_purchases) == (0, 0, 0)
    rows = funnel.funnel_breakdown(v).collect()
    assert len(rows) == 4 and all(r.pct_of_views is None for r in rows)
    assert funnel.funnel_bottleneck(v).first().step == "View → Cart"
    assert revenue.revenue_overview(v).first().avg_deal == 0.0
    assert performance.rep_performance(filters.purchasers(v)).count() == 0
    assert revenue.discount_impact(filters.purchasers(v)).count() == 0
    top = performance.top_performers(v).first()
    assert (top.top_rep, top.top_rep_revenue, top.top_country) == ("N/A", None, "N/A")


def test_viewers_without_purchasers(spark):
    rows = [(1, "view", "2024-03-01 00:00:00", None, None, None, None, None, "A", None, "Ads", "US", None, None, None)]
    v = filters.all_time(journey.prepare_journeys(typed_events(raw_events(spark, rows)), EDGE_AS_OF))
    assert revenue.revenue_overview(v).first().revenue == 0.0
    top = performance.top_performers(v).first()
    assert (top.top_rep, top.top_country) == ("N/A", "N/A")
    scen = spark.createDataFrame([("s", 10, 20, 15)], "scenario_id string, conv_improve int, disc_reduce int, vel_improve int")
    assert scenario.scenario_projection(v, scen).first().gain_pct is None


def test_zero_list_price_and_no_positive_discount(spark):
    rows = [
        (1, "purchase", "2024-03-01 00:00:00", None, None, "2024-03-01 01:00:00", None, None, "A", None, "Ads", "US", 0.0, 0.0, 0.0),
        (2, "purchase", "2024-03-01 00:00:00", None, None, "2024-03-01 01:00:00", None, None, "A", None, "Ads", "US", 50.0, 0.0, 50.0),
    ]
    v = filters.all_time(journey.prepare_journeys(typed_events(raw_events(spark, rows)), EDGE_AS_OF))
    assert {r.discount_rate for r in v.collect()} == {0.0}
    assert {r.high_discount_flag for r in v.collect()} == {0}
    impact = {r.category: r for r in revenue.discount_impact(filters.purchasers(v)).collect()}
    high = impact["High Discounts (Top 10%)"]
    assert (high.purchases, high.revenue, high.avg_discount) == (0, 0.0, None)
    hist = revenue.discount_histogram(filters.purchasers(v)).collect()
    assert len(hist) == 1 and hist[0].bin == 1 and hist[0].purchasers == 2


def test_null_final_price_counts_as_purchase_not_deal(spark):
    rows = [(1, "purchase", None, None, None, "2024-03-01 01:00:00", None, None, "A", None, "Ads", "US", 10.0, 1.0, None)]
    v = filters.all_time(journey.prepare_journeys(typed_events(raw_events(spark, rows)), EDGE_AS_OF))
    assert funnel.funnel_counts(v).first().any_purchases == 1
    rep = performance.rep_performance(filters.purchasers(v)).first()
    assert (rep.deals, rep.revenue) == (0, 0.0)


def test_equal_revenue_ranks_by_name(spark):
    rows = [
        (1, "purchase", None, None, None, "2024-03-01 01:00:00", None, None, "Zed", None, "Ads", "US", 10.0, 0.0, 10.0),
        (2, "purchase", None, None, None, "2024-03-01 01:00:00", None, None, "Amy", None, "Ads", "US", 10.0, 0.0, 10.0),
    ]
    v = filters.all_time(journey.prepare_journeys(typed_events(raw_events(spark, rows)), EDGE_AS_OF))
    ranks = {r.sales_rep: r.rank for r in performance.rep_performance(filters.purchasers(v)).collect()}
    assert ranks == {"Amy": 1, "Zed": 2}


def test_scenario_keeps_exact_purchases(spark):
    rows = [
        (i, "checkout", "2024-03-01 00:00:00", "2024-03-01 00:10:00", "2024-03-01 00:20:00",
         "2024-03-01 00:30:00" if i == 1 else None, None, None, "A", None, "Ads", "US", 10.0, 0.0, 10.0)
        for i in (1, 2, 3)
    ]
    v = filters.all_time(journey.prepare_journeys(typed_events(raw_events(spark, rows)), EDGE_AS_OF))
    scen = spark.createDataFrame([("none", 0, 0, 0)], "scenario_id string, conv_improve int, disc_reduce int, vel_improve int")
    p = scenario.scenario_projection(v, scen).first()
    assert (p.new_purchases, p.total_gain) == (1, 0.0)


def test_custom_range_end_is_midnight(spark):
    rows = [(1, "view", "2024-03-31 12:00:00", None, None, None, None, None, None, None, None, None, None, None, None),
            (2, "view", "2024-03-31 00:00:00", None, None, None, None, None, None, None, None, None, None, None, None)]
    prepared = journey.prepare_journeys(typed_events(raw_events(spark, rows)), EDGE_AS_OF)
    kept = {r.customer_id for r in filters.date_custom_filter(prepared, "2024-01-01", "2024-03-31").collect()}
    assert kept == {2}


def test_half_even_rounding(spark):
    from funnelscope.functions.expressions import round_half_even

    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 1.01, 2.5]
    assert [r[0] for r in df.select(round_half_even("x", 0)).collect()] == [0.0, 1.0, 2.0]


def test_missing_required_column_is_named(spark):
    raw = raw_events(spark, EDGE_ROWS).drop("discount")
    with pytest.raises(MissingColumnsError, match="discount"):
        typed_events(raw)


def test_time_rule(spark):
    from funnelscope.functions.expressions import parse_time_text

    texts = [" 2024-02-29 ", "2024-02-30", "2024-01-05T10:11:12", "31/12/2023 18:40", "2024-1-05", "", "N/A",
             "2024-03-10 24:00:00", "2024-03-10 00:00:00", "\t2024-03-10\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_time_text("s")).collect()]
    assert got == [dt.datetime(2024, 2, 29), None, dt.datetime(2024, 1, 5, 10, 11, 12), None, None, None, None,
                   None, dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 10)]


def test_extra_time_formats_ignore_session_zone(spark):
    from funnelscope.functions.expressions import parse_time_text

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["3/10/2024 02:30", "12/31/2023 18:40", "2024-03-10 02:30:00", "31/12/2023 18:40", "junk"]
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        got = [r[0] for r in df.select(parse_time_text("s", ["M/d/yyyy HH:mm"])).collect()]
        assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2023, 12, 31, 18, 40),
                       dt.datetime(2024, 3, 10, 2, 30), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
