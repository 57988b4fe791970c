"""Reports on many choices of journeys at once equal each report on the chosen journeys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelscope.operators import filters, funnel, performance, revenue, segment_summaries, summary, velocity
from funnelscope.plans import jobs, report_book

# Made-up saved requests: (preset, custom start, custom end, status, country, rep, channel).
REQUESTS = {
    1: ("All Time", None, None, "All", "All", None, "All"),
    2: ("Last 90 Days", None, None, "All", "US", None, None),
    3: ("Custom", "2023-03-01", "2023-09-30", "Won", None, None, "Paid"),
    4: ("All Time", None, None, None, None, None, None),
    5: ("Custom", "2024-03-01", "2023-03-01", None, None, None, None),
}
DIGITS = 2


@pytest.fixture(scope="module")
def journeys(spark, odd_dir):
    return jobs.prepared(spark, odd_dir).checkpoint()


def chosen(journeys, preset, start, end, status, country, rep, channel):
    dated = filters.date_custom_filter(journeys, start, end) if preset == "Custom" else filters.date_preset_filter(journeys, preset)
    return filters.segment_filter(dated, status, country, rep, channel)


def rounded(value):
    return None if value is None else round(float(value), DIGITS)


def single_reports(v):
    """Every report run on its own, as (report, item, measure) and the rounded figure."""
    b = filters.purchasers(v)
    reports = {
        "funnel_breakdown": (funnel.funnel_breakdown(v), "stage"),
        "stage_conversion": (funnel.stage_conversion(v), "step"),
        "checkout_abandonment": (funnel.checkout_abandonment(v), None),
        "revenue_overview": (revenue.revenue_overview(v), None),
        "velocity_medians": (velocity.velocity_medians(b), None),
        "velocity_box_stats": (velocity.velocity_box_stats(b), "stage"),
        "speed_summary": (velocity.speed_summary(b), "speed_segment"),
        "rep_performance": (performance.rep_performance(b), "sales_rep"),
        "country_performance": (performance.country_performance(b), "country"),
        "channel_performance": (performance.channel_performance(v), "acquisition"),
        "monthly_revenue": (revenue.monthly_revenue(b), "order_month"),
        "discount_histogram": (revenue.discount_histogram(b), "bin"),
        "discount_impact": (revenue.discount_impact(b), "category"),
    }
    places = {"rank", "stage_order", "step_order", "segment_order"}
    for name, (report, key) in reports.items():
        for row in report.collect():
            for measure in set(report.columns) - places - {key}:
                yield (name, str(row[key]) if key else "all", measure), rounded(row[measure])


def same(got, want):
    """Equal but for rounding: some reports round to one decimal."""
    assert got.keys() == want.keys()
    digits = lambda key: 1 if key[2] == "pct_of_views" else DIGITS
    near = lambda a, b, d: a == b or (None not in (a, b) and abs(a - b) <= 0.51 * 10**-d + 10**-DIGITS)
    assert [(k, got[k], want[k]) for k in want if not near(got[k], want[k], digits(k))] == []


def test_request_book(spark, journeys):
    rows = [(i, *r) for i, r in REQUESTS.items()]
    schema = "request_id long, date_preset string, custom_start string, custom_end string, deal_status string, country string, sales_rep string, acquisition string"
    requests = spark.createDataFrame(rows, schema).withColumns({c: F.col(c).cast("date") for c in ("custom_start", "custom_end")})
    books = {i: {} for i in REQUESTS}
    for r in report_book.request_report_book(requests, journeys).collect():
        key = (r.report, r.item, r.measure)
        assert key not in books[r.request_id]
        books[r.request_id][key] = rounded(r.value)
    assert books[1] == books[4]
    for i in (1, 2, 3, 5):
        same(books[i], dict(single_reports(chosen(journeys, *REQUESTS[i]))))
    whole = {(r.report, r.item, r.measure): rounded(r.value) for r in report_book.report_book(filters.all_time(journeys)).collect()}
    same(whole, books[1])


def test_segment_summaries(journeys):
    v = filters.all_time(journeys)
    found = {(r.dimension, r.segment): r.asDict() for r in segment_summaries.segment_summaries(v).collect()}
    assert len(found) == sum(v.where(F.col(c).isNotNull()).select(c).distinct().count() for c in filters.SEGMENT_COLUMNS)
    short = lambda row: {k: round(x, DIGITS) if isinstance(x, float) else x for k, x in row.items() if k in summary.SUMMARY_COLUMNS}
    for dimension, segment in [("deal_status", "Won"), ("deal_status", "Lost"), ("country", "US"), ("acquisition", "Paid"), min(k for k in found if k[0] == "sales_rep")]:
        want = summary.executive_summary(filters.segment_filter(v, **{dimension: segment})).first().asDict()
        assert short(found[dimension, segment]) == short(want)
