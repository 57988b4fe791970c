"""Each report job against its DuckDB statement, on the odd tables (nulls, copies, repeated keys)."""

from __future__ import annotations

import pytest

from funnelscope.operators import journey_sql as J
from funnelscope.operators import report_sql as R
from funnelscope.operators import abandonment_sql as A
from funnelscope.operators import customer_paths_sql as C
from funnelscope.operators import deals_sql as D
from funnelscope.operators import filters_sql as FS
from funnelscope.operators import segment_sql as S
from funnelscope.operators import summary_sql as SU
from funnelscope.plans import requests_sql as RQ
from funnelscope.sources import quality_sql as Q
from funnelscope.streaming import streams_sql as ST
from funnelscope.plans import jobs
from tests.frames import differences, run_duck, spark_rows

PAIRS = {
    "typed_funnel_events": (jobs.typed_funnel_events, J.TYPED_FUNNEL_EVENTS_SQL),
    "customer_journey": (jobs.customer_journey, J.CUSTOMER_JOURNEY_REPORT_SQL),
    "prepare_journeys": (jobs.prepare_journeys, J.PREPARE_JOURNEYS_SQL),
    "order_date_backfill": (jobs.order_date_backfill, J.ORDER_DATE_BACKFILL_SQL),
    "deal_status": (jobs.deal_status, J.DEAL_STATUS_SQL),
    "stage_durations": (jobs.stage_durations, J.STAGE_DURATIONS_SQL),
    "journey_pricing": (jobs.journey_pricing, J.JOURNEY_PRICING_SQL),
    "high_discount_flag": (jobs.high_discount_flag, J.HIGH_DISCOUNT_FLAG_SQL),
    "day_gaps": (jobs.day_gaps, J.DAY_GAPS_SQL),
    "order_periods": (jobs.order_periods, J.ORDER_PERIODS_SQL),
    "surrogate_ids": (jobs.surrogate_ids, J.SURROGATE_IDS_SQL),
    "funnel_counts": (jobs.funnel_counts, R.FUNNEL_COUNTS_SQL),
    "conversion_vs_target": (jobs.conversion_vs_target, R.CONVERSION_VS_TARGET_SQL),
    "funnel_breakdown": (jobs.funnel_breakdown, R.FUNNEL_BREAKDOWN_SQL),
    "stage_conversion": (jobs.stage_conversion, R.STAGE_CONVERSION_SQL),
    "funnel_bottleneck": (jobs.funnel_bottleneck, R.FUNNEL_BOTTLENECK_SQL),
    "checkout_abandonment": (jobs.checkout_abandonment, R.CHECKOUT_ABANDONMENT_SQL),
    "monthly_funnel_trend": (jobs.monthly_funnel_trend, R.MONTHLY_FUNNEL_TREND_SQL),
    "country_funnel_breakdown": (jobs.country_funnel_breakdown, R.COUNTRY_FUNNEL_BREAKDOWN_SQL),
    "weekly_abandonment_trend": (jobs.weekly_abandonment_trend, R.WEEKLY_ABANDONMENT_TREND_SQL),
    "revenue_overview": (jobs.revenue_overview, R.REVENUE_OVERVIEW_SQL),
    "monthly_revenue": (jobs.monthly_revenue, R.MONTHLY_REVENUE_SQL),
    "discount_histogram": (jobs.discount_histogram, R.DISCOUNT_HISTOGRAM_SQL),
    "discount_impact": (jobs.discount_impact, R.DISCOUNT_IMPACT_SQL),
    "quarterly_discount_report": (jobs.quarterly_discount_report, R.QUARTERLY_DISCOUNT_REPORT_SQL),
    "rep_performance": (jobs.rep_performance, S.REP_PERFORMANCE_SQL),
    "country_performance": (jobs.country_performance, S.COUNTRY_PERFORMANCE_SQL),
    "top_countries": (jobs.top_countries, S.TOP_COUNTRIES_SQL),
    "channel_performance": (jobs.channel_performance, S.CHANNEL_PERFORMANCE_SQL),
    "top_performers": (jobs.top_performers, S.TOP_PERFORMERS_SQL),
    "rep_scorecard": (jobs.rep_scorecard, S.REP_SCORECARD_SQL),
    "channel_country_revenue": (jobs.channel_country_revenue, S.CHANNEL_COUNTRY_REVENUE_SQL),
    "segment_cube": (jobs.segment_cube, S.SEGMENT_CUBE_SQL),
    "rep_revenue_scaled": (jobs.rep_revenue_scaled, S.REP_REVENUE_SCALED_SQL),
    "format_rep_report": (jobs.format_rep_report, S.FORMAT_REP_REPORT_SQL),
    "velocity_medians": (jobs.velocity_medians, S.VELOCITY_MEDIANS_SQL),
    "velocity_long": (jobs.velocity_long, S.VELOCITY_LONG_SQL),
    "velocity_trim": (jobs.velocity_trim, S.VELOCITY_TRIM_SQL),
    "velocity_box_stats": (jobs.velocity_box_stats, S.VELOCITY_BOX_STATS_SQL),
    "speed_segments": (jobs.speed_segments, S.SPEED_SEGMENTS_SQL),
    "speed_summary": (jobs.speed_summary, S.SPEED_SUMMARY_SQL),
    "speed_insight": (jobs.speed_insight, S.SPEED_INSIGHT_SQL),
    "speed_segments_by_channel": (jobs.speed_segments_by_channel, S.SPEED_SEGMENTS_BY_CHANNEL_SQL),
    "scenario_projection": (jobs.scenario_projection, S.SCENARIO_PROJECTION_SQL),
    "scenario_breakdown": (jobs.scenario_breakdown, S.SCENARIO_BREAKDOWN_SQL),
    "scenario_by_channel": (jobs.scenario_by_channel, S.SCENARIO_BY_CHANNEL_SQL),
    "date_bounds": (jobs.date_bounds, FS.DATE_BOUNDS_SQL),
    "date_preset_filter": (jobs.date_preset_filter, FS.DATE_PRESET_FILTER_SQL),
    "date_custom_filter": (jobs.date_custom_filter, FS.DATE_CUSTOM_FILTER_SQL),
    "segment_filter": (jobs.segment_filter, FS.SEGMENT_FILTER_SQL),
    "purchasers": (jobs.purchasers, FS.PURCHASERS_REPORT_SQL),
    "explore_projection": (jobs.explore_projection, FS.EXPLORE_PROJECTION_SQL),
    "status_counts": (jobs.status_counts, FS.STATUS_COUNTS_SQL),
    "dimension_values": (jobs.dimension_values, FS.DIMENSION_VALUES_SQL),
    "record_counts": (jobs.record_counts, FS.RECORD_COUNTS_SQL),
    "executive_summary": (jobs.executive_summary, SU.EXECUTIVE_SUMMARY_SQL),
    "dashboard_request_reports": (jobs.dashboard_request_reports, RQ.DASHBOARD_REQUEST_REPORTS_SQL),
    "request_scenario_reports": (jobs.request_scenario_reports, RQ.REQUEST_SCENARIO_REPORTS_SQL),
    "event_quality_audit": (jobs.event_quality_audit, Q.EVENT_QUALITY_AUDIT_SQL),
    "incremental_journey_merge": (jobs.incremental_journey_merge, J.CUSTOMER_JOURNEY_REPORT_SQL),
    "journey_change_feed": (jobs.journey_change_feed, J.JOURNEY_CHANGE_FEED_SQL),
    "signup_cohort_conversion": (jobs.signup_cohort_conversion, R.SIGNUP_COHORT_CONVERSION_SQL),
    "abandoned_checkout_value": (jobs.abandoned_checkout_value, R.ABANDONED_CHECKOUT_VALUE_SQL),
    "rep_channel_matrix": (jobs.rep_channel_matrix, S.REP_CHANNEL_MATRIX_SQL),
    "customer_age_conversion": (jobs.customer_age_conversion, R.CUSTOMER_AGE_CONVERSION_SQL),
    "delivery_lead_time": (jobs.delivery_lead_time, D.DELIVERY_LEAD_TIME_SQL),
    "discount_conversion_effect": (jobs.discount_conversion_effect, D.DISCOUNT_CONVERSION_EFFECT_SQL),
    "closing_rep_report": (jobs.closing_rep_report, D.CLOSING_REP_REPORT_SQL),
    "abandoned_cart_followups": (jobs.abandoned_cart_followups, D.ABANDONED_CART_FOLLOWUPS_SQL),
    "purchase_event_reconciliation": (jobs.purchase_event_reconciliation, D.PURCHASE_EVENT_RECONCILIATION_SQL),
    "revenue_distribution": (jobs.revenue_distribution, D.REVENUE_DISTRIBUTION_SQL),
    "month_end_pipeline_history": (jobs.month_end_pipeline_history, D.MONTH_END_PIPELINE_HISTORY_SQL),
    "customer_sessions": (jobs.customer_sessions, C.CUSTOMER_SESSIONS_SQL),
    "time_ordered_funnel": (jobs.time_ordered_funnel, C.TIME_ORDERED_FUNNEL_SQL),
    "time_to_purchase_curve": (jobs.time_to_purchase_curve, C.TIME_TO_PURCHASE_CURVE_SQL),
    "purchase_attributes_as_of": (jobs.purchase_attributes_as_of, C.PURCHASE_ATTRIBUTES_AS_OF_SQL),
    "abandonment_drivers": (jobs.abandonment_drivers, A.ABANDONMENT_DRIVERS_SQL),
    "stream_dedup_events": (jobs.stream_dedup_events, ST.STREAM_DEDUP_EVENTS_SQL),
    "stream_journey_state": (jobs.stream_journey_state, ST.STREAM_JOURNEY_STATE_SQL),
    "stream_status_counts": (jobs.stream_status_counts, ST.STREAM_STATUS_COUNTS_SQL),
    "stream_running_funnel": (jobs.stream_running_funnel, ST.STREAM_RUNNING_FUNNEL_SQL),
    "stream_hourly_stage_counts": (jobs.stream_hourly_stage_counts, ST.STREAM_HOURLY_STAGE_COUNTS_SQL),
    "stream_late_arrivals": (jobs.stream_late_arrivals, ST.STREAM_LATE_ARRIVALS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb(spark, odd_dir, name):
    data_dir = odd_dir
    job, sql = PAIRS[name]
    got = spark_rows(job(spark, data_dir))
    want = run_duck(data_dir, sql)
    assert differences(got, want) == []
