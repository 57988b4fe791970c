"""DuckDB statements for the saved-request reports."""

from __future__ import annotations

from funnelscope.operators.journey_sql import PREPARED_JOURNEYS_SQL
from funnelscope.operators.report_sql import PURCHASE, VIEW, count_if_sql, money_sum_sql, pct_sql
from funnelscope.operators.segment_sql import projection_sql

# Each request's inclusive order-date window and its segment selections.
REQUEST_MATCHES_SQL = f"""
WITH j AS ({PREPARED_JOURNEYS_SQL}),
b AS (SELECT min(order_date) AS mn, max(order_date) AS mx FROM j),
r AS (
  SELECT q.*,
    CASE WHEN q.date_preset = 'Custom' AND q.custom_start IS NOT NULL AND q.custom_end IS NOT NULL
           THEN CAST(q.custom_start AS TIMESTAMP)
         WHEN q.date_preset IN ('Custom', 'All Time') THEN b.mn
         WHEN q.date_preset = 'Last 30 Days' THEN b.mx - INTERVAL 30 DAY
         WHEN q.date_preset = 'Last 90 Days' THEN b.mx - INTERVAL 90 DAY
         WHEN q.date_preset = 'Last 6 Months' THEN b.mx - INTERVAL 180 DAY
         WHEN q.date_preset = 'Year to Date' THEN CAST(date_trunc('year', b.mx) AS TIMESTAMP) END AS lo,
    CASE WHEN q.date_preset = 'Custom' AND q.custom_start IS NOT NULL AND q.custom_end IS NOT NULL
           THEN CAST(q.custom_end AS TIMESTAMP)
         WHEN q.date_preset IN ('Custom', 'All Time', 'Last 30 Days', 'Last 90 Days', 'Last 6 Months', 'Year to Date')
           THEN b.mx END AS hi
  FROM report_requests q CROSS JOIN b)
SELECT r.request_id, r.scenario_id, j.*
FROM r JOIN j ON j.order_date BETWEEN r.lo AND r.hi
  AND (r.deal_status IS NULL OR r.deal_status = 'All' OR j.deal_status = r.deal_status)
  AND (r.country IS NULL OR r.country = 'All' OR j.country = r.country)
  AND (r.sales_rep IS NULL OR r.sales_rep = 'All' OR j.sales_rep = r.sales_rep)
  AND (r.acquisition IS NULL OR r.acquisition = 'All' OR j.acquisition = r.acquisition)
"""

DASHBOARD_REQUEST_REPORTS_SQL = f"""
SELECT q.request_id, coalesce(a.journeys, 0) AS journeys, coalesce(a.views, 0) AS views,
  coalesce(a.purchases, 0) AS purchases, coalesce(a.revenue, 0.0) AS revenue,
  {pct_sql('coalesce(a.purchases, 0)', 'coalesce(a.views, 0)')} AS conversion_pct
FROM report_requests q LEFT JOIN (
  SELECT request_id, count(*) AS journeys, {count_if_sql(VIEW)} AS views, {count_if_sql(PURCHASE)} AS purchases,
    {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN final_price END')} AS revenue
  FROM ({REQUEST_MATCHES_SQL}) m GROUP BY request_id) a ON a.request_id = q.request_id
"""

_REQUEST_INPUTS_SQL = f"""
SELECT q.request_id, q.scenario_id, coalesce(a.C, 0) AS C, coalesce(a.S, 0) AS S,
  coalesce(a.R, 0.0) AS R, coalesce(a.D, 0.0) AS D
FROM report_requests q LEFT JOIN (
  SELECT request_id, {count_if_sql('checkout_at IS NOT NULL')} AS C, {count_if_sql(PURCHASE)} AS S,
    {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN final_price END')} AS R,
    {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN discount END')} AS D
  FROM ({REQUEST_MATCHES_SQL}) m GROUP BY request_id) a ON a.request_id = q.request_id
WHERE q.scenario_id IS NOT NULL
"""

REQUEST_SCENARIO_REPORTS_SQL = f"""
SELECT request_id, scenario_id, current_rate, new_purchases, conversion_impact, discount_impact, velocity_impact,
  total_gain, gain_pct
FROM ({projection_sql(_REQUEST_INPUTS_SQL, join_on='scenario_id')}) p
"""
