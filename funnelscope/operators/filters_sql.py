"""DuckDB statements for filters, facets and record counts."""

from __future__ import annotations

from funnelscope.operators.journey_sql import (
    ALL_TIME_JOURNEYS_SQL,
    BACKFILLED_ORDER_DATE_SQL,
    CUSTOMER_JOURNEY_SQL,
    PREPARED_JOURNEYS_SQL,
)

DATE_BOUNDS_SQL = f"""
SELECT min(order_date) AS min_date, max(order_date) AS max_date, count(order_date) AS journeys_with_date
FROM ({BACKFILLED_ORDER_DATE_SQL}) b
"""

# Preset 'Last 90 Days': from the latest order date minus 90 days to the latest order date.
DATE_PRESET_FILTER_SQL = f"""
SELECT p.customer_id, p.order_date
FROM ({PREPARED_JOURNEYS_SQL}) p CROSS JOIN (SELECT max(order_date) AS mx FROM ({PREPARED_JOURNEYS_SQL}) q) b
WHERE p.order_date BETWEEN b.mx - INTERVAL 90 DAY AND b.mx
"""

# Custom range 2024-01-01 00:00 .. 2024-03-31 00:00, both inclusive.
DATE_CUSTOM_FILTER_SQL = f"""
SELECT customer_id, order_date FROM ({PREPARED_JOURNEYS_SQL}) p
WHERE order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
"""

# Status Won, country US, any rep, channel Paid.
SEGMENT_FILTER_SQL = f"""
SELECT customer_id, deal_status, country, sales_rep, acquisition FROM ({ALL_TIME_JOURNEYS_SQL}) a
WHERE deal_status = 'Won' AND country = 'US' AND acquisition = 'Paid'
"""

PURCHASERS_REPORT_SQL = f"""
SELECT customer_id, purchase_at, final_price, total_funnel_hours,
  (product_view_at IS NOT NULL AND add_to_cart_at IS NOT NULL AND checkout_at IS NOT NULL) AS strict
FROM ({ALL_TIME_JOURNEYS_SQL}) a WHERE purchase_at IS NOT NULL
"""

EXPLORE_PROJECTION_SQL = f"""
SELECT order_date, customer_id, deal_status, sales_rep, final_price, discount, country, acquisition,
  product_view_at, add_to_cart_at, checkout_at, purchase_at
FROM ({ALL_TIME_JOURNEYS_SQL}) a
"""

STATUS_COUNTS_SQL = f"SELECT deal_status, count(*) AS journeys FROM ({PREPARED_JOURNEYS_SQL}) p GROUP BY deal_status"

DIMENSION_VALUES_SQL = f"""
SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY value) AS position
FROM (SELECT DISTINCT dimension, value FROM (
        SELECT 'country' AS dimension, country AS value FROM ({CUSTOMER_JOURNEY_SQL}) a
        UNION ALL SELECT 'sales_rep', sales_rep FROM ({CUSTOMER_JOURNEY_SQL}) b
        UNION ALL SELECT 'acquisition', acquisition FROM ({CUSTOMER_JOURNEY_SQL}) c) u
      WHERE value IS NOT NULL) d
"""

RECORD_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM funnel_events) AS event_rows,
  (SELECT count(*) FROM ({BACKFILLED_ORDER_DATE_SQL}) a) AS journeys,
  (SELECT count(*) FROM ({BACKFILLED_ORDER_DATE_SQL}) b WHERE order_date IS NOT NULL) AS filtered_journeys
"""
