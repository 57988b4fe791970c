"""DuckDB statements that state what the funnel and revenue reports return.

Each constant reads the raw tables (registered as views under their names)
through the journey statements, so it checks the whole path from raw events.
"""

from __future__ import annotations

from funnelscope.operators.journey_sql import (
    ALL_TIME_JOURNEYS_SQL,
    CUSTOMER_JOURNEY_SQL,
    PURCHASERS_SQL,
    half_even_sql,
)

VIEW = "product_view_at IS NOT NULL"
CART = f"{VIEW} AND add_to_cart_at IS NOT NULL"
CHECKOUT = f"{CART} AND checkout_at IS NOT NULL"
PURCHASE = f"{CHECKOUT} AND purchase_at IS NOT NULL"


def count_if_sql(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


def money_sum_sql(x: str) -> str:
    return f"coalesce(CAST(sum(CAST({x} AS DECIMAL(18,4))) AS DOUBLE), 0.0)"


def money_mean_sql(x: str) -> str:
    return f"(CAST(sum(CAST({x} AS DECIMAL(18,4))) AS DOUBLE) / CAST(count({x}) AS DOUBLE))"


def pct_sql(n: str, d: str, empty: str = "0.0") -> str:
    return f"(CASE WHEN {d} <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) * CAST(100 AS DOUBLE) ELSE {empty} END)"


FUNNEL_COUNT_COLUMNS_SQL = f"""
  {count_if_sql(VIEW)} AS views,
  {count_if_sql(CART)} AS carts,
  {count_if_sql(CHECKOUT)} AS checkouts,
  {count_if_sql(PURCHASE)} AS purchases,
  {count_if_sql('purchase_at IS NOT NULL')} AS any_purchases"""

FUNNEL_COUNTS_SQL = f"SELECT {FUNNEL_COUNT_COLUMNS_SQL} FROM ({ALL_TIME_JOURNEYS_SQL}) a"

CONVERSION_VS_TARGET_SQL = f"""
SELECT {pct_sql('purchases', 'views')} AS conversion_pct, CAST(5 AS DOUBLE) AS target_pct,
  {pct_sql('purchases', 'views')} - CAST(5 AS DOUBLE) AS gap_points
FROM ({FUNNEL_COUNTS_SQL}) f
"""

FUNNEL_BREAKDOWN_SQL = f"""
SELECT s.stage, s.stage_order, s.journeys,
  CASE WHEN f.views > 0 THEN {half_even_sql('CAST(s.journeys AS DOUBLE) / CAST(f.views AS DOUBLE) * CAST(100 AS DOUBLE)', 1)} END AS pct_of_views
FROM ({FUNNEL_COUNTS_SQL}) f,
LATERAL (VALUES ('Product_View', 1, f.views), ('Add_to_Cart', 2, f.carts),
                ('Checkout', 3, f.checkouts), ('Purchase', 4, f.purchases)) s(stage, stage_order, journeys)
"""

STAGE_CONVERSION_SQL = f"""
SELECT s.step, s.step_order, s.conversion_pct
FROM ({FUNNEL_COUNTS_SQL}) f,
LATERAL (VALUES ('View → Cart', 1, {pct_sql('f.carts', 'f.views')}),
                ('Cart → Checkout', 2, {pct_sql('f.checkouts', 'f.carts')}),
                ('Checkout → Purchase', 3, {pct_sql('f.purchases', 'f.checkouts')})) s(step, step_order, conversion_pct)
"""

FUNNEL_BOTTLENECK_SQL = f"""
SELECT step, step_order, conversion_pct FROM ({STAGE_CONVERSION_SQL}) s
ORDER BY conversion_pct, step_order LIMIT 1
"""

CHECKOUT_ABANDONMENT_SQL = f"""
SELECT started, abandoned, completed, {pct_sql('abandoned', 'started')} AS abandonment_pct
FROM (SELECT {count_if_sql('checkout_at IS NOT NULL')} AS started,
             {count_if_sql('checkout_at IS NOT NULL AND purchase_at IS NULL')} AS abandoned,
             {count_if_sql(PURCHASE)} AS completed
      FROM ({ALL_TIME_JOURNEYS_SQL}) a) c
"""

REVENUE_OVERVIEW_SQL = f"""
SELECT revenue, total_discount, purchases,
  CASE WHEN purchases > 0 THEN revenue / CAST(purchases AS DOUBLE) ELSE 0.0 END AS avg_deal,
  CASE WHEN revenue + total_discount > 0
       THEN total_discount / (revenue + total_discount) * CAST(100 AS DOUBLE) ELSE 0.0 END AS discount_rate_pct
FROM (SELECT {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN final_price END')} AS revenue,
             {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN discount END')} AS total_discount,
             {count_if_sql(PURCHASE)} AS purchases
      FROM ({ALL_TIME_JOURNEYS_SQL}) a) r
"""


def _trend_sql(key: str, source: str = ALL_TIME_JOURNEYS_SQL) -> str:
    return f"""
SELECT {key}, {FUNNEL_COUNT_COLUMNS_SQL},
  {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN final_price END')} AS revenue,
  {pct_sql(count_if_sql(PURCHASE), count_if_sql(VIEW))} AS conversion_pct
FROM ({source}) a WHERE {key} IS NOT NULL GROUP BY {key}
"""


MONTHLY_FUNNEL_TREND_SQL = _trend_sql("order_month")
SIGNUP_COHORT_CONVERSION_SQL = _trend_sql(
    "signup_month",
    f"SELECT *, strftime(CAST(signup_date AS DATE), '%Y-%m') AS signup_month FROM ({ALL_TIME_JOURNEYS_SQL}) t",
)
COUNTRY_FUNNEL_BREAKDOWN_SQL = _trend_sql("country")

WEEKLY_ABANDONMENT_TREND_SQL = f"""
SELECT order_week, started, abandoned, completed, {pct_sql('abandoned', 'started')} AS abandonment_pct
FROM (SELECT order_week,
             {count_if_sql('checkout_at IS NOT NULL')} AS started,
             {count_if_sql('checkout_at IS NOT NULL AND purchase_at IS NULL')} AS abandoned,
             {count_if_sql(PURCHASE)} AS completed
      FROM ({ALL_TIME_JOURNEYS_SQL}) a WHERE order_week IS NOT NULL GROUP BY order_week) w
WHERE started > 0
"""

MONTHLY_REVENUE_SQL = f"""
SELECT order_month, {money_sum_sql('final_price')} AS revenue
FROM ({PURCHASERS_SQL}) p WHERE order_month IS NOT NULL GROUP BY order_month
"""

# Twenty equal-width bins; a value goes to the highest bin whose lower edge it reaches.
DISCOUNT_HISTOGRAM_SQL = f"""
WITH v AS (SELECT discount_rate AS x FROM ({PURCHASERS_SQL}) p WHERE discount_rate IS NOT NULL),
b AS (SELECT min(x) AS m, max(x) AS mx, (max(x) - min(x)) / CAST(20 AS DOUBLE) AS w FROM v),
k AS (SELECT range AS k FROM range(1, 21)),
assigned AS (
  SELECT v.x, CASE WHEN b.mx = b.m THEN 1
                   ELSE (SELECT max(k.k) FROM k WHERE b.m + CAST(k.k - 1 AS DOUBLE) * b.w <= v.x) END AS bin,
         b.m, b.w, b.mx
  FROM v CROSS JOIN b)
SELECT CAST(bin AS INTEGER) AS bin,
  CASE WHEN mx = m THEN m ELSE m + CAST(bin - 1 AS DOUBLE) * w END AS lower,
  CASE WHEN mx = m THEN m ELSE m + CAST(bin AS DOUBLE) * w END AS upper,
  count(*) AS purchasers
FROM assigned GROUP BY bin, m, w, mx
"""

DISCOUNT_IMPACT_SQL = f"""
SELECT c.category, c.purchases, c.revenue, c.avg_discount
FROM (SELECT count(*) AS n,
        {count_if_sql('high_discount_flag = 0')} AS np,
        {money_sum_sql('CASE WHEN high_discount_flag = 0 THEN final_price END')} AS nr,
        {money_mean_sql('CASE WHEN high_discount_flag = 0 THEN discount END')} AS nd,
        {count_if_sql('high_discount_flag = 1')} AS hp,
        {money_sum_sql('CASE WHEN high_discount_flag = 1 THEN final_price END')} AS hr,
        {money_mean_sql('CASE WHEN high_discount_flag = 1 THEN discount END')} AS hd
      FROM ({PURCHASERS_SQL}) p) a,
LATERAL (VALUES ('Normal Discounts', a.np, a.nr, a.nd), ('High Discounts (Top 10%)', a.hp, a.hr, a.hd))
  c(category, purchases, revenue, avg_discount)
WHERE a.n > 0
"""

QUARTERLY_DISCOUNT_REPORT_SQL = f"""
SELECT order_quarter, purchasers, revenue, total_discount,
  CASE WHEN revenue + total_discount > 0
       THEN total_discount / (revenue + total_discount) * CAST(100 AS DOUBLE) ELSE 0.0 END AS discount_rate_pct,
  high_discount_deals, mean_discount_rate
FROM (SELECT order_quarter, count(*) AS purchasers,
        {money_sum_sql('final_price')} AS revenue,
        {money_sum_sql('discount')} AS total_discount,
        {count_if_sql('high_discount_flag = 1')} AS high_discount_deals,
        {money_mean_sql('discount_rate')} AS mean_discount_rate
      FROM ({PURCHASERS_SQL}) p WHERE order_quarter IS NOT NULL GROUP BY order_quarter) q
"""

# Abandoned checkouts per order week, valued at their own (unmasked) list price.
ABANDONED_CHECKOUT_VALUE_SQL = f"""
SELECT order_week, {count_if_sql('checkout_at IS NOT NULL AND purchase_at IS NULL')} AS abandoned,
  count(CASE WHEN checkout_at IS NOT NULL AND purchase_at IS NULL THEN list_price END) AS priced,
  {money_sum_sql('CASE WHEN checkout_at IS NOT NULL AND purchase_at IS NULL THEN list_price END')} AS list_value
FROM (SELECT *, strftime(date_trunc('week', CAST(od AS DATE)), '%Y-%m-%d') || '/' ||
        strftime(date_trunc('week', CAST(od AS DATE)) + INTERVAL 6 DAY, '%Y-%m-%d') AS order_week
      FROM (SELECT *, coalesce(order_date, purchase_at, greatest(checkout_at, add_to_cart_at, product_view_at)) AS od
            FROM ({CUSTOMER_JOURNEY_SQL}) j) b) w
WHERE order_week IS NOT NULL
GROUP BY order_week
HAVING {count_if_sql('checkout_at IS NOT NULL AND purchase_at IS NULL')} > 0
"""

# Customer age at order in bands: before signup, 0-30, 31-90, 91-365, over 365 days.
CUSTOMER_AGE_CONVERSION_SQL = f"""
SELECT age_band, CAST(band_order AS INTEGER) AS band_order, {FUNNEL_COUNT_COLUMNS_SQL},
  {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN final_price END')} AS revenue,
  {pct_sql(count_if_sql(PURCHASE), count_if_sql(VIEW))} AS conversion_pct
FROM (SELECT *,
        CASE WHEN customer_age_days < 0 THEN 'before signup' WHEN customer_age_days <= 30 THEN '0-30'
             WHEN customer_age_days <= 90 THEN '31-90' WHEN customer_age_days <= 365 THEN '91-365'
             WHEN customer_age_days > 365 THEN 'over 365' END AS age_band,
        CASE WHEN customer_age_days < 0 THEN 1 WHEN customer_age_days <= 30 THEN 2
             WHEN customer_age_days <= 90 THEN 3 WHEN customer_age_days <= 365 THEN 4
             WHEN customer_age_days > 365 THEN 5 END AS band_order
      FROM ({ALL_TIME_JOURNEYS_SQL}) a) b
WHERE age_band IS NOT NULL
GROUP BY age_band, band_order
"""
