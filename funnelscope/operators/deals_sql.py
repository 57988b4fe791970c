"""DuckDB statements that state what the deal reports return, written from the events with plain joins."""

from __future__ import annotations

from funnelscope.operators.journey_sql import ALL_TIME_JOURNEYS_SQL, AS_OF_SQL, DISTINCT_EVENTS_SQL, PURCHASERS_SQL, half_even_sql
from funnelscope.operators.report_sql import CART, CHECKOUT, MONTHLY_REVENUE_SQL, PURCHASE, VIEW, count_if_sql, money_sum_sql

_EVENTS = f"e AS MATERIALIZED (SELECT * FROM ({DISTINCT_EVENTS_SQL}) d WHERE customer_id IS NOT NULL)"

DELIVERY_LEAD_TIME_SQL = f"""
SELECT country, order_month, count(*) AS purchasers, count(days_to_delivery) AS with_delivery,
  CAST(median(days_to_delivery) AS DOUBLE) AS median_days,
  CAST({count_if_sql('days_to_delivery > 7')} AS DOUBLE) / nullif(count(days_to_delivery), 0) * 100 AS over_week_pct
FROM ({PURCHASERS_SQL}) p WHERE country IS NOT NULL GROUP BY country, order_month
"""

DISCOUNT_CONVERSION_EFFECT_SQL = f"""
WITH {_EVENTS},
o AS (SELECT customer_id, list_price AS lp, discount AS dc FROM e WHERE checkout_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY checkout_at DESC, event_seq DESC) = 1),
b AS (SELECT j.purchase_at, j.final_price,
        CASE WHEN dc IS NULL OR lp IS NULL OR lp <= 0 THEN 'unknown' WHEN dc <= 0 THEN 'none'
             WHEN {half_even_sql('dc / lp * 100', 2)} <= 20 THEN 'up to 20%' ELSE 'above 20%' END AS discount_band
      FROM ({ALL_TIME_JOURNEYS_SQL}) j JOIN o USING (customer_id) WHERE j.checkout_at IS NOT NULL)
SELECT discount_band, count(*) AS checkouts, count(purchase_at) AS purchases,
  CAST(count(purchase_at) AS DOUBLE) / count(*) * 100 AS conversion_pct,
  {money_sum_sql('final_price')} AS revenue, {money_sum_sql('final_price')} / count(*) AS revenue_per_checkout
FROM b GROUP BY discount_band
"""

CLOSING_REP_REPORT_SQL = f"""
WITH {_EVENTS},
c AS (SELECT customer_id, sales_rep AS closer FROM e WHERE purchase_at IS NOT NULL AND sales_rep IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY purchase_at DESC, event_seq DESC) = 1),
p AS (SELECT sales_rep AS opener, closer, final_price FROM ({PURCHASERS_SQL}) q LEFT JOIN c USING (customer_id)),
r AS (SELECT opener AS sales_rep FROM p UNION SELECT closer FROM p)
SELECT r.sales_rep, {count_if_sql('closer = r.sales_rep')} AS closed_deals,
  {money_sum_sql('CASE WHEN closer = r.sales_rep THEN final_price END')} AS closed_revenue,
  {count_if_sql('opener = r.sales_rep')} AS opened_deals,
  {money_sum_sql('CASE WHEN opener = r.sales_rep THEN final_price END')} AS opened_revenue,
  {count_if_sql('closer = r.sales_rep AND opener <> closer')} AS taken_over
FROM r, p WHERE r.sales_rep IS NOT NULL GROUP BY r.sales_rep
"""

ABANDONED_CART_FOLLOWUPS_SQL = f"""
WITH {_EVENTS},
f AS (SELECT DISTINCT customer_id, unnest([checkout_at, purchase_at]) AS at FROM e)
SELECT e.event_seq, e.customer_id, e.add_to_cart_at, min(f.at) FILTER (WHERE f.at > e.add_to_cart_at + INTERVAL 24 HOUR) AS recovered_at
FROM e LEFT JOIN f ON f.customer_id = e.customer_id AND f.at >= e.add_to_cart_at
WHERE e.add_to_cart_at + INTERVAL 24 HOUR <= {AS_OF_SQL}
GROUP BY e.event_seq, e.customer_id, e.add_to_cart_at
HAVING count(*) FILTER (WHERE f.at <= e.add_to_cart_at + INTERVAL 24 HOUR) = 0
"""

PURCHASE_EVENT_RECONCILIATION_SQL = f"""
WITH {_EVENTS},
s AS (SELECT strftime(coalesce(order_date, purchase_at), '%Y-%m') AS order_month, count(*) AS n, {money_sum_sql('final_price')} AS r
      FROM e WHERE purchase_at IS NOT NULL GROUP BY 1),
j AS (SELECT order_month, count(*) AS n FROM ({PURCHASERS_SQL}) p GROUP BY 1),
m AS ({MONTHLY_REVENUE_SQL})
SELECT order_month, coalesce(s.n, 0) AS purchase_events, coalesce(s.r, 0) AS event_revenue,
  coalesce(j.n, 0) AS journey_deals, coalesce(m.revenue, 0) AS journey_revenue,
  {half_even_sql('coalesce(s.r, 0) - coalesce(m.revenue, 0)', 2)} AS hidden_revenue
FROM s FULL JOIN j USING (order_month) LEFT JOIN m USING (order_month)
"""

_TOTAL = "nullif(CAST(sum(CAST(revenue AS DECIMAL(18,4))) OVER () AS DOUBLE), 0)"
REVENUE_DISTRIBUTION_SQL = f"""
WITH d AS (SELECT final_price, CAST(ceil(10 * row_number() OVER (ORDER BY final_price DESC, customer_id) / count(*) OVER ()) AS INTEGER) AS tenth
           FROM ({PURCHASERS_SQL}) p WHERE final_price IS NOT NULL),
t AS (SELECT tenth, count(*) AS deals, max(final_price) AS largest, min(final_price) AS smallest, {money_sum_sql('final_price')} AS revenue FROM d GROUP BY tenth)
SELECT *, revenue / {_TOTAL} * 100 AS revenue_share_pct,
  CAST(sum(CAST(revenue AS DECIMAL(18,4))) OVER (ORDER BY tenth) AS DOUBLE) / {_TOTAL} * 100 AS cumulative_share_pct
FROM t
"""

MONTH_END_PIPELINE_HISTORY_SQL = f"""
WITH {_EVENTS},
a AS (SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2024-07-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS as_of),
j AS (SELECT a.as_of, customer_id, max(product_view_at) AS product_view_at, max(add_to_cart_at) AS add_to_cart_at,
        max(checkout_at) AS checkout_at, max(purchase_at) AS purchase_at, max(final_price) AS final_price
      FROM a JOIN e ON e.ingested_at < a.as_of GROUP BY ALL),
s AS (SELECT *, CASE WHEN purchase_at IS NOT NULL THEN 'won' WHEN checkout_at + INTERVAL 96 HOUR <= as_of THEN 'lost'
        WHEN product_view_at IS NOT NULL AND checkout_at IS NULL THEN 'open' ELSE 'new' END AS status FROM j)
SELECT a.as_of, count(customer_id) AS journeys, {count_if_sql("status = 'won'")} AS won, {count_if_sql("status = 'lost'")} AS lost,
  {count_if_sql("status = 'open'")} AS in_progress, {count_if_sql("status = 'new'")} AS new,
  {count_if_sql(VIEW)} AS views, {count_if_sql(CART)} AS carts, {count_if_sql(CHECKOUT)} AS checkouts, {count_if_sql(PURCHASE)} AS purchases,
  {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN final_price END')} AS revenue
FROM a LEFT JOIN s USING (as_of) GROUP BY a.as_of
"""
