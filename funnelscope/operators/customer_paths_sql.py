"""DuckDB statements of what the reports on customers' paths return, written for clarity and not for size."""

from __future__ import annotations

from funnelscope.operators.journey_sql import AS_OF_SQL, DISTINCT_EVENTS_SQL

_EVENTS = f"e AS MATERIALIZED (SELECT * FROM ({DISTINCT_EVENTS_SQL}) d WHERE customer_id IS NOT NULL)"
_STAGE_TIME = "greatest(product_view_at, add_to_cart_at, checkout_at, purchase_at)"

CUSTOMER_SESSIONS_SQL = f"""
WITH {_EVENTS}, t AS (SELECT *, {_STAGE_TIME} AS moment FROM e),
g AS (SELECT *, coalesce(CAST(moment - lag(moment) OVER w > INTERVAL 24 HOUR AS INT), 1) AS fresh FROM t WHERE moment IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY moment, event_seq)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY customer_id ORDER BY moment, event_seq) AS visit FROM g)
SELECT customer_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS events,
  CASE WHEN count(purchase_at) > 0 THEN 'purchase' WHEN count(checkout_at) > 0 THEN 'checkout'
       WHEN count(add_to_cart_at) > 0 THEN 'cart' ELSE 'view' END AS furthest_stage,
  coalesce(CAST(sum(CAST(final_price AS DECIMAL(18,4))) FILTER (purchase_at IS NOT NULL) AS DOUBLE), 0) AS revenue
FROM s GROUP BY customer_id, visit
"""

TIME_ORDERED_FUNNEL_SQL = f"""
WITH {_EVENTS},
v AS (SELECT DISTINCT customer_id, product_view_at AS t FROM e WHERE t IS NOT NULL),
c AS (SELECT DISTINCT customer_id, add_to_cart_at AS t FROM e WHERE t IS NOT NULL),
k AS (SELECT DISTINCT customer_id, checkout_at AS t FROM e WHERE t IS NOT NULL),
p AS (SELECT DISTINCT customer_id, purchase_at AS t FROM e WHERE t IS NOT NULL),
a AS (SELECT v.customer_id, v.t AS first, c.t AS cart FROM v ASOF LEFT JOIN c ON v.customer_id = c.customer_id AND v.t <= c.t),
b AS (SELECT a.*, k.t AS checkout FROM a ASOF LEFT JOIN k ON a.customer_id = k.customer_id AND a.cart <= k.t),
f AS (SELECT b.*, p.t AS purchase FROM b ASOF LEFT JOIN p ON b.customer_id = p.customer_id AND b.checkout <= p.t),
w AS (SELECT unnest([1, 7, 30]) AS window_days),
r AS (SELECT window_days, unnest([{{'stage': 'Product_View', 'until': first}}, {{'stage': 'Add_to_Cart', 'until': cart}},
        {{'stage': 'Checkout', 'until': checkout}}, {{'stage': 'Purchase', 'until': purchase}}]) AS s, first, customer_id FROM w, f),
n AS (SELECT window_days, s.stage AS stage, count(DISTINCT customer_id) FILTER (s.until - first <= window_days * INTERVAL 24 HOUR) AS customers
      FROM r GROUP BY ALL)
SELECT window_days, stage, customers,
  CAST(customers AS DOUBLE) / nullif(CAST(max(customers) OVER (PARTITION BY window_days) AS DOUBLE), 0) * 100 AS conversion_pct
FROM n
"""

TIME_TO_PURCHASE_CURVE_SQL = f"""
WITH {_EVENTS},
v AS (SELECT customer_id, min(product_view_at) FILTER (product_view_at <= {AS_OF_SQL}) AS first,
        arg_min(acquisition, event_seq) FILTER (acquisition IS NOT NULL) AS acquisition FROM e GROUP BY customer_id),
b AS (SELECT v.customer_id, v.acquisition, v.first, min(e.purchase_at) AS bought FROM v LEFT JOIN e
        ON e.customer_id = v.customer_id AND e.purchase_at BETWEEN v.first AND {AS_OF_SQL}
      WHERE v.first IS NOT NULL AND v.acquisition IS NOT NULL GROUP BY ALL),
t AS (SELECT acquisition, bought, CAST(floor((epoch_us(coalesce(bought, {AS_OF_SQL})) - epoch_us(first)) / 86400000000) AS INT) AS day FROM b),
d AS (SELECT acquisition, day, count(bought) AS purchases, count(*) AS n FROM t GROUP BY ALL),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY acquisition ORDER BY day DESC) AS BIGINT) AS at_risk FROM d)
SELECT acquisition, day, at_risk, purchases,
  100 * (1 - product(1 - CAST(purchases AS DOUBLE) / at_risk) OVER (PARTITION BY acquisition ORDER BY day)) AS purchased_pct
FROM r QUALIFY purchases > 0
"""


def _in_force(column: str) -> str:
    return f"""(SELECT arg_max({column}, (moment, event_seq)) FROM t WHERE t.customer_id = b.customer_id AND t.moment <= b.purchase_at AND {column} IS NOT NULL)"""


PURCHASE_ATTRIBUTES_AS_OF_SQL = f"""
WITH {_EVENTS}, t AS MATERIALIZED (SELECT *, coalesce({_STAGE_TIME}, signup_date) AS moment FROM e)
SELECT event_seq, customer_id, purchase_at, final_price, {_in_force("sales_rep")} AS sales_rep, {_in_force("acquisition")} AS acquisition, {_in_force("country")} AS country
FROM t b WHERE purchase_at IS NOT NULL
"""
