"""DuckDB statements that state what the journey operators return.

They read the raw tables registered as views under their own names and serve
as an independent check of the Spark code in tests. Quantiles are written
out by hand with the same linear interpolation the Spark code uses
(position q x (n-1)), so both sides agree to the last bit.
"""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMP '2024-07-01 00:00:00'"

_TRIM = "trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
_TIME_RULE = (
    "CASE WHEN regexp_full_match(" + _TRIM + r", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')"
    " THEN TRY_CAST(" + _TRIM + " AS TIMESTAMP) END"
)


def time_rule_sql(column: str) -> str:
    """The strict time rule applied to one text column."""
    return _TIME_RULE.format(c=column)


def quantile_sql(values: str, pos: str) -> str:
    """Linear-interpolation order statistic of sorted list ``values`` at 0-based ``pos``."""
    lo = f"{values}[CAST(floor({pos}) AS BIGINT) + 1]"
    hi = f"{values}[CAST(ceil({pos}) AS BIGINT) + 1]"
    return (
        f"CASE WHEN len({values}) = 0 THEN NULL "
        f"WHEN floor({pos}) = ceil({pos}) OR {lo} = {hi} THEN {lo} "
        f"ELSE (ceil({pos}) - {pos}) * {lo} + ({pos} - floor({pos})) * {hi} END"
    )


def position_sql(values: str, q: str) -> str:
    return f"(CAST(len({values}) AS DOUBLE) - 1) * CAST({q} AS DOUBLE)"


# Typed events: the seven time texts parsed by the strict time rule, copies kept.
TYPED_EVENTS_SQL = f"""
SELECT event_seq, CAST(customer_id AS BIGINT) AS customer_id, event_type,
  {time_rule_sql('product_view_at')} AS product_view_at,
  {time_rule_sql('add_to_cart_at')} AS add_to_cart_at,
  {time_rule_sql('checkout_at')} AS checkout_at,
  {time_rule_sql('purchase_at')} AS purchase_at,
  {time_rule_sql('order_date')} AS order_date,
  {time_rule_sql('expected_delivery_date')} AS expected_delivery_date,
  sales_rep,
  {time_rule_sql('signup_date')} AS signup_date,
  acquisition, country,
  CAST(list_price AS DOUBLE) AS list_price,
  CAST(discount AS DOUBLE) AS discount,
  CAST(final_price AS DOUBLE) AS final_price,
  CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM funnel_events
"""

# One row per event number.
DISTINCT_EVENTS_SQL = f"""
SELECT * FROM ({TYPED_EVENTS_SQL}) t
QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY ingested_at) = 1
"""

# One journey per customer: latest times and prices, first known attributes.
CUSTOMER_JOURNEY_SQL = f"""
SELECT customer_id,
  max(product_view_at) AS product_view_at,
  max(add_to_cart_at) AS add_to_cart_at,
  max(checkout_at) AS checkout_at,
  max(purchase_at) AS purchase_at,
  max(order_date) AS order_date,
  max(expected_delivery_date) AS expected_delivery_date,
  arg_min(signup_date, event_seq) FILTER (WHERE signup_date IS NOT NULL) AS signup_date,
  arg_min(sales_rep, event_seq) FILTER (WHERE sales_rep IS NOT NULL) AS sales_rep,
  arg_min(acquisition, event_seq) FILTER (WHERE acquisition IS NOT NULL) AS acquisition,
  arg_min(country, event_seq) FILTER (WHERE country IS NOT NULL) AS country,
  max(list_price) AS list_price,
  max(discount) AS discount,
  max(final_price) AS final_price
FROM ({TYPED_EVENTS_SQL}) e
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

BACKFILLED_ORDER_DATE_SQL = f"""
SELECT customer_id,
  coalesce(order_date, purchase_at, greatest(checkout_at, add_to_cart_at, product_view_at)) AS order_date
FROM ({CUSTOMER_JOURNEY_SQL}) j
"""

_HOURS = "(CAST(epoch_us({b}) - epoch_us({a}) AS DOUBLE) / CAST(3600000000 AS DOUBLE))"
_DAYS = "CAST(floor(CAST(epoch_us({b}) - epoch_us({a}) AS DOUBLE) / CAST(86400000000 AS DOUBLE)) AS BIGINT)"


def hours_sql(a: str, b: str) -> str:
    return _HOURS.format(a=a, b=b)


def days_sql(a: str, b: str) -> str:
    return _DAYS.format(a=a, b=b)


def half_even_sql(x: str, digits: int) -> str:
    scale = f"CAST({10 ** digits} AS DOUBLE)"
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


# Journeys with backfilled order date and masked prices (the base of all reports).
_BASE_JOURNEYS_SQL = f"""
SELECT customer_id, product_view_at, add_to_cart_at, checkout_at, purchase_at,
  coalesce(order_date, purchase_at, greatest(checkout_at, add_to_cart_at, product_view_at)) AS order_date,
  expected_delivery_date, signup_date, sales_rep, acquisition, country,
  CASE WHEN purchase_at IS NOT NULL THEN list_price END AS list_price,
  CASE WHEN purchase_at IS NOT NULL THEN discount END AS discount,
  CASE WHEN purchase_at IS NOT NULL THEN final_price END AS final_price
FROM ({CUSTOMER_JOURNEY_SQL}) j
"""

# The 0.9 quantile of positive masked discounts over all journeys, 0 if none.
DISCOUNT_THRESHOLD_SQL = f"""
SELECT coalesce({quantile_sql('s', 'pos')}, 0.0) AS discount_threshold
FROM (SELECT s, {position_sql('s', '0.9')} AS pos
      FROM (SELECT list_sort(coalesce(list(discount) FILTER (WHERE discount > 0), [])) AS s
            FROM ({_BASE_JOURNEYS_SQL}) b) l) p
"""

# The prepared journey table with as_of 2024-07-01 00:00:00.
PREPARED_JOURNEYS_SQL = f"""
SELECT b.customer_id, b.product_view_at, b.add_to_cart_at, b.checkout_at, b.purchase_at, b.order_date,
  b.expected_delivery_date, b.signup_date, b.sales_rep, b.acquisition, b.country,
  b.list_price, b.discount, b.final_price,
  CASE WHEN b.purchase_at IS NOT NULL THEN 'Won'
       WHEN b.checkout_at IS NOT NULL AND epoch_us({AS_OF_SQL}) - epoch_us(b.checkout_at) >= 345600000000 THEN 'Lost'
       WHEN b.product_view_at IS NOT NULL AND b.checkout_at IS NULL THEN 'In Progress'
       ELSE 'New' END AS deal_status,
  {hours_sql('b.product_view_at', 'b.add_to_cart_at')} AS view_to_cart_hours,
  {hours_sql('b.add_to_cart_at', 'b.checkout_at')} AS cart_to_checkout_hours,
  {hours_sql('b.checkout_at', 'b.purchase_at')} AS checkout_to_purchase_hours,
  {hours_sql('b.product_view_at', 'b.purchase_at')} AS total_funnel_hours,
  b.list_price AS expected_price,
  b.list_price - b.final_price AS revenue_loss,
  CASE WHEN b.list_price > 0
       THEN {half_even_sql('b.discount / b.list_price * CAST(100 AS DOUBLE)', 2)}
       ELSE 0.0 END AS discount_rate,
  CAST(CASE WHEN b.discount > t.discount_threshold THEN 1 ELSE 0 END AS BIGINT) AS high_discount_flag,
  b.list_price * CAST(1.05 AS DOUBLE) AS optimized_price,
  CASE WHEN b.list_price * CAST(1.05 AS DOUBLE) - b.final_price < 0 THEN 0.0
       ELSE b.list_price * CAST(1.05 AS DOUBLE) - b.final_price END AS recovered_revenue,
  {days_sql('b.order_date', 'b.expected_delivery_date')} AS days_to_delivery,
  {days_sql('b.signup_date', 'b.order_date')} AS customer_age_days,
  strftime(CAST(b.order_date AS DATE), '%Y-%m') AS order_month,
  CAST(year(b.order_date) AS VARCHAR) || 'Q' || CAST(quarter(b.order_date) AS VARCHAR) AS order_quarter,
  strftime(date_trunc('week', CAST(b.order_date AS DATE)), '%Y-%m-%d') || '/' ||
    strftime(date_trunc('week', CAST(b.order_date AS DATE)) + INTERVAL 6 DAY, '%Y-%m-%d') AS order_week,
  t.discount_threshold
FROM ({_BASE_JOURNEYS_SQL}) b CROSS JOIN ({DISCOUNT_THRESHOLD_SQL}) t
"""

# The all-time view: prepared journeys with a backfilled order date.
ALL_TIME_JOURNEYS_SQL = f"SELECT * FROM ({PREPARED_JOURNEYS_SQL}) pj WHERE order_date IS NOT NULL"

# Purchasers of the all-time view (any purchase).
PURCHASERS_SQL = f"SELECT * FROM ({ALL_TIME_JOURNEYS_SQL}) a WHERE purchase_at IS NOT NULL"

_JOURNEY_SELECT = (
    "customer_id, product_view_at, add_to_cart_at, checkout_at, purchase_at, order_date, "
    "expected_delivery_date, signup_date, sales_rep, acquisition, country, list_price, discount, final_price"
)
_PREPARED_SELECT = (
    _JOURNEY_SELECT + ", deal_status, view_to_cart_hours, cart_to_checkout_hours, checkout_to_purchase_hours, "
    "total_funnel_hours, expected_price, revenue_loss, discount_rate, high_discount_flag, optimized_price, "
    "recovered_revenue, days_to_delivery, customer_age_days, order_month, order_quarter, order_week"
)

TYPED_FUNNEL_EVENTS_SQL = f"""
SELECT event_seq, customer_id, event_type, product_view_at, add_to_cart_at, checkout_at, purchase_at,
  order_date, expected_delivery_date, sales_rep, signup_date, acquisition, country,
  list_price, discount, final_price, ingested_at
FROM ({DISTINCT_EVENTS_SQL}) d
"""

CUSTOMER_JOURNEY_REPORT_SQL = f"SELECT {_JOURNEY_SELECT} FROM ({CUSTOMER_JOURNEY_SQL}) j"

PREPARE_JOURNEYS_SQL = f"SELECT {_PREPARED_SELECT} FROM ({PREPARED_JOURNEYS_SQL}) p"

ORDER_DATE_BACKFILL_SQL = BACKFILLED_ORDER_DATE_SQL

DEAL_STATUS_SQL = f"SELECT customer_id, deal_status FROM ({PREPARED_JOURNEYS_SQL}) p"

STAGE_DURATIONS_SQL = f"""
SELECT customer_id, view_to_cart_hours, cart_to_checkout_hours, checkout_to_purchase_hours, total_funnel_hours
FROM ({PREPARED_JOURNEYS_SQL}) p
"""

JOURNEY_PRICING_SQL = f"""
SELECT customer_id, list_price, discount, final_price, expected_price, revenue_loss, discount_rate,
  optimized_price, recovered_revenue
FROM ({PREPARED_JOURNEYS_SQL}) p
"""

HIGH_DISCOUNT_FLAG_SQL = f"""
SELECT customer_id, high_discount_flag, discount_threshold FROM ({PREPARED_JOURNEYS_SQL}) p
"""

DAY_GAPS_SQL = f"SELECT customer_id, days_to_delivery, customer_age_days FROM ({PREPARED_JOURNEYS_SQL}) p"

ORDER_PERIODS_SQL = f"""
SELECT customer_id, order_month, order_quarter, order_week FROM ({PREPARED_JOURNEYS_SQL}) p
"""

SURROGATE_IDS_SQL = f"""
SELECT customer_id,
  'ORD_' || lpad(CAST(p AS VARCHAR), CAST(greatest(6, length(CAST(p AS VARCHAR))) AS INTEGER), '0') AS order_id,
  'EVT_' || lpad(CAST(p AS VARCHAR), CAST(greatest(6, length(CAST(p AS VARCHAR))) AS INTEGER), '0') AS event_id
FROM (SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS p FROM ({CUSTOMER_JOURNEY_SQL}) j) s
"""

_FIRST = ("signup_date", "sales_rep", "acquisition", "country")
_GREATEST = ("product_view_at", "add_to_cart_at", "checkout_at", "purchase_at", "order_date", "expected_delivery_date", "list_price", "discount", "final_price")
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _GREATEST + _FIRST)

JOURNEY_CHANGE_FEED_SQL = f"""
WITH e AS MATERIALIZED (
  SELECT d.*, i.day FROM ({DISTINCT_EVENTS_SQL}) d
  JOIN (SELECT event_seq, min(CAST(ingested_at AS DATE)) AS day FROM funnel_events GROUP BY event_seq) i USING (event_seq) WHERE customer_id IS NOT NULL),
j AS (SELECT d.day, d.customer_id, {', '.join(f'max({c}) AS {c}' for c in _GREATEST)},
        {', '.join(f'arg_min({c}, event_seq) FILTER (WHERE {c} IS NOT NULL) AS {c}' for c in _FIRST)}
      FROM (SELECT DISTINCT day, customer_id FROM e) d JOIN e ON e.customer_id = d.customer_id AND e.day <= d.day GROUP BY d.day, d.customer_id)
SELECT day AS ingest_date, customer_id, CASE WHEN lag(day) OVER w IS NULL THEN 'new' ELSE 'changed' END AS change,
  product_view_at, add_to_cart_at, checkout_at, purchase_at, order_date, expected_delivery_date, signup_date,
  sales_rep, acquisition, country, list_price, discount, final_price
FROM j WINDOW w AS (PARTITION BY customer_id ORDER BY day) QUALIFY lag(day) OVER w IS NULL OR {_CHANGED}
"""
