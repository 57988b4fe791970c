"""DuckDB statements for rankings, velocity, speed segments and what-if projections."""

from __future__ import annotations

from funnelscope.operators.journey_sql import ALL_TIME_JOURNEYS_SQL, PURCHASERS_SQL, half_even_sql, quantile_sql
from funnelscope.operators.report_sql import (
    FUNNEL_COUNT_COLUMNS_SQL,
    PURCHASE,
    VIEW,
    count_if_sql,
    money_mean_sql,
    money_sum_sql,
    pct_sql,
)

THIRD = "0.3333333333333333"
TWO_THIRDS = "0.6666666666666666"


def list_quantile_sql(values: str, q: str) -> str:
    """Interpolated quantile of a sorted list expression (evaluated several times)."""
    pos = f"((CAST(len({values}) AS DOUBLE) - 1) * CAST({q} AS DOUBLE))"
    return quantile_sql(values, pos)


def sorted_values_sql(x: str, cond: str = "TRUE") -> str:
    return f"list_sort(list({x}) FILTER (WHERE {x} IS NOT NULL AND {cond}))"


REP_PERFORMANCE_SQL = f"""
SELECT sales_rep, revenue, avg_deal, deals, avg_discount,
  CAST(row_number() OVER (ORDER BY revenue DESC, sales_rep ASC) AS INTEGER) AS rank
FROM (SELECT sales_rep,
        {half_even_sql(money_sum_sql('final_price'), 2)} AS revenue,
        {half_even_sql(money_mean_sql('final_price'), 2)} AS avg_deal,
        count(final_price) AS deals,
        {half_even_sql(money_mean_sql('discount'), 2)} AS avg_discount
      FROM ({PURCHASERS_SQL}) p WHERE sales_rep IS NOT NULL GROUP BY sales_rep) r
"""

COUNTRY_PERFORMANCE_SQL = f"""
SELECT country, {half_even_sql(money_sum_sql('final_price'), 2)} AS revenue,
  count(final_price) AS deals, count(DISTINCT customer_id) AS unique_customers
FROM ({PURCHASERS_SQL}) p WHERE country IS NOT NULL GROUP BY country
"""

TOP_COUNTRIES_SQL = f"""
SELECT rank, country, revenue, deals, unique_customers
FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country ASC) AS INTEGER) AS rank, *
      FROM ({COUNTRY_PERFORMANCE_SQL}) c) r
WHERE rank <= 10
"""

CHANNEL_PERFORMANCE_SQL = f"""
SELECT acquisition, views, purchases, revenue,
  CASE WHEN views > 0 THEN {half_even_sql('CAST(purchases AS DOUBLE) / CAST(views AS DOUBLE) * CAST(100 AS DOUBLE)', 2)} END
    AS conversion_pct,
  CASE WHEN purchases > 0 THEN {half_even_sql('revenue / CAST(purchases AS DOUBLE)', 2)} ELSE 0.0 END AS avg_deal,
  CAST(row_number() OVER (ORDER BY revenue DESC, acquisition ASC) AS INTEGER) AS rank
FROM (SELECT acquisition,
        {count_if_sql(VIEW)} AS views,
        {count_if_sql('purchase_at IS NOT NULL')} AS purchases,
        {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN final_price END')} AS revenue
      FROM ({ALL_TIME_JOURNEYS_SQL}) a WHERE acquisition IS NOT NULL GROUP BY acquisition) c
WHERE views > 0 OR purchases > 0
"""

TOP_PERFORMERS_SQL = f"""
WITH rep AS ({REP_PERFORMANCE_SQL}), ch AS ({CHANNEL_PERFORMANCE_SQL}), co AS ({TOP_COUNTRIES_SQL})
SELECT coalesce((SELECT sales_rep FROM rep WHERE rank = 1), 'N/A') AS top_rep,
  (SELECT revenue FROM rep WHERE rank = 1) AS top_rep_revenue,
  coalesce((SELECT acquisition FROM ch WHERE rank = 1), 'N/A') AS top_channel,
  (SELECT conversion_pct FROM ch WHERE rank = 1) AS top_channel_conversion_pct,
  coalesce((SELECT country FROM co WHERE rank = 1), 'N/A') AS top_country,
  (SELECT revenue FROM co WHERE rank = 1) AS top_country_revenue
"""

REP_SCORECARD_SQL = f"""
SELECT sales_rep, journeys, views, checkouts_any, purchases, any_purchases, won, lost, in_progress, new,
  revenue, {list_quantile_sql('h', '0.5')} AS median_funnel_hours, {pct_sql('purchases', 'views')} AS conversion_pct
FROM (SELECT sales_rep, count(*) AS journeys,
        {count_if_sql(VIEW)} AS views,
        {count_if_sql('checkout_at IS NOT NULL')} AS checkouts_any,
        {count_if_sql(PURCHASE)} AS purchases,
        {count_if_sql('purchase_at IS NOT NULL')} AS any_purchases,
        {count_if_sql("deal_status = 'Won'")} AS won,
        {count_if_sql("deal_status = 'Lost'")} AS lost,
        {count_if_sql("deal_status = 'In Progress'")} AS in_progress,
        {count_if_sql("deal_status = 'New'")} AS new,
        {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN final_price END')} AS revenue,
        {sorted_values_sql('total_funnel_hours', 'purchase_at IS NOT NULL')} AS h
      FROM ({ALL_TIME_JOURNEYS_SQL}) a WHERE sales_rep IS NOT NULL GROUP BY sales_rep) r
"""

CHANNEL_COUNTRY_REVENUE_SQL = f"""
SELECT acquisition, country, revenue, deals, customers,
  CASE WHEN channel_revenue <> 0 THEN revenue / channel_revenue * CAST(100 AS DOUBLE) END AS share_of_channel_pct
FROM (SELECT *, CAST(sum(CAST(revenue AS DECIMAL(18,4))) OVER (PARTITION BY acquisition) AS DOUBLE) AS channel_revenue
      FROM (SELECT acquisition, country, {money_sum_sql('final_price')} AS revenue,
              count(final_price) AS deals, count(DISTINCT customer_id) AS customers
            FROM ({PURCHASERS_SQL}) p WHERE acquisition IS NOT NULL GROUP BY acquisition, country) g) w
WHERE country IS NOT NULL
"""

SEGMENT_CUBE_SQL = f"""
SELECT deal_status, country, sales_rep, acquisition, {FUNNEL_COUNT_COLUMNS_SQL},
  {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN final_price END')} AS revenue,
  {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN discount END')} AS total_discount,
  {pct_sql(count_if_sql(PURCHASE), count_if_sql(VIEW))} AS conversion_pct
FROM ({ALL_TIME_JOURNEYS_SQL}) a
GROUP BY CUBE (deal_status, country, sales_rep, acquisition)
HAVING (GROUPING(deal_status) = 1 OR deal_status IS NOT NULL)
   AND (GROUPING(country) = 1 OR country IS NOT NULL)
   AND (GROUPING(sales_rep) = 1 OR sales_rep IS NOT NULL)
   AND (GROUPING(acquisition) = 1 OR acquisition IS NOT NULL)
"""

VELOCITY_MEDIANS_SQL = f"""
SELECT {list_quantile_sql('a', '0.5')} AS view_to_cart_hours, {list_quantile_sql('b', '0.5')} AS cart_to_checkout_hours,
  {list_quantile_sql('c', '0.5')} AS checkout_to_purchase_hours, {list_quantile_sql('d', '0.5')} AS total_funnel_hours
FROM (SELECT {sorted_values_sql('view_to_cart_hours')} AS a, {sorted_values_sql('cart_to_checkout_hours')} AS b,
        {sorted_values_sql('checkout_to_purchase_hours')} AS c, {sorted_values_sql('total_funnel_hours')} AS d
      FROM ({PURCHASERS_SQL}) p) l
"""

VELOCITY_LONG_SQL = f"""
SELECT p.customer_id, s.stage, s.hours
FROM ({PURCHASERS_SQL}) p,
LATERAL (VALUES ('View→Cart', p.view_to_cart_hours), ('Cart→Checkout', p.cart_to_checkout_hours),
                ('Checkout→Purchase', p.checkout_to_purchase_hours)) s(stage, hours)
"""

VELOCITY_TRIM_SQL = f"""
WITH l AS (SELECT * FROM ({VELOCITY_LONG_SQL}) v WHERE hours IS NOT NULL),
b AS (SELECT {list_quantile_sql('s', '0.05')} AS lo, {list_quantile_sql('s', '0.95')} AS hi
      FROM (SELECT list_sort(list(hours)) AS s FROM l) x)
SELECT l.customer_id, l.stage, l.hours FROM l CROSS JOIN b WHERE l.hours BETWEEN b.lo AND b.hi
"""

VELOCITY_BOX_STATS_SQL = f"""
WITH t AS ({VELOCITY_TRIM_SQL}),
q AS (SELECT stage, n, {list_quantile_sql('s', '0.25')} AS q1, {list_quantile_sql('s', '0.5')} AS median,
             {list_quantile_sql('s', '0.75')} AS q3
      FROM (SELECT stage, count(*) AS n, list_sort(list(hours)) AS s FROM t GROUP BY stage) g),
f AS (SELECT *, q3 - q1 AS iqr, q1 - CAST(1.5 AS DOUBLE) * (q3 - q1) AS lf, q3 + CAST(1.5 AS DOUBLE) * (q3 - q1) AS hf FROM q)
SELECT f.stage, f.n, f.q1, f.median, f.q3,
  min(t.hours) FILTER (WHERE t.hours >= f.lf) AS lower_whisker,
  max(t.hours) FILTER (WHERE t.hours <= f.hf) AS upper_whisker,
  count(*) FILTER (WHERE t.hours < f.lf OR t.hours > f.hf) AS outliers
FROM t JOIN f ON t.stage = f.stage
GROUP BY f.stage, f.n, f.q1, f.median, f.q3, f.iqr
"""


def _speed_segments_sql(by: str | None) -> str:
    key = f"{by}, " if by else ""
    join = f"p.{by} = e.{by}" if by else "TRUE"
    where = f"WHERE {by} IS NOT NULL" if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
SELECT p.*,
  CASE WHEN p.total_funnel_hours <= e.e1 THEN 'Fast Buyers'
       WHEN p.total_funnel_hours <= e.e2 THEN 'Medium Buyers' ELSE 'Slow Buyers' END AS speed_segment,
  CAST(CASE WHEN p.total_funnel_hours <= e.e1 THEN 1 WHEN p.total_funnel_hours <= e.e2 THEN 2 ELSE 3 END AS INTEGER)
    AS segment_order
FROM (SELECT * FROM ({PURCHASERS_SQL}) x {where}) p
JOIN (SELECT {key}n_all, {list_quantile_sql('s', THIRD)} AS e1, {list_quantile_sql('s', TWO_THIRDS)} AS e2
      FROM (SELECT {key}count(*) AS n_all, {sorted_values_sql('total_funnel_hours')} AS s
            FROM ({PURCHASERS_SQL}) y {where} {group}) g
      WHERE n_all > 10) e ON {join}
WHERE p.total_funnel_hours IS NOT NULL
"""


def _speed_summary_sql(by: str | None) -> str:
    key = f"{by}, " if by else ""
    return f"""
SELECT {key}speed_segment, segment_order,
  {half_even_sql(money_mean_sql('final_price'), 2)} AS avg_deal_value,
  {half_even_sql(money_sum_sql('final_price'), 2)} AS revenue,
  count(final_price) AS purchases,
  {half_even_sql(list_quantile_sql(sorted_values_sql('total_funnel_hours'), '0.5'), 2)} AS median_hours,
  {half_even_sql(money_mean_sql('discount_rate'), 2)} AS avg_discount_pct
FROM ({_speed_segments_sql(by)}) s GROUP BY {key}speed_segment, segment_order
"""


SPEED_SEGMENTS_SQL = f"""
SELECT customer_id, total_funnel_hours, speed_segment, segment_order FROM ({_speed_segments_sql(None)}) s
"""
SPEED_SUMMARY_SQL = _speed_summary_sql(None)
SPEED_SEGMENTS_BY_CHANNEL_SQL = _speed_summary_sql("acquisition")

SPEED_INSIGHT_SQL = f"""
SELECT fast AS fast_avg_deal, slow AS slow_avg_deal,
  CASE WHEN fast IS NULL OR slow IS NULL THEN NULL
       WHEN fast > slow * CAST(1.1 AS DOUBLE) THEN 'fast'
       WHEN slow > fast * CAST(1.1 AS DOUBLE) THEN 'slow' ELSE 'neutral' END AS verdict
FROM (SELECT max(avg_deal_value) FILTER (WHERE speed_segment = 'Fast Buyers') AS fast,
             max(avg_deal_value) FILTER (WHERE speed_segment = 'Slow Buyers') AS slow
      FROM ({SPEED_SUMMARY_SQL}) s) x
"""

VALID_SCENARIOS_SQL = """
SELECT scenario_id, CAST(conv_improve AS BIGINT) AS conv, CAST(disc_reduce AS BIGINT) AS disc,
  CAST(vel_improve AS BIGINT) AS vel
FROM scenarios
WHERE conv_improve BETWEEN 0 AND 50 AND disc_reduce BETWEEN 0 AND 50 AND vel_improve BETWEEN 0 AND 50
"""


def scenario_inputs_sql(journeys_sql: str, by: str | None = None) -> str:
    key = f"{by}, " if by else ""
    where = f"WHERE {by} IS NOT NULL" if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
SELECT {key}{count_if_sql('checkout_at IS NOT NULL')} AS C, {count_if_sql(PURCHASE)} AS S,
  {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN final_price END')} AS R,
  {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN discount END')} AS D
FROM ({journeys_sql}) j {where} {group}
"""


def projection_sql(inputs_sql: str, join_on: str | None = None) -> str:
    """Valid scenarios applied to rows of C, S, R, D: all pairs, or those equal in ``join_on``."""
    pairing = f"JOIN ({VALID_SCENARIOS_SQL}) s ON s.{join_on} = i.{join_on}" if join_on else (
        f"CROSS JOIN ({VALID_SCENARIOS_SQL}) s"
    )
    inputs_cols = f"i.* EXCLUDE ({join_on})" if join_on else "i.*"
    return f"""
SELECT *, projected_revenue - R AS conversion_impact,
  projected_revenue - R + discount_impact + velocity_impact AS total_gain,
  CASE WHEN R > 0 THEN (projected_revenue - R + discount_impact + velocity_impact) / R * CAST(100 AS DOUBLE) END AS gain_pct
FROM (SELECT *, least(current_rate + CAST(conv AS DOUBLE), CAST(100 AS DOUBLE)) AS improved_rate,
        new_purchases - S AS extra_purchases,
        CAST(new_purchases AS DOUBLE) * (CASE WHEN S > 0 THEN R / CAST(S AS DOUBLE) ELSE 0.0 END) AS projected_revenue,
        D * CAST(disc AS DOUBLE) / CAST(100 AS DOUBLE) AS discount_impact,
        R * CAST(vel AS DOUBLE) / CAST(100 AS DOUBLE) * CAST(0.5 AS DOUBLE) AS velocity_impact
      FROM (SELECT {inputs_cols}, s.*, {pct_sql('i.S', 'i.C')} AS current_rate,
              least(i.C, i.S + CAST(floor(i.C * s.conv / 100) AS BIGINT)) AS new_purchases
            FROM ({inputs_sql}) i {pairing}) a) b
"""


SCENARIO_PROJECTION_SQL = f"""
SELECT scenario_id, current_rate, improved_rate, new_purchases, extra_purchases, projected_revenue,
  conversion_impact, discount_impact, velocity_impact, total_gain, gain_pct
FROM ({projection_sql(scenario_inputs_sql(ALL_TIME_JOURNEYS_SQL))}) p
"""

SCENARIO_BREAKDOWN_SQL = f"""
SELECT p.scenario_id, c.category, c.impact
FROM ({SCENARIO_PROJECTION_SQL}) p,
LATERAL (VALUES ('Conversion', p.conversion_impact), ('Discount', p.discount_impact), ('Velocity', p.velocity_impact))
  c(category, impact)
"""

SCENARIO_BY_CHANNEL_SQL = f"""
SELECT acquisition, scenario_id, current_rate, new_purchases, conversion_impact, discount_impact, velocity_impact,
  total_gain, gain_pct
FROM ({projection_sql(scenario_inputs_sql(ALL_TIME_JOURNEYS_SQL, 'acquisition'))}) p
"""

REP_REVENUE_SCALED_SQL = f"""
SELECT sales_rep, revenue,
  CASE WHEN max(revenue) OVER () <> min(revenue) OVER ()
       THEN (revenue - min(revenue) OVER ()) / (max(revenue) OVER () - min(revenue) OVER ()) END AS scaled
FROM ({REP_PERFORMANCE_SQL}) r
"""


def _money_text_sql(x: str, decimals: int) -> str:
    shown = f"round_even(abs({x}), 0)" if decimals == 0 else f"abs({x})"
    fmt = "{:,.0f}" if decimals == 0 else "{:,.2f}"
    return f"coalesce(CASE WHEN {x} < 0 THEN '-$' ELSE '$' END || format('{fmt}', {shown}), '')"


FORMAT_REP_REPORT_SQL = f"""
SELECT sales_rep, rank, {_money_text_sql('revenue', 0)} AS revenue_text, {_money_text_sql('avg_deal', 0)} AS avg_deal_text,
  coalesce(format('{{:,}}', deals), '') AS deals_text, {_money_text_sql('avg_discount', 2)} AS avg_discount_text
FROM ({REP_PERFORMANCE_SQL}) r
"""

REP_CHANNEL_MATRIX_SQL = f"""
SELECT sales_rep, acquisition, journeys, views, purchases, any_purchases, revenue,
  {pct_sql('purchases', 'views')} AS conversion_pct,
  CAST(row_number() OVER (PARTITION BY sales_rep ORDER BY revenue DESC, acquisition ASC) AS INTEGER) AS channel_rank
FROM (SELECT sales_rep, acquisition, count(*) AS journeys,
        {count_if_sql(VIEW)} AS views,
        {count_if_sql(PURCHASE)} AS purchases,
        {count_if_sql('purchase_at IS NOT NULL')} AS any_purchases,
        {money_sum_sql('CASE WHEN purchase_at IS NOT NULL THEN final_price END')} AS revenue
      FROM ({ALL_TIME_JOURNEYS_SQL}) a
      WHERE sales_rep IS NOT NULL AND acquisition IS NOT NULL
      GROUP BY sales_rep, acquisition) g
"""
