"""DuckDB statement for the executive summary."""

from __future__ import annotations

from funnelscope.operators.journey_sql import PURCHASERS_SQL
from funnelscope.operators.report_sql import FUNNEL_BOTTLENECK_SQL, FUNNEL_COUNTS_SQL, REVENUE_OVERVIEW_SQL, pct_sql
from funnelscope.operators.segment_sql import TOP_PERFORMERS_SQL, list_quantile_sql, sorted_values_sql

EXECUTIVE_SUMMARY_SQL = f"""
SELECT {pct_sql('f.purchases', 'f.views')} AS conversion_pct, f.purchases, f.views AS visitors,
  b.step AS bottleneck_step, b.conversion_pct AS bottleneck_pct, r.revenue,
  t.top_rep, t.top_rep_revenue, t.top_channel, t.top_channel_conversion_pct, t.top_country,
  r.discount_rate_pct, r.total_discount, r.avg_deal,
  coalesce({list_quantile_sql('s.h', '0.5')}, 0.0) AS median_funnel_hours, s.high_discount_deals
FROM ({FUNNEL_COUNTS_SQL}) f
CROSS JOIN ({FUNNEL_BOTTLENECK_SQL}) b
CROSS JOIN ({REVENUE_OVERVIEW_SQL}) r
CROSS JOIN ({TOP_PERFORMERS_SQL}) t
CROSS JOIN (SELECT {sorted_values_sql('total_funnel_hours')} AS h,
              count(*) FILTER (WHERE high_discount_flag = 1) AS high_discount_deals
            FROM ({PURCHASERS_SQL}) p) s
"""
