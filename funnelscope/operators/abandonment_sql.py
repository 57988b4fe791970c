"""A DuckDB statement of what the report on abandoned checkouts returns, every combination ranked at once."""

from __future__ import annotations

from itertools import combinations

from funnelscope.operators.journey_sql import ALL_TIME_JOURNEYS_SQL, DISTINCT_EVENTS_SQL, half_even_sql

_TRAITS = ("acquisition", "country", "sales_rep", "discount_band", "checkout_hour", "checkout_weekday")
_SETS = ", ".join(f"({', '.join(c)})" for n in (1, 2, 3) for c in combinations(_TRAITS, n))
_KNOWN = " AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in _TRAITS)

ABANDONMENT_DRIVERS_SQL = f"""
WITH o AS (SELECT customer_id, list_price AS lp, discount AS dc FROM ({DISTINCT_EVENTS_SQL}) d
      WHERE customer_id IS NOT NULL AND checkout_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY checkout_at DESC, event_seq DESC) = 1),
c AS (SELECT acquisition, country, sales_rep, CAST(purchase_at IS NULL AS INT) AS lost,
        CAST(hour(checkout_at) AS INT) AS checkout_hour, CAST(isodow(checkout_at) AS INT) AS checkout_weekday,
        CASE WHEN dc IS NULL OR lp IS NULL OR lp <= 0 THEN 'unknown' WHEN dc <= 0 THEN 'none'
             WHEN {half_even_sql('dc / lp * 100', 2)} <= 20 THEN 'up to 20%' ELSE 'above 20%' END AS discount_band
      FROM ({ALL_TIME_JOURNEYS_SQL}) j JOIN o USING (customer_id) WHERE checkout_at IS NOT NULL),
g AS (SELECT {', '.join(_TRAITS)}, count(*) AS checkouts, CAST(sum(lost) AS BIGINT) AS abandoned
      FROM c GROUP BY GROUPING SETS ({_SETS}) HAVING {_KNOWN}),
r AS (SELECT g.*, abandoned * (SELECT count(*) FROM c) - checkouts * (SELECT CAST(sum(lost) AS BIGINT) FROM c) AS beyond FROM g)
SELECT rank() OVER (ORDER BY beyond DESC) AS rank, {', '.join(_TRAITS)}, checkouts, abandoned,
  abandoned - checkouts * (SELECT CAST(sum(lost) AS DOUBLE) FROM c) / (SELECT count(*) FROM c) AS excess
FROM r WHERE beyond > 0 QUALIFY rank() OVER (ORDER BY beyond DESC) <= 100
"""
