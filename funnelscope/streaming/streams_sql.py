"""DuckDB statements for the final results of the streaming jobs (whole table at once)."""

from __future__ import annotations

from funnelscope.operators.filters_sql import STATUS_COUNTS_SQL
from funnelscope.operators.journey_sql import CUSTOMER_JOURNEY_REPORT_SQL, DISTINCT_EVENTS_SQL, TYPED_EVENTS_SQL

_STAGES = (("view", "product_view_at"), ("cart", "add_to_cart_at"), ("checkout", "checkout_at"), ("purchase", "purchase_at"))

STREAM_DEDUP_EVENTS_SQL = "SELECT DISTINCT event_seq, customer_id, event_type, ingested_at FROM funnel_events"

STREAM_JOURNEY_STATE_SQL = CUSTOMER_JOURNEY_REPORT_SQL

STREAM_STATUS_COUNTS_SQL = STATUS_COUNTS_SQL

_STAGE_ROWS = " UNION ALL ".join(
    f"SELECT event_seq, customer_id, '{s}' AS stage, {c} AS stage_at FROM d WHERE {c} IS NOT NULL" for s, c in _STAGES
)

STREAM_HOURLY_STAGE_COUNTS_SQL = f"""
WITH d AS ({DISTINCT_EVENTS_SQL}), s AS ({_STAGE_ROWS})
SELECT date_trunc('hour', stage_at) AS window_start, stage, count(*) AS events, count(DISTINCT customer_id) AS customers
FROM s GROUP BY 1, 2
"""

STREAM_LATE_ARRIVALS_SQL = f"""
WITH d AS ({DISTINCT_EVENTS_SQL}),
x AS (SELECT CAST(ingested_at AS DATE) AS ingest_date,
        epoch_us(ingested_at) - epoch_us(greatest(product_view_at, add_to_cart_at, checkout_at, purchase_at)) AS delay
      FROM d WHERE greatest(product_view_at, add_to_cart_at, checkout_at, purchase_at) IS NOT NULL)
SELECT ingest_date, count(*) AS events, count(*) FILTER (WHERE delay > 86400000000) AS late_events,
  CAST(max(delay) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS max_delay_hours
FROM x GROUP BY ingest_date
"""

_FIRST_ROWS = " UNION ALL ".join(
    f"SELECT '{s}' AS stage, customer_id, ingested_at FROM t WHERE {c} IS NOT NULL AND customer_id IS NOT NULL"
    for s, c in _STAGES
)
_RUNNING = ",\n  ".join(
    f"(SELECT count(*) FROM firsts f WHERE f.stage = '{s}' AND f.first_day <= d.ingest_date) AS {n}"
    for (s, _), n in zip(_STAGES, ("viewers", "carters", "checkouters", "purchasers"))
)

STREAM_RUNNING_FUNNEL_SQL = f"""
WITH t AS ({TYPED_EVENTS_SQL}),
days AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS ingest_date FROM t),
firsts AS (SELECT stage, customer_id, min(CAST(ingested_at AS DATE)) AS first_day FROM ({_FIRST_ROWS}) u
           GROUP BY stage, customer_id)
SELECT d.ingest_date,
  {_RUNNING}
FROM days d
"""

CART_ALERT_STREAM_SQL = f"""
WITH e AS MATERIALIZED (
  SELECT d.*, i.ingested_at AS arrival FROM ({DISTINCT_EVENTS_SQL}) d
  JOIN (SELECT event_seq, min(ingested_at) AS ingested_at FROM funnel_events GROUP BY event_seq) i USING (event_seq) WHERE customer_id IS NOT NULL),
c AS (SELECT event_seq, customer_id, add_to_cart_at, greatest(add_to_cart_at + INTERVAL 24 HOUR, arrival) AS due_at FROM e WHERE add_to_cart_at IS NOT NULL),
f AS (SELECT customer_id, checkout_at AS at, arrival FROM e WHERE checkout_at IS NOT NULL
      UNION ALL SELECT customer_id, purchase_at, arrival FROM e WHERE purchase_at IS NOT NULL)
SELECT * FROM c WHERE due_at <= (SELECT max(ingested_at) FROM funnel_events) AND NOT EXISTS (
  SELECT 1 FROM f WHERE f.customer_id = c.customer_id AND f.arrival <= c.due_at
    AND f.at BETWEEN c.add_to_cart_at AND c.add_to_cart_at + INTERVAL 24 HOUR)
"""
