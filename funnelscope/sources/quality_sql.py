"""DuckDB statement for the event quality audit."""

from __future__ import annotations

from funnelscope.operators.journey_sql import time_rule_sql
from funnelscope.sources.events import EVENT_COLUMNS, TIME_COLUMNS

_AUDITED = [c for c in EVENT_COLUMNS if c != "event_seq"]
_STAGES = ("product_view_at", "add_to_cart_at", "checkout_at", "purchase_at")

_CHECKS = (
    [("unparseable", c, f"{c} IS NOT NULL AND ({time_rule_sql(c)}) IS NULL") for c in TIME_COLUMNS]
    + [("missing", c, f"{c} IS NULL") for c in _AUDITED]
    + [("no_customer", "customer_id",
        "customer_id IS NULL AND (" + " OR ".join(f"({time_rule_sql(c)}) IS NOT NULL" for c in _STAGES) + ")")]
)

_COUNTS = ",\n  ".join(f"count(*) FILTER (WHERE {cond}) AS c{i}" for i, (_, _, cond) in enumerate(_CHECKS))
_VALUES = ",\n  ".join(f"('{k}', '{c}', c{i})" for i, (k, c, _) in enumerate(_CHECKS))

EVENT_QUALITY_AUDIT_SQL = f"""
WITH d AS (SELECT * FROM funnel_events QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY ingested_at) = 1),
c AS (SELECT {_COUNTS},
        (SELECT count(*) FROM funnel_events) - count(*) AS redelivered
      FROM d)
SELECT v."check", v.column_name, CAST(v.rows AS BIGINT) AS rows
FROM c, LATERAL (VALUES {_VALUES}, ('redelivered', '*', c.redelivered)) v("check", column_name, rows)
"""
