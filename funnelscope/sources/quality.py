"""Validation report of raw funnel events.

One pass: copies are folded per event number (one shuffle on the event
number), and every check is a conditional count in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import parse_time_text
from funnelscope.sources.events import EVENT_COLUMNS, TIME_COLUMNS, require_columns

STAGE_TIME_COLUMNS = ("product_view_at", "add_to_cart_at", "checkout_at", "purchase_at")
AUDITED_COLUMNS = tuple(c for c in EVENT_COLUMNS if c != "event_seq")


def event_quality_audit(raw: DataFrame) -> DataFrame:
    """Counts per (check, column): unparseable times, missing values, copies, events without customer."""
    require_columns(raw, EVENT_COLUMNS + ("ingested_at",), "funnel_events")
    folded = raw.groupBy("event_seq").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in AUDITED_COLUMNS],
    )
    checks = []
    for c in TIME_COLUMNS:
        checks.append(("unparseable", c, F.col(c).isNotNull() & parse_time_text(c).isNull()))
    for c in AUDITED_COLUMNS:
        checks.append(("missing", c, F.col(c).isNull()))
    any_stage = F.lit(False)
    for c in STAGE_TIME_COLUMNS:
        any_stage = any_stage | parse_time_text(c).isNotNull()
    checks.append(("no_customer", "customer_id", F.col("customer_id").isNull() & any_stage))
    counts = folded.agg(
        *[F.count_if(cond).cast("bigint").alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)],
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
    )
    rows = [F.struct(F.lit(k).alias("check"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("rows"))
            for i, (k, c, _) in enumerate(checks)]
    rows.append(F.struct(F.lit("redelivered").alias("check"), F.lit("*").alias("column_name"),
                         F.coalesce(F.col("redelivered"), F.lit(0).cast("bigint")).alias("rows")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.check", "r.column_name", "r.rows")
