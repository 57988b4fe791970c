"""Saved dashboard requests: apply each request's filters to the journeys in one pass.

Every request carries a date preset (or a custom range) and up to four
segment selections. The journeys are first aggregated by day and segment, so
finely that every request takes each such cell whole or not at all. Only these
cells, whose number depends on days and segments and not on customers, are then
compared with the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import MONEY_SUM_TYPE, count_where, micros_between, pct
from funnelscope.operators.filters import ALL, CUSTOM, SEGMENT_COLUMNS, date_bounds, preset_window_start
from funnelscope.operators.funnel import any_checkout, any_purchase, purchased, viewed
from funnelscope.operators.scenario import apply_scenario, valid_scenarios


def request_windows(requests: DataFrame, journeys: DataFrame) -> DataFrame:
    """Each request with the inclusive order-date window it selects.

    Presets end at the latest order date of all journeys; a custom range runs
    from its start date 00:00 to its end date 00:00, or is All Time when a
    bound is missing. An unknown preset selects nothing.
    """
    bounds = date_bounds(journeys).select("min_date", "max_date")
    mn, mx = F.col("min_date"), F.col("max_date")
    has_range = F.col("custom_start").isNotNull() & F.col("custom_end").isNotNull()
    preset = F.col("date_preset")
    custom = preset == F.lit(CUSTOM)
    start = (
        F.when(custom & has_range, F.col("custom_start").cast("timestamp_ntz"))
        .when(custom, mn)
        .otherwise(preset_window_start(preset, mx, mn))
    )
    end = F.when(custom & has_range, F.col("custom_end").cast("timestamp_ntz")).when(start.isNotNull(), mx)
    return (
        requests.crossJoin(F.broadcast(bounds))
        .select(
            "request_id",
            *[F.col(c).alias(f"req_{c}") for c in SEGMENT_COLUMNS],
            start.alias("req_start"),
            end.alias("req_end"),
            *([F.col("scenario_id")] if "scenario_id" in requests.columns else []),
        )
    )


def _selected(column: str) -> Column:
    want = F.col(f"req_{column}")
    return want.isNull() | (want == F.lit(ALL)) | (F.col(column) == want)


def selects() -> Column:
    """Whether a request's date range and segments take in a row."""
    selected = F.col("order_date").between(F.col("req_start"), F.col("req_end"))
    for c in SEGMENT_COLUMNS:
        selected = selected & _selected(c)
    return selected


def day_part_columns(journeys: DataFrame) -> list[Column]:
    """Columns that divide journeys so finely by time that all in one part lie on the same side of every bound.

    Request windows begin and end at midnight, or whole days before the latest
    order date, and so at its time of day. A day is therefore divided at these
    two times.
    """
    order = F.col("order_date")
    latest = date_bounds(journeys).select("max_date").scalar()
    midnight = lambda time: F.to_date(time).cast("timestamp_ntz")
    since_midnight = lambda time: micros_between(midnight(time), time)
    return [F.to_date(order).alias("day"), (order == midnight(order)).alias("at_midnight"), (since_midnight(order) >= since_midnight(latest)).alias("late")]


def journey_cells(journeys: DataFrame) -> DataFrame:
    """Counts and sums per day and segment, with an ``order_date`` that stands for all of a cell."""
    money = lambda column: F.sum(F.when(any_purchase(), F.col(column)).cast(MONEY_SUM_TYPE)).alias(column)
    return (
        journeys.where(F.col("order_date").isNotNull())
        .groupBy(*SEGMENT_COLUMNS, *day_part_columns(journeys))
        .agg(
            F.min("order_date").alias("order_date"),
            F.count(F.lit(1)).alias("journeys"),
            count_where(viewed()).alias("views"),
            count_where(any_checkout()).alias("checkouts"),
            count_where(purchased()).alias("purchases"),
            money("final_price"),
            money("discount"),
        )
    )


def requested_totals(requests: DataFrame, journeys: DataFrame) -> DataFrame:
    """Every request with the counts and sums of the journeys that it selects, 0 where there are none."""
    counts = ("journeys", "views", "checkouts", "purchases")
    totals = (
        journey_cells(journeys)
        .join(request_windows(requests, journeys), selects())
        .groupBy("request_id")
        .agg(*(F.sum(c).alias(c) for c in counts), F.sum("final_price").cast("double").alias("revenue"), F.sum("discount").cast("double").alias("discount"))
    )
    return requests.select("request_id").join(totals, "request_id", "left").na.fill(0)


def dashboard_request_reports(requests: DataFrame, journeys: DataFrame) -> DataFrame:
    """Per request: journeys passing, strict views and purchases, revenue, conversion."""
    return requested_totals(requests, journeys).select(
        "request_id", "journeys", "views", "purchases", "revenue", pct("purchases", "views").alias("conversion_pct")
    )


def request_scenario_reports(requests: DataFrame, journeys: DataFrame, scenarios: DataFrame) -> DataFrame:
    """For each request naming a valid scenario, that scenario over the request's journeys."""
    named = requests.where(F.col("scenario_id").isNotNull())
    totals = requested_totals(named, journeys).select(
        "request_id", F.col("checkouts").alias("C"), F.col("purchases").alias("S"), F.col("revenue").alias("R"), F.col("discount").alias("D")
    )
    inputs = named.select("request_id", "scenario_id").join(totals, "request_id")
    paired = inputs.join(valid_scenarios(scenarios), "scenario_id", "inner")
    return apply_scenario(paired).select(
        "request_id",
        "scenario_id",
        "current_rate",
        "new_purchases",
        "conversion_impact",
        "discount_impact",
        "velocity_impact",
        "total_gain",
        "gain_pct",
    )

