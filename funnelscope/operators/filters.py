"""Filters, facets and counts over prepared journeys.

Every filter is a lazy ``where``; filters that compare with a table-wide value
(the latest order date) read that value from a one-row scalar subquery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.operators.journey import as_timestamp

ALL = "All"

# Date presets and the number of days each looks back from the latest order date.
PRESET_DAYS = {"Last 30 Days": 30, "Last 90 Days": 90, "Last 6 Months": 180}
ALL_TIME, YEAR_TO_DATE, CUSTOM = "All Time", "Year to Date", "Custom"

# Columns of the default browsing projection.
EXPLORE_COLUMNS = (
    "order_date",
    "customer_id",
    "deal_status",
    "sales_rep",
    "final_price",
    "discount",
    "country",
    "acquisition",
    "product_view_at",
    "add_to_cart_at",
    "checkout_at",
    "purchase_at",
)

SEGMENT_COLUMNS = ("deal_status", "country", "sales_rep", "acquisition")
DIMENSION_COLUMNS = ("country", "sales_rep", "acquisition")


def all_time(journeys: DataFrame) -> DataFrame:
    """The all-time view: journeys with an order date."""
    return journeys.where(F.col("order_date").isNotNull())


def date_bounds(journeys: DataFrame) -> DataFrame:
    """Earliest and latest order date, and how many journeys have one."""
    return journeys.agg(
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
        F.count("order_date").alias("journeys_with_date"),
    )


def preset_window_start(preset: str | Column, max_date: Column, min_date: Column) -> Column:
    """Start of a preset window ending at ``max_date``; null for an unknown preset."""
    p = F.lit(preset) if isinstance(preset, str) else preset
    start = F.when(p == F.lit(ALL_TIME), min_date)
    for name, days in PRESET_DAYS.items():
        start = start.when(p == F.lit(name), max_date - F.make_dt_interval(F.lit(days)))
    start = start.when(p == F.lit(YEAR_TO_DATE), F.trunc(F.to_date(max_date), "year").cast("timestamp_ntz"))
    return start


def date_preset_filter(journeys: DataFrame, preset: str, bounds_from: DataFrame | None = None) -> DataFrame:
    """Journeys whose order date lies in the preset window, both ends inclusive.

    The window ends at the latest order date of ``bounds_from`` (default: the
    journeys themselves), keeping its time of day. Null dates never pass. The
    bounds are one scalar subquery evaluated once.
    """
    if preset not in PRESET_DAYS and preset not in (ALL_TIME, YEAR_TO_DATE):
        raise ValueError(f"unknown date preset: {preset!r}")
    bounds = date_bounds(journeys if bounds_from is None else bounds_from)
    pair = bounds.select(F.struct("min_date", "max_date").alias("b")).scalar()
    start = preset_window_start(preset, pair["max_date"], pair["min_date"])
    return journeys.where(F.col("order_date").between(start, pair["max_date"]))


def date_custom_filter(journeys: DataFrame, start, end) -> DataFrame:
    """Journeys from ``start`` 00:00 to ``end`` 00:00 inclusive; all time if a bound is missing."""
    if start is None or end is None:
        return all_time(journeys)

    def midnight(v):
        if isinstance(v, dt.datetime):
            return as_timestamp(v)
        if isinstance(v, dt.date):
            return as_timestamp(dt.datetime(v.year, v.month, v.day))
        return F.to_date(F.lit(str(v))).cast("timestamp_ntz")

    return journeys.where(F.col("order_date").between(midnight(start), midnight(end)))


def segment_condition(**selected) -> Column:
    """AND of equality tests; a value of None or 'All' adds no condition."""
    cond = F.lit(True)
    for column, value in selected.items():
        if value is None or value == ALL:
            continue
        cond = cond & (F.col(column) == F.lit(value))
    return cond


def segment_filter(journeys: DataFrame, deal_status=None, country=None, sales_rep=None, acquisition=None) -> DataFrame:
    """Journeys matching every chosen value exactly; None or 'All' matches everything."""
    return journeys.where(
        segment_condition(deal_status=deal_status, country=country, sales_rep=sales_rep, acquisition=acquisition)
    )


def purchasers(journeys: DataFrame) -> DataFrame:
    """Journeys with a purchase time, whatever their earlier stages."""
    return journeys.where(F.col("purchase_at").isNotNull())


def strict_purchase() -> Column:
    return (
        F.col("product_view_at").isNotNull()
        & F.col("add_to_cart_at").isNotNull()
        & F.col("checkout_at").isNotNull()
        & F.col("purchase_at").isNotNull()
    )


def purchaser_rows(journeys: DataFrame) -> DataFrame:
    """Purchasers with their price, total hours and whether all four stages are set."""
    return purchasers(journeys).select(
        "customer_id", "purchase_at", "final_price", "total_funnel_hours", strict_purchase().alias("strict")
    )


def explore(journeys: DataFrame, columns=None) -> DataFrame:
    """Projection for browsing and export; no row limit."""
    return journeys.select(*(columns or EXPLORE_COLUMNS))


def status_counts(journeys: DataFrame) -> DataFrame:
    return journeys.groupBy("deal_status").agg(F.count(F.lit(1)).alias("journeys"))


def dimension_values(journeys: DataFrame, dimensions=DIMENSION_COLUMNS) -> DataFrame:
    """Distinct non-null values of each dimension, ranked by code point within it.

    Spark compares text by its UTF-8 bytes, which orders exactly as code points.
    """
    stacked = journeys.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
        ).alias("dv")
    ).select("dv.dimension", "dv.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("dimension").orderBy(F.col("value"))
    return distinct.withColumn("position", F.row_number().over(w).cast("bigint"))


def record_counts(raw_events: DataFrame, journeys: DataFrame, filtered: DataFrame) -> DataFrame:
    """Event rows as stored, journeys built, journeys left after filtering."""
    e = raw_events.agg(F.count(F.lit(1)).alias("event_rows"))
    j = journeys.agg(F.count(F.lit(1)).alias("journeys"))
    f = filtered.agg(F.count(F.lit(1)).alias("filtered_journeys"))
    return e.crossJoin(j).crossJoin(f)
