"""Write the all-time report tables as Parquet and CSV, one folder per report and format.

The prepared journeys are computed once and stored; every report then reads
the stored table instead of recomputing journeys from raw events. Any reader
finds the tables under the given folder, and a later export replaces them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators import filters, funnel, performance, revenue, scenario, velocity
from funnelscope.sources.tables import replace_table

EXPORT_FORMATS = ("parquet", "csv")


def report_builders(scenarios: DataFrame) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The exported reports, each a function of the all-time journeys."""

    def buyers(v):
        return filters.purchasers(v)

    return {
        "funnel_breakdown": funnel.funnel_breakdown,
        "stage_conversion": funnel.stage_conversion,
        "checkout_abandonment": funnel.checkout_abandonment,
        "revenue_overview": revenue.revenue_overview,
        "rep_performance": lambda v: performance.rep_performance(buyers(v)),
        "country_performance": lambda v: performance.country_performance(buyers(v)),
        "channel_performance": performance.channel_performance,
        "monthly_revenue": lambda v: revenue.monthly_revenue(buyers(v)),
        "discount_impact": lambda v: revenue.discount_impact(buyers(v)),
        "speed_summary": lambda v: velocity.speed_summary(buyers(v)),
        "scenario_projection": lambda v: scenario.scenario_projection(v, scenarios),
    }


# CSV text keeps its surrounding spaces (the writer would trim them by
# default), so a value such as a rep name with a trailing space survives.
CSV_WRITE_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``df`` to ``path``, in place of an earlier export; CSV gets a header line."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format: {fmt!r}")
    replace_table(df.sparkSession, path, df.write.format(fmt).options(**(CSV_WRITE_OPTIONS if fmt == "csv" else {})).save)


def export_report_tables(spark: SparkSession, journeys: DataFrame, scenarios: DataFrame, out: str) -> DataFrame:
    """Write every report under ``out/<report>/<format>``; one row per (report, format) with rows written."""
    results = []
    for name, build in report_builders(scenarios).items():
        report = build(journeys)
        parquet_path = f"{out.rstrip('/')}/{name}/parquet"
        write_report(report, parquet_path, "parquet")
        stored = spark.read.parquet(parquet_path)
        rows = stored.count()
        results.append((name, "parquet", rows))
        write_report(stored, f"{out.rstrip('/')}/{name}/csv", "csv")
        results.append((name, "csv", rows))
    return spark.createDataFrame(results, "report string, format string, rows bigint")

