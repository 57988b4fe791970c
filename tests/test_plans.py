"""Physical plans: no Python in the hot path, pruned and pushed-down scans, no global sort."""

from __future__ import annotations

from funnelscope.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def setup_function(_):
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is not None:
        spark.catalog.clearCache()


def test_reports_run_without_python_udfs(spark, small_dir):
    for job in (jobs.prepared, jobs.executive_summary, jobs.segment_cube, jobs.csv_journeys, jobs.dashboard_request_reports):
        text = plan_text(job(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_journey_scan_is_pruned_and_filtered(spark, small_dir):
    text = plan_text(jobs.funnel_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(customer_id)]" in text
    assert "event_type" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_journey_collapse_aggregates_before_shuffle(spark, small_dir):
    text = plan_text(jobs.customer_journey(spark, small_dir))
    assert "partial_max" in text and "SinglePartition" not in text
