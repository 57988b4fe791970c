"""Exported report tables read back to the same rows (CSV: the same text)."""

from __future__ import annotations

import tempfile

import pytest

from funnelscope.plans import export, jobs


def test_round_trip(spark, small_dir):
    out = tempfile.mkdtemp(prefix="report-export-")
    summary = {(r.report, r.format): r.rows for r in jobs.export_report_tables(spark, small_dir, out).collect()}
    assert len(summary) == 2 * len(export.report_builders(jobs.scenarios(spark, small_dir)))
    v = jobs.all_time(spark, small_dir)
    for name, build in export.report_builders(jobs.scenarios(spark, small_dir)).items():
        report = build(v)
        want = sorted(tuple(r) for r in report.collect())
        back = spark.read.parquet(f"{out}/{name}/parquet")
        assert sorted(tuple(r) for r in back.collect()) == want
        text = report.selectExpr(*[f"cast(`{c}` as string)" for c in report.columns])
        csv_back = spark.read.option("header", True).csv(f"{out}/{name}/csv")
        assert list(csv_back.columns) == report.columns
        assert sorted(tuple(r) for r in csv_back.collect()) == sorted(tuple(r) for r in text.collect())
        assert summary[(name, "parquet")] == summary[(name, "csv")] == len(want)


def test_rerun_replaces_its_own_tables_only(spark, small_dir, odd_dir):
    out = tempfile.mkdtemp(prefix="prepared-")
    rows = lambda table: sorted(map(str, table.collect()))
    jobs.prepare_journeys(spark, small_dir, f"{out}/journeys")
    second = jobs.prepare_journeys(spark, odd_dir, f"{out}/journeys")
    assert rows(second) == rows(jobs.prepared(spark, odd_dir))
    report = spark.range(3)
    for fmt in export.EXPORT_FORMATS:
        export.write_report(spark.range(9), f"{out}/report/{fmt}", fmt)
        export.write_report(report, f"{out}/report/{fmt}", fmt)
        assert spark.read.format(fmt).option("header", True).load(f"{out}/report/{fmt}").count() == 3
    # A folder that something else wrote stays as it is.
    report.write.parquet(f"{out}/foreign")
    with pytest.raises(FileExistsError):
        export.write_report(spark.range(9), f"{out}/foreign", "parquet")
    assert spark.read.parquet(f"{out}/foreign").count() == 3
