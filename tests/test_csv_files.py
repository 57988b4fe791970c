"""CSV export files read from storage equal the same lines parsed as stored rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from funnelscope.operators import formatting


def _write(lines) -> str:
    folder = tempfile.mkdtemp(prefix="csv-export-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_format_report(spark):
    df = spark.createDataFrame([(1234.5, 1234.5, 1024, 12.345, 3.26, "x"), (None, -2.5, None, None, None, "y")],
                               "a double, b double, c bigint, d double, e double, f string")
    rows = formatting.format_report(df, {"a": "money", "b": "money_cents", "c": "count", "d": "percent", "e": "hours"}).collect()
    assert tuple(rows[0]) == ("$1,234", "$1,234.50", "1,024", "12.3%", "3.3h", "x")
    assert tuple(rows[1]) == ("", "-$2.50", "", "", "", "y")
