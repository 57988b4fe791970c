"""Exact quantiles against Spark's in-memory ``percentile``."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from funnelscope.functions import quantiles

QS = [0.0, 0.05, 0.25, 1 / 3, 0.5, 2 / 3, 0.9, 0.95, 1.0]


def _values(spark):
    rnd = random.Random(7)
    rows = [(0, rnd.random() * 100) for _ in range(5000)]
    rows += [(1, 5.0)] * 3000 + [(1, 1.0), (1, 9.0)]          # one value tied almost everywhere
    rows += [(2, float(rnd.randint(0, 3))) for _ in range(999)]  # a few values, many ties
    rows += [(3, -2.5), (4, None), (5, 1.0), (5, 2.0), (None, -0.5), (None, 0.5)]  # tiny, null-only and null groups
    return spark.createDataFrame(rows, "g int, x double")


def _expected(df):
    return {
        r.g: (r.n, list(r.p) if r.p is not None else [None] * len(QS))
        for r in df.groupBy("g")
        .agg(F.count("x").alias("n"), F.percentile("x", F.array(*[F.lit(q) for q in QS])).alias("p"))
        .collect()
    }


def _got(df):
    return {r.g: (r.n, [r[f"q{i}"] for i in range(len(QS))]) for r in quantiles.exact_quantiles(df, "x", QS, "g").collect()}


def test_matches_percentile(spark):
    df = _values(spark)
    want = {g: v for g, v in _expected(df).items() if v[0] > 0}
    assert _got(df) == want


def test_building_runs_no_job(spark):
    df = _values(spark)
    spark.sparkContext.setJobGroup("building", "building a plan")
    quantiles.exact_quantiles(df, "x", QS, "g")
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("building")) == []


def test_only_values_near_wanted_ranks_are_shuffled(spark, capsys):
    quantiles.exact_quantiles(_values(spark), "x", [0.5], "g").explain()
    before, shuffled, below = capsys.readouterr().out.partition("hashpartitioning(g#")
    while shuffled and "_x#" not in below.partition(")")[0]:
        before, shuffled, below = below.partition("hashpartitioning(g#")
    assert shuffled and "BroadcastHashJoin" in below


def test_ungrouped_and_empty(spark):
    df = _values(spark)
    one = quantiles.exact_quantiles(df.where("g = 0"), "x", [0.5]).first()
    assert one.q0 == df.where("g = 0").agg(F.percentile("x", F.lit(0.5))).first()[0]
    none = quantiles.exact_quantiles(df.where("g = 4"), "x", [0.5]).first()
    assert (none.n, none.q0) == (0, None)


@pytest.mark.parametrize("q", [0.1, 0.5, 0.9])
def test_interpolation_formula(spark, q):
    df = spark.createDataFrame([(float(v),) for v in (3, 1, 4, 1, 5, 9, 2, 6)], "x double")
    want = df.agg(F.percentile("x", F.lit(q))).first()[0]
    assert quantiles.exact_quantiles(df, "x", [q]).first().q0 == want
