"""Whitened vectors against numpy on the whole matrix."""

from __future__ import annotations

import numpy as np
import pytest

from funnelscope.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n int, whitened string"


def table(spark, rows):
    """Vectors with columns beside them whose names the result has too."""
    return spark.createDataFrame([(i, None if x is None else [int(v) for v in x], 0, "") for i, x in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("block_cells", [20, 1 << 17])
def test_equals_numpy(spark, monkeypatch, block_cells):
    monkeypatch.setattr(whitening, "BLOCK_CELLS", block_cells)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    x = np.random.default_rng(5).integers(-40, 40, (60, 5)) * [1, 2, 3, 4, 5] + 1_000_000
    rows = [*enumerate(x), (7, x[7]), (100, None)]  # one row comes twice, one has no vector
    x = np.vstack([x, x[7]])
    found = whitening.whiten(table(spark, rows), components=3).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == sorted([*range(60), 7])

    centred = x - x.mean(axis=0)
    variance, directions = np.linalg.eigh(centred.T @ centred / len(x))
    first = np.argsort(-variance)[:3]
    want = centred @ directions[:, first] / np.sqrt(variance[first])
    want = want[np.argsort([*range(60), 7], kind="stable")]
    got = np.array([r.whitened for r in found])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(found[0].explained, variance[first] / variance.sum())
    apart = (len(x) * x - x.sum(axis=0)).astype(object)
    assert sorted(int(r.deviation) for r in found) == sorted((apart * apart).sum(axis=1))
    assert {r.n for r in found} == {61} and found[0].identity_error < 1e-9


def test_great_deviations_are_exact(spark):
    far = 3_000_000_000
    found = whitening.whiten(table(spark, [(1, [far, 0]), (2, [-far, 1]), (3, [0, 5])])).collect()
    assert {r.vec_id: int(r.deviation) for r in found} == {1: (3 * far) ** 2 + 36, 2: (3 * far) ** 2 + 9, 3: 81}


def test_directions_without_variance_are_left_out(spark):
    flat = whitening.whiten(table(spark, [(i, [i, 7, 2 * i]) for i in range(6)])).collect()
    assert {len(r.whitened) for r in flat} == {1} and flat[0].explained == pytest.approx([1.0])
    equal = whitening.whiten(table(spark, [(i, [3, 4]) for i in range(4)])).collect()
    assert [(r.whitened, int(r.deviation), r.n) for r in equal] == [([], 0, 4)] * 4
    assert whitening.whiten(table(spark, [(1, None)])).collect() == []
