"""Hard negatives against a comparison of every anchor with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelscope.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<int>, rank int, score long"


def brute_force(rows, is_anchor, positives, negatives, least, most):
    own = {}
    for id, label, vector in sorted(r for r in rows if None not in r):
        own.setdefault(id, (label, np.array(vector)))
    for anchor in filter(is_anchor, own):
        label, vector = own[anchor]
        scored = sorted((-int(v @ vector), id, mark == label) for id, (mark, v) in own.items() if id != anchor)
        for p, positive in [(-s, id) for s, id, same in scored if same][:positives]:
            fit = [(-s, id) for s, id, same in scored if not same and least * p <= -100 * s <= most * p]
            yield from ((anchor, positive, k, id, p, s) for k, (s, id) in enumerate(fit[:negatives], 1))


@pytest.mark.parametrize("spread, block_bytes", [(3, 1 << 27), (200, 4_000), (40_000, 1 << 27)])
def test_equals_brute_force(spark, monkeypatch, spread, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(hard_negatives, "STEP", 4)
    random = np.random.default_rng(spread)
    centres = random.integers(-spread, spread + 1, (3, 10))
    labels = random.integers(0, 3, 300)
    vectors = centres[labels] + random.integers(-spread, spread + 1, (300, 10))
    rows = [(i, int(labels[i]), vectors[i].tolist()) for i in range(300)]
    rows += [(1000 + i, 1, rows[4][2]) for i in range(40)]  # many copies of one vector
    rows += [rows[10], (20, 2, rows[3][2]), (400, None, rows[3][2]), (410, 1, None)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA).repartition(5)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, positives=4, negatives=3)
    want = sorted(brute_force(rows, lambda i: i % 10 == 0, 4, 3, 50, 95))
    assert sorted(map(tuple, found.collect())) == want and len(want) > 50


def test_nothing_to_find(spark):
    table = spark.createDataFrame([(1, 1, [1, 2], 0, 0), (2, 2, [2, 1], 0, 0)], SCHEMA)
    assert hard_negatives.mine(table, F.lit(True)).collect() == []
    assert hard_negatives.mine(table.limit(0), F.lit(True)).collect() == []
