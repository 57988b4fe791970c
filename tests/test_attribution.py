"""Channel credit worked out by hand, and by taking each channel out of all paths."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelscope.operators import attribution

SCHEMA = "event_seq long, customer_id long, acquisition string, product_view_at string, purchase_at string, final_price double"


def events(spark, rows):
    found = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("product_view_at", "purchase_at")})
    return found.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("add_to_cart_at", "checkout_at")}).repartition(3)


def credit(df):
    return {r["acquisition"]: (r["touches"], r["removal_effect"], r["credited_revenue"]) for r in attribution.channel_attribution(df).collect()}


def test_three_channels(spark):
    rows = [
        # a, then b, then bought for 90; the touch after the purchase does not count.
        (1, 1, "a", "2024-01-01 00:00:00", None, None), (2, 1, "b", None, "2024-01-03 00:00:00", 90.0), (3, 1, "c", "2024-01-04 00:00:00", None, None),
        # a alone, lost; c alone, bought for 10; equal times go by event number.
        (4, 2, "a", "2024-01-01 00:00:00", None, None), (5, 3, "c", None, "2024-01-01 00:00:00", 10.0),
        (6, 4, "b", "2024-01-01 00:00:00", None, None), (7, 4, "a", "2024-01-01 00:00:00", None, None),
        (8, None, "a", "2024-01-01 00:00:00", None, None), (9, 5, None, None, "2024-01-01 00:00:00", 1000.0),
    ]
    # Moves: start to a 2, b 1, c 1; a to b 1, lost 2; b to a 1, bought 1; c to bought 1.
    # From a: 1/3 of b. From b: 1/2 + 1/2 of a. So a = 1/5, b = 3/5, and from start 2/4 a + 1/4 b + 1/4 = 1/2.
    # Without a: 1/4 x 1/2 + 1/4 = 3/8. Without b: 1/4. Without c: 1/4.
    found = credit(events(spark, rows))
    assert {c: x[0] for c, x in found.items()} == {"a": 3, "b": 2, "c": 1}
    assert [found[c][1] for c in "abc"] == pytest.approx([1 / 4, 1 / 2, 1 / 2])
    assert [found[c][2] for c in "abc"] == pytest.approx([20, 40, 40])


def test_nothing_bought(spark):
    assert credit(events(spark, [(1, 1, "a", "2024-01-01 00:00:00", None, None)])) == {"a": (1, None, 0.0)}
    assert credit(events(spark, []).limit(0)) == {}


def test_long_paths_equal_a_sequential_pass(spark):
    random = np.random.default_rng(5)
    rows = []
    for i in range(600):
        day, minute = int(random.integers(1, 9)), int(random.integers(0, 60))
        time = f"2024-01-0{day} 10:{minute:02d}:00"
        bought = random.random() < 0.1
        rows.append((i, int(random.integers(0, 12)), "abcd"[random.integers(0, 4)], None if bought else time, time if bought else None, float(i) if bought else None))
    moves, paths = {}, {}
    for seq, customer, channel, view, purchase, price in sorted(rows, key=lambda r: (r[3] or r[4], r[0])):
        paths.setdefault(customer, []).append((channel, view or purchase, purchase))
    for path in paths.values():
        last = max((p for *_, p in path if p), default=None)
        channels = [c for c, at, _ in path if last is None or at <= last]
        for pair in zip([None, *channels], [*channels, None]):
            key = (*pair, pair[1] is None and last is not None)
            moves[key] = moves.get(key, 0) + 1
    found = attribution.channel_moves(events(spark, rows)).collect()
    assert {(r["source"], r["target"], r["bought"]): r["moves"] for r in found} == moves
