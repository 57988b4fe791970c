"""Groups of near duplicates equal those of a comparison of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelscope.llm import set_join


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return sorted((doc, len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])) for i, (doc, _) in enumerate(rows))


def mutated(draw, words):
    words = list(words)
    for _ in range(draw.randrange(2 + len(words) // 12)):
        i = draw.randrange(len(words))
        words[i : i + 1] = draw.choice([["x"], [words[i], f"y{draw.randrange(99)}"], [f"z{draw.randrange(99)}"]])
    return " ".join(words)


def test_groups(spark):
    draw, rows = random.Random(5), []
    for _ in range(40):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.choice([1, 3, 5, 6, 7, 8, 9, 12, 20, 40, 90]))]
        rows += [(len(rows) + i, mutated(draw, base)) for i in range(draw.choice([1, 2, 12]))]
    rows += [(9000, None), (9001, ""), (9002, " \n"), (9003, ""), (9004, "A b"), (9005, "a  B")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int").repartition(3)
    assert sorted(tuple(r) for r in set_join.near_duplicates(docs).collect()) == brute_force(rows)


def test_texts_with_a_common_passage_are_not_all_compared(spark, monkeypatch):
    """Each text has one near copy and shares a passage with all others, which is too short to link them."""
    passage, rows, compared = [f"p{i}" for i in range(70)], [], []
    for i in range(60):
        own = [f"w{i}x{k}" for k in range(22)]
        rows += [(2 * i, " ".join(passage + own)), (2 * i + 1, " ".join([*passage, *own, "more"]))]
    verified = set_join.verified
    monkeypatch.setattr(set_join, "verified", lambda pairs, sets: compared.append(pairs.count()) or verified(pairs, sets))
    found = set_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(i, i // 2 * 2) for i in range(120)]
    assert sum(compared) < 10 * len(rows)


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text), (3, text + " more"), (3, text + " more"), (8, "other words"), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in set_join.drop_near_duplicates(docs).collect()) == [3, 8, 9, 9]
    assert set_join.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [0, 3])
def test_signatures_meet_whatever_is_left_out(common):
    """Whichever segments are dear, alike sets share a signature."""
    draw = np.random.default_rng(common)
    for size in (3, 4, 8, 30, 200):
        for _ in range(60):
            tokens = draw.integers(0, 2**63, 2 * size).astype(np.uint64)
            extra, gone = divmod(int(draw.integers(0, 1 + size // 4)), 2)
            small, large = np.sort(tokens[gone:size]), np.sort(tokens[: size + extra])
            both = len(np.intersect1d(small, large))
            if len(small) and 7 * both >= 3 * (len(small) + len(large)):
                cost = draw.integers(1, 10 ** (1 + common), set_join.BINS).astype(float)
                assert len(np.intersect1d(set_join.searched(small, cost), set_join.indexed(large)))


def test_sketches_pass_every_alike_pair(spark):
    draw, rows = np.random.default_rng(4), []
    for size in (1, 3, 60, 64, 65, 85, 130, 700):
        for _ in range(12):
            tokens = np.unique(draw.integers(0, 2**63, 2 * size).astype(np.uint64))
            gone, extra = draw.integers(0, 1 + size // 4, 2)
            small, large = tokens[gone:size], tokens[: size + extra]
            rows.append((len(small), len(large), len(np.intersect1d(small, large)), *(set_join.sketch(x).view(np.int64).tolist() for x in (small, large))))
    pairs = spark.createDataFrame(rows, "a int, b int, both int, x array<bigint>, y array<bigint>").where(set_join.alike(F.col("a"), F.col("b"), F.col("both")))
    assert pairs.count() > 20
    assert pairs.where(~set_join.maybe_alike(*map(F.col, "abxy"))).isEmpty()
