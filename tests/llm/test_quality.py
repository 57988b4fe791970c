"""Voting rules and the trained classifier on clean and spoilt texts."""

import random
from collections import Counter

import pytest

from funnelscope.llm import label_model, quality_model, quality_rules


def texts(count=160):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice(["ba", "re", "ti", "on", "the", "ma", "sel"]) for _ in range(draw.randint(1, 4)))
    rows = []
    for i in range(count):
        words = [word() for _ in range(draw.randint(25, 300))]
        fault = i % 16
        if fault == 0:
            words = [w.upper() + "!!" for w in words]
        elif fault == 1:
            words = [w + draw.choice(["***", "%%%", "###"]) for w in words]
        elif fault == 2:
            words = [w for w in words[:6] for _ in range(30)]
        rows.append((i, " ".join(words), fault > 2))
    return rows


def test_both_find_spoilt_texts(spark):
    rows = texts()
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    want = {i: good for i, _, good in rows} | {900: False, 901: False}
    assert {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(docs).collect()} == want
    assert {r["doc_id"]: r["kept"] for r in quality_model.score_quality(docs).collect()} == want
    assert {r["doc_id"] for r in quality_model.drop_poor(docs).collect()} == {i for i, good in want.items() if good}


def test_labelled_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] == 1 for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    kept = {r["doc_id"]: r["kept"] for r in quality_model.score_quality(docs).collect()}
    assert sum(kept[i] == good for i, good in labels.items()) >= 0.95 * len(labels)


def repeated(words, size=8):
    windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    count, hit = Counter(windows), set()
    for i, w in enumerate(windows):
        if count[w] > 1:
            hit.update(range(i, i + size))
    return len(hit)


def test_counts(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice("abc") for _ in range(draw.choice([5, 8, 9, 40, 90])))) for i in range(60)]
    rows += [(100, "x\n\n y\nx\n  \nx | #\x0bz"), (101, None), (102, "la " * 3000)]
    found = {r["doc_id"]: r for r in quality_rules.text_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        words = (text or "").split()
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), repeated(words))
    assert (found[100]["n_dup_lines"], found[100]["n_symbols"]) == (1, 2)
    assert quality_rules.judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_label_model_finds_accuracies():
    """Faults seen by two rules each; one rule is wrong on a tenth of good documents."""
    patterns = [((1, 1, 1), 800), ((1, 1, -1), 90), ((-1, -1, 1), 60), ((-1, 1, 1), 2), ((0, 0, 0), 50)]
    model = label_model.fit(patterns, 3)
    import numpy as np

    good = model.good(np.array([p for p, _ in patterns]))
    assert good[0] > 0.9 and good[2] < 0.5 and good[4] == pytest.approx(model.shares[0])


def test_variety_of_words_counts_alike_at_every_length(spark):
    """Random order of a few dozen words is as poor after many thousand words as after some hundred."""
    draw = random.Random(1)
    texts = [" ".join(f"w{draw.randrange(40)}" for _ in range(n)) for n in (400, 2000, 2001, 30_000)]
    counts = quality_rules.text_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    votes = counts.select("doc_id", "n_distinct_words", quality_rules.rule_votes()["vocabulary"].alias("vote")).orderBy("doc_id").collect()
    assert [r["vote"] for r in votes] == [-1] * 4
    assert votes[1]["n_distinct_words"] == 4 * 40
