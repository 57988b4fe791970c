"""Shared passages equal those of a comparison of all windows."""

import re
from collections import defaultdict

from funnelscope.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def brute_force(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        size = min(13, len(words))
        for i in range(len(words) - size + 1) if words else ():
            windows[tuple(words[i : i + size])].add(str(item))
    result = []
    for doc, text in docs:
        words, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        result.append((doc, len(words), len(hit), sorted(found)))
    return sorted(result, key=str)


def found(docs, benchmark):
    return sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in decontamination.find_benchmark_text(docs, benchmark).collect()), key=str)


def test_hand_made_texts(spark):
    letters = "a b c d e f g h i j k l m"
    rows = [(1, letters + " n o"), (1, "A B c x"), (None, "la " * 40), (3, None), (4, ""), (4, ""), (5, "la la la"), (6, "É é b c " * 9), (7, "c"), (8, "z " * 300 + letters.upper())]
    items = [(1, letters), (2, "la " * 15), (3, "b c"), (4, None), (5, ""), (6, "la la la"), (7, "é b"), (2, "x"), (10, letters)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert found(docs, benchmark) == brute_force(rows, items)
    assert found(docs.limit(0), benchmark) == []
    assert found(docs, benchmark.limit(0)) == brute_force(rows, [])
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 4, 7, 8]


def test_stored_documents(spark, small_dir):
    docs, benchmark = spark.read.parquet(f"{small_dir}/documents.parquet"), spark.read.parquet(f"{small_dir}/benchmark.parquet")
    want = brute_force(docs.select("doc_id", "text").collect(), benchmark.select("item_id", "text").collect())
    assert found(docs, benchmark) == want


def test_one_word_repeated_very_often(spark):
    """The work follows the length of the text, not the number of ways to lay an item over it."""
    rows = [(1, "la " * 400_000), (2, "la " * 12)]
    items = [(i, "la " * (20 + i)) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = [(1, 400_000, 400_000, ["0", "1", "2", "3", "4"]), (2, 12, 0, [])]
    assert found(docs, spark.createDataFrame(items, "item_id long, text string")) == want
