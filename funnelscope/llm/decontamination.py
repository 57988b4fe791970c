"""Benchmark passages in training documents, found by winnowing.

Of every window of ``WINDOW`` consecutive word k-grams, a text keeps the one with
the smallest hash as a fingerprint. Two texts that share ``SPAN`` words or more
share such a window, so they share its fingerprint: no shared span is missed, and
only about a fifth of all k-grams are joined. Common fingerprints are then extended
to whole spans: words count as hit where at least ``SPAN`` consecutive words stand
in an item too, or the whole item if it is shorter.

Fingerprints are made, joined and extended by DataFrame functions only. Documents
never travel with their fingerprints: those without a hit are read and dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.columns import grams, let, lower_ascii, words_of
from funnelscope.llm.shared import keep

#: Shared words that count, words of a k-gram, and k-grams of a window.
SPAN, GRAM = 13, 5
WINDOW = SPAN - GRAM + 1
#: What stands between words, once A to Z are in lower case, and a word before that.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    return F.transform(words_of(lower_ascii(text), BETWEEN), lambda w: F.xxhash64(w))


def fingerprints(hashes: Column) -> Column:
    """(key, place) of each window's smallest k-gram, the first of equals, once each."""
    # The upper half of a hash above the place: the smallest is the first smallest.
    order = lambda gram, i: gram.bitwiseAND(F.lit(-(2**32))).bitwiseOR(i.cast("long"))
    least = lambda g: F.transform(
        F.when(F.size(g) >= WINDOW, F.sequence(F.lit(0), F.size(g) - WINDOW)).otherwise(F.array().cast("array<int>")),
        lambda i: F.least(*(F.get(g, i + k) for k in range(WINDOW))),
    )
    place = lambda packed: packed.bitwiseAND(F.lit(2**32 - 1)).cast("int")
    key = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(GRAM)))
    chosen = F.array_distinct(let(grams(hashes, GRAM, order), least))
    return F.transform(chosen, lambda packed: F.struct(key(place(packed)).alias("key"), place(packed).alias("place")))


def _windows(hashes: Column, sizes) -> Column:
    """(key, size, place) of every run of so many words."""
    one = lambda size: grams(hashes, size, lambda key, i: F.struct(key.alias("key"), F.lit(size).alias("size"), i.alias("place")))
    return F.concat(*map(one, sizes))


def _n_covered(spans: Column) -> Column:
    """How many places lie in at least one of the (start, end) spans."""
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))
    step = lambda sofar, s: F.struct(
        (sofar["total"] + F.greatest(s["end"] - F.greatest(s["start"], sofar["reach"]), F.lit(0))).alias("total"), F.greatest(sofar["reach"], s["end"]).alias("reach")
    )
    return F.aggregate(F.array_sort(spans), zero, step, lambda sofar: sofar["total"])


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("digest", F.xxhash64("text"))


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["digest"] == b["digest"])


def _hits(own: DataFrame, benchmark: DataFrame, item_column: str, item_text_column: str) -> DataFrame:
    """(id, digest, n_words, n_hit, items) of the texts with a hit, each once."""
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), word_hashes(F.col(item_text_column).cast("string")).alias("item_hashes"))
    items = keep(items.where("item IS NOT NULL AND size(item_hashes) > 0").distinct(), "benchmark-items")

    # Items of a full span are met at their fingerprints. A shorter item is one run of its own length.
    short = sorted(r["n"] for r in items.select(F.size("item_hashes").alias("n")).where(F.col("n") < SPAN).distinct().collect())  # 12 lengths at most
    full, whole = F.size("item_hashes") >= SPAN, F.xxhash64("item_hashes")
    keys = lambda found: F.array_distinct(F.transform(found, lambda x: x["key"]))
    index = items.select(F.explode(F.when(full, keys(fingerprints(F.col("item_hashes")))).otherwise(F.array(whole))).alias("key")).distinct()
    marks = lambda hashes: F.array_distinct(F.concat(fingerprints(hashes)["key"], *(grams(hashes, n) for n in short)))
    seeds = own.select("id", "digest", F.explode(let(word_hashes(F.col("text")), marks)).alias("key")).join(keep(index, "benchmark-fingerprints"), "key", "left_semi")
    seeds = keep(seeds.select("id", "digest").distinct(), "benchmark-seeds")

    # Around these, every window of a text is looked up among those of the items.
    own_window = F.array(F.struct(whole.alias("key"), F.size("item_hashes").alias("size"), F.lit(0).alias("place")))
    windows = items.select("item", F.inline(F.when(full, _windows(F.col("item_hashes"), [SPAN])).otherwise(own_window)))
    windows = keep(windows.groupBy("key", "size").agg(F.array_sort(F.collect_set("item")).alias("items")), "benchmark-windows")
    extend = lambda hashes: F.struct(F.size(hashes).cast("long").alias("n_words"), _windows(hashes, [*short, SPAN]).alias("windows"))
    # The texts with seeds grow with the corpus, so they are merged, never broadcast.
    found = own.join(seeds.hint("merge"), _same(own, seeds)).select(own["id"], own["digest"], let(word_hashes(own["text"]), extend).alias("own"))
    found = found.select("id", "digest", "own.n_words", F.inline("own.windows")).join(windows, ["key", "size"])
    span = F.struct(F.col("place").alias("start"), (F.col("place") + F.col("size")).alias("end"))
    hits = found.groupBy("id", "digest", "n_words").agg(_n_covered(F.collect_set(span)).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return keep(hits, "benchmark-hits")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """How much of every whole text stands in a benchmark item.

    Returns the id column, ``n_words``, ``n_hit`` (words inside a shared span) and
    ``items`` (the ids, as sorted strings, of the items with such a span), one row
    for each input row. Null and empty texts have no words; items without words
    and without an id match nothing. Other columns are not read.
    """
    own = _texts(docs, id_column, text_column)
    hits = _hits(own, benchmark, item_column, item_text_column).drop("n_words")
    counts = own.select("id", "digest", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
    return counts.join(hits, _same(counts, hits), "left").select(
        counts["id"].alias(id_column), "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated() -> Column:
    """At least one word in twenty stands in a benchmark item."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with the columns of ``docs``."""
    hits = _hits(_texts(docs, id_column, text_column), benchmark, item_column, item_text_column).where(is_contaminated()).select("id", "digest").hint("merge")
    digest = F.xxhash64(F.coalesce(docs[text_column].cast("string"), F.lit("")))
    return docs.join(hits, docs[id_column].eqNullSafe(hits["id"]) & (digest == hits["digest"]), "left_anti")
