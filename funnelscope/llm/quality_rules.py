"""Quality rules that vote, instead of rules that must all pass.

A few exact counts describe every text. Each rule turns them into a vote (good,
bad or none), expectation maximisation learns from all documents how far each
rule can be trusted, and the probability that follows decides. Two base rules
stay strict: too few words, and too much of the text repeated word for word.

Everything is a DataFrame expression inside one row: repeated word windows are
found by sorting the window hashes of a text within its own row, so there is no
shuffle of words, and one text is the most that a task holds at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm import label_model
from funnelscope.llm.columns import grams, let, words_of
from funnelscope.llm.shared import keep

#: Words of a window whose repetition counts.
WINDOW = 8
#: Words whose variety is looked at together.
STRETCH = 500
#: Least words, and the share of repeated words in percent that is too much.
LEAST_WORDS, MOST_REPEATED = 20, 30


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words stand in a window of words that occurs twice or more."""

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda all_: F.filter(all_, lambda x, i: (x["h"] == F.get(all_, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(all_, F.greatest(i - 1, F.lit(0)))["h"])))
        places = let(ordered, lambda all_: F.array_sort(F.transform(twice(all_), lambda x: x["i"])))
        fresh = let(places, lambda p: F.transform(p, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - at, F.lit(window)))))
        return F.aggregate(fresh, F.lit(0).cast("long"), lambda total, n: total + n)

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashed, lambda h: grams(h, window))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def distinct_words(words: Column, stretch: int = STRETCH) -> Column:
    """Distinct words of every ``stretch`` words, added up, so that long texts compare with short ones."""
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words), F.lit(stretch))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(starts, F.lit(0).cast("long"), lambda total, start: total + F.size(F.array_distinct(F.slice(words, start, stretch))))


def text_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The counts that rules look at, for every whole text.

    Returns the id column, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to an earlier line),
    ``n_repeat_words``, ``n_distinct_words`` (of every ``STRETCH`` words), ``n_capitals``
    and ``n_shouts``.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    in_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        distinct_words(w).alias("n_distinct_words"),
        repeated_words(w).alias("n_repeat_words"),
    )
    own = docs.select(
        F.col(id_column),
        let(words_of(text), in_words).alias("w"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[!?]{2}")).cast("long").alias("n_shouts"),
    )
    return own.select(id_column, "w.*", "n_dup_lines", "n_symbols", "n_capitals", "n_shouts")


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 none. A text too short for a rule gets no vote from it."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    enough = F.col("n_words") >= LEAST_WORDS
    share = lambda name, good, bad: F.when(~enough, 0).when(F.col(name) > bad * words, -1).when(F.col(name) <= good * words, 1).otherwise(0)
    letters = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "symbols": share("n_symbols", 0.02, 0.1),
        "symbol_runs": share("n_symbols", 0.1, 0.5),
        "repetition": share("n_repeat_words", 0.1, 0.3),
        "capitals": F.when(~enough, 0).when(F.col("n_capitals") > 0.4 * letters, -1).when(F.col("n_capitals") <= 0.1 * letters, 1).otherwise(0),
        "shouting": share("n_shouts", 0.02, 0.2),
        "vocabulary": F.when(F.col("n_words") < 50, 0).when(F.col("n_distinct_words") < 0.2 * words, -1).when(F.col("n_distinct_words") > 0.3 * words, 1).otherwise(0),
        "word_length": F.when(~enough, 0).when((letters > 14 * words) | (letters < 2 * words), -1).when(letters.between(3 * words, 10 * words), 1).otherwise(0),
    }


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Decide for every document whether it is kept.

    Returns the id column, the counts of ``text_counts``, ``base_failed`` (too few
    words or too much repetition), ``quality`` (the probability of being good,
    by the rules' votes) and ``kept`` (not failed, and probably good), one row for
    each input row. A null or empty text has no words and fails. An empty table
    gives an empty table. Other columns are not read.
    """
    counts = keep(text_counts(docs, id_column, text_column), "text-counts")
    votes = rule_votes()
    rules = list(votes)
    model = label_model.fit(label_model.count_patterns(counts.select(*(v.alias(k) for k, v in votes.items())), rules), len(rules))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = counts.withColumns({"base_failed": failed, "quality": model.probability(list(votes.values()))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
