"""A quality classifier that needs no hand-made labels.

Overlapping heuristics vote on every document. Expectation maximisation over the
counts of all vote patterns estimates how far each can be trusted, and so gives a
probability for each pattern. These weak labels train a linear scorer on hashed
features: the byte trigrams of a text, and a few of its ratios in steps. The
scorer then judges every whole text; unlike the heuristics, it has learned what
the texts they agree on look like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm import label_model
from funnelscope.llm.batches import bounded, raw_bytes
from funnelscope.llm.shared import keep

#: The heuristics, in the order of their votes.
LABELLERS = ("capitals", "shouting", "symbols", "symbol_words", "echo", "vocabulary", "lines")
#: Slots for trigrams; the ratios have their own slots behind them.
SLOTS = 4096
#: Trigrams that each text has besides its own, none of them telling: short texts stay near the corpus's share of good ones.
SMOOTH = 100
_STEPS = 20
_RATIOS = 5
_WIDTH = SLOTS + _RATIOS * (_STEPS + 1)
_CAPITALS, _SHOUTS, _SYMBOLS = bytes(range(65, 91)), b"!?", b"#*$%&|<>{}~^="


def ratios(raw: bytes, words: list[bytes]) -> tuple[float, ...]:
    """Shares of capitals in letters, of shouts and symbols per word, of words that echo the one before, and of distinct words in a long text's windows."""
    n = max(len(words), 1)
    count = lambda these: len(raw) - len(raw.translate(None, these))
    letters = max(sum(map(len, words)), 1)
    echo = sum(map(bytes.__eq__, words, words[1:])) / n
    distinct = [len(set(words[i : i + 200])) / len(words[i : i + 200]) for i in range(0, len(words), 200)]
    return (count(_CAPITALS) / letters, count(_SHOUTS) / n, count(_SYMBOLS) / n, echo, sum(distinct) / max(len(distinct), 1))


def votes(raw: bytes) -> tuple[int, ...]:
    """Of each labeller: 1 good, -1 bad, 0 none. Texts of under 10 words get no vote."""
    words = raw.split()
    if len(words) < 10:
        return (0,) * len(LABELLERS)
    capitals, shouts, symbols, echo, distinct = ratios(raw, words)
    ending = sum(not w[-1:].isalnum() and w[-1] < 128 and w[-2:-1] == w[-1:] for w in words) / len(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    fresh = len(set(lines)) / len(lines)
    high = lambda value, good, bad: -1 if value > bad else 1 if value <= good else 0
    low = lambda value, good, bad: -1 if value < bad else 1 if value >= good else 0
    return (
        high(capitals, 0.1, 0.4),
        high(shouts, 0.05, 0.3),
        high(symbols, 0.03, 0.15),
        high(ending, 0.05, 0.3),
        high(echo, 0.05, 0.3),
        low(distinct, 0.3, 0.2) if len(words) >= 50 else 0,
        low(fresh, 0.7, 0.5) if len(lines) >= 4 else 0,
    )


def features(raw: bytes) -> np.ndarray:
    """The hashed features of a text, (slots,), trigrams as shares of all its trigrams."""
    found = np.zeros(_WIDTH, np.float32)
    text = np.frombuffer(raw, np.uint8)
    for i in range(0, max(len(text) - 2, 0), 1 << 20):
        found[:SLOTS] += np.bincount(_slots(text[i : i + (1 << 20) + 2]), minlength=SLOTS)
    found[:SLOTS] /= len(text) + SMOOTH
    found[_steps(raw)] = 0.1
    return found


def _slots(text: np.ndarray) -> np.ndarray:
    wide = text.astype(np.uint32)
    return ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)) >> np.uint32(20)


def _steps(raw: bytes) -> list[int]:
    return [SLOTS + k * (_STEPS + 1) + int(min(r, 1.0) * _STEPS) for k, r in enumerate(ratios(raw, raw.split()))]


class LinearScorer:
    """Log-odds of being good: a bias and one weight for each slot."""

    def __init__(self, bias: float, weights: np.ndarray):
        self.bias, self.weights = bias, weights

    @classmethod
    def fit(cls, x: np.ndarray, good: np.ndarray, share: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-5) -> LinearScorer:
        """Logistic regression on probabilities as labels. Both classes weigh the same; then the bias gets the good ones' ``share``."""
        weight = np.where(good >= 0.5, 0.5 / max((good >= 0.5).sum(), 1), 0.5 / max((good < 0.5).sum(), 1)).astype(np.float32)
        scale = np.sqrt((x * x).mean(axis=0)) + 1e-3  # rare slots count less
        w, bias = np.zeros(x.shape[1], np.float32), 0.0
        mean, square = np.zeros_like(w), np.zeros_like(w)
        x = x / scale
        for step in range(1, steps + 1):
            error = weight * (1 / (1 + np.exp(-(x @ w + bias))) - good)
            grad = error @ x + decay * w
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6) * 0.1
            bias -= float(error.sum())
        return cls(bias + float(np.log(share / (1 - share))), (w / scale).astype(np.float32))

    def probability(self, raw: bytes) -> float:
        text, total = np.frombuffer(raw, np.uint8), 0.0
        for i in range(0, max(len(text) - 2, 0), 1 << 20):
            total += float(self.weights[_slots(text[i : i + (1 << 20) + 2])].sum(dtype=np.float64))
        odds = self.bias + total / (len(text) + SMOOTH) + 0.1 * float(self.weights[_steps(raw)].sum())
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def train(docs: DataFrame, text_column: str = "text", documents: int = 3000) -> LinearScorer:
    """Weak labels from all documents, and a scorer fitted on about ``documents`` of them.

    The sample is chosen by a hash of the text, half of it from each side where
    there are enough; the driver receives its hashed features only.
    """
    own = docs.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    names = list(LABELLERS)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            given = np.array([votes(raw) for raw in raw_bytes(batch)], np.int8).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([batch.column("draw"), *(pa.array(given[:, k]) for k in range(len(names)))], ["draw", *names])

    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)).cast("int")
    voted = keep(own.select(draw.alias("draw"), "text").mapInArrow(vote, "draw int, " + ", ".join(f"{n} tinyint" for n in names)), "quality-votes")
    model = label_model.fit(label_model.count_patterns(voted, names), len(names))
    good = model.probability([F.col(n) for n in names])
    sides = {r["side"]: r["count"] for r in voted.groupBy((good >= 0.5).alias("side")).count().collect()}
    share = {side: int(min(1.0, documents / 2 / max(sides.get(side, 0), 1)) * 1e6) + 1 for side in (True, False)}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts = raw_bytes(batch)
            good = model.good(np.array([votes(raw) for raw in texts]).reshape(-1, len(names)))
            own = [i for i, at in enumerate(batch.column("draw").to_pylist()) if at < share[bool(good[i] >= 0.5)]]
            x = pa.array([features(texts[i]).tobytes() for i in own], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(good[own], pa.float64()), x], ["good", "x"])

    likely = own.select(draw.alias("draw"), "text").where(F.col("draw") < max(share.values()))
    sample = sorted((r["x"], r["good"]) for r in likely.mapInArrow(describe, "good double, x binary").toLocalIterator())
    x = np.frombuffer(b"".join(bytes(b) for b, _ in sample), np.float32).reshape(-1, _WIDTH)
    return LinearScorer.fit(x, np.array([g for _, g in sample], np.float32), model.shares[0])


def score_quality(docs: DataFrame, scorer: LinearScorer | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability of good quality for every whole text.

    Returns the id column, ``quality`` (0 to 1) and ``kept`` (at least one half),
    one row for each input row. A null or empty text has quality 0. Without a
    scorer, one is trained on the same documents. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer or train(docs, text_column))  # a weight for each slot
    own = docs.selectExpr(f"`{id_column}` AS id", f"CAST(`{text_column}` AS STRING) AS text")
    kind = own.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            quality = [shared.value.probability(raw) if raw.strip() else 0.0 for raw in raw_bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(quality, pa.float64()), pa.array([q >= 0.5 for q in quality], pa.bool_())], ["id", "quality", "kept"])

    return own.mapInArrow(score, f"id {kind}, quality double, kept boolean").withColumnRenamed("id", id_column)


def drop_poor(docs: DataFrame, scorer: LinearScorer | None = None, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` of good quality, with the columns of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer or train(docs, text_column))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_column):
            yield batch.filter(pa.array([bool(raw.strip()) and shared.value.probability(raw) >= 0.5 for raw in raw_bytes(batch, text_column)]))

    return docs.mapInArrow(pick, docs.schema)
