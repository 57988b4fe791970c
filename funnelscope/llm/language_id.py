"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes forwards and backwards and gives every byte
position a probability for each language; a document's probabilities are the
mean over all its positions. It is trained here, in numpy, by backpropagation
through time on words of labelled documents.

State runs within a word (white space resets it; a longer run of bytes is cut
after ``SPAN`` bytes and goes on as a new sequence). So equal words have equal
labels wherever they stand, and a worker runs the network once for each word
that it has not met.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.batches import bounded, once, raw_bytes

#: The value returned for texts without a letter.
UNDETERMINED = "und"
#: Longest sequence of the network, in bytes.
SPAN = 32
#: Words that a worker remembers; when full, it starts anew.
MEMORY = 600_000
#: Bytes of all remembered words together.
MEMORY_BYTES = 32_000_000


class ByteGRU:
    """A gated recurrent unit in each direction and a softmax over both states at each position."""

    def __init__(self, languages: list[str], hidden: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        scale = 1 / np.sqrt(hidden)
        # For each direction: weights by byte value (with biases), and recurrent weights; gates are update, reset, candidate.
        self.weights = {
            name: draw.normal(0, size, shape).astype(np.float32)
            for name, size, shape in (
                ("in0", 0.3, (256, 3 * hidden)), ("re0", scale, (hidden, 3 * hidden)),
                ("in1", 0.3, (256, 3 * hidden)), ("re1", scale, (hidden, 3 * hidden)),
                ("out", scale, (2 * hidden + 1, len(languages))),
            )
        }

    def _run(self, text: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States at each position of equally long words, (length, words, hidden), and what backpropagation needs."""
        h, recurrent, given = self.hidden, self.weights[f"re{way}"], self.weights[f"in{way}"]
        length = text.shape[1]
        state = np.zeros((len(text), h), np.float32)
        states, kept = np.empty((length, len(text), h), np.float32), []
        for t in range(length) if way == 0 else range(length - 1, -1, -1):
            inner, outer = state @ recurrent, given[text[:, t]]
            gates = 1 / (1 + np.exp(-(inner[:, : 2 * h] + outer[:, : 2 * h])))
            update, reset = gates[:, :h], gates[:, h:]
            candidate = np.tanh(outer[:, 2 * h :] + reset * inner[:, 2 * h :])
            kept.append((t, state, update, reset, candidate, inner[:, 2 * h :]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states, kept

    def probabilities(self, text: np.ndarray) -> np.ndarray:
        """Of each language at each position: (length, words, languages)."""
        both = np.concatenate([self._run(text, 0)[0], self._run(text, 1)[0]], axis=2)
        return _softmax(both @ self.weights["out"][:-1] + self.weights["out"][-1])

    def gradients(self, text: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over positions, by backpropagation through time."""
        h, length = self.hidden, text.shape[1]
        runs = [self._run(text, 0), self._run(text, 1)]
        both = np.concatenate([runs[0][0], runs[1][0]], axis=2)
        error = _softmax(both @ self.weights["out"][:-1] + self.weights["out"][-1])
        error[:, np.arange(len(text)), label] -= 1
        error *= (weight / (weight.sum() * length))[None, :, None]
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grads["out"][:-1] = np.einsum("twh,twl->hl", both, error)
        grads["out"][-1] = error.sum((0, 1))
        above = error @ self.weights["out"][:-1].T
        for way, (_, kept) in enumerate(runs):
            recurrent, flow = self.weights[f"re{way}"], np.zeros((len(text), h), np.float32)
            for t, state, update, reset, candidate, inner in reversed(kept):
                flow = flow + above[t, :, way * h : (way + 1) * h]
                into = flow * (1 - update) * (1 - candidate**2)
                outer = np.concatenate([flow * (state - candidate) * update * (1 - update), into * inner * reset * (1 - reset), into], axis=1)
                through = np.concatenate([outer[:, : 2 * h], into * reset], axis=1)
                np.add.at(grads[f"in{way}"], text[:, t], outer)
                grads[f"re{way}"] += state.T @ through
                flow = flow * update + through @ recurrent.T
        return grads

    def fit(self, words: list[bytes], labels: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.01, seed: int = 11) -> ByteGRU:
        """Adam over batches of equally long words; each language weighs the same."""
        draw = np.random.default_rng(seed)
        lengths = np.array([len(w) for w in words])
        share = np.bincount(labels, minlength=len(self.languages))
        weight = (len(labels) / np.maximum(share, 1))[labels].astype(np.float32)
        groups = [np.flatnonzero(lengths == n) for n in np.unique(lengths)]
        texts = [np.frombuffer(b"".join(words[i] for i in g), np.uint8).reshape(len(g), -1) for g in groups]
        odds = np.array([g.size for g in groups], float) * np.unique(lengths)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            g = draw.choice(len(groups), p=odds / odds.sum())
            at = draw.integers(0, len(groups[g]), min(batch, len(groups[g])))
            own = groups[g][at]
            for k, grad in self.gradients(texts[g][at], labels[own], weight[own]).items():
                mean[k] += 0.1 * (grad - mean[k])
                square[k] += 0.005 * (grad * grad - square[k])
                lift = rate * min(1, 2 * (1 - step / (steps + 1))) / (1 - 0.9**step)
                self.weights[k] -= lift * mean[k] / (np.sqrt(square[k] / (1 - 0.995**step)) + 1e-8)
        return self


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


class WordMemory:
    """For each word met, the sum of its positions' probabilities."""

    def __init__(self, model: ByteGRU):
        self.model, self.row, self.held = model, {}, 0
        self.sums = np.zeros((1024, len(model.languages)), np.float32)

    def rows(self, words: list[bytes]) -> np.ndarray:
        new = set(words).difference(self.row)
        if len(self.row) + len(new) > MEMORY or self.held > MEMORY_BYTES:
            self.row, self.held, new = {}, 0, set(words)
        if new:
            self.held += sum(map(len, new))
            self._learn(list(new))
        row = self.row
        return np.array([row[w] for w in words], dtype=np.int64)

    def _learn(self, new: list[bytes]) -> None:
        start = len(self.row)
        self.row.update(zip(new, range(start, start + len(new))))
        if start + len(new) > len(self.sums):
            self.sums = np.concatenate([self.sums[:start], np.zeros((max(start, len(new)) + len(new), self.sums.shape[1]), np.float32)])
        self.sums[start : start + len(new)] = 0
        spans: dict[int, tuple[list[int], list[bytes]]] = {}
        for i, word in enumerate(new, start):
            for at in range(0, len(word), SPAN):
                rows, parts = spans.setdefault(min(SPAN, len(word) - at), ([], []))
                rows.append(i)
                parts.append(word[at : at + SPAN])
        for length, (rows, parts) in spans.items():
            text = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, length)
            for a in range(0, len(text), 4096):
                np.add.at(self.sums, rows[a : a + 4096], self.model.probabilities(text[a : a + 4096]).sum(axis=0))


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "lang", documents_per_language: int = 400, words_per_document: int = 80) -> ByteGRU | None:
    """Fit the network on a bounded sample of labelled documents; None where nothing is labelled.

    The sample holds about ``documents_per_language`` documents of each language,
    chosen by a hash of the text, and ``words_per_document`` words spread evenly
    over each whole text, so the driver receives a bounded amount. Rows without
    a text or a label are ignored.
    """
    own = labelled.select(F.col(text_column).cast("string").alias("text"), F.col(label_column).cast("string").alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in own.groupBy("lang").count().collect()}  # one row for each language
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int(min(1.0, documents_per_language / counts[lang]) * 1e6) + 1)])
    chosen = own.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])
    words = F.split(F.trim("text"), r"\s+")
    spread = F.expr(f"transform(sequence(0, {words_per_document - 1}), i -> words[CAST(i * size(words) / {words_per_document} AS INT)])")
    sample = chosen.select("lang", words.alias("words")).select("lang", F.transform(F.array_distinct(spread), lambda w: F.left(w, F.lit(SPAN))).alias("words"))
    pairs = [(w.encode()[:SPAN], languages.index(r["lang"])) for r in sample.toLocalIterator() for w in r["words"] if w]
    if not pairs:
        return None
    pairs.sort()
    return ByteGRU(languages).fit([w for w, _ in pairs], np.array([i for _, i in pairs]))


def identify(docs: DataFrame, model: ByteGRU | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The most probable language of every whole text.

    Returns the id column, ``lang_pred`` and ``score`` (the mean probability of
    that language over all byte positions, 0 to 1), one row for each input row.
    A null text, one without a letter, or a missing model gives ``und`` and 0.
    Other columns are not read.
    """
    own = docs.selectExpr(f"`{id_column}` AS id", f"CAST(`{text_column}` AS STRING) AS text")
    kind = own.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand weights
    key = uuid.uuid4().hex

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        memory = once("languages", key, lambda: WordMemory(network)) if network else None
        for batch in bounded(batches):
            names, scores = [UNDETERMINED] * batch.num_rows, [0.0] * batch.num_rows
            own_words = [raw.split() if any(map(str.isalpha, raw.decode())) else [] for raw in raw_bytes(batch)] if memory else []
            filled = [i for i, words in enumerate(own_words) if words]
            if filled:
                rows = memory.rows([w for i in filled for w in own_words[i]])
                starts = np.cumsum([0] + [len(own_words[i]) for i in filled[:-1]])
                total = np.add.reduceat(memory.sums[rows].astype(np.float64), starts, axis=0)
                total /= total.sum(axis=1, keepdims=True)
                for i, best, share in zip(filled, total.argmax(axis=1), total.max(axis=1)):
                    names[i], scores[i] = network.languages[best], float(share)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    return own.mapInArrow(label, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
