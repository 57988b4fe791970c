"""Byte-level BPE: texts to token ids and back, with a given rank table.

A text is cut by the split pattern, and every piece is merged on its own: again
and again, the adjacent pair of tokens with the lowest rank (the leftmost of
equals) becomes one token. A segment tree over the byte positions of a long piece
holds the leftmost lowest pair rank at its root; a merge changes three leaves
(the merged pair, its left neighbour, and the position that vanished) and their
ancestors, so a piece of n bytes takes O(n log n), however long it is.

Most pieces are short words. Those new to a worker are merged side by side, each in a
row of an array; long pieces get a tree.
"""

from __future__ import annotations

import base64
import sys
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from funnelscope.llm.batches import bounded, once, strings
from funnelscope.llm.merging import PairMerger

#: White space as Unicode defines it; the separators U+001C to U+001F are not part of it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Contractions, then letters, digits and other signs, each with one space before, then white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Pieces of up to this many bytes are merged side by side.
SHORT = 32
#: Pieces that a worker remembers, and the bytes of long ones among them; when full, it starts anew.
MEMORY, LONG_MEMORY = 700_000, 16_000_000
#: Bytes of text that are encoded together; their pieces and ids take many times as much room.
BATCH_BYTES = 1_000_000
_NONE = 2**62


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class BytePairEncoder:
    """Encodes and decodes with one rank table; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.size = max(self.tokens, default=0) + 1
        # Every way to make a token of two others: left * size + right -> the token's rank.
        self.pairs = {
            ranks[token[:i]] * self.size + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        left, right = np.divmod(np.fromiter(self.pairs, np.int64, len(self.pairs)), self.size)
        made = np.fromiter(self.pairs.values(), np.int64, len(self.pairs))
        self._short = PairMerger(left, right, made, made, self.size)
        self._bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)
        self._known: dict[str, bytes] = {}
        self._long_bytes = 0

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        pieces = [self.split(text) for text in texts]
        self._learn(set(chain.from_iterable(pieces)))
        known = self._known
        return [np.frombuffer(b"".join(map(known.__getitem__, own)), np.int32).tolist() for own in pieces]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join([self.tokens[i] for i in ids])

    def _learn(self, pieces: set[str]) -> None:
        if len(self._known) + len(pieces) > MEMORY or self._long_bytes > LONG_MEMORY:
            self._known, self._long_bytes = {}, 0
        short: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces.difference(self._known):
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                self._known[piece] = whole.to_bytes(4, sys.byteorder)
            elif len(raw) <= SHORT:
                short.setdefault((len(raw) + 3) // 4 * 4, []).append((piece, raw))
            else:
                self._known[piece] = np.array(self.merge_long(raw), np.int32).tobytes()
                self._long_bytes += len(raw)
        for width, group in short.items():
            for i in range(0, len(group), 20_000):
                part = group[i : i + 20_000]
                self._known.update(zip([p for p, _ in part], self._merge_short([raw for _, raw in part], width)))

    def merge_long(self, raw: bytes) -> list[int]:
        """Merge one piece of any length."""
        n, size, pairs = len(raw), self.size, self.pairs.get
        none = _NONE
        token = [int(self._bytes[b]) for b in raw]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        width = 1 << max(1, (n - 1).bit_length())
        tree = [none] * (2 * width)

        def value(i: int) -> int:
            j = after[i]
            rank = pairs(token[i] * size + token[j]) if j < n else None
            return none if rank is None else rank * width + i

        tree[width : width + n] = map(value, range(n))
        for i in range(width - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        while tree[1] < none:
            rank, i = divmod(tree[1], width)
            gone = after[i]
            token[i], after[i] = rank, after[gone]
            if after[i] < n:
                before[after[i]] = i
            changed = [(gone, none), (i, value(i))]
            if before[i] >= 0:
                changed.append((before[i], value(before[i])))
            for leaf, new in changed:
                k = leaf + width
                tree[k] = new
                while k > 1:
                    k >>= 1
                    least = min(tree[2 * k], tree[2 * k + 1])
                    if tree[k] == least:
                        break
                    tree[k] = least
        ids, i = [], 0
        while i < n:
            ids.append(token[i])
            i = after[i]
        return ids

    def merge_short(self, raws: list[bytes], width: int) -> list[tuple[int, ...]]:
        """Merge many pieces of at most ``width`` bytes side by side."""
        return [tuple(np.frombuffer(packed, np.int32).tolist()) for packed in self._merge_short(raws, width)]

    def _merge_short(self, raws: list[bytes], width: int) -> list[bytes]:
        text = np.frombuffer(b"".join([r.ljust(width, b"\0") for r in raws]), dtype=np.uint8).reshape(-1, width)
        lengths = np.array([len(r) for r in raws])
        return self._short.merge(np.where(np.arange(width) < lengths[:, None], self._bytes[text], self.size))


def tokenize(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the bytes that decoding them gives back.

    Returns the id column, ``ids`` (array of int) and ``decoded`` (binary), one
    row for each input row. A null or empty text has no ids. Other columns are
    not read. Special tokens are ordinary text.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary, whatever the corpus
    key = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once("encoder", key, lambda: BytePairEncoder(table.value))
        for batch in bounded(batches, limit=BATCH_BYTES):
            ids = encoder.encode_batch(strings(batch))
            decoded = pa.array([encoder.decode(own) for own in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.list_(pa.int32())), decoded], ["id", "ids", "decoded"])

    own = docs.selectExpr(f"`{id_column}` AS id", f"CAST(`{text_column}` AS STRING) AS text")
    kind = own.schema["id"].dataType.simpleString()
    return own.mapInArrow(encode, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_column)
