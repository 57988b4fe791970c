"""SentencePiece encoding for merge-type (BPE) vocabularies, and decoding.

A text is normalized as its model says and cut into characters. Of all pairs of
adjacent symbols that form a piece of the vocabulary, the one with the highest score,
the leftmost of equals, becomes one symbol, again and again.

A text is first cut where no merge can reach across: between a letter and another
sign, or before a word, if the vocabulary has no piece with such a place inside. The
parts are encoded on their own: all texts of a batch are cut as one array of characters,
equal parts are looked up once, and a worker remembers the short ones. Short parts new
to it are merged side by side. A long part, or one with a character that is no piece,
has an agenda of its pairs: the top pair brings up to two new ones, and a pair whose
symbols have changed since is passed over.

Every Arrow batch is checked against the sentencepiece library, text by text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from funnelscope.llm.batches import bounded, once, strings
from funnelscope.llm.merging import PairMerger

#: Stands for a space in pieces, and so begins a word.
MARK = "▁"
#: What is a letter, the finest cuts first: a text is cut where letters begin or end, and before a word. The last finds none.
LETTERS = (re.compile(r"[^\W\d_\xb2\xb3\xb9]+"), regex.compile(r"[\p{L}\p{M}]+"), re.compile(r"(?!)"))
#: One more than the highest character.
CHARACTERS = 0x110000
#: Parts of up to this many characters are remembered, and so many of them; then a worker starts anew.
SHORT, MEMORY = 40, 600_000


def _ends(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where things of these sizes end when one follows another, after a 0."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts as numbers, and where each text ends, after a 0."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), _ends(list(map(len, texts)))


def _kinds() -> Iterator[np.ndarray]:
    """Ways to cut a text, the finest first: the kind of every character, 0 for a mark, which stays with what follows."""
    every = np.arange(CHARACTERS, dtype=np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
    for letters in LETTERS:
        kinds = np.ones(CHARACTERS, np.uint8)
        for found in letters.finditer(every):
            kinds[found.start() : found.end()] = 2
        kinds[ord(MARK)] = 0
        yield kinds
    yield np.ones(CHARACTERS, np.uint8)  # no cut at all


def _cuts(kinds: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """For every place, from the first character's to the end, whether the kind changes there, other than behind a mark."""
    own, cuts = kinds[characters], np.zeros(len(characters) + 1, bool)
    np.logical_and(own[1:] != own[:-1], own[:-1] > 0, out=cuts[1:-1])
    return cuts


class PieceEncoder:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = self.library
        every = range(known.get_piece_size())
        if any(known.is_unused(i) for i in every):
            raise ValueError("the model has unused pieces, which this encoder does not split again")
        ordinary = [i for i in every if not (known.is_control(i) or known.is_unknown(i) or known.is_byte(i))]
        self.ids = {known.id_to_piece(i): i for i in ordinary}
        self.order = {piece: -known.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [i for i in every if known.is_byte(i)]  # in the order of their values, or none
        inside, ends = _joined(list(self.ids))
        self.kinds = next(kinds for kinds in _kinds() if not np.delete(_cuts(kinds, inside), ends).any())
        self._known: dict[bytes, bytes] = {}  # parts in UTF-32, ids as 32-bit numbers
        pairs = [
            (self.ids[piece[:i]], self.ids[piece[i:]], order, self.ids[piece])
            for piece, order in self.order.items()
            for i in range(1, len(piece))
            if piece[:i] in self.ids and piece[i:] in self.ids
        ]
        left, right, scores, made = np.array(pairs, np.float64).reshape(-1, 4).T
        self._short = PairMerger(left.astype(np.int64), right.astype(np.int64), np.unique(scores, return_inverse=True)[1], made, len(every))
        # The id of each character that is a piece, and -1 for others; the last entry fills up rows.
        self._characters = np.full(CHARACTERS + 1, -1, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = i
        self._characters[CHARACTERS] = len(every)

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, without ids for its beginning or end."""
        ids, ends = self.encode_joined(texts)
        return [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]

    def encode_joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where those of each text end, after a 0."""
        characters, ends = _joined(self.library.normalize(texts))
        cuts = _cuts(self.kinds, characters)
        cuts[ends] = True
        starts = np.flatnonzero(cuts)  # the last one ends the last part
        parts = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(4 * starts), pa.py_buffer(characters)]
        ).dictionary_encode()
        different = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > MEMORY:
            self._known = {}
        packed = list(map(self._known.get, different))
        new = [i for i, own in enumerate(packed) if own is None]
        self._learn([different[i] for i in new])
        for i in new:
            part = different[i]
            packed[i] = self._known[part] if len(part) <= 4 * SHORT else self._known.pop(part)
        each = parts.indices.to_numpy()
        stored = _ends(list(map(len, packed))) // 4
        sizes = np.diff(stored)[each]
        places = _ends(sizes)
        ids = np.frombuffer(b"".join(packed), np.int32)[np.arange(places[-1]) + np.repeat(stored[each] - places[:-1], sizes)]
        return ids, places[np.searchsorted(starts, ends)]

    def _learn(self, parts: list[bytes]) -> None:
        by_width: dict[int, list[bytes]] = {}
        for part in parts:
            by_width.setdefault((len(part) + 15) // 16 * 16 if len(part) <= 4 * SHORT else 0, []).append(part)
        single = by_width.pop(0, [])
        for width, group in by_width.items():
            text = np.frombuffer(b"".join([part.ljust(width, b"\xff") for part in group]), np.uint32)
            rows = self._characters[np.minimum(text, CHARACTERS)].reshape(len(group), -1)
            self._known.update(zip(group, self._short.merge(rows)))
            single += [group[i] for i in np.flatnonzero((rows < 0).any(axis=1))]
        for part in single:
            self._known[part] = np.array(self._as_ids(self.merge(part.decode("utf-32-le"))), np.int32).tobytes()

    def merge(self, text: str) -> list[str]:
        """The symbols that are left when no two neighbours form a piece."""
        symbols, order = list(text), self.order
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [
            (order[pair], i, i + 1, 2) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in order
        ]
        heapify(agenda)
        while agenda:
            _, left, right, size = heappop(agenda)
            a, b = symbols[left], symbols[right]
            if not a or not b or len(a) + len(b) != size:
                continue
            symbols[left], symbols[right] = a + b, ""
            follower = after[left] = after[right]
            if follower < n:
                before[follower] = left
            for i, j in ((before[left], left), (left, follower)):
                if i >= 0 and j < n:
                    pair = symbols[i] + symbols[j]
                    if pair in order:
                        heappush(agenda, (order[pair], i, j, len(pair)))
        return [s for s in symbols if s]

    def _as_ids(self, symbols: list[str]) -> tuple[int, ...]:
        """Ids of symbols; one that is no piece becomes its bytes, or with its like neighbours the unknown id."""
        ids: list[int] = []
        unknown = False
        for symbol in symbols:
            own = self.ids.get(symbol)
            if own is not None:
                ids.append(own)
            elif self.bytes:
                ids.extend(self.bytes[b] for b in symbol.encode())
            elif not unknown:
                ids.append(self.library.unk_id())
            unknown = own is None
        return tuple(ids)


def read_model(path: str) -> bytes:
    """The bytes of a model file."""
    with open(path, "rb") as file:
        return file.read()


def tokenize(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Piece ids of every whole text, and the text that the library decodes from them.

    Returns the id column, ``ids`` (array of int) and ``decoded`` (string), one row
    for each input row, repeated ones included. A null or empty text has no ids and
    decodes to an empty one; a table without rows gives none. A text of any length
    is encoded whole: words of great length cost a little more than their length,
    and batches are bounded by the size of their texts. Other columns are not read.
    Ids that differ from the library's raise an error.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(model)  # as large as the vocabulary, whatever the corpus
    key = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once("piece_encoder", key, lambda: PieceEncoder(table.value))
        library = encoder.library
        for batch in bounded(batches):
            texts = strings(batch)
            ids, ends = encoder.encode_joined(texts)
            checked = library.encode(texts, num_threads=1, return_type="numpy")
            for text, a, b, own in zip(texts, ends, ends[1:], checked):
                if not np.array_equal(ids[a:b], own):
                    raise ValueError(f"not encoded as the library does: {text[:80]!r}")
            decoded = pa.array(library.decode(checked, num_threads=1) if checked else [], pa.string())
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, decoded], ["id", "ids", "decoded"])

    own = docs.selectExpr(f"`{id_column}` AS id", f"CAST(`{text_column}` AS STRING) AS text")
    kind = own.schema["id"].dataType.simpleString()
    return own.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)
