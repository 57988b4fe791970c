"""Arrow batches of documents, cut so that a task holds a bounded amount of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")
#: Bytes of text that a Python worker looks at together; one longer text comes alone.
BATCH_BYTES = 4_000_000


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches, in order, each with at most ``limit`` bytes of ``column`` or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, n in enumerate(lengths):
            if i > start and total + n > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if len(lengths) > start:
            yield batch.slice(start)


def raw_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; null is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a column; null is empty."""
    return [x or "" for x in batch.column(column).to_pylist()]


_made: dict[str, tuple[str, object]] = {}


def once(kind: str, key: str, make: Callable[[], T]) -> T:
    """A value that a worker makes once for ``key`` and keeps until another key of its kind comes."""
    if _made.get(kind, ("",))[0] != key:
        _made[kind] = (key, make())
    return _made[kind][1]
