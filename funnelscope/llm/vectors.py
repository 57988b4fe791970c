"""Vectors of whole numbers, on which sums and inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.abs(c.cast("double")) < float("inf")), F.lit(False))


def whole_numbers(vector: str, scale: float, offset: int = 0, kind: str = "long") -> Column:
    """``floor(scale * entry) + offset`` of every entry."""
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * scale) + offset).cast(kind))


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of arrays of equal length as a matrix with one row for each array."""
    arrays = batch.column(column)
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
