"""Helpers for columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Whether ``vector`` is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def longest(rows: DataFrame, vector: str) -> int:
    """Number of entries of the longest vector."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def padded(vector: Column, size: int) -> Column:
    """``vector`` with zeros after its end up to ``size`` entries."""
    return F.when(F.size(vector) == size, vector).otherwise(F.concat(vector, F.array_repeat(F.lit(0), size - F.size(vector))))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Equally long vectors without nulls as rows of a matrix in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1).astype(np.float64) if len(values) else np.zeros((len(vectors), 0))
