"""Embedding vectors as columns of Spark tables and as rows of numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    fine = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embedding.isNotNull() & fine


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A row of doubles for each vector; shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out
