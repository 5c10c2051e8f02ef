"""What the operators on embeddings share: which vectors can be used, and their numbers as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def common_length(vectors: DataFrame, vector: str) -> int:
    """The most frequent length among the finite vectors, the longest of several; 0 if there is none."""
    lengths = vectors.where(is_finite(vector)).groupBy(F.size(vector).alias("length")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix with a row for each vector."""
    numbers = vectors.flatten().to_numpy(zero_copy_only=False)
    return numbers.reshape(len(vectors), -1)
