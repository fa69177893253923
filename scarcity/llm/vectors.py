"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither null nor non-finite components."""
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(sound, F.lit(False))


def matrix(vectors: pd.Series, width: int, dtype: type = np.float64) -> np.ndarray:
    """A row per vector; shorter vectors are filled up with zeros."""
    sizes = np.fromiter(map(len, vectors), np.int64, len(vectors))
    if len(sizes) and (sizes == width).all():
        return np.concatenate(vectors.to_numpy()).astype(dtype, copy=False).reshape(-1, width)
    table = np.zeros((len(vectors), width), dtype)
    for row, vector in zip(table, vectors, strict=True):
        row[: len(vector)] = vector
    return table
