"""Rows with vectors that have a direction."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_direction(vector: str) -> Column:
    """True unless a vector is null, empty or zero or holds null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable(embeddings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, ``embedding`` as doubles, and the ``extra`` columns of rows whose vector has a direction."""
    return (embeddings.filter(has_direction("embedding"))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), *extra))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64) if len(column) else np.zeros((0, 1))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
