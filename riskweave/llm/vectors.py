"""What the embedding operators share: which vectors take part, and their form in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector, length)`` of the rows that have a direction.

    Left out are rows with a null id, and vectors that are null, empty, all
    zero, or hold a null or non-finite component.
    """
    v = F.col("vector")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    return (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
            .where(F.col("id").isNotNull() & good).withColumn("length", F.size("vector")))


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """An Arrow list column of equally long vectors as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component goes first, so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
