"""Vector columns: which rows take part, and their components as numpy arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, column: str, largest: Callable[[int], float]) -> tuple[DataFrame, int]:
    """The rows whose vector can be worked on, and the vectors' length.

    Vectors that are null or empty, or hold null or non-finite components, take
    no part, nor do those of another length than most rows have (of equally
    frequent ones, the shorter). Components must stay below ``largest(length)``
    in absolute value, so that integer sums over them are exact. A table
    without such rows has length 0.
    """
    below = lambda limit: F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < limit, F.lit(False)))
    rows = table.where(F.col(column).isNotNull() & (F.size(column) > 0))
    sizes = rows.where(below(float("inf"))).groupBy(F.size(column).alias("length")).count()
    usual = sizes.orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else 0
    return rows.where((F.size(column) == length) & below(largest(length) if length else 0.0)), length


def components(column: pa.Array, length: int) -> np.ndarray:
    """One row of doubles for each vector of an Arrow list column without nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)
