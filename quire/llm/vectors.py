"""Helpers for tables of vectors: packing them as bytes and comparing tiles of rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has members, none of them null, infinite or not a number."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & fine, F.lit(False))


def stacked(packed: pd.Series, kind: str = "f8") -> np.ndarray:
    """Rows packed as bytes of numbers of a NumPy type, as one matrix of doubles."""
    return np.frombuffer(b"".join(packed), dtype=kind).reshape(len(packed), -1).astype(np.float64)


def by_tile(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Bring the rows of each tile together, tiles one after another in each task."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)
