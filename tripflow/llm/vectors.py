"""Vectors with whole-number components, so that distances and products are exact in any order of work."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector_col: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(F.col(vector_col).cast("array<double>"), finite), F.lit(False))


def whole(vector_col: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))


def padded(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """``rows`` with zeros behind the shorter vectors, and the number of components that all then have."""
    least, most = rows.agg(F.min(F.size(vector_col)), F.max(F.size(vector_col))).first()
    size = max(most or 0, 1)
    if least == size:
        return rows, size
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(vector_col))
    return rows.withColumn(vector_col, F.concat(vector_col, zeros)), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of an Arrow column, one a row. All have ``size`` components."""
    found = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
    if found.size and 16 * size * max(abs(int(found.min())), abs(int(found.max()))) ** 2 >= 1 << 63:
        raise OverflowError("the vectors' components are too large for distances that fit 64 bits; use a smaller scale")
    return found
