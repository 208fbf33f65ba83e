"""Vectors of whole numbers made from vectors of fractions, and their way into NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_point(vectors: DataFrame, steps: int, offset: int = 0, limit: int = 1 << 40) -> DataFrame:
    """vec_id and x for the usable rows of `vectors` (vec_id, embedding): each entry c becomes floor(steps * c) + offset.

    Vectors that are null or empty, hold a null or non-finite entry, or an entry that reaches `limit` steps
    are left out, and so are vectors of another length than most. Of lengths equally common the smaller one
    counts. Other columns are ignored."""
    entries = F.col("embedding")
    known = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c.cast("double")) * steps < limit))
    usable = vectors.select("vec_id", "embedding").where((F.size(entries) > 0) & known)
    usual = usable.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), "length").limit(1).agg(F.max("length"))
    return (usable.where(F.size(entries) == usual.scalar())
            .select("vec_id", F.transform(entries, lambda c: F.floor(c.cast("double") * steps) + offset).alias("x")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length without nulls, as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists, NaN as null."""
    flat = rows.reshape(-1)
    values = pa.array(flat, mask=np.isnan(flat)) if flat.dtype.kind == "f" else pa.array(flat)
    return pa.ListArray.from_arrays(np.arange(0, flat.size + 1, rows.shape[1], dtype=np.int32), values)
