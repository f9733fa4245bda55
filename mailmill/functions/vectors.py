"""Vector operations on embeddings stored as fixed-length numeric arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from mailmill.functions.arrays import bind


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return _array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def unit_vector(vector: Column) -> Column:
    """L2-normalize a vector, returning null for a null or zero vector."""
    l2_norm = sqrt(_array_sum(transform(vector, lambda x: x * x)))
    return bind(
        l2_norm, lambda norm: when(norm > 0, transform(vector, lambda x: x / norm))
    )


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN elements."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def apply_to_non_null(
    values: pa.Array, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> pa.Array:
    """Apply `func` to the non-null values, preserving null positions. For use on executors."""
    if values.null_count == len(values):
        return pa.nulls(len(values), return_type)
    is_null = values.is_null().to_numpy(zero_copy_only=False)
    return func(values.drop_null()).take(
        pa.array(np.cumsum(~is_null) - 1, mask=is_null)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of non-null vectors to a NumPy matrix with one row per vector. For use on executors."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)
