"""Shared helpers for embedding operators: vector validation and conversion of vector columns to matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    desc,
    greatest,
    lit,
    size,
)


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all of its components are non-null and finite.

    Uses ``array_contains`` because it supports codegen, whereas a lambda would be interpreted. It evaluates to null
    when there is no match and the array contains a null, which also catches null components.
    """
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, lit(x).cast("float"))
        for x in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def peak(vector: Column) -> Column:
    """Return the maximum absolute value of the vector's components, or null if it has none."""
    return greatest(array_max(vector).cast("double"), -array_min(vector).cast("double"))


def most_common_length(df: DataFrame, vector: Column) -> tuple[int, int]:
    """Return the most common vector length (the shortest on ties) and its count, or ``(0, 0)`` for empty input."""
    length_counts = df.groupBy(size(vector).alias("length")).count()
    return tuple(length_counts.orderBy(desc("count"), "length").first() or (0, 0))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the non-null vectors as rows of a float64 matrix. Each must have ``dim`` components."""
    components = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return components.astype(np.float64).reshape(len(vectors) - vectors.null_count, dim)
