"""Tests for vector validation."""

import math

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.vectors import is_finite, peak
from tests.compare import records
from tests.llm.corpus import VECTOR_SCHEMA, create_df


@pytest.mark.parametrize("kind", ["float", "double"])
def test_is_finite_rejects_null_nan_and_infinite_values(spark, kind):
    valid_vectors = [[], [0.0, -0.0], [1.0, -3.0], [2.0**127, -1.0]]
    invalid_vectors = [
        None,
        [None],
        [1.0, None],
        [math.nan, None],
        [1.0, math.nan],
        [math.inf],
        [1.0, -math.inf],
    ]
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, enumerate(valid_vectors + invalid_vectors)
    )
    vector_col = col("embedding").cast(f"array<{kind}>")
    rows = records(
        vectors_df.select(
            "vec_id",
            is_finite(vector_col).alias("finite"),
            peak(vector_col).alias("peak"),
        ),
        "vec_id",
    )
    assert [row["finite"] for row in rows] == [True] * len(valid_vectors) + [
        False
    ] * len(invalid_vectors)
    assert [row["peak"] for row in rows[: len(valid_vectors)]] == [None, 0, 3, 2.0**127]
