"""Skew-resistant group operations for data with hot keys."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    desc_nulls_last,
    explode,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ledgerloom.session import get_partition_count

SALT = "_salt"
STRIPE_CELLS = 2048
STRIPE_SCHEMA = "stripe long, cells binary"


def salt(df: DataFrame, *columns: str) -> Column:
    """Return a salt for spreading a key's rows across tasks: a hash of ``columns`` modulo the partition count."""
    return pmod(xxhash64(*columns), lit(get_partition_count(df.sparkSession))).cast(
        "int"
    )


class SaltedGroups:
    """Aggregate by key and join the results back to the rows, without shuffling a whole group to one task.

    Each aggregated row records the salts present in its group. The join uses both key and salt, so a hot key is spread
    across all tasks without replicating the aggregates of rare keys. Null keys are grouped but never match in the join.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], salt_by: str):
        self.keys = list(keys)
        self.rows = df.withColumn(SALT, salt(df, salt_by))

    def agg(self, *aggregates: Column) -> DataFrame:
        """Return one row per group with its keys, the ``aggregates`` and the salt column required by ``attach``."""
        return self.rows.groupBy(*self.keys).agg(
            *aggregates, collect_set(SALT).alias(SALT)
        )

    def attach(self, agg_df: DataFrame) -> DataFrame:
        """Left join the input rows to ``agg_df``, a result of ``agg`` that may have been filtered or extended."""
        return self.rows.join(
            agg_df.withColumn(SALT, explode(SALT)), [*self.keys, SALT], "left"
        ).drop(SALT)


def with_offsets(
    df: DataFrame, key: str, order_by: Sequence[str], step: Column, output_column: str
) -> DataFrame:
    """Add ``output_column``, the exclusive running sum of ``step`` within each ``key``.

    The first ``order_by`` column must be a 64-bit hash. Its leading bits split each key's rows into balanced ranges.
    Each range is summed in its own window partition, starting from the total of the preceding ranges.
    """
    range_bits = get_partition_count(df.sparkSession).bit_length() + 1
    bucketed_df = df.withColumns(
        {"_range": shiftright(order_by[0], 64 - range_bits), "_step": step.cast("long")}
    )
    carry_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        bucketed_df.groupBy(key, "_range")
        .agg(F.sum("_step").alias("_step"))
        .withColumns(
            {
                "_step": coalesce(F.sum("_step").over(carry_window), lit(0)),
                "_carry": lit(True),
            }
        )
    )
    range_window = Window.partitionBy(key, "_range").orderBy(
        desc_nulls_last("_carry"), *order_by
    )
    return (
        bucketed_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumn(
            output_column,
            F.sum("_step").over(
                range_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(isnull("_carry"))
        .drop("_range", "_step", "_carry")
    )


def aggregate_array(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
) -> np.ndarray:
    """Sum all rows into an array of fixed ``shape``; ``accumulate(total, batches)`` adds one partition in place.

    The partial arrays are split into fixed-size stripes and summed on the executors, so the driver collects only one
    array regardless of the number of partitions.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulate(total := np.zeros(shape), batches)
        stripes = {
            start: total.ravel()[start : start + STRIPE_CELLS]
            for start in range(0, total.size, STRIPE_CELLS)
        }
        if nonzero_stripes := {
            start: values.tobytes() for start, values in stripes.items() if values.any()
        }:
            yield pa.record_batch(
                {
                    "stripe": list(nonzero_stripes),
                    "cells": list(nonzero_stripes.values()),
                }
            )

    result = np.zeros(math.prod(shape))
    for row in (
        df.mapInArrow(aggregate_partition, STRIPE_SCHEMA)
        .groupBy("stripe")
        .applyInArrow(_sum_stripe, STRIPE_SCHEMA)
        .collect()
    ):
        result[row.stripe : row.stripe + STRIPE_CELLS] = np.frombuffer(row.cells)
    return result.reshape(shape)


def _sum_stripe(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(stripe.as_buffer())
        for batch in batches
        for stripe in batch["cells"]
    )
    yield pa.record_batch({"stripe": [key[0].as_py()], "cells": [total.tobytes()]})
