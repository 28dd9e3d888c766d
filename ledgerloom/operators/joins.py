"""Join helpers: salting for skewed keys and bitmap pre-filtering for joins where few rows match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerloom.functions.formulas import derive, summarize

ROWS_PER_TASK = 250_000
FILTER_BITS = 2**24


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join ``df`` to ``lookup`` on ``keys``, spreading each hot key over as many tasks as it needs.

    Rows of a hot key are salted by ``row_id``, and only that key's lookup rows are replicated per salt. There is at
    most one hot key per ``rows_per_task`` rows, so the list is small enough for adaptive query execution to broadcast.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    df = derive(df, key_hash=key_hash)
    lookup = derive(lookup, key_hash=key_hash)
    salt_counts = summarize(df, ["key_hash"], salts=f"ceil(count(*) / {rows_per_task})")
    hot_keys = salt_counts.filter("salts > 1")
    df = derive(
        df.join(hot_keys, "key_hash", "left"),
        salt=f"pmod(xxhash64({row_id}), coalesce(salts, 1))",
    )
    lookup = derive(
        lookup.join(hot_keys, "key_hash", "left"),
        salt="explode(sequence(0, coalesce(salts, 1) - 1))",
    )
    return (
        df.drop("key_hash", "salts")
        .join(lookup.drop("key_hash", "salts"), [*keys, "salt"], "left")
        .drop("salt")
    )


def split_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], num_bits: int = FILTER_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup`` on ``keys`` and rows that cannot.

    The lookup keys are hashed into a bitmap of ``num_bits`` bits (a single-hash Bloom filter), which bounds the
    broadcast size regardless of the key count. False positives in the first DataFrame increase as the bitmap fills.
    Rows with equal keys always end up in the same DataFrame.
    """
    dtypes = dict(df.dtypes)
    bit_index = f"pmod(xxhash64({', '.join(f'cast({key} AS {dtypes[key]})' for key in keys)}), {num_bits})"
    word_index = f"{bit_index} div 64"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = summarize(
        derive(lookup, _word=word_index), ["_word"], _bits=f"bit_or({bit_mask})"
    )
    with_bitmap = derive(df, _word=word_index).join(broadcast(bitmap), "_word", "left")
    might_match = expr(f"(coalesce(_bits, 0) & {bit_mask}) != 0")
    return with_bitmap.filter(might_match).select(df.columns), with_bitmap.filter(
        ~might_match
    ).select(df.columns)
