"""Align the output of two tokenizers on the same texts, for cross-tokenizer model distillation.

Tokens from A and B whose byte spans overlap belong to the same group, so groups end at shared token boundaries. Groups
are labelled by pointer jumping (Wyllie, 1979): each token points to the rightmost token that overlaps it, and each
iteration replaces a pointer with its successor's, doubling its distance until it reaches the group's terminal token.

A *link* is the pair of tokens that end a group. Link counts over a corpus show which A ids correspond to each B id.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgerloom.llm.storage import materialize
from ledgerloom.llm.text import limit_batch_bytes, row_slices
from ledgerloom.llm.tokenising import (
    TOKEN_IDS_TYPE,
    CACHE_BYTES,
    Tokenizer,
    WordTokenCache,
    unpack_binary_array,
    lengths_to_offsets,
    tokenise,
)

ALIGNMENT_TYPE = pa.struct(
    dict.fromkeys(("a_ids", "b_ids", "a_groups", "b_groups"), TOKEN_IDS_TYPE)
)
GROUP_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "a_ids": TOKEN_IDS_TYPE,
        "b_ids": TOKEN_IDS_TYPE,
    }
)
SUMMARY_TYPE = pa.struct(
    {
        **dict.fromkeys(("n_a", "n_b", "n_groups"), pa.int64()),
        "groups_sha256": pa.string(),
        "links": pa.list_(pa.int64()),
    }
)
# A link is packed into one integer, with the B id in the low ID_BITS bits and the A id in the high bits.
ID_BITS = 32
# Delimiters for serializing groups: between ids on one side, between A and B, between groups, and after the last group.
SEPARATORS = (",", "|", ";", "")
TOKENS_PER_BATCH = 1 << 17
_ID_STRING_CACHE: dict[int, pa.Array] = {}


def align_tokens(
    docs_df: DataFrame,
    tokenizer_a: Tokenizer,
    tokenizer_b: Tokenizer,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Add an ``alignment`` struct with both tokenizers' grouped token ids for ``text``, prefixed with a space.

    ``a_groups`` and ``b_groups`` hold the zero-based group index of each token in ``a_ids`` and ``b_ids``. Groups are
    the minimal spans in which both sides decode to the same bytes.

    All four arrays are empty if the text is null, empty, or does not round-trip byte for byte through both tokenizers.
    Texts are never truncated. Rows are aligned independently, so duplicates are preserved and empty input gives empty
    output. An existing ``alignment`` column is replaced. Each worker caches up to ``cache_bytes`` of words and their ids.
    """
    # Broadcast an empty cache. Each worker populates its own copy and reuses it across tasks.
    broadcast_cache = docs_df.sparkSession.sparkContext.broadcast(
        WordTokenCache(2, cache_bytes)
    )

    def align_texts(texts: pa.Array) -> pa.Array:
        a_ids, b_ids = tokenise(
            texts, (tokenizer_a, tokenizer_b), broadcast_cache.value
        )
        batches = (
            _align_batch(a_ids[row_slice], b_ids[row_slice], tokenizer_a, tokenizer_b)
            for row_slice in row_slices(texts)
        )
        return pa.concat_arrays([pa.array([], ALIGNMENT_TYPE), *batches])

    limit_batch_bytes(docs_df.sparkSession)
    align_udf = arrow_udf(align_texts, from_arrow_type(ALIGNMENT_TYPE))
    return docs_df.withColumn("alignment", align_udf(col("text").cast("string")))


def label_groups(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's group index for two tokenisations of the same bytes. Token lengths must be positive."""
    a_indices = np.arange(len(a_lengths))
    b_indices = np.arange(len(b_lengths))
    # A token's rightmost overlapping token is the one that contains its last byte.
    a_to_b = b_indices.repeat(b_lengths).take(np.cumsum(a_lengths) - 1)
    b_to_a = a_indices.repeat(a_lengths).take(np.cumsum(b_lengths) - 1)
    # A group's last A and B tokens point to each other. Make the A token terminal by pointing it to itself.
    is_terminal = b_to_a.take(a_to_b) == a_indices
    successors = np.concatenate(
        [np.where(is_terminal, a_indices, len(a_indices) + a_to_b), b_to_a]
    )
    while not np.array_equal(
        next_successors := successors.take(successors), successors
    ):
        successors = next_successors
    groups = (np.cumsum(is_terminal, dtype=np.int32) - 1).take(successors)
    return groups[: len(a_indices)], groups[len(a_indices) :]


def explode_group_spans(aligned_df: DataFrame, tokenizer_a: Tokenizer) -> DataFrame:
    """Explode ``align_tokens`` output into one row per group. ``tokenizer_a`` must be the first tokenizer used there.

    Returns ``doc_id``, the zero-based ``group``, its ``start`` and exclusive ``stop`` as UTF-8 byte offsets, and its
    ``a_ids`` and ``b_ids``. Offsets exclude the prefix space. Other columns are ignored. Rows without tokens produce no
    groups, and duplicate rows each produce their own.
    """

    def compute_spans(alignments: pa.Array) -> pa.Array:
        token_ids = [alignments.field(name) for name in ("a_ids", "b_ids")]
        (doc_offsets, a_bounds), (_, b_bounds) = (
            _compute_offsets(alignments.field(name))
            for name in ("a_groups", "b_groups")
        )
        doc_group_offsets = a_bounds.searchsorted(doc_offsets)
        byte_offsets = lengths_to_offsets(tokenizer_a.lengths(token_ids[0]))
        base_offsets = (byte_offsets[doc_offsets[:-1]] + 1).repeat(
            np.diff(doc_group_offsets)
        )
        starts = (byte_offsets[a_bounds[:-1]] - base_offsets).clip(min=0)
        stops = byte_offsets[a_bounds[1:]] - base_offsets
        grouped_ids = (
            pa.ListArray.from_arrays(bounds, ids.flatten())
            for bounds, ids in zip((a_bounds, b_bounds), token_ids)
        )
        return pa.ListArray.from_arrays(
            doc_group_offsets,
            pa.StructArray.from_arrays([starts, stops, *grouped_ids], type=GROUP_TYPE),
        )

    spans_col = arrow_udf(
        compute_spans, from_arrow_type(pa.list_(GROUP_TYPE))
    ).asNondeterministic()("alignment")
    return aligned_df.select(
        "doc_id", posexplode(spans_col).alias("group", "span")
    ).select("doc_id", "group", "span.*")


def alignment_summary(alignment: Column) -> Column:
    """Summarise ``alignment`` as a struct of ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links``.

    When applied directly to ``align_tokens`` output, both UDFs run in the same worker, so token ids are not transferred.
    """

    def compute_summaries(alignments: pa.Array) -> pa.Array:
        doc_offsets = lengths_to_offsets(np.diff(alignments.field("a_ids").offsets))[
            :-1
        ]
        batch_starts = np.flatnonzero(
            np.diff(doc_offsets // TOKENS_PER_BATCH, prepend=-1)
        ).tolist()
        batches = (
            _summarise_batch(alignments[start:stop])
            for start, stop in pairwise([*batch_starts, len(alignments)])
        )
        return pa.concat_arrays([pa.array([], SUMMARY_TYPE), *batches])

    # Mark the UDF nondeterministic so the optimiser does not evaluate it once per field.
    return arrow_udf(
        compute_summaries, from_arrow_type(SUMMARY_TYPE)
    ).asNondeterministic()(alignment)


def count_links(summaries_df: DataFrame) -> DataFrame:
    """Count each distinct ``link`` in the ``links`` column, returning its ``a_id``, ``b_id``, ``count`` and ``is_best``.

    ``is_best`` flags the most frequent links for each B id, including ties. Linked tokens end at the same byte, so one
    is a suffix of the other. This bounds the result to one or two rows per vocabulary byte, regardless of the corpus.
    """
    return (
        summaries_df.select(explode("links").alias("link"))
        .groupBy("link")
        .count()
        .selectExpr(
            "link",
            f"int(link >> {ID_BITS}) AS a_id",
            f"int(link & {(1 << ID_BITS) - 1}) AS b_id",
            "count",
        )
        .selectExpr("*", "count = max(count) OVER (PARTITION BY b_id) AS is_best")
    )


def summarise_alignments(aligned_df: DataFrame) -> DataFrame:
    """Return the ``doc_id``, alignment size and link frequency statistics for each row of ``align_tokens`` output.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are counts. ``n_best`` counts the links that are most frequent for
    their B id across all rows, including ties, and ``count_sum`` sums the links' corpus-wide counts. ``groups_sha256``
    is the digest of the groups' token ids serialized as ``a1,a2|b1;a3|b2,b3``. Other columns are ignored.

    Rows without tokens get zero counts and an empty digest. Duplicate rows and rows with a null id are each counted
    and each get their own output row. Empty input gives empty output.
    """
    summaries_df = aligned_df.select(
        "doc_id", alignment_summary(col("alignment")).alias("summary")
    )
    indexed_df = materialize(
        summaries_df.select(
            monotonically_increasing_id().alias("row"), "doc_id", "summary.*"
        )
    )
    link_counts_df = broadcast(
        count_links(indexed_df).select("link", "count", "is_best")
    )
    links_df = indexed_df.select("row", explode("links").alias("link")).join(
        link_counts_df, "link"
    )
    agg_exprs = {
        "n_links": count("*"),
        "n_best": count_if("is_best"),
        "count_sum": F.sum("count"),
    }
    link_stats_df = links_df.groupBy("row").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    joined_df = indexed_df.join(link_stats_df, "row", "left").fillna(0, list(agg_exprs))
    return joined_df.select(
        "doc_id", "n_a", "n_b", "n_groups", *agg_exprs, "groups_sha256"
    )


def _align_batch(
    a_ids: pa.ListArray,
    b_ids: pa.ListArray,
    tokenizer_a: Tokenizer,
    tokenizer_b: Tokenizer,
) -> pa.StructArray:
    """Align a batch of documents. Each ends on a shared token boundary, so no group spans two documents."""
    labels = label_groups(tokenizer_a.lengths(a_ids), tokenizer_b.lengths(b_ids))
    token_counts = [np.diff(ids.offsets) for ids in (a_ids, b_ids)]
    doc_group_offsets = np.pad(labels[0], (0, 1))[
        lengths_to_offsets(token_counts[0])[:-1]
    ]
    groups = (
        pa.ListArray.from_arrays(
            lengths_to_offsets(side_counts),
            side_labels - doc_group_offsets.repeat(side_counts),
        )
        for side_labels, side_counts in zip(labels, token_counts)
    )
    return pa.StructArray.from_arrays([a_ids, b_ids, *groups], type=ALIGNMENT_TYPE)


def _summarise_batch(alignments: pa.StructArray) -> pa.StructArray:
    a_ids, b_ids = (
        alignments.field(name).flatten().to_numpy() for name in ("a_ids", "b_ids")
    )
    (a_doc_offsets, a_bounds), (b_doc_offsets, b_bounds) = (
        _compute_offsets(alignments.field(name)) for name in ("a_groups", "b_groups")
    )
    doc_group_offsets = a_bounds.searchsorted(a_doc_offsets)
    links = (
        a_ids[a_bounds[1:] - 1].astype(np.int64) << ID_BITS | b_ids[b_bounds[1:] - 1]
    )

    # Encode each id and its trailing separator as a lookup table index, then interleave them in serialization order.
    a_codes = a_ids * len(SEPARATORS)
    b_codes = b_ids * len(SEPARATORS)
    a_codes[a_bounds[1:] - 1] += 1
    b_codes[b_bounds[1:] - 1] += 2
    b_codes[np.unique(b_doc_offsets)[1:] - 1] += 1
    codes = np.empty(len(a_ids) + len(b_ids), np.int32)
    codes[np.arange(len(a_ids)) + b_bounds[:-1].repeat(np.diff(a_bounds))] = a_codes
    codes[np.arange(len(b_ids)) + a_bounds[1:].repeat(np.diff(b_bounds))] = b_codes
    serialized, byte_offsets = unpack_binary_array(
        _get_id_strings(int(codes.max(initial=0)).bit_length()).take(codes)
    )
    spans = pairwise(byte_offsets[a_doc_offsets + b_doc_offsets].tolist())
    digests = [
        hashlib.sha256(serialized[start:stop]).hexdigest() if start < stop else ""
        for start, stop in spans
    ]

    counts = (
        np.diff(offsets).astype(np.int64)
        for offsets in (a_doc_offsets, b_doc_offsets, doc_group_offsets)
    )
    return pa.StructArray.from_arrays(
        [*counts, digests, pa.ListArray.from_arrays(doc_group_offsets, links)],
        type=SUMMARY_TYPE,
    )


def _compute_offsets(groups: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return document and group start offsets into one side's flattened tokens. Both end with the total token count."""
    doc_offsets = lengths_to_offsets(np.diff(groups.offsets))
    is_group_start = np.diff(groups.flatten().to_numpy(), prepend=0, append=0) != 0
    is_group_start[doc_offsets] = True
    return doc_offsets, np.flatnonzero(is_group_start)


def _get_id_strings(num_bits: int) -> pa.Array:
    """Return a cached lookup table of the first ``2 ** num_bits`` (id, separator) pairs as strings."""
    if num_bits not in _ID_STRING_CACHE:
        ids, separator_indices = np.divmod(np.arange(1 << num_bits), len(SEPARATORS))
        string_parts = pa.array(ids).cast(pa.string()), pa.array(SEPARATORS).take(
            separator_indices
        )
        _ID_STRING_CACHE[num_bits] = pc.binary_join_element_wise(*string_parts, "")
    return _ID_STRING_CACHE[num_bits]
