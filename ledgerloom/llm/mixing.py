"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Weights determine each source's token target. Blocks are allocated to sources by highest quotient, shard by shard.
A seeded shuffle then orders each source's documents into a stream of blocks, from which each shard reads its quota.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.grouping import SaltedGroups, with_offsets
from ledgerloom.llm.storage import checkpoint, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class MixPlan(NamedTuple):
    """The sampling plan for a data mix. Sizes are in tokens.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, its source's ``source_size`` and
    ``target``, and the tokens ``taken`` from it across all epochs. ``quotas`` holds the number of ``blocks`` per
    ``source`` and ``shard``. ``pieces`` lists the token ranges to read: a ``shard`` reads ``tokens`` tokens of
    ``doc_id``, starting at ``first_token``, in the given ``epoch`` of the source.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(cycle))[source_idx % len(cycle)])
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    block_tokens: int = 16,
    shards: int = 24,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``scale`` times the total token count, split by the ``weight`` of each ``source`` in ``weights``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources by
    weight. Each source meets its target to within about one block, and no document repeats until all of its source's
    documents have been used. Smaller blocks add no cost. ``size`` is a document's token count and defaults to the word
    count of its full ``text``. Other columns are ignored.

    The result is deterministic for given rows and seed: tied quotients go to the first source in sort order. A null
    source is treated as its own source. Sources without a positive weight contribute nothing, and multiple weights for
    one source are summed. Null and empty texts have size 0. All rows count, including duplicates and rows with a null
    id. Empty input produces empty output.
    """
    if min(scale, max_epochs) < 0 or min(block_tokens, shards) < 1:
        raise ValueError(
            "scale and max_epochs must not be negative, and block_tokens and shards must be positive"
        )
    size = (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )
    source_key, shuffle_key = _source_and_shuffle_keys(seed)
    doc_sizes = checkpoint(
        docs.select("doc_id", source_key, size.alias("size"), shuffle_key)
    )
    weights = weights.groupBy(source_key).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = SaltedGroups(doc_sizes, ["origin"], "lot").agg(
        F.sum("size").alias("source_size")
    )
    sources = checkpoint(
        _with_targets(sources.join(weights, "origin", "left"), scale, max_epochs)
    )
    quotas = _allocate_shard_quotas(sources, max_epochs, block_tokens, shards)

    max_tokens = floor(col("source_size") * max_epochs)
    block_counts = quotas.groupBy("origin").agg(F.sum("blocks").alias("blocks"))
    sources = sources.join(block_counts, "origin", "left").withColumn(
        "drawn", least(coalesce("blocks", lit(0)) * block_tokens, max_tokens)
    )
    shuffled = with_offsets(
        doc_sizes, "origin", ["lot", "doc_id", "size"], col("size"), "offset"
    )
    doc_plan = SaltedGroups(shuffled, ["origin"], "lot").attach(sources.drop("blocks"))
    taken_expr = "drawn DIV source_size * size + least(greatest(drawn % source_size - offset, 0), size)"
    doc_plan = doc_plan.withColumn("taken", expr(f"if(size = 0, 0, {taken_expr})"))
    return MixPlan(
        doc_plan.select(
            "doc_id", "origin.source", "size", "source_size", "target", "taken"
        ),
        quotas.select("origin.source", "shard", "blocks"),
        _join_documents_to_quotas(
            doc_plan,
            quotas.join(sources.select("origin", "drawn"), "origin"),
            block_tokens,
            shards,
        ),
    )


def sample_whole_documents(docs: DataFrame, mix: MixPlan, seed: int = 0) -> DataFrame:
    """Repeat each row of ``docs`` according to ``mix``, without splitting documents. ``seed`` must match the plan's.

    At most one document per source is partially sampled, and it is rounded up if at least half is used. The copy count
    within a source is therefore constant up to a cutoff shuffle key, and one lower after it. Only the cutoffs are
    joined to the texts, which avoids shuffling them unless there are too many sources for Spark to broadcast. Rows
    without words are dropped.
    """
    source_key, shuffle_key = _source_and_shuffle_keys(seed)
    copies = F.round(col("taken") / col("size")).cast("int").alias("copies")
    by_source = SaltedGroups(
        mix.documents.filter("size > 0").select(source_key, shuffle_key, copies),
        ["origin"],
        "lot",
    )
    cutoffs = by_source.agg(
        F.min("copies").alias("fewest"), F.max(struct("copies", "lot")).alias("cut")
    )
    non_blank = docs.filter(col("text").rlike(WORD_PATTERN)).select(
        struct("*").alias("row"), source_key, shuffle_key
    )
    with_cutoffs = SaltedGroups(non_blank, ["origin"], "lot").attach(
        materialize(cutoffs)
    )
    return with_cutoffs.selectExpr(
        "inline(array_repeat(row, if(lot <= cut.lot, cut.copies, fewest)))"
    )


def _source_and_shuffle_keys(seed: int) -> tuple[Column, Column]:
    """Return the source key ``origin``, wrapped in a struct for null-safe joins, and the seeded shuffle key ``lot``."""
    source_key = struct(col("source").cast("string").alias("source"))
    return source_key.alias("origin"), xxhash64(lit(seed), "doc_id").alias("lot")


def _with_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: ``min(level * weight, cap)``, at the level where targets sum to the budget.

    Sources saturate in order of ``cap / weight``. Assuming that exactly the sources before a given one are capped
    yields a lower bound on the level, so the true level is the maximum of those bounds.
    """
    sources = sources.withColumns(
        {
            "weight": when(col("weight") > 0, col("weight")),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    all_sources = Window.partitionBy()
    by_cap_ratio = all_sources.orderBy(col("cap") / col("weight"), "origin")
    preceding = by_cap_ratio.rowsBetween(Window.unboundedPreceding, -1)
    capped = F.sum(when(col("weight") > 0, col("cap"))).over(preceding)
    uncapped_weight = F.sum("weight").over(
        by_cap_ratio.orderBy(desc(col("cap") / col("weight")), desc("origin"))
    )
    level_bound = (
        F.sum("source_size").over(all_sources) * float(scale) - coalesce(capped, lit(0))
    ) / uncapped_weight
    target = least(
        coalesce(F.max("guess").over(all_sources) * col("weight"), lit(0)), "cap"
    )
    return (
        sources.withColumn("guess", level_bound)
        .withColumn("target", target)
        .drop("guess", "cap", "weight")
    )


def _allocate_shard_quotas(
    sources: DataFrame, max_epochs: float, block_tokens: int, shards: int
) -> DataFrame:
    """Compute the ``blocks`` per source and ``shard``, and the shard's ``first_block`` in that source's stream.

    A source with ``n`` blocks has the quotient ``target / (2n + 1)`` for its next one. Every prefix of the shards gets
    the highest quotients, so it is also a proportional mix. Rounding shifts the total by at most half a block per
    source, so all but a few quotients per source are known to fall above or below the cutoff. Only those few are
    ranked, regardless of the number of blocks.
    """
    all_sources = Window.partitionBy()
    by_shard = Window.partitionBy("shard")
    total_target = F.sum("target").over(all_sources)
    source_shares = sources.filter("target > 0").select(
        "origin",
        "target",
        (col("target") / total_target).alias("share"),
        F.round(total_target / block_tokens).cast("long").alias("all_blocks"),
        (count("*").over(all_sources) / 2 + 1).alias("margin"),
        ceil(col("source_size") * max_epochs / block_tokens).alias("supply"),
    )
    candidates = (
        source_shares.selectExpr("*", f"explode(sequence(0, {shards - 1})) AS shard")
        .selectExpr("*", f"(shard + 1) * all_blocks DIV {shards} AS seats")
        .selectExpr(
            "*",
            "least(floor(share * greatest(seats - margin, 0) + 0.5), supply) AS sure",
        )
        .withColumn("contested", col("seats") - F.sum("sure").over(by_shard))
        .selectExpr(
            "*",
            "explode(sequence(sure, least(floor(share * (seats + margin) + 0.5), supply))) AS held",
        )
    )
    quotient = expr("if(held < supply, target / (2 * held + 1), 0)")
    rank = row_number().over(
        by_shard.orderBy(quotient.desc(), asc_nulls_last("origin.source"))
    )
    cumulative_blocks = (
        candidates.withColumn("won", rank <= col("contested"))
        .groupBy("origin", "shard")
        .agg((F.max("sure") + count_if("won")).alias("so_far"))
    )
    first_block = lag("so_far", 1, 0).over(
        Window.partitionBy("origin").orderBy("shard")
    )
    block_ranges = cumulative_blocks.withColumn("first_block", first_block)
    return block_ranges.selectExpr(
        "origin", "shard", "first_block", "so_far - first_block AS blocks"
    )


def _join_documents_to_quotas(
    doc_plan: DataFrame, quotas: DataFrame, block_tokens: int, shards: int
) -> DataFrame:
    """Range-join documents to the quotas they overlap in each source's stream, using bins about one quota long."""
    bin_size = f"(drawn DIV {shards} + 1)"
    doc_ranges = (
        doc_plan.filter("taken > 0")
        .selectExpr("*", "explode(sequence(0, int((taken - 1) DIV size))) AS epoch")
        .selectExpr(
            "origin",
            "doc_id",
            "epoch",
            "drawn",
            "epoch * source_size + offset AS start",
            "size",
        )
        .selectExpr("*", "least(start + size, drawn) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {bin_size}, (stop - 1) DIV {bin_size})) AS stretch",
        )
    )
    quota_ranges = (
        quotas.filter("blocks > 0")
        .selectExpr("*", f"first_block * {block_tokens} AS low")
        .selectExpr("*", f"least(low + blocks * {block_tokens}, drawn) AS high")
        .selectExpr(
            "*",
            f"explode(sequence(low DIV {bin_size}, (high - 1) DIV {bin_size})) AS stretch",
        )
    )
    return (
        doc_ranges.join(quota_ranges.drop("drawn"), ["origin", "stretch"])
        .selectExpr(
            "*",
            "greatest(start, low) AS first",
            "least(stop, high) - greatest(start, low) AS tokens",
        )
        .filter(f"tokens > 0 AND first DIV {bin_size} = stretch")
        .selectExpr(
            "shard",
            "origin.source",
            "doc_id",
            "epoch",
            "first - start AS first_token",
            "tokens",
        )
    )
