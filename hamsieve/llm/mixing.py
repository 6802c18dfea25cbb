"""Mix data sources to target weights in equal-sized blocks, using only DataFrame functions.

1. The budget is allocated by weight. Each source has an epoch cap, and its excess is redistributed to the others.
2. Blocks are assigned one at a time to the source with the highest quotient ``target / (2 * blocks so far + 1)``
   (the Sainte-Laguë method). A shard is a contiguous range of this sequence, so it gets an integer quota from each
   source, and the target proportions hold after every shard, not only at the end.
3. Each source's documents form a ring in seeded random order, split into blocks. Its quotas are contiguous blocks
   from a seeded offset, so no word repeats within an epoch, and only the two ends of the range can split a document.

Steps 1 and 2 operate on one row per source. In step 3 even the largest source is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.defaults import SEED
from hamsieve.llm.expressions import text_or_empty
from hamsieve.operators.ranking import random_sort_key, sort_key_bucket
from hamsieve.runtime import truncate_lineage

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weigh`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``; sources without a positive
    weight are excluded. The mix is ``budget`` times the corpus size and reads each source at most
    ``max_epochs`` times. Blocks have ``block_size`` words, or fewer if the smallest target would otherwise
    be under ``min_blocks`` blocks, which bounds a source's relative rounding error at about ``1 / min_blocks``.
    """

    weigh: Callable[[DataFrame], DataFrame]
    budget: float = 1.0
    max_epochs: int = 2
    shards: int = 16
    block_size: int = 2048
    min_blocks: int = 256
    seed: int = SEED


def make_cyclic_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source_idx = (
            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        )
        return sources.withColumn(
            "weight", F.get(F.array(*map(F.lit, weights)), source_idx % len(weights))
        )

    return assign_weights


def word_count(text: Column | str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(_WORD)).cast("bigint")


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return ``source, source_size, target`` for a DataFrame of ``source, source_size, weight``.

    Uses water-filling: sources reach their cap in order of cap per unit weight. For each source, assume all
    earlier ones are capped and divide the remaining budget by the remaining weight; the true level is the maximum.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    ordered_window = Window.orderBy(F.try_divide(cap, weight), "source")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)

    remaining_budget = F.sum("source_size").over(full_window) * float(budget) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    target = F.least(cap.cast("double"), weight * F.max("level").over(full_window))
    return levels.select("source", "source_size", target.alias("target"))


def apportion(targets: DataFrame, n_blocks: int, n_shards: int) -> DataFrame:
    """Return ``shard, source, first_block, n_blocks``: the Sainte-Laguë block quotas, weighted by ``target``.

    With n blocks and m sources, each source gets at least its share of n - m/2 and at most its share of n + m/2,
    rounded. Only the quotients between these bounds are generated and ranked, a few per source regardless of n.
    """
    active_sources = targets.where(F.col("target") > 0).select("source", "target")
    n_sources, total_target = active_sources.agg(F.count("*"), F.sum("target")).first()
    cumulative_blocks = F.expr(f"(shard + 1) * {n_blocks}L div {n_shards}")

    def compute_share(block_count: Column) -> Column:
        return F.greatest(
            F.floor(F.col("target") / (total_target or 1.0) * block_count + 0.5),
            F.lit(0),
        )

    lower_bound = compute_share(cumulative_blocks - n_sources / 2 - 1)
    upper_bound = compute_share(cumulative_blocks + n_sources / 2 + 1)
    source_shards = active_sources.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    candidates = source_shards.select(
        "*",
        lower_bound.alias("sure"),
        F.explode(F.sequence(lower_bound, upper_bound)).alias("held"),
    )

    shard_window = Window.partitionBy("shard")
    quotient = F.col("target") / (2 * F.col("held") + 1)
    remaining_blocks = cumulative_blocks - F.sum(
        F.when(F.col("held") == F.col("sure"), F.col("sure"))
    ).over(shard_window)
    is_allocated = (
        F.row_number().over(
            shard_window.orderBy(quotient.desc(), F.col("source").asc_nulls_last())
        )
        <= remaining_blocks
    )
    allocated_blocks = F.max("sure") + F.count_if("won")
    cumulative_quotas = (
        candidates.withColumn("won", is_allocated)
        .groupBy("source", "shard")
        .agg(allocated_blocks.alias("seats"))
    )

    first_block = F.lag("seats", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    quota = F.col("seats") - first_block
    return cumulative_quotas.select(
        "shard", "source", first_block.alias("first_block"), quota.alias("n_blocks")
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct("source").alias("key")


def _select_blocks(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute shard boundaries on each source's unrolled ring: every shard's start offset, plus the final end."""
    total_target, min_target = (
        targets.where(F.col("target") > 0).agg(F.sum("target"), F.min("target")).first()
    )
    block_size = max(
        1, min(config.block_size, int((min_target or 0) / config.min_blocks))
    )
    quotas = apportion(targets, round((total_target or 0) / block_size), config.shards)
    end_blocks = F.sort_array(F.collect_list(F.col("first_block") + F.col("n_blocks")))
    block_ranges = quotas.groupBy(_null_safe_source_key()).agg(
        F.array_prepend(end_blocks, F.lit(0).cast("bigint")).alias("borders")
    )

    size = F.col("source_size")
    first_block = F.pmod(
        random_sort_key("mix-start", config.seed, "source"),
        F.greatest(F.ceil(size / block_size), F.lit(1)),
    )
    boundaries = F.transform(
        "borders",
        lambda n_blocks: first_block * block_size
        + F.least(n_blocks * block_size, size * config.max_epochs),
    )
    joined = targets.select("*", _null_safe_source_key()).join(
        block_ranges, "key", "left"
    )
    return joined.select(
        "key",
        "source_size",
        "target",
        F.coalesce(boundaries, F.array(F.lit(0))).alias("borders"),
    )


def _compute_document_slices(offset: Column, size: Column, max_epochs: int) -> Column:
    """Intersect the document at ``offset`` on its ring with each shard's range, once per epoch."""
    boundaries = F.col("borders")

    def compute_epoch_slices(epoch: Column) -> Column:
        doc_start = offset + epoch * F.col("source_size")

        def clip_to_shard(shard_start: Column, shard: Column) -> Column:
            start = F.greatest(shard_start - doc_start, F.lit(0))
            end = F.least(F.get(boundaries, shard + 1) - doc_start, size)
            return F.struct(
                shard.alias("shard"), start.alias("start"), end.alias("end")
            )

        return F.transform(
            F.slice(boundaries, 1, F.size(boundaries) - 1), clip_to_shard
        )

    slices_by_epoch = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs)), compute_epoch_slices
    )
    return F.filter(
        F.flatten(slices_by_epoch), lambda piece: piece["start"] < piece["end"]
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Add ``size, source_size, target, taken, pieces`` to a DataFrame with ``doc_id`` and ``source`` columns.

    ``size`` is a row's token count, by default the word count of its ``text``. ``pieces`` lists the selected
    slices as ``struct<shard, start, end>`` with zero-based token offsets, and ``taken`` is their total length.

    Null is treated as a separate source. Null and empty texts have size 0 and are never selected; very long
    texts span multiple blocks. Duplicate rows count as separate documents. Quotient ties are broken by source name.
    Empty input produces empty output, and existing columns named like the output columns are overwritten.
    """
    sort_key = random_sort_key("mix-order", config.seed, "doc_id")
    size = (
        word_count("text")
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    row = (
        F.struct("*")
        .dropFields("size", "source_size", "target", "taken", "pieces")
        .alias("row")
    )
    bucket = sort_key_bucket(docs, sort_key).alias("bucket")
    bucketed_docs = docs.select(
        row,
        _null_safe_source_key(),
        bucket,
        sort_key.alias("ticket"),
        size.alias("size"),
    )

    buckets = truncate_lineage(
        bucketed_docs.groupBy("key", "bucket").agg(F.sum("size").alias("bucket_size"))
    )
    sources = buckets.groupBy(F.col("key.source").alias("source")).agg(
        F.sum("bucket_size").alias("source_size")
    )
    targets = truncate_lineage(
        compute_source_targets(config.weigh(sources), config.budget, config.max_epochs)
    )
    bucket_start = F.sum("bucket_size").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - F.col("bucket_size")
    bucket_offsets = buckets.withColumn("bucket_start", bucket_start).join(
        _select_blocks(targets, config), "key"
    )

    bucket_window = Window.partitionBy("key", "bucket").orderBy(
        "ticket", "row.doc_id", "size"
    )
    offset_in_bucket = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    with_offsets = bucketed_docs.withColumn("before", offset_in_bucket).join(
        bucket_offsets, ["key", "bucket"]
    )
    pieces = _compute_document_slices(
        F.col("bucket_start") + F.col("before"), F.col("size"), config.max_epochs
    )
    n_selected_tokens = F.aggregate(
        "pieces",
        F.lit(0).cast("bigint"),
        lambda acc, piece: acc + piece["end"] - piece["start"],
    )
    with_pieces = with_offsets.withColumn("pieces", pieces)
    return with_pieces.select(
        "row.*",
        "size",
        "source_size",
        "target",
        n_selected_tokens.alias("taken"),
        "pieces",
    )


def explode_whole_documents(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per selected document occurrence, with its ``shard``.

    Documents are never split: one that crosses a range boundary is assigned to the side containing its midpoint.
    """
    midpoint = F.floor(F.col("size") / 2)
    midpoint_pieces = F.filter(
        "pieces", lambda piece: (piece["start"] <= midpoint) & (midpoint < piece["end"])
    )
    return mixed.withColumn("shard", F.explode(midpoint_pieces["shard"]))
