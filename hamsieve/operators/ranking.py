"""Consecutive row numbers over an entire table, without shuffling it into a single partition.

Rows are split into ordered buckets, numbered within each bucket, and offset by the cumulative row count
of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.runtime import truncate_lineage, create_local_df, get_partition_count

_BUCKETS_PER_TASK = 16

# Number of low bits in which ``monotonically_increasing_id`` stores a row's position within its partition.
_POSITION_BITS = 33


def random_sort_key(salt: str, seed: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform 64-bit sort key. Unlike ``rand``, it is deterministic across task retries."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def sort_key_bucket(df: DataFrame, sort_key: Column) -> Column:
    """Bucket ``sort_key`` by its leading bits, giving several ordered, evenly sized buckets per task."""
    bits = (
        get_partition_count(df.sparkSession, df) * _BUCKETS_PER_TASK - 1
    ).bit_length()
    return F.shiftright(sort_key, 64 - bits)


def with_shuffled_index(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    sort_key: Column,
    output_col: str,
) -> DataFrame:
    """Add a zero-based row index within each ``group_col`` group, ordered by ``sort_key``.

    Each group is distributed across all tasks, whatever its size; only its bucket counts go to one partition.
    """
    bucketed = df.withColumns(
        {"_ticket": sort_key, "_bucket": sort_key_bucket(df, sort_key)}
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("_bucket")
    offsets = (
        bucketed.groupBy(group_col, "_bucket")
        .count()
        .select(
            group_col,
            "_bucket",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset"),
        )
    )
    bucket_window = Window.partitionBy(group_col, "_bucket").orderBy("_ticket", *keys)
    row_index = F.col("_offset") + F.row_number().over(bucket_window) - 1
    joined = bucketed.join(offsets.hint("shuffle_hash"), [group_col, "_bucket"])
    return joined.select(*df.columns, row_index.alias(output_col))


def with_sorted_index(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add a zero-based row index ordered by ``keys``, which must be unique.

    Range partitioning evaluates ``df`` twice, so call this before expensive transformations or truncate
    the lineage first.
    """
    spark = df.sparkSession
    sorted_df = df.repartitionByRange(
        get_partition_count(spark, df), *keys
    ).sortWithinPartitions(*keys)
    local_index = F.monotonically_increasing_id() % 2**_POSITION_BITS
    indexed = truncate_lineage(
        sorted_df.withColumns(
            {"_bucket": F.spark_partition_id(), output_col: local_index}
        )
    )

    bucket_counts = dict(sorted(indexed.groupBy("_bucket").count().collect()))
    offsets = zip(bucket_counts, accumulate(bucket_counts.values(), initial=0))
    offsets_df = F.broadcast(
        create_local_df(spark, offsets, "_bucket int, _offset bigint")
    )
    row_index = F.col("_offset") + F.col(output_col)
    return indexed.join(offsets_df, "_bucket").select(
        *df.columns, row_index.alias(output_col)
    )
