"""Joins that handle skewed keys, with or without adaptive query execution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.runtime import get_partition_count

# Broadcast threshold for narrow tables (a word or a few numbers per row), equivalent to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small. A larger one is shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def compute_salt(df: DataFrame, column: str) -> Column:
    """Hash ``column`` into a salt that splits the rows of each join key into one bucket per task."""
    return F.pmod(F.xxhash64(column), F.lit(get_partition_count(df.sparkSession, df)))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df`` to ``df``, salting ``join_key`` with a hash of the ``spread_by`` column.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no needless
    copies. Finding those salts scans ``df`` a second time.
    """
    salted_df = df.withColumn("_salt", compute_salt(df, spread_by))
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(
        replicated_df.hint("merge"), [join_key, "_salt"], "left"
    ).drop("_salt")


def balanced_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow, materialized table, using a broadcast join if it is small and a salted join otherwise."""
    if lookup_df.count() <= max_rows:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    return salted_left_join(df, lookup_df, join_key, spread_by)
