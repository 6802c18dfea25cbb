"""Shared vector search utilities: input filtering, grouped search in bounded-size tiles, and top-k selection."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.arrays import list_lengths, slices
from hamsieve.functions.vectors import all_finite
from hamsieve.runtime import get_partition_count

# A task holds one tile of rows and one block of queries, each of about this size in double precision.
TILE_BYTES = 16 * 2**20

# Query and row batch sizes for scoring.
QUERIES_AT_A_TIME, ROWS_AT_A_TIME = 512, 1024

_PAIR_COMPONENTS_PER_BATCH = 2**20


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> Vectors:
        """Build from the ``id`` and ``vector`` columns, casting vectors to float64 and zero-padding to ``width``."""
        lists = pa.chunked_array(rows["vector"]).combine_chunks()
        matrix = np.zeros((len(lists), width))
        matrix[np.arange(width) < list_lengths(lists)[:, None]] = (
            lists.flatten().to_numpy()
        )
        return cls(rows["id"].to_numpy(), matrix)

    def part(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.matrix[rows])


class Hits(NamedTuple):
    """Search hits as parallel arrays of query index (within its block), row id and score."""

    query: np.ndarray
    row_id: np.ndarray
    score: np.ndarray

    @classmethod
    def none(cls, score_type: type) -> Hits:
        return cls(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type)
        )

    def ranks(self) -> np.ndarray:
        """Return the zero-based rank of each hit within its query."""
        return np.arange(len(self.query)) - np.searchsorted(self.query, self.query)

    def merge(self, other: Hits, k: int) -> Hits:
        """Merge with ``other`` and return the sorted top ``k`` hits per query, breaking ties by lowest id."""
        query, row_id, score = map(np.concatenate, zip(self, other))
        order = np.lexsort((row_id, -score, query))
        top_k = order[Hits(query[order], row_id, score).ranks() < k]
        return Hits(query[top_k], row_id[top_k], score[top_k])

    def to_batch(self, queries: Vectors) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "query_id": queries.ids[self.query],
                "vec_id": self.row_id,
                "score": self.score,
            }
        )


def paired_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products of the indexed row pairs. Unlike with matmul, equal pairs always round identically."""
    products = np.empty(len(left_idx), left.dtype)
    for pairs in slices(len(products), _PAIR_COMPONENTS_PER_BATCH // left.shape[1]):
        products[pairs] = (left[left_idx[pairs]] * right[right_idx[pairs]]).sum(axis=1)
    return products


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``id, vector`` for rows with a non-null ``vec_id`` and an all-finite ``embedding``."""
    valid_df = df.where(F.col("vec_id").isNotNull() & all_finite("embedding"))
    return valid_df.select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector")
    )


def get_count_and_width(df: DataFrame) -> tuple[int, int]:
    n_rows, width = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, max(width or 0, 1)


def tile_rows(width: int, tile_bytes: int = TILE_BYTES) -> int:
    return max(tile_bytes // (8 * width), 1)


def deduplicate_by_id(rows: pa.Table) -> pa.Table:
    return rows.take(np.unique(rows["id"].to_numpy(), return_index=True)[1])


def top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``. Spark limits each task to ``k`` hits per query before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _count_tiles_per_group(
    df: DataFrame, n_groups: int, rows_per_tile: int
) -> list[int]:
    sizes = dict(df.groupBy("group").count().collect())
    return [
        max(math.ceil(sizes.get(group, 0) / rows_per_tile), 1)
        for group in range(n_groups)
    ]


def search_groups(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    n_groups: int,
    rows_per_tile: int,
    search: Callable[[pa.Table, pa.Table], list[pa.RecordBatch]],
    score_type: pa.DataType,
) -> DataFrame:
    """Run ``search(queries, tile)`` within each ``group`` and return ``query_id, vec_id, score``.

    A group's vectors are hashed into tiles and its queries into blocks, each of about ``rows_per_tile`` rows, and
    every block is searched against every tile. This spreads skewed groups across tasks without a broadcast.
    """
    n_tiles, n_blocks = (
        _count_tiles_per_group(df, n_groups, rows_per_tile)
        for df in (vectors_df, queries_df)
    )
    n_pairs = sum(tiles * blocks for tiles, blocks in zip(n_tiles, n_blocks))
    n_tasks = max(
        min(get_partition_count(vectors_df.sparkSession, vectors_df), n_pairs),
        (n_pairs - n_groups) // 8,
    )

    def get_group_count(counts: list[int]) -> Column:
        return F.get(F.lit(np.array(counts, np.int32)), "group")

    def salt_and_group(
        df: DataFrame,
        salt_col: str,
        n_salts: list[int],
        replica_col: str,
        n_replicas: list[int],
    ):
        salt = F.pmod(F.hash("id"), get_group_count(n_salts)).alias(salt_col)
        replicated_df = df.select(
            "*",
            salt,
            F.explode(F.sequence(F.lit(0), get_group_count(n_replicas) - 1)).alias(
                replica_col
            ),
        )
        return replicated_df.repartition(n_tasks, "group", "tile", "block").groupBy(
            "group", "tile", "block"
        )

    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def search_tile(queries: pa.Table, tile: pa.Table) -> pa.Table:
        hit_batches = (
            search(deduplicate_by_id(queries), deduplicate_by_id(tile))
            if len(queries) and len(tile)
            else []
        )
        return pa.Table.from_batches(hit_batches, schema)

    blocks = salt_and_group(queries_df, "block", n_blocks, "tile", n_tiles)
    tiles = salt_and_group(vectors_df, "tile", n_tiles, "block", n_blocks)
    score_sql_type = "bigint" if pa.types.is_integer(score_type) else "double"
    return blocks.cogroup(tiles).applyInArrow(
        search_tile, f"query_id bigint, vec_id bigint, score {score_sql_type}"
    )
