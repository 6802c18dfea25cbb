"""Exact top-k inner product search over integer vectors, with Cauchy-Schwarz pruning.

Each query has a score threshold (the ``floor`` column): its k-th best score so far, initialized from the vectors
with the largest norms. Rows are bucketed by norm into bands across tasks and scanned by descending norm within
each band. A query stops early once the product of the norms falls below its threshold. Vectors are first rotated
into the table's singular vector basis, which concentrates most of their norm in the leading components. The
partial inner product over those components, plus the product of the residual norms, is an upper bound on the
score. Exact integer scores are computed only for pairs whose bound meets the threshold.

See Teflioudi et al., *LEMP*, 2015, and Li et al., *FEXIPRO*, 2017. Pruning works best when norms vary or the
spectrum decays. For uniformly distributed unit vectors, every pair still needs a partial inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.arrays import slices, squared_lengths
from hamsieve.functions.vectors import all_finite
from hamsieve.llm import tiled_search
from hamsieve.llm.tiled_search import (
    QUERIES_AT_A_TIME,
    ROWS_AT_A_TIME,
    Hits,
    Vectors,
    paired_products,
)
from hamsieve.runtime import truncate_lineage, get_partition_count

# Partial inner products use the leading components that account for this fraction of the singular value sum.
LEADING_SHARE = 0.75

# The inner product of two vectors with norms below this limit fits in 64 bits.
MAX_LENGTH = 3 * 10**9

# Limit the dimension because the width-by-width rotation matrix is broadcast.
MAX_WIDTH = 4096

_MAX_BANDS = 256
_LONGEST_ROWS = 4096

# Bounds are computed in floating point, so they are padded by this fraction of the product of the norms. This
# far exceeds the rounding error, so no true hit or tie is pruned.
_TOLERANCE = 1e-9


class Rotation(NamedTuple):
    """A table's right singular vectors as columns, split into leading and trailing components."""

    leading: np.ndarray
    trailing: np.ndarray

    def bounding_form(self, matrix: np.ndarray) -> np.ndarray:
        """Return rows of (leading components, residual norm, slack) whose inner products bound those of ``matrix``."""
        squared_residual = squared_lengths(matrix @ self.trailing)
        slack = _TOLERANCE * squared_lengths(matrix)
        return np.column_stack(
            [matrix @ self.leading, np.sqrt(squared_residual), np.sqrt(slack)]
        )


def quantize(embedding: Column | str, scale: float) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``.

    Return null unless all components are finite and below ``MAX_LENGTH`` in magnitude after scaling.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    is_valid = all_finite(embedding) & F.forall(scaled, lambda x: F.abs(x) < MAX_LENGTH)
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def _get_vectors_with_norms(df: DataFrame) -> DataFrame:
    """Return ``id, vector, length`` for the valid rows, where ``length`` is the L2 norm."""
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return (
        tiled_search.filter_finite_vectors(df)
        .withColumn("length", norm)
        .where(F.col("length") < MAX_LENGTH)
    )


def _compute_rotation(df: DataFrame, width: int) -> Rotation:
    """Compute the rotation from the Gram matrix, accumulated per partition and then summed entrywise in Spark."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = Vectors.of(batch, width).matrix
            gram += matrix.T @ matrix
        entries = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"entry": entries, "value": gram.flat[entries]})

    summed = (
        df.mapInArrow(compute_partial_gram, "entry bigint, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    lower_triangle = np.zeros((width, width))
    lower_triangle.flat[summed[0].to_numpy()] = summed[1].to_numpy()
    eigenvalues, basis = np.linalg.eigh(lower_triangle, "L")
    cumulative_sums = np.cumsum(np.sqrt(np.maximum(eigenvalues[::-1], 0)))
    n_leading = (
        int(np.searchsorted(cumulative_sums, LEADING_SHARE * cumulative_sums[-1])) + 1
    )
    return Rotation(*map(np.ascontiguousarray, np.hsplit(basis[:, ::-1], [n_leading])))


def _scan_top_k(
    queries: Vectors, thresholds: np.ndarray, rows: Vectors, rotation: Rotation, k: int
) -> Iterator[tuple[Vectors, Hits]]:
    """Yield each query batch with its top ``k`` hits per query that meet ``thresholds``, which is updated in place."""
    rows = rows.part(np.argsort(-squared_lengths(rows.matrix), kind="stable"))
    padded_norms = np.sqrt(squared_lengths(rows.matrix)) * (1 + _TOLERANCE)
    row_bounds = rotation.bounding_form(rows.matrix)
    row_ints = rows.matrix.astype(np.int64)

    for query_slice in slices(len(thresholds), QUERIES_AT_A_TIME):
        query_batch = queries.part(query_slice)
        batch_thresholds = thresholds[query_slice]
        top_hits = Hits.none(np.int64)
        query_norms = np.sqrt(squared_lengths(query_batch.matrix))
        query_ints = query_batch.matrix.astype(np.int64)
        query_bounds = rotation.bounding_form(query_batch.matrix)
        for chunk in slices(len(padded_norms), ROWS_AT_A_TIME):
            active_idx = np.flatnonzero(
                query_norms * padded_norms[chunk.start] >= batch_thresholds
            )
            if not len(active_idx):
                break
            is_candidate = (
                query_bounds[active_idx] @ row_bounds[chunk].T
                >= batch_thresholds[active_idx, None]
            )
            query_idx, row_idx = np.nonzero(
                is_candidate & (query_batch.ids[active_idx, None] != rows.ids[chunk])
            )
            query_idx = active_idx[query_idx]
            row_idx = row_idx + chunk.start
            scores = paired_products(query_ints, row_ints, query_idx, row_idx)
            is_hit = scores >= batch_thresholds[query_idx]
            top_hits = top_hits.merge(
                Hits(query_idx[is_hit], rows.ids[row_idx[is_hit]], scores[is_hit]), k
            )
            is_kth = top_hits.ranks() == k - 1
            batch_thresholds[top_hits.query[is_kth]] = top_hits.score[is_kth]
        yield query_batch, top_hits


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tile_bytes: int = tiled_search.TILE_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id, rank, vec_id, score``. Ties go to the smaller id.

    Both inputs can be any size and need a ``vec_id`` and an integer ``embedding`` (see ``quantize``). A query
    never matches its own id and returns fewer than ``k`` rows if there are too few candidates; empty inputs
    produce no rows. Rows with a null id, vector or component, or a norm of at least ``MAX_LENGTH``, are
    excluded. Zero vectors are included, and vectors with fewer dimensions are zero-padded. Each id must map to
    a single vector, and duplicate rows count once. Other columns are ignored.
    """
    for df in (vectors, queries):
        if not dict(df.dtypes)["embedding"].endswith("int>"):
            raise TypeError(
                "exact scores need vectors of integers; quantize them first"
            )
    spark = vectors.sparkSession
    corpus = truncate_lineage(_get_vectors_with_norms(vectors))
    valid_queries = _get_vectors_with_norms(queries)
    n_rows, width = tiled_search.get_count_and_width(corpus)
    width = max(width, tiled_search.get_count_and_width(valid_queries)[1])
    if width > MAX_WIDTH:
        raise ValueError(f"vectors may have up to {MAX_WIDTH} components, not {width}")
    rows_per_tile = tiled_search.tile_rows(width, tile_bytes)

    n_bands = min(
        max(get_partition_count(spark, corpus), math.ceil(n_rows / rows_per_tile)),
        _MAX_BANDS,
    )
    probabilities = [band / n_bands for band in range(1, n_bands)]
    boundaries = np.unique(
        corpus.approxQuantile("length", probabilities, 0.1 / n_bands)
    )
    top_by_norm = (
        corpus.orderBy(F.desc("length"), "id")
        .limit(min(_LONGEST_ROWS, rows_per_tile))
        .toArrow()
    )
    broadcast_state = spark.sparkContext.broadcast(
        (
            tuple(_compute_rotation(corpus, width)),
            tuple(Vectors.of(tiled_search.deduplicate_by_id(top_by_norm), width)),
        )
    )

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = Rotation(*broadcast_state.value[0])
        seed_vectors = Vectors(*broadcast_state.value[1])
        for batch in batches:
            thresholds = np.full(batch.num_rows, -np.inf)
            for _ in _scan_top_k(
                Vectors.of(batch, width), thresholds, seed_vectors, rotation, k
            ):
                pass
            yield batch.append_column("floor", pa.array(thresholds))

    def search_tile(query_block: pa.Table, tile: pa.Table) -> list[pa.RecordBatch]:
        thresholds = query_block["floor"].to_numpy().copy()
        rotation = Rotation(*broadcast_state.value[0])
        results = _scan_top_k(
            Vectors.of(query_block, width),
            thresholds,
            Vectors.of(tile, width),
            rotation,
            k,
        )
        return [hits.to_batch(query_batch) for query_batch, hits in results]

    # Band g covers norms in (boundaries[g - 1], boundaries[g]].
    upper_bounds = F.lit(
        np.append(boundaries, max(top_by_norm["length"].to_pylist(), default=0.0))
    )
    banded = corpus.select(
        "id",
        "vector",
        F.size(F.filter(upper_bounds, lambda x: x < F.col("length"))).alias("group"),
    )
    seeded_queries = truncate_lineage(
        valid_queries.mapInArrow(
            add_thresholds, valid_queries.withColumn("floor", F.lit(0.0)).schema
        )
    )
    query_bands = seeded_queries.select(
        "*", F.posexplode(upper_bounds).alias("group", "top")
    )
    candidate_bands = query_bands.where(
        F.col("length") * F.col("top") * (1 + _TOLERANCE) >= F.col("floor")
    )
    hits = tiled_search.search_groups(
        banded,
        candidate_bands,
        len(boundaries) + 1,
        rows_per_tile,
        search_tile,
        pa.int64(),
    )
    return tiled_search.top_k_per_query(hits, k)
