"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier is trained to
predict which partitions contain a vector's neighbours. Each row is then indexed under its most probable partition.
A query probes its top few partitions, and their rows are reranked by exact cosine similarity. See Dong et al.,
*Learning Space Partitions for Nearest Neighbor Search*, 2020.

The number of probes is calibrated empirically: a brute-force search over all rows gives the ground truth for a
sample of queries, and the smallest probe count that reaches the target recall is used for every query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsieve.arrays import slices, squared_lengths, unit_rows
from hamsieve.defaults import SEED
from hamsieve.functions.vectors import is_zero
from hamsieve.llm import tiled_search
from hamsieve.llm.batches import build_list_array
from hamsieve.llm.graph_partitions import Router, partition_graph, build_knn_graph
from hamsieve.llm.tiled_search import (
    QUERIES_AT_A_TIME,
    ROWS_AT_A_TIME,
    Hits,
    Vectors,
    paired_products,
)
from hamsieve.operators.ranking import random_sort_key
from hamsieve.runtime import truncate_lineage

# Shortlist rows within this margin of a query's k-th highest cosine, to allow for rounding in the matrix product.
_SHORTLIST_MARGIN = 1e-12


@dataclass(frozen=True)
class Settings:
    """The index is trained on at most ``sample_rows`` rows, with one partition per ``sample_per_partition`` of them.

    ``recall`` is the target recall for searches, measured on at most ``calibration_queries`` queries.
    """

    sample_rows: int = 8192
    sample_per_partition: int = 32
    graph_degree: int = 11
    recall: float = 0.96
    calibration_queries: int = 1024
    tile_bytes: int = tiled_search.TILE_BYTES
    seed: int = SEED


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return tiled_search.filter_finite_vectors(df).where(~is_zero("vector"))


def _sample_vectors(
    df: DataFrame, n_rows: int, sample_size: int, width: int, seed: int
) -> Vectors:
    """Sample at most ``sample_size`` rows by id. A pre-filter limits total task output to about twice that."""
    sample_key = random_sort_key("vector-sample", seed, "id") / 2.0**64 + 0.5
    sampled = (
        df.where(sample_key <= (2 * sample_size + 64) / max(n_rows, 1))
        .orderBy(sample_key, "id")
        .limit(sample_size)
    )
    return Vectors.of(tiled_search.deduplicate_by_id(sampled.toArrow()), width)


def _route_to_partitions(
    df: DataFrame, router: Router, width: int, n_visits: int
) -> DataFrame:
    """Add ``groups``, each row's most probable partitions. Materialized so that retries can't change the routing."""
    broadcast_router = df.sparkSession.sparkContext.broadcast(tuple(router))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Router(*broadcast_router.value)
        for batch in batches:
            for row_slice in slices(batch.num_rows, ROWS_AT_A_TIME):
                unit_vectors = unit_rows(Vectors.of(batch[row_slice], width).matrix)
                groups = (
                    model.logits(unit_vectors).argmax(axis=1)
                    if n_visits == 1
                    else model.ranking(unit_vectors)[:, :n_visits]
                )
                group_lists = build_list_array(
                    groups.ravel().astype(np.int32),
                    np.full(len(unit_vectors), n_visits),
                )
                yield batch[row_slice].append_column("groups", group_lists)

    return truncate_lineage(
        df.mapInArrow(route_batches, f"{df.schema.toDDL()}, groups array<int>")
    )


def _find_nearest_neighbours(
    queries: Vectors, candidates: Vectors, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` candidates by double-precision cosine similarity, excluding its own id."""
    candidate_norms = np.sqrt(squared_lengths(candidates.matrix))
    for query_slice in slices(len(queries.ids), QUERIES_AT_A_TIME):
        query_batch = queries.part(query_slice)
        top_hits = Hits.none(np.float64)
        query_norms = np.sqrt(squared_lengths(query_batch.matrix))
        for chunk in slices(len(candidates.ids), ROWS_AT_A_TIME):
            not_self = query_batch.ids[:, None] != candidates.ids[chunk]
            approx_scores = np.where(
                not_self,
                query_batch.matrix
                @ candidates.matrix[chunk].T
                / np.outer(query_norms, candidate_norms[chunk]),
                -2,
            )
            kth = max(approx_scores.shape[1] - k, 0)
            query_idx, candidate_idx = np.nonzero(
                not_self
                & (
                    approx_scores
                    >= np.partition(approx_scores, kth)[:, [kth]] - _SHORTLIST_MARGIN
                )
            )
            candidate_idx += chunk.start
            cosines = paired_products(
                query_batch.matrix, candidates.matrix, query_idx, candidate_idx
            ) / (query_norms[query_idx] * candidate_norms[candidate_idx])
            top_hits = top_hits.merge(
                Hits(query_idx, candidates.ids[candidate_idx], cosines), k
            )
        yield top_hits.to_batch(query_batch)


@dataclass(frozen=True)
class LearnedIndex:
    """``rows`` holds ``id, vector, group`` for every indexed vector, where ``group`` is its partition."""

    rows: DataFrame
    router: Router
    settings: Settings

    @classmethod
    def build(cls, vectors: DataFrame, settings: Settings = Settings()) -> LearnedIndex:
        """Index the ``embedding`` of every ``vec_id``.

        Rows are skipped if the id is null, or if the vector is null, zero or has a null or non-finite component.
        Short vectors are zero-padded. Each id must map to a single vector, and duplicate rows count
        once. Empty input produces an empty index, and other columns are ignored.
        """
        valid_vectors = _filter_nonzero_vectors(vectors)
        n_rows, width = tiled_search.get_count_and_width(valid_vectors)
        unit_vectors = unit_rows(
            _sample_vectors(
                valid_vectors, n_rows, settings.sample_rows, width, settings.seed
            ).matrix
        )
        router = Router(np.zeros((width, 1)), np.zeros(1))
        if (n_partitions := len(unit_vectors) // settings.sample_per_partition) > 1:
            graph = build_knn_graph(unit_vectors, settings.graph_degree)
            router = Router.train(
                unit_vectors,
                partition_graph(unit_vectors, graph, n_partitions)[graph],
                n_partitions,
                settings.seed,
            )
        indexed = _route_to_partitions(valid_vectors, router, width, n_visits=1).select(
            "id", "vector", F.col("groups")[0].alias("group")
        )
        return cls(indexed, router, settings)

    @property
    def n_partitions(self) -> int:
        return len(self.router.bias)

    def recall_by_probes(self, queries: DataFrame, k: int) -> np.ndarray:
        """Return recall at ``k`` for 1, 2, ... probes, measured on a sample of ``queries``."""
        valid_queries = _filter_nonzero_vectors(queries)
        n_queries, width = tiled_search.get_count_and_width(valid_queries)
        width = max(width, len(self.router.weights))
        sample = _sample_vectors(
            valid_queries,
            n_queries,
            self.settings.calibration_queries,
            width,
            self.settings.seed + 1,
        )
        broadcast_sample = queries.sparkSession.sparkContext.broadcast(tuple(sample))

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_neighbours(
                    Vectors(*broadcast_sample.value), Vectors.of(batch, width), k
                )

        hits = self.rows.mapInArrow(
            brute_force_search, "query_id bigint, vec_id bigint, score double"
        )
        exact_top_k = F.broadcast(tiled_search.top_k_per_query(hits, k))
        true_neighbours = self.rows.join(exact_top_k, F.col("id") == F.col("vec_id"))
        ground_truth = (
            true_neighbours.select("query_id", "id", "group").distinct().toArrow()
        )
        if not ground_truth.num_rows:
            return np.ones(self.n_partitions)
        probe_ranks = np.argsort(self.router.ranking(unit_rows(sample.matrix)))
        neighbour_probe_ranks = probe_ranks[
            np.searchsorted(sample.ids, ground_truth["query_id"]),
            ground_truth["group"].to_numpy(),
        ]
        return (
            np.cumsum(np.bincount(neighbour_probe_ranks, minlength=self.n_partitions))
            / ground_truth.num_rows
        )

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the top ``k`` cosine matches, breaking ties by smaller id.

        ``queries`` follow the same input rules as the indexed rows, and may be as numerous. Each query searches
        ``probes`` partitions, by default enough to reach the target recall. The count is raised if needed to
        guarantee ``k`` candidates whenever the index has that many. A query never matches its own id.
        """
        valid_queries = _filter_nonzero_vectors(queries)
        width = max(
            tiled_search.get_count_and_width(valid_queries)[1], len(self.router.weights)
        )
        probes = (
            probes
            or int(
                np.searchsorted(self.recall_by_probes(queries, k), self.settings.recall)
            )
            + 1
        )
        partition_sizes = dict(self.rows.groupBy("group").count().collect())
        sorted_sizes = np.sort(
            [partition_sizes.get(group, 0) for group in range(self.n_partitions)]
        )
        probes = min(
            max(probes, int(np.searchsorted(np.cumsum(sorted_sizes), k + 1)) + 1),
            self.n_partitions,
        )

        def rerank(query_block: pa.Table, tile: pa.Table) -> list[pa.RecordBatch]:
            return list(
                _find_nearest_neighbours(
                    Vectors.of(query_block, width), Vectors.of(tile, width), k
                )
            )

        routed_queries = _route_to_partitions(
            valid_queries, self.router, width, probes
        ).select("id", "vector", F.explode("groups").alias("group"))
        rows_per_tile = tiled_search.tile_rows(width, self.settings.tile_bytes)
        hits = tiled_search.search_groups(
            self.rows,
            routed_queries,
            self.n_partitions,
            rows_per_tile,
            rerank,
            pa.float64(),
        )
        return tiled_search.top_k_per_query(hits, k)
