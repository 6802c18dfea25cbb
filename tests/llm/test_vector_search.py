from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hamsieve.arrays import unit_rows
from hamsieve.llm.graph_partitions import Router, partition_graph, build_knn_graph
from hamsieve.llm.inner_products import quantize, top_inner_products
from hamsieve.llm.learned_index import LearnedIndex, Settings
from hamsieve.runtime import create_local_df
from tests.llm import plain
from tests.llm.samples import EMBEDDINGS_SCHEMA

INVALID_VECTORS = [
    (9000, None),
    (9050, [1.0, None]),
    (9100, [math.nan, 1.0]),
    (9150, [math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def make_clustered_vectors(n_rows: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, 16))
    return (
        centroids[rng.integers(12, size=n_rows)] + 0.4 * rng.normal(size=(n_rows, 16))
    ).astype(np.float32)


def table(spark, matrix: np.ndarray, extra_rows=()):
    df = create_local_df(
        spark, [*enumerate(matrix.tolist()), *extra_rows], EMBEDDINGS_SCHEMA
    )
    return df.withColumns(
        {name: F.lit("clash") for name in ("id", "group", "score", "length")}
    )


def quantize_embeddings(vectors_df):
    return vectors_df.withColumn("embedding", quantize("embedding", 256))


def test_inner_products_are_exact_with_ties_duplicates_and_varying_norms(spark):
    rng = np.random.default_rng(3)
    matrix = np.float32(
        rng.normal(size=(1500, 16))
        * 0.8 ** np.arange(16)
        * rng.lognormal(size=(1500, 1))
    )
    matrix[1::3], matrix[150], matrix[200] = matrix[100], 0, -np.abs(matrix[200])
    vectors_df = quantize_embeddings(
        table(
            spark,
            matrix,
            [*INVALID_VECTORS, (9200, [1e30, 0.0]), (50, matrix[50].tolist())],
        )
    )
    results_df = top_inner_products(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), 5, tile_bytes=100 * 16 * 8
    )
    quantized = np.floor(256 * matrix.astype(np.float64)).astype(np.int64)
    assert sorted(map(tuple, results_df.collect())) == plain.top_k_scores(
        quantized @ quantized.T, range(0, 1500, 10)
    )


def test_inner_products_beyond_double_precision_with_few_candidates_and_short_vectors(
    spark,
):
    large_value = 2_000_000_000
    vectors_df = create_local_df(
        spark,
        enumerate([[large_value, 1], [large_value, 0], [large_value, 1], [-1], []]),
        "vec_id int, embedding array<int>",
    )
    results = top_inner_products(
        vectors_df, vectors_df.where("vec_id = 0"), 5
    ).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 2, large_value * large_value + 1),
        (0, 2, 1, large_value * large_value),
        (0, 3, 4, 0),
        (0, 4, 3, -large_value),
    ]


def test_inner_products_reject_float_vectors(spark):
    with pytest.raises(TypeError, match="quantize"):
        top_inner_products(*[table(spark, np.ones((1, 2)))] * 2, 5)


def test_graph_partitions_are_balanced_and_learnable_with_low_edge_cut():
    unit_vectors = unit_rows(make_clustered_vectors(1000, 4))
    graph = build_knn_graph(unit_vectors, 11)
    partition_ids = partition_graph(unit_vectors, graph, 7)
    assert np.ptp(np.bincount(partition_ids)) <= 1
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.25
    assert (
        np.mean(
            Router.train(unit_vectors, partition_ids[graph], 7, seed=0).ranking(
                unit_vectors
            )[:, 0]
            == partition_ids
        )
        > 0.8
    )


def test_learned_index_contains_all_valid_rows_and_meets_recall_target(spark):
    matrix = make_clustered_vectors(3000, 5)
    matrix[2::3] = matrix[2]
    vectors_df = table(
        spark,
        matrix,
        [*INVALID_VECTORS, (9200, [0.0, 0.0]), (9250, []), (50, matrix[50].tolist())],
    )
    queries_df = vectors_df.where("vec_id % 10 = 0")
    index = LearnedIndex.build(
        vectors_df,
        Settings(sample_rows=1000, calibration_queries=100, tile_bytes=200 * 16 * 8),
    )
    assert index.rows.select("id").distinct().count() == 3000
    assert index.recall_by_probes(queries_df, 5)[index.n_partitions // 3] >= 0.96

    unit_vectors = unit_rows(matrix)
    similarities = (unit_vectors @ unit_vectors.T).round(12)
    results = sorted(index.search(queries_df, 5).collect())
    expected = plain.top_k_scores(similarities, range(0, 3000, 10))
    assert [row[:2] for row in results] == [row[:2] for row in expected]
    assert len(
        {(row[0], row[2]) for row in results} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-11
        for row in results
    )
    assert [row.vec_id for row in results if row.query_id == 20] == [2, 5, 8, 11, 14]


def test_learned_index_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = create_local_df(
        spark, [(0, [1.0, 0.0]), (1, [-2.0]), (2, [0.0, 3.0])], EMBEDDINGS_SCHEMA
    )
    results = (
        LearnedIndex.build(vectors_df)
        .search(vectors_df.where("vec_id = 0"), 5)
        .collect()
    )
    assert sorted(map(tuple, results)) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


def test_empty_input_returns_no_results(spark):
    empty_df = create_local_df(spark, [], EMBEDDINGS_SCHEMA)
    assert LearnedIndex.build(empty_df).search(empty_df, 5).collect() == []
    assert (
        top_inner_products(
            quantize_embeddings(empty_df), quantize_embeddings(empty_df), 5
        ).collect()
        == []
    )
