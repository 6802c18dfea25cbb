"""Tests for neural network numerics, vector block operations and distributed training."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from hamsieve.operators import network
from hamsieve.operators.blocks import VectorBlocks, _unpack, add
from hamsieve.runtime import create_local_df


def make_concentric_classes(spark, n_rows):
    """Return a DataFrame of 2D points in two classes that are not linearly separable."""
    points = np.random.default_rng(0).normal(size=(n_rows, 2))
    rows = [
        (i, int(point @ point > 1.4), point.tolist()) for i, point in enumerate(points)
    ]
    return create_local_df(
        spark, rows, "id bigint, label_id bigint, embedding array<float>"
    )


def test_gradient_matches_finite_differences():
    widths = (5, 7, 3, 2)
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=network.parameter_count(widths))
    inputs = rng.normal(size=(9, 5))
    labels = rng.integers(2, size=9)

    def compute_loss_and_gradient(params):
        gradient = np.empty_like(params)
        layers = network.get_layer_views(params, widths)
        gradient_layers = network.get_layer_views(gradient, widths)
        return network.backpropagate(layers, inputs, labels, gradient_layers), gradient

    numerical_gradient = [
        (
            compute_loss_and_gradient(parameters + delta)[0]
            - compute_loss_and_gradient(parameters - delta)[0]
        )
        / 2e-6
        for delta in 1e-6 * np.eye(len(parameters))
    ]
    np.testing.assert_allclose(
        compute_loss_and_gradient(parameters)[1], numerical_gradient, atol=1e-7
    )


def test_adamax_update_matches_manual_calculation():
    state = network.initialize_adamax_state(np.array([1.0]))
    network.adamax_update(state, np.array([2.0]), 1, 0.1)
    assert state[:, 0] == pytest.approx([0.9, 0.2, 2.0])
    network.adamax_update(state, np.array([-1.0]), 2, 0.1)
    assert state[:, 0] == pytest.approx(
        [0.9 - 0.1 * 0.08 / (1.998 * 0.19), 0.08, 1.998]
    )


def test_tree_aggregation_processes_each_row_once_regardless_of_fan_in(spark):
    df = spark.range(3000).withColumn("vector", F.array(F.col("id") % 2, F.lit(1)))
    blocks = VectorBlocks.pack(df, ["id"], "vector", 2, ["id"])
    assert blocks.n_blocks == 8

    def sum_block(block, _):
        return block.columns["id"].sum(), *block.vectors.sum(axis=0)

    for fan_in in (2, 32):
        assert blocks.aggregate(sum_block, add, fan_in=fan_in) == (
            sum(range(3000)),
            1500,
            3000,
        )


def test_task_receives_one_large_block_per_batch(spark, monkeypatch):
    df = spark.range(3600).withColumn("vector", F.array_repeat(F.lit(1.0), 768))
    packed = VectorBlocks.pack(
        df, ["id"], "vector", 768, ["id"], block_rows=1200, multiple=1
    )
    blocks = replace(packed, frame=packed.frame.coalesce(1), n_tasks=1)
    n_batches = spark.sparkContext.accumulator(0)

    def count_and_unpack(batches, width):
        for batch in batches:
            n_batches.add(1)
            yield from _unpack([batch], width)

    monkeypatch.setattr("hamsieve.operators.blocks._unpack", count_and_unpack)
    doubled = blocks.with_column(
        "twice", lambda block, _: 2 * block.columns["id"], None
    )
    assert doubled.aggregate(lambda block, _: (block.columns["twice"].sum(),), add) == (
        2 * sum(range(3600)),
    )
    assert n_batches.value == 2 * blocks.n_blocks == 6


def test_block_sample_has_bounded_size_and_unbiased_mean(spark):
    df = spark.range(20_000).withColumn("vector", F.array("id"))
    sample = VectorBlocks.pack(
        df, ["id"], "vector", 1, ["id"], max_rows=10**9
    ).sample(1000)
    count, total = sample.aggregate(
        lambda block, _: (len(block.vectors), block.vectors.sum()), add
    )
    assert 900 < count == sample.n_rows < 2000 and total / count == pytest.approx(
        10_000, rel=0.06
    )
