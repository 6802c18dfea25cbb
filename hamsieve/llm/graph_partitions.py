"""Fit the learned index on a bounded sample: build a k-NN graph, partition it evenly, and train a router."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hamsieve.arrays import slices

_POWER_ITERATIONS = 10
_SWAP_PASSES = 12

_TRAINING_STEPS = 300
_TRAINING_BATCH = 256
_LEARNING_RATE = 0.2


def build_knn_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each unit vector's ``degree`` nearest neighbours, normally including itself."""
    vectors, degree = vectors.astype(np.float32), min(degree, len(vectors))
    distance_blocks = (
        -vectors[row_slice] @ vectors.T for row_slice in slices(len(vectors), 512)
    )
    return np.concatenate(
        [
            np.argpartition(block, degree - 1)[:, :degree].copy()
            for block in distance_blocks
        ]
    )


def _bisect(vectors: np.ndarray, edges: np.ndarray, n_left: int) -> np.ndarray:
    """Bisect the graph with a small edge cut and return a mask of exactly ``n_left`` nodes.

    Split on the principal component, then swap pairs of nodes to reduce the cut while preserving balance.
    Each pass applies only some of the swaps, because each gain assumes that all other nodes stay in place.
    """
    centred = vectors - vectors.mean(axis=0)
    projection = centred @ centred[0]
    for _ in range(_POWER_ITERATIONS):
        projection = (
            centred @ (projection @ centred) / (np.linalg.norm(projection) or 1)
        )
    is_left = np.zeros(len(vectors), bool)
    is_left[np.argsort(projection, kind="stable")[:n_left]] = True

    best_mask, best_cut_size = is_left.copy(), np.inf
    for _ in range(_SWAP_PASSES):
        is_cut = is_left[edges[0]] != is_left[edges[1]]
        if is_cut.sum() < best_cut_size:
            best_mask = is_left.copy()
            best_cut_size = is_cut.sum()
        gain = np.bincount(
            edges.ravel(), np.tile(np.where(is_cut, 1, -1), 2), len(vectors)
        )
        gain_order = np.argsort(-gain, kind="stable")
        pairs = np.array(
            list(zip(gain_order[is_left[gain_order]], gain_order[~is_left[gain_order]]))
        )
        n_swaps = (np.count_nonzero(gain[pairs].sum(axis=1) > 0) + 1) // 2
        is_left[pairs[:n_swaps]] = [False, True]
    return best_mask


def partition_graph(vectors: np.ndarray, graph: np.ndarray, n_parts: int) -> np.ndarray:
    """Recursively bisect ``graph`` into partitions of nearly equal size and return each node's partition id."""
    partition_ids = np.zeros(len(vectors), np.int64)

    def split(nodes: np.ndarray, edges: np.ndarray, first_id: int, count: int) -> None:
        if count == 1:
            partition_ids[nodes] = first_id
            return
        half = count // 2
        is_left = _bisect(vectors[nodes], edges, len(nodes) * half // count)
        for mask, start_id, n in (
            (is_left, first_id, half),
            (~is_left, first_id + half, count - half),
        ):
            local_indices = np.cumsum(mask) - 1
            split(
                nodes[mask],
                local_indices[edges[:, mask[edges].all(axis=0)]],
                start_id,
                n,
            )

    all_edges = np.stack(
        [np.repeat(np.arange(len(vectors)), graph.shape[1]), graph.ravel()]
    )
    split(
        np.arange(len(vectors)), all_edges[:, all_edges[0] != all_edges[1]], 0, n_parts
    )
    return partition_ids


class Router(NamedTuple):
    """A softmax classifier that predicts which partitions contain a unit vector's neighbours."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the logits per partition, ignoring dimensions beyond those of the indexed vectors."""
        return vectors[:, : len(self.weights)] @ self.weights + self.bias

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank the partitions for each vector by descending probability."""
        return np.argsort(-self.logits(vectors), kind="stable")

    @classmethod
    def train(
        cls, vectors: np.ndarray, neighbour_parts: np.ndarray, n_parts: int, seed: int
    ) -> Router:
        """Fit the partition distribution of each vector's neighbours, minimizing cross-entropy with Adagrad."""
        mean = vectors.mean(axis=0)
        rng = np.random.default_rng(seed)
        std = max((vectors - mean).std(), 1e-6)
        inputs = np.column_stack([(vectors - mean) / std, np.ones(len(vectors))])
        targets = np.zeros((len(vectors), n_parts), np.float32)
        np.add.at(
            targets,
            (np.arange(len(vectors))[:, None], neighbour_parts),
            1 / neighbour_parts.shape[1],
        )

        weights, squared_grad_sum = np.zeros((2, inputs.shape[1], n_parts))
        learning_rate = _LEARNING_RATE / np.sqrt(np.sqrt(inputs.shape[1]))
        for batch in rng.integers(
            len(vectors), size=(_TRAINING_STEPS, _TRAINING_BATCH)
        ):
            logits = inputs[batch] @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            gradient = inputs[batch].T @ (
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
            )
            squared_grad_sum += gradient**2
            weights -= learning_rate * gradient / (np.sqrt(squared_grad_sum) + 1e-6)
        return cls(weights[:-1] / std, weights[-1] - mean @ weights[:-1] / std)
