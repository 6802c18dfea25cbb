"""Single-machine reference implementations of the numerical operators, written for clarity rather than speed."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class Vectors(NamedTuple):
    """Example ids, labels and embeddings, sorted by id."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    def where(self, mask: np.ndarray) -> Vectors:
        return Vectors(*(column[mask] for column in self))


@cache
def load_valid_vectors(data_dir: str) -> Vectors:
    rows = (
        pq.read_table(f"{data_dir}/sentence_vectors.parquet")
        .sort_by("example_id")
        .to_pylist()
    )
    rows = [
        row
        for row in rows
        if len(row["embedding"] or []) == 768
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    return Vectors(
        *(
            np.array([row[name] for row in rows])
            for name in ("example_id", "label", "embedding")
        )
    )


def load_nonzero_vectors(data_dir: str) -> Vectors:
    vectors = load_valid_vectors(data_dir)
    return vectors.where(vectors.matrix.any(axis=1))


def labelled_vectors(data_dir: str) -> Vectors:
    vectors = load_valid_vectors(data_dir)
    return vectors.where((vectors.labels == "ham") | (vectors.labels == "spam"))


def checkpoint(data_dir: str, model_name: str) -> list[np.ndarray]:
    """Load a model as one matrix per layer. Each row holds a unit's weights followed by its bias."""
    weights_table = pq.read_table(
        f"{data_dir}/model_weights.parquet", filters=[("model_name", "=", model_name)]
    )
    rows = weights_table.sort_by("unit").to_pylist()
    return [
        np.array(
            [[*row["weights"], row["bias"]] for row in rows if row["layer"] == layer]
        )
        for layer in range(9)
    ]


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    activations = []
    for layer in layers:
        activations.append(
            np.column_stack(
                [np.maximum(inputs, 0) if activations else inputs, np.ones(len(inputs))]
            )
        )
        inputs = activations[-1] @ layer.T
    return activations, inputs


def logits(layers: list[np.ndarray], inputs: np.ndarray) -> np.ndarray:
    return _forward(layers, inputs)[1]


def fine_tuning_losses(
    layers: list[np.ndarray], inputs: np.ndarray, label_ids: np.ndarray
) -> list[float]:
    first_moments = [0.0] * len(layers)
    inf_norms = [0.0] * len(layers)
    losses = []
    targets = np.eye(2)[label_ids]
    for step in range(1, 17):
        activations, outputs = _forward(layers, inputs)
        probabilities = np.exp(outputs) / np.exp(outputs).sum(axis=1, keepdims=True)
        losses.append(-np.log((probabilities * targets).sum(axis=1)).mean())
        error = (probabilities - targets) / len(inputs)
        for i in reversed(range(len(layers))):
            gradient = error.T @ activations[i]
            error = (error @ layers[i] * (activations[i] > 0))[:, :-1]
            first_moments[i] = 0.9 * first_moments[i] + 0.1 * gradient
            inf_norms[i] = np.maximum(0.999 * inf_norms[i], np.abs(gradient) + 1e-8)
            layers[i] = layers[i] - 0.0015 * first_moments[i] / (
                inf_norms[i] * (1 - 0.9**step)
            )
    return losses


def cosine_distances(queries: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    norm_products = np.outer(
        np.sqrt(np.vecdot(queries, queries)), np.sqrt(np.vecdot(matrix, matrix))
    )
    return np.maximum(np.round(1 - queries @ matrix.T / norm_products, 6), 0)


def find_nearest_neighbours(
    matrix: np.ndarray, k: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine distances of each row's ``k - 1`` nearest neighbours, excluding itself."""
    indices, distances = [], []
    for start in range(0, len(matrix), 200):
        for query_index, row in enumerate(
            cosine_distances(matrix[start : start + 200], matrix), start
        ):
            row[query_index] = -1
            candidates = np.flatnonzero(row <= np.sort(row)[:k].max())
            indices.append(candidates[np.argsort(row[candidates], kind="stable")][1:k])
            distances.append(row[indices[-1]])
    return np.array(indices), np.array(distances)


def neighbour_rows(ids: np.ndarray, matrix: np.ndarray, k: int = 10) -> list[tuple]:
    return [
        (src, rank, dst, distance)
        for src, indices, distances in zip(ids, *find_nearest_neighbours(matrix, k))
        for rank, (dst, distance) in enumerate(
            [(src, 0.0), *zip(ids[indices], distances)]
        )
    ]


def directed_weights(distances: np.ndarray) -> np.ndarray:
    min_distance = min((distance for distance in distances if distance > 0), default=0)
    min_scale = 0.001 * np.mean([0, *distances])

    def compute_weights(scale: float) -> np.ndarray:
        return np.array(
            [
                1 if d <= min_distance else math.exp(-(d - min_distance) / scale)
                for d in distances
            ]
        )

    low, high = 1e-12, 1e4
    if not compute_weights(low).sum() < math.log2(10) < compute_weights(high).sum():
        return compute_weights(min_scale)
    for _ in range(70):
        mid = math.sqrt(low * high)
        low, high = (
            (mid, high) if compute_weights(mid).sum() < math.log2(10) else (low, mid)
        )
    return compute_weights(max(high, min_scale))


def fuzzy_edges(ids: np.ndarray, matrix: np.ndarray) -> dict[tuple[int, int], float]:
    edges = defaultdict(float)
    for src, indices, distances in zip(ids, *find_nearest_neighbours(matrix)):
        for dst, weight in zip(ids[indices], directed_weights(distances)):
            pair = (min(src, dst), max(src, dst))
            edges[pair] += weight - edges[pair] * weight
    return {pair: weight for pair, weight in edges.items() if weight >= 1e-6}


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def fixed_init_kmeans(points: np.ndarray, k: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means with farthest-first initialization and return the centroids and cluster assignments."""
    centroids = points[:1].copy()
    while (
        len(centroids) < k
        and (min_distances := squared_distances(points, centroids).min(axis=1)).max()
        > 0
    ):
        centroids = np.vstack([centroids, points[min_distances.argmax()]])
    for _ in range(20):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        for cluster_id in set(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    return centroids, squared_distances(points, centroids).argmin(axis=1)


def modal_cluster(clusters_in_id_order) -> int:
    return Counter(clusters_in_id_order).most_common(1)[0][0]


def nearest_centroid_accuracy(points: np.ndarray, assignments: np.ndarray) -> float:
    cluster_ids = np.unique(assignments)
    centroids = np.array(
        [points[assignments == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    return (
        cluster_ids[squared_distances(points, centroids).argmin(axis=1)] == assignments
    ).mean()


def neighbour_preservation_rate(
    matrix: np.ndarray, layout: np.ndarray, top_fraction: float = 0.05
) -> float:
    """Return the fraction of cosine neighbours that are among the nearest ``top_fraction`` of layout points.

    Tied points all receive the worst rank.
    """
    n_preserved = 0
    neighbours = find_nearest_neighbours(matrix)[0]
    for point, indices in zip(layout, neighbours):
        distances = ((layout - point) ** 2).sum(axis=1)
        n_preserved += (
            (distances <= distances[indices, None]).sum(axis=1)
            <= top_fraction * len(layout)
        ).sum()
    return n_preserved / neighbours.size
