"""K-means over standardised columns that needs few scans and is independent of partitioning.

MLlib's k-means caches every point and its random initialisation depends on the partitioning, so it
converges to different, and sometimes poor, clusters. This implementation aggregates the points to a
coarse grid in one scan, picks the best of several initialisations on that grid, and refines it with
Lloyd's algorithm over all points.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Points = list[list[float]]

# Cells per axis, and grid extent in standard deviations. Each end also has one overflow cell.
_GRID_CELLS = 16
_GRID_EXTENT = 3.0

_NUM_INITS = 8
_GRID_ITERATIONS = 30

# The algorithm has converged when every centroid moves less than this distance.
_CONVERGENCE_TOLERANCE = 0.02

# Points within this distance are treated as identical.
_SAME_POINT_TOLERANCE = 1e-9


class Clustering(NamedTuple):
    """The centroids used to assign points (``centres``) and the resulting cluster ``means``."""

    centres: Points
    means: Points


def k_means(points: DataFrame, n_clusters: int, seed: int) -> Clustering:
    """Fit ``n_clusters`` non-empty clusters, or fewer if there are not enough distinct points."""
    feature_columns = points.columns
    centroids = _best_initial_centroids(
        *_aggregate_to_grid(points), n_clusters, np.random.default_rng(seed)
    )
    while True:
        assigned_df = points.withColumn(
            "cluster_id", nearest_centroid(feature_columns, centroids)
        )
        means = dict(
            assigned_df.groupBy("cluster_id")
            .agg(F.array(*map(F.avg, feature_columns)))
            .collect()
        )
        non_empty_ids = sorted(means)
        result = Clustering(
            [centroids[i] for i in non_empty_ids], [means[i] for i in non_empty_ids]
        )
        if len(non_empty_ids) < n_clusters:
            farthest_expr = F.max(
                F.array(
                    distance_to_assigned_centroid(feature_columns, centroids),
                    *feature_columns,
                )
            )
            distance, *farthest_point = assigned_df.agg(farthest_expr).first()[0]
            if distance > _SAME_POINT_TOLERANCE:
                centroids = [*result.means, farthest_point]
                continue
        if np.linalg.norm(np.subtract(*result), axis=1).max() < _CONVERGENCE_TOLERANCE:
            return result
        centroids = result.means


def nearest_centroid(feature_columns: Sequence[str], centroids: Points) -> Column:
    """Return the zero-based index of the nearest centroid."""
    distances = _squared_distances(feature_columns, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def distance_to_assigned_centroid(
    feature_columns: Sequence[str], centroids: Points
) -> Column:
    """Return the Euclidean distance to the centroid indexed by the ``cluster_id`` column."""
    return F.sqrt(F.get(_squared_distances(feature_columns, centroids), "cluster_id"))


def _squared_distances(feature_columns: Sequence[str], centroids: Points) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        diffs = (
            f"({column} - {value!r}D)"
            for column, value in zip(feature_columns, centroid)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _aggregate_to_grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and point count of each non-empty grid cell."""
    cell_keys = [
        F.width_bucket(column, F.lit(-_GRID_EXTENT), F.lit(_GRID_EXTENT), _GRID_CELLS)
        for column in points.columns
    ]
    cells_df = points.groupBy(*cell_keys).agg(*map(F.avg, points.columns), F.count("*"))
    cell_stats = np.array(sorted(cells_df.collect()))
    return cell_stats[:, len(cell_keys) : -1], cell_stats[:, -1]


def _best_initial_centroids(
    cell_means: np.ndarray,
    weights: np.ndarray,
    n_clusters: int,
    rng: np.random.Generator,
) -> Points:
    """Run k-means++ repeatedly on the grid and return the centroids with least weighted error."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids = cell_means[:0]
        sampling_weights = weights
        while len(centroids) < n_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            masks = (labels == label for label in np.unique(labels))
            centroids = np.array(
                [np.average(cell_means[m], axis=0, weights=weights[m]) for m in masks]
            )
        return centroids

    candidates = (fit_once() for _ in range(_NUM_INITS))
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    ).tolist()
