"""k-means over packed vectors of small integers, with all restarts updated in the same pass.

A single k-means run can converge to a poor local optimum, and MLlib needs a full series of passes
for each restart. Here a pass costs about the same for ten restarts as for one. Each restart samples
its initial centroids from all vectors and refines them with Lloyd's algorithm, and the restart with
the lowest cost is selected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct, xxhash64

from cellframe.functions.draws import uniform
from cellframe.operators.kernels import to_numpy_matrix
from cellframe.sources.storage import checkpoint_and_measure

# A matrix with one row per cluster: the per-dimension sums of its members, then the member count.
ClusterTotals = np.ndarray


def kmeans(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    k: int,
    seed: int,
    restarts: int = 10,
    tolerance: float = 0.005,
) -> DataFrame:
    """Assign each row a ``cluster_id`` and the ``squared_distance`` to that cluster's centroid.

    Iterates until the fraction of rows that would still change cluster is at most ``tolerance``.
    Convergence is guaranteed because every pass that reassigns a row lowers the cost.
    """
    weighted_vectors = df.groupBy(col(vector_col).alias("vector")).agg(
        count("*").alias("weight")
    )
    points, (num_rows, num_features) = checkpoint_and_measure(
        weighted_vectors, "sum(weight)", "max(size(vector))"
    )
    previous = _init_kmeans_plus_plus(points, (restarts, k, num_features + 1), seed)
    current, _ = _run_lloyd_iteration(points, previous, previous)
    while True:
        updated, num_reassigned = _run_lloyd_iteration(points, previous, current)
        best_restart = _explained_sum_of_squares(current).argmax()
        if num_reassigned[best_restart] <= tolerance * num_rows:
            return _assign_clusters(
                df, key_col, vector_col, previous[best_restart], current[best_restart]
            )
        previous, current = current, updated


def _init_kmeans_plus_plus(
    points: DataFrame, shape: tuple[int, int, int], seed: int
) -> np.ndarray:
    """Run k-means++ seeding (Arthur and Vassilvitskii, 2007) on all points, one pass per centroid."""
    centroids = np.zeros(shape)
    for cluster_id in range(shape[1]):
        draw_keys = (
            [xxhash64("vector"), lit(cluster_id), lit(n)] for n in range(shape[0])
        )
        points_with_draws = points.withColumn(
            "draws", array(*(uniform(seed, key) for key in draw_keys))
        )
        for restart, centroid in _sample_next_centroids(
            points_with_draws, centroids.copy()
        ).collect():
            centroids[restart, cluster_id] = [*centroid, 1]
    return centroids


def _sample_next_centroids(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Sample one point per restart, with probability proportional to weight times squared distance.

    Each point draws an exponential arrival time at that rate and the earliest is selected, which
    avoids computing a normalizing sum.
    """

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rates = to_numpy_matrix(batch["vector"]), batch["weight"].to_numpy()
            if centroids.any():
                rates = rates * [
                    _squared_distances(x, clusters).min(axis=1)
                    for clusters in centroids
                ]
            with np.errstate(divide="ignore"):
                arrival_times = -np.log(to_numpy_matrix(batch["draws"]).T) / rates
            sampled_vectors = (
                batch["vector"]
                .take(arrival_times.argmin(axis=1))
                .cast(pa.list_(pa.float64()))
            )
            columns = [
                np.arange(len(arrival_times)),
                arrival_times.min(axis=1),
                sampled_vectors,
            ]
            yield pa.record_batch(columns, ["restart", "time", "vector"])

    candidates = points.mapInArrow(
        sample_candidates, "restart bigint, time double, vector array<double>"
    )
    earliest_vector = F.min(struct("time", "vector"))["vector"]
    return (
        candidates.where("time < double('inf')").groupBy("restart").agg(earliest_vector)
    )


def _run_lloyd_iteration(
    points: DataFrame, previous: np.ndarray, current: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign all points and return each restart's new cluster totals and reassigned row count."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(current.shape)
        num_reassigned = np.zeros(len(current))
        for batch in batches:
            x = to_numpy_matrix(batch["vector"])
            weights = batch["weight"].to_numpy()
            for restart, clusters in enumerate(current):
                labels = _nearest_centroid(x, clusters)
                totals[restart] += _compute_cluster_totals(
                    x, weights, labels, len(clusters)
                )
                num_reassigned[restart] += weights[
                    labels != _nearest_centroid(x, previous[restart])
                ].sum()
        stats = np.concatenate([num_reassigned, totals.ravel()])
        nonzero_indices = np.flatnonzero(stats)
        yield pa.record_batch(
            {"slot": nonzero_indices, "figure": stats[nonzero_indices]}
        )

    partial_sums = points.mapInArrow(aggregate_partition, "slot bigint, figure double")
    global_sums = (
        partial_sums.groupBy("slot").agg(F.sum("figure").alias("figure")).toArrow()
    )
    stats = np.zeros(len(current) + current.size)
    stats[global_sums["slot"].to_numpy()] = global_sums["figure"].to_numpy()
    return stats[len(current) :].reshape(current.shape), stats[: len(current)]


def _assign_clusters(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    previous: ClusterTotals,
    current: ClusterTotals,
) -> DataFrame:
    """Assign rows to the ``previous`` centroids and measure distances to the ``current`` ones.

    ``current`` holds the totals of exactly the members that ``previous`` assigns to each cluster.
    """

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = to_numpy_matrix(batch[vector_col])
            labels = _nearest_centroid(x, previous)
            distances = _squared_distances(x, current)[np.arange(len(x)), labels]
            yield pa.record_batch(
                {
                    key_col: batch[key_col],
                    "cluster_id": labels,
                    "squared_distance": distances,
                }
            )

    schema = (
        df.select(key_col)
        .schema.add("cluster_id", "long")
        .add("squared_distance", "double")
    )
    return df.select(key_col, vector_col).mapInArrow(assign_partition, schema)


def _squared_distances(x: np.ndarray, clusters: ClusterTotals) -> np.ndarray:
    """Compute the squared distance from each vector to each centroid.

    Division is done last so that equal vectors get identical distances.
    """
    sums, counts = clusters[:, :-1], clusters[:, -1]
    squared_norms = (x * x).sum(axis=1, keepdims=True)
    scaled = (
        counts**2 * squared_norms
        - 2 * counts * (x @ sums.T)
        + (sums * sums).sum(axis=1)
    )
    return np.where(
        counts > 0, np.maximum(scaled, 0) / np.maximum(counts, 1) ** 2, np.inf
    )


def _nearest_centroid(x: np.ndarray, clusters: ClusterTotals) -> np.ndarray:
    return _squared_distances(x, clusters).argmin(axis=1)


def _compute_cluster_totals(
    x: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> ClusterTotals:
    membership = (np.arange(k)[:, None] == labels) * weights.astype(float)
    return np.column_stack([membership @ x, membership.sum(axis=1)])


def _explained_sum_of_squares(totals: np.ndarray) -> np.ndarray:
    """Return the sum of squares explained by each restart's centroids."""
    return ((totals[..., :-1] ** 2).sum(axis=-1) / np.maximum(totals[..., -1], 1)).sum(
        axis=-1
    )
