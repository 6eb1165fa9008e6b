"""Tests for image clustering, classification and random projection against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from cellframe.operators import clustering, vectors
from cellframe.plans import images
from tests.support import create_df, read_rows


@pytest.fixture(scope="module")
def figures(tables):
    return {
        row["image_id"]: (np.array(row["pixels"]) != 0, row["label"])
        for row in read_rows(tables, "images")
        if (row["kind"], row["height"], row["width"], row["channels"])
        == ("mask", 8, 16, 1)
        and len(row["pixels"] or []) == 128
        and None not in row["pixels"]
    }


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def converged_kmeans_cost(points, k, rng):
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(100):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array([points[nearest == c].mean(axis=0) for c in set(nearest)])
    return squared_distances(points, centroids).min(axis=1).sum()


def test_kmeans_converges_with_cost_near_best_of_ten_restarts(spark, tables, figures):
    ids, cluster, distance = map(
        np.array, zip(*images.cluster_masks(spark, tables).collect())
    )
    assert sorted(ids) == sorted(figures) and set(cluster) <= set(range(6))
    points = np.array([figures[key][0] for key in ids], float)
    cluster_ids, assignments = np.unique(cluster, return_inverse=True)
    distance_matrix = squared_distances(
        points, np.array([points[cluster == c].mean(axis=0) for c in cluster_ids])
    )
    np.testing.assert_allclose(
        distance, distance_matrix[np.arange(len(ids)), assignments], atol=1e-9
    )
    assert np.mean(distance <= distance_matrix.min(axis=1) + 1e-9) >= 0.99
    rng = np.random.default_rng(0)
    assert distance.sum() <= 1.03 * min(
        converged_kmeans_cost(points, 6, rng) for _ in range(10)
    )


def test_kmeans_recovers_true_clusters_despite_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    true_cluster = rng.integers(0, 4, 6000)
    bit_flips = (rng.random((6000, 64)) < 0.1) & (true_cluster > 0)[:, None]
    points = (rng.integers(0, 2, (4, 64))[true_cluster] ^ bit_flips).tolist()
    df = create_df(spark, enumerate(points), "id bigint, bits array<tinyint>")
    assignments = sorted(clustering.kmeans(df, "id", "bits", 4, seed=5).collect())
    assert len({(true_cluster[row.id], row.cluster_id) for row in assignments}) == 4
    assert len({row.cluster_id for row in assignments}) == 4
    assert assignments == sorted(
        clustering.kmeans(df.repartition(5), "id", "bits", 4, seed=5).collect()
    )


def test_kmeans_assigns_rare_outliers_to_separate_cluster(spark):
    rng = np.random.default_rng(3)
    points = [*rng.integers(0, 4, (30_000, 12)).tolist(), [9000] * 12, [9001] * 12]
    df = create_df(spark, enumerate(points), "id bigint, v array<smallint>")
    clusters = [
        row.cluster_id
        for row in sorted(clustering.kmeans(df, "id", "v", 2, 0).collect())
    ]
    assert clusters[-1] == clusters[-2] and clusters.count(clusters[-1]) == 2


def test_classifier_predicts_nearest_leave_one_out_centroid(spark, tables, figures):
    predictions = images.mask_classifier(spark, tables).collect()
    assert {row.image_id: row.label for row in predictions} == {
        k: f[1] for k, f in figures.items()
    }
    for row in predictions:
        train_by_label = defaultdict(list)
        for key, (bits, label) in figures.items():
            if key != row.image_id and label is not None:
                train_by_label[label].append(bits)
        held_out = figures[row.image_id][0]
        distances = {
            label: np.linalg.norm(np.mean(x, axis=0) - held_out)
            for label, x in train_by_label.items()
        }
        assert distances[row.predicted] == pytest.approx(min(distances.values()))


def test_classifier_is_accurate_on_held_out_labels(spark, sample_tables):
    labelled = (
        images.mask_classifier(spark, sample_tables)
        .where("label IS NOT NULL")
        .collect()
    )
    assert np.mean([row.label == row.predicted for row in labelled]) > 0.7


def predict(spark, rows, **options):
    df = create_df(spark, rows, "id bigint, bits array<tinyint>, label string")
    predictions = vectors.nearest_mean_label(df, "id", "bits", "label", **options)
    return [row.predicted for row in predictions.orderBy("id").collect()]


def test_classifier_has_no_label_leakage(spark):
    assert predict(spark, [(1, [1, 0], "a"), (2, [1, 0], None)]) == [None, "a"]
    assert predict(spark, [(1, [1, 0], "a"), (2, [0, 1], "b")]) == ["b", "a"]
    assert predict(spark, [(1, [1, 0], None)]) == [None]


def test_predictions_are_independent_of_page_and_block_size(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(k, rng.integers(0, 2, 6).tolist(), f"label {k % 7}") for k in range(60)]
    expected = predict(spark, rows)
    monkeypatch.setattr(vectors, "ROWS_PER_BLOCK", 2)
    assert predict(spark, rows, labels_per_page=2) == expected


def test_random_projection_preserves_distances(spark, sample_tables):
    projections = dict(images.random_projection(spark, sample_tables).collect())
    by_shape = defaultdict(list)
    for row in read_rows(sample_tables, "images"):
        if row["image_id"] in projections:
            shape = row["height"], row["width"], row["channels"]
            by_shape[shape].append((row["pixels"], projections[row["image_id"]]))
    ratios = []
    for pairs in by_shape.values():
        before, after = (
            squared_distances(np.array(x), np.array(x)) for x in zip(*pairs)
        )
        ratios.extend(np.sqrt(after[before > 0] / before[before > 0]))
    assert np.mean(np.abs(np.array(ratios) - 1) <= 0.35) > 0.97


def test_random_projection_is_linear_deterministic_and_uses_all_dimensions(spark):
    length = vectors.SIGN_ROWS + 5
    a, b = [1] * length, [0] * (length - 1) + [7]
    rows = enumerate([a, b, np.add(a, b).tolist(), [0] * length])
    df = create_df(spark, rows, "id bigint, pixels array<smallint>")
    first, second = (
        dict(
            vectors.random_projection(
                partitioned_df, "id", "pixels", 32, seed=1
            ).collect()
        )
        for partitioned_df in (df.coalesce(1), df.repartition(3))
    )
    assert first == second and all(first[1]) and first[3] == [0.0] * 32
    np.testing.assert_allclose(np.add(first[0], first[1]), first[2], atol=1e-9)
