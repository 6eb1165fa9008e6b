"""Tests for the bounds, distributions and reproducibility of randomized and approximate jobs."""

from collections import Counter

import numpy as np

from cellframe.plans import cellwise, polygons, statistics, students
from tests.support import cells_to_arrays, read_rows, load_numpy_matrices


def test_random_matrices_are_dense_uniform_and_independent(spark, sample_tables):
    samples = cells_to_arrays(cellwise.random_uniform(spark, sample_tables).collect())
    shapes = {
        key: matrix.shape for key, matrix in load_numpy_matrices(sample_tables).items()
    }
    assert {key: u.shape for key, u in samples.items()} == shapes

    sorted_values = np.sort(np.concatenate([u.ravel() for u in samples.values()]))
    n = len(sorted_values)
    assert (
        0 <= sorted_values[0] and sorted_values[-1] < 1 and len(set(sorted_values)) == n
    )
    assert np.abs(sorted_values - np.arange(n) / n).max() < 2 / np.sqrt(n)
    for matrices in (samples.values(), [u.T for u in samples.values()]):
        neighbours = np.hstack([[u[:-1].ravel(), u[1:].ravel()] for u in matrices])
        assert abs(np.corrcoef(neighbours)[0, 1]) < 4 / np.sqrt(neighbours.shape[1])


def test_random_values_depend_on_seed_but_not_partitioning(spark, awkward_tables):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    for job in (
        cellwise.random_uniform,
        polygons.polygon_jitter,
        students.assign_category,
    ):
        rows = sorted(job(spark, awkward_tables, seed=1).collect())
        assert rows == sorted(job(other_session, awkward_tables, seed=1).collect())
        assert rows != sorted(job(spark, awkward_tables, seed=2).collect())


def test_categories_are_uniformly_distributed(spark, sample_tables):
    assigned = students.assign_category(spark, sample_tables).collect()
    counts = Counter(row.category for row in assigned)
    n = len(read_rows(sample_tables, "students"))
    assert counts.keys() == set(students.PLAN_LEVELS) and counts.total() == n
    assert all(abs(count - n / 5) < 1.5 * np.sqrt(n) for count in counts.values())


def is_valid_outline(vertices):
    points = [
        p
        for p in vertices or []
        if p and len(p) == 2 and np.isfinite(np.float64(p)).all()
    ]
    return len(points) >= 4 and points == vertices


def test_jitter_is_bounded_unbiased_and_keeps_polygons_closed(spark, tables):
    frames = {
        (row["polygon_id"], row["t"]): np.array(row["vertices"])
        for row in read_rows(tables, "polygon_frames")
        if is_valid_outline(row["vertices"])
    }
    rows = polygons.polygon_jitter(spark, tables).collect()
    jittered = cells_to_arrays(
        (row[:2], row.vertex, axis, row[3 + axis]) for row in rows for axis in (0, 1)
    )
    assert jittered.keys() == frames.keys() and len(rows) == sum(
        map(len, frames.values())
    )
    assert all(
        (v[0] == v[-1]).all() and (v == v.round(2)).all() for v in jittered.values()
    )

    offsets = np.vstack(
        [(jittered[key] - vertices)[:-1] for key, vertices in frames.items()]
    )
    sampling_error = 1 / np.sqrt(offsets.size)
    assert np.abs(offsets).max() <= 1.0051
    assert (
        abs(offsets.mean()) < 3 * sampling_error
        and abs((offsets**2).mean() - 1 / 3) < 2 * sampling_error
    )
    assert abs(np.corrcoef(offsets.T)[0, 1]) < 5 * sampling_error


def test_approx_quartiles_are_column_values_within_rank_tolerance(spark, tables):
    matrices = load_numpy_matrices(tables, finite=True, absent=np.nan)
    rows = statistics.approx_column_quantiles(spark, tables).collect()
    assert len(rows) == sum(np.isfinite(a).any(axis=0).sum() for a in matrices.values())
    for key, i1, cell_count, *quartiles in rows:
        column = matrices[key][:, i1]
        assert cell_count == np.isfinite(column).sum() and quartiles == sorted(
            quartiles
        )
        for q, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in column
            assert (column < value).sum() <= (q + 0.01) * cell_count
            assert (column <= value).sum() >= (q - 0.01) * cell_count
