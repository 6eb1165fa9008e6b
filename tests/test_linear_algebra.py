"""Test tiled linear algebra against NumPy.

A small tile size lets small matrices exercise the code paths used for very large ones.
"""

import numpy as np
import pytest

from cellframe import Tensor
from cellframe.operators import kernels
from cellframe.operators.linalg import (
    correlation,
    low_rank,
    nearest,
    power,
    products,
    regression,
)
from cellframe.operators.linalg.tiles import Tiling, to_tiles
from cellframe.operators.pairs import OperandPairs
from cellframe.plans import algebra, pairwise
from tests.support import (
    tensor_to_arrays,
    cells_to_arrays,
    assert_same_rows,
    create_df,
    read_rows,
    load_numpy_matrices,
    arrays_to_tensor,
)

pytestmark = pytest.mark.usefixtures("few_shards", "checked_plans")

SIDE = 4
SHAPES = [
    (1, 1),
    (3, 2),
    (2, 4),
    (150, 3),
    (2, 19),
    (9, 9),
    (14, 6),
    (5, 11),
    (37, 18),
    (7, 21),
]
# Scale factors whose squares or fourth powers overflow or underflow a double.
EXTREME_SCALES = [1e80, 1e-90, 1e160, 1e-170]


@pytest.fixture
def rng():
    return np.random.default_rng(7)


def random_sparse_matrix(rng, shape, sparsity=0.15):
    """Return a random matrix with NaN for missing cells. The last cell is always set to preserve the shape."""
    matrix = np.where(
        rng.random(shape) < sparsity, np.nan, rng.normal(1, 3, shape).round(2)
    )
    matrix[-1, -1] = 1.0
    return matrix


def paired(spark, operands):
    return OperandPairs.by_key(
        *(arrays_to_tensor(spark, arrays) for arrays in zip(*operands))
    ).checkpointed()


def expected_product_cells(a, b):
    for i, k in np.ndindex(len(a), b.shape[1]):
        present = ~np.isnan(a[i]) & ~np.isnan(b[:, k])
        if present.any():
            yield i, k, sum(
                x * y for x, y in zip(a[i, present].tolist(), b[present, k].tolist())
            )


def test_small_matrices_are_batched_by_shape(spark):
    tiles = to_tiles(
        arrays_to_tensor(spark, [np.ones((2, 3))] * 5 + [np.ones((3, 2))] * 2), SIDE
    )

    def compute_stack_size(stack):
        return np.arange(stack.shape[0]), np.full(
            stack.shape[0], stack.values.sum() / 6
        )

    sizes = kernels.map_stacks(
        tiles.coalesce(1), compute_stack_size, ["tile"], "size int", ["id"]
    )
    assert [row.size for row in sorted(sizes.collect())] == [5] * 5 + [2] * 2


def test_matmul_skips_missing_cells_and_preserves_infinities(spark, rng):
    operands = [
        (random_sparse_matrix(rng, (m, n), 0.4), random_sparse_matrix(rng, (n, 6), 0.4))
        for m, n in SHAPES
    ]
    operands.append(
        (np.array([[np.inf, 1.0]]), np.array([[np.nan, 0.0, -2.0], [3.0, 1.0, 1.0]]))
    )
    product = products.matmul(
        paired(spark, [*operands, (np.ones((2, 3)), np.ones((2, 3)))]), SIDE
    )
    expected = [
        (key, *cell)
        for key, pair in enumerate(operands)
        for cell in expected_product_cells(*pair)
    ]
    assert_same_rows(product.cells.collect(), expected)
    assert [row.reason for row in product.rejected.collect()] == [
        "inner_extents_differ"
    ]


def test_gram_contracts_over_longer_axis(spark, rng):
    matrices = [random_sparse_matrix(rng, shape, 0.4) for shape in SHAPES]
    expected = []
    for key, matrix in enumerate(matrices):
        transposed = matrix.shape[1] > matrix.shape[0]
        x = matrix.T if transposed else matrix
        expected += [
            (key, transposed, j, k, v)
            for j, k, v in expected_product_cells(x.T, x)
            if j <= k
        ]
    assert_same_rows(
        products.gram(arrays_to_tensor(spark, matrices), SIDE).collect(), expected
    )


@pytest.mark.parametrize("side", [SIDE, 512])
def test_correlation_handles_offsets_outliers_and_constant_columns(spark, rng, side):
    edge_case = random_sparse_matrix(rng, (40, 6))
    edge_case[:, 0] += 1e12
    edge_case[:, 1] = 0.1
    # Row 0 has outliers in columns 1 and 2 and a missing value in column 3.
    edge_case[0, 1:4] = 1e9, 1e9, np.nan
    matrices = [edge_case, *(random_sparse_matrix(rng, shape, 0.3) for shape in SHAPES)]
    expected = []
    for key, matrix in enumerate(matrices):
        for j, k in zip(*np.triu_indices(matrix.shape[1], 1)):
            complete_rows = matrix[:, [j, k]][~np.isnan(matrix[:, [j, k]]).any(axis=1)]
            if len(complete_rows) >= 2 and matrix.shape[1] <= matrix.shape[0]:
                has_variance = np.ptp(complete_rows, axis=0).all()
                r = (
                    float(np.corrcoef((complete_rows - complete_rows[0]).T)[0, 1])
                    if has_variance
                    else None
                )
                expected.append((key, int(j), int(k), len(complete_rows), r))
    result = correlation.correlate_columns(arrays_to_tensor(spark, matrices), side)
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("side", [2, 512])
def test_correlation_is_scale_invariant(spark, side):
    a = np.array([[1.0, 2], [2, 1], [3, 5]])
    matrices = [a * scale for scale in [*EXTREME_SCALES, [1e300, 1e-300]]]
    matrices += [(a - 3) * 8e307, np.vstack([[1e300, np.nan], a * 1e-30])]
    result = correlation.correlate_columns(
        arrays_to_tensor(spark, matrices), side
    ).collect()
    assert [row.r for row in result] == pytest.approx(
        [np.corrcoef(a.T)[0, 1]] * len(matrices)
    )


def brute_force_nearest(operands):
    for key, (a, b) in enumerate(operands):
        for i, row in enumerate(a):
            distances = np.nan_to_num(
                np.linalg.norm(b - row, axis=1), nan=np.inf, posinf=np.inf
            )
            if np.isfinite(min_distance := float(distances.min())):
                yield key, i, int(
                    np.argmax(distances <= min_distance * 1.000000001)
                ), min_distance


def test_nearest_row_is_scale_invariant(spark, rng):
    operands = [(np.zeros((1, 1)), np.array([[3.0], [1.0]]))]
    operands += [
        (rng.normal(size=(m, n)), rng.normal(size=(19, n)))
        for m, n in [(2, 6), (18, 2)]
    ]
    scaled = [(a * scale, b * scale) for scale in EXTREME_SCALES for a, b in operands]
    result = nearest.find_nearest_rows(paired(spark, scaled), SIDE).collect()
    unscaled = [
        (key, *indices, distance / EXTREME_SCALES[key // len(operands)])
        for key, *indices, distance in result
    ]
    assert_same_rows(unscaled, brute_force_nearest(operands * len(EXTREME_SCALES)))


@pytest.mark.parametrize("side", [SIDE, 512])
def test_nearest_row_is_exact_and_breaks_ties_by_index(spark, rng, side):
    operands = [
        (
            random_sparse_matrix(rng, (m, n), 0.03).round(),
            random_sparse_matrix(rng, (13, n), 0.03).round(),
        )
        for m, n in SHAPES
    ]
    near_ties = np.array(
        [[1e9], [1 + 3e-9], [5], [5], [5], [1 + 8e-10], [9], [9], [9], [1]]
    )
    operands += [
        (np.zeros((1, 1)), near_ties),
        (np.ones((1, 2)), np.array([[1, np.inf]])),
    ]
    missing_tile_matrix = np.ones((9, 9))
    missing_tile_matrix[:4, :4] = np.nan
    operands.append((np.ones((2, 9)), missing_tile_matrix))
    operands += [
        (
            random_sparse_matrix(rng, (90, n)),
            random_sparse_matrix(rng, (120, n)).round(),
        )
        for n in (1, 2, 4)
    ]
    operands += [
        (np.ones((20, 2)), np.full((20, 2), value)) for value in (np.inf, -3.0, 50.0)
    ]
    result = nearest.find_nearest_rows(paired(spark, operands), side)
    assert_same_rows(result.collect(), brute_force_nearest(operands))


def expected_dominant_directions(matrices, steps):
    for key, a in matrices.items():
        x = np.ones(a.shape[1])
        for _ in range(steps):
            x = a.T @ (a @ x)
            x = x / (np.linalg.norm(x) or 1)
        yield from (
            (key, i, w, float(np.linalg.norm(a @ x))) for i, w in enumerate(x.tolist())
        )


def test_dominant_direction_matches_numpy_across_shapes(spark, rng):
    matrices = [random_sparse_matrix(rng, shape) for shape in SHAPES]
    matrices += [
        np.tile([1.0, -1.0], repeats) for repeats in [(1, 1), (9, 1), (1, 5), (6, 3)]
    ]
    matrices += [np.tile([1.0, -1.0], (6, 9)), random_sparse_matrix(rng, (18, 18), 1.0)]
    matrices += [
        random_sparse_matrix(rng, shape, 1.0) for shape in [(10, 10), (2, 10), (10, 2)]
    ]
    result = power.dominant_direction(arrays_to_tensor(spark, matrices), 3, SIDE)
    zero_filled = dict(enumerate(map(np.nan_to_num, matrices)))
    assert_same_rows(result.collect(), expected_dominant_directions(zero_filled, 3))


def test_dominant_direction_is_scale_invariant(spark, rng):
    matrices = [rng.normal(size=shape) for shape in [(3, 2), (9, 2), (2, 9), (18, 17)]]
    scaled = arrays_to_tensor(
        spark, [a * scale for scale in EXTREME_SCALES for a in matrices]
    )
    result = power.dominant_direction(scaled, 2, SIDE).collect()
    unscaled = [
        (key, *x, sigma / EXTREME_SCALES[key // len(matrices)])
        for key, *x, sigma in result
    ]
    assert_same_rows(
        unscaled,
        expected_dominant_directions(
            dict(enumerate(matrices * len(EXTREME_SCALES))), 2
        ),
    )


def test_sparse_matrix_cost_scales_with_stored_cells(spark):
    n = 10**6
    rows = [(0, 0, 1, 3.0), (0, n - 1, n - 1, 4.0)]
    cells = create_df(spark, rows, "id int, i0 int, i1 int, v double")
    matrix = Tensor.from_cells(cells, ["id"], 2)
    assert Tiling.of(matrix, 512, iterative=True).tiles.count() == 2

    direction = power.dominant_direction(matrix, 1).toArrow().sort_by("i1")
    expected = np.zeros(n)
    expected[[1, -1]] = 9, 16
    np.testing.assert_allclose(direction["weight"], expected / np.hypot(9, 16))

    distribution = (
        power.propagate_distribution(matrix, 1).toArrow().sort_by("pos")["share"]
    )
    np.testing.assert_allclose(
        distribution, ((expected > 0) + (n - 2) / n) / n, rtol=1e-9
    )


def test_dominant_direction_job(spark, tables):
    expected = expected_dominant_directions(
        load_numpy_matrices(tables, finite=True), 10
    )
    assert_same_rows(algebra.dominant_direction(spark, tables).collect(), expected)


def expected_markov_distributions(matrices, steps):
    for key, a in matrices.items():
        if a.shape[0] == a.shape[1] and np.isfinite(a).all() and (a >= 0).all():
            uniform = np.full(len(a), 1 / len(a))
            transition_matrix = np.array(
                [row / row.sum() if row.any() else uniform for row in a]
            )
            distribution = uniform @ np.linalg.matrix_power(transition_matrix, steps)
            yield from (
                (key, state, probability)
                for state, probability in enumerate(distribution.tolist())
            )


def test_markov_distribution_matches_numpy_across_shapes(spark, rng):
    shapes = [(n, n) for n in (1, 3, 10, 19)]
    matrices = [
        np.abs(random_sparse_matrix(rng, shape, sparsity))
        for shape in shapes
        for sparsity in (0.2, 0.95)
    ]
    matrices += [-np.ones((2, 2)), np.ones((2, 3)), np.full((5, 5), np.inf)]
    result = power.propagate_distribution(arrays_to_tensor(spark, matrices), 4, SIDE)
    zero_filled = {key: np.where(np.isnan(a), 0, a) for key, a in enumerate(matrices)}
    assert_same_rows(result.collect(), expected_markov_distributions(zero_filled, 4))


def test_markov_distribution_is_invariant_to_row_scaling(spark, rng):
    matrices = [rng.uniform(0.5, 1, (n, n)) for n in (2, 19)]
    scaled = [a * np.resize([1e308, 1e-300], (len(a), 1)) for a in matrices]
    result = power.propagate_distribution(arrays_to_tensor(spark, scaled), 2, SIDE)
    assert_same_rows(
        result.collect(), expected_markov_distributions(dict(enumerate(matrices)), 2)
    )


def test_repeated_transition_job(spark, tables):
    expected = expected_markov_distributions(load_numpy_matrices(tables), 20)
    assert_same_rows(algebra.repeated_transition(spark, tables).collect(), expected)


def assert_near_optimal_rank_two(approximations, matrices):
    assert approximations.keys() == matrices.keys()
    for key, a in matrices.items():
        singular_values = np.linalg.svdvals(approximations[key])
        assert (singular_values[2:] <= 1e-9 * singular_values[0]).all()
        optimal_error = np.linalg.norm(np.linalg.svdvals(a)[2:])
        assert np.linalg.norm(
            a - approximations[key]
        ) <= 1.01 * optimal_error + 1e-7 * np.linalg.norm(a)


def test_low_rank_is_near_optimal_across_shapes(spark, rng):
    matrices = [random_sparse_matrix(rng, shape) for shape in [*SHAPES, (60, 45)]]
    matrices += [
        np.zeros((7, 7)),
        np.ones((7, 9)),
        random_sparse_matrix(rng, (11, 10), 1.0),
    ]
    matrices += [
        np.zeros((17, 7)),
        np.ones((7, 19)),
        random_sparse_matrix(rng, (21, 20), 1.0),
    ]
    matrices.append(rng.normal(size=(30, 2)) * [1e5, 1] @ rng.normal(size=(2, 25)))
    result = low_rank.approximate_low_rank(
        arrays_to_tensor(spark, matrices), 2, side=SIDE
    )
    assert_near_optimal_rank_two(
        tensor_to_arrays(result), dict(enumerate(map(np.nan_to_num, matrices)))
    )


def test_low_rank_converges_on_slowly_decaying_spectrum(spark, rng):
    left, right = (np.linalg.qr(rng.normal(size=(100, 100))).Q for _ in range(2))
    singular_values = np.r_[1.6, 1.5, np.linspace(1, 0.9, 98)]
    a = left * singular_values @ right
    approx = (
        tensor_to_arrays(
            low_rank.approximate_low_rank(
                arrays_to_tensor(spark, [a * 1e200]), 2, side=16
            )
        )[0]
        / 1e200
    )
    assert np.linalg.norm(a - approx) <= 1.00005 * np.linalg.norm(singular_values[2:])


def test_low_rank_job(spark, tables):
    approximations = cells_to_arrays(
        algebra.low_rank_approximation(spark, tables).collect()
    )
    assert_near_optimal_rank_two(
        approximations, load_numpy_matrices(tables, finite=True)
    )


def assert_least_squares_fits(rows, problems):
    fits = {key: fit for key, *fit in rows}
    for key, (x, y) in problems.items():
        finite_mask = np.isfinite(np.hstack([x, y])).all(axis=1)
        if finite_mask.sum() < x.shape[1] + 2:
            continue
        x, y = x[finite_mask], y[finite_mask, 0]
        num_observations, intercept, weights, rmse = fits.pop(key)
        centred = x - x.mean(axis=0)
        optimal_rmse = np.std(
            y - centred @ np.linalg.lstsq(centred, y - y.mean(), rcond=1e-12)[0]
        )
        tolerance = 1e-7 * np.sqrt(np.mean(y**2))
        assert num_observations == len(y)
        residuals = intercept + x @ weights - y
        assert rmse == pytest.approx(np.sqrt(np.mean(residuals**2)), abs=tolerance)
        assert rmse <= optimal_rmse * 1.00001 + tolerance
    assert not fits


@pytest.mark.parametrize("side", [SIDE, 512])
def test_least_squares_handles_constant_collinear_and_offset_columns(spark, rng, side):
    problems = []
    for m, n in [(3, 1), (4, 3), (150, 3), (40, 4), (40, 6), (60, 11)]:
        x = random_sparse_matrix(rng, (m, n), 0.02)
        if n > 3:
            x[:, 0], x[:, -1] = 0.1, 2 * np.nan_to_num(x[:, 1]) + 3
            x[:, 2] += 1e6
        y = np.nan_to_num(x) @ rng.normal(size=(n, 1)) + rng.normal(size=(m, 1))
        y[m // 2] = np.inf if m > 3 else 0
        problems.append((x, y))
    problems.append((np.full((5, 1), np.inf), np.ones((5, 1))))
    problems.append(
        (random_sparse_matrix(rng, (9, 2), 1.0), random_sparse_matrix(rng, (9, 1), 1.0))
    )
    problems.append((np.zeros((9, 5)), np.zeros((9, 1))))
    fits = regression.fit_least_squares(paired(spark, problems), side)
    assert_least_squares_fits(fits.collect(), dict(enumerate(problems)))


@pytest.mark.parametrize(("side", "height"), [(SIDE, 30), (512, 600)])
def test_least_squares_resolves_nearly_collinear_columns_at_any_width(
    spark, rng, side, height
):
    problems = []
    for width, collinear_col in [(side, 1), (side + 1, 1), (side + 1, -1)]:
        x = rng.normal(size=(height, width))
        z = rng.normal(size=height)
        x[:, collinear_col] = x[:, 0] + 1e-7 * z
        problems.append((x, z[:, None]))
    fits = sorted(regression.fit_least_squares(paired(spark, problems), side).collect())
    for fit, (x, z) in zip(fits, problems, strict=True):
        design = np.column_stack([np.ones(height), x])
        optimal_rmse = np.sqrt(
            np.mean((design @ np.linalg.lstsq(design, z)[0] - z) ** 2)
        )
        actual_rmse = np.sqrt(
            np.mean((design @ [fit.intercept, *fit.weights] - z[:, 0]) ** 2)
        )
        assert max(fit.rmse, actual_rmse) <= 1.001 * optimal_rmse + 1e-6


def test_least_squares_handles_linear_dependence_with_tiny_coefficient(spark, rng):
    x = rng.normal(size=(40, 7))
    y = rng.normal(size=(40, 1))
    x[:, 1] = x[:, 0] + 1e-7 * x[:, 6]
    (fit,) = regression.fit_least_squares(
        paired(spark, [(x * 1e200, y * 1e190)]), SIDE
    ).collect()
    design = np.column_stack([np.ones(40), x])
    optimal_rmse = np.sqrt(
        np.mean((design @ np.linalg.lstsq(design, y, rcond=1e-12)[0] - y) ** 2)
    )
    assert fit.rmse / 1e190 == pytest.approx(optimal_rmse, rel=1e-4)


def test_least_squares_skips_wide_problem_with_too_few_valid_rows(spark, rng):
    problems = [(random_sparse_matrix(rng, (9, 5), 0.9), np.ones((9, 1)))]
    assert regression.fit_least_squares(paired(spark, problems), SIDE).collect() == []


def test_least_squares_job(spark, tables):
    matrices = load_numpy_matrices(tables, absent=np.nan)
    problems = {}
    for pair in read_rows(tables, "matrix_pairs"):
        x = matrices.get(pair["left_id"])
        y = matrices.get(pair["right_id"])
        if x is not None and y is not None and y.shape == (len(x), 1):
            problems[pair["pair_id"]] = x, y
    fits = pairwise.least_squares_fit(spark, tables).collect()
    assert fits
    assert_least_squares_fits(fits, problems)
