"""Tests that compare array expressions with NumPy on a batch of differently shaped arrays."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, pandas_udf

from cellframe import Array, concatenate, stack
from cellframe.functions import numeric
from cellframe.operators import creation, elementwise, indexing, nesting
from cellframe.operators.skew import RANGE_CHUNK
from tests.support import (
    tensor_to_arrays,
    assert_tensor_matches,
    create_df,
    get_executed_plan,
    arrays_to_tensor,
)


def make_test_array(*shape):
    return np.arange(np.prod(shape), dtype=float).reshape(shape) * 7 % 23 - 9


ARRAYS_3D = [
    make_test_array(5, 4, 2),
    make_test_array(1, 1, 1),
    make_test_array(3, 2, 3),
    make_test_array(2, 70, 3),
]

EXPRESSIONS = {
    "index": lambda a: a[0],
    "index past some arrays": lambda a: a[2],
    "one cell": lambda a: a[0, -1, 1],
    "prefix": lambda a: a[:2],
    "positions": lambda a: a[[0, 2, 0, -1]],
    "flags": lambda a: a[[True, False, True]],
    "no flag set": lambda a: a[[False]],
    "nested flags": lambda a: a[0][[[True, False, True], [False, False, True]]],
    "chained subscripts": lambda a: a[0][0:2],
    "joint subscripts": lambda a: a[0, 0:2],
    "last axis": lambda a: a[:, :, 0],
    "range and index": lambda a: a[:, 0:1, 1],
    "ranges from the end": lambda a: a[-2:, 1:-1:2],
    "empty range": lambda a: a[3:1],
    "mask": lambda a: a[a > 3],
    "mask of other values": lambda a: (-a)[a * a > 9],
    "mask from another array": lambda a: a[0][a[-1] > 3],
    "combined masks": lambda a: ((a > 0) & (a <= 5)) | ~(a != -9),
    "comparison of arrays": lambda a: a < a[0],
    "scalars": lambda a: 1 - 10 * (a + 1) ** 2,
    "equal shapes": lambda a: a * a - a,
    "stretched vector": lambda a: a * [10, 20, 30],
    "stretched cell": lambda a: a * [10],
    "both stretched": lambda a: a[:, :1] + a[:1],
    "sum": lambda a: a.sum(),
    "sum of an axis": lambda a: a.sum(axis=1),
    "sum of nothing": lambda a: a[a > 12].sum(),
    "sum along an empty axis": lambda a: a[:, 2:].sum(axis=1),
    "minimum of an axis": lambda a: a.min(axis=1),
    "maximum of the last axis": lambda a: a.max(axis=-1),
    "reduction stretched back": lambda a: a - a.max(),
    "product": lambda a: a[0] @ a[-1].T,
    "product with a constant": lambda a: a[0] @ [[2, 0], [3, 4]],
    "transpose": lambda a: a.T,
    "ravel of a transpose": lambda a: a.T.ravel(),
    "reshape": lambda a: a.reshape(3, 6),
    "reshape with an open extent": lambda a: a.reshape(-1, 2).T.reshape(2, 1, -1),
    "rounding": lambda a: (a * 0.125).round(2),
}


@pytest.fixture(scope="module")
def cubes(spark):
    return Array(arrays_to_tensor(spark, ARRAYS_3D))


def assert_matches_numpy(result, expression):
    """Assert that arrays for which NumPy raises are rejected and all others match NumPy."""
    expected = {}
    for key, array in enumerate(ARRAYS_3D):
        try:
            expected[key] = expression(array)
        except (ValueError, IndexError):
            continue
    assert_tensor_matches(result.tensor, expected)
    assert {row.id for row in result.rejected.collect()} == set(
        range(len(ARRAYS_3D))
    ) - set(expected)


@pytest.mark.parametrize("name", EXPRESSIONS)
def test_expression_matches_numpy(cubes, name):
    assert_matches_numpy(EXPRESSIONS[name](cubes), EXPRESSIONS[name])


slice_bounds = st.none() | st.integers(-6, 6)
selectors = st.integers(-4, 4) | st.builds(
    slice, slice_bounds, slice_bounds, st.none() | st.integers(1, 3)
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(selectors, min_size=1, max_size=3).map(tuple))
def test_indexing_matches_numpy(cubes, selector):
    assert_matches_numpy(cubes[selector], lambda a: a[selector])


@pytest.mark.parametrize("axis", [0, -2])
def test_concatenate(cubes, axis):
    result = concatenate([cubes, cubes[:, :2] + 1], axis)
    assert_matches_numpy(result, lambda a: np.concatenate([a, a[:, :2] + 1], axis))


def test_stack(cubes):
    result = stack([cubes, cubes * 2, cubes[:3]])
    assert_matches_numpy(result, lambda a: np.stack([a, a * 2, a[:3]]))


@pytest.mark.parametrize("shape", [(1, 2), (5, 4), (3, RANGE_CHUNK)])
def test_resize(cubes, shape):
    def resize_with_zeros(a):
        a = a.copy()
        a.resize(shape, refcheck=False)
        return a

    assert_matches_numpy(cubes.resize(*shape), resize_with_zeros)
    assert_matches_numpy(
        cubes.resize(*shape, repeat=True), lambda a: np.resize(a, shape)
    )


def test_updates_do_not_mutate_the_original(cubes):
    def apply_updates(a):
        a = a.copy()
        a[0, -2, 0] = 999
        a[:, -1] = a[:, 0]
        return a

    updated = cubes.with_cell((0, -2, 0), 999)
    assert_matches_numpy(
        Array(indexing.copy_slice(updated.tensor, 1, 0, -1)), apply_updates
    )
    assert_tensor_matches(cubes.tensor, ARRAYS_3D)


def test_single_array_expressions_avoid_joins(cubes):
    assert "Join" not in get_executed_plan(
        (cubes * cubes - 1)[(cubes > 0) & ~(cubes == 5)].cells
    )


def test_strings_and_masks_support_comparison(spark):
    words = Array.constant(spark, ["sol", "NaN", "mar"])
    assert collect_value(words[(words == "sol") == (words < "a")]) == ["mar"]


def test_map_accepts_pandas_udf(cubes):
    @pandas_udf("double")
    def halve(values: pd.Series) -> pd.Series:
        return values / 2

    assert_matches_numpy(cubes.map(halve), lambda a: a / 2)


def test_jitter_is_bounded_and_rounded(cubes):
    jittered = tensor_to_arrays(elementwise.jitter(cubes.tensor, -1, 1, 2, seed=4))[3]
    assert 0.9 < np.abs(jittered - ARRAYS_3D[3]).max() <= 1.005
    np.testing.assert_array_equal(jittered, jittered.round(2))


def collect_value(array):
    return array.to_nested().first().v


@pytest.mark.parametrize(
    "nested",
    [["sol", "mar"], [["s", "o"], ["m", "a"]], [[[1], [2]], [[None], [4]], [[5], [6]]]],
)
def test_nested_lists_round_trip(spark, nested):
    assert collect_value(Array.constant(spark, nested)[::2]) == nested[::2]


def test_to_nested_assembles_long_rows_from_chunks(spark):
    wide = make_test_array(2, 11)
    wide[0, :4] = wide[0, 9:] = wide[1, 3:6] = np.nan
    matrices = [wide, make_test_array(4, 3)]
    for key, nested in nesting.to_nested(
        arrays_to_tensor(spark, matrices), piece_length=3
    ).collect():
        np.testing.assert_array_equal(
            np.array(nested, float), matrices[key], strict=True
        )


def test_ragged_lists_are_rejected(spark):
    rows = enumerate([[[1, 2], [3, None]], [[1, 2], [3]], [[1], None], None, [[], []]])
    arrays = Array.from_nested(
        create_df(spark, rows, "id int, x array<array<int>>"), "x", ["id"]
    )
    assert_tensor_matches(
        arrays.tensor, {0: [[1, 2], [3, np.nan]], 4: np.empty((2, 0))}
    )
    assert sorted(row.id for row in arrays.rejected.collect()) == [1, 2, 3]


def test_integer_arithmetic_is_exact(spark):
    large = 3_000_000_019
    a = Array.constant(spark, [[large, 1], [0, 1]])
    assert collect_value(a**2) == [[large**2, 1], [0, 1]]
    assert collect_value(a @ a) == [[large**2, large + 1], [0, 1]]
    assert collect_value((a > 0).sum()) == 3


def test_integer_matmul_is_exact_or_raises_on_overflow(spark):
    assert collect_value(Array.constant(spark, [[2**62, 2**62]]) @ [[3], [-2]]) == [
        [2**62]
    ]
    for row in ([2**62, 2**62], [2**61, *[0] * 600, 2**61]):
        with pytest.raises(PySparkException, match="OverflowError"):
            collect_value(Array.constant(spark, [row]) @ ([[2]] * len(row)))


def test_uint8_dtype(spark):
    mask = Array.constant(spark, [0, 1, 2]).astype("uint8")
    assert collect_value(mask.map(numeric.mask_to_gray)) == [0, 255, 254]
    assert tuple(mask.describe().first()) == (1, "uint8", 3, 3, 3, 0, True)
    with pytest.raises(PySparkException, match="256 does not fit uint8"):
        collect_value(Array.constant(spark, [256]).astype("uint8"))


def test_ones_and_arange(spark):
    shapes = create_df(spark, [(0, 5, 6), (1, 0, 3)], "id bigint, n0 bigint, n1 bigint")
    assert_tensor_matches(
        creation.ones(shapes, ["id"]), [np.ones((5, 6)), np.ones((0, 3))]
    )
    for step in (0.5, -0.3):
        result = creation.arange(shapes, ["id"], col("n0"), lit(2), step)
        assert_tensor_matches(result, [np.arange(5, 2, step), np.arange(0, 2, step)])


@pytest.mark.parametrize(
    "mistake",
    [
        lambda a: a[0, 0, 0, 0],
        lambda a: a[::0],
        lambda a: a.max(axis=3),
        lambda a: a.reshape(-1, -1),
        lambda a: a.resize(-2),
        lambda a: a @ a,
        lambda a: a.astype("complex"),
        lambda a: concatenate([a, a[0]]),
    ],
)
def test_data_independent_errors_raise_eagerly(cubes, mistake):
    with pytest.raises(ValueError):
        mistake(cubes)
