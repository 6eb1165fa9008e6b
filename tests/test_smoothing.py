"""Test neighbourhood means across block boundaries against a pure-Python reference implementation."""

from collections import defaultdict
from itertools import product
from math import inf, isfinite, nan
from statistics import fmean

import pytest

from cellframe import Array, Tensor
from cellframe.operators.smoothing import neighbourhood_means
from cellframe.tensor import index_names
from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    arrays_to_tensor,
)


def smooth_cells(spark, cells, ndim):
    schema = (
        ", ".join(f"{name} bigint" for name in ("id", *index_names(ndim)))
        + ", v double"
    )
    tensor = Tensor.from_cells(create_df(spark, cells, schema), ["id"], ndim)
    return neighbourhood_means(tensor).cells.select("id", *tensor.indices, "v.*")


def reference_neighbourhood_means(cells):
    max_indices, neighbours = {}, defaultdict(dict)
    for key, *index, v in cells:
        max_indices[key] = list(map(max, max_indices.get(key, index), index))
    for key, *index, v in cells:
        axis_ranges = (
            range(max(i - 1, 0), min(i + 1, end) + 1)
            for i, end in zip(index, max_indices[key])
        )
        for position in product(*axis_ranges) if isfinite(v) else ():
            neighbours[key, position][tuple(index)] = v
    return [
        (key, *position, fmean(values.values()), len(values), position not in values)
        for (key, position), values in neighbours.items()
    ]


@pytest.mark.usefixtures("few_shards")
@pytest.mark.parametrize("shape", [(200,), (130, 67), (64, 128), (18, 33, 3)])
def test_means_span_block_boundaries(spark, shape):
    positions = enumerate(product(*map(range, shape)))
    non_finite = {3: nan, 7: -inf}
    cells = [
        (1, *index, non_finite.get(k % 31, k % 17 / 3))
        for k, index in positions
        if k % 5 < 4
    ]
    assert_same_rows(
        smooth_cells(spark, cells + cells[::3], len(shape)).collect(),
        reference_neighbourhood_means(cells),
    )


def test_fills_neighbouring_positions_in_empty_blocks(spark):
    cells = [
        (1, 63, 63, 2.0),
        (1, 192, 128, 4.0),
        (1, 10**9, 10**9, nan),
        (2, 63, 63, 8.0),
    ]
    assert_same_rows(
        smooth_cells(spark, cells, 2).collect(), reference_neighbourhood_means(cells)
    )


def test_smoothing_leaves_scalar_unchanged(spark):
    means = neighbourhood_means(Array(arrays_to_tensor(spark, [[1, 2]])).sum().tensor)
    assert_same_rows(means.cells.select("id", "v.*").collect(), [(0, 3.0, 1, False)])


def test_ignores_rows_with_nulls(spark):
    cells = [(1, 0, 0, 1.0), (1, 0, 1, 3.0)]
    rows_with_nulls = [
        (None, 0, 0, 5.0),
        (1, None, 1, 7.0),
        (1, 5, 5, None),
        (2, 0, 0, None),
    ]
    assert_same_rows(
        smooth_cells(spark, cells + rows_with_nulls, 2).collect(),
        reference_neighbourhood_means(cells),
    )


def test_deduplicates_by_position_and_value(spark):
    cells = [(1, 0, 0, 1.0), (1, 0, 0, 1.0), (1, 0, 0, 4.0)]
    assert_same_rows(
        smooth_cells(spark, cells, 2).collect(), [(1, 0, 0, 2.5, 2, False)]
    )


def test_no_shuffle_after_exploding_blocks(spark):
    plan_after_explode, _ = get_executed_plan(
        smooth_cells(spark, [(1, 0, 0, 1.0)], 2)
    ).split("Generate inline")
    assert "partial_avg" in plan_after_explode and "Exchange" not in plan_after_explode
