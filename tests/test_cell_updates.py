"""Tests for upserting validated updates into cells: edge cases and per-task memory use."""

from math import nan

import pytest

from cellframe import Tensor
from cellframe.operators.indexing import set_cells
from tests.support import assert_same_rows, create_df, get_executed_plan


def merged(spark, cells, updates):
    tensor = Tensor.from_cells(
        create_df(spark, cells, "id bigint, i0 bigint, v double"), ["id"], 1
    )
    return set_cells(
        tensor, create_df(spark, updates, "by bigint, id bigint, i0 bigint, v double")
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_returns_one_row_per_position_with_latest_value(spark, copies):
    unchanged = [(1, 0, 1.0), (1, 4, nan), (None, 0, 5.0), (1, None, 6.0)]
    cells = [*unchanged, (1, 1, 2.0), (1, 2, None), (1, 3, None)]
    result = merged(spark, cells * copies, [(7, 1, 1, nan), (8, 1, 2, 9.0)])
    assert result.columns == ["id", "i0", "v", "by"]
    expected = [*((*cell, None) for cell in unchanged), (1, 1, nan, 7), (1, 2, 9.0, 8)]
    assert_same_rows(result.collect(), expected)


def test_conflicting_rows_resolve_to_one_cell(spark):
    (cell,) = merged(spark, [(1, 0, 4.0), (1, 0, 3.0)], []).collect()
    assert cell.v in (3.0, 4.0) and cell.by is None


def test_upserts_into_empty_tensor(spark):
    assert_same_rows(merged(spark, [], [(7, 1, 0, 2.0)]).collect(), [(1, 0, 2.0, 7)])


def test_deduplicates_before_shuffle_without_hash_aggregate(spark):
    plan = get_executed_plan(
        merged(spark, [(1, 0, 1.0)] * 3, [(7, 1, 0, 2.0), (8, 1, 1, 3.0)])
    )
    assert "HashAggregate" not in plan and plan.count("Exchange") == 2
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")
