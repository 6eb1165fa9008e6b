"""Tests for NumPy-style broadcasting of listed matrix pairs that span multiple blocks."""

import numpy as np
import pytest

from cellframe import Tensor
from cellframe.operators.alignment import broadcast_align
from cellframe.operators.pairs import OperandPairs
from tests.support import (
    assert_tensor_matches,
    assert_same_rows,
    create_df,
    get_executed_plan,
    arrays_to_tensor,
)


@pytest.fixture(params=["short list", "long list"])
def either_list(request):
    if request.param == "long list":
        request.getfixturevalue("no_broadcast")


def align_pairs(spark, cells, pair_list):
    pair_list = create_df(spark, pair_list, "pair bigint, a bigint, b bigint")
    pairs = OperandPairs.listed(
        Tensor.from_cells(cells, ["id"], 2), pair_list, "pair", "a", "b"
    )
    return broadcast_align(pairs.checkpointed())


@pytest.mark.usefixtures("either_list", "few_shards")
def test_broadcasting_matches_numpy_with_missing_and_duplicate_cells(spark):
    rng = np.random.default_rng(0)
    shapes = [(530, 19), (530, 19), (530, 1), (1, 19), (1, 1)]
    matrices = [rng.normal(size=shape) for shape in shapes]
    for matrix in matrices:
        matrix.flat[np.flatnonzero(rng.random(matrix.size - 1) < 0.2)] = np.nan
    matrices[0][16:70] = np.nan
    operands = [
        (0, 1),
        (0, 0),
        (0, 2),
        (2, 1),
        (3, 0),
        (1, 3),
        (2, 3),
        (3, 2),
        (4, 0),
        (1, 4),
    ]
    cells = arrays_to_tensor(spark, matrices).rows
    result = align_pairs(
        spark, cells.union(cells), [(k, *ids) for k, ids in enumerate(operands)]
    )
    differences = result.map(lambda v: v["left"] - v["right"])
    assert_tensor_matches(differences, [matrices[a] - matrices[b] for a, b in operands])


@pytest.mark.usefixtures("either_list")
def test_nulls_never_match_and_only_identical_rows_are_deduplicated(spark):
    rows = [
        (1, 0, 0, 1.0),
        (1, 0, 1, np.nan),
        (2, 0, 0, 3.0),
        (2, 0, 0, 4.0),
        (2, 0, 1, np.inf),
    ]
    rows += [(None, 0, 0, 5.0), (1, 0, None, 6.0), (2, 0, None, 7.0), (3, 0, 0, None)]
    cells = create_df(spark, rows * 2, "id bigint, i0 bigint, i1 bigint, v double")
    result = align_pairs(spark, cells, [(0, 1, 2), (1, 1, None), (2, 3, 1)])
    expected = [(0, 0, 0, 1.0, 3.0), (0, 0, 0, 1.0, 4.0), (0, 0, 1, np.nan, np.inf)]
    actual = result.cells.select("pair", "i0", "i1", "v.*").orderBy("right").collect()
    assert_same_rows(actual, expected)
    assert sorted(row.pair for row in result.rejected.collect()) == [1, 2]


@pytest.mark.usefixtures("either_list")
def test_blocks_are_exploded_only_after_the_join(spark):
    cells = arrays_to_tensor(spark, [np.ones((3, 2))]).rows
    after_join, _, before_join = get_executed_plan(
        align_pairs(spark, cells, [(0, 0, 0)]).cells
    ).partition("Join")
    assert "Generate inline(v" not in before_join
    assert "Generate" in after_join and "Exchange" not in after_join
