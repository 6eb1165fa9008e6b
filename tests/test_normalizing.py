import numpy as np
import pytest

from cellframe.operators import normalizing
from tests.support import assert_tensor_matches, arrays_to_tensor

MATRICES = [
    np.array([[5.0]]),
    np.array([[0.1, 1.0, np.nan], [0.1, 900.0, np.nan], [0.1, np.nan, 2.0]]),
    np.arange(70.0).reshape(10, 7) ** 2 % 11,
    np.array([[np.nan] * 8 + [3.0]] * 9),
]


@pytest.fixture(params=["short lines", "long lines", "long lines and no broadcast"])
def run_length(request):
    if "no broadcast" in request.param:
        request.getfixturevalue("no_broadcast")
    return 100 if "short" in request.param else 3


def test_softmax(spark, run_length):
    exponentials = [np.exp(a - np.nanmax(a, axis=1, keepdims=True)) for a in MATRICES]
    expected = [a / np.nansum(a, axis=1, keepdims=True) for a in exponentials]
    assert_tensor_matches(
        normalizing.softmax(arrays_to_tensor(spark, MATRICES), 1, run_length), expected
    )


def test_standardize(spark, run_length):
    def z_scores(column):
        values = column[~np.isnan(column)]
        return (
            (column - values.mean()) / values.std()
            if len(set(values)) > 1
            else column * 0
        )

    expected = [np.apply_along_axis(z_scores, 0, a) for a in MATRICES]
    assert_tensor_matches(
        normalizing.standardize(arrays_to_tensor(spark, MATRICES), 0, run_length),
        expected,
    )


def test_normalization_is_numerically_stable_for_extreme_values(spark):
    vectors = arrays_to_tensor(
        spark, [[0.3, 0.1 + 0.2], [1e15, 1e15 + 1], [-1.7e308, 1.7e308]]
    )
    assert_tensor_matches(normalizing.standardize(vectors, 0), [[-1, 1]] * 3)
    assert_tensor_matches(normalizing.rescale(vectors), [[0, 1], [0, 1], [0, 0]])
