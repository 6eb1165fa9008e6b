"""Small examples with hand-computed expected results."""

import math

import pytest

from cellframe import Array, concatenate, stack
from cellframe.functions import checked, numeric
from cellframe.operators import ordered, quality, records
from cellframe.plans import courses, machines, students
from tests.support import create_df, prefetch_test_results

SIGNED_MATRIX = [[10, 2, -3], [1, 2, 6], [7, -9, 9]]
TWO_ROW_MATRIX = [[1, 2, 3], [4, 5, 6]]
TRIANGLE = [[0, 0], [1, 2], [2, 0], [0, 0]]

# Each example takes an array factory, which it uses to build its operands.
EXAMPLES = {
    "increment": (lambda array: array([1, 4, 5, 7]) + 1, [2, 5, 6, 8]),
    "difference": (
        lambda array: array([20, 30, 40, 50]) - [0, 1, 2, 3],
        [20, 29, 38, 47],
    ),
    "mask": (lambda array: array([20, 30, 40, 50]) <= 20, [True, False, False, False]),
    "cellwise product": (
        lambda array: array([[1, 1], [0, 1]]) * [[2, 0], [3, 4]],
        [[2, 0], [0, 4]],
    ),
    "matrix product": (
        lambda array: array([[1, 1], [0, 1]]) @ [[2, 0], [3, 4]],
        [[5, 4], [3, 4]],
    ),
    "column maxima": (lambda array: array(SIGNED_MATRIX).max(axis=0), [10, 2, 9]),
    "row maxima": (lambda array: array(SIGNED_MATRIX).max(axis=1), [10, 6, 9]),
    "query": (
        lambda array: array(SIGNED_MATRIX)[array(SIGNED_MATRIX) > 3],
        [10, 6, 7, 9],
    ),
    "x coordinates": (lambda array: array(TRIANGLE)[:, 0], [0, 1, 2, 0]),
    "reshape": (
        lambda array: array(TWO_ROW_MATRIX).reshape(3, 2),
        [[1, 2], [3, 4], [5, 6]],
    ),
    "transpose": (lambda array: array(TWO_ROW_MATRIX).T, [[1, 4], [2, 5], [3, 6]]),
    "repeat": (
        lambda array: array([1, 2, 3]).resize(2, 4, repeat=True),
        [[1, 2, 3, 1], [2, 3, 1, 2]],
    ),
    "pad": (lambda array: array([1, 2, 3]).resize(2, 4), [[1, 2, 3, 0], [0, 0, 0, 0]]),
    "append a row": (
        lambda array: concatenate([array([[1, 2]]), array([[5, 6]])]),
        [[1, 2], [5, 6]],
    ),
}


def collect_value(array):
    return array.checked().to_nested().first().v


@pytest.fixture(scope="module")
def answers(request, spark):
    def evaluate(name):
        return collect_value(
            EXAMPLES[name][0](lambda values: Array.constant(spark, values))
        )

    return prefetch_test_results(request, test_array_example, evaluate)


@pytest.mark.parametrize("name", EXAMPLES)
def test_array_example(answers, name):
    assert answers[name].result() == EXAMPLES[name][1]


def test_broadcasting_accepts_column_and_rejects_mismatched_row(spark):
    ones = Array.ones(spark, 4, 3)
    assert collect_value(ones + Array.ones(spark, 4, 1)) == [[2.0] * 3] * 4
    with pytest.raises(ValueError, match="shapes_do_not_stretch"):
        (ones + Array.ones(spark, 1, 4)).checked()


def test_invalid_shapes_raise_when_checked(spark):
    with pytest.raises(ValueError, match="size_mismatch"):
        Array.zeros(spark, 2, 3).reshape(7).checked()
    with pytest.raises(ValueError, match="ragged"):
        Array.constant(spark, [[1, 2, 3], [7]]).checked()


def test_log_over_range_starting_at_zero(spark):
    logs = collect_value(Array.arange(spark, 0, 10, 0.5).map(numeric.log))
    assert logs == pytest.approx([-math.inf, *(math.log(k / 2) for k in range(1, 20))])


def test_perturbed_triangle_is_closed_and_stacks_with_original(spark):
    original = Array.constant(spark, TRIANGLE)
    perturbed = (
        (original + Array.uniform(spark, 4, 2, seed=1, low=-1, high=1))
        .round(2)
        .copy_slice(0, -1)
    )
    before, after = collect_value(stack([original, perturbed]))
    assert before == TRIANGLE and after != before and after[-1] == after[0]
    assert all(math.dist(a, b) <= math.sqrt(2) for a, b in zip(before, after))


def test_running_total_defaults_null_hours_to_one(spark):
    rows = [("a", 1, 10), ("b", 0, None), ("a", 0, None)]
    sessions_df = create_df(spark, rows, "name string, seq int, hours int")
    totals_df = ordered.with_running_aggregates(
        sessions_df, ["name"], ["seq"], sums={"total": students.session_hours()}
    )
    assert [row.total for row in totals_df.orderBy("name", "seq").collect()] == [
        1,
        11,
        1,
    ]


def test_order_state_ignores_invalid_drink_and_resets_on_delete(spark):
    rows = [(0, "set", "capuchino"), (1, "set", "moka"), (2, "delete", None)]
    calls_df = create_df(spark, rows, "seq int, action string, item string")
    states_df = ordered.with_running_aggregates(
        calls_df, [], ["seq"], latest={"state": machines.order_after_call()}
    )
    assert [row.state for row in sorted(states_df.collect())] == [
        "capuchino",
        "capuchino",
        "doble",
    ]


def test_peso_fees_are_validated_and_converted(spark):
    fees_df = quality.validate_non_negative(
        create_df(spark, [(150200.0,), (-10.0,)], "fee double"), "fee"
    )
    converted_df = records.convert_currency(
        quality.accepted(fees_df), "fee", courses.PESOS_PER_UNIT
    )
    rounded_amounts = {
        row.currency: round(row.amount, 2) for row in converted_df.collect()
    }
    assert rounded_amounts == {"USD": 153.20, "JPY": 23179.01, "AUD": 235.93}


def test_take_until_first_error_stops_at_type_error_before_division_by_zero(spark):
    entries_df = create_df(
        spark, enumerate(["1", "4", "five", "0"]), "seq int, x string"
    )
    reciprocal = checked.safe_reciprocal(checked.parse_decimal(entries_df.x))
    result_df = ordered.take_until_first_error(
        entries_df.select("seq", *reciprocal.columns("y")), [], ["seq"]
    )
    assert [row.y or row.error for row in sorted(result_df.collect())] == [
        1.0,
        0.25,
        "TypeError",
    ]
