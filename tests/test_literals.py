"""Test array literal parsing against Python's built-in JSON parser."""

import json
import random
from decimal import Decimal

import numpy as np
import pytest

from cellframe import Array
from cellframe.plans import literals as jobs
from cellframe.sources.literals import parse_literals
from tests.support import assert_tensor_matches, assert_same_rows, create_df, read_rows


def refuse(word):
    raise ValueError(word)


def classify(body):
    """Return a literal's (status, shape, leaves). Shape and leaves are None unless the status is "ok"."""
    try:
        nodes = [json.loads(body or "", parse_constant=refuse)]
    except ValueError:
        return "malformed", None, None
    if not isinstance(nodes[0], list):
        return "malformed", None, None
    shape, is_ragged = [], False
    while True:
        lists = [item for item in nodes if isinstance(item, list)]
        if len(shape) > 3 or any(
            item is None or isinstance(item, dict) for item in nodes
        ):
            return "unsupported", None, None
        if not lists:
            return ("ragged", None, None) if is_ragged else ("ok", shape, nodes)
        is_ragged |= len(lists) < len(nodes) or len(set(map(len, lists))) > 1
        shape.append(len(lists[0]))
        nodes = [item for items in lists for item in items]


def dtype_of(leaves):
    dtype = np.array(leaves).dtype
    return "string" if dtype.kind == "U" else dtype.name


def as_double(leaf):
    """Convert to float via Decimal, so integers too large for a double become infinity instead of raising."""
    return float(Decimal(leaf))


def as_doubles(leaves):
    return np.array(list(map(as_double, leaves)))


@pytest.fixture(scope="module")
def classified(tables):
    return {
        row["array_id"]: classify(row["body"])
        for row in read_rows(tables, "array_literals")
    }


def filter_arrays_by_type(classified, allowed_types):
    for key, (_, shape, leaves) in classified.items():
        if leaves and set(map(type, leaves)) <= allowed_types:
            yield key, shape, leaves


def test_ingest_stores_typed_values_and_quarantines_invalid_literals(
    spark, tables, classified, tmp_path
):
    expected = [
        (
            (key, status, shape, len(shape), len(leaves), dtype_of(leaves))
            if status == "ok"
            else (key, status, None, None, None, None)
        )
        for key, (status, shape, leaves) in classified.items()
    ]
    assert_same_rows(
        jobs.array_ingest(spark, tables, output_dir=str(tmp_path)).collect(), expected
    )

    for row in spark.read.parquet(str(tmp_path / "arrays")).collect():
        leaves = classified[row.array_id][2]
        (values,) = (values for values in row[-5:] if values is not None)
        if row.text_values:
            values = [
                v if type(leaf) is str else json.loads(v)
                for v, leaf in zip(values, leaves)
            ]
        assert values == (
            list(map(float, leaves)) if row.dtype == "float64" else leaves
        )
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert quarantined and all(
        classify(row.body)[0] == row.status != "ok" for row in quarantined
    )


def test_stored_arrays_can_be_loaded_and_transformed(
    spark, tables, classified, tmp_path
):
    expected = []
    for key, shape, leaves in filter_arrays_by_type(classified, {int, float}):
        a = as_doubles(leaves).reshape(shape)
        results_by_op = {"index": a[..., 0], "max": a.max(axis=0), "transpose": a.T}
        if a.size % 2:
            expected.append((key, "reshape", None, None, "ValueError"))
        else:
            results_by_op["reshape"] = a.reshape(-1, 2)
        expected += [
            (key, op, [*r.shape], r.ravel().tolist(), None)
            for op, r in results_by_op.items()
        ]
    result = jobs.stored_array_operations(spark, tables, output_dir=str(tmp_path))
    assert_same_rows(result.collect(), expected)

    matrices = Array.from_stored(
        spark.read.parquet(str(tmp_path / "arrays")), "int64", ndim=2
    )
    transposes = {
        key: np.reshape(leaves, shape).T
        for key, shape, leaves in filter_arrays_by_type(classified, {int, bool})
        if len(shape) == 2 and dtype_of(leaves) == "int64"
    }
    assert transposes and matrices.tensor.dtype == "int64"
    assert_tensor_matches(matrices.T.tensor, transposes)


def test_threshold_query(spark, tables, classified, tmp_path):
    expected = []
    for key, shape, leaves in filter_arrays_by_type(classified, {int, float}):
        a = as_doubles(leaves)
        expected.append(
            (key, shape, (a > 3).tolist(), a[a > 3].tolist(), float(a.max()))
        )
    result = jobs.array_threshold_query(spark, tables, output_dir=str(tmp_path))
    assert_same_rows(result.collect(), expected)
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == len(
        classified
    ) - len(expected)


def test_nested_increment_preserves_nesting_and_accepts_custom_function(
    spark, tables, classified
):
    def expected_rows(transform):
        for key, shape, leaves in filter_arrays_by_type(classified, {int}):
            if max(map(abs, leaves)) < 10**18:
                nested = transform(np.reshape(leaves, shape)).tolist()
                yield key, len(shape), json.dumps(nested, separators=(",", ":"))

    assert_same_rows(
        jobs.nested_increment(spark, tables).collect(), expected_rows(lambda v: v + 1)
    )
    doubled = jobs.nested_increment(spark, tables, function=lambda v: v * 2)
    assert_same_rows(doubled.collect(), expected_rows(lambda v: v * 2))


def test_nested_to_cells_returns_one_row_per_leaf(spark, tables, classified):
    expected = [
        (
            key,
            flat_index,
            list(index),
            *((None, leaf) if type(leaf) is str else (as_double(leaf), None)),
        )
        for key, shape, leaves in filter_arrays_by_type(
            classified, {int, float, bool, str}
        )
        for flat_index, (index, leaf) in enumerate(zip(np.ndindex(*shape), leaves))
    ]
    assert_same_rows(jobs.nested_to_cells(spark, tables).collect(), expected)


def test_fuzzed_literals_match_reference_status_and_shape(spark):
    # The malformed inputs are synthetic, generated by randomly mutating the seed literals.
    rng = random.Random(3)
    seeds = ['[[1, -2.5e3], [true, "a\\"]"]]', "[[[1],[20]],[[3],[0]]]"]
    seeds += ['[{"k":[null]}]', "[[],[]]", '[{"a":1,"b":{},"c":[1,2,3,"d"]},0,1,2]']
    bodies = []
    for _ in range(20000):
        chars = list(rng.choice(seeds))
        for _ in range(rng.randint(0, 3)):
            offset = rng.randrange(len(chars) + 1)
            replacement = rng.choice(
                [*'[[]],,"\\ 01.e-{}:\n', "", "", "[]", "[1],", "null"]
            )
            chars[offset : offset + rng.randint(0, 1)] = replacement
        bodies.append("".join(chars))
    parsed = parse_literals(create_df(spark, zip(set(bodies)), "body string")).collect()
    assert {row.status for row in parsed} == {
        "ok",
        "ragged",
        "unsupported",
        "malformed",
    }
    for row in parsed:
        assert (row.status, row.shape) == classify(row.body)[:2], row.body
