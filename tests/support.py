"""Test helpers to convert data between Python, NumPy, DuckDB and Spark, and compare results."""

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellframe import Tensor
from cellframe.sources.tables import table_path
from cellframe.tensor import index_names


def read_rows(tables_dir, name):
    return pq.read_table(table_path(tables_dir, name)).to_pylist()


def run_sql(tables_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def prefetch_test_results(request, test_func, compute):
    """Run ``compute`` concurrently for every selected ``name`` of a parametrized test.

    Small queries spend most of their time in single-threaded query planning. Returns futures
    keyed by name, so each test retrieves its own result or exception.
    """
    selected = (item for item in request.session.items if item.function is test_func)
    names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compute, name) for name in names}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df):
    """Assert that the plan has no Cartesian product, nested loop join or scalar Python UDF."""
    plan = get_executed_plan(df)
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert node not in plan, plan


def same(a, b):
    """Compare two values with floating-point tolerance, treating NaN as equal to NaN."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and (a == b or all(map(same, a, b)))
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Non-float, non-list fields must identify each row."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float | list)])

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert same(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, tables_dir, sql):
    actual = df.toArrow()
    expected = run_sql(tables_dir, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert _type_name(actual_field.type) == _type_name(
            expected_field.type
        ), actual_field.name
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def load_numpy_matrices(tables_dir, *, finite=False, absent=0.0):
    """Load the stored matrices as NumPy arrays keyed by matrix ID."""
    cells = [
        (row["matrix_id"], row["i0"], row["i1"], row["v"])
        for row in read_rows(tables_dir, "matrix_cells")
        if row["v"] is not None and (math.isfinite(row["v"]) or not finite)
    ]
    return cells_to_arrays(cells, absent)


def cells_to_arrays(cells, absent=np.nan):
    """Convert ``(key, *indices, value)`` rows to one NumPy array per key."""
    grouped = defaultdict(dict)
    for key, *index, value in cells:
        grouped[key][tuple(index)] = value
    arrays = {}
    for key, values in grouped.items():
        indices = np.array(list(values)).T
        arrays[key] = np.full(indices.max(axis=1) + 1, absent)
        arrays[key][tuple(indices)] = list(values.values())
    return arrays


def arrays_to_tensor(spark, arrays):
    """Convert NumPy arrays of equal rank to a tensor keyed by ``id``. NaN marks a missing cell."""
    ndim = np.ndim(arrays[0])
    tables = []
    for key, array in enumerate(np.asarray(array, float) for array in arrays):
        index = np.nonzero(~np.isnan(array))
        columns = [np.full(len(index[0]), key), *index, array[index]]
        tables.append(pa.table(columns, names=["id", *index_names(ndim), "v"]))
    return Tensor.from_cells(
        spark.createDataFrame(pa.concat_tables(tables)), ["id"], ndim
    )


def tensor_to_arrays(tensor):
    """Collect a single-key tensor as NumPy arrays of the declared shapes, NaN for missing cells."""
    arrays = {key: np.full(shape, np.nan) for key, *shape in tensor.shapes.collect()}
    cells = tensor.cells.collect()
    assert len({cell[:-1] for cell in cells}) == len(cells)
    for key, *index, value in cells:
        arrays[key][tuple(index)] = value
    return arrays


def assert_tensor_matches(tensor, expected):
    """Assert that a tensor matches the expected NumPy arrays, given as a dict by key or a list."""
    expected = expected if isinstance(expected, dict) else dict(enumerate(expected))
    actual = tensor_to_arrays(tensor)
    assert actual.keys() == expected.keys()
    for key, array in expected.items():
        np.testing.assert_allclose(
            actual[key], np.asarray(array, float), atol=1e-9, strict=True
        )


def create_df(spark, rows, schema):
    """Create a small DataFrame via Arrow, which avoids starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _type_name(arrow_type):
    is_list = hasattr(arrow_type, "value_type")
    return (
        f"list of {_type_name(arrow_type.value_type)}" if is_list else str(arrow_type)
    )
