"""Apply NumPy kernels to matrix blocks that Spark has partitioned, shuffled and joined.

:func:`map_blocks` calls a kernel once per row, which suits rows that each hold a large block.
:func:`map_stacks` batches rows with the same shape into one call, which suits many small matrices.
Kernel arguments are converted by column type:

* a list of numbers becomes a vector, and a list of lists becomes a matrix;
* a struct, as built by ``linalg.tiles``, becomes a :class:`Tile`;
* anything else becomes a scalar. NULL becomes ``None``.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle kernels by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])

VALUES_PER_BATCH = 1_000_000


class Tile:
    """A matrix block, or a stack of blocks, in COO format: ``entries`` and their ``index``."""

    def __init__(
        self, shape: tuple[int, ...], index: tuple[np.ndarray, ...], entries: np.ndarray
    ):
        self.shape = shape
        self.index = index
        self.entries = entries

    @cached_property
    def values(self) -> np.ndarray:
        """The block as a dense array, with missing cells set to 0."""
        values = np.zeros(self.shape, self.entries.dtype)
        values[self.index] = self.entries
        return values

    @cached_property
    def present(self) -> np.ndarray:
        """A boolean mask of the positions that have a stored cell."""
        mask = np.zeros(self.shape, bool)
        mask[self.index] = True
        return mask


def map_blocks(
    df: DataFrame,
    kernel: Callable,
    input_cols: Sequence[str],
    output_ddl: str,
    keep_cols: Sequence[str],
    *,
    explode: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to each row's ``input_cols``, returning ``keep_cols`` and its outputs.

    The kernel returns one value per field of the ``output_ddl`` schema, as a tuple if there are
    several. With ``explode``, it returns equal-length vectors and each element becomes a row.
    """

    def apply_kernel(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row_idx, args in enumerate(
            zip(*(_decode_column(batch[name]) for name in input_cols))
        ):
            result = kernel(*args)
            values = result if isinstance(result, tuple) else (result,)
            columns = (
                values if explode else [np.asarray(value)[None] for value in values]
            )
            yield np.full(len(columns[0]), row_idx), *columns

    return _map_in_arrow(df, apply_kernel, input_cols, output_ddl, keep_cols)


def map_stacks(
    df: DataFrame,
    kernel: Callable,
    input_cols: Sequence[str],
    output_ddl: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Apply a vectorized ``kernel`` to the rows of each batch, grouped by tile shape.

    The ``input_cols`` hold tiles or numbers, each stacked along a new leading axis. The kernel
    returns each output row's source index on that axis, followed by the ``output_ddl`` fields.
    """

    def apply_kernel(batch: pa.RecordBatch) -> Iterator[tuple]:
        tiles = [
            batch[name] for name in input_cols if pa.types.is_struct(batch[name].type)
        ]
        shapes = np.column_stack(
            [tile.field(axis) for tile in tiles for axis in (0, 1)]
        )
        unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
        readers = [_make_stack_reader(batch[name]) for name in input_cols]
        for shape_id, shape in enumerate(unique_shapes):
            group_rows = np.flatnonzero(shape_ids == shape_id)
            chunk_size = VALUES_PER_BATCH // shape.max() ** 2 + 1
            for rows in np.split(
                group_rows, range(chunk_size, len(group_rows), chunk_size)
            ):
                stack_idx, *columns = kernel(*(read(rows) for read in readers))
                yield rows[stack_idx], *columns

    return _map_in_arrow(df, apply_kernel, input_cols, output_ddl, keep_cols)


def to_numpy_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def to_arrow_column(values: np.ndarray) -> pa.Array:
    """Convert an array to an Arrow column, nesting one list level per axis after the first."""
    column = pa.array(values.ravel())
    for axis in reversed(range(1, values.ndim)):
        offsets = (
            np.arange(np.prod(values.shape[:axis]) + 1, dtype=np.int32)
            * values.shape[axis]
        )
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def dense_to_coo(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Convert a dense array to COO format: one index vector per axis, then the values."""
    return *np.indices(values.shape).reshape(values.ndim, -1), values.ravel()


def power_of_two_scale(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    """Return a power of two close to the largest magnitude along ``axis``.

    Dividing by it is exact, and prevents overflow or underflow when squaring extreme values.
    """
    max_abs = np.abs(values).max(axis=axis, keepdims=True, initial=0)
    return np.ldexp(0.5, np.frexp(max_abs)[1])


def safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the divisor is 0."""
    return dividend / np.where(divisor == 0, np.inf, divisor)


def _map_in_arrow(
    df: DataFrame,
    apply_kernel: Callable,
    input_cols: Sequence[str],
    output_ddl: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    output_schema = StructType.fromDDL(output_ddl)
    schema = StructType(
        [*(df.schema[name] for name in keep_cols), *output_schema.fields]
    )
    names = schema.names
    output_types = to_arrow_schema(output_schema).types

    def build_batch(batch: pa.RecordBatch, results: list[tuple]) -> pa.RecordBatch:
        source_rows, *columns = map(_concat_as_column, zip(*results))
        passthrough = [batch[name].take(source_rows) for name in keep_cols]
        return pa.record_batch(
            [*passthrough, *map(pa.Array.cast, columns, output_types)], names=names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, num_values = [], 0
            with np.errstate(all="ignore"):
                for result in apply_kernel(batch):
                    results.append(result)
                    num_values += sum(map(np.size, result))
                    if num_values >= VALUES_PER_BATCH:
                        yield build_batch(batch, results)
                        results, num_values = [], 0
            if results:
                yield build_batch(batch, results)

    return df.select(*dict.fromkeys([*keep_cols, *input_cols])).mapInArrow(
        process_batches, schema
    )


def _concat_as_column(parts: Sequence[np.ndarray]) -> pa.Array:
    if parts[0].ndim == 1:
        return pa.array(np.concatenate(parts))
    return pa.concat_arrays([to_arrow_column(part) for part in parts])


def _decode_column(column: pa.Array) -> Iterable:
    if pa.types.is_struct(column.type):
        fields = zip(*map(_decode_column, column.flatten()))
        return (
            Tile((height, width), (row_idx, col_idx), entries)
            for height, width, row_idx, col_idx, entries in fields
        )
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    offsets = column.offsets.to_numpy()
    if not pa.types.is_list(column.type.value_type):
        values = column.values.to_numpy()
        return (values[start:stop] for start, stop in zip(offsets, offsets[1:]))
    values, heights = column.values.values.to_numpy(), np.diff(offsets)
    offsets = (
        column.values.offsets.to_numpy()[offsets] if len(column.values) else offsets
    )
    return (
        values[start:stop].reshape(height, -1) if height else None
        for start, stop, height in zip(offsets, offsets[1:], heights)
    )


def _make_stack_reader(column: pa.Array) -> Callable[[np.ndarray], np.ndarray | Tile]:
    """Return a function that stacks the given rows of ``column`` along a leading axis."""
    if not pa.types.is_struct(column.type):
        return column.to_numpy(zero_copy_only=False).take
    heights, widths, *coo_fields = column.flatten()
    heights, widths = heights.to_numpy(), widths.to_numpy()
    row_idx, col_idx, entries = (field.flatten().to_numpy() for field in coo_fields)
    counts = coo_fields[0].value_lengths().to_numpy()
    end_offsets = np.cumsum(counts)

    def read_stack(rows: np.ndarray) -> Tile:
        stack_idx = np.repeat(np.arange(len(rows)), counts[rows])
        cell_idx = (end_offsets[rows] - np.cumsum(counts[rows]))[stack_idx] + np.arange(
            len(stack_idx)
        )
        shape = len(rows), heights[rows[0]], widths[rows[0]]
        return Tile(
            shape, (stack_idx, row_idx[cell_idx], col_idx[cell_idx]), entries[cell_idx]
        )

    return read_stack
