"""Jobs that change the shape or layout of the stored matrices."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellframe.operators import combining, nesting, reshaping
from cellframe.operators.frames import union_all
from cellframe.sources.storage import JobOutput
from cellframe.sources.tables import read_matrices
from cellframe.tensor import Tensor

# The input shape plus two rows and one column.
ENLARGED_SHAPE = ("n0 + 2", "n1 + 1")


def transpose_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swap the rows and columns of every matrix."""
    return reshaping.transpose(read_matrices(spark, tables_dir)).cells


def reshape_blocks(
    spark: SparkSession,
    tables_dir: str,
    *,
    block: Sequence[int] = (3, 2),
    output_dir: str | None = None,
) -> DataFrame:
    """Reshape every matrix into blocks of shape ``block``, inferring the number of blocks.

    Writes ``rejected`` with the matrices whose size is not a multiple of the block size.
    """
    blocks = reshaping.reshape(read_matrices(spark, tables_dir), [-1, *block])
    JobOutput(spark, "reshape_blocks", output_dir).write("rejected", blocks.rejected)
    return blocks.cells


def resize_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resize every matrix to 5 x 4 and to ``ENLARGED_SHAPE``, repeating its values cyclically."""
    target_shapes = {"fixed": (5, 4), "grown": ENLARGED_SHAPE}
    return _resize_to_targets(
        read_matrices(spark, tables_dir), reshaping.resize_cyclic, target_shapes
    )


def resize_pad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resize every matrix to 4 x 4 and to ``ENLARGED_SHAPE``, padding with zeros."""
    target_shapes = {"fixed": (4, 4), "grown": ENLARGED_SHAPE}
    return _resize_to_targets(
        read_matrices(spark, tables_dir), reshaping.resize_pad, target_shapes
    )


def concatenate_flattened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten all matrices and concatenate them into one vector, in ascending id order."""
    return combining.concatenate_flattened(read_matrices(spark, tables_dir))


def stack_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack the matrices of each shape into one rank-3 array, in ascending id order."""
    stacked = combining.stack_by_shape(read_matrices(spark, tables_dir))
    return stacked.selectExpr(
        "n0 AS n_rows", "n1 AS n_cols", "layer", "i0", "i1", "matrix_id", "v"
    )


def matrix_export(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export each matrix row as an array, with NULL for missing cells, and read the export back.

    Each array must fit in one Spark row; otherwise use :func:`matrix_export_pieces`. Writes ``rows``.
    """
    rows = nesting.to_nested(read_matrices(spark, tables_dir), keep_axes=1)
    output = JobOutput(spark, "matrix_export", output_dir)
    return output.write("rows", rows.withColumnRenamed("v", "row_values"))


def matrix_export_pieces(
    spark: SparkSession,
    tables_dir: str,
    *,
    length: int = 1000,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each matrix row in chunks of at most ``length`` values to support any matrix width.

    Writes ``pieces``. Chunks with no cells are omitted.
    """
    matrices = read_matrices(spark, tables_dir)
    chunks = nesting.nest_in_chunks(matrices, length).withColumnRenamed(
        "v", "row_values"
    )
    return JobOutput(spark, "matrix_export_pieces", output_dir).write("pieces", chunks)


def _resize_to_targets(
    matrices: Tensor,
    resize_fn: Callable[[Tensor, reshaping.Shape], Tensor],
    target_shapes: Mapping[str, reshaping.Shape],
) -> DataFrame:
    shaped = matrices.shaped()
    resized_dfs = [
        resize_fn(shaped, shape).cells.withColumn("target", lit(name))
        for name, shape in target_shapes.items()
    ]
    return union_all(resized_dfs).select("matrix_id", "target", "i0", "i1", "v")
