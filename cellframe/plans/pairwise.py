"""Jobs for the matrix pairs in the ``matrix_pairs`` table.

Jobs that take ``output_dir`` write invalid pairs to ``rejected``, with both shapes and the
rejection reason.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cellframe.functions.numeric import compare
from cellframe.operators import combining, indexing
from cellframe.operators.alignment import align, broadcast_align, filter_by_mask
from cellframe.operators.linalg import nearest, products, regression
from cellframe.operators.pairs import OperandPairs
from cellframe.operators.shape_rules import (
    broadcast_rule,
    concatenation_rule,
    equal_rule,
    product_rule,
)
from cellframe.sources.storage import JobOutput, checkpoint
from cellframe.sources.tables import read_matrices, read_table
from cellframe.tensor import Tensor, shape_sql

CELL_KEYS = ("pair_id", "i0", "i1")
ARITHMETIC_EXPRS = (
    "v.left + v.right AS added",
    "v.left - v.right AS subtracted",
    "v.left * v.right AS multiplied",
)


def shape_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each operation's result shape per pair, or NULL if the shapes are incompatible."""
    pairs = _read_pairs(spark, tables_dir)
    left, right = pairs.extents
    rules = {
        "broadcast_shape": broadcast_rule(left, right),
        "product_shape": product_rule(left, right),
        "axis0_shape": concatenation_rule(left, right, 0),
        "axis1_shape": concatenation_rule(left, right, 1),
        "stack_shape": equal_rule(left, right)._replace(extents=["2", *left]),
    }
    shape_exprs = (
        f"if({pairs.complete} AND {rule.fits}, {shape_sql(rule.extents)}, NULL) AS {name}"
        for name, rule in rules.items()
    )
    return pairs.with_shapes().selectExpr(
        "pair_id", "left_shape", "right_shape", *shape_exprs
    )


def cellwise_arithmetic(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add, subtract and multiply matrices of equal shape element-wise."""
    aligned = align(_read_pairs(spark, tables_dir).checkpointed())
    cells = _report_and_get_cells(aligned, "cellwise_arithmetic", output_dir)
    return cells.selectExpr(
        *CELL_KEYS, "v.left AS a_v", "v.right AS b_v", *ARITHMETIC_EXPRS
    )


def broadcast_arithmetic(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add, subtract and multiply matrices element-wise, broadcasting dimensions of size 1."""
    aligned = broadcast_align(_read_pairs(spark, tables_dir).checkpointed())
    return _report_and_get_cells(
        aligned, "broadcast_arithmetic", output_dir
    ).selectExpr(*CELL_KEYS, *ARITHMETIC_EXPRS)


def compare_and_combine_masks(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = 20.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and combine two boolean masks: ``p`` (left > threshold) and ``q`` (left < right)."""
    aligned = align(_read_pairs(spark, tables_dir).checkpointed())
    left, right = col("v.left"), col("v.right")
    masks = _report_and_get_cells(
        aligned, "compare_and_combine_masks", output_dir
    ).select(
        *CELL_KEYS,
        compare(left, ">", threshold).alias("p"),
        compare(left, "<", right).alias("q"),
    )
    return masks.selectExpr(
        "*", "p AND q AS p_and_q", "p OR q AS p_or_q", "NOT p AS not_p"
    )


def mask_select_paired(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = 3.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Select the left values where the right matrix exceeds ``threshold``, in row-major order."""
    pairs = _read_pairs(spark, tables_dir).checkpointed()
    matches = filter_by_mask(pairs, lambda v: compare(v, ">", threshold))
    # Checkpoint because reindexing scans its input more than once and alignment is expensive.
    selected = indexing.compact(replace(matches, rows=checkpoint(matches.rows)))
    return _report_and_get_cells(
        selected, "mask_select_paired", output_dir
    ).withColumnRenamed("i0", "pos")


def concatenate_pairs(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Concatenate each pair of matrices along every axis on which their shapes are compatible."""
    pairs = _read_pairs(spark, tables_dir).checkpointed()
    fits_any_axis = " OR ".join(
        f"({concatenation_rule(*pairs.extents, axis).fits})" for axis in (0, 1)
    )
    pairs = pairs.require(fits_any_axis, "fits_on_neither_axis")
    JobOutput(spark, "concatenate_pairs", output_dir).write("rejected", pairs.rejected)
    exploded = pairs.table.withColumn("axis", expr("explode(array(0L, 1L))"))
    pairs_by_axis = replace(pairs, table=exploded, keys=("pair_id", "axis"))
    return combining.concatenate_pairs(pairs_by_axis, "axis").cells


def stack_pairs(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stack matrices of equal shape along a new axis of size 2, e.g. before and after."""
    stacked = combining.stack_pairs(_read_pairs(spark, tables_dir).checkpointed())
    return _report_and_get_cells(stacked, "stack_pairs", output_dir)


def matrix_product(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the matrix product ``left @ right`` for each pair."""
    product = products.matmul(_read_pairs(spark, tables_dir).checkpointed())
    return _report_and_get_cells(product, "matrix_product", output_dir)


def nearest_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the nearest right row for each complete left row, excluding self-pairs."""
    pairs = _read_pairs(spark, tables_dir).where("left_matrix_id != right_matrix_id")
    return nearest.find_nearest_rows(pairs.checkpointed())


def least_squares_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a linear model where the right matrix is a column vector with one value per left row."""
    return regression.fit_least_squares(_read_pairs(spark, tables_dir).checkpointed())


def _read_pairs(spark: SparkSession, tables_dir: str) -> OperandPairs:
    pairs_df = read_table(spark, tables_dir, "matrix_pairs")
    return OperandPairs.listed(
        read_matrices(spark, tables_dir), pairs_df, "pair_id", "left_id", "right_id"
    )


def _report_and_get_cells(
    result: Tensor, job_name: str, output_dir: str | None
) -> DataFrame:
    JobOutput(result.rows.sparkSession, job_name, output_dir).write(
        "rejected", result.rejected
    )
    return result.cells
