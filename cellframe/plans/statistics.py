"""Jobs that compute summary statistics for the stored matrices or normalize them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, percentile_approx, rint

from cellframe.operators import normalizing, reduction, smoothing
from cellframe.operators.frames import union_all
from cellframe.sources.tables import read_matrices

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each matrix: shape, data type, and counts of present and non-finite cells."""
    profile = reduction.describe(read_matrices(spark, tables_dir))
    return profile.withColumnsRenamed({"n0": "n_rows", "n1": "n_cols"})


def reduce_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce each matrix to its sum, minimum and maximum."""
    return reduction.summarize(read_matrices(spark, tables_dir)).cells.selectExpr(
        "matrix_id", "v.sum AS total", "v.min AS smallest", "v.max AS largest"
    )


def reduce_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the maximum, minimum and sum of every column (axis 0) and every row (axis 1)."""
    matrices = read_matrices(spark, tables_dir)
    stat_exprs = [
        "i0 AS pos",
        "v.max AS largest",
        "v.min AS smallest",
        "v.sum AS total",
    ]
    return union_all(
        [
            reduction.summarize(matrices, axis).cells.selectExpr(
                "matrix_id", f"{axis}L AS axis", *stat_exprs
            )
            for axis in (0, 1)
        ]
    )


def standardize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize each column's finite cells to z-scores so that columns are comparable."""
    matrices = read_matrices(spark, tables_dir, finite=True)
    return normalizing.standardize(matrices, axis=0).cells.withColumnRenamed("v", "z")


def row_softmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply softmax to each row's finite cells, producing weights that sum to 1."""
    matrices = read_matrices(spark, tables_dir, finite=True)
    return normalizing.softmax(matrices, axis=1).cells.withColumnRenamed("v", "weight")


def rescale_to_gray(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scale each matrix's finite cells to grayscale values from 0 to 255."""
    cells = normalizing.rescale(read_matrices(spark, tables_dir, finite=True)).cells
    return cells.withColumn("gray", rint(cells.v * 255).cast("smallint")).drop("v")


def approx_column_quantiles(
    spark: SparkSession, tables_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate the quartiles of each column's finite cells, for choosing mask thresholds.

    Each estimate is one of the column's values, with a rank error of at most ``1 / accuracy``.
    The sketches are mergeable, so no column has to be sorted in a single partition.
    """
    grouped = (
        read_matrices(spark, tables_dir, finite=True)
        .by_blocks()
        .groupBy("matrix_id", "i1")
    )
    estimates = percentile_approx("v", list(QUARTILES.values()), accuracy)
    return grouped.agg(
        count("*").alias("cells"),
        *(estimates[i].alias(name) for i, name in enumerate(QUARTILES)),
    )


def matrix_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smooth every matrix and impute missing cells with a 3x3 mean filter."""
    cells = smoothing.neighbourhood_means(read_matrices(spark, tables_dir)).cells
    return cells.selectExpr(
        "matrix_id", "i0", "i1", "v.mean AS smoothed", "v.cells", "v.filled"
    )
