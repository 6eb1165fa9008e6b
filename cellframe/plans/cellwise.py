"""Jobs that apply element-wise operations to the stored matrices or generate same-shaped ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellframe.functions import numeric
from cellframe.operators import creation, elementwise
from cellframe.sources.tables import read_matrices


def zeros_and_ones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a matrix of zeros and a matrix of ones in the shape of each stored matrix."""
    matrices = read_matrices(spark, tables_dir)
    zeros = creation.zeros(matrices.shapes, matrices.keys)
    return zeros.cells.withColumnRenamed("v", "zero_v").withColumn("one_v", lit(1.0))


def random_uniform(spark: SparkSession, tables_dir: str, *, seed: int = 0) -> DataFrame:
    """Generate reproducible uniform samples from [0, 1) in the shape of each stored matrix."""
    matrices = read_matrices(spark, tables_dir)
    samples = creation.random_uniform(matrices.shapes, matrices.keys, seed)
    return samples.cells.withColumnRenamed("v", "u")


def compare_scalar(
    spark: SparkSession, tables_dir: str, *, scalar: float = 20.0
) -> DataFrame:
    """Compare each cell to a scalar with ``<=``, ``>`` and ``==``. NaN satisfies none of them."""
    comparisons = {"at_most": "<=", "above": ">", "equal": "=="}
    masks = {
        name: numeric.compare(col("v"), op, scalar) for name, op in comparisons.items()
    }
    return read_matrices(spark, tables_dir).cells.withColumns(masks).drop("v")


def round_even(spark: SparkSession, tables_dir: str, *, decimals: int = 2) -> DataFrame:
    """Round every cell half to even, which avoids an upward bias in sums."""
    rounded = read_matrices(spark, tables_dir).map(
        lambda v: numeric.round_half_even(v, decimals)
    )
    return rounded.cells.withColumnRenamed("v", "rounded")


def cast_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast every cell to int64, uint8 and bool, returning NULL for unrepresentable values."""
    dtypes = ("int64", "uint8", "bool")
    casts = {f"as_{dtype}": numeric.cast_element(col("v"), dtype) for dtype in dtypes}
    return read_matrices(spark, tables_dir).cells.withColumns(casts).drop("v")


def function_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate exp, sqrt, sin, cos and log on every cell, in long format for plotting."""
    return elementwise.tabulate_functions(
        read_matrices(spark, tables_dir), numeric.UNIVERSAL_FUNCTIONS
    )
