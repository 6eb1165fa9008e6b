"""Linear algebra jobs on each stored matrix."""

from pyspark.sql import DataFrame, SparkSession

from cellframe.operators.linalg import correlation, low_rank, power, products
from cellframe.sources.tables import read_matrices


def gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Gram matrix of each matrix's columns, or of its rows if there are fewer rows."""
    inner_products = products.gram(read_matrices(spark, tables_dir))
    side_expr = "if(flipped, 'rows', 'columns') AS side"
    return inner_products.selectExpr("matrix_id", "j", "k", side_expr, "v")


def column_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each matrix's pairwise column correlations over rows where both values are finite."""
    return correlation.correlate_columns(read_matrices(spark, tables_dir, finite=True))


def dominant_direction(
    spark: SparkSession, tables_dir: str, *, steps: int = 10
) -> DataFrame:
    """Estimate each matrix's leading singular vector and singular value by power iteration."""
    return power.dominant_direction(
        read_matrices(spark, tables_dir, finite=True), steps
    )


def repeated_transition(
    spark: SparkSession, tables_dir: str, *, steps: int = 20
) -> DataFrame:
    """Run each non-negative square matrix as a Markov chain from a uniform initial distribution."""
    return power.propagate_distribution(read_matrices(spark, tables_dir), steps)


def low_rank_approximation(
    spark: SparkSession, tables_dir: str, *, rank: int = 2, seed: int = 0
) -> DataFrame:
    """Denoise each matrix by replacing it with its best low-rank approximation."""
    approximation = low_rank.approximate_low_rank(
        read_matrices(spark, tables_dir, finite=True), rank, seed
    )
    return approximation.cells.withColumnRenamed("v", "approx")
