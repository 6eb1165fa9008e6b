"""Least squares for matrices wider than one tile, whose R factor would not fit in a single task.

Uses block modified Gram-Schmidt, which is as accurate for least squares as Householder QR
(Björck, 1967; Barlow, 2019). Each step orthogonalizes one block column and projects it out of the
trailing columns and the response. Only those carry over, so finished problems add no further cost.

The design matrix has ones in column 0, then the predictors, then the response in its own block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    flatten,
    lit,
    posexplode,
    size,
    struct,
)

from cellframe.functions.numeric import is_finite
from cellframe.operators.frames import union_all
from cellframe.operators.kernels import map_blocks
from cellframe.operators.linalg.tiles import (
    BLOCK_SCHEMA,
    TILES_PER_BAND,
    add_blocks,
    tree_reduce_blocks,
    to_tiles,
    triangular_factor,
)
from cellframe.operators.ordered import collect_ordered_list, with_row_number
from cellframe.operators.pairs import OperandPairs
from cellframe.operators.skew import join_sharded, with_group_aggregates
from cellframe.sources.storage import checkpoint, checkpoint_and_measure
from cellframe.tensor import Tensor

# A column is treated as linearly dependent when its relative residual norm, after projecting out
# the other columns, falls below this tolerance.
RANK_TOLERANCE = 1e-12
# A block cannot detect linear dependence involving near-singular directions of an earlier block.
# One damping row per column keeps the weights bounded in that case, and is negligible otherwise.
DAMPING = RANK_TOLERANCE / 10


def invert_singular_values(singular_values: np.ndarray) -> np.ndarray:
    """Invert the singular values of unit-norm columns, returning 0 for dependent directions."""
    return np.where(singular_values > RANK_TOLERANCE, 1 / singular_values, 0)


@dataclass(frozen=True)
class BlockGrid:
    """Operations on DataFrames with a ``block`` at each ``i0, i1`` of ``n0`` by ``n1`` matrices."""

    by: Sequence[str]
    side: int
    extents: Sequence[int]

    def apply(self, blocks: DataFrame, kernel: Callable, *input_cols: str) -> DataFrame:
        """Replace each block with the kernel's output, preserving its position."""
        position_cols = [name for name in ("i0", "i1") if name in blocks.columns]
        return map_blocks(
            blocks, kernel, input_cols, BLOCK_SCHEMA, [*self.by, *position_cols]
        )

    def spread(
        self, blocks: DataFrame, other: DataFrame, axis: int, alias: str
    ) -> DataFrame:
        """Join each block of ``other``, which has no ``axis`` index, to all blocks along that axis."""
        join_keys = [column for column in other.columns if column != "block"]
        shard_args = f"i{axis}", f"n{axis} - 1", self.side * TILES_PER_BAND
        renamed = other.withColumnRenamed("block", alias).hint("merge")
        return join_sharded(blocks, renamed, join_keys, *shard_args)

    def fold(
        self, blocks: DataFrame, axis: int, combine: Callable = add_blocks
    ) -> DataFrame:
        """Tree-reduce the blocks along an axis."""
        group_cols = blocks.drop(f"i{axis}", "block").columns
        return tree_reduce_blocks(
            blocks, group_cols, f"i{axis}", self.extents[axis], self.side, combine
        )

    def times(self, blocks: DataFrame, vector: DataFrame) -> DataFrame:
        """Multiply a matrix by a vector that is partitioned to match its block columns."""
        joined = self.spread(blocks, vector, 0, "piece")
        return self.fold(self.apply(joined, np.matmul, "block", "piece"), 1)


def fit_wide_matrices(pairs: OperandPairs, tile_size: int) -> DataFrame:
    """Fit each matrix to its response, returning ``observations, intercept, weights, rmse``."""
    keys = list(pairs.keys)
    design, column_stats = _scale_design_matrix(
        _filter_valid_cells(pairs, tile_size), keys
    )
    blocks = map_blocks(
        to_tiles(design, tile_size, keep_empty=True),
        lambda tile: tile.values,
        ["tile"],
        BLOCK_SCHEMA,
        [*keys, "n0", "n1", "i0", "i1"],
    )
    blocks, extents = checkpoint_and_measure(blocks, "max(n0)", "max(n1)")
    grid = BlockGrid([*keys, "n0", "n1"], tile_size, extents)
    solution = _solve(grid, blocks)

    response_stats = column_stats.where("is_response").select(
        *keys, "observations", expr("scale AS size")
    )
    residuals = grid.times(blocks, solution)
    residuals = join_sharded(
        residuals, response_stats, keys, "i0", "observations", tile_size
    )
    observed_sql = "slice(flatten(block), 1, int(least(greatest(observations - i0, 0), size(block))))"
    sum_squares = expr(f"aggregate({observed_sql}, 0D, (total, x) -> total + x * x)")
    errors = residuals.groupBy(*keys, "observations", "size").agg(
        F.sum(sum_squares).alias("squares")
    )

    scaled_weights = solution.select(*keys, "i1", posexplode(flatten("block")))
    column_weights = scaled_weights.withColumn("i1", expr("i1 + pos")).join(
        column_stats, [*keys, "i1"]
    )
    terms = collect_ordered_list(struct("col", "scale"), ["i1"]).alias("terms")
    fits = (
        column_weights.where("NOT is_response")
        .groupBy(*keys, "observations")
        .agg(terms)
    )
    weights = expr(
        "transform(terms, t -> coalesce(try_divide(t.col * size, t.scale), 0))"
    )
    return fits.join(errors, [*keys, "observations"]).select(
        *keys,
        "observations",
        weights[0].alias("intercept"),
        F.slice(weights, 2, size("terms")).alias("weights"),
        expr("sqrt(squares) * size AS rmse"),
    )


def _filter_valid_cells(pairs: OperandPairs, tile_size: int) -> DataFrame:
    """Return the design matrix cells of complete, finite rows, with rows renumbered consecutively."""
    keys = list(pairs.keys)
    response_index = f"(left_n1 div {tile_size} + 1) * {tile_size}"
    left, right = pairs.operands()
    parts = [
        right.withColumn("v", lit(1.0)),
        left.withColumn("i1", col("i1") + 1),
        right.withColumn("i1", expr(response_index)),
    ]
    cells = checkpoint(union_all(parts).where(is_finite(col("v"))))
    row_keys = [*keys, "left_n1", "i0"]
    complete_rows = checkpoint(
        cells.groupBy(*row_keys).count().where("count = left_n1 + 2")
    )
    numbered_rows = with_row_number(complete_rows, keys, ["i0"], "number")
    return join_sharded(
        cells, numbered_rows, row_keys, "i1", response_index, tile_size
    ).select(
        *keys,
        expr("number AS i0"),
        "i1",
        "v",
        expr(f"i1 = {response_index} AS is_response"),
    )


def _scale_design_matrix(cells: DataFrame, keys: list[str]) -> tuple[Tensor, DataFrame]:
    """Return the design matrix with unit-norm columns and damping rows, and each column's ``scale``."""
    column_keys = [*keys, "i1", "is_response"]
    cells = with_group_aggregates(
        checkpoint(cells), column_keys, "i0", {"unit": expr("max(abs(v))")}
    )
    column_stats = checkpoint(
        cells.groupBy(*column_keys).agg(
            count("*").alias("observations"),
            expr(
                "max(unit) * sqrt(avg(pow(coalesce(try_divide(v, unit), 0), 2))) AS scale"
            ),
        )
    )
    scaled = join_sharded(
        cells, column_stats, column_keys, "i0", "observations"
    ).withColumn("v", expr("coalesce(try_divide(v, scale), 0) / sqrt(observations)"))
    damping_rows = column_stats.where("NOT is_response").withColumns(
        {"i0": expr("observations + i1"), "v": lit(DAMPING)}
    )
    extents = expr("max(observations) + count(*) - 1 AS n0"), expr("max(i1) + 1 AS n1")
    shapes = column_stats.groupBy(*keys).agg(
        *extents, expr("max(observations) >= count(*) AS enough")
    )
    rows = union_all([scaled, damping_rows]).select(*keys, "i0", "i1", "v")
    return (
        Tensor(rows, shapes.where("enough").drop("enough"), tuple(keys), 2),
        column_stats,
    )


def _solve(grid: BlockGrid, blocks: DataFrame) -> DataFrame:
    """Solve for the weights, partitioned by block column. The response's weight is fixed at -1."""
    responses = blocks.where("i0 = 0 AND i1 = n1 - 1").select(*grid.by, "i1")
    solution = [checkpoint(responses.withColumn("block", expr("array(array(-1D))")))]
    steps = []
    for pivot in range(0, grid.extents[1] - 1, grid.side):
        blocks, transforms, coefficients = _project_out(
            grid, blocks.where(f"n1 - 1 > {pivot}"), pivot
        )
        steps.append((pivot, transforms, coefficients))
    for pivot, transforms, coefficients in reversed(steps):
        trailing_sum = grid.times(
            coefficients.withColumn("i0", lit(0)), union_all(solution)
        )
        joined = grid.spread(trailing_sum, transforms, 0, "mixer").drop("i0")
        weights = grid.apply(
            joined, lambda transform, block: -transform @ block, "mixer", "block"
        )
        solution.append(checkpoint(weights.withColumn("i1", lit(pivot))))
    return union_all(solution)


def _project_out(
    grid: BlockGrid, blocks: DataFrame, pivot: int
) -> tuple[DataFrame, ...]:
    """Project the block column at ``pivot`` out of the trailing block columns.

    Returns the residuals of the trailing blocks, the transform that maps the pivot columns to a
    basis, and the projection coefficients of each trailing block column on that basis.
    """
    panel = blocks.where(f"i1 = {pivot}").drop("i1")
    trailing = blocks.where(f"i1 > {pivot}")
    r_factors = grid.fold(
        grid.apply(panel, triangular_factor, "block"), 0, triangular_factor
    )
    transforms = checkpoint(grid.apply(r_factors, _orthonormalizing_transform, "block"))
    transformed = grid.apply(
        grid.spread(panel, transforms, 0, "mixer"), np.matmul, "block", "mixer"
    )
    basis = checkpoint(transformed)

    # The basis is well conditioned but not exactly orthonormal, so correct with its Gram matrix.
    joined = grid.spread(trailing, basis, 1, "basis")
    gram = grid.fold(grid.apply(basis, _inner_products, "block", "block"), 0)
    products = grid.fold(grid.apply(joined, _inner_products, "basis", "block"), 0)
    products = grid.spread(products, gram, 1, "gram")
    coefficients = checkpoint(grid.apply(products, _solve_gram_system, "block", "gram"))
    joined = grid.spread(joined, coefficients, 0, "overlap")
    residuals = grid.apply(joined, _subtract_projection, "block", "basis", "overlap")
    return checkpoint(residuals), transforms, coefficients


def _orthonormalizing_transform(r_factor: np.ndarray) -> np.ndarray:
    _, singular_values, vh = np.linalg.svd(r_factor, full_matrices=False)
    return vh.T * invert_singular_values(singular_values)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.T @ right


def _solve_gram_system(products: np.ndarray, gram: np.ndarray) -> np.ndarray:
    return np.linalg.solve(gram + np.diag(gram.diagonal() == 0), products)


def _subtract_projection(
    block: np.ndarray, basis: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    return block - basis @ overlap
