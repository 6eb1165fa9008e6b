"""Unary and binary elementwise operations on tensors."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, stack

from cellframe.functions import draws
from cellframe.operators.alignment import broadcast_align
from cellframe.operators.pairs import OperandPairs
from cellframe.tensor import Tensor


def combine(
    function: Callable[[Column, Column], Column], a: Tensor, b: Tensor
) -> Tensor:
    """Apply a function elementwise to arrays with equal keys, broadcasting them to a common shape."""
    return broadcast_align(OperandPairs.by_key(a, b)).map(
        lambda v: function(v["left"], v["right"])
    )


def jitter(tensor: Tensor, low: float, high: float, decimals: int, seed: int) -> Tensor:
    """Add independent uniform noise to every cell and round the result."""
    position_cols = [*tensor.keys, *tensor.indices]
    return tensor.map(
        lambda v: draws.add_uniform_noise(v, seed, position_cols, low, high, decimals)
    )


def tabulate_functions(
    tensor: Tensor, functions: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return a long-format table for plotting: keys, indices and ``fn, x, y`` per cell and function."""
    x = col("v")
    stack_args = [
        column for name, f in functions.items() for column in (lit(name), x, f(x))
    ]
    stacked = stack(lit(len(functions)), *stack_args).alias("fn", "x", "y")
    return tensor.cells.select(*tensor.keys, *tensor.indices, stacked)
