"""N-dimensional arrays and record-level rules on Spark DataFrames."""

from cellframe.arrays import Array, concatenate, stack
from cellframe.session import build_session
from cellframe.tensor import Tensor

__all__ = ["Array", "Tensor", "build_session", "concatenate", "stack"]
