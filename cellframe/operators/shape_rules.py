"""Shape compatibility rules and output shapes for binary array operations.

Extents are SQL expressions, so one rule validates an entire table of pairs.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class ShapeRule(NamedTuple):
    """A compatibility predicate and output shape, as SQL over the extents, with a failure reason."""

    fits: str
    extents: list[str]
    reason: str


def equal_rule(left: Sequence[str], right: Sequence[str]) -> ShapeRule:
    """Require identical shapes."""
    _check_same_rank(left, right)
    return ShapeRule(
        all_of_sql(f"{a} = {b}" for a, b in zip(left, right)),
        list(left),
        "shapes_differ",
    )


def broadcast_rule(left: Sequence[str], right: Sequence[str]) -> ShapeRule:
    """Apply NumPy-style broadcasting: right-aligned extents must be equal, or one must be 1."""
    ndim = max(len(left), len(right))
    axes = list(zip(pad_to_rank(left, ndim, "1L"), pad_to_rank(right, ndim, "1L")))
    is_compatible = all_of_sql(f"({a} = {b} OR {a} = 1 OR {b} = 1)" for a, b in axes)
    return ShapeRule(
        is_compatible,
        [f"if({a} = 1, {b}, {a})" for a, b in axes],
        "shapes_do_not_stretch",
    )


def product_rule(left: Sequence[str], right: Sequence[str]) -> ShapeRule:
    """Require the left matrix's column count to equal the right matrix's row count."""
    if len(left) != 2 or len(right) != 2:
        raise ValueError("a matrix product needs operands of rank 2")
    return ShapeRule(
        f"{left[1]} = {right[0]}", [left[0], right[1]], "inner_extents_differ"
    )


def concatenation_rule(
    left: Sequence[str], right: Sequence[str], axis: int | str
) -> ShapeRule:
    """Require equal extents on every axis except ``axis``, where they are summed."""
    _check_same_rank(left, right)
    axes = list(enumerate(zip(left, right)))
    is_compatible = all_of_sql(f"({axis} = {k} OR {a} = {b})" for k, (a, b) in axes)
    extents = [f"if({axis} = {k}, {a} + {b}, {a})" for k, (a, b) in axes]
    return ShapeRule(is_compatible, extents, "other_extents_differ")


def all_of_sql(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with AND, returning ``true`` if there are none."""
    return " AND ".join(conditions) or "true"


def pad_to_rank(items: Sequence[str], ndim: int, fill_value: str) -> list[str]:
    """Left-pad a per-axis list with ``fill_value`` to rank ``ndim``."""
    return [fill_value] * (ndim - len(items)) + list(items)


def _check_same_rank(left: Sequence[str], right: Sequence[str]) -> None:
    if len(left) != len(right):
        raise ValueError(f"operands have ranks {len(left)} and {len(right)}")
