"""Polygon outlines, stored as closed rings of ``[x, y]`` whose last vertex repeats the first."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    get,
    hypot,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from cellframe.functions.numeric import is_finite

# Three vertices for a triangle, plus the closing vertex.
MIN_VERTICES = 4


def validate_outline(vertices: Column) -> Column:
    """Return the rejection reason for an invalid outline, or NULL if it is valid."""

    def is_valid_vertex(vertex: Column) -> Column:
        finite = is_finite(get(vertex, 0)) & is_finite(get(vertex, 1))
        return coalesce((size(vertex) == 2) & finite, lit(False))

    return (
        when(vertices.isNull(), "missing")
        .when(size(vertices) < MIN_VERTICES, "too_few_vertices")
        .when(~forall(vertices, is_valid_vertex), "bad_vertex")
    )


def corners(vertices: Column) -> Column:
    """Return all vertices except the closing vertex."""
    return F.slice(vertices, 1, size(vertices) - 1)


def close(vertices: Column) -> Column:
    """Close the ring by overwriting the last vertex with the first."""
    return concat(corners(vertices), F.slice(vertices, 1, 1))


def get_coordinates(vertices: Column, axis: int) -> Column:
    """Return the x (axis 0) or y (axis 1) coordinate of each vertex."""
    return transform(vertices, lambda vertex: vertex[axis])


def pointwise_distances(left_points: Column, right_points: Column) -> Column:
    """Return the element-wise Euclidean distances between two equal-length arrays of points."""
    return zip_with(
        left_points, right_points, lambda a, b: hypot(a[0] - b[0], a[1] - b[1])
    )


def total(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), operator.add)


def perimeter(ring: Column) -> Column:
    """Return the perimeter of a closed ring."""
    return total(pointwise_distances(corners(ring), _next_vertices(ring)))


def area(ring: Column) -> Column:
    """Return the area of a closed ring using the shoelace formula.

    Coordinates are taken relative to the first vertex to avoid catastrophic cancellation for
    small polygons far from the origin.
    """
    x0, y0 = ring[0][0], ring[0][1]

    def cross_product(a: Column, b: Column) -> Column:
        return (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0)

    return (
        F.abs(total(zip_with(corners(ring), _next_vertices(ring), cross_product))) / 2
    )


def _next_vertices(vertices: Column) -> Column:
    return F.slice(vertices, 2, size(vertices) - 1)
