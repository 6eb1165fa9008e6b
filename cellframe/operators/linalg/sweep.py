"""Nearest neighbor search between the rows of two tall matrices, without a tile cross join.

Incomplete rows are dropped and right rows are deduplicated. The remaining rows are sorted by the
coordinate in which the right rows have the highest variance, then split into blocks. Each left
block is first compared with the closest right block in sort order, which gives an upper bound on
its nearest neighbor distances. The difference in one coordinate is a lower bound on distance, so
only right blocks within the upper bound are searched (Friedman, Baskett and Shustek, 1975).
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
)

from cellframe.operators.frames import union_all
from cellframe.operators.kernels import Tile, map_blocks
from cellframe.operators.linalg.distances import (
    TIE_FACTOR,
    nearest_candidate_mask,
    pairwise_distances,
)
from cellframe.operators.linalg.tiles import TILES_PER_BAND
from cellframe.operators.ordered import with_running_aggregates
from cellframe.operators.skew import join_broadcast_or_salted
from cellframe.sources.storage import checkpoint

CANDIDATE_SCHEMA = "i0 bigint, nearest bigint, distance double"


def find_nearest_candidates(
    left: DataFrame, right: DataFrame, keys: Sequence[str], side: int
) -> DataFrame:
    """Return nearest neighbor candidates for each left row. Each tile must contain entire rows."""
    blocks = checkpoint(_sorted_blocks(left, right, keys, side))
    left_blocks = blocks.where("is_left")
    right_blocks = blocks.where("NOT is_left")
    initial_pairs = _meet(
        left_blocks.withColumns({"first": left_blocks.home, "last": left_blocks.home}),
        right_blocks,
        keys,
    )
    input_cols = ["along", "vectors", "other_vectors"]
    bounds = map_blocks(
        initial_pairs,
        _projection_bounds,
        input_cols,
        "low double, high double",
        [*keys, "number"],
    )
    with_ranges = left_blocks.join(
        _overlapping_block_ranges(checkpoint(bounds), right_blocks, keys),
        [*keys, "number"],
    )
    input_cols = ["rows", "vectors", "other_rows", "other_vectors"]
    return map_blocks(
        _meet(with_ranges, right_blocks, keys),
        _search_block_pair,
        input_cols,
        CANDIDATE_SCHEMA,
        keys,
        explode=True,
    )


def _sorted_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], side: int
) -> DataFrame:
    """Sort the rows of each side and group them into blocks indexed by ``number``.

    For a left block, ``home`` is the number of the closest right block in sort order.
    """
    output_schema = "i0 bigint, vector array<double>"
    left, right = (
        map_blocks(
            tiles,
            _extract_complete_rows,
            ["tile", "i0"],
            output_schema,
            keys,
            explode=True,
        )
        for tiles in (left, right)
    )
    right = checkpoint(right.groupBy(*keys, "vector").agg(F.min("i0").alias("i0")))
    coordinates = right.select(*keys, posexplode("vector")).groupBy(*keys, "pos")
    stddevs = coordinates.agg(stddev_pop("col").alias("spread"))
    sort_axes = stddevs.groupBy(*keys).agg(
        F.max(struct("spread", "pos"))["pos"].alias("axis")
    )

    tagged_dfs = [
        left.withColumn("is_left", lit(True)),
        right.withColumn("is_left", lit(False)),
    ]
    rows = join_broadcast_or_salted(union_all(tagged_dfs), sort_axes, keys, ["i0"])
    rows = rows.withColumn("along", expr("vector[axis]"))
    counts = {"lefts": expr("int(is_left)"), "rights": expr("int(NOT is_left)")}
    ranked = with_running_aggregates(
        checkpoint(rows), keys, ["along", "is_left", "i0"], sums=counts
    )
    block_number = expr(f"(if(is_left, lefts, rights) - 1) div {side} AS number")
    grouped = ranked.groupBy(*keys, "is_left", block_number).agg(
        sort_array(collect_list(struct("i0", "along", "vector"))).alias("members"),
        expr(f"bigint(greatest(avg(rights) - 1, 0)) div {side} AS home"),
    )
    fields = {"rows": "i0", "along": "along", "vectors": "vector"}
    array_cols = {name: grouped.members[field] for name, field in fields.items()}
    return grouped.withColumns(array_cols).drop("members")


def _overlapping_block_ranges(
    bounds: DataFrame, right_blocks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the ``first`` and ``last`` right blocks that overlap each left block's search bounds."""

    def to_events(df: DataFrame, kind: int, position_sql: str) -> DataFrame:
        return df.select(
            *keys, "number", lit(kind).alias("kind"), expr(position_sql).alias("at")
        )

    # Events at the same coordinate sort in this order, so intervals that touch count as overlapping.
    start, low, high, end = range(4)
    block_events = [
        to_events(right_blocks, start, "array_min(along)"),
        to_events(right_blocks, end, "array_max(along)"),
    ]
    events = union_all(
        [*block_events, to_events(bounds, low, "low"), to_events(bounds, high, "high")]
    )
    counts = {
        "started": expr(f"int(kind = {start})"),
        "ended": expr(f"int(kind = {end})"),
    }
    running_counts = with_running_aggregates(
        checkpoint(events), keys, ["at", "kind", "number"], sums=counts
    )
    bound_events = running_counts.where(col("kind").isin(low, high)).groupBy(
        *keys, "number"
    )
    return bound_events.agg(
        F.min("ended").alias("first"), (F.max("started") - 1).alias("last")
    )


def _meet(
    left_blocks: DataFrame, right_blocks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Range-join each left block to right blocks ``first`` through ``last``, bucketed by band."""
    join_keys = [*keys, "band", "other_band"]
    right_bands_sql = (
        f"explode(sequence(first div {TILES_PER_BAND}, last div {TILES_PER_BAND}))"
    )
    left_banded = left_blocks.withColumn("band", expr(f"number div {TILES_PER_BAND}"))
    left_banded = left_banded.withColumn("other_band", expr(right_bands_sql))
    right_banded = right_blocks.select(
        *keys,
        expr(f"number div {TILES_PER_BAND} AS other_band"),
        *(col(name).alias(f"other_{name}") for name in ("number", "rows", "vectors")),
    )
    right_replicated = right_banded.join(
        left_banded.select(*join_keys).distinct(), [*keys, "other_band"]
    )
    return left_banded.join(right_replicated.hint("merge"), join_keys).where(
        "other_number BETWEEN first AND last"
    )


def _extract_complete_rows(tile: Tile, start: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.flatnonzero((tile.present & np.isfinite(tile.values)).all(axis=1))
    return start + rows, tile.values[rows]


def _projection_bounds(
    along: np.ndarray, vectors: np.ndarray, other_vectors: np.ndarray
) -> tuple[float, float]:
    # The second TIE_FACTOR allows for rounding error in the distances.
    radius = pairwise_distances(vectors, other_vectors).min(axis=1) * TIE_FACTOR**2
    return (along - radius).min(), (along + radius).max()


def _search_block_pair(
    rows: np.ndarray,
    vectors: np.ndarray,
    other_rows: np.ndarray,
    other_vectors: np.ndarray,
) -> tuple[np.ndarray, ...]:
    distances = pairwise_distances(vectors, other_vectors)
    left_idx, right_idx = nearest_candidate_mask(distances).nonzero()
    return rows[left_idx], other_rows[right_idx], distances[left_idx, right_idx]
