"""Jobs for snapshots (frames) of moving polygons.

A frame is valid if it has at least four vertices, each a pair of finite numbers. Jobs filter out
invalid frames unless documented otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    expr,
    lit,
    posexplode,
    size,
)

from cellframe.functions import outlines, packed
from cellframe.functions.draws import add_uniform_noise
from cellframe.operators import creation, indexing, nesting, reduction
from cellframe.operators.combining import stack_along_key
from cellframe.operators.frames import union_all
from cellframe.operators.ordered import with_row_number
from cellframe.operators.quality import ErrorMode, accepted, apply_error_mode, refused
from cellframe.operators.skew import with_group_aggregates
from cellframe.sources.storage import JobOutput, checkpoint
from cellframe.sources.tables import read_table
from cellframe.tensor import Tensor

FRAME_KEYS = ["polygon_id", "t"]


def check_rectangular(
    spark: SparkSession, tables_dir: str, *, mode: ErrorMode | str = ErrorMode.FLAG
) -> DataFrame:
    """Check that every frame, including invalid ones, is a complete two-column matrix."""
    frames = read_table(spark, tables_dir, "polygon_frames")
    validated = frames.select(
        *FRAME_KEYS,
        array_size("vertices").cast("bigint").alias("n_rows"),
        packed.validate_matrix(frames.vertices, 2).alias("error"),
    )
    return apply_error_mode(validated, mode).distinct()


def arange_time_grid(
    spark: SparkSession, tables_dir: str, *, step: float = 0.5
) -> DataFrame:
    """Generate an evenly spaced grid over each polygon's time range, including invalid frames."""
    frames = read_table(spark, tables_dir, "polygon_frames")
    spans = frames.groupBy("polygon_id").agg(
        F.min("t").alias("start"), F.max("t").alias("stop")
    )
    grid = creation.arange(spans, ["polygon_id"], spans.start, spans.stop, step)
    return grid.cells.toDF("polygon_id", "k", "x")


def index_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the x coordinate of every vertex at every time step."""
    return indexing.index_axis(
        _read_polygon_histories(spark, tables_dir), axis=-1, position=0
    ).cells


def subscript(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the first two vertices at time 0, and the first vertex's y at every time step."""
    histories = _read_polygon_histories(spark, tables_dir)
    selectors = {
        "[0,0:2]": (0, slice(0, 2)),
        "[:,0:1,1]": (slice(None), slice(0, 1), 1),
    }
    selections = [
        indexing.subscript(histories, *selector).cells.withColumn(
            "selector", lit(label)
        )
        for label, selector in selectors.items()
    ]
    return union_all(selections).select("polygon_id", "selector", "i0", "i1", "v")


def polygon_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each vertex coordinate over the time axis."""
    ranges = reduction.summarize(
        _read_polygon_histories(spark, tables_dir), axis=0
    ).cells
    return ranges.selectExpr(
        "polygon_id",
        "i0 AS vertex",
        "i1 AS coordinate",
        "v.min AS smallest",
        "v.max AS largest",
    )


def polygon_history(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Close each frame's ring and stack each polygon's frames along a contiguous time axis.

    Writes the result to ``history``. Invalid frames, and all frames of polygons whose vertex count
    changes, are written to ``quarantine``.
    """
    output = JobOutput(spark, "polygon_history", output_dir)
    frames = read_table(spark, tables_dir, "polygon_frames").dropDuplicates(FRAME_KEYS)
    frames = checkpoint(
        frames.withColumn("error", outlines.validate_outline(frames.vertices))
    )
    vertex_count = "if(error IS NULL, size(vertices), NULL)"
    aggregates = {"stacks": expr(f"min({vertex_count}) = max({vertex_count})")}
    validated = (
        with_group_aggregates(frames, ["polygon_id"], "t", aggregates)
        .withColumn(
            "error", expr("coalesce(error, if(stacks, NULL, 'vertex_count_changes'))")
        )
        .drop("stacks")
    )
    output.write("quarantine", refused(validated))

    steps = with_row_number(accepted(validated), ["polygon_id"], ["t"], "step")
    points = steps.select(
        "*", posexplode(outlines.close(col("vertices"))).alias("k", "point")
    )
    history = points.selectExpr(
        "polygon_id",
        "step",
        "bigint(k) AS vertex",
        "t",
        "point[0] AS x",
        "point[1] AS y",
    )
    return output.write("history", history)


def polygon_jitter(
    spark: SparkSession,
    tables_dir: str,
    *,
    noise: float = 1.0,
    decimals: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Augment each frame: add uniform noise to each coordinate, round, and keep the ring closed."""
    frames = _read_valid_frames(spark, tables_dir).dropDuplicates(FRAME_KEYS)
    points = frames.select(
        *FRAME_KEYS,
        expr("size(vertices) - 1 AS corners"),
        posexplode(outlines.close(frames.vertices)).alias("vertex", "point"),
    )
    # The closing vertex gets the same noise as the first, so the ring stays closed.
    noise_keys = [*FRAME_KEYS, expr("vertex % corners")]
    x, y = (
        add_uniform_noise(
            points.point[axis], seed, [*noise_keys, lit(axis)], -noise, noise, decimals
        )
        for axis in (0, 1)
    )
    return points.select(
        *FRAME_KEYS, expr("bigint(vertex) AS vertex"), x.alias("x"), y.alias("y")
    )


def polygon_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the area, perimeter and bounding box of each frame after closing its ring."""
    frames = _read_valid_frames(spark, tables_dir).withColumn(
        "ring", outlines.close(col("vertices"))
    )
    ring = col("ring")
    metrics = {"area": outlines.area(ring), "perimeter": outlines.perimeter(ring)}
    for axis, name in enumerate("xy"):
        coords = outlines.get_coordinates(ring, axis)
        metrics |= {f"min_{name}": array_min(coords), f"max_{name}": array_max(coords)}
    # Deduplicate last, so the shuffle carries six metrics per frame instead of all its vertices.
    return (
        frames.withColumns(metrics)
        .select(*FRAME_KEYS, *metrics)
        .dropDuplicates(FRAME_KEYS)
    )


def polygon_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean and maximum vertex displacement since the previous time step.

    Uses a self-join on the time step instead of a window, so a long history is never processed by
    a single task.
    """
    frames = _read_valid_frames(spark, tables_dir).dropDuplicates(FRAME_KEYS)
    next_frames = frames.selectExpr(
        "polygon_id", "t - 1 AS t", "vertices AS moved"
    ).hint("merge")
    frame_pairs = frames.join(next_frames, FRAME_KEYS).where(
        "size(moved) - size(vertices) = 0"
    )
    distances = outlines.pointwise_distances(
        *map(outlines.corners, (col("vertices"), col("moved")))
    )
    return frame_pairs.withColumn("moves", distances).select(
        "polygon_id",
        expr("t + 1 AS t"),
        (outlines.total(col("moves")) / size("moves")).alias("mean_move"),
        array_max("moves").alias("max_move"),
    )


def _read_valid_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = read_table(spark, tables_dir, "polygon_frames")
    return frames.where(outlines.validate_outline(frames.vertices).isNull())


def _read_polygon_histories(spark: SparkSession, tables_dir: str) -> Tensor:
    """Read each polygon as a tensor with axes (time, vertex, coordinate)."""
    frames = nesting.from_nested(
        _read_valid_frames(spark, tables_dir), "vertices", FRAME_KEYS
    )
    return stack_along_key(frames, "t")
