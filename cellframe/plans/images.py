"""Jobs on small images, each packed into one row.

An image is valid if its extents are positive, its pixel count equals their product, and all pixel
values are in 0..255. The jobs filter out invalid images.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, transform

from cellframe.functions import numeric, packed
from cellframe.operators import clustering, vectors
from cellframe.operators.frames import evaluate_once
from cellframe.operators.ordered import with_row_number
from cellframe.operators.quality import accepted, refused
from cellframe.operators.skew import join_broadcast_or_salted
from cellframe.sources.storage import JobOutput, checkpoint
from cellframe.sources.tables import read_table

EXTENT_COLUMNS = ("height", "width", "channels")
MASK_FILTER = "kind = 'mask' AND channels = 1"
# All figure masks have this height and width.
FIGURE_HEIGHT, FIGURE_WIDTH = 8, 16


def mask_to_gray(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Convert binary masks to 8-bit grayscale images, nested by row for display.

    Writes ``pictures``, and ``quarantine`` with the invalid masks and their rejection reasons.
    """
    output = JobOutput(spark, "mask_to_gray", output_dir)
    masks = read_table(spark, tables_dir, "images").where(MASK_FILTER)
    validated = masks.withColumn(
        "error", packed.validate_uint8_array(masks.pixels, _shape())
    )
    output.write("quarantine", refused(validated))
    pixel_rows = packed.to_nested_array(masks.pixels, _shape()[:2])
    gray = transform(
        pixel_rows, lambda row: transform(row, numeric.mask_to_gray)
    ).alias("gray")
    return output.write(
        "pictures", accepted(validated).select("image_id", "height", "width", gray)
    )


def scale_and_power(
    spark: SparkSession, tables_dir: str, *, factor: int = 10, exponent: int = 2
) -> DataFrame:
    """Compute ``pixels * factor`` and ``pixels ** exponent`` in exact 64-bit integer arithmetic."""
    pixels = col("pixels").cast("array<bigint>")
    return _read_valid_images(spark, tables_dir).select(
        "image_id",
        transform(pixels, lambda v: v * factor).alias("scaled"),
        transform(pixels, lambda v: numeric.integer_power(v, exponent)).alias(
            "squared"
        ),
    )


def broadcast_channel_weights(
    spark: SparkSession, tables_dir: str, *, weights: Sequence[int] = (10, 20, 30)
) -> DataFrame:
    """Multiply each channel by its weight, broadcasting a single channel across all weights."""
    images = _read_valid_images(spark, tables_dir).where(
        col("channels").isin(1, len(weights))
    )
    weight_vector = lit(list(weights)).cast("array<bigint>")
    weighted = packed.combine_with_vector(
        images.pixels, images.channels, weight_vector, operator.mul
    )
    return images.select("image_id", "height", "width", weighted.alias("weighted"))


def transpose_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reverse the axes of every image, so that each channel is contiguous."""
    return _read_valid_images(spark, tables_dir).select(
        "image_id",
        array(*EXTENT_COLUMNS[::-1]).cast("array<bigint>").alias("shape"),
        packed.transpose(col("pixels"), _shape()).alias("transposed"),
    )


def image_max_pool(spark: SparkSession, tables_dir: str, *, side: int = 2) -> DataFrame:
    """Downsample every image by max pooling each channel over ``side`` x ``side`` blocks."""
    return _read_valid_images(spark, tables_dir).select(
        "image_id",
        packed.pooled_extent(col("height"), side).alias("out_height"),
        packed.pooled_extent(col("width"), side).alias("out_width"),
        "channels",
        packed.max_pool(col("pixels"), _shape(), side).alias("pooled"),
    )


def mean_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the pixel-wise mean image for each label and shape."""
    images = _read_valid_images(spark, tables_dir).fillna({"label": "unlabelled"})
    return vectors.sum_vectors(images, ["label", *EXTENT_COLUMNS], "pixels").selectExpr(
        "label",
        *EXTENT_COLUMNS,
        "members AS n_images",
        "transform(sums, s -> s / members) AS mean_pixels",
    )


def image_stack_foreground(
    spark: SparkSession,
    tables_dir: str,
    *,
    contrast: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect foreground by background subtraction, treating same-shaped images as video frames.

    The background is the mean frame. Returns each image's ``layer``, the number of ``foreground``
    positions where a channel differs from the background by more than ``contrast``, the ``largest``
    difference from the background, and the ``mean_change`` from the previous frame. Writes
    ``stacks``, the (layer, row, column, channel) arrays, one row per layer to support any depth.
    """
    images = _read_valid_images(spark, tables_dir).where("kind IN ('gray', 'rgb')")
    images = checkpoint(images.select(*EXTENT_COLUMNS, "image_id", "pixels"))
    layered = with_row_number(images, EXTENT_COLUMNS, ["image_id"], "layer")
    stacks = JobOutput(spark, "image_stack_foreground", output_dir).write(
        "stacks", layered
    )

    previous_frames = stacks.selectExpr(
        *EXTENT_COLUMNS, "layer + 1 AS layer", "pixels AS before"
    ).hint("merge")
    frames = stacks.join(previous_frames, [*EXTENT_COLUMNS, "layer"], "left")
    backgrounds = vectors.sum_vectors(stacks, EXTENT_COLUMNS, "pixels")
    frames = join_broadcast_or_salted(frames, backgrounds, EXTENT_COLUMNS, ["layer"])
    # Scale the differences by the frame count so that they remain exact integers.
    scaled_diffs = expr(
        "zip_with(pixels, sums, (v, total) -> abs(v * members - total))"
    )
    is_foreground = f"array_max(slice(gaps, at, channels)) > {contrast:d} * members"
    foreground_positions = (
        f"filter(sequence(1, size(gaps), channels), at -> {is_foreground})"
    )
    frame_diffs = "zip_with(pixels, before, (v, old) -> abs(v - old))"
    return evaluate_once(frames, gaps=scaled_diffs).selectExpr(
        "image_id",
        "layer",
        f"bigint(size({foreground_positions})) AS foreground",
        "array_max(gaps) / members AS largest",
        f"aggregate({frame_diffs}, 0L, (total, v) -> total + v) / size(pixels) AS mean_change",
    )


def random_projection(
    spark: SparkSession, tables_dir: str, *, length: int = 32, seed: int = 0
) -> DataFrame:
    """Project every image to a low-dimensional sketch that approximately preserves distances."""
    images = _read_valid_images(spark, tables_dir)
    return vectors.random_projection(images, "image_id", "pixels", length, seed)


def cluster_masks(
    spark: SparkSession, tables_dir: str, *, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster the figure masks with k-means, ignoring their labels."""
    return clustering.kmeans(
        _read_figure_masks(spark, tables_dir), "image_id", "bits", clusters, seed
    )


def mask_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each figure mask by leave-one-out nearest centroid to reveal mislabelled masks."""
    return vectors.nearest_mean_label(
        _read_figure_masks(spark, tables_dir), "image_id", "bits", "label"
    )


def _shape() -> list[Column]:
    return [col(extent) for extent in EXTENT_COLUMNS]


def _read_valid_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    images = read_table(spark, tables_dir, "images")
    return images.where(packed.validate_uint8_array(images.pixels, _shape()).isNull())


def _read_figure_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the complete figure-sized masks, binarised as ``bits`` (1 for every non-zero pixel)."""
    return (
        read_table(spark, tables_dir, "images")
        .where(f"{MASK_FILTER} AND height = {FIGURE_HEIGHT} AND width = {FIGURE_WIDTH}")
        .where(f"size(pixels) = {FIGURE_HEIGHT * FIGURE_WIDTH}")
        .where(~packed.has_null(col("pixels")))
        .selectExpr(
            "image_id",
            "label",
            "cast(cast(pixels AS array<boolean>) AS array<tinyint>) AS bits",
        )
    )
