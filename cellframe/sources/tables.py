"""Schemas and batch and streaming readers for the input tables.

Each table is stored at ``<tables_dir>/<name>.parquet``, as a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from cellframe.functions.numeric import is_finite
from cellframe.tensor import Tensor

FILES_PER_BATCH_SETTING = "spark.cellframe.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1000

SCHEMAS = {
    "array_literals": "array_id bigint, body string",
    "cell_updates": (
        "update_id bigint, matrix_id bigint, i0 bigint, i1 bigint, v double, "
        "updated_at timestamp_ntz"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "enrolments": (
        "enrolment_id bigint, course string, student_id bigint, name string, age bigint, "
        "fee_clp double, enrolled_at timestamp_ntz"
    ),
    "images": (
        "image_id bigint, kind string, height int, width int, channels int, "
        "pixels array<smallint>, label string"
    ),
    "matrix_cells": "matrix_id bigint, i0 bigint, i1 bigint, v double",
    "matrix_pairs": "pair_id bigint, left_id bigint, right_id bigint",
    "order_log": (
        "event_id bigint, machine_id bigint, logged_at timestamp_ntz, action string, item string"
    ),
    "polygon_frames": "polygon_id bigint, t bigint, vertices array<array<double>>",
    "students": (
        "student_id bigint, name string, age bigint, degree string, start_hours bigint, "
        "pet string, skills array<string>, hobbies array<string>, "
        "greeting struct<farewell: string, nicknames: array<string>>"
    ),
    "study_log": "event_id bigint, student_id bigint, logged_at timestamp_ntz, hours bigint",
    "temperatures": (
        "reading_id bigint, machine_id bigint, read_at timestamp_ntz, val double, unit string"
    ),
    "value_lists": "list_id bigint, entries array<string>, positions array<bigint>",
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    path_glob = table_path(tables_dir, "{" + name + "}")
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path_glob)


def read_matrices(
    spark: SparkSession, tables_dir: str, *, finite: bool = False
) -> Tensor:
    """Read the stored matrices. If ``finite`` is set, treat NaN and infinite cells as missing."""
    cells_df = read_table(spark, tables_dir, "matrix_cells")
    if finite:
        cells_df = cells_df.where(is_finite(cells_df.v))
    return Tensor.from_cells(cells_df, keys=["matrix_id"], ndim=2)
