"""Jobs on arrays supplied as nested-list string literals."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    element_at,
    expr,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from cellframe.functions import packed
from cellframe.operators.frames import evaluate_once
from cellframe.sources import literals
from cellframe.sources.storage import JobOutput, checkpoint
from cellframe.sources.tables import read_table

# An integer with this many digits may not fit in 64 bits.
TOO_MANY_DIGITS_PATTERN = "[0-9]{19}"

METADATA_COLUMNS = ("array_id", "status", "shape", "ndim", "size", "dtype")


def array_ingest(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest literals as typed arrays and return the status, shape and dtype of each.

    Writes ``arrays`` with the row-major values, and ``quarantine`` with the body and status of each
    invalid literal. Use ``Array.from_stored`` to load the ``arrays`` table back.
    """
    arrays, quarantine = _ingest(
        spark, tables_dir, JobOutput(spark, "array_ingest", output_dir)
    )
    return arrays.unionByName(quarantine, allowMissingColumns=True).select(
        *METADATA_COLUMNS
    )


def stored_array_operations(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store and reload the literals, then index, reduce, transpose and reshape the numeric arrays.

    Each array stays packed in one row, so all ranks are processed together without a shuffle.
    Odd-sized arrays cannot be reshaped to two columns and are flagged with an error. Writes the
    same tables as :func:`array_ingest`.
    """
    stored, _ = _ingest(
        spark, tables_dir, JobOutput(spark, "stored_array_operations", output_dir)
    )
    value_cols = sorted(set(literals.VALUE_COLUMNS.values()))
    double_cols = (col(name).cast("array<double>") for name in value_cols)
    arrays = evaluate_once(stored.where("all_numbers"), v=coalesce(*double_cols))
    v = arrays.v
    shape = arrays.shape.cast("array<int>")
    is_even = expr("size % 2 = 0")
    extents = [
        coalesce(get(shape, axis), lit(1)) for axis in range(max(literals.RANKS))
    ]
    last_extent = element_at(shape, -1)
    operations = {
        "index": (
            "slice(shape, 1, int(ndim) - 1)",
            packed.index_last_axis(v, last_extent, 0),
        ),
        "max": ("slice(shape, 2, int(ndim))", packed.max_along_first_axis(v, shape[0])),
        "transpose": ("reverse(shape)", packed.transpose(v, extents)),
        "reshape": ("if(size % 2 = 0, array(size div 2, 2), NULL)", when(is_even, v)),
    }
    result_structs = (
        struct(
            lit(op).alias("op"), expr(new_shape).alias("shape"), result.alias("result")
        )
        for op, (new_shape, result) in operations.items()
    )
    results = arrays.select("array_id", inline(array(*result_structs)))
    return results.withColumn("error", when(isnull("shape"), "ValueError"))


def array_threshold_query(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = 3.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each numeric array's threshold mask, its values above the threshold and its maximum.

    Writes ``rejected`` with the remaining literals and their rejection reasons.
    """
    parsed = checkpoint(
        _read_parsed_literals(spark, tables_dir).selectExpr(
            "array_id",
            "status",
            "shape",
            "if(all_numbers, NULL, body) AS body",
            "if(all_numbers, cast(leaves AS array<double>), NULL) AS v",
        )
    )
    reason_expr = """CASE
        WHEN status != 'ok' THEN status
        WHEN array_contains(shape, 0) THEN 'empty'
        ELSE 'not_numbers'
    END AS reason"""
    rejected = parsed.where("v IS NULL").selectExpr("array_id", "body", reason_expr)
    JobOutput(spark, "array_threshold_query", output_dir).write("rejected", rejected)

    return parsed.where("v IS NOT NULL").select(
        "array_id",
        "shape",
        transform("v", lambda v: v > threshold).alias("flags"),
        F.filter("v", lambda v: v > threshold).alias("selected"),
        array_max("v").alias("largest"),
    )


def nested_increment(
    spark: SparkSession,
    tables_dir: str,
    *,
    function: Callable[[Column], Column] = lambda v: v + 1,
) -> DataFrame:
    """Apply a function to every element of the integer arrays, preserving their nesting."""
    integer_arrays = _read_parsed_literals(spark, tables_dir).where(
        f"dtype = 'int64' AND all_numbers AND body NOT RLIKE '{TOO_MANY_DIGITS_PATTERN}'"
    )
    mapped = literals.map_leaves(
        integer_arrays, lambda leaf: function(leaf.cast("bigint"))
    )
    return mapped.selectExpr("array_id", "bigint(size(shape)) AS ndim", "result")


def nested_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode arrays of any rank and dtype into one row per cell."""
    arrays = _read_parsed_literals(spark, tables_dir).where("shape IS NOT NULL")
    cells = arrays.select(
        "array_id", "shape", posexplode("leaves").alias("flat", "leaf")
    )
    return cells.select(
        "array_id",
        cells.flat.cast("bigint"),
        literals.leaf_index("flat").alias("idx"),
        literals.leaf_number(cells.leaf).alias("num_value"),
        literals.leaf_text(cells.leaf).alias("text_value"),
    )


def _read_parsed_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literals.parse_literals(
        read_table(spark, tables_dir, "array_literals").distinct()
    )


def _ingest(
    spark: SparkSession, tables_dir: str, output: JobOutput
) -> tuple[DataFrame, DataFrame]:
    """Classify every literal once, then write the ``arrays`` and ``quarantine`` tables."""
    value_cols = literals.typed_values(col("leaves"), col("dtype"))
    derived_cols = {
        "ndim": expr("bigint(array_size(shape))"),
        "size": expr("aggregate(shape, 1L, (size, extent) -> size * extent)"),
        "body": expr("if(shape IS NULL, body, NULL)"),
    }
    classified = checkpoint(
        _read_parsed_literals(spark, tables_dir)
        .withColumns(derived_cols | value_cols)
        .drop("leaves")
    )
    arrays = classified.where("status = 'ok'").select(
        *METADATA_COLUMNS, "all_numbers", *value_cols
    )
    quarantine = classified.where("status != 'ok'").select("array_id", "status", "body")
    return output.write("arrays", arrays), output.write("quarantine", quarantine)
