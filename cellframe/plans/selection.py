"""Jobs that select or update cells of the stored matrices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellframe.functions.numeric import compare
from cellframe.operators import indexing
from cellframe.operators.frames import union_all
from cellframe.operators.quality import accepted, refused
from cellframe.operators.records import latest_per_key
from cellframe.sources.storage import JobOutput, checkpoint
from cellframe.sources.tables import read_matrices, read_table

CELL_KEYS = ("matrix_id", "i0", "i1")
# Sort order for resolving conflicting updates to the same cell (last write wins).
UPDATE_ORDER = ("updated_at", "update_id")


def slice_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the row slices ``0:2`` and ``1:-1`` from every matrix."""
    matrices = read_matrices(spark, tables_dir)
    slices = [
        indexing.slice_axis(matrices, 0, start, stop).cells.withColumn(
            "selector", lit(f"{start}:{stop}")
        )
        for start, stop in [(0, 2), (1, -1)]
    ]
    return union_all(slices).select("matrix_id", "selector", "i0", "i1", "v")


def take_positions(
    spark: SparkSession,
    tables_dir: str,
    *,
    positions: Sequence[int] = (0, 2, 0, -1),
    output_dir: str | None = None,
) -> DataFrame:
    """Gather the columns at ``positions`` from every matrix, in the given order.

    Writes matrices for which a position is out of bounds to ``rejected``.
    """
    selected = indexing.take(read_matrices(spark, tables_dir), positions, axis=1)
    JobOutput(spark, "take_positions", output_dir).write("rejected", selected.rejected)
    return selected.cells


def copy_slice(
    spark: SparkSession, tables_dir: str, *, source: int = 0, target: int = -1
) -> DataFrame:
    """Copy row ``source`` (default: first) over row ``target`` (default: last) in every matrix."""
    return indexing.copy_slice(
        read_matrices(spark, tables_dir), 0, source, target
    ).cells


def mask_select(
    spark: SparkSession, tables_dir: str, *, threshold: float = 3.0
) -> DataFrame:
    """Select each matrix's values above ``threshold``, indexed in row-major order."""
    matrices = read_matrices(spark, tables_dir)
    selected = indexing.mask_select(matrices, lambda v: compare(v, ">", threshold))
    return selected.cells.withColumnRenamed("i0", "pos")


def cell_update_merge(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest valid update for each cell into a copy of the matrices.

    Writes the updated copy to ``cells`` and rejected updates, with a reason, to ``quarantine``.
    """
    output = JobOutput(spark, "cell_update_merge", output_dir)
    matrices = read_matrices(spark, tables_dir)
    updates = read_table(spark, tables_dir, "cell_updates").dropDuplicates(
        ["update_id"]
    )
    validated = checkpoint(indexing.validate_updates(matrices, updates, ["update_id"]))
    output.write("quarantine", refused(validated))
    latest_updates = latest_per_key(accepted(validated), CELL_KEYS, UPDATE_ORDER).drop(
        "updated_at"
    )
    return output.write("cells", indexing.set_cells(matrices, latest_updates))
