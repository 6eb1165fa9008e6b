"""Streaming jobs that incrementally update an output table as new input files arrive.

Each job processes all available data and returns the output table. When rerun with the same
``output_dir``, it resumes from the ``progress`` checkpoint there. Rows may be late, out of order
or duplicated: the result always matches a batch run over all rows received so far.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, max_by

from cellframe.functions import outlines
from cellframe.operators.indexing import validate_updates
from cellframe.operators.quality import accepted, refused
from cellframe.operators.records import latest_per_key
from cellframe.plans.courses import ENROLMENT_ORDER
from cellframe.plans.machines import get_machine_states, with_kelvin
from cellframe.plans.polygons import FRAME_KEYS
from cellframe.plans.selection import CELL_KEYS, UPDATE_ORDER
from cellframe.plans.students import session_hours
from cellframe.sources.storage import JobOutput, cached
from cellframe.sources.tables import read_matrices, read_stream
from cellframe.streaming import state
from cellframe.streaming.runner import process_available_batches, upsert_stream
from cellframe.streaming.store import KeyedTable


def stream_study_totals(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each student's session count and total hours into ``totals``."""
    sessions = read_stream(spark, tables_dir, "study_log").drop("logged_at")
    aggregates = {"sessions": count("*"), "total_hours": F.sum(session_hours())}
    totals = state.totals(sessions, ["event_id"], ["student_id"], aggregates)
    output = JobOutput(spark, "stream_study_totals", output_dir)
    return upsert_stream(totals, output, "totals", ["student_id"])


def stream_order_state(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each machine's current order into ``machines``."""
    states = get_machine_states(read_stream(spark, tables_dir, "order_log"))
    output = JobOutput(spark, "stream_order_state", output_dir)
    return upsert_stream(states, output, "machines", ["machine_id"])


def stream_kelvin_daily(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each machine's daily total, minimum and maximum in kelvin into ``days``."""
    readings = with_kelvin(read_stream(spark, tables_dir, "temperatures")).select(
        "reading_id", "machine_id", expr("date(read_at) AS read_on"), "kelvin"
    )
    aggregates = {
        "accepted": count("kelvin"),
        "rejected": count_if(isnull("kelvin")),
        "total_kelvin": F.sum("kelvin"),
        "min_kelvin": F.min("kelvin"),
        "max_kelvin": F.max("kelvin"),
    }
    group_keys = ["machine_id", "read_on"]
    output = JobOutput(spark, "stream_kelvin_daily", output_dir)
    return upsert_stream(
        state.totals(readings, ["reading_id"], group_keys, aggregates),
        output,
        "days",
        group_keys,
    )


def stream_polygon_latest(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each polygon's latest valid outline (closed) and frame count into ``outlines``."""
    frames = read_stream(spark, tables_dir, "polygon_frames")
    valid_frames = frames.where(outlines.validate_outline(frames.vertices).isNull())
    aggregates = {
        "frames": count("*"),
        "t": F.max("t"),
        "vertices": outlines.close(max_by("vertices", "t")),
    }
    latest = state.totals(valid_frames, FRAME_KEYS, ["polygon_id"], aggregates)
    output = JobOutput(spark, "stream_polygon_latest", output_dir)
    return upsert_stream(latest, output, "outlines", ["polygon_id"])


def stream_roster_seats(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain each course's seat numbers in ``seats``, ordered by enrolment.

    A late-arriving enrolment is inserted at its sorted position, and subsequent seat numbers are
    incremented by one.
    """
    output = JobOutput(spark, "stream_roster_seats", output_dir)
    enrolments = read_stream(spark, tables_dir, "enrolments").select(
        "course", "name", *ENROLMENT_ORDER
    )
    seats = state.NumberedListStore(
        enrolments, output.path("seats"), ["course"], ENROLMENT_ORDER, "seat"
    )
    process_available_batches(enrolments, output, seats.insert)
    return seats.rows.read().select("enrolment_id", "course", "seat", "name")


def stream_cell_updates(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert cell updates into a copy of the matrices and return the updated cells.

    The first run initializes the copy, ``cells``. Rejected updates go to ``quarantine`` with a
    reason. The stream is stateless because the target table stores the latest update per cell.
    """
    output = JobOutput(spark, "stream_cell_updates", output_dir)
    matrices = read_matrices(spark, tables_dir)
    updates = read_stream(spark, tables_dir, "cell_updates")
    cells = KeyedTable(
        spark, output.path("cells"), updates.schema, CELL_KEYS, UPDATE_ORDER
    )
    quarantine_schema = updates.selectExpr("*", "'' AS reason").schema
    quarantine = KeyedTable(
        spark, output.path("quarantine"), quarantine_schema, ["update_id"]
    )
    cells.initialize(matrices.cells.to(updates.schema))

    with cached(matrices.shapes) as shapes:

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            deduplicated = batch.dropDuplicates(["update_id"])
            validated = validate_updates(
                replace(matrices, shapes=shapes), deduplicated, ["update_id"]
            )
            with cached(validated) as cached_updates:
                quarantine.upsert(refused(cached_updates), batch_id)
                cells.upsert(
                    latest_per_key(accepted(cached_updates), CELL_KEYS, UPDATE_ORDER),
                    batch_id,
                )

        process_available_batches(updates, output, upsert_batch)

    changed = cells.read(only="update_id IS NOT NULL")
    originals = cells.read(before=0).select(*CELL_KEYS, col("v").alias("old_v"))
    # Force a sort-merge join: the table compresses so well that its file size could trigger a
    # broadcast.
    joined = changed.join(originals.hint("merge"), list(CELL_KEYS), "left")
    return joined.select(*CELL_KEYS, "old_v", "v", "update_id")
