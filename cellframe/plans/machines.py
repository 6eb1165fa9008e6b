"""Jobs for coffee machine order events and temperature readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, to_date, when

from cellframe.functions import text, units
from cellframe.operators import quality, records
from cellframe.operators.frames import union_all
from cellframe.operators.ordered import with_running_aggregates, take_until_first_error
from cellframe.operators.quality import ErrorMode
from cellframe.operators.skew import join_broadcast_or_salted
from cellframe.sources.storage import JobOutput, checkpoint
from cellframe.sources.tables import read_table

# Allowed drinks, the default that a delete event resets to, and the display messages.
DRINKS = ("expreso", "capuchino", "cortado", "doble")
DEFAULT_DRINK = "doble"
PREPARING_TEMPLATE = "☕☕ Preparando un café {value} ☕☕"
IDLE_MESSAGE = "No tengo pedidos pendientes... 😴😴😴"

CALL_ORDER = ("logged_at", "event_id")


def order_after_call() -> Column:
    """Return the machine's order after an event, or NULL if the event does not update it."""
    action, item = col("action"), col("item")
    is_valid_set = (action == "set") & item.isin(*DRINKS)
    return when(is_valid_set, item).when(action == "delete", DEFAULT_DRINK)


def get_machine_states(events: DataFrame) -> DataFrame:
    """Return each machine's final ``current_item`` and the event that set it (``set_by``)."""
    states = records.aggregate_final_state(
        events, ["machine_id"], CALL_ORDER, order_after_call()
    )
    return states.selectExpr(
        "machine_id", "state AS current_item", "since.event_id AS set_by"
    )


def with_kelvin(
    readings: DataFrame, mode: ErrorMode | str = ErrorMode.FLAG
) -> DataFrame:
    """Add ``kelvin`` to valid readings.

    Depending on ``mode``, invalid readings are flagged in ``error``, dropped, or fail the job.
    """
    value, unit = col("val"), col("unit")
    validated = readings.withColumn("error", units.validate_temperature(value, unit))
    validated = quality.apply_error_mode(validated, mode)
    return validated.withColumn(
        "kelvin", when(isnull("error"), units.to_kelvin(value, unit))
    )


def validate_domain(
    spark: SparkSession, tables_dir: str, *, mode: ErrorMode | str = ErrorMode.FLAG
) -> DataFrame:
    """Validate each requested drink against the allowed values."""
    validated = _validate_requests(
        read_table(spark, tables_dir, "order_log"), "event_id", "item"
    )
    audit = validated.selectExpr("event_id", "item", "error IS NULL AS valid", "error")
    return quality.apply_error_mode(audit, mode)


def last_valid_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each machine's order after every event, and whether the event applied an update."""
    replayed = _replay_calls(read_table(spark, tables_dir, "order_log"))
    applied = order_after_call().isNotNull().alias("applied")
    return replayed.select("event_id", "machine_id", "current_item", applied)


def order_service(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the order log and return the drink and display message for each ``work`` event.

    Writes rejected requests to ``quarantine`` and the final states to ``machines``.
    """
    output = JobOutput(spark, "order_service", output_dir)
    events = read_table(spark, tables_dir, "order_log")
    output.write(
        "quarantine", quality.refused(_validate_requests(events, *events.columns))
    )
    output.write("machines", get_machine_states(events))
    is_work = col("action") == "work"
    replayed = _replay_calls(
        events.where(is_work | order_after_call().isNotNull())
    ).where(is_work)
    message = text.format_nullable(
        col("current_item"), PREPARING_TEMPLATE, IDLE_MESSAGE
    )
    return replayed.select(
        "event_id", "machine_id", "current_item", message.alias("message")
    )


def orders_until_first_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the order log, stopping at each machine's first invalid request."""
    events = read_table(spark, tables_dir, "order_log").distinct()
    is_rejected = (col("action") == "set") & order_after_call().isNull()
    validated = events.withColumn("error", when(is_rejected, "ValueError"))
    replayed = take_until_first_error(validated, ["machine_id"], CALL_ORDER)
    return replayed.select("event_id", "machine_id", "step", "action", "item", "error")


def kelvin_totals(
    spark: SparkSession,
    tables_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None
) -> DataFrame:
    """Convert valid readings to kelvin and sum them per machine.

    Writes readings with an invalid unit or value to ``quarantine``. With ``strict``, such a
    reading fails the job instead.
    """
    readings = _load_validated_readings(spark, tables_dir, strict)
    output = JobOutput(spark, "kelvin_totals", output_dir)
    output.write("quarantine", quality.refused(readings).drop("kelvin"))
    totals = readings.groupBy("machine_id").agg(
        count("kelvin").alias("accepted"),
        count("error").alias("rejected"),
        F.sum("kelvin").alias("total_kelvin"),
    )
    return totals.withColumn("shown", expr("string(total_kelvin) || ' K'"))


def temperature_strict_load(
    spark: SparkSession,
    tables_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None
) -> DataFrame:
    """Load readings in kelvin as one all-or-nothing batch per machine and day.

    Writes fully valid batches to ``readings`` and the first invalid reading of every other batch
    to ``refused``. With ``strict``, an invalid reading fails the job before anything is written.
    """
    output = JobOutput(spark, "temperature_strict_load", output_dir)
    readings = _load_validated_readings(spark, tables_dir, strict)
    readings = readings.withColumn("read_on", to_date("read_at"))
    batch_keys = ["machine_id", "read_on"]
    first_error = F.min(struct("read_at", "reading_id", "error")).alias("first")
    failures = readings.where("error IS NOT NULL").groupBy(*batch_keys).agg(first_error)
    error = expr("replace(first.error, 'bad_') AS error")
    rejected = output.write(
        "refused", failures.select("first.reading_id", *batch_keys, error)
    )
    failed_batches = rejected.select(*batch_keys)
    valid = join_broadcast_or_salted(
        readings, failed_batches, batch_keys, ["reading_id"], "left_anti"
    )
    loaded = output.write("readings", valid.select("reading_id", *batch_keys, "kelvin"))
    return union_all([loaded, rejected])


def brew_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of join each prepared coffee to its machine's last valid temperature, in kelvin.

    Events and readings are unioned into one timeline per machine, and the drink and reading are
    forward-filled. This avoids the fan-out of joining each event to many readings.
    """
    events = read_table(spark, tables_dir, "order_log").select(
        "machine_id",
        expr("logged_at AS time"),
        lit(True).alias("is_call"),
        expr("event_id AS id"),
        expr("action = 'work' AS works"),
        order_after_call().alias("ordered"),
    )
    readings = with_kelvin(
        read_table(spark, tables_dir, "temperatures"), ErrorMode.DROP
    ).selectExpr(
        "machine_id",
        "read_at AS time",
        "false AS is_call",
        "reading_id AS id",
        "kelvin AS measured",
    )
    timeline = union_all(
        [events.where("works OR ordered IS NOT NULL"), readings]
    ).distinct()
    fill_cols = {
        "drink": col("ordered"),
        "reading_id": expr("if(is_call, NULL, id)"),
        "kelvin": col("measured"),
    }
    filled = with_running_aggregates(
        timeline, ["machine_id"], ["time", "is_call", "id"], latest=fill_cols
    )
    brews = filled.where("works AND drink IS NOT NULL")
    return brews.selectExpr("id AS event_id", "machine_id", *fill_cols)


def _load_validated_readings(
    spark: SparkSession, tables_dir: str, strict: bool
) -> DataFrame:
    readings = read_table(spark, tables_dir, "temperatures").distinct()
    return checkpoint(
        with_kelvin(readings, ErrorMode.FAIL if strict else ErrorMode.FLAG)
    )


def _validate_requests(events: DataFrame, *columns: str) -> DataFrame:
    requests = events.where("action = 'set'").select(*columns).distinct()
    return quality.validate_domain(requests, "item", DRINKS)


def _replay_calls(events: DataFrame) -> DataFrame:
    fill_cols = {"current_item": order_after_call()}
    return with_running_aggregates(
        events.distinct(), ["machine_id"], CALL_ORDER, latest=fill_cols
    )
