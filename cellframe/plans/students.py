"""Jobs for the students table and the study session log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from cellframe.functions import draws, text
from cellframe.functions.checked import checked_lookup
from cellframe.operators import records
from cellframe.operators.ordered import with_row_number, with_running_aggregates
from cellframe.operators.quality import ErrorMode, apply_error_mode, lookup_label
from cellframe.operators.skew import join_broadcast_or_salted
from cellframe.sources.storage import JobOutput, checkpoint_and_measure
from cellframe.sources.tables import read_table, table_path

# Student-facing message templates, and defaults for missing values.
STUDY_TEMPLATE = "{name} ha estudiado {hours} horas."
INTRODUCTION_TEMPLATE = "Mi nombre es {name}, gusto en conocerte!"
GREETING_TEMPLATE = "Hello {name}, {farewell} '{nickname}'."
DEFAULT_FAREWELL = "See you later"
DEFAULT_NICKNAMES = ["amigo"]

# Animal-to-sound lookup, and the error message for unmatched values.
ANIMAL_SOUNDS = {"gato": "miau", "perro": "guau", "fox": "video"}
UNKNOWN_ANIMAL = "animal no reconocido :("

# Data plan levels.
PLAN_LEVELS = ("15%", "30%", "60%", "90%", "100%")


def session_hours() -> Column:
    """Return a session's hours, defaulting to 1 when NULL."""
    return coalesce("hours", lit(1))


def with_total_hours(raw_students: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``total_hours``: each student's starting hours plus all logged session hours."""
    students = records.with_defaults(
        raw_students,
        required=["student_id", "name", "age"],
        defaults={"start_hours": lit(0)},
    )
    deduplicated = sessions.dropDuplicates(["event_id"])
    totals = records.with_event_totals(
        students, deduplicated, "student_id", session_hours(), "logged_hours"
    )
    return totals.withColumn("total_hours", expr("start_hours + logged_hours"))


def with_animal_sound(
    df: DataFrame, column: str, mode: ErrorMode | str = ErrorMode.FLAG
) -> DataFrame:
    """Add the ``sound`` of the animal in ``column``, or an ``error`` if it is unknown."""
    return apply_error_mode(
        lookup_label(df, column, ANIMAL_SOUNDS, "sound", UNKNOWN_ANIMAL), mode
    )


def study_report(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a one-sentence summary of each student's total study hours.

    Fails if the students table has no ``name`` or ``age`` column. Writes ``report``.
    """
    # Read with the file schema, since the declared schema would fill a missing column with NULLs.
    raw_students = spark.read.parquet(table_path(tables_dir, "students"))
    students = with_total_hours(
        raw_students, read_table(spark, tables_dir, "study_log")
    )
    description = text.fill_template(
        STUDY_TEMPLATE, name=col("name"), hours=col("total_hours")
    )
    report = students.select(
        "student_id", "name", "total_hours", description.alias("description")
    )
    return JobOutput(spark, "study_report", output_dir).write("report", report)


def tally_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the sessions of every registered student."""
    students = read_table(spark, tables_dir, "students").select("student_id")
    sessions = read_table(spark, tables_dir, "study_log").dropDuplicates(["event_id"])
    return records.with_event_totals(
        students, sessions, "student_id", lit(1), "sessions"
    )


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each student's running total of hours after every session."""
    sessions = read_table(spark, tables_dir, "study_log").distinct()
    totals = with_running_aggregates(
        sessions.withColumn("added", session_hours()),
        ["student_id"],
        ["logged_at", "event_id"],
        sums={"total_hours": col("added")},
    )
    return totals.select("event_id", "student_id", "added", "total_hours")


def study_hours_cube(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hours by student, week and weekday, and compare each cell with the daily mean.

    The mean covers all students in the log, counting 0 for those who did not study that day.
    Writes ``cells``, ``shape``, and the labels of the first two axes as ``students`` and ``weeks``.
    """
    output = JobOutput(spark, "study_hours_cube", output_dir)
    sessions = read_table(spark, tables_dir, "study_log").distinct()
    monday = expr("unix_date(date(logged_at)) - weekday(logged_at) AS monday")
    weekday = expr("bigint(weekday(logged_at)) AS i2")
    daily_hours = sessions.groupBy("student_id", monday, weekday).agg(
        F.sum(session_hours()).alias("v")
    )
    daily_hours, (start_day, end_day) = checkpoint_and_measure(
        daily_hours, "min(monday)", "max(monday) + 7"
    )

    student_index = with_row_number(
        daily_hours.select("student_id").distinct(), [], ["student_id"], "i0"
    )
    students = output.write("students", student_index)
    dims = {"n0": students.count(), "n1": (end_day - start_day) // 7, "n2": 7}
    shape = spark.range(1).selectExpr(
        *(f"{size}L AS {name}" for name, size in dims.items())
    )
    output.write("shape", shape)
    week_start = expr(f"date_from_unix_date(int({start_day} + 7 * i1)) AS week_start")
    weeks = spark.range(dims["n1"], numPartitions=1).toDF("i1")
    output.write("weeks", weeks.select("i1", week_start))
    cells = join_broadcast_or_salted(
        daily_hours, students, ["student_id"], ["monday", "i2"]
    )
    cells = cells.withColumn("i1", expr(f"(monday - {start_day}) div 7"))
    output.write("cells", cells.select("i0", "i1", "i2", "v"))

    daily_totals = daily_hours.groupBy("monday", "i2").agg(
        expr("sum(cast(v AS decimal(20))) AS total")
    )
    student_count = f"cast({dims['n0']} AS decimal(15))"
    excess = expr(f"double(v * {student_count} - total) / {student_count} AS excess")
    joined = join_broadcast_or_salted(cells, daily_totals, ["monday", "i2"], ["i0"])
    return joined.select("i0", "i1", "i2", "student_id", week_start, "v", excess)


def update_where(
    spark: SparkSession,
    tables_dir: str,
    *,
    min_age: int = 27,
    start_hours: int = 100,
    output_dir: str | None = None,
) -> DataFrame:
    """Set ``start_hours`` for students aged ``min_age`` or older, leaving other data unchanged.

    Writes the full updated table to ``students``.
    """
    condition = coalesce(col("age") >= min_age, lit(False))
    students = spark.read.parquet(table_path(tables_dir, "students"))
    updated = records.update_where(students, condition, {"start_hours": start_hours})
    written = JobOutput(spark, "update_where", output_dir).write("students", updated)
    return written.select(
        "student_id", "name", "age", "start_hours", condition.alias("chosen")
    )


def duplicate_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate students by name and age, with the first ID and size of each group."""
    students = read_table(spark, tables_dir, "students").select(
        "student_id", "name", "age"
    )
    matched = records.match_records(
        students, "student_id", students, "student_id", ["name", "age"]
    )
    duplicates = matched.where("matches > 1")
    return duplicates.selectExpr(
        "student_id", "name", "age", "first_id", "matches AS group_size"
    )


def first_name_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count students by the first word of their name, excluding NULL names."""
    students = read_table(spark, tables_dir, "students").where("name IS NOT NULL")
    return records.count_records(
        students, text.first_token(col("name")).alias("first_name")
    )


def format_greetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each student's introduction and greeting. An empty nickname list sets ``error``."""
    name = col("name")
    farewell = coalesce("greeting.farewell", lit(DEFAULT_FAREWELL))
    nickname = checked_lookup(
        coalesce("greeting.nicknames", lit(DEFAULT_NICKNAMES)), lit(0)
    )
    greeting = text.fill_template(
        GREETING_TEMPLATE, name=name, farewell=farewell, nickname=nickname.value
    )
    return read_table(spark, tables_dir, "students").select(
        "student_id",
        text.fill_template(INTRODUCTION_TEMPLATE, name=name).alias("introduction"),
        when(nickname.error.isNull(), greeting).alias("message"),
        nickname.error.alias("error"),
    )


def concat_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenate skills and hobbies into ``interests``, and name and degree into ``heading``."""
    return read_table(spark, tables_dir, "students").select(
        "student_id",
        concat("skills", "hobbies").alias("interests"),
        concat("name", lit(" "), "degree").alias("heading"),
    )


def assign_category(
    spark: SparkSession,
    tables_dir: str,
    *,
    choices: Sequence[str] = PLAN_LEVELS,
    seed: int = 0,
) -> DataFrame:
    """Assign each student a random category from ``choices``, deterministic for a given seed."""
    category = draws.assign_category(seed, ["student_id"], choices).alias("category")
    return read_table(spark, tables_dir, "students").select("student_id", category)


def animal_sounds(
    spark: SparkSession, tables_dir: str, *, mode: ErrorMode | str = ErrorMode.FLAG
) -> DataFrame:
    """Look up the sound of each student's pet, matching case-insensitively."""
    pets = read_table(spark, tables_dir, "students").select("student_id", "pet")
    return with_animal_sound(pets, "pet", mode)
