"""Jobs on course enrolment records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
)

from cellframe.operators import quality, records
from cellframe.operators.ordered import collect_pages, concat_pages
from cellframe.operators.skew import join_salted
from cellframe.plans.students import with_total_hours
from cellframe.sources.storage import JobOutput, checkpoint
from cellframe.sources.tables import read_table

# Exchange rates in Chilean pesos per unit of each currency.
PESOS_PER_UNIT = {"USD": 980.39, "JPY": 6.48, "AUD": 636.63}

ENROLMENT_ORDER = ("enrolled_at", "enrolment_id")
NAMES_PER_PAGE = 500
LEDGER_COLUMNS = ("course", "degree", "currency", "forms", "by_name", "amount")


def course_roster_pages(
    spark: SparkSession, tables_dir: str, *, page_size: int = NAMES_PER_PAGE
) -> DataFrame:
    """List each course's student names in enrolment order, paginated to support any course size."""
    enrolments = read_table(spark, tables_dir, "enrolments").select(
        "course", "name", *ENROLMENT_ORDER
    )
    pages = collect_pages(
        enrolments.distinct(), ["course"], ENROLMENT_ORDER, col("name"), page_size
    )
    return pages.withColumnRenamed("items", "names")


def course_rosters(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build each course's roster as a single array. A student who enrols twice is listed twice.

    Names are sorted into pages in parallel, then the pages are concatenated. A roster must fit in
    one row; for larger courses, use :func:`course_roster_pages`. Writes ``rosters``.
    """
    course_lists = concat_pages(
        course_roster_pages(spark, tables_dir), ["course"], "names"
    )
    rosters = course_lists.selectExpr(
        "course", "names AS roster", "bigint(size(names)) AS seats"
    )
    return JobOutput(spark, "course_rosters", output_dir).write("rosters", rosters)


def fee_conversion(
    spark: SparkSession,
    tables_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert valid fees from pesos to other currencies. If ``strict``, fail on a negative fee.

    Writes ``amounts``, and ``quarantine`` with the invalid fees and their rejection reasons.
    """
    output = JobOutput(spark, "fee_conversion", output_dir)
    fees = (
        read_table(spark, tables_dir, "enrolments")
        .select("enrolment_id", "fee_clp")
        .distinct()
    )
    validated = quality.validate_non_negative(fees, "fee_clp")
    if strict:
        validated = quality.fail_where(validated, col("error") == quality.NEGATIVE)
    validated = checkpoint(validated)
    output.write("quarantine", quality.refused(validated))
    amounts = records.convert_currency(
        quality.accepted(validated), "fee_clp", PESOS_PER_UNIT
    )
    return output.write(
        "amounts", amounts.select("enrolment_id", "currency", "fee_clp", "amount")
    )


def enrolment_ledger(
    spark: SparkSession,
    tables_dir: str,
    *,
    rates: Mapping[str, float] | DataFrame = PESOS_PER_UNIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate enrolment fees by course and student degree, in every currency.

    Enrolments are matched to students by id, falling back to a unique case-insensitive name match.
    ``rates`` may be a DataFrame of currency and pesos per unit. Writes ``ledger``, and
    ``quarantine`` with the unmatched or invalid-fee enrolments and their rejection reasons.
    """
    output = JobOutput(spark, "enrolment_ledger", output_dir)
    students = read_table(spark, tables_dir, "students")
    student_attrs = struct("degree")
    enrolments = (
        read_table(spark, tables_dir, "enrolments")
        .drop("age", "enrolled_at")
        .distinct()
    )
    id_lookup = students.select("student_id", student_attrs)
    name_lookup = students.select("name", student_attrs)
    enrolments = records.with_lookup_value(
        enrolments, enrolments.student_id, id_lookup, "by_id"
    )
    enrolments = quality.lookup_label(
        enrolments, "name", name_lookup, "namesake", "no_student"
    )
    enrolments = enrolments.withColumn(
        "unmatched", expr("if(by_id IS NULL, error, NULL)")
    )
    enrolments = quality.validate_non_negative(enrolments, "fee_clp")
    validated = checkpoint(
        enrolments.withColumn("error", coalesce("unmatched", "error"))
    )
    output.write(
        "quarantine", quality.refused(validated).drop("by_id", "namesake", "unmatched")
    )

    degree = expr("coalesce(by_id, namesake).degree AS degree")
    grouped = quality.accepted(validated).groupBy("course", degree)
    totals = grouped.agg(
        count("*").alias("forms"),
        count_if(isnull("by_id")).alias("by_name"),
        F.sum("fee_clp").alias("fees"),
    )
    return output.write(
        "ledger",
        records.convert_currency(totals, "fees", rates).select(*LEDGER_COLUMNS),
    )


def match_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each enrolment to registered students on name and age."""
    join_keys = ["name", "age"]
    enrolments = (
        read_table(spark, tables_dir, "enrolments")
        .select("enrolment_id", *join_keys)
        .distinct()
    )
    students = read_table(spark, tables_dir, "students")
    matched = records.match_records(
        enrolments, "enrolment_id", students, "student_id", join_keys
    )
    return matched.selectExpr("enrolment_id", "matches", "first_id AS first_student_id")


def course_study_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each course's seats, registered students, total study hours and fees in USD."""
    enrolments = read_table(spark, tables_dir, "enrolments")
    enrolments = enrolments.select(
        "enrolment_id", "course", "student_id", "fee_clp"
    ).distinct()
    course_members = (
        quality.validate_non_negative(enrolments, "fee_clp")
        .groupBy("course", "student_id")
        .agg(
            count("*").alias("seats"),
            expr("sum(if(error IS NULL, fee_clp, 0)) AS fees"),
        )
    )
    study_hours = with_total_hours(
        read_table(spark, tables_dir, "students"),
        read_table(spark, tables_dir, "study_log"),
    ).select("student_id", "total_hours")
    return (
        join_salted(
            course_members,
            study_hours,
            ["student_id"],
            ["course", "student_id"],
            "left",
        )
        .groupBy("course")
        .agg(
            F.sum("seats").alias("seats"),
            count("total_hours").alias("members"),
            coalesce(F.sum("total_hours"), lit(0)).alias("total_hours"),
            (F.sum("fees") / PESOS_PER_UNIT["USD"]).alias("fees_usd"),
        )
    )
