"""Test jobs on the handcrafted tables against hand-computed rows instead of reference SQL."""

from datetime import date
from math import sqrt

import pytest
from pyspark.errors import PySparkException

from cellframe.operators import quality, smoothing
from cellframe.plans import courses, machines
from cellframe.plans.catalog import jobs
from tests.support import (
    assert_same_rows,
    create_df,
    prefetch_test_results,
    arrays_to_tensor,
)

# Maps each job name to a filter on its output and the expected rows after filtering.
HAND_COMPUTED_CASES = {
    "polygon_geometry": (
        "t IN (1, 8)",
        [
            (1, 1, 6.0, 12.0, 1.0, 4.0, 1.0, 5.0),
            (2, 8, 0.0, 4 + 4 * sqrt(2), 0.0, 2.0, 0.0, 2.0),
        ],
    ),
    "polygon_drift": ("true", [(1, 1, (sqrt(2) + 3 + sqrt(5)) / 3, 3.0)]),
    "image_max_pool": (
        "image_id IN (2, 3)",
        [
            (2, 1, 2, 1, [255, 9]),
            (3, 2, 2, 3, [12, 13, 14, 15, 16, 17, 21, 22, 23, 24, 25, 26]),
        ],
    ),
    "image_stack_foreground": (
        "image_id IN (2, 13)",
        [(2, 0, 1, 20.5, None), (13, 1, 1, 20.5, 27.0)],
    ),
    "course_study_summary": (
        "true",
        [
            ("A", 7, 2, 2**40 - 6, 150250 / 980.39),
            ("a", 1, 0, 0, 0.0),
            ("", 1, 1, -3, 0.0),
        ],
    ),
    "enrolment_ledger": (
        "currency = 'JPY'",
        [
            ("A", "arte", "JPY", 2, 0, 150200 / 6.48),
            ("A", None, "JPY", 2, 1, 40 / 6.48),
        ],
    ),
    "format_greetings": (
        "student_id IN (1, 2)",
        [
            (
                1,
                "Mi nombre es Ana Luz, gusto en conocerte!",
                "Hello Ana Luz, See you later 'amigo'.",
                None,
            ),
            (2, "Mi nombre es Ana Luz, gusto en conocerte!", None, "IndexError"),
        ],
    ),
    "brew_temperatures": (
        "event_id != 7",
        [
            (4, 1, "capuchino", 3, 10.0),
            (21, 4, "doble", None, None),
            (22, 4, "doble", 14, 30.0),
        ],
    ),
    "temperature_strict_load": (
        "machine_id < 4",
        [
            (1, 1, date(2026, 1, 1), 273.15, None),
            (2, 1, date(2026, 1, 1), 273.15, None),
            (4, 1, date(2026, 1, 2), None, "value"),
            (6, 2, date(2026, 1, 1), None, "value"),
        ],
    ),
    "study_hours_cube": (
        "student_id = 1",
        [
            (0, 0, 3, 1, date(2025, 12, 29), -3, -3 - (2**40 - 2) / 3),
            (0, 0, 4, 1, date(2025, 12, 29), 0, 0.0),
        ],
    ),
    "matrix_smoothing": (
        "matrix_id = 2 AND i1 = 0",
        [(2, 0, 0, 2.5, 2, False), (2, 1, 0, 4.0, 4, True), (2, 2, 0, 5.0, 3, False)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_tables):
    def run_job(name):
        return (
            jobs()[name](spark, awkward_tables)
            .where(HAND_COMPUTED_CASES[name][0])
            .collect()
        )

    return prefetch_test_results(request, test_job_gives_the_worked_rows, run_job)


@pytest.mark.parametrize("name", HAND_COMPUTED_CASES)
def test_job_gives_the_worked_rows(results, name):
    assert_same_rows(results[name].result(), HAND_COMPUTED_CASES[name][1])


@pytest.mark.parametrize(
    "job", [machines.kelvin_totals, machines.temperature_strict_load]
)
def test_strict_mode_fails_before_writing_output(spark, awkward_tables, tmp_path, job):
    with pytest.raises(PySparkException, match="bad_(unit|value)"):
        job(spark, awkward_tables, strict=True, output_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_enrolment_ledger_uses_exchange_rate_table(spark, awkward_tables, tmp_path):
    rates_df = create_df(
        spark, [("ten", 10.0), ("two", 2.0)], "code string, pesos double"
    )
    ledger_df = courses.enrolment_ledger(
        spark, awkward_tables, rates=rates_df, output_dir=str(tmp_path)
    )
    amounts = ledger_df.where("degree IS NULL").select("currency", "amount").collect()
    assert dict(amounts) == {"ten": 4.0, "two": 20.0}
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "enrolment_id", "reason"
    )
    expected = {
        3: "no_student",
        4: "not_finite",
        5: "not_finite",
        6: "missing",
        8: "no_student",
    }
    assert dict(quarantine_df.collect()) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_validate_domain_and_lookup_label_accept_lookup_tables(spark):
    words_df = create_df(
        spark, [(1, "sol"), (2, "SOL"), (3, "mar"), (4, None)], "id int, word string"
    )
    lookup_rows = [("sol", "sun"), ("mar", "sea"), ("Mar", "March"), (None, "?")]
    lookup_df = create_df(spark, lookup_rows, "k string, v string")
    validated_df = quality.validate_domain(words_df, "word", lookup_df.select("k"))
    assert sorted(row.id for row in quality.accepted(validated_df).collect()) == [1, 3]
    labelled_rows = sorted(
        quality.lookup_label(words_df, "word", lookup_df, "label", "unknown").collect()
    )
    assert [row.label or row.error for row in labelled_rows] == [
        "sun",
        "sun",
        "unknown",
        "unknown",
    ]


def test_neighbourhood_means_do_not_overflow_near_max_double(spark):
    means = smoothing.neighbourhood_means(
        arrays_to_tensor(spark, [[[1.7e308] * 3] * 3])
    ).cells.collect()
    assert [cell.v.mean for cell in means] == pytest.approx([1.7e308] * 9)
