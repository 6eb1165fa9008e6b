"""Tests for job side effects: writing outputs, quarantining invalid rows and failure modes."""

import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cellframe.plans import courses, machines, selection, students
from cellframe.plans.catalog import load_reference_sql, jobs
from cellframe.sources.tables import table_path
from tests.support import assert_matches_sql, assert_same_rows, read_rows

EXPECTED_ERROR_COUNTS = {
    ("cell_update_merge", "quarantine"): {
        "position_out_of_range": 3,
        "null_index": 1,
        "null_value": 1,
        "unknown_array": 1,
    },
    ("polygon_history", "quarantine"): {
        "missing": 2,
        "too_few_vertices": 4,
        "bad_vertex": 6,
        "vertex_count_changes": 2,
    },
    ("mask_to_gray", "quarantine"): {
        "bad_extent": 3,
        "wrong_size": 2,
        "null_value": 1,
        "out_of_range": 5,
    },
    ("fee_conversion", "quarantine"): {"negative": 1, "not_finite": 2, "missing": 1},
    ("kelvin_totals", "quarantine"): {"bad_unit": 3, "bad_value": 6},
    ("take_positions", "rejected"): {"position_out_of_range": 8},
    ("reshape_blocks", "rejected"): {"size_mismatch": 9},
}

STORED_RESULTS = {
    "cell_update_merge": "cells",
    "course_rosters": "rosters",
    "fee_conversion": "amounts",
    "mask_to_gray": "pictures",
    "matrix_export": "rows",
    "polygon_history": "history",
    "study_report": "report",
}


@pytest.fixture
def run(spark, awkward_tables, tmp_path):
    return lambda name: jobs()[name](spark, awkward_tables, output_dir=str(tmp_path))


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name)).collect()


@pytest.mark.parametrize(("name", "table"), EXPECTED_ERROR_COUNTS)
def test_invalid_rows_are_quarantined_with_reason(run, stored, name, table):
    run(name)
    assert (
        Counter(row.reason for row in stored(table))
        == EXPECTED_ERROR_COUNTS[name, table]
    )


@pytest.mark.parametrize("name", STORED_RESULTS)
def test_result_is_written_to_output_table(run, stored, name):
    assert_same_rows(run(name).collect(), stored(STORED_RESULTS[name]))


def test_existing_output_is_not_overwritten(run):
    run("update_where")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("update_where")


@pytest.mark.parametrize(
    ("name", "reason"),
    [
        ("cellwise_arithmetic", "shapes_differ"),
        ("compare_and_combine_masks", "shapes_differ"),
        ("mask_select_paired", "shapes_differ"),
        ("stack_pairs", "shapes_differ"),
        ("broadcast_arithmetic", "shapes_do_not_stretch"),
        ("matrix_product", "inner_extents_differ"),
        ("concatenate_pairs", "fits_on_neither_axis"),
    ],
)
def test_rejected_pairs_are_reported_with_their_shapes(run, stored, name, reason):
    accepted_ids = {row.pair_id for row in run(name).collect()}
    rejected = stored("rejected")
    assert not accepted_ids & {row.pair_id for row in rejected}
    rejections = {
        (row.left_matrix_id, row.right_matrix_id): row[-3:] for row in rejected
    }
    assert rejections[2, 10] == ([3, 2], [5, 3], reason)
    assert rejections[404, 3] == (None, [1, 1], "missing_operand")
    assert rejections[3, None] == rejections[3, 7] == ([1, 1], None, "missing_operand")


def test_order_service_writes_rejected_orders_and_final_states(run, stored):
    run("order_service")
    rejected_orders = {row.event_id: row.item for row in stored("quarantine")}
    assert rejected_orders == {3: "moka", 6: "Doble", 12: None, 13: "cortado "}
    expected_states = [
        (1, "doble", 5),
        (2, None, None),
        (3, None, None),
        (4, "doble", 20),
    ]
    assert_same_rows(stored("machines"), expected_states)


def test_update_preserves_other_columns(run, stored, awkward_tables):
    run("update_where")
    updated = {row.student_id: row.asDict(recursive=True) for row in stored("students")}
    for student in read_rows(awkward_tables, "students"):
        changes = {"start_hours": 100} if (student["age"] or 0) >= 27 else {}
        assert updated[student["student_id"]] == student | changes


def copy_tables_except(tables_dir, excluded_table, target_dir):
    shutil.copytree(
        tables_dir,
        target_dir,
        ignore=shutil.ignore_patterns(f"{excluded_table}.parquet"),
    )
    return str(target_dir)


def test_cell_update_merge_is_idempotent(spark, awkward_tables, tmp_path):
    merged = selection.cell_update_merge(spark, awkward_tables)
    tables_dir = copy_tables_except(awkward_tables, "matrix_cells", tmp_path / "tables")
    merged.write.parquet(table_path(tables_dir, "matrix_cells"))
    assert_same_rows(
        selection.cell_update_merge(spark, tables_dir).collect(), merged.collect()
    )


def test_report_requires_name_and_age_but_not_start_hours(
    spark, awkward_tables, tmp_path
):
    def build_report_without(column):
        tables_dir = copy_tables_except(awkward_tables, "students", tmp_path / column)
        students_table = pq.read_table(table_path(awkward_tables, "students"))
        pq.write_table(
            students_table.drop_columns(column), table_path(tables_dir, "students")
        )
        return students.study_report(spark, tables_dir)

    for column in ("name", "age"):
        with pytest.raises(ValueError, match=column):
            build_report_without(column)
    hours = {
        row.student_id: row.total_hours
        for row in build_report_without("start_hours").collect()
    }
    assert (hours[1], hours[2], hours[3]) == (-3, 2**40, 0)


@pytest.mark.parametrize(
    "name",
    [
        "animal_sounds",
        "check_rectangular",
        "checked_lookup",
        "safe_reciprocal",
        "validate_domain",
    ],
)
def test_error_mode_drops_invalid_rows_or_fails_job(spark, awkward_tables, name):
    job = jobs()[name]
    all_rows = job(spark, awkward_tables).collect()
    valid_rows = [row for row in all_rows if row.error is None]
    assert 0 < len(valid_rows) < len(all_rows)
    assert_same_rows(job(spark, awkward_tables, mode="drop").collect(), valid_rows)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        job(spark, awkward_tables, mode="fail").count()
    with pytest.raises(ValueError):
        job(spark, awkward_tables, mode="ignore")


def test_strict_conversion_fails_on_negative_fee(spark, awkward_tables, tmp_path):
    with pytest.raises(Exception, match="negative"):
        courses.fee_conversion(
            spark, awkward_tables, strict=True, output_dir=str(tmp_path)
        )
    assert not (tmp_path / "amounts").exists()


def test_temperatures_are_summed_in_kelvin(spark, awkward_tables):
    mixed, all_invalid, all_valid = sorted(
        machines.kelvin_totals(spark, awkward_tables).collect()
    )
    assert mixed[:4] == (1, 3, 2, pytest.approx(556.3))
    assert mixed.shown == f"{mixed.total_kelvin} K"
    assert all_invalid == (2, 0, 7, None, None)
    assert all_valid == (4, 3, 0, 90.0, "90.0 K")


def test_kelvin_totals_match_sum_of_daily_totals(spark, sample_tables):
    totals_sql = f"""
        SELECT machine_id, sum(accepted)::BIGINT AS accepted, sum(rejected)::BIGINT AS rejected,
               sum(total_kelvin) AS total_kelvin
        FROM ({load_reference_sql()["stream_kelvin_daily"]})
        GROUP BY ALL
    """
    result = machines.kelvin_totals(spark, sample_tables).drop("shown")
    assert_matches_sql(result, sample_tables, totals_sql)
