"""Test each job's physical plans with broadcast joins disabled, and each job on empty input."""

import pyarrow.parquet as pq
import pytest

from cellframe.operators import skew
from cellframe.plans import catalog, polygons, selection, students
from cellframe.sources.tables import SCHEMAS, table_path
from tests.awkward import build_arrow_table
from tests.support import (
    assert_matches_sql,
    assert_scalable,
    get_executed_plan,
    prefetch_test_results,
)

JOBS = catalog.jobs()
SQL = catalog.load_reference_sql()

JOBS_WITH_NUMPY_KERNELS = {
    "cluster_masks",
    "column_correlation",
    "dominant_direction",
    "gram_matrix",
    "least_squares_fit",
    "low_rank_approximation",
    "mask_classifier",
    "matrix_product",
    "nearest_row",
    "random_projection",
    "repeated_transition",
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(build_arrow_table(name, []), table_path(data_dir, name))
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_tables):
    def run_job(name):
        return JOBS[name](spark, empty_tables).collect()

    return prefetch_test_results(request, test_job_accepts_empty_tables, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_job_accepts_empty_tables(empty_runs, name):
    assert empty_runs[name].result() == []


@pytest.fixture(scope="module")
def shuffled_runs(request, spark, awkward_tables, checked_plans):
    def check_job(name):
        result_df = JOBS[name](spark, awkward_tables)
        assert_scalable(result_df)
        assert (
            "InArrow" not in get_executed_plan(result_df)
            or name in JOBS_WITH_NUMPY_KERNELS
        )
        if name in SQL:
            assert_matches_sql(result_df, awkward_tables, SQL[name])

    spark.conf.set(skew.BROADCAST_SETTING, "-1")
    futures = prefetch_test_results(
        request, test_job_scales_and_stays_right_without_broadcasts, check_job
    )
    spark.conf.unset(skew.BROADCAST_SETTING)
    return futures


@pytest.mark.parametrize("name", JOBS)
def test_job_scales_and_stays_right_without_broadcasts(shuffled_runs, name):
    shuffled_runs[name].result()


def test_plan_check_detects_cross_join_before_checkpoint(spark, checked_plans):
    with pytest.raises(AssertionError):
        spark.range(3).crossJoin(spark.range(3)).checkpoint()


def test_predicate_pushdown_and_column_pruning(spark, awkward_tables):
    assert "GreaterThan(v,3.0)" in get_executed_plan(
        selection.mask_select(spark, awkward_tables)
    )
    assert "LessThan(i0,2)" in get_executed_plan(
        selection.slice_axis(spark, awkward_tables)
    )
    assert "EqualTo(t,0)" in get_executed_plan(
        polygons.subscript(spark, awkward_tables)
    )
    assert "vertices" not in get_executed_plan(
        polygons.arange_time_grid(spark, awkward_tables)
    )
    assert "hours" not in get_executed_plan(
        students.tally_sessions(spark, awkward_tables)
    )
