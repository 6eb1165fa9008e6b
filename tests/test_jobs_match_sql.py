import pytest

from cellframe.plans.catalog import load_reference_sql, jobs
from tests.support import assert_matches_sql, prefetch_test_results

JOBS, SQL = jobs(), load_reference_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    def compare_with_reference_sql(name):
        assert_matches_sql(JOBS[name](spark, tables), tables, SQL[name])

    return prefetch_test_results(
        request, test_job_returns_what_its_sql_states, compare_with_reference_sql
    )


@pytest.mark.parametrize("name", SQL)
def test_job_returns_what_its_sql_states(comparisons, name):
    comparisons[name].result()
