"""Check that every job with an equivalent SQL query returns the same rows as that query.

A single small job leaves most cores idle, so each class runs the comparisons for all its selected
tests concurrently, and each test only waits for its own result.
"""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tallyhouse import catalog
from tallyhouse.errors import SingularFitError
from tests.support import assert_matches_sql, get_physical_plan, treated_as_large

JOBS_WITH_SQL = {
    name: job for name, job in catalog.jobs().items() if catalog.get_equivalent_sql(job)
}
JOBS_REQUIRING_FIT = {"roas_city_residuals"}

pytestmark = pytest.mark.parametrize("name", JOBS_WITH_SQL)


def submit_selected_comparisons(request, spark, data_dir: str) -> dict[str, Future]:
    def compare(name: str) -> DataFrame:
        result_df = JOBS_WITH_SQL[name](spark, data_dir)
        assert_matches_sql(
            result_df, catalog.get_equivalent_sql(JOBS_WITH_SQL[name]), data_dir
        )
        return result_df

    tests = [test for test in request.session.items if test.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in job_names}


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, data_dir):
        return submit_selected_comparisons(request, spark, data_dir)

    def test_matches_sql(self, comparisons, name):
        comparisons[name].result()


class TestSkewedAndDirtyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, awkward_dir):
        with treated_as_large(spark):
            return submit_selected_comparisons(request, spark, awkward_dir)

    def test_matches_sql_and_plan_avoids_expensive_operators(self, comparisons, name):
        plan = get_physical_plan(comparisons[name].result())
        assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, empty_dir):
        return submit_selected_comparisons(request, spark, empty_dir)

    def test_matches_sql_or_raises_singular_fit(self, comparisons, name):
        if name in JOBS_REQUIRING_FIT:
            assert isinstance(comparisons[name].exception(), SingularFitError)
        else:
            comparisons[name].result()
