"""Every job with an exact result matches an independent SQL query in column names, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from rowsteward import settings
from rowsteward.jobs.catalogue import JOBS
from rowsteward.sources.schemas import SCHEMAS
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, write_input_tables, get_physical_plan

JOBS_WITH_INPUT_TABLES = [name for name in JOBS if name != "stored_table"]

# Cartesian joins and Python UDFs. Only the job that is a cross join by definition is exempt.
SLOW_PLAN_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture(scope="module")
def outcomes() -> dict:
    return {}


@pytest.fixture
def run(spark, request, outcomes):
    """Return a getter for a job's rows and plan. A test's first case runs the jobs for all its cases concurrently."""

    def run_job(name: str, input_dir: str) -> tuple[pa.Table, str]:
        result_df = JOBS[name](spark, input_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    def get_result(name: str, input_dir: str) -> tuple[pa.Table, str]:
        test = request.function
        if test not in outcomes:
            job_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test
            ]
            with ThreadPoolExecutor(4) as pool:
                outcomes[test] = {
                    job_name: pool.submit(run_job, job_name, input_dir)
                    for job_name in job_names
                }
        return outcomes[test][name].result()

    return get_result


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(run, small_dir, name):
    rows, plan = run(name, small_dir)
    assert_matches_sql(rows, STATEMENTS[name], small_dir)
    assert name == "bus_model_pairs" or not any(
        operator in plan for operator in SLOW_PLAN_OPERATORS
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables(run, odd_dir, name):
    rows, _ = run(name, odd_dir)
    assert_matches_sql(rows, STATEMENTS[name], odd_dir)
    assert rows.num_rows > 0


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_large_table_code_paths(run, odd_dir, as_if_huge, name):
    rows, _ = run(name, odd_dir)
    assert_matches_sql(rows, STATEMENTS[name], odd_dir)


@pytest.mark.parametrize(
    "name", ["dump_load", "feed_conflicts", "mart_reconcile", "subscribe_with_copy"]
)
def test_matches_sql_on_large_table_code_paths_with_broadcast_joins(
    run, odd_dir, tune, as_if_huge, name
):
    tune(settings.BROADCAST_BYTES.key, 1 << 20)
    rows, _ = run(name, odd_dir)
    assert_matches_sql(rows, STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", JOBS_WITH_INPUT_TABLES)
def test_handles_empty_tables(run, empty_dir, name):
    rows, _ = run(name, empty_dir)
    if name in STATEMENTS:
        assert_matches_sql(rows, STATEMENTS[name], empty_dir)
    elif name == "distinct_estimates":
        assert set(rows["row_count"].to_pylist()) == {0}
    else:
        assert (rows.num_rows > 0) == (name == "sql")
