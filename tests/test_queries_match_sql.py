"""Compare every query that has reference SQL against DuckDB, on both sample and edge-case tables."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from hopline.queries import discover_queries
from tests import odd_tables
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

QUERIES = discover_queries()
# These queries stop iterating once their ranks converge to within this tolerance of the fixed point.
TOLERANCES = {"pagerank_converged": 1e-6, "route_network_analysis": 1e-6}


def find_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


REFERENCE_SQL = {
    name: find_reference_sql(name) for name in QUERIES if find_reference_sql(name)
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return f"{data_root}/sf0.01"
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.ROWS_BY_TABLE
    )


@pytest.fixture(scope="module")
def answers(request, spark, data_dir):
    """Map each selected query to a (columns, rows) future. Run concurrently, as one query leaves most cores idle."""

    def run_query(name: str) -> tuple[list[str], list[tuple]]:
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, collect_sorted_rows(result_df)

    selected_queries = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(name, data_dir, answers):
    columns, rows = answers[name].result()
    expected_columns, expected_rows = run_sql(REFERENCE_SQL[name], data_dir)
    assert columns == expected_columns
    assert_rows_equal(rows, expected_rows, TOLERANCES.get(name, 1e-9))
