"""Compare every query that has a SQL equivalent against DuckDB, on generated and edge-case tables."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.duckdb_sql import get_query_sql
from tallyhouse.queries import all_queries
from tests.awkward_tables import build_edge_case_tables, write_tables
from tests.comparison import assert_matches_sql, open_tables

QUERIES = {name: query for name, query in all_queries().items() if get_query_sql(query)}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Submit the selected comparisons with one thread per query module, since small jobs leave most cores idle."""
    dataset_dirs = {
        "generated": data_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), build_edge_case_tables()
        ),
    }

    def run_comparison(name: str, data: str) -> int:
        query = QUERIES[name]
        dataset_dir = dataset_dirs[data]
        return assert_matches_sql(
            query(spark, dataset_dir), open_tables(dataset_dir), get_query_sql(query)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    thread_pools = defaultdict(lambda: ThreadPoolExecutor(max_workers=1))
    yield {
        (case["name"], case["data"]): thread_pools[
            QUERIES[case["name"]].__module__
        ].submit(run_comparison, **case)
        for case in selected_cases
    }
    for pool in thread_pools.values():
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["generated", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, data):
    row_count = comparisons[name, data].result()
    assert row_count > 0
