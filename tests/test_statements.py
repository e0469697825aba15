"""Check every query against its DuckDB reference SQL, on edge-case data and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfspark.plans import (
    cards_sql,
    history_sql,
    monitoring_sql,
    pricing_sql,
    reports_sql,
)
from shelfspark.plans.registry import discover_queries
from tests.comparing import assert_matches_sql, collect_records

QUERIES = discover_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (cards_sql, history_sql, monitoring_sql, pricing_sql, reports_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
} | dict.fromkeys(("append_history", "union_history"), history_sql.GROWN_HISTORY)


def _assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    else:
        assert collect_records(result_df) == []


@pytest.fixture(scope="module")
def checks(request, spark, rough_dir, empty_dir):
    """Run all selected cases concurrently, since jobs this small spend most of their time waiting."""
    data_dirs = {"rough": rough_dir, "empty": empty_dir}
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, dataset): pool.submit(
            _assert_query_matches_sql, spark, name, data_dirs[dataset]
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name, tables",
    [(name, "rough") for name in STATEMENTS] + [(name, "empty") for name in QUERIES],
)
def test_query_matches_reference_result(checks, name, tables):
    checks[name, tables].result()
