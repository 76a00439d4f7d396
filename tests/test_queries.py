"""Check the catalog queries against their DuckDB reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from closebell.queries.catalog import all_queries, get_reference_sql
from closebell.sources.tables import TableCatalog
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case. Cases run concurrently because one small query leaves most cores idle."""

    def run_query(name: str, tables: TableCatalog) -> pa.Table:
        return QUERIES[name](tables.spark, tables.folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(name, tables, results, request):
    expected = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(tables).folder
    )
    assert expected.num_rows or tables == "empty"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_estimates_are_finite_on_edge_case_input(name, tables, results):
    result = results[name, tables].result()
    assert bool(result.num_rows) == (tables == "awkward")
    for column in result.columns:
        if pa.types.is_floating(column.type):
            assert np.isfinite(column.drop_null().to_numpy()).all()
