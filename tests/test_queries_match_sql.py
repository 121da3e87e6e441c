"""Every query with reference SQL returns the same result as that SQL does in DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tablewright.queries.listing import all_queries, get_reference_sql
from tests.support import run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder) -> Iterator[dict[str, Future]]:
    """Futures for the selected queries, run concurrently because scheduling overhead dominates on small inputs."""
    tests = [item for item in request.session.items if item.module is request.module]
    selected = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folder, name):
    columns, expected = run_sql(folder, get_reference_sql(QUERIES[name]))
    actual = results[name].result()
    assert actual.column_names == columns
    assert Counter(tuple(row.values()) for row in actual.to_pylist()) == Counter(
        expected
    )
