"""Tests that every built-in query expressible in SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from siftmill.plain_sql import SqlCatalog
from siftmill.registry import discover_queries
from tests.comparing import CollectedResult

QUERIES = discover_queries()

# Queries with a free-text column: (reference SQL for the other columns, column to exclude).
PARTIAL_SQL_REFERENCES = {
    "quarantine_rejects": ("quarantined_rows", "motivo_error"),
    "quarantine_log": ("quarantine_counts", "ruta_evidencia"),
    "audit_ledger": ("ledger_counts", "campo_evaluado"),
}
SQL_REFERENCES = {
    **{name: (name,) for name in QUERIES if name in SqlCatalog().names},
    **PARTIAL_SQL_REFERENCES,
}


@pytest.fixture(
    scope="module",
    params=[("sample", "spark"), ("odd", "cluster_like"), ("empty", "spark")],
    ids=lambda pair: pair[0],
)
def results(request):
    """Run the selected queries in a thread pool; yield the dataset's checker and their futures."""
    checker, session = map(request.getfixturevalue, request.param)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["results"] == request.param
    ]

    def run_query(name: str) -> CollectedResult:
        _, *free_text_columns = SQL_REFERENCES[name]
        return CollectedResult(
            QUERIES[name](session, checker.folder).drop(*free_text_columns)
        )

    pool = ThreadPoolExecutor(5)
    yield checker, {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_query_matches_reference_sql(results, name):
    checker, futures = results
    checker.assert_matches(futures[name].result(), SQL_REFERENCES[name][0])
