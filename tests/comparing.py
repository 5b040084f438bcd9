"""Helpers to run the reference SQL statements in DuckDB and compare Spark results with them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from siftmill.governance.protection import ANSWERS_TABLE
from siftmill.plain_sql import SqlCatalog
from siftmill.quality.ledger import PAST_LEDGER
from siftmill.shop import TABLES
from siftmill.sources.deliveries import ORDER_FILES
from siftmill.sources.dictionary import DICTIONARY

EXTRACTS = [
    *(spec.name for spec in TABLES),
    DICTIONARY,
    ORDER_FILES,
    PAST_LEDGER,
    ANSWERS_TABLE,
]

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


class CollectedResult:
    """A DataFrame's dtypes and rows, collected once for reuse."""

    def __init__(self, df: DataFrame):
        self.dtypes, self._rows = df.dtypes, df.collect()

    def collect(self) -> list:
        return self._rows


class SqlChecker:
    """In-memory DuckDB database over a folder of extracts. Each statement is materialized once."""

    def __init__(self, folder: str, catalog: SqlCatalog | None = None):
        self.folder = folder
        self._sql = catalog or SqlCatalog()
        self._computed: set[str] = set()
        self._db = duckdb.connect()
        for name in EXTRACTS:
            self._db.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")

    def rows(self, query: str, *dependencies: str) -> list[tuple]:
        """Materialize the statements named in ``dependencies``, then run ``query``."""
        for dependency in dependencies:
            for name in (*self._sql.dependencies(dependency), dependency):
                if name not in self._computed:
                    self._db.execute(f"CREATE TABLE {name} AS {self._sql.body(name)}")
                    self._computed.add(name)
        return self._db.execute(query).fetchall()

    def assert_matches(self, result: DataFrame | CollectedResult, name: str) -> None:
        """Assert that ``result`` has the column names, types and rows of statement ``name``."""
        duckdb_schema = [
            (row[0], row[1].lower()) for row in self.rows(f"DESCRIBE {name}", name)
        ]
        expected_dtypes = [
            (column, _SPARK_TYPE_NAMES.get(dtype, dtype))
            for column, dtype in duckdb_schema
        ]
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result.collect(), self.rows(f"FROM {name}"))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            non_floats = [repr(value) for value in row if not isinstance(value, float)]
            return non_floats, [value for value in row if isinstance(value, float)]

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row), f"found {row}, expected {expected_row}"
        assert all(
            map(values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
