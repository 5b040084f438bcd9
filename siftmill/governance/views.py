"""PII-free views, and a guard that restricts ad hoc SQL to those views."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from logging import LogRecord
from threading import get_ident

from pyspark.errors import AnalysisException, ParseException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import create_local_df, stack_tables, explode_rows
from siftmill.sources.dictionary import DataDictionary

_LISTING_SCHEMA = (
    "tabla string, columna string, tipo_dato string, descripcion string, is_key boolean"
)

# Plan leaf nodes that read no stored data: literal rows, ranges and CTE references.
_ALLOWED_LEAF_NODES = {
    "LocalRelation",
    "ResolvedInlineTable",
    "OneRowRelation",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}

# Plan nodes that run arbitrary code: Java methods by reflection, and shell scripts.
_CODE_EXECUTION_NODES = (
    "CallMethodViaReflection",
    "TryReflect",
    "ScriptTransformation",
)


def publish_views(
    tables: Mapping[str, DataFrame], dictionary: DataDictionary
) -> dict[str, DataFrame]:
    """Create a temporary view per table with the dictionary columns that no entry marks as PII.

    Columns missing from the dictionary are excluded because they have not been classified as safe.
    """
    views = {}
    for table, df in tables.items():
        allowed_columns = dictionary.entries(
            table
        ).keys() - dictionary.personal_columns(table)
        views[table] = df.select(
            *(identifier(name) for name in df.columns if name in allowed_columns)
        )
        views[table].createOrReplaceTempView(table)
    return views


def describe_views(
    views: Mapping[str, DataFrame], dictionary: DataDictionary
) -> DataFrame:
    """Return a schema listing for analysts, with the non-null count of each visible column."""
    spark = next(iter(views.values())).sparkSession
    schema_rows, counts_by_table = [], {}
    for table, view in views.items():
        entries = dictionary.entries(table)
        for name in view.columns:
            entry = entries[name]
            is_key = (entry.constraint_tipo or "").upper() == "PK"
            schema_rows.append(
                (table, name, entry.tipo_dato, entry.descripcion, is_key)
            )
        count_exprs = [
            {"columna": literal(name), "filled_cells": f"count({identifier(name)})"}
            for name in view.columns
        ]
        if count_exprs:
            counts_by_table[table] = explode_rows(view, keep=[], each=count_exprs)
    if not schema_rows:
        return create_local_df(spark, [], f"{_LISTING_SCHEMA}, filled_cells bigint")
    return create_local_df(spark, schema_rows, _LISTING_SCHEMA).join(
        stack_tables(counts_by_table), ["tabla", "columna"]
    )


class StatementRefused(PermissionError):
    """Raised when the guard rejects a statement. The message never includes its SQL or any data."""


class SqlGuard:
    """Runs queries on published views and refuses everything else.

    Spark itself does the vetting. A statement is first analysed, never run, in a session of its
    own in which each view is an empty table of the same columns. There a hidden column does not
    resolve, and anything that would read stored data cannot be one of the views.

    This keeps honest users and generated SQL away from personal data. It does not replace
    storage permissions for those who can run code of their own.
    """

    def __init__(self, spark: SparkSession, views: Mapping[str, DataFrame]):
        self._spark = spark
        self._views = dict(views)
        self._rehearsal = spark.newSession()
        self._rehearsal.conf.set("spark.sql.runSQLOnFiles", "false")
        for name, view in views.items():
            create_local_df(self._rehearsal, [], view.schema).createOrReplaceTempView(
                name
            )

    def run(self, sql: str) -> DataFrame:
        """Lazily run the SQL before the first semicolon, or raise :class:`StatementRefused`."""
        statement = sql.partition(";")[0]
        self._vet(statement)
        for name, view in self._views.items():
            view.createOrReplaceTempView(name)
        return self._spark.sql(statement)

    def _vet(self, statement: str) -> None:
        if "${" in statement:
            raise StatementRefused(
                "settings and environment variables may not be substituted"
            )
        try:
            with _suppress_error_logging():
                # Spark executes commands eagerly, so first check that this parses as a query.
                self._rehearsal._jsparkSession.sessionState().sqlParser().parseQuery(
                    statement
                )
                plan = self._rehearsal.sql(statement)._jdf.queryExecution().analyzed()
        except ParseException:
            raise StatementRefused("the statement is not a query") from None
        except AnalysisException as error:
            reason = f"the statement does not fit the published views ({error.getCondition()})"
            raise StatementRefused(reason) from None
        if not set(_leaf_node_names(plan)) <= _ALLOWED_LEAF_NODES:
            raise StatementRefused(
                "the statement reads data outside the published views"
            )
        plan_json = plan.toJSON()
        if any(node_name in plan_json for node_name in _CODE_EXECUTION_NODES):
            raise StatementRefused("the statement runs code of its own")


@contextmanager
def _suppress_error_logging() -> Iterator[None]:
    """Suppress PySpark's failed-statement logs on this thread, as SQL literals may contain PII."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    thread_id = get_ident()

    def is_from_other_thread(record: LogRecord) -> bool:
        return record.thread != thread_id

    logger.addFilter(is_from_other_thread)
    try:
        yield
    finally:
        logger.removeFilter(is_from_other_thread)


def _leaf_node_names(plan) -> Iterator[str]:
    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    for query in [plan, *to_list(plan.subqueriesAll())]:
        for leaf in to_list(query.collectLeaves()):
            yield leaf.nodeName()
