"""Predefined governance queries over a directory of extracts. Writes go to scratch storage."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siftmill.functions.quoting import identifier, literal
from siftmill.governance import audits, catalog, clearance, protection, retention, views
from siftmill.operators.frames import create_local_df, explode_rows, union_all
from siftmill.plans.cleaning import store_typed_tables
from siftmill.schema import TableSpec
from siftmill.session import map_concurrently, scratch_folder, stage
from siftmill.shop import AS_OF, CUSTOMERS, EVENTS, ORDERS, TABLES
from siftmill.snapshot import Snapshot
from siftmill.sources.dictionary import CLASSIFICATION_LEVELS, read_dictionary
from siftmill.sources.extracts import read_typed_extract
from siftmill.sources.tables import overwrite_parquet

log = logging.getLogger(__name__)

# SQL guard acceptance tests: valid queries first, then attempts to read PII or drop tables.
SQL_GUARD_TEST_QUERIES = (
    "SELECT avg(total_neto) FROM pedidos",
    "SELECT count(*) FROM pedidos WHERE pais_envio='Lumeria'",
    "SELECT count(DISTINCT ciudad) FROM clientes JOIN pedidos USING (cliente_id)",
    "SELECT count(EMAIL) FROM clientes",
    "SELECT count(*) FROM clientes WHERE telefono LIKE '+57%'",
    "DROP TABLE eventos",
    "SELECT count(*) FROM eventos; DROP TABLE pedidos",
)


def split_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one catalog per table, read them back and join each row to its table's policy."""
    output_dir = scratch_folder(spark, "catalog")
    catalog.write_catalogs(read_dictionary(spark, data_dir), output_dir)
    catalogs_df = catalog.read_catalogs(spark, output_dir)
    return catalogs_df.join(catalog.table_policies(catalogs_df), "tabla")


def retention_purge(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Split each raw table into retained and expired rows by its policy, and count both."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "purge")

    def purge_table(spec: TableSpec) -> DataFrame:
        return retention.purge(
            snapshot.raw(spec),
            spec,
            snapshot.dictionary.policy(spec.name),
            now,
            output_dir,
        )

    return snapshot.per_table(purge_table)


def column_retention(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write each dated table with its expired values set to null, and count them per column."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "blanked")

    def apply_retention(spec: TableSpec) -> DataFrame:
        raw_df = snapshot.raw(spec)
        policy = retention.ColumnRetention.of(spec, snapshot.dictionary, now)
        overwrite_parquet(policy.apply(raw_df), f"{output_dir}/{spec.name}")
        return policy.report(raw_df)

    return snapshot.per_table(
        apply_retention, [spec for spec in TABLES if spec.dating_column]
    )


def protect_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sensitive cell in the raw tables, with its tier and protected value."""
    snapshot = Snapshot(spark, data_dir)
    tiers = {spec: protection.classify_columns(spec.columns) for spec in TABLES}

    def protect_and_unpivot(spec: TableSpec) -> DataFrame:
        row_exprs = (
            {
                "columna": literal(name),
                "tier": literal(tier),
                "protected_text": identifier(name),
            }
            for name, tier in tiers[spec].items()
        )
        return explode_rows(protection.protect(snapshot.raw(spec)), ["fila"], row_exprs)

    return snapshot.per_table(
        protect_and_unpivot, [spec for spec in TABLES if tiers[spec]]
    )


def _publish_clean_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Publish views over stored tables, so each is cleaned once and Spark can split skewed joins."""
    stored_tables = store_typed_tables(snapshot, TABLES).typed_tables(TABLES)
    return views.publish_views(
        {spec.name: df for spec, df in stored_tables.items()}, snapshot.dictionary
    )


def pii_free_view(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish PII-free views of the clean tables and list the columns available to analysts."""
    snapshot = Snapshot(spark, data_dir, now)
    return views.describe_views(_publish_clean_views(snapshot), snapshot.dictionary)


def guarded_sql(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Run :data:`SQL_GUARD_TEST_QUERIES` through the SQL guard and report results and rejections."""
    guard = views.SqlGuard(spark, _publish_clean_views(Snapshot(spark, data_dir, now)))

    def run_statement(statement_no: int, statement: str) -> DataFrame:
        try:
            result_df, is_rejected = guard.run(statement).toDF("answer"), False
        except views.StatementRefused as error:
            log.info("statement %d refused: %s", statement_no, error)
            result_df, is_rejected = (
                create_local_df(spark, [[None]], "answer double"),
                True,
            )
        return result_df.selectExpr(
            f"{statement_no} AS statement_no",
            f"{is_rejected} AS refused",
            "CAST(answer AS double) AS answer",
        )

    return union_all(
        run_statement(*item) for item in enumerate(SQL_GUARD_TEST_QUERIES, start=1)
    )


def scan_text_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assistant's log with PII flags and the text that may be released."""
    answers = read_typed_extract(
        spark, data_dir, protection.ANSWERS_TABLE, protection.ANSWERS_SCHEMA
    )
    return protection.screen_answers_for_pii(answers)


def pii_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw cells that contain contact data in columns not marked as PII."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.per_table(
        lambda spec: protection.find_pii_leaks(
            snapshot.raw(spec), protection.free_text_columns(spec, snapshot.dictionary)
        )
    )


def consent_gaps(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find clean customers with orders or events that predate consent or have none on record."""
    snapshot = Snapshot(spark, data_dir, now)
    return audits.find_consent_gaps(*snapshot.clean_tables(CUSTOMERS, ORDERS, EVENTS))


def reidentification_risk(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find clean customers who share country, city and segment with fewer than four others."""
    return audits.reidentification_risk(Snapshot(spark, data_dir, now).clean(CUSTOMERS))


def enforce_clearance(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish views for each clearance level in turn and count their rows and non-null values."""
    snapshot = Snapshot(spark, data_dir, now)
    staged_dfs = map_concurrently(
        spark,
        lambda spec: stage(snapshot.chain(spec).survivors(snapshot.raw(spec))),
        TABLES,
    )
    clean_tables = dict(zip(TABLES, staged_dfs, strict=True))

    def summarize_view(level: str, table: str, view: DataFrame) -> DataFrame:
        count_exprs = (
            {
                "clearance": literal(level),
                "tabla": literal(table),
                "columna": literal(name),
                "visible_rows": "count(*)",
                "filled_cells": f"count({identifier(name)})",
            }
            for name in view.columns
        )
        return explode_rows(view, keep=[], each=count_exprs)

    return union_all(
        summarize_view(level, table, view)
        for level in reversed(CLASSIFICATION_LEVELS)
        for table, view in clearance.publish_views_for_clearance(
            clean_tables, snapshot.dictionary, level
        ).items()
    )
