"""Predefined profiles and checks for a folder of raw extracts. Rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siftmill.functions.quoting import literal
from siftmill.operators.keys import find_key_conflicts, key_health
from siftmill.profiling import checks, columns, diagnosis, shifts, sketches, suggestions
from siftmill.schema import TableSpec
from siftmill.shop import AS_OF, EVENTS, ORDER_LINES, ORDERS, TABLES
from siftmill.snapshot import Snapshot

# Foreign keys where a very frequent value suggests a shared account, a default value or a bot.
REFERENCE_COLUMNS = {
    ORDERS: ("cliente_id",),
    ORDER_LINES: ("producto_id",),
    EVENTS: ("cliente_id", "session_id", "producto_id"),
}

_TABLES_WITH_NUMERIC_COLUMNS = [spec for spec in TABLES if spec.number_columns]


def _run_checks(
    snapshot: Snapshot,
    build_checks: Callable[[TableSpec], Sequence[checks.ProfilingCheck]],
    report_fn: Callable[[DataFrame, Sequence[checks.ProfilingCheck]], DataFrame],
) -> DataFrame:
    """Report findings for every table that has at least one applicable check."""
    specs = [spec for spec in TABLES if build_checks(spec)]
    return snapshot.per_table(
        lambda spec: report_fn(snapshot.raw(spec), build_checks(spec)), specs
    )


def raw_data_diagnosis(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count findings per check, table and column, including zero counts."""
    return diagnosis.diagnose(Snapshot(spark, data_dir, now))


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uniqueness and completeness of each table's primary key."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.per_table(
        lambda spec: key_health(snapshot.raw(spec), spec.key).selectExpr(
            f"{literal(spec.key)} AS key_column", "* EXCEPT (repeated_keys)"
        )
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates from conflicting records."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.per_table(
        lambda spec: find_key_conflicts(snapshot.raw(spec), spec.key, spec.columns[1:])
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's inferred type, null count and rate, and exact distinct count."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.per_table(
        lambda spec: columns.profile_columns(snapshot.raw(spec), spec.columns)
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric column."""
    raw = Snapshot(spark, data_dir).raw_tables(*_TABLES_WITH_NUMERIC_COLUMNS)
    return columns.profile_numeric_columns(
        {
            spec.name: columns.parse_numeric_columns(raw[spec], spec.number_columns)
            for spec in _TABLES_WITH_NUMERIC_COLUMNS
        }
    )


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's non-null count and approximate distinct count."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.per_table(
        lambda spec: sketches.approx_distinct(snapshot.raw(spec), spec.columns)
    )


def approx_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of each numeric column."""
    snapshot = Snapshot(spark, data_dir)

    def estimate_percentiles(spec: TableSpec) -> DataFrame:
        return sketches.approx_percentiles(
            columns.parse_numeric_columns(snapshot.raw(spec), spec.number_columns)
        )

    return snapshot.per_table(estimate_percentiles, _TABLES_WITH_NUMERIC_COLUMNS)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, sessions and products that make up at least 1% of a table's references."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.per_table(
        lambda spec: sketches.find_heavy_hitters(
            snapshot.raw(spec), REFERENCE_COLUMNS[spec]
        ),
        list(REFERENCE_COLUMNS),
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows per foreign key, along with the total across all foreign keys.

    There are only a few foreign keys, so their results are collected into a single row.
    """
    report = diagnosis.build_foreign_key_report(Snapshot(spark, data_dir))
    summary = report.selectExpr(
        "collect_list(struct(*)) AS links", "sum(orphan_rows) AS total"
    )
    return summary.selectExpr("inline(links)", "total AS total_orphans")


def check_numeric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List negative values, discounts above 100% and zero stock values."""
    return _run_checks(
        Snapshot(spark, data_dir), checks.numeric_anomalies, checks.list_findings
    )


def check_chronology(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """List future dates, deliveries before their order date and consents before registration."""
    snapshot = Snapshot(spark, data_dir)
    return _run_checks(
        snapshot,
        lambda spec: checks.build_chronology_checks(spec, now),
        checks.list_findings,
    )


def check_money_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders and lines with inconsistent totals, and products priced at or below cost."""
    snapshot = Snapshot(spark, data_dir)
    return _run_checks(snapshot, checks.money_incoherence, checks.list_findings).drop(
        "check_name"
    )


def check_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative values in each numeric column."""
    return _run_checks(
        Snapshot(spark, data_dir), checks.negative_values, checks.count_findings
    )


def check_discount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discounts above 100% in each discount column."""
    return _run_checks(
        Snapshot(spark, data_dir), checks.excessive_discounts, checks.count_findings
    )


def check_zero_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product rows with zero stock, excluding nulls."""
    return _run_checks(
        Snapshot(spark, data_dir), checks.zero_stock, checks.count_findings
    )


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries before their order date and consents before registration."""
    return _run_checks(
        Snapshot(spark, data_dir), checks.dates_out_of_order, checks.count_findings
    )


def check_future_dates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count timestamps after ``now`` in each date column."""
    snapshot = Snapshot(spark, data_dir)
    return _run_checks(
        snapshot,
        lambda spec: checks.build_future_date_checks(spec, now),
        checks.count_findings,
    )


def check_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders whose net total differs from the discounted gross total."""
    return _run_checks(
        Snapshot(spark, data_dir), checks.wrong_order_totals, checks.count_findings
    )


def check_line_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines whose subtotal differs from quantity times the discounted unit price."""
    return _run_checks(
        Snapshot(spark, data_dir), checks.wrong_line_subtotals, checks.count_findings
    )


def check_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products priced at or below cost."""
    return _run_checks(
        Snapshot(spark, data_dir), checks.no_margin, checks.count_findings
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate quality rules from the data alone and report how well each one holds."""
    raw = Snapshot(spark, data_dir).raw_tables(*TABLES)
    return suggestions.suggest_rules(
        {spec.name: raw[spec].select(spec.columns) for spec in TABLES}
    )


def column_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution shift for each numeric and categorical column."""
    snapshot = Snapshot(spark, data_dir)
    specs = [spec for spec in TABLES if spec.number_columns or spec.allowed_values]
    counts = snapshot.per_table(
        lambda spec: shifts.count_monthly_values(snapshot.raw(spec), spec), specs
    )
    return shifts.compute_distribution_shifts(counts)
