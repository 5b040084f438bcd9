"""Build a run's audit ledger and quarantine index, and derive reports from ledgers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, lit

from siftmill.functions.quoting import literal
from siftmill.functions.ratios import percent
from siftmill.operators.frames import create_local_df, explode_rows
from siftmill.operators.ordering import SlicedWindow
from siftmill.quality.rules import Rule
from siftmill.sources.extracts import read_in_order

# The ledger of previous runs, delivered with the extracts. ``fila`` is its append order.
PAST_LEDGER = "log_auditoria"
PAST_LEDGER_TYPES = {
    "ejecucion": "string",
    "anotado": "timestamp",
    "tabla": "string",
    "regla": "string",
    "campo_evaluado": "string",
    "total_recibidos": "bigint",
    "pasan_a_calidad": "bigint",
}

# A table is healthy when more than this percentage of its rows pass validation.
HEALTHY_ABOVE_PCT = 90
HEALTHY, CRITICAL = "Óptimo", "Crítico"

_ROW_COUNT_COLUMN = "_tallied_rows"
_QUARANTINED_COUNT_SQL = "total_recibidos - pasan_a_calidad"
_ERROR_RATE_SQL = f"coalesce({percent(_QUARANTINED_COUNT_SQL, 'total_recibidos')}, 0)"


def read_past_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger of previous runs from a directory of extracts."""
    return read_in_order(spark, data_dir, PAST_LEDGER, PAST_LEDGER_TYPES)


def build_outcome_counts(reject_counts_df: DataFrame, valid_count: int) -> DataFrame:
    """Build pre-aggregated outcomes. Each ``reject_counts_df`` row is a rule label and a count."""
    valid_count_df = create_local_df(
        reject_counts_df.sparkSession,
        [(None, valid_count)],
        f"regla string, {_ROW_COUNT_COLUMN} long",
    )
    return valid_count_df.union(reject_counts_df)


def build_ledger_steps(outcomes_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build one ledger row per rule from each raw row's ``regla`` (the failed rule, or null).

    The quarantined count and error rate are cumulative; ``removed_in_step`` is per rule.
    ``outcomes_df`` may also be the pre-aggregated output of :func:`build_outcome_counts`.
    """

    def count_where(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    removed_counts = ", ".join(
        count_where(f"regla = {literal(rule.label)}") for rule in rules
    )
    row_count = (
        F.sum(_ROW_COUNT_COLUMN)
        if _ROW_COUNT_COLUMN in outcomes_df.columns
        else count("*")
    )
    totals_df = (
        outcomes_df.groupBy("regla")
        .agg(row_count.alias("count"))
        .selectExpr(
            f"{count_where('true')} AS total_recibidos",
            f"array({removed_counts}) AS removed",
        )
    )
    steps_df = explode_rows(
        totals_df,
        keep=["*"],
        each=(
            {
                "paso": step,
                "regla": literal(rule.label),
                "campo_evaluado": literal(", ".join(rule.columns) or "none"),
            }
            for step, rule in enumerate(rules, start=1)
        ),
    )
    cumulative_removed = (
        "aggregate(slice(removed, 1, paso), 0L, (total, step) -> total + step)"
    )
    step_counts_df = steps_df.selectExpr(
        "*", f"total_recibidos - {cumulative_removed} AS pasan_a_calidad"
    )
    return step_counts_df.selectExpr(
        "paso",
        "regla",
        "campo_evaluado",
        "total_recibidos",
        "pasan_a_calidad",
        f"{_QUARANTINED_COUNT_SQL} AS enviados_a_cuarentena",
        "element_at(removed, paso) AS removed_in_step",
        f"{_ERROR_RATE_SQL} AS tasa_error_pct",
    )


def build_quarantine_index(rejected_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Build one entry per rule with rejects, pointing to its partition in ``quarantine_dir``."""
    return (
        rejected_df.groupBy("regla")
        .agg(
            expr(
                "array_join(sort_array(collect_set(columna)), ',') AS campo_detectado"
            ),
            expr("count(*) AS cantidad_rechazados"),
        )
        .withColumn("ruta_evidencia", concat(lit(f"{quarantine_dir}/regla="), "regla"))
        .withColumnRenamed("regla", "regla_incumplida")
    )


def get_latest_run(ledger_df: DataFrame) -> str | None:
    """Return the maximum run name, even if that run is incomplete, or None for an empty ledger."""
    return ledger_df.agg(F.max("ejecucion")).first()[0]


def build_scorecard(ledger_df: DataFrame, order: str = "fila") -> DataFrame:
    """Summarize initial and final row counts, pass rate and health status per run and table."""
    status_expr = f"""CASE
        WHEN quality_pct > {HEALTHY_ABOVE_PCT} THEN {literal(HEALTHY)}
        WHEN quality_pct IS NOT NULL THEN {literal(CRITICAL)} END"""
    return (
        ledger_df.groupBy("ejecucion", "tabla")
        .agg(
            expr(f"min_by(total_recibidos, {order}) AS initial_rows"),
            expr(f"max_by(pasan_a_calidad, {order}) AS final_rows"),
            expr(f"max_by(regla, {order}) AS last_rule"),
        )
        .selectExpr(
            "* EXCEPT (last_rule)",
            "initial_rows - final_rows AS removed_rows",
            "last_rule",
            f"{percent('greatest(final_rows, 0)', 'initial_rows')} AS quality_pct",
        )
        .selectExpr("*", f"{status_expr} AS verdict")
    )


def compute_cumulative_impact(
    ledger_df: DataFrame, order: str = "fila", *extra_exprs: str
) -> DataFrame:
    """Return each ledger entry's cumulative reject count and rate, plus any SQL ``extra_exprs``."""
    return ledger_df.selectExpr(
        order,
        "ejecucion",
        "tabla",
        "regla",
        f"{_QUARANTINED_COUNT_SQL} AS enviados_a_cuarentena",
        f"{_ERROR_RATE_SQL} AS tasa_error_pct",
        *extra_exprs,
    )


def rule_impact(ledger_df: DataFrame, order: str = "fila") -> DataFrame:
    """Extend :func:`compute_cumulative_impact` with rows removed since the table's prior entry."""
    window = SlicedWindow.of(ledger_df, ["ejecucion", "tabla"], [order])
    return compute_cumulative_impact(
        window.with_previous("previous", ["pasan_a_calidad"]).rows,
        order,
        "coalesce(previous.pasan_a_calidad, total_recibidos) - pasan_a_calidad AS removed_in_step",
    )
