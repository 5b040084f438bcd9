"""Export the business results and the data quality report as CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from siftmill.analytics import business
from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import union_all
from siftmill.plans.warehouse import Warehouse
from siftmill.quality import ledger
from siftmill.schema import TableSpec
from siftmill.session import (
    checkpoint,
    map_concurrently,
    once_each,
    run_concurrently,
    stage,
)
from siftmill.shop import CUSTOMERS, EVENTS, ORDER_LINES, ORDERS, PRODUCTS, TABLES
from siftmill.sources.csv_files import read_csv, write_csv
from siftmill.sources.files import validate_path_segment

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Export:
    """An export definition: the result name, its query and the query's typed input tables."""

    name: str
    query: Callable[..., DataFrame]
    inputs: Sequence[TableSpec]


# These names are the file names that business users receive.
BUSINESS_RESULTS = (
    Export("q1_top_10_clientes_valor", business.top_customers, [CUSTOMERS, ORDERS]),
    Export("q2_ventas_por_pais", business.sales_by_country, [ORDERS]),
    Export("q3_productos_mas_vendidos", business.top_products, [PRODUCTS, ORDER_LINES]),
    Export("q4_conversion_eventos", business.event_type_counts, [EVENTS]),
    Export("q5_stock_critico", business.low_stock, [PRODUCTS]),
    Export("q6_pedidos_por_metodo_pago", business.sales_by_payment_method, [ORDERS]),
    Export("q7_ticket_promedio_por_canal", business.avg_ticket_by_channel, [ORDERS]),
    Export(
        "q8_tasa_activacion_clientes", business.activation_rate, [CUSTOMERS, ORDERS]
    ),
    Export(
        "q9_descuento_promedio_por_categoria",
        partial(business.avg_discount_by_category, cheap_lines=True),
        [PRODUCTS, ORDERS, ORDER_LINES],
    ),
    Export(
        "q10_duracion_sesiones_dispositivo", business.avg_duration_by_device, [EVENTS]
    ),
)

# The only order columns that the business queries read.
_REPORTED_ORDER_COLUMNS = (
    "pedido_id",
    "cliente_id",
    "canal",
    "metodo_pago",
    "pais_envio",
    "descuento_pct",
    "total_neto",
)


class ExportResultCache:
    """Caches results across the exports of a job that only modifies ``mutable_tables``.

    A result that depends on none of those tables is computed once and checkpointed, preserving
    row order. Every export then writes it from the checkpoint.
    """

    def __init__(self, mutable_tables: Iterable[TableSpec]):
        self._changing = set(mutable_tables)
        self._computed: dict[str, DataFrame] = {}

    def shared(self, export: Export) -> Export:
        """Return the export, with its query cached if all of its input tables are static."""

        def cached_query(*tables: DataFrame) -> DataFrame:
            if export.name not in self._computed:
                self._computed[export.name] = checkpoint(export.query(*tables))
            return self._computed[export.name]

        return (
            replace(export, query=cached_query)
            if self._changing.isdisjoint(export.inputs)
            else export
        )


class ExportError(RuntimeError):
    """Raised when one or more exports fail. ``failures`` maps export names to their exceptions."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(f"could not export {', '.join(sorted(failures))}")
        self.failures = failures


def export_results(
    spark: SparkSession,
    tables: Mapping[TableSpec, DataFrame],
    folder: str,
    exports: Sequence[Export] = BUSINESS_RESULTS,
    staged: Mapping[TableSpec, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite ``folder/results/NAME.csv`` for each export, and return the stored results.

    A failing query does not block the others; :class:`ExportError` reports it once all have run.
    For each table in ``staged``, the listed columns are materialised once for all queries.
    """
    failures: dict[str, Exception] = {}

    @once_each
    def get_table(spec: TableSpec) -> DataFrame:
        if staged and spec in staged:
            return stage(tables[spec].select(*staged[spec]))
        return tables[spec]

    def run_export(export: Export) -> DataFrame | None:
        path = f"{folder}/results/{validate_path_segment(export.name)}.csv"
        try:
            result_df = export.query(*map(get_table, export.inputs))
            write_csv(result_df, path)
        except Exception as error:
            failures[export.name] = error
            return None
        return read_csv(spark, path, result_df.schema)

    results = map_concurrently(spark, run_export, exports)
    if failures:
        raise ExportError(failures) from next(iter(failures.values()))
    return {export.name: df for export, df in zip(exports, results, strict=True)}


def export_from_warehouse(
    warehouse: Warehouse, cache: ExportResultCache | None = None
) -> dict[str, DataFrame]:
    """Export the business results using only the typed tables, without modifying them.

    An export with a missing input table is logged and skipped. Six results read the orders, so
    changes that require a shuffle to merge on read are merged once and reused by all six.
    """
    tables = warehouse.typed_tables(TABLES)
    runnable_exports = []
    if not tables:
        raise FileNotFoundError(f"no typed table has been stored in {warehouse.folder}")
    for export in BUSINESS_RESULTS:
        if missing_tables := [
            spec.name for spec in export.inputs if spec not in tables
        ]:
            log.warning(
                "%s is not exported: it lacks %s",
                export.name,
                ", ".join(missing_tables),
            )
        else:
            runnable_exports.append(cache.shared(export) if cache else export)
    staged = (
        {ORDERS: _REPORTED_ORDER_COLUMNS}
        if warehouse.typed(ORDERS).has_many_changes()
        else {}
    )
    return export_results(
        warehouse.spark, tables, warehouse.folder, runnable_exports, staged
    )


def _last_measure_sql(rows: DataFrame) -> str:
    """Return SQL for a result's last numeric column, or NULL if it has none."""
    numeric_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    return identifier(numeric_columns[-1]) if numeric_columns else "NULL"


def summarize_exported_records(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return each record's first column (if a string), last measure and file-order ``place``."""

    def summarize_records(name: str, rows: DataFrame) -> DataFrame:
        first_column, dtype = rows.dtypes[0]
        return rows.selectExpr(
            f"{literal(name)} AS result_name",
            "struct(_metadata.file_name, monotonically_increasing_id()) AS place",
            f"string({identifier(first_column) if dtype == 'string' else 'NULL'}) AS label",
            f"double({_last_measure_sql(rows)}) AS measure",
        )

    return union_all(summarize_records(name, df) for name, df in results.items())


def compute_control_totals(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return each result's header, row count and sum of its last measure, for reconciliation."""

    def compute_totals(name: str, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            f"{literal(name)} AS result_name",
            f"{literal(','.join(rows.columns))} AS header_line",
            "count(*) AS data_rows",
            f"double(sum({_last_measure_sql(rows)})) AS measure_total",
        )

    return union_all(compute_totals(name, df) for name, df in results.items())


def write_quality_report(
    lines: DataFrame, run_name: str, folder: str, order: str = "fila"
) -> None:
    """Write a run's scorecard and per-rule impact from the ledger entries in ``lines``."""
    run_ledger_df = lines.filter(col("ejecucion") == run_name)
    report_folder = f"{folder}/reports/ejecucion={quote(run_name, safe='')}"
    run_concurrently(
        lines.sparkSession,
        lambda: write_csv(
            ledger.build_scorecard(run_ledger_df, order).orderBy("tabla"),
            f"{report_folder}/scorecard.csv",
        ),
        lambda: write_csv(
            ledger.compute_cumulative_impact(run_ledger_df, order).orderBy(
                "tabla", order
            ),
            f"{report_folder}/rule_impact.csv",
        ),
    )
