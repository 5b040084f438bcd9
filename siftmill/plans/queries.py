"""Convenience wrappers for the batch jobs. Each reads a folder of extracts, writes to a new scratch
folder, and returns the stored output. Call the underlying jobs to choose the output folder.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siftmill.operators.frames import stack_tables, union_all
from siftmill.operators.ordering import SlicedWindow
from siftmill.plans import erasure, exports, order_updates, trials
from siftmill.plans.cleaning import TableCleaner, store_typed_tables
from siftmill.plans.orphans import remove_orphans
from siftmill.plans.replay import COUNTRY_SPELLINGS, QuarantineReplay
from siftmill.plans.sales_facts import publish_sales_facts
from siftmill.plans.warehouse import AUDIT_LOG, QUARANTINE_LOG, Run, Warehouse
from siftmill.quality import ledger
from siftmill.schema import TableSpec
from siftmill.session import (
    Result,
    checkpoint,
    map_concurrently,
    scratch_folder,
    run_concurrently,
    stage,
)
from siftmill.shop import (
    AS_OF,
    CUSTOMERS,
    EVENTS,
    FOREIGN_KEYS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    TABLES,
)
from siftmill.snapshot import Snapshot
from siftmill.sources import deliveries
from siftmill.sources.tables import StoredTable

DAY_FIRST_LAYOUTS = ("dd/MM/yyyy", "dd/MM/yyyy HH:mm:ss")


def _clean_table(snapshot: Snapshot, spec: TableSpec) -> DataFrame:
    warehouse = Warehouse.in_scratch(snapshot.spark)
    TableCleaner.start(snapshot, spec, warehouse, Run.at(snapshot.now)).complete()
    return warehouse.typed(spec).read()


def clean_customers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Validate, pseudonymise and purge raw customers, and return the typed table."""
    return _clean_table(Snapshot(spark, data_dir, now), CUSTOMERS)


def clean_products(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Validate and purge the raw catalog, fill missing stock, and return the typed table."""
    return _clean_table(Snapshot(spark, data_dir, now), PRODUCTS)


def clean_orders(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Validate and purge raw orders, and return the typed table."""
    return _clean_table(Snapshot(spark, data_dir, now), ORDERS)


def clean_order_lines(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Validate raw order lines, which have no retention limit, and return the typed table."""
    return _clean_table(Snapshot(spark, data_dir, now), ORDER_LINES)


def clean_events(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Validate and purge raw web and app events, and return the typed table."""
    return _clean_table(Snapshot(spark, data_dir, now), EVENTS)


def _run_for_each_table(
    snapshot: Snapshot, warehouse: Warehouse, step: Callable[[TableCleaner], Result]
) -> dict[TableSpec, Result]:
    def run_step(spec: TableSpec) -> Result:
        return step(TableCleaner.start(snapshot, spec, warehouse, Run.at(snapshot.now)))

    return dict(
        zip(TABLES, map_concurrently(snapshot.spark, run_step, TABLES), strict=True)
    )


def sink_clean(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Write only the clean layer, and return the source row number and key of each row written."""
    snapshot = Snapshot(spark, data_dir, now)
    warehouse = Warehouse.in_scratch(spark)
    clean_tables = _run_for_each_table(snapshot, warehouse, TableCleaner.write_clean)
    return snapshot.per_table(
        lambda spec: clean_tables[spec].selectExpr("fila", f"{spec.key} AS row_key")
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write the quarantine, and list every rejected row with the failing rule and column."""
    snapshot = Snapshot(spark, data_dir, now)
    warehouse = Warehouse.in_scratch(spark)
    quarantine_tables = _run_for_each_table(
        snapshot, warehouse, TableCleaner.write_quarantine
    )
    return snapshot.per_table(
        lambda spec: quarantine_tables[spec].selectExpr(
            "fila", f"{spec.key} AS row_key", "regla", "columna", "motivo_error"
        )
    )


def quarantine_log(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write the quarantine and its index of rejected row counts and storage paths per rule."""
    snapshot = Snapshot(spark, data_dir, now)
    warehouse = Warehouse.in_scratch(spark)
    _run_for_each_table(
        snapshot,
        warehouse,
        lambda job: job.write_quarantine_log(job.write_quarantine()),
    )
    return warehouse.read_log(QUARANTINE_LOG).drop("ejecucion", "anotado")


def audit_ledger(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write the ledger of received, passed and quarantined row counts per table and step."""
    snapshot = Snapshot(spark, data_dir, now)
    warehouse = Warehouse.in_scratch(spark)
    _run_for_each_table(
        snapshot,
        warehouse,
        lambda job: job.write_ledger(job.screened.verdicts("regla")),
    )
    return warehouse.read_log(AUDIT_LOG).drop("ejecucion", "anotado")


def export_business_results(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Export the ten business results as CSV, and return control totals for the written files."""
    warehouse = store_typed_tables(Snapshot(spark, data_dir, now), TABLES)
    return exports.compute_control_totals(exports.export_from_warehouse(warehouse))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every run and table in the ledger, and write the latest run's report."""
    ledger_df = ledger.read_past_ledger(spark, data_dir)
    latest_run = ledger.get_latest_run(ledger_df)
    if latest_run is not None:
        exports.write_quality_report(
            ledger_df, latest_run, scratch_folder(spark, "report")
        )
    return ledger.build_scorecard(ledger_df).withColumn(
        "is_latest", col("ejecucion") == latest_run
    )


def upsert_order_updates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write the clean orders, upsert the incoming files, and return the merged table."""
    snapshot = Snapshot(spark, data_dir, now)
    warehouse = store_typed_tables(snapshot, [ORDERS])
    order_updates.merge_order_files(snapshot, warehouse)
    return order_updates.get_merge_outcomes(warehouse.typed(ORDERS))


def order_status_history(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write and return each order's status history, built from the extract and update files."""
    snapshot = Snapshot(spark, data_dir, now)
    table = StoredTable(spark, scratch_folder(spark, "status-history"))
    parsed = deliveries.parse_files(
        deliveries.read_order_files(spark, data_dir), ORDERS.columns
    )
    updates_df = order_updates.filter_valid_updates(
        checkpoint(parsed.records), snapshot.chain(ORDERS)
    )
    table.replace(
        order_updates.status_history(snapshot.clean(ORDERS, keep=["lote"]), updates_df)
    )
    return table.read()


def replay_quarantine(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Clean the orders, and return those recovered by a country fix or a corrected duplicate."""
    snapshot = Snapshot(spark, data_dir, now)
    warehouse = Warehouse.in_scratch(spark)
    run = Run.at(now)
    TableCleaner.start(snapshot, ORDERS, warehouse, run).complete()
    replay = QuarantineReplay(
        warehouse, run, snapshot.chain(ORDERS), {"pais_envio": COUNTRY_SPELLINGS}
    )
    replay.execute()
    return replay.releases.read()


def cascade_orphans(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Remove the clean rows whose parent was rejected, removed as an orphan or never received."""
    snapshot = Snapshot(spark, data_dir, now)
    clean_tables = dict(zip(TABLES, snapshot.clean_tables(*TABLES), strict=True))
    return remove_orphans(
        clean_tables,
        snapshot.raw_tables(*TABLES),
        FOREIGN_KEYS,
        scratch_folder(spark, "whole"),
    )


def erase_customers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write three layers, erase deactivated customers, and return the counts before and after."""
    snapshot = Snapshot(spark, data_dir, now)
    warehouse = Warehouse.in_scratch(spark)
    run = Run.at(now)
    specs = erasure.LINKED_TABLES
    map_concurrently(
        spark,
        lambda spec: TableCleaner.start(snapshot, spec, warehouse, run).complete(),
        specs,
    )
    layer_readers = {
        "typed": lambda spec: warehouse.typed(spec).read(),
        "clean": warehouse.read_clean,
        "quarantine": lambda spec: warehouse.read_quarantine(spec, run),
    }

    def count_by_layer(*count_exprs: str) -> DataFrame:
        return union_all(
            read(spec).selectExpr(
                f"'{layer}' AS layer", f"'{spec.name}' AS tabla", *count_exprs
            )
            for layer, read in layer_readers.items()
            for spec in specs
        )

    before_df = stage(count_by_layer("count(*) AS rows_before"))
    erasure.erase_customers(
        warehouse, erasure.find_deactivated_customers(snapshot.raw(CUSTOMERS))
    )
    after_df = count_by_layer(
        "count(*) AS rows_after",
        "count(cliente_id) AS linked_rows",
        "count(DISTINCT cliente_id) AS customers_left",
    )
    return before_df.join(after_df, ["layer", "tabla"])


def build_sales_facts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish and return the order lines, with each order's net total allocated exactly."""
    specs = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)
    return publish_sales_facts(
        store_typed_tables(Snapshot(spark, data_dir, now), specs)
    )


def recover_date_layouts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Retry unparseable dates with day-first formats, and return each value and row outcome."""
    snapshot = Snapshot(spark, data_dir, now)
    date_specs = [spec for spec in TABLES if spec.date_columns]
    return snapshot.per_table(
        lambda spec: trials.evaluate_date_formats(snapshot, spec, DAY_FIRST_LAYOUTS),
        date_specs,
    )
