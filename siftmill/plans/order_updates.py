"""Upsert order updates from incoming files and build the order status history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from siftmill.operators.frames import normalize_text_columns
from siftmill.operators.ordering import SlicedWindow
from siftmill.plans.warehouse import Run, Warehouse
from siftmill.quality.chain import RuleChain
from siftmill.shop import ORDERS
from siftmill.snapshot import Snapshot
from siftmill.sources import deliveries
from siftmill.sources.tables import overwrite_parquet
from siftmill.sources.typed_tables import VERSION_COLUMNS, TypedTable


def filter_valid_updates(records_df: DataFrame, chain: RuleChain) -> DataFrame:
    """Validate each record independently, and return the valid ones, typed and versioned."""
    return chain.typed(chain.screen_each(records_df).passing, keep=VERSION_COLUMNS)


def ingest_updates(
    files_df: DataFrame, chain: RuleChain, audit_folder: str
) -> DataFrame:
    """Return the files' valid updates, and write ``records``, ``refused`` and ``quarantine``."""
    records_df = deliveries.ingest(files_df, chain.spec.columns, audit_folder).records
    overwrite_parquet(
        chain.screen_each(records_df).rejected, f"{audit_folder}/quarantine"
    )
    return filter_valid_updates(records_df, chain)


def merge_order_files(snapshot: Snapshot, warehouse: Warehouse) -> None:
    """Upsert the incoming files into the typed order table, keeping the latest valid version."""
    files_df = deliveries.read_order_files(snapshot.spark, snapshot.folder)
    audit_folder = (
        f"{warehouse.folder}/merged/{ORDERS.name}/{Run.at(snapshot.now).name}"
    )
    warehouse.typed(ORDERS).merge(
        ingest_updates(files_df, snapshot.chain(ORDERS), audit_folder)
    )


def get_merge_outcomes(table: TypedTable) -> DataFrame:
    """Return each row with its source file and merge outcome: kept, updated or inserted."""
    loaded_keys_df = table.read_loaded().select(
        table.key, lit(True).alias("was_loaded")
    )
    outcome_sql = """CASE
        WHEN archivo_id IS NULL THEN 'kept'
        WHEN was_loaded THEN 'updated'
        ELSE 'inserted' END AS outcome"""
    joined_df = table.read_versioned().join(loaded_keys_df, table.key, "left")
    return joined_df.selectExpr(
        "* EXCEPT (recibido, record_no, was_loaded)", outcome_sql
    )


def status_history(orders_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build each order's status history as contiguous validity periods (SCD Type 2).

    ``orders_df`` holds clean orders, treated as observed at midnight on their ``lote`` date and
    before any update with the same timestamp. Each order's observations are processed in slices to
    avoid skew, so a frequently re-sent order does not end up in a single task.
    """
    initial_status_df = orders_df.selectExpr(
        "pedido_id", "estado", "CAST(lote AS timestamp_ntz) AS recibido"
    )
    observations_df = updates_df.select(
        "pedido_id", "estado", *VERSION_COLUMNS
    ).unionByName(initial_status_df, allowMissingColumns=True)
    status_change_sql = "following.estado <> estado"
    return (
        SlicedWindow.of(
            normalize_text_columns(observations_df, "estado"),
            ["pedido_id"],
            VERSION_COLUMNS,
        )
        .with_next("following", ["estado", "recibido"])
        .with_total_before("periods_ended", f"IF({status_change_sql}, 1, 0)")
        .rows.groupBy(
            "pedido_id", expr("int(periods_ended + 1) AS version_no"), "estado"
        )
        .agg(
            expr("min(recibido) AS valid_from"),
            expr(
                f"max(following.recibido) FILTER (WHERE {status_change_sql}) AS valid_to"
            ),
            expr("count(*) AS observations"),
        )
    )
