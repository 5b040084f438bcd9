"""Predefined ingestion queries over an extract folder. Output is written to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import explode_rows
from siftmill.schema import TableSpec
from siftmill.session import scratch_folder
from siftmill.shop import ORDERS
from siftmill.snapshot import Snapshot
from siftmill.sources import deliveries, tables
from siftmill.sources.conform import count_cast_losses


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered order files into one raw table, recording rejected files separately."""
    files_df = deliveries.read_order_files(spark, data_dir)
    ingested = deliveries.ingest(
        files_df, ORDERS.columns, scratch_folder(spark, "ingest")
    )
    return ingested.records.drop("recibido")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and unexpected columns in each delivered order file."""
    return deliveries.detect_header_drift(
        deliveries.read_order_files(spark, data_dir), ORDERS.columns
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that casting would silently lose in each typed column of the raw tables."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.per_table(
        lambda spec: count_cast_losses(snapshot.raw(spec), spec.typed_columns)
    )


def load_inferred_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each extract with an inferred schema, and profile the stored columns."""
    snapshot = Snapshot(spark, data_dir)
    folder = scratch_folder(spark, "inferred")

    def load_and_profile(spec: TableSpec) -> DataFrame:
        table = tables.StoredTable(spark, f"{folder}/{spec.name}")
        tables.load_inferred_table(table, snapshot.raw(spec), spec.columns)
        stored_df = table.read()
        profile_exprs = (
            {
                "columna": literal(name),
                "inferred_type": literal(dtype),
                "stored_rows": "count(*)",
                "filled_cells": f"count({identifier(name)})",
            }
            for name, dtype in stored_df.dtypes
        )
        return explode_rows(stored_df, keep=[], each=profile_exprs)

    return snapshot.per_table(load_and_profile)
