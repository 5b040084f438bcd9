"""Test the batch job end to end: its outputs, and that it is safe to rerun or resume."""

import csv
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from siftmill.plans.cleaning import TableCleaner
from siftmill.plans.incremental import IncrementalTable
from siftmill.plans.warehouse import AUDIT_LOG, Run, Warehouse
from siftmill.session import scratch_folder
from siftmill.shop import AS_OF, CUSTOMERS, ORDERS, PRODUCTS, TABLES
from siftmill.snapshot import Snapshot
from siftmill.sources.batches import BatchStore
from tests import odd_shop
from tests.building import get_file_mtimes, raw_rows
from tests.comparing import assert_same_rows

RUN = Run.at(AS_OF)
CLEAN_STATEMENTS = dict(
    zip(
        TABLES,
        ["customers", "products", "orders", "order_lines", "events"],
        strict=True,
    )
)


def assert_typed_tables_match_sql(warehouse, checker):
    for spec, name in CLEAN_STATEMENTS.items():
        checker.assert_matches(warehouse.typed(spec).read(), f"clean_{name}")


def read_part_files(folder: Path) -> list[dict]:
    records = []
    for part_path in sorted(folder.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_rerun_overwrites_only_its_own_quarantine_and_audit_rows(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/output")
    later_run = Run.at(datetime(2025, 2, 1))
    attempts = [(RUN, "canal"), (later_run, "canal"), (later_run, "cliente_id")]
    for attempt_no, (run, null_column) in enumerate(attempts):
        extracts = {"pedidos": raw_rows(ORDERS, [{null_column: None}])}
        input_dir = odd_shop.write(tmp_path / str(attempt_no), extracts)
        TableCleaner.start(
            Snapshot(spark, input_dir), ORDERS, warehouse, run
        ).complete()
    quarantine_df = spark.read.parquet(f"{warehouse.folder}/quarantine/pedidos")
    failed_rules_df = quarantine_df.select("ejecucion", "regla")
    assert_same_rows(
        failed_rules_df.collect(), [(RUN.name, "R6"), (later_run.name, "R2")]
    )
    assert warehouse.read_log(AUDIT_LOG).count() == 22


def test_pii_protection_leaves_no_plaintext_email_in_output_or_scratch(
    cluster_like, tmp_path
):
    spark = cluster_like
    email = "hidden.person@mail.test"
    overrides = [{"email": email}, {"email": email, "cliente_id": "CLI-1"}]
    customers = raw_rows(CUSTOMERS, overrides)
    scratch_dir = Path(urlparse(scratch_folder(spark, "any")).path).parents[1]
    mtimes_before = get_file_mtimes(scratch_dir)
    input_dir = odd_shop.write(tmp_path / "input", {"clientes": customers})
    snapshot = Snapshot(spark, input_dir, salt="made-up salt")
    warehouse = Warehouse(
        spark, f"{tmp_path}/output", protect_quarantine=True, csv_copies=True
    )
    TableCleaner.start(snapshot, CUSTOMERS, warehouse, RUN).complete()
    (csv_row,) = read_part_files(tmp_path / "output/clean/clientes.csv")
    rejected_row = warehouse.read_quarantine(CUSTOMERS, RUN).first()
    assert csv_row["email"] == rejected_row.email and "@" not in rejected_row.email
    assert csv_row["telefono"] == rejected_row.telefono == "+57******0101"
    assert csv_row["fecha_registro"] == "2024-06-01"

    table = IncrementalTable(
        BatchStore(spark, f"{tmp_path}/output/l"), snapshot.chain(CUSTOMERS), True
    )
    table.load(1, snapshot.raw(CUSTOMERS))
    for path in (
        get_file_mtimes(tmp_path / "output") | get_file_mtimes(scratch_dir)
    ).keys() - mtimes_before.keys():
        is_parquet = path.suffix == ".parquet"
        content = (
            pq.ParquetFile(path).read().to_pylist() if is_parquet else path.read_bytes()
        )
        assert email not in str(content), path
