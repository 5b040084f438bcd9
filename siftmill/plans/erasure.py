"""Permanently erase customers from an output folder without changing revenue."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from siftmill.operators.joins import lookup, split_by_bloom_filter, will_be_broadcast
from siftmill.plans import exports
from siftmill.plans.warehouse import Warehouse
from siftmill.session import map_concurrently, scratch_folder, stage
from siftmill.shop import CUSTOMERS, EVENTS, ORDERS
from siftmill.sources import files
from siftmill.sources.tables import overwrite_parquet

LINKED_TABLES = (CUSTOMERS, ORDERS, EVENTS)

# Warehouse layers that store rows in one subfolder per table.
_LAYERS = ("typed", "clean", "quarantine", "released", "incremental", "merged")


def find_deactivated_customers(raw_customers_df: DataFrame) -> DataFrame:
    """Return the customer IDs whose earliest row, valid or not, marks the account as inactive."""
    initially_inactive = expr("min_by(lower(activo) = 'false', fila) AS inactive")
    accounts_df = raw_customers_df.groupBy(CUSTOMERS.key).agg(initially_inactive)
    return accounts_df.filter("inactive").select(CUSTOMERS.key).dropna()


def erase_customers(warehouse: Warehouse, customers_df: DataFrame) -> None:
    """Delete accounts and events, and unlink orders, for each ``cliente_id`` in ``customers_df``.

    Covers every stored version and every run. Outputs with no matching ID are left untouched,
    so the operation is idempotent and an interrupted erasure can be completed by rerunning it.
    Any existing business results are re-exported because they identify customers.
    """
    ids_df = (
        customers_df.select(CUSTOMERS.key)
        .dropna()
        .distinct()
        .withColumn("_listed", lit(True))
    )
    spark = warehouse.spark
    job = _ErasureJob(warehouse, stage(ids_df))
    job.complete_stopped_rewrites()
    roots = (f"{layer}/{spec.name}" for layer in _LAYERS for spec in LINKED_TABLES)
    map_concurrently(
        spark, job.scrub, [path for root in roots for path in job.outputs(root)]
    )
    for spec in LINKED_TABLES:
        warehouse.refresh_csv_copy(spec)
    if files.exists(spark, f"{warehouse.folder}/results"):
        exports.export_from_warehouse(warehouse)


@dataclass(frozen=True)
class _ErasureJob:
    """Rewrites outputs in place. Paths are relative to the output folder.

    New contents are first staged in a scratch folder and recorded in a write-ahead journal, so an
    interrupted rewrite loses no rows.
    """

    warehouse: Warehouse
    ids: DataFrame

    def outputs(self, path: str) -> Iterator[str]:
        """Yield the paths of the Parquet datasets at or below ``path``."""
        names = [name for name in self._list(path) if not name.startswith(("_", "."))]
        if any(name.startswith(("part-", "regla=")) for name in names):
            yield path
        else:
            for name in names:
                yield from self.outputs(f"{path}/{name}")

    def scrub(self, path: str) -> None:
        spark, key = self.warehouse.spark, CUSTOMERS.key
        df = spark.read.parquet(self._full(path))
        if key not in df.columns:
            return
        candidates_df = df
        unaffected_df = df.filter("false")
        if not will_be_broadcast(self.ids):
            candidates_df, unaffected_df = split_by_bloom_filter(df, self.ids, [key])
        flagged_df = lookup(candidates_df, self.ids, [key], "left", stored=True)
        if flagged_df.filter("_listed").isEmpty():
            return
        if path.split("/")[1] == ORDERS.name:
            retained_df = flagged_df.withColumn(key, expr(f"IF(_listed, NULL, {key})"))
        else:
            retained_df = flagged_df.filter("_listed IS NULL")
        staging_path = scratch_folder(spark, "erasure")
        journal_path = self._journal(path)
        retained_df.select(df.columns).unionByName(unaffected_df).write.parquet(
            staging_path
        )
        files.create_file(
            spark,
            self._full(f"{journal_path}/{self._entries(journal_path)}"),
            staging_path,
        )
        self._complete(path)

    def complete_stopped_rewrites(self) -> None:
        for name in self._list("logs/erasure"):
            self._complete(unquote(name))

    def _complete(self, path: str) -> None:
        """Apply any pending rewrite. Journal entries alternate: staging path, commit marker."""
        spark = self.warehouse.spark
        journal_path = self._journal(path)
        entry_count = self._entries(journal_path)
        if entry_count % 2:
            staging_path = files.read_file(
                spark, self._full(f"{journal_path}/{entry_count - 1}")
            )
            partition_columns = ["regla"] if path.startswith("quarantine/") else []
            overwrite_parquet(
                spark.read.parquet(staging_path), self._full(path), partition_columns
            )
            files.create_file(spark, self._full(f"{journal_path}/{entry_count}"))

    def _entries(self, journal_path: str) -> int:
        return sum(name.isdigit() for name in self._list(journal_path))

    @staticmethod
    def _journal(path: str) -> str:
        return f"logs/erasure/{quote(path, safe='')}"

    def _list(self, path: str) -> list[str]:
        return files.list_folder(
            self.warehouse.spark, self._full(path), missing_ok=True
        )

    def _full(self, path: str) -> str:
        return f"{self.warehouse.folder}/{path}"
