"""Clean a table incrementally, one batch at a time, without rereading earlier raw rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from siftmill.functions.quoting import identifier
from siftmill.plans.key_history import KeyHistory
from siftmill.quality.chain import RuleChain
from siftmill.quality.ledger import build_ledger_steps, build_outcome_counts
from siftmill.quality.screening import ValidationResult
from siftmill.schema import ARRIVAL_ORDER_COLUMN
from siftmill.session import run_concurrently, write_with_metrics
from siftmill.sources.batches import BATCH_COLUMN, BatchStore
from siftmill.sources.typed_tables import TypedTable


def validate_batch(
    store: BatchStore, chain: RuleChain, raw_df: DataFrame
) -> ValidationResult:
    """Validate the store's next batch, treating keys from any committed load as duplicates.

    A key counts as seen whether or not the row kept by deduplication passed validation.

    Duplicate detection takes several passes over the keys, and Spark does not prune columns when
    reading a micro-batch. Keys and row numbers are therefore selected once and persisted on the
    executors' disks until the duplicates are found.
    """
    key = chain.spec.key
    keys_df = raw_df.select(identifier(key), ARRIVAL_ORDER_COLUMN).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        return chain.screen(
            raw_df, seen=KeyHistory(store, key).admit(keys_df), keys=keys_df
        )
    finally:
        keys_df.unpersist()


@dataclass(frozen=True)
class IncrementalTable:
    """A typed table with its quarantine and ledger. Each load adds a partition to all three.

    ``protect_quarantine`` pseudonymises the rejected rows too.
    """

    store: BatchStore
    chain: RuleChain
    protect_quarantine: bool = False

    def load(self, load_no: int, raw_df: DataFrame) -> None:
        """Write and commit a batch, unless ``load_no`` is already committed."""
        if load_no not in self.store.committed():
            self.write(load_no, raw_df)
            self.store.commit(load_no)

    def write(self, load_no: int, raw_df: DataFrame) -> None:
        """Write a batch's partitions, which readers cannot see until the load is committed."""
        validation = validate_batch(self.store, self.chain, raw_df)
        valid_df, rejected_df = (
            self.chain.typed(validation.passing, keep=["fila"]),
            validation.rejected,
        )
        if self.protect_quarantine:
            rejected_df = self.chain.protected(rejected_df)
        write_typed = partial(self.store.write, "typed", load_no)
        (_, valid_count), quarantine_df = run_concurrently(
            raw_df.sparkSession,
            lambda: write_with_metrics(write_typed, valid_df, "count(*)"),
            lambda: self.store.write("quarantine", load_no, rejected_df),
        )
        outcomes_df = build_outcome_counts(
            quarantine_df.selectExpr("regla", "1L"), valid_count
        )
        self.store.write(
            "ledger", load_no, build_ledger_steps(outcomes_df, validation.rules)
        )

    def publish(self, load_no: int, table: TypedTable) -> None:
        """Insert a load's rows into the reporting table, skipping keys that already exist."""
        batch_df = self.read().filter(f"{BATCH_COLUMN} = {load_no:d}")
        table.insert_new(batch_df.select(*self.chain.spec.typed_columns))

    def read(self) -> DataFrame:
        """Return the typed rows, each with its source ``fila`` and ``load_no``."""
        return self.store.read("typed")

    def quarantine(self) -> DataFrame:
        """Return the rejected rows from all loads, with their rejection reasons."""
        return self.store.read("quarantine")

    def ledger(self) -> DataFrame:
        """Return the received, passed and rejected row counts per load and step."""
        return self.store.read("ledger")
