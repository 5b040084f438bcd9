"""Clean a single table and load it into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from siftmill.operators.bitmaps import RowBitmap
from siftmill.plans.warehouse import AUDIT_LOG, QUARANTINE_LOG, Run, Warehouse
from siftmill.quality import ledger
from siftmill.quality.chain import RuleChain
from siftmill.quality.screening import ValidationResult
from siftmill.schema import TableSpec
from siftmill.session import map_concurrently, run_concurrently, write_with_metrics
from siftmill.snapshot import Snapshot
from siftmill.sources.tables import load_typed_table


@dataclass(frozen=True)
class TableCleaner:
    """The cleaning steps for one table in one run. Each step is idempotent."""

    chain: RuleChain
    raw: DataFrame
    screened: ValidationResult
    warehouse: Warehouse
    run: Run

    @classmethod
    def start(
        cls, snapshot: Snapshot, spec: TableSpec, warehouse: Warehouse, run: Run
    ) -> TableCleaner:
        """Build the table's validation plan without writing to the warehouse."""
        return cls(
            snapshot.chain(spec),
            snapshot.raw(spec),
            snapshot.screened(spec),
            warehouse,
            run,
        )

    def write_quarantine(self) -> DataFrame:
        """Write the rejected rows with all source columns and the rejection reason."""
        spec = self.chain.spec
        rejected_df = self.screened.rejected_by_rule
        if self.warehouse.protect_quarantine:
            rejected_df = self.chain.protected(rejected_df)
        return self.warehouse.write_quarantine(spec, self.run, rejected_df)

    def write_clean(self, valid_df: DataFrame | None = None) -> DataFrame:
        """Overwrite the clean layer with the valid rows, which are already pseudonymised.

        Uses ``valid_df`` if provided; otherwise evaluates the rules to find the valid rows.
        """
        valid_df = self.screened.passing if valid_df is None else valid_df
        return self.warehouse.write_clean(self.chain.spec, valid_df)

    def _write_both_sides(self) -> tuple[DataFrame, DataFrame, int]:
        """Write the quarantine and clean layers, and return both with the clean row count.

        A large table is validated only once: its clean layer is derived by excluding quarantined
        rows. If the counts do not reconcile, a valid row shares its row number with a rejected
        row, so the clean layer is rewritten by evaluating the rules.
        """

        def write_and_count(valid_df: DataFrame) -> tuple[DataFrame, int]:
            return write_with_metrics(self.write_clean, valid_df, "count(*)")

        validation = self.screened
        if validation.row_count is None:
            quarantine_df, (clean_df, valid_count) = run_concurrently(
                self.warehouse.spark,
                self.write_quarantine,
                lambda: write_and_count(validation.passing),
            )
            return quarantine_df, clean_df, valid_count
        quarantine_df = self.write_quarantine()
        if rejected_bitmap := RowBitmap.of(quarantine_df, among=None):
            clean_df, valid_count = write_and_count(
                validation.repaired(rejected_bitmap.others(self.raw))
            )
            if valid_count + rejected_bitmap.members == validation.row_count:
                return quarantine_df, clean_df, valid_count
        return quarantine_df, *write_and_count(validation.passing)

    def load_typed(self, clean_df: DataFrame) -> None:
        """Overwrite the typed table from the stored clean layer."""
        spec = self.chain.spec
        typed_df = self.chain.typed(self.chain.with_amounts_read(clean_df))
        load_typed_table(self.warehouse.typed(spec), typed_df, spec.key)

    def write_ledger(self, outcomes_df: DataFrame) -> None:
        """Log per-step counts, from each row's ``regla`` (null if valid) or aggregated counts."""
        steps_df = ledger.build_ledger_steps(outcomes_df, self.screened.rules)
        self.warehouse.write_log(AUDIT_LOG, self.chain.spec, self.run, steps_df)

    def write_quarantine_log(self, quarantine_df: DataFrame) -> DataFrame:
        """Write a per-rule index of the stored quarantine, and return the stored index."""
        spec = self.chain.spec
        index_df = ledger.build_quarantine_index(
            quarantine_df, self.warehouse.evidence_folder(spec, self.run)
        )
        return self.warehouse.write_log(QUARANTINE_LOG, spec, self.run, index_df)

    def _write_logs(self, quarantine_df: DataFrame, valid_count: int) -> None:
        index_df = self.write_quarantine_log(quarantine_df)
        rejected_counts_df = index_df.select("regla_incumplida", "cantidad_rechazados")
        self.write_ledger(ledger.build_outcome_counts(rejected_counts_df, valid_count))

    def complete(self) -> None:
        """Run all cleaning steps.

        The quarantine and clean layers are written directly from the extract, without staging raw
        rows. Both use the same materialised duplicate keys, and the log counts come from the
        written rows, so all outputs are consistent.
        """
        quarantine_df, clean_df, valid_count = self._write_both_sides()
        run_concurrently(
            self.warehouse.spark,
            lambda: self.load_typed(clean_df),
            lambda: self._write_logs(quarantine_df, valid_count),
        )


def store_typed_tables(snapshot: Snapshot, specs: Sequence[TableSpec]) -> Warehouse:
    """Create a scratch warehouse with only the typed tables, for jobs that need no audit trail."""
    warehouse = Warehouse.in_scratch(snapshot.spark)
    map_concurrently(
        snapshot.spark,
        lambda spec: warehouse.typed(spec).replace(snapshot.clean(spec)),
        specs,
    )
    return warehouse
