"""Recover quarantined rows by fixing known misspellings and accepting corrected duplicates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from siftmill.functions import cells
from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import derive_columns
from siftmill.operators.keys import deduplicate_by_key
from siftmill.plans.warehouse import Run, Warehouse
from siftmill.quality.chain import RuleChain
from siftmill.sources.tables import StoredTable

# Maps normalized, unaccented country names to their correct spelling.
COUNTRY_SPELLINGS = {"mexico": "México", "peru": "Perú"}


@dataclass(frozen=True)
class QuarantineReplay:
    """Reprocesses the quarantined rows of one table in one run.

    The quarantine is an audit record and is never rewritten. Recovered rows are written to a
    releases table before insertion into the typed table, so an interrupted replay is safe to retry.

    Attributes:
        spellings: Per-column mapping of normalized misspellings to their replacements.
    """

    warehouse: Warehouse
    run: Run
    chain: RuleChain
    spellings: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @property
    def releases(self) -> StoredTable:
        """The table of typed recovered rows, with ``fila``, ``repaired`` and ``later_copy``."""
        folder = (
            f"{self.warehouse.folder}/released/{self.chain.spec.name}/{self.run.name}"
        )
        return StoredTable(self.warehouse.spark, folder)

    def execute(self) -> None:
        """For each key missing from the typed table, insert the first row valid after repair."""
        spec = self.chain.spec
        table = self.warehouse.typed(spec)
        recovered_df = table.lacking(self._recoverable())
        if self.releases.exists():
            released_df = self.releases.read()
            recovered_df = released_df.unionByName(
                recovered_df.join(released_df, spec.key, "left_anti")
            )
        self.releases.replace(recovered_df)
        table.insert_new(self.releases.read().select(*spec.typed_columns))

    def still_quarantined(self) -> DataFrame:
        """Return the run's quarantined rows that have not been released by a replay."""
        quarantine_df = self.warehouse.read_quarantine(self.chain.spec, self.run)
        if not self.releases.exists():
            return quarantine_df
        return quarantine_df.join(self.releases.read(), "fila", "left_anti")

    def _recoverable(self) -> DataFrame:
        key = self.chain.spec.key
        quarantine_df = self.warehouse.read_quarantine(self.chain.spec, self.run)
        corrections = {
            name: _correct_spelling_sql(name, mapping)
            for name, mapping in self.spellings.items()
        }
        repair_exprs = {
            name: f"coalesce({expr}, {identifier(name)})"
            for name, expr in corrections.items()
        }
        is_repaired_sql = " OR ".join(
            ["false", *(f"{expr} IS NOT NULL" for expr in corrections.values())]
        )
        repaired_df = derive_columns(
            quarantine_df, {**repair_exprs, "repaired": is_repaired_sql}
        )
        valid_df = self.chain.screen_each(repaired_df).passing
        deduplicated_df = deduplicate_by_key(
            self.chain.typed(valid_df, keep=["fila", "repaired"]), key
        )
        earliest_df = quarantine_df.groupBy(key).min("fila").toDF(key, "_earliest")
        return deduplicated_df.join(earliest_df, key).selectExpr(
            "* EXCEPT (_earliest)", "fila > _earliest AS later_copy"
        )


def _correct_spelling_sql(column: str, spellings: Mapping[str, str]) -> str:
    """Return SQL that yields the column's corrected spelling, or null if no correction applies."""
    branches = (
        f"WHEN {literal(typo)} THEN {literal(correction)}"
        for typo, correction in spellings.items()
    )
    return f"CASE {cells.normalize_text(column)} {' '.join(branches)} END"
