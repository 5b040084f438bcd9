"""The manually maintained data dictionary, with privacy and retention metadata per column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from siftmill.functions import cells
from siftmill.functions.quoting import literal, literals
from siftmill.schema import ARRIVAL_ORDER_COLUMN, TableSpec
from siftmill.sources.extracts import read_in_order

DICTIONARY = "diccionario_datos"
DICTIONARY_TYPES = {
    "tabla": "string",
    "columna": "string",
    "tipo_dato": "string",
    "descripcion": "string",
    "es_pii": "string",
    "data_owner": "string",
    "retencion_dias": "int",
    "clasificacion": "string",
    "constraint_tipo": "string",
}

# The uppercased es_pii value that flags a column as PII.
PII_FLAG_VALUE = "SÍ"

# Ordered from least to most sensitive. A missing or unknown label counts as the most sensitive.
CLASSIFICATION_LEVELS = ("público", "interno", "confidencial", "restringido")


@dataclass(frozen=True)
class GovernancePolicy:
    """A table's retention period (None means unlimited) and data classification."""

    retention_days: int | None = None
    classification: str | None = None


def read_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data dictionary from an extract folder, with its row order in ``fila``."""
    return read_in_order(spark, folder, DICTIONARY, DICTIONARY_TYPES)


def classification_level_sql(label_column: str) -> str:
    """Build SQL for the 1-based position of a label in :data:`CLASSIFICATION_LEVELS`."""
    return f"coalesce(nullif({cells.position_in_list(label_column, CLASSIFICATION_LEVELS)}, 0), {len(CLASSIFICATION_LEVELS)})"


class DataDictionary:
    """Governance metadata lookup. Names must match exactly; the first entry takes precedence."""

    def __init__(self, entries: Iterable[Row] = ()):
        self._by_table: dict[str, list[Row]] = {}
        for entry in sorted(entries, key=lambda entry: entry[ARRIVAL_ORDER_COLUMN]):
            self._by_table.setdefault(entry.tabla, []).append(entry)

    @classmethod
    def load(cls, table: DataFrame, specs: Sequence[TableSpec]) -> DataDictionary:
        """Aggregate a dictionary of any size to one row per column in ``specs``.

        Each table's remaining entries form one extra row, since they may include its first entry.
        """
        declared_sql = literals(
            sorted({name for spec in specs for name in spec.columns})
        )
        summary_sql = f"""struct(
            min_by(struct(*), {ARRIVAL_ORDER_COLUMN}) AS first,
            bool_or(upper(es_pii) = {literal(PII_FLAG_VALUE)}) AS is_personal,
            max({classification_level_sql("clasificacion")}) AS highest_level,
            min_by({classification_level_sql("clasificacion")}, {ARRIVAL_ORDER_COLUMN}) AS level) AS summary"""
        # Manual entries for a few tables fit in one partition, so coalesce to avoid a shuffle.
        entries_df = table.filter(
            f"tabla IN ({literals(spec.name for spec in specs)})"
        ).coalesce(1)
        by_column = entries_df.groupBy(
            "tabla", expr(f"IF(columna IN ({declared_sql}), columna, NULL)")
        )
        summary_df = by_column.agg(expr(summary_sql))
        return cls(
            summary_df.selectExpr(
                "summary.first.*", "summary.* EXCEPT (first)"
            ).collect()
        )

    def policy(self, table: str) -> GovernancePolicy:
        """Return the policy from the table's first entry, ignoring later entries."""
        if table not in self._by_table:
            return GovernancePolicy()
        first_entry = self._by_table[table][0]
        return GovernancePolicy(
            first_entry.retencion_dias,
            first_entry.clasificacion and first_entry.clasificacion.strip(),
        )

    def entries(self, table: str) -> dict[str, Row]:
        """Return the first entry for each listed column."""
        return {entry.columna: entry for entry in self._by_table.get(table, ())}

    def personal_columns(self, table: str) -> set[str]:
        """Return the columns flagged as PII by any of their entries."""
        return {
            name for name, entry in self.entries(table).items() if entry.is_personal
        }

    def level(self, table: str, column: str) -> int:
        """Return the highest level across the column's entries and the table's first entry.

        See :func:`classification_level_sql` for how levels are numbered.
        """
        entry = self.entries(table).get(column)
        return (
            max(entry.highest_level, self._by_table[table][0].level)
            if entry
            else len(CLASSIFICATION_LEVELS)
        )
