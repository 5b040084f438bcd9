"""Schema and foreign key definitions for raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from siftmill.functions.quoting import identifier

# Ingestion metadata columns that the loader prepends to a raw table's source columns.
ARRIVAL_ORDER_COLUMN = "fila"
ARRIVAL_DATE_COLUMN = "lote"


class SchemaError(ValueError):
    """Raised when a table is missing columns required by its schema."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema and constraints for a table that is ingested as strings and then cast.

    Attributes:
        name: Table name used in paths and in the data dictionary.
        types: Declared SQL type of each source column, in order. The first is the primary key.
        critical: Columns that must not be null, in validation order.
        allowed_values: Accepted values per column, in validation order.
        date_order: ``(earlier, later)`` date column pairs. Rows with reversed dates are rejected.
        raw_only: Source columns excluded from the typed table.
        synonyms: Mapping from column aliases used in extracts to the declared column names.
    """

    name: str
    types: Mapping[str, str]
    critical: Sequence[str] = ()
    allowed_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    date_order: Sequence[tuple[str, str]] = ()
    raw_only: Sequence[str] = ()
    synonyms: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def typed_columns(self) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in self.types.items()
            if name not in self.raw_only
        }

    @property
    def number_columns(self) -> list[str]:
        numeric_types = ("int", "bigint", "double", "decimal")
        return [
            name
            for name, dtype in self.types.items()
            if dtype.startswith(numeric_types)
        ]

    @property
    def date_columns(self) -> list[str]:
        return [
            name for name, dtype in self.types.items() if dtype in ("date", "timestamp")
        ]

    @property
    def dating_column(self) -> str | None:
        """The column used to compute a row's age for retention: the first date column, if any."""
        return next(iter(self.date_columns), None)

    @property
    def text_schema(self) -> str:
        """DDL schema of the raw table: the ingestion columns, then source columns as strings."""
        source_ddl = ", ".join(f"{identifier(name)} string" for name in self.types)
        return (
            f"{ARRIVAL_ORDER_COLUMN} bigint, {ARRIVAL_DATE_COLUMN} date, {source_ddl}"
        )


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to the primary key of ``parent``; nullable if optional."""

    child: TableSpec
    column: str
    parent: TableSpec
    optional: bool = False


def find_columns_by_keyword(
    columns: Iterable[str], keywords: Sequence[str], unless: Sequence[str] = ()
) -> list[str]:
    """Return columns whose lowercased name contains any of ``keywords`` and none of ``unless``."""

    def contains_any(name: str, substrings: Sequence[str]) -> bool:
        return any(substring in name.lower() for substring in substrings)

    return [
        name
        for name in columns
        if contains_any(name, keywords) and not contains_any(name, unless)
    ]


def require_columns(
    table_name: str, actual: Iterable[str], expected: Iterable[str]
) -> None:
    """Raise :class:`SchemaError` if any expected column is missing."""
    missing = sorted(set(expected) - set(actual))
    if missing:
        raise SchemaError(
            f"{table_name} lacks the declared columns {', '.join(missing)}"
        )
