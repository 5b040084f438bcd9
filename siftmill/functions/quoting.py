"""Helpers for rendering identifiers, literals and structs in Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import datetime


def identifier(name: str) -> str:
    """Quote ``name`` as an identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def identifiers(names: Iterable[str]) -> str:
    """Return comma-separated quoted identifiers."""
    return ", ".join(map(identifier, names))


def literal(text: str) -> str:
    """Quote ``text`` as a string literal, also escaping Spark's ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def timestamp(value: datetime) -> str:
    """Format ``value`` as a ``TIMESTAMP_NTZ`` literal, unaffected by the session time zone."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def records(rows: Iterable[Mapping[str, object]]) -> str:
    """Build an array of structs for ``inline`` from mappings of field name to SQL expression."""
    structs = (
        ", ".join(f"{literal(name)}, {expr}" for name, expr in row.items())
        for row in rows
    )
    return "array(" + ", ".join(f"named_struct({fields})" for fields in structs) + ")"
