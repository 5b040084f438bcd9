"""Giving text tables their types, whether declared or inferred from the values."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from siftmill.functions import cells
from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import derive, unfurl
from siftmill.schema import SchemaError, require_columns

# One bit for each inferable type that a cell fits.
_BIGINT, _DOUBLE, _BOOLEAN = 1, 2, 4


def conform(
    rows: DataFrame,
    types: Mapping[str, str],
    table: str = "the table",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The declared columns in declared order and type, followed by the columns to ``keep``.

    Other columns are dropped, and a declared column that is absent is an error.
    """
    found = dict(rows.dtypes)
    require_columns(table, found, types)

    def value(name: str, kind: str) -> str:
        if found[name] == "string":
            return cells.typed(name, kind)
        return f"try_cast({identifier(name)} AS {cells.stored_type(kind)})"

    declared = (
        f"{value(name, kind)} AS {identifier(name)}" for name, kind in types.items()
    )
    return rows.selectExpr(*declared, *map(identifier, keep))


def standardize_dates(
    raw: DataFrame, columns: Sequence[str], layouts: Sequence[str]
) -> DataFrame:
    """Rewrite moments in other ``layouts`` in the ISO form that the rules read.

    A layout is fixed text around ``yyyy``, ``MM`` and ``dd`` and optionally ``HH``, ``mm`` and
    ``ss``, as in ``dd/MM/yyyy HH:mm``. A cell fits if it has exactly those digits and names a real
    moment. The first layout that fits decides; ISO dates and cells that fit none stay as they are.
    """
    if not layouts:
        return raw

    def if_real(text: str) -> str:
        return f"IF({cells.is_moment(text)}, {text}, NULL)"

    def in_iso(cell: str) -> str:
        rewritten = (
            f"regexp_replace({cell}, {literal(pattern)}, {literal(iso)})"
            for pattern, iso in map(_rewriting, layouts)
        )
        return f"coalesce({', '.join(map(if_real, [cell, *rewritten]))}, {cell})"

    return derive(raw, {name: in_iso(identifier(name)) for name in columns})


def _rewriting(layout: str) -> tuple[str, str]:
    """The pattern of a whole cell in ``layout``, and the replacement that makes it ISO."""
    pieces = re.split("(yyyy|MM|dd|HH|mm|ss)", layout)
    parts = pieces[1::2]
    if len(set(parts)) < len(parts) or not {"yyyy", "MM", "dd"} <= set(parts):
        raise SchemaError(
            f"the date layout {layout!r} needs yyyy, MM and dd, and no part twice"
        )
    pattern = "".join(
        f"([0-9]{{{len(text)}}})" if at % 2 else re.escape(text)
        for at, text in enumerate(pieces)
    )
    groups = {part: f"${number}" for number, part in enumerate(parts, start=1)}
    iso = "{yyyy}-{MM}-{dd}" if len(parts) == 3 else "{yyyy}-{MM}-{dd} {HH}:{mm}:{ss}"
    return rf"\A{pattern}\z", iso.format_map(
        dict.fromkeys(("HH", "mm", "ss"), "00") | groups
    )


def cast_losses(raw: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Per typed column: the cells that :func:`conform` would type, find missing and lose."""
    flags = {name: f"_had_{position}" for position, name in enumerate(types)}
    flagged = derive(
        raw, {flag: f"{identifier(name)} IS NOT NULL" for name, flag in flags.items()}
    )
    return unfurl(
        conform(flagged, types, keep=list(flags.values())),
        keep=[],
        each=(
            {
                "columna": literal(name),
                "declared_type": literal(kind),
                "typed_cells": f"count({identifier(name)})",
                "missing_cells": f"count(*) - count_if({flags[name]})",
                "lost_cells": f"count_if({flags[name]}) - count({identifier(name)})",
            }
            for name, kind in types.items()
            if kind != "string"
        ),
    )


def inferred_type(name: str) -> str:
    """Aggregate SQL for the narrowest type that holds every present cell of a text column.

    Most text is ruled out by its first character and its length, without a regular expression.
    """
    cell = identifier(name)
    is_boolean = (
        f"octet_length({cell}) <= 5 AND {cells.has_form(name, cells.BOOLEAN_FORM)}"
    )
    fitting = f"""CASE
        WHEN ascii({cell}) > ascii('9') THEN IF({is_boolean}, {_BOOLEAN}, 0)
        WHEN NOT {cells.has_form(name, cells.NUMBER_FORM)} THEN 0
        WHEN {cells.has_form(name, cells.WHOLE_NUMBER_FORM)} THEN {_BIGINT | _DOUBLE}
        WHEN {cell} IS NOT NULL THEN {_DOUBLE} END"""
    return f"""CASE bit_and({fitting})
        WHEN {_BIGINT | _DOUBLE} THEN 'bigint'
        WHEN {_DOUBLE} THEN 'double'
        WHEN {_BOOLEAN} THEN 'boolean'
        ELSE 'string' END"""


def infer_types(raw: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Choose each column's type from all its values, in one pass."""
    return dict(
        zip(columns, raw.selectExpr(*map(inferred_type, columns)).first(), strict=True)
    )
