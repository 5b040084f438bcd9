"""Sanity checks on raw rows. Unlike quality rules, they run independently and drop no rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siftmill.functions import cells
from siftmill.functions.quoting import identifier, literal, timestamp
from siftmill.operators.frames import explode_rows
from siftmill.schema import ForeignKey, TableSpec, find_columns_by_keyword

# (earlier, later) date columns that should be in chronological order in any table that has both.
ORDERED_DATE_PAIRS = (
    ("fecha_pedido", "fecha_entrega"),
    ("fecha_registro", "fecha_consentimiento"),
)

# Maximum allowed difference between a stated amount and its recomputed value.
MONEY_TOLERANCE = "0.01"


@dataclass(frozen=True)
class ProfilingCheck:
    """A SQL ``condition`` that flags suspicious values, with ``evidence`` expressions to report."""

    check_name: str
    column: str
    condition: str
    evidence: Mapping[str, str] = field(default_factory=dict)


def list_findings(raw: DataFrame, probes: Sequence[ProfilingCheck]) -> DataFrame:
    """Return one row per input row and failed check. Checks must have the same evidence columns."""
    flagged = raw.filter(" OR ".join(f"({check.condition})" for check in probes))
    row_exprs = (
        {
            "columna": literal(check.column),
            "check_name": literal(check.check_name),
            **check.evidence,
            "tripped": check.condition,
        }
        for check in probes
    )
    return explode_rows(flagged, ["fila"], row_exprs).filter("tripped").drop("tripped")


def count_findings(raw: DataFrame, probes: Sequence[ProfilingCheck]) -> DataFrame:
    """Count the rows that fail each check in a single scan, returning one row per check."""
    row_exprs = (
        {
            "check_name": literal(check.check_name),
            "columna": literal(check.column),
            "findings": f"count_if({check.condition})",
        }
        for check in probes
    )
    return explode_rows(raw, keep=[], each=row_exprs)


def missing_cells(spec: TableSpec) -> list[ProfilingCheck]:
    """Build a null check for every source column."""
    return [
        ProfilingCheck("missing", name, f"{identifier(name)} IS NULL")
        for name in spec.columns
    ]


def _build_numeric_check(
    check_name: str, column: str, comparison: str, only_if: str = "true"
) -> ProfilingCheck:
    value = cells.number(column)
    return ProfilingCheck(
        check_name,
        column,
        f"{only_if} AND {value} {comparison}",
        {"found_value": value},
    )


def negative_values(spec: TableSpec) -> list[ProfilingCheck]:
    """Build checks for negative numbers. Only values containing a minus sign are parsed."""
    return [
        _build_numeric_check(
            "negative", name, "< 0", only_if=f"contains({identifier(name)}, '-')"
        )
        for name in spec.number_columns
    ]


def excessive_discounts(spec: TableSpec, limit: float = 1) -> list[ProfilingCheck]:
    """Build checks for discounts above ``limit``. Discounts are expressed as fractions."""
    columns = find_columns_by_keyword(spec.number_columns, ["descuento"])
    return [
        _build_numeric_check(f"discount_over_{limit}", name, f"> {limit}")
        for name in columns
    ]


def zero_stock(spec: TableSpec) -> list[ProfilingCheck]:
    """Build checks for zero stock. Nulls are not flagged."""
    columns = find_columns_by_keyword(spec.number_columns, ["stock"])
    return [_build_numeric_check("zero_stock", name, "= 0") for name in columns]


def numeric_anomalies(spec: TableSpec) -> list[ProfilingCheck]:
    """Build the negative-value, excessive-discount and zero-stock checks."""
    return negative_values(spec) + excessive_discounts(spec) + zero_stock(spec)


def build_future_date_checks(spec: TableSpec, now: datetime) -> list[ProfilingCheck]:
    """Build a check for timestamps after ``now`` for every date column."""

    def build_check(name: str) -> ProfilingCheck:
        evidence = {"found_at": cells.moment(name), "compared_with": timestamp(now)}
        return ProfilingCheck("future", name, cells.is_after(name, now), evidence)

    return [build_check(name) for name in spec.date_columns]


def dates_out_of_order(
    spec: TableSpec, pairs: Sequence[tuple[str, str]] = ORDERED_DATE_PAIRS
) -> list[ProfilingCheck]:
    """Build checks for out-of-order date pairs. Equal, null and unparseable dates pass."""

    def build_check(earlier: str, later: str) -> ProfilingCheck:
        evidence = {
            "found_at": cells.moment(later),
            "compared_with": cells.moment(earlier),
        }
        return ProfilingCheck(
            "out_of_order", later, cells.precedes(later, earlier), evidence
        )

    return [build_check(*pair) for pair in pairs if set(pair) <= set(spec.columns)]


def build_chronology_checks(spec: TableSpec, now: datetime) -> list[ProfilingCheck]:
    """Build the future-date and date-order checks."""
    return build_future_date_checks(spec, now) + dates_out_of_order(spec)


def _build_amount_checks(
    spec: TableSpec,
    amount_col: str,
    input_cols: Sequence[str],
    formula: str,
    predicate: str,
) -> list[ProfilingCheck]:
    """Compare ``amount_col`` with a ``formula`` over ``input_cols``, using exact typed decimals."""
    if not {amount_col, *input_cols} <= set(spec.columns):
        return []
    amount = cells.typed(amount_col, spec.types[amount_col])
    computed = formula.format(
        *(cells.typed(name, spec.types[name]) for name in input_cols)
    )
    evidence = {
        "stated_amount": f"CAST({amount} AS decimal(14,2))",
        "compared_with": f"CAST({computed} AS double)",
    }
    return [
        ProfilingCheck(
            "money", amount_col, predicate.format(amount, computed), evidence
        )
    ]


_EXCEEDS_TOLERANCE_SQL = f"abs({{}} - {{}}) > {MONEY_TOLERANCE}"


def wrong_order_totals(spec: TableSpec) -> list[ProfilingCheck]:
    """Build a check for net totals that differ from the discounted gross total."""
    inputs = ["total_bruto", "descuento_pct"]
    return _build_amount_checks(
        spec, "total_neto", inputs, "{} * (1 - {})", _EXCEEDS_TOLERANCE_SQL
    )


def wrong_line_subtotals(spec: TableSpec) -> list[ProfilingCheck]:
    """Build a check for subtotals that differ from quantity times the discounted unit price."""
    inputs = ["cantidad", "precio_unitario", "descuento_pct"]
    return _build_amount_checks(
        spec, "subtotal", inputs, "{} * {} * (1 - {})", _EXCEEDS_TOLERANCE_SQL
    )


def no_margin(spec: TableSpec) -> list[ProfilingCheck]:
    """Build a check for costs at or above the selling price."""
    return _build_amount_checks(spec, "costo", ["precio_venta"], "{}", "{} >= {}")


def money_incoherence(spec: TableSpec) -> list[ProfilingCheck]:
    """Build the monetary consistency checks that apply to the table's columns."""
    return wrong_order_totals(spec) + wrong_line_subtotals(spec) + no_margin(spec)


def count_orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return one row counting checked child rows, orphan rows and distinct orphan keys.

    Child and parent keys are unioned and aggregated. This takes one shuffle with map-side
    aggregation, and neither skewed foreign keys nor duplicate parent keys cause row fan-out.
    """
    child_keys = child.selectExpr(f"{identifier(fk.column)} AS key", "true AS is_child")
    if fk.optional:
        child_keys = child_keys.filter("key IS NOT NULL")
    parent_keys = parent.selectExpr(
        f"{identifier(fk.parent.key)} AS key", "false"
    ).dropna()
    return (
        child_keys.union(parent_keys)
        .groupBy("key")
        .agg(
            expr("count_if(is_child) AS children"),
            expr("bool_and(is_child) AS orphaned"),
        )
        .selectExpr(
            "coalesce(sum(children), 0) AS checked_rows",
            "coalesce(sum(children) FILTER (WHERE orphaned), 0) AS orphan_rows",
            "count(key) FILTER (WHERE orphaned) AS orphan_keys",
        )
    )
