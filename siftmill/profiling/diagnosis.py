"""Full diagnostics for a folder of raw extracts, summarised as one table of counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import stack_tables, explode_rows, union_all
from siftmill.profiling import checks
from siftmill.schema import ForeignKey, TableSpec
from siftmill.session import map_concurrently
from siftmill.shop import FOREIGN_KEYS, TABLES
from siftmill.snapshot import Snapshot


def build_foreign_key_report(
    snapshot: Snapshot, fks: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row of :func:`checks.count_orphans` results per foreign key."""

    def build_report_row(fk: ForeignKey) -> DataFrame:
        return checks.count_orphans(
            snapshot.raw(fk.child), snapshot.raw(fk.parent), fk
        ).selectExpr(
            f"{literal(fk.child.name)} AS child_table",
            f"{literal(fk.column)} AS fk_column",
            f"{literal(fk.parent.name)} AS parent_table",
            "*",
        )

    return union_all(map_concurrently(snapshot.spark, build_report_row, fks))


def diagnose(
    snapshot: Snapshot,
    specs: Sequence[TableSpec] = TABLES,
    fks: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Count findings per check, table and column, including zero counts. Does not modify data.

    Each foreign key is checked together with its parent table.
    """

    def diagnose_table(spec: TableSpec) -> DataFrame:
        row_checks = [
            *checks.missing_cells(spec),
            *checks.numeric_anomalies(spec),
            *checks.build_chronology_checks(spec, snapshot.now),
            *checks.money_incoherence(spec),
        ]
        incoming_fks = [fk for fk in fks if fk.parent is spec]
        findings = stack_tables(
            {spec.name: checks.count_findings(snapshot.raw(spec), row_checks)}
        )
        return _count_key_violations(snapshot, spec, incoming_fks).unionByName(findings)

    return union_all(map_concurrently(snapshot.spark, diagnose_table, specs))


def _count_key_violations(
    snapshot: Snapshot, spec: TableSpec, incoming_fks: Sequence[ForeignKey]
) -> DataFrame:
    """Count a table's duplicate-key rows and orphans per incoming foreign key in one shuffle."""

    def finding_exprs(
        check: str, table: TableSpec, column: str, count_expr: str
    ) -> dict[str, str]:
        labels = {"check_name": check, "tabla": table.name, "columna": column}
        aggregates = {"findings": f"coalesce(sum({count_expr}), 0)"}
        return {name: literal(value) for name, value in labels.items()} | aggregates

    key_dfs = [
        snapshot.raw(spec).selectExpr(f"{identifier(spec.key)} AS key", "0 AS side")
    ]
    findings = [
        finding_exprs("duplicate_key", spec, spec.key, "greatest(uses_0 - 1, 0)")
    ]
    for side, fk in enumerate(incoming_fks, start=1):
        keys = snapshot.raw(fk.child).selectExpr(
            f"{identifier(fk.column)} AS key", f"{side} side"
        )
        key_dfs.append(keys.dropna() if fk.optional else keys)
        orphan_count = f"IF(key IS NULL OR uses_0 = 0, uses_{side}, 0)"
        findings.append(finding_exprs("orphan", fk.child, fk.column, orphan_count))
    counts = (
        expr(f"count_if(side = {side}) AS uses_{side}") for side in range(len(key_dfs))
    )
    return explode_rows(
        union_all(key_dfs).groupBy("key").agg(*counts), keep=[], each=findings
    )
