"""Enforce referential integrity, since cleaning each table independently leaves orphan rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import stack_tables
from siftmill.operators.joins import lookup
from siftmill.schema import ForeignKey, TableSpec
from siftmill.session import map_concurrently, once_each, stage
from siftmill.sources.tables import overwrite_parquet

# Parent key status: the furthest pipeline stage it reached. Null if absent from the raw data.
_DELIVERED, _CLEAN, _REMAINING = 1, 2, 3

_ORPHAN_CAUSE_SQL = f"""CASE _standing
    WHEN {_REMAINING} THEN NULL
    WHEN {_CLEAN} THEN 'parent_withdrawn'
    WHEN {_DELIVERED} THEN 'parent_quarantined'
    ELSE 'parent_unknown' END"""


def remove_orphans(
    clean_tables: Mapping[TableSpec, DataFrame],
    raw_tables: Mapping[TableSpec, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    folder: str,
) -> DataFrame:
    """Remove clean rows whose parent is missing or removed, and list them with the cause.

    Each child table is written once, to ``folder/TABLE/fate=remaining`` and ``fate=withdrawn``;
    the ``orphaned`` struct holds a removed row's first foreign key violation. Parents are processed
    before their children, so removals cascade. ``raw_tables`` only needs to contain parent tables.
    """
    fks_by_child: dict[TableSpec, list[ForeignKey]] = {}
    for fk in foreign_keys:
        fks_by_child.setdefault(fk.child, []).append(fk)
    _require_no_cycle(foreign_keys)

    @once_each
    def get_key_statuses(parent: TableSpec) -> DataFrame:
        key_sql = f"{identifier(parent.key)} AS key"
        raw_keys_df = raw_tables[parent].selectExpr(
            key_sql, f"{_DELIVERED} AS standing"
        )
        if parent in fks_by_child:
            clean_keys_df = flag_and_write(parent).selectExpr(
                key_sql, f"IF(orphaned IS NULL, {_REMAINING}, {_CLEAN})"
            )
        else:
            clean_keys_df = clean_tables[parent].selectExpr(key_sql, str(_REMAINING))
        return stage(
            raw_keys_df.union(clean_keys_df)
            .groupBy("key")
            .agg(F.max("standing").alias("standing"))
        )

    @once_each
    def flag_and_write(child: TableSpec) -> DataFrame:
        df = clean_tables[child].selectExpr("*", "NULL AS orphaned")
        for fk in fks_by_child[child]:
            df = _flag_foreign_key_violation(df, fk, get_key_statuses(fk.parent))
        df = df.selectExpr(
            *map(identifier, clean_tables[child].columns),
            "orphaned",
            "IF(orphaned IS NULL, 'remaining', 'withdrawn') AS fate",
        )
        return overwrite_parquet(df, f"{folder}/{child.name}", partition_by=["fate"])

    def get_orphans(child: TableSpec) -> tuple[str, DataFrame]:
        orphans_df = flag_and_write(child).filter("fate = 'withdrawn'")
        return child.name, orphans_df.selectExpr(
            f"{identifier(child.key)} AS row_key", "orphaned.*"
        )

    spark = clean_tables[foreign_keys[0].child].sparkSession
    return stack_tables(dict(map_concurrently(spark, get_orphans, fks_by_child)))


def _require_no_cycle(foreign_keys: Sequence[ForeignKey]) -> None:
    sorter: TopologicalSorter[TableSpec] = TopologicalSorter()
    for fk in foreign_keys:
        sorter.add(fk.child, fk.parent)
    sorter.prepare()


def _flag_foreign_key_violation(
    df: DataFrame, fk: ForeignKey, key_status_df: DataFrame
) -> DataFrame:
    fk_column = identifier(fk.column)
    should_check_sql = f"{fk_column} IS NOT NULL" if fk.optional else "true"
    violation_sql = f"""IF({should_check_sql} AND {_ORPHAN_CAUSE_SQL} IS NOT NULL, named_struct(
        'fk_column', {literal(fk.column)}, 'parent_key', {fk_column}, 'cause', {_ORPHAN_CAUSE_SQL}), NULL)"""
    return lookup(
        df, key_status_df.toDF(fk.column, "_standing"), [fk.column], "left"
    ).selectExpr(
        "* EXCEPT (orphaned, _standing)",
        f"coalesce(orphaned, {violation_sql}) AS orphaned",
    )
