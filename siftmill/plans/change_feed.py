"""Change data feed between two snapshots of the typed tables, so consumers avoid a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from siftmill.functions.quoting import identifier, literal
from siftmill.plans.warehouse import Warehouse
from siftmill.schema import TableSpec
from siftmill.session import map_concurrently
from siftmill.shop import TABLES
from siftmill.sources.tables import overwrite_parquet


def compute_change_feed(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per changed key with ``change_type``, ``changed_columns`` and the new values.

    Deletes have the key and null values. Comparisons are exact and null-safe.
    """
    value_cols = [name for name in new_df.columns if name != key]
    quoted_cols = list(map(identifier, value_cols))
    before_df, after_df = (
        df.select(key, struct(*quoted_cols).alias(alias))
        for df, alias in ((old_df, "_old"), (new_df, "_new"))
    )
    changed_column_exprs = (
        f"IF(_old.{column} <=> _new.{column}, NULL, {literal(name)})"
        for name, column in zip(value_cols, quoted_cols, strict=True)
    )
    change_type_sql = "CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END"
    concat_args = ", ".join(["','", *changed_column_exprs])
    return (
        before_df.join(after_df, key, "full")
        .filter("NOT _old <=> _new")
        .selectExpr(
            f"{change_type_sql} AS change_type",
            f"IF(change_type = 'update', concat_ws({concat_args}), NULL) AS changed_columns",
            identifier(key),
            *(f"_new.{column}" for column in quoted_cols),
        )
    )


def apply_change_feed(old_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply the output of :func:`compute_change_feed` to ``old_df`` and return the new snapshot."""
    upserts_df = changes_df.filter("change_type <> 'delete'").select(
        *map(identifier, old_df.columns)
    )
    return old_df.join(changes_df, key, "left_anti").unionByName(upserts_df)


def publish_change_feed(
    old: Warehouse, new: Warehouse, output_dir: str
) -> dict[TableSpec, DataFrame]:
    """Overwrite ``output_dir/TABLE`` with each table's change feed and return the stored feeds.

    A table that exists in only one snapshot is treated as empty in the other.
    """
    old_tables = old.typed_tables(TABLES)
    new_tables = new.typed_tables(TABLES)
    all_tables = old_tables | new_tables

    def publish_table(spec: TableSpec) -> DataFrame:
        empty_df = all_tables[spec].filter("false")
        changes_df = compute_change_feed(
            old_tables.get(spec, empty_df), new_tables.get(spec, empty_df), spec.key
        )
        return overwrite_parquet(changes_df, f"{output_dir}/{spec.name}")

    if not all_tables:
        raise FileNotFoundError(
            f"neither {old.folder} nor {new.folder} holds a typed table"
        )
    return dict(
        zip(
            all_tables,
            map_concurrently(new.spark, publish_table, all_tables),
            strict=True,
        )
    )
