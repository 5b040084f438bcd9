"""Onboard a folder of CSV tables that have no declared schema yet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import create_local_df, explode_rows
from siftmill.operators.keys import key_health
from siftmill.session import map_concurrently
from siftmill.sources import csv_files
from siftmill.sources.dictionary import DICTIONARY, DICTIONARY_TYPES
from siftmill.sources.files import validate_path_segment
from siftmill.sources.tables import StoredTable, load_inferred_table


@dataclass(frozen=True)
class OnboardedTable:
    """A stored table with inferred types, and its candidate primary key, if any."""

    rows: DataFrame
    key: str | None

    def describe(self) -> DataFrame:
        """Profile each column: type, completeness, sum of absolute values and primary key flag."""

        def abs_sum_sql(name: str, dtype: str) -> str:
            value_sql = identifier(name) if dtype in ("bigint", "double") else "NULL"
            return f"sum(abs(double({value_sql})))"

        profile_exprs = (
            {
                "columna": literal(name),
                "column_no": position,
                "inferred_type": literal(dtype),
                "stored_rows": "count(*)",
                "filled_cells": f"count({identifier(name)})",
                "magnitude": abs_sum_sql(name, dtype),
                "is_key": name == self.key,
            }
            for position, (name, dtype) in enumerate(self.rows.dtypes, start=1)
        )
        return explode_rows(self.rows, keep=[], each=profile_exprs)


def onboard(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> dict[str, OnboardedTable]:
    """Write each CSV table to ``inferred/NAME`` and draft its data dictionary entries.

    No quality rules are applied, and duplicate rows are kept. The draft uses the data dictionary's
    schema and is left for the table owners to complete.
    """
    source_dfs = csv_files.scan_csv_tables(spark, csv_folder)
    source_dfs = {
        name: df.drop(csv_files.POSITION_COLUMN) for name, df in source_dfs.items()
    }
    table_names = [name for name, df in source_dfs.items() if df.columns]
    if not table_names:
        raise FileNotFoundError(f"{csv_folder} holds no CSV table with a header")

    def load_table(name: str) -> OnboardedTable:
        table = StoredTable(
            spark, f"{output_folder}/inferred/{validate_path_segment(name)}"
        )
        load_inferred_table(table, source_dfs[name], source_dfs[name].columns)
        stored_df = table.read()
        return OnboardedTable(stored_df, infer_primary_key(stored_df))

    tables = dict(
        zip(table_names, map_concurrently(spark, load_table, table_names), strict=True)
    )
    entries = (
        {"tabla": name, "columna": column, "tipo_dato": dtype}
        | {"constraint_tipo": "PK" if column == table.key else None}
        for name, table in tables.items()
        for column, dtype in table.rows.dtypes
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in DICTIONARY_TYPES.items())
    draft_df = create_local_df(
        spark, (list(map(entry.get, DICTIONARY_TYPES)) for entry in entries), schema
    )
    csv_files.write_csv(
        draft_df.coalesce(1), f"{output_folder}/drafts/{DICTIONARY}.csv"
    )
    return tables


def infer_primary_key(df: DataFrame) -> str | None:
    """Return the first unique, non-null bigint or string column, if any. Empty input has no key."""
    candidates = [name for name, dtype in df.dtypes if dtype in ("bigint", "string")]
    count_exprs = (f"count({identifier(name)})" for name in candidates)
    row_count, *non_null_counts = df.selectExpr("count(*)", *count_exprs).first()
    for name, count in zip(candidates, non_null_counts, strict=True):
        if 0 < count == row_count and not key_health(df, name).first().surplus_rows:
            return name
    return None
