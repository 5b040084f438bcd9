"""Helpers for creating and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftmill.functions import cells
from siftmill.functions.quoting import literal, records


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def stack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union one DataFrame per table, adding the table name as a leading ``tabla`` column."""
    return union_all(
        df.selectExpr(f"{literal(table)} AS tabla", "*") for table, df in tables.items()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which for a table is roughly its size on disk."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, evaluating every SQL expression against the original columns."""
    if not expressions:
        return df
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def normalize_text_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Normalize text columns so that spelling variants of the same word compare equal."""
    return derive_columns(df, {name: cells.normalize_text(name) for name in columns})


def explode_rows(
    df: DataFrame, keep: Sequence[str], each: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Explode each row into one row per mapping of output column to SQL in ``each``.

    With aggregates in ``each`` and an empty ``keep``, this summarizes a whole table into a
    fixed number of rows in a single pass, even when the table is empty.
    """
    return df.selectExpr(*keep, f"inline({records(each)})")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
