"""Read extracts from a folder, each stored as ``NAME.parquet`` or ``NAME.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StructType

from siftmill.functions import cells
from siftmill.functions.quoting import identifier
from siftmill.schema import (
    ARRIVAL_DATE_COLUMN,
    ARRIVAL_ORDER_COLUMN,
    TableSpec,
    require_columns,
)
from siftmill.sources import csv_files, files
from siftmill.sources.conform import conform_to_schema


def _rename_to_declared_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    renames = {
        alias: name for alias, name in spec.synonyms.items() if name not in df.columns
    }
    return df.withColumnsRenamed(renames) if renames else df


def to_raw_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the ingestion columns, then the declared columns as strings (null if missing)."""
    df = _rename_to_declared_columns(df, spec)
    require_columns(
        spec.name,
        df.columns,
        [ARRIVAL_ORDER_COLUMN, ARRIVAL_DATE_COLUMN, *spec.columns],
    )
    return df.selectExpr(
        f"CAST({ARRIVAL_ORDER_COLUMN} AS bigint) AS {ARRIVAL_ORDER_COLUMN}",
        f"CAST({ARRIVAL_DATE_COLUMN} AS date) AS {ARRIVAL_DATE_COLUMN}",
        *(f"{cells.present(name)} AS {identifier(name)}" for name in spec.columns),
    )


def _list_extract_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    candidates = f"{folder}/{name}.parquet", f"{folder}/{name}{csv_files.SUFFIX}"
    existing_paths = [path for path in candidates if files.exists(spark, path)]
    if not existing_paths:
        files.require_folder(spark, folder)
    return existing_paths


def extract_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the folder contains the extract. The folder itself must exist."""
    return bool(_list_extract_paths(spark, folder, name))


def _find_extract_path(spark: SparkSession, folder: str, name: str) -> str:
    if paths := _list_extract_paths(spark, folder, name):
        return paths[0]
    raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def read_raw(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a raw table. For CSV extracts, missing ingestion columns are derived from file order."""
    path = _find_extract_path(spark, folder, spec.name)
    if not path.endswith(csv_files.SUFFIX):
        return to_raw_table(spark.read.parquet(path), spec)
    df = _rename_to_declared_columns(csv_files.read_csv_table(spark, path), spec)
    require_columns(spec.name, df.columns, spec.columns)
    return to_raw_table(
        (
            df
            if ARRIVAL_ORDER_COLUMN in df.columns
            else csv_files.add_ingestion_columns(df)
        ),
        spec,
    )


def read_typed_extract(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Read an extract whose values already conform to ``schema``."""
    path = _find_extract_path(spark, folder, name)
    if not path.endswith(csv_files.SUFFIX):
        return spark.read.schema(schema).parquet(path)
    df = csv_files.read_csv_text(spark, path)
    target_schema = StructType.fromDDL(schema)
    require_columns(name, df.columns, target_schema.names)
    cast_exprs = (
        nullif(df[c.name], lit("")).try_cast(c.dataType) for c in target_schema
    )
    return df.select(*cast_exprs).toDF(*target_schema.names)


def read_in_order(
    spark: SparkSession, folder: str, name: str, types: dict[str, str]
) -> DataFrame:
    """Read an order-sensitive typed table, with its source row order in ``fila``."""
    path = _find_extract_path(spark, folder, name)
    types = {ARRIVAL_ORDER_COLUMN: "bigint", **types}
    if not path.endswith(csv_files.SUFFIX):
        schema = ", ".join(
            f"{column} {cells.to_spark_type(dtype)}" for column, dtype in types.items()
        )
        return spark.read.schema(schema).parquet(path)
    df = csv_files.read_csv_table(spark, path)
    return conform_to_schema(
        (
            df
            if ARRIVAL_ORDER_COLUMN in df.columns
            else csv_files.add_ingestion_columns(df)
        ),
        types,
        name,
    )
