"""Round-trip CSV I/O that preserves whitespace, quotes, backslashes and line breaks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftmill.functions import cells
from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import derive_columns, stack_tables, explode_rows
from siftmill.schema import ARRIVAL_DATE_COLUMN, ARRIVAL_ORDER_COLUMN
from siftmill.session import Item, map_concurrently
from siftmill.sources.csv_records import BrokenCsvError, read_records
from siftmill.sources.files import list_folder, require_replaceable

SUFFIX = ".csv"

# Struct column holding a row's source location. Sorting by it restores file order.
POSITION_COLUMN = "_place"

# RFC 4180 with a header. Spark's defaults escape with a backslash and trim when writing.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV, overwriting any previous output. Part file names sort in row order."""
    require_replaceable(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **_DIALECT
    )
    writer.partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read the output of :func:`write_csv`. Use :func:`read_csv_table` for external files."""
    return spark.read.options(**(READ_OPTIONS | options)).csv(path, schema=schema)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Validate and read a CSV file or folder verbatim, with source locations in ``_place``.

    Empty or duplicate header names are suffixed with their column number.
    """
    parsed = read_records(spark, path)
    lowercase_names = [name.lower() for name in parsed.header]
    column_names = [
        name if name and lowercase_names.index(name.lower()) == i else f"{name}_{i + 1}"
        for i, name in enumerate(parsed.header)
    ]
    # The generator blocks predicate pushdown, which would re-parse the record for each filter.
    fields_df = explode_rows(
        parsed.records, ["* EXCEPT (values)"], [{"texts": "values"}]
    )
    column_exprs = (
        f"get(texts, {i}) AS {identifier(name)}" for i, name in enumerate(column_names)
    )
    return fields_df.selectExpr(
        *column_exprs, f"struct(position, file, line, modified) AS {POSITION_COLUMN}"
    )


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV table with :func:`read_csv_text` and convert missing values to null."""
    df = read_csv_text(spark, path)
    return derive_columns(
        df,
        {name: cells.present(name) for name in df.columns if name != POSITION_COLUMN},
    )


def read_tables_concurrently(
    spark: SparkSession, read_table: Callable[[Item], DataFrame], items: Iterable[Item]
) -> list[DataFrame]:
    """Read tables concurrently, reporting all malformed files in one :class:`BrokenCsvError`."""
    errors_by_file: dict[str, str] = {}

    def try_read(item: Item) -> DataFrame | None:
        try:
            return read_table(item)
        except BrokenCsvError as error:
            errors_by_file.update(error.reasons)
            return None

    tables = map_concurrently(spark, try_read, items)
    if errors_by_file:
        raise BrokenCsvError(errors_by_file)
    return tables


def scan_csv_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load each ``.csv`` file or subfolder in ``folder`` as a table, keyed by its stem."""
    names = [name for name in list_folder(spark, folder) if name.endswith(SUFFIX)]
    tables = read_tables_concurrently(
        spark, lambda name: read_csv_table(spark, f"{folder}/{name}"), names
    )
    return {
        name.removesuffix(SUFFIX): df for name, df in zip(names, tables, strict=True)
    }


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and total character count for each table and column."""

    def profile_table(df: DataFrame) -> DataFrame:
        column_stats = (
            {
                "columna": literal(name),
                "column_no": column_no,
                "row_count": "count(*)",
                "missing_cells": f"count(*) - count({identifier(name)})",
                "total_chars": f"coalesce(sum(length({identifier(name)})), 0)",
            }
            for column_no, name in enumerate(df.drop(POSITION_COLUMN).columns, start=1)
        )
        return explode_rows(df, keep=[], each=column_stats)

    return stack_tables({name: profile_table(df) for name, df in tables.items()})


def add_ingestion_columns(df: DataFrame) -> DataFrame:
    """Replace a CSV table's source location column with the ingestion metadata columns.

    ``fila`` is the 1-based line number across files in name order, excluding headers, and
    ``lote`` is the file's modification date. Neither depends on how the files were split.
    """
    return df.selectExpr(
        f"{POSITION_COLUMN}.position AS {ARRIVAL_ORDER_COLUMN}",
        f"CAST({POSITION_COLUMN}.modified AS date) AS {ARRIVAL_DATE_COLUMN}",
        f"* EXCEPT ({POSITION_COLUMN})",
    )
