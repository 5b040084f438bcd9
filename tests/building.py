"""Builders for raw test rows. All names, addresses and numbers are fictitious."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from siftmill.operators.frames import create_local_df
from siftmill.schema import TableSpec
from siftmill.shop import CUSTOMERS, EVENTS, ORDER_LINES, ORDERS, PRODUCTS
from siftmill.sources.extracts import to_raw_table

_VALID_ROWS = {
    CUSTOMERS: "CLI|Ana|Paz|ana@mail.test|300 555 0101|Alta|Colombia|A|2024-06-01|2024-06-01|True",
    PRODUCTS: "PROD|Taza|Hogar|Cocina|10.00|5.00|47.0|PROV-1|Casa Uno|2024-06-01|True",
    ORDERS: "PED|CLI-1|2024-06-01|2024-06-02|entregado|web|PSE|Chile|100.00|0.1|90.00",
    ORDER_LINES: "ITEM|PED-1|PROD-1|2|50.00|0.0|100.00",
    EVENTS: "EVT|CLI-1|SES-1|view|2024-06-01 10:00:00|PROD-1|mobile|Chile|5.0",
}


def raw_rows(
    spec: TableSpec, overrides: Sequence[Mapping], first_row_number: int = 1
) -> list[dict]:
    """Build one row per override, applied to valid defaults with a unique key and ``fila``."""
    key_prefix, *values = [*_VALID_ROWS[spec].split("|"), "team@shop.test", "interno"]
    return [
        {"fila": row_number, "lote": date(2024, 6, 2)}
        | dict(zip(spec.columns, [f"{key_prefix}-{row_number}", *values], strict=True))
        | dict(override)
        for row_number, override in enumerate(overrides, start=first_row_number)
    ]


def build_raw_table(
    spark: SparkSession, spec: TableSpec, *overrides: Mapping
) -> DataFrame:
    rows = [list(row.values()) for row in raw_rows(spec, overrides)]
    return to_raw_table(create_local_df(spark, rows, spec.text_schema), spec)


def evaluate_sql(
    spark: SparkSession, sql_expr: str, values: Sequence[str | None]
) -> list:
    """Evaluate ``sql_expr`` for each value, exposed as a string column named ``cell``."""
    df = create_local_df(spark, [[value] for value in values], "cell string")
    return [row[0] for row in df.selectExpr(sql_expr).collect()]


def column(df: DataFrame, name: str, by: str = "fila") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[by])]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
