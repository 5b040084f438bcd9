"""Per-table CSV catalogs built from the data dictionary, and the policies they declare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siftmill.functions import cells
from siftmill.sources import csv_files, files
from siftmill.sources.dictionary import DICTIONARY_TYPES

_CATALOG_TYPES = {"tabla": "string", "line_no": "int", **DICTIONARY_TYPES}


def _catalogs_path(base_dir: str) -> str:
    return f"{base_dir}/catalogs"


def write_catalogs(dictionary_df: DataFrame, base_dir: str) -> None:
    """Overwrite ``base_dir/catalogs`` with one CSV file per listed table, in dictionary order.

    A catalog has one row per table column, so it is small enough for a single task to write.
    """
    catalogs_df = (
        dictionary_df.filter("tabla <> ''")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY tabla ORDER BY fila) AS line_no"
        )
        .selectExpr("url_encode(tabla) AS catalogo", *_CATALOG_TYPES)
        .sortWithinPartitions("catalogo", "line_no")
    )
    csv_files.write_csv(
        catalogs_df, _catalogs_path(base_dir), partition_by=["catalogo"]
    )


def read_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all catalogs, treating empty strings as null. Raise if the directory is missing."""
    files.require_folder(spark, _catalogs_path(base_dir))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CATALOG_TYPES.items()
    )
    return csv_files.read_csv(
        spark, _catalogs_path(base_dir), schema, recursiveFileLookup=True
    )


def table_policies(catalogs_df: DataFrame) -> DataFrame:
    """Return each table's retention period and classification from its first catalog row."""
    return catalogs_df.groupBy("tabla").agg(
        expr("min_by(retencion_dias, line_no) AS table_retention_days"),
        expr(
            f"min_by({cells.strip_whitespace('clasificacion')}, line_no) AS table_classification"
        ),
    )
