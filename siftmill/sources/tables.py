"""Stored tables with atomic full overwrites and primary key validation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from siftmill.functions.quoting import identifier
from siftmill.operators.keys import key_health
from siftmill.sources import files
from siftmill.sources.conform import conform_to_schema, infer_types


def overwrite_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite all partitions at ``path`` with ``rows``, and read the result back."""
    files.require_replaceable(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class KeyCheck:
    """The input row count and primary key violation counts for a load."""

    offered_rows: int
    missing_key_rows: int
    repeated_keys: int

    @property
    def holds(self) -> bool:
        return self.missing_key_rows == 0 and self.repeated_keys == 0


class PrimaryKeyError(ValueError):
    """Raised when a load contains null or duplicate keys. The stored table is unchanged."""

    def __init__(self, key: str, check: KeyCheck):
        super().__init__(
            f"load refused: {check.missing_key_rows} rows lack {key} "
            f"and {check.repeated_keys} values of it repeat"
        )
        self.check = check


class StoredTable:
    """A Parquet table that stays readable during an overwrite, even if the writer fails midway.

    Versions alternate between two folders. A new version is written to the inactive folder and
    committed by creating its version marker, so it can be computed from the data it replaces.
    Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        markers = files.list_folder(
            self.spark, f"{self.folder}/_versions", missing_ok=True
        )
        return max((int(name) for name in markers if name.isdigit()), default=0)

    def _contents(self, version: int) -> str:
        return f"{self.folder}/{'odd' if version % 2 else 'even'}"

    def exists(self) -> bool:
        return self.version() > 0

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays valid after one overwrite, but not two."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"no table has been stored in {self.folder}")
        return self.spark.read.parquet(self._contents(version))

    def replace(
        self, rows: DataFrame, audit: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Atomically overwrite the table with ``rows``. ``audit`` can raise to abort the commit."""
        version = self.version() + 1
        written_df = overwrite_parquet(rows, self._contents(version))
        if audit:
            audit(written_df)
        files.create_file(self.spark, f"{self.folder}/_versions/{version}")


def _check_key(rows: DataFrame, key: str) -> KeyCheck:
    """Check for null and duplicate keys.

    Distinct hashes imply distinct keys, so key values are compared only if the hash check fails.
    """

    def run_check(keys_df: DataFrame) -> KeyCheck:
        stats = key_health(keys_df, key).first()
        return KeyCheck(stats.row_count, stats.missing_key_rows, stats.repeated_keys)

    key_sql = identifier(key)
    hash_check = run_check(
        rows.selectExpr(
            f"IF({key_sql} IS NULL, NULL, xxhash64({key_sql})) AS {key_sql}"
        )
    )
    return hash_check if hash_check.holds else run_check(rows)


def load_typed_table(table: StoredTable, rows: DataFrame, key: str) -> KeyCheck:
    """Overwrite ``table`` with typed ``rows``, or raise :class:`PrimaryKeyError` before writing."""
    check = _check_key(rows, key)
    if not check.holds:
        raise PrimaryKeyError(key, check)
    table.replace(rows)
    return check


def load_inferred_table(
    table: StoredTable, raw_df: DataFrame, columns: Sequence[str]
) -> None:
    """Overwrite ``table`` with string ``columns`` cast to types inferred from all their values."""
    table.replace(conform_to_schema(raw_df, infer_types(raw_df, columns)))
