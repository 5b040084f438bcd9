"""Incremental tables with idempotent batch writes."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftmill.sources import files
from siftmill.sources.tables import overwrite_parquet

# Partition column holding the ID of the batch that wrote the row.
BATCH_COLUMN = "load_no"


class BatchStore:
    """Storage for an incremental job's tables, partitioned by batch. Assumes a single writer.

    A batch writes its partitions and then commits with a marker file. Readers see committed
    batches only, and retrying an uncommitted batch overwrites its partial output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def committed(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        file_names = files.list_folder(
            self.spark, f"{self.folder}/_commits", missing_ok=True
        )
        return sorted(int(name) for name in file_names if name.isdigit())

    def commit(
        self, batch_id: int, metadata: Mapping[str, object] | None = None
    ) -> None:
        """Make a batch visible to readers, storing ``metadata`` as JSON for the next batch."""
        files.create_file(
            self.spark, f"{self.folder}/_commits/{batch_id}", json.dumps(metadata or {})
        )

    def last_notes(self) -> dict:
        """Return the metadata of the highest committed batch, or an empty dict if there is none."""
        batch_ids = self.committed()
        if not batch_ids:
            return {}
        return json.loads(
            files.read_file(self.spark, f"{self.folder}/_commits/{batch_ids[-1]}")
        )

    def write(self, table_name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Overwrite the batch's partition of ``table_name`` and return the stored rows."""
        if batch_id < 0:
            raise ValueError(f"batch numbers start at 0, not {batch_id}")
        return overwrite_parquet(
            df, f"{self.folder}/{table_name}/{BATCH_COLUMN}={batch_id:d}"
        )

    def read(
        self, table_name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read all committed partitions of ``table_name``."""
        base_path = f"{self.folder}/{table_name}"
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        partition_paths = (
            f"{base_path}/{BATCH_COLUMN}={batch_id}"
            for batch_id in self._require_commits()
        )
        return reader.option("basePath", base_path).parquet(*partition_paths)

    def write_latest(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write the next version of a table that is fully overwritten by every batch.

        Writes alternate between two folders, so the last committed version stays intact.
        """
        return overwrite_parquet(df, self._turn(table_name, len(self.committed()) + 1))

    def read_latest(self, table_name: str, schema: StructType | str) -> DataFrame:
        """Read the last committed version written by :meth:`write_latest`."""
        path = self._turn(table_name, len(self._require_commits()))
        return self.spark.read.schema(schema).parquet(path)

    def _turn(self, table_name: str, commit_count: int) -> str:
        return f"{self.folder}/{table_name}/{'odd' if commit_count % 2 else 'even'}"

    def _require_commits(self) -> Sequence[int]:
        batch_ids = self.committed()
        if not batch_ids:
            raise FileNotFoundError(f"no batch has been committed in {self.folder}")
        return batch_ids
