"""Maintain a typed table's current state across runs, upserts, replays and incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siftmill.operators.joins import split_by_bloom_filter, will_be_broadcast
from siftmill.operators.ordering import top_per_group
from siftmill.session import stage
from siftmill.sources.batches import BATCH_COLUMN, BatchStore
from siftmill.sources.tables import StoredTable

# Columns that order a row's versions, oldest first. Rows with null version columns are the oldest.
_VERSION_TYPES = {
    "recibido": "timestamp_ntz",
    "archivo_id": "bigint",
    "record_no": "int",
}
VERSION_COLUMNS = tuple(_VERSION_TYPES)


class TypedTable(StoredTable):
    """A merge-on-read table consisting of the last full load and a log of later changes.

    Changes are appended without rewriting files, so write cost scales with the change size. Reads
    take the latest version of each changed key, so duplicate and out-of-order changes are safe.
    Overwriting the table supersedes all its changes.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        super().__init__(spark, folder)
        self.key = key

    def _changes(self) -> BatchStore:
        return BatchStore(self.spark, f"{self.folder}/changes/{self.version()}")

    def read_loaded(self) -> DataFrame:
        """Read the last full load without applying later changes."""
        return super().read()

    def read_versioned(self) -> DataFrame:
        """Read the current rows, including :data:`VERSION_COLUMNS`."""
        base_df = _add_null_version_columns(self.read_loaded())
        change_log = self._changes()
        if not change_log.committed():
            return base_df
        changes_df = change_log.read("rows", base_df.schema).drop(BATCH_COLUMN)
        return base_df.join(changes_df, self.key, "left_anti").unionByName(
            self._latest(changes_df)
        )

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.read_versioned().drop(*VERSION_COLUMNS)

    def has_many_changes(self) -> bool:
        """Return whether too many keys changed to broadcast, forcing a shuffle on every read."""
        change_log = self._changes()
        if not change_log.committed():
            return False
        return not will_be_broadcast(change_log.read("rows").select(self.key))

    def merge(self, updates_df: DataFrame) -> None:
        """Atomically upsert typed rows, which must include :data:`VERSION_COLUMNS`."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored in {self.folder}")
        change_log = self._changes()
        batch_id = len(change_log.committed())
        change_log.write("rows", batch_id, self._latest(updates_df))
        change_log.commit(batch_id)

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` with new keys. Only stored keys that may match are shuffled."""
        df = stage(df)
        stored_keys_df = self.read().select(self.key)
        if not will_be_broadcast(stored_keys_df):
            stored_keys_df, _ = split_by_bloom_filter(stored_keys_df, df, [self.key])
        return df.join(stored_keys_df, self.key, "left_anti")

    def insert_new(self, df: DataFrame) -> None:
        """Insert typed rows with new keys (see :meth:`lacking`). Keys in ``df`` must be unique."""
        if self.exists():
            self.merge(_add_null_version_columns(self.lacking(df)))
        else:
            self.replace(df)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        newest_first = ", ".join(f"{name} DESC" for name in VERSION_COLUMNS)
        return top_per_group(versions_df, [self.key], newest_first, 1, "_age").drop(
            "_age"
        )


def _add_null_version_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in _VERSION_TYPES.items()}
    )
