"""An index of keys from earlier batches, laid out so that each new batch scans few of them.

Keys are issued sequentially, so a batch touches few *blocks* of keys with a common prefix. Segments
are sorted by block, so the scan skips the Parquet pages of all other blocks. Compaction is tiered:
every eighth segment merges the previous seven, every sixty-fourth also merges the previous seven
compacted segments, and so on. The number of segments read is logarithmic in the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from siftmill.functions.quoting import identifier
from siftmill.operators.frames import create_local_df
from siftmill.session import stage
from siftmill.sources.batches import BatchStore
from siftmill.sources.tables import overwrite_parquet

_SCHEMA = "row_key string, block bigint"
# Keys that differ only in their last five characters share a block.
_BLOCK = "xxhash64(left(row_key, length(row_key) - 5))"
_FAN_IN = 8
# A batch's blocks are grouped by this many leading bits, giving one min/max range per group.
_RANGE_BITS = 8


def _count_batches_in_segment(segment: int) -> int:
    return (
        _FAN_IN * _count_batches_in_segment(segment // _FAN_IN)
        if segment % _FAN_IN == 0
        else 1
    )


def get_active_segments(batch_count: int) -> list[int]:
    """Return the segments covering the keys of the first ``batch_count`` batches, newest first."""
    if not batch_count:
        return []
    return [
        batch_count,
        *get_active_segments(batch_count - _count_batches_in_segment(batch_count)),
    ]


@dataclass(frozen=True)
class KeyHistory:
    """Tracks the values of column ``key``, including null, in the committed batches of ``store``."""

    store: BatchStore
    key: str

    def admit(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's previously seen keys and record its new ones, visible after commit."""
        segment = len(self.store.committed()) + 1
        keys_df = stage(self._keys_of(batch_df).distinct())
        if segment == 1:
            seen_keys_df = self._read([])
            new_keys_df = keys_df
        else:
            seen_keys_df = stage(
                _join_on_hashed_key(self.nearby(batch_df), keys_df, "left_semi")
            )
            new_keys_df = _join_on_hashed_key(keys_df, seen_keys_df, "left_anti")
        to_compact = [
            n
            for n in get_active_segments(segment - 1)
            if n > segment - _count_batches_in_segment(segment)
        ]
        segment_df = new_keys_df.unionByName(self._read(to_compact)).orderBy(
            "block", "row_key"
        )
        overwrite_parquet(segment_df, self._path(segment))
        return seen_keys_df.select(col("row_key").alias(self.key))

    def nearby(self, batch_df: DataFrame) -> DataFrame:
        """Return the history pruned to the block ranges that could contain the batch's keys."""
        history_df = self._read(get_active_segments(len(self.store.committed())))
        leading_bits = shiftright("block", 64 - _RANGE_BITS)
        ranges_df = (
            self._keys_of(batch_df)
            .groupBy(leading_bits)
            .agg(F.min("block"), F.max("block"))
        )
        predicates = [
            f"block >= {low}L AND block <= {high}L"
            for _, low, high in ranges_df.collect()
        ]
        return history_df.filter(_build_balanced_or(predicates or ["false"]))

    def _keys_of(self, batch_df: DataFrame) -> DataFrame:
        keys_df = batch_df.selectExpr(f"{identifier(self.key)} AS row_key")
        return keys_df.selectExpr("row_key", f"{_BLOCK} AS block")

    def _path(self, segment: int) -> str:
        return f"{self.store.folder}/keys/{segment}"

    def _read(self, segments: Sequence[int]) -> DataFrame:
        if not segments:
            return create_local_df(self.store.spark, [], _SCHEMA)
        return self.store.spark.read.schema(_SCHEMA).parquet(*map(self._path, segments))


def _join_on_hashed_key(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe join. Keys share a prefix, so sorting by hash first is much faster."""
    join_condition = expr("xxhash64(row_key) = xxhash64(_other) AND row_key <=> _other")
    return left_df.join(right_df.selectExpr("row_key AS _other"), join_condition, how)


def _build_balanced_or(predicates: Sequence[str]) -> str:
    """Combine predicates in a balanced OR tree; a long chain would overflow the planner's stack."""
    if len(predicates) == 1:
        return predicates[0]
    mid = len(predicates) // 2
    return f"({_build_balanced_or(predicates[:mid])}) OR ({_build_balanced_or(predicates[mid:])})"
