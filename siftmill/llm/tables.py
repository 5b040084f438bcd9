"""Helpers for intermediate tables and for joining operator results back to documents.

Operators work on narrow rows that identify a document by ``doc_key``, a content hash. Text is
shuffled only when the results are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftmill.operators.joins import GroupAggregates, split_by_bloom_filter
from siftmill.operators.ordering import top_per_group
from siftmill.session import releasing_shuffles, stage

# At most about 60 MB in memory, assuming a few numeric columns per row.
BROADCAST_ROWS = 1_000_000

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and release its upstream shuffle files.

    Those files are never read again and would otherwise accumulate across iterations.
    """
    with releasing_shuffles(df.sparkSession):
        return stage(df)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within ``BROADCAST_ROWS``. Assumes fixed-width rows."""
    row_count = df.count() if row_count is None else row_count
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def join_selective_summary(summary: GroupAggregates, df: DataFrame) -> DataFrame:
    """Join the aggregates in ``summary`` to the distinct rows of ``df`` in matching groups.

    Intended for summaries with few groups: a Bloom filter drops most other rows before the shuffle.
    """
    summary = replace(
        summary, per_lane=checkpoint_and_release_shuffles(summary.per_lane)
    )
    candidates_df, _ = split_by_bloom_filter(df, summary.per_lane, summary.keys)
    return summary.attach(candidates_df.distinct())


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def text_or_empty() -> Column:
    """Return :func:`valid_text` with nulls replaced by empty strings."""
    return coalesce(valid_text(), lit("")).alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_key(*extra_cols: str) -> Column:
    """Return a hash key that distinguishes documents with a null or duplicate ``doc_id``.

    Identical rows share the same key.
    """
    return xxhash64(doc_id(), text_or_empty(), *extra_cols).alias("doc_key")


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_key``, ``doc_id`` and a non-null ``text``."""
    return docs_df.select(doc_key(), doc_id(), text_or_empty())


def pack_and_deduplicate(
    docs_df: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row per ``doc_key``, with all input columns packed into a ``document`` struct.

    ``keys_df`` must contain every row's ``doc_key``. Only rows with duplicate keys are compared.
    """
    packed_df = docs_df.select(key, struct("*").alias("document"))
    duplicate_keys_df = checkpoint_and_release_shuffles(
        keys_df.groupBy("doc_key").count().where("count > 1").select("doc_key")
    )
    if not (num_duplicate_keys := duplicate_keys_df.count()):
        return packed_df
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df, num_duplicate_keys)
    duplicates_df = packed_df.join(duplicate_keys_df, "doc_key", "semi")
    deduped_df = top_per_group(
        duplicates_df, ["doc_key"], "xxhash64(to_json(document))", 1, "copy"
    )
    return packed_df.join(duplicate_keys_df, "doc_key", "anti").unionByName(
        deduped_df.drop("copy")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batch bytes to keep batches of long texts small, unless a limit is already set."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition and cast the lists of columns it yields to ``schema``."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)
