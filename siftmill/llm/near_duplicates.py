"""Near-duplicate detection with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each text is represented as a sequence of word shingles, labelled with their occurrence index. For
each band, the sketch keeps the few shingles with the smallest hashes, in text order. Collisions
therefore depend on shingle order and frequency as well as set overlap.

Candidate pairs are verified by sequence alignment. Similarity is the fraction of alignment columns
that match: one minus the insertions and deletions per column. If no shingles are reordered or
repeated, this equals their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, every, monotonically_increasing_id

from siftmill.llm import arrays
from siftmill.llm.alignment import aligned_length
from siftmill.llm.linking import LshConfig, cluster_similar_items
from siftmill.llm.tables import (
    broadcast_if_small,
    doc_key,
    select_keyed_texts,
    map_batches,
    pack_and_deduplicate,
    checkpoint_and_release_shuffles,
)
from siftmill.llm.texts import Words, iter_chunks
from siftmill.operators.joins import GroupAggregates, lookup


def find_duplicate_clusters(
    docs: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each document.

    A cluster is a connected component of similar texts, identified by its smallest ``doc_id``. All
    other rows in the cluster are duplicates. Matching ignores case and whitespace differences.

    Null, empty and blank texts form one cluster. Texts shorter than a shingle match only exact
    duplicates, and very long texts are compared in full. A null ``doc_id`` sorts last, and among
    identical rows at most one is left unflagged. Empty input returns no rows, and other columns
    are ignored.
    """
    return _label_duplicates(docs, config).drop("doc_key")


def drop_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Keep one row per cluster from :func:`find_duplicate_clusters`, with all columns unchanged."""
    clustered = checkpoint_and_release_shuffles(
        _label_duplicates(docs, config).filter("class_size > 1")
    )
    drop_flags = clustered.groupBy("doc_key").agg(every("is_duplicate").alias("goes"))
    keys_to_drop = broadcast_if_small(
        checkpoint_and_release_shuffles(drop_flags.filter("goes").select("doc_key"))
    )
    deduplicated = pack_and_deduplicate(docs, doc_key(), clustered).join(
        keys_to_drop, "doc_key", "anti"
    )
    return deduplicated.select("document.*")


def order_minhash_buckets(
    shingles: np.ndarray, offsets: np.ndarray, config: LshConfig
) -> np.ndarray:
    """Compute each text's LSH bucket in each band from a ragged array of shingle hashes."""
    occurrence_hashes = arrays.mix64(
        shingles + _count_prior_occurrences(shingles, offsets)
    )
    # Order by the hash in the high 32 bits and recover the argmin from the low 32 bits.
    hash_bits = (occurrence_hashes | np.uint64(1 << 32)) & arrays.HIGH_32_MASK
    positions = np.arange(len(shingles), dtype=np.uint64)
    buckets = np.empty((len(offsets) - 1, config.bands), np.uint64)
    for band, multiplier in enumerate(arrays.odd_multipliers(config.bands)):
        keys = hash_bits * multiplier | positions
        selected = np.empty((config.rows, len(buckets)), np.int64)
        for indices in selected:
            min_positions = np.minimum.reduceat(keys, offsets[:-1]) & arrays.LOW_32_MASK
            # Pad texts that have too few shingles by repeating the last one.
            np.minimum(arrays.as_int64(min_positions), offsets[1:] - 1, out=indices)
            keys[indices] = np.iinfo(np.uint64).max
        buckets[:, band] = multiplier
        for indices in np.sort(selected, axis=0):
            buckets[:, band] = arrays.mix64(
                buckets[:, band] + occurrence_hashes[indices]
            )
    return arrays.as_int64(buckets)


def _count_prior_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each shingle within the same text."""
    keys = shingles + arrays.offsets_to_row_indices(offsets).astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    counts = np.empty(len(shingles), np.uint64)
    counts[order] = arrays.positions_in_runs(keys[order])
    return counts


def _label_duplicates(docs: DataFrame, config: LshConfig) -> DataFrame:
    """Label documents by cluster. Exact duplicates share one ``item``, the hash of their words."""
    texts = select_keyed_texts(docs)
    sketches = checkpoint_and_release_shuffles(
        _compute_sketches(texts, config).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    def load_shingles(candidates: DataFrame) -> DataFrame:
        candidate_keys = checkpoint_and_release_shuffles(
            candidates.select("doc_key", "item")
        )
        return _compute_shingles(
            texts.join(broadcast_if_small(candidate_keys), "doc_key"), config
        )

    labels = cluster_similar_items(
        sketches, load_shingles, aligned_length, config.threshold
    )
    rows = sketches.select("item", "doc_key", "doc_id", "row")
    rows = lookup(rows, labels, ["item"], "left", stored=True)
    rows = rows.withColumn("label", coalesce("label", "item"))
    agg_exprs = {
        "first": "min(struct(doc_id IS NULL, doc_id, doc_key, row))",
        "members": "count(*)",
    }
    clusters = GroupAggregates.of(
        rows, ["label"], agg_exprs, "row", having="members > 1"
    )
    return clusters.attach(rows, "left").selectExpr(
        "doc_id",
        "coalesce(first.doc_id, doc_id) AS class_id",
        "coalesce(members, 1) AS class_size",
        "coalesce(row <> first.row, false) AS is_duplicate",
        "doc_key",
    )


def _compute_sketches(texts: DataFrame, config: LshConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"].to_pylist())
            starts, ends = words.bounds[:-1], words.bounds[1:]
            shingles, offsets = words.shingles(starts, ends, config.shingle_words)
            buckets = arrays.matrix_to_list_array(
                order_minhash_buckets(shingles, offsets, config)
            )
            content_hashes = arrays.as_int64(words.hash(starts, ends))
            yield [
                chunk["doc_key"],
                chunk["doc_id"],
                content_hashes,
                np.diff(offsets),
                buckets,
            ]

    schema = (
        "doc_key bigint, doc_id bigint, item bigint, size bigint, buckets array<bigint>"
    )
    return map_batches(texts, sketch_batches, schema)


def _compute_shingles(texts: DataFrame, config: LshConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"].to_pylist())
            starts, ends = words.bounds[:-1], words.bounds[1:]
            shingles, offsets = words.shingles(starts, ends, config.shingle_words)
            yield [
                chunk["item"],
                arrays.to_list_array(arrays.as_int64(shingles), offsets),
            ]

    return map_batches(texts, shingle_batches, "item bigint, shingles array<bigint>")
