"""Deduplicate passages across documents using paragraph-level MinHash LSH.

Paragraphs (lines) that collide in a band are verified by the exact Jaccard similarity of their
shingles and clustered into connected components. Each component is kept only in its earliest
document. Short lines can repeat by chance, so they are removed only when adjacent duplicates total
at least ``min_words`` words.

Paragraph similarity misses passages copied into the middle of another paragraph. To catch these,
each window of ``min_words`` words is also bucketed by its smallest hash, the *minimizer* (the
``anchor`` column), on which identical windows always collide. Adjacent windows usually share a
minimizer and are shuffled as one *minimizer span*. Later copies of a span are removed in full. The
first copy is compared window by window, and only if other spans have the same minimizer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from siftmill.llm import arrays
from siftmill.llm.linking import LshConfig, cluster_similar_items
from siftmill.llm.tables import (
    join_selective_summary,
    broadcast_if_small,
    doc_id,
    doc_key,
    select_keyed_texts,
    map_batches,
    checkpoint_and_release_shuffles,
    valid_text,
)
from siftmill.llm.texts import Words, iter_chunks
from siftmill.operators.joins import GroupAggregates, lookup

# A span of words in a document, with its content hash in ``item``.
_SPAN_SCHEMA = "doc_key bigint, doc_id bigint, start int, end int, item bigint"
_SPAN_COLUMNS = ("doc_key", "doc_id", "start", "end", "item")


def deduplicate_passages(
    docs: DataFrame, min_words: int = 50, config: LshConfig = LshConfig(recall=0.999)
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller ``doc_id``.

    A duplicate is a paragraph clustered with one in an earlier document, or any span of
    ``min_words`` words that appears verbatim in an earlier document, at any position. Adjacent
    duplicates are merged, and merged spans shorter than ``min_words`` words are kept.
    Case, whitespace and repetition within a single document are ignored.

    Returns one row per document: ``doc_id``, ``removed_words``, the ``removed`` spans (``start``
    and exclusive ``end`` in code points) and the remaining ``text``. Null and empty texts are
    unchanged, and very long texts are searched in full. Null IDs sort last, by text hash. Rows
    that share an ID count as one document, and identical rows get the same result. Empty input
    returns no rows, and other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_keyed_texts(docs)
    sketches = checkpoint_and_release_shuffles(
        _compute_sketches(texts, min_words, config)
    )
    paragraphs = _cluster_paragraphs(sketches.filter("anchor IS NULL"), texts, config)
    collisions = _find_minimizer_collisions(sketches.filter("anchor IS NOT NULL"))
    spans = checkpoint_and_release_shuffles(
        paragraphs.withColumn("varies", lit(False)).unionByName(collisions)
    )
    spans = checkpoint_and_release_shuffles(
        _flag_later_occurrences(spans)
        .filter("is_later OR varies")
        .drop("doc_id", "item")
    )
    windows = checkpoint_and_release_shuffles(
        _sliding_windows(_with_spans(texts, spans.filter("NOT is_later")), min_words)
    )
    flagged = spans.unionByName(
        _flag_later_occurrences(windows), allowMissingColumns=True
    )
    duplicates = _merged(flagged.filter("is_later").select("doc_key", "start", "end"))
    removals = checkpoint_and_release_shuffles(
        duplicates.filter(col("end") - col("start") >= min_words)
    )
    return _cut(
        _with_spans(docs.select(doc_key(), doc_id(), valid_text()), removals, "left")
    )


def minhash_buckets(
    shingles: np.ndarray, offsets: np.ndarray, config: LshConfig
) -> np.ndarray:
    """Compute each paragraph's LSH bucket in each band from a ragged array of shingle hashes."""
    hashes = shingles.astype(np.uint32)
    multipliers = arrays.odd_multipliers(config.rows * config.bands)
    minhashes = [
        np.minimum.reduceat(hashes * multiplier, offsets[:-1])
        for multiplier in multipliers.astype(np.uint32)
    ]
    buckets = multipliers[: config.bands, None]
    for row in np.reshape(minhashes, (config.rows, config.bands, len(offsets) - 1)):
        buckets = arrays.mix64(buckets + row)
    return arrays.as_int64(buckets).T


def find_minimizer_spans(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and minimizer of each maximal run of windows sharing a minimizer."""
    shingle_size = max(window_size // 3, 1)
    hashes = words.hash(slice(None, -shingle_size), slice(shingle_size, None))
    rolling_min = hashes & arrays.HIGH_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    target_width = window_size - shingle_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    starts = arrays.concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window_size + 1, 0)
    )
    min_positions = arrays.as_int64(rolling_min[starts] & arrays.LOW_32_MASK)
    offsets = arrays.run_offsets(min_positions)
    return (
        starts[offsets[:-1]],
        starts[offsets[1:] - 1] + window_size,
        hashes[min_positions[offsets[:-1]]],
    )


def _build_span_columns(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> list:
    """Build the ``_SPAN_SCHEMA`` columns for the given word spans in a chunk."""
    row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    doc_offsets = words.bounds[row_indices]
    content_hashes = arrays.as_int64(words.hash(starts, ends))
    documents = chunk.select(["doc_key", "doc_id"]).take(row_indices)
    return [
        *documents.columns,
        starts - doc_offsets,
        ends - doc_offsets,
        content_hashes,
    ]


def _compute_sketches(texts: DataFrame, min_words: int, config: LshConfig) -> DataFrame:
    """Return paragraphs with ``size`` and ``buckets``, and minimizer spans with ``anchor``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"].to_pylist())
            line_offsets = words.line_bounds()
            starts, ends = line_offsets[:-1], line_offsets[1:]
            shingles, offsets = _shingle_sets(words, starts, ends, config)
            buckets = arrays.matrix_to_list_array(
                minhash_buckets(shingles, offsets, config)
            )
            nulls = pa.nulls(len(starts))
            yield [
                *_build_span_columns(chunk, words, starts, ends),
                np.diff(offsets),
                buckets,
                nulls,
            ]

            starts, ends, minimizers = find_minimizer_spans(words, min_words)
            nulls = pa.nulls(len(starts))
            yield [
                *_build_span_columns(chunk, words, starts, ends),
                nulls,
                nulls,
                arrays.as_int64(minimizers),
            ]

    return map_batches(
        texts,
        sketch_batches,
        f"{_SPAN_SCHEMA}, size bigint, buckets array<bigint>, anchor bigint",
    )


def _shingle_sets(
    words: Words, starts: np.ndarray, ends: np.ndarray, config: LshConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each word span as a ragged array."""
    shingles, offsets = words.shingles(starts, ends, config.shingle_words)
    keys = shingles + arrays.offsets_to_row_indices(offsets).astype(np.uint64)
    order = np.argsort(keys)
    unique_indices = np.sort(order[arrays.run_offsets(keys[order])[:-1]])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _with_spans(texts: DataFrame, spans: DataFrame, how: str = "inner") -> DataFrame:
    """Add each document's checkpointed ``spans`` as a sorted array, bounded by its word count."""
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    spans_by_doc = spans.groupBy("doc_key").agg(sorted_spans)
    return texts.join(broadcast_if_small(spans_by_doc, spans.count()), "doc_key", how)


def _locate_spans(chunk: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return a chunk's words and the chunk-relative start and end offsets of its ``spans``."""
    words = Words(chunk["text"].to_pylist())
    doc_offsets = np.repeat(
        words.bounds[:-1], chunk["spans"].value_lengths().to_numpy()
    )
    starts, ends = (
        doc_offsets + field.to_numpy() for field in chunk["spans"].flatten().flatten()
    )
    return words, starts, ends


def _cluster_paragraphs(
    paragraphs: DataFrame, texts: DataFrame, config: LshConfig
) -> DataFrame:
    """Return paragraph spans with one ``item`` per cluster of similar paragraphs.

    Cluster labels are rehashed so they do not collide with the ``item`` of a minimizer span.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            words, starts, ends = _locate_spans(chunk)
            shingles, offsets = _shingle_sets(words, starts, ends, config)
            shingle_lists = arrays.to_list_array(arrays.as_int64(shingles), offsets)
            yield [arrays.as_int64(words.hash(starts, ends)), shingle_lists]

    def load_shingles(candidates: DataFrame) -> DataFrame:
        candidate_spans = checkpoint_and_release_shuffles(
            candidates.select("doc_key", "start", "end")
        )
        texts_with_spans = _with_spans(texts, candidate_spans)
        return map_batches(
            texts_with_spans, shingle_batches, "item bigint, shingles array<bigint>"
        )

    def count_shared_shingles(
        left: np.ndarray, right: np.ndarray, _min_matches: int
    ) -> int:
        return len(np.intersect1d(left, right, assume_unique=True))

    labels = cluster_similar_items(
        paragraphs, load_shingles, count_shared_shingles, config.threshold
    )
    labelled = lookup(
        paragraphs.select(*_SPAN_COLUMNS), labels, ["item"], "left", stored=True
    )
    return labelled.withColumn("item", xxhash64(coalesce("label", "item"))).drop(
        "label"
    )


def _find_minimizer_collisions(spans: DataFrame) -> DataFrame:
    """Return spans whose minimizer is in multiple documents. ``varies`` flags differing text."""
    spans = spans.select(*_SPAN_COLUMNS, "anchor")
    agg_exprs = {
        "spread": "min(doc_key) <> max(doc_key)",
        "varies": "min(item) <> max(item)",
    }
    shared_minimizers = GroupAggregates.of(
        spans, ["anchor"], agg_exprs, "doc_key", having="spread"
    )
    return join_selective_summary(shared_minimizers, spans).select(
        *_SPAN_COLUMNS, "varies"
    )


def _sliding_windows(texts_with_spans: DataFrame, window_size: int) -> DataFrame:
    """Return every window of ``window_size`` words within each document's ``spans``."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            words, starts, ends = _locate_spans(chunk)
            starts = arrays.concat_ranges(starts, ends - starts - window_size + 1)
            yield _build_span_columns(chunk, words, starts, starts + window_size)

    return map_batches(texts_with_spans, generate_windows, _SPAN_SCHEMA)


def _flag_later_occurrences(spans: DataFrame) -> DataFrame:
    """Add ``is_later``, which is true if the span's ``item`` appears in an earlier document."""
    sort_key = f"coalesce(doc_id, {2**63 - 1} - (doc_key >>> 8))"
    agg_exprs = {"first": f"min({sort_key})", "last": f"max({sort_key})"}
    repeated_items = GroupAggregates.of(
        spans, ["item"], agg_exprs, "doc_key", having="first < last"
    )
    is_later = f"coalesce({sort_key} > first, false) AS is_later"
    return repeated_items.attach(spans, "left").selectExpr(
        "* EXCEPT (first, last)", is_later
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = "PARTITION BY doc_key ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr("*", f"IF(start <= {prev_max_end}, NULL, start) AS opening")
        .selectExpr("doc_key", f"max(opening) OVER ({window_spec}) AS start", "end")
        .groupBy("doc_key", "start")
        .agg(F.max("end").alias("end"))
    )


def _cut(texts_with_spans: DataFrame) -> DataFrame:
    def remove_spans(
        text: str | None, spans: list[dict] | None
    ) -> tuple[int, list, str | None]:
        if not spans:
            return 0, [], text
        words = Words([text])
        char_ranges = [words.extent(0, span["start"], span["end"]) for span in spans]
        offsets = [
            0,
            *(offset for char_range in char_ranges for offset in char_range),
            len(text),
        ]
        remaining_text = "".join(
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
        return (
            sum(span["end"] - span["start"] for span in spans),
            char_ranges,
            remaining_text,
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            results = map(
                remove_spans, batch["text"].to_pylist(), batch["spans"].to_pylist()
            )
            yield [batch["doc_id"], *zip(*results, strict=True)]

    spans_type = "array<struct<start: int, end: int>>"
    schema = f"doc_id bigint, removed_words bigint, removed {spans_type}, text string"
    return map_batches(texts_with_spans, process_batches, schema)
