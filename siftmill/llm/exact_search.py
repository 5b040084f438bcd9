"""Exact top-k inner product search using term-at-a-time scoring.

Rows are sparse vectors: a ``vec_id``, distinct ``terms`` and their integer ``weights``. Candidates
and queries are partitioned into blocks, and each task processes one block of each. It builds an
inverted index of its candidates, accumulates each query's weighted postings into a dense score
array, and selects the top k with a partial sort. The per-block results are then merged.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, explode, lit, sequence

from siftmill.llm.arrays import from_list_array, offsets_to_row_indices, run_offsets
from siftmill.llm.tables import checkpoint_and_release_shuffles
from siftmill.llm.vectors import block_count, filter_finite_vectors
from siftmill.operators.ordering import top_per_group

_INT64_INFO = np.iinfo(np.int64)

# Posting lists covering at least this fraction of a block are faster to add as dense columns.
_DENSITY_THRESHOLD = 0.25


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert embeddings to sparse rows, with indices as terms and ``floor(scale * x)`` as weights.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    weights_expr = f"transform(embedding, x -> floor({scale} * CAST(x AS double)))"
    return (
        filter_finite_vectors(embeddings)
        .selectExpr("vec_id", f"{weights_expr} AS dense")
        .selectExpr(
            "vec_id",
            "array_compact(transform(dense, (weight, at) -> IF(weight <> 0, at, NULL))) AS terms",
            "array_remove(dense, 0L) AS weights",
        )
    )


def find_top_matches(
    queries: DataFrame, candidates: DataFrame, k: int, block_weights: int = 1 << 21
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    All candidates except those with the query's own id are scored, even if they share no term.
    Ranks start at 1 and ties go to the smaller ``vec_id``. Duplicate queries and candidates count
    separately. Scores are clamped to the int64 range. The result is empty if either input is, and
    extra columns are ignored. ``block_weights`` is the approximate number of weights per block and
    does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    (queries, query_size), (candidates, candidate_size) = map(
        _with_row_ids, (queries, candidates)
    )
    query_blocks = max(math.ceil(query_size / block_weights), 1)
    candidate_blocks = block_count(spark, candidate_size, block_weights)

    def assign_block(num_blocks: int) -> Column:
        return (col("row") % num_blocks).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_tile(
        rows: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        replicated = rows.select(
            "*", query_block.alias("across"), candidate_block.alias("down")
        )
        return replicated.groupBy("across", "down")

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k)

    tiles = group_by_tile(
        queries, assign_block(query_blocks), explode_blocks(candidate_blocks)
    ).cogroup(
        group_by_tile(
            candidates, explode_blocks(query_blocks), assign_block(candidate_blocks)
        )
    )
    matches = tiles.applyInArrow(
        search, "row bigint, query_id bigint, vec_id bigint, score bigint"
    )
    merged = top_per_group(matches, ["row"], "score DESC, vec_id", k, "rank")
    return merged.select("query_id", "rank", "vec_id", "score")


def _with_row_ids(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add row ids and checkpoint, returning the rows and their total size (terms plus rows).

    The ids distribute rows evenly across blocks, including duplicates.
    """
    with_ids = rows.filter("vec_id IS NOT NULL").selectExpr(
        "CAST(vec_id AS bigint)",
        "terms",
        "CAST(weights AS array<bigint>)",
        "monotonically_increasing_id() + spark_partition_id() AS row",
    )
    checkpointed = checkpoint_and_release_shuffles(with_ids)
    return (
        checkpointed,
        checkpointed.selectExpr("coalesce(sum(array_size(terms) + 1), 0)").first()[0],
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    terms, offsets = from_list_array(queries["terms"])
    query_weights, _ = from_list_array(queries["weights"])
    candidate_weights, _ = from_list_array(candidates["weights"])

    max_product = math.prod(
        np.abs(side.astype(float)).max(initial=0)
        for side in (query_weights, candidate_weights)
    )
    dtype = (
        np.int64
        if max_product * np.diff(offsets).max(initial=0) < _INT64_INFO.max / 2
        else object
    )
    postings = _build_inverted_index(
        *from_list_array(candidates["terms"]), candidate_weights.astype(dtype)
    )

    matches = []
    query_keys = zip(
        queries["row"].to_pylist(), queries["vec_id"].to_pylist(), strict=True
    )
    for (row, query_id), (start, end) in zip(
        query_keys, pairwise(offsets), strict=True
    ):
        scores = np.zeros(len(ids), dtype)
        for term, weight in zip(
            terms[start:end], query_weights[start:end], strict=True
        ):
            if term in postings:
                indices, values = postings[term]
                scores[indices] += int(weight) * values
        non_self = np.flatnonzero(ids != query_id)
        scores = (
            scores[non_self].clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        )
        matches += [
            (row, query_id, ids[non_self[i]], scores[i])
            for i in _top_k_indices(scores, k)
        ]
    columns = np.array(matches, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["row", "query_id", "vec_id", "score"])


def _build_inverted_index(
    terms: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Map each term to the indices of the rows that contain it and their weights."""
    num_rows = len(offsets) - 1
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    indices = offsets_to_row_indices(offsets)[order]
    weights = weights[order]
    postings = {}
    for start, end in pairwise(run_offsets(terms)):
        posting = indices[start:end], weights[start:end]
        if end - start >= _DENSITY_THRESHOLD * num_rows:
            column = np.zeros(num_rows, weights.dtype)
            column[posting[0]] = posting[1]
            posting = slice(None), column
        postings[int(terms[start])] = posting
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in linear time; ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]
