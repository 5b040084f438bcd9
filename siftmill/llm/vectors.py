"""Shared vector search helpers for filtering invalid rows, sizing blocks and building matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from siftmill.llm.arrays import from_list_array


def filter_finite_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` where both are non-null and all components are finite."""
    is_finite = "forall(embedding, x -> abs(x) < double('Infinity'))"
    valid_df = embeddings_df.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_df.selectExpr("CAST(vec_id AS bigint)", "embedding")


def block_count(spark: SparkSession, total_size: int, block_size: int) -> int:
    """Return the number of blocks needed to stay within ``block_size``, at least two per core."""
    return max(
        math.ceil(total_size / block_size), 2 * spark.sparkContext.defaultParallelism
    )


def as_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int, fill: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, padding each row to ``width`` with ``fill``."""
    return pad_ragged_array(*from_list_array(list_array), width, fill)


def pad_ragged_array(
    values: np.ndarray, offsets: np.ndarray, width: int, fill: int = 0
) -> np.ndarray:
    """Convert a ragged array to a matrix, padding each row to ``width`` with ``fill``."""
    if len(values) == (len(offsets) - 1) * width:
        return values.reshape(len(offsets) - 1, width)
    matrix = np.full((len(offsets) - 1, width), fill, values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
