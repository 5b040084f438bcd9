"""Pack many small records into a few large rows for shuffling between blocks.

A packed row (*parcel*) holds the destination ``block`` and one binary column per record field.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import lit, pmod

from siftmill.llm.arrays import run_offsets


def schema(*fields: str) -> str:
    return ", ".join(["block int", *(f"{name} binary" for name in fields)])


def pack(
    block_ids: np.ndarray, indices: np.ndarray | None = None, **fields: np.ndarray
) -> pa.Table:
    """Pack all records, or only those at ``indices``, into one row per destination block."""
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(block_ids[order])
    selected = order if indices is None else indices[order]
    groups = [selected[start:end] for start, end in pairwise(offsets)]
    packed = {
        name: pa.array((values[group].tobytes() for group in groups), pa.binary())
        for name, values in fields.items()
    }
    return pa.table(
        {"block": block_ids[order[offsets[:-1]]].astype(np.int32), **packed}
    )


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a packed binary column into a flat NumPy array."""
    return np.frombuffer(b"".join(payload.as_buffer() for payload in column), dtype)


def assign_blocks(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Add a ``block`` column that matches NumPy's ``key % num_blocks``."""
    return df.withColumn("block", pmod(key, lit(num_blocks)).cast("int"))


def cogroup_by_block(
    left: DataFrame, right: DataFrame, num_blocks: int
) -> PandasCogroupedOps:
    """Cogroup by ``block`` with one task per block, since even small blocks can be CPU-heavy."""
    left = left.repartitionById(num_blocks, "block")
    right = right.withColumnRenamed("block", "home").repartitionById(num_blocks, "home")
    return left.groupBy("block").cogroup(right.groupBy("home"))
