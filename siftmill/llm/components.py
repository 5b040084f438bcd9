"""Connected components of a graph with 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siftmill.llm.tables import map_batches
from siftmill.operators.components import connected_components

# Maximum number of edges that a task buffers in memory.
MAX_EDGES_PER_TASK = 1_000_000


def components(edges: DataFrame, max_edges: int = MAX_EDGES_PER_TASK) -> DataFrame:
    """Label each ``node`` connected to another by the edges ``(a, b)`` with its ``component``.

    A component is identified by one of its members. Each task contracts its own edges to star
    graphs, ``max_edges`` at a time. The stars are then contracted across the cluster, in at most
    logarithmically many passes.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer, edge_count = [], 0
        for batch in batches:
            for start in range(0, len(batch), max_edges):
                chunk = batch.slice(start, max_edges)
                if edge_count + len(chunk) > max_edges:
                    yield _contract_to_stars(buffer)
                    buffer, edge_count = [], 0
                buffer.append(chunk)
                edge_count += len(chunk)
        if buffer:
            yield _contract_to_stars(buffer)

    # The first distributed pass picks roots by these same hashes, so it fully contracts each star.
    hashed = edges.selectExpr(
        "a", "b", "xxhash64(a, 0) AS of_a", "xxhash64(b, 0) AS of_b"
    )
    return connected_components(
        map_batches(hashed, contract_partition, "a bigint, b bigint")
    )


def _contract_to_stars(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    """Link each node to the member of its component that has the smallest hash.

    Vectorized union-find: attach each edge's larger root to the smaller, compress paths, and repeat.
    """

    def interleave_columns(src_col: str, dst_col: str) -> np.ndarray:
        return np.concatenate(
            [
                np.column_stack([batch[src_col], batch[dst_col]]).ravel()
                for batch in batches
            ]
        )

    nodes, first_indices, inverse = np.unique(
        interleave_columns("a", "b"), return_index=True, return_inverse=True
    )
    hash_order = np.argsort(interleave_columns("of_a", "of_b")[first_indices])
    nodes = nodes[hash_order]
    inverse = np.argsort(hash_order)[inverse]
    parents = np.arange(len(nodes))
    edges = inverse.reshape(-1, 2)
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return [nodes, nodes[parents]]
