"""Approximate k-nearest-neighbour graph built with NN-descent (Dong, Charikar and Li, 2011).

A node's *neighbourhood* consists of the node, its current nearest neighbours, and a sample of its
reverse neighbours. Each iteration joins neighbourhoods to their members' vectors and compares the
members pairwise (the local join), so each node keeps the nearest of its neighbours' neighbours.

Neighbourhood size is bounded regardless of in-degree, and identical vectors share one node.
Neighbourhoods are processed in blocks, and each vector is shuffled once to each block that needs
it, packed together with other vectors.

With random initialisation, the number of iterations grows with the table. Large tables are
therefore initialised from overlapping *cells* centred on a bounded sample of the nodes.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructType

from siftmill.llm import arrays, parcels
from siftmill.llm.tables import checkpoint_and_release_shuffles
from siftmill.llm.vectors import (
    as_matrix,
    block_count,
    filter_finite_vectors,
    pad_ragged_array,
)
from siftmill.operators.frames import create_local_df
from siftmill.operators.ordering import top_per_group

log = logging.getLogger(__name__)

# Vector components per block in the worst case, where no neighbourhoods share a member.
_COMPONENTS_PER_BLOCK = 100_000_000
_NEIGHBOURHOODS_PER_BLOCK = 32_768
_NEIGHBOURHOOD_BATCH_SIZE = 16
_MAX_PENDING_CANDIDATES = 1 << 20

_CELLS_PER_NODE = 8
_CELL_SIZE = 3072
_MAX_CELLS = 8192
_POINT_BATCH_SIZE = 128

_CANDIDATES_SCHEMA = parcels.schema("owner", "other", "distance")
_NEIGHBOURS_SCHEMA = "node bigint, near array<bigint>, distances array<float>, fresh array<boolean>, radius float"


@dataclass(frozen=True)
class NeighbourGraph:
    """Three checkpointed DataFrames keyed by ``node``, the hash of a vector.

    ``circles`` holds each node's neighbourhood, and ``dimensions`` is the maximum vector length.
    """

    rows: DataFrame
    vectors: DataFrame
    circles: DataFrame
    dimensions: int


def graph_nodes(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``node`` for rows with a finite, non-zero vector."""
    valid = filter_finite_vectors(embeddings).filter("exists(embedding, x -> x <> 0)")
    return valid.withColumn("node", xxhash64(col("embedding").cast("array<double>")))


def build_graph(
    embeddings: DataFrame, degree: int = 32, settled: float = 0.1
) -> NeighbourGraph:
    """Build a graph with ``degree`` neighbours per node, using Euclidean distance.

    Iteration stops once the fraction of new neighbours is at most ``settled``. Convergence is
    guaranteed because a neighbour is only ever replaced by a closer one. Rows are skipped if the
    ID is null or the vector is null, zero or has a null or non-finite component. Shorter vectors
    are zero-padded. Empty input produces an empty graph, and other columns are ignored.
    """
    if degree < 1 or not 0 <= settled <= 1:
        raise ValueError("degree must be positive and settled must lie in [0, 1]")
    nodes = graph_nodes(embeddings)
    rows = checkpoint_and_release_shuffles(nodes.select("node", "vec_id"))
    vectors = checkpoint_and_release_shuffles(
        nodes.select("node", "embedding").dropDuplicates(["node"])
    )
    num_nodes, dimensions = vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    block_size = math.ceil(_COMPONENTS_PER_BLOCK / (2 * degree + 1) / dimensions)
    num_blocks = block_count(
        embeddings.sparkSession, num_nodes, min(block_size, _NEIGHBOURHOODS_PER_BLOCK)
    )

    neighbours = create_local_df(embeddings.sparkSession, [], _NEIGHBOURS_SCHEMA)
    if num_nodes > _CELLS_PER_NODE * _CELL_SIZE:
        candidates = _local_join_cells(
            _assign_cells(vectors, num_nodes, dimensions),
            num_blocks,
            degree,
            dimensions,
        )
    else:
        neighbourhoods = _random_neighbourhoods(vectors, num_nodes, degree)
        candidates = _local_join_neighbourhoods(
            neighbourhoods,
            _with_radius(vectors, neighbours),
            num_blocks,
            degree,
            dimensions,
        )
    for iteration in itertools.count():
        neighbours = checkpoint_and_release_shuffles(
            _update_neighbours(candidates, neighbours, num_blocks, degree)
        )
        neighbourhoods = checkpoint_and_release_shuffles(
            _circles(neighbours, degree, seed=iteration)
        )
        num_updates = (
            neighbours.selectExpr("sum(size(array_remove(fresh, false)))").first()[0]
            or 0
        )
        log.info(
            "iteration %d: %d new neighbours of %d nodes",
            iteration,
            num_updates,
            num_nodes,
        )
        if num_updates <= settled * degree * num_nodes:
            break
        candidates = _local_join_neighbourhoods(
            neighbourhoods,
            _with_radius(vectors, neighbours),
            num_blocks,
            degree,
            dimensions,
        )
    return NeighbourGraph(
        rows, vectors, neighbourhoods.select("node", "members"), dimensions
    )


def _assign_cells(vectors: DataFrame, num_nodes: int, dimensions: int) -> DataFrame:
    """Assign each node a ``cell`` per nearest sampled centre, and a size-bounded ``part`` of it."""
    num_cells = min(math.ceil(num_nodes * _CELLS_PER_NODE / _CELL_SIZE), _MAX_CELLS)
    centres = as_matrix(
        vectors.orderBy("node").limit(num_cells).toArrow()["embedding"], dimensions
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["embedding"], dimensions)
            cells = _nearest_indices(points, centres, _CELLS_PER_NODE)
            yield batch.append_column("cells", arrays.matrix_to_list_array(cells))

    schema = StructType(list(vectors.schema)).add("cells", ArrayType(IntegerType()))
    assigned = checkpoint_and_release_shuffles(
        vectors.mapInArrow(assign_batches, schema)
    )
    members = assigned.selectExpr("node", "embedding", "explode(cells) AS cell")
    salt_expr = f"pmod(xxhash64(node, cell), greatest(bigint(round(count / {_CELL_SIZE})), 1)) AS part"
    with_cell_size = members.join(broadcast(members.groupBy("cell").count()), "cell")
    return with_cell_size.selectExpr("cell", salt_expr, "node", "embedding")


def _nearest_indices(points: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest ``candidates``, at float32 precision."""
    origin = candidates.mean(axis=0, dtype=np.float64)
    k = min(k, len(candidates))
    points = points - origin
    candidates = candidates - origin
    scale = max(np.abs(points).max(initial=0), np.abs(candidates).max()) or 1
    points = (points / scale).astype(np.float32)
    candidates = (candidates / scale).astype(np.float32)
    half_sq_norms = np.square(candidates).sum(axis=1) / 2
    indices = np.zeros((len(points), k), np.int32)
    for start in range(0, len(points), _POINT_BATCH_SIZE):
        chunk = slice(start, start + _POINT_BATCH_SIZE)
        indices[chunk] = np.argpartition(
            half_sq_norms - points[chunk] @ candidates.T, k - 1
        )[:, :k]
    return indices


def _local_join_cells(
    cells: DataFrame, num_blocks: int, degree: int, dimensions: int
) -> DataFrame:
    """Return each node's nearest neighbours within each of its cells, packed by block."""

    def join_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        nodes = cell["node"].to_numpy()
        points = as_matrix(cell["embedding"], dimensions).astype(np.float64)
        nearest = _nearest_indices(points, points, degree + 1)
        diffs = (points[column] - points for column in nearest.T)
        distances = np.sqrt(
            [np.einsum("md,md->m", diff, diff) for diff in diffs]
        ).T.astype(np.float32)
        not_self = nearest != np.arange(len(nodes))[:, None]
        src = nodes[np.nonzero(not_self)[0]]
        dst = nodes[nearest[not_self]]
        return parcels.pack(
            src % num_blocks, owner=src, other=dst, distance=distances[not_self]
        )

    return cells.groupBy("cell", "part").applyInArrow(join_cell, _CANDIDATES_SCHEMA)


def _random_neighbourhoods(
    vectors: DataFrame, num_nodes: int, degree: int
) -> DataFrame:
    """Hash-partition the nodes twice with different seeds to get overlapping neighbourhoods."""
    num_groups = max(math.ceil(num_nodes / (2 * degree)), 1)
    group_exprs = (
        f"xxhash64(pmod(xxhash64(node, {seed}), {num_groups}), {seed})"
        for seed in range(2)
    )
    assigned = vectors.selectExpr(
        f"explode(array({', '.join(group_exprs)})) AS node", "node AS member"
    )
    neighbourhoods = assigned.groupBy("node").agg(
        sort_array(collect_list("member")).alias("members")
    )
    return neighbourhoods.selectExpr("*", "array_repeat(true, size(members)) AS fresh")


def _circles(known: DataFrame, degree: int, seed: int) -> DataFrame:
    """Build each node's neighbourhood. ``fresh`` flags ``members`` added in the last iteration."""
    edges = known.selectExpr(
        "node AS member", "inline(arrays_zip(near, fresh)) AS (node, fresh)"
    )
    sampled_edges = top_per_group(
        edges, ["node"], f"xxhash64(node, member, {seed})", degree, "place"
    )
    reverse_neighbours = sampled_edges.groupBy("node").agg(
        expr("collect_list(struct(member, fresh)) AS admirers")
    )
    return known.join(reverse_neighbours, "node", "left").selectExpr(
        "node",
        "concat(array(node), near, coalesce(admirers.member, array())) AS members",
        "concat(array(false), fresh, coalesce(admirers.fresh, array())) AS fresh",
    )


def _with_radius(vectors: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``radius``, the exclusive upper bound on the distance to a new neighbour."""
    return vectors.join(known.select("node", "radius"), "node", "left").fillna(
        {"radius": math.inf}
    )


def _local_join_neighbourhoods(
    neighbourhoods: DataFrame,
    vectors: DataFrame,
    num_blocks: int,
    degree: int,
    dimensions: int,
) -> DataFrame:
    """Return each member's nearest candidates from each block's neighbourhoods, as packed rows."""
    is_float32 = vectors.schema["embedding"].dataType.elementType == FloatType()
    dtype = np.float32 if is_float32 else np.float64

    def request_vectors(block: pa.Table) -> pa.Table:
        member_ids = arrays.distinct(arrays.from_list_array(block["members"])[0])
        requests = parcels.pack(member_ids % num_blocks, wanted=member_ids)
        return requests.append_column(
            "sender", pa.repeat(block["block"][0], len(requests))
        )

    def fetch_vectors(requests: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        requested_ids = parcels.unpack(requests["wanted"], np.int64)
        indices = np.searchsorted(block["node"].to_numpy(), requested_ids)
        request_sizes = (
            pc.binary_length(requests["wanted"]).to_numpy() // requested_ids.itemsize
        )
        return parcels.pack(
            np.repeat(requests["sender"].to_numpy(), request_sizes),
            indices,
            nodes=block["node"].to_numpy(),
            radii=block["radius"].to_numpy(),
            points=as_matrix(block["embedding"], dimensions).astype(dtype),
        )

    def join_block(block: pa.Table, members: pa.Table) -> pa.Table:
        nodes = parcels.unpack(members["nodes"], np.int64)
        radius = parcels.unpack(members["radii"], np.float32)
        points = parcels.unpack(members["points"], dtype).reshape(-1, dimensions)
        src, dst, distance = _generate_candidates(
            block.sort_by("node"), nodes, points, radius, degree
        )
        return parcels.pack(src % num_blocks, owner=src, other=dst, distance=distance)

    neighbourhoods = parcels.assign_blocks(neighbourhoods, "node", num_blocks)
    requests = neighbourhoods.groupBy("block").applyInArrow(
        request_vectors, f"{parcels.schema('wanted')}, sender int"
    )
    cogrouped = parcels.cogroup_by_block(
        requests, parcels.assign_blocks(vectors, "node", num_blocks), num_blocks
    )
    member_vectors = cogrouped.applyInArrow(
        fetch_vectors, parcels.schema("nodes", "radii", "points")
    )
    return parcels.cogroup_by_block(
        neighbourhoods, member_vectors, num_blocks
    ).applyInArrow(join_block, _CANDIDATES_SCHEMA)


def _generate_candidates(
    neighbourhoods: pa.Table,
    nodes: np.ndarray,
    points: np.ndarray,
    radius: np.ndarray,
    degree: int,
) -> list[np.ndarray]:
    """Return source, destination and distance arrays for each member's nearest candidates."""
    order = np.argsort(nodes)
    nodes, radius = nodes[order], radius[order]
    members, offsets = arrays.from_list_array(neighbourhoods["members"])
    width = int(np.diff(offsets).max())
    indices = pad_ragged_array(np.searchsorted(nodes, members), offsets, width, fill=-1)
    is_new = as_matrix(neighbourhoods["fresh"], width)

    buffer, num_pending = [], 0
    for start in range(0, len(indices), _NEIGHBOURHOOD_BATCH_SIZE):
        chunk = slice(start, start + _NEIGHBOURHOOD_BATCH_SIZE)
        buffer.append(
            _pairs_within_radius(
                indices[chunk], is_new[chunk], points[order[indices[chunk]]], radius
            )
        )
        num_pending += len(buffer[-1][0])
        if num_pending > max(
            _MAX_PENDING_CANDIDATES, len(buffer[0][0])
        ) or chunk.stop >= len(indices):
            candidates = [
                np.concatenate(column) for column in zip(*buffer, strict=True)
            ]
            top_k = _top_k_per_node(*candidates, degree)
            buffer, num_pending = [[column[top_k] for column in candidates]], 0
    src, dst, distance = buffer[0]
    return [nodes[src], nodes[dst], distance]


def _pairs_within_radius(
    places: np.ndarray, fresh: np.ndarray, points: np.ndarray, radius: np.ndarray
) -> list[np.ndarray]:
    """Return member pairs within the source node's radius, with their distances.

    Pairs with no new member are skipped because they have already been compared.
    """
    # Centre on one member to preserve precision for small distances in a tight cluster.
    centred = points.astype(np.float64) - points[:, :1]
    sq_norms = np.einsum("cmd,cmd->cm", centred, centred)
    sq_distances = (
        sq_norms[:, :, None]
        + sq_norms[:, None, :]
        - 2 * (centred @ centred.transpose(0, 2, 1))
    )
    in_radius = sq_distances < np.square(radius[places], dtype=np.float64)[:, :, None]
    group, i, j = np.nonzero(in_radius & (fresh[:, :, None] | fresh[:, None, :]))
    src = places[group, i].astype(np.int32)
    dst = places[group, j].astype(np.int32)
    distance = np.sqrt(sq_distances[group, i, j].clip(min=0)).astype(np.float32)
    is_valid = (src != dst) & (np.minimum(src, dst) >= 0)
    return [src[is_valid], dst[is_valid], distance[is_valid]]


def _top_k_per_node(
    owner: np.ndarray, other: np.ndarray, distance: np.ndarray, degree: int
) -> np.ndarray:
    """Return the indices of each node's ``degree`` shortest edges, ordered by node and distance.

    Edges are deduplicated, keeping the first occurrence.
    """
    owner = owner.astype(np.int64)
    _, unique_indices = np.unique(owner << 32 | other, return_index=True)
    # Non-negative floats have the same sort order as their integer bit patterns.
    sort_keys = owner[unique_indices] << 32 | np.abs(distance[unique_indices]).view(
        np.int32
    )
    ordered = unique_indices[np.argsort(sort_keys, kind="stable")]
    return ordered[arrays.positions_in_runs(owner[ordered]) < degree]


def _neighbour_lists(src: np.ndarray, **columns: np.ndarray) -> pa.Table:
    offsets = arrays.run_offsets(src)
    list_columns = {
        name: arrays.to_list_array(values, offsets) for name, values in columns.items()
    }
    return pa.table({"node": src[offsets[:-1]], **list_columns})


def _update_neighbours(
    candidates: DataFrame, known: DataFrame, num_blocks: int, degree: int
) -> DataFrame:
    """Merge candidates (at most ``degree`` per node from each upstream group) into ``known``."""

    def merge_block(current: pa.Table, incoming: pa.Table) -> pa.Table:
        def append_candidates(values: np.ndarray, field: str) -> np.ndarray:
            return np.concatenate(
                [values, parcels.unpack(incoming[field], values.dtype)]
            )

        current_dst, offsets = arrays.from_list_array(current["near"])
        src = append_candidates(
            current["node"].to_numpy()[arrays.offsets_to_row_indices(offsets)], "owner"
        )
        dst = append_candidates(current_dst, "other")
        distances = append_candidates(
            arrays.from_list_array(current["distances"])[0], "distance"
        )
        top_k = _top_k_per_node(
            arrays.dense_ranks(src), arrays.dense_ranks(dst), distances, degree
        )
        src = src[top_k]
        distances = distances[top_k]
        is_new = top_k >= len(current_dst)
        merged = _neighbour_lists(
            src, near=dst[top_k], distances=distances, fresh=is_new
        )
        radius = pad_ragged_array(
            distances, arrays.run_offsets(src), degree, fill=np.inf
        )[:, -1]
        return merged.append_column("radius", pa.array(radius))

    cogrouped = parcels.cogroup_by_block(
        parcels.assign_blocks(known, "node", num_blocks), candidates, num_blocks
    )
    return cogrouped.applyInArrow(merge_block, _NEIGHBOURS_SCHEMA)
