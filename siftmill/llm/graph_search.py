"""Approximate nearest neighbours using greedy beam search over a :class:`NeighbourGraph`.

Each query keeps a beam of the nearest nodes seen so far. Each hop joins the unvisited nodes of all
beams to their adjacency lists (``graph.circles``). The neighbour ids are shuffled to the blocks
that hold their vectors, and only those within the beam's radius are returned. A query has
converged when a hop adds no new node to its beam.

The required beam width depends on the size and distribution of the data, so recall is estimated
against brute force on a random sample of the queries, and the width doubles until it is sufficient.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    xxhash64,
)

from siftmill.llm import arrays, parcels
from siftmill.llm.neighbour_graph import NeighbourGraph, graph_nodes
from siftmill.llm.tables import checkpoint_and_release_shuffles
from siftmill.llm.vectors import as_matrix, block_count
from siftmill.operators.frames import union_all
from siftmill.operators.joins import lookup
from siftmill.operators.ordering import top_per_group

log = logging.getLogger(__name__)

# Budget of adjacency lists that one block of queries may visit per hop.
_VISITS_PER_BLOCK = 131_072
_VECTORS_PER_BLOCK = 32_768
_PAIR_BATCH_SIZE = 512
_MAX_BEAM_WIDTH = 8192
_ENTRY_NODES = 4

_PROBE_QUERIES = 512
_STANDARD_ERRORS = 3
_SCAN_BLOCK_SIZE = 4096
_TOLERANCE = 1e-12

_BEAM_SCHEMA = "beam array<bigint>, distances array<double>, unvisited array<bigint>"


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 256,
    target_recall: float = 0.95,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact Euclidean
    distance in double precision; ties go to the smaller ``vec_id``. The search starts from a few
    fixed entry nodes and from the query's own vector, if it is in the graph. Rows with the query's
    own id are never returned, and duplicate rows count separately. Queries that are not valid
    graph nodes return no rows, nor does any query on an empty graph. Extra columns are ignored.

    ``beam`` is the initial beam width. It doubles until the sampled recall is three standard
    errors above ``target_recall``. If no more nodes are reachable, or a beam would be too large
    for one task, all queries fall back to brute force.
    """
    if k < 1 or not 0 <= target_recall <= 1:
        raise ValueError("k must be positive and recall must lie in [0, 1]")
    beam = max(beam, k + 1)
    entries = graph.vectors.select("node").orderBy("node").head(_ENTRY_NODES)
    active_queries = checkpoint_and_release_shuffles(
        graph_nodes(queries).select(
            (monotonically_increasing_id() + spark_partition_id()).alias("query"),
            col("vec_id").alias("query_id"),
            col("embedding").cast("array<double>").alias("target"),
            array().cast("array<bigint>").alias("beam"),
            array().cast("array<double>").alias("distances"),
            array("node", *(lit(entry.node) for entry in entries)).alias("unvisited"),
        )
    )
    rows = checkpoint_and_release_shuffles(_eligible_rows(graph, k))
    dimensions = graph.dimensions
    candidates = rows.join(graph.vectors, "node")
    probe_queries = checkpoint_and_release_shuffles(
        active_queries.orderBy(xxhash64("query_id", "target")).limit(_PROBE_QUERIES)
    )
    ground_truth = checkpoint_and_release_shuffles(
        _brute_force_search(probe_queries, candidates, rows.count(), k, dimensions)
    )
    while True:
        beams = _beam_search(graph, active_queries, beam)
        beam_nodes = beams.selectExpr(
            "query", "query_id", "inline(arrays_zip(beam, distances)) AS (node, score)"
        )
        matches = lookup(beam_nodes, rows, ["node"], stored=True).filter(
            "vec_id <> query_id"
        )
        nearest = checkpoint_and_release_shuffles(_top_k_per_query(matches, k))
        estimated_recall, std_error = _estimate_recall(nearest, ground_truth)
        log.info(
            "beam %d: recall %.4f, standard error %.4f",
            beam,
            estimated_recall,
            std_error,
        )
        if estimated_recall - _STANDARD_ERRORS * std_error >= target_recall:
            break
        # A beam that is not full already contains every node reachable by its query.
        if 2 * beam > _MAX_BEAM_WIDTH or beams.filter(size("beam") == beam).isEmpty():
            log.info("comparing every query with every vector")
            nearest = _brute_force_search(
                active_queries, candidates, rows.count(), k, dimensions
            )
            break
        active_queries = beams.withColumn("unvisited", col("beam"))
        beam = 2 * beam
    return nearest.select("query_id", "rank", "vec_id", "score")


def _eligible_rows(graph: NeighbourGraph, k: int) -> DataFrame:
    """Keep the smallest ids among duplicate vectors, as only those can appear in a top ``k``."""
    ids = graph.rows.groupBy("node", "vec_id").count()
    ids = top_per_group(ids, ["node"], "vec_id", k + 1, "place")
    repeat_expr = f"array_repeat(vec_id, int(least(count, {k})))"
    return ids.selectExpr("node", f"explode({repeat_expr}) AS vec_id")


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    return top_per_group(scored, ["query"], "score, vec_id", k, "rank")


def _estimate_recall(
    results: DataFrame, ground_truth: DataFrame
) -> tuple[float, float]:
    """Return the mean recall over the queries in ``ground_truth``, and its standard error.

    A row is a hit if it is no farther than the last true neighbour, so ties count as hits.
    """
    expected = ground_truth.groupBy("query").agg(
        count("*").alias("wanted"), F.max("score").alias("last")
    )
    hits = results.join(broadcast(expected), "query").filter(
        f"score <= last * (1 + {_TOLERANCE})"
    )
    recalls = expected.join(hits.groupBy("query").count(), "query", "left").selectExpr(
        "coalesce(count, 0) / wanted AS share"
    )
    return recalls.selectExpr(
        "coalesce(avg(share), 1)",
        "coalesce(try_divide(stddev(share), sqrt(count(*))), 0)",
    ).first()


def _brute_force_search(
    queries: DataFrame,
    candidates: DataFrame,
    num_candidates: int,
    k: int,
    dimensions: int,
) -> DataFrame:
    """Find exact nearest neighbours, pairing one query block with one candidate block per task."""
    query_blocks = max(math.ceil(queries.count() / _SCAN_BLOCK_SIZE), 1)
    candidate_blocks = block_count(
        queries.sparkSession, num_candidates, _SCAN_BLOCK_SIZE
    )
    tiled_queries = queries.selectExpr(
        "query",
        "query_id",
        "target",
        f"int(pmod(xxhash64(query), {query_blocks})) AS across",
        f"explode(sequence(0, {candidate_blocks - 1})) AS down",
    )
    tiled_candidates = candidates.selectExpr(
        "vec_id",
        "embedding",
        f"explode(sequence(0, {query_blocks - 1})) AS across",
        f"int(pmod(node, {candidate_blocks})) AS down",
    )

    def scan(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _brute_force_tile(
            query_table, candidate_table.sort_by("vec_id"), k, dimensions
        )

    tiles = tiled_queries.groupBy("across", "down").cogroup(
        tiled_candidates.groupBy("across", "down")
    )
    schema = "query bigint, query_id bigint, vec_id bigint, score double"
    return _top_k_per_query(tiles.applyInArrow(scan, schema), k)


def _brute_force_tile(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int
) -> pa.Table:
    dimensions = max(
        dimensions, pc.max(pc.list_value_length(queries["target"])).as_py() or 0
    )
    ids = candidates["vec_id"].to_numpy()
    points = as_matrix(candidates["embedding"], dimensions)
    query_ids = queries["query_id"].to_numpy()
    indices = np.zeros((len(queries), min(k, len(ids))), np.int64)
    scores = np.zeros(indices.shape)
    for i, target in enumerate(as_matrix(queries["target"], dimensions)):
        distances = _distances(points, target)
        indices[i] = np.lexsort((distances, ids == query_ids[i]))[:k]
        scores[i] = distances[indices[i]]
    non_self = ids[indices] != query_ids[:, None]
    matches = queries.select(["query", "query_id"]).take(np.nonzero(non_self)[0])
    matches = matches.append_column("vec_id", pa.array(ids[indices[non_self]]))
    return matches.append_column("score", pa.array(scores[non_self]))


def _distances(points: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - target).sum(axis=1))


def _beam_search(
    graph: NeighbourGraph, active_queries: DataFrame, beam: int
) -> DataFrame:
    """Expand the beams until no query has an unvisited node."""
    finished = [active_queries.filter("false")]
    min_blocks = block_count(
        active_queries.sparkSession, graph.vectors.count(), _VECTORS_PER_BLOCK
    )
    while num_active := active_queries.count():
        num_blocks = max(min_blocks, math.ceil(num_active * beam / _VISITS_PER_BLOCK))
        updated = checkpoint_and_release_shuffles(
            _beam_search_step(graph, active_queries, num_blocks, beam)
        )
        finished.append(updated.filter("size(unvisited) = 0"))
        active_queries = updated.filter("size(unvisited) > 0")
    return union_all(finished)


def _beam_search_step(
    graph: NeighbourGraph, active_queries: DataFrame, num_blocks: int, beam: int
) -> DataFrame:
    active_queries = parcels.assign_blocks(active_queries, "query", num_blocks)
    dimensions = graph.dimensions
    frontier = active_queries.selectExpr(
        "block", "explode(unvisited) AS node"
    ).distinct()
    distance_requests = parcels.cogroup_by_block(
        active_queries, frontier.join(graph.circles, "node"), num_blocks
    ).applyInArrow(
        lambda queries, adjacency: _build_distance_requests(
            queries, adjacency.sort_by("node"), num_blocks, beam
        ),
        "query bigint, target array<double>, radius double, block int, nodes array<bigint>",
    )
    vectors = parcels.assign_blocks(graph.vectors, "node", num_blocks)
    scored = parcels.cogroup_by_block(
        distance_requests, vectors, num_blocks
    ).applyInArrow(
        lambda requests, block_vectors: _compute_distances(
            requests, block_vectors.sort_by("node"), dimensions
        ),
        "asker bigint, near array<bigint>, apart array<double>",
    )
    responses = parcels.assign_blocks(scored, "asker", num_blocks)
    return parcels.cogroup_by_block(active_queries, responses, num_blocks).applyInArrow(
        lambda queries, candidates: _update_beams(
            queries, candidates.sort_by("asker"), beam
        ),
        f"query bigint, query_id bigint, target array<double>, {_BEAM_SCHEMA}",
    )


def _split_list_column(column: pa.ChunkedArray) -> list[np.ndarray]:
    values, offsets = arrays.from_list_array(column)
    return np.split(values, offsets[1:-1])


def _build_distance_requests(
    queries: pa.Table, adjacency: pa.Table, num_blocks: int, beam_width: int
) -> pa.Table:
    """Return the ``nodes`` to score and the beam ``radius`` for each query and vector block."""
    source_nodes, (neighbours, offsets) = adjacency[
        "node"
    ].to_numpy(), arrays.from_list_array(adjacency["members"])

    def expand_frontier(beam: np.ndarray, unvisited: np.ndarray) -> np.ndarray:
        starts = offsets[np.searchsorted(source_nodes, unvisited, "left")]
        ends = offsets[np.searchsorted(source_nodes, unvisited, "right")]
        ids = arrays.distinct(neighbours[arrays.concat_ranges(starts, ends - starts)])
        ids = ids[~np.isin(ids, beam, assume_unique=True)]
        return ids[
            np.argsort(
                (ids % num_blocks).astype(np.min_scalar_type(num_blocks)), kind="stable"
            )
        ]

    candidates = list(
        map(
            expand_frontier,
            _split_list_column(queries["beam"]),
            _split_list_column(queries["unvisited"]),
        )
    )
    nodes = np.concatenate(candidates)
    row_indices = arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(list(map(len, candidates)))
    )
    runs = arrays.run_offsets(row_indices * num_blocks + nodes % num_blocks)
    row_indices = row_indices[runs[:-1]]
    block_ids = nodes[runs[:-1]] % num_blocks
    radius = as_matrix(queries["distances"], beam_width, fill=np.inf)[row_indices, -1]
    requests = queries.select(["query", "target"]).take(row_indices)
    requests = requests.append_column("radius", pa.array(radius))
    requests = requests.append_column("block", pa.array(block_ids, pa.int32()))
    return requests.append_column("nodes", arrays.to_list_array(nodes, runs))


def _compute_distances(
    requests: pa.Table, vectors: pa.Table, dimensions: int
) -> pa.Table:
    """Return each request's nodes within its radius (``near``) and their distances (``apart``)."""
    dimensions = max(
        dimensions, pc.max(pc.list_value_length(requests["target"])).as_py() or 0
    )
    points = as_matrix(vectors["embedding"], dimensions)
    targets = as_matrix(requests["target"], dimensions)
    nodes, offsets = arrays.from_list_array(requests["nodes"])
    vector_indices = np.searchsorted(vectors["node"].to_numpy(), nodes)
    row_indices = arrays.offsets_to_row_indices(offsets)
    distances = np.zeros(len(nodes))
    for start in range(0, len(nodes), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        distances[chunk] = _distances(
            points[vector_indices[chunk]], targets[row_indices[chunk]]
        )
    within_radius = np.flatnonzero(
        distances <= requests["radius"].to_numpy()[row_indices]
    )
    runs = arrays.run_offsets(row_indices[within_radius])
    return pa.table(
        {
            "asker": requests["query"].take(row_indices[within_radius[runs[:-1]]]),
            "near": arrays.to_list_array(nodes[within_radius], runs),
            "apart": arrays.to_list_array(distances[within_radius], runs),
        }
    )


def _update_beams(queries: pa.Table, candidates: pa.Table, beam_width: int) -> pa.Table:
    """Merge ``candidates`` into each query's beam, keeping the ``beam_width`` nearest nodes."""
    query_keys, (new_nodes, offsets) = candidates[
        "asker"
    ].to_numpy(), arrays.from_list_array(candidates["near"])
    new_distances, _ = arrays.from_list_array(candidates["apart"])

    def merge_beam(query: int, beam: np.ndarray, distances: np.ndarray):
        span = slice(*offsets[np.searchsorted(query_keys, [query, query + 1])])
        ids = np.concatenate([beam, new_nodes[span]])
        all_distances = np.concatenate([distances, new_distances[span]])
        nearest = np.lexsort((ids, all_distances))[:beam_width]
        return ids[nearest], all_distances[nearest], ids[nearest[nearest >= len(beam)]]

    names = ["beam", "distances", "unvisited"]
    beams = _split_list_column(queries["beam"])
    distances = _split_list_column(queries["distances"])
    merged_beams = map(merge_beam, queries["query"].to_numpy(), beams, distances)
    updated = queries.select(["query", "query_id", "target"])
    for name, column in zip(names, zip(*merged_beams, strict=True), strict=True):
        column_offsets = arrays.lengths_to_offsets([len(values) for values in column])
        updated = updated.append_column(
            name, arrays.to_list_array(np.concatenate(column), column_offsets)
        )
    return updated
