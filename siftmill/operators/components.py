"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siftmill.operators.frames import explode_rows
from siftmill.operators.joins import lookup
from siftmill.session import checkpoint, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    Each iteration maps every node to a representative, the node with the smallest hash among
    itself and its neighbours, and merges nodes that share one. The graph shrinks by a constant
    factor each time, so chains of any length take logarithmically many iterations and linear
    total work. The label is one of the component's nodes. Nodes with only self-loops are excluded.
    """
    edges = _stage_simplified_edges(edges, "a", "b")
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = checkpoint(_choose_leaders(edges, seed=len(mappings)))
        partially_mapped_edges = lookup(
            edges, mapping.toDF("a", "new_a"), ["a"], stored=True
        )
        mapped_edges = lookup(partially_mapped_edges, mapping.toDF("b", "new_b"), ["b"])
        edges = _stage_simplified_edges(mapped_edges, "new_a", "new_b")
        mappings.append(mapping)

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        leader_labels = labels.toDF("leader", "component")
        joined_df = lookup(mapping, leader_labels, ["leader"], "left", stored=True)
        labels = stage(
            joined_df.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels


def _stage_simplified_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and stage the result.

    A checkpoint would let size estimates compound across iterations, which staging avoids.
    """
    canonical_edges = edges.filter(f"{src} <> {dst}").selectExpr(
        f"least({src}, {dst})", f"greatest({src}, {dst})"
    )
    return stage(canonical_edges.toDF("a", "b").distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = f"IF(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b)"
    candidates = explode_rows(
        edges,
        keep=[],
        each=({"node": node, "offer": min_hash_node} for node in ("a", "b")),
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64(offer, {seed})) AS leader")
    )
