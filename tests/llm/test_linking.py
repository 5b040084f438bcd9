"""Tests that large LSH buckets are clustered exactly, without an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from siftmill.llm.components import components
from siftmill.llm.linking import cluster_similar_items
from siftmill.operators.components import connected_components
from siftmill.operators.frames import create_local_df
from tests.llm.building import find_connected_components


def partition(node_labels) -> set[frozenset]:
    """Group nodes into clusters by label, excluding singletons."""
    clusters = {}
    for node, label in node_labels:
        clusters.setdefault(label, set()).add(node)
    return {frozenset(cluster) for cluster in clusters.values() if len(cluster) > 1}


def cluster_single_bucket(spark, sets: list[set[int]]) -> tuple[set[frozenset], int]:
    """Cluster sets that share one LSH bucket and return the clusters and comparison count."""
    rows = [
        (item, len(members), [0], sorted(members)) for item, members in enumerate(sets)
    ]
    schema = "item bigint, size bigint, buckets array<bigint>, shingles array<bigint>"
    df = create_local_df(spark, rows, schema).selectExpr("*", "item AS doc_key")
    comparisons = spark.sparkContext.accumulator(0)

    def count_overlap(left, right, _min_overlap):
        comparisons.add(1)
        return len(np.intersect1d(left, right))

    labels = cluster_similar_items(
        df, lambda _: df.select("item", "shingles"), count_overlap, 0.8
    )
    return partition(labels.collect()), comparisons.value


def test_single_bucket_clusters_match_brute_force(spark):
    rng = random.Random(3)
    sets = [set(rng.sample(range(16), rng.randint(7, 10))) for _ in range(150)]
    edges = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])
    ]
    expected = partition(find_connected_components(range(len(sets)), edges).items())
    assert len(expected) > 5
    assert cluster_single_bucket(spark, sets)[0] == expected


def test_comparisons_stay_linear_with_many_near_duplicates_and_dissimilar_items(spark):
    shared_shingles = set(range(100))
    near_duplicates = [shared_shingles | {1000 + n} for n in range(1500)]
    dissimilar = [
        set(range(60)) | set(range(100 * n, 100 * n + 40)) for n in range(100, 1600)
    ]
    clusters, comparisons = cluster_single_bucket(spark, near_duplicates + dissimilar)
    assert clusters == {frozenset(range(1500))}
    assert comparisons <= 2 * 3000


@pytest.mark.parametrize("task_links", [10, 10_000])
def test_components_are_independent_of_edge_limit_per_task(spark, task_links):
    rng = random.Random(5)
    chain = rng.sample(range(-100, 0), 40)
    edges = [*zip(chain, chain[1:]), *(rng.sample(range(120), 2) for _ in range(50))]
    labels = components(create_local_df(spark, edges, "a bigint, b bigint"), task_links)
    assert partition(labels.collect()) == partition(
        find_connected_components(range(-100, 120), edges).items()
    )


def test_small_graph_is_labelled_across_multiple_partitions(spark, monkeypatch):
    partition_counts = []

    def spy_connected_components(star_edges):
        partition_counts.append(star_edges.rdd.getNumPartitions())
        return connected_components(star_edges)

    monkeypatch.setattr(
        "siftmill.llm.components.connected_components", spy_connected_components
    )
    labels = components(spark.range(0, 60, 1, 3).selectExpr("id AS a", "id + 2 AS b"))
    assert partition(labels.collect()) == {
        frozenset(range(start, 62, 2)) for start in (0, 1)
    }
    assert partition_counts == [3]
