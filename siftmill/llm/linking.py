"""Cluster similar items from LSH bucket collisions without enumerating all pairs in a bucket.

Two items are similar if their Jaccard similarity, ``common / (size_a + size_b - common)``, meets
the threshold. Every similar pair that shares a bucket ends up in one cluster, regardless of bucket
size, and only similar pairs are linked. Three techniques keep the cost close to linear:

* Bucket members are compared with a few pivots at a time, and only across clusters. A bucket is
  resolved once it holds a single cluster, so many near-duplicates cost one comparison each.
* Items still unresolved after the first pivot move to new buckets, one for each of their rarest
  shingles. This is the exact prefix filter of Xiao et al. (2008). It separates dissimilar items
  that collided because of shared boilerplate or a common source document.
* Every join on a bucket, pivot or shingle is salted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, lit, pmod

from siftmill.llm.arrays import from_list_array
from siftmill.llm.components import components
from siftmill.llm.tables import (
    join_selective_summary,
    broadcast_if_small,
    map_batches,
    checkpoint_and_release_shuffles,
)
from siftmill.operators.frames import union_all
from siftmill.operators.joins import GroupAggregates, lookup
from siftmill.operators.ordering import top_per_group

# Takes two items' shingles and a minimum overlap; the result must be exact if the minimum is met.
OverlapFn = Callable[[np.ndarray, np.ndarray, int], int]

# Pivots per bucket grow by this factor on each pass, up to Spark's limit for map-side top-k.
_PIVOT_GROWTH = 32
_MAX_PIVOTS = 1000

_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and MinHash LSH parameters.

    Each band holds ``rows`` MinHash values. The number of bands is chosen so that a pair exactly at
    ``threshold`` collides with probability ``recall``; more similar pairs collide more often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rows: int = 4
    recall: float = 0.9999

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if min(self.shingle_words, self.rows) < 1:
            raise ValueError("shingle_words and rows must be positive")

    @property
    def bands(self) -> int:
        miss_prob = 1 - self.threshold**self.rows
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )


def cluster_similar_items(
    sketches: DataFrame,
    load_shingles: Callable[[DataFrame], DataFrame],
    overlap_fn: OverlapFn,
    threshold: float,
) -> DataFrame:
    """Assign a cluster ``label`` to each ``item`` that is linked to another.

    ``sketches`` is a materialised table of each ``item``, its ``size`` in shingles, its ``buckets``
    and the ``doc_key`` of a document containing it; duplicates may repeat an item.
    ``load_shingles`` receives one such row per colliding item and returns ``item`` and
    ``shingles``.
    """
    overlap_ratio = threshold / (1 + threshold)
    members = checkpoint_and_release_shuffles(_find_bucket_collisions(sketches))
    representatives = top_per_group(
        sketches.drop("buckets"), ["item"], "doc_key", 1, "copy"
    )
    shingles = checkpoint_and_release_shuffles(
        load_shingles(representatives.join(members, "item", "semi")).dropDuplicates(
            ["item"]
        )
    )
    edges, num_pivots = [], 1
    while True:
        eligible = members.filter("may_pivot")
        pivots = checkpoint_and_release_shuffles(
            top_per_group(eligible, ["bucket"], "reach DESC, item", num_pivots, "place")
        )
        edges.append(
            checkpoint_and_release_shuffles(
                _verify_pairs(
                    _generate_candidate_pairs(members, pivots, overlap_ratio),
                    shingles,
                    overlap_fn,
                    overlap_ratio,
                )
            )
        )
        labels = components(union_all(edges)).toDF("item", "label")

        remaining = members.join(
            broadcast_if_small(pivots), ["item", "bucket"], "anti"
        ).drop("label")
        remaining = remaining.join(broadcast_if_small(labels), "item", "left")
        members = checkpoint_and_release_shuffles(
            _filter_unresolved(
                remaining.withColumn("label", coalesce("label", "item")), overlap_ratio
            )
        )
        if num_pivots == 1 and not members.isEmpty():
            members = checkpoint_and_release_shuffles(
                _filter_unresolved(
                    checkpoint_and_release_shuffles(
                        _bucket_by_prefix(members, shingles, threshold)
                    ),
                    overlap_ratio,
                )
            )
        if members.isEmpty():
            return labels
        num_pivots = min(num_pivots * _PIVOT_GROWTH, _MAX_PIVOTS)


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one distinct item.

    ``shared`` is an upper bound on the shingles an item has in common with another cluster.
    ``reach`` is the total size of its buckets, typically highest for an original among its
    near-duplicates.
    """
    members = sketches.select(explode("buckets").alias("bucket"), "item", "size")
    aggregates = {"crowd": "count(*)", "mixed": "min(item) <> max(item)"}
    bucket_stats = GroupAggregates.of(
        members, ["bucket"], aggregates, "item", having="mixed"
    )
    return join_selective_summary(bucket_stats, members).selectExpr(
        "* EXCEPT (crowd, mixed)",
        "size AS shared",
        "sum(crowd) OVER (PARTITION BY item) AS reach",
        "item AS label",
        "true AS may_pivot",
    )


def _generate_candidate_pairs(
    members: DataFrame, pivots: DataFrame, overlap_ratio: float
) -> DataFrame:
    """Pair each pivot with the members of its bucket that could still join its cluster."""
    pivots = pivots.selectExpr("bucket", "struct(item, size, shared, label) AS pivot")
    return (
        lookup(members, pivots, ["bucket"], stored=True)
        .filter("label <> pivot.label")
        .filter(
            f"least(shared, pivot.shared) >= {overlap_ratio}D * (size + pivot.size) - {_TOLERANCE}"
        )
        .selectExpr("pivot.item AS a", "item AS b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingles: DataFrame, overlap_fn: OverlapFn, overlap_ratio: float
) -> DataFrame:
    """Return the pairs that meet the threshold. Pivot shingles are replicated once per salt."""
    num_salts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = checkpoint_and_release_shuffles(
        pairs.withColumn("lane", pmod("b", lit(num_salts)))
    )
    num_pairs = pairs.count()
    pivot_salts = pairs.select("a", "lane").distinct()
    pivot_shingles = shingles.toDF("a", "of_a").join(
        broadcast_if_small(pivot_salts, num_pairs), "a"
    )
    member_shingles = shingles.toDF("b", "of_b").join(
        broadcast_if_small(pairs, num_pairs), "b"
    )
    pair_shingles = member_shingles.join(pivot_shingles, ["a", "lane"])

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        min_overlap = math.ceil(overlap_ratio * (len(left) + len(right)) - _TOLERANCE)
        return overlap_fn(left, right, min_overlap) >= min_overlap

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            sides = (from_list_array(batch[name]) for name in ("of_a", "of_b"))
            mask = map(
                is_similar,
                *(np.split(values, offsets[1:-1]) for values, offsets in sides),
            )
            yield batch.select(["a", "b"]).filter(np.fromiter(mask, bool)).columns

    return map_batches(pair_shingles, verify, "a bigint, b bigint")


def _filter_unresolved(members: DataFrame, overlap_ratio: float) -> DataFrame:
    """Keep the members that can still be linked, in buckets that contain multiple clusters.

    Pivots are chosen from outside a bucket's dominant cluster, so a few outliers resolve quickly.
    """
    aggregates = {
        "mixed": "min(label) <> max(label)",
        "leader": "max_by(label, reach)",
        "smallest": "min(size)",
    }
    return (
        GroupAggregates.of(members, ["bucket"], aggregates, "item", having="mixed")
        .attach(members)
        .filter(f"shared >= {overlap_ratio}D * (size + smallest) - {_TOLERANCE}")
        .withColumn("may_pivot", expr("label <> leader"))
        .drop(*aggregates)
    )


def _bucket_by_prefix(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Rebucket items by each of their rarest shingles that also occurs in another cluster.

    Two items are compared at their rarest common shingle, so only it and more frequent shingles
    count towards ``shared``. Beyond an item's prefix, too few remain to meet the threshold.
    """
    items = members.select("item", "size", "reach", "label").distinct()
    postings = shingles.join(broadcast_if_small(items, members.count()), "item")
    postings = postings.selectExpr("explode(shingles) AS bucket", "* EXCEPT (shingles)")
    aggregates = {"mixed": "min(label) <> max(label)", "uses": "count(*)"}
    max_overlap_expr = "count(*) OVER (PARTITION BY item ORDER BY uses DESC, bucket)"
    return (
        GroupAggregates.of(postings, ["bucket"], aggregates, "item", having="mixed")
        .attach(postings)
        .selectExpr("* EXCEPT (mixed, uses)", f"{max_overlap_expr} AS shared")
        .filter(f"shared >= {threshold}D * size - {_TOLERANCE}")
        .distinct()
    )
