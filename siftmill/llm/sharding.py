"""Assign rows to shards using a weighted hash tree, based on CRUSH (Weil et al., 2006).

Each row is routed from the root through a region and a rack to a shard. At each level, every child
gets a score (a CRUSH "straw") hashed from the row's key and scaled by its subtree's weight, and
the highest-scoring child is selected. A child's score is independent of its siblings, so rows move
only into or out of subtrees whose weight has changed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from siftmill.llm.tables import checkpoint_and_release_shuffles
from siftmill.operators.ordering import SlicedWindow

_LEVELS = ("region", "rack", "shard")
_CHILDREN_SCHEMA = (
    "array<array<struct<number: int, path: string, weight: double, place: int>>>"
)
_MANTISSA_BITS = 53


@dataclass(frozen=True, order=True)
class Shard:
    """A leaf of the tree. Rack numbers are unique per region; shard numbers are globally unique."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard that starts a new region leaves other subtrees unchanged, so rows move only to
    the new shard.
    """
    racks = (
        divmod(shard // shards_per_rack, racks_per_region)
        for shard in range(num_shards)
    )
    return [Shard(region, rack, shard) for shard, (region, rack) in enumerate(racks)]


def locate(key: Column, tree: Sequence[Shard]) -> Column:
    """Return a key's ``region``, ``rack`` and ``shard`` as a struct. Null keys share one shard."""
    if not tree or len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("a tree needs shards with distinct numbers")
    if not all(0 < leaf.weight < math.inf for leaf in tree):
        raise ValueError("weights must be positive and finite")
    key_hash = xxhash64(key.cast("string"))

    def score_child(child: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(key_hash, child.path), 64 - _MANTISSA_BITS)
        score = log((bits + 1) / 2.0**_MANTISSA_BITS) / child.weight
        return struct(score.alias("length"), child.alias("child"))

    level_cols, parent_index = [], lit(0)
    for level, children in zip(_LEVELS, _children_by_level(tree), strict=True):
        siblings = from_json(lit(json.dumps(children)), _CHILDREN_SCHEMA)[parent_index]
        best_child = array_max(transform(siblings, score_child)).child
        level_cols.append(best_child.number.alias(level))
        parent_index = best_child.place
    return struct(*level_cols)


def _children_by_level(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Group each level's nodes by their parent's ``place``, its index in the level above."""
    levels, parent_indices = [], {(): 0}
    for depth in range(1, len(_LEVELS) + 1):
        weights: dict[tuple, float] = {}
        for leaf in sorted(tree):
            path = (leaf.region, leaf.rack, leaf.shard)[:depth]
            weights[path] = weights.get(path, 0.0) + leaf.weight
        children: list[list[dict]] = [[] for _ in parent_indices]
        for index, (path, weight) in enumerate(weights.items()):
            child = {
                "number": path[-1],
                "path": str(path),
                "weight": weight,
                "place": index,
            }
            children[parent_indices[path[:-1]]].append(child)
        levels.append(children)
        parent_indices = {path: index for index, path in enumerate(weights)}
    return levels


def _assign_shards(df: DataFrame, tree: Sequence[Shard], key: str) -> DataFrame:
    """Return each ``row`` with its location and ``turn``, a hash to randomize order in a shard."""
    row = struct("*")
    assigned_df = df.select(locate(col(key), tree).alias("place"), row.alias("row"))
    return assigned_df.select("place.*", xxhash64(to_json("row")).alias("turn"), "row")


def assign_slots(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Assign each ``row`` a ``region``, ``rack``, ``shard`` and ``slot``.

    The ``row`` struct contains every input column regardless of name or size, so pass only the
    columns needed. The shard depends only on the key, so null or duplicate keys share a shard, but
    every row gets its own slot. Slots are consecutive from 0 within each shard, ordered by row
    hash. Empty input returns no rows.
    """
    window = SlicedWindow.of(
        checkpoint_and_release_shuffles(_assign_shards(df, tree, key)),
        ["shard"],
        ["turn"],
    )
    return window.with_total_before("slot").rows.select(*_LEVELS, "slot", "row")


def write_shards(
    df: DataFrame, tree: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write the ``row`` struct to a new directory ``path``, partitioned by region, rack and shard.

    Multiple tasks write each shard. Reading its files in name order yields rows in slot order.
    """
    sorted_df = _assign_shards(df, tree, key).orderBy(*_LEVELS, "turn")
    sorted_df.drop("turn").write.partitionBy(*_LEVELS).parquet(path)
