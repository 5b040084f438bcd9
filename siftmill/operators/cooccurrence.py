"""Exact co-occurrence counts for item pairs that share a minimum number of baskets.

Enumerating every pair in every basket would let one huge basket dominate the job. Three steps
avoid that without dropping any basket or result:

1. Support pruning. Items in too few baskets cannot be in a frequent pair and are removed first.
2. Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). A pair that shares ``t`` baskets
   shares one that is among the ``t - 1`` largest of neither item. Each item's ``t - 1`` largest
   oversized baskets are therefore excluded from pair generation. They are probed afterwards,
   only for candidate pairs found in other baskets.
3. Tiling. The remaining work is split into bounded-size tiles distributed across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from siftmill.operators.frames import explode_rows
from siftmill.operators.joins import GroupAggregates, lookup
from siftmill.operators.ordering import top_per_group
from siftmill.session import checkpoint, stage

# Side length of a tile, and the item count above which a basket is oversized.
TILE_SIDE = 512


@dataclass(frozen=True)
class Baskets:
    """Basket membership and statistics for frequent pair mining.

    Attributes:
        members: Distinct rows of ``basket`` and ``item``.
        support: The number of ``baskets`` containing each ``item``.
        count: The number of baskets.
        largest: The number of items in the largest basket.
    """

    members: DataFrame
    support: DataFrame
    count: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, basket_col: str, item_col: str) -> Baskets:
        """Build baskets from two columns of ``df``, dropping duplicates and nulls."""
        members = stage(
            df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
        )
        basket_sizes = members.groupBy("basket").count()
        basket_count, max_size = basket_sizes.selectExpr(
            "count(*)", "coalesce(max(count), 0)"
        ).first()
        support = members.groupBy("item").agg(expr("count(*) AS baskets"))
        return cls(members, support, basket_count, max_size)

    def frequent_pairs(self, min_support: int, tile_side: int = TILE_SIDE) -> DataFrame:
        """Return frequent pairs ``a < b`` with counts ``shared``, ``a_baskets`` and ``b_baskets``."""
        frequent_items = self.support.filter(f"baskets >= {min_support}")
        members = lookup(
            self.members, frequent_items, ["item"], "left_semi", stored=True
        )
        if self.largest <= tile_side:
            pairs = _count_pairs(members.selectExpr("*", "1 AS blocks"))
        else:
            pairs = _count_with_prefix_filter(members, min_support, tile_side)
        pairs = pairs.filter(f"shared >= {min_support}")
        for side in ("a", "b"):
            pairs = lookup(pairs, frequent_items.toDF(side, f"{side}_baskets"), [side])
        return pairs.select("a", "b", "shared", "a_baskets", "b_baskets")


def _attach_oversized_basket_sizes(members: DataFrame, tile_side: int) -> DataFrame:
    basket_sizes = GroupAggregates.of(
        members,
        ["basket"],
        {"size": "count(*)"},
        salt_by="item",
        having=f"size > {tile_side}",
    )
    return basket_sizes.attach(members, "left")


def _count_pairs(members: DataFrame) -> DataFrame:
    """Count pairs by tile. A basket's items are hashed into ``blocks``; a tile is a block pair.

    A tile is tiny compared with the pairs it generates, so the partition count is set explicitly.
    Adaptive query execution (AQE) would choose it from the input size.
    """
    tile_keys = ["basket", "low", "high"]
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        members.selectExpr(
            "basket",
            "item",
            "CAST(pmod(xxhash64(item), blocks) AS int) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            expr("collect_list(item) FILTER (WHERE block = low) AS lefts"),
            expr("collect_list(item) FILTER (WHERE block = high) AS rights"),
        )
        .selectExpr("low", "high", "rights", "explode(lefts) AS x")
        .selectExpr("low", "high", "x", "explode(rights) AS y")
        .filter("low < high OR x < y")
        .groupBy(expr("least(x, y) AS a"), expr("greatest(x, y) AS b"))
        .agg(expr("count(*) AS shared"))
    )


def _count_with_prefix_filter(
    members: DataFrame, min_support: int, tile_side: int
) -> DataFrame:
    oversized_df = stage(
        _attach_oversized_basket_sizes(members, tile_side).filter("size IS NOT NULL")
    )
    deferred_df = top_per_group(
        oversized_df, ["item"], "size DESC, basket", min_support - 1, "place"
    )
    prefix_df = checkpoint(members.join(deferred_df, ["basket", "item"], "left_anti"))
    pairs = _count_pairs(
        _attach_oversized_basket_sizes(prefix_df, tile_side).selectExpr(
            "basket",
            "item",
            f"CAST(coalesce(ceil(size / {tile_side}), 1) AS int) AS blocks",
        )
    )

    deferred_by_item = deferred_df.groupBy("item").agg(collect_list("basket"))
    for side in ("a", "b"):
        pairs = lookup(
            pairs, deferred_by_item.toDF(side, "held"), [side], "left"
        ).selectExpr("* EXCEPT (held)", f"coalesce(held, array()) AS held_by_{side}")
    # A deferred basket is known to contain one item of the pair; count it if it has the other too.
    probes = explode_rows(
        pairs,
        keep=["a", "b", "shared"],
        each=[
            {"item": "b", "baskets": "held_by_a"},
            {"item": "a", "baskets": "array_except(held_by_b, held_by_a)"},
        ],
    ).selectExpr("a", "b", "shared", "item", "explode_outer(baskets) AS basket")
    hits = oversized_df.selectExpr("basket", "item", "true AS hit")
    return (
        lookup(probes, hits, ["basket", "item"], "left")
        .groupBy("a", "b")
        .agg(expr("max(shared) + count(hit) AS shared"))
    )
