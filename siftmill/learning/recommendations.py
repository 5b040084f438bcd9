"""Next-purchase recommendations based on market basket analysis.

A product's score for a customer is its support (its share of all baskets), plus the boosts of the
association rules that lead to it from products the customer owns. Every product has a score, but
only two kinds can reach a customer's top ``k``: those with a boost, and the ``k`` most popular that
the customer has not bought. Scoring only these candidates gives the exact ranking without a cross
join of customers and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siftmill.operators.cooccurrence import Baskets
from siftmill.operators.frames import explode_rows
from siftmill.operators.joins import lookup
from siftmill.operators.ordering import SlicedWindow, top_per_group
from siftmill.session import checkpoint, run_concurrently, stage

# A rule's minimum co-occurrence count, and its minimum increase in purchase probability.
MIN_SHARED_BASKETS = 3
MIN_BOOST = 0.02
# Pseudocount added to a rule's denominator to shrink the confidence for rarely sold products.
SHRINKAGE = 10

# Each customer's candidate popularity ranks are generated in chunks of this size.
_RANKS_PER_CHUNK = 1000


def get_purchases(
    products: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return customer purchases: order lines that match a clean product and a dated clean order."""
    order_headers = orders.select("pedido_id", "cliente_id", "fecha_pedido").dropna()
    purchases = lookup(
        order_lines.select("pedido_id", "producto_id"), order_headers, ["pedido_id"]
    )
    return lookup(
        purchases, products.select("producto_id"), ["producto_id"], "left_semi"
    )


def mine_association_rules(baskets: Baskets) -> DataFrame:
    """Return ``owned`` -> ``item`` rules; ``boost`` is smoothed confidence minus item support."""

    def build_rule(antecedent: str, consequent: str) -> dict[str, str]:
        confidence = f"shared / ({antecedent}_baskets + {SHRINKAGE})"
        boost = f"{confidence} - {consequent}_baskets / {max(baskets.count, 1)}"
        return {
            "owned": antecedent,
            "item": consequent,
            "boost": f"CAST({boost} AS decimal(8,7))",
        }

    pairs = baskets.frequent_pairs(MIN_SHARED_BASKETS)
    return explode_rows(pairs, [], [build_rule("a", "b"), build_rule("b", "a")]).filter(
        f"boost >= {MIN_BOOST}"
    )


def recommend(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Return each customer's top ``k`` products from ``purchases``, excluding those they own."""
    purchases = stage(purchases.select("pedido_id", "cliente_id", "producto_id"))
    baskets = Baskets.of(purchases, "pedido_id", "producto_id")
    owned, rules, ranking = run_concurrently(
        purchases.sparkSession,
        lambda: checkpoint(
            purchases.selectExpr("cliente_id", "producto_id AS item").distinct()
        ),
        lambda: stage(mine_association_rules(baskets)),
        lambda: stage(_rank_by_popularity(baskets)),
    )
    owned_counts = owned.groupBy("cliente_id").agg(expr("count(*) AS holdings"))

    boosted = lookup(
        owned.withColumnRenamed("item", "owned"), rules, ["owned"], stored=True
    )
    popular = lookup(
        _candidate_ranks(owned_counts, k), ranking.select("rank", "item"), ["rank"]
    )
    candidates = (
        boosted.selectExpr("cliente_id", "item", "boost", "false AS is_owned")
        .union(popular.selectExpr("cliente_id", "item", "NULL", "false"))
        .union(owned.selectExpr("cliente_id", "item", "NULL", "true"))
        .groupBy("cliente_id", "item")
        .agg(
            expr("double(coalesce(sum(boost), 0)) AS boost"),
            expr("bool_or(is_owned) AS has"),
        )
        .filter("NOT has")
    )
    scored = lookup(
        lookup(candidates, ranking, ["item"]), owned_counts, ["cliente_id"]
    ).selectExpr(
        "cliente_id",
        "item AS producto_id",
        f"baskets / {max(baskets.count, 1)} + boost / sqrt(holdings) AS score",
    )
    top_k = top_per_group(
        scored, ["cliente_id"], "score DESC, producto_id", k, "rank_no"
    )
    return top_k.select("cliente_id", "rank_no", "producto_id", "score")


def _rank_by_popularity(baskets: Baskets) -> DataFrame:
    """Return each ``item`` with its ``baskets`` count and zero-based popularity ``rank``."""
    items = baskets.support.selectExpr("*", "-baskets AS rarity")
    window = SlicedWindow.of(items, keys=[], order=["rarity", "item"])
    return window.with_total_before("rank").rows.drop("rarity")


def _candidate_ranks(owned_counts: DataFrame, k: int) -> DataFrame:
    """Generate enough top ranks per customer to leave ``k`` products after excluding owned ones."""
    last_rank = f"holdings + {k - 1}"
    chunk_size = _RANKS_PER_CHUNK
    return owned_counts.selectExpr(
        "*", f"explode(sequence(0L, {last_rank}, {chunk_size}L)) AS start"
    ).selectExpr(
        "cliente_id",
        f"explode(sequence(start, least(start + {chunk_size - 1}, {last_rank}))) AS rank",
    )
