"""Naive Bayes classifier that suggests product categories from names and prices.

The model is a DataFrame with one row per feature. It is trained by aggregation and applied with
joins, so the vocabulary can scale with the product catalog.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siftmill.functions import cells
from siftmill.functions.quoting import literal, literals
from siftmill.operators.joins import lookup
from siftmill.session import checkpoint
from siftmill.shop import CATEGORIES

LABELS = tuple(category.lower() for category in CATEGORIES)

# The normalized category if it is in CATEGORIES, otherwise null.
KNOWN_CATEGORY_EXPR = f"get(array({literals(LABELS)}), {cells.position_in_list('categoria', CATEGORIES)} - 1)"

# Smoothing pseudocount added to each category's size and, on average, to its feature counts.
_SMOOTHING = 0.1

# Sentinel feature shared by all products, so its counts are the category sizes.
_ALL_PRODUCTS_FEATURE = "*"


def _extract_features(products: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per product and feature (``clue``): distinct name tokens and price bucket."""
    token_pattern = literal(r"[\p{L}\p{M}]{2,}")
    tokens = (
        f"regexp_extract_all(lower(coalesce(nombre_producto, '')), {token_pattern}, 0)"
    )
    price_bucket = f"'$' || floor(log2({cells.number('precio_venta')}))"
    features = f"array_union({tokens}, array_compact(array('{_ALL_PRODUCTS_FEATURE}', {price_bucket})))"
    return products.selectExpr(*keep, f"explode({features}) AS clue")


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model holding each category's product counts, per feature and in total."""

    counts: DataFrame
    sizes: Sequence[int]

    @classmethod
    def fit(cls, products: DataFrame) -> CategoryModel:
        """Fit the model on raw products with a non-null ``known_category``."""
        count_exprs = (
            f"count_if(known_category = {literal(label)})" for label in LABELS
        )
        counts = checkpoint(
            _extract_features(
                products.filter("known_category IS NOT NULL"), ["known_category"]
            )
            .groupBy("clue")
            .agg(expr(f"array({', '.join(count_exprs)}) AS products"))
        )
        totals_row = counts.filter(f"clue = '{_ALL_PRODUCTS_FEATURE}'").first()
        return cls(counts, totals_row.products if totals_row else [0] * len(LABELS))

    def suggest(self, products: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the product key columns in ``keep`` with a suggested category and confidence.

        Feature counts are smoothed toward the class priors, so rare features have little effect
        and unseen features have none.
        """
        smoothed_sizes = [size + _SMOOTHING for size in self.sizes]
        priors = [size / sum(smoothed_sizes) for size in smoothed_sizes]

        def build_log_score(label_index: int, prior: float) -> str:
            log_likelihood = f"log1p(products[{label_index}] / {_SMOOTHING * len(LABELS) * prior!r}D)"
            return f"({log(prior)!r}D) + coalesce(round(sum({log_likelihood}), 9), 0)"

        feature_counts = self.counts.filter(f"clue <> '{_ALL_PRODUCTS_FEATURE}'")
        scores = ", ".join(
            build_log_score(label_index, prior)
            for label_index, prior in enumerate(priors)
        )
        softmax_denominator = " + ".join(
            f"exp(scores[{label_index}] - best)" for label_index in range(len(LABELS))
        )
        return (
            lookup(_extract_features(products, keep), feature_counts, ["clue"], "left")
            .groupBy(*keep)
            .agg(expr(f"array({scores}) AS scores"))
            .selectExpr("*", "array_max(scores) AS best")
            .selectExpr(
                *keep,
                f"array({literals(LABELS)})[int(array_position(scores, best)) - 1]"
                " AS suggested_category",
                f"1 / ({softmax_denominator}) AS confidence",
            )
        )
