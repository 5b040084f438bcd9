"""Logistic regression model for the risk that an order is cancelled or returned."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siftmill.functions import cells
from siftmill.functions.quoting import literal
from siftmill.operators.frames import derive_columns, create_local_df
from siftmill.session import checkpoint
from siftmill.shop import CHANNELS, COUNTRIES, PAYMENT_METHODS
from siftmill.sources.tables import StoredTable

# True if cancelled or returned, false if delivered, null while the order is open.
IS_FAILED_EXPR = f"""CASE {cells.normalize_text("estado")}
    WHEN 'cancelado' THEN true WHEN 'devuelto' THEN true WHEN 'entregado' THEN false END"""

_CATEGORICAL_VALUES = {
    "canal": CHANNELS,
    "metodo_pago": PAYMENT_METHODS,
    "pais_envio": COUNTRIES,
}

# Use only data available at order time. Each amount has its own missing-value indicator.
FEATURES = {
    **{
        f"{column}={value}": f"_{column} <=> {literal(value.lower())}"
        for column, values in _CATEGORICAL_VALUES.items()
        for value in values
    },
    "discount": "IF(descuento_pct BETWEEN 0 AND 1, descuento_pct, 0)",
    "discount unknown": "(descuento_pct BETWEEN 0 AND 1) IS NOT TRUE",
    "log total": "coalesce(log1p(total_neto), 0)",
    "total unknown": "total_neto IS NULL",
}
INTERCEPT = "intercept"


def _with_features(orders: DataFrame) -> DataFrame:
    normalized = {
        f"_{column}": cells.normalize_text(column) for column in _CATEGORICAL_VALUES
    }
    features_sql = ", ".join(f"double({sql})" for sql in FEATURES.values())
    return (
        derive_columns(orders, normalized)
        .selectExpr("*", f"array({features_sql}) AS _features")
        .drop(*normalized)
    )


@dataclass(frozen=True)
class RiskModel:
    """Log-odds weights by feature name. Scoring is a SQL expression and does not need MLlib."""

    weights: Mapping[str, float]

    @classmethod
    def fit(cls, orders: DataFrame) -> RiskModel:
        """Fit on the clean orders that have a known outcome."""
        labeled = _with_features(orders).selectExpr(
            f"double({IS_FAILED_EXPR}) AS label", "_features"
        )
        train_df = checkpoint(labeled.filter("label IS NOT NULL"))
        num_failed, num_delivered = train_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not num_failed or not num_delivered:
            return cls({INTERCEPT: log((num_failed + 1) / (num_delivered + 1))})
        fitted = LogisticRegression(
            regParam=5 / (num_failed + num_delivered), tol=1e-4
        ).fit(train_df.withColumn("features", array_to_vector(col("_features"))))
        weights = dict(
            zip(FEATURES, fitted.coefficients.toArray().tolist(), strict=True)
        )
        return cls({INTERCEPT: fitted.intercept, **weights})

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a non-null ``risk`` column with each order's failure probability."""
        terms = [
            f"_features[{index}] * ({self.weights[name]!r}D)"
            for index, name in enumerate(FEATURES)
            if name in self.weights
        ]
        log_odds = " + ".join([f"{self.weights[INTERCEPT]!r}D", *terms])
        return _with_features(orders).selectExpr(
            "* EXCEPT (_features)", f"1 / (1 + exp(-({log_odds}))) AS risk"
        )

    def save(self, table: StoredTable) -> None:
        """Overwrite ``table`` with one row per feature and its weight."""
        weights_df = create_local_df(
            table.spark, self.weights.items(), "feature string, weight double"
        )
        table.replace(weights_df.coalesce(1))

    @classmethod
    def load(cls, table: StoredTable) -> RiskModel:
        """Load a model written by :meth:`save`."""
        return cls(dict(table.read().collect()))
