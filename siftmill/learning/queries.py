"""Predefined machine learning queries over a directory of extracts.

Each predictive query trains on the rows before a cutoff date and predicts the rest, so its
result shows how the model performs on held-out data.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull

from siftmill.analytics.customers import build_rfm_profiles
from siftmill.learning import forecasts, recommendations
from siftmill.learning.categories import KNOWN_CATEGORY_EXPR, CategoryModel
from siftmill.learning.durations import DurationModel, with_known_seconds
from siftmill.learning.order_risk import IS_FAILED_EXPR, RiskModel
from siftmill.learning.segments import SegmentModel
from siftmill.operators.keys import deduplicate_by_key
from siftmill.session import checkpoint, scratch_folder
from siftmill.shop import AS_OF, EVENTS, ORDER_LINES, ORDERS, PRODUCTS
from siftmill.snapshot import Snapshot
from siftmill.sources.tables import StoredTable


def customer_segments(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Cluster buyers into five RFM segments and save the model for later assignment."""
    profiles = checkpoint(
        build_rfm_profiles(Snapshot(spark, data_dir, now).clean(ORDERS), now.date())
    )
    model = SegmentModel.fit(profiles)
    model.save(StoredTable(spark, scratch_folder(spark, "segments")))
    return model.assign(profiles)


def predict_failed_orders(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Score cancellation or return risk for orders from ``cutoff`` on, with actual outcomes."""
    orders = checkpoint(Snapshot(spark, data_dir, now).clean(ORDERS))
    model = RiskModel.fit(orders.filter(col("fecha_pedido") < cutoff))
    model.save(StoredTable(spark, scratch_folder(spark, "order-risk")))
    scored = model.score(orders.filter(col("fecha_pedido") >= cutoff))
    return scored.selectExpr("pedido_id", f"{IS_FAILED_EXPR} AS failed", "risk")


def impute_event_duration(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 11, 1)
) -> DataFrame:
    """Predict a duration in seconds for raw events that lack one or arrived from ``cutoff`` on."""
    events = Snapshot(spark, data_dir).raw(EVENTS)
    model = DurationModel.fit(events.filter(col("lote") < cutoff))
    events_to_score = events.filter(isnull("duracion_seg") | (col("lote") >= cutoff))
    return model.predict(with_known_seconds(events_to_score)).selectExpr(
        "fila",
        "duracion_seg IS NULL AS was_missing",
        "known_seconds",
        "predicted_seconds",
    )


def suggest_product_category(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 1, 1)
) -> DataFrame:
    """Predict a category for products that lack a known one or arrived from ``cutoff`` on."""
    raw = Snapshot(spark, data_dir).raw(PRODUCTS).filter("producto_id IS NOT NULL")
    products = deduplicate_by_key(raw, PRODUCTS.key).withColumn(
        "known_category", expr(KNOWN_CATEGORY_EXPR)
    )
    is_training_row = isnotnull("known_category") & (col("lote") < cutoff)
    model = CategoryModel.fit(products.filter(is_training_row))
    return model.suggest(
        products.filter(~is_training_row), keep=["producto_id", "known_category"]
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Train on orders before ``cutoff`` and recommend ten new products to each customer in them."""
    snapshot = Snapshot(spark, data_dir, now)
    products, orders, order_lines = snapshot.clean_tables(PRODUCTS, ORDERS, ORDER_LINES)
    train_orders = orders.filter(col("fecha_pedido") < cutoff)
    return recommendations.recommend(
        recommendations.get_purchases(products, train_orders, order_lines)
    )


def forecast_daily_orders(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    last_known_day: date = date(2024, 9, 30),
) -> DataFrame:
    """Forecast four weeks of daily orders per country after ``last_known_day``, with actuals."""
    orders = Snapshot(spark, data_dir, now).clean(ORDERS)
    return forecasts.forecast_daily_orders(orders, last_known_day)
