"""Revenue, margin, inventory and basket analysis over the typed clean tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from siftmill.analytics.business import exact_mean
from siftmill.operators.cooccurrence import Baskets
from siftmill.operators.cubes import cube_with_distinct
from siftmill.operators.frames import normalize_text_columns
from siftmill.operators.joins import lookup

# Label for a rolled-up dimension in a cube's subtotal rows.
TOTAL_LABEL = "ALL"


def sales_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of orders, buyers, revenue and mean ticket by month, country and channel."""
    dimensions = ["order_month", "pais_envio", "canal"]
    month_expr = (
        "coalesce(date_format(fecha_pedido, 'yyyy-MM'), 'unknown') AS order_month"
    )
    cube = cube_with_distinct(
        normalize_text_columns(orders, "pais_envio", "canal").selectExpr(
            "*", month_expr
        ),
        dimensions,
        distinct="cliente_id",
        sums={
            "order_count": "1",
            "priced": "nvl2(total_neto, 1, 0)",
            "revenue": "total_neto",
        },
    )
    return cube.fillna(TOTAL_LABEL, dimensions).select(
        *dimensions,
        "order_count",
        col("distinct_count").alias("buyers"),
        col("revenue").cast("decimal(24,2)"),
        exact_mean(col("revenue"), col("priced")).alias("ticket_promedio"),
    )


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders without lines, orphan lines, and order/line total mismatches above one cent."""
    line_totals = lines.groupBy("pedido_id").agg(
        count("*").alias("line_count"), F.sum("subtotal").alias("lines_total")
    )
    finding_expr = """CASE
        WHEN line_count IS NULL THEN 'no_lines'
        WHEN ordered IS NULL THEN 'no_order'
        WHEN abs(total_bruto - lines_total) <= 0.01 THEN NULL
        ELSE 'mismatch' END"""
    return (
        orders.selectExpr("pedido_id", "total_bruto", "true AS ordered")
        .join(line_totals, "pedido_id", "full")
        .selectExpr(
            "pedido_id",
            f"{finding_expr} AS finding",
            "coalesce(line_count, 0) AS line_count",
            "total_bruto",
            "lines_total",
            "CAST(total_bruto - lines_total AS decimal(24,2)) AS difference",
        )
        .filter("finding IS NOT NULL")
    )


def category_margin(
    products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute margin per month and category, net of line discounts, order discounts and cost.

    An order discount that is null or outside 0 to 1 is treated as zero. Sums use exact decimals
    and are cast to double only at the end.
    """
    valid_lines = lines.filter("subtotal IS NOT NULL AND cantidad > 0").select(
        "pedido_id", "producto_id", "cantidad", "subtotal"
    )
    order_pricing = orders.filter("fecha_pedido IS NOT NULL").selectExpr(
        "pedido_id",
        "trunc(fecha_pedido, 'month') AS order_month",
        "1 - IF(descuento_pct BETWEEN 0 AND 1, descuento_pct, 0.00) AS paid_share",
    )
    costs = (
        normalize_text_columns(products, "categoria")
        .select("producto_id", "categoria", "costo")
        .dropna()
    )
    return (
        lookup(
            lookup(valid_lines, order_pricing, ["pedido_id"]), costs, ["producto_id"]
        )
        .selectExpr("*", "subtotal * paid_share AS earned", "cantidad * costo AS spent")
        .groupBy("order_month", "categoria")
        .agg(
            expr("sum(cantidad) AS units"),
            expr("double(sum(earned)) AS revenue"),
            expr("double(sum(spent)) AS total_cost"),
            expr("double(sum(earned) - sum(spent)) AS margin"),
            expr("count_if(earned < spent) AS loss_lines"),
        )
    )


def stock_cover(
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    today: date,
    lookback_days: int = 90,
    min_cover_days: int = 30,
) -> DataFrame:
    """Compute days of cover per product from sales in the ``lookback_days`` before ``today``."""
    date_range = today - timedelta(lookback_days), today - timedelta(1)
    recent_orders = orders.filter(col("fecha_pedido").between(*date_range)).select(
        "pedido_id"
    )
    valid_lines = lines.filter("cantidad > 0").select(
        "pedido_id", "producto_id", "cantidad"
    )
    units_sold = (
        lookup(valid_lines, recent_orders, ["pedido_id"], "left_semi")
        .groupBy("producto_id")
        .agg(F.sum("cantidad").alias("units"))
    )
    stock_days_expr = f"{lookback_days}L * greatest(stock_disponible, 0)"
    return products.join(units_sold, "producto_id", "left").selectExpr(
        "producto_id",
        "stock_disponible",
        f"coalesce(units, 0) AS units_{lookback_days}d",
        f"{stock_days_expr} / units AS cover_days",
        f"coalesce({stock_days_expr} < {min_cover_days} * units, false) AS needs_restock",
    )


def products_bought_together(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    baskets = Baskets.of(lines, "pedido_id", "producto_id")
    return baskets.frequent_pairs(min_orders).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS both_orders",
        "a_baskets AS a_orders",
        "b_baskets AS b_orders",
        f"double(shared) * {baskets.count} / (double(a_baskets) * b_baskets) AS lift",
    )
