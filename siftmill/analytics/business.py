"""Standard business metrics computed from the typed clean tables.

Orders of every status are included, even cancelled and returned ones. Text columns are grouped
without normalization, so valid values that differ only in case produce separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, try_divide

from siftmill.functions.ratios import percent
from siftmill.operators.joins import lookup


def exact_mean(total: Column, count: Column) -> Column:
    """Divide an exact sum by its count. Spark's decimal ``avg`` would round to six places."""
    return try_divide(total.cast("double"), count)


def top_customers(customers: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by net spend, breaking ties by ascending id."""
    spend = orders.groupBy("cliente_id").agg(F.sum("total_neto").alias("total_gastado"))
    return (
        customers.select("cliente_id", "nombre", "apellido")
        .join(spend, "cliente_id")
        .orderBy(desc("total_gastado"), "cliente_id")
        .limit(k)
    )


def _aggregate_sales_by(
    orders: DataFrame, group_col: str, count_alias: str, amount_alias: str
) -> DataFrame:
    return (
        orders.groupBy(group_col)
        .agg(F.count("*").alias(count_alias), F.sum("total_neto").alias(amount_alias))
        .orderBy(desc(amount_alias), group_col)
    )


def sales_by_country(orders: DataFrame) -> DataFrame:
    """Return order count and net revenue per shipping country, highest revenue first."""
    return _aggregate_sales_by(
        orders, "pais_envio", "total_pedidos", "ingresos_totales"
    )


def sales_by_payment_method(orders: DataFrame) -> DataFrame:
    """Return order count and net amount per payment method, highest amount first."""
    return _aggregate_sales_by(
        orders, "metodo_pago", "volumen_pedidos", "monto_total_acumulado"
    )


def top_products(products: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` product names by units sold, combining products that share a name."""
    units = lines.groupBy("producto_id").agg(F.sum("cantidad").alias("units"))
    return (
        products.join(units, "producto_id")
        .groupBy("nombre_producto")
        .agg(F.sum("units").alias("unidades_vendidas"))
        .orderBy(desc("unidades_vendidas"), "nombre_producto")
        .limit(k)
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count events per type, most frequent first."""
    return (
        events.groupBy("tipo_evento")
        .agg(F.count("*").alias("cantidad_interacciones"))
        .orderBy(desc("cantidad_interacciones"), "tipo_evento")
    )


def low_stock(products: DataFrame, threshold: int = 10) -> DataFrame:
    """Return products with fewer than ``threshold`` units in stock, lowest first."""
    return (
        products.filter(col("stock_disponible") < threshold)
        .select("nombre_producto", "stock_disponible", "categoria")
        .orderBy("stock_disponible", "nombre_producto", "categoria")
    )


def _avg_ticket_column() -> Column:
    return exact_mean(F.sum("total_neto"), F.count("total_neto")).alias(
        "ticket_promedio"
    )


def avg_ticket_by_channel(orders: DataFrame) -> DataFrame:
    """Return the mean net order value per sales channel."""
    return orders.groupBy("canal").agg(_avg_ticket_column())


def avg_ticket(orders: DataFrame) -> DataFrame:
    """Return one row with the count and mean of non-null net order values."""
    return orders.agg(F.count("total_neto").alias("order_count"), _avg_ticket_column())


def activation_rate(
    customers: DataFrame, orders: DataFrame, known_only: bool = False
) -> DataFrame:
    """Return one row with customer count, distinct buyers and buyers as a percentage of customers.

    Buyers missing from ``customers`` are counted unless ``known_only`` is set, so the rate may
    exceed 100.
    """
    buyers = orders.select("cliente_id").distinct()
    if known_only:
        buyers = buyers.join(customers, "cliente_id", "left_semi")
    buyer_flags = customers.selectExpr("false AS is_buyer").union(
        buyers.selectExpr("true")
    )
    customer_count_expr = "count_if(NOT is_buyer)"
    buyer_count_expr = "count_if(is_buyer)"
    return buyer_flags.selectExpr(
        f"{customer_count_expr} AS total_universo_clientes",
        f"{buyer_count_expr} AS clientes_activos_con_compra",
        f"{percent(buyer_count_expr, customer_count_expr)} AS porcentaje_activacion",
    )


def avg_discount_by_category(
    products: DataFrame, orders: DataFrame, lines: DataFrame, cheap_lines: bool = False
) -> DataFrame:
    """Return the mean order-level discount per category, weighted by order line, highest first.

    Set ``cheap_lines`` when scanning ``lines`` twice is cheaper than materializing it.
    """
    lines_with_discount = lookup(
        lines.select("pedido_id", "producto_id"),
        orders.select("pedido_id", "descuento_pct"),
        ["pedido_id"],
        cheap=cheap_lines,
    )
    per_product = lines_with_discount.groupBy("producto_id").agg(
        F.sum("descuento_pct").alias("discount"),
        F.count("descuento_pct").alias("lines"),
    )
    return (
        per_product.join(products, "producto_id")
        .groupBy("categoria")
        .agg(
            exact_mean(F.sum("discount"), F.sum("lines")).alias(
                "porcentaje_descuento_medio"
            )
        )
        .orderBy(desc("porcentaje_descuento_medio"), "categoria")
    )


def avg_duration_by_device(events: DataFrame) -> DataFrame:
    """Return mean seconds per event by device (not per session, despite the column name)."""
    mean_seconds = avg("duracion_seg").alias("promedio_segundos_sesion")
    return events.groupBy("dispositivo").agg(mean_seconds)
