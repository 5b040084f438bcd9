"""Line-level sales fact table, so that product and order reports reconcile to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from siftmill.operators.frames import derive_columns
from siftmill.operators.joins import lookup
from siftmill.operators.ordering import SlicedWindow
from siftmill.plans.warehouse import Warehouse
from siftmill.session import stage
from siftmill.shop import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from siftmill.sources.tables import StoredTable


class UnbalancedFacts(ValueError):
    """Line amounts do not sum to order revenue. The existing sales table is left unchanged."""


def sales_facts(
    customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Allocate each order's net total to its lines by subtotal, or evenly if all are zero.

    Rounding is applied to cumulative amounts rather than individual lines, so no cent is lost.
    An order without lines produces a single row. The inputs are stored typed tables.
    """
    weight_expr = "bigint(coalesce(subtotal, 0) * 100) AS weight"
    lines = lines.selectExpr(
        "pedido_id", "item_id", "producto_id", "cantidad", weight_expr
    )
    order_totals = lines.groupBy("pedido_id").agg(
        expr("sum(weight) AS total_weight"), expr("count(*) AS line_count")
    )
    segments = customers.select("cliente_id", "segmento")
    headers = lookup(orders, segments, ["cliente_id"], "left", stored=True)
    headers = stage(headers.join(order_totals, "pedido_id", "left"))

    categories = products.select("producto_id", "categoria")
    enriched_lines = lookup(lines, categories, ["producto_id"], "left", stored=True)
    window = SlicedWindow.of(enriched_lines, ["pedido_id"], ["item_id"])
    running = window.with_total_before("earlier").with_total_before(
        "earlier_weight", "weight"
    )
    defaults = {"earlier": "0", "line_count": "1", "total_weight": "0"}
    fact_rows = lookup(running.rows, headers, ["pedido_id"]).unionByName(
        derive_columns(headers.filter("line_count IS NULL"), defaults),
        allowMissingColumns=True,
    )

    def cumulative_cents_sql(running_weight: str, running_count: str) -> str:
        part = f"CAST(IF(total_weight > 0, {running_weight}, {running_count}) AS decimal(19, 0))"
        total = "CAST(IF(total_weight > 0, total_weight, line_count) AS decimal(19, 0))"
        return f"(CAST(total_neto * 200 AS decimal(16, 0)) * {part} + {total}) DIV (2 * {total})"

    cents_after = cumulative_cents_sql("earlier_weight + weight", "earlier + 1")
    cents_before = cumulative_cents_sql("earlier_weight", "earlier")
    return fact_rows.selectExpr(
        "pedido_id",
        "int(earlier + 1) AS line_no",
        *(
            "item_id",
            "fecha_pedido",
            "cliente_id",
            "segmento",
            "estado",
            "canal",
            "pais_envio",
        ),
        *("producto_id", "categoria", "cantidad"),
        f"CAST(({cents_after} - {cents_before}) * 0.01 AS decimal(14, 2)) AS net_amount",
    )


def publish_sales_facts(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``facts/sales`` from the typed tables if it reconciles, and read it back."""
    specs = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)
    customers, products, orders, lines = (
        warehouse.typed(spec).read() for spec in specs
    )

    def validate_revenue(facts: DataFrame) -> None:
        amounts = facts.select("net_amount").union(orders.select(-col("total_neto")))
        if difference := amounts.agg(F.sum("net_amount")).first()[0]:
            raise UnbalancedFacts(
                f"the lines exceed the orders' net revenue by {difference}"
            )

    table = StoredTable(warehouse.spark, f"{warehouse.folder}/facts/sales")
    table.replace(sales_facts(customers, products, orders, lines), validate_revenue)
    return table.read()
