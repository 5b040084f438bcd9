"""Privacy audits of the clean tables: consent gaps and re-identification risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from siftmill.operators.frames import normalize_text_columns
from siftmill.operators.joins import GroupAggregates
from siftmill.session import checkpoint


def find_consent_gaps(
    customers: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Find customers with orders or events before their consent date, or with no consent date.

    Activity is pre-aggregated by customer and day to limit join skew: even the most active
    customer contributes at most one row per day.
    """
    order_activity = orders.selectExpr(
        "cliente_id", "fecha_pedido AS day", "true AS is_order"
    )
    event_activity = events.selectExpr(
        "cliente_id", "to_date(timestamp_evento)", "false"
    )
    daily_activity = (
        order_activity.union(event_activity)
        .groupBy("cliente_id", "day")
        .agg(
            expr("count_if(is_order) AS orders"),
            expr("count_if(NOT is_order) AS events"),
        )
    )
    return (
        daily_activity.join(
            customers.select("cliente_id", "fecha_consentimiento"), "cliente_id"
        )
        .filter("fecha_consentimiento IS NULL OR day < fecha_consentimiento")
        .groupBy("cliente_id", "fecha_consentimiento")
        .agg(
            F.sum("orders").alias("uncovered_orders"),
            F.sum("events").alias("uncovered_events"),
            F.min("day").alias("first_uncovered"),
        )
    )


def reidentification_risk(customers: DataFrame, k: int = 5) -> DataFrame:
    """Find customers who violate k-anonymity on country, city and segment.

    ``size_without_city`` is the size of the customer's group if the city were suppressed.
    """
    quasi_identifiers = ["pais", "segmento", "ciudad"]
    normalized_df = checkpoint(
        normalize_text_columns(
            customers.select("cliente_id", *quasi_identifiers), *quasi_identifiers
        )
    )
    small_groups = GroupAggregates.of(
        normalized_df,
        quasi_identifiers,
        {"group_size": "count(*)"},
        "cliente_id",
        having=f"group_size < {k}",
    )
    groups_without_city = GroupAggregates.of(
        normalized_df,
        ["pais", "segmento"],
        {"size_without_city": "count(*)"},
        "cliente_id",
    )
    at_risk_df = groups_without_city.attach(small_groups.attach(normalized_df))
    return at_risk_df.select("cliente_id", "group_size", "size_without_city")
