"""Customer value and activation over the typed clean tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from siftmill.operators.distributions import summarize_columns, value_at
from siftmill.session import checkpoint

# The metric behind each score, signed so that higher is better.
_SCORE_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "spend_score": "spend",
}


def build_rfm_profiles(orders: DataFrame, today: date) -> DataFrame:
    """Compute recency, frequency and spend per buyer from orders with a date and a net total."""
    return (
        orders.dropna(subset=["fecha_pedido", "total_neto"])
        .groupBy("cliente_id")
        .agg(
            datediff(lit(today), F.max("fecha_pedido")).alias("recency_days"),
            count("*").alias("order_count"),
            F.sum("total_neto").alias("spend"),
        )
    )


def compute_rfm_scores(profiles: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score the output of :func:`build_rfm_profiles` from 1 to ``num_buckets`` by quantile.

    A score reflects the fraction of buyers with a strictly worse metric. A buyer outranks a given
    fraction exactly when their metric exceeds the value at that rank, so a few exact quantile
    thresholds determine all scores without ranking or joining the buyers.
    """
    profiles = checkpoint(profiles)
    metrics = profiles.selectExpr(
        *(
            f"CAST({metric} AS decimal(24,2)) AS {score}"
            for score, metric in _SCORE_EXPRESSIONS.items()
        )
    )
    threshold_exprs = {
        f"cut_{k}": value_at(f"({k} * n - 1) div {num_buckets}")
        for k in range(1, num_buckets)
    }
    thresholds = {
        row.columna: row
        for row in summarize_columns({"buyers": metrics}, threshold_exprs).collect()
    }

    def build_score_expr(score: str) -> str:
        indicators = (
            f"int({_SCORE_EXPRESSIONS[score]} > {thresholds[score][name] or 0})"
            for name in threshold_exprs
        )
        return f"{' + '.join(['1', *indicators])} AS {score}"

    return profiles.selectExpr("*", *map(build_score_expr, _SCORE_EXPRESSIONS))


def activation_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly buyer counts and cumulative activation rate per signup-month cohort.

    Orders are first deduplicated to one row per customer and month, so the rows per key in
    windows and joins are bounded by the number of months.
    """
    customer_cohorts = customers.selectExpr(
        "cliente_id", "trunc(fecha_registro, 'month') AS cohort_month"
    ).dropna()
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_months = orders.selectExpr(
        "cliente_id", "trunc(fecha_pedido, 'month') AS month"
    ).distinct()
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_after")
    return (
        active_months.join(customer_cohorts, "cliente_id")
        .filter("month >= cohort_month")
        .selectExpr(
            "cohort_month",
            "int(months_between(month, cohort_month)) AS months_after",
            "month = min(month) OVER (PARTITION BY cliente_id) AS is_first",
        )
        .groupBy("cohort_month", "months_after")
        .agg(count("*").alias("buyers"), count_if("is_first").alias("new_buyers"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_after", "cohort_size", "buyers", "new_buyers")
        .withColumn(
            "activated_share",
            F.sum("new_buyers").over(cumulative_window) / col("cohort_size"),
        )
    )
