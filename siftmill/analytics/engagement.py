"""Web and app engagement analysis over the typed clean events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    date_add,
    expr,
    hll_sketch_agg,
    to_date,
    try_divide,
)

from siftmill.functions.quoting import literals
from siftmill.operators.frames import normalize_text_columns
from siftmill.operators.joins import GroupAggregates, lookup
from siftmill.operators.ordering import top_per_group
from siftmill.profiling.sketches import HLL_PRECISION
from siftmill.session import checkpoint

BROWSING_EVENT_TYPES = ("page_view", "view", "search", "click")


def identify_anonymous_events(events: DataFrame) -> DataFrame:
    """Attribute anonymous events to their session's customer, if the session has exactly one."""
    events = checkpoint(
        events.select("evento_id", "session_id", "cliente_id", "timestamp_evento")
    )
    session_customers = GroupAggregates.of(
        events,
        ["session_id"],
        {
            "owner": "min(cliente_id)",
            "other": "max(cliente_id)",
            "login_at": "min(timestamp_evento) FILTER (WHERE cliente_id IS NOT NULL)",
            "has_anonymous": "bool_or(cliente_id IS NULL)",
        },
        salt_by="evento_id",
        having="owner = other AND has_anonymous",
    )
    return session_customers.attach(events.filter("cliente_id IS NULL")).selectExpr(
        "evento_id",
        "session_id",
        "owner AS cliente_id",
        "timestamp_evento < login_at AS before_login",
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per device that reach each funnel step: browse, cart, checkout, purchase.

    Two aggregations avoid sorting or collecting each session's events. The first finds the
    session's first browse, last checkout and last purchase. The second reads only cart and
    checkout events to find the first cart after browsing and the last checkout before a
    purchase. The funnel is complete if those two are in order.
    """
    session_keys = ["dispositivo", "session_id"]
    normalized = normalize_text_columns(
        events.filter("timestamp_evento IS NOT NULL"), "tipo_evento", "dispositivo"
    )
    steps = checkpoint(
        normalized.selectExpr(
            *session_keys, "tipo_evento AS kind", "timestamp_evento AS at"
        )
    )
    session_bounds = checkpoint(
        steps.groupBy(*session_keys).agg(
            expr(
                f"min(at) FILTER (WHERE kind IN ({literals(BROWSING_EVENT_TYPES)})) AS browsed_at"
            ),
            expr("max(at) FILTER (WHERE kind = 'checkout') AS last_checkout"),
            expr("max(at) FILTER (WHERE kind = 'purchase') AS last_purchase"),
        )
    )
    mid_funnel_events = steps.filter("kind IN ('add_to_cart', 'checkout')")
    mid_funnel_times = (
        lookup(
            mid_funnel_events,
            session_bounds.filter("browsed_at IS NOT NULL"),
            session_keys,
            stored=True,
        )
        .groupBy(*session_keys)
        .agg(
            expr(
                "min(at) FILTER (WHERE kind = 'add_to_cart' AND at >= browsed_at) AS carted_at"
            ),
            expr(
                "max(at) FILTER (WHERE kind = 'checkout' AND at <= last_purchase) AS paid_at"
            ),
        )
    )
    return (
        session_bounds.join(mid_funnel_times, session_keys, "left")
        .groupBy("dispositivo")
        .agg(
            expr("count(*) AS session_count"),
            expr("count(browsed_at) AS browsed"),
            expr("count(carted_at) AS carted"),
            expr("count_if(last_checkout >= carted_at) AS checked_out"),
            expr("count_if(paid_at >= carted_at) AS purchased"),
        )
        .withColumn("conversion_rate", try_divide("purchased", "browsed"))
    )


def attribute_orders(
    orders: DataFrame, events: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Attribute each order to its customer's latest event in the lookback window (last touch).

    The window includes the order date. Orders have no time of day, so only each customer's last
    event per day is a candidate. Dates are bucketed into periods the length of the window, and
    each period collects its own candidates and those of the previous period. The as-of join then
    reduces to one lookup of a small array per order.
    """

    def build_period_expr(date_col: str) -> str:
        return f"floor(unix_date({date_col}) / {lookback_days + 1})"

    touchpoints = events.dropna(subset=["cliente_id", "timestamp_evento"]).selectExpr(
        "*", "timestamp_evento AS touched_at", "to_date(timestamp_evento) AS day"
    )
    latest_per_day = top_per_group(
        touchpoints,
        ["cliente_id", "day"],
        "touched_at DESC, evento_id DESC",
        1,
        "place",
    )
    candidates = (
        normalize_text_columns(latest_per_day, "dispositivo")
        .selectExpr(
            "*",
            f"explode(array({build_period_expr('day')}, {build_period_expr('day')} + 1)) AS period",
        )
        .groupBy("cliente_id", "period")
        .agg(
            expr(
                "collect_list(struct(touched_at, evento_id, session_id, dispositivo)) AS near"
            )
        )
    )
    orders_with_period = orders.selectExpr(
        "pedido_id",
        "total_neto",
        "cliente_id",
        "fecha_pedido",
        f"{build_period_expr('fecha_pedido')} period",
    )
    within_lookback = f"datediff(fecha_pedido, to_date(touch.touched_at)) BETWEEN 0 AND {lookback_days}"
    return (
        lookup(orders_with_period, candidates, ["cliente_id", "period"], "left")
        .selectExpr("*", f"array_max(filter(near, touch -> {within_lookback})) AS won")
        .select("pedido_id", "total_neto", "won.*")
        .select(
            "pedido_id",
            "total_neto",
            "evento_id",
            "session_id",
            "dispositivo",
            "touched_at",
        )
    )


def estimate_active_customers(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers per day over each trailing window in ``window_days``.

    Events are scanned once to build daily HyperLogLog sketches, which are merged for longer
    windows.
    """
    daily_sketches = (
        events.dropna(subset=["cliente_id", "timestamp_evento"])
        .groupBy(to_date("timestamp_evento").alias("day"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("cliente_id", HLL_PRECISION).alias("sketch"),
        )
    )

    def build_estimate_expr(days: int) -> str:
        merged_sketch = f"hll_union_agg(sketch) FILTER (WHERE age < {days})"
        return f"hll_sketch_estimate({merged_sketch}) AS active_{days}d"

    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
        )
        .groupBy(date_add("day", "age").alias("activity_day"))
        .agg(
            expr("sum(events) FILTER (WHERE age = 0) AS event_count"),
            *(expr(build_estimate_expr(days)) for days in window_days),
        )
        .filter("event_count IS NOT NULL")
    )
