"""Forecast daily orders per country from a recent level, weekday seasonality and a growth trend."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lit

from siftmill.operators.frames import normalize_text_columns
from siftmill.session import checkpoint

# Periods are whole weeks so that every weekday is weighted equally.
BASELINE_DAYS = 28
YEAR_DAYS = 364

# Pseudocount added to a ratio's numerator and denominator to shrink small samples towards 1.
_PRIOR_ORDERS = 20


@dataclass(frozen=True)
class LookbackPeriods:
    """The model's lookback windows, in days.

    The level is the mean of the last ``level`` days, and the weekday profile comes from the last
    ``profile`` days. Growth compares each day in the level window with the day ``growth_lag`` days
    earlier. Days with no lagged counterpart are excluded, so growth phases in as history builds up.
    """

    level: int = 91
    profile: int = 3 * YEAR_DAYS
    growth_lag: int = YEAR_DAYS


def _sum_orders_where(condition: str) -> str:
    return f"coalesce(sum(actual_orders) FILTER (WHERE {condition}), 0)"


def _daily_mean(days: int) -> str:
    return _sum_orders_where(f"age < {days}") + f" / {days}"


def _smoothed_ratio(numerator: float, denominator: float) -> float:
    return (numerator + _PRIOR_ORDERS) / (denominator + _PRIOR_ORDERS)


@dataclass(frozen=True)
class PooledPattern:
    """Seasonality and growth pooled across countries, as small ones are too sparse to fit alone."""

    weekday_factors: Sequence[float]
    yearly_growth: float
    level_days: int

    @classmethod
    def fit(cls, history: DataFrame, periods: LookbackPeriods) -> PooledPattern:
        """Fit on daily counts, where ``age`` is the number of days before the last known day."""
        history_days = history.selectExpr("coalesce(max(age), 0) + 1").first()[0]
        comparison_days = min(periods.level, history_days - periods.growth_lag)
        weekday_filters = (
            f"age < {periods.profile} AND weekday(order_day) = {day}"
            for day in range(7)
        )
        weekday_totals, recent_total, lagged_total = history.selectExpr(
            f"array({', '.join(map(_sum_orders_where, weekday_filters))})",
            _sum_orders_where(f"age < {comparison_days}"),
            _sum_orders_where(
                f"age - {periods.growth_lag} BETWEEN 0 AND {comparison_days - 1}"
            ),
        ).first()
        return cls(
            weekday_factors=[
                _smoothed_ratio(count, sum(weekday_totals) / 7)
                for count in weekday_totals
            ],
            yearly_growth=_smoothed_ratio(recent_total, lagged_total)
            ** (YEAR_DAYS / periods.growth_lag),
            level_days=min(periods.level, history_days),
        )

    @property
    def factor(self) -> str:
        """SQL for the seasonality and growth multiplier on ``order_day``, ``ahead`` days out."""
        profile = ", ".join(f"{factor!r}D" for factor in self.weekday_factors)
        years_since_level = f"(ahead + {self.level_days} / 2) / {YEAR_DAYS}"
        growth = f"pow({self.yearly_growth!r}D, {years_since_level})"
        return f"array({profile})[weekday(order_day)] * {growth}"


def forecast_daily_orders(
    orders: DataFrame,
    last_known_day: date,
    horizon: int = 28,
    periods: LookbackPeriods = LookbackPeriods(),
) -> DataFrame:
    """Return actuals, a flat baseline and the forecast per country and day after ``last_known_day``.

    Orders after that day only populate ``actual_orders``; they are not used for fitting.
    """
    daily_counts = checkpoint(
        normalize_text_columns(orders.filter("fecha_pedido IS NOT NULL"), "pais_envio")
        .groupBy("pais_envio", col("fecha_pedido").alias("order_day"))
        .agg(F.count("*").alias("actual_orders"))
        .withColumn("age", datediff(lit(last_known_day), "order_day"))
    )
    history = daily_counts.filter("age >= 0")
    pattern = PooledPattern.fit(history, periods)
    return (
        history.groupBy("pais_envio")
        .agg(
            expr(f"{_daily_mean(BASELINE_DAYS)} AS baseline_orders"),
            expr(f"{_daily_mean(pattern.level_days)} AS level"),
        )
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS ahead")
        .withColumn("order_day", date_add(lit(last_known_day), "ahead"))
        .join(daily_counts, ["pais_envio", "order_day"], "left")
        .selectExpr(
            "pais_envio",
            "order_day",
            "coalesce(actual_orders, 0) AS actual_orders",
            "baseline_orders",
            f"level * {pattern.factor} AS forecast_orders",
        )
    )
