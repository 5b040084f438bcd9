"""Exact profiles of raw columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siftmill.functions import cells
from siftmill.functions.quoting import identifier, identifiers, literals
from siftmill.functions.ratios import percent
from siftmill.operators.distributions import quantile, summarize_columns
from siftmill.operators.frames import create_local_df
from siftmill.sources.conform import inferred_type


def value_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (``cells``) per ``columna`` and ``value``, including nulls.

    All columns share one scan and one shuffle, with map-side aggregation before the shuffle.
    """
    explode_expr = f"posexplode(array({identifiers(columns)})) AS (position, value)"
    return (
        raw.selectExpr(explode_expr)
        .groupBy("position", "value")
        .count()
        .selectExpr(
            f"array({literals(columns)})[position] AS columna",
            "value",
            "count AS cells",
        )
    )


def profile_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's inferred type, null count and rate, and exact distinct count."""
    zero_counts = create_local_df(
        raw.sparkSession,
        [(name, None, 0) for name in columns],
        "columna string, value string, cells bigint",
    )
    null_count = "sum(IF(value IS NULL, cells, 0))"
    return (
        value_counts(raw, columns)
        .union(zero_counts)
        .groupBy("columna")
        .agg(
            expr(f"{inferred_type('value')} AS inferred_type"),
            expr(f"{null_count} AS missing_cells"),
            expr(f"{percent(null_count, 'sum(cells)')} AS missing_pct"),
            expr("count(value) AS distinct_values"),
        )
    )


def parse_numeric_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string ``columns`` as unrounded doubles. Missing or unparseable values become null."""
    return raw.selectExpr(
        *(f"{cells.number(name)} AS {identifier(name)}" for name in columns)
    )


def profile_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per table and column."""
    statistics = {
        "value_count": "max(n)",
        "mean_value": "max(mean)",
        "std_value": "sqrt(try_divide(sum(frequency * pow(value - mean, 2)), max(n) - 1))",
        "min_value": "min(value)",
        "p25": quantile(0.25),
        "p50": quantile(0.5),
        "p75": quantile(0.75),
        "max_value": "max(value)",
    }
    return summarize_columns(tables, statistics).fillna({"value_count": 0})
