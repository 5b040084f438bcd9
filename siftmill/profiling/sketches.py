"""Approximate profiles that scan each table once and shuffle only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import explode_rows

# 2**14 registers give distinct counts a standard error of 0.8%, so a 5% error is about six sigma.
HLL_PRECISION = 14


def approx_distinct(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog distinct count estimate."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        sketch = f"hll_sketch_agg({identifier(name)}, {HLL_PRECISION})"
        return {
            "columna": literal(name),
            "present_cells": f"count({identifier(name)})",
            "distinct_estimate": f"hll_sketch_estimate({sketch})",
        }

    return explode_rows(raw, keep=[], each=map(build_agg_exprs, columns))


def approx_percentiles(
    numeric_df: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate each numeric column's percentiles, with rank error of at most ``1 / accuracy``."""
    fractions = ", ".join(str(pct / 100) for pct in percentiles)

    def build_agg_exprs(name: str) -> dict[str, str]:
        return {
            "columna": literal(name),
            "value_count": f"count({identifier(name)})",
            "estimates": f"approx_percentile({identifier(name)}, array({fractions}), {accuracy})",
        }

    return explode_rows(
        explode_rows(
            numeric_df, keep=[], each=map(build_agg_exprs, numeric_df.columns)
        ),
        keep=["columna"],
        each=(
            {
                "pct": pct,
                "value_count": "value_count",
                "estimate": f"estimates[{index}]",
            }
            for index, pct in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(
    raw: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find every value that makes up at least ``support`` of a column's non-null values.

    Values below half of ``support`` are never returned. The frequent-items sketch miscounts by
    at most 3.5 per ``max_tracked`` values, well within the margin on either side of the threshold.
    """
    threshold = 0.75 * support
    k = ceil(2 / support)
    max_tracked = ceil(50 / support)

    def build_agg_exprs(name: str) -> dict[str, str]:
        column = identifier(name)
        top_k = f"approx_top_k({column}, {k}, {max_tracked}) FILTER (WHERE {column} IS NOT NULL)"
        return {
            "columna": literal(name),
            "present_cells": f"count({column})",
            "top": top_k,
        }

    return (
        explode_rows(raw, keep=[], each=map(build_agg_exprs, columns))
        .selectExpr(
            "columna", "present_cells", "inline(top) AS (key_value, count_estimate)"
        )
        .filter(f"count_estimate >= {threshold} * present_cells")
        .select("columna", "key_value", "present_cells", "count_estimate")
    )
