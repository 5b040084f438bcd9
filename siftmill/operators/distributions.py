"""Exact order statistics computed without collecting a whole column in one task.

Spark's exact ``percentile`` keeps all of a column's distinct values in one buffer. This module
counts equal values on the map side and ranks the distinct values across range partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from siftmill.functions.quoting import identifier
from siftmill.operators.frames import create_local_df, explode_rows, union_all
from siftmill.operators.ordering import SlicedWindow


def value_at(position: str) -> str:
    """Return aggregate SQL for the sorted value at a zero-based ``position``, which may use ``n``."""
    return f"max(value) FILTER (WHERE below <= {position})"


def quantile(probability: float) -> str:
    """Return aggregate SQL for a quantile, interpolated linearly between adjacent values."""
    position = f"{probability}D * (n - 1)"
    low = value_at(f"floor({position})")
    high = value_at(f"ceil({position})")
    return f"{low} + ({high} - {low}) * max({position} % 1)"


def summarize_columns(
    tables: Mapping[str, DataFrame], aggregates: Mapping[str, str]
) -> DataFrame:
    """Return one row of ``aggregates`` per ``tabla`` and ``columna`` of all-numeric tables.

    The aggregates run over a column's distinct non-null values. They can reference ``value``, its
    ``frequency``, the number of rows ``below`` it, and the column's count ``n`` and ``mean``.
    A column with no non-null values gets null aggregates.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    unpivoted_df = union_all(
        explode_rows(
            df,
            keep=[],
            each=(
                {"id": columns.index((table, c)), "value": identifier(c)}
                for c in df.columns
            ),
        )
        for table, df in tables.items()
    )
    value_counts_df = (
        unpivoted_df.dropna().groupBy("id", "value").agg(expr("count(*) AS frequency"))
    )
    window = SlicedWindow.of(value_counts_df, ["id"], ["value"])
    column_stats_df = window.rows.groupBy("id").agg(
        expr("sum(frequency) AS n"),
        expr("sum(CAST(value AS double) * frequency) / sum(frequency) AS mean"),
    )
    summary_df = (
        window.with_total_before("below", "frequency")
        .rows.join(broadcast(column_stats_df), "id")
        .groupBy("id")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
    )
    indexed_columns = ((column_id, *column) for column_id, column in enumerate(columns))
    names_df = create_local_df(
        unpivoted_df.sparkSession,
        indexed_columns,
        "id int, tabla string, columna string",
    )
    return names_df.join(summary_df, "id", "left").drop("id")
