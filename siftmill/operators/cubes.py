"""Cube aggregation with an exact distinct count that avoids expanding the input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from siftmill.functions.quoting import identifier, identifiers


def cube_with_distinct(
    df: DataFrame, dimensions: Sequence[str], distinct: str, sums: Mapping[str, str]
) -> DataFrame:
    """Compute ``sums`` and a ``distinct_count`` over a cube of a few low-cardinality dimensions.

    ``cube`` with ``count_distinct`` shuffles each row once per grouping set. Instead, this flags
    one row per distinct value in each cell of each grouping set. The flags are additive, so only
    the finest-grained cells are cubed. A window partition has at most one row per such cell.
    Windows sort by the value's hash first, because IDs with a common prefix are slow to compare.
    """

    def build_flag_sql(grouping_id: int) -> str:
        bits = reversed(range(len(dimensions)))
        rolled_up_dims = [
            d for d, bit in zip(dimensions, bits, strict=True) if grouping_id >> bit & 1
        ]
        if not rolled_up_dims:
            return "true"
        partition_cols = [
            "_hash",
            distinct,
            *(d for d in dimensions if d not in rolled_up_dims),
        ]
        window = f"PARTITION BY {identifiers(partition_cols)} ORDER BY {identifiers(rolled_up_dims)}"
        return f"row_number() OVER ({window}) = 1"

    flags = {f"_first_{i}": build_flag_sql(i) for i in range(2 ** len(dimensions))}
    is_not_null = f"{identifier(distinct)} IS NOT NULL"
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in (*sums, *flags)]
    return (
        df.groupBy(xxhash64(distinct).alias("_hash"), distinct, *dimensions)
        .agg(*(expr(f"sum({sql}) AS {name}") for name, sql in sums.items()))
        .repartition("_hash")
        .selectExpr(
            "*",
            *(f"int({is_not_null} AND {sql}) AS {name}" for name, sql in flags.items()),
        )
        .groupBy(*dimensions)
        .agg(*sum_exprs)
        .cube(*dimensions)
        .agg(*sum_exprs, expr("int(grouping_id()) AS _subset"))
        .selectExpr(
            *dimensions, *sums, f"array({', '.join(flags)})[_subset] AS distinct_count"
        )
    )
