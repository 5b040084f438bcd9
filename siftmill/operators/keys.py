"""Duplicate detection and deduplication by key. All null keys are treated as the same key."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, when

from siftmill.functions.quoting import identifier, literal
from siftmill.operators.joins import (
    GroupAggregates,
    count_with_hot_keys,
    join_null_safe,
)
from siftmill.operators.ordering import SlicedWindow, top_per_group
from siftmill.schema import ARRIVAL_ORDER_COLUMN
from siftmill.session import checkpoint, stage

KEPT_ROW_COLUMN = "kept_fila"

_KEYS_PER_TASK = 1_000_000


def deduplicate_by_key(
    rows: DataFrame, key: str, order_col: str = ARRIVAL_ORDER_COLUMN
) -> DataFrame:
    """Return the earliest row per key, pruning duplicates map-side before the single shuffle."""
    return top_per_group(rows, [key], identifier(order_col), 1, "_copy").drop("_copy")


def repeated_keys(
    rows: DataFrame, keys: Sequence[str], order_col: str = ARRIVAL_ORDER_COLUMN
) -> GroupAggregates:
    """Return the duplicated keys, each with its earliest ``order_col`` value in ``_first``."""
    aggregates = {"_first": f"min({identifier(order_col)})", "_copies": "count(*)"}
    return GroupAggregates.of(
        rows, keys, aggregates, salt_by=order_col, having="_copies > 1"
    )


def find_duplicates(
    rows: DataFrame, key: str, order_col: str = ARRIVAL_ORDER_COLUMN
) -> DataFrame:
    """Return the key and ``order_col`` of every row after its key's first occurrence (``_first``).

    Intended for large tables, where an aggregate would hold all keys of an input split in memory.
    The keys are sorted in a number of partitions that scales with the row count, and the
    duplicates are staged. Hot keys are salted, and their earliest row is then found across buckets.
    """
    key_sql = identifier(key)
    order_sql = identifier(order_col)
    key_hash = f"xxhash64({key_sql})"
    row_count, hot_keys = count_with_hot_keys(rows, key_hash)
    num_partitions = max(
        ceil(row_count / _KEYS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    salt = expr(f"pmod(xxhash64({order_sql}), {max(hot_keys.values(), default=1)})")
    keys_df = rows.select(
        key_sql,
        order_sql,
        when(expr(key_hash).isin(list(hot_keys)), salt).alias("_lane"),
    )
    partition_cols = [key_sql, "_lane"] if hot_keys else [key_sql]
    # Keys often share a prefix, so sorting by hash first avoids most full key comparisons.
    first_sql = f"min({order_sql}) OVER (PARTITION BY {key_hash}, {', '.join(partition_cols)}) AS _first"
    windowed_df = keys_df.repartition(num_partitions, *partition_cols).selectExpr(
        "*", first_sql
    )
    candidates_df = stage(
        windowed_df.filter(f"{order_sql} > _first OR _lane IS NOT NULL")
    )
    if not hot_keys:
        return candidates_df.drop("_lane")
    hot_rows_df = candidates_df.filter("_lane IS NOT NULL").select(key_sql, order_sql)
    earliest_df = broadcast(
        hot_rows_df.groupBy(key_sql).agg(expr(f"min({order_sql}) AS _first"))
    )
    hot_duplicates_df = join_null_safe(hot_rows_df, earliest_df, [key], "inner").filter(
        f"{order_sql} > _first"
    )
    return (
        candidates_df.filter("_lane IS NULL")
        .drop("_lane")
        .unionByName(hot_duplicates_df)
    )


def summarize_duplicate_keys(
    duplicates_df: DataFrame, key: str, order_col: str = ARRIVAL_ORDER_COLUMN
) -> GroupAggregates:
    """Aggregate the output of :func:`find_duplicates` for use by :func:`flag_duplicates`."""
    aggregates = {"_first": "min(_first)", "_copies": "count(*) + 1"}
    return GroupAggregates.of(duplicates_df, [key], aggregates, salt_by=order_col)


def flag_duplicates(
    rows: DataFrame,
    duplicate_keys: GroupAggregates,
    flag_col: str,
    order_col: str = ARRIVAL_ORDER_COLUMN,
) -> DataFrame:
    """Flag duplicates in ``flag_col`` and add ``kept_fila``, the key's first ``order_col`` value."""
    return duplicate_keys.attach(rows, "left").selectExpr(
        "* EXCEPT (_first, _copies)",
        f"coalesce(_first, {identifier(order_col)}) AS {KEPT_ROW_COLUMN}",
        f"coalesce({identifier(order_col)} > _first, false) AS {flag_col}",
    )


def number_duplicates(
    duplicates_df: DataFrame, keys: Sequence[str], order_col: str = ARRIVAL_ORDER_COLUMN
) -> DataFrame:
    """Number each key's duplicates in ``copy_no``, starting at 2 for the first duplicate."""
    window = SlicedWindow.of(
        checkpoint(duplicates_df), keys, [order_col]
    ).with_total_before("_earlier")
    return window.rows.selectExpr("* EXCEPT (_earlier)", "_earlier + 2 AS copy_no")


def key_health(rows: DataFrame, key: str) -> DataFrame:
    """Return one row of uniqueness and completeness metrics for ``key``."""
    key_counts_df = rows.selectExpr(f"{identifier(key)} AS key").groupBy("key").count()
    return key_counts_df.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "count(key) AS distinct_keys",
        "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS missing_key_rows",
        "coalesce(sum(count - 1), 0) AS surplus_rows",
        "coalesce(max(count) FILTER (WHERE key IS NOT NULL), 0) AS max_copies",
        "count(key) FILTER (WHERE count > 1) AS repeated_keys",
    )


def find_key_conflicts(
    rows: DataFrame,
    key: str,
    value_cols: Sequence[str],
    order_col: str = ARRIVAL_ORDER_COLUMN,
) -> DataFrame:
    """Return the row count, variant count and differing columns of each duplicated non-null key.

    Only rows with duplicated keys are compared, and identical rows are combined on the map side.
    """
    non_null_df = rows.filter(f"{identifier(key)} IS NOT NULL")
    variants_df = (
        repeated_keys(non_null_df, [key], order_col)
        .staged()
        .attach(non_null_df)
        .groupBy(*map(identifier, [key, *value_cols]))
        .agg(
            expr("count(*) AS _rows"),
            expr(f"min({identifier(order_col)}) AS _earliest"),
        )
    )

    def build_conflict_sql(name: str) -> str:
        column = identifier(name)
        has_conflict = (
            f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
        )
        return f"IF({has_conflict}, {literal(name)}, NULL)"

    concat_args = ", ".join(["','", *map(build_conflict_sql, value_cols)])
    return variants_df.groupBy(expr(f"{identifier(key)} AS row_key")).agg(
        expr("sum(_rows) AS copies"),
        expr("count(*) AS variants"),
        expr("min(_earliest) AS first_fila"),
        expr(f"concat_ws({concat_args}) AS differing_columns"),
    )
