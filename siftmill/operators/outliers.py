"""Iterative sigma clipping, which also detects outliers masked by more extreme values."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev

from siftmill.functions.quoting import identifier
from siftmill.operators.frames import union_all
from siftmill.operators.joins import lookup
from siftmill.session import stage


def sigma_clip(
    df: DataFrame, group: str, measure: str, z_threshold: float = 3.0
) -> DataFrame:
    """Return the outliers found by iterative clipping, with their ``round_no`` and ``z_score``.

    Each round removes rows whose SQL ``measure`` is more than ``z_threshold`` sample standard
    deviations from the mean of the group's remaining rows. The remaining values always form an
    interval, so each round is one aggregate over the same input and only the group bounds change.
    """
    # Wrap the group key in a struct so that null keys match in joins.
    group_key_sql = f"struct({identifier(group)}) AS _group"
    staged_df = stage(
        df.selectExpr("*", group_key_sql, f"CAST({measure} AS double) AS _x")
    )
    inliers_df = staged_df.selectExpr(
        "_group", "_x", "double('-inf') low", "double('inf') high"
    )
    bounds_by_round = []
    for round_no in count(1):
        bounds_by_round.append(
            bounds_df := stage(_compute_clip_bounds(inliers_df, z_threshold, round_no))
        )
        if bounds_df.isEmpty():
            break
        joined_df = lookup(
            staged_df.select("_group", "_x"), bounds_df, ["_group"], stored=True
        )
        inliers_df = joined_df.select("_group", "_x", "_cut.*").filter(
            "_x BETWEEN low AND high"
        )

    outliers_df = lookup(
        staged_df, union_all(bounds_by_round), ["_group"], stored=True
    ).filter(
        "_x BETWEEN _cut.was_low AND _cut.was_high AND _x NOT BETWEEN _cut.low AND _cut.high"
    )
    z_score = "(_x - _cut.mean) / _cut.deviation AS z_score"
    return outliers_df.selectExpr(
        *map(identifier, df.columns), "_cut.round_no", z_score
    )


def _compute_clip_bounds(
    inliers_df: DataFrame, z_threshold: float, round_no: int
) -> DataFrame:
    """Return tightened bounds for each group that still contains outliers."""
    stats_df = inliers_df.groupBy(
        "_group", expr("low was_low"), expr("high was_high")
    ).agg(
        avg("_x").alias("mean"),
        stddev("_x").alias("deviation"),
        F.min("_x").alias("lowest"),
        F.max("_x").alias("highest"),
    )
    bounds_sql = (
        f"struct({round_no} AS round_no, mean, deviation, was_low, was_high, low, high)"
    )
    return (
        stats_df.selectExpr(
            "*",
            f"greatest(was_low, mean - {z_threshold} * deviation) AS low",
            f"least(was_high, mean + {z_threshold} * deviation) AS high",
        )
        .filter("lowest < highest AND (lowest < low OR highest > high)")
        .selectExpr("_group", f"{bounds_sql} AS _cut")
    )
