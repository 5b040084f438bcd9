"""Joins that keep partitions balanced when the join keys are skewed.

Only hot key lists and fixed-size filters are broadcast explicitly. Spark broadcasts any other
table whose size is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it
otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from siftmill.functions.quoting import identifier, identifiers
from siftmill.operators.frames import create_local_df
from siftmill.session import checkpoint, stage

# A salt has one or two base-64 digits, so the values used for each digit fit in a bigint bitmask.
_DIGIT_VALUES = 64

# Default and maximum number of items tracked by Spark's approx_top_k sketch.
_USUAL_TRACKED, _MOST_TRACKED = 10_000, 1_000_000
# Salt buckets are hash-partitioned, so they must be much smaller than a partition to balance out.
_SALT_BUCKETS_PER_TASK = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    stored: bool = False,
    cheap: bool = False,
) -> DataFrame:
    """Join a fact table to a dimension with few rows per key. Prune columns on both sides first.

    If the dimension is small enough to broadcast, the facts are not shuffled. Otherwise hot keys
    are salted: their fact rows are spread over salt buckets and their dimension rows replicated
    to each bucket. Adaptive query execution (AQE) alone is not enough. It cannot split a join
    adjacent to an aggregate on the same key, and it detects skew by compressed size, which stays
    small for large numbers of identical rows.

    Salting reads the facts twice and assigns salts in read order, so they are checkpointed
    first, unless they are ``stored``: read from a table or checkpoint without any shuffle.
    Facts that are ``cheap`` to recompute are checkpointed only if they have a hot key.
    """
    if will_be_broadcast(dim_df):
        return fact_df.join(dim_df, list(keys), how)
    fact_df = fact_df if stored or cheap else checkpoint(fact_df)
    key_hash = f"xxhash64({identifiers(keys)})"
    _, hot_keys = count_with_hot_keys(fact_df, key_hash)
    if not hot_keys:
        return fact_df.join(dim_df, list(keys), how)
    fact_df = checkpoint(fact_df) if cheap and not stored else fact_df
    hot_keys_df = broadcast(
        create_local_df(
            fact_df.sparkSession, hot_keys.items(), "_hot bigint, _lanes bigint"
        )
    )

    def add_salt(rows: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = rows.join(hot_keys_df, expr(f"{key_hash} = _hot"), "left")
        return joined_df.selectExpr("* EXCEPT (_hot, _lanes)", f"{salt_sql} AS _lane")

    salted_fact_df = add_salt(
        fact_df, "monotonically_increasing_id() % coalesce(_lanes, 1)"
    )
    replicated_dim_df = add_salt(
        dim_df, "explode(sequence(0L, coalesce(_lanes, 1) - 1))"
    )
    return salted_fact_df.join(replicated_dim_df, [*keys, "_lane"], how).drop("_lane")


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count_with_hot_keys(
    fact_df: DataFrame, key_hash: str
) -> tuple[int, dict[int, int]]:
    """Return the row count and a mapping of each hot key's hash to its number of salt buckets.

    A key is hot if it would fill more than half of an average shuffle partition.
    """
    num_partitions = _get_shuffle_partitions(fact_df)
    sketch_size = min(
        max(_USUAL_TRACKED, _SALT_BUCKETS_PER_TASK * num_partitions), _MOST_TRACKED
    )
    # At most 2 * num_partitions keys can each fill half a partition.
    top_keys_sql = f"approx_top_k({key_hash}, {min(2 * num_partitions, sketch_size)}, {sketch_size})"
    row_count, top_keys = fact_df.selectExpr("count(*)", top_keys_sql).first()
    return row_count, {
        key: min(
            count, ceil(_SALT_BUCKETS_PER_TASK * num_partitions * count / row_count)
        )
        for key, count in top_keys
        if count > max(1, row_count / num_partitions / 2)
    }


@dataclass(frozen=True)
class GroupAggregates:
    """Per-group aggregates that can be joined back to the input rows without skew.

    This replaces ``aggregate OVER (PARTITION BY keys)``, which processes a whole group in one
    task. Rows are assigned to salt buckets (``_lane``). The aggregation, combined on the map side,
    records which buckets each group uses, so its result is replicated only to those: one for a
    single-row group, all for a hot group. There are twice as many buckets as shuffle partitions,
    from 64 up to 4,096. The join has its own shuffles, so AQE can split a bucket further. Null
    keys form a group like any other.
    """

    per_lane: DataFrame
    keys: Sequence[str]
    lane: str

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, str],
        salt_by: str,
        having: str = "true",
    ) -> GroupAggregates:
        """Aggregate by ``keys`` and filter by ``having``. ``salt_by`` should vary within a group."""
        num_tiers = min(
            ceil(2 * _get_shuffle_partitions(rows) / _DIGIT_VALUES), _DIGIT_VALUES
        )
        salt_sql = f"CAST(pmod(xxhash64({identifier(salt_by)}), {num_tiers * _DIGIT_VALUES}) AS int)"
        aggregated_df = rows.groupBy(*map(identifier, keys)).agg(
            expr(f"bit_or(shiftleft(1L, {salt_sql} % {_DIGIT_VALUES})) AS _low"),
            expr(
                f"bit_or(shiftleft(1L, int({salt_sql} DIV {_DIGIT_VALUES}))) AS _high"
            ),
            *(expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
        tier_sql = (
            f"explode({_set_bit_positions_sql('_high')})" if num_tiers > 1 else "0"
        )
        replicated_df = (
            aggregated_df.filter(having)
            .selectExpr(
                "*",
                f"explode({_set_bit_positions_sql('_low')}) AS _units",
                f"{tier_sql} AS _tier",
            )
            .selectExpr(
                *map(identifier, keys),
                *aggregates,
                f"_tier * {_DIGIT_VALUES} + _units AS _lane",
            )
        )
        return cls(replicated_df, keys, salt_sql)

    def staged(self) -> GroupAggregates:
        """Materialize the aggregates so Spark knows their size and can broadcast them if small."""
        return replace(self, per_lane=stage(self.per_lane))

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the aggregates to ``rows``, which must be the original input or a subset of it."""
        salted_df = rows.selectExpr("*", f"{self.lane} AS _lane")
        return join_null_safe(
            salted_df, self.per_lane, [*self.keys, "_lane"], how
        ).drop("_lane")


def _set_bit_positions_sql(mask: str) -> str:
    """Return SQL for a bigint's set bit positions, with a fast path for the usual single bit."""
    positions_sql = (
        f"filter(sequence(0, {_DIGIT_VALUES - 1}), at -> bit_get({mask}, at) = 1)"
    )
    return f"IF(bit_count({mask}) = 1, array(length(bin({mask})) - 1), {positions_sql})"


def split_by_bloom_filter(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], num_words: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling it, into possible matches in ``members`` and non-matches.

    The Bloom filter uses at most ``num_words`` bigints, and each key sets three bits in one word.
    It has no false negatives. At the default size, the false positive rate is about 5% for
    10 million members, and the filter stops being useful beyond roughly 50 million.
    """
    key_hash = f"xxhash64({identifiers(keys)})"
    word = f"pmod({key_hash}, {num_words})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_df = members.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    bloom_df = broadcast(stage(bloom_df))
    might_contain = expr(f"{word} = _word AND ~_bits & ({bit_mask}) = 0")
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )
