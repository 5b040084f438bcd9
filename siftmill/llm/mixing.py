"""Mix sources to target weights with a low-discrepancy schedule, using only Spark SQL.

Each source's documents are shuffled once per epoch, concatenated, and split into blocks of equal
word count up to the source's target. The mix has one slot per block. Slot ``t`` maps to the point
``t / phi`` modulo 1 and is assigned to the source whose cumulative weight interval contains it.
A source's n-th slot holds its n-th block. Any contiguous range of the golden-ratio sequence is
evenly distributed, so the target proportions hold throughout the mix, not just overall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    try_element_at,
    when,
    xxhash64,
)

from siftmill.llm.tables import (
    broadcast_if_small,
    doc_id,
    doc_key,
    pack_and_deduplicate,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from siftmill.operators.joins import lookup
from siftmill.operators.ordering import SlicedWindow

# Maps a source's name and zero-based index (code point order, nulls last) to its weight.
WeightFn = Callable[[Column, Column], Column]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_STRIDE_CANDIDATES = 256
_MAX_BIN_WIDTH = 1 << 16


def cyclic_weights(*pattern: float) -> WeightFn:
    """Assign the given weights round-robin to sources in code point order, nulls last."""
    return lambda _, index: lit(list(map(float, pattern)))[
        (index % len(pattern)).cast("int")
    ]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFn:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = create_map(*(lit(part) for entry in weights.items() for part in entry))
    return lambda name, _: coalesce(try_element_at(weight_map, name), lit(default))


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, allocated by ``weights``.

    Each source is read at most ``epochs`` times, and any shortfall is redistributed to the other
    sources by weight. Sources without a positive weight are excluded.
    """

    weights: WeightFn
    volume: float = 1.0
    epochs: int = 1
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or min(self.epochs, self.block_words) < 1:
            raise ValueError(
                "epochs and block_words must be positive, and volume not negative"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. Words are delimited by ASCII whitespace.

    ``pieces`` defines the mix when ordered by ``slot`` and ``position``. Each row selects ``words``
    words of document ``doc_id``, starting at ``first_word``, for one ``epoch`` of its source.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` per row."""
        words_taken = self.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        joined = lookup(self.sizes, self.sources, ["origin"], stored=True).join(
            words_taken, "row", "left"
        )
        return joined.selectExpr(
            "doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        )

    def documents(self) -> DataFrame:
        """Return the input rows unchanged and in mix order, once for each time they are sampled.

        A document truncated by its source's target is included in full if at least half is used.
        """
        sampled = self.pieces.filter("first_word = 0 AND 2 * used >= size")
        sampled = broadcast_if_small(
            checkpoint_and_release_shuffles(
                sampled.select("doc_key", "slot", "position")
            )
        )
        mixed = pack_and_deduplicate(self.docs, doc_key("source"), self.sizes).join(
            sampled, "doc_key"
        )
        return mixed.orderBy("slot", "position").select("document.*")


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of ``docs`` in which each ``source`` contributes exactly its target word count.

    Null is treated as a regular source. Null and empty texts have no words and are never sampled,
    and very long texts span multiple blocks. Each row counts as a separate document, including
    duplicate rows and rows with null IDs. Empty input produces an empty mix, and other columns are
    ignored. The result is deterministic for the same rows and config.
    """
    # Non-null join key that preserves the source sort order, with nulls last.
    source_key = coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
    sizes = checkpoint_and_release_shuffles(
        docs.select(
            monotonically_increasing_id().alias("row"),
            doc_key("source"),
            doc_id(),
            source_key.alias("origin"),
            regexp_count(text_or_empty(), lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    sources = checkpoint_and_release_shuffles(_compute_targets(sizes, config))
    pieces = _build_blocks(sizes, sources, config).join(
        _schedule_slots(sources, config), ["origin", "block"]
    )
    return MixPlan(docs, sizes, sources, pieces)


def _with_prefix_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **sum_exprs: str,
) -> DataFrame:
    """Add exclusive prefix sums per group without shuffling a whole group to a single task."""
    window = SlicedWindow.of(df, partition_by, order_by)
    for name, expr in sum_exprs.items():
        window = window.with_total_before(name, expr)
    return window.rows


def _compute_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` and its ``quota``, the target rounded to whole words.

    Uses water-filling: each target is the weight times a common level, capped at the source's
    supply. Exhausting the sources in order gives one candidate level each; the maximum is used.
    """
    totals = checkpoint_and_release_shuffles(
        sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    name = when(col("origin") != "1", F.expr("substring(origin, 2)"))
    weight = greatest(config.weights(name, col("number")).cast("double"), lit(0.0))
    sources = _with_prefix_sums(totals, [], ["origin"], number="1").withColumn(
        "weight", weight
    )
    sources = checkpoint_and_release_shuffles(
        sources.withColumn("supply", col("source_size") * config.epochs)
    )

    budget = config.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    active_sources = sources.filter("weight > 0").withColumn(
        "dry_at", F.expr("supply / weight")
    )
    with_sort_key = active_sources.withColumn("backwards", -col("dry_at"))
    suffix_sums = _with_prefix_sums(
        with_sort_key, [], ["backwards", "origin"], flowing="weight", unspent="supply"
    )
    total_supply = active_sources.agg(F.sum("supply")).first()[0] or 0
    exhausted_supply = lit(total_supply) - col("unspent") - col("supply")
    candidate_levels = (lit(float(budget)) - exhausted_supply) / (
        col("flowing") + col("weight")
    )
    level = suffix_sums.agg(F.max(candidate_levels)).first()[0] or 0.0

    target = least(col("weight") * level, col("supply").cast("double"))
    quota = F.round(target).cast("bigint")
    return sources.select(
        "origin", "source_size", target.alias("target"), quota.alias("quota")
    )


def golden_stride(num_slots: int) -> int:
    """Return the stride near ``num_slots / phi`` that visits every slot once and most uniformly.

    Snapping the points to this lattice gives each source exactly as many slots as it has blocks.
    Strides with smaller quotients in Euclid's algorithm produce more evenly distributed points.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(ideal - _STRIDE_CANDIDATES, 1), min(ideal + _STRIDE_CANDIDATES, num_slots)
    )
    coprime = (stride for stride in candidates if math.gcd(stride, num_slots) == 1)
    return min(
        coprime,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
        default=1,
    )


def _schedule_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each ``slot`` a source and a ``block`` from that source.

    Points are matched to sources by a binned range join, with bins about one source interval wide.
    """
    num_blocks_expr = f"(quota + {config.block_words - 1}) DIV {config.block_words}"
    block_counts = sources.filter("quota > 0").selectExpr(
        "origin", f"{num_blocks_expr} AS blocks"
    )
    num_sources, num_slots = block_counts.selectExpr(
        "count(*)", "coalesce(sum(blocks), 0)"
    ).first()
    bin_width = min(num_slots // num_sources, _MAX_BIN_WIDTH) if num_sources else 1
    bins_expr = f"sequence(low DIV {bin_width}, (low + blocks - 1) DIV {bin_width})"
    intervals = _with_prefix_sums(block_counts, [], ["origin"], low="blocks")
    intervals = checkpoint_and_release_shuffles(
        intervals.selectExpr("*", f"explode({bins_expr}) AS cell")
    )

    point_expr = (
        f"bigint(decimal_slot * {golden_stride(num_slots)} % {max(num_slots, 1)})"
    )
    points = (
        sources.sparkSession.range(num_slots)
        .selectExpr("id AS slot", "CAST(id AS decimal(19, 0)) AS decimal_slot")
        .selectExpr("slot", f"{point_expr} AS point", f"point DIV {bin_width} AS cell")
    )
    assignments = lookup(points, intervals, ["cell"], stored=True)
    assignments = assignments.filter("point >= low AND point < low + blocks").select(
        "origin", "slot"
    )
    return _with_prefix_sums(assignments, ["origin"], ["slot"], block="1")


def _build_blocks(sizes: DataFrame, sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the document segments that make up each ``block`` of each source."""
    block_size = config.block_words
    doc_epochs = (
        lookup(
            sizes.filter("size > 0"),
            sources.filter("quota > 0"),
            ["origin"],
            stored=True,
        )
        .selectExpr("*", "explode(sequence(0L, (quota - 1) DIV source_size)) AS epoch")
        .withColumn("turn", xxhash64("doc_key", "epoch", lit(config.seed)))
        .drop("source_size", "target")
    )
    with_offsets = _with_prefix_sums(
        doc_epochs, ["origin"], ["epoch", "turn", "row"], start="size"
    )
    return (
        with_offsets.filter("start < quota")
        .selectExpr("*", "least(size, quota - start) AS used")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start DIV {block_size}, (start + used - 1) DIV {block_size}))"
            ),
        )
        .selectExpr(
            "* EXCEPT (quota, turn, start)",
            f"greatest(start - block * {block_size}, 0) AS position",
            f"greatest(block * {block_size} - start, 0) AS first_word",
            f"least(used - first_word, {block_size} - position) AS words",
        )
    )
