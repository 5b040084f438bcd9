"""Ordered windows over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from siftmill.functions.quoting import identifier, identifiers
from siftmill.operators.joins import join_null_safe
from siftmill.session import checkpoint

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class SlicedWindow:
    """Rows range-partitioned by key and order into equal-sized slices, regardless of group size.

    A window is evaluated within each slice, then combined with a carry-over value from the
    group's other slices. Only a group that spans a slice boundary needs one, so there is at most
    one carry-over row per slice, which is safe to broadcast. Empty ``keys`` means one global group.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    window_tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_slices: int | None = None,
    ) -> SlicedWindow:
        """Range-partition ``rows``. ``order`` is ascending and must be unique within a group.

        Range boundaries are sampled, so a checkpoint fixes them before use. If ``num_slices`` is
        set, each slice gets its own task. Otherwise Spark sizes partitions by compressed bytes.
        """
        partition_args = [num_slices] if num_slices else []
        partitioned_df = rows.repartitionByRange(
            *partition_args, *map(identifier, [*keys, *order])
        )
        sliced_df = checkpoint(
            partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
        )
        return cls(sliced_df, keys, order, num_slices)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def with_total_before(self, output_col: str, value_sql: str = "1") -> SlicedWindow:
        """Add the running sum of ``value_sql`` over the group's preceding rows (default: a count)."""
        carry_df = self._carry(
            f"sum({value_sql})",
            f"sum(_part) OVER ({self._across} {_PRECEDING_ROWS_FRAME})",
        )
        local_sql = f"sum({value_sql}) OVER ({self._within} {_PRECEDING_ROWS_FRAME})"
        return self._complete(
            carry_df,
            f"coalesce({local_sql}, 0) + coalesce(_carried, 0) AS {output_col}",
        )

    def with_next(self, output_col: str, columns: Sequence[str]) -> SlicedWindow:
        """Add a struct of ``columns`` from the group's next row; null on its last row."""
        return self._with_neighbour(output_col, columns, shift="lead", edge="min_by")

    def with_previous(self, output_col: str, columns: Sequence[str]) -> SlicedWindow:
        """Add a struct of ``columns`` from the group's previous row; null on its first row."""
        return self._with_neighbour(output_col, columns, shift="lag", edge="max_by")

    def _with_neighbour(
        self, output_col: str, columns: Sequence[str], shift: str, edge: str
    ) -> SlicedWindow:
        value_sql = f"struct({identifiers(columns)})"
        boundary_sql = f"{edge}({value_sql}, struct({identifiers(self.order)}))"
        carry_df = self._carry(boundary_sql, f"{shift}(_part) OVER ({self._across})")
        local_sql = f"{shift}({value_sql}) OVER ({self._within})"
        return self._complete(
            carry_df, f"coalesce({local_sql}, _carried) AS {output_col}"
        )

    @property
    def _within(self) -> str:
        partition_cols = identifiers([*self.keys, "_slice"])
        return f"PARTITION BY {partition_cols} ORDER BY {identifiers(self.order)}"

    @property
    def _across(self) -> str:
        partition_clause = f"PARTITION BY {identifiers(self.keys)}" if self.keys else ""
        return f"{partition_clause} ORDER BY _slice"

    def _carry(self, partial_sql: str, carry_sql: str) -> DataFrame:
        group_cols = [*map(identifier, self.keys), "_slice"]
        partials_df = self.sliced.groupBy(*group_cols).agg(
            expr(f"{partial_sql} AS _part")
        )
        return partials_df.selectExpr(*group_cols, f"{carry_sql} AS _carried").filter(
            "_carried IS NOT NULL"
        )

    def _complete(self, carry_df: DataFrame, output_sql: str) -> SlicedWindow:
        num_partitions = self.window_tasks
        sliced_df = (
            self.sliced.repartitionById(num_partitions, "_slice")
            if num_partitions
            else self.sliced
        )
        joined_df = join_null_safe(
            sliced_df, broadcast(carry_df), [*self.keys, "_slice"], "left"
        )
        result_df = joined_df.selectExpr("* EXCEPT (_carried)", output_sql)
        # The data is already partitioned by slice, so later windows need not repartition.
        return replace(self, sliced=result_df, window_tasks=None)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, count: int, rank: str
) -> DataFrame:
    """Return the top ``count`` rows per group by the SQL ``order_by``, numbered in column ``rank``.

    Spark plans a rank filter as a group limit on both sides of the shuffle, so each input
    partition sends at most ``count`` rows per group, regardless of group size. This applies up
    to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default. The result is
    partitioned and sorted by ``keys``, so a join on them needs no further shuffle of this side.
    """
    window = f"PARTITION BY {identifiers(keys)} ORDER BY {order_by}"
    ranked_df = rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank}")
    return ranked_df.filter(f"{rank} <= {count}")
