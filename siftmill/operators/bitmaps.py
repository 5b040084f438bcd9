"""Bitmap for flagging selected rows of a large table by row number during a scan."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from siftmill.functions.quoting import identifier
from siftmill.schema import ARRIVAL_ORDER_COLUMN
from siftmill.session import stage, write_with_metrics

# Each block covers 1,024 consecutive row numbers using 16 bigints.
_WORD_SHIFT, _BLOCK_SHIFT = 6, 10
_WORDS_PER_BLOCK = 1 << (_BLOCK_SHIFT - _WORD_SHIFT)
# About 80 MB when broadcast, enough for 400 million consecutively numbered rows.
_MOST_BLOCKS = 400_000


@dataclass(frozen=True)
class RowBitmap:
    """A set of table rows, stored as one bit per value of the ``number`` column.

    ``members`` is the number of selected rows. ``table_rows`` is the table's row count, set only
    once the bitmap has been validated as exact against the table.
    """

    blocks: DataFrame
    number: str
    members: int
    table_rows: int | None = None

    @classmethod
    def of(
        cls,
        selected_df: DataFrame,
        among: DataFrame | None,
        row_number_col: str = ARRIVAL_ORDER_COLUMN,
    ) -> RowBitmap | None:
        """Build a bitmap of ``selected_df``, a subset of ``among``, reading only row numbers.

        Return None if the bitmap is too large to broadcast, or if null or duplicate row numbers
        make it inexact. The caller must then identify the selected rows another way.
        If ``among`` is None, the validation scan is skipped. The bitmap is then exact only if it
        flags at most ``members`` rows, which the caller must ensure.
        """
        block, word, bit_mask = _place(row_number_col)
        words_df = selected_df.groupBy(
            expr(f"{block} AS _block"), expr(f"{word} AS _word")
        ).agg(expr(f"bit_or({bit_mask}) AS _bits"), expr("count(*) AS _rows"))
        words_sql = ", ".join(
            f"bit_or(IF(_word = {i}, _bits, 0L))" for i in range(_WORDS_PER_BLOCK)
        )
        blocks_df = words_df.groupBy("_block").agg(
            expr(f"array({words_sql}) AS _words"), expr("sum(_rows) AS _rows")
        )
        staged_df, block_count, non_null_block_count, selected_count = (
            write_with_metrics(
                stage, blocks_df, "count(*)", "count(_block)", "coalesce(sum(_rows), 0)"
            )
        )
        if block_count > _MOST_BLOCKS or non_null_block_count < block_count:
            return None
        bitmap = cls(staged_df.drop("_rows"), row_number_col, selected_count)
        if among is None:
            return bitmap
        flagged_df = bitmap.mark(among.select(identifier(row_number_col)), "_chosen")
        flagged_count, table_rows = flagged_df.selectExpr(
            "count_if(_chosen)", "count(*)"
        ).first()
        return (
            replace(bitmap, table_rows=table_rows)
            if flagged_count == selected_count
            else None
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` that is true for rows in the bitmap."""
        block, word, bit_mask = _place(self.number)
        joined_df = df.join(broadcast(self.blocks), expr(f"{block} = _block"), "left")
        is_set = f"coalesce(get(_words, {word}) & {bit_mask} <> 0, false)"
        return joined_df.selectExpr(
            "* EXCEPT (_block, _words)", f"{is_set} AS {flag_col}"
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not in the bitmap.

        The no-op ``explode`` makes the JVM compile downstream steps separately from the scan.
        """
        unselected_df = self.mark(df, "_chosen").filter("NOT _chosen")
        return unselected_df.selectExpr("*", "explode(array(0)) AS _once").drop(
            "_chosen", "_once"
        )


def _place(row_number_col: str) -> tuple[str, str, str]:
    """Return SQL for a row's block index, word index within the block, and bit mask."""
    row_number = f"bigint({identifier(row_number_col)})"
    return (
        f"shiftright({row_number}, {_BLOCK_SHIFT})",
        f"int(shiftright({row_number}, {_WORD_SHIFT}) & {_WORDS_PER_BLOCK - 1})",
        f"shiftleft(1L, int({row_number} & {(1 << _WORD_SHIFT) - 1}))",
    )
