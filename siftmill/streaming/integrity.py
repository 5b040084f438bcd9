"""Referential integrity check between two streams: order lines with no matching order.

A stream-stream outer join would emit a line only after both watermarks had passed it, and would
join every duplicate of a line to every duplicate of its order. This job keeps pending lines and
recent orders in state tables, so pending lines can be queried immediately and either stream may
run ahead of the other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from siftmill.operators.joins import lookup
from siftmill.session import persisted, run_concurrently
from siftmill.sources.batches import BATCH_COLUMN, BatchStore
from siftmill.streaming import feeds

_LINES_SCHEMA = "fila bigint, lote date, item_id string, pedido_id string"
_ARRIVALS_SCHEMA = "pedido_id string, first_day date, last_day date"


@dataclass(frozen=True)
class UnmatchedLines:
    """Find lines with no order within +/- ``max_days``. Each stream must be in ``lote`` order."""

    store: BatchStore
    max_days: int = 30

    def start(
        self, raw_orders: DataFrame, raw_lines: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume from the checkpoint; see :func:`feeds.start` for ``every``."""
        lines = raw_lines.selectExpr(
            "fila", "lote", "item_id", "pedido_id", "true AS is_line"
        )
        combined = lines.union(
            raw_orders.selectExpr("fila", "lote", "NULL", "pedido_id", "false")
        )
        return [feeds.commit_each_batch(combined, self.store, self._match, every)]

    def _match(self, batch_id: int, batch: DataFrame) -> dict[str, str | None]:
        spark = batch.sparkSession
        store = self.store
        previous_marks = self.store.last_notes()
        with persisted(batch):
            lines, orders = batch.filter("is_line").drop("is_line"), batch.filter(
                "NOT is_line"
            )
            lines_high_water_mark, orders_high_water_mark = run_concurrently(
                spark,
                lambda: feeds.advance_high_water_mark(
                    lines, previous_marks.get("lines")
                ),
                lambda: feeds.advance_high_water_mark(
                    orders, previous_marks.get("orders")
                ),
            )
            arrivals = orders.selectExpr(
                "pedido_id", "lote AS first_day", "lote AS last_day"
            )
            if store.committed():
                lines = lines.union(store.read_latest("waiting", _LINES_SCHEMA))
                arrivals = arrivals.union(
                    store.read_latest("recent_orders", _ARRIVALS_SCHEMA)
                )
            arrivals = self._condensed(arrivals)
            recent_orders = arrivals.filter(
                self._within_reach("last_day", lines_high_water_mark)
            )
            may_match = self._within_reach("lote", orders_high_water_mark)
            with persisted(self._without_order(lines, arrivals)) as unmatched:
                run_concurrently(
                    spark,
                    lambda: store.write(
                        "overdue", batch_id, unmatched.filter(f"NOT ({may_match})")
                    ),
                    lambda: store.write_latest("waiting", unmatched.filter(may_match)),
                    lambda: store.write_latest("recent_orders", recent_orders),
                )
        return {"lines": lines_high_water_mark, "orders": orders_high_water_mark}

    def _period(self, date_col: str) -> str:
        return f"floor(unix_date({date_col}) / {self.max_days + 1})"

    def _within_reach(self, date_col: str, other_high_water_mark: str | None) -> str:
        """Return a SQL predicate for rows that may still match future rows of the other stream."""
        if other_high_water_mark is None:
            return "true"
        return (
            f"datediff(DATE '{other_high_water_mark}', {date_col}) <= {self.max_days}"
        )

    def _condensed(self, arrivals: DataFrame) -> DataFrame:
        """Aggregate arrivals to the first and last date per order and period.

        These two dates match exactly the same lines as all of the order's rows in that period.
        """
        return (
            arrivals.filter("pedido_id IS NOT NULL")
            .groupBy("pedido_id", expr(f"{self._period('first_day')} AS period"))
            .agg(expr("min(first_day) AS first_day"), expr("max(last_day) AS last_day"))
            .drop("period")
        )

    def _without_order(self, lines: DataFrame, arrivals: DataFrame) -> DataFrame:
        """Return lines with no matching order, using an equi-join instead of a range join.

        The lookup holds two date bounds per order and period. An order's match window covers all
        of its own period, the start of the next and the end of the previous one.
        """
        match_bounds = (
            arrivals.selectExpr("*", "explode(array(-1, 0, 1)) AS shift")
            .groupBy(
                "pedido_id", expr(f"{self._period('first_day')} + shift AS period")
            )
            .agg(
                expr(
                    f"max(last_day + {self.max_days}) FILTER (WHERE shift >= 0) AS until"
                ),
                expr(
                    f"min(first_day - {self.max_days}) FILTER (WHERE shift < 0) AS since"
                ),
            )
        )
        lines_with_period = lines.selectExpr("*", f"{self._period('lote')} AS period")
        return (
            lookup(
                lines_with_period,
                match_bounds,
                ["pedido_id", "period"],
                "left",
                stored=True,
            )
            .filter("(lote <= until OR lote >= since) IS NOT TRUE")
            .select(lines.columns)
        )

    def read(self) -> DataFrame:
        """Return all unmatched lines so far, including those whose order may still arrive."""
        overdue = self.store.read("overdue", _LINES_SCHEMA).drop(BATCH_COLUMN)
        return overdue.union(self.store.read_latest("waiting", _LINES_SCHEMA))
