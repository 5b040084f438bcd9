"""Sessionize each customer's event stream into visits separated by an inactivity gap.

Spark's ``session_window`` emits a visit only after the watermark has passed it, eight days later
here, and it shuffles all of a customer's events to one task. This job keeps open visits in a
separate state table, so they can be queried immediately, and pre-aggregates events to a few
intervals per customer and day before sorting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from siftmill.session import persisted, run_concurrently
from siftmill.sources.batches import BATCH_COLUMN, BatchStore
from siftmill.streaming import feeds

_INTERVALS_SCHEMA = "cliente_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, event_rows bigint"


def merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each customer's intervals that are at most ``gap_seconds`` apart.

    Intervals that start in the same time bucket of that length always share a visit, so they are
    merged by a map-side aggregate. The window then sees at most one row per customer and bucket.
    """

    def aggregate_by(df: DataFrame, group_expr: str) -> DataFrame:
        return (
            df.groupBy("cliente_id", expr(f"{group_expr} AS _part"))
            .agg(
                expr("min(visit_start) AS visit_start"),
                expr("max(visit_end) AS visit_end"),
                expr("sum(event_rows) AS event_rows"),
            )
            .drop("_part")
        )

    buckets = aggregate_by(
        intervals, f"floor({feeds.epoch_seconds('visit_start')} / {gap_seconds})"
    )
    window_prefix = "PARTITION BY cliente_id ORDER BY visit_start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cutoff = f"max(visit_end) OVER ({window_prefix} 1 PRECEDING) + INTERVAL {gap_seconds} SECONDS"
    numbered = buckets.selectExpr("*", f"visit_start > {cutoff} AS opens").selectExpr(
        "*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS visit_no"
    )
    return aggregate_by(numbered, "visit_no")


@dataclass(frozen=True)
class CustomerVisits:
    """Sessionize on-time events that have a customer ID. Files must arrive in ``lote`` order."""

    store: BatchStore
    gap_seconds: int = 1800

    def start(
        self, raw_events: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume from the checkpoint; see :func:`feeds.start` for ``every``."""
        on_time = feeds.with_timeliness(
            raw_events.filter("cliente_id IS NOT NULL")
        ).filter("timely")
        events = on_time.select("lote", "cliente_id", "moment")
        return [feeds.commit_each_batch(events, self.store, self._extend, every)]

    def _extend(self, batch_id: int, events: DataFrame) -> dict[str, str | None]:
        with persisted(events):
            high_water_mark = feeds.advance_high_water_mark(
                events, self.store.last_notes().get("reached")
            )
            intervals = events.selectExpr(
                "cliente_id",
                "moment AS visit_start",
                "moment AS visit_end",
                "1L AS event_rows",
            )
            if self.store.committed():
                intervals = intervals.union(
                    self.store.read_latest("open", _INTERVALS_SCHEMA)
                )
            with persisted(merge_intervals(intervals, self.gap_seconds)) as visits:
                is_closed = self._out_of_reach(high_water_mark)
                run_concurrently(
                    events.sparkSession,
                    lambda: self.store.write(
                        "closed", batch_id, visits.filter(is_closed)
                    ),
                    lambda: self.store.write_latest(
                        "open", visits.filter(f"NOT ({is_closed})")
                    ),
                )
        return {"reached": high_water_mark}

    def _out_of_reach(self, high_water_mark: str | None) -> str:
        """Return a SQL predicate for visits that no future on-time event can extend."""
        if high_water_mark is None:
            return "false"
        watermark = (
            f"TIMESTAMP_NTZ '{high_water_mark}' - INTERVAL {feeds.MAX_DELAY_DAYS} DAYS"
        )
        return f"visit_end + INTERVAL {self.gap_seconds} SECONDS < {watermark}"

    def read(self) -> DataFrame:
        """Return all visits so far, including those still open."""
        closed_visits = self.store.read("closed", _INTERVALS_SCHEMA).drop(BATCH_COLUMN)
        return closed_visits.union(
            self.store.read_latest("open", _INTERVALS_SCHEMA)
        ).selectExpr(
            "cliente_id",
            "visit_start",
            "visit_end",
            "CAST(visit_end - visit_start AS bigint) AS visit_seconds",
            "event_rows",
        )
