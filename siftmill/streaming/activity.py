"""Watermarked streaming aggregations of raw events: hourly activity and abandoned carts.

Files must arrive in ascending ``lote`` order. An on-time event is then less than eight days behind
the latest one, so the watermark evicts old state without ever dropping an on-time row. An
out-of-order delivery fails the job before its batch is committed. Both jobs run in update mode and
store each batch's changes, so the most recent hours are available immediately, without waiting for
the watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, max_by
from pyspark.sql.streaming import StreamingQuery

from siftmill.functions.quoting import literals
from siftmill.operators.frames import normalize_text_columns
from siftmill.session import persisted
from siftmill.shop import EVENTS
from siftmill.sources.batches import BATCH_COLUMN, BatchStore
from siftmill.streaming import feeds

SECONDS_PER_HOUR = 3600
CART_CLOSING_EVENTS = ("purchase", "remove_from_cart")


def _add_watermark(
    events_df: DataFrame,
    raw_events_df: DataFrame,
    window_start_sql: str,
    window_seconds: int,
) -> DataFrame:
    """Add the watermarked event-time column ``period``.

    Watermarks require an instant, so timezone-naive timestamps are treated as UTC.

    Each raw row also emits a marker row containing only its ``lote``. The watermark never drops
    rows with a null ``period``, so the markers show which arrival dates each batch really received.
    """
    delay_seconds = (
        feeds.MAX_DELAY_DAYS + 1
    ) * 24 * SECONDS_PER_HOUR + 2 * window_seconds
    windowed_df = events_df.drop("lote").selectExpr(
        "*", f"timestamp_seconds({window_start_sql}) AS period"
    )
    with_markers_df = windowed_df.unionByName(
        raw_events_df.select("lote"), allowMissingColumns=True
    )
    return with_markers_df.withWatermark("period", f"{delay_seconds} seconds")


def _commit_in_order(
    aggregates_df: DataFrame,
    condition: str,
    store: BatchStore,
    write_batch: Callable[[int, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Commit each batch's aggregates matching ``condition``; fail on out-of-order marker rows."""

    def write_if_in_order(batch_id: int, batch_df: DataFrame) -> dict:
        with persisted(batch_df):
            high_water_mark = feeds.advance_high_water_mark(
                batch_df, store.last_notes().get("reached")
            )
            write_batch(batch_id, batch_df.filter("period IS NOT NULL"))
        return {"reached": high_water_mark}

    updates_df = aggregates_df.filter(f"period IS NULL OR {condition}")
    return feeds.commit_each_batch(
        updates_df, store, write_if_in_order, every, "update"
    )


@dataclass(frozen=True)
class HourlyActivity:
    """Counts distinct on-time events per hour and type, and quarantines rows that are not on time.

    Events are deduplicated with an aggregation rather than ``dropDuplicates``, so that partial
    aggregation collapses bursts of duplicates before the shuffle. An event is new if it has only
    appeared in the current batch.
    """

    store: BatchStore

    def start(
        self, raw_events_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Resume from the checkpoint; see :func:`feeds.start` for ``every``."""
        events_df = feeds.with_timeliness(raw_events_df)
        valid_df = events_df.filter(
            "timely AND evento_id IS NOT NULL AND tipo_evento IS NOT NULL"
        )
        hour_start_sql = f"floor({feeds.epoch_seconds('moment')} / {SECONDS_PER_HOUR}) * {SECONDS_PER_HOUR}"
        deduplicated_df = (
            _add_watermark(
                normalize_text_columns(valid_df, "tipo_evento"),
                raw_events_df,
                hour_start_sql,
                SECONDS_PER_HOUR,
            )
            .withColumn("batch_time", current_timestamp())
            .groupBy("period", "tipo_evento", "evento_id", "lote")
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
            .withColumn(
                "hour_start", expr(feeds.timestamp_from_epoch("unix_seconds(period)"))
            )
        )
        quarantine_df = events_df.filter("NOT timely").drop("moment", "timely")
        quarantine_writer = quarantine_df.writeStream.format("parquet").option(
            "path", self._set_aside_folder
        )
        return [
            _commit_in_order(deduplicated_df, "is_new", self.store, self._add, every),
            feeds.start(
                quarantine_writer, f"{self.store.folder}/_set_aside_checkpoint", every
            ),
        ]

    def _add(self, batch_id: int, new_events_df: DataFrame) -> None:
        counts_df = new_events_df.groupBy("hour_start", "tipo_evento").count()
        self.store.write("counts", batch_id, counts_df)

    @property
    def _set_aside_folder(self) -> str:
        return f"{self.store.folder}/set_aside"

    def read(self) -> DataFrame:
        """Return the event count so far for each hour and event type."""
        grouped_counts = self.store.read("counts").groupBy("hour_start", "tipo_evento")
        return grouped_counts.agg(F.sum("count").alias("event_count"))

    def set_aside(self) -> DataFrame:
        """Read the quarantined raw rows: undated, dated after their arrival, or too late."""
        return self.store.spark.read.schema(EVENTS.text_schema).parquet(
            self._set_aside_folder
        )


@dataclass(frozen=True)
class AbandonedCarts:
    """Detects cart additions that are neither purchased nor removed within ``patience`` seconds.

    Events are grouped into tumbling windows of that length. An addition is checked against the
    last closing event in its own window and the first in the next, so two timestamps per window
    summarize all closing events, which avoids joining additions to individual closing events.
    """

    store: BatchStore
    patience: int = SECONDS_PER_HOUR

    def start(
        self, raw_events_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Resume from the checkpoint; see :func:`feeds.start` for ``every``."""
        events_df = feeds.with_timeliness(
            raw_events_df.dropna(subset=["session_id", "producto_id"])
        )
        window_offsets_sql = f"""CASE
            WHEN tipo_evento = 'add_to_cart' THEN array(0)
            WHEN tipo_evento IN ({literals(CART_CLOSING_EVENTS)}) THEN array(0, 1) END"""
        cart_events_df = normalize_text_columns(
            events_df.filter("timely"), "tipo_evento"
        ).selectExpr(
            "session_id",
            "producto_id",
            "tipo_evento = 'add_to_cart' AS adds",
            f"{feeds.epoch_seconds('moment')} AS at",
            f"explode({window_offsets_sql}) AS back",
        )
        window_start_sql = f"(floor(at / {self.patience}) - back) * {self.patience}"
        is_closed_sql = f"added <= last_here OR added + {self.patience} >= first_next"
        windows_df = (
            _add_watermark(
                cart_events_df, raw_events_df, window_start_sql, self.patience
            )
            .groupBy("session_id", "producto_id", "period", "lote")
            .agg(
                expr("collect_set(IF(adds, at, NULL)) AS additions"),
                expr("max(IF(NOT adds AND back = 0, at, NULL)) AS last_here"),
                expr("min(IF(back = 1, at, NULL)) AS first_next"),
            )
            .selectExpr(
                "*",
                "unix_seconds(period) AS period_start",
                f"filter(additions, added -> ({is_closed_sql}) IS NOT TRUE) AS abandoned",
            )
        )
        return [
            _commit_in_order(
                windows_df, "size(additions) > 0", self.store, self._revise, every
            )
        ]

    def _revise(self, batch_id: int, updated_windows_df: DataFrame) -> None:
        changes_df = updated_windows_df.select(
            "session_id", "producto_id", "period_start", "abandoned"
        )
        self.store.write("changes", batch_id, changes_df)

    def read(self) -> DataFrame:
        """Return the abandoned cart additions from the latest version of each window."""
        return (
            self.store.read("changes")
            .groupBy("session_id", "producto_id", "period_start")
            .agg(max_by("abandoned", BATCH_COLUMN).alias("abandoned"))
            .selectExpr("session_id", "producto_id", "explode(abandoned) AS added")
            .selectExpr(
                "session_id",
                "producto_id",
                f"{feeds.timestamp_from_epoch('added')} AS added_at",
            )
        )
