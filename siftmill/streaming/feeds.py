"""Read folders of incoming files as streams, and commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siftmill.functions import cells
from siftmill.schema import TableSpec
from siftmill.sources import csv_files
from siftmill.sources.batches import BatchStore
from siftmill.sources.extracts import to_raw_table

# An event is on time if it arrives on its event date or up to this many days later.
MAX_DELAY_DAYS = 7

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class OutOfOrderBatchError(ValueError):
    """Raised when a batch contains arrival dates earlier than the feed's high-water mark."""


def read_feed(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Stream raw rows, including ingestion columns, from files in ``folder`` and its subfolders.

    ``options`` are passed to the file source, for example ``maxFilesPerTrigger``.
    """
    format_options = csv_files.READ_OPTIONS if file_format == "csv" else {}
    reader = spark.readStream.format(file_format).schema(spec.text_schema)
    return to_raw_table(
        reader.load(folder, recursiveFileLookup=True, **(format_options | options)),
        spec,
    )


def with_timeliness(events_df: DataFrame) -> DataFrame:
    """Add the parsed event time ``moment`` and the non-null on-time flag ``timely``."""
    delay_sql = "datediff(lote, to_date(moment))"
    return events_df.selectExpr(
        "*", f"{cells.moment('timestamp_evento')} AS moment"
    ).selectExpr(
        "*", f"coalesce({delay_sql} BETWEEN 0 AND {MAX_DELAY_DAYS}, false) AS timely"
    )


def epoch_seconds(timestamp_sql: str) -> str:
    """Build SQL converting a ``timestamp_ntz`` to epoch seconds, unaffected by daylight saving."""
    return f"CAST({timestamp_sql} - {_EPOCH} AS bigint)"


def timestamp_from_epoch(seconds_sql: str) -> str:
    """Build SQL for the inverse of :func:`epoch_seconds`."""
    return f"{_EPOCH} + INTERVAL 1 SECOND * {seconds_sql}"


def advance_high_water_mark(
    batch_df: DataFrame, high_water_mark: str | None
) -> str | None:
    """Return the feed's latest ``lote`` as an ISO date string; raise on an out-of-order batch."""
    min_date, max_date = batch_df.selectExpr("min(lote)", "max(lote)").first()
    if min_date is None:
        return high_water_mark
    if high_water_mark is not None and min_date < date.fromisoformat(high_water_mark):
        raise OutOfOrderBatchError(
            f"rows of {min_date} arrived after rows of {high_water_mark}"
        )
    return max_date.isoformat()


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``; if unset, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def commit_each_batch(
    stream_df: DataFrame,
    store: BatchStore,
    write_batch: Callable[[int, DataFrame], Mapping[str, object] | None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch with ``write_batch``, then commit it with the returned metadata.

    After a restart, Spark replays the last batch with the same batch ID. If already committed,
    it is sent to the no-op sink, which rebuilds any streaming state without modifying any table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in store.committed():
            batch_df.write.format("noop").mode("append").save()
        else:
            store.commit(batch_id, write_batch(batch_id, batch_df))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(writer, f"{store.folder}/_checkpoint", every)
