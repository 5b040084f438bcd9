"""A strict, splittable CSV reader that preserves values and reports malformed files by name.

Spark's CSV reader uses one task per file with quoted line breaks, normalizes those breaks, and
tolerates malformed quoting. This reader can split a file at any line instead. A line with an odd
number of quotes opens or closes a multiline record, so ranking just those lines is enough to find
all record boundaries. Only multiline records are shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, is_valid_utf8, lit, when

from siftmill.functions import cells
from siftmill.operators.ordering import SlicedWindow
from siftmill.session import stage
from siftmill.sources import csv_syntax

_NOT_BLANK_SQL = r"text NOT IN ('', '\r')"
_STRIP_LINE_END_SQL = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
_MALFORMED_QUOTING_MESSAGE = "has a stray quote or line ending"


class BrokenCsvError(ValueError):
    """Raised when CSV files are malformed. ``reasons`` maps each file to its first error."""

    def __init__(self, reasons: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{file}: {reason}" for file, reason in sorted(reasons.items()))
        )
        self.reasons = dict(reasons)


@dataclass(frozen=True)
class CsvRecords:
    """Data records parsed from valid CSV files, and the ``header`` that the files share.

    Each record has its field ``values``, source ``file``, the file's ``modified`` time, its
    starting ``line``, and a ``position`` that increases across files in name order.
    """

    header: list[str]
    records: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Validate and parse a CSV file or a folder of CSV files. Blank lines are skipped.

    Raises :class:`BrokenCsvError` for malformed quoting, invalid UTF-8, a record with more
    fields than the header, or a header that differs from the first file's. Records with fewer
    fields are accepted.
    """
    records_df = _merge_multiline_records(_read_numbered_lines(spark, path))
    records_df = records_df.filter(_NOT_BLANK_SQL).withColumn(
        "text", expr(_STRIP_LINE_END_SQL)
    )
    records_df = records_df.withColumn("values", expr(csv_syntax.values("text")))
    header = (
        records_df.filter("is_header").selectExpr("min_by(values, position)").first()[0]
        or []
    )

    needs_syntax_check = r"""(contains(text, '"') OR contains(text, '\r'))"""
    is_malformed = f"{needs_syntax_check} AND NOT {cells.matches_pattern('text', csv_syntax.RECORD_PATTERN)}"
    has_extra_commas = f"{csv_syntax.occurrences('text', ',')} >= {len(header)}"
    differs_from_header = col("values") != lit(header).cast("array<string>")
    error_reason = (
        when(~is_valid_utf8("text"), "is not UTF-8")
        .when(expr(is_malformed), _MALFORMED_QUOTING_MESSAGE)
        .when(
            col("is_header") & differs_from_header,
            "differs from the header of the first file",
        )
        .when(
            expr(f"{has_extra_commas} AND size(values) > {len(header)}"),
            "is longer than the header",
        )
    )
    _raise_if_malformed(records_df.withColumn("fault", error_reason))
    data_df = records_df.filter("NOT is_header").select(
        "values", "file", "modified", "line", "position"
    )
    return CsvRecords(header, data_df)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number the lines, staging them so that the numbering is stable across reads."""
    lines_df = stage(
        spark.read.text(path, lineSep="\n").selectExpr(
            "value AS text",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "_metadata.file_modification_time AS modified",
            "monotonically_increasing_id() AS tick",
        ),
        compression="zstd",
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        expr("count(*) AS lines"),
        expr("min(tick) AS first_tick"),
        expr(f"min(tick) FILTER (WHERE {_NOT_BLANK_SQL}) AS first_filled"),
    )
    # These windows process one row per input split, so they only scale with the file listing.
    file_window = "OVER (PARTITION BY file ORDER BY split)"
    cumulative_data_lines = "sum(lines - int(split = 0)) OVER (ORDER BY file, split)"
    offsets_df = splits_df.selectExpr(
        "file",
        "split",
        f"first(first_filled) IGNORE NULLS {file_window} AS header_tick",
        f"sum(lines) {file_window} - lines - first_tick + 1 AS to_line",
        f"{cumulative_data_lines} - lines - first_tick + 1 AS to_position",
    )
    return lines_df.join(stage(offsets_df), ["file", "split"]).selectExpr(
        "file",
        "modified",
        "tick + to_line AS line",
        "tick + to_position AS position",
        "tick <=> header_tick AS is_header",
        "text",
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, keeping its first line number."""
    boundaries_df = stage(
        lines_df.filter(
            f"""{csv_syntax.occurrences("text", '"')} % 2 = 1"""
        ).selectExpr(
            "file",
            "line",
            f"{cells.matches_pattern('text', csv_syntax.OPENING_LINE_PATTERN)} AS can_open",
            f"{cells.matches_pattern('text', csv_syntax.CLOSING_LINE_PATTERN)} AS can_close",
        )
    )
    if boundaries_df.isEmpty():
        return lines_df
    ranked = SlicedWindow.of(boundaries_df, ["file"], ["line"]).with_total_before(
        "earlier"
    )
    spans_df = stage(
        ranked.with_next("end", ["line", "can_close"]).rows.filter("earlier % 2 = 0")
    )
    has_unmatched_quote = expr("(can_open AND end.can_close) IS NOT TRUE")
    _raise_if_malformed(
        spans_df.withColumn(
            "fault", when(has_unmatched_quote, _MALFORMED_QUOTING_MESSAGE)
        )
    )

    span_lines_df = spans_df.selectExpr(
        "file", "line AS start", "explode(sequence(line, end.line)) AS line"
    )
    sorted_lines_sql = "sort_array(collect_list(struct(line, text))).text"
    multiline_df = (
        lines_df.join(span_lines_df, ["file", "line"])
        .groupBy("file", "modified", "start")
        .agg(
            expr("min(position) AS position"),
            expr("bool_or(is_header) AS is_header"),
            expr(rf"array_join({sorted_lines_sql}, '\n') AS text"),
        )
    )
    single_line_df = lines_df.join(span_lines_df, ["file", "line"], "left_anti")
    return single_line_df.unionByName(multiline_df.withColumnRenamed("start", "line"))


def _raise_if_malformed(validated_df: DataFrame) -> None:
    """Raise :class:`BrokenCsvError` with the first ``fault`` in each file, if there are any."""
    first_error = expr("min(struct(line, fault))")
    errors = (
        validated_df.filter("fault IS NOT NULL")
        .groupBy("file")
        .agg(first_error)
        .collect()
    )
    if errors:
        raise BrokenCsvError(
            {
                file: f"the record at line {line_no} {reason}"
                for file, (line_no, reason) in errors
            }
        )
