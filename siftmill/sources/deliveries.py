"""Parse CSV files delivered as table rows, where each file has its own header.

Spark's CSV reader is unsuitable here: it applies one header to every file, and it repairs
malformed quoting that should cause a file to be rejected. Files are split into records and fields
with regular expressions instead, without a shuffle or a Python worker. The patterns never
backtrack, so a file is matched in linear time and constant stack space.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siftmill.functions import cells
from siftmill.functions.quoting import identifier, literal, literals
from siftmill.operators.frames import derive_columns, explode_rows
from siftmill.session import run_concurrently
from siftmill.sources.csv_syntax import (
    FIELD_PATTERN,
    QUOTED_FIELD_PATTERN,
    split_fields_sql,
    occurrences,
    unquote_sql,
)
from siftmill.sources.extracts import read_typed_extract
from siftmill.sources.tables import overwrite_parquet

ORDER_FILES = "archivos_pedidos"
FILES_SCHEMA = (
    "archivo_id bigint, archivo string, recibido timestamp_ntz, contenido string"
)

_FILE_PATTERN = rf"{FIELD_PATTERN}(?:(?:,|\r?\n){FIELD_PATTERN})*+"
_NEXT_RECORD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|[^"\r\n]+)++'
_BOM_PATTERN = r"\A\x{FEFF}"
_FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"
_ENCLOSING_QUOTES_PATTERN = r'(?s)\A"(.*)"\z'
_STRIP_BOM_SQL = f"regexp_replace(contenido, {literal(_BOM_PATTERN)}, '')"


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivered order files from an extract folder, one file per row."""
    return read_typed_extract(spark, folder, ORDER_FILES, FILES_SCHEMA)


@dataclass(frozen=True)
class ParsedFiles:
    """The result of :func:`parse_files`.

    Attributes:
        records: ``archivo_id``, ``recibido``, ``record_no`` and the declared columns as strings.
        refused: Rejected files, with ``archivo_id``, ``archivo``, ``recibido`` and ``reason``.
    """

    records: DataFrame
    refused: DataFrame


def _rejection_reason_sql(expected_sql: str) -> str:
    """Build SQL for a file's rejection reason, or null, from ``text``, ``lines`` and ``header``."""
    missing = f"array_except({expected_sql}, header)"
    duplicates = f"filter({expected_sql}, name -> size(filter(header, found -> found = name)) > 1)"
    comma_count = occurrences("line", ",")
    has_extra_fields = f"{comma_count} >= size(header) AND size({split_fields_sql('line')}) > size(header)"
    return f"""CASE
        WHEN text IS NULL THEN 'empty file'
        WHEN NOT {cells.matches_pattern("text", _FILE_PATTERN)} THEN 'not valid CSV'
        WHEN size(lines) = 0 THEN 'empty file'
        WHEN size({missing}) > 0 THEN concat('header lacks ', array_join({missing}, ', '))
        WHEN size({duplicates}) > 0 THEN concat('header repeats ', array_join({duplicates}, ', '))
        WHEN exists(lines, line -> {has_extra_fields}) THEN 'a record is longer than the header' END"""


def _validate_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each file's ``lines``, rejection ``reason`` if any, and column indexes (``places``).

    The result is emitted by a generator to block predicate pushdown. If pushed down, filters on
    it would split the file into records again for every reference to its header.
    """
    expected_sql = f"array({literals(columns)})"
    header_sql = (
        f"transform({split_fields_sql('get(lines, 0)')}, name -> {unquote_sql('name')})"
    )
    indexes_sql = f"transform({expected_sql}, name -> CAST(array_position(header, name) AS int) - 1)"
    parsed_df = (
        files_df.selectExpr(
            "archivo_id", "archivo", "recibido", f"{_STRIP_BOM_SQL} AS text"
        )
        .selectExpr(
            "*",
            f"regexp_extract_all(text, {literal(_NEXT_RECORD_PATTERN)}, 0) AS lines",
        )
        .selectExpr("*", f"{header_sql} AS header")
    )
    return explode_rows(
        parsed_df,
        ["*"],
        [{"reason": _rejection_reason_sql(expected_sql), "places": indexes_sql}],
    )


def parse_files(files_df: DataFrame, columns: Sequence[str]) -> ParsedFiles:
    """Parse ``columns`` from each file using its own header; extra columns are dropped.

    An entire file is rejected if it is empty, contains malformed CSV, omits or duplicates one
    of ``columns``, or has a record longer than its header. Short records are padded with nulls.
    """
    validated_df = _validate_files(files_df, columns)
    lineage_columns = ["archivo_id", "recibido", "record_no"]
    fields_df = (
        validated_df.filter("reason IS NULL")
        .selectExpr(
            "archivo_id", "recibido", "places", "posexplode(lines) AS (record_no, line)"
        )
        .filter("record_no > 0")
        .selectExpr(*lineage_columns, "places", f"{split_fields_sql('line')} AS fields")
    )
    field_exprs = {
        name: f"get(fields, places[{position}])"
        for position, name in enumerate(columns)
    }
    records_df = explode_rows(fields_df, lineage_columns, [field_exprs])
    records_df = derive_columns(
        records_df, {name: unquote_sql(identifier(name)) for name in columns}
    )
    records_df = derive_columns(
        records_df, {name: cells.present(name) for name in columns}
    )
    rejected_df = validated_df.filter("reason IS NOT NULL")
    return ParsedFiles(
        records_df, rejected_df.select("archivo_id", "archivo", "recibido", "reason")
    )


def ingest(files_df: DataFrame, columns: Sequence[str], folder: str) -> ParsedFiles:
    """Parse files into the ``records`` and ``refused`` tables in ``folder``, and return both."""
    parsed = parse_files(files_df, columns)
    records_df, rejected_df = run_concurrently(
        files_df.sparkSession,
        lambda: overwrite_parquet(parsed.records, f"{folder}/records"),
        lambda: overwrite_parquet(parsed.refused, f"{folder}/refused"),
    )
    return ParsedFiles(records_df, rejected_df)


def detect_header_drift(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each file's missing, duplicate and unexpected header names relative to ``columns``.

    The header is simply the first non-empty line split on commas, so that drift is reported even
    for files too malformed to parse.
    """
    expected_sql = f"array({literals(columns)})"
    first_line_sql = f"nullif(regexp_extract({_STRIP_BOM_SQL}, {literal(_FIRST_LINE_PATTERN)}, 1), '')"
    unquoted_name_sql = (
        f"regexp_replace(name, {literal(_ENCLOSING_QUOTES_PATTERN)}, '$1')"
    )
    header_sql = f"transform(coalesce(split({first_line_sql}, ','), array()), name -> {unquoted_name_sql})"
    finding_sql = """CASE
        WHEN NOT expected THEN 'unexpected'
        WHEN occurrences = 0 THEN 'absent'
        WHEN occurrences > 1 THEN 'repeated' END"""
    return (
        files_df.selectExpr(
            "archivo_id",
            "archivo",
            f"posexplode({expected_sql} || {header_sql}) AS (place, columna)",
        )
        .groupBy("archivo_id", "columna", "archivo")
        .agg(
            expr(f"min(place) < {len(columns)} AS expected"),
            expr(f"int(count_if(place >= {len(columns)})) AS occurrences"),
        )
        .selectExpr(
            "archivo_id",
            "columna",
            "archivo",
            f"{finding_sql} AS finding",
            "occurrences",
        )
        .filter("finding IS NOT NULL")
    )
