"""Tests for CSV files, file deliveries and stored tables. All malformed files are synthetic."""

import csv
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from siftmill.operators.frames import create_local_df
from siftmill.schema import SchemaError
from siftmill.shop import EVENTS, ORDERS
from siftmill.sources import csv_files, deliveries, files
from siftmill.sources.batches import BatchStore
from siftmill.sources.conform import conform_to_schema, infer_types, standardize_dates
from siftmill.sources.csv_records import BrokenCsvError
from siftmill.sources.extracts import read_raw
from siftmill.sources.tables import (
    KeyCheck,
    PrimaryKeyError,
    StoredTable,
    load_inferred_table,
    load_typed_table,
    overwrite_parquet,
)
from tests.building import column
from tests.comparing import assert_same_rows


def generate_edge_case_records(count, seed=5):
    rng = Random(seed)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "ñ",
        "🙂",
        "x",
    ]
    return [
        tuple(
            "".join(rng.choices(tokens, k=rng.randint(0, 4))) or None for _ in range(3)
        )
        for _ in range(count)
    ]


def as_csv(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def test_csv_round_trip_is_lossless_and_stdlib_compatible(spark, tmp_path):
    records = generate_edge_case_records(1500)
    df = create_local_df(spark, records, "a string, b string, c string")
    csv_files.write_csv(df, f"{tmp_path}/t.csv")
    assert_same_rows(csv_files.read_csv(spark, f"{tmp_path}/t.csv").collect(), records)

    parts = [path.read_bytes().decode() for path in (tmp_path / "t.csv").glob("part-*")]
    stdlib_rows = [
        row for part in parts for row in list(csv.reader(io.StringIO(part, "")))[1:]
    ]
    assert_same_rows([[cell or None for cell in row] for row in stdlib_rows], records)


def test_scan_reads_only_csv_files_and_folders(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "\ufeffid,note\r\n1,N/A\r\n2, x \r\n", encoding="utf-8"
    )
    (tmp_path / "two.csv").mkdir()
    (tmp_path / "two.csv" / "part.csv").write_text("id\n3\n")
    (tmp_path / "notes.txt").write_text("id\n4\n")
    tables = csv_files.scan_csv_tables(spark, str(tmp_path))
    assert list(tables) == ["one", "two"]
    assert column(tables["one"], "note", by="id") == [None, " x "]
    with pytest.raises(FileNotFoundError):
        csv_files.scan_csv_tables(spark, f"{tmp_path}/absent")


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_ingestion_numbers_rows_in_file_order(small_splits, tmp_path):
    for name, numbers in (
        ("a", range(1, 10)),
        ("b", range(10, 900)),
        ("c", range(900, 1000)),
    ):
        (tmp_path / f"{name}.csv").write_text(
            "n\n" + "".join(f"{n}\n" for n in numbers)
        )
    df = csv_files.add_ingestion_columns(
        csv_files.read_csv_table(small_splits, str(tmp_path))
    )
    assert sorted(df.select("fila", "n").collect()) == [
        (n, str(n)) for n in range(1, 1000)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_read_matches_single_partition_read(
    spark, small_splits, tmp_path, line_end
):
    records = [
        *generate_edge_case_records(700),
        ("a\r\nb", "x,y\n" * 1500, None),
        *generate_edge_case_records(50),
    ]
    path = tmp_path / "t.csv"
    text = as_csv(
        [("a", "b\n2", "c"), *records], lineterminator=line_end, quoting=csv.QUOTE_ALL
    )
    path.write_bytes(text.encode())
    partition_counts, results = [], []
    for session in (spark, small_splits):
        lines_df = session.read.text(str(path), lineSep="\n")
        partition_counts.append(
            lines_df.selectExpr("spark_partition_id()").distinct().count()
        )
        df = csv_files.add_ingestion_columns(
            csv_files.read_csv_table(session, str(path))
        )
        results.append(sorted(df.drop("lote").collect()))
    assert (
        partition_counts[0] == 1
        and partition_counts[1] > 5
        and results[0] == results[1]
    )
    assert [row[1:] for row in results[1]] == records and df.columns[3] == "b\n2"


def test_malformed_files_are_rejected_with_name_and_line_number(spark, tmp_path):
    valid_lines = b"1,2\n" * 8
    cases = {
        "stray": (b'"9,x\n', "stray quote"),
        "stray_before_quoted_break": (b'"9,x\n10,"y\nz"\n', "stray quote"),
        "inner": (b'9,x"y"\n', "stray quote"),
        "old_line_end": (b"9\r10,y\n", "line ending"),
        "overlong": (b"9,x,y,z\n", "longer than the header"),
        "latin": (b"9,\xf1\n", "not UTF-8"),
    }
    for name, (record, _) in [*cases.items(), ("sound", (b"short\n\n", None))]:
        (tmp_path / f"{name}.csv").write_bytes(
            b"a,b\n" + valid_lines + record + valid_lines
        )
    with pytest.raises(BrokenCsvError) as exc_info:
        csv_files.scan_csv_tables(spark, str(tmp_path))
    reasons = {
        Path(file).stem: reason for file, reason in exc_info.value.reasons.items()
    }
    assert reasons.keys() == cases.keys()
    assert all(
        "line 10 " in reasons[name] and cases[name][1] in reasons[name]
        for name in cases
    )


def test_table_files_must_have_matching_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("\n\nid,,ID\n1\n")
    (tmp_path / "2.csv").write_text("")
    row = (
        csv_files.read_csv_table(spark, str(tmp_path))
        .drop(csv_files.POSITION_COLUMN)
        .first()
    )
    assert row.asDict() == {"id": "1", "_2": None, "ID_3": None}
    (tmp_path / "3.csv").write_text("ID,,id\n2,3,4\n")
    with pytest.raises(BrokenCsvError, match="3.csv: the record at line 1 differs"):
        csv_files.read_csv_table(spark, str(tmp_path))


def test_read_raw_raises_on_missing_folder_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="folder not found"):
        read_raw(spark, f"{tmp_path}/absent", ORDERS)
    with pytest.raises(FileNotFoundError, match="pedidos.parquet"):
        read_raw(spark, str(tmp_path), ORDERS)
    (tmp_path / "pedidos.csv").write_text(",".join(ORDERS.columns[:-1]) + "\n")
    with pytest.raises(SchemaError, match="clasificacion_dato"):
        read_raw(spark, str(tmp_path), ORDERS)


def test_read_raw_resolves_column_aliases(spark, tmp_path):
    header = ",".join(EVENTS.columns).replace("timestamp_evento", "timestamp")
    (tmp_path / "eventos.csv").write_text(f"{header}\nEVT-1,,,,2024-06-01,,,,,,\n")
    assert column(read_raw(spark, str(tmp_path), EVENTS), "timestamp_evento") == [
        "2024-06-01"
    ]


def test_conform_to_schema_reorders_casts_and_drops_columns(spark):
    df = create_local_df(
        spark, [("x", "47.0", 3.9)], "extra string, a string, b double"
    )
    assert conform_to_schema(df, {"b": "int", "a": "int"}).first().asDict() == {
        "b": 3,
        "a": 47,
    }
    with pytest.raises(SchemaError, match="lacks the declared columns c"):
        conform_to_schema(df, {"c": "int"})


def test_standardize_dates_converts_alternate_formats(spark):
    raw_dates = [
        "31/12/2024",
        "20240229",
        "30/02/2024",
        "31/12/2024 10:00:00",
        "2024-01-05",
        None,
    ]
    df = create_local_df(spark, enumerate(raw_dates), "fila int, day string")
    dates_df = standardize_dates(df, ["day"], ["dd/MM/yyyy", "yyyyMMdd"])
    assert column(dates_df, "day") == ["2024-12-31", "2024-02-29", *raw_dates[2:]]
    timestamps_df = standardize_dates(
        df, ["day"], ["dd/MM/yyyy HH:mm:ss", "yyyy-dd-MM"]
    )
    assert column(timestamps_df, "day") == [
        *raw_dates[:3],
        "2024-12-31 10:00:00",
        *raw_dates[4:],
    ]
    with pytest.raises(SchemaError, match="needs yyyy"):
        standardize_dates(df, ["day"], ["d/M/yy"])


def test_writers_only_overwrite_previous_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        for write in (csv_files.write_csv, overwrite_parquet):
            with pytest.raises(FileExistsError, match="not an earlier output"):
                write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_type_inference_considers_all_values(spark, tmp_path):
    columns = {
        "whole": (["+1", " 999999999999999999 ", None], "bigint"),
        "long": (["1", "1" * 19, "2"], "double"),
        "pointed": (["47.0", "1", "2"], "double"),
        "flags": (["TRUE", "false", None], "boolean"),
        "mixed": (["true", "1", "1"], "string"),
        "stray": (["1", "2", "dos"], "string"),
        "dates": (["2024-01-01"] * 3, "string"),
        "void": ([None] * 3, "string"),
    }
    rows = zip(*(values for values, _ in columns.values()), strict=True)
    df = create_local_df(spark, rows, ", ".join(f"`{name}` string" for name in columns))
    assert infer_types(df, df.columns) == {
        name: dtype for name, (_, dtype) in columns.items()
    }
    table = StoredTable(spark, str(tmp_path))
    for _ in range(2):
        load_inferred_table(table, df, df.columns)
    assert_same_rows(
        table.read().select("whole").collect(), [[1], [10**18 - 1], [None]]
    )


def create_files_df(spark, *contents):
    rows = [
        (file_id, "f.csv", None, content) for file_id, content in enumerate(contents)
    ]
    return create_local_df(spark, rows, deliveries.FILES_SCHEMA)


def test_parse_files_round_trips_records(spark):
    records = generate_edge_case_records(3000)
    reordered = [("c", "extra", "a", "b"), *((c, '"', a, b) for a, b, c in records)]
    contents = as_csv(reordered), "\ufeff" + as_csv(
        reordered, lineterminator="\n\n", quoting=1
    )
    parsed = deliveries.parse_files(create_files_df(spark, *contents), ["a", "b", "c"])
    expected = [
        (file_id, i, *row)
        for file_id in (0, 1)
        for i, row in enumerate(records, start=1)
    ]
    assert_same_rows(parsed.records.drop("recibido").collect(), expected)


def test_ingest_rejects_entire_invalid_file_with_reason(spark, tmp_path):
    cases = {
        None: "empty file",
        "\r\n": "empty file",
        'a,b\n1,2\n"cut': "not valid CSV",
        'a,b\n1,x"y': "not valid CSV",
        'a,b\n"1"x,2': "not valid CSV",
        "a,b\r1,2": "not valid CSV",
        "a,B\n1,2": "header lacks b",
        "a,b,a\n1,2,3": "header repeats a",
        "a,b\n1,2\n1,2,": "a record is longer than the header",
    }
    parsed = deliveries.ingest(
        create_files_df(spark, *cases, "b,a\nshort"), ["a", "b"], str(tmp_path)
    )
    assert column(parsed.refused, "reason", by="archivo_id") == list(cases.values())
    assert parsed.records.select("a", "b").collect() == [(None, "short")]


def test_rejected_or_failed_load_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for num_rows in (5, 4, 3):
        load_typed_table(table, spark.range(num_rows), "id")

    with pytest.raises(PrimaryKeyError) as exc_info:
        load_typed_table(
            table, create_local_df(spark, [[1], [1], [None], [None]], "id long"), "id"
        )
    assert exc_info.value.check == KeyCheck(
        offered_rows=4, missing_key_rows=2, repeated_keys=1
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            table.read().selectExpr("IF(id = 2, raise_error('lost'), id) AS id")
        )
    assert column(table.read(), "id", by="id") == [0, 1, 2]


def test_uncommitted_batch_is_invisible_and_can_be_rewritten(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))

    def write_batch(batch_id, num_rows):
        store.write("added", batch_id, spark.range(num_rows))
        store.write_latest("whole", spark.range(num_rows))

    def count_rows():
        return (
            store.read("added").count(),
            store.read_latest("whole", "id long").count(),
        )

    write_batch(0, 2)
    store.commit(0, {"reached": "2024-01-01"})
    write_batch(1, 100)
    assert (count_rows(), store.last_notes()) == ((2, 2), {"reached": "2024-01-01"})
    write_batch(1, 3)
    store.commit(1)
    assert count_rows() == (5, 3)
    with pytest.raises(FileExistsError):
        store.commit(1)


@pytest.mark.parametrize("name", ["", "..", "../up", "a/b", "_hidden", "a*", "a=b"])
def test_validate_path_segment_rejects_unsafe_names(name):
    with pytest.raises(ValueError, match="folder name"):
        files.validate_path_segment(name)
