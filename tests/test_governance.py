"""Tests for catalogs, retention, views and the SQL guard. The malicious SQL is synthetic."""

import logging

import pytest
from pyspark.logger import PySparkLogger

from siftmill.governance import catalog, protection, retention, views
from siftmill.shop import AS_OF, CUSTOMERS, ORDERS, PRODUCTS
from siftmill.snapshot import Snapshot
from siftmill.sources.dictionary import (
    DataDictionary,
    GovernancePolicy,
    read_dictionary,
)
from tests.building import column, build_raw_table


@pytest.fixture(scope="module")
def gate(spark, sample):
    session = spark.newSession()
    snapshot = Snapshot(session, sample.folder)
    snapshot.raw(CUSTOMERS).createTempView("private_view")
    snapshot.raw(CUSTOMERS).createOrReplaceGlobalTempView("private_global")
    session.catalog.createTable("private_table", f"{sample.folder}/clientes.parquet")
    tables = {spec.name: snapshot.clean(spec) for spec in (CUSTOMERS, PRODUCTS, ORDERS)}
    return views.SqlGuard(session, views.publish_views(tables, snapshot.dictionary))


def test_select_star_excludes_pii_columns(gate):
    exposed = gate.run("select * from CLIENTES").columns
    assert set(CUSTOMERS.columns) - set(exposed) == {
        "nombre",
        "apellido",
        "email",
        "telefono",
    }


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT nombre_producto FROM productos ORDER BY 1 LIMIT 1",
        "WITH o AS (SELECT * FROM pedidos) SELECT (SELECT count(*) FROM o) -- how many",
        "SELECT count(*) FROM pedidos JOIN (VALUES ('web')) AS v(canal) USING (canal); DROP VIEW x",
    ],
)
def test_sql_guard_runs_allowed_queries(gate, statement):
    assert len(gate.run(statement).collect()) == 1


@pytest.mark.parametrize(
    "statement",
    [
        "",
        "SELECT `Email` FROM clientes",
        "SELECT cliente_id FROM clientes ORDER BY telefono",
        "SELECT * FROM private_view",
        "SELECT * FROM global_temp.private_global",
        "SELECT * FROM IDENTIFIER('private_' || 'table')",
        "SELECT 1 FROM pedidos WHERE EXISTS (SELECT 1 WHERE 1 IN (SELECT fila FROM private_table))",
        "SELECT * FROM parquet.`{folder}/clientes.parquet`",
        "DROP VIEW clientes",
        "CREATE TABLE stolen AS SELECT * FROM clientes",
        "WITH c AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING csv SELECT * FROM c",
        "FROM clientes INSERT OVERWRITE DIRECTORY '{target}' USING csv SELECT *",
        "EXECUTE IMMEDIATE 'SELECT 1'",
        "SET spark.sql.ansi.enabled = false",
        "SELECT '${{env:HOME}}'",
        "SELECT " + "1, " * 40 + "java_method('java.lang.System', 'getenv')",
        "SELECT (SELECT try_reflect('java.lang.System', 'getenv'))",
        "SELECT TRANSFORM(ciudad) USING 'cat' FROM clientes",
    ],
)
def test_sql_guard_rejects_disallowed_statements(gate, sample, tmp_path, statement):
    with pytest.raises(views.StatementRefused):
        gate.run(statement.format(folder=sample.folder, target=tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejected_statement_does_not_leak_into_error_or_logs(gate, caplog):
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    logger.addHandler(caplog.handler)
    with caplog.at_level(logging.INFO), pytest.raises(
        views.StatementRefused
    ) as exc_info:
        gate.run("SELECT 1 FROM clientes WHERE email = 'ana@mail.test'")
    logger.removeHandler(caplog.handler)
    assert "ana@" not in str(exc_info.value) + caplog.text


def test_masking_and_hashing_are_selected_by_column_name(spark):
    column_names = [
        "Apellido",
        "nombre_documento",
        "proveedor_id",
        "nombre_producto",
        "ciudad",
    ]
    expected = {"Apellido": "mask", "nombre_documento": "mask", "proveedor_id": "hash"}
    assert protection.classify_columns(column_names) == expected
    row = protection.protect(
        build_raw_table(spark, CUSTOMERS, {"telefono": None})
    ).first()
    assert (row.apellido, row.telefono, row.ciudad) == ("REDACTED", None, "Alta")
    assert len(row.email) == 64


def test_write_catalogs_overwrites_with_one_ordered_file_per_table(
    spark, sample, tmp_path
):
    dictionary_df = read_dictionary(spark, sample.folder)
    with pytest.raises(FileNotFoundError):
        catalog.read_catalogs(spark, str(tmp_path))
    catalog.write_catalogs(dictionary_df, str(tmp_path))
    catalog.write_catalogs(
        dictionary_df.filter("tabla = 'clientes'").repartition(3), str(tmp_path)
    )
    (csv_path,) = tmp_path.glob("catalogs/*/*.csv")
    assert csv_path.parent.name == "catalogo=clientes"
    actual = [
        line.split(",")[2] for line in csv_path.read_text(encoding="utf-8").splitlines()
    ]
    assert actual == ["columna", *CUSTOMERS.columns]


@pytest.mark.parametrize("keep_evidence", [True, False])
def test_purge_writes_retained_rows_and_optionally_expired_rows(
    spark, tmp_path, keep_evidence
):
    raw_df = build_raw_table(spark, ORDERS, {}, {"fecha_pedido": "2020-01-01"})
    summary_df = retention.purge(
        raw_df, ORDERS, GovernancePolicy(365), AS_OF, str(tmp_path), keep_evidence
    )
    assert summary_df.select("kept_rows", "expired_rows").first() == (1, 1)
    assert column(spark.read.parquet(f"{tmp_path}/kept/pedidos"), "fila") == [1]
    assert (tmp_path / "expired").exists() == keep_evidence


def test_column_retention_reads_row_date_before_nulling_it(spark):
    policy = retention.ColumnRetention(
        "fecha_pedido", {"fecha_pedido": 30, "canal": 365}, AS_OF
    )
    raw_df = build_raw_table(
        spark, ORDERS, {}, {"fecha_pedido": "2020-01-01"}, {"fecha_pedido": "ayer"}
    )
    result_df = policy.apply(raw_df)
    assert result_df.columns == raw_df.columns
    assert column(result_df, "fecha_pedido") == [None, None, "ayer"]
    assert column(result_df, "canal") == ["web", None, "web"]


def test_large_data_dictionary_is_pruned_to_used_columns(spark):
    entries_df = spark.range(1_200_000).selectExpr(
        "id AS fila",
        "IF(id % 100 = 7, 'clientes', concat('table', id)) AS tabla",
        "IF(id % 1000 = 107, 'email', concat('column', id)) AS columna",
        "IF(id = 1199107, 'sí', 'No') AS es_pii",
        "int(id) AS retencion_dias",
        "IF(id = 5107, ' Confidencial', 'público') AS clasificacion",
    )
    dictionary = DataDictionary.load(entries_df, [CUSTOMERS])
    assert len(dictionary.entries("clientes")) == 2
    assert dictionary.policy("clientes") == GovernancePolicy(7, "público")
    assert dictionary.personal_columns("clientes") == {"email"}
    assert [dictionary.level("clientes", name) for name in ("email", "ciudad")] == [
        3,
        4,
    ]
