"""Tests for the CLI, run in the shared test SparkSession."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from siftmill.cli import main
from siftmill.plans.warehouse import Warehouse
from siftmill.registry import discover_queries
from siftmill.shop import AS_OF, EVENTS, ORDERS, TABLES
from siftmill.sources.dictionary import read_dictionary
from siftmill.sources.tables import StoredTable
from tests import odd_shop
from tests.building import raw_rows


@pytest.fixture
def command(spark, odd, capsys):
    def run_cli(*args, status=0, folder=odd.folder):
        warehouse_only = args[0] in ("report", "export", "facts", "changes", "erase")
        time_independent = warehouse_only or args[0] in (
            "catalog",
            "sql",
            "onboard",
            "protect",
        )
        input_args = [] if warehouse_only else ["--input", str(folder)]
        now_args = [] if time_independent else ["--now", "2025-01-15"]
        assert main([*map(str, args), *input_args, *now_args], spark) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_cli


def test_list_shows_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys() and all(
        descriptions.values()
    )


def test_run_and_downstream_commands(spark, odd, command, tmp_path):
    output = ("--output", tmp_path / "output")
    assert "DETALLE_PEDIDOS" in command("run", *output, "--run-name", "nightly")
    assert "nightly" in command("report", *output)
    assert "cliente_id" in command("sql", "SELECT * FROM clientes", *output)
    assert "published views" in command(
        "sql", "SELECT email FROM clientes", *output, status=1
    )
    assert "later_copy" in command("replay", *output, "--run-name", "nightly")
    assert "inserted" in command("merge", *output)

    updated_orders_sql = """SELECT pedido_id, new.total_neto FROM upsert_order_updates new
        JOIN clean_orders old USING (pedido_id) WHERE new.total_neto <> old.total_neto"""
    order_id, total = odd.rows(updated_orders_sql, "upsert_order_updates")[0]
    lookup_sql = f"SELECT total_neto FROM pedidos WHERE pedido_id = '{order_id}'"
    assert str(total) in command("sql", lookup_sql, *output)
    command("export", *output, "--save", tmp_path / "totals")
    exported_df = spark.read.parquet(f"{tmp_path}/totals").filter(
        "result_name LIKE 'q2%'"
    )
    revenue_sql = (
        "SELECT sum(total_neto)::DOUBLE FROM orders_by_stage WHERE stage_no = 3"
    )
    assert exported_df.select("measure_total").collect() == odd.rows(
        revenue_sql, "orders_by_stage"
    )

    assert "net_amount" in command("facts", *output)
    assert "insert" in command("changes", *output, "--since", tmp_path / "nothing")
    clearance_args = ("sql", "SELECT email FROM clientes", *output, "--clearance")
    assert "email" in command(*clearance_args, "restringido")
    assert "published views" in command(*clearance_args, "público", status=1)


def test_run_accepts_single_table_with_custom_date_format_and_no_dictionary(
    spark, command, tmp_path, caplog
):
    overrides = [{"fecha_pedido": day} for day in ("03/02/1999", "03/02/2099")]
    odd_shop.write_table(
        tmp_path / "pedidos.parquet", "pedidos", raw_rows(ORDERS, overrides)
    )
    run_args = ("run", "--output", tmp_path / "output")
    command(*run_args, "--date-layout", "dd/MM/yyyy", folder=tmp_path)
    tables = Warehouse(spark, f"{tmp_path}/output").typed_tables(TABLES)
    assert list(tables) == [ORDERS]
    assert tables[ORDERS].select("fecha_pedido").collect() == [(date(1999, 2, 3),)]
    for message in (
        "eventos has not arrived",
        "pedidos has no retention",
        "it lacks clientes",
    ):
        assert message in caplog.text
    assert len(list(tmp_path.glob("output/results/*.csv"))) == 3
    assert "none of the extracts" in command(
        *run_args, folder=tmp_path / "output", status=1
    )


def test_onboarding_undeclared_tables_is_idempotent(spark, command, tmp_path):
    (tmp_path / "stores.csv").write_text(
        "city,code,size,open\nAlta,7,1.5,true\nAlta,8,NA,false\n"
    )
    (tmp_path / "visits.csv").write_text("code\n7\n7\n")
    for _ in range(2):
        assert "bigint" in command(
            "onboard", "--output", tmp_path / "output", folder=tmp_path
        )
    stores_df = StoredTable(spark, f"{tmp_path}/output/inferred/stores").read()
    assert sorted(stores_df.collect()) == [
        ("Alta", 7, 1.5, True),
        ("Alta", 8, None, False),
    ]
    draft_df = read_dictionary(spark, f"{tmp_path}/output/drafts").orderBy("fila")
    assert draft_df.select(
        "tabla", "columna", "tipo_dato", "constraint_tipo"
    ).collect() == [
        ("stores", "city", "string", None),
        ("stores", "code", "bigint", "PK"),
        ("stores", "size", "double", None),
        ("stores", "open", "boolean", None),
        ("visits", "code", "bigint", None),
    ]


@pytest.mark.parametrize("label", ["R1", "R6"])
def test_rule_passes_or_rejects_each_raw_row_exactly_once(
    spark, odd, command, tmp_path, label
):
    assert "rejected_rows" in command("rule", label, "--output", tmp_path)
    for spec in TABLES:
        table_dir = tmp_path / "rules" / label / spec.name
        passing, rejected = (
            pq.read_table(table_dir / outcome) for outcome in ("passing", "rejected")
        )
        row_numbers = passing["fila"].to_pylist() + rejected["fila"].to_pylist()
        assert sorted(zip(row_numbers)) == odd.rows(
            f"SELECT fila FROM {spec.name} ORDER BY fila"
        )
        assert all(rejected["motivo_error"].to_pylist())


def test_protect_redacts_pii_and_preserves_row_count(odd, command, tmp_path):
    command("protect", "--output", tmp_path)
    customers = pq.read_table(tmp_path / "protected/clientes")
    assert [(len(customers),)] == odd.rows("SELECT count(*) FROM clientes")
    assert set(customers["telefono"].to_pylist()) == {"REDACTED", None}


def test_standalone_commands_work_without_prior_run(command, tmp_path):
    output = ("--output", tmp_path / "output")
    assert "1825" in command("catalog", *output)
    assert "duplicate_key" in command("diagnose")
    assert "RETENCION" in command("load", "productos", 1, *output)
    odd_shop.write_table(
        tmp_path / "feeds/eventos/1.parquet", "eventos", raw_rows(EVENTS, [{}])
    )
    assert "CLI-1" in command(
        "stream", "customer-visits", "--feeds", tmp_path / "feeds", *output
    )


def test_query_saves_full_result(spark, odd, command, tmp_path):
    command("query", "sales_cube", "--save", tmp_path / "cube")
    odd.assert_matches(spark.read.parquet(f"{tmp_path}/cube"), "sales_cube")
