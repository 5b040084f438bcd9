"""Test individual data quality rules and the rule chain. All personal data is synthetic."""

from datetime import datetime

import pytest

from siftmill.operators.frames import create_local_df
from siftmill.quality import ledger, rules
from siftmill.quality.chain import RuleChain, apply_alone
from siftmill.quality.rules import Check, Rule
from siftmill.schema import TableSpec
from siftmill.shop import AS_OF, CUSTOMERS, ORDERS, PRODUCTS
from siftmill.snapshot import Snapshot
from tests.building import column, build_raw_table
from tests.comparing import assert_same_rows

COLUMNS = ORDERS.columns


@pytest.mark.parametrize(
    ("rule", "name", "good", "bad"),
    [
        (
            rules.unique_key("pedido_id"),
            "pedido_id",
            ["A", "a", "A ", None],
            ["A", "N/A", None],
        ),
        (
            rules.not_null(ORDERS.critical),
            "cliente_id",
            [" ", " NULL"],
            [None, "", "nan"],
        ),
        (
            rules.email_format(COLUMNS),
            "data_owner",
            ["a.b@x.co", "JOSÉ@ñu.test"],
            ["a+b@x.co", "a@x.museum", "a@x", " a@x.co", "a@x.co\n", None],
        ),
        (
            rules.positive_amount(COLUMNS),
            "total_neto",
            ["0.001", "1e3", " +5 ", "0." + "0" * 400 + "1"],
            ["0", "0.0e5", "-1", "5d", "1,5", "NaN", None],
        ),
        (
            rules.valid_dates(COLUMNS, AS_OF, ORDERS.date_order),
            "fecha_entrega",
            ["2025-01-15", "2024-06-01", "2024-02-30", "9999-99-99", None],
            ["2025-01-15 00:00:01", "2024-05-31T23:59:59"],
        ),
        (
            rules.allowed_values(ORDERS.allowed_values),
            "pais_envio",
            ["MÉXICO", "\xa0chile\t"],
            ["Mexico", "Me\u0301xico", None],
        ),
        (
            rules.id_format("pedido_id"),
            "pedido_id",
            ["CLI-1", "ITEM-0000001", "PED-٣"],
            ["cli-1", "AB-1", "ABCDE-1", "CLI-", "123", "CLI-1\n", None],
        ),
        (
            rules.retention("fecha_pedido", 365, AS_OF),
            "fecha_pedido",
            ["2024-01-16", "1999-99-99", None],
            ["2024-01-15 23:59:59"],
        ),
    ],
    ids=lambda value: value.label if isinstance(value, Rule) else "",
)
def test_rule_splits_valid_and_invalid_rows_with_rejection_reasons(
    spark, rule, name, good, bad
):
    result = apply_alone(
        build_raw_table(spark, ORDERS, *({name: value} for value in good + bad)), rule
    )
    rejected = result.rejected.collect()
    assert column(result.passing, "fila") == list(range(1, len(good) + 1))
    assert sorted(row.fila - len(good) for row in rejected) == list(
        range(1, len(bad) + 1)
    )
    assert {(row.regla, row.columna) for row in rejected} == {(rule.label, name)}
    assert all(name in row.motivo_error for row in rejected)


def test_rule_with_no_applicable_columns_passes_all_rows(spark):
    result = apply_alone(
        build_raw_table(spark, CUSTOMERS, {}), rules.positive_amount(CUSTOMERS.columns)
    )
    assert (result.passing.count(), result.rejected.count()) == (1, 0)


def test_allowed_values_error_lists_allowed_and_actual_values(spark):
    raw_df = build_raw_table(spark, ORDERS, {"canal": "fax"}, {"canal": " WEB "})
    result = apply_alone(raw_df, rules.allowed_values(ORDERS.allowed_values))
    reason = "canal must be one of web, mobile, tienda_fisica, marketplace; found fax"
    assert column(result.rejected, "motivo_error") == [reason]
    assert column(result.passing, "canal") == [" WEB "]


def test_malformed_dates_become_null_unless_strict_dates_is_set(spark):
    raw_df = build_raw_table(
        spark, ORDERS, {"fecha_pedido": "ayer"}, {"fecha_entrega": "pronto"}
    )
    lenient_df = RuleChain(ORDERS, AS_OF).survivors(raw_df)
    assert column(lenient_df, "fecha_pedido") == [None, datetime(2024, 6, 1)]
    assert column(
        RuleChain(ORDERS, AS_OF, strict_dates=True).survivors(raw_df), "fila"
    ) == [2]


def test_first_failed_rule_is_reported_and_duplicates_never_replace_rejected_rows(
    spark,
):
    raw_df = build_raw_table(
        spark,
        ORDERS,
        {"cliente_id": None, "fecha_pedido": None, "canal": "fax"},
        {"pedido_id": "PED-1"},
        {"pedido_id": None},
        {"pedido_id": "N/A"},
        {"fecha_pedido": "2001-01-01"},
        {},
    )
    results_df = (
        RuleChain(ORDERS, AS_OF, 1825)
        .screen(raw_df)
        .verdicts("fila", "regla", "columna")
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (1, "R2", "cliente_id"),
        (2, "R1", "pedido_id"),
        (3, "R2", "pedido_id"),
        (4, "R1", "pedido_id"),
        (5, "RETENCION", "fecha_pedido"),
        (6, None, None),
    ]


def test_product_and_supplier_names_are_not_masked_and_null_stock_is_filled(spark):
    raw_df = build_raw_table(
        spark, PRODUCTS, {}, {"stock_disponible": None}, {"stock_disponible": "-2"}
    )
    clean_df = RuleChain(PRODUCTS, AS_OF).survivors(raw_df)
    assert column(clean_df, "stock_disponible") == [47, 0, -2]
    assert clean_df.select("nombre_producto", "nombre_proveedor").first() == (
        "Taza",
        "Casa Uno",
    )


def test_both_validation_paths_match_regardless_of_partitioning(cluster_like, odd):
    snapshot = Snapshot(cluster_like, odd.folder)
    raw_df = snapshot.raw(CUSTOMERS)
    chain = snapshot.chain(CUSTOMERS)
    expected = chain.survivors(raw_df).collect()
    assert_same_rows(chain.screen(raw_df.repartition(7)).passing.collect(), expected)
    assert_same_rows(chain.survivors(raw_df.repartition(5)).collect(), expected)


def test_new_table_and_custom_rule_can_be_defined_declaratively(spark):
    spec = TableSpec("envíos", {"id envío": "string", "costo.usd": "decimal(8,2)"})
    rows = [
        (1, "ENV-1", "3"),
        (2, "ENV-2", "-3"),
        (3, "ENV-1", "4"),
        (4, "ENV-4", "900"),
    ]
    raw_df = create_local_df(
        spark, rows, "fila bigint, `id envío` string, `costo.usd` string"
    )
    chain = RuleChain(spec, AS_OF)
    assert column(chain.screen(raw_df).rejected, "regla") == ["R4", "R1"]
    assert column(chain.typed(chain.survivors(raw_df), keep=["fila"]), "costo.usd") == [
        3,
        900,
    ]
    max_cost_rule = Rule(
        "R11", [Check("costo.usd", "`costo.usd` > 500", "costly", "Needs approval")]
    )
    assert column(apply_alone(raw_df, max_cost_rule).rejected, "motivo_error") == [
        "Needs approval"
    ]


def test_ledger_counts_are_cumulative(spark):
    outcomes_df = spark.range(4000).selectExpr(
        "CASE WHEN id < 1 THEN 'R1' WHEN id < 185 THEN 'R2' WHEN id < 2492 THEN 'R4' END AS regla"
    )
    steps_df = ledger.build_ledger_steps(
        outcomes_df, [Rule(f"R{step}") for step in range(1, 5)]
    )
    assert [row[3:] for row in sorted(steps_df.collect())] == [
        (4000, 3999, 1, 1, 0.03),
        (4000, 3815, 185, 184, 4.63),
        (4000, 3815, 185, 0, 4.63),
        (4000, 1508, 2492, 2307, 62.3),
    ]


def test_scorecard_verdict_uses_rounded_percentage(spark):
    counts = [
        (300, 288),
        (100, 90),
        (100_000, 90_004),
        (100_000, 90_005),
        (0, 0),
        (5, -1),
    ]
    ledger_df = create_local_df(
        spark,
        [
            (row_no, "run", str(row_no), "R1", *pair)
            for row_no, pair in enumerate(counts)
        ],
        "fila int, ejecucion string, tabla string, regla string, "
        "total_recibidos bigint, pasan_a_calidad bigint",
    )
    verdicts = column(ledger.build_scorecard(ledger_df), "verdict", by="tabla")
    assert verdicts == ["Óptimo", "Crítico", "Crítico", "Óptimo", None, "Crítico"]
