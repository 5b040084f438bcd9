"""Test that repeated exports rewrite every result without recomputation. All data is synthetic."""

from pathlib import Path

import pytest

from siftmill.plans import exports
from siftmill.plans.warehouse import Warehouse
from siftmill.quality.chain import RuleChain
from siftmill.shop import AS_OF, CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from tests.building import build_raw_table
from tests.comparing import assert_same_rows


def typed(spark, spec, *overrides):
    return RuleChain(spec, AS_OF).typed(build_raw_table(spark, spec, *overrides))


@pytest.fixture
def written(monkeypatch) -> list[tuple[str, bool]]:
    """Record each exported result and whether writing it scans a typed table."""
    writes, original_write_csv = [], exports.write_csv

    def spy_write_csv(df, path):
        if "/results/" in path:
            scans_typed_table = any(
                "/typed/" in input_file for input_file in df.inputFiles()
            )
            writes.append((Path(path).name.partition("_")[0], scans_typed_table))
        original_write_csv(df, path)

    monkeypatch.setattr(exports, "write_csv", spy_write_csv)
    return writes


@pytest.fixture
def amended(cluster_like, tmp_path) -> Warehouse:
    """Return a warehouse with merged order updates, including a null key and a duplicate key."""
    warehouse = Warehouse(cluster_like, str(tmp_path))
    null_row = dict.fromkeys(ORDERS.columns)
    for spec in (CUSTOMERS, PRODUCTS, ORDER_LINES):
        warehouse.typed(spec).replace(typed(cluster_like, spec, {}))
    warehouse.typed(ORDERS).replace(
        typed(cluster_like, ORDERS, {}, {"canal": "mobile"}, null_row)
    )
    update = {"pedido_id": "PED-1", "descuento_pct": "0.5", "total_neto": "50.00"}
    updates_df = typed(
        cluster_like, ORDERS, update, update, null_row, {"cliente_id": None}
    ).selectExpr(
        "*",
        "TIMESTAMP_NTZ '2025-01-01' AS recibido",
        "1L AS archivo_id",
        "1 AS record_no",
    )
    warehouse.typed(ORDERS).merge(updates_df)
    return warehouse


@pytest.mark.parametrize(
    "stocks", [[], ["7", None, "0", "9", "3", "3", "12", "5", "1"]]
)
def test_cached_result_is_rewritten_in_same_row_order(
    cluster_like, tmp_path, written, stocks
):
    def export_and_read(*args):
        exports.export_from_warehouse(warehouse, *args)
        parts = sorted(tmp_path.glob("results/q5_*/part-*"))
        return set(parts), [
            line for part in parts for line in part.read_text().splitlines()[1:]
        ]

    warehouse = Warehouse(cluster_like, str(tmp_path))
    cache = exports.ExportResultCache([ORDERS])
    products_df = typed(
        cluster_like, PRODUCTS, *({"stock_disponible": stock} for stock in stocks)
    )
    warehouse.typed(PRODUCTS).replace(products_df)
    _, expected = export_and_read()
    (first_parts, first), (second_parts, second) = export_and_read(
        cache
    ), export_and_read(cache)
    assert first == second == expected
    assert second_parts and first_parts.isdisjoint(second_parts)
    assert written[1:] == [("q5", False)] * 2


def test_table_with_many_updates_is_staged_once_for_all_exports(
    amended, written, monkeypatch
):
    staged_dfs, original_stage = [], exports.stage
    monkeypatch.setattr(
        exports, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    results = exports.export_from_warehouse(amended)
    assert len(staged_dfs) == 1 and len(results) == 8
    assert {name for name, scans_typed_table in written if not scans_typed_table} == {
        "q2",
        "q6",
        "q7",
    }
    tables = amended.typed_tables([CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES])
    for export in exports.BUSINESS_RESULTS:
        if ORDERS in export.inputs:
            expected_df = export.query(*(tables[spec] for spec in export.inputs))
            assert_same_rows(results[export.name].collect(), expected_df.collect())


def test_staging_failure_reports_dependent_exports(amended, monkeypatch):
    def failing_stage(df):
        raise OSError("made-up storage failure")

    monkeypatch.setattr(exports, "stage", failing_stage)
    with pytest.raises(
        exports.ExportError, match="q1_.*, q2_.*, q6_.*, q7_.*, q8_.*, q9_"
    ):
        exports.export_from_warehouse(amended)
    assert {path.name[:2] for path in Path(amended.folder).glob("results/*")} == {
        "q3",
        "q5",
    }
