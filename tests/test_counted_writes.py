"""Tests that cleaning counts rows during the write, with no extra scan. All data is synthetic."""

import pytest

from siftmill.operators.bitmaps import RowBitmap
from siftmill.plans.cleaning import TableCleaner
from siftmill.plans.warehouse import AUDIT_LOG, Run, Warehouse
from siftmill.quality.chain import RuleChain
from siftmill.quality.ledger import build_ledger_steps
from siftmill.session import stage
from siftmill.shop import AS_OF, ORDERS
from tests.building import build_raw_table
from tests.comparing import assert_same_rows

EDGE_CASE_OVERRIDES = [
    {},
    {"canal": None},
    {"pedido_id": "PED-1"},
    {"pedido_id": None},
    {"pedido_id": None},
    {},
]


@pytest.mark.parametrize(
    ("changes", "large", "marked_scans"),
    [
        pytest.param(EDGE_CASE_OVERRIDES, False, 0, id="small"),
        pytest.param([], False, 0, id="empty"),
        pytest.param([*EDGE_CASE_OVERRIDES, {"fila": None}], True, 3, id="large"),
        pytest.param([{}, {}], True, 3, id="no rejects"),
        pytest.param(EDGE_CASE_OVERRIDES[3:5], True, 3, id="no survivors"),
        pytest.param(
            [*EDGE_CASE_OVERRIDES, {"fila": 2}],
            True,
            3,
            id="a survivor numbered like a reject",
        ),
    ],
)
def test_rows_are_counted_during_write(
    spark, tmp_path, monkeypatch, changes, large, marked_scans
):
    marked_dfs, ledger_input_files = [], []
    original_mark = RowBitmap.mark
    original_write_ledger = TableCleaner.write_ledger

    def mark_spy(bitmap, df, flag):
        marked_dfs.append(df)
        return original_mark(bitmap, df, flag)

    def write_ledger_spy(cleaner, outcomes_df):
        ledger_input_files.extend(outcomes_df.inputFiles())
        original_write_ledger(cleaner, outcomes_df)

    raw_df = stage(build_raw_table(spark, ORDERS, *changes))
    chain = RuleChain(ORDERS, AS_OF)
    warehouse = Warehouse(spark, str(tmp_path))
    run = Run.at(AS_OF)
    expected = chain.screen(raw_df)
    if large:
        monkeypatch.setattr("siftmill.quality.chain._SORTED_WHOLE_BYTES", 0)
    monkeypatch.setattr(RowBitmap, "mark", mark_spy)
    monkeypatch.setattr(TableCleaner, "write_ledger", write_ledger_spy)
    TableCleaner(chain, raw_df, chain.screen(raw_df), warehouse, run).complete()

    steps_df = build_ledger_steps(expected.verdicts("regla"), expected.rules)
    assert_same_rows(
        warehouse.read_log(AUDIT_LOG).select(steps_df.columns).collect(),
        steps_df.collect(),
    )
    assert_same_rows(warehouse.read_clean(ORDERS).collect(), expected.passing.collect())
    assert len(marked_dfs) == marked_scans
    assert all("/logs/quarantine/" in path for path in ledger_input_files)
