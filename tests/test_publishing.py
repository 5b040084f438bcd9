"""Test jobs downstream of the stored tables: result refresh, change feeds, sales facts, erasure."""

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from siftmill.plans import change_feed, erasure, sales_facts
from siftmill.plans.cleaning import store_typed_tables
from siftmill.plans.order_updates import merge_order_files
from siftmill.shop import (
    AS_OF,
    CUSTOMERS,
    EVENTS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    TABLES,
)
from siftmill.snapshot import Snapshot
from siftmill.sources.conform import conform_to_schema
from tests.building import build_raw_table


def typed(spark, spec, *overrides):
    return conform_to_schema(
        build_raw_table(spark, spec, *overrides), spec.typed_columns
    )


def test_change_feed_lists_changed_columns_using_null_safe_comparison(spark):
    old_df = typed(
        spark, ORDERS, {}, {"fecha_entrega": None}, {"fecha_entrega": None}, {}
    )
    overrides = {"canal": "WEB"}, {"pedido_id": "PED-9"}
    new_df = typed(
        spark, ORDERS, {"total_neto": "90"}, {"fecha_entrega": None}, *overrides
    )
    feed_df = change_feed.compute_change_feed(old_df, new_df, ORDERS.key)
    assert sorted(
        feed_df.select(ORDERS.key, "change_type", "changed_columns", "canal").collect()
    ) == [
        ("PED-3", "update", "fecha_entrega,canal", "WEB"),
        ("PED-4", "delete", None, None),
        ("PED-9", "insert", None, "web"),
    ]


def test_applying_change_feed_to_old_state_produces_new_state(spark, odd, tmp_path):
    current_snapshot = Snapshot(spark, odd.folder)
    old = store_typed_tables(
        Snapshot(spark, odd.folder, AS_OF.replace(year=2024)), TABLES[:4]
    )
    new = store_typed_tables(current_snapshot, TABLES[1:])
    merge_order_files(current_snapshot, new)
    before = old.typed_tables(TABLES)
    after = new.typed_tables(TABLES)
    feeds = change_feed.publish_change_feed(old, new, str(tmp_path))
    assert {row.change_type for row in feeds[ORDERS].collect()} == {
        "insert",
        "update",
        "delete",
    }
    for spec, feed_df in feeds.items():
        empty_df = typed(spark, spec)
        actual_df = change_feed.apply_change_feed(
            before.get(spec, empty_df), feed_df, spec.key
        )
        assert Counter(actual_df.collect()) == Counter(
            after.get(spec, empty_df).collect()
        )


def test_order_total_is_allocated_to_lines_without_rounding_loss(spark):
    orders_df = typed(spark, ORDERS, {"total_neto": "1.00"}, {"total_neto": "0.01"}, {})
    null_subtotal = {"pedido_id": "PED-2", "subtotal": None}
    lines_df = typed(spark, ORDER_LINES, {}, {}, {}, null_subtotal, null_subtotal)
    facts_df = sales_facts.sales_facts(
        typed(spark, CUSTOMERS), typed(spark, PRODUCTS), orders_df, lines_df
    )
    amounts = [
        row.net_amount for row in facts_df.orderBy("pedido_id", "line_no").collect()
    ]
    assert amounts == list(
        map(Decimal, ["0.33", "0.34", "0.33", "0.01", "0.00", "90.00"])
    )


def test_sales_facts_are_not_published_when_reconciliation_fails(
    spark, odd, monkeypatch
):
    warehouse = store_typed_tables(Snapshot(spark, odd.folder), TABLES[:4])
    published_df = sales_facts.publish_sales_facts(warehouse)
    monkeypatch.setattr(
        sales_facts, "sales_facts", lambda *_: published_df.filter("line_no = 1")
    )
    with pytest.raises(sales_facts.UnbalancedFacts):
        sales_facts.publish_sales_facts(warehouse)
    assert (
        sales_facts.StoredTable(spark, f"{warehouse.folder}/facts/sales").version() == 1
    )
