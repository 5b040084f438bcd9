"""Test idempotency and order independence of incremental loads, merges, replays and cascades."""

from pathlib import Path

import pytest

from siftmill.plans.cleaning import TableCleaner
from siftmill.plans.incremental import IncrementalTable
from siftmill.plans.key_history import KeyHistory, get_active_segments
from siftmill.plans.order_updates import get_merge_outcomes, ingest_updates
from siftmill.plans.orphans import remove_orphans
from siftmill.plans.replay import COUNTRY_SPELLINGS, QuarantineReplay
from siftmill.plans.warehouse import Run, Warehouse
from siftmill.quality.chain import RuleChain
from siftmill.shop import AS_OF, FOREIGN_KEYS, ORDERS, TABLES
from siftmill.snapshot import Snapshot
from siftmill.sources.batches import BatchStore
from siftmill.sources.deliveries import read_order_files
from siftmill.sources.typed_tables import TypedTable
from tests.building import column, get_file_mtimes, build_raw_table
from tests.comparing import assert_same_rows


def test_incremental_load_deduplicates_against_earlier_loads_including_rejects(
    cluster_like, tmp_path
):
    raw_df = build_raw_table(
        cluster_like,
        ORDERS,
        {"pedido_id": "PED-5"},
        {"pedido_id": "PED-6"},
        {"pedido_id": None},
        {},
        {},
        {"canal": "fax"},
        {"pedido_id": None},
    )
    table = IncrementalTable(
        BatchStore(cluster_like, str(tmp_path)), RuleChain(ORDERS, AS_OF)
    )
    table.load(1, raw_df.filter("fila >= 5"))
    table.write(2, raw_df.filter("fila = 4"))
    assert column(table.read(), "fila") == [5]
    table.load(2, raw_df.filter("fila < 5"))
    mtimes_before = get_file_mtimes(Path(tmp_path))
    table.load(2, raw_df.filter("fila < 5"))

    assert get_file_mtimes(Path(tmp_path)) == mtimes_before
    assert_same_rows(table.read().select("fila", "load_no").collect(), [(5, 1), (4, 2)])
    assert column(table.quarantine(), "regla") == ["R1", "R1", "R1", "R6", "R2"]
    last_steps_df = table.ledger().filter("paso = 11")
    totals_df = last_steps_df.select("load_no", "total_recibidos", "pasan_a_calidad")
    assert_same_rows(totals_df.collect(), [(1, 3, 1), (2, 4, 1)])


def test_small_batch_prunes_key_history_scan(spark, tmp_path):
    def build_keys(*range_args):
        return spark.range(*range_args).selectExpr(
            "format_string('PED-%08d', id) AS key"
        )

    history = KeyHistory(BatchStore(spark, str(tmp_path)), "key")
    for load_no in range(9):
        assert history.admit(
            build_keys(load_no * 100_000, (load_no + 1) * 100_000)
        ).isEmpty()
        history.store.commit(load_no)
    assert get_active_segments(9) == [9, 8] and len(get_active_segments(100_000)) < 20

    batch_df = build_keys(250_000, 250_003).union(build_keys(900_000, 900_050))
    candidates_df = history.nearby(batch_df)
    candidates_df.collect()
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 150_000
    assert_same_rows(
        history.admit(batch_df).collect(), build_keys(250_000, 250_003).collect()
    )


def test_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    snapshot = Snapshot(spark, odd.folder)
    updates_df = read_order_files(spark, odd.folder)
    orders = TypedTable(spark, f"{tmp_path}/orders", ORDERS.key)
    chain = snapshot.chain(ORDERS)
    orders.replace(snapshot.clean(ORDERS))
    mtimes_before = get_file_mtimes(tmp_path / "orders")
    for batch_no, predicate in enumerate(["archivo_id >= 40", "archivo_id < 60"]):
        orders.merge(
            ingest_updates(
                updates_df.filter(predicate), chain, f"{tmp_path}/{batch_no}"
            )
        )
    odd.assert_matches(get_merge_outcomes(orders), "upsert_order_updates")
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "orders").items()
    orders.replace(snapshot.clean(ORDERS))
    odd.assert_matches(orders.read(), "clean_orders")
    for output_name in ("quarantine", "refused"):
        assert not spark.read.parquet(f"{tmp_path}/0/{output_name}").isEmpty()


def test_interrupted_or_repeated_replay_inserts_each_order_once(
    spark, odd, tmp_path, monkeypatch
):
    snapshot = Snapshot(spark, odd.folder)
    run = Run.at(AS_OF)
    warehouse = Warehouse(spark, str(tmp_path))
    TableCleaner.start(snapshot, ORDERS, warehouse, run).complete()
    replay = QuarantineReplay(
        warehouse, run, snapshot.chain(ORDERS), {"pais_envio": COUNTRY_SPELLINGS}
    )
    mtimes_before = get_file_mtimes(tmp_path)

    def failing_commit(*args):
        raise OSError("made-up storage failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchStore, "commit", failing_commit)
        replay.execute()
    replay.execute()
    replay.execute()

    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    odd.assert_matches(replay.releases.read(), "replay_quarantine")
    recovered_sql = (
        "SELECT * EXCLUDE (fila, repaired, later_copy) FROM replay_quarantine"
    )
    expected = odd.rows(f"FROM clean_orders UNION ALL {recovered_sql}")
    assert_same_rows(warehouse.typed(ORDERS).read().collect(), expected)
    assert replay.still_quarantined().count() == snapshot.raw(ORDERS).count() - len(
        expected
    )


def test_orphan_cascade_restores_referential_integrity_without_losing_rows(
    spark, odd, tmp_path
):
    snapshot = Snapshot(spark, odd.folder)
    clean_tables = {spec: snapshot.clean(spec) for spec in TABLES}
    remove_orphans(
        clean_tables, snapshot.raw_tables(*TABLES), FOREIGN_KEYS, str(tmp_path)
    )

    remaining = dict(clean_tables)
    for child in {fk.child for fk in FOREIGN_KEYS}:
        stored_df = spark.read.parquet(f"{tmp_path}/{child.name}")
        assert stored_df.count() == clean_tables[child].count()
        remaining[child] = stored_df.filter("fate = 'remaining'")
    for fk in FOREIGN_KEYS:
        fk_values = {row[0] for row in remaining[fk.child].select(fk.column).collect()}
        parent_keys = {
            row[0] for row in remaining[fk.parent].select(fk.parent.key).collect()
        }
        assert fk_values - parent_keys == ({None} if fk.optional else set())
