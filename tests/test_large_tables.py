"""Tests for code paths specific to large tables, using small synthetic datasets."""

import re
from hashlib import sha256

import pytest

from siftmill.governance.clearance import publish_views_for_clearance
from siftmill.operators import joins
from siftmill.operators.bitmaps import RowBitmap
from siftmill.operators.frames import create_local_df
from siftmill.plans import erasure, exports, key_history
from siftmill.plans.cleaning import TableCleaner
from siftmill.plans.warehouse import Run, Warehouse
from siftmill.profiling import shifts
from siftmill.quality import monitoring
from siftmill.quality.chain import RuleChain
from siftmill.session import stage
from siftmill.shop import AS_OF, EVENTS, ORDER_LINES, ORDERS, PRODUCTS, TABLES
from siftmill.snapshot import Snapshot
from siftmill.sources import tables
from siftmill.sources.dictionary import DataDictionary
from siftmill.sources.extracts import to_raw_table
from tests.building import build_raw_table
from tests.comparing import assert_same_rows


def test_exports_checkpoint_order_lines_only_for_skewed_join_keys(
    cluster_like, monkeypatch
):
    def build_typed_df(spec, *overrides):
        return RuleChain(spec, AS_OF).typed(
            build_raw_table(cluster_like, spec, *overrides)
        )

    calls, checkpoint = [], joins.checkpoint
    monkeypatch.setattr(
        joins, "checkpoint", lambda df: calls.append(df) or checkpoint(df)
    )
    (export,) = (
        export for export in exports.BUSINESS_RESULTS if export.name.startswith("q9")
    )
    for num_orders, expected_calls in ((40, 0), (1, 1)):
        lines_df = build_typed_df(
            ORDER_LINES,
            *({"pedido_id": f"PED-{n % num_orders + 1}"} for n in range(40)),
        )
        result_df = export.query(
            build_typed_df(PRODUCTS, {}), build_typed_df(ORDERS, {}), lines_df
        )
        assert_same_rows(result_df.collect(), [("Hogar", 0.1)])
        assert len(calls) == expected_calls


def test_rules_appear_once_in_rejected_rows_plan(spark, capsys):
    raw_df = build_raw_table(spark, ORDERS, {}, {"pedido_id": "x"}).localCheckpoint()
    rejected_df = RuleChain(ORDERS, AS_OF).screen_each(raw_df).rejected
    rejected_df.explain()
    assert len(re.findall(r"\[A-Z]\{3,4}", capsys.readouterr().out)) == 1
    assert [(row.fila, row.regla) for row in rejected_df.collect()] == [(2, "R7")]


def test_valid_keys_are_checked_by_hash_only(spark, tmp_path, monkeypatch):
    key_types, key_health = [], tables.key_health

    def spy_key_health(df, key):
        key_types.append(dict(df.dtypes)[key])
        return key_health(df, key)

    monkeypatch.setattr(tables, "key_health", spy_key_health)
    table = tables.StoredTable(spark, str(tmp_path))
    df = build_raw_table(spark, ORDERS, {}, {})
    assert tables.load_typed_table(table, df, ORDERS.key) == tables.KeyCheck(2, 0, 0)
    assert key_types == ["bigint"]


def test_large_table_valid_rows_are_not_sorted_or_shuffled(spark, monkeypatch, capsys):
    bad_keys = {"pedido_id": "PED-1"}, {"pedido_id": "PED-2"}, {"pedido_id": None}
    raw_df = build_raw_table(spark, ORDERS, {}, {"canal": "x"}, *bad_keys)
    chain = RuleChain(ORDERS, AS_OF)
    expected = chain.survivors(raw_df).collect()
    monkeypatch.setattr("siftmill.quality.chain._SORTED_WHOLE_BYTES", 0)
    valid_df = chain.survivors(raw_df)
    valid_df.explain()
    assert not re.search("Sort|hashpartitioning", capsys.readouterr().out)
    assert valid_df.collect() == expected and [row.fila for row in expected] == [1]


def test_distribution_shift_partitions_scale_with_value_count(
    spark, monkeypatch, capsys
):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    counts_df = spark.range(10 * num_partitions).selectExpr(
        "'t' AS tabla",
        "make_date(2024, int(id % 2 + 1), 1) AS lote_month",
        "'c' AS columna",
        "double(id) AS number",
        "string(NULL) AS word",
        "1L AS count",
    )
    monkeypatch.setattr(shifts, "_VALUES_PER_TASK", 20)
    shifts_df = shifts.compute_distribution_shifts(counts_df)
    shifts_df.explain()
    assert re.search(
        rf"Exchange .*_slice.*, {num_partitions}\)", capsys.readouterr().out
    )
    assert_same_rows(
        shifts_df.select("distance").collect(), [(None,), (1 / (5 * num_partitions),)]
    )


def test_large_table_clearance_views_avoid_window_functions(
    cluster_like, monkeypatch, capsys
):
    monkeypatch.setattr("siftmill.quality.chain._SORTED_WHOLE_BYTES", 0)
    raw_df = build_raw_table(
        cluster_like, ORDERS, {}, {}, {"pedido_id": "PED-1", "canal": "mobile"}
    )
    clean_tables = {ORDERS: RuleChain(ORDERS, AS_OF).survivors(raw_df)}
    view_df = publish_views_for_clearance(
        clean_tables, DataDictionary(), "restringido"
    )[ORDERS.name]
    view_df.explain()
    assert "Window" not in capsys.readouterr().out
    actual = view_df.select("pedido_id", "canal").collect()
    assert_same_rows(actual, [("PED-1", "web"), ("PED-2", "web")])


def test_key_history_join_sorts_by_hash_and_is_null_safe(cluster_like, capsys):
    keys_df = cluster_like.range(4).selectExpr("'EVT-' || nullif(id, 0) AS row_key")
    seen_df = key_history._join_on_hashed_key(
        keys_df, keys_df.filter("row_key > 'EVT-2' OR row_key IS NULL"), "semi"
    )
    seen_df.explain()
    assert "Sort [xxhash64(row_key" in capsys.readouterr().out
    assert_same_rows(seen_df.collect(), [(None,), ("EVT-3",)])


def test_validation_codegen_without_broadcast_fits_jit_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    raw_df = to_raw_table(
        stage(build_raw_table(session, EVENTS, {}, {"evento_id": "EVT-1"})), EVENTS
    )
    RuleChain(EVENTS, AS_OF, retention_days=365).screen(raw_df).passing.explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_large_erasure_list_is_joined_only_to_candidate_rows(
    cluster_like, tmp_path, monkeypatch
):
    input_counts = []

    def spy_lookup(df, *args, **kwargs):
        input_counts.append(df.count())
        return joins.lookup(df, *args, **kwargs)

    monkeypatch.setattr(erasure, "lookup", spy_lookup)
    warehouse = Warehouse(cluster_like, str(tmp_path))
    events_df = cluster_like.range(200).selectExpr(
        "id", "'CLI-' || nullif(id, 0) AS cliente_id"
    )
    warehouse.write_clean(EVENTS, events_df)
    erasure.erase_customers(warehouse, events_df.filter("id >= 195"))
    assert input_counts == [5]
    assert_same_rows(
        warehouse.read_clean(EVENTS).collect(), events_df.filter("id < 195").collect()
    )


def test_sample_rejects_prefilters_before_ranking(spark, monkeypatch):
    input_counts = []
    top_per_group = monitoring.top_per_group

    def spy_top_per_group(df, *args):
        input_counts.append(df.count())
        return top_per_group(df, *args)

    def build_expected_sample(rule, row_nums):
        by_hash = sorted(
            row_nums, key=lambda row_num: sha256(f"t:{row_num}".encode()).digest()
        )
        return [
            ("t", rule, rank, row_num, "c", len(row_nums))
            for rank, row_num in enumerate(by_hash[:20], 1)
        ]

    monkeypatch.setattr(monitoring, "top_per_group", spy_top_per_group)
    rejected_df = spark.range(5030).selectExpr(
        "'t' AS tabla",
        "IF(id < 5000, 'R1', 'R2') AS regla",
        "id AS fila",
        "'c' AS columna",
    )
    expected = build_expected_sample("R1", range(5000)) + build_expected_sample(
        "R2", range(5000, 5030)
    )
    assert_same_rows(monitoring.sample_rejects(rejected_df).collect(), expected)
    assert input_counts[0] < 300


@pytest.mark.parametrize("hot", ["NULL", "'EVT-0'", "'EVT-' || id"])
def test_deduplication_limits_keys_per_partition(spark, monkeypatch, hot):
    session, partition_sizes = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", "200")
    num_partitions = 2 * spark.sparkContext.defaultParallelism

    def spy_stage(df):
        counts_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in counts_df.collect())
        return stage(df)

    monkeypatch.setattr("siftmill.quality.chain._SORTED_WHOLE_BYTES", 0)
    monkeypatch.setattr("siftmill.operators.keys._KEYS_PER_TASK", 600)
    monkeypatch.setattr("siftmill.operators.keys.stage", spy_stage)
    key_expr = f"IF(id % 3 = 0, {hot}, 'EVT-' || id DIV 2) AS evento_id"
    keys_df = session.range(600 * num_partitions).selectExpr("id AS fila", key_expr)
    raw_df = keys_df.crossJoin(
        build_raw_table(session, EVENTS, {}).drop("fila", "evento_id")
    )
    valid_df = RuleChain(EVENTS, AS_OF).survivors(raw_df).select("evento_id", "fila")
    first_by_key = {
        key: row_num for row_num, key in sorted(keys_df.collect(), reverse=True) if key
    }
    assert_same_rows(valid_df.collect(), list(first_by_key.items()))
    assert len(partition_sizes) == num_partitions and max(partition_sizes) < 600


@pytest.mark.parametrize("most_blocks", [0, 1])
def test_flags_duplicates_by_bitmap_with_key_fallback(
    cluster_like, monkeypatch, capsys, most_blocks
):
    order_ids = "PED-1", None, "PED-2", "PED-1", None, "PED-3", "PED-1", "PED-3", "x"
    raw_df = build_raw_table(
        cluster_like, ORDERS, *({"pedido_id": key} for key in order_ids)
    )
    chain = RuleChain(ORDERS, AS_OF)
    seen_df = raw_df.filter("fila = 6")
    expected = chain.screen(raw_df, seen_df).rows.collect()
    monkeypatch.setattr("siftmill.quality.chain._SORTED_WHOLE_BYTES", 0)
    monkeypatch.setattr("siftmill.operators.bitmaps._MOST_BLOCKS", most_blocks)
    validated_df = chain.screen(raw_df, seen_df).rows
    validated_df.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == (most_blocks == 0)
    assert_same_rows(validated_df.collect(), expected)


def test_bitmap_marks_selected_rows_and_rejects_invalid_row_numbers(spark):
    def build_df(*row_nums):
        return create_local_df(
            spark, [[row_num] for row_num in row_nums], "fila bigint"
        )

    selected = [-(2**63), *range(-2100, 2100, 7), 2**63 - 1]
    df = build_df(-(2**63), *range(-2100, 2100), None, 2**63 - 2, 2**63 - 1)
    actual = RowBitmap.of(build_df(*selected), df).mark(df, "chosen").collect()
    assert_same_rows(actual, [(row.fila, row.fila in selected) for row in df.collect()])
    assert RowBitmap.of(build_df(1), build_df(1, 1, 2)) is None
    assert RowBitmap.of(build_df(1, None), build_df(1, 1, None)) is None


@pytest.mark.parametrize(("last_fila", "judged_again"), [(6, False), (2, True)])
def test_large_table_is_validated_once_if_row_numbers_are_unique(
    spark, tmp_path, monkeypatch, capsys, last_fila, judged_again
):
    write_clean = Warehouse.write_clean

    def spy_write_clean(warehouse, spec, valid_df):
        valid_df.explain()
        return write_clean(warehouse, spec, valid_df)

    invalid_rows = {"canal": "x"}, {"pedido_id": "PED-1"}, {"total_neto": "5d"}
    amounts = {"total_bruto": "1e99", "total_neto": " +.125e1 "}
    raw_df = stage(
        build_raw_table(spark, ORDERS, {}, *invalid_rows, amounts, {"fila": last_fila})
    )
    chain = RuleChain(ORDERS, AS_OF)
    warehouse = Warehouse(spark, str(tmp_path))
    run = Run.at(AS_OF)
    baseline = chain.screen(raw_df)
    monkeypatch.setattr("siftmill.quality.chain._SORTED_WHOLE_BYTES", 0)
    monkeypatch.setattr(Warehouse, "write_clean", spy_write_clean)
    TableCleaner(chain, raw_df, chain.screen(raw_df), warehouse, run).complete()
    assert ("[A-Z]{3,4}" in capsys.readouterr().out) == judged_again
    assert_same_rows(warehouse.read_clean(ORDERS).collect(), baseline.passing.collect())
    assert_same_rows(
        warehouse.typed(ORDERS).read().collect(),
        chain.typed(baseline.passing).collect(),
    )
    quarantined_df = warehouse.read_quarantine(ORDERS, run).select("fila", "regla")
    assert_same_rows(quarantined_df.collect(), [(2, "R6"), (3, "R1"), (4, "R4")])


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.name)
def test_large_and_small_table_validation_results_match(spark, odd, monkeypatch, spec):
    snapshot = Snapshot(spark, odd.folder)
    raw_df = snapshot.raw(spec)
    chain = snapshot.chain(spec)
    seen_df = raw_df.filter("fila % 11 = 0")
    expected = (
        chain.screen(raw_df, seen_df).verdicts("*", "regla", "motivo_error").collect()
    )
    monkeypatch.setattr("siftmill.quality.chain._SORTED_WHOLE_BYTES", 0)
    result_df = chain.screen(raw_df, seen_df).verdicts("*", "regla", "motivo_error")
    assert_same_rows(result_df.collect(), expected)


def test_large_table_rules_compile_to_separate_methods(spark, monkeypatch, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr("siftmill.quality.chain._SORTED_WHOLE_BYTES", 0)
    raw_df = stage(build_raw_table(session, ORDERS, {}, {"pedido_id": "PED-1"}))
    RuleChain(ORDERS, AS_OF, retention_days=365).screen(raw_df).rows.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 3000
