"""Test the physical plan properties that determine whether jobs scale to very large tables."""

import re

import pytest

from siftmill.analytics import business, engagement, queries, sales
from siftmill.operators.joins import GroupAggregates, lookup, split_by_bloom_filter
from siftmill.operators.keys import deduplicate_by_key
from siftmill.profiling.queries import check_zero_stock
from siftmill.shop import EVENTS, ORDER_LINES, ORDERS, PRODUCTS
from siftmill.snapshot import Snapshot
from tests.comparing import assert_same_rows


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so neither mitigates skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def hot_third(unaided):
    df = unaided.range(0, 90_000, numPartitions=16)
    return df.selectExpr("id AS fila", "IF(id % 3 = 0, 'hot', string(id)) AS key")


def largest_task_share(df) -> float:
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


def test_group_aggregates_spread_hot_key_across_partitions(hot_third):
    aggregates = GroupAggregates.of(
        hot_third, ["key"], {"size": "count(*)"}, salt_by="fila"
    )
    assert largest_task_share(aggregates.attach(hot_third)) < 0.06


def test_lookup_avoids_partition_skew_of_plain_join(hot_third):
    dim_df = hot_third.select("key").distinct()
    assert largest_task_share(hot_third.join(dim_df, "key")) > 1 / 3
    assert largest_task_share(lookup(hot_third, dim_df, ["key"])) < 0.06


def test_hot_key_salting_scales_with_shuffle_partitions(unaided):
    session = unaided.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    df = session.range(0, 600_000, numPartitions=2).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS k"
    )
    enriched_df = GroupAggregates.of(
        df, ["k"], {"size": "count(*)"}, salt_by="id"
    ).attach(df)
    for joined_df in (
        enriched_df,
        lookup(df, session.range(600_000).toDF("k"), ["k"], stored=True),
    ):
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .toPandas()
            .task.value_counts()
        )
        assert partition_sizes.sum() == 600_000 and partition_sizes.max() < 3 * 600


def test_unique_keys_bypass_shuffle_with_broadcast_disabled(unaided, sample):
    validated_df = Snapshot(unaided, sample.folder).screened(ORDERS).rows
    assert (
        len(validated_df.collect()) == sample.rows("SELECT count(*) FROM pedidos")[0][0]
    )
    shuffle_records = 0
    nodes = [validated_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            shuffle_records += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    duplicates_sql = """SELECT fila FROM raw_rows WHERE tabla = 'pedidos'
        QUALIFY count(*) OVER (PARTITION BY row_key) > 1"""
    assert (
        0
        < shuffle_records
        <= 2 * len(sample.rows(duplicates_sql, "raw_rows"))
        < validated_df.count() / 5
    )


@pytest.mark.parametrize("words", [1, 64, 1 << 20])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words):
    df = spark.range(2000).selectExpr("nullif(id, 0) AS key")
    members_df = df.where("key % 10 = 0 OR key IS NULL")
    candidates, non_members = (
        split_df.collect()
        for split_df in split_by_bloom_filter(df, members_df, ["key"], words)
    )
    assert set(members_df.collect()) <= set(candidates)
    assert_same_rows(candidates + non_members, df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cluster_like, how):
    facts_df = cluster_like.range(900).selectExpr(
        "id", "array(NULL, -1, -2, id)[int(id % 4)] AS key"
    )
    dim_df = cluster_like.range(-1, 500).selectExpr(
        "id AS key", "explode(array(1, 2)) AS copy"
    )
    salted_df = lookup(facts_df, dim_df, ["key"], how)
    assert_same_rows(salted_df.collect(), facts_df.join(dim_df, "key", how).collect())


def test_partial_deduplication_runs_before_shuffle(hot_third, final_plan):
    pre_shuffle_plan = final_plan(deduplicate_by_key(hot_third, "key")).rpartition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_cleaning_scans_once_and_shuffles_only_required_columns(
    cluster_like, sample, capsys
):
    queries.avg_ticket(cluster_like, sample.folder).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Scan parquet") == 1 and "descuento_pct" not in plan
    shuffle_column_counts = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    assert len(shuffle_column_counts) == 2 and int(shuffle_column_counts[0]) <= 4


def test_join_on_key_reuses_partitioning_from_cleaning(
    cluster_like, sample, final_plan
):
    plan = final_plan(queries.reconcile_order_totals(cluster_like, sample.folder))
    assert plan.count("Exchange hashpartitioning") == 3


def test_table_with_few_duplicate_keys_is_validated_without_shuffle(
    spark, sample, final_plan
):
    rejected_df = Snapshot(spark, sample.folder).screened(ORDERS).rejected
    assert "ShuffleQueryStage" not in final_plan(rejected_df)


def test_profiling_check_prunes_unused_columns(spark, sample, final_plan):
    plan = final_plan(check_zero_stock(spark, sample.folder))
    assert "ReadSchema: struct<stock_disponible:string>" in plan


@pytest.mark.parametrize(
    ("analysis", "specs"),
    [
        (business.avg_discount_by_category, [PRODUCTS, ORDERS, ORDER_LINES]),
        (sales.category_margin, [PRODUCTS, ORDERS, ORDER_LINES]),
        (sales.products_bought_together, [ORDER_LINES]),
        (engagement.attribute_orders, [ORDERS, EVENTS]),
        (engagement.session_funnel, [EVENTS]),
    ],
)
def test_analytics_use_jvm_equi_joins_and_broadcast_only_local_relations(
    cluster_like, odd, final_plan, analysis, specs
):
    plan = final_plan(
        analysis(*Snapshot(cluster_like, odd.folder).clean_tables(*specs))
    )
    assert "Join" in plan and not re.search(
        "NestedLoop|Cartesian|Python|SinglePartition", plan
    )
    assert not re.search(
        r"BroadcastExchange.*\n(?!.*LocalTableScan)", re.sub("Reused.*", "", plan)
    )
