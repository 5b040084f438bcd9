"""Tests for shard assignment using a weighted hash tree."""

import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from siftmill.llm import queries
from siftmill.llm.sharding import (
    Shard,
    assign_slots,
    build_uniform_tree,
    locate,
    write_shards,
)
from tests.llm.building import documents, generate_text

NUM_KEYS = 40_000


def collect_shard_assignments(spark, *trees) -> list:
    return (
        spark.range(NUM_KEYS)
        .select(*(locate(col("id"), tree) for tree in trees))
        .collect()
    )


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


def test_keys_are_distributed_by_weight_in_unbalanced_tree(spark):
    tree = [Shard(0, 0, 0, 1), Shard(0, 0, 1, 3), Shard(0, 1, 2, 2), Shard(1, 0, 3, 4)]
    counts = Counter(
        tuple(location) for (location,) in collect_shard_assignments(spark, tree)
    )
    for leaf in tree:
        fraction = counts[leaf.region, leaf.rack, leaf.shard] / NUM_KEYS
        assert fraction == pytest.approx(leaf.weight / 10, abs=0.01)


def test_rebalancing_moves_rows_only_to_subtrees_with_increased_weight(spark):
    tree = build_uniform_tree(27, shards_per_rack=3, racks_per_region=3)
    reweighted_tree = [replace(tree[0], weight=3), *tree[1:]]
    moves = [
        (old, new)
        for old, new in collect_shard_assignments(spark, tree, reweighted_tree)
        if old != new
    ]
    assert 0 < len(moves) < NUM_KEYS / 5
    for old, new in moves:
        depth = next(level for level in range(3) if old[level] != new[level]) + 1
        assert new[:depth] == (0,) * depth


def test_sample_placement_uses_consistent_hashing_by_key(spark, corpus_folder, corpus):
    rows = queries.shard_placement(spark, corpus_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert sum(row.grown_shard == 8 for row in rows) == pytest.approx(
        len(rows) / 9, rel=0.3
    )
    for row in rows:
        text = corpus[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 1,
            zlib.crc32(text),
            "key",
        )


def test_edge_case_rows_are_assigned_slots_and_written_in_slot_order(
    cluster_like, tmp_path
):
    rows = [(1, None), (2, ""), (3, generate_text(1, 50_000)), *[(4, "again")] * 5]
    rows += [(None if n % 3 else n, f"text {n}") for n in range(5, 200)]
    docs_df = documents(cluster_like, rows)
    assignments = assign_slots(docs_df, build_uniform_tree(4)).collect()
    assert Counter(row.row for row in assignments) == Counter(docs_df.collect())
    assert_contiguous_slots(assignments)
    assert len({row.shard for row in assignments if row.row.doc_id is None}) == 1

    write_shards(docs_df, build_uniform_tree(4), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("region=*/rack=*/shard=*/*.parquet"))
    written_rows = [
        row for path in files for row in pq.ParquetFile(path).read()["row"].to_pylist()
    ]
    assert written_rows == [
        row.row.asDict() for row in sorted(assignments, key=lambda row: row[:4])
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_slots(documents(spark, []), build_uniform_tree(8)).collect() == []


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 1), Shard(1, 0, 1)]]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        locate(col("id"), tree)
