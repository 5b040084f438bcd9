"""Tests for source mixing: per-source targets, the golden-ratio schedule and its blocks."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from siftmill.llm import queries
from siftmill.llm.mixing import MixConfig, golden_stride, named_weights, plan_mix
from tests.llm.building import documents, generate_text


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle([5, 2, 1])))
    targets = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name, share in shares.items() if share > 2 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(usage: list, source_by_id: dict) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[source_by_id[row.doc_id]] += row.size
        sampled_words[source_by_id[row.doc_id]] += row.taken
    targets = compute_expected_targets(sizes)
    for row in usage:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        assert abs(sampled_words[source] - row.target) <= 0.5


def test_sample_mix_meets_targets_without_python_udfs(spark, corpus_folder, corpus):
    usage = queries.source_mix(spark, corpus_folder)
    rows = usage.collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(row["text"].encode().split()) for doc_id, row in corpus.items()
    }
    assert_meets_targets(
        rows, {doc_id: row["source"] for doc_id, row in corpus.items()}
    )
    plan = usage._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_edge_case_rows_are_mixed_deterministically(cluster_like):
    rows = [
        (n, generate_text(n, 1 + n % 40), None, ["b", "", "é", "B", None][n % 5])
        for n in range(60)
    ]
    rows += [(60, None, None, "b"), (61, "", None, "void"), (62, "a b\x0bc", None, "B")]
    rows += [
        (63, generate_text("long", 30_000), None, "z"),
        (None, "no id", None, "b"),
        rows[7],
        rows[7],
    ]
    docs = documents(cluster_like, rows)
    usage = plan_mix(docs, queries.MIX_CONFIG).usage().collect()
    assert len(usage) == len(rows)
    assert [row.size for row in usage if row.doc_id == 62] == [2]
    assert_meets_targets(usage, {row[0]: row[3] for row in rows})
    repartitioned_mix = plan_mix(docs.repartition(5), queries.MIX_CONFIG)
    assert Counter(repartitioned_mix.usage().collect()) == Counter(usage)

    mixed_rows = repartitioned_mix.documents().collect()
    assert set(mixed_rows) <= set(docs.collect())
    expected_counts = Counter()
    for row in usage:
        expected_counts[row.doc_id] += (
            (2 * row.taken + row.size) // (2 * row.size) if row.size else 0
        )
    assert Counter(row.doc_id for row in mixed_rows) == expected_counts


def test_every_schedule_prefix_matches_target_shares_in_fixed_size_blocks(cluster_like):
    weights = {"web": 6, "books": 3, "code": 1}
    source_by_id = dict(enumerate([*weights, "unwanted"] * 150))
    rows = [
        (n, generate_text(n, 20 + n % 50), None, source)
        for n, source in source_by_id.items()
    ]
    mix = plan_mix(
        documents(cluster_like, rows), MixConfig(named_weights(weights), 0.4, 1, 16)
    )
    chunks = sorted(
        mix.pieces.collect(), key=lambda chunk: (chunk.slot, chunk.position)
    )
    blocks = defaultdict(list)
    for chunk in chunks:
        assert chunk.position == sum(previous.words for previous in blocks[chunk.slot])
        blocks[chunk.slot].append(chunk)
    assert list(blocks) == list(range(len(blocks))) and len(blocks) > 600
    assert sum(
        sum(chunk.words for chunk in block) != 16 for block in blocks.values()
    ) <= len(weights)

    block_counts = Counter()
    for slot, block in blocks.items():
        (source,) = {source_by_id[chunk.doc_id] for chunk in block}
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - (slot + 1) * weights[name] / 10) < 4
            for name in weights
        )
    expected_ids = [
        c.doc_id for c in chunks if c.first_word == 0 and 2 * c.used >= c.size
    ]
    assert [row.doc_id for row in mix.documents().collect()] == expected_ids


def test_golden_stride_visits_every_slot():
    for num_slots in [*range(1, 60), 1000, 30_030]:
        stride = golden_stride(num_slots)
        assert (
            len({slot * stride % num_slots for slot in range(num_slots)}) == num_slots
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "wordless"])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(documents(spark, rows), queries.MIX_CONFIG)
    assert sorted(mix.usage().collect()) == [
        (doc_id, 0, 0, 0.0, 0) for doc_id, _ in rows
    ]
    assert mix.documents().collect() == []
