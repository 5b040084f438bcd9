"""Tests for Order MinHash, banded alignment and the resulting near-duplicate clusters."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftmill.llm import alignment, queries
from siftmill.llm.linking import LshConfig
from siftmill.llm.near_duplicates import (
    drop_duplicates,
    find_duplicate_clusters,
    order_minhash_buckets,
)
from siftmill.llm.texts import Words
from tests.llm.building import (
    documents,
    replace_words,
    generate_text,
    shingles,
    find_connected_components,
    words,
)


def lcs_length(left, right) -> int:
    """Return the longest common subsequence length, using unbanded dynamic programming."""
    symbol_ids = {symbol: i for i, symbol in enumerate({*left, *right})}
    right_ids = np.array([symbol_ids[s] for s in right])
    dp_row = np.zeros(len(right) + 1, int)
    for symbol in left:
        diagonal = dp_row[:-1] + (right_ids == symbol_ids[symbol])
        dp_row[1:] = np.maximum.accumulate(np.maximum(dp_row[1:], diagonal))
    return dp_row[-1]


def cluster_by_brute_force(texts: dict[int, str]) -> dict[int, int]:
    sequences = {doc_id: shingles(text) for doc_id, text in texts.items()}
    counts = {doc_id: Counter(sequence) for doc_id, sequence in sequences.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingle_counts in counts.items():
        for shingle in shingle_counts:
            inverted_index[shingle].append(doc_id)

    def is_similar(left_id: int, right_id: int) -> bool:
        total_length = len(sequences[left_id]) + len(sequences[right_id])
        if 9 * (counts[left_id] & counts[right_id]).total() < 4 * total_length:
            return False
        return (
            9 * lcs_length(sequences[left_id], sequences[right_id]) >= 4 * total_length
        )

    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return find_connected_components(
        texts, (pair for pair in pairs if is_similar(*pair))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    *[st.lists(st.integers(0, 3), max_size=40)] * 2,
    st.integers(0, 40),
    st.integers(1, 9),
)
def test_banded_alignment_is_exact_when_lcs_meets_min_length(
    left, right, min_length, block_rows
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_BLOCK_ROWS", block_rows)
        actual = alignment.aligned_length(np.array(left), np.array(right), min_length)
    exact = lcs_length(left, right)
    assert actual == exact if exact >= min_length else actual <= exact


def band_match_rate(left: str, right: str) -> float:
    config = LshConfig(threshold=0.35)
    tokens = Words([left, right])
    buckets = order_minhash_buckets(
        *tokens.shingles(tokens.bounds[:-1], tokens.bounds[1:], 5), config
    )
    assert config.bands > 500
    return np.mean(buckets[0] == buckets[1])


def test_band_collision_rate_tracks_similarity():
    text = generate_text(1, 454)
    assert band_match_rate(text, text.upper().replace(" ", "\n ")) == 1
    assert band_match_rate(
        text, replace_words(text, *range(20, 420, 40))
    ) == pytest.approx(0.8**4, abs=0.07)


def test_order_minhash_is_sensitive_to_order_and_repetition():
    passages = [generate_text(seed, 200) for seed in range(8)]
    assert band_match_rate(" ".join(passages), " ".join(reversed(passages))) < 0.02
    assert band_match_rate(passages[0], " ".join([passages[0]] * 4)) < 0.02


def test_sample_clusters_match_brute_force(spark, corpus_folder, corpus):
    actual = queries.near_duplicate_classes(spark, corpus_folder).collect()
    expected = cluster_by_brute_force(
        {doc_id: row["text"] for doc_id, row in corpus.items()}
    )
    assert {row.doc_id: row.class_id for row in actual} == expected
    cluster_sizes = Counter(expected.values())
    assert len(actual) == len(corpus) > len(cluster_sizes)
    assert all(row.class_size == cluster_sizes[row.class_id] for row in actual)
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in actual)


def test_transitive_chains_large_clusters_and_boilerplate_match_brute_force(
    cluster_like,
):
    rng = random.Random(1)
    base = generate_text("base", 200)
    boilerplate = generate_text("passage", 90)
    chain_words = words("chain", 600)
    texts = [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 12)]
    texts += [
        replace_words(base, *rng.sample(range(200), n % 8), tag=n) for n in range(80)
    ]
    texts += [f"{generate_text(n, 8 + n % 30)} {boilerplate}" for n in range(120)]
    rng.shuffle(texts)
    actual = find_duplicate_clusters(
        documents(cluster_like, enumerate(texts))
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == cluster_by_brute_force(
        dict(enumerate(texts))
    )


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "two words"),
    (5, "Two  WORDS"),
    (6, "two others"),
    (7, LONG_TEXT),
    (8, replace_words(LONG_TEXT, 59_990)),
    (9, f"{LONG_TEXT[: len(LONG_TEXT) // 2]} {generate_text('other end', 30_000)}"),
    *[(10, "the same row again")] * 3,
    (11, "one id"),
    (11, "with two texts"),
    (None, "two words"),
    (None, "nobody's text"),
    (12, "again " * 5000),
    (13, "again " * 5200),
    (14, "again " * 500),
]


def test_edge_case_rows_get_documented_clusters(spark):
    actual = find_duplicate_clusters(documents(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [
            *[(1, 1, 3, False), (2, 1, 3, True), (3, 1, 3, True)],
            *[(4, 4, 3, False), (5, 4, 3, True), (None, 4, 3, True), (6, 6, 1, False)],
            *[(7, 7, 2, False), (8, 7, 2, True), (9, 9, 1, False)],
            *[(10, 10, 3, False), (10, 10, 3, True), (10, 10, 3, True)],
            *[(11, 11, 1, False), (11, 11, 1, False), (None, None, 1, False)],
            *[(12, 12, 2, False), (13, 12, 2, True), (14, 14, 1, False)],
        ]
    )


def test_drop_duplicates_keeps_one_row_per_cluster_without_broadcast(
    cluster_like, monkeypatch
):
    monkeypatch.setattr("siftmill.llm.tables.BROADCAST_ROWS", 0)
    docs = documents(cluster_like, EDGE_CASE_ROWS)
    deduplicated = drop_duplicates(docs)
    rows = deduplicated.collect()
    assert deduplicated.columns == docs.columns and set(rows) <= set(docs.collect())
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 4, 6, 7, 9, 10, 11, 11, 12, 14, None]
    )


def test_empty_input_has_no_clusters(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []


def test_band_count_is_minimal_for_target_recall():
    config = LshConfig(threshold=0.8, rows=4, recall=0.999)
    assert (1 - 0.8**4) ** config.bands <= 0.001 < (1 - 0.8**4) ** (config.bands - 1)
    assert LshConfig(threshold=1).bands == 1
    with pytest.raises(ValueError, match="threshold"):
        LshConfig(threshold=0)
