"""Tests comparing exact and approximate vector search with brute-force results."""

import math
import random

import numpy as np
import pytest

from siftmill.llm import neighbour_graph, queries
from siftmill.llm.exact_search import quantize, find_top_matches
from siftmill.llm.graph_search import find_nearest_neighbours
from siftmill.llm.neighbour_graph import build_graph
from siftmill.operators.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.building import create_embeddings_df, run_reference_sql

INVALID_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf]),
    (None, [1.0]),
]


def top_k_by_brute_force(query_rows, rows, k, metric, sign) -> list[tuple]:
    """Return the top ``k`` rows per query: lowest scores if ``sign`` is 1, highest if -1."""
    matches = []
    for query_id, query in query_rows:
        scored = [
            (sign * metric(query, row), vec_id)
            for vec_id, row in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        matches += [
            (query_id, rank, vec_id, sign * score) for rank, (score, vec_id) in top_k
        ]
    return matches


def recall(actual, expected) -> float:
    pairs = {(row[0], row[2]) for row in actual}
    return sum((row[0], row[2]) in pairs for row in expected) / len(expected)


def test_sample_inner_products_match_reference_sql(spark, corpus_folder):
    result_df = queries.top_inner_products(spark, corpus_folder)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        result_df.collect(), run_reference_sql(corpus_folder, "top_inner_products")
    )


def test_sparse_rows_with_many_ties_are_ranked_exactly_across_blocks(cluster_like):
    rng = random.Random(2)
    rows = [
        (
            vec_id,
            {
                term: rng.choice([-2, -1, 1, 2])
                for term in rng.sample(range(60), vec_id % 6)
            },
        )
        for vec_id in range(400)
    ]
    array_rows = [(vec_id, list(row), list(row.values())) for vec_id, row in rows]
    vectors_df = create_local_df(
        cluster_like, array_rows, "vec_id bigint, terms array<int>, weights array<int>"
    )

    def inner_product(query: dict, row: dict) -> int:
        return sum(weight * row.get(term, 0) for term, weight in query.items())

    result_df = find_top_matches(
        vectors_df.filter("vec_id < 100"), vectors_df, k=7, block_weights=150
    )
    assert_same_rows(
        result_df.collect(),
        top_k_by_brute_force(rows[:100], rows, 7, inner_product, sign=-1),
    )


def test_exact_search_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1.0, -0.001]), (2, [0.0, 0.0]), (3, []), (4, [0.5]), (4, [0.5])]
    valid_rows += [(5, [1e15, 1e9]), (6, [1e15, 0.0])]
    quantized_df = quantize(create_embeddings_df(spark, valid_rows + INVALID_ROWS))

    def inner_product(query: list, row: list) -> int:
        quantized = (
            [math.floor(256 * float(np.float32(x))) for x in vector]
            for vector in (query, row)
        )
        return min(sum(a * b for a, b in zip(*quantized, strict=False)), 2**63 - 1)

    assert_same_rows(
        find_top_matches(quantized_df, quantized_df, k=9).collect(),
        top_k_by_brute_force(valid_rows, valid_rows, 9, inner_product, -1),
    )


def test_sample_neighbours_meet_recall_threshold(spark, corpus_folder):
    result_df = queries.nearest_embeddings(spark, corpus_folder)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall(
            result_df.collect(), run_reference_sql(corpus_folder, "exact_neighbours")
        )
        >= 0.9
    )


def test_low_degree_graph_handles_new_and_indexed_queries_with_many_duplicates(spark):
    rng = np.random.default_rng(4)
    scattered = rng.normal(size=(3000, 12))
    near_duplicates = scattered[0] + 1e-4 * rng.normal(size=(500, 12))
    points = np.vstack(
        [scattered, near_duplicates, np.tile(scattered[1], (1500, 1))]
    ).astype(np.float32)
    rows = list(enumerate(rng.permutation(points).tolist()))
    new_points = rng.normal(size=(30, 12)).astype(np.float32)
    query_rows = rows[:60] + list(enumerate(new_points.tolist(), start=10_000))

    graph = build_graph(create_embeddings_df(spark, rows), degree=8)
    assert graph.vectors.count() == 3500
    assert graph.circles.selectExpr("max(size(members))").first()[0] <= 17
    actual = find_nearest_neighbours(
        graph, create_embeddings_df(spark, query_rows), k=10, beam=32
    ).collect()
    assert len(actual) == 10 * len(query_rows)
    assert (
        recall(actual, top_k_by_brute_force(query_rows, rows, 10, math.dist, sign=1))
        >= 0.9
    )
    vectors = dict(rows + query_rows)
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )


def test_nn_descent_iterates_until_convergence(spark, monkeypatch):
    update_rates = []
    original_circles = neighbour_graph._circles

    def circles_spy(neighbours_df, degree, seed):
        update_rates.append(
            np.concatenate([row.fresh for row in neighbours_df.collect()]).mean()
        )
        return original_circles(neighbours_df, degree, seed)

    monkeypatch.setattr(neighbour_graph, "_circles", circles_spy)
    points = np.random.default_rng(6).normal(size=(4000, 6))
    build_graph(create_embeddings_df(spark, enumerate(points.tolist())), degree=4)
    assert len(update_rates) > 5
    assert update_rates[-1] <= 0.1 < min(update_rates[:-1])


def test_large_table_initializes_from_cells_and_converges_quickly(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(neighbour_graph, "_CELL_SIZE", 200)
    points = np.random.default_rng(6).normal(size=(4000, 6))
    with caplog.at_level("INFO", "siftmill.llm.neighbour_graph"):
        graph = build_graph(
            create_embeddings_df(spark, enumerate(points.tolist())), degree=4
        )
    assert caplog.text.count("new neighbours") == 2
    assert graph.circles.filter("size(members) > 4").count() == 4000


def test_beam_width_increases_when_too_narrow(spark, caplog):
    points = np.random.default_rng(7).normal(size=(1500, 48)).astype(np.float32)
    rows = list(enumerate(points.tolist()))
    graph = build_graph(create_embeddings_df(spark, rows), degree=12)
    query_rows = rows[:60]
    with caplog.at_level("INFO", "siftmill.llm.graph_search"):
        actual = find_nearest_neighbours(
            graph, create_embeddings_df(spark, query_rows), k=10, beam=11
        ).collect()
    assert (
        recall(actual, top_k_by_brute_force(query_rows, rows, 10, math.dist, sign=1))
        >= 0.95
    )
    assert "every vector" not in caplog.text


def test_finds_neighbours_unreachable_through_graph(spark):
    rows = [
        (3 * n + offset, [100.0 * n + offset, 1.0])
        for n in range(12)
        for offset in range(3)
    ]
    vectors_df = create_embeddings_df(spark, rows)
    result_df = find_nearest_neighbours(
        build_graph(vectors_df, degree=2), vectors_df, k=8
    )
    assert_same_rows(
        result_df.collect(), top_k_by_brute_force(rows, rows, 8, math.dist, sign=1)
    )


def test_graph_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 1.0]),
        (4, [0.0, -1.0]),
    ]
    vectors_df = create_embeddings_df(
        spark, [*valid_rows, (5, [2.0]), (94, [0.0, -0.0]), (95, []), *INVALID_ROWS]
    )
    valid_rows.append((5, [2.0, 0.0]))
    result_df = find_nearest_neighbours(build_graph(vectors_df), vectors_df, k=10)
    assert_same_rows(
        result_df.collect(),
        top_k_by_brute_force(valid_rows, valid_rows, 10, math.dist, sign=1),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_embeddings_df(spark, rows)
    query_df = create_embeddings_df(spark, [(1, [1.0])])
    assert (
        find_top_matches(quantize(query_df), quantize(vectors_df), k=3).collect() == []
    )
    assert (
        find_top_matches(quantize(vectors_df), quantize(query_df), k=3).collect() == []
    )
    assert (
        find_nearest_neighbours(build_graph(vectors_df), query_df, k=3).collect() == []
    )
