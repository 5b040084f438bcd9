"""Test distributed operators against brute-force Python references, using skewed inputs."""

import statistics
from collections import Counter, defaultdict
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from siftmill.operators.components import connected_components
from siftmill.operators.cooccurrence import Baskets
from siftmill.operators.cubes import cube_with_distinct
from siftmill.operators.distributions import quantile, summarize_columns
from siftmill.operators.frames import create_local_df
from siftmill.operators.joins import GroupAggregates
from siftmill.operators.ordering import SlicedWindow
from siftmill.operators.outliers import sigma_clip
from siftmill.quality.queries import clip_amount_outliers
from tests.comparing import assert_same_rows


def generate_skewed_rows(num_rows=600):
    rng = Random(1)
    keys = ["hot"] * 20 + [None] * 10 + [f"k{n}" for n in range(30)]
    sort_keys = rng.sample(range(10**6), num_rows)
    return [(rng.choice(keys), sort_key, rng.randint(-3, 9)) for sort_key in sort_keys]


def test_sliced_window_matches_unsliced_window(cluster_like):
    rows = generate_skewed_rows()
    window = SlicedWindow.of(
        create_local_df(cluster_like, rows, "k string, o int, v int"), ["k"], ["o"]
    )
    assert window.sliced.filter("k = 'hot'").select("_slice").distinct().count() > 1
    actual = (
        window.with_total_before("total", "v")
        .with_previous("p", ["v"])
        .with_next("n", ["v"])
    )

    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(row[1:] for row in rows if row[0] == key)
        values = [None, *(value for _, value in group), None]
        expected += [
            (key, sort_key, sum(values[1 : n + 1]), values[n], values[n + 2])
            for n, (sort_key, _) in enumerate(group)
        ]
    assert_same_rows(
        actual.rows.selectExpr("k", "o", "total", "p.v", "n.v").collect(), expected
    )


def test_group_aggregates_attach_to_each_row_once(cluster_like):
    rows = generate_skewed_rows() + [(f"alone{n}", -n, 0) for n in range(1, 400)]
    df = create_local_df(cluster_like, rows, "k string, o int, v int")
    actual_df = GroupAggregates.of(df, ["k"], {"size": "count(*)"}, salt_by="o").attach(
        df
    )
    group_sizes = Counter(row[0] for row in rows)
    assert_same_rows(actual_df.collect(), [(*row, group_sizes[row[0]]) for row in rows])


def test_cube_with_distinct_matches_builtin_cube(cluster_like):
    skewed_df = create_local_df(
        cluster_like, generate_skewed_rows(), "k string, o int, v int"
    )
    df = skewed_df.selectExpr(
        "k", "v", "o % 2 AS a", "o % 3 AS b", "nullif(o % 5, 0) AS c"
    )
    expected_df = df.cube("a", "b", "c").agg(F.sum("v"), count_distinct("k"))
    actual_df = cube_with_distinct(
        df, ["a", "b", "c"], distinct="k", sums={"total": "v"}
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_quantiles_interpolate_like_numpy(cluster_like):
    rng = Random(2)
    values = [rng.choice([7.0, rng.gauss(0, 50), None]) for _ in range(500)]
    df = create_local_df(
        cluster_like, [(value, None) for value in values], "x double, none double"
    )
    probs = {"low": 0.0, "third": 0.333, "median": 0.5, "high": 1.0}
    actual_df = summarize_columns(
        {"t": df}, {name: quantile(p) for name, p in probs.items()}
    )
    expected = np.quantile(
        [value for value in values if value is not None], list(probs.values())
    )
    assert_same_rows(
        actual_df.collect(),
        [("t", "x", *expected.tolist()), ("t", "none", *[None] * 4)],
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = Random(3).sample(range(10**9), 1500)
    chain = nodes[:1000]
    star = nodes[1000:1490]
    cycle = nodes[1490:1497]
    pair = nodes[1497:1499]
    edges = [*zip(chain, chain[1:], strict=False), *((leaf, star[0]) for leaf in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1], strict=True)]
    edges += [pair, pair[::-1], (nodes[-1], nodes[-1])]
    components = defaultdict(set)
    for node, label in connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=len) == [
        set(pair),
        set(cycle),
        set(star),
        set(chain),
    ]


@pytest.mark.parametrize(
    ("min_shared", "tile_side"), [(3, 512), (3, 4), (1, 6), (5, 2)]
)
def test_frequent_pairs_are_exact_with_oversized_baskets(spark, min_shared, tile_side):
    rng = Random(4)
    sizes = [40, 30, 30, 25, 25, 9, 9] + [rng.randint(1, 5) for _ in range(80)]
    baskets = [rng.sample(range(40), size) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_local_df(
        spark, [*rows, *rows[:50], (None, 1), (1, None)], "basket int, item int"
    )
    support = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_same_rows(
        Baskets.of(df, "basket", "item")
        .frequent_pairs(min_shared, tile_side)
        .collect(),
        [
            (a, b, n, support[a], support[b])
            for (a, b), n in pair_counts.items()
            if n >= min_shared
        ],
    )


def test_oversized_baskets_are_probed_without_enumerating_pairs(spark):
    """Enumerating all pairs in the two oversized baskets would produce ten billion rows."""
    items_df = spark.range(100_000).selectExpr("id AS item")
    baskets_df = items_df.selectExpr(
        "item", "explode(array(-1, -2, item div 2)) AS basket"
    )
    pairs_df = Baskets.of(baskets_df, "basket", "item").frequent_pairs(3)
    actual_df = pairs_df.selectExpr("count(*)", "bool_and(b = a + 1 AND shared = 3)")
    assert actual_df.first() == (50_000, True)


def reference_sigma_clip(values_by_id):
    """Apply iterative 3-sigma clipping and return the round and z-score of each removed ID."""
    remaining, removed = dict(values_by_id), {}
    for round_no in range(1, len(values_by_id)):
        if len(set(remaining.values())) < 2:
            break
        mean, stddev = statistics.fmean(remaining.values()), statistics.stdev(
            remaining.values()
        )
        z_scores = {key: (x - mean) / stddev for key, x in remaining.items()}
        outliers = {
            key: z_score for key, z_score in z_scores.items() if abs(z_score) > 3
        }
        if not outliers:
            break
        removed |= {key: (round_no, z_score) for key, z_score in outliers.items()}
        remaining = {key: x for key, x in remaining.items() if key not in outliers}
    return removed


def test_sigma_clip_iterates_until_no_outliers_remain(spark):
    groups = {
        "layered": [n % 7 for n in range(60)]
        + [(-10.0) ** power for power in range(2, 9)],
        "flat after one round": [5.0] * 30 + [6.0],
        "single": [1.0],
        None: [0.0, 1.0] * 20 + [99.0],
    }
    rows = [
        (group, n, float(x))
        for group, values in groups.items()
        for n, x in enumerate(values)
    ]
    actual_df = sigma_clip(
        create_local_df(spark, rows, "g string, n int, x double"), "g", "x"
    )
    expected = [
        (group, n, *outcome)
        for group, values in groups.items()
        for n, outcome in reference_sigma_clip(dict(enumerate(values))).items()
    ]
    assert max(row[2] for row in expected) > 5
    assert_same_rows(actual_df.drop("x").collect(), expected)


def test_sigma_clip_handles_many_groups(cluster_like):
    df = cluster_like.range(12_000 * 13).selectExpr("id DIV 13 AS g", "id % 13 AS n")
    outliers_df = sigma_clip(df, "g", "IF(n = 0, g + 1000, n % 2)")
    assert outliers_df.selectExpr("count(DISTINCT g)", "max(n)").first() == (12_000, 0)


def test_clip_amount_outliers_matches_reference(spark, sample, empty):
    query = (
        "SELECT pedido_id, canal, total_neto FROM folded_orders WHERE total_neto > 0"
    )
    by_channel = defaultdict(dict)
    for order_id, channel, total in sample.rows(query, "folded_orders"):
        by_channel[channel][order_id, channel, total] = log(total)
    expected = [
        (*order, *outcome)
        for log_totals in by_channel.values()
        for order, outcome in reference_sigma_clip(log_totals).items()
    ]
    assert expected
    assert_same_rows(clip_amount_outliers(spark, sample.folder).collect(), expected)
    assert clip_amount_outliers(spark, empty.folder).isEmpty()
