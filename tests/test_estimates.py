"""Test sketch error bounds and check suggested quality rules against the declared table specs."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from siftmill.analytics.queries import approx_active_customers
from siftmill.profiling import queries, sketches, suggestions
from siftmill.quality.chain import RuleChain
from siftmill.shop import AS_OF, CHANNELS, FOREIGN_KEYS, ORDERS, TABLES
from siftmill.snapshot import Snapshot


@pytest.fixture(params=["sample", "odd", "empty"])
def checker(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_counts_are_within_error_bounds(spark, checker):
    expected = checker.rows(
        """SELECT tabla, columna, count(cell), count(DISTINCT cell)
        FROM source_columns LEFT JOIN raw_cells USING (tabla, columna) GROUP BY ALL""",
        "raw_cells",
    )
    actual = queries.approx_profile_columns(spark, checker.folder).collect()
    for row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert row[:3] == expected_row[:3] and is_close(
            row.distinct_estimate, expected_row[3]
        )


def test_approx_percentiles_are_within_error_bounds(spark, checker):
    values = defaultdict(list)
    query = "SELECT tabla, columna, number FROM raw_cells WHERE number IS NOT NULL ORDER BY 3"
    for table, column, number in checker.rows(query, "raw_cells"):
        values[table, column].append(number)
    actual = queries.approx_profile_numeric(spark, checker.folder).collect()
    assert len(actual) == 55
    for table, column, pct, count, estimate in actual:
        sorted_values = values[table, column]
        assert count == len(sorted_values) and (estimate is None) == (count == 0)
        assert bisect_left(sorted_values, estimate) <= (pct / 100 + 0.001) * count + 1
        assert bisect_right(sorted_values, estimate) >= (pct / 100 - 0.001) * count - 1


def test_heavy_hitters_are_detected_within_error_bounds(spark, checker):
    key_counts = checker.rows(
        """SELECT tabla, columna, cell, sum(count(*)) OVER (PARTITION BY tabla, columna), count(*)
        FROM raw_cells WHERE cell IS NOT NULL AND column_no > 1
            AND columna IN ('cliente_id', 'producto_id', 'session_id')
        GROUP BY tabla, columna, cell""",
        "raw_cells",
    )
    exact = {row[:4]: row[4] for row in key_counts}
    approx = {
        row[:4]: row[4]
        for row in queries.approx_heavy_keys(spark, checker.folder).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * key[3]
    } <= approx.keys()
    for key, estimate in approx.items():
        assert abs(estimate - exact[key]) <= 0.005 * key[3] <= exact[key]


def test_sketches_stay_accurate_at_high_cardinality(spark):
    key = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
    df = spark.range(0, 600_000, numPartitions=12).selectExpr(f"{key} AS key")
    (heavy_hitter,) = sketches.find_heavy_hitters(df, ["key"]).collect()
    assert (
        heavy_hitter.key_value == "heavy"
        and abs(heavy_hitter.count_estimate - 6000) <= 3000
    )
    assert is_close(
        sketches.approx_distinct(df, ["key"]).first()[2], df.distinct().count()
    )


def test_approx_active_customers_are_within_error_bounds(spark, checker):
    expected = checker.rows("FROM exact_active_customers", "exact_active_customers")
    actual = approx_active_customers(spark, checker.folder).collect()
    for row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert row[:2] == expected_row[:2] and all(
            map(is_close, row[2:], expected_row[2:])
        )


@pytest.fixture(scope="module")
def suggested(spark, sample):
    return queries.suggest_quality_rules(spark, sample.folder).cache()


def test_suggested_rules_match_declared_constraints(suggested):
    rules_by_kind = defaultdict(dict)
    for rule in suggested.collect():
        assert rule.support == pytest.approx(1 - rule.violations / rule.checked_cells)
        rules_by_kind[rule.rule_kind][rule.tabla, rule.columna] = rule.parameter
    assert {(spec.name, spec.key) for spec in TABLES} <= rules_by_kind["unique"].keys()
    for foreign_key in FOREIGN_KEYS:
        parent_key = f"{foreign_key.parent.name}.{foreign_key.parent.key}"
        assert (
            rules_by_kind["references"][foreign_key.child.name, foreign_key.column]
            == parent_key
        )
    assert rules_by_kind["type"]["eventos", "timestamp_evento"] == "timestamp"
    assert rules_by_kind["pattern"]["pedidos", "pedido_id"] == "PED-[0-9]+"
    assert json.loads(rules_by_kind["allowed_values"]["pedidos", "canal"]) == sorted(
        CHANNELS
    )
    assert json.loads(rules_by_kind["range"]["pedidos", "descuento_pct"]) == [0, 0.4]
    assert ("eventos", "cliente_id") not in rules_by_kind["not_null"]


def test_draft_and_declared_specs_give_similar_valid_row_counts(
    spark, sample, suggested
):
    draft = suggestions.draft_spec(suggested, ORDERS.name, ORDERS.columns)
    assert (draft.key, draft.date_columns) == (ORDERS.key, ORDERS.date_columns)
    raw_df = Snapshot(spark, sample.folder).raw(ORDERS)
    valid_counts = [
        RuleChain(spec, AS_OF).survivors(raw_df).count() for spec in (draft, ORDERS)
    ]
    assert valid_counts[0] == pytest.approx(valid_counts[1], rel=0.02)


@pytest.mark.parametrize(
    ("values", "options"), [(26, {}), (500, {"listed_share": 0.001})]
)
def test_suggested_allowed_values_are_not_truncated(spark, values, options):
    df = spark.range(values * 10).selectExpr(f"concat('kind', id % {values}) AS kind")
    rules_df = suggestions.suggest_rules({"t": df}, **options).filter(
        "rule_kind = 'allowed_values'"
    )
    assert rules_df.selectExpr("json_array_length(parameter)").collect() == [(values,)]


def test_no_rules_are_suggested_for_empty_tables(spark, empty):
    assert queries.suggest_quality_rules(spark, empty.folder).isEmpty()
