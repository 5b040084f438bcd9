"""Test the models on holdout data, against brute-force references, and on degenerate inputs."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import permutations
from math import sqrt
from random import Random

import numpy as np
import pytest

from siftmill.learning import forecasts, queries, recommendations
from siftmill.learning.categories import LABELS, CategoryModel
from siftmill.learning.durations import DurationModel
from siftmill.learning.order_risk import RiskModel
from siftmill.learning.segments import RFM_FEATURES, SegmentModel
from siftmill.operators.frames import create_local_df
from siftmill.shop import EVENTS, ORDER_LINES, ORDERS, PRODUCTS
from siftmill.snapshot import Snapshot
from siftmill.sources.tables import StoredTable
from tests.building import column, build_raw_table
from tests.comparing import assert_same_rows

BUYERS_SCHEMA = "recency_days int, order_count bigint, spend decimal(24,2)"


@pytest.fixture(scope="module")
def larger_sample(data_root):
    return str(data_root / "sf0.1")


def test_segments_are_compact_converged_and_ordered_by_spend(spark, sample):
    result = queries.customer_segments(spark, sample.folder).toPandas()
    features = np.log1p(result[list(RFM_FEATURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result.segment_no.to_numpy() - 1
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(features)), labels].sum()
        <= 0.4 * (features**2).sum()
    )
    assert result.spend.astype(float).groupby(labels).mean().is_monotonic_increasing


def test_segments_are_stable_across_row_order_partitioning_and_reload(spark, tmp_path):
    rng = Random(6)
    rows = [
        (rng.randint(0, 900), rng.randint(1, 9), Decimal(n % 97)) for n in range(300)
    ]
    buyers_df = create_local_df(spark, rows, BUYERS_SCHEMA)
    model = SegmentModel.fit(buyers_df)
    table = StoredTable(spark, str(tmp_path))
    SegmentModel.fit(
        create_local_df(spark, rows[::-1], BUYERS_SCHEMA).repartition(7)
    ).save(table)
    assert (
        SegmentModel.load(table).assign(buyers_df).collect()
        == model.assign(buyers_df).collect()
    )


@pytest.mark.parametrize("different", [1, 2, 5])
def test_up_to_five_distinct_points_get_separate_segments(spark, different):
    spends = [
        Decimal(spend)
        for spend in ("0", "999999", "999999.01", "999999.02", "999999.03")
    ]
    buyers_df = create_local_df(
        spark, [(3, 1, spend) for spend in spends[:different]] * 20, BUYERS_SCHEMA
    )
    assigned_df = SegmentModel.fit(buyers_df).assign(buyers_df).distinct()
    assert column(assigned_df, "segment_no", by="spend") == list(
        range(1, different + 1)
    )


def test_order_risk_meets_auc_and_calibration_thresholds_on_holdout(spark, sample):
    result = queries.predict_failed_orders(spark, sample.folder).toPandas()
    query = "SELECT count(*) FROM clean_orders WHERE fecha_pedido >= '2024-01-01'"
    assert [(len(result),)] == sample.rows(
        query, "clean_orders"
    ) and result.risk.between(0, 1).all()
    labeled = result.dropna().astype({"failed": bool})
    pos_scores = labeled.risk[labeled.failed].to_numpy()
    neg_scores = labeled.risk[~labeled.failed].to_numpy()
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.67
    assert abs(labeled.risk.mean() - labeled.failed.mean()) <= 0.06


def test_saved_risk_model_scores_without_outcome_columns(spark, odd, tmp_path):
    orders_df = Snapshot(spark, odd.folder).clean(ORDERS)
    table = StoredTable(spark, str(tmp_path))
    model = RiskModel.fit(orders_df)
    model.save(table)
    scored_df = RiskModel.load(table).score(orders_df.drop("estado", "fecha_entrega"))
    risks = column(scored_df, "risk", by="pedido_id")
    assert None not in risks and risks == column(
        model.score(orders_df), "risk", by="pedido_id"
    )


def test_imputed_durations_outperform_global_median(spark, sample):
    result = queries.impute_event_duration(spark, sample.folder).toPandas()
    ((median, expected_count),) = sample.rows(
        """SELECT median(number) FILTER (WHERE lote < '2024-11-01' AND number BETWEEN 1 AND 3600),
            count_if(cell IS NULL OR lote >= '2024-11-01')
        FROM raw_cells WHERE columna = 'duracion_seg'""",
        "raw_cells",
    )
    assert (
        len(result) == expected_count
        and result.predicted_seconds.between(1, 3600).all()
    )
    mae = (result.predicted_seconds - result.known_seconds).abs().mean()
    assert mae <= 0.75 * (median - result.known_seconds).abs().mean()


def test_rare_and_unseen_event_groups_fall_back_to_coarser_medians(spark):
    def make_events(event_type, device, seconds, count=1):
        return [
            {"tipo_evento": event_type, "dispositivo": device, "duracion_seg": seconds}
        ] * count

    train_rows = make_events("view", "mobile", "10", 4) + make_events(
        "view", "tablet", "20", 3
    )
    train_rows += make_events("click", "mobile", "2", 9) + make_events(
        "search", "mobile", "99999", 5
    )
    model = DurationModel.fit(build_raw_table(spark, EVENTS, *train_rows), min_events=3)
    cases = [(" VIEW", "Tablet"), ("view", None), ("search", "mobile"), (None, None)]
    predictions_df = model.predict(
        build_raw_table(spark, EVENTS, *(make_events(*case, None)[0] for case in cases))
    )
    assert column(predictions_df, "predicted_seconds") == [20, 10, 2, 2]


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_suggested_categories_meet_accuracy_threshold(
    spark, data_root, scale, accuracy
):
    result = queries.suggest_product_category(spark, str(data_root / scale)).toPandas()
    assert (
        result.suggested_category.isin(LABELS).all()
        and result.confidence.between(0, 1).all()
    )
    labeled = result.dropna()
    assert (labeled.suggested_category == labeled.known_category).mean() >= accuracy


def test_category_model_handles_long_uppercase_and_null_names(spark):
    labeled_names = [("Taza", "hogar")] * 3 + [("Falda", "ropa")] * 2
    train_rows = [
        {"nombre_producto": name, "categoria": label} for name, label in labeled_names
    ]
    model = CategoryModel.fit(
        build_raw_table(spark, PRODUCTS, *train_rows).withColumnRenamed(
            "categoria", "known_category"
        )
    )
    names = ["xx " * 5000 + "FALDA", None]
    test_rows = [{"nombre_producto": name, "precio_venta": None} for name in names]
    test_df = build_raw_table(spark, PRODUCTS, *test_rows)
    assert column(model.suggest(test_df, keep=["fila"]), "suggested_category") == [
        "ropa",
        "hogar",
    ]


def test_recommendations_outperform_popularity_baseline_on_holdout(
    spark, larger_sample
):
    tables = Snapshot(spark, larger_sample).clean_tables(PRODUCTS, ORDERS, ORDER_LINES)
    history, holdout = defaultdict(set), set()
    for row in recommendations.get_purchases(*tables).toPandas().itertuples():
        if row.fecha_pedido < date(2024, 1, 1):
            history[row.cliente_id].add(row.producto_id)
        else:
            holdout.add((row.cliente_id, row.producto_id))
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, purchased in history.items()
        for product in [
            p for p in popular[: len(purchased) + 10] if p not in purchased
        ][:10]
    }
    result_df = queries.recommend_products(spark, larger_sample).select(
        "cliente_id", "producto_id"
    )
    predicted = set(map(tuple, result_df.collect()))
    assert len(predicted) == len(baseline) and len(predicted & holdout) > len(
        baseline & holdout
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(8)
    orders = [("all", range(30)), ("most", range(3, 30))]
    for _ in range(150):
        group_start = rng.randrange(0, 30, 5)
        orders.append(
            (
                f"c{rng.randint(1, 60)}",
                rng.sample(range(group_start, group_start + 5), 2),
            )
        )
    rows = [
        (n, customer, item)
        for n, (customer, items) in enumerate(orders)
        for item in items
    ]
    history_df = create_local_df(
        spark, rows, "pedido_id int, cliente_id string, producto_id int"
    )

    support = Counter(item for *_, item in rows)
    boosts = Counter()
    for (a, b), pair_count in Counter(
        p for _, items in orders for p in permutations(items, 2)
    ).items():
        confidence = pair_count / (support[a] + recommendations.SHRINKAGE)
        boost = round(confidence - support[b] / len(orders), 7)
        if (
            pair_count >= recommendations.MIN_SHARED_BASKETS
            and boost >= recommendations.MIN_BOOST
        ):
            boosts[a, b] = boost
    expected = []
    for customer in {customer for customer, _ in orders}:
        purchased = {item for _, buyer, item in rows if buyer == customer}
        total_boosts = {
            b: round(sum(boosts[a, b] for a in purchased), 7)
            for b in support.keys() - purchased
        }
        scores = {
            b: support[b] / len(orders) + total_boosts[b] / sqrt(len(purchased))
            for b in total_boosts
        }
        top_items = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:10]
        expected += [
            (customer, rank, *entry) for rank, entry in enumerate(top_items, start=1)
        ]
    assert_same_rows(recommendations.recommend(history_df).collect(), expected)


def test_forecast_outperforms_constant_baseline(spark, larger_sample):
    result = queries.forecast_daily_orders(spark, larger_sample).toPandas()
    assert len(result) == 6 * 28 and result.actual_orders.sum() >= 1000
    errors = (
        result[["forecast_orders", "baseline_orders"]]
        .sub(result.actual_orders, axis=0)
        .abs()
    )
    assert errors.forecast_orders.sum() < errors.baseline_orders.sum()


@pytest.mark.parametrize("history_days", [400, 800])
def test_forecast_tracks_exponential_growth(spark, history_days):
    orders_df = spark.range(history_days).selectExpr(
        "date_sub(DATE '2024-09-30', int(id)) AS fecha_pedido",
        "explode(array_repeat('Chile', int(round(200 * pow(2, -id / 364))))) AS pais_envio",
    )
    result = forecasts.forecast_daily_orders(
        orders_df, date(2024, 9, 30), horizon=364
    ).toPandas()
    expected = sum(200 * 2 ** (days_ahead / 364) for days_ahead in range(1, 365))
    assert result.forecast_orders.sum() == pytest.approx(expected, rel=0.02)


def test_future_orders_do_not_leak_into_forecast(spark):
    cutoff = date(2024, 9, 30)
    past = [("Chile", cutoff - timedelta(days_ago)) for days_ago in range(0, 56, 2)]
    past += [(" PERÚ", date(2019, 1, 1)), ("Chile", None)]
    future = [("Chile", cutoff + timedelta(1))] * 9 + [
        ("México", cutoff + timedelta(2))
    ]
    past_only_df, with_future_df = (
        forecasts.forecast_daily_orders(
            create_local_df(spark, rows, "pais_envio string, fecha_pedido date"),
            cutoff,
            horizon=1,
        )
        for rows in (past, past + future)
    )
    assert_same_rows(
        *(df.drop("actual_orders").collect() for df in (past_only_df, with_future_df))
    )
    result_df = with_future_df.select("pais_envio", "actual_orders", "baseline_orders")
    assert_same_rows(result_df.collect(), [("chile", 9, 0.5), ("perú", 0, 0.0)])


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_segments,
        queries.predict_failed_orders,
        queries.impute_event_duration,
        queries.suggest_product_category,
        queries.recommend_products,
        queries.forecast_daily_orders,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty, query):
    assert query(spark, empty.folder).isEmpty()
