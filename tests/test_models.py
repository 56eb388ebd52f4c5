"""Test the models against brute-force results, direct solutions and holdout data."""

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc, when

from tests.building import create_df, line, order
from tests.comparing import (
    assert_matches_expected_sql,
    rows_of,
    run_sql_with_shared_tables,
)
from tillhouse import schemas, storage, workspace
from tillhouse.models import (
    baskets,
    categories,
    forecast,
    lookalikes,
    outliers,
    prices,
    recommendations,
    segments,
)
from tillhouse.models.recommendations import menu_recommendations, recommend
from tillhouse.sinks.warehouse import ParquetWarehouse
from tillhouse.sources.tables import read_table


def build_menu_rows(listings) -> list[dict]:
    return [
        {"id": item_id, "establishment_id": cafe, "name": name, "price": str(price)}
        for item_id, (cafe, name, price) in enumerate(listings)
    ]


def test_frequent_itemsets_are_exact_with_large_baskets(spark, tables):
    rng = random.Random(6)
    names = [f"p{n:03}" for n in range(700)]
    orders = [set(rng.sample(names[:12], rng.randint(1, 5))) for _ in range(150)]
    # Four catering orders contain every product, so a rare itemset just reaches minimum support.
    orders += [set(names)] * 4 + [set(names[690:694]), set(names[20:400:2][:3])]
    # A set meal makes up a third of all orders.
    orders += [set(names[9:14])] * 75
    data_dir = tables(
        menu_items=build_menu_rows((1, name, 1) for name in names),
        sales_orders_items=[
            line(order_id * 1000 + int(name[1:]), order_id, menu_item_id=int(name[1:]))
            for order_id, products in enumerate(orders)
            for name in products
        ],
    )
    small_baskets = [sorted(products) for products in orders if len(products) < 700]
    counts = Counter(
        c
        for o in small_baskets
        for size in range(2, 6)
        for c in itertools.combinations(o, size)
    )
    expected = sorted(
        (" | ".join(products), len(products), n + 4) for products, n in counts.items()
    )
    result_df = baskets.frequent_product_sets(spark, data_dir)
    assert rows_of(result_df, "products", "set_size", "baskets") == expected


def test_similar_menus_with_many_duplicates_and_near_duplicates(spark, tables):
    rng = random.Random(7)
    products = [f"p{n}" for n in range(60)]
    menus = [rng.sample(products, rng.randint(1, 25)) for _ in range(30)]
    menus += [menus[0]] * 30
    menus += [
        menu[rng.randint(0, 2) :] + rng.sample(products, 1) for menu in menus[:30] * 2
    ]
    data_dir = tables(
        menu_items=build_menu_rows(
            (c, name, 1) for c, menu in enumerate(menus) for name in menu
        )
    )
    job = lookalikes.similar_cafe_menus
    assert_matches_expected_sql(job, job(spark, data_dir), data_dir)


def test_menus_sharing_only_core_products_are_not_candidate_pairs(spark):
    core_products = [f"core{n}" for n in range(12)]
    menus = {
        menu: [*core_products, f"own{menu}", f"special{menu}"] for menu in range(300)
    }
    menus[300] = [*core_products, "own7"]
    rows = [(menu, product) for menu, products in menus.items() for product in products]
    candidates_df = lookalikes.find_candidate_menu_pairs(
        create_df(spark, "menu bigint, product string", rows)
    )
    assert {menu for (menu,) in rows_of(candidates_df, "menu_a")} == {300}
    assert (300, 7, 27) in rows_of(candidates_df)


def least_squares_index(offers: list[tuple[int, str, float]]) -> dict[int, float]:
    """Compute the reference price index for each cafe by least squares.

    With product effects projected out, the minimum-norm solution has zero mean in each connected component.
    """
    seller_counts = Counter(product for _, product, _ in offers)
    offers = [offer for offer in offers if seller_counts[offer[1]] > 1]
    cafes, products, list_prices = (np.array(column) for column in zip(*offers))
    cafe_dummies = (cafes[:, None] == np.unique(cafes)).astype(float)
    product_dummies = (products[:, None] == np.unique(products)).astype(float)
    centred = (
        cafe_dummies
        - product_dummies @ np.linalg.lstsq(product_dummies, cafe_dummies)[0]
    )
    effects = np.linalg.lstsq(centred, np.log(list_prices), rcond=1e-9)[0]
    return dict(zip(np.unique(cafes).tolist(), 100 * np.exp(effects)))


def assert_price_index_matches_reference(spark, data_dir: str) -> None:
    offers = run_sql_with_shared_tables(
        """SELECT establishment_id, product, min(price) FROM products
           WHERE establishment_id IS NOT NULL AND price > 0 GROUP BY ALL""",
        data_dir,
    )
    actual = dict(
        rows_of(
            prices.cafe_price_index(spark, data_dir), "establishment_id", "price_index"
        )
    )
    assert actual == pytest.approx(least_squares_index(offers), rel=1e-7)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_price_index_matches_least_squares_solution(spark, request, data):
    assert_price_index_matches_reference(spark, request.getfixturevalue(data))


def test_price_index_handles_chained_and_disconnected_cafes(spark, tables):
    rng = random.Random(8)
    chain = [
        (cafe, f"link{cafe + step}", rng.uniform(1, 9))
        for cafe in range(12)
        for step in (0, 1)
    ]
    disconnected = [
        (20, "x", 2),
        (21, "x", 8),
        (30, "y", 3),
        (31, "y", 3),
        (40, "alone", 1),
    ]
    assert_price_index_matches_reference(
        spark, tables(menu_items=build_menu_rows(chain + disconnected))
    )


def test_price_index_retains_one_checkpoint_across_iterations(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(prices, "OFFERS_PER_PART", 2)
    folders, new_folder = [], workspace.new_folder
    monkeypatch.setattr(
        workspace,
        "new_folder",
        lambda *args: folders.append(new_folder(*args)) or folders[-1],
    )
    chain = [
        (cafe, f"link{cafe + step}", 2 + cafe * step)
        for cafe in range(6)
        for step in (0, 1, 2)
    ]
    assert_price_index_matches_reference(
        spark, tables(menu_items=build_menu_rows(chain))
    )
    checkpoint_exists = [
        storage.exists(spark, folder) for folder in folders if "/effects-" in folder
    ]
    assert len(checkpoint_exists) > 3 and sum(checkpoint_exists) == 1


def compute_segment_labels(spark, profiles: np.ndarray) -> np.ndarray:
    schema = ", ".join(
        [
            "establishment_id bigint",
            *[f"{name} double" for name in segments.SHARE_COLUMNS],
        ]
    )
    profiles_df = create_df(
        spark, schema, [(n, *profile) for n, profile in enumerate(profiles.tolist())]
    )
    assignments = rows_of(
        segments.segment_profiles(profiles_df), "establishment_id", "segment"
    )
    return np.array([segment for _, segment in assignments])


def spread(profiles: np.ndarray, labels: np.ndarray) -> float:
    clusters = (profiles[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_segment_inertia_is_near_optimal(spark):
    profiles = np.random.default_rng(9).dirichlet(np.ones(5), 8)
    min_inertia = min(
        spread(profiles, np.array((0, *rest)))
        for rest in itertools.product(range(4), repeat=7)
    )
    assert (
        spread(profiles, compute_segment_labels(spark, profiles)) <= min_inertia * 1.1
    )


def test_all_segments_are_used_given_enough_distinct_profiles(spark):
    similar_profiles = np.array(
        [[0.51 + n * 1e-4, 0.49 - n * 1e-4, 0, 0, 0] for n in (0, 0, 1, 2, 3)]
    )
    assert len(set(compute_segment_labels(spark, similar_profiles))) == 4
    assert len(set(compute_segment_labels(spark, similar_profiles[:3]))) == 2


def test_clustering_converges_or_raises(spark, monkeypatch):
    profiles = np.random.default_rng(3).dirichlet(np.ones(5), 60)
    monkeypatch.setattr(segments, "_starting_centres", lambda *_: profiles[:4].tolist())
    monkeypatch.setattr(segments, "PATIENCE", 0)
    labels = compute_segment_labels(spark, profiles)
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()

    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        compute_segment_labels(spark, profiles)


def test_segmentation_is_deterministic_and_assigns_nearest_centroid(spark, sample_dir):
    first, second = (
        rows_of(segments.cafe_trade_segments(spark, sample_dir)) for _ in range(2)
    )
    assert first == second
    profiles = np.array([row[2:7] for row in first])
    labels = np.array([row[7] for row in first])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()
    assert profiles.sum(axis=1) == pytest.approx(1)


def test_forecast_beats_last_week_baseline_on_holdout(spark, sample_dir):
    result_df = forecast.daily_demand_forecast(spark, sample_dir)
    predicted, actual, baseline = np.array(rows_of(result_df, *result_df.columns[2:])).T
    assert np.abs(predicted - actual).mean() < np.abs(baseline - actual).mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert predicted.min() >= 0


def test_forecast_has_correct_counts_and_no_future_leakage(spark, awkward_dir):
    cutoff_date = datetime.date(2024, 4, 3)
    orders_df = read_table(spark, awkward_dir, "sales_orders")
    order_dates = run_sql_with_shared_tables(
        "SELECT establishment_id, order_date FROM history_orders", awkward_dir
    )
    counts = Counter(
        (cafe, (day - cutoff_date).days)
        for cafe, day in order_dates
        if cafe is not None and day
    )
    expected = [
        (
            cafe,
            cutoff_date + datetime.timedelta(day),
            counts[cafe, day],
            counts[cafe, day % 7 - 7],
        )
        for cafe in sorted({cafe for cafe, day in counts if day < 0})
        for day in range(14)
    ]
    result_df = forecast.forecast_orders(orders_df, cutoff_date)
    assert rows_of(result_df.drop("forecast_orders")) == expected

    future_orders_df = create_df(
        spark, schemas.ORDER, [order(-1000 - n, "2024-04-03 00:00") for n in range(50)]
    )
    rerun_df = forecast.forecast_orders(
        orders_df.unionByName(future_orders_df), cutoff_date
    )
    assert rows_of(rerun_df, *result_df.columns[:3]) == rows_of(
        result_df, *result_df.columns[:3]
    )


def test_forecast_is_zero_for_inactive_cafe(spark):
    days = [
        forecast.CUTOFF_DATE - datetime.timedelta(offset) for offset in range(1, 90)
    ]
    orders = [
        order(
            len(days) * (3 * cafe + n) + offset, f"{day} 09:00", establishment_id=cafe
        )
        for cafe in (1, 2)
        for offset, day in enumerate(days)
        for n in range(3)
        if cafe == 1 or offset > 10
    ]
    result_df = forecast.forecast_orders(create_df(spark, schemas.ORDER, orders))
    means_df = result_df.groupBy("establishment_id").agg(avg("forecast_orders"))
    assert dict(rows_of(means_df)) == pytest.approx({1: 3, 2: 0}, abs=0.01)


def test_category_model_is_accurate_without_holdout_leakage(spark, sample_dir):
    menu_df = read_table(spark, sample_dir, "menu_items")
    predictions_df = categories.predict_categories(menu_df)
    assert categories.holdout_accuracy(predictions_df) >= 0.85

    is_holdout = (col("id") % 5 == 0) & col("category").isNotNull()
    relabelled_df = menu_df.withColumn(
        "category", when(is_holdout, "soup").otherwise(col("category"))
    )
    columns = ("menu_item_id", "role", "predicted_category")
    assert rows_of(categories.predict_categories(relabelled_df), *columns) == rows_of(
        predictions_df, *columns
    )


def test_every_unlabelled_item_gets_a_label_from_training_set(
    spark, awkward, awkward_dir
):
    labels = {
        item["id"]: (item["category"] or "").strip().lower() or None
        for item in awkward["menu_items"]
    }
    actual = rows_of(categories.fill_menu_categories(spark, awkward_dir))
    assert [row[:3] for row in actual] == [
        (n, "holdout" if label else "unlabelled", label)
        for n, label in labels.items()
        if not label or n % 5 == 0
    ]
    assert {row[3] for row in actual} <= {
        label for n, label in labels.items() if label and n % 5
    }


def test_accents_are_normalised_and_accuracy_is_stored(spark, tables, tmp_path):
    items = {
        1: ("Pão", "food"),
        2: ("Po", "tea"),
        5: ("PAO", "food"),
        10: ("Pa\u0303o", "food"),
        15: ("po", "food"),
    }
    data_dir = tables(
        menu_items=[
            {"id": n, "name": name, "category": label}
            for n, (name, label) in items.items()
        ]
    )
    predictions_df = categories.fill_menu_categories(spark, data_dir, str(tmp_path))
    assert rows_of(predictions_df, "menu_item_id", "predicted_category") == [
        (5, "food"),
        (10, "food"),
        (15, "tea"),
    ]
    assert rows_of(
        ParquetWarehouse(spark, str(tmp_path)).read(categories.ACCURACY_TABLE)
    ) == [(2 / 3,)]


def test_category_model_handles_single_label(spark):
    menu = [{"id": 1, "name": "Latte", "category": "Coffee"}, {"id": 2}]
    predictions_df = categories.predict_categories(
        create_df(spark, schemas.MENU_ITEMS, menu)
    )
    assert rows_of(predictions_df) == [(2, "unlabelled", None, "coffee")]


def test_recommendations_rank_by_total_score_across_peer_groups(spark, monkeypatch):
    # Café 0 is in four peer groups. The shared product ranks below each group's own top products,
    # but has the highest score when summed across all four.
    sales = [(cafe, f"own{cafe}-{n}", 20 + n) for cafe in range(1, 5) for n in range(9)]
    sales += [(cafe, "shared", 15) for cafe in range(1, 5)] + [(0, "mine", 1)]
    groups = [(cafe, group) for group in range(1, 5) for cafe in (0, group)]
    monkeypatch.setattr(
        recommendations,
        "_peer_groups",
        lambda *_: create_df(spark, "establishment_id bigint, group bigint", groups),
    )
    totals, scores = Counter(), defaultdict(Counter)
    for cafe, _, units in sales:
        totals[cafe] += units
    for (cafe, group), (peer, product, units) in itertools.product(groups, sales):
        if (peer, group) in groups and not any(
            row[:2] == (cafe, product) for row in sales
        ):
            scores[cafe][product] += (
                units / totals[peer] / (2 + recommendations.SMALL_GROUP_PENALTY) / 17
            )
    expected = [
        (cafe, rank, product, pytest.approx(score))
        for cafe in sorted(scores)
        for rank, (product, score) in enumerate(
            sorted(scores[cafe].items(), key=lambda p: (-p[1], p[0]))[:5], 1
        )
    ]
    sales_df = create_df(
        spark, "establishment_id bigint, product string, units bigint", sales
    )
    assert rows_of(recommend(sales_df, sales_df.drop("units"))) == expected
    assert expected[0][:3] == (0, 1, "shared")


def test_recommendations_do_not_broadcast_unbounded_tables(spark, monkeypatch):
    plans = []

    def materialise_spy(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return workspace.materialise(df, purpose)

    monkeypatch.setattr(recommendations, "materialise", materialise_spy)
    sales = [
        (cafe, f"p{(cafe + n) % 12}", 1 + n) for cafe in range(10) for n in range(3)
    ]
    sales_df = create_df(
        spark, "establishment_id bigint, product string, units bigint", sales
    )
    assert recommend(sales_df, sales_df.drop("units")).count() == 50
    broadcast_joins = [
        node
        for plan in plans
        for node in plan.splitlines()
        if "BroadcastHashJoin" in node
    ]
    # Only the rank offsets carried between range partitions are broadcast.
    assert len(plans) >= 6 and all("_of__range" in node for node in broadcast_joins)


def test_recommendations_beat_popularity_baseline_on_holdout(spark):
    rng = random.Random(10)
    sales, holdout = [], {}
    for cafe in range(120):
        *train_products, holdout[cafe] = rng.sample(
            [f"taste{cafe % 6}-{n}" for n in range(10)], 7
        )
        sales += [
            (cafe, product, rng.randint(5, 50))
            for product in [*train_products, "house blend"]
        ]
    sales_df = create_df(
        spark, "establishment_id bigint, product string, units bigint", sales
    )
    recommended = set(
        rows_of(
            recommend(sales_df, sales_df.drop("units")), "establishment_id", "product"
        )
    )

    popular_products = [
        product for product, _ in Counter(p for _, p, _ in sales).most_common(13)
    ]
    baseline_hits = sum(product in popular_products for product in holdout.values())
    assert len(recommended & set(holdout.items())) >= max(
        0.9 * len(holdout), 2 * baseline_hits
    )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_recommends_top_five_unlisted_products_per_cafe(spark, request, data):
    data_dir = request.getfixturevalue(data)
    products_by_cafe = defaultdict(set)
    scores_by_cafe = defaultdict(list)
    for cafe, product in run_sql_with_shared_tables(
        "SELECT establishment_id, product FROM products", data_dir
    ):
        products_by_cafe[cafe].add(product)
    sold_products = run_sql_with_shared_tables(
        """SELECT DISTINCT product FROM baskets JOIN history_orders ON id = order_id
           WHERE establishment_id IS NOT NULL""",
        data_dir,
    )
    for cafe, rank, product, score in rows_of(menu_recommendations(spark, data_dir)):
        assert (
            rank == len(scores_by_cafe[cafe]) + 1
            and product not in products_by_cafe[cafe]
        )
        scores_by_cafe[cafe].append(score)
    for cafe in products_by_cafe.keys() - {None}:
        assert len(scores_by_cafe[cafe]) == min(
            5, len({product for (product,) in sold_products} - products_by_cafe[cafe])
        )
        assert scores_by_cafe[cafe] == sorted(scores_by_cafe[cafe], reverse=True)


def test_injected_outliers_score_highest_against_per_cafe_baseline(spark):
    rng = random.Random(11)
    normal_orders = [order(n, total_amount=rng.uniform(8, 12)) for n in range(300)]
    night_club_orders = [
        order(
            n,
            "2024-07-01 03:00",
            establishment_id=2,
            payment_method="voucher",
            total_amount=900.0,
        )
        for n in range(300, 350)
    ]
    outlier_orders = {
        "amount": order(1001, total_amount=900.0),
        "hour": order(1002, "2024-07-01 03:00"),
        "payment": order(1003, payment_method="voucher"),
        "basket": order(1004),
    }
    orders = normal_orders + night_club_orders + list(outlier_orders.values())
    lines = [
        line(o["id"], o["id"], quantity=200 if o["id"] == 1004 else 2) for o in orders
    ]
    scores_df = outliers.score_orders(
        create_df(spark, schemas.ORDER, orders),
        create_df(spark, schemas.ORDER_ITEM, lines),
    )
    top_df = scores_df.orderBy(desc("score")).limit(4)
    assert rows_of(top_df, "order_id", "main_reason") == [
        (o["id"], reason) for reason, o in outlier_orders.items()
    ]


def test_every_order_gets_one_finite_score(spark, awkward, awkward_dir):
    actual = rows_of(
        outliers.unusual_order_scores(spark, awkward_dir), "order_id", "score"
    )
    assert [order_id for order_id, _ in actual] == sorted(
        {row["id"] for row in awkward["sales_orders"]}
    )
    assert all(math.isfinite(score) and score >= 0 for _, score in actual)
