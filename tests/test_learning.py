"""Model tests that independently measure holdout accuracy and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.data_folder import read_table
from salesmart.learning import jobs, losses, runs
from salesmart.learning.categories import suggest_sub_categories
from salesmart.learning.forecasts import forecast_sales
from salesmart.learning.outliers import rank_outliers
from salesmart.learning.recommendations import (
    build_cooccurrence_edges,
    recommend_by_cooccurrence,
    recommend_by_popularity,
    recommend,
)
from salesmart.learning.repeat_purchases import predict_repeat_purchases
from salesmart.learning.segments import segment_customers
from salesmart.learning.shipping_costs import estimate_costs
from salesmart.runtime import working_tables
from salesmart.schemas import RAW_LINE_SCHEMA, TYPED_LINE_SCHEMA
from tests.support import (
    NO_BROADCAST,
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
    spark_work,
)

CUTOFF_DATE = date(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    return runs.ModelRun(spark, str(tmp_path))


@pytest.fixture
def awkward_lines(spark, awkward_folder):
    return read_table(spark, awkward_folder, "staged_lines")


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_forecast_outperforms_prior_year_mean(spark, large_folder):
    forecasts_pdf = jobs.forecast_monthly_sales(spark, large_folder).toPandas()
    errors = (
        forecasts_pdf[["forecast_sales", "baseline_sales"]]
        .sub(forecasts_pdf.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales < errors.baseline_sales


def test_forecast_extrapolates_trend_and_seasonality(spark, run):
    def simulate_sales(year, month):
        return 100 * 1.1 ** (year - 2020 + month / 12) * (2 if month == 3 else 1)

    group = {"market": "M", "category": "C"}
    order_dates = [
        date(year, month, 9) for year in range(2020, 2024) for month in range(1, 13)
    ]
    lines = [
        group
        | {
            "order_date": order_date,
            "sales": simulate_sales(order_date.year, order_date.month),
        }
        for order_date in order_dates
    ]
    forecasts = collect_sorted_rows(
        forecast_sales(create_df(spark, TYPED_LINE_SCHEMA, lines), CUTOFF_DATE, run)
    )
    assert [row[2:4] for row in forecasts] == [
        (date(2024, month, 1), 0.0) for month in range(1, 7)
    ]
    assert forecasts[0][4] == pytest.approx(
        sum(simulate_sales(2023, month) for month in range(1, 13)) / 12
    )
    assert [row[5] for row in forecasts] == pytest.approx(
        [simulate_sales(2024, month) for month in range(1, 7)], rel=0.05
    )


def forecast_next_month(spark, run, *extra_orders):
    """Return next month's forecast by market, given one market with sales of 100 per month in 2023 plus ``extra_orders``."""
    orders = [("Steady", date(2023, month, 1)) for month in range(1, 13)] * 5 + list(
        extra_orders
    )
    lines = [
        {"market": market, "category": "C", "order_date": order_date, "sales": 20.0}
        for market, order_date in orders
    ]
    forecasts_df = forecast_sales(
        create_df(spark, TYPED_LINE_SCHEMA, lines), CUTOFF_DATE, run, horizon=1
    )
    return dict(collect_sorted_rows(forecasts_df.select("market", "forecast_sales")))


def test_history_older_than_ten_years_affects_level_and_trend(spark, run):
    forecasts = forecast_next_month(spark, run, ("Dormant", date(2012, 6, 1)))
    assert 0 < forecasts["Dormant"] < 1 and forecasts["Steady"] > 101


def test_forecast_is_robust_to_mistyped_year(spark, run):
    assert forecast_next_month(spark, run, ("Steady", date(23, 5, 1))) == {
        "Steady": pytest.approx(100)
    }


def test_forecast_does_not_leak_future_data(awkward_lines, run):
    with_future, without_future = (
        forecast_sales(lines_df, CUTOFF_DATE, run).drop("actual_sales").toArrow()
        for lines_df in (
            awkward_lines,
            awkward_lines.where(F.col("order_date") < CUTOFF_DATE),
        )
    )
    assert_same_table(with_future, without_future)
    assert all(
        0 <= value < math.inf for value in without_future["forecast_sales"].to_pylist()
    )


def test_loss_model_meets_holdout_auc_threshold_and_is_reusable(
    spark, large_folder, run
):
    predictions_pdf = losses.predict_losses(
        read_table(spark, large_folder, "order_export"), CUTOFF_DATE, run
    ).toPandas()
    auc = area_under_roc(predictions_pdf.is_loss, predictions_pdf.loss_probability)
    assert auc >= 0.9
    assert run.quality()["area_under_roc"] == pytest.approx(auc, abs=0.01)

    new_lines_df = losses.add_loss_features(
        create_df(spark, RAW_LINE_SCHEMA, [{"discount": "0"}, {"discount": "70%"}])
    )
    assert collect_sorted_rows(
        run.model().transform(new_lines_df).select("discount", "prediction")
    ) == [("0", 0.0), ("70%", 1.0)]


def test_loss_model_does_not_leak_holdout_labels(spark, awkward_folder, run):
    export_df = read_table(spark, awkward_folder, "order_export")
    is_profitable_holdout = F.col("order_date").endswith("2024") & (
        F.col("profit") == "0.2"
    )
    modified_profit = F.when(is_profitable_holdout, "-9").otherwise(F.col("profit"))
    original_predictions, modified_predictions = (
        losses.predict_losses(lines_df, CUTOFF_DATE, run).drop("is_loss").toArrow()
        for lines_df in (
            export_df,
            export_df.withColumns({"profit": modified_profit, "ship_date": F.lit("")}),
        )
    )
    assert_same_table(original_predictions, modified_predictions)
    assert all(
        0 <= value <= 1
        for value in original_predictions["loss_probability"].to_pylist()
    )


def test_rarest_value_of_high_cardinality_feature_affects_prediction(spark, run):
    def create_line(market, profit, year):
        return {
            "row_id": market,
            "market": market,
            "profit": profit,
            "order_date": f"1-1-{year}",
        }

    lines = [create_line(f"M{i}", "1", 2023) for i in range(600)] * 4 + [
        create_line("Rare", "-1", 2023)
    ] * 3
    lines += [create_line("M0", "1", 2024), create_line("Rare", "-1", 2024)]
    predictions_df = losses.predict_losses(
        create_df(spark, RAW_LINE_SCHEMA, lines), CUTOFF_DATE, run
    )
    assert collect_sorted_rows(
        predictions_df.select("row_id", F.round("loss_probability"))
    ) == [("M0", 0), ("Rare", 1)]


def test_shipping_estimates_outperform_flat_rate(spark, large_folder):
    lines_pdf = jobs.impute_shipping_cost(spark, large_folder).toArrow().to_pandas()
    train_pdf = lines_pdf[lines_pdf.line_role == "train"]
    test_pdf = lines_pdf[lines_pdf.line_role == "test"]
    flat_rate_costs = (
        test_pdf.sales * train_pdf.shipping_cost.sum() / train_pdf.sales.sum()
    )
    assert (test_pdf.predicted_cost - test_pdf.shipping_cost).abs().mean() <= 0.75 * (
        flat_rate_costs - test_pdf.shipping_cost
    ).abs().mean()


def test_shipping_estimates_do_not_leak_holdout_costs(awkward_lines, run):
    modified_cost = F.col("shipping_cost") * F.when(
        F.col("order_date") >= CUTOFF_DATE, 3
    ).otherwise(1)
    original_predictions, modified_predictions = (
        estimate_costs(lines_df, CUTOFF_DATE, run).drop("shipping_cost").toArrow()
        for lines_df in (
            awkward_lines,
            awkward_lines.withColumn("shipping_cost", modified_cost),
        )
    )
    assert_same_table(original_predictions, modified_predictions)
    assert original_predictions.num_rows == awkward_lines.where("sales > 0").count()
    assert all(
        0 < value < math.inf
        for value in original_predictions["predicted_cost"].to_pylist()
    )


def test_sub_category_classifier_meets_accuracy_threshold(spark, large_folder):
    products_pdf = (
        jobs.classify_new_products(spark, large_folder)
        .where("staged_sub_category != 'NULL'")
        .toPandas()
    )
    assert (
        products_pdf.predicted_sub_category == products_pdf.staged_sub_category
    ).mean() >= 0.7


def test_sub_category_classifier_handles_high_cardinality_labels(spark, run):
    products_df = spark.range(50_001).selectExpr(
        "string(id) AS product_id",
        "concat('Model m', id) AS product_name",
        "concat('S', id % 50000) AS sub_category",
    )
    lines = [
        {"product_id": "A", "product_name": "new MODEL M4711"},
        {"product_id": "B", "product_name": "unheard of"},
    ]
    predictions_df = suggest_sub_categories(
        create_df(spark, TYPED_LINE_SCHEMA, lines), products_df, run
    )
    assert collect_sorted_rows(
        predictions_df.select("product_id", "predicted_sub_category")
    ) == [("A", "S4711"), ("B", "S0")]


def test_segmentation_logs_non_convergence(awkward_lines, run, caplog):
    segment_customers(awkward_lines, run)
    assert "converged" not in caplog.text
    segment_customers(awkward_lines, run, max_iterations=1)
    assert "had not converged" in caplog.text


@pytest.mark.parametrize("size", ["sample", "large"])
def test_segments_have_low_within_cluster_variance(spark, request, size):
    customers_pdf = jobs.cluster_customers(
        spark, request.getfixturevalue(f"{size}_folder")
    ).toPandas()
    features = np.column_stack(
        [
            np.log1p(customers_pdf.order_count),
            np.log1p(customers_pdf.sales),
            customers_pdf.mean_discount,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers_pdf.cluster_no.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("count", [1, 9])
def test_customers_with_identical_features_share_a_segment(spark, run, count):
    lines = [
        {"customer_id": f"C{n}", "order_id": "O", "discount": 0.1}
        for n in range(count)
        for _ in range(n + 1)
    ]
    assert (
        segment_customers(create_df(spark, TYPED_LINE_SCHEMA, lines), run)
        .select("cluster_no")
        .distinct()
        .count()
        == 1
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, sample_folder):
    customers_pdf = jobs.predict_repeat_purchase(spark, sample_folder).toPandas()
    assert (
        area_under_roc(customers_pdf.ordered_again, customers_pdf.repeat_probability)
        >= 0.72
    )


def test_repeat_purchase_model_does_not_leak_future_data(awkward_lines, run):
    with_future, without_future = (
        predict_repeat_purchases(lines_df, CUTOFF_DATE, run).toArrow()
        for lines_df in (
            awkward_lines,
            awkward_lines.where(F.col("order_date") < CUTOFF_DATE),
        )
    )
    assert_same_table(
        with_future.drop_columns("ordered_again"),
        without_future.drop_columns("ordered_again"),
    )


def load_purchases(folder, date_predicate):
    sql = f"SELECT customer_id, product_id FROM staged_lines WHERE 'NULL' NOT IN (customer_id, product_id) AND {date_predicate}"
    purchases_by_customer = defaultdict(set)
    for customer, product in collect_sorted_rows(run_sql(sql, folder)):
        purchases_by_customer[customer].add(product)
    return purchases_by_customer


def rank_by_popularity(purchases_by_customer):
    buyer_counts = Counter(
        product for products in purchases_by_customer.values() for product in products
    )
    return sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))


def test_recommendations_outperform_popularity_baseline(spark, large_folder, run):
    recommendations = collect_sorted_rows(
        recommend(read_table(spark, large_folder, "staged_lines"), CUTOFF_DATE, run)
    )
    train_purchases = load_purchases(large_folder, "year(order_date) < 2024")
    holdout_purchases = load_purchases(large_folder, "year(order_date) >= 2024")
    popular_products = rank_by_popularity(train_purchases)
    model_hits = sum(
        product in holdout_purchases[customer]
        for customer, _, product in recommendations
    )
    baseline_hits = sum(
        len(
            holdout_purchases[customer].intersection(
                [
                    item
                    for item in popular_products[: len(products) + 10]
                    if item not in products
                ][:10]
            )
        )
        for customer, products in train_purchases.items()
    )
    assert run.quality() == {"model_hits": model_hits, "baseline_hits": baseline_hits}
    assert model_hits > baseline_hits


@pytest.mark.parametrize("piece_size", [1, 7, 1000])
def test_cooccurrence_is_independent_of_chunk_size_and_keeps_low_weight_edges(
    spark, piece_size
):
    """One customer buys 1,001 products in sequence, and 150 others each buy a best seller and one other product."""
    purchases = [
        ("Reseller", f"P{day}", CUTOFF_DATE + timedelta(day)) for day in range(1001)
    ]
    purchases += [
        (f"C{n}", product, CUTOFF_DATE)
        for n in range(150)
        for product in ("Hit", f"Q{n}")
    ]
    purchases_df = create_df(
        spark,
        {"customer_id": "string", "product_id": "string", "first_date": "date"},
        purchases,
    )
    edges_df = build_cooccurrence_edges(
        purchases_df, reach=2, min_count=1, piece_size=piece_size
    )
    pairs = [
        (f"P{day}", f"P{day + offset}")
        for offset in (1, 2)
        for day in range(1001 - offset)
    ]
    pairs += [("Hit", f"Q{n}") for n in range(150)]
    assert collect_sorted_rows(edges_df.drop("weight")) == sorted(
        pairs + [pair[::-1] for pair in pairs]
    )


def test_recommends_top_scoring_unpurchased_products(
    spark, awkward_folder, awkward_lines, run
):
    with settings(spark, NO_BROADCAST):
        recommendations = collect_sorted_rows(
            recommend(awkward_lines, CUTOFF_DATE, run)
        )
    edges = collect_sorted_rows(spark.read.parquet(f"{run.folder}/model"))
    train_purchases = load_purchases(awkward_folder, "year(order_date) < 2024")
    expected = []
    for customer, products in train_purchases.items():
        scores = Counter()
        for product, related_product, weight in edges:
            scores[related_product] += round(weight * 10**7) * (product in products)
        candidates = [
            product
            for product in rank_by_popularity(train_purchases)
            if product not in products
        ]
        top_products = sorted(candidates, key=lambda product: -scores[product])[:10]
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(top_products, start=1)
        ]
    assert recommendations == sorted(expected)


@pytest.mark.parametrize("weights", [range(3), range(1000)])
def test_top_k_search_with_small_initial_depth_matches_brute_force(spark, weights):
    rng, products = random.Random(5), range(1, 41)
    purchases_by_customer = {
        f"C{n}": rng.sample(products, rng.choice([1, 1, 2, 3, 8, 38, 40]))
        for n in range(300)
    }
    targets = {
        source: rng.sample(products, rng.choice([0, 1, 4, 35])) for source in products
    }
    edges = [
        (source, product, rng.choice(weights))
        for source in products
        for product in targets[source]
    ]
    expected = []
    for customer, purchased_products in purchases_by_customer.items():
        scores = Counter()
        for source, product, weight in edges:
            if source in purchased_products:
                scores[product] += weight
        top_products = sorted(
            set(products) - set(purchased_products),
            key=lambda product: (-scores.get(product, -1), product),
        )[:2]
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(top_products, start=1)
        ]

    purchases = [
        (customer, product)
        for customer, purchased_products in purchases_by_customer.items()
        for product in purchased_products
    ]
    purchases_df = create_df(
        spark, {"customer_id": "string", "place": "bigint"}, purchases
    )
    edges_df = create_df(
        spark, dict.fromkeys(["source", "place", "weight"], "bigint"), edges
    )
    with working_tables(spark, "picks") as store:
        recommendations_df = recommend_by_cooccurrence(
            purchases_df,
            edges_df,
            recommend_by_popularity(purchases_df, spark.range(len(products)), 2),
            2,
            store,
            depth=3,
        )
        assert collect_sorted_rows(
            recommendations_df.select("customer_id", "pick_no", "place")
        ) == sorted(expected)


def test_recommendations_avoid_join_fanout_on_best_seller(spark, run):
    """4,000 customers each buy a best seller and one of 2,000 other products."""
    purchases = [
        (f"C{n}", product, date(2023, 1, 1))
        for n in range(4000)
        for product in ("Hit", f"Q{n // 2:04}")
    ]
    lines_df = create_df(
        spark,
        {"customer_id": "string", "product_id": "string", "order_date": "date"},
        purchases,
    )
    with spark_work(spark) as metrics:
        recommendations_df = recommend(lines_df, CUTOFF_DATE, run)
    assert collect_sorted_rows(recommendations_df.where("customer_id = 'C0'")) == [
        ("C0", n, f"Q{n:04}") for n in range(1, 11)
    ]
    assert recommendations_df.count() == 40_000
    assert 0 < metrics["shuffled_rows"] < 4000 * 2000 / 5


def test_injected_outliers_rank_first_with_expected_reasons(spark):
    def create_line(
        row_id,
        product="cheap",
        price=10.0,
        quantity=2,
        discount=0.0,
        shipping_share=0.1,
    ):
        sales = price * quantity * (1 - discount)
        measures = {
            "sales": sales,
            "quantity": quantity,
            "discount": discount,
            "shipping_cost": sales * shipping_share,
        }
        return {"row_id": row_id, "product_id": product, "market": "M"} | measures

    inliers = [create_line(100 + n, quantity=1 + n % 3) for n in range(30)]
    inliers += [create_line(200 + n, "dear", 5000.0) for n in range(10)] + [
        {"row_id": 300}
    ]
    outliers = [
        create_line(1, price=100.0),
        create_line(2, quantity=500),
        create_line(3, discount=0.9),
        create_line(4, shipping_share=5.0),
    ]
    lines_df = create_df(spark, TYPED_LINE_SCHEMA, inliers + outliers)
    ranked_rows = collect_sorted_rows(
        rank_outliers(lines_df).select("review_rank", "row_id", "reason")
    )

    assert [rank for rank, _, _ in ranked_rows] == list(
        range(1, len(inliers + outliers) + 1)
    )
    assert dict(row[1:] for row in ranked_rows[:4]) == {
        1: "price",
        2: "quantity",
        3: "discount",
        4: "shipping_cost",
    }
