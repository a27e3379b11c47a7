"""Evaluate the ML models on held-out data or against reference implementations."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.lakehouse.validation import filter_accepted
from tallyhouse.learning import queries
from tallyhouse.learning.cancellation import predict_cancellation_risk
from tallyhouse.learning.categories import suggest_categories
from tallyhouse.learning.segments import segment_accounts
from tests.rows import (
    create_bronze_df,
    record,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.shop import FEBRUARY, JANUARY, Shop


def test_category_model_beats_majority_class_baseline_on_held_out_products(
    spark, larger_sample_dir
):
    products = queries.learn_product_category(spark, larger_sample_dir).collect()
    ((majority_class, _),) = Counter(
        row.known_category for row in products if row.data_role == "train"
    ).most_common(1)
    held_out = [row for row in products if row.data_role == "test"]

    accuracy = np.mean(
        [row.predicted_category == row.known_category for row in held_out]
    )

    assert len(held_out) >= 30
    assert (
        accuracy
        >= np.mean([row.known_category == majority_class for row in held_out]) + 0.2
    )
    assert all(1 / 3 <= row.confidence <= 1 for row in products)


def test_category_model_trains_only_on_older_products_and_predicts_for_any_name(spark):
    shop = Shop(spark)
    for product_id, name in enumerate(["SCARF", "scarf", "Scarf 2", "", "Unheard"], 20):
        shop.products[product_id] = (name, "tech", Decimal(1), FEBRUARY)

    predictions_df = suggest_categories(
        shop.extract(FEBRUARY).products, test_from=JANUARY
    )

    predictions = dict(
        collect_sorted_rows(predictions_df, "product_id", "predicted_category")
    )
    assert [predictions[product_id] for product_id in (20, 21, 22)] == ["Clothing"] * 3
    assert (
        predictions.keys() == shop.products.keys() and None not in predictions.values()
    )


def test_cancellation_risk_meets_auc_and_calibration_thresholds_on_held_out_orders(
    spark, larger_sample_dir
):
    orders = (
        queries.learn_order_cancellation(spark, larger_sample_dir)
        .where("data_role = 'test'")
        .toPandas()
    )
    cancelled_scores, completed_scores = (
        orders.cancel_probability[orders.is_cancelled == label].values
        for label in (True, False)
    )

    roc_auc = (np.sign(cancelled_scores[:, None] - completed_scores).mean() + 1) / 2

    assert roc_auc >= 0.6
    assert orders.cancel_probability.mean() == pytest.approx(
        orders.is_cancelled.mean(), abs=0.06
    )


def test_cancellation_risk_is_valid_probability_on_edge_case_orders(spark, awkward_dir):
    risks = collect_sorted_values(
        queries.learn_order_cancellation(spark, awkward_dir), "cancel_probability"
    )
    assert risks and all(0 <= risk <= 1 for risk in risks)


def test_cancellation_risk_falls_back_to_base_rate_without_cancelled_training_orders(
    spark,
):
    extract = Shop(spark).extract(JANUARY)
    risks_df = predict_cancellation_risk(
        extract.orders, extract.order_items, test_from=datetime(2025, 1, 6)
    )
    assert collect_sorted_rows(risks_df) == [
        (100, False, "train", 1 / 3),
        (101, True, "test", 1 / 3),
        (102, None, "open", 1 / 3),
    ]


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_segments_are_compact_and_accounts_are_assigned_to_nearest_centroid(
    spark, request, folder
):
    accounts = queries.learn_account_segments(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = np.column_stack(
        [
            np.log(accounts.transaction_count),
            accounts.deposit_share,
            accounts.mean_log_amount,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(accounts.segment) == {0, 1, 2, 3}

    centroids = np.array(
        [features[accounts.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert np.mean(squared_distances.argmin(axis=1) == accounts.segment) >= 0.95
    assert (
        squared_distances[np.arange(len(features)), accounts.segment].sum()
        <= (features**2).sum() / 2
    )


@pytest.mark.parametrize(
    "amounts, segments",
    [(["5"], 1), (["5"] * 6, 1), (["5"] * 40 + ["6", "7", "900"], 4)],
)
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, amounts, segments):
    bronze_df = create_bronze_df(
        spark,
        *(record(f"T{i}", f"AC{i}", amount=amount) for i, amount in enumerate(amounts)),
    )
    assert set(
        collect_sorted_values(segment_accounts(filter_accepted(bronze_df)), "segment")
    ) == set(range(segments))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_forecast_matches_least_squares_fit_on_training_days(spark, request, folder):
    forecast = queries.learn_daily_sales_forecast(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert forecast.groupby("category").size().to_dict() == {
        "Appliance": 974,
        "Clothing": 974,
        "Technology": 974,
    }
    assert forecast.units.sum() > 0

    for _, daily_sales in forecast.groupby("category"):
        start_date = daily_sales.sales_date.min()
        features = np.array(
            [
                [(day - start_date).days, *np.eye(7)[day.weekday()]]
                for day in daily_sales.sales_date
            ]
        )
        weights = np.linalg.lstsq(
            features[daily_sales.is_training],
            daily_sales.units[daily_sales.is_training],
        )[0]
        assert daily_sales.predicted_units.values == pytest.approx(
            features @ weights, abs=1e-8
        )
