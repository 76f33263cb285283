"""Tests for models and sketches, evaluated on held-out data or against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, lower, to_date, when

from martkit.operators.learning import assign_segments
from martkit.plans.claims import expected_sql as claims_sql
from martkit.plans.claims import jobs as claims
from martkit.plans.claims import patients
from martkit.plans.commerce import expected_sql as commerce_sql
from martkit.plans.commerce import jobs as commerce
from martkit.plans.commerce import models
from martkit.plans.commerce.sales import ShopTables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

parametrize_datasets = pytest.mark.parametrize(
    "data", ["large_data", "odd_data", "empty_data"]
)
JULY = date(2024, 7, 1)


@pytest.fixture
def folder(request, data):
    return request.getfixturevalue(data)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@parametrize_datasets
def test_denial_model_scores_all_adjudicated_holdout_claims(spark, data, folder):
    scored_df = claims.claim_denial_model(spark, folder)
    holdout_sql = f"""
        SELECT claim_id, (lower(claim_status) = 'denied')::INT AS denied
        FROM ({claims_sql.CLAIMS_CLEAN_LOAD})
        WHERE service_date >= '2024-07-01' AND lower(claim_status) IN ('approved', 'denied')"""
    assert_matches_sql(scored_df.drop("denial_probability"), folder, holdout_sql)
    pdf = scored_df.toPandas()
    assert pdf.denial_probability.between(0, 1).all()
    if data == "large_data":
        assert compute_roc_auc(pdf.denied, pdf.denial_probability) >= 0.72
        assert abs(pdf.denied.mean() - pdf.denial_probability.mean()) <= 0.02


@parametrize_datasets
def test_return_model_scores_all_holdout_order_items(spark, data, folder):
    scored_df = commerce.return_risk_model(spark, folder)
    holdout_sql = f"""SELECT order_item_id, returned FROM ({commerce_sql.CATEGORY_LINES})
                WHERE order_date >= '2024-07-01' AND returned IS NOT NULL"""
    assert_matches_sql(scored_df.drop("return_probability"), folder, holdout_sql)
    pdf = scored_df.toPandas()
    assert pdf.return_probability.between(0, 1).all()
    if data == "large_data":
        assert compute_roc_auc(pdf.returned, pdf.return_probability) >= 0.75
        assert abs(pdf.returned.mean() - pdf.return_probability.mean()) <= 0.01


def test_denial_model_has_no_leakage_from_approved_amounts_or_holdout_labels(
    spark, tiny_data
):
    enriched_df = claims.claims_demographics(spark, tiny_data)
    status = lower("claim_status")
    flipped_status = when(status == "denied", "approved").when(
        status == "approved", "denied"
    )
    altered_df = enriched_df.withColumns(
        {
            "claim_status": when(col("service_date") >= JULY, flipped_status).otherwise(
                status
            ),
            **dict.fromkeys(["approved_amount", "is_approved", "is_denied"], lit(0)),
        }
    )
    scored_dfs = (
        patients.predict_denial_risk(df, JULY).drop("denied")
        for df in (enriched_df, altered_df)
    )
    assert_same_rows(*(scored_df.collect() for scored_df in scored_dfs))


def test_return_model_has_no_leakage_from_return_reasons_or_holdout_labels(
    spark, tiny_data
):
    shop = ShopTables.read(spark, tiny_data)
    is_holdout = to_date("order_date") >= JULY
    items_df = shop.items.join(shop.orders, "order_id").withColumns(
        {"returned": col("returned") != is_holdout, "return_reason": lit("broken")}
    )
    altered_shop = ShopTables(
        shop.orders, items_df.select(*shop.items.columns), shop.products
    )
    scored_dfs = (
        models.predict_return_risk(tables, JULY).drop("returned")
        for tables in (shop, altered_shop)
    )
    assert_same_rows(*(scored_df.collect() for scored_df in scored_dfs))


def test_denial_probability_defaults_to_half_without_training_data(spark, tiny_data):
    scored_df = claims.claim_denial_model(
        spark, tiny_data, score_from=JULY.replace(year=1900)
    )
    assert collect_sorted_rows(scored_df.select("denial_probability").distinct()) == [
        (0.5,)
    ]


@parametrize_datasets
def test_forecast_error_is_bounded_relative_to_trailing_mean_baseline(
    spark, data, folder
):
    forecast_df = commerce.category_revenue_forecast(spark, folder)
    actuals_sql = f"""
        WITH lines AS ({commerce_sql.CATEGORY_LINES})
        SELECT category, metric_date AS forecast_date,
               coalesce(sum(line_value), 0)::DECIMAL(28,2) AS actual_revenue
        FROM (SELECT category, DATE '2024-11-01' + unnest(range(28))::INT AS metric_date
              FROM (SELECT DISTINCT category FROM lines WHERE metric_date < '2024-11-01'))
        LEFT JOIN lines USING (category, metric_date) GROUP BY ALL"""
    assert_matches_sql(forecast_df.drop("forecast_revenue"), folder, actuals_sql)
    baseline_sql = f"""SELECT category, sum(line_value) / 28 FROM ({commerce_sql.CATEGORY_LINES})
                 WHERE metric_date BETWEEN '2024-10-04' AND '2024-10-31' GROUP BY ALL"""
    means = dict(run_sql(folder, baseline_sql)[1])
    rows = forecast_df.collect()
    assert all(0 <= row.forecast_revenue < np.inf for row in rows)
    forecast_error = sum(
        abs(row.forecast_revenue - float(row.actual_revenue)) for row in rows
    )
    baseline_error = sum(
        abs(means.get(row.category, 0) - float(row.actual_revenue)) for row in rows
    )
    assert forecast_error <= (0.7 if data == "large_data" else 1.2) * baseline_error


def test_forecast_has_no_leakage_from_future_orders(spark, tiny_data):
    shop = ShopTables.read(spark, tiny_data)
    forecasts = (
        models.forecast_revenue(tables, JULY, 28).drop("actual_revenue").collect()
        for tables in (shop, shop.ordered(before=JULY.replace(day=2)))
    )
    assert_same_rows(*forecasts)


@pytest.mark.parametrize("data", ["large_data", "tiny_data", "odd_data"])
def test_products_are_assigned_to_nearest_centroid(spark, folder):
    segmented_df = commerce.product_segments(spark, folder)
    profiles_sql = f"""
        SELECT product_id, count(*) AS selling_days,
               sum(gross_revenue)::DECIMAL(28,2) AS gross_revenue,
               sum(returned_units) / sum(total_units) AS return_rate
        FROM ({commerce_sql.DAILY_SALES}) SEMI JOIN products USING (product_id) GROUP BY ALL"""
    assert_matches_sql(segmented_df.drop("segment"), folder, profiles_sql)
    pdf = segmented_df.toPandas()
    revenue = pdf.gross_revenue.astype(float)
    features = np.column_stack(
        [np.log1p(revenue), np.log(pdf.selling_days), pdf.return_rate]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_squared_distances = squared_distances[
        np.arange(len(features)), pdf.segment - 1
    ]
    assert (assigned_squared_distances <= squared_distances.min(axis=1)).mean() >= 0.98
    assert assigned_squared_distances.sum() <= (features**2).sum() / 2


@pytest.mark.parametrize(
    "values",
    [[], [3.0] * 4, [1.0, 1.0, 2.0, 9.0], [0.0] * 500 + [1e-3, 2e-3, 3e-3, 1e3]],
)
def test_up_to_five_distinct_points_get_separate_segments(spark, values):
    df = spark.createDataFrame(
        [(value, 0.1) for value in values], "x double, constant double"
    )
    segmented_df = assign_segments(df, [col("x"), col("constant")], 5)
    expected = [
        (value, segment) for segment, value in enumerate(sorted(set(values)), start=1)
    ]
    assert (
        collect_sorted_rows(segmented_df.select("x", "segment").distinct()) == expected
    )


@parametrize_datasets
def test_buyer_estimates_are_within_five_percent(spark, folder):
    exact = {
        row[:2]: row[2:]
        for row in run_sql(folder, commerce_sql.EXACT_BUYERS_BY_CATEGORY)[1]
    }
    estimates = commerce.approx_buyers_by_category(spark, folder).collect()
    actual = {row[:2]: row[2:] for row in estimates}
    assert actual.keys() == exact.keys()
    for key, (line_count, buyer_count) in exact.items():
        assert actual[key] == (line_count, pytest.approx(buyer_count, rel=0.05, abs=2))


@parametrize_datasets
def test_frequent_products_are_found_within_error_bounds(spark, folder):
    exact_counts = dict(
        run_sql(folder, "SELECT product_id, count(*) FROM order_items GROUP BY ALL")[1]
    )
    total = sum(exact_counts.values())
    actual = commerce.approx_frequent_products(spark, folder).collect()
    frequent_ids = {
        key for key, line_count in exact_counts.items() if line_count >= 0.005 * total
    }
    assert frequent_ids <= {row.product_id for row in actual}
    for product_id, approx_lines, total_lines in actual:
        assert total_lines == total and exact_counts[product_id] >= 0.004 * total
        assert abs(approx_lines - exact_counts[product_id]) <= 0.001 * total


@parametrize_datasets
def test_billed_percentiles_are_input_values_within_rank_tolerance(spark, folder):
    amounts_sql = f"""SELECT lower(service_type), list_sort(list(billed_amount))
                FROM ({claims_sql.CLAIMS_CLEAN_LOAD}) WHERE billed_amount IS NOT NULL GROUP BY 1"""
    sorted_amounts = dict(run_sql(folder, amounts_sql)[1])
    actual = claims.approx_claim_amount_percentiles(spark, folder).collect()
    assert {row[0]: row[1] for row in actual} == {
        key: len(sorted_amounts[key]) for key in sorted_amounts
    }
    for service_type, size, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(sorted_amounts[service_type], estimate)
            upper_rank = bisect_right(sorted_amounts[service_type], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * size
                and upper_rank >= (quantile - 0.002) * size
            )
