"""Revenue forecasting, return risk prediction and product segmentation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    rint,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from martkit.functions.numbers import MONEY_TOTAL, sum_money, safe_divide, sum_where
from martkit.functions.text import folded_label
from martkit.operators.joins import join_dimension
from martkit.operators.learning import (
    assign_segments,
    fit_logistic,
    estimate_group_effects,
    probability,
)
from martkit.operators.reuse import materialize
from martkit.plans.commerce.sales import (
    ShopTables,
    compute_daily_totals,
    line_value,
    get_sale_lines,
    with_category,
)

# The forecast level is the median of five weeks; weekday seasonality is estimated from half a year.
LEVEL_WEEKS = 5
SEASONALITY_WEEKS = 26
# With this many lines in those weeks, a category's seasonality has equal weight with the prior.
SEASONALITY_PRIOR_LINES = 140

# Discounts are bucketed in steps of two percent so that training lines can be pre-aggregated.
DISCOUNT_STEP = 0.02


def forecast_revenue(
    shop: ShopTables, train_end_date: date, horizon_days: int
) -> DataFrame:
    """Return each category's forecast and actual revenue for the days after ``train_end_date``.

    The forecast is the category's median recent weekly revenue times the weekday's share of its
    lines, so both factors are robust to a single high-value sale. For categories with few lines, the
    weekday shares shrink toward a uniform distribution.
    """
    forecast_start = train_end_date + timedelta(days=1)
    forecast_end = train_end_date + timedelta(days=horizon_days)
    history = shop.ordered(before=forecast_end + timedelta(days=1))
    daily_totals = materialize(
        with_category(get_sale_lines(history.orders, history.items), shop.products)
        .groupBy("category", "metric_date")
        .agg(sum_money(line_value()).alias("revenue"), count("*").alias("lines"))
    )
    weeks_ago = floor(datediff(lit(train_end_date), "metric_date") / 7)
    weekday = F.weekday("metric_date")
    weekly_revenue = [
        sum_where(weeks_ago == offset, "revenue") for offset in range(LEVEL_WEEKS)
    ]
    weekday_lines = [
        sum_where((weeks_ago < SEASONALITY_WEEKS) & (weekday == n), "lines")
        for n in range(7)
    ]
    category_profiles = (
        daily_totals.filter(weeks_ago >= 0)
        .groupBy("category")
        .agg(
            sort_array(array(*weekly_revenue))[LEVEL_WEEKS // 2].alias("usual_week"),
            sum_where(weeks_ago < SEASONALITY_WEEKS, "lines").alias("all_lines"),
            array(*weekday_lines).alias("weekday_lines"),
        )
    )
    forecast_dates = explode(sequence(lit(forecast_start), lit(forecast_end)))
    weekday_share = (get("weekday_lines", weekday) + SEASONALITY_PRIOR_LINES / 7) / (
        col("all_lines") + SEASONALITY_PRIOR_LINES
    )
    return (
        category_profiles.withColumn("metric_date", forecast_dates)
        .join(daily_totals, ["category", "metric_date"], "left")
        .select(
            "category",
            col("metric_date").alias("forecast_date"),
            zeroifnull("revenue").cast(MONEY_TOTAL).alias("actual_revenue"),
            (col("usual_week") * weekday_share).alias("forecast_revenue"),
        )
    )


def _get_labeled_lines(shop: ShopTables) -> DataFrame:
    """Return sale lines with a non-null ``returned`` label, normalizing the payment method."""
    lines = get_sale_lines(shop.orders, shop.items).dropna(subset=["returned"])
    return lines.withColumn("payment_method", folded_label("payment_method"))


def _with_product_and_discount(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add product columns and the bucketed discount. Free lines count as gifts, not discounts."""
    price_ratio = when(
        least("price", "list_price") > 0, safe_divide("price", "list_price")
    )
    discount_bucket = rint(greatest(1 - price_ratio, lit(0.0)) / DISCOUNT_STEP)
    enriched_lines = join_dimension(lines, products, ["product_id"], "inner")
    return enriched_lines.withColumn("discount", discount_bucket * DISCOUNT_STEP)


def predict_return_risk(shop: ShopTables, score_from: date) -> DataFrame:
    """Train on orders before ``score_from`` and score the order lines from that date onward.

    A logistic regression uses category, payment method and discount as features. Residual
    per-product effects are kept in a DataFrame, so the model does not grow with the product count.
    """
    products = shop.products.select(
        "product_id",
        lower("category").alias("category"),
        col("price").alias("list_price"),
    )
    training_lines = _get_labeled_lines(shop.ordered(before=score_from))
    line_counts = training_lines.groupBy(
        "product_id", "price", "payment_method", "returned"
    ).count()
    training_df = materialize(_with_product_and_discount(line_counts, products))
    model = fit_logistic(
        training_df, "returned", "count", ["category", "payment_method"], ["discount"]
    )
    product_effects = estimate_group_effects(
        model.with_log_odds(training_df), "product_id", "returned", "count"
    )
    products_with_effects = products.join(product_effects, "product_id", "left")
    scoring_df = _with_product_and_discount(
        _get_labeled_lines(shop.ordered(since=score_from)), products_with_effects
    )
    return_probability = probability(col("log_odds") + zeroifnull("effect"))
    return model.with_log_odds(scoring_df).select(
        "order_item_id", "returned", return_probability.alias("return_probability")
    )


def segment_products(shop: ShopTables, num_segments: int) -> DataFrame:
    """Cluster products with at least one sale by revenue, sales frequency and return rate."""
    product_profiles = (
        compute_daily_totals(shop.orders, shop.items)
        .groupBy("product_id")
        .agg(
            count("*").alias("selling_days"),
            sum_money("gross_revenue").alias("gross_revenue"),
            safe_divide(F.sum("returned_units"), F.sum("total_units")).alias(
                "return_rate"
            ),
        )
        .join(shop.products, "product_id", "left_semi")
    )
    features = [log1p("gross_revenue"), log("selling_days"), col("return_rate")]
    return assign_segments(materialize(product_profiles), features, num_segments)
