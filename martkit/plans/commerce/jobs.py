"""Job entry points for the commerce warehouse.

Each job reads its tables from ``data_dir``. Jobs that write tables use ``output_dir``, or a
temporary directory if none is given. Jobs that need the mart read it from ``mart_dir``, or compute
it from the shop tables if none is given.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martkit.operators.joins import semi_join
from martkit.operators.sketches import frequent_values
from martkit.operators.validation import (
    LoadValidationError,
    filter_accepted,
    raise_on_rejects,
    filter_rejected,
    with_reject_reason,
)
from martkit.plans.commerce import (
    customers,
    dashboard,
    dimension,
    integrity,
    mart,
    models,
    pricing,
    reports,
    trends,
)
from martkit.plans.commerce.mart_loads import MartLoader
from martkit.plans.commerce.sales import (
    ShopTables,
    compute_daily_totals,
    get_sale_lines,
)
from martkit.plans.commerce.schema import (
    DASHBOARD_EXTRACT,
    MART,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_ARCHIVE,
    PRODUCT_HISTORY,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from martkit.plans.commerce.warehouse import DASHBOARD_VIEW, DATABASE, Warehouse
from martkit.sources.catalog import publish_view
from martkit.sources.changes import changing
from martkit.sources.csv_files import read_csv
from martkit.sources.folders import resolve_output_folder, is_same_folder
from martkit.sources.loads import load_validated, receive
from martkit.sources.readers import read_partitioned, read_table, filter_date_range
from martkit.sources.tables import Table, write_reports, export_csv, overwrite_table

# Default run date: the close of the 2024 business year.
YEAR_END = date(2024, 12, 31)

LAST_WEEK_VIEW = "vw_product_performance_7d"


def _load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, strict: bool
) -> Warehouse:
    folder = resolve_output_folder(spark, output_dir)
    if is_same_folder(spark, data_dir, folder):
        raise ValueError(
            "the load would replace the raw tables; choose another output folder"
        )
    raw_tables = (
        receive(spark, data_dir, spec, folder, strict)
        for spec in (ORDERS, ORDER_ITEMS, PRODUCTS)
    )
    warehouse = Warehouse(spark, folder)
    warehouse.load(ShopTables(*raw_tables), strict)
    return warehouse


def _read_orders_and_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, spec) for spec in (ORDERS, ORDER_ITEMS)]


def commerce_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = YEAR_END,
    database: str = DATABASE,
    strict: bool = False,
) -> DataFrame:
    """Set up the warehouse: validated tables, the first daily mart load and the dashboard view.

    Existing tables are overwritten. Every input row is loaded or quarantined with a reject reason;
    with ``strict``, any rejected row leaves all tables unchanged. The resulting mart holds only one
    week of history, so the returned dashboard omits year-over-year growth.
    """
    warehouse = _load_warehouse(spark, data_dir, output_dir, strict)
    warehouse.mart.clear()
    warehouse.mart.load_week(warehouse.shop, run_date)
    return warehouse.publish(database).drop("yoy_growth")


def commerce_warehouse_publish(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Register a built warehouse's four tables in the catalog and publish its dashboard view.

    Run this once per application; its subsequent loads keep the tables and the view up to date.
    """
    return Warehouse(spark, data_dir).publish(database)


def commerce_tables_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reload the warehouse's products, orders and order lines, and count their rows by outcome.

    Unlike a full build, this leaves the mart unchanged. An outcome is ``loaded`` or the name of the
    violated rule.
    """
    return integrity.count_load_outcomes(
        spark, _load_warehouse(spark, data_dir, output_dir, strict).folder
    )


def commerce_validated_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    delivery: int,
    strict: bool = False,
) -> DataFrame:
    """Append one delivery of orders and order lines, and audit all rows received so far.

    Rows are validated against existing keys and parent rows, and previously orphaned lines are
    retried. Use increasing delivery numbers. With ``strict``, any rejected row leaves all tables
    unchanged.
    """
    raw_tables = (
        receive(spark, data_dir, spec, output_dir, strict)
        for spec in (ORDERS, ORDER_ITEMS)
    )
    Warehouse(spark, output_dir).append(*raw_tables, delivery, strict)
    return integrity.audit_delivered_rows(spark, output_dir)


def commerce_nightly_run(
    spark: SparkSession, data_dir: str, output_dir: str, run_date: date
) -> DataFrame:
    """Incrementally load the nightly product updates, orders and order lines into a warehouse.

    History is not reloaded, and only the mart's last week is rewritten. Returns the dashboard.
    """
    specs = (ORDERS, ORDER_ITEMS, PRODUCT_UPDATES)
    raw_tables = (receive(spark, data_dir, spec, output_dir) for spec in specs)
    return Warehouse(spark, output_dir).run_night(*raw_tables, run_date)


def commerce_constraint_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the violations of each value, length and foreign key constraint before a load.

    ``commerce_constraint_violations`` lists the violating rows. With ``strict``, any violation
    raises ``LoadValidationError``.
    """
    report = integrity.build_constraint_report(ShopTables.read(spark, data_dir))
    violated_rules = report.filter(col("violations") > 0).select(
        "rule_name", "violations"
    )
    if strict and (violations := dict(violated_rules.collect())):
        raise LoadValidationError("the shop tables", violations)
    return report


def commerce_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid rows in the shop tables, once per violated constraint."""
    return integrity.find_constraint_violations(ShopTables.read(spark, data_dir))


def order_item_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines whose order or product does not exist."""
    return integrity.find_orphan_lines(ShopTables.read(spark, data_dir))


def product_performance_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_before: date | None = None,
) -> DataFrame:
    """Rebuild the mart from the full history and return it.

    With ``loaded_before``, rebuild it as of that date, using only the lines loaded before then.
    """
    shop = ShopTables.read(spark, data_dir)
    if loaded_before is not None:
        shop = shop.loaded_before(loaded_before)
    folder = resolve_output_folder(spark, output_dir)
    MartLoader(spark, folder).backfill(shop)
    return read_table(spark, folder, MART)


def product_performance_daily_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = YEAR_END,
    read_days: int = mart.READ_LOOKBACK.days,
    store_days: int = mart.WRITE_LOOKBACK.days,
) -> DataFrame:
    """Recompute the last week, upsert it into the stored mart, and return the full mart.

    Older rows are not updated for late-arriving lines, and rows are never deleted, even if their
    orders have since been cancelled. Moving averages look back only ``read_days`` from the run date,
    so the oldest days written use truncated windows. ``mart_drift_audit`` reports the resulting
    drift.
    """
    folder = resolve_output_folder(spark, output_dir)
    shop = ShopTables.read(spark, data_dir)
    MartLoader(spark, folder).load_week(
        shop, run_date, timedelta(read_days), timedelta(store_days)
    )
    return read_table(spark, folder, MART)


def product_performance_yesterday_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = YEAR_END,
) -> DataFrame:
    """Upsert only the day before the run date into the stored mart, and return the full mart."""
    folder = resolve_output_folder(spark, output_dir)
    MartLoader(spark, folder).load_yesterday(ShopTables.read(spark, data_dir), run_date)
    return read_table(spark, folder, MART)


def product_performance_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: date = date(2024, 12, 22),
    last_run: date = YEAR_END,
    runs_per_step: int = 7,
) -> DataFrame:
    """Replay missed daily loads in date order, and return the mart with ``last_run_date``.

    Each run uses only the lines that had arrived by its date. Completed dates are checkpointed every
    ``runs_per_step`` runs, and an interrupted job resumes at the first incomplete date. Rows already
    written by a later run are not overwritten.
    """
    loader = MartLoader(spark, resolve_output_folder(spark, output_dir))
    loader.catch_up(
        ShopTables.read(spark, data_dir), first_run, last_run, runs_per_step
    )
    return loader.table.read().select(*MART.columns, "last_run_date")


def product_performance_by_units(
    spark: SparkSession, data_dir: str, run_date: date = YEAR_END
) -> DataFrame:
    """Compute last week's metrics across all order statuses, with unit-based inventory days."""
    return mart.compute_performance_by_units(ShopTables.read(spark, data_dir), run_date)


def mart_drift_audit(spark: SparkSession, data_dir: str, mart_dir: str) -> DataFrame:
    """Find mart rows that are missing, stale, or averaged over a truncated window."""
    return mart.find_drifted_rows(
        read_table(spark, mart_dir, MART),
        mart.build_full_mart(ShopTables.read(spark, data_dir)),
    )


def mart_integrity_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reload the products, validate the stored mart, and list its rows with no matching product.

    The dashboard would silently drop these orphan rows. Violation counts per rule are written to
    ``reports/mart_violations``. If no mart exists, it is backfilled first. With ``strict``, a reload
    that would leave orphan rows raises ``LoadValidationError`` and keeps the existing products.
    """
    folder = resolve_output_folder(spark, output_dir)
    if not MartLoader(spark, folder).table.was_written:
        product_performance_backfill(spark, data_dir, folder)
    mart_df = read_table(spark, folder, MART)
    with changing(spark, folder) as change:
        raw_products = receive(spark, data_dir, PRODUCTS, folder)
        reloaded_products = load_validated(
            raw_products, PRODUCTS, folder, change=change
        )
        if strict:
            raise_on_rejects(
                PRODUCTS.name,
                filter_rejected(
                    with_reject_reason(
                        mart_df, MART, {PRODUCTS.name: reloaded_products}
                    )
                ),
            )
    products = read_table(spark, folder, PRODUCTS)
    write_reports(
        spark,
        folder,
        {"mart_violations": integrity.count_mart_violations(mart_df, products)},
    )
    return integrity.find_orphan_mart_rows(mart_df, products)


def _read_or_build_mart(
    spark: SparkSession, data_dir: str, mart_dir: str | None
) -> DataFrame:
    if mart_dir is None:
        return mart.build_full_mart(ShopTables.read(spark, data_dir))
    return read_table(spark, mart_dir, MART)


def _get_mart_keys(
    spark: SparkSession, data_dir: str, mart_dir: str | None, since: date | None = None
) -> DataFrame:
    """Return the mart's keys from ``since`` onward, without computing any measures."""
    if mart_dir is not None:
        mart_df = filter_date_range(
            read_partitioned(spark, mart_dir, MART), "metric_date", since
        )
        return mart_df.select(*MART.key)
    shop = ShopTables.read(spark, data_dir)
    recent_shop = shop.ordered(since) if since else shop
    return (
        get_sale_lines(recent_shop.orders, recent_shop.items)
        .select(*MART.key)
        .distinct()
    )


def _build_dashboard_for_products(
    spark: SparkSession, data_dir: str, mart_dir: str | None, shown: DataFrame
) -> DataFrame:
    """Build the dashboard for only the products in ``shown``, using their full history."""
    products = read_table(spark, data_dir, PRODUCTS)
    if mart_dir is None:
        selected_products = semi_join(products, shown, ["product_id"])
        mart_df = mart.build_full_mart(
            ShopTables(*_read_orders_and_lines(spark, data_dir), selected_products)
        )
    else:
        mart_df = semi_join(read_table(spark, mart_dir, MART), shown, ["product_id"])
    return dashboard.build_dashboard(mart_df, products)


def product_dashboard(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Publish the full mart with labels, flags and growth as ``vw_product_dashboard``."""
    dashboard_df = dashboard.build_dashboard(
        _read_or_build_mart(spark, data_dir, mart_dir),
        read_table(spark, data_dir, PRODUCTS),
    )
    return publish_view(dashboard_df, DASHBOARD_VIEW, data_dir, mart_dir)


def product_performance_7d(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_date: date = YEAR_END,
) -> DataFrame:
    """Publish the mart's last week with year-over-year growth as ``vw_product_performance_7d``."""
    recent_keys = _get_mart_keys(
        spark, data_dir, mart_dir, run_date - mart.WRITE_LOOKBACK
    )
    last_week_df = dashboard.filter_last_week(
        _build_dashboard_for_products(spark, data_dir, mart_dir, recent_keys), run_date
    )
    return publish_view(last_week_df, LAST_WEEK_VIEW, data_dir, mart_dir)


def dashboard_latest_rows(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None, count: int = 100
) -> DataFrame:
    """Return the latest dashboard rows for spot-checking after a load."""
    products = read_table(spark, data_dir, PRODUCTS)
    mart_keys = _get_mart_keys(spark, data_dir, mart_dir).join(
        products, "product_id", "left_semi"
    )
    dashboard_df = _build_dashboard_for_products(
        spark, data_dir, mart_dir, dashboard.get_latest_rows(mart_keys, count)
    )
    return dashboard.get_latest_rows(dashboard_df, count)


def weekly_product_alerts(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_date: date = YEAR_END,
) -> DataFrame:
    """List the products with a returns or inventory alert this week."""
    mart_df = (
        read_partitioned(spark, mart_dir, MART)
        if mart_dir
        else _read_or_build_mart(spark, data_dir, None)
    )
    last_week_df = filter_date_range(
        mart_df, "metric_date", run_date - mart.WRITE_LOOKBACK
    )
    dashboard_df = dashboard.build_dashboard(
        last_week_df, read_table(spark, data_dir, PRODUCTS)
    )
    return dashboard.get_weekly_alerts(dashboard_df, run_date)


def dashboard_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Export the labeled mart as CSV, overwriting any previous extract, and read it back."""
    products = read_table(spark, data_dir, PRODUCTS)
    labeled_df = dashboard.with_labels(
        _read_or_build_mart(spark, data_dir, mart_dir), products
    )
    path = export_csv(
        spark, resolve_output_folder(spark, output_dir), DASHBOARD_EXTRACT, labeled_df
    )
    return read_csv(spark, path, DASHBOARD_EXTRACT, line_breaks=True)


def _read_validated_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_reject_reason(
        read_table(spark, data_dir, PRODUCT_UPDATES), PRODUCT_UPDATES
    )


def _open_products_table(spark: SparkSession, data_dir: str, folder: str) -> Table:
    table = Table(spark, folder, PRODUCTS)
    table.seed_from(data_dir)
    return table


def product_update_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product updates that a merge would reject, so they can be corrected first."""
    return filter_rejected(_read_validated_updates(spark, data_dir))


def product_dimension_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the product change feed into the stored dimension, and return the dimension.

    The first run seeds the dimension from the products in ``data_dir``. Invalid updates are
    quarantined alongside those from earlier feeds.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = _open_products_table(spark, data_dir, folder)
    Warehouse(spark, folder).merge_products(
        receive(spark, data_dir, PRODUCT_UPDATES, folder)
    )
    return table.read()


def product_dimension_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each product for point-in-time price and inventory lookups."""
    updates = filter_accepted(_read_validated_updates(spark, data_dir))
    versions = dimension.build_product_history(
        read_table(spark, data_dir, PRODUCTS), updates
    )
    return overwrite_table(
        spark, resolve_output_folder(spark, output_dir), PRODUCT_HISTORY, versions
    )


def product_insert_defaults(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = datetime(2025, 2, 1),
) -> DataFrame:
    """Append the feed's new products with labels, price and cost; other columns use defaults."""
    table = _open_products_table(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    new_products = dimension.find_new_products(
        table.read(), filter_accepted(_read_validated_updates(spark, data_dir))
    )
    table.append(new_products.drop("current_inventory", "supplier_id"), load_time)
    return table.read()


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and returned units per product and day from completed orders."""
    return compute_daily_totals(*_read_orders_and_lines(spark, data_dir))


def revenue_growth_dod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue growth between consecutive selling days."""
    return trends.compute_selling_day_growth(daily_sales(spark, data_dir))


def revenue_growth_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue growth versus exactly one day, week and year earlier."""
    return trends.compute_calendar_growth(daily_sales(spark, data_dir))


def revenue_moving_avg_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's moving average over seven calendar days rather than selling days."""
    return trends.compute_calendar_moving_average(daily_sales(spark, data_dir))


def product_revenue_trend(
    spark: SparkSession, data_dir: str, fewest_days: int = 14
) -> DataFrame:
    """Fit a linear revenue trend per product to identify growing and declining products."""
    return trends.fit_linear_trend(daily_sales(spark, data_dir), fewest_days)


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's turnover as the ratio of its sales to its current inventory."""
    return reports.compute_turnover(ShopTables.read(spark, data_dir))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's gross margin, as an amount and as a share of revenue."""
    return reports.compute_margins(ShopTables.read(spark, data_dir))


def return_reasons_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returned units and revenue by category and reason to find the causes of returns."""
    return reports.summarize_return_reasons(ShopTables.read(spark, data_dir))


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, orders and return rate by category and month, with subtotals and a total."""
    return reports.build_category_rollup(ShopTables.read(spark, data_dir))


def order_value_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, merchandise value and shipping by month, status and payment method."""
    return reports.summarize_order_values(*_read_orders_and_lines(spark, data_dir))


def order_lines_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the list price as of its order time, and compute the discount."""
    archive, updates = (
        filter_accepted(with_reject_reason(read_table(spark, data_dir, spec), spec))
        for spec in (PRODUCT_ARCHIVE, PRODUCT_UPDATES)
    )
    return pricing.join_list_prices(ShopTables.read(spark, data_dir), archive, updates)


def order_line_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from order to sale line arrival, to tune the daily load's lookback."""
    return reports.summarize_arrival_delays(*_read_orders_and_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue in later months for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(*_read_orders_and_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently ordered together, with their lift."""
    return customers.find_frequent_product_pairs(
        *_read_orders_and_lines(spark, data_dir)
    )


def approx_buyers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers in each category, per month and overall."""
    return reports.estimate_buyers_by_category(ShopTables.read(spark, data_dir))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the products on at least ``share`` of all order lines, with estimated counts."""
    items = read_table(spark, data_dir, ORDER_ITEMS)
    frequent_products = frequent_values(items, "product_id", share, error)
    return frequent_products.toDF("product_id", "approx_lines", "total_lines")


def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_through: date = date(2024, 10, 31),
    days: int = 28,
) -> DataFrame:
    """Forecast each category's daily revenue and return it alongside the actuals."""
    return models.forecast_revenue(
        ShopTables.read(spark, data_dir), learn_through, days
    )


def return_risk_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on orders before ``score_from`` and predict each later line's return probability."""
    return models.predict_return_risk(ShopTables.read(spark, data_dir), score_from)


def product_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster products by revenue, sales frequency and return rate."""
    return models.segment_products(ShopTables.read(spark, data_dir), segments)
