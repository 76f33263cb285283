"""Independent DuckDB reference queries for the default output of the commerce jobs."""


def _rounded_division_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for rounded division by a positive denominator.

    Uses integer arithmetic because DuckDB's ``/`` operator returns doubles.
    """
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    scaled_quotient = f"sign({dividend}) * ((2 * abs({dividend}) * {10**scale} + {divisor}) // (2 * {divisor}))"
    return f"(({scaled_quotient})::DECIMAL(30,0) * {10**-scale:.{scale}f})"


def _growth_sql(earlier: str, precision: int) -> str:
    return f"({_rounded_division_sql('gross_revenue', earlier, 6)} - 1)::DECIMAL({precision},6)"


def _sale_lines_sql(orders: str = "shop_orders", items: str = "order_items") -> str:
    return f"""
    SELECT *, order_date::DATE AS metric_date, quantity * price::DECIMAL(20,2) AS line_value
    FROM {items} JOIN {orders} USING (order_id)
    WHERE quantity > 0 AND price >= 0 AND lower(status) = 'completed'"""


def _daily_sales_sql(lines: str, condition: str = "true") -> str:
    return f"""
    SELECT product_id, metric_date, sum(line_value)::DECIMAL(28,2) AS gross_revenue,
           sum(quantity)::BIGINT AS total_units,
           coalesce(sum(quantity) FILTER (returned), 0)::BIGINT AS returned_units
    FROM ({lines}) WHERE {condition} GROUP BY ALL"""


SALE_LINES = _sale_lines_sql()
DAILY_SALES = _daily_sales_sql(SALE_LINES)


def build_mart_sql(
    condition: str = "true", lines: str = SALE_LINES, products: str = "products"
) -> str:
    """Build the mart query over the sale lines that match ``condition``."""
    inventory_days = _rounded_division_sql(
        "current_inventory * price::DECIMAL(20,2) * days", "revenue", 1
    )
    return f"""
    SELECT metric_date, product_id, gross_revenue::DECIMAL(12,2) AS gross_revenue,
           {_rounded_division_sql("revenue", "days", 2)}::DECIMAL(12,2) AS avg_7d_revenue,
           {_rounded_division_sql("returned_units", "total_units", 4)}::DECIMAL(5,4) AS return_rate,
           CASE WHEN price > 0 AND revenue > 0 AND current_inventory IS NOT NULL
                THEN greatest(least({inventory_days}, 9999.9), -9999.9)
           END::DECIMAL(5,1) AS inventory_days
    FROM (SELECT *, sum(gross_revenue) OVER week AS revenue, count(*) OVER week AS days
          FROM ({_daily_sales_sql(lines, condition)})
          WINDOW week AS (PARTITION BY product_id ORDER BY metric_date ROWS 6 PRECEDING))
    JOIN {products} USING (product_id)"""


def build_dashboard_sql(mart_sql: str, products: str = "products") -> str:
    """Build the dashboard query on top of a mart query."""
    return f"""
    SELECT product_id, product_name, category, metric_date, gross_revenue, avg_7d_revenue,
           (return_rate * 100)::DECIMAL(5,2) AS return_pct, inventory_days,
           CASE WHEN return_rate > 0.1 THEN 'High Returns'
                WHEN inventory_days > 60 THEN 'Overstocked'
                WHEN inventory_days < 7 THEN 'Low Stock'
                ELSE 'Normal' END AS status_flag,
           {_growth_sql("week_before", 18)} AS wow_growth, {_growth_sql("year_before", 18)} AS yoy_growth
    FROM (SELECT *, lag(gross_revenue, 7) OVER series AS week_before,
                 lag(gross_revenue, 365) OVER series AS year_before
          FROM ({mart_sql}) WINDOW series AS (PARTITION BY product_id ORDER BY metric_date))
    JOIN {products} USING (product_id)"""


PRODUCT_PERFORMANCE_BACKFILL = build_mart_sql()

_LOOKBACK = "order_date >= '2024-12-23'"
PRODUCT_PERFORMANCE_DAILY_LOAD = (
    f"FROM ({build_mart_sql(_LOOKBACK)}) WHERE metric_date >= '2024-12-24'"
)
PRODUCT_PERFORMANCE_YESTERDAY_LOAD = (
    f"FROM ({build_mart_sql(_LOOKBACK)}) WHERE metric_date = '2024-12-30'"
)

_DAILY_RUNS = " UNION ALL ".join(
    f"""SELECT *, {run_date} AS last_run_date
        FROM ({build_mart_sql(f"loaded_at::DATE <= {run_date} AND order_date >= {run_date} - 8")})
        WHERE metric_date >= {run_date} - 7"""
    for run_date in (f"DATE '2024-12-{day}'" for day in range(22, 32))
)
PRODUCT_PERFORMANCE_CATCH_UP = f"""
    FROM ({_DAILY_RUNS})
    QUALIFY last_run_date = max(last_run_date) OVER (PARTITION BY metric_date, product_id)"""

PRODUCT_PERFORMANCE_BY_UNITS = f"""
    WITH daily AS (
        SELECT product_id, current_inventory, order_date::DATE::TIMESTAMP AS metric_date,
               sum(quantity * i.price::DECIMAL(20,2))::DECIMAL(28,2) AS gross_revenue,
               count(DISTINCT order_id) AS order_count, sum(quantity) AS units,
               coalesce(sum(quantity) FILTER (returned), 0)::BIGINT AS returned_units
        FROM order_items i JOIN shop_orders USING (order_id) JOIN products USING (product_id)
        WHERE quantity > 0 AND i.price >= 0 AND order_date >= '2024-12-24' GROUP BY ALL
    ), framed AS (
        SELECT *, sum(gross_revenue) OVER week AS revenue, sum(units) OVER week AS sold,
               count(*) OVER week AS days
        FROM daily WINDOW week AS (PARTITION BY product_id ORDER BY metric_date ROWS 6 PRECEDING)
    )
    SELECT product_id, metric_date, gross_revenue, order_count, returned_units,
           {_rounded_division_sql("revenue", "days", 2)}::DECIMAL(28,2) AS avg_7d_revenue,
           {_rounded_division_sql("current_inventory * days", "sold", 1)}::DECIMAL(12,1) AS inventory_days
    FROM framed"""

PRODUCT_DASHBOARD = build_dashboard_sql(PRODUCT_PERFORMANCE_BACKFILL)

PRODUCT_PERFORMANCE_7D = f"""
    SELECT * EXCLUDE (status_flag, wow_growth) FROM ({PRODUCT_DASHBOARD})
    WHERE metric_date >= '2024-12-24'"""

DASHBOARD_LATEST_ROWS = (
    f"{PRODUCT_DASHBOARD} ORDER BY metric_date DESC, product_id LIMIT 100"
)

DASHBOARD_CSV_EXPORT = f"""
    SELECT product_id, product_name, category, mart.* EXCLUDE (product_id)
    FROM ({PRODUCT_PERFORMANCE_BACKFILL}) mart JOIN products USING (product_id)"""

WEEKLY_PRODUCT_ALERTS = f"""
    SELECT product_id, product_name, count(*) AS selling_days,
           sum(gross_revenue)::DECIMAL(28,2) AS gross_revenue,
           count(*) FILTER (status_flag = 'High Returns') AS high_return_days,
           count(*) FILTER (status_flag = 'Overstocked') AS overstocked_days,
           count(*) FILTER (status_flag = 'Low Stock') AS low_stock_days,
           last(status_flag ORDER BY metric_date) AS latest_flag,
           last(inventory_days ORDER BY metric_date) AS latest_inventory_days
    FROM ({PRODUCT_DASHBOARD}) WHERE metric_date BETWEEN '2024-12-24' AND '2024-12-31'
    GROUP BY ALL HAVING bool_or(status_flag <> 'Normal')"""

_ALLOWED_STATUS = "lower(status) IN ('completed', 'returned', 'canceled', 'shipped')"
VALID_PRODUCT = "price > 0 AND length(product_name) <= 255 AND length(category) <= 100"
ORDER_FAULT = f"""CASE WHEN NOT {_ALLOWED_STATUS} THEN 'status_allowed'
                       WHEN length(payment_method) > 50 THEN 'method_length' END"""
VALID_SALE_LINES = _sale_lines_sql(
    "(FROM shop_orders WHERE coalesce(length(payment_method), 0) <= 50)",
    "(FROM order_items WHERE coalesce(length(return_reason), 0) <= 100)",
)
_WAREHOUSE_MART = build_mart_sql(
    _LOOKBACK, VALID_SALE_LINES, f"(FROM products WHERE {VALID_PRODUCT})"
)
COMMERCE_WAREHOUSE_BUILD = f"""
    SELECT * EXCLUDE (yoy_growth)
    FROM ({build_dashboard_sql(f"FROM ({_WAREHOUSE_MART}) WHERE metric_date >= '2024-12-24'")})"""

_BROKEN_RULES = {
    ("products", "product_id"): {
        "price_positive": "price <= 0",
        "name_length": "length(product_name) > 255",
        "category_length": "length(category) > 100",
    },
    ("shop_orders", "order_id"): {
        "status_allowed": f"NOT {_ALLOWED_STATUS}",
        "status_length": "length(status) > 20",
        "method_length": "length(payment_method) > 50",
    },
    ("order_items", "order_item_id"): {
        "quantity_positive": "quantity <= 0",
        "price_not_negative": "price < 0",
        "reason_length": "length(return_reason) > 100",
        "order_exists": "order_id NOT IN (SELECT order_id FROM shop_orders)",
        "product_exists": "product_id NOT IN (SELECT product_id FROM products)",
    },
}
COMMERCE_CONSTRAINT_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS checked_rows,
               count(*) FILTER ({violation_condition}) AS violations FROM {table}"""
    for (table, _), rules in _BROKEN_RULES.items()
    for rule, violation_condition in rules.items()
)
COMMERCE_CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, {key} AS row_key
        FROM {table} WHERE {violation_condition}"""
    for (table, key), rules in _BROKEN_RULES.items()
    for rule, violation_condition in rules.items()
)

COMMERCE_TABLES_LOAD = f"""
    WITH p AS (
        SELECT *, CASE WHEN price <= 0 THEN 'price_positive'
                       WHEN length(product_name) > 255 THEN 'name_length'
                       WHEN length(category) > 100 THEN 'category_length'
                       ELSE 'loaded' END AS outcome FROM products
    ), o AS (
        SELECT *, coalesce({ORDER_FAULT}, 'loaded') AS outcome FROM shop_orders
    ), i AS (
        SELECT CASE WHEN quantity <= 0 THEN 'quantity_positive'
                    WHEN order_items.price < 0 THEN 'price_not_negative'
                    WHEN length(return_reason) > 100 THEN 'reason_length'
                    WHEN o.outcome IS DISTINCT FROM 'loaded' THEN 'order_exists'
                    WHEN p.outcome IS DISTINCT FROM 'loaded' THEN 'product_exists'
                    ELSE 'loaded' END AS outcome
        FROM order_items LEFT JOIN o USING (order_id) LEFT JOIN p USING (product_id)
    )
    SELECT *, count(*) AS row_count
    FROM (SELECT 'products' AS table_name, outcome FROM p
          UNION ALL SELECT 'shop_orders', outcome FROM o
          UNION ALL SELECT 'order_items', outcome FROM i)
    GROUP BY ALL"""

ORDER_ITEM_ORPHANS = """
    SELECT order_item_id, order_id, product_id,
           order_id NOT IN (SELECT order_id FROM shop_orders) AS missing_order,
           product_id NOT IN (SELECT product_id FROM products) AS missing_product,
           (quantity * price::DECIMAL(20,2))::DECIMAL(28,2) AS line_value
    FROM order_items WHERE missing_order OR missing_product"""

_ATTRIBUTES = "product_name, category, price, cost, current_inventory, supplier_id"
_VALID_UPDATES = f"SELECT DISTINCT * FROM product_updates WHERE {VALID_PRODUCT}"

PRODUCT_UPDATE_REJECTS = """
    SELECT *, CASE WHEN product_name IS NULL OR category IS NULL OR price IS NULL
                       THEN 'missing_value'
                   WHEN price <= 0 THEN 'price_positive'
                   WHEN length(product_name) > 255 THEN 'name_length'
                   WHEN length(category) > 100 THEN 'category_length' END AS reason
    FROM product_updates WHERE reason IS NOT NULL"""

PRODUCT_DIMENSION_HISTORY = f"""
    WITH feed AS (
        SELECT *, to_json(row({_ATTRIBUTES}))::VARCHAR AS state
        FROM (FROM products UNION ALL BY NAME {_VALID_UPDATES})
    ), changes AS (
        FROM feed QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST, update_id)
    )
    SELECT product_id, (row_number() OVER life)::INT AS version_number, {_ATTRIBUTES},
           changed_at AS valid_from, lead(changed_at) OVER life AS valid_to,
           lead(product_id) OVER life IS NULL AS is_current
    FROM changes
    WINDOW life AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST, update_id)"""

PRODUCT_DIMENSION_MERGE = f"""
    WITH versions AS (
        SELECT *, min(valid_from) OVER (PARTITION BY product_id) AS first_change
        FROM ({PRODUCT_DIMENSION_HISTORY})
    )
    SELECT product_id, {_ATTRIBUTES}, if(known, created_at, first_change) AS created_at,
           if(version_number > 1, valid_from, updated_at) AS updated_at
    FROM versions
    LEFT JOIN (SELECT product_id, created_at, updated_at, true AS known FROM products)
        USING (product_id)
    WHERE is_current"""

PRODUCT_INSERT_DEFAULTS = f"""
    FROM products UNION ALL BY NAME
    SELECT product_id, product_name, category, price, cost, 0 AS current_inventory,
           TIMESTAMP '2025-02-01' AS created_at
    FROM ({_VALID_UPDATES}) ANTI JOIN products USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at, update_id) = 1"""

REVENUE_GROWTH_DOD = f"""
    SELECT product_id, metric_date, gross_revenue, previous_date,
           {_growth_sql("earlier", 28)} AS dod_growth
    FROM (SELECT *, lag(metric_date) OVER series AS previous_date,
                 lag(gross_revenue) OVER series AS earlier
          FROM ({DAILY_SALES}) WINDOW series AS (PARTITION BY product_id ORDER BY metric_date))"""

_EARLIER_DAYS = " ".join(
    f"""LEFT JOIN (SELECT product_id, metric_date + {lag_days} AS metric_date,
                          gross_revenue AS before_{lag_days} FROM daily)
        USING (product_id, metric_date)""" for lag_days in (1, 7, 365)
)
REVENUE_GROWTH_CALENDAR = f"""
    WITH daily AS ({DAILY_SALES})
    SELECT product_id, metric_date, gross_revenue, {_growth_sql("before_1", 28)} AS dod_growth,
           {_growth_sql("before_7", 28)} AS wow_growth, {_growth_sql("before_365", 28)} AS yoy_growth
    FROM daily {_EARLIER_DAYS}"""

REVENUE_MOVING_AVG_CALENDAR = f"""
    WITH daily AS ({DAILY_SALES})
    SELECT d.product_id, d.metric_date, d.gross_revenue, count(*)::INT AS selling_days,
           {_rounded_division_sql("sum(e.gross_revenue)", "count(*)", 2)}::DECIMAL(28,2) AS avg_7d_revenue
    FROM daily d JOIN daily e
        ON e.product_id = d.product_id AND e.metric_date BETWEEN d.metric_date - 6 AND d.metric_date
    GROUP BY ALL"""

PRODUCT_REVENUE_TREND = f"""
    SELECT product_id, count(*) AS selling_days, avg(y) AS mean_revenue,
           if(min(y) = max(y), 0, covar_pop(x, y) / var_pop(x)) AS slope_per_day,
           if(min(y) = max(y), NULL, corr(x, y) ** 2) AS r_squared
    FROM (SELECT product_id, metric_date - DATE '2024-01-01' AS x, gross_revenue::DOUBLE AS y
          FROM ({DAILY_SALES}))
    GROUP BY ALL HAVING count(*) >= 14"""

INVENTORY_TURNOVER = f"""
    SELECT product_id, current_inventory, coalesce(sum(total_units), 0)::BIGINT AS units_sold,
           max(metric_date) AS last_sale_date,
           if(current_inventory > 0, units_sold / current_inventory, NULL) AS turnover
    FROM products LEFT JOIN ({DAILY_SALES}) USING (product_id)
    GROUP BY product_id, current_inventory"""

PRODUCT_MARGIN = f"""
    SELECT product_id, units_sold, gross_revenue,
           (units_sold * cost::DECIMAL(19,2))::DECIMAL(28,2) AS total_cost,
           (gross_revenue - total_cost)::DECIMAL(28,2) AS margin,
           margin::DOUBLE / nullif(gross_revenue, 0) AS margin_share
    FROM (SELECT product_id, sum(quantity)::BIGINT AS units_sold,
                 sum(line_value)::DECIMAL(28,2) AS gross_revenue FROM ({SALE_LINES}) GROUP BY ALL)
    JOIN products USING (product_id)"""

CATEGORY_LINES = f"""
    SELECT lines.*, lower(category) AS category, strftime(order_date, '%Y-%m') AS yr_mo
    FROM ({SALE_LINES}) lines JOIN products USING (product_id)"""

RETURN_REASONS_BY_CATEGORY = f"""
    SELECT *, returned_units / sum(returned_units) OVER (PARTITION BY category) AS unit_share
    FROM (SELECT category, lower(nullif(trim(return_reason, ' '), '')) AS return_reason,
                 count(*) AS returned_lines, sum(quantity)::BIGINT AS returned_units,
                 sum(line_value)::DECIMAL(28,2) AS returned_revenue
          FROM ({CATEGORY_LINES}) WHERE returned GROUP BY 1, 2)"""

CATEGORY_REVENUE_ROLLUP = f"""
    SELECT CASE WHEN category IS NULL THEN 'total' WHEN yr_mo IS NULL THEN 'category'
                ELSE 'month' END AS grain,
           category, yr_mo, sum(line_value)::DECIMAL(28,2) AS gross_revenue,
           count(DISTINCT order_id) AS order_count,
           sum(if(returned, quantity, 0)) / sum(quantity) AS return_rate
    FROM ({CATEGORY_LINES}) GROUP BY ROLLUP (category, yr_mo)"""

EXACT_BUYERS_BY_CATEGORY = f"""
    SELECT category, coalesce(yr_mo, 'all'), count(*), count(DISTINCT customer_id)
    FROM ({CATEGORY_LINES}) GROUP BY category, ROLLUP (yr_mo)"""

ORDER_VALUE_BY_PAYMENT_METHOD = """
    SELECT strftime(order_date, '%Y-%m') AS yr_mo, lower(status) AS status,
           lower(payment_method) AS payment_method, count(*) AS order_count,
           count(*) - count(goods) AS empty_orders, count(DISTINCT customer_id) AS customers,
           coalesce(sum(goods), 0)::DECIMAL(28,2) AS goods_value,
           coalesce(sum(shipping_cost), 0)::DECIMAL(28,2) AS shipping_total
    FROM (SELECT *, (SELECT sum(quantity * price::DECIMAL(20,2)) FROM order_items i
                     WHERE i.order_id = o.order_id AND quantity > 0 AND price >= 0) AS goods
          FROM shop_orders o)
    GROUP BY 1, 2, 3"""

MART_INTEGRITY_AUDIT = f"""
    SELECT metric_date, product_id, gross_revenue, count(*) OVER product AS product_rows,
           (sum(gross_revenue) OVER product)::DECIMAL(28,2) AS product_revenue
    FROM ({PRODUCT_PERFORMANCE_BACKFILL})
    ANTI JOIN (FROM products WHERE {VALID_PRODUCT}) USING (product_id)
    WINDOW product AS (PARTITION BY product_id)"""

ORDER_LINES_AT_LIST_PRICE = f"""
    WITH archive AS (FROM product_updates_archive WHERE {VALID_PRODUCT}), changes AS (
        SELECT product_id, changed_at, last(price ORDER BY is_fed, update_id) AS price
        FROM (SELECT *, false AS is_fed FROM archive
              UNION ALL SELECT *, true FROM product_updates WHERE {VALID_PRODUCT}) GROUP BY ALL
    ), priced AS (
        SELECT order_item_id, c.price
        FROM (FROM order_items JOIN shop_orders USING (order_id)) l
        ASOF JOIN changes c ON c.product_id = l.product_id AND l.order_date >= c.changed_at
    )
    SELECT i.order_item_id, i.order_id, i.product_id, order_date, quantity, i.price AS paid_price,
           coalesce(h.price, p.price) AS list_price,
           CASE WHEN h.price IS NOT NULL THEN 'history' WHEN p.price IS NOT NULL THEN 'product'
                ELSE 'unknown' END AS price_source,
           (quantity * (list_price - i.price)::DECIMAL(20,2))::DECIMAL(28,2) AS discount_amount
    FROM order_items i LEFT JOIN shop_orders USING (order_id)
    LEFT JOIN priced h USING (order_item_id)
    LEFT JOIN (FROM products ANTI JOIN archive USING (product_id)) p
        ON p.product_id = if(order_date IS NULL, NULL, i.product_id)"""

ORDER_LINE_ARRIVAL_TIMES = f"""
    SELECT strftime(order_date, '%Y-%m') AS yr_mo, count(*) AS lines,
           count(*) FILTER (loaded_at <= order_date + INTERVAL 15 MINUTE) AS within_15_minutes,
           count(*) FILTER (loaded_at <= order_date + INTERVAL 6 HOUR) AS within_6_hours,
           count(*) FILTER (loaded_at <= order_date + INTERVAL 1 DAY) AS within_1_day,
           count(*) FILTER (loaded_at <= order_date + INTERVAL 7 DAY) AS within_7_days
    FROM ({SALE_LINES}) GROUP BY 1"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH lines AS (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort
        FROM ({SALE_LINES})
    ), sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY 1)
    SELECT strftime(cohort, '%Y-%m') AS cohort_month,
           date_diff('month', cohort, order_date)::INT AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS order_count,
           sum(line_value)::DECIMAL(28,2) AS gross_revenue,
           active_customers / cohort_size AS retention
    FROM lines JOIN sizes USING (cohort) GROUP BY 1, 2, 3"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH baskets AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
        FROM (SELECT DISTINCT order_id, product_id FROM ({SALE_LINES}))
    ), pairs AS (
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
               a.orders AS orders_a, b.orders AS orders_b
        FROM baskets a JOIN baskets b USING (order_id)
        WHERE a.product_id < b.product_id GROUP BY ALL
    )
    SELECT *, pair_orders / orders_a AS confidence_a_to_b,
           pair_orders / orders_b AS confidence_b_to_a,
           pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / orders_a / orders_b
               AS lift
    FROM pairs WHERE pair_orders >= 2"""
