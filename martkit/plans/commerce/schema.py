"""Table schemas for the shop warehouse."""

from dataclasses import replace

from martkit.sources.spec import (
    DELIVERY,
    LOAD_TIME,
    Check,
    Field,
    ForeignKey,
    TableSpec,
    by_hash,
    by_month,
    max_length,
    not_null,
    one_of,
)

# Allowed order statuses.
ORDER_STATUSES = ("completed", "returned", "canceled", "shipped")

PRODUCT_ID = Field("product_id", "bigint", "The product's key")
PRODUCT_LABELS = (
    Field("product_name", "string", "The name shown to customers"),
    Field("category", "string", "The department that sells the product"),
)
PRODUCT_ATTRIBUTES = (
    *PRODUCT_LABELS,
    Field("price", "decimal(10,2)", "Current list price"),
    Field("cost", "decimal(10,2)", "What one unit costs the shop"),
    Field("current_inventory", "int", "Units in stock now", default=0),
    Field("supplier_id", "bigint", "Who delivers the product"),
)
PRODUCT_REQUIRED_COLUMNS = ("product_id", "product_name", "category", "price")

PRODUCTS = TableSpec(
    name="products",
    comment="The current state of every product",
    fields=(
        PRODUCT_ID,
        *PRODUCT_ATTRIBUTES,
        Field(
            "created_at",
            "timestamp_ntz",
            "When the product was added",
            default=LOAD_TIME,
        ),
        Field("updated_at", "timestamp_ntz", "When an attribute last changed, if ever"),
    ),
    key=("product_id",),
    required=not_null("missing_value", *PRODUCT_REQUIRED_COLUMNS),
    rules=(
        Check("price_positive", "price > 0"),
        max_length("name_length", product_name=255),
        max_length("category_length", category=100),
    ),
    partitioning=by_hash("product_id"),
)

PRODUCT_UPDATES = TableSpec(
    name="product_updates",
    comment="Changes to products; each holds all attributes",
    fields=(
        Field("update_id", "bigint", "Rows with the same id are copies"),
        PRODUCT_ID,
        *PRODUCT_ATTRIBUTES,
        Field("changed_at", "timestamp_ntz", "When the change was made"),
    ),
    required=not_null(
        "missing_value", "update_id", "changed_at", *PRODUCT_REQUIRED_COLUMNS
    ),
    rules=PRODUCTS.rules,
)

PRODUCT_ARCHIVE = replace(
    PRODUCT_UPDATES,
    name="product_updates_archive",
    comment="Earlier changes that the products already reflect, numbered on their own",
)

PRODUCT_HISTORY = TableSpec(
    name="product_history",
    comment="Every version of every product",
    fields=(
        PRODUCT_ID,
        Field("version_number", "int", "Counts a product's versions from 1"),
        *PRODUCT_ATTRIBUTES,
        Field(
            "valid_from",
            "timestamp_ntz",
            "Null if the version predates the change feed",
        ),
        Field("valid_to", "timestamp_ntz", "Null for the current version"),
        Field("is_current", "boolean", "Whether this is the product's last version"),
    ),
    key=("product_id", "version_number"),
)

ORDERS = TableSpec(
    name="shop_orders",
    comment="One row per order",
    fields=(
        Field("order_id", "bigint", "The order's key"),
        Field("customer_id", "bigint", "Who ordered"),
        Field("order_date", "timestamp_ntz", "When the order was placed"),
        Field("status", "string", "Only completed orders count as sales"),
        Field("shipping_cost", "decimal(10,2)", "Charged once per order", default=0),
        Field("payment_method", "string", "How the customer paid"),
    ),
    key=("order_id",),
    required=not_null(
        "missing_value", "order_id", "customer_id", "order_date", "status"
    ),
    rules=(
        one_of("status_allowed", "status", ORDER_STATUSES),
        max_length("status_length", status=20),
        max_length("method_length", payment_method=50),
    ),
    partitioning=by_month("order_date"),
)

STORED_ORDERS = ORDERS.with_fields(DELIVERY)

LINE_CHECKS = (
    Check("quantity_positive", "quantity > 0"),
    Check("price_not_negative", "price >= 0"),
    max_length("reason_length", return_reason=100),
)
PRODUCT_EXISTS = ForeignKey("product_exists", "product_id", PRODUCTS.name)

ORDER_ITEMS = TableSpec(
    name="order_items",
    comment="One row per line of an order",
    fields=(
        Field("order_item_id", "bigint", "The line's key"),
        Field("order_id", "bigint", "The order that holds the line"),
        Field("product_id", "bigint", "The product that was ordered"),
        Field("quantity", "int", "Units ordered"),
        Field("price", "decimal(10,2)", "Paid for one unit, after discount"),
        Field("returned", "boolean", "Whether the units came back", default=False),
        Field("return_reason", "string", "The customer's explanation"),
        Field("loaded_at", "timestamp_ntz", "When the line arrived", default=LOAD_TIME),
    ),
    key=("order_item_id",),
    required=not_null(
        "missing_value", "order_item_id", "order_id", "product_id", "quantity", "price"
    ),
    rules=(
        *LINE_CHECKS,
        ForeignKey("order_exists", "order_id", ORDERS.name),
        PRODUCT_EXISTS,
    ),
)

# Lines are partitioned by the month of their order date, so daily runs can prune partitions.
STORED_ITEMS = replace(
    ORDER_ITEMS.with_fields(
        Field("order_day", "date", "The day of the line's order"), DELIVERY
    ),
    rules=(*LINE_CHECKS, not_null("order_exists", "order_day"), PRODUCT_EXISTS),
    partitioning=by_month("order_day"),
)

METRIC_DATE = Field("metric_date", "date", "The day on which the orders were placed")
MART_MEASURES = (
    Field(
        "gross_revenue", "decimal(12,2)", "The day's revenue, returned lines included"
    ),
    Field(
        "avg_7d_revenue", "decimal(12,2)", "Mean revenue of the last seven selling days"
    ),
    Field("return_rate", "decimal(5,4)", "The day's returned units over all its units"),
    Field(
        "inventory_days", "decimal(5,1)", "How long today's stock lasts at that mean"
    ),
)

MART = TableSpec(
    name="product_performance_daily",
    comment="Revenue, returns and stock cover per product and selling day",
    fields=(METRIC_DATE, PRODUCT_ID, *MART_MEASURES),
    key=("metric_date", "product_id"),
    required=not_null("missing_value", "metric_date", "product_id", "gross_revenue"),
    rules=(PRODUCT_EXISTS,),
    partitioning=by_month("metric_date"),
)

UNIT_TOTALS = (
    Field("total_units", "bigint", "Returned units included"),
    Field("returned_units", "bigint", "The units that came back"),
)

# Store unit totals alongside revenue so late-arriving lines can be merged incrementally.
STORED_MART = MART.with_fields(
    Field("last_run_date", "date", "The daily run that last stored the row"),
    *UNIT_TOTALS
)

SALE_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "quantity",
    "price",
    "returned",
)
MART_LINES = TableSpec(
    name="product_performance_lines",
    comment="The lines that the mart has counted: streamed ones whole, others only by key",
    fields=(
        METRIC_DATE,
        *(field for field in ORDER_ITEMS.fields if field.name in SALE_COLUMNS),
    ),
    key=("metric_date", "order_item_id"),
    partitioning=by_month("metric_date"),
)

DASHBOARD_EXTRACT = TableSpec(
    name="dashboard_extract",
    comment="The mart with product labels, for tools that import flat files",
    fields=(PRODUCT_ID, *PRODUCT_LABELS, METRIC_DATE, *MART_MEASURES),
)
