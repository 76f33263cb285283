"""Independent DuckDB reference queries for the web shop jobs with default parameters."""

_NAMES = [
    "id",
    "day",
    "category",
    "name",
    "units",
    "price",
    "total",
    "region",
    "method",
]
_RECORD = "(?s)^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(_NAMES)) + "$"
_UNQUOTED = ", ".join(
    f"""nullif(if(cut.{name} LIKE '"%', replace(cut.{name}[2:-2], '""', '"'), cut.{name}), '')
        AS {name}_text"""
    for name in _NAMES
)
_TYPED = {
    "transaction_id": ("id_text", r"-?\d+", "BIGINT"),
    "sale_date": ("day_text", r"\d{4}-\d\d-\d\d", "DATE"),
    "units_sold": ("units_text", r"-?\d+", "INT"),
    "unit_price": ("price_text", r"-?\d+(\.\d\d?)?", "DECIMAL(10,2)"),
    "total_revenue": ("total_text", r"-?\d+(\.\d\d?)?", "DECIMAL(12,2)"),
}
_VALUES = ", ".join(
    f"if(regexp_full_match({text_column}, '{pattern}'), try_cast({text_column} AS {sql_type}), NULL) AS {column}"
    for column, (text_column, pattern, sql_type) in _TYPED.items()
)
_BAD_VALUES = " ".join(
    f"WHEN {text_column} IS NOT NULL AND {column} IS NULL THEN 'bad_{column}'"
    for column, (text_column, _, _) in _TYPED.items()
)

_SCREENED_LINES = f"""(
    SELECT *, {_VALUES},
           coalesce(line_text = '' OR line_text LIKE 'Transaction ID,%', true) AS is_skipped,
           CASE WHEN is_skipped THEN NULL
                WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
                    THEN 'broken_quoting'
                WHEN NOT regexp_matches(line_text, '{_RECORD}') THEN 'wrong_field_count'
                WHEN id_text IS NULL THEN 'missing_id' {_BAD_VALUES} END AS reason,
           NOT is_skipped AND reason IS NULL AS is_loaded
    FROM (SELECT *, {_UNQUOTED}
          FROM (SELECT *, regexp_extract(line_text, '{_RECORD}', {_NAMES}) AS cut
                FROM online_sales_csv)))"""

ONLINE_SALES_CSV_LOAD = f"""
    SELECT line_id, transaction_id, sale_date, category_text AS product_category,
           name_text AS product_name, units_sold, unit_price, total_revenue, region_text AS region,
           method_text AS payment_method
    FROM {_SCREENED_LINES} WHERE is_loaded"""

ONLINE_SALES_REJECTS = f"""
    SELECT line_id, file_name, line_text, reason FROM {_SCREENED_LINES} WHERE reason IS NOT NULL"""

ONLINE_SALES_AUDIT = f"""
    SELECT file_name, count(*) FILTER (is_skipped) AS skipped_lines,
           count(reason) AS rejected_lines, count(*) FILTER (is_loaded) AS loaded_lines,
           count(*) FILTER (is_loaded AND sighting > 1) AS repeated_lines,
           count(*) FILTER (is_loaded AND total_revenue <> units_sold * unit_price::DECIMAL(20,2))
               AS wrong_totals
    FROM (SELECT *, row_number() OVER (PARTITION BY is_loaded, transaction_id ORDER BY line_id)
                    AS sighting FROM {_SCREENED_LINES})
    GROUP BY ALL"""

_FOLDED = ", ".join(
    f"lower(nullif(trim({column}, ' '), '')) AS {column}"
    for column in ("region", "product_category", "payment_method")
)
_SALES = f"(SELECT * REPLACE ({_FOLDED}) FROM ({ONLINE_SALES_CSV_LOAD}))"
_REVENUE = "sum(total_revenue)::DECIMAL(28,2) AS revenue"
_MEASURES = f"count(*) AS transactions, sum(units_sold)::BIGINT AS units, {_REVENUE}"

SALES_BY_REGION = f"""
    SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share
    FROM (SELECT region, {_MEASURES} FROM {_SALES} GROUP BY ALL)"""

REGIONAL_DAILY_SALES = f"""
    SELECT region, sale_date, {_MEASURES} FROM {_SALES} WHERE sale_date IS NOT NULL GROUP BY ALL"""

SALES_TREND = f"""
    SELECT *, revenue::DOUBLE
              / nullif(lag(revenue) OVER (PARTITION BY region ORDER BY yr_mo), 0) - 1 AS growth
    FROM (SELECT region, left(sale_date::VARCHAR, 7) AS yr_mo, count(*) AS transactions, {_REVENUE}
          FROM {_SALES} WHERE sale_date IS NOT NULL GROUP BY ALL)"""

SALES_KPIS = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {label} AS label, {_MEASURES},
               ((sign(revenue) * (((abs(revenue) * 200)::HUGEINT + count(total_revenue))
                                  // nullif(2 * count(total_revenue), 0)))::DECIMAL(30,0) * 0.01
               )::DECIMAL(12,2) AS avg_transaction_value
        FROM {_SALES} GROUP BY {group_key}"""
    for dimension, label, group_key in (
        ("all", "NULL::VARCHAR", "()"),
        ("product_category", "product_category", "product_category"),
        ("payment_method", "payment_method", "payment_method"),
    )
)

TOP_PRODUCTS_BY_REGION = f"""
    SELECT region,
           (row_number() OVER (PARTITION BY region ORDER BY revenue DESC, product_name))::INT
               AS place,
           product_name, transactions, revenue
    FROM (SELECT region, product_name, count(*) AS transactions, {_REVENUE} FROM {_SALES}
          WHERE product_name IS NOT NULL AND total_revenue IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""
