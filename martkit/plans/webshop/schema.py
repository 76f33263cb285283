"""Schemas for the raw export lines and the transactions parsed from them."""

from martkit.sources.spec import Field, TableSpec

LINE_ID = Field("line_id", "bigint", "Unique, and rising through each file")

EXPORT_LINES = TableSpec(
    name="online_sales_csv",
    comment="The unparsed lines of the exports",
    fields=(
        LINE_ID,
        Field("file_name", "string", "The export that holds the line"),
        Field("line_text", "string", "The line without its line end"),
    ),
    key=("line_id",),
)

# The fields of an export record in file order, and the prefix that identifies the header line.
RECORD_FIELDS = (
    Field("transaction_id", "bigint", "Can repeat when an export is sent again"),
    Field("sale_date", "date", "The day of the sale"),
    Field("product_category", "string", "As written"),
    Field("product_name", "string", "As written"),
    Field("units_sold", "int", "Negative for a refund"),
    Field("unit_price", "decimal(10,2)", "The price of one unit"),
    Field(
        "total_revenue",
        "decimal(12,2)",
        "As written, even if it is not units times price",
    ),
    Field("region", "string", "As written"),
    Field("payment_method", "string", "As written"),
)
HEADER_PREFIX = "Transaction ID,"

# The CSV header names for RECORD_FIELDS.
HEADER_COLUMNS = (
    "Transaction ID",
    "Date",
    "Product Category",
    "Product Name",
    "Units Sold",
    "Unit Price",
    "Total Revenue",
    "Region",
    "Payment Method",
)

TRANSACTIONS = TableSpec(
    name="online_sales",
    comment="One row per well-formed export line",
    fields=(LINE_ID, *RECORD_FIELDS),
    key=("line_id",),
)

FILE_NAME = Field("file_name", "string", "The export's path below the imported folder")
LINE_NUMBER = Field("line_number", "bigint", "Counts all lines of the file from 1")

IMPORTED_SALES = TableSpec(
    name="imported_sales",
    comment="One row per well-formed line of an imported file",
    fields=(FILE_NAME, LINE_NUMBER, *RECORD_FIELDS),
    key=("file_name", "line_number"),
)

IMPORTED_LINES = TableSpec(
    name="imported_lines",
    comment="The unparsed lines of imported files; only the rejected ones are stored",
    fields=(
        FILE_NAME,
        LINE_NUMBER,
        Field("line_text", "string", "The line without its line end"),
    ),
    key=IMPORTED_SALES.key,
)

IMPORTED_FILES = TableSpec(
    "imported_files", "The files that are imported", (FILE_NAME,)
)
