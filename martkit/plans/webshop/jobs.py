"""Job entry points for the web shop exports.

Each job reads the export lines from ``data_dir``. Load jobs write their tables to ``output_dir``,
or to a scratch folder if it is omitted. Report jobs read the loaded or imported transactions from
``sales_dir``, or parse the raw lines directly if it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.reuse import materialized
from martkit.operators.validation import filter_rejected
from martkit.plans.webshop import export_files, exports, reports
from martkit.plans.webshop.schema import EXPORT_LINES, IMPORTED_SALES, TRANSACTIONS
from martkit.sources.folders import Location, resolve_output_folder
from martkit.sources.readers import read_table, table_path
from martkit.sources.tables import overwrite_table, overwrite_tables_atomically


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.parse_and_validate_lines(read_table(spark, data_dir, EXPORT_LINES))


def _load_sales(spark: SparkSession, data_dir: str, sales_dir: str | None) -> DataFrame:
    if sales_dir is None:
        return exports.to_transactions(_read_validated_lines(spark, data_dir))
    is_loaded = Location(spark, table_path(sales_dir, TRANSACTIONS)).exists()
    return read_table(spark, sales_dir, TRANSACTIONS if is_loaded else IMPORTED_SALES)


def online_sales_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the lines of the CSV files in ``data_dir`` into the raw table the other jobs read."""
    folder = resolve_output_folder(spark, output_dir)
    return overwrite_table(
        spark, folder, EXPORT_LINES, export_files.read_all_lines(spark, data_dir)
    )


def online_sales_file_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new CSV files under ``data_dir`` to a typed table, and return the table.

    Both imported rows and quarantined lines record their source file and line number. A file's
    header may list the columns in any order. A failed import changes nothing.
    """
    return export_files.import_new_files(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )


def online_sales_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the well-formed lines as typed transactions and quarantine the malformed ones."""
    with materialized(
        exports.clear_valid_line_text(_read_validated_lines(spark, data_dir))
    ) as lines:
        tables = {
            TRANSACTIONS: exports.to_transactions(lines),
            EXPORT_LINES.quarantine: filter_rejected(lines),
        }
        sales, _ = overwrite_tables_atomically(
            spark, resolve_output_folder(spark, output_dir), tables
        )
    return sales


def online_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines with their file and reject reason, to send back to the shop."""
    return EXPORT_LINES.quarantine.conform(
        filter_rejected(_read_validated_lines(spark, data_dir))
    )


def online_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the line counts of each export, and count duplicates and mismatched totals."""
    return exports.build_audit_report(_read_validated_lines(spark, data_dir))


def sales_by_region(
    spark: SparkSession, data_dir: str, sales_dir: str | None = None
) -> DataFrame:
    """Return transactions, units, revenue and revenue share per region."""
    return reports.compute_regional_totals(_load_sales(spark, data_dir, sales_dir))


def sales_trend(
    spark: SparkSession, data_dir: str, sales_dir: str | None = None
) -> DataFrame:
    """Return monthly revenue per region, with growth over the previous month with sales."""
    return reports.compute_regional_monthly_sales(
        _load_sales(spark, data_dir, sales_dir)
    )


def sales_kpis(
    spark: SparkSession, data_dir: str, sales_dir: str | None = None
) -> DataFrame:
    """Return the dashboard KPIs: overall, by product category and by payment method."""
    return reports.compute_kpis(_load_sales(spark, data_dir, sales_dir))


def top_products_by_region(
    spark: SparkSession, data_dir: str, sales_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue in each region."""
    return reports.get_regional_bestsellers(
        _load_sales(spark, data_dir, sales_dir), count
    )
