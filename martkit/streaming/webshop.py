"""Streaming job that updates daily sales per region from incoming export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.merging import LAST_BATCH
from martkit.operators.validation import filter_rejected
from martkit.plans.webshop.export_files import list_export_files, screened_files
from martkit.plans.webshop.exports import parse_and_validate_lines, to_transactions
from martkit.plans.webshop.reports import compute_regional_daily_sales
from martkit.plans.webshop.schema import EXPORT_LINES, IMPORTED_LINES
from martkit.sources.folders import Location
from martkit.sources.readers import is_csv, read_table_stream, table_path
from martkit.sources.spec import Field, TableSpec, by_year
from martkit.sources.tables import Table
from martkit.streaming.intake import LAST_BATCH_FIELD, Batch, ingest_stream

REGIONAL_SALES = TableSpec(
    name="regional_sales",
    comment="Running totals per region and day",
    fields=(
        Field("region", "string", "Trimmed and in lower case"),
        Field("sale_date", "date", "The day of the sales"),
        Field("transactions", "bigint", "Repeats and refunds included"),
        Field("units", "bigint", "Units sold less units refunded"),
        Field("revenue", "decimal(28,2)", "Revenue less refunds"),
        LAST_BATCH_FIELD,
    ),
    key=("region", "sale_date"),
    partitioning=by_year("sale_date"),
)


def stream_regional_sales(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Update transactions, units and revenue per region and day, and quarantine invalid lines.

    The input is either lines in ``online_sales_csv.parquet`` or raw export files under
    ``online_sales_csv.csv``. Raw files are journaled by name only, so they must stay in place.
    """
    totals = Table(spark, output_dir, REGIONAL_SALES)
    export_root = table_path(data_dir, EXPORT_LINES, "csv")

    def merge_lines(batch: Batch, source_spec: TableSpec, validated: DataFrame) -> None:
        batch.quarantine(output_dir, source_spec, filter_rejected(validated))
        batch.add_to(totals, compute_regional_daily_sales(to_transactions(validated)))

    def merge_file_batch(batch: Batch) -> None:
        with screened_files(batch.rows, export_root) as validated:
            merge_lines(batch, IMPORTED_LINES, validated)

    if is_csv(spark, data_dir, EXPORT_LINES):
        ingest_stream(
            list_export_files(spark.readStream, Location(spark, export_root)),
            totals,
            merge_file_batch,
        )
    else:
        lines = parse_and_validate_lines(
            read_table_stream(spark, data_dir, EXPORT_LINES)
        )
        ingest_stream(
            lines, totals, lambda batch: merge_lines(batch, EXPORT_LINES, batch.rows)
        )
    return totals.read().drop(LAST_BATCH)
