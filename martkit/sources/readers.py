"""Readers for tables defined by a spec and stored as ``NAME.parquet`` or ``NAME.csv``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martkit.sources.csv_files import MALFORMED, read_csv
from martkit.sources.folders import Location
from martkit.sources.spec import (
    BUCKET_COLUMN_PREFIX,
    TableSpec,
    by_hash,
    by_month,
    staging_table_spec,
)

# Metadata file in a table's folder. Spark's readers ignore names that start with an underscore.
LAYOUT_FILE = "_layout"


def table_path(folder: str, spec: TableSpec, file_format: str = "parquet") -> str:
    """Return the path of the file or folder that holds a table."""
    return f"{folder}/{spec.name}.{file_format}"


def is_csv(spark: SparkSession, folder: str, spec: TableSpec) -> bool:
    """Return whether a table is stored in the folder as CSV with no Parquet copy."""
    parquet_path = table_path(folder, spec)
    csv_path = table_path(folder, spec, "csv")
    return (
        not Location(spark, parquet_path).exists()
        and Location(spark, csv_path).exists()
    )


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema. A malformed CSV record fails the job."""
    if is_csv(spark, folder, spec):
        return read_csv(spark, table_path(folder, spec, "csv"), spec)
    return (
        spark.read.schema(spec.schema)
        .parquet(table_path(folder, spec))
        .select(*spec.columns)
    )


def read_partitioned(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table, including its partition column if the stored layout matches the spec."""
    if get_partition_column(spark, folder, spec) != spec.partitioning.column:
        return read_table(spark, folder, spec)
    return spark.read.schema(spec.schema_with_partition).parquet(
        table_path(folder, spec)
    )


def filter_date_range(
    df: DataFrame, column: str, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Filter to ``[since, before)``, pruning month partitions if read by ``read_partitioned``."""
    data_type = dict(df.dtypes)[column]
    month_column = by_month(column).column
    if since is not None:
        df = df.filter(col(column) >= lit(since).cast(data_type))
    if before is not None:
        df = df.filter(col(column) < lit(before).cast(data_type))
    if month_column not in df.columns:
        return df
    start = since or date.min
    end = before - timedelta(days=1) if before else date.max
    return df.filter(
        col(month_column).between(*(day.year * 100 + day.month for day in (start, end)))
    )


def read_with_malformed_records(
    spark: SparkSession, folder: str, spec: TableSpec
) -> tuple[DataFrame, dict[TableSpec, DataFrame]]:
    """Return a table's well-formed rows and, for CSV, a ``NAME_malformed`` table of bad records."""
    if not is_csv(spark, folder, spec):
        return read_table(spark, folder, spec), {}
    df = read_csv(spark, table_path(folder, spec, "csv"), spec, keep_malformed=True)
    malformed_spec = staging_table_spec(
        f"{spec.name}_malformed", "Records that could not be read", MALFORMED
    )
    is_well_formed = col(MALFORMED).isNull()
    return df.filter(is_well_formed).drop(MALFORMED), {
        malformed_spec: df.filter(~is_well_formed)
    }


def get_partition_column(
    spark: SparkSession, folder: str, spec: TableSpec
) -> str | None:
    """Return the partition column of a table written by this library, if it has one."""
    layout_json = Location(
        spark, f"{table_path(folder, spec)}/{LAYOUT_FILE}"
    ).read_text()
    return json.loads(layout_json or "{}").get("folders")


def resolve_stored_spec(spark: SparkSession, folder: str, spec: TableSpec) -> TableSpec:
    """Return the spec with the stored bucket count, or the configured one for a new table."""
    if not (spec.partitioning and spec.partitioning.hashed):
        return spec
    _, _, stored_buckets = (get_partition_column(spark, folder, spec) or "").partition(
        BUCKET_COLUMN_PREFIX
    )
    if buckets := stored_buckets or spark.conf.get("spark.martkit.buckets", None):
        return replace(
            spec, partitioning=by_hash(*spec.partitioning.hashed, buckets=int(buckets))
        )
    return spec


def read_table_stream(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Stream the Parquet files that arrive in a table's folder or any of its subfolders."""
    reader = spark.readStream.schema(spec.schema).option("recursiveFileLookup", True)
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(table_path(folder, spec))


def table_from_rows(
    spark: SparkSession,
    spec: TableSpec,
    rows: Iterable[tuple],
    columns: Sequence[str] | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Create a DataFrame from literal rows, such as seed data. Omitted columns get defaults."""
    column_types = {field.name: field.type for field in spec.fields}
    schema = ", ".join(
        f"{name} {column_types[name]}" for name in columns or spec.columns
    )
    return spec.conform(spark.createDataFrame(list(rows), schema), load_time)
