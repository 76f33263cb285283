"""Catalog registration of tables and views for SQL clients. Every write refreshes them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from martkit.functions.text import quote_sql_string
from martkit.sources.folders import METADATA_DIR, Location
from martkit.sources.readers import resolve_stored_spec, table_path
from martkit.sources.spec import TableSpec

# Maps each view in this application to the URIs of its source folders.
_VIEW_FOLDERS: dict[str, set[str]] = {}


def publish_view(df: DataFrame, name: str, *folders: str | None) -> DataFrame:
    """Create or replace a view over tables in the given folders, and return it as a DataFrame.

    The view is available as ``name`` in this session and as ``global_temp.name`` in the
    application's other sessions, such as those of connected dashboard tools. It is refreshed
    when this application writes to those folders.
    """
    spark = df.sparkSession
    df.createOrReplaceTempView(name)
    df.createOrReplaceGlobalTempView(name)
    _VIEW_FOLDERS[name] = {Location(spark, folder).uri for folder in folders if folder}
    return spark.table(name)


def is_published(name: str, folder: Location) -> bool:
    """Return whether the application has a view with this name over the folder's tables."""
    reads_folder = folder.uri in _VIEW_FOLDERS.get(name, ())
    return reads_folder and folder.spark.catalog.tableExists(f"global_temp.{name}")


def register_table(
    spark: SparkSession, database: str, folder: str, spec: TableSpec
) -> None:
    """Register an external table with its schema and comments, replacing any existing entry."""
    root, spec = Location(spark, folder), resolve_stored_spec(spark, folder, spec)
    name = f"`{database}`.`{spec.name}`"
    path = table_path(root.uri, spec)
    columns_ddl = ", ".join(
        f"{field.name} {field.type} COMMENT {quote_sql_string(field.comment)}"
        for field in spec.fields
    )
    partition_ddl = (
        f"PARTITIONED BY ({spec.partitioning.column} bigint)"
        if spec.partitioning
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quote_sql_string(root.uri)}"
    )
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is not an external table, so replacing it would destroy it"
        )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_ddl} "
        f"COMMENT {quote_sql_string(spec.comment)} LOCATION {quote_sql_string(path)}"
    )
    if spec.partitioning:
        spark.catalog.recoverPartitions(name)
    names_file = _catalog_names_path(root, path.rpartition("/")[2])
    names_file.write_text("\n".join({name, *names_file.read_text().splitlines()}))


def refresh_tables_and_views(folder: Location, changed_entries: Iterable[str]) -> None:
    """Refresh the catalog tables for a folder's changed entries, and all views over the folder."""
    spark = folder.spark
    for entry in changed_entries:
        table_names = _catalog_names_path(folder, entry).read_text().splitlines()
        for name in filter(spark.catalog.tableExists, table_names):
            description = spark.sql(f"DESCRIBE TABLE {name}").collect()
            if any(row.col_name == "# Partition Information" for row in description):
                spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
            spark.catalog.refreshTable(name)
    for name in list(_VIEW_FOLDERS):
        if is_published(name, folder):
            spark.catalog.refreshTable(f"global_temp.{name}")


def _catalog_names_path(folder: Location, entry: str) -> Location:
    return folder / f"{METADATA_DIR}/{entry}.names"
