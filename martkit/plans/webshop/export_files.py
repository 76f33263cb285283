"""Read a directory tree of CSV exports, tracking each line's source file and line number.

Large files are split across tasks. Line numbers are derived from per-split row counts, which avoids
sorting or shuffling the text. Files are identified by their path relative to the root directory
and must not change once written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    substr,
    transform,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from martkit.functions.csv_fields import field_text, split_record
from martkit.operators.joins import join_dimension
from martkit.operators.reuse import run_in_parallel, materialize, materialized
from martkit.operators.validation import filter_rejected
from martkit.plans.webshop.exports import (
    parse_and_validate_lines,
    filter_valid_records,
    clear_valid_line_text,
)
from martkit.plans.webshop.schema import (
    EXPORT_LINES,
    HEADER_COLUMNS,
    IMPORTED_FILES,
    IMPORTED_LINES,
    IMPORTED_SALES,
)
from martkit.sources.changes import changing
from martkit.sources.folders import Location
from martkit.sources.tables import Table

EXPORT_FILE_GLOB = "*.{csv,CSV,csv.gz}"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_SPLIT_KEY = ["file_name", "piece"]


def list_export_files(
    reader: DataFrameReader | DataStreamReader, tree: Location
) -> DataFrame:
    """Return the ``file_name`` of each non-empty export as a batch or streaming DataFrame."""
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": EXPORT_FILE_GLOB,
        "maxFileAge": "36500d",
    }
    files = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**options)
        .load(tree.path)
    )
    return files.select(substr("path", lit(len(tree.uri) + 2)).alias("file_name"))


def _read_lines(names: DataFrame, tree: str) -> DataFrame:
    """Read lines with a sequential ``ordinal`` per split. Materialize the result before use."""
    spark = names.sparkSession
    root = Location(names.sparkSession, tree).uri
    paths = [
        f"{root}/" + re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)
        for (name,) in names.collect()
    ]
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return spark.read.text(paths).select(
        substr(path, lit(len(root) + 2)).alias("file_name"),
        col("_metadata.file_block_start").alias("piece"),
        monotonically_increasing_id().alias("ordinal"),
        col("value").alias("line_text"),
    )


def _numbered(
    lines: DataFrame, partition_by: list[str], output_column: str
) -> DataFrame:
    splits = lines.groupBy(*FILE_SPLIT_KEY).agg(
        F.min("ordinal").alias("first"), count("*").alias("size")
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*partition_by).orderBy(*FILE_SPLIT_KEY)
    )
    offsets = splits.select(
        *FILE_SPLIT_KEY, (running_count - col("size") - col("first") + 1).alias("shift")
    )
    with_offsets = lines.join(materialize(offsets), FILE_SPLIT_KEY)
    return with_offsets.withColumn(output_column, col("ordinal") + col("shift"))


def read_all_lines(spark: SparkSession, tree: str) -> DataFrame:
    """Read the raw lines of all exports, numbered consecutively across files in file name order."""
    lines = materialize(
        _read_lines(list_export_files(spark.read, Location(spark, tree)), tree)
    )
    return EXPORT_LINES.conform(_numbered(lines, [], "line_id"))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return column positions for files whose first line has exactly the expected column names."""
    first_lines = lines.groupBy("file_name").agg(
        min_by("line_text", "ordinal").alias("line_text")
    )
    parsed = first_lines.withColumn(
        "names", transform(split_record("line_text"), field_text)
    )
    positions = array(
        *(array_position("names", name).cast("int") - 1 for name in HEADER_COLUMNS)
    )
    is_header = array_sort("names") == lit(sorted(HEADER_COLUMNS))
    return parsed.filter(is_header).select("file_name", positions.alias("positions"))


@contextmanager
def screened_files(names: DataFrame, tree: str) -> Iterator[DataFrame]:
    """Yield the files' lines, each parsed once by ``parse_and_validate_lines``, without headers."""
    lines = _read_lines(names, tree)
    headers = materialize(_parse_headers(lines.filter("piece = 0")))
    positions = coalesce("positions", lit(list(range(len(HEADER_COLUMNS)))))
    validated = parse_and_validate_lines(
        join_dimension(lines, headers, ["file_name"]), positions
    )
    with materialized(clear_valid_line_text(validated)) as parsed_lines:
        numbered = _numbered(parsed_lines, ["file_name"], "line_number")
        yield numbered.filter("line_number > 1 OR positions IS NULL")


def import_new_files(spark: SparkSession, tree: str, folder: str) -> DataFrame:
    """Atomically import any files not yet imported, then return all imported sales."""
    sales, quarantine, imported_files = (
        Table(spark, folder, spec)
        for spec in (IMPORTED_SALES, IMPORTED_LINES.quarantine, IMPORTED_FILES)
    )
    source_files = list_export_files(spark.read, Location(spark, tree))
    with materialized(
        source_files.join(imported_files.read(), "file_name", "left_anti")
    ) as new_files:
        if not new_files.isEmpty():
            with screened_files(new_files, tree) as lines, changing(
                spark, folder
            ) as change:
                run_in_parallel(
                    spark,
                    lambda: sales.append(filter_valid_records(lines), change=change),
                    lambda: quarantine.append(filter_rejected(lines), change=change),
                    lambda: imported_files.append(new_files, change=change),
                )
    return sales.read()
