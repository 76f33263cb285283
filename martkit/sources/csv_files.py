"""CSV I/O in the dialect of spreadsheets and BI tools: a header row, embedded quotes doubled."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType, StructType

from martkit.sources.spec import Field, TableSpec

MALFORMED = "malformed_record"

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header."""
    df.write.options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    line_breaks: bool = False,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read CSV files whose header matches the table's columns, ignoring order, case and spacing.

    Any other header is an error, as is inconsistent column order across files. An empty field is
    null, while ``""`` is an empty string. A malformed record fails the job unless
    ``keep_malformed`` is set, which returns its raw text in an extra ``malformed_record`` column.
    Set ``line_breaks`` for files from ``write_csv`` that may have multiline fields; without it,
    large files are split across tasks.
    """
    # Spark reads every field equal to nullValue as null, so use a sentinel that cannot occur.
    options = {**CSV_OPTIONS, "nullValue": uuid.uuid4().hex, "enforceSchema": False}
    if line_breaks:
        options.update(multiLine=True, lineSep="\n")
    header = spark.read.options(**options).csv(path).columns or spec.columns
    fields = _resolve_header_fields(header, spec)
    schema = StructType()
    for header_name, field in zip(header, fields, strict=True):
        schema.add(header_name, DataType.fromDDL(field.type))
    columns = [field.name for field in fields]
    if not keep_malformed:
        df = spark.read.schema(schema).options(**options, mode="FAILFAST").csv(path)
        return df.toDF(*columns).select(*spec.columns)
    reader = spark.read.schema(schema.add(MALFORMED, "string")).options(**options)
    df = reader.csv(path, columnNameOfCorruptRecord=MALFORMED).toDF(*columns, MALFORMED)
    # Spark validates only the columns a query reads, so reference them all to prevent pruning.
    malformed_record = when(
        F.hash(*columns).cast("bigint") + 2**31 >= 0, col(MALFORMED)
    )
    return df.select(*spec.columns, malformed_record.alias(MALFORMED))


def _resolve_header_fields(header: list[str], spec: TableSpec) -> list[Field]:
    def normalize(name: str) -> str:
        return re.sub(r"[\W_]+", "", name).lower()

    fields_by_name = {
        normalize(name): field
        for field in spec.fields
        for name in (field.name, field.heading)
        if name
    }
    fields = [fields_by_name.get(normalize(header_name)) for header_name in header]
    if len(fields) != len(spec.fields) or set(fields) != set(spec.fields):
        raise ValueError(
            f"the header {header} does not name the columns of {spec.name}"
        )
    return fields
