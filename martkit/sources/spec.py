"""Table specifications: schema, primary key, constraints, defaults and partitioning.

Parquet enforces no constraints, so they are declared here and checked by
``martkit.operators.validation`` before rows are written.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, localtimestamp

from martkit.functions.numbers import cast_or_fail
from martkit.functions.text import quote_sql_string

LOAD_TIME = object()
"""Sentinel column default that resolves to the timestamp of the load inserting the row."""

REASON_COLUMN = "reason"
BUCKET_COLUMN_PREFIX = "bucket_of_"


@dataclass(frozen=True)
class Field:
    """A column definition. The default applies only when the input omits the column entirely.

    ``heading`` is the column's CSV header, if that differs from its name.
    """

    name: str
    type: str
    comment: str = ""
    default: object = None
    heading: str | None = None


DELIVERY = Field(
    "delivery", "int", "The delivery that brought the row; null for a full load"
)


@dataclass(frozen=True)
class Check:
    """A row-level CHECK constraint. As in SQL, only false violates it; null passes."""

    name: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    """A non-null value of ``column`` must exist in the same column of the ``parent`` table."""

    name: str
    column: str
    parent: str


Rule = Check | ForeignKey


def not_null(name: str, *columns: str) -> Check:
    """Build a check that none of the columns is null."""
    return Check(name, " AND ".join(f"{column} IS NOT NULL" for column in columns))


def max_length(name: str, /, **limits: int) -> Check:
    """Build a check that no column exceeds its character limit."""
    conditions = (
        f"char_length({column}) <= {limit}" for column, limit in limits.items()
    )
    return Check(name, " AND ".join(conditions))


def one_of(name: str, column: str, allowed: Iterable[str]) -> Check:
    """Build a case-insensitive check that the column is one of the allowed values."""
    values = ", ".join(quote_sql_string(value.lower()) for value in allowed)
    return Check(name, f"lower({column}) IN ({values})")


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme based on a non-null integer expression.

    Rows with the same ``file_group`` are clustered on write, so in a large table each group has its
    own files and can be read or rewritten independently.
    """

    column: str
    expression: str
    file_group: str | None = None
    hashed: tuple[str, ...] = ()


def by_month(column: str) -> Partitioning:
    """Partition by month (e.g. 202403) and cluster files by day. Null dates go to partition 0."""
    month_expr = f"coalesce(year({column}) * 100 + month({column}), 0)"
    return Partitioning(f"{column}_month", month_expr, file_group=f"date({column})")


def by_year(column: str) -> Partitioning:
    """Partition by year, for small aggregate tables. Null dates go to partition 0."""
    return Partitioning(f"{column}_year", f"coalesce(year({column}), 0)")


def by_hash(*columns: str, buckets: int = 8) -> Partitioning:
    """Hash-partition into a fixed number of buckets, for tables without a date column.

    A bucket can contain many files. ``spark.martkit.buckets`` overrides the bucket count for new
    tables; existing tables keep the count they were created with.
    """
    bucket_expr = f"pmod(hash({', '.join(columns)}), {buckets})"
    return Partitioning(f"{BUCKET_COLUMN_PREFIX}{buckets}", bucket_expr, hashed=columns)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. A row that violates several rules is rejected for the first one."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    required: Check | None = None
    rules: tuple[Rule, ...] = ()
    partitioning: Partitioning | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def schema_with_partition(self) -> str:
        """The DDL schema including the partition column, if any."""
        return self.schema + (
            f", {self.partitioning.column} bigint" if self.partitioning else ""
        )

    @property
    def quarantine(self) -> TableSpec:
        """The quarantine table spec: the same columns plus a reject reason, with no rules."""
        reason_field = Field(
            REASON_COLUMN, "string", "The first rule that the row breaks"
        )
        return TableSpec(
            f"{self.name}_quarantine",
            f"Rejected rows of {self.name}",
            (*self.fields, reason_field),
        )

    @property
    def resent(self) -> TableSpec:
        """The spec of the table that tracks existing keys resent by a later delivery."""
        key_fields = (field for field in self.fields if field.name in self.key)
        return TableSpec(
            f"{self.name}_resent",
            f"Keys of {self.name} sent again",
            (*key_fields, DELIVERY),
        )

    def with_fields(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec with the given fields appended."""
        return replace(self, fields=(*self.fields, *fields))

    def typed_like(self, df: DataFrame) -> TableSpec:
        """Return a copy with the column types of ``df``, to store values that cannot be cast."""
        input_types = dict(df.dtypes)
        fields = (
            replace(field, type=input_types.get(field.name, field.type))
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))

    def conform(self, df: DataFrame, load_time: datetime | None = None) -> DataFrame:
        """Select the table's columns by name, cast them, and fill missing columns with defaults.

        Decimals are rounded half up, and a value that does not fit its type fails the job. Explicit
        nulls are preserved. ``load_time`` defaults to the current time.
        """
        input_types = {name.lower(): data_type for name, data_type in df.dtypes}

        def conform_column(field: Field) -> Column:
            if field.name not in input_types:
                return _default_value(field, load_time).cast(field.type)
            if input_types[field.name] == field.type:
                return col(field.name)
            return cast_or_fail(field.name, field.type)

        return df.select(
            *(conform_column(field).alias(field.name) for field in self.fields)
        )


def _default_value(field: Field, load_time: datetime | None) -> Column:
    if field.default is not LOAD_TIME:
        return lit(field.default)
    return lit(load_time.isoformat()) if load_time else localtimestamp()


def staging_table_spec(name: str, comment: str, *columns: str) -> TableSpec:
    """Build a staging table spec in which every column is a nullable string."""
    return TableSpec(
        name, comment, tuple(Field(column, "string") for column in columns)
    )
