"""Column expressions that use only built-in Spark functions and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column, treating a string as a column name like ``pyspark.sql.functions`` does."""
    return col(value) if isinstance(value, str) else value
