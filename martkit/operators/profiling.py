"""Data profiling of raw keys and values, to help decide how to load them."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    trim,
    zeroifnull,
)

from martkit.functions.numbers import sum_where
from martkit.functions.text import blank_to_null, holds_space


def find_keys_with_spaces(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows in which any key column contains a space."""
    return df.filter(reduce(operator.or_, map(holds_space, keys)))


def count_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the null key count in ``null_ids``. Blank keys do not count as null."""
    return df.agg(count_if(col(key).isNull()).alias("null_ids"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that occur more than once, with their ``copies``. Nulls form one group."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).filter(col("copies") > 1)


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row of exact null, blank, space-containing and distinct counts of a string key."""
    raw_counts_df = df.groupBy(col(key).alias("id")).agg(F.count("*").alias("copies"))
    trimmed_counts_df = raw_counts_df.groupBy(trim("id").alias("trimmed_id")).agg(
        F.sum("copies").alias("copies"),
        sum_where(holds_space("id"), "copies").alias("spaced"),
        F.count("id").alias("spellings"),
    )
    trimmed_id = col("trimmed_id")
    counts = {
        "total_rows": F.sum("copies"),
        "null_ids": sum_where(trimmed_id.isNull(), "copies"),
        "blank_ids": sum_where(trimmed_id == "", "copies"),
        "spaced_ids": F.sum("spaced"),
        "distinct_ids": F.sum("spellings"),
        "distinct_trimmed_ids": count_if(trimmed_id != ""),
    }
    return trimmed_counts_df.agg(
        *(zeroifnull(count).alias(name) for name, count in counts.items())
    )


def profile_parsing(df: DataFrame, parse_exprs: Mapping[str, Column]) -> DataFrame:
    """Count blank, parsed and failed values in a single pass, returning one row per string column.

    ``parse_exprs`` maps each column name to an expression that parses it and is null on failure.
    """

    def count_parse_results(name: str, expr: Column) -> Column:
        blank_count = count_if(blank_to_null(name).isNull())
        parsed_count = F.count(expr)
        return struct(
            lit(name).alias("column_name"),
            blank_count.alias("blank_values"),
            parsed_count.alias("parsed_values"),
            (F.count("*") - blank_count - parsed_count).alias("failed_values"),
        )

    column_stats = array(
        *(count_parse_results(name, expr) for name, expr in parse_exprs.items())
    )
    return df.agg(column_stats.alias("tallies")).select(inline("tallies"))
