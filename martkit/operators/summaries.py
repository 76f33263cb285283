"""Reporting helpers for labels, shares, rankings and exact percentiles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, row_number, when

from martkit.functions import ColumnOrName
from martkit.functions.numbers import safe_divide
from martkit.operators.joins import join_dimension
from martkit.operators.reuse import materialize
from martkit.operators.windows import ordered_window, cumulative_frame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify each input of a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def with_placeholder_row(df: DataFrame, **labels: str) -> DataFrame:
    """Add a row that is null except for the labels, so empty input still yields a grand total."""
    return union_by_name(
        [
            df,
            with_label_columns(
                df.sparkSession.range(1, numPartitions=1), **labels
            ).drop("id"),
        ]
    )


def group_ignoring_case(df: DataFrame, label_col: str, *measures: Column) -> DataFrame:
    """Aggregate by a case-insensitive label, keeping the variant that sorts first in each group."""
    grouped = df.groupBy(lower(label_col).alias("folded_label"))
    return grouped.agg(F.min(label_col).alias(label_col), *measures).drop(
        "folded_label"
    )


def with_share(
    df: DataFrame, measure_col: str, share_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of the measure's total, overall or within non-null keys.

    The input is materialized once and the totals are looked up, since a window would shuffle an
    entire group into one task.
    """
    df = materialize(df)
    totals_df = df.groupBy(*within).agg(F.sum(measure_col).alias("whole"))
    if not within:
        return df.withColumn(share_col, safe_divide(measure_col, totals_df.scalar()))
    return (
        join_dimension(df, totals_df, within)
        .withColumn(share_col, safe_divide(measure_col, "whole"))
        .drop("whole")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``row_number_col``.

    For ``n`` up to 1000, Spark applies the limit in each task before the shuffle, avoiding skew.
    """
    ranked_df = df.withColumn(
        row_number_col, row_number().over(ordered_window(keys, *order_by))
    )
    return ranked_df.filter(col(row_number_col) <= n)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *measures: Column,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group.

    Intended for low-cardinality values, such as days: the rows are aggregated into a histogram
    before sorting. Additional ``measures`` aggregate that histogram, in which ``frequency`` is the
    row count of each value.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    window = ordered_window(keys, value_col)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("frequency").over(cumulative_frame(window)),
            "size": F.sum("frequency").over(full_frame),
        }
    )
    percentile_exprs = (
        F.min(
            when(col("reached") * 100 >= col("size") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return cumulative_df.groupBy(*keys).agg(*measures, *percentile_exprs)
