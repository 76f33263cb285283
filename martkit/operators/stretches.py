"""Window functions for heavily skewed keys.

A window partitioned by key would sort all rows of a hot key in one task. Instead, rows are range
partitioned into similarly sized buckets that are processed independently. A summary row per key
and bucket carries state across bucket boundaries, which only keys spanning a boundary need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnotnull,
    lag,
    last,
    max_by,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from martkit.operators.reuse import materialize
from martkit.operators.windows import forward_fill, ordered_window, cumulative_frame

RANGE_BUCKET = "stretch"


def with_range_buckets(df: DataFrame, *order_by: str) -> DataFrame:
    """Range partition by ``order_by`` and add the ascending bucket id as ``stretch``."""
    # Each job resamples the range bounds, so materialize the result to keep bucket ids stable.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(RANGE_BUCKET, spark_partition_id())
    )


def with_forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Forward fill nulls in ``value_col`` within each key. The keys must not be null."""
    bucketed_df = with_range_buckets(df, *keys, *order_by)
    bucket_keys = [*keys, RANGE_BUCKET]
    non_null_order = when(isnotnull(value_col), struct(*order_by))
    last_values_df = bucketed_df.groupBy(*bucket_keys).agg(
        max_by(value_col, non_null_order).alias("closing")
    )
    preceding_frame = ordered_window(keys, RANGE_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = last_values_df.select(
        *bucket_keys, last("closing", True).over(preceding_frame).alias("opening")
    )
    filled_value = coalesce(
        forward_fill(value_col, ordered_window(bucket_keys, *order_by)), "opening"
    )
    joined_df = bucketed_df.join(
        carryover_df.dropna(subset=["opening"]), bucket_keys, "left"
    )
    return joined_df.withColumn(value_col, filled_value).select(*df.columns)


def with_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreaker_col: str
) -> DataFrame:
    """Rank the rows of each key by ascending ``value_col``.

    Adds ``place`` (rank, shared by ties), ``seat`` (1-based row number, with ties broken by
    ``tiebreaker_col``) and ``lowest`` (the key's minimum). Keys and values must not be null.
    """
    bucketed_df = with_range_buckets(df, *keys, value_col, tiebreaker_col)
    bucket_keys = [*keys, RANGE_BUCKET]
    bucket_window = ordered_window(bucket_keys, value_col, tiebreaker_col)
    ranked_df = bucketed_df.withColumns(
        {
            "place": rank().over(ordered_window(bucket_keys, value_col)),
            "seat": row_number().over(bucket_window),
            "lowest": first(value_col).over(cumulative_frame(bucket_window)),
        }
    )
    offset = zeroifnull("before")
    is_tied = col(value_col) == col("tied_value")
    return ranked_df.join(
        _bucket_rank_offsets(bucketed_df, keys, value_col), bucket_keys, "left"
    ).select(
        *df.columns,
        (offset + col("place") - when(is_tied, col("tied")).otherwise(0)).alias(
            "place"
        ),
        (offset + col("seat")).alias("seat"),
        coalesce("first_lowest", "lowest").alias("lowest"),
    )


def _bucket_rank_offsets(
    bucketed_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Summarise a key's preceding buckets: row count, minimum, last value and its tie count."""
    bucket_keys = [*keys, RANGE_BUCKET]
    bucket_stats_df = (
        bucketed_df.groupBy(*bucket_keys, value_col)
        .count()
        .groupBy(*bucket_keys)
        .agg(
            F.sum("count").alias("size"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            max_by("count", value_col).alias("at_high"),
        )
    )
    key_window = ordered_window(keys, RANGE_BUCKET)
    preceding_frame = key_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = zeroifnull(F.sum("size").over(preceding_frame))
    previous_max = lag("high").over(key_window)
    is_new_max = ~col("high").eqNullSafe(col("tied_value"))
    rows_below_max = when(is_new_max, col("before") + col("size") - col("at_high"))
    return (
        bucket_stats_df.withColumns({"before": offset, "tied_value": previous_max})
        .select(
            *bucket_keys,
            "before",
            "tied_value",
            (col("before") - F.max(rows_below_max).over(preceding_frame)).alias("tied"),
            F.min("low").over(preceding_frame).alias("first_lowest"),
        )
        .filter("before > 0")
    )
