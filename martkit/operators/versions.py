"""SCD Type 2 versioning of a change feed, using range buckets to handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    zeroifnull,
)

from martkit.operators.reuse import materialize
from martkit.operators.stretches import RANGE_BUCKET, with_range_buckets
from martkit.operators.windows import ordered_window


def effective_changes(
    feed_df: DataFrame, key: str, order_by: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return each key's first row and every row whose attributes differ from the previous row.

    ``order_by`` must be unique within a key and sorts nulls first. Attribute comparison is
    null-safe. The result includes the range bucket column ``stretch`` for ``with_scd2_versions``.
    """
    bucketed_df = with_range_buckets(feed_df, key, *order_by)
    state = struct(*attributes)
    last_states_df = bucketed_df.groupBy(key, RANGE_BUCKET).agg(
        max_by(state, struct(*order_by)).alias("closing")
    )
    carryover_df = last_states_df.select(
        key,
        RANGE_BUCKET,
        lag("closing").over(ordered_window([key], RANGE_BUCKET)).alias("opening"),
    ).filter(col("opening").isNotNull())
    previous_state = coalesce(
        lag(state).over(ordered_window([key, RANGE_BUCKET], *order_by)), "opening"
    )
    return (
        bucketed_df.join(carryover_df, [key, RANGE_BUCKET], "left")
        .withColumn("is_change", ~state.eqNullSafe(previous_state))
        .filter("is_change")
        .select(*bucketed_df.columns)
    )


def with_scd2_versions(
    changes_df: DataFrame, key: str, order_by: Sequence[str], valid_from_col: str
) -> DataFrame:
    """Add ``version_number``, ``valid_to`` and ``is_current`` to the ``effective_changes`` output.

    ``valid_from_col`` may be null only in a key's first version.
    """
    changes_df = materialize(changes_df)
    key_window = ordered_window([key], RANGE_BUCKET)
    bucket_window = ordered_window([key, RANGE_BUCKET], *order_by)
    bucket_stats_df = changes_df.groupBy(key, RANGE_BUCKET).agg(
        count("*").alias("versions"), F.min(valid_from_col).alias("first_start")
    )
    preceding_frame = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = bucket_stats_df.select(
        key,
        RANGE_BUCKET,
        F.sum("versions").over(preceding_frame).alias("earlier_versions"),
        lead("first_start").over(key_window).alias("next_start"),
    ).dropna(how="all", subset=["earlier_versions", "next_start"])
    version_number = zeroifnull("earlier_versions") + row_number().over(bucket_window)
    valid_to = coalesce(lead(valid_from_col).over(bucket_window), "next_start")
    return changes_df.join(carryover_df, [key, RANGE_BUCKET], "left").select(
        *changes_df.drop(RANGE_BUCKET).columns,
        version_number.cast("int").alias("version_number"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
