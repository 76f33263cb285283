"""Approximate aggregations using sketches whose size is independent of the row count."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
)

from martkit.functions import ColumnOrName

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# Per-partition sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate values into a HyperLogLog sketch for ``estimate_distinct``."""
    return hll_sketch_agg(value, DISTINCT_PRECISION)


def estimate_distinct(sketch: ColumnOrName) -> Column:
    """Aggregate HyperLogLog sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def money_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    quantiles: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Estimate quantiles per group, with the number of non-null amounts in ``count_col``.

    The sketch stores integer cents, so each estimate is an observed amount. ``percentile_approx``
    uses doubles, which cannot represent every ``decimal(18,2)``.
    """
    cents = (col(amount_col) * 100).cast("bigint")
    sketches_df = (
        df.dropna(subset=[amount_col])
        .groupBy(*keys)
        .agg(
            count("*").alias(count_col),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_quantile(quantile: float) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(quantile))
        return (quantile_cents * lit(Decimal("0.01"))).cast(
            df.schema[amount_col].dataType
        )

    return sketches_df.select(
        *keys,
        count_col,
        *(estimate_quantile(q).alias(name) for name, q in quantiles.items()),
    )


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return values found in at least ``share`` of rows, with ``approx_rows`` and ``total_rows``.

    No value with a frequency below ``share - error`` is reported, and counts are off by at most
    ``error / 2`` times the total. These bounds are deterministic and hold for any row order.
    """
    # A frequent-items sketch with n counters has an error below 3.5 / n of the row count.
    num_counters = lit(math.ceil(7 / error))
    threshold = share - error / 2
    max_items = lit(math.ceil(1 / (share - error)))
    partial_sketches_df = (
        df.select(column, pmod(spark_partition_id(), MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", col(column), num_counters).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged_sketch_df = partial_sketches_df.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), max_items)
    estimates_df = merged_sketch_df.select(
        inline(top_items).alias(column, "approx_rows"), "total_rows"
    )
    return estimates_df.filter(col("approx_rows") >= threshold * col("total_rows"))
