"""Many-to-one joins that tolerate skewed join keys.

Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
directly from a shuffle and the next step does not rely on the join's partitioning. These operators
ensure both conditions hold. Unless a side has a fixed size bound, the decision to broadcast it is
left to Spark's size threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from martkit.operators.reuse import materialize
from martkit.operators.windows import forward_fill, ordered_window

# A key outside the 1,000 most frequent cannot account for more than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Keys with fewer rows cannot overload a task, so they are excluded from the hot key ranking.
MIN_HOT_KEY_ROWS = 100


def hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide any existing partitioning by ``keys`` from the planner without changing the data.

    ``greatest(key, key)`` equals the key, but the planner treats it as a new column.
    """
    return df.withColumns({key: greatest(key, key) for key in keys})


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension that was aggregated to one row per key.

    A plain join would reuse the aggregation's partitioning and send all facts for a hot key to a
    single task.
    """
    return facts.join(hide_partitioning(dimension, keys), list(keys), how)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key occurs in ``other``. The result is safe to group by a skewed key."""
    return hide_partitioning(
        join_dimension(df, other.select(*keys).distinct(), keys, "left_semi"), keys
    )


def filter_to_key_range(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop rows whose join key is outside the min/max range in ``other`` and so cannot match.

    This never changes the result of joining the two. When keys increase over time and ``other`` is
    recent, nearly all historical rows are pruned at the scan instead of being shuffled.
    """
    min_key, max_key = (
        other.agg(agg_func(key)).scalar() for agg_func in (F.min, F.max)
    )
    return df.filter(col(key).between(min_key, max_key))


def flag_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the row's key occurs in ``other``."""
    other_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return join_dimension(df, other_keys, keys).select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def lookup_around_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Look up ``finding`` by key for rows matching ``condition``, avoiding skew from hot keys.

    ``lookup`` has one row per key, with its row count in ``copies`` and a mostly null ``finding``.
    AQE can miss a skewed key whose rows are identical, because they compress so well. The hot keys
    are therefore resolved with a broadcast join. Their rows, and those not matching ``condition``,
    get a salt that spreads them across partitions and matches nothing in the main join.
    """
    keys = list(keys)
    frequent_keys = lookup.filter(col("copies") >= MIN_HOT_KEY_ROWS)
    hot_keys = frequent_keys.orderBy(desc("copies"), *keys).limit(MAX_HOT_KEYS)
    hot_lookup = hot_keys.select(*keys, struct("finding").alias("hot"))
    # Materialize separately so Spark sees how small this is and may avoid shuffling df entirely.
    non_null_lookup = materialize(
        lookup.filter(isnotnull("finding")).select(*keys, "finding")
    )
    salt = when(condition & col("hot").isNull(), 0).otherwise(spark_partition_id() + 1)
    salted = df.join(broadcast(hot_lookup), keys, "left").withColumn("salt", salt)
    # A literal would be constant-folded, removing the salt from the shuffle key.
    zero_salt = least(bit_count(F.hash(*keys)), lit(0))
    zero_salt_lookup = non_null_lookup.withColumn("salt", zero_salt)
    lookup_value = when(condition, coalesce("hot.finding", "finding")).alias("finding")
    return salted.join(zero_salt_lookup, [*keys, "salt"], "left").select(
        *df.columns, lookup_value
    )


def join_as_of(
    facts: DataFrame,
    events: DataFrame,
    key: str,
    fact_date_col: str,
    event_date_col: str,
) -> DataFrame:
    """Left join each fact to the latest event for its key on or before the fact's date.

    ``events`` must have at most one row per key and date. Facts are deduplicated by key and date
    before being unioned with the events, so each window partition is bounded by the number of
    dates however many facts the key has, and no fact ever matches more than one event.
    """
    event_cols = [name for name in events.columns if name != key]
    event_rows = events.select(
        key,
        col(event_date_col).alias(fact_date_col),
        struct(*event_cols).alias("event"),
    )
    fact_dates = facts.select(key, fact_date_col).distinct()
    timeline = event_rows.unionByName(fact_dates, allowMissingColumns=True).dropna(
        subset=[key, fact_date_col]
    )
    is_fact = col("event").isNull()
    latest_event = forward_fill("event", ordered_window([key], fact_date_col, is_fact))
    lookup = timeline.withColumn("latest", latest_event).filter(is_fact)
    joined = join_dimension(
        facts, lookup.select(key, fact_date_col, "latest.*"), [key, fact_date_col]
    )
    return joined.select(*facts.columns, *event_cols)
