"""Test range-bucketed window operations against standard window functions."""

from pyspark.sql.functions import first, rank, row_number

from martkit.operators.stretches import (
    RANGE_BUCKET,
    with_range_buckets,
    with_forward_fill,
    with_ranks,
)
from martkit.operators.windows import forward_fill, ordered_window
from tests.support import collect_sorted_rows, settings

# Disable partition coalescing so small tables span many range buckets, as large ones would.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


def create_skewed_df(spark):
    """Create a DataFrame where two thirds of rows share a key and half of those share a value."""
    return spark.range(3000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, id % 50, 7) AS key",
        "if(id % 3 = 1, 20, pmod(hash(id), 40)) AS value",
        "id AS name",
        "if(id % 401 = 5 OR id % 300 = 3, id, NULL) AS note",
    )


def test_hot_key_and_hot_value_are_split_across_range_buckets(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        bucket_sizes_df = (
            with_range_buckets(create_skewed_df(spark), "key", "value", "name")
            .groupBy(RANGE_BUCKET)
            .count()
        )
    assert max(size for _, size in bucket_sizes_df.collect()) < 300


def test_ranks_match_standard_window_when_ties_span_buckets(spark):
    df = create_skewed_df(spark)
    window = ordered_window(["key"], "value", "name")
    expected_columns = {
        "place": rank().over(ordered_window(["key"], "value")),
        "seat": row_number().over(window),
        "lowest": first("value").over(window),
    }
    with settings(spark, MANY_PARTITIONS_CONF):
        assert collect_sorted_rows(
            with_ranks(df, ["key"], "value", "name")
        ) == collect_sorted_rows(df.withColumns(expected_columns))


def test_forward_fill_propagates_across_all_null_buckets(spark):
    df = create_skewed_df(spark)
    expected_df = df.withColumn(
        "note", forward_fill("note", ordered_window(["key"], "name"))
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        assert collect_sorted_rows(
            with_forward_fill(df, ["key"], ["name"], "note")
        ) == collect_sorted_rows(expected_df)
