"""Tests for the generic operators, using hand-calculated and brute-force expected results."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby
from math import ceil
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from martkit.operators import joins, profiling, sketches, summaries, versions, windows
from martkit.operators.reuse import parallel_map
from tests.support import assert_same_rows, collect_sorted_rows, collect_rows, settings

START_DATE = date(2024, 3, 1)


def test_full_moving_average_matches_pandas(spark):
    rng = Random(1)
    values = [None if rng.random() < 0.05 else rng.uniform(1, 9) for _ in range(200)]
    rows = [("k", n, value) for n, value in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, n int, x double")
    window = windows.ordered_window(["k"], "n")
    result_df = df.select(
        "n",
        windows.full_moving_average("x", window, 5),
        windows.full_moving_stddev("x", window, 5),
    )
    rolling = pd.Series(values, dtype=float).rolling(5)
    expected = [
        (n, None, None) if pd.isna(mean) else (n, mean, stddev)
        for n, (mean, stddev) in enumerate(zip(rolling.mean(), rolling.std()))
    ]
    assert_same_rows(result_df.collect(), expected)


def test_row_frames_span_date_gaps_and_calendar_frames_do_not(spark):
    sales = [
        ("k", START_DATE + timedelta(day), Decimal(x))
        for day, x in ((0, 10), (9, 100), (16, 0))
    ]
    df = spark.createDataFrame(sales, "k string, day date, x decimal(12,2)")
    row_window = windows.ordered_window(["k"], "day")
    day_window = windows.calendar_window(["k"], "day")
    means_df = df.select(
        windows.exact_mean("x", windows.trailing_rows_frame(row_window, 7)).alias(
            "by_rows"
        ),
        windows.exact_mean("x", windows.trailing_days_frame(day_window, 7)).alias(
            "by_days"
        ),
    )
    rounded_df = means_df.select(
        windows.round_mean_to_cents("by_rows"), windows.days_of_cover(lit(5), "by_days")
    )
    assert collect_rows(rounded_df) == [
        ("10.00", "0.5"),
        ("55.00", "0.1"),
        ("36.67", None),
    ]
    growth_df = windows.with_growth(
        df,
        "x",
        last=windows.lag_rows("x", row_window, 1),
        week=windows.lag_days("x", day_window, 7),
    )
    assert collect_rows(growth_df, "last", "week") == [
        (None, None),
        ("9.000000", None),
        ("-1.000000",) * 2,
    ]


def test_join_as_of_matches_brute_force(spark):
    rng = Random(2)
    keys = ["hot", "hot", "a", "b", None]
    days = [None, *(START_DATE + timedelta(n) for n in range(25))]
    facts = [(n, rng.choice(keys), rng.choice(days)) for n in range(300)]
    events = {
        (rng.choice(keys), rng.choice(days)): rng.choice("xyz") for _ in range(20)
    }
    events["a", days[5]] = None

    def get_latest_event(key, day):
        event_dates = [
            event_date
            for event_key, event_date in events
            if key and event_key == key and event_date
        ]
        candidates = [
            event_date for event_date in event_dates if day and event_date <= day
        ]
        return (
            (max(candidates), events[key, max(candidates)])
            if candidates
            else (None, None)
        )

    event_rows = [(*key_and_date, value) for key_and_date, value in events.items()]
    result_df = joins.join_as_of(
        spark.createDataFrame(facts, "n int, key string, day date"),
        spark.createDataFrame(event_rows, "key string, since date, x string"),
        "key",
        "day",
        "since",
    )
    assert_same_rows(
        result_df.collect(), [(*fact, *get_latest_event(*fact[1:])) for fact in facts]
    )


def test_flag_matches_does_not_duplicate_rows(spark):
    left_df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    right_df = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    flagged_df = joins.flag_matches(left_df, right_df, ["key"], "known")
    assert collect_sorted_rows(flagged_df) == [(None, False), (1, True), (2, False)]


def test_filter_to_key_range_keeps_all_join_candidates(spark):
    left_df = spark.range(10).toDF("key")
    right_df = spark.createDataFrame([(7,), (None,), (4,)], "key bigint")
    assert collect_sorted_rows(joins.filter_to_key_range(left_df, right_df, "key")) == [
        (4,),
        (5,),
        (6,),
        (7,),
    ]
    assert joins.filter_to_key_range(
        left_df, right_df.where("key > 7"), "key"
    ).isEmpty()


def test_scd2_versions_of_hot_key_are_correct_across_range_buckets(spark):
    rng = Random(3)
    states = [
        "same" if 100 < ts < 400 else rng.choice(("a", None)) for ts in range(600)
    ]
    updates = [
        (rng.choice((0, 0, rng.randrange(9))), ts, state)
        for ts, state in enumerate(states)
    ]
    expected = []
    for key, rows in groupby(sorted(updates), lambda row: row[0]):
        change_rows = [next(group) for _, group in groupby(rows, lambda row: row[2])]
        end_times = [change[1] for change in change_rows[1:]] + [None]
        expected += [
            (*change, n + 1, end_times[n], end_times[n] is None)
            for n, change in enumerate(change_rows)
        ]
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        rows = spark.createDataFrame(updates, "key int, at int, state string")
        changes_df = versions.effective_changes(rows, "key", ["at"], ["state"])
        assert (
            changes_df.where("key = 0").select(versions.RANGE_BUCKET).distinct().count()
            > 5
        )
        assert_same_rows(
            versions.with_scd2_versions(changes_df, "key", ["at"], "at").collect(),
            expected,
        )


def test_exact_percentiles_match_nearest_rank_method(spark):
    rng = Random(4)
    groups = {None: [5], "pair": [1, 2], "ten": list(range(10))}
    groups["many"] = [rng.randint(-9, 9) for _ in range(501)]
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x int",
    )
    expected = [
        (
            key,
            *(
                sorted(values)[ceil(len(values) * percent / 100) - 1]
                for percent in (50, 90)
            ),
        )
        for key, values in groups.items()
    ]
    result_df = summaries.exact_percentiles(df, ["key"], "x", {"p50": 50, "p90": 90})
    assert_same_rows(result_df.collect(), expected)


def test_share_is_null_when_total_is_zero(spark):
    totals_df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("b", 2), ("b", -2)], "key string, x int"
    )
    per_key_df = summaries.with_share(totals_df, "x", "share", within=["key"])
    assert collect_sorted_rows(per_key_df) == [
        ("a", 1, 0.25),
        ("a", 3, 0.75),
        ("b", -2, None),
        ("b", 2, None),
    ]
    overall_df = summaries.with_share(totals_df, "x", "share")
    assert collect_sorted_rows(overall_df, "share") == [
        (-0.5,),
        (0.25,),
        (0.5,),
        (0.75,),
    ]


def test_key_profiling_uses_raw_ids(spark):
    ids_df = spark.createDataFrame(
        ["A", " A", "B", "B", "", " ", None, "C\t"], "string"
    ).toDF("id")
    assert collect_sorted_rows(profiling.find_keys_with_spaces(ids_df, ["id"])) == [
        (" ",),
        (" A",),
    ]
    assert collect_rows(profiling.count_null_keys(ids_df, "id")) == [(1,)]
    assert collect_rows(profiling.find_duplicate_keys(ids_df, ["id"])) == [("B", 2)]
    assert profiling.profile_key(ids_df, "id").first().asDict() == {
        "total_rows": 8,
        "null_ids": 1,
        "blank_ids": 2,
        "spaced_ids": 2,
        "distinct_ids": 6,
        "distinct_trimmed_ids": 3,
    }


@pytest.mark.parametrize("order", ["frequent first", "frequent last", "shuffled"])
def test_frequent_values_meet_error_bounds_for_any_input_order(spark, order):
    values = [-1] * 33_000 + [-2] * 500 + [-3] * 399 + list(range(66_101))
    if order == "frequent last":
        values.reverse()
    if order == "shuffled":
        Random(5).shuffle(values)
    df = spark.createDataFrame(pd.DataFrame({"value": values}))
    actual = sketches.frequent_values(df, "value", share=0.005, error=0.001).collect()
    exact_counts = Counter(values)
    assert {row.value for row in actual} == {-1, -2}
    assert all(abs(row.approx_rows - exact_counts[row.value]) <= 50 for row in actual)
    assert {row.total_rows for row in actual} == {100_000}


def test_money_quantiles_return_input_values_beyond_double_precision(spark):
    size = 200_000
    base = Decimal("9999999999990000.01")
    amount = (lit(base) + col("id") * lit(Decimal("0.02"))).cast("decimal(18,2)")
    df = spark.range(size).select(
        lit(None).cast("string").alias("key"), amount.alias("x")
    )
    quantiles = {"p50": 0.5, "p99": 0.99}
    actual = sketches.money_quantiles(df, ["key"], "x", quantiles, "size").first()
    assert actual["size"] == size
    for name, quantile in quantiles.items():
        rank, remainder = divmod(actual[name] - base, Decimal("0.02"))
        assert remainder == 0 and abs(int(rank) / size - quantile) <= 0.002


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda n: 1 / n, [1, 0])
