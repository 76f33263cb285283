"""Test racing jobs against hand-computed results and ratings against Bradley-Terry equations."""

from collections import Counter, defaultdict
from itertools import permutations
from math import isfinite, nan

import pytest

from martkit.plans.racing import jobs, ratings
from martkit.plans.racing.archive import deduplicate_results
from martkit.plans.racing.schema import LAPS, RESULTS
from martkit.sources.folders import Location, get_shared_folder
from martkit.sources.readers import read_table
from tests.support import add_parquet_file, create_df, collect_sorted_rows

RACE_SESSION_KEY = (1, 2024, 12, "R")


def test_position_is_null_after_missing_lap_and_shared_on_ties(spark, tmp_path):
    lap_seconds = {
        "AAA": {1: 90, 2: 92},
        "BBB": {1: 90, 2: 91},
        "CCC": {1: 95, 3: 1},
        "DDD": {2: 1},
    }
    laps = [
        (*RACE_SESSION_KEY, driver, lap, seconds * 10**6)
        for driver, lap_times in lap_seconds.items()
        for lap, seconds in lap_times.items()
    ]
    positions_df = jobs.position_by_lap(spark, add_parquet_file(tmp_path, LAPS, laps))
    assert collect_sorted_rows(
        positions_df, "lap_number", "driver", "track_position", "gap_seconds"
    ) == [
        (1, "AAA", 1, 0.0),
        (1, "BBB", 1, 0.0),
        (1, "CCC", 3, 5.0),
        (2, "AAA", 2, 1.0),
        (2, "BBB", 1, 0.0),
        (2, "DDD", None, None),
        (3, "CCC", None, None),
    ]


def test_unmatched_lookup_logs_message_and_returns_no_rows(spark, tmp_path, caplog):
    add_parquet_file(tmp_path, LAPS, [])
    data_dir = add_parquet_file(
        tmp_path, RESULTS, [(*RACE_SESSION_KEY, "QIL", 2.9, 18.0)]
    )
    assert collect_sorted_rows(jobs.race_session_driver_laps(spark, data_dir)) == [
        (1, None, None, 2, 18.0)
    ]
    assert "No data found" not in caplog.text
    assert jobs.race_session_driver_laps(spark, data_dir, driver="qil").isEmpty()
    assert "No data found" in caplog.text
    assert jobs.session_classification(spark, data_dir, ["qil"]).isEmpty()


def assert_expected_wins_equal_actual_wins(ratings_df, raw_results_df):
    positions_by_race = defaultdict(dict)
    for (
        series,
        season,
        race_number,
        session_type,
        driver,
        position,
        _,
    ) in raw_results_df.collect():
        if session_type == "R" and position is not None and isfinite(position):
            positions_by_race[series, season, race_number][series, driver] = position
    driver_ratings = {(row.series_id, row.driver): row for row in ratings_df.collect()}
    duels = Counter()
    actual_wins = Counter()
    expected_wins = Counter()
    for positions in positions_by_race.values():
        for key, opponent_key in permutations(positions, 2):
            if positions[key] != positions[opponent_key]:
                duels[key] += 1
                actual_wins[key] += positions[key] < positions[opponent_key]
                expected_wins[key] += driver_ratings[key].strength / (
                    driver_ratings[key].strength + driver_ratings[opponent_key].strength
                )
    assert {key: (row.duels, row.duels_won) for key, row in driver_ratings.items()} == {
        key: (duels[key], actual_wins[key]) for key in duels
    }
    for key, row in driver_ratings.items():
        expected_prior_wins = 2 * row.strength / (row.strength + 1)
        assert expected_wins[key] + expected_prior_wins == pytest.approx(
            actual_wins[key] + 1, abs=1e-7
        )


@pytest.mark.parametrize("data", ["large_data", "odd_data", "empty_data"])
def test_expected_wins_equal_actual_wins_for_every_driver(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ratings_df = jobs.driver_strength_ratings(spark, data_dir)
    assert_expected_wins_equal_actual_wins(
        ratings_df, read_table(spark, data_dir, RESULTS)
    )


def test_strengths_stay_finite_when_finishing_order_never_changes(spark):
    rows = [
        (1, 2024, n, "R", f"D{position}", float(position))
        for n in range(200)
        for position in range(25)
    ]
    raw_df = create_df(spark, RESULTS, rows)
    assert_expected_wins_equal_actual_wins(
        ratings.compute_strength_ratings(deduplicate_results(raw_df)), raw_df
    )


def test_small_blocks_give_same_strengths_and_leave_no_per_iteration_files(spark):
    finishing_orders = {1: ["ABCD", "BACE", "DA", "FG"], 2: ["AB", "BA", "AB"]}
    rows = [
        (series, 2024, race_number, "R", driver, float(min(position, 2)))
        for series, races in finishing_orders.items()
        for race_number, finishing_order in enumerate(races)
        for position, driver in enumerate(finishing_order)
    ]
    raw_df = create_df(spark, RESULTS, rows)
    shared_dir = Location(spark, get_shared_folder(spark))
    initial_entry_count = shared_dir.count_entries()
    ratings_df = ratings.compute_strength_ratings(
        deduplicate_results(raw_df), block_drivers=3
    )
    assert_expected_wins_equal_actual_wins(ratings_df, raw_df)
    assert shared_dir.count_entries() - initial_entry_count == 3


def test_elapsed_time_accumulates_across_lap_buckets(spark, tmp_path):
    laps = [
        (*RACE_SESSION_KEY, "AAA", lap, 10**6) for lap in range(1, 4000) if lap != 3500
    ]
    positions_df = jobs.position_by_lap(spark, add_parquet_file(tmp_path, LAPS, laps))
    expected = [(lap, float(lap) if lap < 3500 else None) for *_, lap, _ in laps]
    assert (
        collect_sorted_rows(positions_df, "lap_number", "elapsed_seconds") == expected
    )


@pytest.fixture
def weekend(tmp_path):
    lap_seconds = {"AAA": (90, 92, 94), "BBB": (90, 108, None), "CCC": (120, 0)}
    laps = [
        (*RACE_SESSION_KEY, driver, lap, seconds and seconds * 10**6)
        for driver, lap_times in lap_seconds.items()
        for lap, seconds in enumerate(lap_times, 1)
    ]
    add_parquet_file(tmp_path, LAPS, laps * 2)
    results = [
        (*RACE_SESSION_KEY, "AAA", 1.0, 25.0),
        (*RACE_SESSION_KEY, "BBB", 3.0, 18.5),
        (*RACE_SESSION_KEY, "DDD", nan, nan),
    ]
    return add_parquet_file(
        tmp_path, RESULTS, [*results, *results, (1, 2024, 12, "S", "BBB", 1.0, 6.5)]
    )


def test_consistency_and_pace_count_only_timed_laps(spark, weekend):
    assert [
        row[4:] for row in collect_sorted_rows(jobs.lap_consistency(spark, weekend))
    ] == [
        ("AAA", 3, 3, 90.0, 92.0, pytest.approx(2.0)),
        ("BBB", 3, 2, 90.0, 99.0, pytest.approx(162**0.5)),
        ("CCC", 2, 1, 120.0, 120.0, None),
    ]
    assert [
        row[4:] for row in collect_sorted_rows(jobs.lap_pace_vs_field(spark, weekend))
    ] == [
        ("AAA", 3, pytest.approx(2.92 / 3), 3),
        ("BBB", 2, pytest.approx(1.04), 1),
        ("CCC", 1, pytest.approx(120 / 90), 0),
    ]


def test_standings_tie_on_equal_points_and_exclude_sprints_from_wins(spark, weekend):
    assert [
        row[2:] for row in collect_sorted_rows(jobs.season_standings(spark, weekend))
    ] == [
        ("AAA", 25.0, 1, 1, 1, 1),
        ("BBB", 25.0, 1, 0, 1, 1),
        ("DDD", 0.0, 1, 0, 0, 3),
    ]


def test_reports_keep_unmatched_laps_and_results(spark, weekend):
    assert [
        row[4:]
        for row in collect_sorted_rows(jobs.race_performance_report(spark, weekend))
    ][5:] == [
        ("BBB", 3, None, 3, 18.5),
        ("CCC", 1, 120.0, None, None),
        ("CCC", 2, 0.0, None, None),
        ("DDD", None, None, None, None),
    ]
    lap_times_df = jobs.lap_time_series(spark, weekend, ["BBB"])
    assert collect_sorted_rows(lap_times_df, "lap_number", "lap_seconds") == [
        (1, 90.0),
        (2, 108.0),
        (3, None),
    ]
