"""Entry points for the racing jobs. Each reads the archived results and laps from ``data_dir``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martkit.plans.racing import laps, ratings, results
from martkit.plans.racing.archive import Archive
from martkit.plans.racing.schema import RACE_SESSION_TYPE

log = logging.getLogger(__name__)


def race_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finishing position, points and lap times in seconds for every race and driver."""
    races = Archive(spark, data_dir).races()
    return results.join_results_and_laps(races.results, races.laps)


def race_session_driver_laps(
    spark: SparkSession,
    data_dir: str,
    season: int = 2024,
    round_number: int = 12,
    session_type: str = RACE_SESSION_TYPE,
    driver: str = "QIL",
) -> DataFrame:
    """Look up a driver's result and laps for the given session across all series.

    Logs a warning and returns an empty DataFrame if nothing matches.
    """
    session = Archive(spark, data_dir).session(season, round_number, session_type)
    driver_session = session.of_drivers([driver])
    if driver_session.is_empty():
        log.warning(
            "No data found for %s in %s/%s/%s",
            driver,
            season,
            round_number,
            session_type,
        )
    report = results.join_results_and_laps(driver_session.results, driver_session.laps)
    return report.drop("season", "round_number", "session_type", "driver")


def session_classification(
    spark: SparkSession, data_dir: str, drivers: Sequence[str] | None = None
) -> DataFrame:
    """Return position and points for all session types, optionally filtered by driver."""
    return results.get_classification(
        Archive(spark, data_dir).of_drivers(drivers).results
    )


def lap_time_series(
    spark: SparkSession, data_dir: str, drivers: Sequence[str] | None = None
) -> DataFrame:
    """Return lap times in seconds for charts: all session types, optionally filtered by driver."""
    return laps.get_lap_times(Archive(spark, data_dir).of_drivers(drivers).laps)


def lap_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each driver's pace and lap time consistency per session."""
    return laps.compute_consistency(Archive(spark, data_dir).laps)


def lap_pace_vs_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's pace with the rest of the field, lap by lap."""
    return laps.compute_relative_pace(Archive(spark, data_dir).laps)


def position_by_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each driver's position and gap to the leader after every lap of a race."""
    return laps.compute_track_positions(Archive(spark, data_dir).races().laps)


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results into points standings per series and season."""
    return results.compute_standings(Archive(spark, data_dir).results)


def driver_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every driver against the others in the series from all head-to-head race results."""
    return ratings.compute_strength_ratings(Archive(spark, data_dir).races().results)
