"""Read an archive of results and laps, optionally filtered by session and driver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martkit.functions.numbers import finite_or_null
from martkit.plans.racing.schema import ENTRANT_KEY, LAPS, RACE_SESSION_TYPE, RESULTS
from martkit.sources.readers import read_table
from martkit.sources.spec import TableSpec


def deduplicate_results(raw: DataFrame) -> DataFrame:
    """Return one row per session and driver, treating non-finite positions and points as null."""
    measures = (
        F.max(finite_or_null(name)).alias(name)
        for name in ("finish_position", "points")
    )
    return raw.groupBy(*ENTRANT_KEY).agg(*measures)


def deduplicate_laps(raw: DataFrame) -> DataFrame:
    """Return one row per session, driver and lap. Duplicates are combined before the shuffle."""
    return raw.groupBy(*ENTRANT_KEY, "lap_number").agg(
        F.max("lap_time_us").alias("lap_time_us")
    )


@dataclass(frozen=True)
class Archive:
    """Reader for the results and laps in a folder. Filters are pushed down to prune partitions."""

    spark: SparkSession
    folder: str
    conditions: tuple[Column, ...] = ()

    @property
    def results(self) -> DataFrame:
        """The deduplicated results."""
        return deduplicate_results(self._read(RESULTS))

    @property
    def laps(self) -> DataFrame:
        """The deduplicated laps."""
        return deduplicate_laps(self._read(LAPS))

    def races(self) -> Archive:
        """Filter to races, excluding sprints and qualifying."""
        return self._where(col("session_type") == RACE_SESSION_TYPE)

    def session(
        self, season: int, round_number: int, session_type: str = RACE_SESSION_TYPE
    ) -> Archive:
        """Filter to the given session across all series."""
        return self._where(
            (col("season") == season)
            & (col("round_number") == round_number)
            & (col("session_type") == session_type)
        )

    def of_drivers(self, drivers: Sequence[str] | None) -> Archive:
        """Filter to the given drivers, or keep all drivers if None."""
        return (
            self if drivers is None else self._where(col("driver").isin(list(drivers)))
        )

    def is_empty(self) -> bool:
        """Return True if no results or laps match the filters."""
        return self._read(RESULTS).isEmpty() and self._read(LAPS).isEmpty()

    def _where(self, condition: Column) -> Archive:
        return replace(self, conditions=(*self.conditions, condition))

    def _read(self, spec: TableSpec) -> DataFrame:
        df = read_table(self.spark, self.folder, spec)
        for condition in self.conditions:
            df = df.filter(condition)
        return df
