"""A durable log of completed steps, used to resume an interrupted job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from martkit.sources.folders import Location


class Ledger:
    """A folder with one marker file per completed step, so each entry is recorded atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)

    def record(self, step: object, metadata: str = "") -> None:
        """Mark a step as completed, using ``str(step)`` as the marker file name."""
        if not metadata:
            (self._folder / str(step)).write_text("")
            return
        temp_file = Location(
            self._folder.spark, f"{self._folder.path}.{uuid.uuid4().hex}"
        )
        temp_file.write_text(metadata)
        temp_file.move_to(self._folder / str(step))

    def __getitem__(self, step: object) -> str:
        return (self._folder / str(step)).read_text()

    def __contains__(self, step: object) -> bool:
        return (self._folder / str(step)).exists()

    def __len__(self) -> int:
        return self._folder.count_entries()
