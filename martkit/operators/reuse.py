"""Helpers for reusing intermediate results and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from martkit.sources.folders import create_scratch_folder, staging_folder

Item = TypeVar("Item")
Result = TypeVar("Result")


def _stored_copy(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared storage for the lifetime of the application and read them back.

    The copy survives executor loss and gives Spark accurate size statistics for choosing between
    a broadcast join and a shuffle join.
    """
    return _stored_copy(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the context exits."""
    with staging_folder(rows.sparkSession) as folder:
        yield _stored_copy(rows, folder)


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into the filter once per reference. Wrapping
    the expressions in a generator prevents this, as Spark cannot inline generator output.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", inline(array(values)))


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action to a few independent items concurrently, in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run a few independent actions concurrently using ``parallel_map``."""
    return parallel_map(spark, lambda action: action(), actions)
