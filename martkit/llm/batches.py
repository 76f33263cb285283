"""Helpers for applying Python functions to columns and partitions through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Approximate slice size in bytes when converting rows between Arrow and Python objects.
SLICE_BYTES = 2 << 20


def to_utf8_bytes(text: Column) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("binary"), lit(b""))


def apply_bytes_udf(
    func: Callable[[bytes], Any], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to each text's bytes in an Arrow UDF with the SQL type ``return_type``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return arrow_udf(apply_to_batch, return_type)(to_utf8_bytes(text))


def apply_text_udf(
    func: Callable[[str], Any], return_type: str, text: Column
) -> Column:
    """Apply a string function via ``apply_bytes_udf``, replacing invalid UTF-8 with U+FFFD."""
    return apply_bytes_udf(
        lambda data: func(data.decode(errors="replace")), return_type, text
    )


def map_partition_rows(
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
    df: DataFrame,
) -> DataFrame:
    """Stream each partition's rows in order through ``func``, which yields ``output_schema`` rows.

    Integer and boolean arrays are passed as NumPy arrays and may be returned the same way.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema),
        output_schema,
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_slice):
            yield from zip(
                *map(_column_values, batch.slice(start, rows_per_slice).columns)
            )


def _column_values(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type) and column.type.value_type in (
        pa.int32(),
        pa.bool_(),
    ):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*buffer), schema)
        ]
        return pa.record_batch(columns, schema=schema)

    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += sum(
            len(value) + 32 if hasattr(value, "__len__") else 32 for value in row
        )
        if estimated_bytes >= SLICE_BYTES:
            yield build_batch(buffer)
            buffer, estimated_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
