"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.plans.commerce.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from martkit.session import build_session
from martkit.sources.readers import table_path
from martkit.sources.spec import TableSpec

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def start_session(warehouse_dir: Path) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(warehouse_dir),
    }
    spark = build_session("martkit-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject ``InterruptedError`` in place of a method's nth call and assert that it propagates."""
    call_counter = count(1)
    original_method = getattr(owner, method)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise InterruptedError
        return original_method(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call), pytest.raises(InterruptedError):
        yield


def get_executed_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(folder: Path | str, table_name: str = "*") -> set[Path]:
    """Return the data files of one table in ``folder``, or of all tables by default."""
    return set(Path(folder).glob(f"{table_name}.parquet/**/part-*"))


def _coerce_value(value: object, data_type: str) -> object:
    """Coerce a value to its column type so tests can use strings for decimals, dates and timestamps."""
    if value is None:
        return None
    if data_type.startswith("decimal"):
        return Decimal(str(value))
    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
    return parsers[data_type](str(value)) if data_type in parsers else value


def create_arrow_table(spec: TableSpec, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order. Missing trailing columns are null."""
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(spec.fields, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(spec.schema))
    )


def create_df(spark: SparkSession, spec: TableSpec, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.schema)


def add_parquet_file(
    folder: Path | str, spec: TableSpec, rows: Iterable[tuple] | pa.Table
) -> str:
    """Add one Parquet file to a table in ``folder`` and return the data directory."""
    table_dir = Path(table_path(str(folder), spec))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else create_arrow_table(spec, rows)
    pq.write_table(arrow_table, table_dir / f"{uuid4().hex}.parquet")
    return str(folder)


def write_single_product_sales(
    folder: Path, units_by_day: dict[date, int], price="10.00", stock=100
) -> str:
    """Write commerce tables with a single product and one completed order per given day."""
    add_parquet_file(folder, PRODUCTS, [(1, "Kettle", "Kitchen", price, "4.00", stock)])
    sales = list(enumerate(units_by_day.items()))
    add_parquet_file(
        folder, ORDERS, [(n, 1, day, "completed") for n, (day, _) in sales]
    )
    order_items = [
        (n, n, 1, units, price, False, None, day) for n, (day, units) in sales
    ]
    return add_parquet_file(folder, ORDER_ITEMS, order_items)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not reorder rows."""
    exact_values = tuple(
        (value is not None, value) for value in row if not isinstance(value, float)
    )
    return repr(exact_values), tuple(value for value in row if isinstance(value, float))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, with decimals, dates and timestamps as strings."""
    return [
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in (df.select(*columns) if columns else df).collect()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Like ``collect_rows``, but sort by the columns from left to right with nulls first."""
    selected_columns = columns or df.columns
    return collect_rows(df.select(*selected_columns).orderBy(*selected_columns))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL over a data directory; return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        result = connection.sql(sql)
        type_names = (str(data_type).lower() for data_type in result.types)
        spark_types = (DUCKDB_TYPES.get(name, name) for name in type_names)
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)
