"""Test validation, writes, upserts and crash recovery for tables defined by a TableSpec."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from martkit.operators.merging import add_totals, with_keys
from martkit.operators.validation import (
    LoadValidationError,
    find_violations,
    count_violations,
)
from martkit.sources.catalog import publish_view, register_table
from martkit.sources.csv_files import read_csv, write_csv
from martkit.sources.folders import Location, create_scratch_folder, get_shared_folder
from martkit.sources.ledger import Ledger
from martkit.sources.loads import load_validated
from martkit.sources.readers import read_table, table_from_rows
from martkit.sources.spec import (
    LOAD_TIME,
    Check,
    Field,
    ForeignKey,
    TableSpec,
    by_hash,
    by_month,
    max_length,
    not_null,
    one_of,
    staging_table_spec,
)
from martkit.sources.tables import (
    Table,
    write_reports,
    export_csv,
    overwrite_tables_atomically,
)
from tests.odd_tables import EDGE_CASE_NAMES
from tests.support import (
    create_df,
    collect_sorted_rows,
    collect_rows,
    settings,
    stopped_at,
    list_data_files,
)

STOCK = TableSpec(
    name="stock",
    comment="The shop's stock counts",
    fields=(
        Field("day", "date", "When it was counted"),
        Field("item", "string"),
        Field("units", "int", default=0),
        Field("value", "decimal(5,2)"),
        Field("noted_at", "timestamp_ntz", default=LOAD_TIME),
    ),
    key=("day", "item"),
    required=not_null("missing_value", "day", "item"),
    rules=(
        Check("units_positive", "units > 0"),
        max_length("item_length", item=1),
        one_of("item_allowed", "item", "abcdef"),
        ForeignKey("item_exists", "item", "items"),
    ),
    partitioning=by_month("day"),
)
MARCH, APRIL = "2024-03-01", "2024-04-01"


@pytest.fixture
def stock(spark, tmp_path):
    table = Table(spark, str(tmp_path), STOCK)
    rows = [(MARCH, "a", 1), (MARCH, "b", 2), (MARCH, "c", 3), (APRIL, "a", 4)]
    table.replace(create_df(spark, STOCK, rows))
    return table


def collect_stock_counts(table):
    return collect_sorted_rows(table.read(), "day", "item", "units")


def test_upsert_inserts_updates_including_nulls_and_is_idempotent(spark, stock):
    april_files = sorted(Path(stock.path).glob("*=202404/*"))
    for _ in range(2):
        stock.upsert(
            create_df(
                spark, STOCK, [(MARCH, "b", 9), (MARCH, "c", None), (None, None, 7)]
            )
        )
        assert collect_stock_counts(stock) == [
            (None, None, 7),
            (MARCH, "a", 1),
            (MARCH, "b", 9),
            (MARCH, "c", None),
            (APRIL, "a", 4),
        ]
    assert april_files and sorted(Path(stock.path).glob("*=202404/*")) == april_files


def test_partial_upsert_preserves_or_defaults_omitted_columns(spark, stock):
    updates_df = create_df(spark, STOCK, [(APRIL, "a", None, 5), (APRIL, "d", None, 6)])
    stock.upsert(updates_df.select("value", "item", "day"))
    upserted_df = stock.read().dropna(subset=["value"])
    assert collect_sorted_rows(upserted_df, "item", "units", "value") == [
        ("a", 4, "5.00"),
        ("d", 0, "6.00"),
    ]


def test_upsert_rejects_duplicate_keys(spark, stock):
    rows_before = collect_stock_counts(stock)
    with pytest.raises(ValueError, match="more than once"):
        stock.upsert(create_df(spark, STOCK, [(MARCH, "a", 5), (MARCH, "a", 6)]))
    assert collect_stock_counts(stock) == rows_before


def test_deletions_can_empty_a_partition(spark, stock):
    march_df = create_df(spark, STOCK, [(MARCH, item) for item in "abc"])
    stock.upsert(create_df(spark, STOCK, [(APRIL, "b", 5)]), deletions=march_df)
    assert collect_stock_counts(stock) == [(APRIL, "a", 4), (APRIL, "b", 5)]


def test_upsert_rewrites_only_files_with_matching_keys(spark, stock):
    untouched_files = list_data_files(stock.folder)
    stock.append(
        create_df(spark, STOCK, [("2024-03-02", "a", 5), ("2024-03-02", "b", 6)])
    )
    (rewritten_file,) = list_data_files(stock.folder) - untouched_files
    with patch.object(
        Table, "_draft", autospec=True, side_effect=Table._draft
    ) as write_spy:
        stock.upsert(create_df(spark, STOCK, [("2024-03-02", "a", 7)]))
    assert write_spy.call_count == 1
    assert (
        untouched_files < list_data_files(stock.folder) and not rewritten_file.exists()
    )
    assert collect_stock_counts(stock)[3:5] == [
        ("2024-03-02", "a", 7),
        ("2024-03-02", "b", 6),
    ]
    assert (
        len(
            list(Path(stock.folder).glob(f"_martkit/replaced/**/{rewritten_file.name}"))
        )
        == 1
    )


@pytest.mark.parametrize(
    ("changed", "joined"), [(["000"], 100), (["000", "199"], 100), (["099"], 200)]
)
def test_upsert_skips_key_join_for_files_matched_on_leading_rows(
    spark, tmp_path, changed, joined
):
    table = Table(spark, str(tmp_path), STOCK)
    items = [f"{n:03}" for n in range(200)]
    for batch in (items[:100], items[100:]):
        table.append(create_df(spark, STOCK, [(MARCH, item, 1) for item in batch]))
    files_before = list_data_files(tmp_path)
    join_input_counts = []

    def spy_on_join(df, other, key):
        join_input_counts.append(df.count())
        return with_keys(df, other, key)

    with patch("martkit.sources.tables.with_keys", spy_on_join):
        table.upsert(create_df(spark, STOCK, [(MARCH, item, 2) for item in changed]))
    assert join_input_counts == [joined]
    assert len(files_before - list_data_files(tmp_path)) == len(changed)
    assert collect_stock_counts(table) == [
        (MARCH, item, 2 if item in changed else 1) for item in items
    ]


@pytest.mark.parametrize(("rename", "units"), [(1, 2), (2, 9), (3, 9), (4, 9)])
def test_upsert_interrupted_at_any_rename_is_atomic_after_reopening(
    spark, stock, rename, units
):
    with stopped_at(Location, "move_to", rename):
        stock.upsert(create_df(spark, STOCK, [(MARCH, "b", 9)]))
    reopened_table = Table(spark, stock.folder, STOCK)
    assert collect_stock_counts(reopened_table) == [
        (MARCH, "a", 1),
        (MARCH, "b", units),
        (MARCH, "c", 3),
        (APRIL, "a", 4),
    ]


def test_failed_write_leaves_tables_reports_and_exports_unchanged(spark, tmp_path):
    output_dir, (first_spec, second_spec) = str(tmp_path), (
        staging_table_spec(name, "", "value") for name in ("one", "two")
    )
    old_df, new_df = (
        spark.sql(f"SELECT '{value}' AS value") for value in ("old", "new")
    )
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, 'new', raise_error('bad row')) AS value"
    )
    for write in (
        lambda first_df, second_df: overwrite_tables_atomically(
            spark, output_dir, {first_spec: first_df, second_spec: second_df}
        ),
        lambda first_df, second_df: write_reports(
            spark, output_dir, {"one": first_df, "two": second_df}
        ),
        lambda _, second_df: export_csv(
            spark, f"{output_dir}/csv", first_spec, second_df
        ),
    ):
        write(old_df, old_df)
        with pytest.raises(PySparkException, match="bad row"):
            write(new_df, failing_df)
    targets = [
        *product((output_dir, f"{output_dir}/reports"), (first_spec, second_spec)),
        (f"{output_dir}/csv", first_spec),
    ]
    assert [collect_rows(read_table(spark, *target)) for target in targets] == [
        [("old",)]
    ] * 5


def test_small_files_are_compacted_without_losing_rows(spark, stock, monkeypatch):
    monkeypatch.setattr("martkit.sources.tables.MOST_SMALL_FILES", 2)
    for item in "de":
        stock.append(create_df(spark, STOCK, [(MARCH, item, 1)]))
    rows_before = collect_stock_counts(stock)
    stock.compact()
    assert (collect_stock_counts(stock), len(list_data_files(stock.folder))) == (
        rows_before,
        2,
    )


def test_table_keeps_original_bucket_count(spark, tmp_path):
    spec = replace(STOCK, partitioning=by_hash("item"))
    with settings(spark, {"spark.martkit.buckets": "3"}):
        Table(spark, str(tmp_path), spec).replace(
            create_df(spark, spec, [(MARCH, "a", 1)])
        )
    Table(spark, str(tmp_path), spec).upsert(create_df(spark, spec, [(MARCH, "a", 2)]))
    assert [file.parent.name[:12] for file in list_data_files(tmp_path)] == [
        "bucket_of_3="
    ]


def test_append_resolves_by_name_rounds_decimals_and_defaults_only_omitted_columns(
    spark, stock
):
    stock.clear()
    df = spark.sql("SELECT 1.005 AS value, 'a' AS ITEM, NULL AS day")
    stock.append(df, load_time=datetime(2025, 2, 1))
    stock.append(spark.sql("SELECT 'b' AS item, NULL AS units, NULL AS noted_at"))
    assert collect_sorted_rows(stock.read()) == [
        (None, "a", 0, "1.01", "2025-02-01 00:00:00"),
        (None, "b", None, None, None),
    ]


def test_externally_written_data_is_never_overwritten(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "stock.parquet"))
    with pytest.raises(ValueError, match="did not write"):
        Table(spark, str(tmp_path), STOCK)
    assert spark.read.parquet(str(tmp_path / "stock.parquet")).count() == 3


def test_literal_rows_get_defaults(spark):
    seed_rows = [("a", Decimal(2))]
    df = table_from_rows(
        spark, STOCK, seed_rows, ["item", "value"], datetime(2025, 1, 1)
    )
    assert collect_rows(df) == [(None, "a", 0, "2.00", "2025-01-01 00:00:00")]


def test_add_totals_skips_already_applied_batches(spark):
    schema = "key string, total bigint, last_batch int"
    existing_df = spark.createDataFrame(
        [("seen", 5, 2), ("due", 5, 1), (None, None, 1), ("old", 1, 1)], schema
    )
    increments_df = spark.createDataFrame(
        [("seen", 3, 2), ("due", 3, 2), (None, 3, 2), ("new", None, 2)], schema
    )
    assert collect_sorted_rows(add_totals(existing_df, increments_df, ["key"])) == [
        (None, 3, 2),
        ("due", 8, 2),
        ("new", None, 2),
        ("old", 1, 1),
        ("seen", 5, 2),
    ]


@pytest.fixture
def delivery(spark):
    day = date(2024, 3, 1)
    rows = [
        (day, "A", None, 1.0),
        (day, None, 1, 2.0),
        (day, "zz", 0, 3.0),
        (day, "f", 1, 4.0),
        (day, "c", 1, 5.0),
        (day, "c", 2, 6.0),
        (day, "b", 1, 1000.0),
    ]
    return spark.createDataFrame(rows, "day date, item string, units int, value double")


@pytest.fixture
def parents(spark):
    return {"items": spark.createDataFrame([("A",), ("b",), ("c",)], "item string")}


def test_every_row_is_loaded_or_quarantined_with_a_reason(
    spark, tmp_path, delivery, parents
):
    assert collect_sorted_rows(
        load_validated(delivery, STOCK, str(tmp_path), parents), "item"
    ) == [("A",)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/stock_quarantine.parquet")
    assert collect_sorted_rows(quarantine_df, "value", "reason") == [
        (2.0, "missing_value"),
        (3.0, "units_positive"),
        (4.0, "item_exists"),
        (5.0, "repeated_key"),
        (6.0, "repeated_key"),
        (1000.0, "out_of_range"),
    ]


def test_failed_strict_load_leaves_table_unchanged(stock, delivery, parents):
    rows_before = collect_stock_counts(stock)
    with pytest.raises(LoadValidationError) as exc_info:
        load_validated(delivery, STOCK, stock.folder, parents, strict=True)
    assert exc_info.value.violations["repeated_key"] == 2
    assert collect_stock_counts(stock) == rows_before


def test_row_is_counted_for_every_rule_it_violates(delivery, parents):
    assert collect_sorted_rows(count_violations(delivery, STOCK.rules, parents)) == [
        (7, "item_allowed", 1),
        (7, "item_exists", 2),
        (7, "item_length", 1),
        (7, "units_positive", 1),
    ]
    violations_df = find_violations(delivery, STOCK.rules, parents)
    assert collect_sorted_rows(violations_df, "item") == [("f",), *[("zz",)] * 4]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    spec = staging_table_spec("names", "", "first", "last")
    names = [*EDGE_CASE_NAMES, None, "\r", "\n", "nul\0", "\ufeffmark"]
    df = create_df(spark, spec, [(first, last) for first in names for last in names])
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "out"), spec, line_breaks=True)
    ) == collect_sorted_rows(df)


def test_read_table_supports_csv_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), STOCK)
    csv_text = 'Item,DAY,Value,Units,Noted At\r\n"é, ""x""",2024-03-01,5.5,,\r\n'
    (tmp_path / "stock.csv").write_text(csv_text, encoding="utf-8")
    assert collect_rows(read_table(spark, str(tmp_path), STOCK)) == [
        (MARCH, 'é, "x"', None, "5.50", None)
    ]


def test_csv_headers_are_mapped_to_schema_or_rejected(spark, tmp_path):
    spec = TableSpec(
        "t",
        "",
        (Field("first", "string", heading="Given name"), Field("last", "string")),
    )
    (tmp_path / "a.csv").write_text("last,Given Name\nB,A\n")
    assert collect_rows(read_csv(spark, str(tmp_path), spec)) == [("A", "B")]
    with pytest.raises(ValueError, match="does not name the columns"):
        read_csv(spark, str(tmp_path), staging_table_spec("t", "", "first", "last"))
    (tmp_path / "b.csv").write_text("Given Name,last\nA,B\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), spec).collect()


def test_registered_table_exposes_rows_and_comments(spark, stock):
    for _ in range(2):
        register_table(spark, "counts", stock.folder, STOCK)
    assert collect_rows(spark.sql("SELECT sum(units) FROM counts.stock")) == [(10,)]
    assert (
        spark.catalog.getTable("counts.stock").description == "The shop's stock counts"
    )
    assert (
        spark.catalog.listColumns("counts.stock")[0].description
        == "When it was counted"
    )


def test_catalog_tables_and_views_reflect_writes_in_all_sessions(spark, stock):
    register_table(spark, "counts", stock.folder, STOCK)
    publish_view(stock.read(), "all_stock", stock.folder)
    other_session = spark.newSession()
    query_targets = [
        (spark, "all_stock"),
        *product((spark, other_session), ("counts.stock", "global_temp.all_stock")),
    ]

    def query_totals():
        return {
            session.sql(f"SELECT sum(units) FROM {name}").first()[0]
            for session, name in query_targets
        }

    assert query_totals() == {10}
    stock.upsert(create_df(spark, STOCK, [(MARCH, "a", 11), ("2024-05-01", "a", 100)]))
    assert query_totals() == {120}
    stock.replace(create_df(spark, STOCK, [("2024-06-01", "a", 7)]))
    assert query_totals() == {7}


def test_register_table_does_not_replace_managed_table(spark, stock):
    spark.range(3).write.saveAsTable("default.stock")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "default", stock.folder, STOCK)
    assert spark.table("default.stock").count() == 3


def test_publish_view_replaces_existing_view_in_all_sessions(spark):
    publish_view(spark.range(1), "numbers")
    publish_view(spark.range(3), "numbers")
    assert spark.table("numbers").count() == 3
    assert spark.newSession().sql("SELECT * FROM global_temp.numbers").count() == 3


def test_ledger_persists_across_instances(spark, tmp_path):
    assert len(Ledger(spark, str(tmp_path / "steps"))) == 0
    for step in (1, date(2024, 3, 1), 1):
        Ledger(spark, str(tmp_path / "steps")).record(step)
    ledger = Ledger(spark, str(tmp_path / "steps"))
    assert (len(ledger), date(2024, 3, 1) in ledger, 2 in ledger) == (2, True, False)


def test_scratch_folders_are_created_under_shared_folder(spark):
    assert create_scratch_folder(spark, "test").startswith(get_shared_folder(spark))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
