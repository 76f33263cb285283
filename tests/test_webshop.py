"""End-to-end tests from CSV exports to sales reports, using synthetic valid and malformed lines."""

from martkit.plans.webshop import expected_sql, jobs
from martkit.plans.webshop.schema import EXPORT_LINES, HEADER_COLUMNS, IMPORTED_LINES
from martkit.sources.readers import read_table
from martkit.sources.tables import Table
from martkit.streaming.intake import stream_quarantine_spec
from martkit.streaming.webshop import stream_regional_sales
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    collect_sorted_rows,
    collect_rows,
    settings,
    stopped_at,
)

HEADER = "Transaction ID,Date,Category,Name,Units,Price,Total,Region,Method"


def test_files_are_imported_loaded_and_audited(spark, tmp_path):
    sale = '1,2024-01-31,Toys,"Kite, 12""",2,5,10,North,Card'
    refund = "1,2024-03-01,Décor,Vase,-1,2.5,-5, NORTH ,"
    files = {
        "a.csv": [HEADER, sale, "", "2,2024-02-30,,,,,,,"],
        "b.csv": [HEADER, refund, '3,"open', "4,short"],
    }
    (tmp_path / "exports").mkdir()
    for name, lines in files.items():
        (tmp_path / "exports" / name).write_text("\r\n".join(lines), encoding="utf-8")
    data_dir = str(tmp_path / "data")
    jobs.online_sales_import(spark, str(tmp_path / "exports"), data_dir)
    assert collect_sorted_rows(
        jobs.online_sales_csv_load(spark, data_dir, data_dir).drop("line_id")
    ) == [
        (1, "2024-01-31", "Toys", 'Kite, 12"', 2, "5.00", "10.00", "North", "Card"),
        (1, "2024-03-01", "Décor", "Vase", -1, "2.50", "-5.00", " NORTH ", None),
    ]
    assert collect_sorted_rows(
        read_table(spark, data_dir, EXPORT_LINES.quarantine).drop("line_id")
    ) == [
        ("a.csv", "2,2024-02-30,,,,,,,", "bad_sale_date"),
        ("b.csv", '3,"open', "broken_quoting"),
        ("b.csv", "4,short", "wrong_field_count"),
    ]
    audit_df = jobs.online_sales_audit(spark, data_dir)
    assert collect_sorted_rows(audit_df) == [
        ("a.csv", 2, 1, 1, 0, 0),
        ("b.csv", 1, 2, 1, 1, 1),
    ]
    assert collect_sorted_rows(
        jobs.sales_trend(spark, data_dir, sales_dir=data_dir)
    ) == [
        ("north", "2024-01", 1, "10.00", None),
        ("north", "2024-03", 1, "-5.00", -1.5),
    ]


def test_line_ids_preserve_file_order_across_partitions(spark, tmp_path):
    lines = [str(number) for number in range(3000)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        imported_df = jobs.online_sales_import(spark, str(tmp_path))
    assert [
        text for (text,) in collect_rows(imported_df.orderBy("line_id"), "line_text")
    ] == lines
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        jobs.online_sales_file_import(spark, str(tmp_path), str(tmp_path / "out"))
    rejected_df = read_table(spark, str(tmp_path / "out"), IMPORTED_LINES.quarantine)
    assert collect_sorted_rows(rejected_df, "line_number", "line_text") == list(
        enumerate(lines, 1)
    )


def test_sales_kpis_from_loaded_table_match_expected_sql(spark, odd_data, tmp_path):
    jobs.online_sales_csv_load(spark, odd_data, str(tmp_path))
    kpis_df = jobs.sales_kpis(spark, "no lines needed", sales_dir=str(tmp_path))
    assert_matches_sql(kpis_df, odd_data, expected_sql.SALES_KPIS)


SALE = "7,2024-01-31,Toys,Kite,2,5,10,North,Card".split(",")
JANUARY = "jan/export.csv"
FEBRUARY = "feb [1] 100%+é/export.csv"
EXPORTS = {
    JANUARY: [",".join(SALE), '8,"open', ",".join(SALE)],
    FEBRUARY: [
        ",".join(f'"{name}"' for name in HEADER_COLUMNS[::-1]),
        "",
        ",".join(SALE[::-1]),
    ],
}


def write_export(export_dir, relative_path):
    (export_dir / relative_path).parent.mkdir(parents=True)
    (export_dir / relative_path).write_text(
        "\n".join(EXPORTS[relative_path]), encoding="utf-8"
    )
    return str(export_dir)


def test_each_file_is_imported_once_using_its_header_and_relative_path(spark, tmp_path):
    def import_sales():
        return collect_sorted_rows(
            jobs.online_sales_file_import(spark, export_dir, output_dir)
        )

    export_dir = write_export(tmp_path / "the tree", JANUARY)
    output_dir = str(tmp_path / "out")
    sale = (7, "2024-01-31", "Toys", "Kite", 2, "5.00", "10.00", "North", "Card")
    assert import_sales() == [(JANUARY, 1, *sale), (JANUARY, 3, *sale)]
    write_export(tmp_path / "the tree", FEBRUARY)
    with stopped_at(Table, "append", call=3):
        import_sales()
    assert collect_rows(jobs.sales_by_region(spark, export_dir, output_dir)) == [
        ("north", 2, 4, "20.00", 1.0)
    ]
    assert (
        import_sales()
        == import_sales()
        == [(FEBRUARY, 3, *sale), (JANUARY, 1, *sale), (JANUARY, 3, *sale)]
    )
    rejected_df = read_table(spark, output_dir, IMPORTED_LINES.quarantine)
    assert collect_rows(rejected_df) == [(JANUARY, 2, '8,"open', "broken_quoting")]
    lines_df = jobs.online_sales_import(spark, export_dir)
    assert collect_sorted_rows(lines_df.groupBy("file_name").count()) == [
        (FEBRUARY, 3),
        (JANUARY, 3),
    ]


def test_export_files_can_be_streamed(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for relative_path, expected_totals in (
        (JANUARY, (2, 4, "20.00")),
        (FEBRUARY, (3, 6, "30.00")),
    ):
        write_export(tmp_path / "online_sales_csv.csv", relative_path)
        assert collect_rows(
            stream_regional_sales(spark, str(tmp_path), output_dir)
        ) == [("north", "2024-01-31", *expected_totals)]
    assert (
        read_table(spark, output_dir, stream_quarantine_spec(IMPORTED_LINES)).count()
        == 1
    )


def test_normalizes_regions_and_breaks_ties_by_ascending_product_name(spark, tmp_path):
    sales = [
        "b,1,,30, North",
        "B,1,,40,NORTH",
        "B,,,-10,north",
        ",1,,15,north",
        "a,,,25, ",
        "a,2,,,West",
    ]
    lines = [
        (n, "f", f"{n},,,{sale},") for n, sale in enumerate([*sales, "a,x,,,West"])
    ]
    data_dir = add_parquet_file(tmp_path, EXPORT_LINES, lines)
    assert collect_sorted_rows(jobs.sales_by_region(spark, data_dir)) == [
        (None, 1, None, "25.00", 0.25),
        ("north", 4, 3, "75.00", 0.75),
        ("west", 1, 2, None, None),
    ]
    assert collect_sorted_rows(jobs.top_products_by_region(spark, data_dir)) == [
        (None, 1, "a", 1, "25.00"),
        ("north", 1, "B", 2, "30.00"),
        ("north", 2, "b", 1, "30.00"),
    ]
    assert collect_rows(jobs.online_sales_rejects(spark, data_dir)) == [
        (*lines[-1], "bad_units_sold")
    ]
