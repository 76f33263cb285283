"""Test the command-line interface."""

import re
from datetime import date
from pathlib import Path

import pytest

from martkit.cli import discover_jobs, build_parser, run_job


def test_job_parameters_become_typed_options():
    args = build_parser().parse_args(
        "price_trend in --tickers A B --start 2023-01-02".split()
    )
    assert (args.data_dir, args.tickers) == ("in", ["A", "B"])
    assert (args.start, args.end) == (date(2023, 1, 2), date(2024, 12, 31))
    assert build_parser().parse_args(
        "price_trend in --lengths 5 200".split()
    ).lengths == [5, 200]
    assert build_parser().parse_args("claims_clean_load in --strict".split()).strict


def test_streaming_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["stream_price_trend", "in"])
    assert "--output-dir" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_job_result_is_printed_or_saved(spark, tiny_data, tmp_path, capsys):
    def run_cli(*options):
        argv = ["top_procedures", tiny_data, "--count", "3", *options]
        run_job(spark, build_parser().parse_args(argv))

    run_cli()
    assert "approved_total" in capsys.readouterr().out
    run_cli("--save", str(tmp_path / "top"))
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    run_cli("--save", str(tmp_path / "top.csv"))
    assert spark.read.csv(str(tmp_path / "top.csv"), header=True).count() == 3


def test_documentation_lists_every_job():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE) == list(discover_jobs())
