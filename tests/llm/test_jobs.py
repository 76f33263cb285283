"""Test the CLI and physical plans of the corpus jobs."""

import re

import pytest

from martkit.cli import discover_jobs, build_parser, run_job
from martkit.llm import jobs
from tests.support import get_executed_plan


def test_help_lists_every_job():
    help_text = build_parser([jobs]).format_help()
    assert all(name in help_text for name in discover_jobs([jobs]))


def test_cli_runs_job_and_saves_output(spark, tiny_data, tmp_path):
    argv = [
        "chat_examples",
        tiny_data,
        "--learn-to-stop",
        "--save",
        str(tmp_path / "examples"),
    ]
    run_job(spark, build_parser([jobs]).parse_args(argv))
    conversations_df = jobs.read_corpus_table(spark, tiny_data, "conversations").select(
        "conv_id"
    )
    assert spark.read.parquet(argv[-1]).count() == conversations_df.distinct().count()


@pytest.mark.parametrize(
    "job", discover_jobs([jobs]).values(), ids=lambda job: job.__name__
)
def test_plan_has_no_cross_join_row_wise_udf_or_single_partition(spark, tiny_data, job):
    plan = get_executed_plan(job(spark, tiny_data))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )
