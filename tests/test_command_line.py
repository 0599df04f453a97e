"""Test the command-line interface."""

import pytest

from caretrail.__main__ import build_parser, main
from tests.support import at, run_reference_sql, collect_sorted_rows


def parse_job_options(command: str) -> dict:
    options = vars(build_parser().parse_args(command.split()))
    common_options = ("job", "source", "output", "export", "published")
    return {
        name: value for name, value in options.items() if name not in common_options
    }


def test_cli_runs_job_and_writes_output(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr("caretrail.__main__.build_session", lambda: spark)
    main(["top_multi_journey", sample, "--k", "20", "--output", str(tmp_path / "top")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "top"))
    ) == collect_sorted_rows(run_reference_sql(sample, "top_multi_journey"))
