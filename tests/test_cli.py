"""Check that the CLI parses options and forwards them to jobs."""

from datetime import UTC, date, datetime

import pytest

from tests.support import assert_matches_sql
from viewledger import cli
from viewledger.crosscheck import load_statement
from viewledger.jobs import JOBS
from viewledger.plans.daily import Stage


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "-dir" in capsys.readouterr().out


def test_options_are_typed_and_run_day_defaults_to_today():
    start_date = datetime.now(UTC).date()
    parser = cli.build_parser()
    assert parser.parse_args(["daily_run", "--data-dir", "d"]).run_day >= start_date
    options = parser.parse_args(
        [
            "daily_run_restart",
            "--data-dir",
            "d",
            "--run-day",
            "2025-03-02",
            "--stop-after",
            "staging",
        ]
    )
    assert (options.run_day, options.stop_after) == (date(2025, 3, 2), Stage.STAGING)


def test_prints_result_to_stdout(tiny_dir, capsys):
    cli.main(["top_videos_per_channel", "--data-dir", tiny_dir, "--size", "1"])
    assert "likes_per_view" in capsys.readouterr().out


def test_writes_result_to_parquet(spark, tiny_dir, tmp_path):
    job = "stream_view_milestones"
    output_dir = str(tmp_path / "result")
    cli.main(
        [job, "--data-dir", tiny_dir, "--files-per-batch", "1", "--output", output_dir]
    )
    assert_matches_sql(spark.read.parquet(output_dir), load_statement(job), tiny_dir)
