"""Tests for the command-line interface."""

from datetime import date

from aislewise.cli import get_all_jobs, build_parser, main
from aislewise.sources.outputs import Outputs


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_job_writes_result_table(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("aislewise.cli.build_session", lambda: spark)
    main(
        [
            "shopper_tenure_report",
            "--data-dir",
            data_dir,
            "--as-of",
            "2019-08-01",
            "--result-dir",
            str(tmp_path),
        ]
    )
    assert (
        Outputs(spark, str(tmp_path)).read_table("shopper_tenure_report").count() == 9
    )
