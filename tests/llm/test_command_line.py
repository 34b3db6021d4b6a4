"""Tests for the command-line interface of the corpus jobs."""

import runpy

from aislewise.sources.outputs import Outputs


def test_corpus_job_accepts_options_and_writes_result(
    spark, sample_dir, tmp_path, monkeypatch
):
    options = [
        "--data-dir",
        sample_dir,
        "--limit",
        "1000000",
        "--result-dir",
        str(tmp_path),
    ]
    monkeypatch.setattr("aislewise.cli.build_session", lambda: spark)
    monkeypatch.setattr("sys.argv", ["llm", "document_token_counts", *options])
    runpy.run_module("aislewise.llm", run_name="__main__")
    assert (
        Outputs(spark, str(tmp_path))
        .read_table("document_token_counts")
        .filter("not over_limit")
        .count()
        == 200
    )
