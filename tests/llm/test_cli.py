"""Tests for the corpus job CLI."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import rows
from watchfloor.llm import cli, queries


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_job_writes_result_and_does_not_overwrite_existing_output(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    output = str(tmp_path / "result")
    cli.main(["line_dedup", data_dir, output])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(["line_dedup", data_dir, output])
    expected = rows(queries.line_dedup(spark, data_dir), "doc_id")
    assert rows(spark.read.parquet(output), "doc_id") == expected
