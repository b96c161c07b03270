"""Tests for the command-line interface."""

import pytest

from sendscope.cli import main
from sendscope.jobs import get_all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())


def test_run_accepts_job_options_and_writes_output(spark, awkward, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "best_send_hour",
            awkward.folder,
            "--cutoff",
            "2000-01-01",
            "--output",
            output,
        ]
    )
    rows = spark.read.parquet(output).collect()
    assert len(rows) == awkward.contacts.count()
    assert {row.opens_seen for row in rows} == {0}
