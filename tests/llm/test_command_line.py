"""Tests for running corpus jobs from the command line."""

from sendscope.llm.__main__ import main
from sendscope.llm.token_counts import run_token_counts
from tests.comparing import assert_rows


def test_cli_writes_job_output(spark, sample, tmp_path):
    data_dir = sample("sf0.001").folder
    output_path = str(tmp_path / "counts")
    main(["token_counts", data_dir, "--output", output_path])
    assert_rows(
        spark.read.parquet(output_path), run_token_counts(spark, data_dir).collect()
    )
