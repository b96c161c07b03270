"""Command-line interface for running a corpus job on a dataset directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sendscope import llm
from sendscope.jobs import discover_jobs
from sendscope.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs(llm)
    parser = argparse.ArgumentParser(
        prog="sendscope.llm", description="Training-data preparation."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "data_dir", help="folder that holds the tables as <name>.parquet"
        )
        job_parser.add_argument(
            "--output", help="new folder for the result; default: print its start"
        )
    options = parser.parse_args(argv)
    result_df = jobs[options.job](
        SparkSession.getActiveSession() or build_session(), options.data_dir
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
