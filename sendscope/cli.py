"""Command-line interface for listing jobs, running a job and building the demo dataset."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sendscope.functions.draws import DEFAULT_SEED
from sendscope.jobs import get_all_jobs
from sendscope.operators.vocabulary import Vocabulary
from sendscope.plans.synthetic.demo import DemoSize, audit_dataset, build_demo_dataset
from sendscope.schemas import EVENT_LOG, EVENTS, MARKETING_TABLES, VOCABULARY
from sendscope.session import build_session
from sendscope.sources.catalog import Namespace
from sendscope.sources.dataset import Dataset
from sendscope.sources.hosted_model import URL_SETTING, create_backend_from_config
from sendscope.sources.starter_vocabulary import build_starter_vocabulary


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sendscope", description="Email-campaign analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    demo_parser = subparsers.add_parser(
        "demo", help="invent and publish six tables and the metrics view"
    )
    demo_parser.add_argument("namespace", help="catalog namespace to publish in")
    demo_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    demo_parser.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    demo_parser.add_argument(
        "--data-dir", help="folder with vocabulary.parquet, for your own phrases"
    )
    demo_parser.add_argument(
        "--copy-to", help="also write the tables to this dataset folder"
    )
    for field in fields(DemoSize):
        demo_parser.add_argument(
            f"--{field.name}", type=int, default=field.default, metavar="COUNT"
        )

    run_parser = subparsers.add_parser(
        "run", help="run a job on a dataset folder; see 'run --help'"
    )
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "data_dir", help="folder that holds the tables as <name>.parquet"
        )
        job_parser.add_argument(
            "--output", help="new folder for the result; default: print its start"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = {date: date.fromisoformat, int: int}.get(param.annotation, str)
            flag = "--" + param.name.replace("_", "-")
            job_parser.add_argument(flag, type=arg_type, default=param.default)
    return parser


def _build_demo(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.data_dir:
        vocab_df = Dataset(spark, options.data_dir).vocabulary
    else:
        vocab_df = build_starter_vocabulary(spark)
    size = DemoSize(
        **{field.name: getattr(options, field.name) for field in fields(DemoSize)}
    )
    backend = (
        create_backend_from_config(spark) if spark.conf.get(URL_SETTING, None) else None
    )
    namespace = Namespace(spark, options.namespace)
    build_demo_dataset(
        namespace, Vocabulary(vocab_df), size, options.seed, options.as_of, backend
    )
    if options.copy_to:
        target = Dataset(spark, options.copy_to)
        target.write(vocab_df, VOCABULARY)
        for spec in MARKETING_TABLES:
            target.write(
                namespace.read_table(spec.name), EVENT_LOG if spec is EVENTS else spec
            )
    return audit_dataset(namespace)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = get_all_jobs()[options.job]
    param_names = list(inspect.signature(job).parameters)[1:]
    return job(spark, **{name: getattr(options, name) for name in param_names})


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = (_build_demo if options.command == "demo" else _run_job)(spark, options)
    if getattr(options, "output", None):
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
