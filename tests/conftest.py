import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from sendscope.jobs import Job, get_all_jobs
from sendscope.operators.pairs import LARGE_GROUP_THRESHOLD_SETTING
from sendscope.operators.running import HEAVY_ROWS_SETTING
from sendscope.session import build_session
from sendscope.sources.dataset import Dataset
from tests.awkward_data import generate_edge_case_tables
from tests.building import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def everything_is_heavy(configure) -> None:
    """Lower the size thresholds so that small groups use the skew-handling code paths."""
    configure({HEAVY_ROWS_SETTING: 12, LARGE_GROUP_THRESHOLD_SETTING: 3})


@pytest.fixture(scope="session")
def sample(spark) -> Callable[[str], Dataset]:
    """Return a function that loads the sample dataset for a given scale factor."""
    return lambda scale: Dataset(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)
    )


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    """Create a small dataset with nulls, duplicates, ties and timestamps on window boundaries."""
    return write_dataset(
        spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    """Create a dataset in which every table is empty."""
    tables = {spec: [] for spec in generate_edge_case_tables()}
    return write_dataset(spark, tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="class")
def results(request, data) -> Iterator[dict[str, Future]]:
    """Run the test class's jobs on ``data``, yielding (DataFrame, Arrow table) futures by ``name``.

    Query planning dominates the runtime of small jobs, so several run concurrently.
    """

    def run_job(job: Job) -> tuple[DataFrame, pa.Table]:
        result_df = job(data.spark, data.folder)
        return result_df, result_df.toArrow()

    jobs = get_all_jobs()
    tests = [item for item in request.session.items if item.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, jobs[name]) for name in job_names}
    pool.shutdown(cancel_futures=True)
