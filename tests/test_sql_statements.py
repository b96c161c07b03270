"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

import re
from dataclasses import replace

import pytest

from sendscope.jobs import get_all_jobs, load_reference_sql
from tests.comparing import assert_matches_sql, get_physical_plan

JOBS = {name: job for name, job in get_all_jobs().items() if load_reference_sql(job)}
BATCH_JOBS = [name for name in JOBS if not name.startswith("stream_")]


def assert_job_matches_sql(job_name, results, dataset):
    df, rows = results[job_name].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )
    assert_matches_sql(rows, load_reference_sql(JOBS[job_name]), dataset.folder)
    return rows


def with_settings(dataset, settings):
    session = dataset.spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return replace(dataset, spark=session)


@pytest.mark.parametrize("name", JOBS)
class TestAwkwardRows:
    @pytest.fixture(scope="class")
    @staticmethod
    def data(awkward):
        return awkward

    def test_matches_reference_sql(self, name, results, data):
        assert assert_job_matches_sql(name, results, data).num_rows > 0


@pytest.mark.parametrize("name", BATCH_JOBS)
class TestSampleDataWithShuffleJoins:
    @pytest.fixture(scope="class")
    @staticmethod
    def data(sample):
        return with_settings(
            sample("sf0.001"), {"spark.sql.autoBroadcastJoinThreshold": -1}
        )

    def test_matches_reference_sql(self, name, results, data):
        assert_job_matches_sql(name, results, data)
