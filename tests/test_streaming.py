"""Tests that streaming jobs resume after a restart and that late events update stored results."""

from datetime import datetime, timedelta
from itertools import count, pairwise

import pytest

from sendscope.jobs import get_all_jobs, load_reference_sql
from sendscope.schemas import EVENT_LOG
from sendscope.sources.dataset import Dataset
from sendscope.sources.partitioned import Partitioning
from sendscope.streaming.alerts import SpamAlerts
from sendscope.streaming.deliveries import UndeliveredSends
from sendscope.streaming.do_not_mail import run_stream_suppression_list
from sendscope.streaming.inputs import read_stream, replay_as_stream
from sendscope.streaming.sessions import EngagementSessions
from tests.building import write_parquet_file
from tests.comparing import assert_matches_sql, assert_rows

NOON = datetime(2024, 5, 1, 12)
MINUTE = timedelta(minutes=1)


def test_backfill_in_many_micro_batches_matches_reference_sql(spark, awkward):
    job = UndeliveredSends(spark)
    sql = load_reference_sql(get_all_jobs()["stream_undelivered_sends"])
    assert_matches_sql(job.backfill(awkward, batches=10), sql, awkward.folder)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes one recipient's events, restarts a job and returns its result."""
    input_dir, ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def process_events(job_class, *events):
        rows = [
            (str(next(ids)), 1, 1, event_type, NOON + minute * MINUTE)
            for event_type, minute in events
        ]
        write_parquet_file(input_dir / f"{next(ids)}.parquet", EVENT_LOG, rows)
        job = job_class(spark, str(tmp_path / "job"))
        job.start(read_stream(spark, EVENT_LOG, str(input_dir), 1)).awaitTermination()
        return job.result()

    return process_events


def test_late_event_merges_two_sessions(arrive):
    assert arrive(EngagementSessions, ("html_open", 0), ("click", 60)).count() == 2
    merged = arrive(EngagementSessions, ("html_open", 30))
    assert_rows(merged, [(1, NOON, NOON + 60 * MINUTE, 2, 1, 1)])


def test_late_event_updates_start_of_session_spanning_multiple_partitions(
    arrive, monkeypatch
):
    monkeypatch.setattr(EngagementSessions, "partitioning", Partitioning("yyyy-MM-dd"))
    arrive(EngagementSessions, *(("html_open", 30 * step) for step in range(100)))
    assert_rows(
        arrive(EngagementSessions, ("click", -30)),
        [(1, NOON - 30 * MINUTE, NOON + 2970 * MINUTE, 100, 1, 1)],
    )


def test_delivery_matches_sends_regardless_of_arrival_order(arrive):
    assert arrive(UndeliveredSends, ("sent", 10), ("sent", 9)).count() == 2
    arrive(UndeliveredSends, ("delivered", 70))
    undelivered = arrive(UndeliveredSends, ("sent", 70), ("sent", 71))
    assert_rows(
        undelivered.select("sent_at"), [(NOON + 9 * MINUTE,), (NOON + 71 * MINUTE,)]
    )


def test_later_deliveries_retract_spam_alert(arrive):
    assert (
        arrive(SpamAlerts, ("spam", 0), ("spam", 1), *[("delivered", 2)] * 40).count()
        == 6
    )
    assert arrive(SpamAlerts, ("delivered", 3)).isEmpty()


@pytest.mark.parametrize("files", [1, 6])
def test_replay_yields_requested_batches_regardless_of_file_count(
    spark, awkward, tmp_path, files
):
    dataset = Dataset(spark, str(tmp_path))
    awkward.events.repartition(files).write.parquet(dataset.path(EVENT_LOG))
    stream = replay_as_stream(dataset, EVENT_LOG, str(tmp_path / "work"), batches=3)
    writer = stream.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "progress"))
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == awkward.events.count()
    replay_as_stream(dataset, EVENT_LOG, str(tmp_path / "work"), batches=3)
    assert len(list(tmp_path.glob("work/landing/*"))) == 1


def test_files_added_between_runs_are_processed_exactly_once(spark, tmp_path):
    events_dir = tmp_path / "email_events.parquet"
    events_dir.mkdir()
    for previous_count, file_count in pairwise([0, 1, 2, 3, 5, 6, 7]):
        for key in range(previous_count, file_count):
            optout = (str(key), 1, key, "optout_click", NOON)
            write_parquet_file(events_dir / f"{key}.parquet", EVENT_LOG, [optout])
        suppressed = run_stream_suppression_list(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        assert_rows(
            suppressed.select("contact_id", "signals"),
            [(key, 1) for key in range(file_count)],
        )
