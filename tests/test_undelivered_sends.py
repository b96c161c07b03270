"""Tests that each micro-batch matches its sends and reads the stored deliveries only once."""

from datetime import datetime, timedelta
from unittest.mock import patch

import pytest

from sendscope.schemas import EVENT_LOG
from sendscope.sources import partitioned
from sendscope.streaming.deliveries import UndeliveredSends
from tests.building import table
from tests.comparing import assert_rows, get_physical_plan

MONTH_START = datetime(2024, 6, 1)


def event(
    event_id: str | None,
    contact_id: int | None,
    event_type: str | None,
    offset_minutes: int,
) -> tuple:
    return (
        event_id,
        1,
        contact_id,
        event_type,
        MONTH_START + timedelta(minutes=offset_minutes),
    )


def apply(job: UndeliveredSends, batch_id: int, *events: tuple) -> None:
    job.apply_batch(job.prepare(table(job.spark, EVENT_LOG, events)), batch_id)


@pytest.fixture
def job(spark, tmp_path):
    return UndeliveredSends(spark, str(tmp_path))


def test_write_does_not_recompute_matches_or_rescan_deliveries(job):
    apply(job, 0, event("a", 1, "delivered", 90), event("b", 2, "sent", 90))
    with patch.object(partitioned, "store", wraps=partitioned.store) as store_spy:
        apply(job, 1, event("c", 2, "delivered", 95), event("d", 3, "sent", 95))
    deliveries, undelivered = (call.args[0] for call in store_spy.call_args_list)
    assert not deliveries.inputFiles()
    assert "last_own" not in get_physical_plan(undelivered)
    assert_rows(job.deliveries.read().select("contact_id"), [(1,), (1,), (2,), (2,)])
    assert_rows(job.result().select("event_id"), [("d",)])


def test_handles_nulls_duplicates_and_empty_batches_at_month_boundary(job):
    invalid = [
        event("x", None, "sent", 0),
        event("y", 1, None, 0),
        ("z", 1, 1, "sent", None),
    ]
    duplicates = [event("late", 2, "sent", -31), event("in time", 2, "sent", -30)] * 2
    apply(
        job,
        0,
        *invalid,
        *duplicates,
        event("early", 1, "delivered", 10),
        event(None, 3, "sent", 0)
    )
    apply(job, 1)
    apply(job, 2, *[event("delivery", 2, "delivered", 30)] * 2)
    files_before = job.deliveries.read().inputFiles()
    apply(
        job,
        3,
        *duplicates,
        event("before", 1, "sent", -50),
        event("after", 1, "sent", 11)
    )
    assert_rows(job.result().select("event_id"), [("late",), ("after",), (None,)])
    assert set(job.deliveries.read().inputFiles()) == set(files_before)
