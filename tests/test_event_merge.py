"""Tests that merging a feed minimizes shuffling of the stored events."""

import json
from datetime import datetime

import pytest

from sendscope.jobs import load_reference_sql
from sendscope.operators import joins
from sendscope.plans.loading import event_merge
from sendscope.schemas import EVENT_LINES, EVENT_LOG
from tests.building import table, write_dataset
from tests.comparing import assert_matches_sql
from tests.measuring import shuffled_by_writes, count_shuffled_rows

EVENT_ROWS = [
    (f"e{n}", 1, n, "sent", datetime(2024, n % 3 + 1, 1), None) for n in range(4000)
]


@pytest.fixture
def data(spark, tmp_path, configure, monkeypatch):
    """Write an event log and a feed that is treated as too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 0)
    # Synthetic relay lines: half update existing events and half insert new ones.
    fields = {"campaign_id": 2, "contact_id": 3, "event_date": "2024-02-09 00:00:00"}
    lines = [
        (n, datetime(2024, 7, 1), json.dumps({"event_id": f"e{n}", **fields}))
        for n in range(3950, 4050)
    ]
    return write_dataset(spark, tmp_path, {EVENT_LOG: EVENT_ROWS, EVENT_LINES: lines})


def test_event_log_is_shuffled_once_when_feed_is_too_large_to_broadcast(spark, data):
    job = event_merge.run_merge_event_lines
    with shuffled_by_writes("events") as counts:
        merged_df = job(spark, data.folder)
    assert (
        len(EVENT_ROWS)
        <= sum(counts) + count_shuffled_rows(merged_df)
        < 1.25 * len(EVENT_ROWS)
    )
    assert_matches_sql(merged_df, load_reference_sql(job), data.folder)


def test_saturated_prefilter_does_not_change_results(spark, data, monkeypatch):
    monkeypatch.setattr("sendscope.operators.screen._MOST_WORDS", 1)
    job = event_merge.run_merge_event_lines
    assert_matches_sql(job(spark, data.folder), load_reference_sql(job), data.folder)


def test_deduplication_reduces_rows_before_shuffle_and_leaves_unique_ids(spark):
    cross_month_dup = ("e0", 1, 0, "sent", datetime(2024, 9, 1), None)
    events_df = table(
        spark, EVENT_LOG, [*EVENT_ROWS[:2] * 1000, cross_month_dup, (None,), (None,)]
    )
    deduplicated_df = event_merge.once_by_month(events_df)
    assert count_shuffled_rows(deduplicated_df) < 500
    assert sorted(str(row.event_id) for row in deduplicated_df.collect()) == [
        "None",
        "e0",
        "e1",
    ]
