"""Tests for daily metrics, using an event log small enough to verify by hand."""

import re
from datetime import date, datetime

import pytest

from sendscope.plans.loading.incremental_metrics import IncrementalDailyMetrics
from sendscope.schemas import EVENT_LOG, EVENTS
from sendscope.sources.catalog import Namespace
from tests.building import table
from tests.comparing import assert_rows

EVENT_ROWS = [
    ("e01", 100, 1, "sent", datetime(2024, 3, 1, 0, 1)),
    ("e02", 100, 1, "delivered", datetime(2024, 3, 1, 0, 11)),
    ("e03", 100, 1, "html_open", datetime(2024, 3, 1, 0, 20)),
    ("e04", 100, 1, "click", datetime(2024, 3, 1, 9, 0)),
    ("e05", 100, 1, "click", datetime(2024, 3, 1, 9, 0)),
    ("e06", 100, 2, "sent", datetime(2024, 3, 1, 0, 2)),
    ("e07", 100, 2, "delivered", datetime(2024, 3, 1, 0, 12)),
    ("e08", 100, 2, "spam", datetime(2024, 3, 1, 0, 16)),
    ("e09", 100, 1, "click", datetime(2024, 3, 2, 10, 0)),
    ("e10", 100, 3, "optout_click", datetime(2024, 3, 2, 0, 30)),
    ("e11", 101, 1, "click", datetime(2024, 3, 2, 23, 55)),
    ("e12", 101, None, "click", datetime(2024, 3, 3, 1, 0)),
    ("e13", 101, None, "click", datetime(2024, 3, 3, 2, 0)),
    ("e14", 100, 4, "bounce", datetime(2024, 3, 4)),
    ("e15", 101, 4, None, datetime(2024, 3, 4)),
    ("e16", 102, 5, "click", None),
    ("e17", 102, 5, "click", datetime(2024, 3, 5, 8, 0)),
]
EXPECTED_METRICS = [
    (date(2024, 3, 1), 1, 2, 2, 1, 2, 0, 1, 100),
    (date(2024, 3, 2), 0, 0, 0, 0, 1, 1, 0, 100),
    (date(2024, 3, 2), 1, 0, 0, 0, 1, 0, 0, 101),
    (date(2024, 3, 3), 1, 0, 0, 0, 2, 0, 0, 101),
    (date(2024, 3, 4), 0, 0, 0, 0, 0, 0, 0, 100),
    (date(2024, 3, 4), 0, 0, 0, 0, 0, 0, 0, 101),
    (date(2024, 3, 5), 0, 0, 0, 0, 1, 0, 0, 102),
    (None, 1, 0, 0, 0, 1, 0, 0, 102),
]


def test_incremental_load_reads_and_writes_only_affected_partitions(spark, tmp_path):
    def make_click(campaign_id, month):
        return (
            f"{campaign_id}/{month}",
            campaign_id,
            1,
            "click",
            datetime(2024, month, 5),
        )

    metrics = IncrementalDailyMetrics(spark, str(tmp_path))
    metrics.apply_load(
        table(spark, EVENT_LOG, [make_click(1, 3), make_click(1000, 6)]), 1
    )
    unaffected = [
        *tmp_path.glob("metrics/part=2024-06/*"),
        *tmp_path.glob("first_clicks/part=3/*"),
    ]
    original_bytes = {file: file.read_bytes() for file in unaffected}
    # Corrupt the unaffected partitions so that the load fails if it reads them.
    for file in unaffected:
        file.write_bytes(b"not Parquet")
    metrics.apply_load(table(spark, EVENT_LOG, [make_click(1, 2)]), 2)
    assert len({file.parent for file in unaffected}) == 2
    for file in unaffected:
        assert file.read_bytes() == b"not Parquet"
        file.write_bytes(original_bytes[file])
    stored_df = metrics.read().selectExpr(
        "month(date)", "unique_clicks", "last_changed_load"
    )
    assert_rows(stored_df, [(2, 1, 2), (3, 0, 2), (6, 1, 1)])
