"""Tests for send throttling.

Throttling must shuffle mailing list entries rather than daily sends, and keep exactly the sends
allowed by the frequency cap.
"""

from datetime import date, timedelta

import pytest

from sendscope.plans.audiences import throttle
from tests.building import table
from tests.comparing import assert_rows
from tests.measuring import collect_operator_metrics, count_shuffled_rows

CAMPAIGNS_SCHEMA = (
    "campaign_id bigint, start_date date, end_date date, mailing_list array<bigint>"
)


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def throttle_sequentially(
    campaigns: list[tuple], cap: int, window_days: int
) -> list[tuple]:
    planned_sends = sorted(
        (start + timedelta(offset), campaign_id, position, contact_id)
        for campaign_id, start, end, mailing_list in campaigns
        if start and end
        for offset in range((end - start).days + 1)
        for position, contact_id in enumerate(mailing_list or ())
        if contact_id is not None
    )
    allowed_sends = []
    for send_date, campaign_id, position, contact_id in planned_sends:
        if (
            sum(
                prev_id == contact_id and (send_date - prev_date).days < window_days
                for _, prev_date, _, prev_id in allowed_sends
            )
            < cap
        ):
            allowed_sends.append((campaign_id, send_date, position, contact_id))
    return allowed_sends


def test_shuffle_size_does_not_grow_with_campaign_duration(spark):
    campaigns = table(spark, CAMPAIGNS_SCHEMA, [(1, day(0), day(99), list(range(200)))])
    schedule = throttle.throttled_send_schedule(campaigns)
    assert 200 <= count_shuffled_rows(schedule) < 3 * 200


def test_skewed_contact_entries_are_pruned_before_exploding_days(spark):
    rows = [(campaign_id, day(0), day(49), [7] * 100) for campaign_id in range(20)]
    schedule = throttle.throttled_send_schedule(table(spark, CAMPAIGNS_SCHEMA, rows))
    assert count_shuffled_rows(schedule) < 50
    assert (
        max(collect_operator_metrics(schedule, "Generate", "numOutputRows")) <= 20 * 100
    )


def test_partition_count_scales_with_send_volume(spark, monkeypatch):
    monkeypatch.setattr(throttle, "_SENDS_PER_TASK", 1000)
    campaigns = table(spark, CAMPAIGNS_SCHEMA, [(1, day(0), day(99), list(range(100)))])
    assert throttle.throttled_send_schedule(campaigns).rdd.getNumPartitions() >= 10


@pytest.mark.parametrize("cap, days", [(3, 7), (1, 1), (2, 30), (0, 7)])
def test_handles_nulls_duplicates_and_invalid_date_ranges(spark, cap, days):
    rows = [
        (5, day(0), day(20), [1, None, 2, 1, 1, 1, 3]),
        *[(4, day(3), day(9), [2, 3, None])] * 2,
        (4, day(8), day(40), [2, 1]),
        (3, day(0), day(20), [3, 3, 4]),
        (6, day(9), day(2), [1]),
        (7, None, day(2), [1]),
        (8, day(0), None, [1]),
        (9, day(0), day(2), []),
        (10, day(0), day(2), None),
    ]
    schedule = throttle.throttled_send_schedule(
        table(spark, CAMPAIGNS_SCHEMA, rows), cap, days
    )
    assert_rows(schedule, throttle_sequentially(rows, cap, days))


def test_empty_input_returns_empty_schedule(spark):
    assert throttle.throttled_send_schedule(
        table(spark, CAMPAIGNS_SCHEMA, [])
    ).isEmpty()
