"""Tests that sketch-based approximations stay within tolerance of the exact results."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sendscope.plans.sketches import (
    clicks,
    reach,
    similar_audiences,
    suppression_filter,
)
from sendscope.sources.catalog import Namespace
from sendscope.sources.workspace import store
from tests.comparing import assert_rows, connect_duckdb


@pytest.fixture(params=["awkward", "sf0.01"])
def data(request, awkward, sample):
    return awkward if request.param == "awkward" else sample(request.param)


def query_duckdb(dataset, sql):
    return connect_duckdb(dataset.folder).sql(sql).fetchall()


def test_reach_rollup(data):
    exact_rows = query_duckdb(
        data,
        """
        SELECT template, date_trunc('month', event_date)::DATE AS m, count(DISTINCT contact_id)
        FROM email_events JOIN campaigns USING (campaign_id)
        WHERE event_type = 'delivered' AND template IS NOT NULL
          AND event_date IS NOT NULL AND contact_id IS NOT NULL
        GROUP BY CUBE (template, m)
        """,
    )
    rows = reach.run_approx_reach_rollup(data.spark, data.folder).collect()
    expected = pytest.approx({row[:2]: row[2] for row in exact_rows}, rel=0.05, abs=1)
    assert {row[:2]: row.reach for row in rows} == expected


def test_active_contacts(data):
    exact_rows = query_duckdb(
        data,
        """
        WITH active AS (
            SELECT DISTINCT contact_id, event_date::DATE AS d FROM email_events
            WHERE event_type IN ('html_open', 'click') AND contact_id IS NOT NULL
        )
        SELECT today, count(DISTINCT contact_id) FILTER (d = today),
               count(DISTINCT contact_id) FILTER (d > today - 7), count(DISTINCT contact_id)
        FROM (SELECT DISTINCT d AS today FROM active) JOIN active ON d BETWEEN today - 29 AND today
        GROUP BY today
        """,
    )
    rows = reach.run_approx_active_contacts(data.spark, data.folder).collect()
    for row, exact in zip(sorted(rows), sorted(exact_rows), strict=True):
        assert row.date == exact[0] and row[1:] == pytest.approx(
            exact[1:], rel=0.05, abs=1
        )


def test_click_delay_quantiles(data):
    delays_by_template = defaultdict(list)
    for template, delay in query_duckdb(
        data,
        """
        WITH starts AS (
            SELECT campaign_id, contact_id, min(event_date) AS sent_at
            FROM email_events WHERE event_type = 'sent' GROUP BY ALL
        )
        SELECT template, (epoch_us(min(event_date)) - epoch_us(sent_at)) / 1e6 AS delay
        FROM starts JOIN email_events USING (campaign_id, contact_id)
        JOIN campaigns USING (campaign_id)
        WHERE event_type = 'click' AND event_date >= sent_at
        GROUP BY campaign_id, contact_id, template, sent_at ORDER BY delay
        """,
    ):
        delays_by_template[template].append(delay)
    expected = [
        (
            template,
            len(delays),
            *(delays[math.ceil(q * len(delays)) - 1] for q in (0.5, 0.9, 0.99)),
        )
        for template, delays in delays_by_template.items()
    ]
    assert_rows(
        clicks.run_approx_click_delay_quantiles(data.spark, data.folder), expected
    )


def test_heavy_hitter_click_targets(data):
    sql = "SELECT metadata['target'] t FROM email_events WHERE event_type = 'click' AND t NOTNULL"
    counts = Counter(target for (target,) in query_duckdb(data, sql))
    total = counts.total()
    expected = [
        (target, count, total)
        for target, count in counts.items()
        if 200 * count >= total
    ]
    assert expected
    assert_rows(clicks.run_approx_heavy_targets(data.spark, data.folder), expected)


def test_similar_audiences(data):
    audiences = {
        r.campaign_id: set(r.mailing_list or ()) - {None}
        for r in data.campaigns.collect()
    }
    pairs = [
        (
            left_id,
            right_id,
            len(left),
            len(right),
            len(left & right) / len(left | right),
        )
        for (left_id, left), (right_id, right) in combinations(
            sorted(audiences.items()), 2
        )
        if left and right
    ]
    expected = [pair for pair in pairs if pair[-1] >= 0.7]
    assert any(pair[-1] < 1 for pair in expected)
    assert_rows(
        similar_audiences.run_approx_similar_audiences(data.spark, data.folder),
        expected,
    )


def test_screen_blocks_every_suppressed_contact(data, tmp_path):
    exact_rows = query_duckdb(
        data,
        """
        SELECT contact_id, opted_out OR contact_id IN (
            SELECT contact_id FROM email_events WHERE event_type IN ('optout_click', 'spam')
        ) FROM contacts
        """,
    )
    namespace = Namespace(data.spark, tmp_path.name, str(tmp_path)).name
    screened = suppression_filter.run_approx_suppression_screen(
        data.spark, data.folder, namespace
    )
    blocked_by_id = dict(screened.collect())
    assert len(blocked_by_id) == len(exact_rows)
    assert all(blocked_by_id[key] for key, suppressed in exact_rows if suppressed)
    false_positive_flags = [
        blocked_by_id[key] for key, suppressed in exact_rows if not suppressed
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5
    stored_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/*"))
    assert 0 < stored_bytes <= 4 * (len(exact_rows) - len(false_positive_flags)) + 4096


def test_large_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    contacts = spark.range(200_000).toDF("contact_id")
    is_suppressed = F.col("contact_id") < 50_000
    bloom_filter = suppression_filter.build_bloom_filter(contacts.filter(is_suppressed))
    screened = suppression_filter.screen_contacts(
        contacts, store(bloom_filter, str(tmp_path / "filter"))
    )
    block_rate = F.avg(F.col("blocked").cast("int"))
    block_rates = dict(screened.groupBy(is_suppressed).agg(block_rate).collect())
    assert block_rates[True] == 1 and block_rates[False] < 0.005
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        <= 4 * 50_000
    )
