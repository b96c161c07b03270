"""Report tests with hand-calculated expected results and timestamps on window boundaries."""

from datetime import date, datetime, timedelta

from sendscope import schemas
from sendscope.plans.audiences.throttle import throttled_send_schedule
from sendscope.plans.compliance.consent import consent_at_send_time
from sendscope.plans.engagement.retention import optout_survival
from sendscope.plans.loading.contacts import contact_history
from sendscope.plans.performance.deals import (
    compute_account_conversion_funnel,
    compute_campaign_return_on_spend,
)
from sendscope.plans.performance.outcomes import compute_mail_fatigue_curve
from sendscope.plans.performance.scorecard import (
    compute_campaign_pacing,
    build_campaign_scorecard,
)
from sendscope.plans.quality.scanners import detect_scanner_click_bursts
from tests.building import table
from tests.comparing import assert_rows

START = datetime(2024, 3, 1)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)
INSTANT = timedelta(microseconds=1)


def make_event_log(spark, *events):
    """Build an event log from (campaign, contact, type, timestamp, metadata) tuples.

    The first event is duplicated to simulate redelivery.
    """
    rows = [(f"e{index}", *event) for index, event in enumerate(events)]
    return table(spark, schemas.EVENT_LOG, rows + rows[:1])


def campaigns(spark, *rows):
    """Build a campaigns DataFrame from (ID, cost, start date, end date, mailing list) tuples."""
    columns = ("campaign_id", "cost", "start_date", "end_date", "mailing_list")
    return table(spark, schemas.CAMPAIGNS, [dict(zip(columns, row)) for row in rows])


def march_date(day):
    return date(2024, 3, day)


def test_campaign_scorecard(spark):
    events = make_event_log(
        spark,
        *[(1, contact_id, "sent") for contact_id in (7, 8, 9, None)],
        *[(1, contact_id, "delivered") for contact_id in (7, 8, 9)],
        *[(1, contact_id, "html_open") for contact_id in (7, 7, 8)],
        *[(1, contact_id, "click") for contact_id in (7, None)],
        (1, 8, "optout_click"),
        (1, 9, "Click"),
        (3, 9, "spam"),
    )
    campaigns_df = campaigns(spark, (1, 10.0, None, None, [7, 8, 7, None]), (2, 5.0))
    assert_rows(
        build_campaign_scorecard(campaigns_df, events),
        [
            (1, 2, 4, 3, 3, 2, 1, 0, 2, 1, 0.75, 0.5, 10.0),
            (2, *[0] * 9, None, None, None),
        ],
    )


def test_campaign_pacing(spark):
    events = make_event_log(
        spark,
        (1, 7, "delivered", START - DAY),
        (1, 7, "delivered", START + DAY),
        (1, 8, "delivered", START + 3 * DAY - INSTANT),
        (1, 7, "click", START + DAY),
        (1, 8, "click", START + 3 * DAY),
        (1, 9, "click", None),
    )
    assert_rows(
        compute_campaign_pacing(
            campaigns(spark, (1, 30.0, march_date(1), march_date(3))), events
        ),
        [
            (1, march_date(1), 1, 10.0, 1, 0, None),
            (1, march_date(2), 2, 20.0, 1, 1, 20.0),
            (1, march_date(3), 3, 30.0, 2, 1, 30.0),
        ],
    )


def test_mail_fatigue_curve(spark):
    events = make_event_log(
        spark,
        (1, 7, "sent", START),
        (2, 7, "sent", START + 7 * DAY),
        (1, 8, "sent", START),
        (1, 8, "sent", START + 7 * DAY + INSTANT),
        (2, 8, "sent", START + 7 * DAY + INSTANT),
        (1, 7, "html_open", START + DAY),
        (1, 8, "html_open", START + DAY + INSTANT),
        (2, 7, "optout_click", START + 7 * DAY),
    )
    assert_rows(
        compute_mail_fatigue_curve(events),
        [(0, 4, 1, 0, 0.25, 0.0), (1, 1, 0, 1, 0.0, 1.0)],
    )


def test_scanner_click_bursts(spark):
    def make_burst(contact_id, last_click_at):
        clicks = zip(
            (START, START, START + SECOND, START, last_click_at),
            ("a", "a", "b", None, "c"),
        )
        click_events = [
            (1, contact_id, "click", ts, {"target": target}) for ts, target in clicks
        ]
        return [(1, contact_id, "delivered", START), *click_events]

    window_end = START + 60 * SECOND
    events = make_event_log(
        spark, *make_burst(7, window_end), *make_burst(8, window_end + INSTANT)
    )
    assert_rows(
        detect_scanner_click_bursts(events), [("e0", 1, 7, START, 5, 3, window_end)]
    )


def make_contact_updates(spark):
    """Return a contacts snapshot and its change feed.

    Contact 7 opts out on days 1 and 2, is deleted on day 3 and is re-created on day 4.
    """
    contacts = table(spark, schemas.CONTACTS, [{"contact_id": 7, "opted_out": False}])
    changes = [(1, False, False), (1, False, True), (2, False, True)]
    changes += [(3, True, None), (4, False, None)]
    updates = [
        (update_id, 7, START + day * DAY, deleted, *[None] * 5, opted_out)
        for update_id, (day, deleted, opted_out) in enumerate(changes)
    ]
    return contacts, table(spark, schemas.CONTACT_UPDATES, updates + updates[:1])


def test_consent_at_send_time(spark):
    offsets = [DAY - INSTANT, DAY, 3 * DAY - INSTANT, 3 * DAY, 4 * DAY]
    events = make_event_log(
        spark,
        *[(1, 7, "sent", START + offset) for offset in offsets],
        (1, 8, "sent", START),
    )
    assert_rows(
        consent_at_send_time(events, *make_contact_updates(spark)),
        [(1, 6, 1, 2, 1, 1, 1)],
    )


def test_contact_history(spark):
    versions = contact_history(*make_contact_updates(spark))
    assert_rows(
        versions.select("version_number", "valid_from", "valid_to", "opted_out"),
        [
            (1, None, START + DAY, False),
            (2, START + DAY, START + 3 * DAY, True),
            (3, START + 4 * DAY, None, None),
        ],
    )


def test_optout_survival(spark):
    contact_rows = [
        {"contact_id": contact_id, "source": " Web"} for contact_id in range(6)
    ]
    events = make_event_log(
        spark,
        *[(1, contact_id, "sent", START + DAY - INSTANT) for contact_id in range(5)],
        (1, 0, "optout_click", START),
        (1, 1, "optout_click", START + DAY),
        (1, 2, "click", START + 2 * DAY),
        (1, 3, "optout_click", START + 3 * DAY),
        (1, 4, "bounce", START + 3 * DAY),
    )
    curve = optout_survival(table(spark, schemas.CONTACTS, contact_rows), events)
    assert_rows(curve, [("web", 1, 4, 1, 0.75), ("web", 3, 2, 1, 0.375)])


def test_deals_are_attributed_only_to_strictly_earlier_clicks(spark):
    contacts = table(spark, schemas.CONTACTS, [(7, 70), (8, 70), (9, 90)])
    events = make_event_log(
        spark,
        (1, 7, "sent", START),
        (1, 7, "click", START),
        (2, 8, "click", START + 2 * DAY),
        (1, 9, "sent", START + DAY),
        (4, 9, "click", START),
    )
    deal_rows = [
        (1, 70, START, 1.0),
        (2, 70, START + 2 * DAY, 20.0),
        (3, 70, START + 9 * DAY, 300.0),
    ]
    deal_rows += [(4, 90, START + 5 * DAY, 4.0), (5, 70, None, -1.0)]
    deals = table(spark, schemas.DEALS, deal_rows * 2)
    campaigns_df = campaigns(spark, (1, 10.0), (2, 0.0), (3, 1.0))
    assert_rows(
        compute_campaign_return_on_spend(deals, events, contacts, campaigns_df),
        [
            (1, 10.0, 2, 1, 170.0, 17.0),
            (2, 0.0, 1, 1, 150.0, None),
            (3, 1.0, 0, 0, 0.0, 0.0),
            (None, None, 2, 2, 5.0, None),
        ],
    )
    prospects = table(spark, schemas.PROSPECTS, [(70,), (80,), (90,)])
    funnel = compute_account_conversion_funnel(prospects, contacts, events, deals)
    assert_rows(funnel, [("unknown", 3, 2, 1, 1, 0.5, 2.0)])


def test_throttled_send_schedule(spark):
    campaign_rows = (1, None, march_date(1), march_date(5), [7]), (
        2,
        None,
        march_date(1),
        march_date(2),
        [8, 7],
    )
    schedule = throttled_send_schedule(campaigns(spark, *campaign_rows), cap=2, days=3)
    expected = [
        (1, 1, 0, 7),
        (2, 1, 1, 7),
        (1, 4, 0, 7),
        (1, 5, 0, 7),
        (2, 1, 0, 8),
        (2, 2, 0, 8),
    ]
    assert_rows(
        schedule,
        [(campaign_id, march_date(day), *rest) for campaign_id, day, *rest in expected],
    )
