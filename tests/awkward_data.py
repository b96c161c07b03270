"""A small synthetic dataset of edge cases that still satisfies the tables' key constraints.

Values have low cardinality, so ties, duplicates and nulls are common, and the event log is skewed
toward one contact and one campaign. Timestamps fall on and just past the boundaries of every window
the jobs use, and some fall in New York's daylight saving time gap in March.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from sendscope import schemas
from sendscope.schemas import TableSpec

CONTACT_IDS = [-5, 0, *range(1, 29)]
CAMPAIGN_IDS = [-7, 0, *range(100, 122)]

_BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 3, 3, 2, 30),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 6, 30, 23, 0),
    datetime(2024, 11, 3, 1, 0),
    datetime(2024, 12, 3, 0, 0),
]
_WINDOW_SECONDS = [60, 1_800, 3_600, 86_400, 604_800]
_OFFSET_SECONDS = [
    0,
    0,
    0,
    20,
    *(boundary + delta for boundary in _WINDOW_SECONDS for delta in (0, 1e-6)),
]
_EVENT_TYPES = (
    ["sent"] * 9
    + ["delivered"] * 5
    + ["html_open"] * 3
    + ["click"] * 7
    + ["spam", "optout_click", "bounce", "SENT", " Click ", None]
)
_TARGETS = [f"https://a.example/{page}" for page in "1 1?x=1 1#top 2 3 É 4 5".split()]
_LABELS = ["Sales", " sales ", "LEGAL", "", " ", None, "referral", " Referral"]
_NAMES = [
    *"Acme ACME! acne acnes cane Ácme".split(),
    "ac me 2",
    "a",
    "b",
    "--",
    "",
    None,
    "𝒜b",
]
_TEXTS = [
    "Great price, great help",
    "great PRICE",
    "Très bien été 2024",
    "slow\tand\nbroken app",
    "the app is so-so",
    "ok",
    "日本語 👍",
    " ",
    "",
    None,
]

# Synthetic, deliberately malformed relay lines and model replies.
_MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    "{",
    "{'event_id': 'a'}",
    "<html>",
]
_JSON_SUFFIXES = ["", "", "", "", "", "", "", "", " \n", " x", "}", "]", ",5", " {}"]
_REPLY_CHOICES = [
    {"message": {"content": ' "Hi" \n é 👍'}},
    {"message": {"content": ""}},
    {"message": {"content": None}},
    {"message": {"content": 7}},
    {"message": {"content": ["a"]}},
    {"message": {}},
    {"message": None},
    {"message": "content"},
    None,
    "text",
]


def generate_edge_case_tables(seed: int = 1) -> dict[TableSpec, list[tuple]]:
    rng = Random(seed)
    pick = rng.choice

    def make_contact_id() -> int | None:
        sampled_ids = [pick(CONTACT_IDS), pick(CONTACT_IDS)]
        return pick([1, 1, *sampled_ids, pick([*CONTACT_IDS[:8], 999, None])])

    def make_campaign_id() -> int | None:
        return pick([100, pick(CAMPAIGN_IDS), pick([101, 102, 0, 999, None])])

    def make_timestamp() -> datetime:
        return pick(_BASE_TIMESTAMPS) + timedelta(seconds=pick(_OFFSET_SECONDS))

    def make_nullable_timestamp() -> datetime | None:
        return pick([make_timestamp()] * 25 + [None])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    def make_contact_fields() -> tuple:
        prospect_id = pick([1, 1, 1, 2, 2, 3, 0, 999, None])
        return prospect_id, *rng.choices(_LABELS, k=4), pick([True, False, False, None])

    def make_mailing_list() -> list | None:
        start = rng.randrange(20)
        adjacent_ids = CONTACT_IDS[start : start + pick([1, 2, 6, 6, 8])]
        extra_ids = [make_contact_id() for _ in range(pick([0, 0, 1, 4]))]
        return pick([None, [], [None], [2, 1], *[adjacent_ids + extra_ids] * 12])

    def make_campaign_dates() -> tuple:
        start = date(2024, pick([3, 3, 7]), rng.randint(1, 12))
        end = start + timedelta(days=pick([-1, 0, 1, 3, 10, 90, 91]))
        return pick([(None, end), (start, None), *[(start, end)] * 10])

    def make_metadata() -> dict | None:
        details = {
            "target": pick(_TARGETS),
            "cta": pick(["text", "video", "Video", None]),
        }
        return pick([None, {}, {"target": None}, {"target": "?only"}, *[details] * 8])

    def make_payload() -> str | None:
        timestamp = f"{make_timestamp():%Y-%m-%d %H:%M:%S}"
        invalid_timestamps = [
            "2024-02-30 00:00:00",
            "2024-03-01",
            "2024-3-1 0:0:0",
            timestamp + "\n",
            5,
            None,
        ]
        fields = {
            "event_id": pick(
                [f"{pick(range(40)):x}", f"n{pick(range(9))}"] * 9 + ["", 5]
            ),
            "campaign_id": pick(
                [100] * 20 + [2**63 - 1, 2**63, 1.0, "100", True, None]
            ),
            "contact_id": pick([make_contact_id()] * 20 + [-(2**63), 1e30, [1]]),
            "event_type": pick([*_EVENT_TYPES, 5, {}]),
            "event_date": pick([timestamp] * 24 + invalid_timestamps),
            "metadata": pick(
                [make_metadata(), make_metadata(), {"target": 5, "cta": {}}, "text", []]
            ),
            "extra": {"event_id": "inner"},
        }
        sampled_fields = dict(rng.sample(list(fields.items()), pick([7, 7, 7, 6])))
        line = json.dumps(sampled_fields, indent=pick([None, 1])) + pick(_JSON_SUFFIXES)
        return pick([pick(_MALFORMED_JSON), line[:-9], *[line] * 10])

    def make_reply() -> str | None:
        choices = rng.choices(_REPLY_CHOICES, k=pick([0, 1, 1, 2, 3]))
        content = {"choices": pick([choices] * 6 + [None, "text", _REPLY_CHOICES[0]])}
        body = json.dumps(content, ensure_ascii=pick([True, False])) + pick(
            _JSON_SUFFIXES
        )
        return pick([pick(_MALFORMED_JSON), f"[{body}]", *[body] * 8])

    def make_update() -> tuple:
        return pick(
            [(True,), (False, *make_contact_fields()), (False, 1, "Sales"), (False,)]
        )

    revenues = [None, float("nan"), float("inf"), -1.0, 0.0, 5.0, 80.5, 900.0, 1200.0]
    headcounts = [None, -3, 0, 1, 2, 100, 5_000, 100_000, 100_001]
    costs = [None, float("nan"), float("inf"), -1.0, 0.0, 8.4, 25.2, 100.0]
    buyer_ids = [1, 1, 2, 3, 0, 40, 999, None]
    events = [
        (
            f"{key:x}",
            make_campaign_id(),
            make_contact_id(),
            pick(_EVENT_TYPES),
            make_nullable_timestamp(),
            make_metadata(),
        )
        for key in rng.sample(range(4096), 2500)
    ]
    unengaged_sends = [
        (f"s{key}", 101, 40 + key % 2, "sent", make_timestamp(), {})
        for key in range(11)
    ]
    spam_spike = [
        (f"w{key}", 103, 2, "spam", datetime(2024, 3, 12), {}) for key in range(3)
    ]
    spam_spike.append(("w", 103, 40, "delivered", datetime(2024, 3, 12, 6), {}))
    return {
        schemas.PROSPECTS: [
            (
                key,
                pick(_NAMES),
                pick(revenues),
                pick(headcounts),
                *rng.choices(_LABELS, k=3),
            )
            + (pick(["01", "01", "1", None]),)
            for key in range(50)
        ],
        schemas.CONTACTS: [
            (key, *make_contact_fields()) for key in [*CONTACT_IDS, 77, 78]
        ],
        schemas.CAMPAIGNS: [
            (
                key,
                *rng.choices(_TEXTS, k=3),
                pick(["A", "A", "a", "B", "", None]),
                pick(costs),
            )
            + (*make_campaign_dates(), make_mailing_list())
            for key in [*CAMPAIGN_IDS, 500, 501]
        ],
        schemas.EVENT_LOG: add_duplicates(events + unengaged_sends + spam_spike),
        schemas.FEEDBACKS: add_duplicates(
            [(make_campaign_id(), pick(_TEXTS), make_contact_id()) for _ in range(80)]
        ),
        schemas.ISSUES: add_duplicates(
            [
                (
                    make_campaign_id(),
                    pick([None, [], [None, ""], [" gdpr ", "GDPR"], ["Other"]]),
                    make_contact_id(),
                )
                for _ in range(24)
            ]
        ),
        schemas.EVENT_LINES: [
            (key, make_timestamp(), make_payload())
            for key in rng.sample(range(900), 600)
        ],
        schemas.CONTACT_UPDATES: add_duplicates(
            [
                (key, make_contact_id() or 88, make_timestamp(), *make_update())
                for key in range(150)
            ]
        ),
        schemas.MODEL_REPLIES: [
            (key, make_campaign_id(), "feedback", make_reply()) for key in range(300)
        ],
        schemas.FEEDBACK_LABELS: [
            (key, pick(_TEXTS), pick(["good", "bad", "GOOD", None]))
            for key in range(40)
        ],
        schemas.VOCABULARY: [
            (9, "company", "Only Ltd"),
            (4, "word", "one"),
            (2, "word", "two"),
        ],
        schemas.DEALS: add_duplicates(
            [
                (key, pick(buyer_ids), make_nullable_timestamp(), pick(costs))
                for key in range(150)
            ]
        ),
    }
