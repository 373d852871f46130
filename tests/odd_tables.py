"""Small raw tables of edge-case test data.

All data is synthetic, including the deliberately malformed timestamps and upload dates.
The event log is skewed: one campaign and one zone each account for about a third of the rows.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from slotwise.functions.dates import format_day
from tests.building import make_campaign, day, make_event

MAX_BIGINT_ID = 2**63 - 1
EDGE_CASE_TEXTS = [
    "Plain",
    "Comma, inside",
    'The "quoted" one',
    '"',
    "Ends in a backslash \\",
    'Backslash \\" and quote',
    "Line\nbreak",
    "Windows\r\nbreak",
    "Lone\rreturn",
    "  padded  ",
    " ",
    "\ttabbed\t",
    "#hash",
    "null",
    "空の旅 ✈️",
    "long " * 2000,
    "",
    None,
]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "2025",
    "2025041",
    "2025-04-10",
    " 20250410120000",
    "+2025041",
    "20250230120000",
    "20251340120000",
    "00000101120000",
    "00010101120000",
    "15821010120000",
    "19700101000000",
    "20241231235959",
    "20270101000000",
    "99991231000000",
    "２０２５０４１０",
]

_ZONES = dict(
    enumerate(
        [
            "Home_Hero",
            "Home_Hero",
            "home_hero",
            "TV_Home_1",
            "Welcome_Movies ",
            "読書_Tile",
            'Map, "side"',
            "",
            None,
            "Bitmap_Games",
        ],
        start=1,
    )
) | {MAX_BIGINT_ID: "Music_Last"}
_TAILS = ["T1", "t1", "T1 ", "T2", "", None]
_CAMPAIGN_IDS = [-7, 0, *range(1, 59), MAX_BIGINT_ID]


def make_edge_case_tables(seed: int = 5) -> dict[str, list]:
    """Generate deterministic rows for the ten raw tables, keyed by table name."""
    rng = random.Random(seed)
    campaigns = [
        _random_campaign(rng, index, campaign_id)
        for index, campaign_id in enumerate(_CAMPAIGN_IDS)
    ]
    adgroups = list(enumerate([*_CAMPAIGN_IDS, *_CAMPAIGN_IDS[::3], None, 999]))
    adgroup_ids = [*range(len(adgroups)), 999]
    zone_ids = [*_ZONES, 999]
    planned_amounts = [
        None,
        0.0,
        math.nan,
        0.5,
        20.0,
        40.0,
        60.0,
        90.0,
        150.0,
        400.0,
        5000.0,
    ]
    return {
        "campaigns": campaigns,
        "advertisers": [
            (1, "First name", 0, "20250101"),
            (1, "", 0, "20250401"),
            (1, "", 0, "20250401"),
            (2, None, 0, "20250301"),
            (2, "Now a test", 1, "20250401"),
            (3, "Gone", 0, "20241231"),
            (3, "Unknown", None, "20250101"),
        ],
        "campaign_settings": [
            (
                campaign_id,
                rng.choice(planned_amounts),
                rng.choice([None, 0.0, math.nan, 1.0, 1.5]),
            )
            for campaign_id in [*_CAMPAIGN_IDS[3:], *_CAMPAIGN_IDS[::2], 999]
        ],
        "zones": [
            (
                zone_id,
                name,
                rng.choice(["a/b", "", None]),
                "banner",
                _random_timestamp(rng),
                "active",
            )
            for zone_id, name in _ZONES.items()
        ],
        "adgroups": adgroups,
        "adgroup_include_zones": [
            (adgroup_id, rng.choice(zone_ids)) for adgroup_id in adgroup_ids * 2
        ],
        "video_groups": [(1,), (2,), (3,)],
        "video_group_contents": [
            (adgroup_id, rng.randint(1, 4)) for adgroup_id in adgroup_ids * 2
        ],
        "video_group_include_zones": [
            (1, 1),
            (1, 1),
            (1, 4),
            (2, 9),
            (3, 5),
            (3, 999),
            (4, 3),
        ],
        "ad_events": [
            row for _ in range(4000) for row in _random_events(rng, campaigns)
        ],
    }


def _random_campaign(rng: random.Random, index: int, campaign_id: int) -> dict:
    start = day(rng.randint(-110, 0))
    default_range = (start, start + timedelta(days=rng.randint(3, 90)))
    edge_case_ranges = [
        (day(0), day(0)),
        (day(-9), day(0)),
        (day(1), day(9)),
        (day(-2), day(-20)),
        (None, day(-5)),
        (day(-5), None),
        (date(1, 1, 1), date(2027, 1, 1)),
        (day(-5), date(2027, 1, 2)),
        (date(2023, 11, 1), date(2024, 1, 1)),
        (date(2023, 11, 1), date(2023, 12, 31)),
    ]
    start, end = edge_case_ranges[index - 40] if 40 <= index < 50 else default_range
    is_eligible = index < 50
    campaign_types = ["banner", "interstitial", "video"]
    return make_campaign(
        campaign_id,
        advertiser_id=rng.choice([1, 2] if is_eligible else [1, 1, 3, None, 999]),
        name=EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)],
        created=_random_timestamp(rng),
        start_date=start,
        end_date=end,
        airline_id=rng.choice([None, 1, MAX_BIGINT_ID]),
        revenue_type=rng.choice(
            ["Paid", "paid", "PARTNER", "house", " paid", "", None]
        ),
        goal_type=(
            "Conversion"
            if index == 39
            else rng.choice(["Consideration", "awareness", None])
        ),
        creative_type=rng.choice(["html", "", None]),
        type=rng.choice(campaign_types + ([] if is_eligible else ["Banner", None])),
        workflow_status=rng.choice(
            ["approved"] + ([] if is_eligible else ["Approved", None])
        ),
    )


def _random_timestamp(rng: random.Random) -> datetime | None:
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    return rng.choice(
        [None, dst_gap_timestamp, datetime(2024, 12, 31, 23, 59, 59, 123456)]
    )


def _random_events(rng: random.Random, campaigns: list[dict]) -> list[dict]:
    """Generate one random event, occasionally with duplicates."""
    campaign = (
        campaigns[2] if rng.random() < 1 / 3 else rng.choice([*campaigns, {"id": None}])
    )
    zone_id = 1 if rng.random() < 1 / 3 else rng.choice([*_ZONES, None, 998])
    start = max(campaign.get("start_date") or day(-60), day(-125))
    event_date = min(
        start + timedelta(days=rng.randint(-2, 60)), day(rng.randint(-8, 1))
    )
    upload_date = format_day(
        event_date + timedelta(days=rng.choice([0, 0, 0, 1, 3, 30, -1]))
    )
    row = make_event(
        event_date,
        dt=rng.choice([upload_date] * 60 + ["20250230", "202503", "20250429 again"]),
        event_type=rng.choice(["i"] * 12 + ["c", "w", "I", None]),
        watch_event_type=rng.choice([None] * 6 + ["SKIPPED", "COMPLETED", "completed"]),
        advertiser_is_test=rng.choice([0] * 30 + [1, None]),
        icao_airline=rng.choice(["AAA"] * 30 + ["BBB", "aaa", "", None]),
        tail_number=None if event_date == day(-3) else rng.choice(_TAILS),
        campaign_id=campaign["id"],
        zone_id=zone_id,
        campaign_name=rng.choice(["Spring", "Spring", "Spring v2", "", None]),
        zone_name=rng.choice(
            [_ZONES.get(zone_id, "Home_Hero")] * 200 + ["Former_Name"]
        ),
        campaign_revenue_type=rng.choice(["paid", "Paid", None]),
        campaign_goal_type=rng.choice(["consideration", "Consideration", None]),
        campaign_type=rng.choice(["banner", "video", " Video ", "\tvideo", None]),
    )
    if rng.random() < 0.03:
        row["event_timestamp"] = rng.choice(
            [*MALFORMED_TIMESTAMPS, "20261231", "20260228x"]
        )
    return [row] * rng.choice([1] * 20 + [3])
