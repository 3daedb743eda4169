"""Generate a snapshot of the edge cases that the schemas allow.

All data is synthetic, including the deliberately corrupted messages. Events fall exactly on and next to
every time boundary, a third of them are skewed to one user and one visit, and any field may be null.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from shoplake.schema import EVENT_COLUMNS, EVENT_TYPES
from tests.builders import at, make_event, make_message, write_snapshot

TIMESTAMP_TEXTS = [
    "2026-01-19",
    "2026-01-19T12:00",
    "2026-01-19 12:00",
    "2026-01-19T12:00Z",
    "2026-01-19T12:00+05:30",
    "2026-01-19T23:30:00-05:00",
    "2026-01-19T00:00:00+23:59",
    "2026-01-19T12:00:00.5",
    "2026-01-19T12:00:00.999999999999Z",
    "2026-03-08T02:30:00",
    "2024-02-29T00:00:00-00:00",
    "1969-12-31T23:59:59.999999",
    "1582-10-10",
    "9999-12-31T23:59:59",
    "0000-01-01",
    "2026",
    "2026-01",
    "2026-1-9",
    "20260119",
    "2026-W04-1",
    " 2026-01-19",
    "2026-01-19 ",
    "2026-01-19\n",
    "2026-01-19Z",
    "2026-01-19T",
    "2026-01-19T12",
    "2026-01-19t12:00",
    "2026-01-19T12:00z",
    "2026-01-19T24:00",
    "2026-01-19T12:60",
    "2026-01-19T12:00:60",
    "2026-01-19T12:00:00.",
    "2026-01-19T12:00:00,5",
    "2026-01-19T12:00+0530",
    "2026-01-19T12:00+24:00",
    "2026-02-30T00:00:00",
    "2025-02-29",
    "2026-13-01",
    "٢٠٢٦-01-19",
    "T12:00",
    "0",
    "false",
    "",
]
_TYPE_VALUES = [
    "Purchase",
    "purchase ",
    "promo:open",
    "a/b=c%20",
    "..",
    "_x",
    "~x",
    "007",
    "購入",
    "x" * 300,
    "a\nb",
]
_TYPE_VALUES += ["__HIVE_DEFAULT_PARTITION__", "0", "false", "[]", "null", " ", ""]
_TYPE_VALUES += [None, False, True, 0, 0.0, 7, [], {}, [1]]
_NON_STRING_VALUES = [None, False, True, 0, 1768824000, [], {}, ["x"]]
_VALID_FIELDS = '"event_type": "purchase", "timestamp": "2026-01-19T12:00:00"'

JSON_PAYLOADS = [
    *(
        json.dumps({"event_id": f"at {ts}", "event_type": "page_view", "timestamp": ts})
        for ts in TIMESTAMP_TEXTS
    ),
    *(
        json.dumps({"event_type": "purchase", "timestamp": ts})
        for ts in _NON_STRING_VALUES
    ),
    *(
        json.dumps({"event_type": event_type, "timestamp": "2026-01-19"})
        for event_type in _TYPE_VALUES
    ),
    *(
        f'{{{_VALID_FIELDS}, "event_id": {value}}}'
        for value in ("null", '""', '"unknown"', "12", "true", '{"a":[1]}')
    ),
    *(
        f'{{"event_id": "p{i}", {_VALID_FIELDS}, {extra_fields}}}'
        for i, extra_fields in enumerate(
            [
                '"price": 12',
                '"price": -1.5e2',
                '"price": "12.5"',
                '"price": "\\u00312"',
                '"price": "NaN"',
                '"price": true',
                '"price": [1]',
                '"price": 3, "note": "3"',
                '"price": 1, "price": "x"',
                '"price": "x", "price": 2',
                '"Price": 4, "user_id": 77',
                '"pr\\u0069ce": 5',
                '"price": {"a": {"b": 1, "b": 2}, "device": "inner"}, "device": "outer"',
                '"context": {"timestamp": "idle", "event_type": ""}, "": null',
                '"product_name": "12\\" \\\\ \\n \\u00e9 \\ud83d\\ude00   \\":", "_stored_at": 1, "_message_id": "x"',
                '"price": NaN',
                '"price": 01',
                '"price": 1,',
                '"note": "raw\ttab"',
                '"note": "\\q"',
            ]
        )
    ),
    f'{{"timestamp": "", {_VALID_FIELDS}, "event_id": "last-counts"}}',
    f'{{{_VALID_FIELDS}, "timestamp": null}}',
    f'\r\n {{\r\n "event_id": "spread",\n {_VALID_FIELDS}\n}}\n',
    f"{{{_VALID_FIELDS}}}{{{_VALID_FIELDS}}}",
    f"{{{_VALID_FIELDS}}},{{{_VALID_FIELDS}}}",
    f"{{{_VALID_FIELDS}}}] {{}}",
    f"{{{_VALID_FIELDS}}} x",
    f"[{{{_VALID_FIELDS}}}]",
    f"﻿{{{_VALID_FIELDS}}}",
    f"{{{_VALID_FIELDS}",
    f'{{{_VALID_FIELDS}, "event_id": "torn\n}}',
    f"{{{_VALID_FIELDS}}}".replace('"', "'"),
    '{"Event_Type": "purchase", "Timestamp": "2026-01-19"}',
    '{"event_type": "purchase"}',
    *("{}", "[]", "null", "5", '"text"', "no json", " ", ""),
]
UNDECODABLE_DATA = [
    None,
    "!!!!",
    "e30",
    "e3 0",
    "e30=\n",
    "e30==",
    "====",
    "e30=e30=",
    "-_-_",
    "/w==",
    "7aCA",
]

_MICROSECOND = timedelta(microseconds=1)
_BASE_TIMESTAMPS = [
    "2025-12-31 23:00",
    "2026-01-05",
    "2026-01-12",
    "2026-01-19",
    "2026-01-19 12:00",
    "2026-01-26",
]
_OFFSETS = [
    timedelta(seconds=s) for s in (0, 1, 60, 900, 1800, 3600, 7200, 86400, 7 * 86400)
]
_NAMES = [
    "Lamp",
    "lamp",
    "Café",
    "Café",
    'Two\nlines "quoted" \\',
    "\U0001f600",
    "￮",
    "",
    None,
]


def _generate_events(rng: random.Random) -> list[dict]:
    def sample_skewed_id(prefix: str, cardinality: int) -> str | None:
        return rng.choices(
            [f"{prefix}-hot", f"{prefix}{rng.randrange(cardinality)}", "", None],
            [33, 60, 3, 4],
        )[0]

    events = []
    for i in range(2400):
        event_time = at(rng.choice(_BASE_TIMESTAMPS)) + rng.choice(
            [-1, 1]
        ) * rng.choice(_OFFSETS)
        event_time += (
            rng.choice([-1, 0, 0, 0, 1, rng.randrange(-70_000_000, 70_000_000)])
            * _MICROSECOND
        )
        delay = (
            timedelta(hours=rng.choice([0, 0, 0, 0, -0.25, 1, 24, 200]))
            + rng.choice([0, 0, 1]) * _MICROSECOND
        )
        event_type = rng.choice([*EVENT_TYPES, "page_view", "page_view"])
        row = make_event(
            event_type,
            event_time,
            event_time + delay,
            event_id=rng.choices(
                [f"e{i}", f"e{i % 50}", "unknown", None], [80, 14, 2, 4]
            )[0],
            event_type=rng.choices([event_type, "purchase", "Refund"], [96, 2, 2])[0],
            session_id=sample_skewed_id("s", 400),
            user_id=sample_skewed_id("u", 150),
            device=rng.choice(["mobile", "desktop", "Tablet", "", None]),
            location=rng.choice(["US", "US", "US", "DE", " DE", "", None]),
            product_id=sample_skewed_id("p", 9),
            product_name=rng.choice(_NAMES),
            category=rng.choice(["Bath", "Bath", "", None]),
            price=rng.choice(
                [0.1, 0.2, 100.0, 100.0, 400.0, 19.99, 0.0, -1.0, None, None]
            ),
            ad_source=rng.choice(["search", "social", "mail", "unknown", "", None]),
            campaign_id=rng.choice(["c1", "c2", "organic", "", None]),
        )
        events.append(row)
        if i % 10 == 0:
            overrides = rng.choice(
                [
                    {},
                    {"price": 5.0},
                    {"device": "tablet"},
                    {"day": 28},
                    {"month": 2, "day": 31},
                ]
            )
            events.append({**row, **overrides})
    common_fields = {
        "user_id": "u1",
        "session_id": "s1",
        "product_id": "p1",
        "event_id": "wrong-clock",
        "price": 1.0,
    }
    for event_type in EVENT_TYPES:
        events.append(
            make_event(
                event_type, "1969-12-31 23:59:59.5", "2026-01-06", **common_fields
            )
        )
        events.append(
            make_event(event_type, "2026-03-08 09:30", "2026-01-20", **common_fields)
        )
    events.append(
        make_event(
            "purchase",
            "2026-01-13 00:00",
            **{**common_fields, "user_id": "u3", "price": float("inf")},
        )
    )
    events.append(
        make_event(
            "purchase",
            "2026-01-27 00:00",
            **{**common_fields, "user_id": "u2", "price": float("nan")},
        )
    )
    return events


def write_awkward_snapshot(output_dir: Path) -> str:
    rng = random.Random(7)
    events = _generate_events(rng)
    payloads = list(JSON_PAYLOADS)
    for row in rng.sample(events[:-1], 200):
        body = {name: row.get(name) for name in EVENT_COLUMNS}
        payloads.append(
            {
                **body,
                "timestamp": row["timestamp"].isoformat(),
                "price": rng.choice([1, 2.5, None]),
            }
        )
    message_ids = rng.sample(range(10_000), len(payloads) + len(UNDECODABLE_DATA))
    publish_times = [
        at("2026-02-02 23:00") + timedelta(minutes=30 * rng.randrange(6))
        for _ in message_ids
    ]
    messages = [
        make_message(*fields)
        for fields in zip(
            message_ids, payloads + [""] * len(UNDECODABLE_DATA), publish_times
        )
    ]
    for row, data in zip(messages[len(payloads) :], UNDECODABLE_DATA):
        row["data"] = data
    messages += rng.choices(messages, k=60)

    errors = ["broken JSON: at 3: x", "broken JSON", "Broken JSON :", ":", ""]
    timestamps = [
        at("2026-01-19") + sign * offset
        for sign in (-1, 0, 1)
        for offset in (_MICROSECOND, timedelta(days=20))
    ]
    records = [
        (i, rng.choice(timestamps), rng.choice(errors), text)
        for i, text in enumerate(JSON_PAYLOADS + JSON_PAYLOADS[::3])
    ]
    catalog = [
        (
            f"p{i}",
            rng.choice(_NAMES),
            rng.choice(["Bath", "Toys", None]),
            rng.choice([9.5, 0.0, None]),
        )
        for i in range(2, 15)
    ]
    amounts = [0.1, 0.2, -0.3, 25.0, 0.0, None]
    campaigns = [
        (source, name)
        for source in ("search", "Search", "unknown", None)
        for name in ("c1", "c9", "", None)
    ]
    spend = [
        (i, at("2026-01-05").date(), *rng.choice(campaigns), rng.choice(amounts))
        for i in range(40)
    ]
    purchase_ids = [
        row["event_id"] for row in events[:300] if row["kind"] == "purchase"
    ] + 5 * ["unknown", "never-sold", None]
    refunds = [
        (
            rng.randrange(80),
            rng.choice(purchase_ids),
            rng.choice(timestamps),
            rng.choice(amounts),
            rng.choice(timestamps[:2]),
        )
        for _ in range(200)
    ]
    return write_snapshot(
        output_dir, events, messages, records, catalog, spend, refunds
    )
