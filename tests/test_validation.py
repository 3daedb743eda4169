"""Tests for message validation. All messages are synthetic, and the invalid ones are deliberately corrupted."""

import base64
import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, unix_micros

from shoplake.ingestion import queries
from shoplake.ingestion.validation import (
    ADDRESS_COLUMNS,
    to_raw_tables,
    decode_and_validate,
    get_rejected_records,
)
from shoplake.schema import EVENT_COLUMNS
from shoplake.sources import snapshot, topic
from tests.awkward import JSON_PAYLOADS
from tests.brute_force import classify_message
from tests.builders import at, make_payload, make_df, make_message, make_topic_df
from tests.compare import assert_same_rows, collect_rows

VALIDATION_CASES = [
    (make_payload("e"), "accepted"),
    (make_payload("e", event_type="refund", price="free"), "accepted"),
    (make_payload("e", event_type="0"), "accepted"),
    (b"\xff\xfe", "undecodable"),
    ("", "not_object"),
    ("[1]", "not_object"),
    (json.dumps(make_payload("e"))[:-1], "not_object"),
    (json.dumps(make_payload("e")) * 2, "not_object"),
    (str(make_payload("e")), "not_object"),
    (make_payload("e", price=float("nan")), "not_object"),
    ({"event_type": "page_view"}, "missing_field"),
    (
        {"event_type": "page_view", "context": {"timestamp": "2026-01-19"}},
        "missing_field",
    ),
    (make_payload("e", timestamp=""), "missing_field"),
    (make_payload("e", event_type=0), "missing_field"),
    (make_payload("e", event_type=False), "missing_field"),
    (
        '{"event_type": "purchase", "timestamp": "2026-01-19", "timestamp": null}',
        "missing_field",
    ),
    (make_payload("e", timestamp=1768824000), "bad_timestamp"),
    (make_payload("e", timestamp="2026-02-30"), "bad_timestamp"),
    (make_payload("e", timestamp="2026-1-9"), "bad_timestamp"),
    (make_payload("e", timestamp=" 2026-01-19"), "bad_timestamp"),
    (make_payload("e", timestamp="2026-01-19T24:00"), "bad_timestamp"),
]


def make_numbered_messages_df(spark, payloads):
    return make_topic_df(
        spark,
        [
            make_message(message_id, payload)
            for message_id, payload in enumerate(payloads)
        ],
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_assigns_expected_verdicts(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    validated_df = decode_and_validate(
        make_numbered_messages_df(session, [payload for payload, _ in VALIDATION_CASES])
    ).orderBy("message_id")
    assert collect_rows(validated_df.select("verdict")) == [
        (verdict,) for _, verdict in VALIDATION_CASES
    ]


def test_validation_matches_python_parsers_on_fuzzed_messages(spark):
    rng = random.Random(2)
    mutation_bytes = [
        bytes([byte])
        for byte in b'0123456789{}[]",:.+-=/\\ \t\r\n\x00\x0c\x7f\xc3\xffeETZu'
    ] + 9 * [b""]

    def mutate(content: bytes, num_mutations: int) -> bytes:
        for _ in range(num_mutations):
            position = rng.randint(0, len(content))
            content = (
                content[:position]
                + rng.choice(mutation_bytes)
                + content[position + rng.randint(0, 1) :]
            )
        return content

    payloads = (
        mutate(rng.choice(JSON_PAYLOADS).encode(), rng.choice([1, 1, 1, 2, 3]))
        for _ in range(60_000)
    )
    encoded_payloads = [
        mutate(base64.b64encode(payload), rng.choice([0] * 9 + [1, 4])).decode(
            "latin-1"
        )
        for payload in payloads
    ]
    validated_df = decode_and_validate(
        make_topic_df(
            spark,
            [
                (message_id, at("2026-02-02"), data)
                for message_id, data in enumerate(encoded_payloads)
            ],
        )
    )
    results = collect_rows(
        validated_df.select("message_id", "verdict", unix_micros("occurred_at"))
    )
    assert len(results) == len(encoded_payloads)
    assert not [
        (encoded_payloads[message_id], *result)
        for message_id, *result in results
        if tuple(result) != classify_message(encoded_payloads[message_id])
    ]


def test_partition_uses_local_date_and_event_time_uses_utc(spark):
    payloads = [
        make_payload("west", "2026-01-19T23:30:00-05:00"),
        make_payload("fine", "2026-01-19 10:00:00.123456999Z"),
        {"event_type": "purchase", "timestamp": "2026-01-19"},
    ]
    assert_same_rows(
        decode_and_validate(make_numbered_messages_df(spark, payloads)).select(
            *ADDRESS_COLUMNS
        ),
        [
            ("purchase", "west", date(2026, 1, 19), at("2026-01-20 04:30")),
            ("purchase", "fine", date(2026, 1, 19), at("2026-01-19 10:00:00.123456")),
            ("purchase", "unknown", date(2026, 1, 19), at("2026-01-19 00:00")),
        ],
    )


def test_rejected_records_retain_payload_when_decodable(spark):
    rejected_df = get_rejected_records(
        decode_and_validate(
            make_numbered_messages_df(
                spark, [make_payload("sound"), '{"event_type": "x"}', b"\xff", ""]
            )
        )
    )
    assert_same_rows(
        rejected_df.select("error", "payload"),
        [
            ("Missing 'timestamp' or 'event_type'", '{"event_type": "x"}'),
            ("Data is not base64 of UTF-8 text", "Unknown payload"),
            ("Text is not exactly one JSON object", ""),
        ],
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        make_payload("a", price="12.5", user_id=77, device="mobile"),
        make_payload("b", price=12, user_id={"id": 1}),
    ]
    purchases_df = to_raw_tables(make_numbered_messages_df(spark, payloads)).purchases
    assert_same_rows(
        purchases_df.select("event_id", "price", "user_id", "device"),
        [("a", None, "77", "mobile"), ("b", 12.0, '{"id":1}', None)],
    )


@pytest.mark.parametrize("size", ["medium", "awkward"])
def test_published_messages_decode_to_source_events(spark, snapshots, size):
    def decode(data: str) -> tuple:
        fields = json.loads(base64.b64decode(data, validate=True))
        assert None not in fields.values() and set(fields) <= set(EVENT_COLUMNS)
        fields["timestamp"] = at(fields["timestamp"].removesuffix("Z"))
        # NaN and Infinity are not valid JSON numbers, so they are serialized as strings.
        if fields.get("price") in ("NaN", "Infinity"):
            fields["price"] = float(fields["price"])
        return tuple(fields.get(name) for name in EVENT_COLUMNS)

    published_rows = collect_rows(
        queries.publish_events(spark, snapshots[size]).select("data")
    )
    events_df = (
        snapshot.raw_tables(spark, snapshots[size])
        .events(type_column="table")
        .select(*EVENT_COLUMNS)
    )
    assert_same_rows([decode(data) for (data,) in published_rows], events_df)


def test_parses_valid_envelopes_and_rejects_malformed_ones(spark):
    valid_message = {
        "data": make_message(0, make_payload("e"))["data"],
        "messageId": "41",
        "publishTime": "2026-02-02T10:00:00.5Z",
    }
    lines_df = make_df(
        spark,
        [(json.dumps({"message": valid_message}),), ('{"message": 5}',), ("torn",)],
        "value string",
    )
    validated_df = decode_and_validate(topic.from_envelopes(lines_df))
    assert_same_rows(
        validated_df.select("verdict"),
        [("accepted",), ("undecodable",), ("undecodable",)],
    )
    accepted_df = validated_df.where(col("verdict") == "accepted").select(
        "message_id", "publish_time"
    )
    assert collect_rows(accepted_df) == [(41, at("2026-02-02 10:00:00.5"))]


def test_kafka_records_become_messages_in_offset_order(spark):
    value = json.dumps(make_payload("e", note="long " * 50)).encode()
    timestamp = at("2026-02-02")
    rows = [(value, 1, 7, timestamp), (value, 2, 7, timestamp), (None, 1, 8, timestamp)]
    kafka_df = make_df(
        spark, rows, "value binary, partition int, offset bigint, timestamp timestamp"
    )
    results = collect_rows(
        decode_and_validate(topic.from_kafka(kafka_df))
        .select("message_id", "verdict")
        .orderBy("message_id")
    )
    assert list(dict(results).values()) == ["accepted", "accepted", "undecodable"]
