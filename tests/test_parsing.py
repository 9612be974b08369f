"""Tests for JSON message parsing and validation. Malformed payloads are intentional."""

from decimal import Decimal
from random import Random

import pytest
from adweir.operators.parsing import MISSING_EVENT_ERROR, UNPARSABLE_ERROR, parse_events
from adweir.operators.validation import with_validation_errors
from adweir.schemas import DECODED_EVENT_SCHEMA, EVENT_SCHEMA, IDENTITY_FIELDS
from tests.support import (
    START,
    at,
    make_event,
    create_df,
    create_messages_df,
    payload,
    collect_records,
)

BASE_EVENT = make_event(1)
PARSE_FAILURE = object()


def run(spark, operator, payloads):
    return collect_records(
        operator(create_messages_df(spark, payloads), "message_value").orderBy(
            "arrival_seq"
        )
    )


def make_payload_with_raw_field(name, raw_value):
    """Return the base event's JSON with a duplicate field appended, using ``raw_value`` verbatim."""
    return f'{payload(BASE_EVENT)[:-1]}, "{name}": {raw_value}}}'


@pytest.mark.parametrize(
    ("name", "cases"),
    [
        (
            "cost",
            {
                '"1.250000"': Decimal("1.25"),
                "123456789012.345678": Decimal("123456789012.345678"),
                '"0.0000005"': Decimal("0.000001"),
                '"0.00000049"': 0,
                '"25e-1"': Decimal("2.5"),
                "0e99": 0,
                "1e-999999999": 0,
                '""': None,
                "null": None,
                '"999999999999.9999995"': PARSE_FAILURE,
                "1e999999999": PARSE_FAILURE,
                '"1,000"': PARSE_FAILURE,
                '"1d"': PARSE_FAILURE,
                '"NaN"': PARSE_FAILURE,
                "true": PARSE_FAILURE,
                "[1]": PARSE_FAILURE,
            },
        ),
        (
            "event_time",
            {
                '"2026-05-19T17:00:00+09:00"': START,
                '"2026-05-19T08:00:00.123456789Z"': at(microseconds=123456),
                "1779177600": START,
                "1779177600.0000019": at(microseconds=1),
                "1.7791776e9": START,
                '""': None,
                '"1779177600"': PARSE_FAILURE,
                "1779177600000": PARSE_FAILURE,
                '"2026-05-19T08:00:00"': PARSE_FAILURE,
                '"2026-05-19"': PARSE_FAILURE,
                '"2026-02-30T08:00:00Z"': PARSE_FAILURE,
                '"2026-05-19T25:00:00Z"': PARSE_FAILURE,
                r'"2026-05-19T08:00:00Z\n"': PARSE_FAILURE,
            },
        ),
        (
            "category",
            {
                '" padded "': " padded ",
                '""': "",
                '"null"': "null",
                '":1"': ":1",
                '"#null"': "#null",
                '"#:x"': "#:x",
                '"[1]"': "[1]",
                r'"\u007b}"': "{}",
                " \n true ": "true",
                r'"a\"\\: 1, \u00e9\ud83d\udc3e"': 'a"\\: 1, é🐾',
                "1.50": "1.50",
                "12345678901234567890123": "12345678901234567890123",
                "false": "false",
                "null": None,
                '"' + r"x\n" * 50_000 + '"': "x\n" * 50_000,
                "{}": PARSE_FAILURE,
                '["a"]': PARSE_FAILURE,
                "012": PARSE_FAILURE,
            },
        ),
    ],
)
def test_parses_or_rejects_values_by_field_type(spark, name, cases):
    rows = run(
        spark,
        parse_events,
        [make_payload_with_raw_field(name, raw_value) for raw_value in cases],
    )

    assert [PARSE_FAILURE if row["parse_error"] else row[name] for row in rows] == list(
        cases.values()
    )
    assert all(
        row[field] is None
        for row in rows
        if row["parse_error"]
        for field in EVENT_SCHEMA
    )


def test_field_names_are_case_sensitive_top_level_and_unescaped(spark):
    raw_payload = r'{"Ad_Id": "x", "sdk": {"os": "y"}, "user\u005fid": "u", "_malformed": 1, "_seal": 2}'

    (row,) = run(spark, parse_events, [raw_payload])

    assert row["parse_error"] is None
    assert {name: row[name] for name in EVENT_SCHEMA if row[name] is not None} == dict(
        user_id="u", cost=0, revenue=0
    )


def test_only_json_null_is_reported_as_missing_event(spark):
    rows = run(spark, parse_events, ["null", " null\n", '"null"', "", "{}", " { } "])

    expected = [
        MISSING_EVENT_ERROR,
        MISSING_EVENT_ERROR,
        UNPARSABLE_ERROR,
        UNPARSABLE_ERROR,
        None,
        None,
    ]
    assert [row["parse_error"] for row in rows] == expected


def test_reports_all_validation_errors_in_rule_order(spark):
    negative_amount = Decimal("-0.01")
    events = [
        make_event(1, event_id="\xa0"),
        dict.fromkeys(EVENT_SCHEMA) | {"arrival_seq": 2},
        make_event(
            3,
            "Click",
            ad_id="\u3000\x1f",
            cost=negative_amount,
            conversion_value=negative_amount,
        ),
        make_event(4, "conversion", conversion_id=" ", revenue=negative_amount),
    ]

    rows = collect_records(
        with_validation_errors(create_df(spark, events, DECODED_EVENT_SCHEMA)).orderBy(
            "arrival_seq"
        )
    )

    assert [row["errors"] for row in rows] == [
        [],
        [f"{name} is required" for name in (*IDENTITY_FIELDS, "cost", "revenue")],
        [
            "ad_id is required",
            "event_type must be one of: impression, click, conversion",
            "cost must be greater than or equal to 0",
            "conversion_value must be greater than or equal to 0",
        ],
        [
            "revenue must be greater than or equal to 0",
            "conversion_id is required for conversion events",
        ],
    ]
