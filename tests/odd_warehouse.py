"""Generate a small warehouse of edge cases: ties, boundary values, nulls and hot keys.

All rows are synthetic, and many JSON payloads are deliberately malformed.
"""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq

from adweir import schemas
from tests.support import create_arrow_table, make_event, payload

BASE_TIME = datetime(2026, 3, 2, 23, 30, tzinfo=UTC)

_TIME_STEPS = [
    0,
    0,
    0,
    1e-6,
    1e-3,
    1,
    1,
    5,
    5,
    20,
    59.999999,
    60,
    600,
    1800,
    3600,
    7200,
]
_DELAYS = [0] * 12 + [
    1e-6,
    30,
    599.999,
    600,
    600.000001,
    600.001,
    660,
    1800,
    86_400,
    604_800,
]
_AMOUNTS = [
    Decimal(text) for text in ("0", "0", "0.000001", "0.25", "1", "3.333333", "120")
]
_LABELS = [
    None,
    "",
    "feed",
    "feed",
    "feed",
    "FEED",
    "feed ",
    "video",
    "video",
    "정원",
    'a"\\b',
]
_INVALID_VALUES = {
    "event_id": [None, "", " \t", "\xa0"],
    "event_type": [None, "", "view", "Click", " click"],
    "event_time": [None],
    "ingestion_time": [None],
    "user_id": [None, "\u3000"],
    "campaign_id": [None, ""],
    "ad_id": [None, "\x1c"],
    "advertiser_id": [None, " "],
    "cost": [None, Decimal("-0.000001")],
    "revenue": [None, Decimal(-5)],
    "conversion_id": [None, " "],
    "conversion_value": [Decimal(-1)],
}
_JSON_VALUES = {
    ("event_time", "ingestion_time"): [
        '"2026-03-03"',
        '"2026-03-03T10:00:00"',
        '"20260303T100000Z"',
        '"2026-03-03T05:30:00.1234567+05:30"',
        '"2026-02-30T10:00:00Z"',
        "1772494200",
        "1772494200.25",
        '"1772494200"',
        '""',
        "null",
        "true",
    ],
    schemas.MONEY_FIELDS: [
        "0.1234565",
        '"2.5e-3"',
        "1E2",
        '"-0.0000001"',
        "-0.0",
        '"1,000"',
        '"NaN"',
        '"-Infinity"',
        "NaN",
        "1e13",
        '""',
        "null",
        "false",
        '{"amount": 1}',
    ],
    ("ad_id", "os"): ["17", '""', '" "', "null", r'"\u00e9\n"'],
    ("extra", "Cost", "", "é:", 'a"'): [
        '{"user_id": null, "x": [1, {"y": ":"}]}',
        '["a", ":1"]',
        '"[text]"',
        "1.50",
        "true",
        "null",
    ],
}
_MALFORMED_PAYLOADS = [
    "null",
    " null ",
    "12",
    '"text"',
    "{}",
    "[]",
    "plain text",
    "{'user_id': 'u1'}",
]


def write_edge_case_warehouse(output_dir, seed=0, size=900):
    """Write all warehouse tables to ``output_dir`` as Parquet files."""
    rng = Random(seed)
    silver_events = _generate_events(rng, size)
    late_events = [
        _inject_invalid_values(rng, row, "event_id", "user_id", "event_type")
        | {"watermark_time": row["event_time"], "detected_at": row["ingestion_time"]}
        for row in _generate_events(rng, size // 3)
    ]
    raw_events = [
        _inject_invalid_values(rng, row, *_INVALID_VALUES)
        for row in _generate_events(rng, size)
    ]
    tables = {
        "ad_events": (raw_events, schemas.DECODED_EVENT_SCHEMA),
        "bronze_ad_events": (
            [_make_bronze_row(rng, row) for row in raw_events],
            schemas.BRONZE_SCHEMA,
        ),
        "clean_topic": (
            [row | {"message_value": _make_payload(rng, row)} for row in raw_events],
            schemas.MESSAGE_SCHEMA,
        ),
        "silver_ad_events": (silver_events, schemas.SILVER_SCHEMA),
        "silver_late_events": (late_events, schemas.LATE_EVENT_SCHEMA),
        "silver_invalid_events": (
            [_make_rejected_row(rng, row) for row in raw_events[::4]],
            schemas.INVALID_EVENT_SCHEMA,
        ),
        "silver_duplicate_events": (
            [_make_rejected_row(rng, row) for row in raw_events[::5]] * 2,
            schemas.DUPLICATE_EVENT_SCHEMA,
        ),
    }
    for name, window_size, schema in (
        (
            "gold_campaign_metrics_minutely",
            timedelta(minutes=1),
            schemas.CAMPAIGN_WINDOW_SCHEMA,
        ),
        (
            "gold_campaign_metrics_hourly",
            timedelta(hours=1),
            schemas.CAMPAIGN_WINDOW_SCHEMA,
        ),
        (
            "gold_campaign_metrics_daily",
            timedelta(days=1),
            schemas.CAMPAIGN_DAILY_SCHEMA,
        ),
        (
            "gold_advertiser_mart_daily",
            timedelta(days=1),
            schemas.ADVERTISER_DAILY_SCHEMA,
        ),
    ):
        tables[name] = (
            [_make_metric_version(rng, seq, window_size) for seq in range(size // 2)],
            schema,
        )
    tables["bronze_broker_events"] = (
        [_make_fetched_row(rng, row) for row in raw_events],
        schemas.FETCHED_SCHEMA,
    )
    for name, (rows, schema) in tables.items():
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(
            create_arrow_table(shuffled, schema), f"{output_dir}/{name}.parquet"
        )


def _sample_skewed_value(rng, prefix, cardinality):
    """Sample a prefixed ID, returning the same hot key about a third of the time."""
    return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _sample_campaign(rng):
    """Sample a composite campaign key. Two of the keys collide if concatenated with ``|``."""
    pairs = [("c1", "a1")] * 3 + [
        ("c1", "a2"),
        ("C1", "a1"),
        ("c|x", "a"),
        ("c", "x|a"),
    ]
    return dict(zip(schemas.CAMPAIGN_KEY, rng.choice(pairs)))


def _generate_events(rng, count):
    rows, now, seq = [], BASE_TIME, 0
    for _ in range(count):
        now += timedelta(
            seconds=86_400 if rng.random() < 0.008 else rng.choice(_TIME_STEPS)
        )
        seq += rng.choice([1, 1, 2, 10**11])
        event_type = rng.choice(
            ["impression", "impression", "click", "click", "conversion"]
        )
        has_conversion_id = event_type == "conversion" or rng.random() < 0.03
        candidate_click_ids = [None, "", "e-1"] + [
            prev_row["event_id"] for prev_row in rows[-9:]
        ]
        row = make_event(
            seq,
            event_type,
            now - timedelta(seconds=rng.choice(_DELAYS)),
            event_id=_sample_skewed_value(rng, "e", 2 * count),
            ingestion_time=now
            - timedelta(seconds=rng.choice([0] * 8 + [1, 3600, 86_400])),
            user_id=_sample_skewed_value(rng, "u", 60),
            session_id=rng.choice(
                [None, "", *[_sample_skewed_value(rng, "s", 4 * count)] * 8]
            ),
            ad_id=_sample_skewed_value(rng, "ad", 5),
            cost=rng.choice(_AMOUNTS),
            revenue=rng.choice(_AMOUNTS),
            conversion_id=(
                _sample_skewed_value(rng, "e", count // 3)
                if has_conversion_id
                else None
            ),
            attributed_click_id=rng.choice(candidate_click_ids),
            **{name: rng.choice(_LABELS) for name in schemas.DIMENSIONS},
            **_sample_campaign(rng),
        )
        for _ in range(12 if rng.random() < 0.01 else 1):
            seq += 1
            rows.append(row | {"id": seq, "arrival_seq": seq})
    return rows


def _inject_invalid_values(rng, row, *fields):
    invalid_fields = rng.sample(fields, rng.choice([0] * 8 + [1, 3]))
    return row | {name: rng.choice(_INVALID_VALUES[name]) for name in invalid_fields}


def _make_payload(rng, row):
    text = payload(row, without=rng.choice([[]] * 12 + [["cost"], ["revenue", "os"]]))
    if rng.random() < 0.25:
        field_names, json_literals = rng.choice(list(_JSON_VALUES.items()))
        return f"{text[:-1]}, {json.dumps(rng.choice(field_names))} : {rng.choice(json_literals)}}}"
    if rng.random() < 0.06:
        return rng.choice(
            [*_MALFORMED_PAYLOADS, text[:-9], text + " x", text + text, f"[{text}]"]
        )
    return text


def _make_bronze_row(rng, row):
    return row | {
        "raw_payload": _make_payload(rng, row),
        "source_file": rng.choice(
            [
                None,
                _sample_skewed_value(rng, "f", 200),
                _sample_skewed_value(rng, "f", 200),
            ]
        ),
        "source_line_number": rng.choice([None, *range(1, 20)]),
        "collector_run_id": rng.choice([None, "r1", "r2", "R2"]),
        "kafka_key": row["user_id"],
        "kafka_topic": rng.choice([None, "raw", "raw", "RAW"]),
        "kafka_partition": rng.choice([None, 0, 0, 1]),
        "kafka_offset": rng.choice([None, 2**33, *range(150)]),
        "loaded_at": row["processed_at"],
    }


def _make_fetched_row(rng, row):
    return _make_bronze_row(rng, row) | {
        "kafka_topic": rng.choice(["raw", "raw", "RAW"]),
        "kafka_partition": rng.choice([0, 0, 1]),
        "kafka_offset": rng.choice([2**33, *range(300)]),
        "kafka_timestamp": BASE_TIME + timedelta(seconds=int(rng.expovariate(0.1))),
    }


def _make_rejected_row(rng, row):
    reasons = [None, "first", "First", "second"]
    prefixes = ["e", "event:e", "conversion:e"]
    return row | {
        "validation_errors": rng.choices(reasons, k=rng.randrange(4)),
        "duplicate_key_type": rng.choice(["event_id", "conversion_id", "other"]),
        "duplicate_key_value": _sample_skewed_value(rng, rng.choice(prefixes), 300),
        "detected_at": row["processed_at"],
    }


def _make_metric_version(rng, seq, window_size):
    day = timedelta(days=1)
    start = (
        datetime(2026, 3, 10, tzinfo=UTC)
        - rng.randrange(-3, 25 if window_size == day else 9) * day
    )
    start += rng.choice([0, 1, 2, 32, 63, 95, 1439]) * window_size % day
    return {
        "insert_seq": seq * 7,
        "metric_date": start.date(),
        "window_start": start,
        "window_end": start + window_size,
        **_sample_campaign(rng),
        "campaign_count": 1,
        **{name: rng.choice([0, 0, 1, 2, 9]) for name in schemas.COUNT_FIELDS},
        **{
            name: rng.choice([0, 0, 0.5, 1 / 3, 1, -0.7])
            for name in ("ctr", "cvr", "roas")
        },
        **{
            name: rng.choice([*_AMOUNTS, Decimal(-1)]) for name in schemas.AMOUNT_FIELDS
        },
        "updated_at": start + rng.choice([0, 0, 0, 1, 1, 2]) * timedelta(hours=14),
    }
