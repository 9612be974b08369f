"""Compare exact queries that have no SQL equivalent with pure Python reference implementations."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from adweir.plans import audits, cleaning, reports, reports_sql, streams
from adweir.schemas import AMOUNT_FIELDS, EVENT_SCHEMA, WINDOW_METRICS_SCHEMA
from tests import brute_force
from tests.brute_force import group_by_key, truncate_to_minute
from tests.support import (
    assert_same_rows,
    parametrize_query,
    collect_records,
    run_sql,
    read_stored_rows,
)


def assert_matches_reference(actual, expected):
    assert expected
    columns = actual.column_names
    assert_same_rows(
        actual, [{name: row[name] for name in columns} for row in expected]
    )


@pytest.fixture
def bronze(data_dir):
    rows = sorted(
        read_stored_rows(data_dir, "bronze_ad_events"), key=lambda row: row["id"]
    )
    return [row | brute_force.parse(row["raw_payload"]) for row in rows]


@pytest.fixture
def objects(bronze):
    decoded = [
        row | {"members": brute_force.load(row["raw_payload"])} for row in bronze
    ]
    return [
        row | {"payload_errors": brute_force.payload_errors(row["members"])}
        for row in decoded
        if isinstance(row["members"], dict)
    ]


@pytest.fixture
def clean_topic(data_dir):
    rows = sorted(
        read_stored_rows(data_dir, "clean_topic"), key=lambda row: row["arrival_seq"]
    )
    return [row | brute_force.parse(row["message_value"]) for row in rows]


@pytest.fixture
def timed_topic(clean_topic):
    events, max_event_time = [], brute_force.EPOCH
    for row in clean_topic:
        if row["event_time"]:
            window_start = truncate_to_minute(row["event_time"])
            time_fields = {
                "window_start": window_start,
                "newest_event_time": max_event_time,
            }
            events.append(
                row
                | time_fields
                | {"dropped": max_event_time >= window_start + timedelta(minutes=11)}
            )
            max_event_time = max(max_event_time, row["event_time"])
    return events


@parametrize_query(audits.recoverable_invalid_events)
def test_recoverable_invalid_events(result, data_dir, bronze):
    known_events = read_stored_rows(data_dir, "silver_ad_events") + [
        row for row in bronze if not row["errors"]
    ]
    seen_ids = {row["event_id"] for row in known_events}
    expected = []
    for row in bronze:
        event = brute_force.normalize(row["raw_payload"])
        if (
            event
            and not brute_force.validate_event(event)
            and event["event_id"] not in seen_ids
        ):
            seen_ids.add(event["event_id"])
            expected.append(row | event)
    assert_matches_reference(result, expected)


@parametrize_query(cleaning.reprocess_bronze)
def test_reprocess_bronze(result, bronze):
    assert_matches_reference(result, list(brute_force.classify_events(bronze)))


@parametrize_query(
    cleaning.expire_dedup_state, cutoff=datetime(2026, 3, 20, 12, tzinfo=UTC)
)
def test_expire_dedup_state(query, result, data_dir):
    events = sorted(
        read_stored_rows(data_dir, "ad_events"), key=lambda row: row["arrival_seq"]
    )
    dedup_state = {}
    for row in brute_force.classify_events(
        e | {"errors": brute_force.validate_event(e)} for e in events
    ):
        is_conversion = row["event_type"] == "conversion"
        prefix, key_column = (
            ("conversion", "conversion_id") if is_conversion else ("event", "event_id")
        )
        secondary_key = f"{prefix}:{row[key_column]}"
        if row["route"] == "clean" or row["duplicate_key_type"] == "conversion_id":
            dedup_state["event_id", row["event_id"]] = row, timedelta(hours=24)
        if row["route"] == "clean":
            dedup_state["conversion_id", secondary_key] = row, timedelta(hours=168)
    expected = [
        {
            "key_type": key_type,
            "key_value": key_value,
            "kept_seq": row["arrival_seq"],
            "expires_at": expires_at,
        }
        for (key_type, key_value), (row, retention) in dedup_state.items()
        if (expires_at := row["ingestion_time"] + retention) > query.keywords["cutoff"]
    ]
    assert_matches_reference(result, expected)


@parametrize_query(streams.clean_events_stream, waves=3)
def test_clean_events_stream(result, bronze):
    assert_matches_reference(result, list(brute_force.classify_events(bronze)))


@parametrize_query(streams.clean_events_live_broker)
def test_processing_time_ttl_does_not_expire_ids_during_short_run(result, bronze):
    century_hours = 876_000
    expected = list(brute_force.classify_events(bronze, century_hours, century_hours))
    assert_matches_reference(result, expected)


@parametrize_query(streams.campaign_metrics_stream, waves=3)
def test_campaign_metrics_stream(result, timed_topic):
    max_event_time = max(event["event_time"] for event in timed_topic)
    expected = [
        row | {"window_end": row["window_start"] + timedelta(minutes=1)}
        for row in brute_force.compute_minute_metrics(
            e for e in timed_topic if not e["dropped"]
        )
        if max_event_time >= row["window_start"] + timedelta(minutes=11)
    ]
    assert_matches_reference(result, expected)


@parametrize_query(streams.stream_late_drop, waves=3)
def test_stream_late_drop(result, timed_topic):
    expected = [event for event in timed_topic if event["dropped"]]
    assert_matches_reference(result, expected)


@parametrize_query(streams.stream_minutely_upsert, waves=3)
def test_stream_minutely_upsert(result, timed_topic):
    expected = brute_force.compute_minute_metrics(timed_topic)
    assert_matches_reference(result, expected)


@parametrize_query(streams.stream_silver_insert, waves=3)
def test_stream_silver_insert(result, clean_topic):
    events_by_id = group_by_key(clean_topic, lambda event: event["event_id"])
    deduplicated = [
        events[0] for event_id, events in events_by_id.items() if event_id is not None
    ]
    expected = [
        event | {name: event[name] or 0 for name in AMOUNT_FIELDS}
        for event in deduplicated
    ]
    assert_matches_reference(result, expected)


@parametrize_query(reports.encode_clean_messages)
def test_clean_messages_decode_to_stored_events(result, data_dir):
    decoded = []
    for row in collect_records(result):
        fields = brute_force.load(row["message_value"])
        assert list(fields) == list(EVENT_SCHEMA)
        assert (row["event_id"], row["message_key"]) == (
            fields["event_id"],
            fields["user_id"],
        )
        assert isinstance(fields["cost"], brute_force.RawJsonNumber)
        assert fields["event_time"].endswith("Z")
        decoded.append(brute_force.parse(row["message_value"]))

    datasets = (decoded, read_stored_rows(data_dir, "silver_ad_events"))
    assert_same_rows(
        *(
            [{name: row[name] for name in EVENT_SCHEMA} for row in rows]
            for rows in datasets
        )
    )


@parametrize_query(reports.encode_metric_messages)
def test_metric_messages_decode_to_latest_minutely_metrics(result, data_dir):
    parsers = {
        "timestamp": datetime.fromisoformat,
        "double": float,
        "bigint": int,
        "string": str,
    }
    decoded = []
    for row in collect_records(result):
        assert row["message_key"] == f"{row['campaign_id']}|{row['advertiser_id']}"
        fields = json.loads(row["message_value"], parse_float=Decimal)
        decoded.append(
            {
                k: parsers.get(WINDOW_METRICS_SCHEMA[k], Decimal)(v)
                for k, v in fields.items()
            }
        )

    statement = f"SELECT {', '.join(WINDOW_METRICS_SCHEMA)} FROM ({reports_sql.COMPACT_MINUTELY_METRICS})"
    assert_same_rows(decoded, run_sql(data_dir, statement))
