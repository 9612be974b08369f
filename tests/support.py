"""Helpers for building test data and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adweir.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, METRICS_SCHEMA

START = datetime(2026, 5, 19, 8, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "array<string>": pa.list_(pa.string()),
}


class Crash(Exception):
    """Raised to simulate a process crash."""


def crash_after(target, name):
    """Return a patch that makes ``target.<name>`` run to completion and then raise ``Crash``."""
    original = getattr(target, name)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise Crash

    return patch.object(target, name, call_then_crash)


def parametrize_query(query_fn, **options):
    """Parametrize a test with the query that the ``result`` fixture runs."""
    return pytest.mark.parametrize(
        "query", [partial(query_fn, **options)], ids=[query_fn.__name__]
    )


def at(**offset):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def make_event(number, event_type="impression", time=START, **overrides):
    """Build a valid event. ``number`` sets ``arrival_seq``, ``id`` and the default ID suffixes."""
    defaults = dict.fromkeys(EVENT_SCHEMA) | {
        "arrival_seq": number,
        "id": number,
        "event_id": f"e{number}",
        "event_type": event_type,
        "event_time": time,
        "ingestion_time": time,
        "processed_at": time,
        "user_id": "u1",
        "campaign_id": "c1",
        "ad_id": "ad1",
        "advertiser_id": "a1",
        "cost": Decimal(1),
        "revenue": Decimal(0),
        "conversion_id": f"v{number}" if event_type == "conversion" else None,
    }
    return defaults | overrides


def make_minute_metrics(start, **overrides):
    """Build one version of a campaign's one-minute metrics. Measures and rates default to 0."""
    end = start + timedelta(minutes=1)
    defaults = dict.fromkeys(METRICS_SCHEMA, 0) | {
        "metric_date": start.date(),
        "window_start": start,
        "window_end": end,
        "campaign_id": "c1",
        "advertiser_id": "a1",
        "updated_at": end,
        "insert_seq": 1,
    }
    return defaults | overrides


def payload(event, without=(), **overrides):
    """Serialize an event to JSON, omitting the fields in ``without`` and applying overrides."""

    def serialize_value(value):
        return value.isoformat() if isinstance(value, datetime) else str(value)

    fields = {name: event[name] for name in EVENT_SCHEMA if name not in without}
    return json.dumps(fields | overrides, default=serialize_value)


def create_arrow_table(records, schema):
    """Create an Arrow table with the given schema from dictionaries."""
    return pa.Table.from_pylist(
        list(records),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(spark, records, schema):
    """Create a DataFrame with the given schema from dictionaries."""
    return spark.createDataFrame(create_arrow_table(records, schema))


def create_messages_df(spark, texts, first_seq=0):
    """Create a DataFrame of messages with consecutive sequence numbers, one per text."""
    records = [
        {"arrival_seq": seq, "message_value": text}
        for seq, text in enumerate(texts, first_seq)
    ]
    return create_df(spark, records, MESSAGE_SCHEMA)


def collect_records(data):
    """Collect a DataFrame or Arrow table as dictionaries, with timestamps in UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    utc_fields = [
        (
            field.with_type(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def values(data, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    records = collect_records(data.select(list(columns)))
    sorted_rows = sorted((tuple(row.values()) for row in records), key=_order)
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def read_stored_rows(data_dir, table):
    """Read the rows of a Parquet table without Spark."""
    return collect_records(pq.read_table(f"{data_dir}/{table}.parquet"))


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in a warehouse directory and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return collect_records(connection.sql(statement).to_arrow_table())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs have the same columns and rows, ignoring row order."""
    actual, expected = (
        x if isinstance(x, list) else collect_records(x) for x in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    is_float = {
        name: any(isinstance(row[name], float) for row in actual + expected)
        for name in actual[0]
    }
    columns = sorted(is_float, key=is_float.get)
    sorted_inputs = [
        sorted(x, key=lambda row: _order(map(row.get, columns)))
        for x in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_inputs):
        for name in columns:
            assert _values_equal(
                actual_row[name], expected_row[name], tolerance
            ), f"{name}: {actual_row} != {expected_row}"


def _values_equal(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def _order(row):
    return [(value is not None, value) for value in row]
