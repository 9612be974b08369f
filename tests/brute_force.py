"""Row-by-row Python reference for the JSON and routing rules, used to verify the Spark versions."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from adweir.schemas import (
    AMOUNT_FIELDS,
    EVENT_SCHEMA,
    EVENT_TYPES,
    IDENTITY_FIELDS,
    MONEY_FIELDS,
    TIME_FIELDS,
)

NOT_JSON = object()
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_NUMERAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INVALID_EVENT_TYPE_ERROR = "event_type must be one of: impression, click, conversion"
_MISSING_CONVERSION_ID_ERROR = "conversion_id is required for conversion events"


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def load(text):
    """Parse strict JSON, returning ``NOT_JSON`` if the text is invalid."""
    try:
        return json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        return NOT_JSON


def is_string(value):
    """Return whether the value is a JSON string."""
    return isinstance(value, str) and not isinstance(value, RawJsonNumber)


def validate_line(line):
    """Return the ingestion validation error and message key for a stripped line."""
    value = load(line)
    if value is NOT_JSON:
        return "invalid JSON", None
    if not isinstance(value, dict):
        return "record must be a JSON object", None
    if value.get("user_id") in (None, ""):
        return "user_id is required for Kafka message key", None
    return None, value["user_id"]


def parse_iso_datetime(value):
    """Parse an ISO date with optional time and offset to an aware datetime, or return ``None``."""
    try:
        timestamp = datetime.fromisoformat(value) if is_string(value) else None
    except ValueError:
        return None
    return timestamp and (
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def round_money(amount):
    """Round to six decimal places; raise ``ValueError`` if the amount overflows the stored type."""
    if abs(amount) >= Decimal("999999999999.9999995"):
        raise ValueError(amount)
    return amount.quantize(Decimal("0.000001"), ROUND_HALF_UP)


def parse(text):
    """Return a message's event fields, its ``parse_error``, and the cleaning job's ``errors``."""
    value = load(text)
    try:
        if not isinstance(value, dict):
            raise ValueError(text)
        payload = dict.fromkeys(AMOUNT_FIELDS, "0") | value
        unrounded_event = {
            name: _parse_field(name, payload.get(name)) for name in EVENT_SCHEMA
        }
        rounded_amounts = {
            name: round_money(unrounded_event[name])
            for name in MONEY_FIELDS
            if unrounded_event[name] is not None
        }
    except (ValueError, OverflowError):
        error = "event is required" if value is None else "event could not be parsed"
        return dict.fromkeys(EVENT_SCHEMA) | {"parse_error": error, "errors": [error]}
    return (
        unrounded_event
        | rounded_amounts
        | {"parse_error": None, "errors": validate_event(unrounded_event)}
    )


def validate_event(event):
    """Return the validation errors for a typed event."""
    errors = [
        f"{name} is required" for name in IDENTITY_FIELDS if _is_blank(event[name])
    ]
    if not _is_blank(event["event_type"]) and event["event_type"] not in EVENT_TYPES:
        errors.append(_INVALID_EVENT_TYPE_ERROR)
    for name in AMOUNT_FIELDS:
        if event[name] is None:
            errors.append(f"{name} is required")
        elif event[name] < 0:
            errors.append(f"{name} must be greater than or equal to 0")
    if event["event_type"] == "conversion" and _is_blank(event["conversion_id"]):
        errors.append(_MISSING_CONVERSION_ID_ERROR)
    if (event["conversion_value"] or 0) < 0:
        errors.append("conversion_value must be greater than or equal to 0")
    return errors


def payload_errors(payload):
    """Validate a JSON object against the producer schema and return the errors."""
    present_fields = {
        name: value for name, value in payload.items() if value not in (None, "")
    }
    errors = [
        f"{name} is required"
        for name in (*IDENTITY_FIELDS, *AMOUNT_FIELDS)
        if name not in present_fields
    ]
    if present_fields.get("event_type", "click") not in EVENT_TYPES:
        errors.append(_INVALID_EVENT_TYPE_ERROR)
    for name in TIME_FIELDS:
        if name in present_fields and not parse_iso_datetime(present_fields[name]):
            errors.append(f"{name} must be a valid ISO-8601 datetime")
    errors += _validate_money(present_fields, "cost") + _validate_money(
        present_fields, "revenue"
    )
    if (
        present_fields.get("event_type") == "conversion"
        and "conversion_id" not in present_fields
    ):
        errors.append(_MISSING_CONVERSION_ID_ERROR)
    return errors + _validate_money(present_fields, "conversion_value")


def normalize(text):
    """Convert a payload to a typed event, or return ``None`` if it violates the producer schema."""
    payload = load(text)
    if not isinstance(payload, dict) or payload_errors(payload):
        return None
    event = {
        name: None if payload.get(name) == "" else payload.get(name)
        for name in EVENT_SCHEMA
    }
    try:
        rounded_amounts = {
            name: round_money(Decimal(event[name]))
            for name in MONEY_FIELDS
            if event[name]
        }
    except ValueError:
        return None
    return (
        event
        | rounded_amounts
        | {name: parse_iso_datetime(event[name]) for name in TIME_FIELDS}
    )


def classify_events(events, event_ttl_hours=24, conversion_ttl_hours=168):
    """Yield each event with its routing fields. Input must be in arrival order, with ``errors``."""
    max_event_time, expiry_by_key = None, {}
    for event in events:
        routing = dict.fromkeys(
            ["watermark_time", "duplicate_key_type", "duplicate_key_value"]
        )
        routing |= {"route": "clean", "errors": event["errors"] or None}
        if event["errors"]:
            yield event | routing | {"route": "invalid"}
            continue
        event_time = event["event_time"] - timedelta(
            microseconds=event["event_time"].microsecond % 1000
        )
        if max_event_time and max_event_time - event_time > timedelta(minutes=10):
            routing |= {
                "route": "late",
                "watermark_time": max_event_time - timedelta(milliseconds=600_001),
            }
        else:
            is_conversion = event["event_type"] == "conversion"
            format_conversion_key = (
                "conversion:{conversion_id}" if is_conversion else "event:{event_id}"
            ).format
            for key_type, key, ttl_hours in (
                ("event_id", event["event_id"], event_ttl_hours),
                ("conversion_id", format_conversion_key(**event), conversion_ttl_hours),
            ):
                if (key_type, key) in expiry_by_key and event[
                    "ingestion_time"
                ] < expiry_by_key[key_type, key]:
                    routing["route"] = "duplicate"
                    routing |= {
                        "duplicate_key_type": key_type,
                        "duplicate_key_value": key,
                    }
                    break
                expiry_by_key[key_type, key] = event["ingestion_time"] + timedelta(
                    hours=ttl_hours
                )
        max_event_time = max(max_event_time or event_time, event_time)
        yield event | routing


def truncate_to_minute(timestamp):
    """Truncate a timestamp to the start of its UTC minute."""
    return timestamp.astimezone(UTC).replace(second=0, microsecond=0)


def group_by_key(rows, key):
    """Group rows into lists by the result of ``key(row)``."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def compute_metrics(events):
    """Compute the metric columns for a group of events."""
    impressions, clicks, conversions = (
        sum(event["event_type"] == event_type for event in events)
        for event_type in EVENT_TYPES
    )
    cost, revenue = (
        sum(event[name] or 0 for event in events) for name in AMOUNT_FIELDS
    )
    return {
        "impressions": impressions,
        "clicks": clicks,
        "conversions": conversions,
        "ctr": clicks / impressions if impressions else 0.0,
        "cvr": conversions / clicks if clicks else 0.0,
        "cost": cost,
        "revenue": revenue,
        "roas": float(revenue) / float(cost) if cost else 0.0,
    }


def compute_minute_metrics(events):
    """Compute metrics per minute, campaign and advertiser."""
    key_columns = ("window_start", "campaign_id", "advertiser_id")
    groups = group_by_key(
        events,
        lambda e: (
            truncate_to_minute(e["event_time"]),
            e[key_columns[1]],
            e[key_columns[2]],
        ),
    )
    return [
        dict(zip(key_columns, key)) | compute_metrics(group)
        for key, group in groups.items()
    ]


def _parse_field(name, value):
    if isinstance(value, (dict, list)):
        raise ValueError(value)
    text = json.dumps(value) if isinstance(value, bool) else value
    if name not in TIME_FIELDS + MONEY_FIELDS:
        return text
    if not text:
        return None
    if name in MONEY_FIELDS and _NUMERAL.fullmatch(text):
        return Decimal(text)
    if name in TIME_FIELDS and isinstance(value, RawJsonNumber):
        return EPOCH + timedelta(microseconds=int(Decimal(text) * 10**6))
    if name in TIME_FIELDS and re.fullmatch(
        r"....-..-..T..:..:..(\.\d+)?(Z|[+-].+)", text
    ):
        return datetime.fromisoformat(text).astimezone(UTC)
    raise ValueError(value)


def _is_blank(value):
    if not isinstance(value, str):
        return value is None
    return all(char.isspace() and char not in "\x85\xa0\u2007\u202f" for char in value)


def _validate_money(fields, name):
    value = fields.get(name, "0")
    text = value if isinstance(value, str) else ""
    if text.lower().lstrip("+-") in ("nan", "inf", "infinity"):
        return [f"{name} must be finite"]
    if not _NUMERAL.fullmatch(text):
        return [f"{name} must be numeric"]
    return [f"{name} must be greater than or equal to 0"] if Decimal(text) < 0 else []
