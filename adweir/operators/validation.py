"""Validation rules that events must pass before cleaning and aggregation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.functions.measures import is_event_type
from adweir.functions.rules import Rules, any_of, collect_violations
from adweir.functions.text import is_blank
from adweir.schemas import AMOUNT_FIELDS, EVENT_TYPES, IDENTITY_FIELDS, TIME_FIELDS

# Error messages stored with rejected events. Reports group by this exact text.
REQUIRED_FIELD_ERROR = "{} is required"
UNKNOWN_TYPE_ERROR = "event_type must be one of: impression, click, conversion"
INVALID_DATETIME_ERROR = "{} must be a valid ISO-8601 datetime"
NOT_NUMERIC_ERROR = "{} must be numeric"
NOT_FINITE_ERROR = "{} must be finite"
NEGATIVE_VALUE_ERROR = "{} must be greater than or equal to 0"
MISSING_CONVERSION_ID_ERROR = "conversion_id is required for conversion events"


def _is_negative(name: str) -> Column:
    return F.col(name) < 0


def build_event_rules(is_negative: Callable[[str], Column] = _is_negative) -> Rules:
    """Build the validation rules for typed event fields, in error reporting order.

    Callers that still have the unrounded amounts pass their own ``is_negative`` predicate.
    """
    is_missing = {
        name: F.isnull(name) if name in TIME_FIELDS else is_blank(F.col(name))
        for name in (*IDENTITY_FIELDS, "conversion_id")
    }
    rules = {
        REQUIRED_FIELD_ERROR.format(name): is_missing[name] for name in IDENTITY_FIELDS
    }
    rules[UNKNOWN_TYPE_ERROR] = ~(
        is_event_type(*EVENT_TYPES) | is_missing["event_type"]
    )
    for name in AMOUNT_FIELDS:
        rules[REQUIRED_FIELD_ERROR.format(name)] = F.isnull(name)
        rules[NEGATIVE_VALUE_ERROR.format(name)] = is_negative(name)
    rules[MISSING_CONVERSION_ID_ERROR] = (
        is_event_type("conversion") & is_missing["conversion_id"]
    )
    rules[NEGATIVE_VALUE_ERROR.format("conversion_value")] = is_negative(
        "conversion_value"
    )
    return rules


def is_valid() -> Column:
    """Return a predicate that is true for events that pass all validation rules."""
    return ~any_of(build_event_rules().values())


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that pass all validation rules."""
    return events.filter(is_valid())


def with_validation_errors(events: DataFrame) -> DataFrame:
    """Add an ``is_valid`` flag and an ``errors`` array with the message of each failed rule."""
    rules = build_event_rules()
    return events.withColumns(
        {"is_valid": ~any_of(rules.values()), "errors": collect_violations(rules)}
    )
