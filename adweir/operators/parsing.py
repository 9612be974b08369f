"""Parse JSON messages into the typed event fields used by the cleaning and metrics jobs."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.functions import money, tokens
from adweir.functions.rules import any_of, collect_violations
from adweir.functions.text import matches_fully
from adweir.functions.times import parse_epoch_seconds, parse_instant
from adweir.operators.validation import build_event_rules
from adweir.schemas import AMOUNT_FIELDS, EVENT_SCHEMA, MONEY_FIELDS, TIME_FIELDS

UNPARSABLE_ERROR = "event could not be parsed"
MISSING_EVENT_ERROR = "event is required"

_TOKEN_PREFIX = "_token_"
_TYPED_PREFIX = "_typed_"


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter that references it, but the
    optimizer can't push such a filter through a generator.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(computed)))


def with_json_members(
    df: DataFrame, json_col: str, names: Collection[str]
) -> DataFrame:
    """Add a :func:`member` column per name, valid only where the added ``is_object`` is true."""
    json_text = F.col(json_col)
    aliases = [_TOKEN_PREFIX + name for name in (*names, *tokens.VALIDATION_FIELDS)]
    parsed = df.select(
        "*",
        F.inline(F.array(tokens.parse_json_object(json_text, names))).alias(*aliases),
    )
    return parsed.withColumn(
        "is_object",
        tokens.is_json_object(json_text, *map(member, tokens.VALIDATION_FIELDS)),
    )


def drop_json_members(df: DataFrame) -> DataFrame:
    """Drop the columns added by :func:`with_json_members`."""
    return df.drop(
        "is_object", *(name for name in df.columns if name.startswith(_TOKEN_PREFIX))
    )


def member(name: str) -> Column:
    """Return the token column of a JSON member extracted by :func:`with_json_members`."""
    return F.col(_TOKEN_PREFIX + name)


def parse_events(messages: DataFrame, json_col: str) -> DataFrame:
    """Add the event fields and ``parse_error``.

    Unknown members are ignored, and missing cost or revenue defaults to 0. Any value of the wrong
    type fails the whole message: its fields are null and ``parse_error`` is set.
    """
    return drop_json_members(_parse_event_fields(messages, json_col))


def parse_and_validate(messages: DataFrame, json_col: str) -> DataFrame:
    """Add the event fields, ``is_valid`` and ``errors`` (the parse error or all rule violations).

    Signs are read from the raw message, so a negative amount that rounds to 0 is still rejected.
    """
    rules = build_event_rules(
        lambda name: money.is_negative(tokens.get_token_text(member(name)))
    )
    errors = F.when(F.isnull("parse_error"), collect_violations(rules)).otherwise(
        F.array("parse_error")
    )
    validated = evaluate_once(
        _parse_event_fields(messages, json_col), {"errors": errors}
    )
    return (
        drop_json_members(validated)
        .drop("parse_error")
        .withColumn("is_valid", F.size("errors") == 0)
    )


def _parse_event_fields(messages: DataFrame, json_col: str) -> DataFrame:
    typed_cols = {name: _parse_time_field(name) for name in TIME_FIELDS} | {
        n: _parse_money_field(n) for n in MONEY_FIELDS
    }
    parsed = with_json_members(messages, json_col, EVENT_SCHEMA)
    typed = evaluate_once(
        parsed, {_TYPED_PREFIX + name: value for name, value in typed_cols.items()}
    )

    values = {}
    error_conditions = [~F.col("is_object")]
    for name in EVENT_SCHEMA:
        token = member(name)
        if name in typed_cols:
            values[name] = F.col(_TYPED_PREFIX + name)
            error_conditions.append(values[name].isNull() & ~tokens.is_missing(token))
        else:
            values[name] = tokens.get_token_text(token)
            error_conditions.append(tokens.is_nested(token))

    is_json_null = F.isnull(json_col) | matches_fully(
        F.col(json_col), r"[ \t\r\n]*null[ \t\r\n]*"
    )
    error_message = F.when(is_json_null, MISSING_EVENT_ERROR).otherwise(
        UNPARSABLE_ERROR
    )
    with_parse_error = evaluate_once(
        typed, {"parse_error": F.when(any_of(error_conditions), error_message)}
    )
    is_parsed = F.isnull("parse_error")
    fields = [F.when(is_parsed, value).alias(name) for name, value in values.items()]
    return with_parse_error.select(*parsed.columns, *fields, "parse_error")


def _parse_time_field(name: str) -> Column:
    token = member(name)
    return F.coalesce(
        parse_instant(token), parse_epoch_seconds(tokens.strip_marker(token))
    )


def _parse_money_field(name: str) -> Column:
    token = (
        F.coalesce(member(name), F.lit("0")) if name in AMOUNT_FIELDS else member(name)
    )
    return money.parse_money(tokens.get_token_text(token))
