"""Serialize JSON messages for the clean topic and the metrics topic."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.schemas import CAMPAIGN_KEY, EVENT_SCHEMA, WINDOW_METRICS_SCHEMA

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def with_event_message(events: DataFrame) -> DataFrame:
    """Add ``message_key`` (the user id) and ``message_value`` (only the event fields, as JSON)."""
    return events.withColumns(
        {
            "message_key": F.col("user_id"),
            "message_value": _serialize_json(EVENT_SCHEMA),
        }
    )


def with_metric_message(minute_metrics: DataFrame) -> DataFrame:
    """Add ``message_key`` (``campaign|advertiser``) and ``message_value`` (stored metrics as JSON).

    Also add ``arrival_seq``, which orders the messages by window start.
    """
    return minute_metrics.withColumns(
        {
            "arrival_seq": F.unix_seconds("window_start"),
            "message_key": F.array_join(F.array(*CAMPAIGN_KEY), "|", "null"),
            "message_value": _serialize_json(WINDOW_METRICS_SCHEMA),
        }
    )


def _serialize_json(field_names: Iterable[str]) -> Column:
    return F.to_json(F.struct(*field_names), _JSON_OPTIONS)
