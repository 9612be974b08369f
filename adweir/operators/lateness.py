"""Per-event watermarks that allow late events to be retained and audited.

Spark's built-in watermark advances once per micro-batch and drops late rows. Here, each event is
compared with the maximum event time of all earlier arrivals, so batch and streaming results match.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.functions.measures import safe_divide, total
from adweir.functions.times import (
    MILLISECOND,
    MINUTE,
    floor_timestamp,
    timestamp_literal,
    seconds_between,
    shift_timestamp,
)
from adweir.operators.ordered import max_of, with_preceding_aggregates
from adweir.schemas import AMOUNT_FIELDS

ALLOWED_DELAY = timedelta(minutes=10)


def with_prior_max_event_time(
    events: DataFrame,
    where: Column | None = None,
    newest_before: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``newest_event_time``, the maximum ``event_time`` of rows with a lower ``arrival_seq``.

    Events that don't match ``where`` are dropped and don't affect the maximum. ``newest_before`` is
    the maximum event time of previously processed input, in epoch microseconds.
    """
    output_col = "newest_event_time"
    aggregates = {output_col: max_of("event_time")}
    annotated = with_preceding_aggregates(
        events, aggregates, order=["arrival_seq"], where=where, row_count=row_count
    )
    if newest_before is None:
        return annotated
    return annotated.withColumn(
        output_col, F.greatest(output_col, timestamp_literal(newest_before))
    )


def with_watermark(
    events: DataFrame,
    is_valid: Column,
    delay: timedelta = ALLOWED_DELAY,
    newest_before: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return valid events with ``is_late`` and the ``watermark_time`` in effect on arrival.

    Times are compared at millisecond precision. An event exactly ``delay`` behind is on time, as is
    the first event, which has no watermark.
    """
    annotated = with_prior_max_event_time(events, is_valid, newest_before, row_count)
    watermark_cols = {"watermark_time": _watermark(delay), "is_late": _is_late(delay)}
    return annotated.withColumns(watermark_cols).drop("newest_event_time")


def minute_is_closed(
    window_start: Column, max_event_time: Column, delay: timedelta
) -> Column:
    """Return whether ``max_event_time`` is at least ``delay`` past the one-minute window's end."""
    return (max_event_time >= shift_timestamp(window_start, MINUTE + delay)).eqNullSafe(
        True
    )


def logging_delay() -> Column:
    """Return the delay from event time to ingestion time, in seconds."""
    return seconds_between("event_time", "ingestion_time")


def get_delayed_events(
    events: DataFrame, max_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Return events whose ingestion delay exceeds ``max_delay``, with ``delay_seconds`` added."""
    with_delay = events.withColumn("delay_seconds", logging_delay())
    return with_delay.filter(F.col("delay_seconds") > max_delay.total_seconds())


def delay_sweep(
    events: DataFrame, is_valid: Column, delays_in_minutes: Sequence[int]
) -> DataFrame:
    """Report the count and monetary totals of valid events each allowed delay would mark late."""

    def build_metrics(minutes: int) -> Column:
        is_late = _is_late(minutes * MINUTE)
        return F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.count("*").alias("valid_events"),
            F.count_if(is_late).alias("late_events"),
            safe_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
            *(
                total(F.when(is_late, F.col(name))).alias(f"late_{name}")
                for name in AMOUNT_FIELDS
            ),
        )

    metrics = F.array(*map(build_metrics, delays_in_minutes)).alias("outcomes")
    return (
        with_prior_max_event_time(events, is_valid)
        .agg(metrics)
        .select(F.inline("outcomes"))
    )


def _watermark(delay: timedelta) -> Column:
    return shift_timestamp(
        floor_timestamp("newest_event_time", MILLISECOND), -delay - MILLISECOND
    )


def _is_late(delay: timedelta) -> Column:
    lag_ms = F.unix_millis("newest_event_time") - F.unix_millis("event_time")
    return (lag_ms > delay // MILLISECOND).eqNullSafe(True)
