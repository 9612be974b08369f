"""One-minute campaign metrics from the clean topic.

A window *closes* once an event at least the allowed delay past its end has arrived, for any
campaign. This is evaluated per message, so results don't depend on micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweir.functions.measures import event_measures, summed_measures
from adweir.functions.times import timestamp_literal
from adweir.operators import metrics
from adweir.operators.lateness import (
    ALLOWED_DELAY,
    minute_is_closed,
    with_prior_max_event_time,
)
from adweir.operators.messages import with_metric_message
from adweir.schemas import (
    AMOUNT_FIELDS,
    CAMPAIGN_KEY,
    DECODED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    MEASURES,
    WINDOW_METRICS_SCHEMA,
)
from adweir.session import run_concurrently
from adweir.sources.tables import LoadPartitionedTable
from adweir.sources.topics import Topic
from adweir.sources.workspace import materialize
from adweir.streaming.arrivals import ArrivalSequencer, deduplicate_resent_records
from adweir.streaming.batches import (
    MicroBatch,
    DataFrameState,
    MaxEventTimeTracker,
    MonotonicVersionClock,
    start_stream,
)
from adweir.streaming.silver import read_decoded_stream

_OPEN_MINUTES_SCHEMA = {
    name: WINDOW_METRICS_SCHEMA[name] for name in (*metrics.MINUTE_KEY, *MEASURES)
}
_NON_METRIC_FIELDS = EVENT_SCHEMA.keys() - {
    "event_type",
    "event_time",
    *CAMPAIGN_KEY,
    *AMOUNT_FIELDS,
}
_DROPPED_EVENTS_SCHEMA = DECODED_EVENT_SCHEMA | {
    "window_start": "timestamp",
    "newest_event_time": "timestamp",
}


def start_campaign_metrics(
    source: Topic,
    checkpoint: str,
    *,
    minutely: LoadPartitionedTable,
    metrics_topic: Topic,
    publish: bool = True,
    set_aside: LoadPartitionedTable | None = None,
    delay: timedelta = ALLOWED_DELAY,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Store and publish each window once, when it closes. Events for a closed window are dropped.

    An undecodable message fails the stream unless a dead-letter table is passed as ``set_aside``.
    """
    spark = minutely.spark
    sequencer = ArrivalSequencer(source, checkpoint)
    event_time_tracker = MaxEventTimeTracker(spark, checkpoint)
    version_clock = MonotonicVersionClock(spark, checkpoint)
    open_window_state = DataFrameState(
        spark, f"{checkpoint}/open_minutes", _OPEN_MINUTES_SCHEMA
    )

    def process_batch(batch: MicroBatch) -> None:
        messages = sequencer.of(batch)
        events = messages.filter("error IS NULL")
        undecodable = messages.filter("error IS NOT NULL")
        if set_aside is None and (
            bad_record := undecodable.select("arrival_seq", "error").first()
        ):
            raise ValueError(
                f"message {bad_record.arrival_seq} is undecodable: {bad_record.error}"
            )

        prior_max_event_time, max_event_time = event_time_tracker.advance(
            batch, _get_max_event_time(events)
        )
        on_time_events = _with_is_dropped(events, prior_max_event_time, delay).filter(
            "NOT is_dropped"
        )
        partial_totals = metrics.aggregate_by_minute(on_time_events).unionByName(
            open_window_state.load(batch)
        )
        totals = materialize(
            partial_totals.groupBy(*metrics.MINUTE_KEY).agg(*summed_measures())
        )
        is_closed = minute_is_closed(
            F.col("window_start"), timestamp_literal(max_event_time), delay
        )
        final_metrics = metrics.finalize_minute_metrics(totals.filter(is_closed))
        versioned_metrics = metrics.with_version(
            final_metrics, version_clock.stamp(batch)
        )

        writes = [
            lambda: open_window_state.save(batch, totals.filter(~is_closed)),
            lambda: minutely.write_load(versioned_metrics, batch.load_id),
        ]
        if publish:
            writes.append(
                lambda: metrics_topic.publish(
                    with_metric_message(versioned_metrics), batch.load_id
                )
            )
        if set_aside is not None:
            writes.append(lambda: set_aside.write_load(undecodable, batch.load_id))
        run_concurrently(spark, writes)

    stream = read_decoded_stream(source, "event_time").drop(*_NON_METRIC_FIELDS)
    error_payload = F.when(F.isnotnull("error"), F.col("message_value"))
    return start_stream(
        stream.withColumn("message_value", error_payload),
        process_batch,
        checkpoint,
        every,
    )


def open_dropped_events_table(spark: SparkSession, path: str) -> LoadPartitionedTable:
    """Open the audit table written by :func:`start_drop_audit`."""
    return LoadPartitionedTable(spark, path, _DROPPED_EVENTS_SCHEMA)


def start_drop_audit(
    source: Topic,
    checkpoint: str,
    *,
    dropped: LoadPartitionedTable,
    delay: timedelta = ALLOWED_DELAY,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Record exactly the late events that :func:`start_campaign_metrics` silently drops."""
    sequencer = ArrivalSequencer(source, checkpoint)
    event_time_tracker = MaxEventTimeTracker(dropped.spark, checkpoint)

    def process_batch(batch: MicroBatch) -> None:
        events = sequencer.of(batch)
        prior_max_event_time, _ = event_time_tracker.advance(
            batch, _get_max_event_time(events)
        )
        flagged_events = _with_is_dropped(events, prior_max_event_time, delay)
        dropped.write_load(flagged_events.filter("is_dropped"), batch.load_id)

    stream = (
        read_decoded_stream(source, "event_time")
        .filter("error IS NULL")
        .drop("message_value")
    )
    return start_stream(stream, process_batch, checkpoint, every)


def start_minutely_upsert(
    source: Topic,
    checkpoint: str,
    *,
    minutely: LoadPartitionedTable,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write a minute's full totals as a new version whenever an event changes them.

    Late events are never dropped, so the keyed state holds one row per minute and campaign.
    Duplicate events are counted again, but loads resent after a publisher restart are deduplicated.
    """
    version_clock = MonotonicVersionClock(minutely.spark, checkpoint)
    events = deduplicate_resent_records(
        read_decoded_stream(source, "event_time").filter("error IS NULL")
    )
    totals = events.groupBy(F.window("event_time", "1 minute"), *CAMPAIGN_KEY).agg(
        *event_measures()
    )
    updates = metrics.finalize_minute_metrics(
        totals.withColumn("window_start", F.col("window.start"))
    )

    def process_batch(batch: MicroBatch) -> None:
        minutely.write_load(
            metrics.with_version(batch.rows, version_clock.stamp(batch)), batch.load_id
        )

    return start_stream(updates, process_batch, checkpoint, every, output_mode="update")


def _get_max_event_time(events: DataFrame) -> int | None:
    return events.agg(F.unix_micros(F.max("event_time"))).first()[0]


def _with_is_dropped(
    events: DataFrame, prior_max_event_time: int | None, delay: timedelta
) -> DataFrame:
    windowed_events = events.select("*", metrics.event_minute())
    events_with_prior_max = with_prior_max_event_time(
        windowed_events, newest_before=prior_max_event_time
    )
    is_dropped = minute_is_closed(
        F.col("window_start"), F.col("newest_event_time"), delay
    )
    return events_with_prior_max.withColumn("is_dropped", is_dropped)
