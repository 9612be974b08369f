"""Streaming job that routes raw messages into clean, invalid, late and duplicate events."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweir.functions.times import DAY, to_micros
from adweir.jobs.cleaning import build_write_actions
from adweir.operators.messages import with_event_message
from adweir.operators.parsing import parse_and_validate
from adweir.operators.routing import (
    CleaningPolicy,
    RoutingState,
    filter_by_route,
    route_events,
)
from adweir.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA
from adweir.session import run_concurrently
from adweir.sources.tables import LoadPartitionedTable
from adweir.sources.topics import Topic
from adweir.sources.warehouse import Warehouse
from adweir.sources.workspace import materialize
from adweir.streaming.arrivals import ArrivalSequencer
from adweir.streaming.batches import MicroBatch, MaxEventTimeTracker, start_stream
from adweir.streaming.holds import DedupStateStore

# Use as a policy's clock to expire dedup keys by processing time. Spark checkpoints that timestamp
# with each micro-batch, so routing is deterministic across retries.
PROCESSING_TIME_COLUMN = "received_at"


def start_cleaning(
    source: Topic,
    checkpoint: str,
    *,
    warehouse: Warehouse,
    clean_topic: Topic,
    policy: CleaningPolicy = CleaningPolicy(),
    withheld: LoadPartitionedTable | None = None,
    record_bronze: bool = False,
    clock_lag: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Route every raw message to one of the four silver tables, and publish the clean events.

    The watermark and dedup state are stored under ``checkpoint``, alongside Spark's offsets.
    ``clock_lag`` bounds how far the policy's clock can fall behind an earlier batch, and defaults
    to zero for processing time. When that bound is known, expired keys are evicted daily.
    ``withheld`` receives clean events whose conversion ID is already stored. Set ``record_bronze``
    for topics whose publishers don't write to the bronze table.
    """
    spark = warehouse.spark
    sequencer = ArrivalSequencer(source, checkpoint)
    event_time_tracker = MaxEventTimeTracker(spark, checkpoint)
    dedup_store = DedupStateStore(spark, checkpoint, policy)
    if clock_lag is None and policy.clock == PROCESSING_TIME_COLUMN:
        clock_lag = timedelta(0)
    messages_df = source.read_stream().withColumnRenamed("message_value", "raw_payload")
    received_df = messages_df.withColumn(PROCESSING_TIME_COLUMN, F.current_timestamp())

    def clean_batch(batch: MicroBatch) -> None:
        events_df = sequencer.of(batch)
        row_count, max_event_time, min_clock_time = events_df.selectExpr(
            "count(*)",
            "unix_micros(max(event_time) FILTER (WHERE is_valid))",
            f"unix_micros(min({policy.clock}) FILTER (WHERE is_valid))",
        ).first()
        previous_max_event_time, _ = event_time_tracker.advance(batch, max_event_time)
        routing_state = RoutingState(
            previous_max_event_time,
            dedup_store.reaching(min_clock_time, batch.load_id) if batch.number else {},
        )
        routed_df = materialize(
            route_events(events_df, policy, routing_state, row_count), apart_by="route"
        )

        clean_messages_df = with_event_message(
            filter_by_route(routed_df, "clean")
        ).select(*MESSAGE_SCHEMA)
        write_actions = [
            *build_write_actions(routed_df, warehouse, batch.load_id, withheld),
            partial(clean_topic.publish, clean_messages_df, batch.load_id),
            partial(dedup_store.record, routed_df, batch.load_id),
        ]
        if record_bronze:
            bronze_df = _to_bronze(events_df, source.name)
            write_actions.append(
                partial(warehouse.bronze.write_load, bronze_df, batch.load_id)
            )
        run_concurrently(spark, write_actions)
        if clock_lag is not None and min_clock_time is not None:
            cutoff_epoch_days = (min_clock_time - to_micros(clock_lag)) // to_micros(
                DAY
            )
            dedup_store.free(datetime.fromtimestamp(0, UTC) + cutoff_epoch_days * DAY)

    return start_stream(
        parse_and_validate(received_df, "raw_payload"), clean_batch, checkpoint, every
    )


def _to_bronze(events_df: DataFrame, topic_name: str) -> DataFrame:
    missing_columns = {
        name: F.lit(None) for name in BRONZE_SCHEMA if name not in events_df.columns
    }
    metadata_columns = {
        "id": F.col("arrival_seq"),
        "kafka_key": F.col("message_key"),
        "kafka_topic": F.lit(topic_name),
        "loaded_at": F.col(PROCESSING_TIME_COLUMN),
    }
    return events_df.withColumns(missing_columns | metadata_columns)
