"""Decode the clean topic into a typed table, deduplicating redelivered events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweir.functions.money import coalesce_zero
from adweir.jobs.cleaning import insert_new_events
from adweir.operators.parsing import parse_events
from adweir.operators.validation import REQUIRED_FIELD_ERROR
from adweir.schemas import AMOUNT_FIELDS, MESSAGE_SCHEMA
from adweir.session import run_concurrently
from adweir.sources.tables import LoadPartitionedTable
from adweir.sources.topics import Topic
from adweir.streaming.arrivals import ArrivalSequencer
from adweir.streaming.batches import MicroBatch, start_stream


def open_dead_letter_table(spark: SparkSession, path: str) -> LoadPartitionedTable:
    """Open the table of messages that a clean topic consumer can't process, with their errors."""
    return LoadPartitionedTable(spark, path, MESSAGE_SCHEMA | {"error": "string"})


def read_decoded_stream(source: Topic, required_field: str) -> DataFrame:
    """Read unvalidated events, setting ``error`` if parsing fails or ``required_field`` is null."""
    missing_field_error = F.when(
        F.isnull(required_field), REQUIRED_FIELD_ERROR.format(required_field)
    )
    events = parse_events(source.read_stream(), "message_value")
    return events.withColumn(
        "error", F.coalesce("parse_error", missing_field_error)
    ).drop("parse_error")


def start_silver_insert(
    source: Topic,
    checkpoint: str,
    *,
    silver: LoadPartitionedTable,
    set_aside: LoadPartitionedTable,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Insert the first message for each event ID; ignore duplicates however late they arrive."""
    sequencer = ArrivalSequencer(source, checkpoint)

    def process_batch(batch: MicroBatch) -> None:
        messages = sequencer.of(batch)
        events = messages.filter(F.isnull("error")).withColumns(
            {
                "raw_payload": F.col("message_value"),
                **{name: coalesce_zero(name) for name in AMOUNT_FIELDS},
            }
        )
        run_concurrently(
            silver.spark,
            [
                lambda: insert_new_events(events, silver, batch.load_id),
                lambda: set_aside.write_load(
                    messages.filter(F.isnotnull("error")), batch.load_id
                ),
            ],
        )

    return start_stream(
        read_decoded_stream(source, "event_id"), process_batch, checkpoint, every
    )
