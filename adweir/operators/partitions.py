"""Merge Kafka topic partitions into one deterministic order that preserves per-partition order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.operators.ordered import max_of, sum_of, with_preceding_aggregates
from adweir.operators.skew import first_row_per_key
from adweir.schemas import KAFKA_POSITION_SCHEMA
from adweir.sources.workspace import materialize

_SOURCE_LINE_KEY = ["source_file", "source_line_number"]


def with_order_mark(
    messages: DataFrame, timestamp: Column, partition_cols: Sequence[str]
) -> DataFrame:
    """Add ``order_mark``, the partition's maximum ``timestamp`` up to and including each offset."""
    with_preceding_max = with_preceding_aggregates(
        messages,
        {"order_mark": max_of(timestamp)},
        by=partition_cols,
        order=["kafka_offset"],
    )
    return materialize(
        with_preceding_max.withColumn("order_mark", F.greatest("order_mark", timestamp))
    )


def with_arrival_seq(
    messages: DataFrame, partition_cols: Sequence[str], start_seq: int = 1
) -> DataFrame:
    """Add a gapless ``arrival_seq``, ordered by ``order_mark``, integer partition columns and offset."""
    order = ["order_mark", *partition_cols, "kafka_offset"]
    counted = with_preceding_aggregates(
        messages, {"arrival_seq": sum_of(F.lit(1))}, order=order
    )
    return counted.withColumn(
        "arrival_seq", F.coalesce("arrival_seq", F.lit(0)) + start_seq
    )


def merge_partitions(fetched: DataFrame) -> DataFrame:
    """Add ``arrival_seq`` and ``order_time`` to fetched rows, and label duplicates in ``repeat``.

    A row is ``refetched`` if a row with a lower id has the same offset, and ``republished`` if an
    earlier message came from the same log file line. Duplicates get no ``arrival_seq``. Ordering
    and deduplication use only metadata, not the payloads.
    """
    # Safe to collect: one row per subscribed topic.
    topics = sorted(
        row[0] for row in fetched.select("kafka_topic").distinct().collect()
    )
    topic_index = F.array_position(
        F.lit(topics).cast("array<string>"), F.col("kafka_topic")
    )
    metadata = fetched.select(
        "id",
        topic_index.alias("topic"),
        *KAFKA_POSITION_SCHEMA,
        "kafka_timestamp",
        *_SOURCE_LINE_KEY
    )
    partition_cols = ["topic", "kafka_partition"]
    messages = materialize(
        first_row_per_key(metadata, ["topic", *KAFKA_POSITION_SCHEMA], "id")
    )
    marked = with_order_mark(messages, F.unix_micros("kafka_timestamp"), partition_cols)

    has_source_line = F.isnotnull(_SOURCE_LINE_KEY[0]) & F.isnotnull(
        _SOURCE_LINE_KEY[1]
    )
    first_per_line = first_row_per_key(
        marked.filter(has_source_line),
        _SOURCE_LINE_KEY,
        F.struct("order_mark", "topic", *KAFKA_POSITION_SCHEMA),
    )
    sequenced = with_arrival_seq(
        materialize(first_per_line.unionByName(marked.filter(~has_source_line))),
        partition_cols,
    )

    order_times = marked.select(
        "id", F.timestamp_micros("order_mark").alias("order_time")
    )
    ordering = order_times.join(sequenced.select("id", "arrival_seq"), "id", "left")
    duplicate_reason = F.when(F.isnull("order_time"), "refetched").when(
        F.isnull("arrival_seq"), "republished"
    )
    return fetched.join(ordering, "id", "left").withColumn("repeat", duplicate_reason)
