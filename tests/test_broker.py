"""Test Kafka ordering and lineage using a file-backed fake broker and synthetic messages."""

from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from adweir.jobs.end_to_end import raw_to_metrics
from adweir.operators.metrics import get_latest_versions
from adweir.operators.parsing import parse_events
from adweir.schemas import MESSAGE_SCHEMA, KAFKA_POSITION_SCHEMA
from adweir.sources.topics import FolderTopic, KafkaTopic
from adweir.streaming.arrivals import ArrivalSequencer, deduplicate_resent_records
from adweir.streaming.batches import start_stream
from adweir.streaming.cleaning import start_cleaning
from adweir.streaming.minutes import start_minutely_upsert
from adweir.streaming.monitors import open_quality_table, start_quality_monitor
from tests.support import (
    START,
    at,
    crash_after,
    make_event,
    create_df,
    create_messages_df,
    payload,
    values,
)

COMMON_KAFKA_OPTIONS = {
    "format": "kafka",
    "kafka.bootstrap.servers": "a:1",
    "kafka.client.id": "test",
}
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, headers array<struct<key:string,value:binary>>, "
    "timestamp timestamp, offset bigint"
)


class FakeBroker:
    """Single-topic fake broker that assigns offsets and persists records as Parquet."""

    def __init__(self, spark, folder):
        self.topic = KafkaTopic(spark, "a:1", "raw", {"kafka.client.id": "test"})
        self._spark = spark
        self._folder = folder
        self._sizes = Counter()

    def append(self, records):
        """Append ``(key, value, partition, headers, timestamp)`` tuples to the topic log."""
        records_with_offsets = []
        for record in records:
            records_with_offsets.append((*record, 2**40 + self._sizes[record[2]]))
            self._sizes[record[2]] += 1
        df = self._spark.createDataFrame(
            self._spark.sparkContext.parallelize(records_with_offsets, 1),
            KAFKA_RECORD_SCHEMA,
        )
        df.write.parquet(f"{self._folder}/log", "append")

    def receive(self, writer, mode, **options):
        """Capture a Kafka write, timestamping each partition one second after the previous one."""
        assert options == COMMON_KAFKA_OPTIONS | {"topic": "raw", "kafka.acks": "all"}
        staging_path = f"{self._folder}/sent-{self._sizes.total()}"
        writer.parquet(staging_path, mode)
        rows = self._spark.read.parquet(staging_path).collect()
        self.append((*row, at(seconds=row.partition)) for row in rows)

    def subscribe(self, reader, **options):
        expected_options = {
            "subscribe": "raw",
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        assert options == COMMON_KAFKA_OPTIONS | expected_options
        return reader.schema(KAFKA_RECORD_SCHEMA).parquet(f"{self._folder}/log")


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    broker = FakeBroker(spark, tmp_path / "broker")
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda *args, **kw: broker.receive(*args, **kw)
    )
    monkeypatch.setattr(
        DataStreamReader, "load", lambda *args, **kw: broker.subscribe(*args, **kw)
    )
    return broker


@pytest.fixture
def read_new(broker, tmp_path):
    """Provide a function that resumes from the checkpoint and returns the new messages."""

    def read():
        received = []
        checkpoint = str(tmp_path / "checkpoint")
        sequencer = ArrivalSequencer(broker.topic, checkpoint)
        start_stream(
            broker.topic.read_stream(),
            lambda batch: received.extend(values(sequencer.of(batch), *MESSAGE_SCHEMA)),
            checkpoint,
        ).awaitTermination()
        return received

    return read


def test_restores_publish_order_and_deduplicates_resent_batches(
    spark, broker, read_new
):
    messages = [(seq, f"é{seq % 7}", f"정원 {seq}") for seq in range(1, 41)]
    first_df, second_df = (
        create_df(
            spark, [dict(zip(MESSAGE_SCHEMA, row)) for row in batch], MESSAGE_SCHEMA
        )
        for batch in (messages[:20], messages[20:])
    )
    for _ in range(2):
        broker.topic.publish(first_df, "stream-000000000")
    assert read_new() == messages[:20]

    broker.topic.publish(first_df, "stream-000000000")
    broker.topic.publish(second_df, "stream-000000001")

    assert read_new() == messages[20:]


def test_orders_external_records_by_timestamp_preserving_partition_order(
    broker, read_new
):
    records = [
        ("b", 0, 5),
        ("c", 0, 1),
        ("f", 0, 7),
        ("a", 1, 4),
        ("d", 1, 5),
        ("e", 1, 6),
    ]
    broker.append(
        (None, text.encode(), partition, None, at(seconds=seconds))
        for text, partition, seconds in records
    )

    assert read_new() == [(seq, None, text) for seq, text in enumerate("abcdef", 1)]


def test_cleaning_records_partition_and_offset_in_bronze(
    spark, broker, warehouse, tmp_path
):
    broker.append(
        (b"u1", text.encode(), 2, None, START)
        for text in (payload(make_event(1)), "cut off")
    )
    sinks = {
        "warehouse": warehouse,
        "clean_topic": FolderTopic(spark, f"{tmp_path}/clean"),
    }

    query = start_cleaning(
        broker.topic, f"{tmp_path}/checkpoint", record_bronze=True, **sinks
    )
    query.awaitTermination()

    bronze_rows = values(
        warehouse.bronze.read(), "id", "event_id", "kafka_topic", *KAFKA_POSITION_SCHEMA
    )
    assert bronze_rows == [(1, "e1", "raw", 2, 2**40), (2, None, "raw", 2, 2**40 + 1)]


def test_resent_batch_does_not_double_count_spend(spark, broker, warehouse, tmp_path):
    raw_topic, metrics_topic = (
        FolderTopic(spark, f"{tmp_path}/{name}") for name in ("raw", "closed")
    )
    events = [
        make_event(1),
        make_event(2, user_id="u2"),
        make_event(3, time=at(hours=1), user_id="u3"),
    ]
    raw_topic.publish(create_messages_df(spark, map(payload, events)), "load")
    sinks = {
        "warehouse": warehouse,
        "clean_topic": broker.topic,
        "metrics_topic": metrics_topic,
    }
    start_pipeline = partial(
        raw_to_metrics, raw_topic, f"{tmp_path}/checkpoint", **sinks
    )
    with crash_after(KafkaTopic, "publish"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        start_pipeline()

    start_pipeline()[1].awaitTermination()

    assert values(warehouse.minutely.read(), "window_start", "cost") == [(START, 2)]


def test_running_totals_deduplicate_resent_batches(spark, broker, warehouse, tmp_path):
    quality_table = open_quality_table(spark, f"{tmp_path}/hours")

    def refresh_totals():
        events_df = deduplicate_resent_records(
            parse_events(broker.topic.read_stream(), "message_value")
        )
        for query in (
            start_quality_monitor(
                events_df, f"{tmp_path}/monitor", results=quality_table
            ),
            start_minutely_upsert(
                broker.topic, f"{tmp_path}/upsert", minutely=warehouse.minutely
            ),
        ):
            query.awaitTermination()
        minutely_df = get_latest_versions(warehouse.minutely.read())
        return values(minutely_df, "cost") + values(quality_table.current(), "events")

    batch_df = create_messages_df(
        spark, map(payload, [make_event(1), make_event(2, user_id="u2")])
    )
    for _ in range(2):
        broker.topic.publish(batch_df, "stream-000000000")
    assert refresh_totals() == [2, 2]

    broker.topic.publish(batch_df, "stream-000000000")
    broker.topic.publish(batch_df, "stream-000000001")
    broker.append([(None, payload(make_event(1)).encode(), 0, None, at(days=-900))] * 2)

    assert refresh_totals() == [6, 6]
