"""Deduplicate resent messages and assign arrival sequence numbers in each micro-batch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.operators.ordered import max_of, with_preceding_aggregates
from adweir.operators.partitions import with_arrival_seq, with_order_mark
from adweir.schemas import KAFKA_POSITION_SCHEMA
from adweir.sources.topics import HEADERS_SCHEMA, FolderTopic, Topic
from adweir.sources.workspace import materialize
from adweir.streaming.batches import MicroBatch, DataFrameState, ScalarState

RESEND_DEDUP_WINDOW = timedelta(days=7)

_PUBLISHER_PARTITION_KEY = ["publisher", "kafka_partition"]
_PUBLISHER_PROGRESS_SCHEMA = {
    "publisher": "string",
    "kafka_partition": "int",
    "sent": "struct<sent_load:string,sent_number:bigint>",
}
# Load IDs from the same stream differ only in their batch number suffix.
_BATCH_SUFFIX_PATTERN = r"-\d{9}$"


def deduplicate_resent_records(
    stream_df: DataFrame, retention: timedelta = RESEND_DEDUP_WINDOW
) -> DataFrame:
    """Drop records resent by a publisher from a topic stream, for stateful aggregations.

    Dedup state is kept for ``retention`` after a record is read, regardless of the record's age.
    Records without headers are always kept, and a ``FolderTopic`` needs no deduplication.
    """
    if "sent_load" not in stream_df.columns:
        return stream_df
    temp_columns = {
        "_read_at": F.current_timestamp(),
        "_sent": F.coalesce("sent_number", "kafka_offset"),
    }
    return (
        stream_df.withColumns(temp_columns)
        .withWatermark("_read_at", f"{retention.total_seconds()} seconds")
        .dropDuplicatesWithinWatermark(["sent_load", "kafka_partition", "_sent"])
        .drop(*temp_columns)
    )


class ArrivalSequencer:
    """Assigns arrival sequence numbers to a topic stream, storing state under ``checkpoint``."""

    def __init__(self, source: Topic, checkpoint: str):
        self._source = source
        self._count = ScalarState(
            source.spark, f"{checkpoint}/messages_so_far", initial=0
        )
        self._progress = DataFrameState(
            source.spark, f"{checkpoint}/publishers", _PUBLISHER_PROGRESS_SCHEMA
        )

    def of(self, batch: MicroBatch) -> DataFrame:
        """Return the materialized batch with ``arrival_seq``, which a ``FolderTopic`` already has.

        Resent Kafka messages are dropped, and numbering continues from the previous batch.
        Partitions are merged in publisher order, or by record timestamp if any message lacks
        headers. Offset order is always preserved within a partition.
        """
        messages_df = materialize(batch.rows)
        if isinstance(self._source, FolderTopic):
            return messages_df
        deduped_df = self._sent_once(
            batch,
            messages_df.select(
                *KAFKA_POSITION_SCHEMA, "kafka_timestamp", *HEADERS_SCHEMA
            ),
        )
        row_count, count_with_headers = deduped_df.agg(
            F.count("*"), F.count("sent_seq")
        ).first()
        order_col = (
            F.col("sent_seq")
            if count_with_headers == row_count
            else F.unix_micros("kafka_timestamp")
        )

        previous_count = self._count.load(batch)
        partition_cols = ["kafka_partition"]
        self._count.save(batch, previous_count + row_count)
        sequenced_df = with_arrival_seq(
            with_order_mark(deduped_df, order_col, partition_cols),
            partition_cols,
            previous_count + 1,
        )
        return materialize(
            messages_df.join(
                sequenced_df.select(*KAFKA_POSITION_SCHEMA, "arrival_seq"),
                [*KAFKA_POSITION_SCHEMA],
            )
        )

    def _sent_once(self, batch: MicroBatch, records_df: DataFrame) -> DataFrame:
        """Deduplicate by high-water mark, since publishers write to each partition in order."""
        records_df = records_df.withColumns(
            {
                "publisher": F.regexp_replace("sent_load", _BATCH_SUFFIX_PATTERN, ""),
                "sent": F.when(
                    F.isnotnull("sent_load"), F.struct("sent_load", "sent_number")
                ),
            }
        )
        progress_df = self._progress.load(batch).withColumn("kafka_offset", F.lit(-1))
        combined_df = records_df.unionByName(progress_df, allowMissingColumns=True)
        self._progress.save(
            batch,
            combined_df.groupBy(*_PUBLISHER_PARTITION_KEY).agg(
                F.max("sent").alias("sent")
            ),
        )
        running_max_df = with_preceding_aggregates(
            combined_df,
            {"last": max_of("sent")},
            by=_PUBLISHER_PARTITION_KEY,
            order=["kafka_offset"],
        )
        return materialize(
            running_max_df.filter("kafka_offset >= 0 AND coalesce(sent > last, true)")
        )
