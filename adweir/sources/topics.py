"""Message topics backed by Kafka or a shared directory.

Both backends expose ``message_key`` and ``message_value`` as UTF-8 strings. Messages are
partitioned by key and ordered by ``arrival_seq`` within each partition.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from adweir.operators.ordered import sum_of, with_preceding_aggregates
from adweir.schemas import MESSAGE_SCHEMA, KAFKA_POSITION_SCHEMA, Schema, to_ddl
from adweir.sources.files import UNLIMITED_FILE_AGE_OPTIONS, HadoopFileSystem
from adweir.sources.tables import conform_to_schema
from adweir.sources.workspace import materialize

RAW_TOPIC = "ad-events-raw"
CLEAN_TOPIC = "ad-events-clean"
METRICS_TOPIC = "campaign-metrics"
DEFAULT_PARTITIONS = 3

# Kafka record headers: the load ID, the record's sequence number within that load and partition,
# and its arrival sequence number at the publisher.
HEADERS_SCHEMA = {"sent_load": "string", "sent_number": "bigint", "sent_seq": "bigint"}

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as one Parquet segment per load. Override ``schema`` to carry typed rows.

    Loads are published atomically and exactly once. If ``partitions`` is set, each message is also
    assigned a partition and an offset, and concurrent publishers are not supported.
    """

    spark: SparkSession
    path: str
    schema: Schema = field(default_factory=lambda: MESSAGE_SCHEMA)
    partitions: int | None = None

    @property
    def name(self) -> str:
        """The topic name, taken from the directory name."""
        return self.path.rstrip("/").rpartition("/")[2]

    def place(self, messages_df: DataFrame, load_id: str) -> DataFrame:
        """Assign each message a partition and an offset that are stable across retries."""
        if not self.partitions:
            return messages_df.withColumns(
                {
                    c: F.lit(None).cast(dtype)
                    for c, dtype in KAFKA_POSITION_SCHEMA.items()
                }
            )
        partitioned_df = messages_df.withColumn(
            "kafka_partition", _partition_for_key(self.partitions)
        )
        partition_counts = dict(
            partitioned_df.groupBy("kafka_partition").count().collect()
        )
        start_offset = F.get(
            F.lit(self._reserve(partition_counts, load_id)), F.col("kafka_partition")
        )
        numbered_df = with_preceding_aggregates(
            partitioned_df,
            {"kafka_offset": sum_of(F.lit(1))},
            by=["kafka_partition"],
            order=["arrival_seq"],
            row_count=sum(partition_counts.values()),
        )
        offset = start_offset + F.coalesce("kafka_offset", F.lit(0))
        return materialize(numbered_df.withColumn("kafka_offset", offset))

    def publish(self, messages_df: DataFrame, load_id: str) -> None:
        """Publish a load idempotently, preserving any partitions and offsets already assigned."""
        if self.partitions and "kafka_offset" not in messages_df.columns:
            messages_df = self.place(
                conform_to_schema(messages_df, self.schema), load_id
            )
        writer = conform_to_schema(messages_df, self._columns).write
        HadoopFileSystem(self.spark).write_once(
            f"{self.path}/{load_id}", writer.parquet
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._scan(self.spark.read)

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        return self._scan(self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS))

    @property
    def _columns(self) -> Schema:
        return {**self.schema, **(KAFKA_POSITION_SCHEMA if self.partitions else {})}

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        HadoopFileSystem(self.spark).make_folder(self.path)
        return reader.schema(to_ddl(self._columns)).parquet(
            self.path, recursiveFileLookup=True
        )

    def _reserve(self, partition_counts: Mapping[int, int], load_id: str) -> list[int]:
        """Reserve offsets in the offset log, once per load, and return each partition's start."""
        fs = HadoopFileSystem(self.spark)
        offset_log_dir = f"{self.path}/_offsets"
        entries = fs.folder_names(offset_log_dir)
        if load_entries := [
            entry for entry in entries if entry.partition("-")[2] == load_id
        ]:
            return fs.read_note(f"{offset_log_dir}/{load_entries[0]}")["starts"]
        starts = [0] * self.partitions
        if entries:
            starts = fs.read_note(f"{offset_log_dir}/{entries[-1]}")["ends"]
        if len(starts) != self.partitions:
            raise ValueError(
                f"{self.path} has {len(starts)} partitions, not {self.partitions}"
            )
        ends = [
            start + partition_counts.get(partition, 0)
            for partition, start in enumerate(starts)
        ]
        fs.write_note(
            f"{offset_log_dir}/{len(entries):012d}-{load_id}",
            {"starts": starts, "ends": ends},
        )
        return starts


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at least ``partitions`` partitions. Requires Spark's Kafka connector.

    The connector provides at-least-once delivery. The headers in :data:`HEADERS_SCHEMA` let this
    library's streams deduplicate resent records and restore publisher order across partitions.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = DEFAULT_PARTITIONS

    def place(self, messages_df: DataFrame, load_id: str) -> DataFrame:
        """Assign each message a partition. Offsets are null because only consumers see them."""
        partitioned_df = messages_df.withColumn(
            "kafka_partition", _partition_for_key(self.partitions)
        )
        return partitioned_df.withColumn("kafka_offset", F.lit(None).cast("bigint"))

    def publish(self, messages_df: DataFrame, load_id: str) -> None:
        """Publish a load with ``acks=all``. Ordering requires one writer task per partition."""
        partition_window = Window.partitionBy("kafka_partition").orderBy(
            *MESSAGE_SCHEMA
        )
        header_values = (
            F.lit(load_id),
            F.row_number().over(partition_window),
            F.col("arrival_seq"),
        )
        headers = [
            F.struct(
                F.lit(name).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for name, value in zip(HEADERS_SCHEMA, header_values)
        ]
        records_df = self.place(messages_df, load_id).select(
            F.encode("message_key", "UTF-8").alias("key"),
            F.encode("message_value", "UTF-8").alias("value"),
            F.col("kafka_partition").alias("partition"),
            F.array(*headers).alias("headers"),
        )
        write_options = self._settings({"topic": self.name, "kafka.acks": "all"})
        records_df.write.save(format="kafka", mode="append", **write_options)

    def read_stream(self) -> DataFrame:
        """Stream the topic from the earliest offset. Headers are null for external producers."""
        read_options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        header_template = "try_cast(string(get(filter(headers, h -> h.key = '{0}'), 0).value) AS {1}) AS {0}"
        return self.spark.readStream.load(
            format="kafka", **self._settings(read_options)
        ).selectExpr(
            "string(key) AS message_key",
            "string(value) AS message_value",
            "timestamp AS kafka_timestamp",
            "partition AS kafka_partition",
            "offset AS kafka_offset",
            *(
                header_template.format(*header_field)
                for header_field in HEADERS_SCHEMA.items()
            ),
        )

    def _settings(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URI or a directory path.

    Defaults to three partitions unless the location ends in ``?partitions=N``.
    """
    address, _, partitions_param = location.partition("?partitions=")
    num_partitions = int(partitions_param or DEFAULT_PARTITIONS)
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address, partitions=num_partitions)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, not {location}")
    return KafkaTopic(spark, servers, name, partitions=num_partitions)


def _partition_for_key(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("message_key"), F.lit(num_partitions)).cast("int")
