"""Micro-batch utilities: stable load IDs, cross-batch state, and stream startup."""

import time
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweir.operators.skew import last_row_per_key
from adweir.schemas import Schema, to_ddl
from adweir.sources.files import HadoopFileSystem
from adweir.sources.tables import (
    LoadPartitionedTable,
    conform_to_schema,
    create_empty_df,
)
from adweir.sources.workspace import materialize, scratch_scope

# Keep aggregation state in RocksDB instead of on the heap, unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. If it is interrupted, Spark replays it with the same number and rows."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def load_id(self) -> str:
        """A load ID that is stable across retries and unique across streams."""
        return f"{self.stream_id}-{self.number:09d}"


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    checkpoint: str,
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` for each micro-batch.

    If ``every`` is set, the query runs indefinitely with that trigger interval. Otherwise it
    processes all available data and stops.
    """
    spark = stream_df.sparkSession
    stream_id = _get_stream_id(spark, checkpoint)

    def process_batch(batch_df: DataFrame, number: int) -> None:
        with scratch_scope(spark):
            if output_mode == "update":
                # Adaptive query execution is disabled in a stateful stream's session. Without it,
                # every state partition would write a separate file for every date.
                batch_df = materialize(batch_df, spark)
            batch_handler(MicroBatch(batch_df, number, stream_id))

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    if every is not None:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    with _temporary_conf(spark, _STATE_DEFAULTS):
        return writer.start(outputMode=output_mode, checkpointLocation=checkpoint)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table for streaming upserts. Each batch writes only the changed rows."""

    versions: LoadPartitionedTable
    keys: tuple[str, ...]

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: tuple[str, ...],
        **partition_options: str,
    ) -> "UpsertTable":
        """Return the table at ``path``. ``partition_options`` configures date partitioning."""
        return cls(
            LoadPartitionedTable(
                spark, path, {**schema, "batch_number": "bigint"}, **partition_options
            ),
            keys,
        )

    def upsert(self, batch: MicroBatch, updates_df: DataFrame) -> None:
        """Write the rows as the latest versions of their keys."""
        versioned_df = updates_df.withColumn("batch_number", F.lit(batch.number))
        self.versions.write_load(versioned_df, batch.load_id)

    def current(self, versions_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key from ``versions_df``, which defaults to the full table."""
        df = self.versions.read() if versions_df is None else versions_df
        columns = list(self.versions.schema)
        latest_df = last_row_per_key(df.selectExpr(*columns), self.keys, "batch_number")
        return latest_df.selectExpr(*columns).drop("batch_number")


class _BatchState:
    """Base class for cross-batch state stored in the stream's checkpoint directory.

    A batch reads only the previous batch's snapshot, so a retry never starts from its own output.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._files = HadoopFileSystem(spark)
        self._folder = state_dir
        self._saved_in_this_run: deque[str] = deque()

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:09d}"

    def _note_saved(self, path: str) -> None:
        """Track a saved snapshot and delete those from this run that retries no longer need."""
        self._saved_in_this_run.append(path)
        if len(self._saved_in_this_run) > 2:
            self._files.remove(self._saved_in_this_run.popleft())


class DataFrameState(_BatchState):
    """A DataFrame persisted between micro-batches."""

    def __init__(self, spark: SparkSession, state_dir: str, schema: Schema):
        super().__init__(spark, state_dir)
        self._spark, self._schema = spark, schema

    def load(self, batch: MicroBatch) -> DataFrame:
        """Load the state saved by the previous batch."""
        if batch.number == 0:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(to_ddl(self._schema)).parquet(
            self._path(batch.number - 1)
        )

    def save(self, batch: MicroBatch, df: DataFrame) -> None:
        """Save ``df`` as the state for the next batch."""
        path = self._path(batch.number)
        if self._files.write_once(
            path, conform_to_schema(df, self._schema).write.parquet
        ):
            self._note_saved(path)


class ScalarState(_BatchState):
    """An integer persisted between micro-batches without running a Spark job."""

    def __init__(self, spark: SparkSession, state_dir: str, initial: int | None = None):
        super().__init__(spark, state_dir)
        self._initial = initial

    def load(self, batch: MicroBatch) -> int | None:
        """Load the value saved by the previous batch."""
        if batch.number == 0:
            return self._initial
        return self._files.read_note(self._path(batch.number - 1))

    def save(self, batch: MicroBatch, value: int | None) -> int | None:
        """Save a value for the next batch and return it. Retries return the first value saved."""
        path = self._path(batch.number)
        if not self._files.write_note(path, value):
            return self._files.read_note(path)
        self._note_saved(path)
        return value


class MaxEventTimeTracker:
    """Tracks the maximum event time that a stream has seen, in epoch microseconds."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._newest = ScalarState(spark, f"{checkpoint}/event_clock")

    def advance(
        self, batch: MicroBatch, newest: int | None
    ) -> tuple[int | None, int | None]:
        """Record the batch's latest event time, if any, and return the old and new maximum."""
        previous_max = self._newest.load(batch)
        candidates = [ts for ts in (previous_max, newest) if ts is not None]
        return previous_max, self._newest.save(batch, max(candidates, default=None))


class MonotonicVersionClock:
    """Generates strictly increasing version timestamps, even if the system clock is set back."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._last = ScalarState(spark, f"{checkpoint}/version_clock", initial=0)

    def stamp(self, batch: MicroBatch) -> int:
        """Return the batch's write timestamp in epoch microseconds, stable across retries."""
        return self._last.save(
            batch, max(time.time_ns() // 1000, self._last.load(batch) + 1)
        )


def _get_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create a unique ID per checkpoint, since batch numbers restart with each new one."""
    fs = HadoopFileSystem(spark)
    stream_id_dir = f"{checkpoint}/stream_id"
    if not fs.folder_names(stream_id_dir):
        fs.make_folder(f"{stream_id_dir}/stream-{uuid4().hex[:12]}")
    return fs.folder_names(stream_id_dir)[0]


@contextmanager
def _temporary_conf(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A stream copies the config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
