"""Deduplication state for the cleaning stream, partitioned by date to support eviction."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.functions.times import timestamp_literal, shift_timestamp
from adweir.operators.dedup import secondary_dedup_key
from adweir.operators.quality import union_all
from adweir.operators.routing import DEDUP_KEY_COLUMNS, CleaningPolicy
from adweir.operators.skew import last_row_per_key
from adweir.session import run_concurrently
from adweir.sources.files import HadoopFileSystem
from adweir.sources.tables import LOAD_ID_COLUMN, LoadPartitionedTable

_DEDUP_STATE_SCHEMA = {
    "key_value": "string",
    "kept_seq": "bigint",
    "held_at": "timestamp",
}
_CUTOFF_FORMAT = "%Y%m%dT%H%M%S%f%z"


class DedupStateStore:
    """Stores seen dedup keys under a cleaning stream's checkpoint, in one table per key type."""

    def __init__(self, spark: SparkSession, checkpoint: str, policy: CleaningPolicy):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._policy = policy
        self._cutoffs = f"{checkpoint}/holds/freed"
        self._tables = {
            key_type: LoadPartitionedTable(
                spark,
                f"{checkpoint}/holds/{key_type}",
                _DEDUP_STATE_SCHEMA,
                "held_on",
                "held_at",
            )
            for key_type in DEDUP_KEY_COLUMNS
        }
        self._written_in_this_run: list[tuple[str, str]] = []

    def record(self, routed_df: DataFrame, load_id: str) -> None:
        """Store both dedup keys for clean events, and the event ID for secondary-key duplicates."""
        is_clean = F.col("route") == "clean"
        events_by_key_type = {
            "event_id": routed_df.filter(
                is_clean | (F.col("duplicate_key_type") == "conversion_id")
            ),
            "conversion_id": routed_df.filter(is_clean).withColumn(
                "second_key", secondary_dedup_key()
            ),
        }

        def write_keys(key_type: str, table: LoadPartitionedTable) -> None:
            keys_df = events_by_key_type[key_type].select(
                DEDUP_KEY_COLUMNS[key_type], "arrival_seq", self._policy.clock
            )
            if table.write_load(keys_df.toDF(*_DEDUP_STATE_SCHEMA), load_id):
                self._written_in_this_run.append(
                    (key_type, f"{table.path}/{LOAD_ID_COLUMN}={load_id}")
                )

        run_concurrently(
            self._spark, [partial(write_keys, *entry) for entry in self._tables.items()]
        )

    def reaching(
        self, min_clock_time: int | None, load_id: str
    ) -> dict[str, DataFrame]:
        """Return other loads' keys that can match events at or after ``min_clock_time``, by type.

        ``min_clock_time`` is in epoch microseconds. Each key type reads only the date partitions
        within its retention period.
        """
        state_by_key_type = {}
        for key_type, table in self._tables.items():
            state_df = self._unfreed(key_type, table.read_without(load_id))
            if retention := self._policy.retention(key_type):
                state_df = state_df.filter(
                    table.is_between(
                        shift_timestamp(timestamp_literal(min_clock_time), -retention)
                    )
                )
            column_names = DEDUP_KEY_COLUMNS[key_type], self._policy.clock
            state_by_key_type[key_type] = state_df.select("key_value", "held_at").toDF(
                *column_names
            )
        return state_by_key_type

    def current(self) -> DataFrame:
        """Return the latest entry per key, with its ``key_type`` and ``expires_at``, if any."""

        def get_latest_state(key_type: str, table: LoadPartitionedTable) -> DataFrame:
            retention = self._policy.retention(key_type)
            expires_at = (
                shift_timestamp("held_at", retention)
                if retention
                else timestamp_literal(None)
            )
            latest_df = last_row_per_key(
                self._unfreed(key_type, table.read_or_empty()),
                ["key_value"],
                "kept_seq",
            )
            return latest_df.select(
                F.lit(key_type).alias("key_type"),
                "key_value",
                "kept_seq",
                expires_at.alias("expires_at"),
            )

        return union_all(get_latest_state(*entry) for entry in self._tables.items())

    def free(self, cutoff: datetime) -> None:
        """Evict keys that expire by ``cutoff``. Events with a later clock time are unaffected.

        The cutoff is persisted first for crash safety. Expired date partitions written by this run
        are then deleted. Those from earlier runs are never read again, but are left for their
        owner to clean up.
        """
        cutoff, previous_cutoff = cutoff.astimezone(UTC), self._cutoff()
        if previous_cutoff and cutoff <= previous_cutoff:
            return
        self._files.make_folder(f"{self._cutoffs}/{cutoff:{_CUTOFF_FORMAT}}")
        self._written_in_this_run = [
            load
            for load in self._written_in_this_run
            if self._remove_expired(*load, cutoff)
        ]

    def _remove_expired(self, key_type: str, load_path: str, cutoff: datetime) -> bool:
        """Delete the load's expired date partitions and return whether any partitions remain."""
        if not (retention := self._policy.retention(key_type)):
            return True
        partitions = self._files.folder_names(load_path)
        expired = [
            name
            for name in partitions
            if name < f"held_on={(cutoff - retention).date()}"
        ]
        for path in (
            [load_path]
            if expired == partitions
            else [f"{load_path}/{name}" for name in expired]
        ):
            self._files.remove(path)
        return expired != partitions

    def _cutoff(self) -> datetime | None:
        cutoffs = self._files.folder_names(self._cutoffs)
        return datetime.strptime(cutoffs[-1], _CUTOFF_FORMAT) if cutoffs else None

    def _unfreed(self, key_type: str, state_df: DataFrame) -> DataFrame:
        cutoff = self._cutoff()
        retention = self._policy.retention(key_type)
        if not (cutoff and retention):
            return state_df
        min_retained_time = F.lit(cutoff - retention + datetime.resolution)
        return state_df.filter(self._tables[key_type].is_between(min_retained_time))
