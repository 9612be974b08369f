"""Streaming aggregates: sliding advertiser metrics, data quality, and the daily advertiser mart."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweir.functions.measures import (
    event_measures,
    metric_columns,
    safe_divide,
    summed_measures,
)
from adweir.functions.times import HOUR, floor_timestamp
from adweir.jobs.reports import dates_of
from adweir.operators import metrics
from adweir.operators.bloom import semi_join_on_keys
from adweir.operators.lateness import ALLOWED_DELAY, logging_delay
from adweir.operators.validation import is_valid
from adweir.schemas import (
    AMOUNT_FIELDS,
    CAMPAIGN_KEY,
    CAMPAIGN_WINDOW_SCHEMA,
    MEASURES,
    METRICS_SCHEMA,
    MONEY_TOTAL_TYPE,
    WINDOW_SCHEMA,
)
from adweir.session import run_concurrently
from adweir.sources.tables import DatePartitionedTable, LoadPartitionedTable
from adweir.sources.workspace import materialize
from adweir.streaming.batches import (
    MicroBatch,
    UpsertTable,
    MonotonicVersionClock,
    start_stream,
)

_SLIDING_METRICS_SCHEMA = (
    WINDOW_SCHEMA
    | {"advertiser_id": "string"}
    | METRICS_SCHEMA
    | dict.fromkeys(AMOUNT_FIELDS, MONEY_TOTAL_TYPE)
)
_METRIC_DELTAS_SCHEMA = {
    name: CAMPAIGN_WINDOW_SCHEMA[name]
    for name in ("metric_date", *CAMPAIGN_KEY, *MEASURES)
}
_METRIC_DELTAS_SCHEMA |= dict.fromkeys(AMOUNT_FIELDS, MONEY_TOTAL_TYPE)
_QUALITY_SCHEMA = {
    "hour_start": "timestamp",
    "events": "bigint",
    "invalid_events": "bigint",
    "invalid_share": "double",
    "delayed_events": "bigint",
    "max_delay_seconds": "double",
}


def open_sliding_metrics_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the output table of :func:`start_sliding_metrics`."""
    keys = ("window_start", "advertiser_id")
    return UpsertTable.at(
        spark,
        path,
        _SLIDING_METRICS_SCHEMA,
        keys,
        date_column="metric_date",
        date_of="window_start",
    )


def start_sliding_metrics(
    events: DataFrame,
    checkpoint: str,
    *,
    results: UpsertTable,
    minutes: int = 5,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain advertiser metrics over windows of length ``minutes`` that slide by one minute.

    Late events are never dropped.
    """
    window = F.window("event_time", f"{minutes} minutes", "1 minute")
    totals = events.groupBy(window, "advertiser_id").agg(*event_measures())
    updates = totals.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "advertiser_id",
        *metric_columns(MONEY_TOTAL_TYPE),
    )
    return _start_upserts(updates, results, checkpoint, every)


def open_quality_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the output table of :func:`start_quality_monitor`."""
    return UpsertTable.at(spark, path, _QUALITY_SCHEMA, ("hour_start",))


def start_quality_monitor(
    events: DataFrame,
    checkpoint: str,
    *,
    results: UpsertTable,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Count invalid and delayed events per ingestion hour. The state holds one row per hour."""
    delay = logging_delay()
    hourly_stats = events.groupBy(
        floor_timestamp("ingestion_time", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(~is_valid()).alias("invalid_events"),
        F.count_if(delay > ALLOWED_DELAY.total_seconds()).alias("delayed_events"),
        F.max(delay).alias("max_delay_seconds"),
    )
    updates = hourly_stats.withColumn(
        "invalid_share", safe_divide("invalid_events", "events")
    )
    return _start_upserts(updates, results, checkpoint, every)


def start_advertiser_mart(
    minute_metrics: DataFrame,
    checkpoint: str,
    *,
    mart: DatePartitionedTable,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update the advertiser mart from a stream of versioned per-minute metrics.

    A replayed minute replaces its earlier contribution, so totals can decrease. For the affected
    minutes, each batch records the delta between the new and previous measures, per campaign and
    day. An advertiser's daily total is the sum of these deltas.
    """
    spark = mart.spark
    history_table = LoadPartitionedTable(
        spark, f"{checkpoint}/minutes", CAMPAIGN_WINDOW_SCHEMA, "metric_date"
    )
    deltas_table = LoadPartitionedTable(
        spark, f"{checkpoint}/changes", _METRIC_DELTAS_SCHEMA, "metric_date"
    )
    version_clock = MonotonicVersionClock(spark, checkpoint)

    def process_batch(batch: MicroBatch) -> None:
        incoming = materialize(batch.rows.select(*CAMPAIGN_WINDOW_SCHEMA))
        dates = dates_of(incoming)
        pruned_history = history_table.read_without(batch.load_id).filter(
            F.col("metric_date").isin(dates)
        )
        previous_versions = semi_join_on_keys(
            pruned_history.select(*CAMPAIGN_WINDOW_SCHEMA),
            incoming,
            metrics.get_key_columns(incoming),
        )
        deltas = _compute_metric_deltas(
            materialize(metrics.get_latest_versions(previous_versions)), incoming
        )
        run_concurrently(
            spark,
            [
                lambda: history_table.write_load(incoming, batch.load_id),
                lambda: deltas_table.write_load(deltas, batch.load_id),
            ],
        )
        join_keys = ["metric_date", "advertiser_id"]
        affected_deltas = semi_join_on_keys(
            deltas_table.read_dates(dates),
            deltas_table.read_load(batch.load_id),
            join_keys,
        )
        mart.append(
            metrics.with_version(
                metrics.aggregate_advertiser_daily(affected_deltas),
                version_clock.stamp(batch),
            )
        )

    return start_stream(minute_metrics, process_batch, checkpoint, every)


def _compute_metric_deltas(previous: DataFrame, incoming: DataFrame) -> DataFrame:
    current = metrics.get_latest_versions(previous.unionByName(incoming), *MEASURES)
    retractions = previous.select(*current.columns).withColumns(
        {name: -F.col(name) for name in MEASURES}
    )
    return (
        current.union(retractions)
        .groupBy("metric_date", *CAMPAIGN_KEY)
        .agg(*summed_measures())
    )


def _start_upserts(
    updates: DataFrame, results: UpsertTable, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    def process_batch(batch: MicroBatch) -> None:
        results.upsert(batch, batch.rows)

    return start_stream(updates, process_batch, checkpoint, every, output_mode="update")
