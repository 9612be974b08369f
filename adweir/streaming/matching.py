"""Match the impression stream with the click stream, whichever side arrives first.

A stream-stream outer join requires a watermark and drops late events. Instead, pending events are
stored in a date-partitioned table, and each batch selects only the time buckets it can match.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweir.analytics.attribution import CLICK_WINDOW
from adweir.functions.measures import is_event_type
from adweir.functions.times import (
    floor_timestamp,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from adweir.jobs.reports import dates_of
from adweir.operators.bloom import semi_join_on_keys
from adweir.operators.skew import salted_join
from adweir.schemas import SILVER_SCHEMA
from adweir.session import run_concurrently
from adweir.sources.tables import LoadPartitionedTable
from adweir.sources.workspace import materialize
from adweir.streaming.batches import MicroBatch, start_stream

_PENDING_EVENTS_SCHEMA = {
    name: SILVER_SCHEMA[name]
    for name in (
        "id",
        "event_id",
        "event_type",
        "event_time",
        "user_id",
        "ad_id",
        "campaign_id",
    )
}
_MATCHES_SCHEMA = {
    "id": "bigint",
    "impression_id": "string",
    "click_id": "string",
    "campaign_id": "string",
    "lag_seconds": "double",
}


def open_matches_table(spark: SparkSession, path: str) -> LoadPartitionedTable:
    """Open the :func:`start_click_matching` table; read it with :func:`read_current_matches`."""
    return LoadPartitionedTable(spark, path, _MATCHES_SCHEMA)


def read_current_matches(matches: LoadPartitionedTable) -> DataFrame:
    """Return all impression-click pairs, plus a row with a null click per unmatched impression."""
    matches_df = matches.read()
    pairs = matches_df.filter(F.isnotnull("click_id"))
    unmatched = matches_df.filter(F.isnull("click_id")).join(
        pairs.select("id").distinct(), "id", "anti"
    )
    return pairs.unionByName(unmatched).select(*_MATCHES_SCHEMA).drop("id")


def start_click_matching(
    events: DataFrame,
    checkpoint: str,
    *,
    matches: LoadPartitionedTable,
    window: timedelta = CLICK_WINDOW,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write each impression on arrival, and each impression-click pair once both have arrived.

    A click matches the impressions of the same user and ad up to ``window`` before it.
    """
    spark = matches.spark
    pending_table = LoadPartitionedTable(
        spark,
        f"{checkpoint}/waiting",
        _PENDING_EVENTS_SCHEMA,
        "event_date",
        "event_time",
    )

    def process_batch(batch: MicroBatch) -> None:
        new_events = materialize(batch.rows)
        candidates = materialize(
            _filter_match_candidates(
                pending_table.read_without(batch.load_id), new_events, window
            )
        )
        pairs = _join_impressions_to_clicks(
            new_events, new_events.union(candidates), window
        ).union(_join_impressions_to_clicks(candidates, new_events, window))
        impressions = new_events.filter(is_event_type("impression")).withColumnRenamed(
            "event_id", "impression_id"
        )
        results = pairs.unionByName(impressions, allowMissingColumns=True)
        run_concurrently(
            spark,
            [
                lambda: matches.write_load(results, batch.load_id),
                lambda: pending_table.write_load(new_events, batch.load_id),
            ],
        )

    impressions_and_clicks = events.filter(is_event_type("impression", "click")).select(
        *_PENDING_EVENTS_SCHEMA
    )
    return start_stream(impressions_and_clicks, process_batch, checkpoint, every)


def _filter_match_candidates(
    pending_events: DataFrame, new_events: DataFrame, window: timedelta
) -> DataFrame:
    """Return pending events with a new event's user and ad, in the same or adjacent time bucket."""
    bucket = floor_timestamp("event_time", window)
    adjacent_bucket = F.when(
        is_event_type("click"), shift_timestamp(bucket, -window)
    ).otherwise(shift_timestamp(bucket, window))
    bucket_keys = new_events.select(
        "user_id", "ad_id", F.explode(F.array(bucket, adjacent_bucket)).alias("slot")
    )
    join_keys = materialize(bucket_keys.distinct())
    bucket_dates = F.sequence(
        utc_date("slot"), utc_date(shift_timestamp("slot", window))
    )
    dates = dates_of(join_keys.select(F.explode(bucket_dates).alias("metric_date")))
    pruned_events = pending_events.filter(F.col("event_date").isin(dates)).withColumn(
        "slot", bucket
    )
    return semi_join_on_keys(pruned_events, join_keys, join_keys.columns).select(
        *_PENDING_EVENTS_SCHEMA
    )


def _join_impressions_to_clicks(
    impression_source: DataFrame, click_source: DataFrame, window: timedelta
) -> DataFrame:
    """Range join on time buckets: a click can only match in its own bucket or the previous one."""
    bucket = floor_timestamp("event_time", window)
    impressions = impression_source.filter(is_event_type("impression")).withColumn(
        "slot", bucket
    )
    clicks = click_source.filter(is_event_type("click")).select(
        "user_id",
        "ad_id",
        F.explode(F.array(bucket, shift_timestamp(bucket, -window))).alias("slot"),
        F.col("event_id").alias("click_id"),
        F.col("event_time").alias("click_time"),
    )
    return (
        salted_join(impressions, clicks, ["user_id", "ad_id", "slot"], spread_by="id")
        .withColumn("lag_seconds", seconds_between("event_time", "click_time"))
        .filter(F.col("lag_seconds").between(0, window.total_seconds()))
        .withColumnRenamed("event_id", "impression_id")
        .select(*_MATCHES_SCHEMA)
    )
