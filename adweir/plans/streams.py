"""Queries that replay a stored table through a streaming job and return the job's output.

The input is split into ``waves`` batches, and the job restarts from its checkpoint between them.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweir.operators.metrics import MINUTE_KEY, get_latest_versions
from adweir.operators.quality import union_all
from adweir.operators.routing import ROUTING_COLUMNS, CleaningPolicy
from adweir.schemas import (
    AMOUNT_FIELDS,
    EVENT_SCHEMA,
    METRICS_SCHEMA,
    VERSION_SCHEMA,
    WINDOW_METRICS_SCHEMA,
)
from adweir.sources.topics import CLEAN_TOPIC, METRICS_TOPIC, FolderTopic
from adweir.sources.warehouse import Warehouse
from adweir.sources.workspace import new_scratch_dir
from adweir.streaming import cleaning, matching, minutes, monitors, silver, visits
from adweir.streaming.replay import replay

WAVES = 2


def clean_events_stream(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return the route of each raw message, read from the cleaning stream's outputs."""
    return _cleaned(spark, data_dir, CleaningPolicy(), waves)


def clean_events_live_broker(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return the route of each raw message when ids expire by processing time, as in production.

    Folder topics simulate the broker and publish each batch of clean events atomically.
    """
    return _cleaned(
        spark, data_dir, CleaningPolicy(clock=cleaning.PROCESSING_TIME_COLUMN), waves
    )


def campaign_metrics_stream(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return campaign metrics for each closed one-minute window in the clean topic."""
    minutely_table = Warehouse.empty(spark).minutely
    start = partial(
        minutes.start_campaign_metrics,
        minutely=minutely_table,
        metrics_topic=FolderTopic(spark, new_scratch_dir(spark, METRICS_TOPIC)),
        set_aside=silver.open_dead_letter_table(
            spark, new_scratch_dir(spark, "set-aside")
        ),
    )
    _replay_clean_topic(spark, data_dir, start, waves)
    return minutely_table.read().select(*WINDOW_METRICS_SCHEMA)


def stream_late_drop(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return the clean events that the metrics stream drops because their window has closed."""
    dropped_table = minutes.open_dropped_events_table(
        spark, new_scratch_dir(spark, "dropped-events")
    )
    _replay_clean_topic(
        spark, data_dir, partial(minutes.start_drop_audit, dropped=dropped_table), waves
    )
    return dropped_table.read().select(
        "arrival_seq",
        "event_id",
        "campaign_id",
        "window_start",
        "newest_event_time",
        "cost",
    )


def stream_minutely_upsert(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return the latest metrics for each minute in the clean topic, including all late events."""
    minutely_table = Warehouse.empty(spark).minutely
    start = partial(minutes.start_minutely_upsert, minutely=minutely_table)
    _replay_clean_topic(spark, data_dir, start, waves)
    return get_latest_versions(minutely_table.read(), *METRICS_SCHEMA).select(
        *MINUTE_KEY, *METRICS_SCHEMA
    )


def stream_silver_insert(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return the silver table loaded from the clean topic, deduplicated by event id."""
    silver_table = Warehouse.empty(spark).silver
    dead_letter_table = silver.open_dead_letter_table(
        spark, new_scratch_dir(spark, "set-aside")
    )
    start = partial(
        silver.start_silver_insert, silver=silver_table, set_aside=dead_letter_table
    )
    _replay_clean_topic(spark, data_dir, start, waves)
    return silver_table.read().select(F.col("id").alias("arrival_seq"), *EVENT_SCHEMA)


def stream_sliding_metrics(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return advertiser metrics over five-minute windows that slide by one minute."""
    metrics_table = monitors.open_sliding_metrics_table(
        spark, new_scratch_dir(spark, "sliding-metrics")
    )
    events_df = _clean_events(spark, data_dir, "advertiser_id", *AMOUNT_FIELDS)
    _replay_rows(
        events_df,
        "id",
        partial(monitors.start_sliding_metrics, results=metrics_table),
        waves,
    )
    return metrics_table.current()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return hourly statistics on invalid and delayed events in the feed."""
    quality_table = monitors.open_quality_table(
        spark, new_scratch_dir(spark, "feed-quality")
    )
    start = partial(monitors.start_quality_monitor, results=quality_table)
    _replay_rows(
        Warehouse.at(spark, data_dir).decoded.read(), "arrival_seq", start, waves
    )
    return quality_table.current()


def stream_advertiser_daily(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return the advertiser mart maintained from the stream of minutely metric versions."""
    mart = Warehouse.empty(spark).advertiser
    start = partial(monitors.start_advertiser_mart, mart=mart)
    _replay_rows(
        Warehouse.at(spark, data_dir).minutely.read(), "insert_seq", start, waves
    )
    return get_latest_versions(mart.read()).drop(*VERSION_SCHEMA)


def stream_click_matching(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Left join each impression to the matching clicks that follow it within 30 minutes."""
    matches_table = matching.open_matches_table(
        spark, new_scratch_dir(spark, "click-matches")
    )
    events_df = _clean_events(
        spark, data_dir, "event_id", "user_id", "ad_id", "campaign_id"
    )
    _replay_rows(
        events_df,
        "id",
        partial(matching.start_click_matching, matches=matches_table),
        waves,
    )
    return matching.read_current_matches(matches_table)


def stream_user_sessions(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps longer than 30 minutes."""
    visits_table = visits.open_visits_table(spark, new_scratch_dir(spark, "visits"))
    events_df = _clean_events(spark, data_dir, "user_id", *AMOUNT_FIELDS)
    _replay_rows(
        events_df, "id", partial(visits.start_visits, visits=visits_table), waves
    )
    return visits.read_current_visits(visits_table)


def _cleaned(
    spark: SparkSession, data_dir: str, policy: CleaningPolicy, waves: int
) -> DataFrame:
    warehouse = Warehouse.empty(spark)
    topic = FolderTopic(spark, new_scratch_dir(spark, CLEAN_TOPIC))
    bronze_df = Warehouse.at(spark, data_dir).bronze.read()
    messages_df = bronze_df.select("id", "kafka_key", "raw_payload").toDF(*topic.schema)
    start = partial(
        cleaning.start_cleaning, warehouse=warehouse, clean_topic=topic, policy=policy
    )
    replay(messages_df, "arrival_seq", start, waves)

    # Unlike the silver table, the topic includes events whose id recurred after dedup state expired.
    event_id = F.get_json_object("message_value", "$.event_id")
    outputs_by_route = {
        "clean": topic.read().select("arrival_seq", event_id).toDF("id", "event_id"),
        "invalid": warehouse.invalid.read().withColumnRenamed(
            "validation_errors", "errors"
        ),
        "late": warehouse.late.read(),
        "duplicate": warehouse.duplicate.read(),
    }
    routed_df = union_all(
        df.withColumn("route", F.lit(route)) for route, df in outputs_by_route.items()
    )
    return routed_df.select("id", "event_id", *ROUTING_COLUMNS)


def _clean_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    events_df = Warehouse.at(spark, data_dir).silver.read()
    return events_df.select("id", "event_type", "event_time", *columns)


def _replay_clean_topic(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery], waves: int
) -> None:
    replay(
        Warehouse.at(spark, data_dir).clean_messages.read(), "arrival_seq", start, waves
    )


def _replay_rows(
    df: DataFrame,
    order: str,
    start: Callable[[DataFrame, str], StreamingQuery],
    waves: int,
) -> None:
    replay(
        df,
        order,
        lambda topic, checkpoint: start(topic.read_stream(), checkpoint),
        waves,
    )
