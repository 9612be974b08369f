"""Queries that build, replay and publish campaign metrics and the marts."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.jobs import maintenance, reports
from adweir.operators import metrics, summaries
from adweir.operators.quality import union_all
from adweir.schemas import (
    CAMPAIGN_KEY,
    METRICS_SCHEMA,
    VERSION_SCHEMA,
    WINDOW_METRICS_SCHEMA,
)
from adweir.sources.tables import LOAD_ID_COLUMN, ParquetTable
from adweir.sources.topics import CLEAN_TOPIC, METRICS_TOPIC, FolderTopic
from adweir.sources.warehouse import MARTS, Warehouse
from adweir.sources.workspace import new_scratch_dir

REHEARSAL_DATES = (date(2026, 3, 10), date(2026, 2, 28))


def minutely_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the minutely metrics from all events in the silver table."""
    minutely_table = Warehouse.empty(spark).minutely
    maintenance.recompute_minute_metrics(
        Warehouse.at(spark, data_dir).silver.read(), minutely_table
    )
    return minutely_table.read().drop(*VERSION_SCHEMA, LOAD_ID_COLUMN)


def compact_minutely_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutely table compacted to the latest version of each row."""
    compacted_table = Warehouse.empty(spark).minutely
    maintenance.compact(Warehouse.at(spark, data_dir).minutely, compacted_table)
    return compacted_table.read().select(
        "insert_seq", "metric_date", *WINDOW_METRICS_SCHEMA, "updated_at"
    )


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly campaign mart for all dates from the minutely table."""
    return _build_mart(
        "hourly", Warehouse.at(spark, data_dir).minutely, metrics.hourly_metrics
    )


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily campaign mart for all dates from the hourly mart."""
    return _build_mart(
        "daily", Warehouse.at(spark, data_dir).hourly, metrics.daily_metrics
    )


def advertiser_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily advertiser mart for all dates from the daily campaign mart."""
    return _build_mart(
        "advertiser", Warehouse.at(spark, data_dir).daily, metrics.advertiser_metrics
    )


def daily_report_rebuild(
    spark: SparkSession, data_dir: str, dates: tuple[date, ...] = REHEARSAL_DATES
) -> DataFrame:
    """Rebuild the given dates in copies of all three marts and return their current rows."""
    warehouse = Warehouse.at(spark, data_dir).with_copies(*MARTS)
    reports.rebuild_reports(warehouse, dates)
    marts_df = union_all(
        metrics.get_latest_versions(getattr(warehouse, name).read()).withColumn(
            "mart", F.lit(name)
        )
        for name in MARTS
    )
    return marts_df.select(
        "mart", "metric_date", *metrics.MINUTE_KEY, "campaign_count", *METRICS_SCHEMA
    )


def refresh_stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh missing and outdated dates in a copy of the daily mart and return the rebuilt rows."""
    warehouse = Warehouse.at(spark, data_dir).with_copies("daily")
    stale_dates_df = reports.refresh_daily_mart(warehouse)
    rebuilt_df = warehouse.daily.read().join(stale_dates_df, "metric_date")
    return rebuilt_df.select("metric_date", *CAMPAIGN_KEY, "reason", *METRICS_SCHEMA)


def late_event_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay late events into a copy of the minutely table and return the corrected rows."""
    empty_warehouse = Warehouse.empty(spark)
    warehouse = replace(
        Warehouse.at(spark, data_dir).with_copies("minutely"),
        **{name: getattr(empty_warehouse, name) for name in MARTS},
    )
    return reports.replay_late_events(warehouse).drop("metric_date", "window_end")


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time counts and average per-minute rates for each campaign."""
    return summaries.campaign_summary(_read_minutely(spark, data_dir))


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by impressions."""
    return summaries.top_campaigns(_read_minutely(spark, data_dir))


def recent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows in the minutely table."""
    return summaries.recent_metrics(_read_minutely(spark, data_dir))


def encode_clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a scratch clean topic from the silver table and return the published messages."""
    topic = FolderTopic(spark, new_scratch_dir(spark, CLEAN_TOPIC))
    messages_df = maintenance.republish_events(
        Warehouse.at(spark, data_dir).silver.read(), topic
    )
    return messages_df.select("event_id", "message_key", "message_value")


def encode_metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a scratch metrics topic from the current minutely rows and return the messages."""
    topic = FolderTopic(spark, new_scratch_dir(spark, METRICS_TOPIC))
    messages_df = maintenance.republish_minute_metrics(
        _read_minutely(spark, data_dir), topic
    )
    return messages_df.select(
        "metric_date", *metrics.MINUTE_KEY, "message_key", "message_value"
    )


def _read_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.at(spark, data_dir).minutely.read()


def _build_mart(name: str, source: ParquetTable, rollup: reports.Rollup) -> DataFrame:
    mart = getattr(Warehouse.empty(source.spark), name)
    reports.build_mart(source, rollup, mart)
    return mart.read().drop(*VERSION_SCHEMA)
