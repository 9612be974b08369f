"""End-to-end pipelines: log files to reports, and raw messages to minute metrics."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adweir.jobs.collection import CollectionRun, Collector
from adweir.jobs.reports import dates_of, rebuild_reports, stale_dates
from adweir.operators.quality import table_row_counts
from adweir.operators.routing import CleaningPolicy
from adweir.operators.summaries import top_campaigns
from adweir.sources.topics import (
    CLEAN_TOPIC,
    DEFAULT_PARTITIONS,
    RAW_TOPIC,
    FolderTopic,
    Topic,
)
from adweir.sources.warehouse import Warehouse
from adweir.streaming.cleaning import start_cleaning
from adweir.streaming.minutes import start_campaign_metrics, start_minutely_upsert

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlowReport:
    """Summary of a pipeline run and the resulting warehouse state."""

    collections: list[CollectionRun]
    rebuilt_dates: list[date]
    row_counts: dict[str, int]
    top_campaigns: list[Row]


def run_pipeline(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    policy: CleaningPolicy = CleaningPolicy(),
) -> FlowReport:
    """Collect, clean and aggregate new files in the landing directory, then rebuild reports.

    Tables, topics, archive, quarantine and checkpoints are stored under ``root``. Each stage tracks
    its own progress, so a rerun after an interruption at any point does not double-count.
    """
    warehouse = Warehouse.at(spark, root)
    warehouse.create_missing()
    raw_topic = FolderTopic(
        spark, f"{root}/topics/{RAW_TOPIC}", partitions=DEFAULT_PARTITIONS
    )
    clean_topic = FolderTopic(spark, f"{root}/topics/{CLEAN_TOPIC}")

    archive_dir = f"{root}/archive"
    quarantine_dir = f"{root}/quarantine"
    collection_runs = Collector(
        spark, landing_dir, archive_dir, quarantine_dir, raw_topic, warehouse.bronze
    ).collect()
    start_cleaning(
        raw_topic,
        f"{root}/checkpoints/cleaning",
        warehouse=warehouse,
        clean_topic=clean_topic,
        policy=policy,
    ).awaitTermination()
    start_minutely_upsert(
        clean_topic, f"{root}/checkpoints/minutes", minutely=warehouse.minutely
    ).awaitTermination()
    # The advertiser mart is built last, so checking it also detects incomplete rebuilds.
    dates = dates_of(
        stale_dates(warehouse.minutely.read(), warehouse.advertiser.read())
    )
    if dates:
        rebuild_reports(warehouse, dates)

    report = FlowReport(
        collection_runs,
        dates,
        dict(table_row_counts(warehouse).collect()),
        top_campaigns(warehouse.minutely.read()).collect(),
    )
    _log.info("finished %s", report)
    return report


def raw_to_metrics(
    raw_topic: Topic,
    checkpoint: str,
    *,
    warehouse: Warehouse,
    clean_topic: Topic,
    metrics_topic: Topic,
    policy: CleaningPolicy = CleaningPolicy(),
    every: timedelta | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start cleaning and minute metrics as two streams that share only the clean topic.

    Each resumes from its own checkpoint. Without ``every``, the cleaning query runs to completion
    first, so that the metrics query reads all of its output.
    """
    cleaning_query = start_cleaning(
        raw_topic,
        f"{checkpoint}/cleaning",
        warehouse=warehouse,
        clean_topic=clean_topic,
        policy=policy,
        every=every,
    )
    if every is None:
        cleaning_query.awaitTermination()
    sinks = {"minutely": warehouse.minutely, "metrics_topic": metrics_topic}
    metrics_query = start_campaign_metrics(
        clean_topic, f"{checkpoint}/metrics", **sinks, every=every
    )
    return cleaning_query, metrics_query
