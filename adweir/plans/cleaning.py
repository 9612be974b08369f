"""Queries that validate, route and deduplicate the feed of decoded events."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.jobs import cleaning
from adweir.operators import admission, dedup, lateness, metrics, routing
from adweir.operators.validation import is_valid, with_validation_errors
from adweir.schemas import (
    AMOUNT_FIELDS,
    CAMPAIGN_KEY,
    DECODED_EVENT_SCHEMA,
    SILVER_SCHEMA,
)
from adweir.sources.tables import LOAD_ID_COLUMN, LoadPartitionedTable
from adweir.sources.warehouse import Warehouse
from adweir.sources.workspace import materialize, new_scratch_dir
from adweir.streaming.holds import DedupStateStore

# A backfill processes all history in one batch, so it can afford twice the dedup retention.
BACKFILL_POLICY = routing.CleaningPolicy(timedelta(hours=48), timedelta(hours=336))
DELAYS_IN_MINUTES = (1, 5, 10, 30, 60, 180)
RETENTIONS_IN_HOURS = (1, 24, 48, 168, 336)
HOLD_CUTOFF = datetime(2026, 3, 24, tzinfo=UTC)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split events into valid and invalid tables and return each event's validation result."""
    valid = LoadPartitionedTable(
        spark, new_scratch_dir(spark, "valid-events"), DECODED_EVENT_SCHEMA
    )
    invalid = Warehouse.empty(spark).invalid
    validated = cleaning.split_valid(
        _events(spark, data_dir), valid, invalid, "validation"
    )
    return validated.select("arrival_seq", "is_valid", "errors")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows of a bulk load that would violate a silver table constraint."""
    warehouse = Warehouse.at(spark, data_dir)
    return admission.find_constraint_violations(
        warehouse.decoded.read(), warehouse.silver.read()
    )


def delayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events ingested more than ten minutes after their event time."""
    delayed = lateness.get_delayed_events(_events(spark, data_dir))
    return delayed.select("arrival_seq", "event_id", "campaign_id", "delay_seconds")


def route_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full records of late events and return each valid event's watermark at arrival."""
    watermarked = cleaning.split_late(
        _events(spark, data_dir), Warehouse.empty(spark).late, "lateness"
    )
    return watermarked.select(
        "arrival_seq", "event_id", "event_time", "watermark_time", "is_late"
    )


def dedup_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate event ids that arrive within 24 hours of the accepted event."""
    events = _read_dedup_candidates(spark, data_dir)
    labelled = dedup.label_duplicates(events, "event_id", dedup.EVENT_RETENTION)
    return labelled.select("arrival_seq", "event_id", "is_duplicate", "kept_seq")


def dedup_conversion_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event id, then flag duplicate conversion or event ids within seven days."""
    events = _read_dedup_candidates(spark, data_dir).withColumn(
        "dedup_key", dedup.secondary_dedup_key()
    )
    deduplicated = dedup.deduplicate(events, "event_id", dedup.EVENT_RETENTION)
    projected = materialize(
        deduplicated.select("arrival_seq", "dedup_key", "ingestion_time")
    )
    labelled = dedup.label_duplicates(
        projected, "dedup_key", dedup.CONVERSION_RETENTION
    )
    return labelled.select("arrival_seq", "dedup_key", "is_duplicate", "kept_seq")


def clean_events_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four silver tables from the full history and return each event's route."""
    events = _events(spark, data_dir)
    target = Warehouse.empty(spark)
    routed = cleaning.backfill(events, target, "backfill", BACKFILL_POLICY)
    return routed.select("arrival_seq", "event_id", *routing.ROUTING_COLUMNS)


def reprocess_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four silver tables from bronze in one run and return each raw message's route."""
    bronze = Warehouse.at(spark, data_dir).bronze.read()
    routed = cleaning.reprocess(bronze, Warehouse.empty(spark), "reprocessed")
    return routed.select(
        F.col("arrival_seq").alias("id"), "event_id", *routing.ROUTING_COLUMNS
    )


def clean_minutely_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutely metrics from the feed, excluding invalid, late and duplicate events."""
    events = _events(spark, data_dir)
    clean = routing.deduplicate_on_time_events(
        events, "event_time", *CAMPAIGN_KEY, *AMOUNT_FIELDS
    )
    return metrics.compute_minutely_metrics(clean).drop("metric_date")


def route_money_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cost and revenue of clean and rejected events by advertiser and routing outcome."""
    return routing.summarize_amounts_by_outcome(
        routing.route_events(with_validation_errors(_events(spark, data_dir)))
    )


def expire_dedup_state(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLD_CUTOFF
) -> DataFrame:
    """Return the feed's deduplication state after evicting the keys that expire by ``cutoff``."""
    state = DedupStateStore(
        spark, new_scratch_dir(spark, "cleaning-state"), routing.CleaningPolicy()
    )
    state.record(
        routing.route_events(with_validation_errors(_events(spark, data_dir))), "feed"
    )
    state.free(cutoff)
    return state.current()


def silver_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the silver table and return the result."""
    source = Warehouse.at(spark, data_dir)
    silver = Warehouse.empty(spark).silver
    rejected = LoadPartitionedTable(
        spark, new_scratch_dir(spark, "withheld-events"), SILVER_SCHEMA
    )
    silver.write_load(source.silver.read(), "stored")
    cleaning.merge_events(source.decoded.read(), silver, rejected, "inserted")
    return silver.read().select(
        "event_id",
        F.col(LOAD_ID_COLUMN).alias("origin"),
        "event_type",
        "event_time",
        "ingestion_time",
        "user_id",
        "campaign_id",
        *AMOUNT_FIELDS,
        "conversion_id",
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late event count, cost and revenue for each candidate watermark delay."""
    return lateness.delay_sweep(_events(spark, data_dir), is_valid(), DELAYS_IN_MINUTES)


def dedup_retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate event ids detected and missed for each candidate retention period."""
    return dedup.retention_sweep(
        _read_dedup_candidates(spark, data_dir), RETENTIONS_IN_HOURS
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.at(spark, data_dir).decoded.read()


def _read_dedup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).filter(
        "event_id IS NOT NULL AND ingestion_time IS NOT NULL"
    )
