"""Data quality and audit queries for warehouse tables and rejected events."""

from pyspark.sql import DataFrame, SparkSession

from adweir.functions.measures import event_measures
from adweir.functions.times import utc_date
from adweir.operators import quality, rejects
from adweir.operators.metrics import get_latest_versions
from adweir.operators.validation import filter_valid_events
from adweir.schemas import MEASURES
from adweir.sources.tables import ParquetTable
from adweir.sources.warehouse import MARTS, Warehouse


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the silver table and the decoded feed, and count rejected rows."""
    warehouse = Warehouse.at(spark, data_dir)
    tables = warehouse.read_named("silver") | {"ad_events": warehouse.decoded.read()}
    return quality.check_event_quality(
        tables, warehouse.read_named("invalid", "duplicate", "late")
    )


def metric_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run range and zero-denominator checks on the minutely table and the daily marts."""
    warehouse = Warehouse.at(spark, data_dir)
    marts = warehouse.read_named("daily", "advertiser")
    return quality.check_metric_quality(warehouse.read_named("minutely"), marts)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each bronze, silver and gold table."""
    return quality.table_row_counts(Warehouse.at(spark, data_dir))


def metric_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rates that don't match their row's measures, across all four metric tables."""
    return quality.find_rate_mismatches(
        Warehouse.at(spark, data_dir).read_named("minutely", *MARTS)
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each mart and the next finer grain, by date and advertiser."""
    warehouse = Warehouse.at(spark, data_dir)
    marts = {name: _read_current_measures(getattr(warehouse, name)) for name in MARTS}
    return quality.reconcile(_read_current_measures(warehouse.minutely), marts)


def minutely_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the minutely table and silver events, by date and advertiser."""
    warehouse = Warehouse.at(spark, data_dir)
    metric_date = utc_date("event_time").alias("metric_date")
    expected = (
        warehouse.silver.read()
        .groupBy(metric_date, "advertiser_id")
        .agg(*event_measures())
    )
    return quality.reconcile(
        expected, {"minutely": _read_current_measures(warehouse.minutely)}
    ).drop("mart")


def invalid_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid events by day and reason, including how many failed for that reason alone."""
    return rejects.summarize_invalid_reasons(
        Warehouse.at(spark, data_dir).invalid.read()
    )


def recoverable_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected messages that parse in the producer format as valid events not in silver."""
    warehouse = Warehouse.at(spark, data_dir)
    return rejects.find_recoverable_events(
        warehouse.bronze.read(), warehouse.silver.read()
    )


def route_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean, invalid, duplicate and late events per day and advertiser."""
    tables = Warehouse.at(spark, data_dir).read_named(
        "silver", "invalid", "duplicate", "late"
    )
    return rejects.count_events_by_route(*tables.values())


def late_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much excluding late events understates each advertiser's daily metrics."""
    warehouse = Warehouse.at(spark, data_dir)
    return rejects.compute_late_event_impact(
        warehouse.late.read(), warehouse.silver.read()
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids in the feed, distinguishing harmless retries from id collisions."""
    return rejects.find_duplicate_conflicts(
        Warehouse.at(spark, data_dir).decoded.read()
    )


def duplicate_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rejected duplicates to their original events in the silver table."""
    warehouse = Warehouse.at(spark, data_dir)
    return rejects.match_duplicates_to_originals(
        warehouse.duplicate.read(), warehouse.silver.read()
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of conversions linked by shared ids, and the revenue they would overcount."""
    return rejects.find_duplicate_clusters(
        filter_valid_events(Warehouse.at(spark, data_dir).decoded.read())
    )


def _read_current_measures(table: ParquetTable) -> DataFrame:
    return get_latest_versions(table.read(), *MEASURES)
