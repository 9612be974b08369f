"""Bronze, silver and gold table definitions and their paths under the warehouse root."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adweir import schemas
from adweir.session import run_concurrently
from adweir.sources.files import HadoopFileSystem
from adweir.sources.tables import (
    DatePartitionedTable,
    LoadPartitionedTable,
    ParquetTable,
)
from adweir.sources.workspace import new_scratch_dir

TABLE_NAMES = {
    "bronze": "bronze_ad_events",
    "silver": "silver_ad_events",
    "invalid": "silver_invalid_events",
    "duplicate": "silver_duplicate_events",
    "late": "silver_late_events",
    "minutely": "gold_campaign_metrics_minutely",
    "hourly": "gold_campaign_metrics_hourly",
    "daily": "gold_campaign_metrics_daily",
    "advertiser": "gold_advertiser_mart_daily",
}
MARTS = ("hourly", "daily", "advertiser")


@dataclass(frozen=True)
class Warehouse:
    """Every table that the jobs read or write. Use ``dataclasses.replace`` to relocate one."""

    spark: SparkSession
    decoded: ParquetTable
    clean_messages: ParquetTable
    fetched: ParquetTable
    bronze: LoadPartitionedTable
    silver: LoadPartitionedTable
    invalid: LoadPartitionedTable
    duplicate: LoadPartitionedTable
    late: LoadPartitionedTable
    minutely: LoadPartitionedTable
    hourly: DatePartitionedTable
    daily: DatePartitionedTable
    advertiser: DatePartitionedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Return a warehouse with each table located at ``<root>/<table name>.parquet``."""
        paths = {alias: f"{root}/{name}.parquet" for alias, name in TABLE_NAMES.items()}
        event_date_options = {"date_column": "event_date", "date_of": "event_time"}
        window_table_options = {
            "schema": schemas.CAMPAIGN_WINDOW_SCHEMA,
            "date_column": "metric_date",
            "sort_by": (*schemas.CAMPAIGN_KEY, "window_start"),
        }
        return cls(
            spark=spark,
            decoded=ParquetTable(
                spark, f"{root}/ad_events.parquet", schemas.DECODED_EVENT_SCHEMA
            ),
            clean_messages=ParquetTable(
                spark, f"{root}/clean_topic.parquet", schemas.MESSAGE_SCHEMA
            ),
            fetched=ParquetTable(
                spark, f"{root}/bronze_broker_events.parquet", schemas.FETCHED_SCHEMA
            ),
            bronze=LoadPartitionedTable(spark, paths["bronze"], schemas.BRONZE_SCHEMA),
            silver=LoadPartitionedTable(
                spark, paths["silver"], schemas.SILVER_SCHEMA, **event_date_options
            ),
            invalid=LoadPartitionedTable(
                spark, paths["invalid"], schemas.INVALID_EVENT_SCHEMA
            ),
            duplicate=LoadPartitionedTable(
                spark, paths["duplicate"], schemas.DUPLICATE_EVENT_SCHEMA
            ),
            late=LoadPartitionedTable(spark, paths["late"], schemas.LATE_EVENT_SCHEMA),
            minutely=LoadPartitionedTable(
                spark, paths["minutely"], **window_table_options
            ),
            hourly=DatePartitionedTable(spark, paths["hourly"], **window_table_options),
            daily=DatePartitionedTable(
                spark,
                paths["daily"],
                schemas.CAMPAIGN_DAILY_SCHEMA,
                "metric_date",
                sort_by=schemas.CAMPAIGN_KEY,
            ),
            advertiser=DatePartitionedTable(
                spark,
                paths["advertiser"],
                schemas.ADVERTISER_DAILY_SCHEMA,
                "metric_date",
                sort_by=("advertiser_id",),
            ),
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in shared scratch space, for dry runs."""
        return cls.at(spark, new_scratch_dir(spark, "warehouse"))

    def with_copies(self, *aliases: str) -> "Warehouse":
        """Return a warehouse with the given tables replaced by copies that a dry run can modify."""
        scratch_warehouse = self.empty(self.spark)
        copies = {alias: getattr(scratch_warehouse, alias) for alias in aliases}
        copy_actions = [
            partial(copy.append, getattr(self, alias).read())
            for alias, copy in copies.items()
        ]
        run_concurrently(self.spark, copy_actions)
        return replace(self, **copies)

    def create_missing(self) -> None:
        """Create an empty directory for each missing table in ``TABLE_NAMES`` so it can be read."""
        for alias in TABLE_NAMES:
            table = getattr(self, alias)
            if not table.exists():
                HadoopFileSystem(self.spark).make_folder(table.path)

    def read_named(self, *aliases: str) -> dict[str, DataFrame]:
        """Read several tables, such as ``"silver"`` and ``"late"``, keyed by their full names."""
        return {TABLE_NAMES[alias]: getattr(self, alias).read() for alias in aliases}
