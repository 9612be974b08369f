"""Table maintenance: schema upgrades, compaction, recomputation and republishing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adweir.operators import metrics
from adweir.operators.messages import with_event_message, with_metric_message
from adweir.operators.partitions import merge_partitions
from adweir.schemas import KAFKA_POSITION_SCHEMA, VERSION_SCHEMA
from adweir.session import run_concurrently
from adweir.sources.tables import (
    DatePartitionedTable,
    LoadPartitionedTable,
    ParquetTable,
    new_load_id,
    create_empty_df,
)
from adweir.sources.topics import Topic
from adweir.sources.warehouse import TABLE_NAMES, Warehouse
from adweir.sources.workspace import materialize


def upgrade_schema(table: LoadPartitionedTable) -> list[str]:
    """Add missing schema columns to an older table without date partitions; return their names.

    No data is rewritten. An empty load records the full schema, so that any reader which merges
    Parquet schemas sees the new columns, with nulls for existing rows.
    """
    existing_columns = table.spark.read.parquet(table.path, mergeSchema=True).columns
    missing_columns = [name for name in table.schema if name not in existing_columns]
    if missing_columns:
        table.append(create_empty_df(table.spark, table.schema))
    return missing_columns


def compact(
    source: ParquetTable, target: DatePartitionedTable | LoadPartitionedTable
) -> None:
    """Compact a table into a new one with sorted files, keeping only the latest metric versions.

    This merges the many small loads of a stream, and partitions an imported table by date.
    """
    if target.exists():
        raise FileExistsError(target.path)
    is_versioned = VERSION_SCHEMA.keys() <= source.schema.keys()
    target.append(
        metrics.get_latest_versions(source.read()) if is_versioned else source.read()
    )


def compact_warehouse(source: Warehouse, target: Warehouse) -> None:
    """Compact every existing table into another warehouse directory."""
    table_pairs = [
        (getattr(source, name), getattr(target, name)) for name in TABLE_NAMES
    ]
    run_concurrently(
        source.spark,
        [partial(compact, src, dst) for src, dst in table_pairs if src.exists()],
    )


def recompute_minute_metrics(events: DataFrame, minutely: LoadPartitionedTable) -> None:
    """Recompute minute metrics from all clean events and write them as the latest version."""
    recomputed = metrics.with_next_version(
        metrics.compute_minutely_metrics(events), minutely.read_or_empty()
    )
    minutely.write_load(recomputed, new_load_id("recompute"))


def republish_events(silver: DataFrame, topic: Topic) -> DataFrame:
    """Republish stored events to a clean topic and return them with their message columns."""
    messages = with_event_message(silver.withColumnRenamed("id", "arrival_seq"))
    topic.publish(messages, new_load_id("republish"))
    return messages


def republish_minute_metrics(metric_versions: DataFrame, topic: Topic) -> DataFrame:
    """Republish the latest minute metrics to a topic and return them with their message columns."""
    messages = with_metric_message(metrics.get_latest_versions(metric_versions))
    topic.publish(messages, new_load_id("republish"))
    return messages


def get_duplicates_table(spark: SparkSession, path: str) -> LoadPartitionedTable:
    """Return the table where :func:`merge_fetched_partitions` records dropped duplicates."""
    schema = {
        "id": "bigint",
        "kafka_topic": "string",
        **KAFKA_POSITION_SCHEMA,
        "repeat": "string",
    }
    return LoadPartitionedTable(spark, path, schema)


def merge_fetched_partitions(
    fetched: DataFrame,
    topic: Topic,
    duplicates_table: LoadPartitionedTable,
    load_id: str,
) -> DataFrame:
    """Merge messages fetched from several partitions and publish them as one input for cleaning.

    Returns the deduplicated messages with their ``arrival_seq`` and ``order_time``.
    """
    merged = materialize(merge_partitions(fetched))
    messages = merged.filter("repeat IS NULL")
    keyed_messages = messages.withColumnsRenamed(
        {"kafka_key": "message_key", "raw_payload": "message_value"}
    )
    run_concurrently(
        duplicates_table.spark,
        [
            partial(topic.publish, keyed_messages, load_id),
            partial(
                duplicates_table.write_load,
                merged.filter("repeat IS NOT NULL"),
                load_id,
            ),
        ],
    )
    return messages
