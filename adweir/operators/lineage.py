"""Audits of the bronze table: ingestion lineage, completeness and payload structure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.functions import tokens
from adweir.functions.measures import safe_divide
from adweir.functions.times import utc_date
from adweir.operators.ordered import max_of, with_preceding_aggregates
from adweir.operators.parsing import (
    MISSING_EVENT_ERROR,
    UNPARSABLE_ERROR,
    parse_and_validate,
)
from adweir.schemas import EVENT_SCHEMA
from adweir.sources.workspace import materialize


def find_republished_files(bronze: DataFrame) -> DataFrame:
    """Return the log files with lines that were published more than once, e.g. after a crash."""
    source_lines = bronze.dropna(subset=["source_file", "source_line_number"])
    repeated_line = F.when(F.col("count") > 1, F.col("source_line_number"))
    file_stats = (
        source_lines.groupBy("source_file", "source_line_number")
        .count()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("distinct_lines"),
            F.count(repeated_line).alias("repeated_lines"),
            F.sum(F.col("count") - 1).alias("extra_rows"),
            F.min(repeated_line).alias("first_repeated_line"),
            F.max(repeated_line).alias("last_repeated_line"),
        )
    )
    run_counts = source_lines.groupBy("source_file").agg(
        F.count_distinct("collector_run_id").alias("runs")
    )
    return file_stats.filter("repeated_lines > 0").join(run_counts, "source_file")


def find_offset_gaps(bronze: DataFrame) -> DataFrame:
    """Return the offset ranges missing between the recorded offsets of each topic partition."""
    partition_cols = ["kafka_topic", "kafka_partition"]
    offset = F.col("kafka_offset")
    previous_offset = F.col("previous")
    recorded_offsets = bronze.select(*partition_cols, offset, "id").dropna()
    with_previous = with_preceding_aggregates(
        recorded_offsets,
        {"previous": max_of(offset)},
        by=partition_cols,
        order=[offset, "id"],
    )
    return with_previous.filter(offset - previous_offset > 1).select(
        *partition_cols,
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_offsets"),
    )


def summarize_collection_runs(bronze: DataFrame) -> DataFrame:
    """Summarize each collection run: file count, volume, time range and partition skew."""
    partition_row_count = F.when(F.isnotnull("kafka_partition"), F.col("rows"))
    volumes = (
        bronze.groupBy("collector_run_id", "kafka_partition")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.octet_length("raw_payload")).alias("bytes"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
        .groupBy("collector_run_id")
        .agg(
            F.sum("rows").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
            safe_divide(F.max(partition_row_count), F.sum("rows")).alias(
                "busiest_partition_share"
            ),
        )
    )
    distinct_counts = bronze.groupBy(F.col("collector_run_id").alias("run")).agg(
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("kafka_key").alias("message_keys"),
    )
    return volumes.join(
        distinct_counts, F.col("collector_run_id").eqNullSafe(F.col("run"))
    ).select(*volumes.columns[:2], "files", "message_keys", *volumes.columns[2:])


def profile_fields(bronze: DataFrame) -> DataFrame:
    """Count the JSON objects per day that contain each top-level field, by the field's JSON type."""
    payload = F.col("raw_payload")
    # Append one null member per object so that the same pass also counts the objects.
    members = F.explode(F.array_append(tokens.parse_members(payload), F.lit(None)))
    field_counts = materialize(
        bronze.filter(tokens.is_object(payload))
        .select(utc_date("loaded_at").alias("load_date"), members.alias("member"))
        .groupBy(
            "load_date",
            F.col("member.key").alias("field_name"),
            tokens.get_json_type(F.col("member.value")).alias("json_type"),
        )
        .agg(F.count("*").alias("messages"))
    )
    object_counts = field_counts.filter(F.isnull("field_name")).selectExpr(
        "load_date", "messages AS objects"
    )
    return (
        field_counts.filter(F.isnotnull("field_name"))
        .join(object_counts, "load_date")
        .withColumn("share", safe_divide("messages", "objects"))
        .withColumn("is_known", F.col("field_name").isin(*EVENT_SCHEMA))
        .drop("objects")
    )


def count_errors_by_file(bronze: DataFrame) -> DataFrame:
    """Count parse and validation failures per log file, and report the first failing line."""
    messages = bronze.select("source_file", "source_line_number", "raw_payload")
    first_error = F.get("errors", 0)
    has_error = first_error.isNotNull()
    is_unparsable = first_error.isin(UNPARSABLE_ERROR, MISSING_EVENT_ERROR)
    return (
        parse_and_validate(messages, "raw_payload")
        .groupBy("source_file")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_unparsable).alias("unparsable"),
            F.count_if(~is_unparsable).alias("rule_failures"),
            safe_divide(F.count_if(has_error), F.count("*")).alias("bad_share"),
            F.min(F.when(has_error, F.col("source_line_number"))).alias(
                "first_bad_line"
            ),
        )
    )
