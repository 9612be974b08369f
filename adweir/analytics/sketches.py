"""Approximate analytics using mergeable, bounded-size sketches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adweir.functions.measures import is_event_type
from adweir.functions.times import utc_date
from adweir.operators import bloom
from adweir.operators.lateness import logging_delay
from adweir.operators.skew import salted_join
from adweir.operators.summaries import top_n
from adweir.schemas import CAMPAIGN_KEY, CAMPAIGN_IDS_SCHEMA, METRIC_DATE_SCHEMA
from adweir.sources.tables import DatePartitionedTable
from adweir.sources.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
SKEW_PRONE_KEYS = ("event_id", "conversion_id", "user_id", "campaign_id")

# 2^14 registers: at most 16 KB, with a standard error of 0.8%.
_REACH_PRECISION = 14
# 2^15 hashes: at most 512 KB, with a standard error of 0.6% of the union.
_AUDIENCE_PRECISION = 15
# Tracking this many items bounds the error of each count to 0.022% of the total row count.
_MAX_TRACKED_ITEMS = 12_000
_MERGE_GROUPS = 64


def get_reach_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table that stores the output of :func:`build_daily_reach_summaries`."""
    schema = (
        METRIC_DATE_SCHEMA
        | CAMPAIGN_IDS_SCHEMA
        | {"impressions": "bigint", "users": "binary"}
    )
    return DatePartitionedTable(spark, path, schema, "metric_date")


def build_daily_reach_summaries(events: DataFrame) -> DataFrame:
    """Return the impression count and a HyperLogLog sketch of ``users`` per date and campaign."""
    return (
        events.filter(is_event_type("impression"))
        .groupBy(utc_date("event_time").alias("metric_date"), *CAMPAIGN_KEY)
        .agg(
            F.count("*").alias("impressions"),
            F.hll_sketch_agg(_hash_user_id(), _REACH_PRECISION).alias("users"),
        )
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative reach using only the daily summaries."""
    date_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(F.unix_date("metric_date"))
    sketches = {
        "daily_reach": F.col("users"),
        "weekly_reach": F.hll_union_agg("users").over(date_window.rangeBetween(-6, 0)),
        "total_reach": F.hll_union_agg("users").over(date_window),
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    return summaries.select("metric_date", *CAMPAIGN_KEY, "impressions", *estimates)


def estimate_delay_quantiles(valid_events: DataFrame) -> DataFrame:
    """Estimate delay percentiles per ingestion date and device type, within 0.05% rank error."""
    delay = logging_delay()
    delay_stats = valid_events.groupBy(
        utc_date("ingestion_time").alias("ingestion_date"), "device_type"
    ).agg(
        F.count("*").alias("events"),
        F.max(delay).alias("max_delay"),
        F.percentile_approx(delay, list(QUANTILES.values()), 2_000).alias("quantiles"),
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return delay_stats.withColumns(quantile_columns).drop("quantiles")


def find_heavy_hitters(
    events: DataFrame, keys: tuple[str, ...] = SKEW_PRONE_KEYS
) -> DataFrame:
    """Find the most frequent values in each key column.

    Returns every value in at least 0.1% of a column's non-null rows, and none in fewer than 0.05%.
    A single scan builds a frequent-items sketch per column. Partial sketches are merged in two
    stages, so no single task has to read them all.
    """
    sketch = F.expr(f"approx_top_k_accumulate(key_value, {_MAX_TRACKED_ITEMS})")
    merge_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})"
    frequent_items = F.expr(f"approx_top_k_estimate({merge_sql}, {_MAX_TRACKED_ITEMS})")
    return (
        events.unpivot([], list(keys), "key_name", "key_value")
        .dropna()
        .groupBy("key_name", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("key_name")
        .agg(frequent_items.alias("frequent"), F.sum("rows").alias("total_rows"))
        .select(
            "key_name",
            F.inline("frequent").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= 0.00075 * F.col("total_rows"))
    )


def estimate_audience_overlap(events: DataFrame, max_campaigns: int = 50) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of top campaigns by impressions.

    The self-join runs on a bounded number of theta sketches rather than on users or events.
    """
    impressions = events.filter(is_event_type("impression"))
    impression_counts = impressions.groupBy("campaign_id").count()
    top_campaigns = top_n(
        impression_counts, max_campaigns, F.desc("count"), "campaign_id"
    )
    audiences = materialize(
        impressions.join(F.broadcast(top_campaigns), "campaign_id")
        .groupBy("place", "campaign_id")
        .agg(F.theta_sketch_agg(_hash_user_id(), _AUDIENCE_PRECISION).alias("users"))
    )
    preceding_ranks = F.explode(F.sequence(F.lit(1), F.col("place") - 1)).alias("place")
    other_audiences = audiences.filter("place > 1").select(
        preceding_ranks, "campaign_id", "users"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users", "rival_users", _AUDIENCE_PRECISION)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users", "rival_users")
    )
    return audiences.join(
        other_audiences.toDF("place", "rival", "rival_users"), "place"
    ).select(
        F.least("campaign_id", "rival").alias("campaign_a"),
        F.greatest("campaign_id", "rival").alias("campaign_b"),
        union_size.alias("combined_users"),
        F.least(intersection_size, union_size).alias("shared_users"),
    )


@dataclass(frozen=True)
class EventIdBloomFilter:
    """A Bloom filter of event IDs, persisted as a distributed table so it can scale to any size."""

    spark: SparkSession
    path: str

    def save(self, stored: DataFrame) -> None:
        """Build the filter from ``event_id`` and write it to ``path``, which must not exist."""
        num_words = bloom.get_filter_size(stored.count())
        bloom_filter = bloom.build_filter(stored, "event_id", num_words)
        bloom_filter.withColumn("words", F.lit(num_words).cast("bigint")).write.parquet(
            self.path
        )

    def screen(self, incoming: DataFrame) -> DataFrame:
        """Add a ``maybe_stored`` flag, which can have false positives but no false negatives."""
        bloom_filter = self.spark.read.schema(
            "word bigint, bits bigint, words bigint"
        ).parquet(self.path)
        (num_words,) = bloom_filter.select("words").first() or (1,)
        probes = incoming.withColumn("word", bloom.word_index("event_id", num_words))
        joined = salted_join(
            probes, bloom_filter, ["word"], spread_by="arrival_seq", how="left"
        )
        return joined.select(
            *incoming.columns, bloom.might_contain("event_id").alias("maybe_stored")
        )


def _hash_user_id() -> Column:
    """Hash ``user_id`` so that empty strings, which sketches would otherwise skip, are counted."""
    return F.xxhash64("user_id")
