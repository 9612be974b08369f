"""Per-minute metrics, row versioning, and hourly, daily and advertiser rollups.

Metric tables are versioned: a key can be written many times, and its latest version is the row with
the greatest ``updated_at``, then ``insert_seq``. A replay therefore upserts and never double counts.
Rollups sum the measures of the latest versions and recompute the rates from the sums.
"""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.functions.measures import event_measures, metric_columns, summed_measures
from adweir.functions.times import (
    HOUR,
    MINUTE,
    floor_timestamp,
    timestamp_literal,
    shift_timestamp,
    utc_date,
)
from adweir.operators.skew import last_row_per_key
from adweir.schemas import CAMPAIGN_KEY, MEASURES, VERSION_SCHEMA

MINUTE_KEY = ("window_start", *CAMPAIGN_KEY)


def get_key_columns(versions: DataFrame) -> list[str]:
    """Return the key columns of a metric table of any grain, starting with the date."""
    return [name for name in ("metric_date", *MINUTE_KEY) if name in versions.columns]


def get_latest_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per key, with the key and ``columns``, or all columns by default."""
    keys = get_key_columns(versions)
    if not columns:
        return last_row_per_key(versions, keys, F.struct(*VERSION_SCHEMA)).selectExpr(
            *versions.columns
        )
    projected = versions.select(*keys, *columns, *VERSION_SCHEMA)
    return last_row_per_key(projected, keys, F.struct(*VERSION_SCHEMA)).drop(
        *VERSION_SCHEMA
    )


def with_version(df: DataFrame, version_micros: int) -> DataFrame:
    """Set ``updated_at`` and ``insert_seq`` from a timestamp in epoch microseconds."""
    return df.withColumns(
        {
            "updated_at": timestamp_literal(version_micros),
            "insert_seq": F.lit(version_micros),
        }
    )


def with_next_version(df: DataFrame, superseded: DataFrame) -> DataFrame:
    """Set the version columns from the current time.

    If ``superseded`` has later versions, e.g. due to clock skew, the new rows still take precedence.
    Versions are resolved per date, so a future timestamp on one date never affects another.
    """
    now = time.time_ns() // 1000
    next_versions = superseded.groupBy("metric_date").agg(
        F.greatest(F.max(F.unix_micros("updated_at")), F.lit(now)).alias("stamp"),
        F.greatest(F.max("insert_seq") + 1, F.lit(now)).alias("seq"),
    )
    future_versions = next_versions.filter(
        f"metric_date IS NOT NULL AND greatest(stamp, seq) > {now}"
    ).collect()
    if not future_versions:
        return with_version(df, now)

    def lookup_by_date(field: str) -> Column:
        values_by_date = F.create_map(
            *(
                F.lit(row[key])
                for row in future_versions
                for key in ("metric_date", field)
            )
        )
        return F.coalesce(values_by_date[F.col("metric_date")], F.lit(now))

    version_cols = {
        "updated_at": F.timestamp_micros(lookup_by_date("stamp")),
        "insert_seq": lookup_by_date("seq"),
    }
    return df.withColumns(version_cols)


def event_minute() -> Column:
    """Return ``event_time`` truncated to the UTC minute, as ``window_start``."""
    return floor_timestamp("event_time", MINUTE).alias("window_start")


def aggregate_by_minute(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the measures and any extra aggregates per minute and campaign."""
    return events.groupBy(event_minute(), *CAMPAIGN_KEY).agg(
        *event_measures(), *extra_aggs
    )


def finalize_minute_metrics(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert minute totals to the minutely table schema, adding the date, window end and rates."""
    return totals.select(
        utc_date("window_start").alias("metric_date"),
        "window_start",
        shift_timestamp("window_start", MINUTE).alias("window_end"),
        *CAMPAIGN_KEY,
        *extra_cols,
        *metric_columns(),
    )


def compute_minutely_metrics(events: DataFrame) -> DataFrame:
    """Return one row of metrics for each minute and campaign that has events."""
    return finalize_minute_metrics(aggregate_by_minute(events))


def hourly_metrics(minutely: DataFrame) -> DataFrame:
    """Roll up versioned minutely metrics to hourly grain."""
    hour_start = floor_timestamp("window_start", HOUR).alias("window_start")
    by_hour = get_latest_versions(minutely, *MEASURES).groupBy(
        "metric_date", hour_start, *CAMPAIGN_KEY
    )
    window_end = shift_timestamp("window_start", HOUR).alias("window_end")
    return by_hour.agg(*summed_measures()).select(
        "metric_date", "window_start", window_end, *CAMPAIGN_KEY, *metric_columns()
    )


def daily_metrics(window_metrics: DataFrame) -> DataFrame:
    """Roll up versioned hourly or minutely metrics to daily grain."""
    by_day = get_latest_versions(window_metrics, *MEASURES).groupBy(
        "metric_date", *CAMPAIGN_KEY
    )
    return by_day.agg(*summed_measures()).select(
        "metric_date", *CAMPAIGN_KEY, *metric_columns()
    )


def advertiser_metrics(campaigns: DataFrame) -> DataFrame:
    """Roll up versioned campaign metrics of any grain to one row per advertiser and day."""
    return aggregate_advertiser_daily(get_latest_versions(campaigns, *MEASURES))


def aggregate_advertiser_daily(partial_totals: DataFrame) -> DataFrame:
    """Sum partially aggregated campaign measures per advertiser and day."""
    keys = ("metric_date", "advertiser_id")
    return (
        partial_totals.groupBy(*keys)
        .agg(
            F.count_distinct("campaign_id").alias("campaign_count"), *summed_measures()
        )
        .select(*keys, "campaign_count", *metric_columns())
    )
