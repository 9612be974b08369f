"""Aggregate cleaned events into metrics by segment, reporting grain and ad."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweir.functions.measures import event_measures, metric_columns
from adweir.functions.times import utc_date
from adweir.schemas import AMOUNT_FIELDS, CAMPAIGN_KEY, DIMENSIONS, MONEY_TOTAL_TYPE


def compute_segment_metrics(events: DataFrame) -> DataFrame:
    """Compute distinct users and metrics per advertiser and dimension value, using values as stored."""
    id_columns = ["advertiser_id", "user_id", "event_type", *AMOUNT_FIELDS]
    group_keys = ["advertiser_id", "dimension", "dimension_value"]
    return (
        events.unpivot(id_columns, list(DIMENSIONS), "dimension", "dimension_value")
        .groupBy(*group_keys)
        .agg(_count_distinct_users(), *event_measures())
        .select(*group_keys, "users", *metric_columns(MONEY_TOTAL_TYPE))
    )


def compute_rollup_metrics(events: DataFrame) -> DataFrame:
    """Compute daily metrics and distinct users at the ad, campaign, advertiser and total grains."""
    id_columns = ["advertiser_id", "campaign_id", "ad_id"]
    grouping_sets = [
        ["metric_date", *id_columns[:depth]] for depth in range(len(id_columns) + 1)
    ]
    grain = (
        F.when(F.grouping("advertiser_id") == 1, "total")
        .when(F.grouping("campaign_id") == 1, "advertiser")
        .when(F.grouping("ad_id") == 1, "campaign")
        .otherwise("ad")
    )
    return (
        events.withColumn("metric_date", utc_date("event_time"))
        .groupingSets(grouping_sets, "metric_date", *id_columns)
        .agg(grain.alias("grain"), _count_distinct_users(), *event_measures())
        .select(
            "metric_date",
            "grain",
            *id_columns,
            "users",
            *metric_columns(MONEY_TOTAL_TYPE)
        )
    )


def get_top_ads(events: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` ads by revenue in each campaign.

    Spark also applies the limit before the window shuffle.
    """
    rank_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(
        F.desc("revenue"), F.desc("clicks"), "ad_id"
    )
    return (
        events.groupBy(*CAMPAIGN_KEY, "ad_id")
        .agg(*event_measures())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
        .select(*CAMPAIGN_KEY, "place", "ad_id", *metric_columns(MONEY_TOTAL_TYPE))
    )


def _count_distinct_users() -> Column:
    return F.count_distinct("user_id").alias("users")
