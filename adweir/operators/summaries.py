"""Summary queries over the minutely metrics table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweir.functions.measures import RATES
from adweir.operators.metrics import get_latest_versions
from adweir.schemas import CAMPAIGN_KEY, COUNT_FIELDS, METRICS_SCHEMA


def campaign_summary(minutely: DataFrame) -> DataFrame:
    """Return each campaign's all-time counts and the unweighted mean of each per-minute rate."""
    counts = [F.sum(name).alias(name) for name in COUNT_FIELDS]
    means = [F.bround(F.avg(name), 4).alias(f"avg_{name}") for name in RATES]
    return (
        get_latest_versions(minutely, *COUNT_FIELDS, *RATES)
        .groupBy(*CAMPAIGN_KEY)
        .agg(*counts, *means)
    )


def top_campaigns(minutely: DataFrame, n: int = 10) -> DataFrame:
    """Return summaries of the top ``n`` campaigns by impressions."""
    return top_n(campaign_summary(minutely), n, F.desc("impressions"), *CAMPAIGN_KEY)


def recent_metrics(minutely: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recent minutely rows, including superseded versions."""
    latest = top_n(
        minutely, n, F.desc("window_start"), *CAMPAIGN_KEY, F.desc("insert_seq")
    )
    return latest.select("place", *CAMPAIGN_KEY, *METRICS_SCHEMA)


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``, avoiding a full global sort."""
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(n).select(rank, "*")
