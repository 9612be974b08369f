"""Approximate and model-based queries: sketches, predictions and clustering."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from adweir.analytics import peers, response, sketches, spend
from adweir.operators.validation import filter_valid_events
from adweir.sources.warehouse import Warehouse
from adweir.sources.workspace import new_scratch_dir

# Default train/test split points: models train on earlier data and are evaluated on the rest.
RESPONSE_CUTOFF = datetime(2026, 3, 11, tzinfo=UTC)
FORECAST_START = date(2026, 3, 6)


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's daily, seven-day and cumulative reach from stored daily sketches."""
    reach_table = sketches.get_reach_table(
        spark, new_scratch_dir(spark, "reach-summaries")
    )
    reach_table.replace_dates(
        sketches.build_daily_reach_summaries(_events(spark, data_dir))
    )
    return sketches.estimate_reach(reach_table.read())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay percentiles per day and device."""
    return sketches.estimate_delay_quantiles(
        filter_valid_events(Warehouse.at(spark, data_dir).decoded.read())
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the feed: high-frequency users, campaigns and placeholder ids."""
    return sketches.find_heavy_hitters(Warehouse.at(spark, data_dir).decoded.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of the 50 largest campaigns."""
    return sketches.estimate_audience_overlap(_events(spark, data_dir))


def approx_stored_event_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which incoming event ids may already be in silver, using a persisted Bloom filter."""
    bloom_filter = sketches.EventIdBloomFilter(
        spark, new_scratch_dir(spark, "stored-ids")
    )
    bloom_filter.save(_events(spark, data_dir))
    incoming = (
        Warehouse.at(spark, data_dir).decoded.read().filter("event_id IS NOT NULL")
    )
    return bloom_filter.screen(incoming.select("arrival_seq", "event_id"))


def click_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = RESPONSE_CUTOFF
) -> DataFrame:
    """Return the click probability and actual label for each impression from ``cutoff`` onward."""
    examples = response.build_click_examples(_events(spark, data_dir), cutoff)
    return _score_examples(examples).toDF("event_id", "clicked", "click_probability")


def conversion_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = RESPONSE_CUTOFF
) -> DataFrame:
    """Return the conversion probability and actual label for each click from ``cutoff`` onward."""
    examples = response.build_conversion_examples(_events(spark, data_dir), cutoff)
    return _score_examples(examples).toDF(
        "event_id", "converted", "conversion_probability"
    )


def spend_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return a one-week spend forecast for each campaign, alongside actual spend."""
    return spend.forecast(Warehouse.at(spark, data_dir).daily.read(), start)


def campaign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into five segments by CTR, CVR and ROAS."""
    return peers.cluster_campaigns(Warehouse.at(spark, data_dir).daily.read())


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.at(spark, data_dir).silver.read()


def _score_examples(examples: DataFrame) -> DataFrame:
    evaluation = response.train_and_evaluate(
        examples, new_scratch_dir(examples.sparkSession, "model")
    )
    return evaluation.scored.select("event_id", "label", "probability")
