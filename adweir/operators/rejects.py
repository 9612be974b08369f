"""Reports on events rejected by the cleaning job and on duplicates in its input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.functions.measures import is_event_type, safe_divide, total
from adweir.functions.rules import collect_violations
from adweir.functions.times import seconds_between, utc_date
from adweir.operators.admission import deduplicate_late_events
from adweir.operators.components import connected_components
from adweir.operators.dedup import CONVERSION_PREFIX, EVENT_PREFIX
from adweir.operators.ordered import min_of, with_preceding_aggregates
from adweir.operators.parsing import parse_and_validate
from adweir.operators.payloads import accepted_events, normalize
from adweir.operators.quality import union_all
from adweir.operators.skew import (
    exclude_existing_keys,
    first_row_per_key,
    filter_repeated_keys,
    salted_join,
)
from adweir.operators.validation import filter_valid_events
from adweir.schemas import AMOUNT_FIELDS, EVENT_SCHEMA, MONEY_TOTAL_TYPE
from adweir.sources.workspace import materialize

# A retried event may differ from the original only in its ingestion time.
CONTENT_FIELDS = tuple(
    name for name in EVENT_SCHEMA if name not in ("event_id", "ingestion_time")
)


def summarize_invalid_reasons(invalid: DataFrame) -> DataFrame:
    """Count rejected events per day and reason, and how many failed for that reason alone."""
    event_reasons = invalid.select(
        utc_date("processed_at").alias("processed_date"),
        "campaign_id",
        F.array_distinct(F.array_compact("validation_errors")).alias("reasons"),
    )
    reason_counts = (
        event_reasons.withColumn("reason", F.explode("reasons"))
        .groupBy("processed_date", "reason")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.size("reasons") == 1).alias("sole_reason_events"),
            F.count_distinct("campaign_id").alias("campaigns"),
        )
    )
    with_totals = reason_counts.join(
        event_reasons.groupBy("processed_date").count(), "processed_date"
    )
    return with_totals.withColumn("share", safe_divide("events", "count")).drop("count")


def find_recoverable_events(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return events that cleaning rejects as invalid but that still parse in the producer format.

    An example is a message whose timestamp lacks a UTC offset. Once normalized, an event must pass
    the cleaning rules, and no stored event, valid message or earlier recovered event may share its
    event id.
    """
    validated = parse_and_validate(bronze.select("id", "raw_payload"), "raw_payload")
    rejected_payload = F.when(~F.col("is_valid"), F.col("raw_payload")).alias(
        "rejected"
    )
    messages = materialize(validated.select("id", "event_id", rejected_payload))
    normalized = normalize(messages.select("id", "rejected").dropna(), "rejected")
    events = filter_valid_events(accepted_events(normalized)).select(
        "id", *EVENT_SCHEMA
    )
    existing_ids = silver.select("event_id").union(
        messages.filter("rejected IS NULL").select("event_id")
    )
    deduplicated = materialize(first_row_per_key(events, ["event_id"], "id"))
    return exclude_existing_keys(deduplicated, existing_ids, "event_id").select(
        "id", *EVENT_SCHEMA
    )


def count_events_by_route(
    clean: DataFrame, invalid: DataFrame, duplicate: DataFrame, late: DataFrame
) -> DataFrame:
    """Count the stored events on each route per processing date and advertiser."""
    routes = {
        "clean": (clean, "processed_at"),
        "invalid": (invalid, "processed_at"),
        "duplicate": (duplicate, "detected_at"),
        "late": (late, "detected_at"),
    }
    events = union_all(
        df.select(
            utc_date(time_col).alias("route_date"),
            "advertiser_id",
            F.lit(name).alias("route"),
        )
        for name, (df, time_col) in routes.items()
    )
    route = F.col("route")
    return events.groupBy("route_date", "advertiser_id").agg(
        *(F.count_if(route == name).alias(f"{name}_events") for name in routes),
        safe_divide(F.count_if(route != "clean"), F.count("*")).alias("rejected_share"),
    )


def compute_late_event_impact(late: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute how much excluding late events understates each advertiser's daily totals."""
    unique_late = deduplicate_late_events(late, silver).withColumn(
        "kind", F.lit("late")
    )
    on_time = silver.withColumn("kind", F.lit("on_time"))
    totals = []
    for kind in ("late", "on_time"):
        is_kind = F.col("kind") == kind
        totals.append(F.count_if(is_kind).alias(f"{kind}_events"))
        totals += [
            total(F.when(is_kind, F.col(name))).alias(f"{kind}_{name}")
            for name in AMOUNT_FIELDS
        ]
    cost, revenue = (
        F.col(f"late_{name}") + F.col(f"on_time_{name}") for name in AMOUNT_FIELDS
    )
    return (
        unique_late.unionByName(on_time, allowMissingColumns=True)
        .groupBy(utc_date("event_time").alias("metric_date"), "advertiser_id")
        .agg(*totals)
        .filter("late_events > 0")
        .withColumn("reported_roas", safe_divide("on_time_revenue", "on_time_cost"))
        .withColumn("corrected_roas", safe_divide(revenue, cost))
    )


def find_duplicate_conflicts(events: DataFrame) -> DataFrame:
    """Report whether the copies of each duplicated event id differ, and in which fields."""

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    events_with_id = events.filter(F.isnotnull("event_id"))
    return (
        filter_repeated_keys(events_with_id, ["event_id"], spread_by="arrival_seq")
        .groupBy("event_id", *CONTENT_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("arrival_seq").alias("first_seq"),
            F.max("arrival_seq").alias("last_seq"),
        )
        .groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            collect_violations(
                {name: has_conflict(name) for name in CONTENT_FIELDS}
            ).alias("differing_fields"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
    )


def match_duplicates_to_originals(
    duplicates: DataFrame, silver: DataFrame
) -> DataFrame:
    """Left join each rejected duplicate to the first stored event with the same dedup key."""
    key_type = F.col("duplicate_key_type")
    key_value = F.col("duplicate_key_value")
    event_key = F.when(key_type == "event_id", F.concat(F.lit(EVENT_PREFIX), key_value))
    keyed_duplicates = duplicates.select(
        "event_id",
        key_type,
        key_value,
        "detected_at",
        "campaign_id",
        event_key.when(key_type == "conversion_id", key_value).alias("key"),
    )
    keyed_silver = silver.select(
        F.explode(_prefixed_dedup_keys()).alias("key"),
        "id",
        F.struct("event_id", "campaign_id", "processed_at").alias("original"),
    )
    originals = first_row_per_key(
        keyed_silver.filter(F.isnotnull("key")), ["key"], "id"
    )
    # Retried writes produce identical rows, so salting needs a generated unique id.
    with_row_id = materialize(
        keyed_duplicates.withColumn("copy", F.monotonically_increasing_id())
    )
    same_campaign = F.col("campaign_id").eqNullSafe(F.col("original.campaign_id"))
    return salted_join(
        with_row_id, originals, ["key"], spread_by="copy", how="left"
    ).select(
        *keyed_duplicates.columns[:4],
        F.col("original.event_id").alias("original_event_id"),
        seconds_between("original.processed_at", "detected_at").alias("gap_seconds"),
        F.when(F.isnotnull("original"), same_campaign).alias("same_campaign"),
    )


def find_duplicate_clusters(valid_events: DataFrame) -> DataFrame:
    """Cluster conversions linked transitively by shared ids, and compute the overcounted revenue.

    Each conversion gets an edge only to the first conversion with the same id, not to all of them.
    """
    columns = ["arrival_seq", "event_id", "conversion_id", "revenue"]
    conversions = materialize(
        valid_events.filter(is_event_type("conversion")).select(*columns)
    )
    dedup_keys = conversions.select(
        "arrival_seq", F.explode(_prefixed_dedup_keys()).alias("key")
    )
    edges = with_preceding_aggregates(
        dedup_keys, {"first": min_of("arrival_seq")}, by=["key"], order=["arrival_seq"]
    )
    clusters = connected_components(edges.select("arrival_seq", "first"))
    first_revenue = F.min_by("revenue", "arrival_seq")
    return (
        conversions.join(
            clusters.withColumnRenamed("node", "arrival_seq"), "arrival_seq"
        )
        .groupBy("component")
        .agg(
            F.min("arrival_seq").alias("first_seq"),
            F.count("*").alias("reports"),
            F.count_distinct("event_id").alias("event_ids"),
            F.count_distinct("conversion_id").alias("conversion_ids"),
            first_revenue.alias("first_revenue"),
            (F.sum("revenue") - first_revenue)
            .cast(MONEY_TOTAL_TYPE)
            .alias("excess_revenue"),
        )
        .drop("component")
    )


def _prefixed_dedup_keys() -> Column:
    """Return an array of the event id and conversion id, prefixed so the key types never collide."""
    return F.array(
        F.concat(F.lit(EVENT_PREFIX), "event_id"),
        F.concat(F.lit(CONVERSION_PREFIX), "conversion_id"),
    )
