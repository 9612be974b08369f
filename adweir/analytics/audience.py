"""Audience analytics: funnels, reach and frequency, click bursts and identity resolution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweir.functions.measures import is_event_type, safe_divide
from adweir.functions.times import MICROSECOND, MINUTE
from adweir.operators.components import connected_components
from adweir.operators.ordered import (
    max_of,
    with_preceding_aggregates,
    with_time_range_sums,
)
from adweir.operators.skew import salted_join
from adweir.schemas import CAMPAIGN_KEY, MONEY_TOTAL_TYPE
from adweir.sources.workspace import materialize


def compute_conversion_funnel(events: DataFrame) -> DataFrame:
    """Count the users in each campaign who viewed an ad, then clicked, then converted.

    Events with equal timestamps are treated as occurring in funnel order.
    """
    is_impression = is_event_type("impression")
    event_time = F.col("event_time")
    with_view_flag = with_preceding_aggregates(
        events,
        {"has_viewed": max_of(is_impression)},
        by=[*CAMPAIGN_KEY, "user_id"],
        order=[F.unix_micros(event_time), (~is_impression).cast("int"), "id"],
    )
    user_stages = with_view_flag.groupBy(*CAMPAIGN_KEY, "user_id").agg(
        F.bool_or(is_impression).alias("viewed"),
        F.min(F.when(is_event_type("click") & F.col("has_viewed"), event_time)).alias(
            "first_click"
        ),
        F.max(F.when(is_event_type("conversion"), event_time)).alias("last_conversion"),
    )
    stage_counts = user_stages.groupBy(*CAMPAIGN_KEY).agg(
        F.count_if("viewed").alias("viewers"),
        F.count("first_click").alias("clickers"),
        F.count_if(F.col("last_conversion") >= F.col("first_click")).alias(
            "converters"
        ),
    )
    return stage_counts.withColumn(
        "click_rate", safe_divide("clickers", "viewers")
    ).withColumn("conversion_rate", safe_divide("converters", "clickers"))


def compute_reach_frequency(events: DataFrame) -> DataFrame:
    """Return user counts and cost by campaign and impression frequency."""
    frequency_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(F.desc("frequency"))
    return (
        events.filter(is_event_type("impression"))
        .groupBy(*CAMPAIGN_KEY, "user_id")
        .agg(F.count("*").alias("frequency"), F.sum("cost").alias("cost"))
        .groupBy(*CAMPAIGN_KEY, "frequency")
        .agg(
            F.count("*").alias("users"),
            F.sum("cost").cast(MONEY_TOTAL_TYPE).alias("cost"),
        )
        .withColumn("users_at_least", F.sum("users").over(frequency_window))
        .select(*CAMPAIGN_KEY, "frequency", "users", "users_at_least", "cost")
    )


def detect_click_bursts(
    events: DataFrame, min_clicks: int = 10, window: timedelta = MINUTE
) -> DataFrame:
    """Return the clicks at which the user had made at least ``min_clicks`` in less than ``window``."""
    columns = ["event_id", "user_id", "campaign_id", "event_time"]
    clicks = events.filter(is_event_type("click")).select("id", *columns, "cost")
    with_click_counts = with_time_range_sums(
        clicks,
        clicks,
        {"recent_clicks": F.lit(1)},
        by=["user_id"],
        before=window - MICROSECOND,
    )
    return with_click_counts.filter(F.col("recent_clicks") >= min_clicks).select(
        *columns, "recent_clicks", "cost"
    )


def resolve_identities(events: DataFrame, max_session_users: int = 5) -> DataFrame:
    """Map each user to an identity: a connected component of users linked by shared sessions.

    Sessions with more than ``max_session_users`` users are treated as placeholders and add no edges.
    """
    components = connected_components(_build_session_edges(events, max_session_users))
    users = materialize(
        events.groupBy("user_id")
        .count()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
    )
    linked_users = users.filter(F.isnotnull("component"))
    identity_totals = linked_users.groupBy("component").agg(
        F.min("user_id").alias("identity_id"),
        F.count("*").alias("identity_users"),
        F.sum("count").alias("identity_events"),
    )
    joined = salted_join(
        linked_users.drop("count"), identity_totals, ["component"], spread_by="user_id"
    )
    unlinked_users = users.filter(F.isnull("component")).select(
        "user_id", "user_id", F.lit(1), "count"
    )
    return joined.drop("component").union(unlinked_users)


def _build_session_edges(events: DataFrame, max_users: int) -> DataFrame:
    """Build an edge from each user to the smallest user ID in the same session.

    At most ``max_users + 1`` users are collected per session, enough to detect a placeholder.
    """
    user_rank = F.row_number().over(Window.partitionBy("session_id").orderBy("user_id"))
    return (
        events.filter(F.col("session_id") != "")
        .select("session_id", "user_id")
        .distinct()
        .withColumn("place", user_rank)
        .filter(F.col("place") <= max_users + 1)
        .groupBy("session_id")
        .agg(F.collect_list("user_id").alias("users"))
        .filter(F.size("users").between(2, max_users))
        .select(F.explode("users"), F.array_min("users"))
    )
