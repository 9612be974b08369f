"""Attribute conversions to the impressions and clicks that preceded them.

Conversions are never joined to all of their touchpoints. This avoids a row explosion for the
logged-out placeholder user, a hot key with millions of both.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.functions.measures import is_event_type
from adweir.functions.times import seconds_between
from adweir.operators.ordered import (
    max_of,
    with_preceding_aggregates,
    with_time_range_sums,
)
from adweir.operators.skew import first_row_per_key, salted_join
from adweir.sources.workspace import materialize

# Attribution windows: impression to click, and touchpoint to conversion.
CLICK_WINDOW = timedelta(minutes=30)
ATTRIBUTION_LOOKBACK = timedelta(hours=168)

CUSTOMER_KEY = ("user_id", "advertiser_id")

# Credits are added and later subtracted, which only cancels exactly in decimal arithmetic.
_CREDIT_TYPE = "decimal(38,20)"


def resolve_claimed_clicks(events: DataFrame) -> DataFrame:
    """Return the ``status`` of each conversion's attributed click, with click details if valid."""
    conversions = events.filter(is_event_type("conversion"))
    claimed_ids = conversions.select(
        F.col("attributed_click_id").alias("event_id")
    ).distinct()
    targets = first_row_per_key(
        events.join(claimed_ids, "event_id", "left_semi").select(
            F.col("event_id").alias("attributed_click_id"),
            F.struct("id", "event_type", "event_time", "user_id", "campaign_id").alias(
                "target"
            ),
        ),
        ["attributed_click_id"],
        "target.id",
    )
    claimed_id = F.col("attributed_click_id")
    target = F.col("target")
    status = (
        F.when(claimed_id.isNull() | (claimed_id == ""), "unclaimed")
        .when(target.isNull(), "not_found")
        .when(target.event_type != "click", "not_a_click")
        .when(target.user_id != F.col("user_id"), "other_user")
        .when(target.event_time > F.col("event_time"), "click_after")
        .otherwise("resolved")
    )
    click = F.when(status == "resolved", target)
    joined = salted_join(
        conversions, targets, ["attributed_click_id"], spread_by="id", how="left"
    )
    return joined.select(
        "event_id",
        status.alias("status"),
        click.campaign_id.alias("click_campaign_id"),
        seconds_between(click.event_time, "event_time").alias("lag_seconds"),
        "revenue",
    )


def attribute_last_click(
    events: DataFrame, lookback: timedelta = ATTRIBUTION_LOOKBACK
) -> DataFrame:
    """Attribute each conversion to the user's last click for that advertiser within ``lookback``."""
    is_conversion = is_event_type("conversion")
    click_struct = F.when(
        is_event_type("click"), F.struct("event_time", "id", "event_id", "campaign_id")
    )
    with_latest_click = with_preceding_aggregates(
        events.filter(is_event_type("click", "conversion")),
        {"latest": max_of(click_struct)},
        by=CUSTOMER_KEY,
        order=[F.unix_micros("event_time"), is_conversion.cast("int"), "id"],
    )
    lag = seconds_between("latest.event_time", "event_time")
    attributed_click = F.when(lag <= lookback.total_seconds(), F.col("latest"))
    return with_latest_click.filter(is_conversion).select(
        "event_id",
        attributed_click.event_id.alias("click_event_id"),
        attributed_click.campaign_id.alias("click_campaign_id"),
        F.when(attributed_click.isNotNull(), lag).alias("lag_seconds"),
        (attributed_click.event_id == F.col("attributed_click_id"))
        .eqNullSafe(True)
        .alias("matches_claim"),
        "revenue",
    )


def attribute_linear(
    events: DataFrame, lookback: timedelta = ATTRIBUTION_LOOKBACK
) -> DataFrame:
    """Return the conversions and revenue credited to each campaign under linear attribution.

    The first pass counts the touchpoints before each conversion. The second gives each touchpoint
    an equal share of the conversions that follow it. A conversion with no touchpoints is fully
    credited to its own campaign.
    """
    columns = ["id", "event_time", *CUSTOMER_KEY, "campaign_id"]
    touchpoints = events.filter(is_event_type("impression", "click")).select(*columns)
    conversions = events.filter(is_event_type("conversion")).select(*columns, "revenue")
    with_touch_counts = materialize(
        with_time_range_sums(
            conversions,
            touchpoints,
            {"touches": F.lit(1)},
            by=CUSTOMER_KEY,
            before=lookback,
        )
    )
    divisor = F.greatest("touches", F.lit(1)).cast("decimal(18,0)")
    credit_columns = {
        "credited_conversions": (F.lit(1) / divisor).cast(_CREDIT_TYPE),
        "credited_revenue": (F.col("revenue") / divisor).cast(_CREDIT_TYPE),
    }
    credited = with_time_range_sums(
        touchpoints, with_touch_counts, credit_columns, by=CUSTOMER_KEY, after=lookback
    )
    unmatched = (
        with_touch_counts.filter("touches = 0")
        .withColumns(credit_columns)
        .select(*credited.columns)
    )
    return (
        credited.filter("credited_conversions > 0")
        .union(unmatched)
        .groupBy("advertiser_id", "campaign_id")
        .agg(*(F.sum(name).cast("double").alias(name) for name in credit_columns))
    )
