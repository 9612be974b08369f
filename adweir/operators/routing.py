"""Assign every event exactly one route: invalid, late, duplicate or clean, checked in that order."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.functions.measures import is_event_type, total
from adweir.operators import dedup
from adweir.operators.lateness import ALLOWED_DELAY, with_watermark
from adweir.operators.skew import first_row_per_key
from adweir.operators.validation import is_valid
from adweir.schemas import AMOUNT_FIELDS
from adweir.session import run_concurrently
from adweir.sources.workspace import materialize

ROUTING_COLUMNS = (
    "route",
    "errors",
    "watermark_time",
    "duplicate_key_type",
    "duplicate_key_value",
)
# The key column used by each of the two duplicate checks, by key type.
DEDUP_KEY_COLUMNS = {"event_id": "event_id", "conversion_id": "second_key"}


@dataclass(frozen=True)
class CleaningPolicy:
    """Allowed lateness and dedup key retention for cleaning; a retention of ``None`` never expires.

    ``clock`` names the timestamp column used to measure retention.
    """

    event_retention: timedelta | None = dedup.EVENT_RETENTION
    conversion_retention: timedelta | None = dedup.CONVERSION_RETENTION
    allowed_delay: timedelta = ALLOWED_DELAY
    clock: str = "ingestion_time"

    def retention(self, key_type: str) -> timedelta | None:
        """Return the retention period for a key type in :data:`DEDUP_KEY_COLUMNS`."""
        return (
            self.event_retention
            if key_type == "event_id"
            else self.conversion_retention
        )


@dataclass(frozen=True)
class RoutingState:
    """State from earlier batches: the maximum event time in epoch microseconds and the dedup state.

    ``holds`` maps each key type to the key and ``clock`` columns of previously accepted rows.
    """

    newest_event_time: int | None = None
    holds: Mapping[str, DataFrame] = field(default_factory=dict)


def route_events(
    events: DataFrame,
    policy: CleaningPolicy = CleaningPolicy(),
    state: RoutingState = RoutingState(),
    row_count: int | None = None,
) -> DataFrame:
    """Add :data:`ROUTING_COLUMNS` to events that have ``arrival_seq``, ``is_valid`` and ``errors``.

    Only valid events advance the watermark, and only on-time events mark an id as seen. An event
    rejected on its secondary key still marks its event id as seen. Columns of other routes are null.

    The checks run on a narrow projection. Full events are joined once, on the unique
    ``arrival_seq``, to the small subset that is late or duplicate.
    """
    is_valid_event = F.col("is_valid")
    event_count = events.count() if row_count is None else row_count
    valid_events = with_watermark(
        events,
        is_valid_event,
        policy.allowed_delay,
        state.newest_event_time,
        event_count,
    )
    kind = F.when(F.col("is_late"), "late").when(
        is_event_type("conversion"), "conversion"
    )
    late_watermark = F.when(F.col("is_late"), F.col("watermark_time")).alias(
        "watermark_time"
    )
    keys = ["arrival_seq", "event_id", dedup.secondary_dedup_key().alias("second_key")]
    projected = valid_events.select(
        *keys, policy.clock, late_watermark, kind.otherwise("other").alias("kind")
    )
    classified = materialize(projected, apart_by="kind")
    late = classified.filter("kind = 'late'").select("arrival_seq", "watermark_time")
    on_time = classified.filter("kind != 'late'").drop("watermark_time")
    duplicates = _find_duplicates(on_time, policy, state.holds, event_count)
    rejected = materialize(late.unionByName(duplicates, allowMissingColumns=True))

    route = (
        F.when(~is_valid_event, "invalid")
        .when(F.isnotnull("watermark_time"), "late")
        .when(F.isnotnull("duplicate_key_type"), "duplicate")
        .otherwise("clean")
    )
    return events.join(rejected, "arrival_seq", "left").withColumns(
        {"route": route, "errors": F.when(~is_valid_event, F.col("errors"))}
    )


def filter_by_route(routed: DataFrame, route: str) -> DataFrame:
    """Return the events assigned to the given route."""
    return routed.filter(F.col("route") == route)


def deduplicate_on_time_events(
    events: DataFrame, *columns: str, delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Return the ids and given ``columns`` of clean events only, assuming dedup keys never expire.

    Without key expiry or route labels, deduplication needs only two aggregations.
    """
    watermarked = with_watermark(events, is_valid(), delay)
    id_cols = ["arrival_seq", "event_id", "event_type", "conversion_id"]
    on_time = watermarked.filter("NOT is_late").select(*id_cols, *columns)
    unique_events = first_row_per_key(on_time, ["event_id"], "arrival_seq")
    conversions = first_row_per_key(
        unique_events.filter(is_event_type("conversion")),
        ["conversion_id"],
        "arrival_seq",
    )
    return unique_events.filter(~is_event_type("conversion")).unionByName(conversions)


def summarize_amounts_by_outcome(routed: DataFrame) -> DataFrame:
    """Aggregate events, cost and revenue per advertiser and outcome; totals match the input."""
    outcome = F.concat_ws("_", "route", "duplicate_key_type").alias("outcome")
    return routed.groupBy("advertiser_id", outcome).agg(
        F.count("*").alias("events"),
        *(total(name).alias(name) for name in AMOUNT_FIELDS)
    )


def _find_duplicates(
    on_time: DataFrame,
    policy: CleaningPolicy,
    dedup_state: Mapping[str, DataFrame],
    row_count: int,
) -> DataFrame:
    """Return ``arrival_seq``, key type and key value for events that fail either duplicate check.

    Apart from conversions, only events whose id was accepted before can share a secondary key. The
    second check therefore processes only a few percent of the rows.
    """
    lookups = [
        partial(dedup.latest_holds, state_df, on_time, row_count)
        for state_df in dedup_state.values()
    ]
    seen_keys = dict(zip(dedup_state, run_concurrently(on_time.sparkSession, lookups)))

    def flag_duplicates(df: DataFrame, key_type: str) -> DataFrame:
        kwargs = {
            "clock": policy.clock,
            "held": seen_keys.get(key_type),
            "row_count": row_count,
        }
        return dedup.classify_repeated_rows(
            df, DEDUP_KEY_COLUMNS[key_type], policy.retention(key_type), **kwargs
        )

    by_event_id = flag_duplicates(on_time.drop("kind"), "event_id")

    columns = ["arrival_seq", "second_key", policy.clock]
    rejected = by_event_id.filter("is_duplicate")
    reaccepted = by_event_id.filter("NOT is_duplicate")
    accepted_occurrences = reaccepted.select(
        F.inline(F.array(F.struct(*columns), "first"))
    )
    non_conversions = accepted_occurrences.filter(
        F.col("second_key").startswith(dedup.EVENT_PREFIX)
    )
    if seen_keys:
        previously_seen = on_time.filter("kind = 'other'").join(
            seen_keys["conversion_id"], "second_key", "semi"
        )
        non_conversions = non_conversions.union(previously_seen.select(*columns))
    conversions = on_time.filter("kind = 'conversion'").select(*columns)
    candidates = conversions.union(non_conversions.distinct()).join(
        rejected, "arrival_seq", "left_anti"
    )
    by_secondary_key = flag_duplicates(materialize(candidates), "conversion_id")
    return _select_duplicate_keys(by_event_id, "event_id").union(
        _select_duplicate_keys(by_secondary_key, "conversion_id")
    )


def _select_duplicate_keys(classified: DataFrame, key_type: str) -> DataFrame:
    return classified.filter("is_duplicate").select(
        "arrival_seq",
        F.lit(key_type).alias("duplicate_key_type"),
        F.col(DEDUP_KEY_COLUMNS[key_type]).alias("duplicate_key_value"),
    )
