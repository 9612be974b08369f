"""Sessionize each user's streaming events into visits separated by an inactivity gap.

Spark's streaming session window requires a watermark and drops late events. Visits are stored in
a table instead, so an arbitrarily late event can still extend a visit or merge two visits.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweir.functions.measures import event_measures, summed_measures
from adweir.functions.times import floor_timestamp, timestamp_literal, shift_timestamp
from adweir.operators.bloom import possible_matches
from adweir.schemas import AMOUNT_FIELDS, COUNT_FIELDS, MONEY_TOTAL_TYPE
from adweir.sources.workspace import materialize
from adweir.streaming.batches import MicroBatch, UpsertTable, start_stream

INACTIVITY_GAP = timedelta(minutes=30)

_VISITS_SCHEMA = {
    "user_id": "string",
    "first_event_time": "timestamp",
    "last_event_time": "timestamp",
    **dict.fromkeys(COUNT_FIELDS, "bigint"),
    **dict.fromkeys(AMOUNT_FIELDS, MONEY_TOTAL_TYPE),
    "is_absorbed": "boolean",
}


def open_visits_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the output table of :func:`start_visits`; read it with :func:`read_current_visits`."""
    keys = ("user_id", "first_event_time")
    return UpsertTable.at(
        spark,
        path,
        _VISITS_SCHEMA,
        keys,
        date_column="last_date",
        date_of="last_event_time",
    )


def read_current_visits(
    visits: UpsertTable, versions: DataFrame | None = None
) -> DataFrame:
    """Return the current visits, excluding those merged into an earlier-starting visit."""
    return visits.current(versions).filter("NOT is_absorbed").drop("is_absorbed")


def start_visits(
    events: DataFrame,
    checkpoint: str,
    *,
    visits: UpsertTable,
    inactivity_gap: timedelta = INACTIVITY_GAP,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain counts and amounts per visit. A gap over ``inactivity_gap`` starts a new visit."""

    def process_batch(batch: MicroBatch) -> None:
        partial_visits = materialize(
            _aggregate_partial_visits(batch.rows, inactivity_gap)
        )
        cutoff = shift_timestamp(F.min("first_event_time"), -inactivity_gap).alias(
            "since"
        )
        active_users = materialize(partial_visits.groupBy("user_id").agg(cutoff))
        user_count, min_cutoff = active_users.agg(
            F.count("*"), F.unix_micros(F.min("since"))
        ).first()
        # A visit's newer versions never end earlier, so these filters can't expose a stale version.
        is_recent = visits.versions.is_between(timestamp_literal(min_cutoff))
        recent_versions = visits.versions.read_without(batch.load_id).filter(is_recent)
        join_condition = F.expr("user_id <=> active AND last_event_time >= since")
        candidates = possible_matches(
            recent_versions, active_users, "user_id", user_count
        )
        versions = candidates.join(
            active_users.toDF("active", "since"), join_condition, "left_semi"
        )
        stored_visits = read_current_visits(visits, versions)
        visits.upsert(
            batch, _compute_visit_updates(partial_visits, stored_visits, inactivity_gap)
        )

    return start_stream(events, process_batch, checkpoint, every)


def _aggregate_partial_visits(
    events: DataFrame, inactivity_gap: timedelta
) -> DataFrame:
    """Pre-aggregate by user and gap-sized time bucket; each group always belongs to one visit."""
    grouped = events.groupBy(
        "user_id", floor_timestamp("event_time", inactivity_gap).alias("slot")
    )
    return grouped.agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        *event_measures(),
    ).drop("slot")


def _compute_visit_updates(
    partial_visits: DataFrame, stored_visits: DataFrame, inactivity_gap: timedelta
) -> DataFrame:
    """Merge partial and stored visits, returning changed visits and tombstones for absorbed ones.

    Skew is bounded: each user has at most one partial and one stored visit per time bucket.
    """
    intervals = partial_visits.withColumn("is_new", F.lit(True)).unionByName(
        stored_visits.withColumn("is_new", F.lit(False))
    )
    start_time = F.col("first_event_time")
    user_window = Window.partitionBy("user_id").orderBy(start_time)
    prior_max_end_time = F.max("last_event_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_visit = (
        start_time <= shift_timestamp(prior_max_end_time, inactivity_gap)
    ).eqNullSafe(True)
    sessionized = intervals.withColumn(
        "opens", F.when(~continues_visit, start_time)
    ).withColumn("visit_start", F.max("opens").over(user_window))
    updated_visits = (
        sessionized.groupBy("user_id", F.col("visit_start").alias("first_event_time"))
        .agg(
            F.max("last_event_time").alias("last_event_time"),
            *summed_measures(),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
    )
    tombstones = sessionized.filter(
        "NOT is_new AND first_event_time != visit_start"
    ).select(*updated_visits.columns)
    return updated_visits.withColumn("is_absorbed", F.lit(False)).unionByName(
        tombstones.withColumn("is_absorbed", F.lit(True))
    )
