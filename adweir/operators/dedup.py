"""Deduplication in arrival order, with a retention period that starts at each accepted row.

The first row for a key is accepted. A later row is a duplicate unless its timestamp is at least one
retention period after the last accepted row's, in which case it is accepted too. Duplicates don't
extend the period: with 24-hour retention, rows at 0, 20 and 30 hours are accepted, duplicate,
accepted.

Each accepted row depends on the previous one, which a window function can't express. This chain is
resolved by folding over a bounded list of candidates per key, with additional passes for chains
that continue outside that list.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweir.functions.measures import is_event_type, total
from adweir.functions.times import HOUR, to_micros
from adweir.operators.bloom import possible_matches
from adweir.operators.ordered import max_of, min_of, with_preceding_aggregates
from adweir.operators.skew import salted_join
from adweir.sources.workspace import materialize

EVENT_RETENTION = timedelta(hours=24)
CONVERSION_RETENTION = timedelta(hours=168)

CONVERSION_PREFIX = "conversion:"
EVENT_PREFIX = "event:"

# Each pass folds the first _MAX_CANDIDATE_ROWS rows of each of _MAX_CANDIDATE_PERIODS retention
# periods.
_MAX_CANDIDATE_ROWS = 512
_MAX_CANDIDATE_PERIODS = 256
_LEAST, _GREATEST = -(2**63), 2**63 - 1


def secondary_dedup_key() -> Column:
    """Build the deduplication key that detects a conversion resent with a new event ID."""
    conversion_key = F.when(
        is_event_type("conversion"), F.concat(F.lit(CONVERSION_PREFIX), "conversion_id")
    )
    return F.coalesce(conversion_key, F.concat(F.lit(EVENT_PREFIX), "event_id"))


def latest_holds(history: DataFrame, rows: DataFrame, row_count: int) -> DataFrame:
    """Return the last accepted time for each key in ``rows``, from a (key, timestamp) history."""
    key, clock = history.columns
    candidates = possible_matches(history, rows, key, row_count)
    matched = candidates.join(rows.select(key).distinct(), key, "left_semi")
    return materialize(matched.groupBy(key).agg(F.max(clock).alias(clock)))


def classify_repeated_rows(
    rows: DataFrame,
    key: str,
    retention: timedelta | None,
    *,
    clock: str = "ingestion_time",
    held: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return the rows after each key's first, with ``is_duplicate`` and a ``first`` row struct.

    ``rows`` should be narrow and must have non-null ``arrival_seq``, key and ``clock`` (timestamp)
    columns. If ``retention`` is None, keys never expire. ``held`` is the state from earlier input,
    as returned by :func:`latest_holds`. Pass ``row_count``, or an upper bound, to skip counting.
    """
    if held is not None:
        prior_state = held.withColumn("arrival_seq", F.lit(_LEAST))
        rows = rows.unionByName(prior_state, allowMissingColumns=True)
    repeats = _find_repeated_rows(rows, key, clock, row_count)
    if retention is None:
        flagged = repeats.withColumn("is_duplicate", F.lit(True))
    else:
        accepted = _find_accepted_repeats(
            repeats, [key], clock, F.lit(_positive_micros(retention))
        )
        accepted_flags = accepted.select(
            "arrival_seq", F.lit(False).alias("is_duplicate")
        )
        flagged = repeats.join(accepted_flags, "arrival_seq", "left").fillna(
            True, "is_duplicate"
        )
    return flagged.drop("is_newest")


def label_duplicates(
    rows: DataFrame, key: str, retention: timedelta | None
) -> DataFrame:
    """Add ``is_duplicate`` and ``kept_seq`` columns.

    ``kept_seq`` is the ``arrival_seq`` of the accepted row that a row duplicates, or else its own.
    """
    repeats = classify_repeated_rows(
        rows.select("arrival_seq", key, "ingestion_time"), key, retention
    )
    last_accepted_seq = max_of(F.when(~F.col("is_duplicate"), F.col("arrival_seq")))
    duplicates = (
        with_preceding_aggregates(
            repeats, {"holder": last_accepted_seq}, by=[key], order=["arrival_seq"]
        )
        .filter("is_duplicate")
        .select(
            "arrival_seq", F.coalesce("holder", "first.arrival_seq").alias("kept_seq")
        )
    )
    return rows.join(duplicates, "arrival_seq", "left").select(
        *rows.columns,
        F.isnotnull("kept_seq").alias("is_duplicate"),
        F.coalesce("kept_seq", "arrival_seq").alias("kept_seq"),
    )


def deduplicate(rows: DataFrame, key: str, retention: timedelta | None) -> DataFrame:
    """Drop rows that repeat an accepted row's key within the retention period."""
    repeats = classify_repeated_rows(
        rows.select("arrival_seq", key, "ingestion_time"), key, retention
    )
    return rows.join(repeats.filter("is_duplicate"), "arrival_seq", "left_anti")


def retention_sweep(events: DataFrame, retentions_in_hours: Sequence[int]) -> DataFrame:
    """Report how many duplicate event IDs each retention setting would reject or miss."""
    _positive_micros(min(retentions_in_hours) * HOUR)
    clock = "ingestion_time"
    repeats = _find_repeated_rows(
        events.select("arrival_seq", "event_id", clock, "cost"), "event_id", clock
    )
    trials = repeats.withColumn("hours", F.explode(F.lit(list(retentions_in_hours))))
    retention = F.col("hours").cast("bigint") * to_micros(HOUR)
    missed_duplicates = _find_accepted_repeats(
        trials, ["event_id", "hours"], clock, retention
    )
    total_count = events.count()
    repeat_count = repeats.count()

    def build_metrics(hours: int) -> Column:
        in_trial = F.col("hours") == hours
        missed_count = F.count_if(in_trial)
        return F.struct(
            F.lit(hours).alias("retention_hours"),
            (total_count - repeat_count + missed_count).alias("accepted"),
            (repeat_count - missed_count).alias("rejected"),
            missed_count.alias("leaked"),
            total(F.when(in_trial, F.col("cost"))).alias("leaked_cost"),
        )

    metrics = F.array(*map(build_metrics, retentions_in_hours)).alias("outcomes")
    return (
        missed_duplicates.join(repeats, "arrival_seq")
        .agg(metrics)
        .select(F.inline("outcomes"))
    )


def _positive_micros(retention: timedelta) -> int:
    if retention <= timedelta(0):
        raise ValueError(f"retention must be positive, not {retention}")
    return to_micros(retention)


def _find_repeated_rows(
    rows: DataFrame, key: str, clock: str, row_count: int | None = None
) -> DataFrame:
    """Return the rows after each key's ``first``. ``is_newest`` flags a new maximum timestamp."""
    row_struct = F.struct("arrival_seq", *rows.drop("arrival_seq", key).columns)
    aggregates = {"first": min_of(row_struct), "newest": max_of(clock)}
    annotated = with_preceding_aggregates(
        rows, aggregates, by=[key], order=["arrival_seq"], row_count=row_count
    )
    flagged = annotated.withColumn("is_newest", F.col(clock) > F.col("newest")).drop(
        "newest"
    )
    return materialize(flagged.filter(F.isnotnull("first")))


def _find_accepted_repeats(
    repeats: DataFrame, keys: list[str], clock: str, retention: Column
) -> DataFrame:
    """Return the keys and ``arrival_seq`` of repeated rows accepted after retention expires.

    An accepted row has a later timestamp than all preceding rows for its key, so only ``is_newest``
    rows are candidates. Their timestamps increase in arrival order, and the next accepted row is
    the first at or after the expiry time, ``hold_end``.
    """
    candidates = repeats.filter("is_newest").select(
        *keys,
        "arrival_seq",
        F.unix_micros(clock).alias("clock"),
        (F.unix_micros(f"first.{clock}") + retention).alias("hold_end"),
    )
    candidates = candidates.filter("clock >= hold_end")
    accepted = candidates.select(*keys, "arrival_seq").limit(0)
    while True:
        chains = materialize(
            _resolve_retention_chains(
                _select_candidates(candidates, keys, retention), retention
            )
        )
        accepted = accepted.union(chains.select(*keys, F.explode("holders")))
        unresolved = chains.filter("hold_end < unseen_below").select(*keys, "hold_end")
        if unresolved.isEmpty():
            return accepted
        without_expiry = candidates.drop("hold_end")
        with_new_expiry = salted_join(
            without_expiry, unresolved, keys, spread_by="arrival_seq"
        )
        candidates = materialize(with_new_expiry.filter("clock >= hold_end"))


def _select_candidates(
    candidates: DataFrame, keys: list[str], retention: Column
) -> DataFrame:
    """Collect each key's earliest candidates in each retention period after ``hold_end``.

    Accepted rows fall near the start of their period, so this usually covers the whole chain. The
    last entry of a period that hits the row limit carries ``unseen_below``, an exclusive upper
    bound on the timestamps of the omitted rows. Spark also applies the rank limit before the
    shuffle, so each task shuffles few rows for a hot key.
    """
    elapsed = F.col("clock") - F.col("hold_end")
    period_end = F.when(
        elapsed < retention.cast("double") * _MAX_CANDIDATE_PERIODS,
        F.col("clock") - elapsed % retention + retention,
    ).otherwise(_GREATEST)
    rank = F.row_number().over(
        Window.partitionBy(*keys, "period_end").orderBy("arrival_seq")
    )
    omitted_upper_bound = F.when(
        F.col("rank") == _MAX_CANDIDATE_ROWS, F.col("period_end")
    )
    entry = F.struct("arrival_seq", "clock", omitted_upper_bound.alias("unseen_below"))
    return (
        candidates.withColumn("period_end", period_end)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= _MAX_CANDIDATE_ROWS)
        .groupBy(*keys, "hold_end")
        .agg(F.sort_array(F.collect_list(entry)).alias("shortlist"))
    )


def _resolve_retention_chains(
    candidate_lists: DataFrame, retention: Column
) -> DataFrame:
    """Return each key's newly accepted rows (``holders``, at least one) and updated ``hold_end``.

    A chain stops with ``hold_end < unseen_below`` if an omitted row could be accepted next.
    """

    def build_state(
        accepted_seqs: Column, expires_at: Column, omitted_upper_bound: Column
    ) -> Column:
        return F.struct(
            accepted_seqs.alias("holders"),
            expires_at.alias("hold_end"),
            omitted_upper_bound.alias("unseen_below"),
        )

    def update_state(acc: Column, row: Column) -> Column:
        is_accepted = acc.hold_end.between(acc.unseen_below, row.clock)
        omitted_upper_bound = F.greatest(acc.unseen_below, row.unseen_below)
        accepted_seqs = F.array_append(acc.holders, row.arrival_seq)
        return F.when(
            is_accepted,
            build_state(accepted_seqs, row.clock + retention, omitted_upper_bound),
        ).otherwise(build_state(acc.holders, acc.hold_end, omitted_upper_bound))

    initial_state = build_state(
        F.array().cast("array<bigint>"), F.col("hold_end"), F.lit(_LEAST)
    )
    keys = candidate_lists.drop("hold_end", "shortlist").columns
    return candidate_lists.select(
        *keys, F.inline(F.array(F.aggregate("shortlist", initial_state, update_state)))
    )
