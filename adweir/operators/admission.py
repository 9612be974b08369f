"""Deduplication and constraint checks for the clean table, with unique event and conversion IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.functions.measures import is_event_type
from adweir.functions.rules import collect_violations
from adweir.operators.bloom import possible_matches
from adweir.operators.skew import exclude_existing_keys, first_row_per_key
from adweir.operators.validation import filter_valid_events
from adweir.schemas import AMOUNT_FIELDS, EVENT_SCHEMA, EVENT_TYPES, IDENTITY_FIELDS
from adweir.sources.workspace import materialize


def get_new_events(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first row to arrive for each event ID that isn't already stored.

    The few duplicate or already stored IDs are found using only the ID column, so full rows are
    compared only for those events.
    """
    ids = incoming.select("event_id")
    candidate_ids = possible_matches(stored.select("event_id"), ids, "event_id")
    occurrences = ids.withColumn("is_stored", F.lit(False)).union(
        candidate_ids.join(ids.distinct(), "event_id", "left_semi").withColumn(
            "is_stored", F.lit(True)
        )
    )
    id_counts = occurrences.groupBy("event_id").agg(
        F.count("*").alias("claims"), F.max("is_stored")
    )
    conflicting_ids = materialize(
        id_counts.toDF("event_id", "claims", "is_stored").filter("claims > 1")
    )
    duplicates = incoming.join(
        conflicting_ids.filter("NOT is_stored"), "event_id", "left_semi"
    )
    first_arrivals = first_row_per_key(duplicates, ["event_id"], "arrival_seq")
    return incoming.join(conflicting_ids, "event_id", "left_anti").unionByName(
        first_arrivals
    )


def flag_conversion_conflicts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return :func:`get_new_events` rows, with ``withheld`` true for duplicate conversion IDs."""
    new_events = get_new_events(incoming, stored)
    with_id = new_events.filter(F.isnotnull("conversion_id"))
    accepted = _first_arrivals_of_new_keys(with_id, stored, "conversion_id").withColumn(
        "withheld", F.lit(False)
    )
    flagged = with_id.join(accepted, "arrival_seq", "left").fillna(True, "withheld")
    without_id = new_events.filter(F.isnull("conversion_id")).withColumn(
        "withheld", F.lit(False)
    )
    return without_id.unionByName(flagged)


def deduplicate_late_events(late_events: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the valid late events that can be included without double counting.

    Late events bypass deduplication, so they can duplicate each other or events in the clean table.
    """
    incoming = filter_valid_events(late_events).select(
        F.col("id").alias("arrival_seq"), *EVENT_SCHEMA
    )
    return (
        flag_conversion_conflicts(incoming, stored)
        .filter(~F.col("withheld"))
        .drop("withheld")
    )


def find_constraint_violations(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``arrival_seq`` and ``constraint_name`` for each table constraint a row would violate.

    These are storage-level constraints, so blank strings count as non-null values.
    """
    rules = {
        f"not_null_{name}": F.isnull(name)
        for name in (*IDENTITY_FIELDS, *AMOUNT_FIELDS)
    }
    rules["event_type"] = ~is_event_type(*EVENT_TYPES)
    rules |= {f"{name}_non_negative": F.col(name) < 0 for name in AMOUNT_FIELDS}
    rules["conversion_id_required"] = is_event_type("conversion") & F.isnull(
        "conversion_id"
    )
    violations = incoming.select(
        "arrival_seq", F.explode(collect_violations(rules)).alias("constraint_name")
    )
    for key in ("event_id", "conversion_id"):
        keyed_rows = incoming.filter(F.isnotnull(key))
        duplicates = keyed_rows.join(
            _first_arrivals_of_new_keys(keyed_rows, stored, key),
            "arrival_seq",
            "left_anti",
        )
        violations = violations.union(
            duplicates.select("arrival_seq", F.lit(f"unique_{key}"))
        )
    return violations


def _first_arrivals_of_new_keys(
    incoming: DataFrame, stored: DataFrame, key: str
) -> DataFrame:
    """Return the earliest ``arrival_seq`` for each key that isn't already stored."""
    first_arrivals = incoming.groupBy(key).agg(
        F.min("arrival_seq").alias("arrival_seq")
    )
    return exclude_existing_keys(first_arrivals, stored, key).select("arrival_seq")
