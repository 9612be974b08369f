"""Batch cleaning, and the silver table writes shared with the streaming job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.operators.admission import get_new_events, flag_conversion_conflicts
from adweir.operators.lateness import with_watermark
from adweir.operators.parsing import parse_and_validate
from adweir.operators.routing import CleaningPolicy, filter_by_route, route_events
from adweir.operators.validation import (
    is_valid,
    filter_valid_events,
    with_validation_errors,
)
from adweir.session import run_concurrently
from adweir.sources.tables import LoadPartitionedTable
from adweir.sources.warehouse import Warehouse
from adweir.sources.workspace import materialize


def backfill(
    events: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    policy: CleaningPolicy = CleaningPolicy(),
    withheld: LoadPartitionedTable | None = None,
) -> DataFrame:
    """Backfill the four silver tables from decoded events and return the routed events.

    A rerun with the same ``load_id`` only writes the tables that don't have that load yet. For
    ``withheld``, see :func:`build_write_actions`.
    """
    return _route_and_write(
        with_validation_errors(events), warehouse, load_id, policy, withheld
    )


def reprocess(
    bronze: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    policy: CleaningPolicy = CleaningPolicy(),
    withheld: LoadPartitionedTable | None = None,
) -> DataFrame:
    """Like :func:`backfill`, but from raw bronze messages. Routing matches the streaming job."""
    messages = bronze.select(F.col("id").alias("arrival_seq"), "raw_payload")
    events = materialize(parse_and_validate(messages, "raw_payload"))
    return _route_and_write(events, warehouse, load_id, policy, withheld)


def build_write_actions(
    routed: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    withheld: LoadPartitionedTable | None = None,
) -> list[Callable[[], object]]:
    """Build the four independent actions that write routed events as one load.

    A conversion id can be routed as clean again after its retention expires. If ``withheld`` is
    given, such events are written there, so conversion ids stay unique in the clean table.
    """
    clean_events = filter_by_route(routed, "clean")
    actions = [
        partial(insert_new_events, clean_events, warehouse.silver, load_id, withheld)
    ]
    for route in ("invalid", "late", "duplicate"):
        table = getattr(warehouse, route)
        actions.append(
            partial(
                table.write_load,
                _with_metadata_columns(filter_by_route(routed, route)),
                load_id,
            )
        )
    return actions


def insert_new_events(
    events: DataFrame,
    silver: LoadPartitionedTable,
    load_id: str,
    withheld: LoadPartitionedTable | None = None,
) -> None:
    """Insert the first arrival of each event id, skipping ids that already exist in ``silver``.

    If ``withheld`` is given, new events with a conflicting conversion id go there instead.
    """
    existing = silver.read_without(load_id)
    if withheld is None:
        silver.write_load(
            _with_metadata_columns(get_new_events(events, existing)), load_id
        )
        return
    flagged = _with_metadata_columns(
        materialize(flag_conversion_conflicts(events, existing))
    )
    run_concurrently(
        events.sparkSession,
        [
            partial(silver.write_load, flagged.filter("NOT withheld"), load_id),
            partial(withheld.write_load, flagged.filter("withheld"), load_id),
        ],
    )


def split_valid(
    events: DataFrame,
    valid_table: LoadPartitionedTable,
    invalid_table: LoadPartitionedTable,
    load_id: str,
) -> DataFrame:
    """Write valid events unchanged, quarantine the rest, and return all with their errors."""
    validated = with_validation_errors(events)
    rejected = _with_metadata_columns(validated.filter("NOT is_valid"))
    run_concurrently(
        events.sparkSession,
        [
            partial(valid_table.write_load, filter_valid_events(events), load_id),
            partial(invalid_table.write_load, rejected, load_id),
        ],
    )
    return validated


def split_late(
    events: DataFrame, late_table: LoadPartitionedTable, load_id: str
) -> DataFrame:
    """Write late events in full; return all valid events with ``watermark_time`` and ``is_late``."""
    watermarked = materialize(with_watermark(events, is_valid()))
    late_table.write_load(
        _with_metadata_columns(watermarked.filter("is_late")), load_id
    )
    return watermarked


def merge_events(
    events: DataFrame,
    silver: LoadPartitionedTable,
    withheld: LoadPartitionedTable,
    load_id: str,
) -> None:
    """Merge valid events into ``silver``, deduplicating on event id and on conversion id.

    Existing event ids are skipped. New events with a conflicting conversion id go to ``withheld``.
    """
    insert_new_events(filter_valid_events(events), silver, load_id, withheld)


def _route_and_write(
    validated: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    policy: CleaningPolicy,
    withheld: LoadPartitionedTable | None,
) -> DataFrame:
    routed = materialize(route_events(validated, policy), apart_by="route")
    run_concurrently(
        warehouse.spark, build_write_actions(routed, warehouse, load_id, withheld)
    )
    return routed


def _with_metadata_columns(events: DataFrame) -> DataFrame:
    """Add the silver metadata columns. ``raw_payload`` is null for already decoded events."""
    now = F.current_timestamp()
    metadata = {"id": F.col("arrival_seq"), "processed_at": now, "detected_at": now}
    if "raw_payload" not in events.columns:
        metadata["raw_payload"] = F.lit(None)
    return events.withColumns(metadata).withColumnRenamed("errors", "validation_errors")
