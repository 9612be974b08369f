"""Tests for batch job outputs and idempotency."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adweir.functions.times import DAY
from adweir.jobs import cleaning, maintenance
from adweir.operators.metrics import get_latest_versions, compute_minutely_metrics
from adweir.operators.routing import CleaningPolicy
from adweir.operators.summaries import campaign_summary
from adweir.schemas import (
    CAMPAIGN_WINDOW_SCHEMA,
    DECODED_EVENT_SCHEMA,
    METRICS_SCHEMA,
    SILVER_SCHEMA,
)
from adweir.sources.tables import LoadPartitionedTable
from adweir.sources.warehouse import MARTS, Warehouse
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_event,
    create_df,
    values,
)

TODAY, TOMORROW = START.date(), START.date() + DAY


def append_minute_metrics(warehouse, *metric_rows):
    warehouse.minutely.append(
        create_df(warehouse.spark, metric_rows, CAMPAIGN_WINDOW_SCHEMA)
    )


def read_mart_impressions(warehouse):
    return [
        values(getattr(warehouse, mart).read(), "metric_date", "impressions")
        for mart in MARTS
    ]


def list_data_files(table, dir_pattern="*"):
    return sorted(Path(table.path).rglob(f"{dir_pattern}/*.parquet"))


def test_minutely_metrics_count_by_event_type_and_sum_amounts_across_types(spark):
    events = [
        make_event(1, "impression", cost=Decimal("0.01")),
        make_event(2, "click", cost=Decimal("1.25")),
        make_event(
            3,
            "conversion",
            at(seconds=59.999999),
            cost=2,
            revenue=10,
            conversion_value=99,
        ),
        make_event(4, "conversion", at(seconds=60), cost=None, revenue=10),
    ]

    metrics_df = compute_minutely_metrics(
        create_df(spark, events, DECODED_EVENT_SCHEMA)
    )

    assert values(metrics_df, "window_start", *METRICS_SCHEMA) == [
        (START, 1, 1, 1, 1.0, 1.0, Decimal("3.26"), 10, 10 / 3.26),
        (at(minutes=1), 0, 0, 1, 0.0, 0.0, 0, 10, 0.0),
    ]


def test_backfill_routes_events_to_four_tables_and_is_idempotent(spark, warehouse):
    events = [
        make_event(1),
        make_event(2, event_id="e1"),
        make_event(3, cost=None),
        make_event(4, time=at(minutes=-11)),
        make_event(5, time=at(days=8), event_id="e1"),
        make_event(6, time=at(days=8)),
    ]

    for _ in range(2):
        routed_df = cleaning.backfill(
            create_df(spark, events, DECODED_EVENT_SCHEMA), warehouse, "history"
        )

        assert values(routed_df.filter("route = 'clean'"), "arrival_seq") == [1, 5, 6]
        assert values(warehouse.silver.read(), "id") == [1, 6]
        assert len(list_data_files(warehouse.silver, f"event_date={TODAY}")) == 1
        assert values(warehouse.duplicate.read(), "id", "duplicate_key_value") == [
            (2, "e1")
        ]
        assert values(warehouse.invalid.read(), "validation_errors") == [
            ["cost is required"]
        ]
        assert values(warehouse.late.read(), "watermark_time") == [at(seconds=-600.001)]


def test_backfill_does_not_rewrite_completed_load(spark, warehouse):
    events_df = create_df(
        spark, [make_event(1), make_event(2, time=at(days=-1))], DECODED_EVENT_SCHEMA
    )
    cleaning.backfill(events_df, warehouse, "history")
    original_files = list_data_files(warehouse.silver) + list_data_files(warehouse.late)

    cleaning.backfill(
        events_df, warehouse, "history", CleaningPolicy(allowed_delay=DAY)
    )

    assert (
        list_data_files(warehouse.silver) + list_data_files(warehouse.late)
        == original_files
    )
    assert (warehouse.silver.read().count(), warehouse.late.read().count()) == (1, 1)


def test_imported_table_requires_compaction_before_writes(spark, warehouse, tmp_path):
    create_df(spark, [make_event(1)], SILVER_SCHEMA).write.parquet(
        warehouse.silver.path, mode="append"
    )
    incoming_df = create_df(
        spark, [make_event(2, event_id="e1"), make_event(3)], DECODED_EVENT_SCHEMA
    )
    with pytest.raises(ValueError, match="loose files"):
        cleaning.insert_new_events(incoming_df, warehouse.silver, "load")
    assert values(warehouse.silver.read_dates([TODAY]), "id") == [1]

    compacted_table = Warehouse.at(spark, str(tmp_path / "compacted")).silver
    maintenance.compact(warehouse.silver, compacted_table)
    cleaning.insert_new_events(incoming_df, compacted_table, "load")

    assert values(compacted_table.read(), "id", "event_date") == [
        (1, TODAY),
        (3, TODAY),
    ]


def test_merge_skips_duplicate_ids_and_records_withheld_events(
    spark, warehouse, tmp_path
):
    withheld_table = LoadPartitionedTable(
        spark, str(tmp_path / "withheld"), SILVER_SCHEMA
    )
    existing = [make_event(1, "conversion")]
    incoming = [
        make_event(2, event_id="e1", cost=9),
        make_event(3, "click", conversion_id="v1"),
        make_event(4, "conversion"),
        make_event(5, "conversion", conversion_id="v4"),
        make_event(6, event_id="e5"),
        make_event(7, cost=-1),
    ]

    for load_index, events in enumerate([existing, incoming, incoming]):
        events_df = create_df(spark, events, DECODED_EVENT_SCHEMA)
        cleaning.merge_events(
            events_df, warehouse.silver, withheld_table, f"load-{load_index}"
        )

    assert values(warehouse.silver.read(), "id", "cost") == [(1, 1), (4, 1)]
    assert values(withheld_table.read_load("load-1"), "id") == [3, 5]


def test_split_jobs_preserve_valid_events_and_record_invalid_and_late_events(
    spark, warehouse, tmp_path
):
    valid_table = LoadPartitionedTable(
        spark, str(tmp_path / "valid"), DECODED_EVENT_SCHEMA
    )
    events = [
        make_event(1, os=" "),
        make_event(2, user_id=""),
        make_event(3, time=at(hours=-1)),
    ]
    events_df = create_df(spark, events, DECODED_EVENT_SCHEMA)

    cleaning.split_valid(events_df, valid_table, warehouse.invalid, "load")
    cleaning.split_late(events_df, warehouse.late, "load")

    assert_same_rows(
        valid_table.read().drop("load_id"), events_df.filter("arrival_seq != 2")
    )
    quarantined = values(warehouse.invalid.read(), "id", "validation_errors")
    assert quarantined == [(2, ["user_id is required"])]
    assert values(warehouse.late.read(), "event_id", "cost") == [("e3", 1)]


def test_schema_upgrade_adds_columns_once_without_rewriting_files(spark, tmp_path):
    old_table = LoadPartitionedTable(spark, str(tmp_path / "table"), {"id": "bigint"})
    new_table = replace(old_table, schema={"id": "bigint", "kafka_key": "string"})
    old_table.append(spark.range(1))
    original_files = list_data_files(old_table)

    assert maintenance.upgrade_schema(new_table) == ["kafka_key"]
    upgraded_files = list_data_files(new_table)
    assert maintenance.upgrade_schema(new_table) == []
    assert (
        set(original_files) < set(upgraded_files)
        and list_data_files(new_table) == upgraded_files
    )

    new_table.append(create_df(spark, [{"id": 1, "kafka_key": "u1"}], new_table.schema))
    merged_df = spark.read.parquet(new_table.path, mergeSchema=True)
    assert values(merged_df, "id", "kafka_key") == [(0, None), (1, "u1")]
