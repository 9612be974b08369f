"""Tests that streaming jobs recover state after a restart and replay batches idempotently.

The messages are synthetic, and the malformed ones are deliberately truncated.
"""

import json
from datetime import timedelta
from functools import partial
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from adweir.operators.metrics import get_latest_versions
from adweir.operators.routing import CleaningPolicy
from adweir.schemas import (
    CAMPAIGN_WINDOW_SCHEMA,
    DECODED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    SILVER_SCHEMA,
)
from adweir.sources.tables import DatePartitionedTable, LoadPartitionedTable
from adweir.sources.topics import FolderTopic
from adweir.streaming import batches, matching, minutes, monitors, silver, visits
from adweir.streaming.cleaning import PROCESSING_TIME_COLUMN, start_cleaning
from adweir.streaming.holds import DedupStateStore
from tests.support import (
    START,
    at,
    crash_after,
    make_event,
    create_df,
    create_messages_df,
    make_minute_metrics,
    payload,
    values,
)


@pytest.fixture
def run_with_crashes(spark, tmp_path):
    """Run a job batch by batch. Each batch but the first crashes after writing and is retried."""

    def run(
        start_query,
        input_batches,
        schema=MESSAGE_SCHEMA,
        crash_point=(LoadPartitionedTable, "write_load"),
    ):
        topic = FolderTopic(spark, str(tmp_path / "source"), schema)

        def process_available():
            source = topic if schema is MESSAGE_SCHEMA else topic.read_stream()
            start_query(source, str(tmp_path / "checkpoint")).awaitTermination()

        for batch_index, rows in enumerate(input_batches):
            if schema is MESSAGE_SCHEMA:
                rows = [{"message_value": payload(row)} | row for row in rows]
            topic.publish(create_df(spark, rows, schema), f"wave-{batch_index}")
            if batch_index:
                with crash_after(*crash_point), pytest.raises(
                    StreamingQueryException, match="Crash"
                ):
                    process_available()
            process_available()

    return run


@pytest.fixture
def clock_running_backwards(monkeypatch):
    timestamps_ns = count(int(START.timestamp()) * 10**9, -60 * 10**9)
    monkeypatch.setattr(
        batches, "time", SimpleNamespace(time_ns=lambda: next(timestamps_ns))
    )


@pytest.fixture
def output(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "output"))


@pytest.fixture
def start_metrics(warehouse, output):
    sinks = {"minutely": warehouse.minutely, "metrics_topic": output}
    return partial(minutes.start_campaign_metrics, **sinks)


def test_cleaning_restores_watermark_and_dedup_state(
    run_with_crashes, warehouse, output
):
    input_batches = [
        [
            make_event(1),
            make_event(2, "conversion"),
            make_event(3, "conversion", conversion_id="v2"),
        ],
        [make_event(4, message_value='{"event_id":')],
        [
            make_event(5, time=at(minutes=-11)),
            make_event(6, event_id="e3"),
            make_event(7, "conversion", conversion_id="v2"),
            make_event(8, time=at(days=7), event_id="e1"),
            make_event(9, time=at(days=7)),
        ],
    ]
    start_query = partial(start_cleaning, warehouse=warehouse, clean_topic=output)

    run_with_crashes(partial(start_query, clock_lag=timedelta(hours=1)), input_batches)

    assert values(warehouse.silver.read(), "id") == [1, 2, 9]
    assert payload(make_event(1)) in values(warehouse.silver.read(), "raw_payload")
    assert values(warehouse.invalid.read(), "id", "raw_payload") == [
        (4, '{"event_id":')
    ]
    assert values(warehouse.late.read(), "id", "watermark_time") == [
        (5, at(seconds=-600.001))
    ]
    assert values(warehouse.duplicate.read(), "id", "duplicate_key_value") == [
        (3, "conversion:v2"),
        (6, "e3"),
        (7, "conversion:v2"),
    ]
    published = values(output.read(), *MESSAGE_SCHEMA)
    assert [(seq, key) for seq, key, _ in published] == [
        (seq, "u1") for seq in (1, 2, 8, 9)
    ]
    assert list(json.loads(published[0][2])) == list(EVENT_SCHEMA)


def test_eviction_deletes_expired_keys_of_current_run_and_hides_those_of_earlier_runs(
    spark, tmp_path
):
    def record_clean_events(state_store, load_id, events):
        schema = DECODED_EVENT_SCHEMA | {
            "route": "string",
            "duplicate_key_type": "string",
        }
        state_store.record(
            create_df(spark, [row | {"route": "clean"} for row in events], schema),
            load_id,
        )

    earlier_store, current_store = (
        DedupStateStore(spark, str(tmp_path), CleaningPolicy()) for _ in range(2)
    )
    record_clean_events(earlier_store, "earlier", [make_event(1, time=at(days=-9))])
    event_times = at(days=-9), at(days=-1), at(days=-1, microseconds=1)
    record_clean_events(
        current_store,
        "own",
        [make_event(seq, time=time) for seq, time in enumerate(event_times, 2)],
    )

    for _ in range(2):
        current_store.free(START)

    active_keys = values(earlier_store.current(), "key_value", "expires_at")
    assert active_keys == [
        ("e4", at(microseconds=1)),
        ("event:e3", at(days=6)),
        ("event:e4", at(days=6, microseconds=1)),
    ]
    assert {path.parent.name for path in tmp_path.rglob("held_on=2026-05-10")} == {
        "load_id=earlier"
    }


def test_live_cleaning_expires_ids_by_processing_time(
    spark, warehouse, output, tmp_path
):
    source = FolderTopic(spark, str(tmp_path / "source"))
    ttl = timedelta(milliseconds=50)
    query = start_cleaning(
        source,
        str(tmp_path / "checkpoint"),
        warehouse=warehouse,
        clean_topic=output,
        policy=CleaningPolicy(ttl, ttl, clock=PROCESSING_TIME_COLUMN),
        every=timedelta(seconds=0.2),
    )
    try:
        for seq in (0, 2, 4):
            source.publish(
                create_messages_df(spark, [payload(make_event(1))] * 2, seq),
                f"wave-{seq}",
            )
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()

    assert values(output.read(), "arrival_seq") == [0, 2, 4]
    assert values(warehouse.duplicate.read(), "id") == [1, 3, 5]
    assert len(list((tmp_path / "checkpoint" / "event_clock").iterdir())) == 2


def test_each_minute_is_stored_and_published_once(
    spark, run_with_crashes, warehouse, output
):
    dead_letter_table = silver.open_dead_letter_table(spark, output.path + "-aside")
    input_batches = [
        [make_event(1), make_event(2, time=at(minutes=11, microseconds=-1))],
        [
            make_event(3, "click"),
            make_event(4, time=at(minutes=11)),
            make_event(5),
            make_event(6, event_time=None),
        ],
        [
            make_event(7),
            make_event(8, time=at(minutes=10)),
            make_event(9, time=at(minutes=21)),
        ],
    ]
    start_query = partial(
        minutes.start_campaign_metrics,
        minutely=warehouse.minutely,
        metrics_topic=output,
        set_aside=dead_letter_table,
    )

    run_with_crashes(start_query, input_batches)

    closed_windows = values(
        warehouse.minutely.read(), "window_start", "impressions", "clicks"
    )
    assert closed_windows == [(START, 1, 1), (at(minutes=10), 2, 0)]
    assert values(output.read(), "message_key") == ["c1|a1"] * 2
    assert values(dead_letter_table.read(), "arrival_seq", "error") == [
        (6, "event_time is required")
    ]


def test_malformed_message_fails_metrics_query(run_with_crashes, start_metrics):
    with pytest.raises(StreamingQueryException, match="message 2 is undecodable"):
        run_with_crashes(
            start_metrics, [[make_event(1), make_event(2, message_value="{")]]
        )


def test_metrics_publishing_can_be_disabled(
    run_with_crashes, start_metrics, warehouse, output
):
    input_batches = [[make_event(1), make_event(2, time=at(hours=1))]]

    run_with_crashes(partial(start_metrics, publish=False), input_batches)

    assert (warehouse.minutely.read().count(), output.read().count()) == (1, 0)


def test_drop_audit_records_only_events_in_closed_windows(
    spark, run_with_crashes, tmp_path
):
    dropped_table = minutes.open_dropped_events_table(spark, str(tmp_path / "dropped"))
    input_batches = [
        [make_event(1, time=at(seconds=659))],
        [make_event(2), make_event(3, time=at(seconds=-1))],
    ]

    run_with_crashes(
        partial(minutes.start_drop_audit, dropped=dropped_table), input_batches
    )

    assert values(dropped_table.read(), "arrival_seq", "newest_event_time") == [
        (3, at(seconds=659))
    ]


@pytest.mark.usefixtures("clock_running_backwards")
def test_upserts_write_full_totals_of_changed_minutes_only(run_with_crashes, warehouse):
    input_batches = [[make_event(1), make_event(2, time=at(days=3))], [make_event(3)]]

    run_with_crashes(
        partial(minutes.start_minutely_upsert, minutely=warehouse.minutely),
        input_batches,
    )

    versions_df = warehouse.minutely.read()
    assert values(versions_df, "impressions") == [1, 1, 2]
    latest_rows = values(
        get_latest_versions(versions_df), "window_start", "impressions"
    )
    assert latest_rows == [(START, 2), (at(days=3), 1)]


def test_silver_insert_keeps_first_message_per_event_id(
    spark, run_with_crashes, warehouse, tmp_path
):
    dead_letter_table = silver.open_dead_letter_table(spark, str(tmp_path / "aside"))
    input_batches = [
        [make_event(1, cost=None)],
        [
            make_event(2, time=at(days=30), event_id="e1"),
            make_event(3),
            make_event(4, event_id=None),
        ],
    ]
    start_query = partial(
        silver.start_silver_insert, silver=warehouse.silver, set_aside=dead_letter_table
    )

    run_with_crashes(start_query, input_batches)

    assert values(warehouse.silver.read(), "id", "cost") == [(1, 0), (3, 1)]
    assert values(dead_letter_table.read(), "arrival_seq") == [4]


def test_late_event_merges_two_visits(spark, run_with_crashes, tmp_path):
    table = visits.open_visits_table(spark, str(tmp_path / "visits"))
    after_gap = at(minutes=90, microseconds=1)
    input_batches = [
        [
            make_event(1),
            make_event(2, time=at(minutes=60)),
            make_event(3, time=after_gap),
        ],
        [make_event(4, time=at(minutes=30))],
        [make_event(5, time=at(minutes=-30))],
    ]

    run_with_crashes(
        partial(visits.start_visits, visits=table), input_batches, SILVER_SCHEMA
    )

    actual = values(
        visits.read_current_visits(table), "first_event_time", "last_event_time", "cost"
    )
    assert actual == [(at(minutes=-30), at(minutes=60), 4), (after_gap, after_gap, 1)]


def test_clicks_match_impressions_across_batches_in_either_order(
    spark, run_with_crashes, tmp_path
):
    table = matching.open_matches_table(spark, str(tmp_path / "matches"))
    input_batches = [
        [
            make_event(1),
            make_event(2, "click", at(days=1)),
            make_event(3, time=at(microseconds=-1)),
        ],
        [make_event(4, "click", at(minutes=30)), make_event(5, time=at(days=1))],
    ]

    run_with_crashes(
        partial(matching.start_click_matching, matches=table),
        input_batches,
        SILVER_SCHEMA,
    )

    assert values(
        matching.read_current_matches(table), "impression_id", "click_id", "lag_seconds"
    ) == [
        ("e1", "e4", 1800),
        ("e3", None, None),
        ("e5", "e2", 0),
    ]


def test_sliding_windows_stay_open_across_restarts(spark, run_with_crashes, tmp_path):
    table = monitors.open_sliding_metrics_table(spark, str(tmp_path / "sliding"))
    input_batches = [[make_event(1, time=at(minutes=2))], [make_event(2)]]

    run_with_crashes(
        partial(monitors.start_sliding_metrics, results=table),
        input_batches,
        SILVER_SCHEMA,
    )

    windows = values(table.current(), "window_start", "impressions")
    assert windows == [
        (at(minutes=m), n) for m, n in enumerate([1, 1, 2, 2, 2, 1, 1], -4)
    ]


def test_sliding_windows_use_rocksdb_state_and_accept_late_events(spark, tmp_path):
    source = FolderTopic(spark, str(tmp_path / "source"), SILVER_SCHEMA)
    table = monitors.open_sliding_metrics_table(spark, str(tmp_path / "sliding"))
    for seq, time in enumerate([START, at(days=1), START]):
        source.publish(
            create_df(spark, [make_event(seq, time=time)], SILVER_SCHEMA), f"wave-{seq}"
        )
        events_df = source.read_stream()
        checkpoint = str(tmp_path / "state")
        query = monitors.start_sliding_metrics(events_df, checkpoint, results=table)
        query.awaitTermination()

    assert values(table.current(), "impressions") == [1] * 5 + [2] * 5
    (state_operator,) = query.lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)


def test_quality_monitor_does_not_double_count_rows(spark, run_with_crashes, tmp_path):
    table = monitors.open_quality_table(spark, str(tmp_path / "quality"))
    input_batches = [
        [make_event(1, event_time=at(seconds=-601))],
        [make_event(2, cost=-1), make_event(3, time=None)],
    ]

    run_with_crashes(
        partial(monitors.start_quality_monitor, results=table),
        input_batches,
        SILVER_SCHEMA,
    )

    hourly_df = table.current()
    assert values(hourly_df, *hourly_df.columns) == [
        (None, 1, 1, 1, 0, None),
        (START, 2, 1, 0.5, 1, 601),
    ]


@pytest.mark.usefixtures("clock_running_backwards")
def test_replayed_minute_can_decrease_advertiser_mart_totals(
    run_with_crashes, warehouse
):
    input_batches = [
        [
            make_minute_metrics(START, clicks=5),
            make_minute_metrics(START, clicks=1, campaign_id="c2", insert_seq=2),
        ],
        [
            make_minute_metrics(START, clicks=3, insert_seq=3),
            make_minute_metrics(START, insert_seq=4, updated_at=START),
        ],
    ]
    start_query = partial(monitors.start_advertiser_mart, mart=warehouse.advertiser)

    run_with_crashes(
        start_query,
        input_batches,
        CAMPAIGN_WINDOW_SCHEMA,
        crash_point=(DatePartitionedTable, "append"),
    )

    assert values(
        get_latest_versions(warehouse.advertiser.read()), "campaign_count", "clicks"
    ) == [(2, 4)]
