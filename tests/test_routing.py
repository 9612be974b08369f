"""Tests for late event detection, deduplication with retention, and routing precedence."""

from datetime import timedelta
from random import Random

import pytest

from adweir.functions.times import HOUR
from adweir.operators import dedup
from adweir.operators.routing import (
    CleaningPolicy,
    deduplicate_on_time_events,
    filter_by_route,
    route_events,
)
from adweir.operators.validation import with_validation_errors
from adweir.schemas import DECODED_EVENT_SCHEMA
from adweir.sources.warehouse import Warehouse
from tests.support import at, make_event, create_df, values


def test_routes_events_by_first_matching_rule(spark):
    ingestion_time = at(minutes=30, seconds=1)
    cases = [
        (make_event(1, time=at(seconds=10)), "clean", None),
        (make_event(2, "click", at(seconds=20)), "clean", None),
        (make_event(3, "conversion", at(seconds=59)), "clean", None),
        # Deduplication keeps the first event by arrival order, not by event time.
        (make_event(4, time=at(seconds=5), event_id="e2"), "duplicate", "e2"),
        (
            make_event(5, "conversion", at(minutes=1), conversion_id="v3"),
            "duplicate",
            "conversion:v3",
        ),
        # The event ID of the duplicate conversion above still counts as seen.
        (make_event(6, "conversion", at(minutes=1), event_id="e5"), "duplicate", "e5"),
        # An invalid event does not advance the watermark or mark its ID as seen.
        (make_event(7, "view", at(hours=4)), "invalid", None),
        (
            make_event(8, "click", at(minutes=30, microseconds=999), event_id="e7"),
            "clean",
            None,
        ),
        (
            make_event(9, time=at(minutes=20), ingestion_time=ingestion_time),
            "clean",
            None,
        ),
        (
            make_event(10, time=at(minutes=20, microseconds=-1), event_id="e1"),
            "late",
            None,
        ),
        # The event ID expires after a day, but the secondary dedup key is retained for a week.
        (make_event(11, time=at(hours=25), event_id="e1"), "duplicate", "event:e1"),
        (make_event(12, time=at(hours=168, seconds=10), event_id="e1"), "clean", None),
    ]

    routed_df = route_events(
        with_validation_errors(
            create_df(spark, [row for row, *_ in cases], DECODED_EVENT_SCHEMA)
        )
    )

    assert values(routed_df, "arrival_seq", "route", "duplicate_key_value") == [
        (row["arrival_seq"], route, key) for row, route, key in cases
    ]
    assert values(filter_by_route(routed_df, "late"), "watermark_time") == [
        at(minutes=20, milliseconds=-1)
    ]


def test_duplicates_do_not_extend_retention(spark):
    hours = [0, 20, 30, 5, 53.999, 54]
    events = [
        make_event(seq, time=at(hours=hour), event_id="e")
        for seq, hour in enumerate(hours)
    ]

    labelled_df = dedup.label_duplicates(
        create_df(spark, events, DECODED_EVENT_SCHEMA), "event_id", 24 * HOUR
    )

    assert [
        kept_seq for _, kept_seq in values(labelled_df, "arrival_seq", "kept_seq")
    ] == [0, 0, 2, 2, 2, 5]


@pytest.mark.parametrize(
    ("rows", "retention", "pauses"),
    [
        pytest.param(20_000, HOUR, [0], id="dense"),
        pytest.param(12_000, HOUR, [0] * 3000 + [5000, 9000], id="dense with pauses"),
        pytest.param(1_500, timedelta(seconds=1), [0, 3, 40], id="very many periods"),
    ],
)
def test_hot_key_is_deduplicated_exactly(spark, rows, retention, pauses):
    rng, elapsed_seconds = Random(1), 0.0
    events, expected, dedup_state = [], [], {}
    for seq in range(rows):
        elapsed_seconds += rng.expovariate(1) + rng.choice(pauses)
        key = "hot" if rng.random() < 0.8 else f"e{rng.randrange(500)}"
        event_time = at(seconds=elapsed_seconds - rng.expovariate(0.2))
        if key not in dedup_state or event_time >= dedup_state[key][1] + retention:
            dedup_state[key] = (seq, event_time)
        events.append(make_event(seq, time=event_time, event_id=key))
        expected.append((seq, dedup_state[key][0]))

    shuffled_df = (
        create_df(spark, events, DECODED_EVENT_SCHEMA).repartition(5).checkpoint()
    )
    labelled_df = dedup.label_duplicates(shuffled_df, "event_id", retention)

    assert values(labelled_df, "arrival_seq", "kept_seq") == expected


def test_dedup_fast_path_matches_full_routing_without_expiry(spark, odd_dir):
    events_df = Warehouse.at(spark, odd_dir).decoded.read()

    routed_df = route_events(
        with_validation_errors(events_df), CleaningPolicy(None, None)
    )

    fast_path_df = deduplicate_on_time_events(events_df)
    assert values(fast_path_df, "arrival_seq") == values(
        filter_by_route(routed_df, "clean"), "arrival_seq"
    )


def test_retention_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        dedup.label_duplicates(
            create_df(spark, [make_event(1)], DECODED_EVENT_SCHEMA),
            "event_id",
            timedelta(0),
        )
