"""Tests for join-based removal effects on Markov chains too large for a single task."""

import pytest

from adweir.analytics.journeys import compute_removal_effects
from tests.support import at

EVENTS_SCHEMA = (
    "id long, event_time timestamp, advertiser_id string, user_id string, "
    "event_type string, placement string"
)


def test_join_based_removal_effects_match_single_task_solver(spark):
    # Each letter represents a click on that placement; "!" represents a conversion.
    journeys = {
        None: ["ab!", "b", "cb!", "aa!", "c", *["a"] * 1_000],
        "never wins": ["ab", "b"],
        "small": ["a!"],
    }
    rows = [
        (
            advertiser,
            str(user),
            *(("conversion", None) if step == "!" else ("click", step)),
        )
        for advertiser, paths in journeys.items()
        for user, path in enumerate(paths)
        for step in path
    ]
    events_df = spark.createDataFrame(
        [(i, at(seconds=i), *row) for i, row in enumerate(rows)], EVENTS_SCHEMA
    )
    expected = {
        row[:2]: row[2:] for row in compute_removal_effects(events_df).collect()
    }

    actual = compute_removal_effects(events_df, moves_per_task=2).collect()

    assert len(actual) == len(expected) == 6
    assert {row[:2]: pytest.approx(row[2:], abs=1e-11) for row in actual} == expected
