"""Sketches stay within their error bounds, and models beat their baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import combinations
from math import log
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from adweir.analytics import peers, response, sketches
from adweir.functions.measures import RATES
from adweir.plans import estimates
from adweir.plans.shared_sql import CURRENT_DAYS
from adweir.schemas import CAMPAIGN_DAILY_SCHEMA, SILVER_SCHEMA
from adweir.sources.warehouse import Warehouse
from tests.brute_force import validate_event, group_by_key
from tests.support import (
    START,
    at,
    make_event,
    create_df,
    make_minute_metrics,
    parametrize_query,
    collect_records,
    run_sql,
    read_stored_rows,
    values,
)

CUTOFF = estimates.RESPONSE_CUTOFF


def read_events_by_type(data_dir, event_type):
    return [
        row
        for row in read_stored_rows(data_dir, "silver_ad_events")
        if row["event_type"] == event_type
    ]


def campaign(row):
    return row["campaign_id"], row["advertiser_id"]


@pytest.fixture(params=["large", "sample", "odd"])
def data_dir(request):
    """Return each dataset's directory. Only the large one puts the sketches in estimation mode."""
    return request.getfixturevalue(f"{request.param}_dir")


@parametrize_query(estimates.approx_campaign_reach)
def test_reach_is_within_error_bounds(result, data_dir):
    daily_impressions = group_by_key(
        read_events_by_type(data_dir, "impression"),
        lambda e: (campaign(e), e["event_time"].date()),
    )

    rows = collect_records(result)

    assert {(campaign(r), r["metric_date"]): r["impressions"] for r in rows} == {
        key: len(events) for key, events in daily_impressions.items()
    }
    for row in rows:
        for column, window_days in (
            ("daily_reach", 1),
            ("weekly_reach", 7),
            ("total_reach", 60),
        ):
            keys = [
                (campaign(row), row["metric_date"] - timedelta(lag))
                for lag in range(window_days)
            ]
            exact = len(
                {
                    event["user_id"]
                    for key in keys
                    for event in daily_impressions.get(key, ())
                }
            )
            assert abs(row[column] - exact) <= max(2, 0.05 * exact) and row[column] >= 1


@parametrize_query(estimates.approx_delay_quantiles)
def test_delay_quantiles_are_within_error_bounds(result, data_dir):
    valid_events = [
        row
        for row in read_stored_rows(data_dir, "ad_events")
        if not validate_event(row)
    ]
    groups = group_by_key(
        valid_events, lambda e: (e["ingestion_time"].date(), e["device_type"])
    )

    rows = collect_records(result)

    assert len(rows) == len(groups)
    for row in rows:
        events = groups[row["ingestion_date"], row["device_type"]]
        delays = sorted(
            (e["ingestion_time"] - e["event_time"]).total_seconds() for e in events
        )
        assert (row["events"], row["max_delay"]) == (len(delays), delays[-1])
        for name, quantile in sketches.QUANTILES.items():
            assert bisect_left(delays, row[name]) / len(delays) <= quantile + 0.005
            assert bisect_right(delays, row[name]) / len(delays) >= quantile - 0.005


@parametrize_query(estimates.approx_heavy_keys)
def test_heavy_hitters_are_within_error_bounds(result, data_dir):
    events = read_stored_rows(data_dir, "ad_events")

    rows = collect_records(result)

    for name in sketches.SKEW_PRONE_KEYS:
        counts = Counter(row[name] for row in events if row[name] is not None)
        total = counts.total()
        reported = {row["key_value"]: row for row in rows if row["key_name"] == name}
        assert {value for value, n in counts.items() if n >= 0.001 * total} <= set(
            reported
        )
        for value, row in reported.items():
            assert row["total_rows"] == total and counts[value] >= 0.0005 * total
            assert abs(row["estimated_rows"] - counts[value]) <= 0.0005 * total


@parametrize_query(estimates.approx_audience_overlap)
def test_audience_overlap_is_within_error_bounds(result, data_dir):
    campaign_impressions = group_by_key(
        read_events_by_type(data_dir, "impression"), lambda e: e["campaign_id"]
    )
    top_campaigns = sorted(
        campaign_impressions, key=lambda name: (-len(campaign_impressions[name]), name)
    )[:50]
    users = {
        name: {e["user_id"] for e in campaign_impressions[name]}
        for name in top_campaigns
    }

    rows = values(result, *result.column_names)
    assert [row[:2] for row in rows] == list(combinations(sorted(top_campaigns), 2))
    for a, b, union_size, intersection_size in rows:
        exact_union_size = len(users[a] | users[b])
        assert abs(union_size - exact_union_size) <= max(3, 0.08 * exact_union_size)
        assert abs(intersection_size - len(users[a] & users[b])) <= max(
            3, 0.03 * exact_union_size
        )


def test_audience_overlap_when_cardinality_exceeds_sketch_size(spark):
    events_df = spark.range(1_000_000).selectExpr(
        "'impression' AS event_type",
        "string(id % 2) AS campaign_id",
        "string(id div 2 + id % 2 * 200000) AS user_id",
    )

    (user_counts,) = values(
        sketches.estimate_audience_overlap(events_df), "combined_users", "shared_users"
    )

    assert user_counts == pytest.approx((700_000, 300_000), abs=14_000)


@parametrize_query(estimates.approx_stored_event_screen)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(result, data_dir):
    stored_ids = {
        row["event_id"] for row in read_stored_rows(data_dir, "silver_ad_events")
    }
    incoming = [
        row
        for row in read_stored_rows(data_dir, "ad_events")
        if row["event_id"] is not None
    ]

    rows = collect_records(result)

    assert len(rows) == len(incoming)
    incoming_ids = {row["event_id"] for row in incoming}
    positive_ids = {row["event_id"] for row in rows if row["maybe_stored"]}
    negative_ids = {row["event_id"] for row in rows if not row["maybe_stored"]}
    assert negative_ids.isdisjoint(stored_ids | positive_ids)
    assert len(positive_ids - stored_ids) <= 0.02 * len(incoming_ids - stored_ids) + 5


def test_saved_bloom_filter_is_much_smaller_than_raw_ids(spark, tmp_path):
    ids_df = spark.range(100_000).selectExpr("md5(string(id)) AS event_id")

    sketches.EventIdBloomFilter(spark, str(tmp_path / "filter")).save(ids_df)

    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*.parquet"))
        < 4 * 100_000
    )


def clicked(impressions, events):
    events_by_key = group_by_key(
        events, lambda e: (e["event_type"], e["user_id"], e["ad_id"])
    )
    return [
        any(
            0
            <= (click["event_time"] - impression["event_time"]).total_seconds()
            <= 1800
            for click in events_by_key[
                "click", impression["user_id"], impression["ad_id"]
            ]
        )
        for impression in impressions
    ]


def converted(clicks, events):
    attributed_click_ids = {
        e["attributed_click_id"] for e in events if e["event_type"] == "conversion"
    }
    return [click["event_id"] in attributed_click_ids for click in clicks]


@pytest.mark.parametrize(
    ("query", "kind", "labels_of"),
    [
        (estimates.click_model, "impression", clicked),
        (estimates.conversion_model, "click", converted),
    ],
)
def test_response_model_log_loss_against_placement_baseline(
    result, data_dir, query, kind, labels_of
):
    events = read_stored_rows(data_dir, "silver_ad_events")
    history = [e for e in events if e["event_time"] < CUTOFF]
    train_events = [e for e in history if e["event_type"] == kind]
    test_events = [
        e for e in events if e["event_type"] == kind and e["event_time"] >= CUTOFF
    ]
    label_counts = Counter(
        zip((e["placement"] for e in train_events), labels_of(train_events, history))
    )
    labels = labels_of(test_events, events)
    baseline_loss = -fmean(
        log(
            (label_counts[placement, label] + 1)
            / (label_counts[placement, True] + label_counts[placement, False] + 2)
        )
        for placement, label in zip((e["placement"] for e in test_events), labels)
    )

    rows = values(result, *result.column_names)
    assert [row[:2] for row in rows] == sorted(
        zip((e["event_id"] for e in test_events), labels)
    )
    assert all(0 < probability < 1 for *_, probability in rows)
    loss = -fmean(
        log(probability if label else 1 - probability) for _, label, probability in rows
    )
    assert loss < baseline_loss * (1 if len(rows) >= 2000 else 1.1)


def test_scores_have_no_future_data_leakage(spark, sample_dir, tmp_path):
    events_df = Warehouse.at(spark, sample_dir).silver.read()
    is_known = (F.col("event_time") < CUTOFF) | (F.col("event_type") == "impression")

    full_evaluation, known_evaluation = (
        response.train_and_evaluate(
            response.build_click_examples(df, CUTOFF), str(tmp_path / name)
        )
        for name, df in (
            ("all", events_df),
            ("known", events_df.filter(is_known).repartition(3)),
        )
    )

    columns = ("event_id", "probability")
    assert values(full_evaluation.scored, *columns) == values(
        known_evaluation.scored, *columns
    )
    assert 0 < full_evaluation.log_loss < 1.1 * full_evaluation.baseline_log_loss


def test_model_scores_without_training_data(spark, tmp_path):
    examples = response.build_conversion_examples(
        create_df(spark, [make_event(1, "click")], SILVER_SCHEMA), START
    )

    evaluation = response.train_and_evaluate(examples, str(tmp_path / "model"))

    assert values(evaluation.scored, "probability") == [0.5]
    assert evaluation.log_loss == pytest.approx(evaluation.baseline_log_loss)


@parametrize_query(estimates.spend_forecast)
@pytest.mark.parametrize("data_dir", ["large", "sample"], indirect=True)
def test_forecast_beats_historical_mean_baseline(result, data_dir):
    daily_metrics = run_sql(data_dir, f"FROM {CURRENT_DAYS}")
    history = group_by_key(
        (d for d in daily_metrics if d["metric_date"] < estimates.FORECAST_START),
        campaign,
    )
    mean_costs = {
        key: fmean(d["cost"] for d in days)
        for key, days in history.items()
        if len(days) >= 7
    }
    costs = {(campaign(day), day["metric_date"]): day["cost"] for day in daily_metrics}

    rows = collect_records(result)

    assert Counter(map(campaign, rows)) == dict.fromkeys(mean_costs, 7)
    assert all(
        row["actual_cost"] == costs.get((campaign(row), row["metric_date"]))
        for row in rows
    )
    rows_with_actuals = [row for row in rows if row["actual_cost"] is not None]
    error = sum(
        abs(row["forecast_cost"] - float(row["actual_cost"]))
        for row in rows_with_actuals
    )
    assert error <= 0.6 * sum(
        abs(mean_costs[campaign(r)] - float(r["actual_cost"]))
        for r in rows_with_actuals
    )


@parametrize_query(estimates.campaign_segments)
def test_clusters_are_compact_and_converged(result):
    rows = collect_records(result)

    rates = np.array([[row[name] for name in RATES] for row in rows])
    points = (rates - rates.mean(axis=0)) / rates.std(axis=0)
    segments = np.array([row["segment"] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    clicks = [0] * 200 + [10**power for power in range(distinct - 1)]
    daily_metrics = [
        make_minute_metrics(
            START, campaign_id=f"c{index}", impressions=1000, clicks=count
        )
        for index, count in enumerate(clicks)
    ]

    result = peers.cluster_campaigns(
        create_df(spark, daily_metrics, CAMPAIGN_DAILY_SCHEMA)
    )

    pairs = set(values(result, "ctr", "segment"))
    assert len(pairs) == len({segment for _, segment in pairs}) == distinct
