"""Edge-case tests for analyses and audits, using synthetic rows and hand-computed results."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from adweir import schemas
from adweir.plans import audits, cleaning, reports
from tests.support import (
    START,
    create_arrow_table,
    at,
    make_event,
    make_minute_metrics,
    values,
)

DAY, NEXT_DAY = START.date(), at(days=1).date()
TABLES = {
    "feed": ("ad_events", schemas.DECODED_EVENT_SCHEMA),
    "bronze": ("bronze_ad_events", schemas.BRONZE_SCHEMA),
    "fetched": ("bronze_broker_events", schemas.FETCHED_SCHEMA),
    "silver": ("silver_ad_events", schemas.SILVER_SCHEMA),
    "invalid": ("silver_invalid_events", schemas.INVALID_EVENT_SCHEMA),
    "duplicate": ("silver_duplicate_events", schemas.DUPLICATE_EVENT_SCHEMA),
    "late": ("silver_late_events", schemas.LATE_EVENT_SCHEMA),
    "minutely": ("gold_campaign_metrics_minutely", schemas.CAMPAIGN_WINDOW_SCHEMA),
    "hourly": ("gold_campaign_metrics_hourly", schemas.CAMPAIGN_WINDOW_SCHEMA),
    "daily": ("gold_campaign_metrics_daily", schemas.CAMPAIGN_DAILY_SCHEMA),
    "advertiser": ("gold_advertiser_mart_daily", schemas.ADVERTISER_DAILY_SCHEMA),
}


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on the given rows (other tables empty) and return selected columns, sorted."""

    def run_query(query, columns, **rows_by_table):
        for alias, (table_name, schema) in TABLES.items():
            pq.write_table(
                create_arrow_table(rows_by_table.get(alias, []), schema),
                tmp_path / f"{table_name}.parquet",
            )
        return values(query(spark, str(tmp_path)), *columns.split())

    return run_query


def test_every_event_quality_check_detects_violations(ask):
    bad_events = [
        make_event(n, **{name: None}) for n, name in enumerate(schemas.IDENTITY_FIELDS)
    ]
    bad_events += [
        make_event(10, "Click"),
        make_event(11, ""),
        make_event(12, cost=-1, revenue=-1),
        make_event(13, cost=0),
    ]
    bad_events += [
        make_event(14, "conversion", conversion_id=None),
        make_event(15, "conversion", conversion_id=""),
    ]
    bad_events += [
        make_event(16, event_id=None),
        *[make_event(17, "conversion", revenue=-1)] * 3,
    ]
    reject_tables = {
        "invalid": [make_event(1)],
        "duplicate": [make_event(1)] * 2,
        "late": [make_event(1)] * 3,
    }

    actual = dict(
        ask(
            audits.event_quality_report,
            "check_name n",
            silver=bad_events,
            **reject_tables,
        )
    )

    assert {name.removeprefix("silver_"): n for name, n in actual.items() if n} == {
        "ad_events_null_required_fields": 9,
        "ad_events_invalid_event_type": 2,
        "ad_events_negative_money": 4,
        "ad_events_conversion_missing_conversion_id": 1,
        "ad_events_duplicate_event_id": 2,
        "ad_events_duplicate_conversion_id": 1,
        "invalid_events_routed": 1,
        "duplicate_events_routed": 2,
        "late_events_routed": 3,
    }


def test_every_metric_quality_check_detects_violations(ask):
    valid_row = make_minute_metrics(
        START, impressions=1, clicks=1, cost=1, ctr=1, cvr=1, roas=1
    )
    negative_rates = [valid_row | {rate: -0.1} for rate in ("ctr", "cvr", "roas")]
    minutely = [
        make_minute_metrics(START),
        valid_row,
        *negative_rates,
        valid_row | {"cost": -1},
        valid_row | {"revenue": -1},
    ]
    minutely += [valid_row | {"impressions": 0}]
    minutely += [valid_row | {"clicks": 0}] * 4 + [valid_row | {"cost": 0}] * 5
    tables = {
        "minutely": minutely,
        "daily": negative_rates * 2,
        "advertiser": negative_rates * 3,
    }

    assert dict(
        ask(audits.metric_quality_report, "check_name violations", **tables)
    ) == {
        "gold_campaign_metrics_minutely_negative_rates": 3,
        "gold_campaign_metrics_minutely_negative_money": 2,
        "gold_campaign_metrics_minutely_ctr_division_by_zero": 1,
        "gold_campaign_metrics_minutely_cvr_division_by_zero": 4,
        "gold_campaign_metrics_minutely_roas_division_by_zero": 5,
        "gold_campaign_metrics_daily_negative_rates": 6,
        "gold_advertiser_mart_daily_negative_rates": 9,
    }


def test_event_at_watermark_delay_boundary_is_not_late(ask):
    feed = [
        make_event(1),
        make_event(2, time=at(minutes=-5)),
        make_event(3, time=at(minutes=-30, milliseconds=-1)),
    ]
    feed += [make_event(0, "invalid", at(days=9)), make_event(4, time=at(minutes=-1))]

    actual = ask(
        cleaning.watermark_delay_sweep, "delay_minutes late_share late_cost", feed=feed
    )

    assert actual == [
        (1, 0.5, 2),
        (5, 0.25, 1),
        (10, 0.25, 1),
        (30, 0.25, 1),
        (60, 0, 0),
        (180, 0, 0),
    ]


def test_duplicate_at_retention_boundary_is_not_detected(ask):
    feed = [
        make_event(n, time=at(hours=hour), event_id="e")
        for n, hour in enumerate([0, 1, 24, 47, 168])
    ]

    actual = ask(
        cleaning.dedup_retention_sweep,
        "retention_hours accepted rejected leaked",
        feed=feed,
    )

    assert actual == [
        (1, 5, 0, 4),
        (24, 3, 2, 2),
        (48, 2, 3, 1),
        (168, 2, 3, 1),
        (336, 1, 4, 0),
    ]


def test_duplicate_conflicts_distinguishes_retries_from_id_collisions(ask):
    feed = [
        make_event(1),
        make_event(2, event_id="e1", ingestion_time=at(days=1)),
        make_event(3),
        make_event(4),
    ]
    feed += [
        make_event(5, event_id="e3", os="", cost=2),
        make_event(6, event_id=None),
        make_event(7, event_id=None),
    ]
    columns = "event_id copies variants differing_fields first_seq last_seq"

    actual = ask(audits.duplicate_conflicts, columns, feed=feed)

    assert actual == [("e1", 2, 1, [], 1, 2), ("e3", 2, 2, ["os", "cost"], 3, 5)]


def test_duplicates_match_originals_by_key_type(ask):
    keys = [("event_id", "e1"), ("event_id", "event:e1"), ("conversion_id", "event:e1")]
    keys += [("conversion_id", "conversion:v2"), ("other", "e1")]
    duplicate = [
        make_event(
            n,
            duplicate_key_type=key_type,
            duplicate_key_value=key,
            detected_at=at(seconds=-1.5),
        )
        for n, (key_type, key) in enumerate(keys, 10)
    ]
    silver = [
        make_event(1),
        make_event(3, conversion_id="v2"),
        make_event(2, "conversion", campaign_id="c2"),
    ]
    columns = "event_id original_event_id gap_seconds same_campaign"

    actual = ask(
        audits.duplicate_originals, columns, silver=silver, duplicate=duplicate
    )

    e1_match = ("e1", -1.5, True)
    no_match = (None, None, None)
    assert [row[1:] for row in actual] == [
        e1_match,
        no_match,
        e1_match,
        ("e2", -1.5, False),
        no_match,
    ]


def test_conversions_cluster_transitively_by_either_id_but_not_across_id_types(ask):
    id_pairs = [("a", "x"), ("b", "x"), ("b", "y"), ("y", "a")]
    feed = [
        make_event(
            n, "conversion", event_id=event_id, conversion_id=conversion_id, revenue=n
        )
        for n, (event_id, conversion_id) in enumerate(id_pairs, 1)
    ]
    columns = "first_seq reports event_ids conversion_ids first_revenue excess_revenue"

    assert ask(audits.duplicate_clusters, columns, feed=feed) == [(1, 3, 2, 2, 1, 5)]


def make_bronze_rows(columns, rows):
    defaults = {"raw_payload": "é", "loaded_at": START}
    return [
        defaults | dict(zip(columns.split(), row), id=n)
        for n, row in enumerate(rows, 1)
    ]


def test_reports_each_constraint_violation(ask):
    feed = [
        make_event(1),
        make_event(2, user_id=" ", cost=0),
        make_event(3, "view", cost=-1, revenue=None),
    ]
    feed += [
        make_event(4, "conversion", conversion_id=None, event_id="e3"),
        make_event(5, conversion_id="v1"),
    ]
    tables = {"feed": feed, "silver": [make_event(1, "conversion")]}

    assert ask(
        cleaning.constraint_violations, "arrival_seq constraint_name", **tables
    ) == [
        (1, "unique_event_id"),
        (3, "cost_non_negative"),
        (3, "event_type"),
        (3, "not_null_revenue"),
        (4, "conversion_id_required"),
        (4, "unique_event_id"),
        (5, "unique_conversion_id"),
    ]


def test_ingestion_lag_of_exactly_ten_minutes_is_not_flagged(ask):
    ingestion_times = [at(seconds=600), at(seconds=600, microseconds=1), None]
    feed = [
        make_event(n, ingestion_time=time) for n, time in enumerate(ingestion_times)
    ]

    assert ask(cleaning.delayed_events, "arrival_seq delay_seconds", feed=feed) == [
        (1, 600.000001)
    ]


def test_route_ledger_accounts_for_all_costs(ask):
    feed = [
        make_event(1, "conversion"),
        make_event(2, "conversion", conversion_id="v1", cost=2),
    ]
    feed += [
        make_event(3, event_id="e1", cost=4),
        make_event(4, time=at(hours=-1), cost=8),
    ]
    feed += [make_event(5, cost=-16), make_event(6, cost=None, advertiser_id=None)]

    assert ask(
        cleaning.route_money_ledger, "advertiser_id outcome cost", feed=feed
    ) == [
        (None, "invalid", 0),
        ("a1", "clean", 1),
        ("a1", "duplicate_conversion_id", 2),
        ("a1", "duplicate_event_id", 4),
        ("a1", "invalid", -16),
        ("a1", "late", 8),
    ]


def test_route_health_groups_by_utc_processing_date(ask):
    before_midnight, at_midnight = (
        make_event(1, detected_at=at(hours=16, microseconds=offset))
        for offset in (-1, 0)
    )
    tables = {
        "silver": [make_event(1)],
        "invalid": [make_event(2)] * 2,
        "duplicate": [before_midnight],
        "late": [at_midnight],
    }
    columns = "route_date clean_events invalid_events duplicate_events late_events rejected_share"

    actual = ask(audits.route_health_daily, columns, **tables)

    assert actual == [(DAY, 1, 2, 1, 0, 0.75), (NEXT_DAY, 0, 0, 0, 1, 1)]


def test_recent_metrics_include_superseded_versions(ask):
    minutely = [
        make_minute_metrics(START, insert_seq=2, clicks=1),
        make_minute_metrics(START, clicks=2),
    ]
    minutely += [make_minute_metrics(START, campaign_id="c2", insert_seq=3, clicks=3)]
    minutely += [
        make_minute_metrics(at(minutes=-rank), clicks=rank) for rank in range(4, 13)
    ]

    actual = ask(reports.recent_metrics, "place clicks", minutely=minutely[::-1])

    assert actual == [(rank, rank) for rank in range(1, 11)]


def test_mean_rates_are_unweighted_and_rounded_half_to_even(ask):
    minutely = [
        make_minute_metrics(START, impressions=1, ctr=1 / 16, cvr=3 / 16, roas=2 / 3)
    ]
    minutely += [make_minute_metrics(at(minutes=1), impressions=9)]

    actual = ask(
        reports.campaign_summary, "avg_ctr avg_cvr avg_roas", minutely=minutely
    )

    assert actual == [(0.0312, 0.0938, 0.3333)]


def test_rate_audit_tolerates_decimal_truncation(ask):
    base_metrics = {"cost": 3, "revenue": 1, "impressions": 1, "clicks": 2, "ctr": 2}
    hourly = [
        make_minute_metrics(START, roas=0.333325, **base_metrics),
        make_minute_metrics(START, roas=0.33332, **base_metrics),
    ]
    columns = "rate_name stored_value expected_value"

    actual = ask(
        audits.metric_rate_audit,
        columns,
        hourly=hourly,
        daily=[make_minute_metrics(START, cvr=0.5)],
    )

    assert actual == [("cvr", 0.5, 0), ("roas", 0.33332, 1 / 3)]


def test_invalid_reasons_are_counted_once_per_row(ask):
    reasons = [["a"], ["a", "a", None], ["a", "b"], []]
    invalid = [
        make_event(1, validation_errors=r, campaign_id=c)
        for r, c in zip(reasons, ["x", None, *"yz"])
    ]
    columns = "reason events sole_reason_events campaigns share"

    actual = ask(audits.invalid_reason_report, columns, invalid=invalid)

    assert actual == [("a", 3, 2, 2, 0.75), ("b", 1, 0, 1, 0.25)]


def test_late_event_impact_excludes_duplicate_and_invalid_events(ask):
    silver = [make_event(1, "conversion", revenue=Decimal(4))]
    late = [
        make_event(1),
        make_event(2, "conversion", conversion_id="v1"),
        make_event(3, user_id=None),
    ]
    late += [
        make_event(4, cost=3),
        make_event(5, event_id="e4", cost=9),
        make_event(6, time=at(days=1), revenue=2),
    ]
    columns = (
        "metric_date late_events late_cost on_time_events reported_roas corrected_roas"
    )

    actual = ask(audits.late_event_impact, columns, silver=silver, late=late)

    assert actual == [(DAY, 1, 3, 1, 4, 1), (NEXT_DAY, 1, 1, 0, 0, 2)]
