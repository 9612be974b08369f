"""End-to-end tests from synthetic log files to reports, run as one job and as CLI commands."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from adweir.cli import main
from adweir.jobs.end_to_end import run_pipeline
from adweir.plans.audits import mart_reconciliation, minutely_reconciliation
from adweir.schemas import DECODED_EVENT_SCHEMA
from adweir.sources.tables import DatePartitionedTable, LoadPartitionedTable
from adweir.sources.topics import FolderTopic
from adweir.sources.warehouse import Warehouse
from adweir.streaming.batches import ScalarState
from tests.support import (
    START,
    Crash,
    at,
    crash_after,
    make_event,
    create_df,
    create_messages_df,
    payload,
    values,
)

EVENTS = [
    make_event(1),
    make_event(2, "click"),
    make_event(3, "conversion", revenue=9, campaign_id="c2"),
    make_event(4, event_id="e1"),
    make_event(5, "view"),
    make_event(6, time=at(hours=1)),
    make_event(7),
]


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first.jsonl").write_text(
        "\n".join([*map(payload, EVENTS), "not JSON"])
    )
    return str(landing_dir)


@pytest.fixture
def adweir(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured stdout."""

    def run_command(command):
        main(command.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out

    return run_command


def test_pipeline_recovers_from_crash_in_each_stage_and_ingests_new_files(
    spark, landing, tmp_path
):
    root = str(tmp_path / "warehouse")
    crash_points = (
        (LoadPartitionedTable, "write_load"),
        (ScalarState, "save"),
        (DatePartitionedTable, "replace_dates"),
    )
    for crash_point in crash_points:
        with crash_after(*crash_point), pytest.raises((Crash, StreamingQueryException)):
            run_pipeline(spark, landing, root)

    report = run_pipeline(spark, landing, root)

    assert list(report.row_counts.values()) == [7, 4, 1, 1, 1, 3, 3, 2, 1]
    assert {row.campaign_id: row.impressions for row in report.top_campaigns} == {
        "c1": 2,
        "c2": 0,
    }

    Path(landing, "second.jsonl").write_text(payload(make_event(8, time=at(hours=1))))
    assert len(run_pipeline(spark, landing, root).rebuilt_dates) == 1
    assert run_pipeline(spark, landing, root).rebuilt_dates == []

    mart_df = Warehouse.at(spark, root).advertiser.read()
    assert values(mart_df, "campaign_count", "impressions", "roas") == [(2, 3, 1.8)]
    assert minutely_reconciliation(spark, root).isEmpty()
    assert mart_reconciliation(spark, root).isEmpty()


def test_cli_commands_run_pipeline_end_to_end(spark, adweir, landing, tmp_path):
    warehouse = Warehouse.at(spark, f"{tmp_path}/w")
    collect_args = "--landing ~/landing --quarantine ~/bad"

    assert "|7 " in adweir("dry-run --landing ~/landing")
    adweir(
        f"watch {collect_args} --raw-topic ~/watched --file-log ~/files --checkpoint ~/watching"
    )
    assert values(spark.read.parquet(f"{tmp_path}/files"), "sent_records") == [7]
    assert "bronze_records=7" in adweir(
        f"collect {collect_args} --archive ~/archive --raw-topic ~/raw --warehouse ~/w"
    )
    adweir(
        "clean --raw-topic ~/raw --clean-topic ~/clean --warehouse ~/w --checkpoint ~/cleaning"
    )
    adweir(
        "metrics --clean-topic ~/clean --metrics-topic ~/m --warehouse ~/w --checkpoint ~/sums"
    )
    adweir("report --warehouse ~/w --date 2026-05-19")
    assert values(warehouse.advertiser.read(), "impressions") == [1]
    adweir("replay-late --warehouse ~/w")
    assert values(warehouse.advertiser.read(), "impressions") == [2]

    assert "event_id" not in adweir(
        "free-holds --checkpoint ~/cleaning --cutoff 2026-05-21"
    )
    assert "2026" not in adweir("refresh --warehouse ~/w")
    assert "[]" in adweir("upgrade --warehouse ~/w")
    adweir("compact --warehouse ~/w --output ~/compacted")
    adweir("query --warehouse ~/compacted --output ~/top top_campaigns")
    assert values(spark.read.parquet(f"{tmp_path}/top"), "place", "impressions") == [
        (1, 2),
        (2, 0),
    ]


def test_live_views_stream_from_initially_empty_tables(spark, adweir, tmp_path):
    table_consumers = [
        "live-report --warehouse ~/w --checkpoint ~/1",
        "visits --warehouse ~/w --output ~/visits --checkpoint ~/2",
        "match-clicks --warehouse ~/w --output ~/matches --checkpoint ~/3",
        "sliding --warehouse ~/w --output ~/sliding --checkpoint ~/4",
    ]
    topic_consumers = [
        "store --clean-topic ~/clean --warehouse ~/w --set-aside ~/aside --checkpoint ~/5",
        "upsert-metrics --clean-topic ~/clean --warehouse ~/w --checkpoint ~/6",
        "audit-drops --clean-topic ~/clean --output ~/dropped --checkpoint ~/7",
        "monitor --raw-topic ~/clean --output ~/quality --checkpoint ~/8",
    ]
    events = [make_event(1), make_event(2, time=at(minutes=45)), make_event(3, "click")]
    FolderTopic(spark, f"{tmp_path}/clean").publish(
        create_messages_df(spark, map(payload, events)), "load"
    )

    for command in table_consumers + topic_consumers + table_consumers:
        adweir(command)

    def read_output(name, column):
        return values(
            spark.read.parquet(f"{tmp_path}/{name}").dropna(subset=column), column
        )

    mart_df = Warehouse.at(spark, f"{tmp_path}/w").advertiser.read()
    assert values(mart_df, "metric_date", "impressions", "clicks") == [
        (START.date(), 2, 1)
    ]
    assert read_output("visits", "clicks") == [0, 1]
    assert (
        read_output("matches", "click_id")
        == read_output("dropped", "event_id")
        == ["e3"]
    )
    assert sum(read_output("sliding", "impressions")) == 10
    assert read_output("quality", "events") == [3]


def test_backfill_command_applies_both_retention_options(spark, adweir, tmp_path):
    events = [make_event(1), make_event(2, time=at(hours=2), event_id="e1")]
    create_df(spark, events, DECODED_EVENT_SCHEMA).write.parquet(f"{tmp_path}/events")
    base_args = "--events ~/events --warehouse ~ --load-id history"

    adweir(f"backfill {base_args} --event-retention 1 --conversion-retention 3")

    duplicates_df = Warehouse.at(spark, str(tmp_path)).duplicate.read()
    assert values(duplicates_df, "duplicate_key_value") == ["event:e1"]


def test_backfill_command_withholds_reused_conversion_ids(spark, adweir, tmp_path):
    events = [
        make_event(1, "conversion"),
        make_event(2, "conversion", at(days=8), conversion_id="v1"),
    ]
    create_df(spark, events, DECODED_EVENT_SCHEMA).write.parquet(f"{tmp_path}/events")

    adweir(
        "backfill --events ~/events --warehouse ~ --load-id history --withheld ~/withheld"
    )

    assert values(Warehouse.at(spark, str(tmp_path)).silver.read(), "id") == [1]
    assert values(spark.read.parquet(f"{tmp_path}/withheld"), "id") == [2]
