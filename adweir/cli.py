"""Collect, clean, aggregate and analyse advertising events.

A TOPIC is a shared directory or kafka://host:port/name. Add ?partitions=N unless it has three.
"""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from adweir.functions.times import HOUR
from adweir.jobs import cleaning, collection, end_to_end, maintenance, reports, serving
from adweir.operators.parsing import parse_events
from adweir.operators.routing import CleaningPolicy
from adweir.plans.catalog import all_queries
from adweir.schemas import DECODED_EVENT_SCHEMA, SILVER_SCHEMA
from adweir.session import create_session_builder
from adweir.sources.database import Database
from adweir.sources.tables import LoadPartitionedTable, ParquetTable
from adweir.sources.topics import open_topic
from adweir.sources.warehouse import Warehouse
from adweir.streaming import matching, minutes, monitors, visits
from adweir.streaming.arrivals import deduplicate_resent_records
from adweir.streaming.cleaning import PROCESSING_TIME_COLUMN, start_cleaning
from adweir.streaming.collection import file_log, start_collection
from adweir.streaming.holds import DedupStateStore
from adweir.streaming.silver import open_dead_letter_table, start_silver_insert

Command = Callable[[SparkSession, Namespace], None]


def hours(text: str) -> timedelta:
    """Parse a duration given in hours."""
    return float(text) * HOUR


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def moment(text: str) -> datetime:
    """Parse an ISO date or datetime, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_BOOLEAN_FLAG = {"action": "store_true"}
_OPTIONS = {
    "warehouse": {"help": "folder of the bronze, silver and gold tables"},
    "landing": {"help": "folder in which *.jsonl log files arrive"},
    "archive": {"help": "folder to which collected files are moved"},
    "quarantine": {"help": "folder for refused lines"},
    "file-log": {"help": "table of line counts per file"},
    "raw-topic": {"metavar": "TOPIC", "help": "accepted log lines"},
    "clean-topic": {"metavar": "TOPIC", "help": "clean events"},
    "metrics-topic": {"metavar": "TOPIC", "help": "closed minutes"},
    "checkpoint": {"help": "shared folder for the stream's progress and state"},
    "every": {
        "type": seconds,
        "help": "run without end, a batch every so many seconds",
    },
    "run-id": {"help": "name of this run in bronze"},
    "withheld": {
        "help": "table for clean events whose conversion id is already stored"
    },
    "record-bronze": {
        **_BOOLEAN_FLAG,
        "help": "record the messages read, with partition and offset",
    },
    "clock-lag": {
        "type": hours,
        "help": "free ids this many hours after their retention ends",
    },
    "cutoff": {
        "type": moment,
        "help": "free ids whose retention has ended by this time",
    },
    "repeats": {"help": "table for messages that were fetched or published again"},
    "event-retention": {
        "type": hours,
        "default": CleaningPolicy.event_retention,
        "help": "hours",
    },
    "conversion-retention": {
        "type": hours,
        "default": CleaningPolicy.conversion_retention,
        "help": "hours",
    },
    "wall-clock": {
        **_BOOLEAN_FLAG,
        "help": "expire ids by processing time, not by ingestion_time",
    },
    "skip-recorded": {
        **_BOOLEAN_FLAG,
        "help": "leave out lines that bronze already records",
    },
    "no-publish": {
        **_BOOLEAN_FLAG,
        "help": "store closed minutes without publishing them",
    },
    "set-aside": {
        "help": "table for undecodable messages, which otherwise stop the job"
    },
    "events": {"help": "Parquet table of decoded events with arrival_seq"},
    "load-id": {"help": "name of this load; a rerun under it adds nothing twice"},
    "date": {"type": date.fromisoformat, "help": "report date"},
    "interval-start": {
        "type": datetime.fromisoformat,
        "help": "start of the scheduled interval",
    },
    "output": {"help": "folder for the result"},
    "url": {"help": "JDBC address; credentials come from JDBC_USER and JDBC_PASSWORD"},
}


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline, from landing log files to the advertiser report."""
    report = end_to_end.run_pipeline(spark, args.landing, args.warehouse, _policy(args))
    for line in (
        *report.collections,
        *report.row_counts.items(),
        *report.top_campaigns,
    ):
        print(line)


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Publish and archive pending log files. With --warehouse, also write them to bronze."""
    bronze = _get_warehouse(spark, args).bronze if args.warehouse else None
    paths = (args.landing, args.archive, args.quarantine)
    collector = collection.Collector(
        spark, *paths, open_topic(spark, args.raw_topic), bronze
    )
    for run in collector.collect(run_id=args.run_id, skip_recorded=args.skip_recorded):
        print(run)


def _dry_run(spark: SparkSession, args: Namespace) -> None:
    """Count the lines that collection would publish or reject, without changing anything."""
    _show(collection.dry_run(spark, args.landing))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Publish each new log file once, leaving it in place."""
    start_collection(
        args.landing,
        args.checkpoint,
        topic=open_topic(spark, args.raw_topic),
        quarantine=args.quarantine,
        log=file_log(spark, args.file_log),
        bronze=_get_warehouse(spark, args).bronze if args.warehouse else None,
        every=args.every,
    ).awaitTermination()


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Route raw messages to the four silver tables and publish the clean events."""
    start_cleaning(
        open_topic(spark, args.raw_topic),
        args.checkpoint,
        warehouse=_get_warehouse(spark, args),
        clean_topic=open_topic(spark, args.clean_topic),
        policy=_policy(
            args, PROCESSING_TIME_COLUMN if args.wall_clock else CleaningPolicy.clock
        ),
        withheld=_get_withheld_table(spark, args),
        record_bronze=args.record_bronze,
        clock_lag=args.clock_lag,
        every=args.every,
    ).awaitTermination()


def _clean_and_count(spark: SparkSession, args: Namespace) -> None:
    """Run cleaning and minute metrics as two streams connected by the clean topic."""
    queries = end_to_end.raw_to_metrics(
        open_topic(spark, args.raw_topic),
        args.checkpoint,
        warehouse=_get_warehouse(spark, args),
        clean_topic=open_topic(spark, args.clean_topic),
        metrics_topic=open_topic(spark, args.metrics_topic),
        policy=_policy(args),
        every=args.every,
    )
    terminated = []
    while len(terminated) < len(queries):
        terminated = [query for query in queries if query.awaitTermination(1)]


def _free_holds(spark: SparkSession, args: Namespace) -> None:
    """Evict expired ids from a cleaning checkpoint's deduplication state."""
    state_store = DedupStateStore(spark, args.checkpoint, _policy(args))
    state_store.free(args.cutoff)
    _show(state_store.current().groupBy("key_type").count())


def _merge_partitions(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate messages fetched from a topic's partitions and publish them in global order."""
    maintenance.merge_fetched_partitions(
        _get_warehouse(spark, args).fetched.read(),
        open_topic(spark, args.raw_topic),
        maintenance.get_duplicates_table(spark, args.repeats),
        args.load_id,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the four silver tables from decoded events or, by default, all of bronze."""
    warehouse = _get_warehouse(spark, args)
    if args.events:
        job = cleaning.backfill
        source = ParquetTable(spark, args.events, DECODED_EVENT_SCHEMA)
    else:
        job, source = cleaning.reprocess, warehouse.bronze
    routed = job(
        source.read(),
        warehouse,
        args.load_id,
        _policy(args),
        _get_withheld_table(spark, args),
    )
    _show(routed.groupBy("route").count())


def _metrics(spark: SparkSession, args: Namespace) -> None:
    """Aggregate clean events into one-minute campaign metrics."""
    minutes.start_campaign_metrics(
        open_topic(spark, args.clean_topic),
        args.checkpoint,
        minutely=_get_warehouse(spark, args).minutely,
        metrics_topic=open_topic(spark, args.metrics_topic),
        publish=not args.no_publish,
        set_aside=(
            open_dead_letter_table(spark, args.set_aside) if args.set_aside else None
        ),
        every=args.every,
    ).awaitTermination()


def _store(spark: SparkSession, args: Namespace) -> None:
    """Load another warehouse's clean table from the clean topic, ignoring redelivered events."""
    start_silver_insert(
        open_topic(spark, args.clean_topic),
        args.checkpoint,
        silver=_get_warehouse(spark, args).silver,
        set_aside=open_dead_letter_table(spark, args.set_aside),
        every=args.every,
    ).awaitTermination()


def _upsert_metrics(spark: SparkSession, args: Namespace) -> None:
    """Upsert minute metrics from all clean events, regardless of lateness."""
    source = open_topic(spark, args.clean_topic)
    minutely = _get_warehouse(spark, args).minutely
    minutes.start_minutely_upsert(
        source, args.checkpoint, minutely=minutely, every=args.every
    ).awaitTermination()


def _audit_drops(spark: SparkSession, args: Namespace) -> None:
    """Record the clean events that the metrics command drops because their window has closed."""
    source = open_topic(spark, args.clean_topic)
    dropped = minutes.open_dropped_events_table(spark, args.output)
    minutes.start_drop_audit(
        source, args.checkpoint, dropped=dropped, every=args.every
    ).awaitTermination()


def _sliding(spark: SparkSession, args: Namespace) -> None:
    """Stream the clean table and compute advertiser metrics over five-minute sliding windows."""
    events = _get_warehouse(spark, args).silver.read_stream()
    results = monitors.open_sliding_metrics_table(spark, args.output)
    monitors.start_sliding_metrics(
        events, args.checkpoint, results=results, every=args.every
    ).awaitTermination()


def _visits(spark: SparkSession, args: Namespace) -> None:
    """Stream the clean table and sessionize each user's events into visits."""
    events = _get_warehouse(spark, args).silver.read_stream()
    table = visits.open_visits_table(spark, args.output)
    visits.start_visits(
        events, args.checkpoint, visits=table, every=args.every
    ).awaitTermination()


def _match_clicks(spark: SparkSession, args: Namespace) -> None:
    """Stream the clean table and match impressions with their clicks."""
    events = _get_warehouse(spark, args).silver.read_stream()
    matches = matching.open_matches_table(spark, args.output)
    matching.start_click_matching(
        events, args.checkpoint, matches=matches, every=args.every
    ).awaitTermination()


def _live_report(spark: SparkSession, args: Namespace) -> None:
    """Stream the minutely table and keep the advertiser mart up to date."""
    warehouse = _get_warehouse(spark, args)
    metric_versions = warehouse.minutely.read_stream()
    monitors.start_advertiser_mart(
        metric_versions, args.checkpoint, mart=warehouse.advertiser, every=args.every
    ).awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Count the raw topic's invalid and delayed events per hour."""
    events = parse_events(
        open_topic(spark, args.raw_topic).read_stream(), "message_value"
    )
    results = monitors.open_quality_table(spark, args.output)
    monitors.start_quality_monitor(
        deduplicate_resent_records(events),
        args.checkpoint,
        results=results,
        every=args.every,
    ).awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the hourly, daily and advertiser marts for one date (default: yesterday)."""
    warehouse = _get_warehouse(spark, args)
    print("rebuilt", reports.daily_report(warehouse, args.date, args.interval_start))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the daily mart for dates whose minute metrics changed since the last build."""
    _show(reports.refresh_daily_mart(_get_warehouse(spark, args)))


def _replay_late(spark: SparkSession, args: Namespace) -> None:
    """Replay stored late events into the metrics and rebuild the affected reports."""
    corrected = reports.replay_late_events(_get_warehouse(spark, args))
    print("corrected minutes:", corrected.count())


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all tables into a new warehouse directory, dropping old metric versions."""
    source, target = (
        Warehouse.at(spark, root) for root in (args.warehouse, args.output)
    )
    maintenance.compact_warehouse(source, target)


def _upgrade(spark: SparkSession, args: Namespace) -> None:
    """Add missing columns to a bronze table with an older schema."""
    print(
        "added columns:", maintenance.upgrade_schema(_get_warehouse(spark, args).bronze)
    )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Export clean events and metrics to a SQL database, for one date or all dates."""
    credentials = {
        name: os.environ.get(f"JDBC_{name.upper()}") for name in ("user", "password")
    }
    database = Database(
        spark, args.url, {name: value for name, value in credentials.items() if value}
    )
    warehouse = _get_warehouse(spark, args)
    dates = args.date and [args.date]
    print("new events:", serving.serve_events(warehouse, database, dates))
    print("metric rows:", serving.serve_metrics(warehouse, database, dates))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and write its result or show the first rows."""
    result = all_queries()[args.name](spark, args.warehouse)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.at(spark, args.warehouse)


def _get_withheld_table(
    spark: SparkSession, args: Namespace
) -> LoadPartitionedTable | None:
    return (
        LoadPartitionedTable(spark, args.withheld, SILVER_SCHEMA)
        if args.withheld
        else None
    )


def _policy(
    args: Namespace, clock_column: str = CleaningPolicy.clock
) -> CleaningPolicy:
    return CleaningPolicy(
        args.event_retention, args.conversion_retention, clock=clock_column
    )


def _show(df: DataFrame) -> None:
    df.show(50, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(prog="adweir", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, required: str, optional: str = ""
    ) -> ArgumentParser:
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*required.split(), *optional.split()):
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
        return subparser

    retention_opts = "event-retention conversion-retention"
    add_command("run", _run, "landing warehouse", retention_opts)
    collect_opts = "landing quarantine raw-topic"
    add_command(
        "collect", _collect, f"{collect_opts} archive", "warehouse run-id skip-recorded"
    )
    add_command("dry-run", _dry_run, "landing")
    add_command(
        "watch", _watch, f"{collect_opts} file-log checkpoint", "warehouse every"
    )
    add_command(
        "merge-partitions", _merge_partitions, "warehouse raw-topic repeats load-id"
    )
    clean_opts = "raw-topic clean-topic warehouse checkpoint"
    add_command(
        "clean",
        _clean,
        clean_opts,
        f"{retention_opts} wall-clock clock-lag withheld record-bronze every",
    )
    add_command(
        "clean-and-count",
        _clean_and_count,
        f"{clean_opts} metrics-topic",
        f"{retention_opts} every",
    )
    add_command("free-holds", _free_holds, "checkpoint cutoff", retention_opts)
    add_command(
        "backfill", _backfill, "warehouse load-id", f"events {retention_opts} withheld"
    )
    add_command(
        "metrics",
        _metrics,
        "clean-topic metrics-topic warehouse checkpoint",
        "no-publish set-aside every",
    )
    add_command("store", _store, "clean-topic warehouse set-aside checkpoint", "every")
    add_command(
        "upsert-metrics", _upsert_metrics, "clean-topic warehouse checkpoint", "every"
    )
    add_command("audit-drops", _audit_drops, "clean-topic output checkpoint", "every")
    add_command("sliding", _sliding, "warehouse output checkpoint", "every")
    add_command("visits", _visits, "warehouse output checkpoint", "every")
    add_command("match-clicks", _match_clicks, "warehouse output checkpoint", "every")
    add_command("live-report", _live_report, "warehouse checkpoint", "every")
    add_command("monitor", _monitor, "raw-topic output checkpoint", "every")
    add_command("report", _report, "warehouse", "date interval-start")
    add_command("refresh", _refresh, "warehouse")
    add_command("replay-late", _replay_late, "warehouse")
    add_command("compact", _compact, "warehouse output")
    add_command("upgrade", _upgrade, "warehouse")
    add_command("serve", _serve, "warehouse url", "date")
    query_parser = add_command("query", _query, "warehouse", "output")
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="QUERY"
    )
    for name, query_fn in all_queries().items():
        query_subparsers.add_parser(name, help=inspect.getdoc(query_fn).splitlines()[0])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, creating a session if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("adweir").setLevel(logging.INFO)
    args.command(
        SparkSession.getActiveSession() or create_session_builder().getOrCreate(), args
    )
