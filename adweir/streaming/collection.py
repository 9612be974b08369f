"""Watch a landing directory and ingest each new log file once."""

import logging
import threading
import time
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from adweir.jobs.collection import publish_lines
from adweir.operators import gate
from adweir.session import run_concurrently
from adweir.sources.files import HadoopFileSystem
from adweir.sources.landing import (
    copy_unreadable,
    number_lines,
    scan_in_place,
    write_quarantine,
)
from adweir.sources.tables import LoadPartitionedTable
from adweir.sources.topics import Topic
from adweir.streaming.batches import MicroBatch, ScalarState, start_stream

_log = logging.getLogger(__name__)
_FILE_COUNTS_SCHEMA = {
    "source_file": "string",
    "sent_records": "bigint",
    "bad_records": "bigint",
    "blank_lines": "bigint",
}


def file_log(spark: SparkSession, path: str) -> LoadPartitionedTable:
    """Return the audit table of published, rejected and blank line counts per file."""
    return LoadPartitionedTable(spark, path, _FILE_COUNTS_SCHEMA)


def start_collection(
    landing_dir: str,
    checkpoint: str,
    *,
    topic: Topic,
    quarantine: str,
    log: LoadPartitionedTable,
    bronze: LoadPartitionedTable | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish valid lines from files as they arrive, and quarantine rejected lines.

    Files must appear atomically, for instance via a rename, and may be of any age. They are left
    in place, and the checkpoint tracks which have been processed. To keep the directory from
    growing, use the collector instead, which archives processed files.
    """
    spark = topic.spark
    copies_dir = f"{checkpoint}/escaped"
    HadoopFileSystem(spark).make_folder(landing_dir)
    line_count_state = ScalarState(spark, f"{checkpoint}/lines_so_far", initial=0)

    def ingest_batch(batch: MicroBatch) -> None:
        previous_count = line_count_state.load(batch)
        lines_df = number_lines(batch.rows, first_seq=previous_count + 1)
        accepted_df = gate.accepted_lines(lines_df)
        file_counts_df = lines_df.groupBy("source_file").agg(*gate.line_counts())
        run_concurrently(
            spark,
            [
                lambda: publish_lines(
                    accepted_df, topic, bronze, batch.stream_id, batch.load_id
                ),
                lambda: write_quarantine(
                    gate.refused_lines(lines_df), quarantine, batch.load_id
                ),
                lambda: log.write_load(file_counts_df, batch.load_id),
                lambda: line_count_state.save(batch, previous_count + lines_df.count()),
            ],
        )

    def poll_unreadable_files() -> None:
        while query.isActive:
            try:
                copy_unreadable(spark, landing_dir, copies_dir)
            except (OSError, Py4JJavaError):
                _log.exception(
                    "could not copy a log file of %s; trying again", landing_dir
                )
            time.sleep(every.total_seconds())

    copy_unreadable(spark, landing_dir, copies_dir)
    validated_df = gate.judge_lines(
        scan_in_place(spark.readStream, landing_dir, copies_dir)
    )
    query = start_stream(validated_df, ingest_batch, checkpoint, every)
    if every is not None:
        threading.Thread(target=poll_unreadable_files, daemon=True).start()
    return query
