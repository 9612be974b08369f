"""DuckDB SQL equivalents of the lineage queries in :mod:`adweir.plans.raw`."""

BRONZE_REPUBLISHED_FILES = """
SELECT source_file,
       count(DISTINCT line) AS distinct_lines,
       count(DISTINCT line) FILTER (copies > 1) AS repeated_lines,
       count(*) - count(DISTINCT line) AS extra_rows,
       min(line) FILTER (copies > 1) AS first_repeated_line,
       max(line) FILTER (copies > 1) AS last_repeated_line,
       count(DISTINCT collector_run_id) AS runs
FROM (
    SELECT source_file, source_line_number AS line, collector_run_id,
           count(*) OVER (PARTITION BY source_file, source_line_number) AS copies
    FROM bronze_ad_events WHERE source_file IS NOT NULL AND source_line_number IS NOT NULL
)
GROUP BY source_file HAVING max(copies) > 1
"""

BRONZE_OFFSET_GAPS = """
SELECT kafka_topic, kafka_partition,
       lag(kafka_offset) OVER offsets + 1 AS first_missing,
       kafka_offset - 1 AS last_missing,
       kafka_offset - lag(kafka_offset) OVER offsets - 1 AS missing_offsets
FROM bronze_ad_events
WHERE kafka_topic IS NOT NULL AND kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL
WINDOW offsets AS (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_offsets > 0
"""

COLLECTOR_RUN_AUDIT = """
SELECT collector_run_id, count(*) AS messages,
       count(DISTINCT source_file) AS files, count(DISTINCT kafka_key) AS message_keys,
       sum(strlen(raw_payload))::BIGINT AS payload_bytes,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       max(in_partition) / count(*) AS busiest_partition_share
FROM (
    SELECT *,
           count(kafka_partition) OVER (PARTITION BY collector_run_id, kafka_partition) in_partition
    FROM bronze_ad_events
)
GROUP BY collector_run_id
"""

MERGE_TOPIC_PARTITIONS = """
WITH messages AS (
    FROM bronze_broker_events
    QUALIFY id = min(id) OVER (PARTITION BY kafka_topic, kafka_partition, kafka_offset)
), timed AS (
    SELECT *, max(kafka_timestamp) OVER (
        PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset
    ) AS order_time
    FROM messages
), placed AS (
    SELECT *, rank() OVER (ORDER BY order_time, kafka_topic, kafka_partition, kafka_offset) AS place
    FROM timed
), published_once AS (
    FROM placed
    QUALIFY source_file IS NULL OR source_line_number IS NULL
         OR place = min(place) OVER (PARTITION BY source_file, source_line_number)
)
SELECT id, row_number() OVER (ORDER BY place) AS arrival_number, order_time,
       kafka_topic, kafka_partition, kafka_offset, kafka_key, raw_payload
FROM published_once
"""
