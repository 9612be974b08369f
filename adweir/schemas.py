"""Schema definitions, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

MONEY_TYPE = "decimal(18,6)"
MONEY_TOTAL_TYPE = "decimal(28,6)"

EVENT_TYPES = ("impression", "click", "conversion")

EVENT_SCHEMA = {
    "event_id": "string",
    "event_type": "string",
    "event_time": "timestamp",
    "ingestion_time": "timestamp",
    "user_id": "string",
    "session_id": "string",
    "campaign_id": "string",
    "ad_id": "string",
    "advertiser_id": "string",
    "category": "string",
    "device_type": "string",
    "os": "string",
    "country": "string",
    "placement": "string",
    "cost": MONEY_TYPE,
    "revenue": MONEY_TYPE,
    "conversion_id": "string",
    "conversion_value": MONEY_TYPE,
    "attributed_click_id": "string",
}

IDENTITY_FIELDS = (
    "event_id",
    "event_type",
    "event_time",
    "ingestion_time",
    "user_id",
    "campaign_id",
    "ad_id",
    "advertiser_id",
)
TIME_FIELDS = ("event_time", "ingestion_time")
AMOUNT_FIELDS = ("cost", "revenue")
MONEY_FIELDS = (*AMOUNT_FIELDS, "conversion_value")
DIMENSIONS = ("category", "device_type", "os", "country", "placement")

# Campaign ids are not unique across advertisers, so reports always use this composite key.
CAMPAIGN_KEY = ("campaign_id", "advertiser_id")
COUNT_FIELDS = ("impressions", "clicks", "conversions")
MEASURES = (*COUNT_FIELDS, *AMOUNT_FIELDS)

IDENTITY_SCHEMA = {name: EVENT_SCHEMA[name] for name in IDENTITY_FIELDS}
ARRIVAL_SCHEMA = {"arrival_seq": "bigint"}
ROW_ID_SCHEMA = {"id": "bigint"}
PAYLOAD_SCHEMA = {"raw_payload": "string"}

MESSAGE_SCHEMA = ARRIVAL_SCHEMA | {"message_key": "string", "message_value": "string"}
KAFKA_POSITION_SCHEMA = {"kafka_partition": "int", "kafka_offset": "bigint"}
DECODED_EVENT_SCHEMA = ARRIVAL_SCHEMA | EVENT_SCHEMA

BAD_LINE_SCHEMA = {
    "source_file": "string",
    "line_number": "bigint",
    "raw_line": "string",
    "error": "string",
    "collected_at": "timestamp",
}

BRONZE_SCHEMA = {
    **ROW_ID_SCHEMA,
    **PAYLOAD_SCHEMA,
    "source_file": "string",
    "source_line_number": "int",
    "collector_run_id": "string",
    "kafka_key": "string",
    "kafka_topic": "string",
    **KAFKA_POSITION_SCHEMA,
    "event_id": "string",
    "event_time": "timestamp",
    "ingestion_time": "timestamp",
    "loaded_at": "timestamp",
}
FETCHED_SCHEMA = BRONZE_SCHEMA | {"kafka_timestamp": "timestamp"}

SILVER_SCHEMA = (
    ROW_ID_SCHEMA | EVENT_SCHEMA | PAYLOAD_SCHEMA | {"processed_at": "timestamp"}
)
INVALID_EVENT_SCHEMA = {
    **ROW_ID_SCHEMA,
    **IDENTITY_SCHEMA,
    **PAYLOAD_SCHEMA,
    "validation_errors": "array<string>",
    "processed_at": "timestamp",
}
DUPLICATE_EVENT_SCHEMA = {
    **ROW_ID_SCHEMA,
    **IDENTITY_SCHEMA,
    "conversion_id": "string",
    "duplicate_key_type": "string",
    "duplicate_key_value": "string",
    **PAYLOAD_SCHEMA,
    "detected_at": "timestamp",
}
LATE_EVENT_SCHEMA = (
    ROW_ID_SCHEMA
    | EVENT_SCHEMA
    | {"watermark_time": "timestamp"}
    | PAYLOAD_SCHEMA
    | {"detected_at": "timestamp"}
)

METRICS_SCHEMA = {
    "impressions": "bigint",
    "clicks": "bigint",
    "conversions": "bigint",
    "ctr": "double",
    "cvr": "double",
    "cost": MONEY_TYPE,
    "revenue": MONEY_TYPE,
    "roas": "double",
}
WINDOW_SCHEMA = {"window_start": "timestamp", "window_end": "timestamp"}
CAMPAIGN_IDS_SCHEMA = dict.fromkeys(CAMPAIGN_KEY, "string")
METRIC_DATE_SCHEMA = {"metric_date": "date"}
VERSION_SCHEMA = {"updated_at": "timestamp", "insert_seq": "bigint"}

WINDOW_METRICS_SCHEMA = WINDOW_SCHEMA | CAMPAIGN_IDS_SCHEMA | METRICS_SCHEMA
CAMPAIGN_WINDOW_SCHEMA = METRIC_DATE_SCHEMA | WINDOW_METRICS_SCHEMA | VERSION_SCHEMA
CAMPAIGN_DAILY_SCHEMA = (
    METRIC_DATE_SCHEMA | CAMPAIGN_IDS_SCHEMA | METRICS_SCHEMA | VERSION_SCHEMA
)
ADVERTISER_DAILY_SCHEMA = (
    METRIC_DATE_SCHEMA
    | {"advertiser_id": "string", "campaign_count": "bigint"}
    | METRICS_SCHEMA
    | VERSION_SCHEMA
)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark readers accept."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
