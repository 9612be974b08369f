"""DuckDB SQL fragments shared by multiple queries."""

_STRING_ID_COLUMNS = ("event_id", "user_id", "campaign_id", "ad_id", "advertiser_id")

MINUTE_KEY = "metric_date, window_start, campaign_id, advertiser_id"


def blank(column: str) -> str:
    """Return a predicate for null, empty or whitespace-only values; no-break spaces aren't blank."""
    non_blank_pattern = r"[^\x09-\x0D\x1C-\x1F\pZ]|[\x{A0}\x{2007}\x{202F}]"
    return f"({column} IS NULL OR NOT regexp_matches({column}, '{non_blank_pattern}'))"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def floor_timestamp(timestamp: str, micros: int) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``micros`` microseconds."""
    return f"({timestamp} - to_microseconds((epoch_us({timestamp}) % {micros} + {micros}) % {micros}))"


def elapsed_seconds(start: str, end: str) -> str:
    """Return SQL for the signed, fractional seconds from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a double-precision division that yields 0 when the denominator is zero."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE, 0)"


def _metric_columns(
    impressions: str, clicks: str, conversions: str, precision: int
) -> str:
    cost = "coalesce(sum(cost), 0)"
    revenue = "coalesce(sum(revenue), 0)"
    return f"""({impressions})::BIGINT AS impressions, ({clicks})::BIGINT AS clicks,
        ({conversions})::BIGINT AS conversions,
        {safe_divide(clicks, impressions)} AS ctr, {safe_divide(conversions, clicks)} AS cvr,
        {cost}::DECIMAL({precision}, 6) AS cost, {revenue}::DECIMAL({precision}, 6) AS revenue,
        {safe_divide(revenue, cost)} AS roas"""


def event_metric_columns(precision: int = 18) -> str:
    """Return the select list that aggregates events into metric columns."""
    event_types = ("impression", "click", "conversion")
    return _metric_columns(
        *(
            f"count(*) FILTER (event_type = '{event_type}')"
            for event_type in event_types
        ),
        precision,
    )


def rollup_metric_columns(precision: int = 18) -> str:
    """Return the select list that rolls up pre-aggregated metric rows."""
    return _metric_columns(
        "sum(impressions)", "sum(clicks)", "sum(conversions)", precision
    )


def _latest_versions_sql(table: str, key_columns: str) -> str:
    return f"""(SELECT * FROM {table} QUALIFY
        row_number() OVER (PARTITION BY {key_columns} ORDER BY updated_at DESC, insert_seq DESC) = 1)"""


EVENT_MINUTE = floor_timestamp("event_time", 60_000_000)

CURRENT_MINUTES = _latest_versions_sql("gold_campaign_metrics_minutely", MINUTE_KEY)
CURRENT_HOURS = _latest_versions_sql("gold_campaign_metrics_hourly", MINUTE_KEY)
CURRENT_DAYS = _latest_versions_sql(
    "gold_campaign_metrics_daily", "metric_date, campaign_id, advertiser_id"
)
CURRENT_ADVERTISER_DAYS = _latest_versions_sql(
    "gold_advertiser_mart_daily", "metric_date, advertiser_id"
)

IS_VALID = f"""coalesce(
    NOT ({" OR ".join(map(blank, _STRING_ID_COLUMNS))})
    AND event_time IS NOT NULL AND ingestion_time IS NOT NULL
    AND event_type IN ('impression', 'click', 'conversion')
    AND cost >= 0 AND revenue >= 0 AND coalesce(conversion_value, 0) >= 0
    AND (event_type <> 'conversion' OR NOT {blank("conversion_id")}), false)"""


def new_valid_events_sql(table: str, order_by: str) -> str:
    """Return SQL for valid rows not yet in silver, deduplicated by event id, then conversion id."""
    return f"""(
        SELECT * FROM (
            SELECT * FROM {table}
            WHERE {IS_VALID} AND event_id NOT IN (SELECT event_id FROM silver_ad_events)
            QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {order_by}) = 1
        ) n
        WHERE NOT EXISTS (FROM silver_ad_events s WHERE s.conversion_id = n.conversion_id)
        QUALIFY conversion_id IS NULL
             OR row_number() OVER (PARTITION BY conversion_id ORDER BY {order_by}) = 1)"""
