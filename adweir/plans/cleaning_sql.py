"""DuckDB SQL reference implementations of the queries in :mod:`adweir.plans.cleaning`."""

from adweir.plans.shared_sql import (
    EVENT_MINUTE,
    IS_VALID,
    new_valid_events_sql,
    blank,
    event_metric_columns,
    floor_timestamp,
    safe_divide,
    elapsed_seconds,
)

_ERRORS = f"""[message FOR message IN [
    CASE WHEN {blank("event_id")} THEN 'event_id is required' END,
    CASE WHEN {blank("event_type")} THEN 'event_type is required' END,
    CASE WHEN event_time IS NULL THEN 'event_time is required' END,
    CASE WHEN ingestion_time IS NULL THEN 'ingestion_time is required' END,
    CASE WHEN {blank("user_id")} THEN 'user_id is required' END,
    CASE WHEN {blank("campaign_id")} THEN 'campaign_id is required' END,
    CASE WHEN {blank("ad_id")} THEN 'ad_id is required' END,
    CASE WHEN {blank("advertiser_id")} THEN 'advertiser_id is required' END,
    CASE WHEN NOT {blank("event_type")} AND event_type NOT IN ('impression', 'click', 'conversion')
         THEN 'event_type must be one of: impression, click, conversion' END,
    CASE WHEN cost IS NULL THEN 'cost is required'
         WHEN cost < 0 THEN 'cost must be greater than or equal to 0' END,
    CASE WHEN revenue IS NULL THEN 'revenue is required'
         WHEN revenue < 0 THEN 'revenue must be greater than or equal to 0' END,
    CASE WHEN event_type = 'conversion' AND {blank("conversion_id")}
         THEN 'conversion_id is required for conversion events' END,
    CASE WHEN conversion_value < 0 THEN 'conversion_value must be greater than or equal to 0' END
] IF message IS NOT NULL]"""

_SECOND_KEY = """CASE WHEN event_type = 'conversion' AND conversion_id IS NOT NULL
    THEN 'conversion:' || conversion_id ELSE 'event:' || event_id END"""

_TIMED = f"""(
    SELECT *, coalesce({floor_timestamp("event_time", 1000)} <= watermark_time, false) AS is_late
    FROM (
        SELECT *, max({floor_timestamp("event_time", 1000)}) OVER (
            ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 600001 MILLISECOND AS watermark_time
        FROM ad_events WHERE {IS_VALID}
    ))"""

_IDENTIFIED = f"""(
    SELECT *, {_SECOND_KEY} AS dedup_key FROM ad_events
    WHERE event_id IS NOT NULL AND ingestion_time IS NOT NULL)"""


def _dedup_ctes(cte_name: str, source: str, key: str, hours: int | str) -> str:
    """Build CTEs that add ``kept_seq`` and ``is_duplicate`` by recursing over accepted rows."""
    return f"""
    {cte_name}_holders(key, seq, clock) AS (
        SELECT {key}, min(arrival_seq), arg_min(ingestion_time, arrival_seq)
        FROM {source} GROUP BY 1
        UNION ALL
        SELECT key, min(arrival_seq), arg_min(ingestion_time, arrival_seq)
        FROM {cte_name}_holders JOIN {source} ON key = {key}
        WHERE arrival_seq > seq AND {elapsed_seconds("clock", "ingestion_time")} >= {hours} * 3600
        GROUP BY key
    ),
    {cte_name} AS (
        SELECT s.*, seq AS kept_seq, seq <> arrival_seq AS is_duplicate
        FROM {source} s ASOF JOIN {cte_name}_holders ON {key} = key AND arrival_seq >= seq
    )"""


def _routing_sql(event_retention_hours: int, conversion_retention_hours: int) -> str:
    return f"""
    WITH RECURSIVE timed AS {_TIMED},
    punctual AS (SELECT *, {_SECOND_KEY} AS dedup_key FROM timed WHERE NOT is_late),
    {_dedup_ctes("by_id", "punctual", "event_id", event_retention_hours)},
    survivors AS (SELECT * EXCLUDE (kept_seq, is_duplicate) FROM by_id WHERE NOT is_duplicate),
    {_dedup_ctes("by_key", "survivors", "dedup_key", conversion_retention_hours)}
    SELECT e.*,
           CASE WHEN t.is_late IS NULL THEN 'invalid' WHEN t.is_late THEN 'late'
                WHEN i.is_duplicate OR k.is_duplicate THEN 'duplicate' ELSE 'clean' END AS route,
           CASE WHEN t.is_late THEN t.watermark_time END AS watermark_time,
           CASE WHEN i.is_duplicate THEN 'event_id'
                WHEN k.is_duplicate THEN 'conversion_id' END AS duplicate_key_type,
           CASE WHEN i.is_duplicate THEN i.event_id
                WHEN k.is_duplicate THEN k.dedup_key END AS duplicate_key_value
    FROM (SELECT *, nullif({_ERRORS}, []) AS errors FROM ad_events) e
    LEFT JOIN timed t USING (arrival_seq)
    LEFT JOIN by_id i USING (arrival_seq)
    LEFT JOIN by_key k USING (arrival_seq)"""


VALIDATE_EVENTS = (
    f"SELECT arrival_seq, {IS_VALID} AS is_valid, {_ERRORS} AS errors FROM ad_events"
)

CONSTRAINT_VIOLATIONS = """
WITH tests AS (
    SELECT arrival_seq,
           event_id IS NULL AS not_null_event_id, e.event_type IS NULL AS not_null_event_type,
           event_time IS NULL AS not_null_event_time,
           ingestion_time IS NULL AS not_null_ingestion_time,
           user_id IS NULL AS not_null_user_id, campaign_id IS NULL AS not_null_campaign_id,
           ad_id IS NULL AS not_null_ad_id, advertiser_id IS NULL AS not_null_advertiser_id,
           cost IS NULL AS not_null_cost, revenue IS NULL AS not_null_revenue,
           e.event_type NOT IN ('impression', 'click', 'conversion') AS event_type,
           cost < 0 AS cost_non_negative, revenue < 0 AS revenue_non_negative,
           e.event_type = 'conversion' AND conversion_id IS NULL AS conversion_id_required,
           event_id IN (SELECT event_id FROM silver_ad_events)
               OR count(event_id) OVER (PARTITION BY event_id ORDER BY arrival_seq) > 1
               AS unique_event_id,
           conversion_id IN (SELECT conversion_id FROM silver_ad_events)
               OR count(conversion_id) OVER (PARTITION BY conversion_id ORDER BY arrival_seq) > 1
               AS unique_conversion_id
    FROM ad_events e
)
SELECT arrival_seq, constraint_name
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (arrival_seq)) INTO NAME constraint_name VALUE is_broken)
WHERE is_broken
"""

DELAYED_EVENTS = f"""
SELECT arrival_seq, event_id, campaign_id,
       {elapsed_seconds("event_time", "ingestion_time")} AS delay_seconds
FROM ad_events WHERE delay_seconds > 600
"""

ROUTE_LATE_EVENTS = (
    f"SELECT arrival_seq, event_id, event_time, watermark_time, is_late FROM {_TIMED}"
)

DEDUP_EVENT_ID = f"""
WITH RECURSIVE identified AS {_IDENTIFIED}, {_dedup_ctes("by_id", "identified", "event_id", 24)}
SELECT arrival_seq, event_id, is_duplicate, kept_seq FROM by_id
"""

DEDUP_CONVERSION_ID = f"""
WITH RECURSIVE identified AS {_IDENTIFIED}, {_dedup_ctes("by_id", "identified", "event_id", 24)},
survivors AS (SELECT * EXCLUDE (kept_seq, is_duplicate) FROM by_id WHERE NOT is_duplicate),
{_dedup_ctes("by_key", "survivors", "dedup_key", 168)}
SELECT arrival_seq, dedup_key, is_duplicate, kept_seq FROM by_key
"""

CLEAN_EVENTS_BACKFILL = f"""
SELECT arrival_seq, event_id, route, errors, watermark_time, duplicate_key_type, duplicate_key_value
FROM ({_routing_sql(48, 336)})
"""

ROUTE_MONEY_LEDGER = f"""
SELECT advertiser_id, coalesce('duplicate_' || duplicate_key_type, route) AS outcome,
       count(*) AS events, coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost,
       coalesce(sum(revenue), 0)::DECIMAL(28, 6) AS revenue
FROM ({_routing_sql(24, 168)}) GROUP BY ALL
"""

CLEAN_MINUTELY_METRICS = f"""
WITH by_id AS (
    SELECT * FROM {_TIMED} WHERE NOT is_late
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1
), clean AS (
    SELECT * FROM by_id
    QUALIFY row_number() OVER (PARTITION BY {_SECOND_KEY} ORDER BY arrival_seq) = 1
)
SELECT {EVENT_MINUTE} AS window_start, {EVENT_MINUTE} + INTERVAL 1 MINUTE AS window_end,
       campaign_id, advertiser_id, {event_metric_columns()}
FROM clean GROUP BY ALL
"""

_STORED_COLUMNS = "event_type, event_time, ingestion_time, user_id, campaign_id, cost, revenue, conversion_id"
SILVER_INSERT = f"""
SELECT event_id, 'stored' AS origin, {_STORED_COLUMNS} FROM silver_ad_events
UNION ALL
SELECT event_id, 'inserted', {_STORED_COLUMNS} FROM {new_valid_events_sql("ad_events", "arrival_seq")}
"""

WATERMARK_DELAY_SWEEP = f"""
WITH lags AS (
    SELECT arrival_seq, cost, revenue, max(millis) OVER (ORDER BY arrival_seq) - millis AS behind
    FROM (SELECT *, epoch_ms({floor_timestamp("event_time", 1000)}) millis FROM ad_events WHERE {IS_VALID})
), trials AS (
    SELECT *, behind > delay_minutes * 60000 AS is_late
    FROM unnest([1, 5, 10, 30, 60, 180]) choices(delay_minutes) LEFT JOIN lags ON true
)
SELECT delay_minutes, count(arrival_seq) AS valid_events, count(*) FILTER (is_late) AS late_events,
       {safe_divide("late_events", "valid_events")} AS late_share,
       coalesce(sum(cost) FILTER (is_late), 0)::DECIMAL(28, 6) AS late_cost,
       coalesce(sum(revenue) FILTER (is_late), 0)::DECIMAL(28, 6) AS late_revenue
FROM trials GROUP BY delay_minutes
"""

DEDUP_RETENTION_SWEEP = f"""
WITH RECURSIVE choices AS (SELECT unnest([1, 24, 48, 168, 336]) AS retention_hours),
trials AS (
    SELECT *, retention_hours || ':' || event_id AS trial_key,
           arrival_seq > min(arrival_seq) OVER (PARTITION BY event_id) AS is_repeat
    FROM {_IDENTIFIED}, choices
),
{_dedup_ctes("judged", "trials", "trial_key", "retention_hours")}
SELECT retention_hours,
       count(*) FILTER (NOT is_duplicate) AS accepted, count(*) FILTER (is_duplicate) AS rejected,
       count(*) FILTER (is_repeat AND NOT is_duplicate) AS leaked,
       coalesce(sum(cost) FILTER (is_repeat AND NOT is_duplicate), 0)::DECIMAL(28, 6) AS leaked_cost
FROM choices LEFT JOIN judged USING (retention_hours) GROUP BY retention_hours
"""
