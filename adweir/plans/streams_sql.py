"""DuckDB SQL for the expected final results of the typed streams in :mod:`adweir.plans.streams`."""

from adweir.plans.reports_sql import advertiser_daily_sql
from adweir.plans.shared_sql import (
    CURRENT_MINUTES,
    EVENT_MINUTE,
    IS_VALID,
    event_metric_columns,
    floor_timestamp,
    elapsed_seconds,
)

_DELAY = elapsed_seconds("event_time", "ingestion_time")

STREAM_SLIDING_METRICS = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, advertiser_id,
       {event_metric_columns(28)}
FROM (SELECT *, {EVENT_MINUTE} - to_minutes(unnest(range(5))) AS window_start FROM silver_ad_events)
GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""
SELECT {floor_timestamp("ingestion_time", 3_600_000_000)} AS hour_start, count(*) AS events,
       count(*) FILTER (NOT {IS_VALID}) AS invalid_events,
       invalid_events / count(*) AS invalid_share,
       count(*) FILTER ({_DELAY} > 600) AS delayed_events, max({_DELAY}) AS max_delay_seconds
FROM ad_events GROUP BY 1
"""

STREAM_ADVERTISER_DAILY = advertiser_daily_sql(CURRENT_MINUTES)

STREAM_CLICK_MATCHING = f"""
SELECT i.event_id AS impression_id, c.event_id AS click_id, i.campaign_id,
       {elapsed_seconds("i.event_time", "c.event_time")} AS lag_seconds
FROM (FROM silver_ad_events WHERE event_type = 'impression') i
LEFT JOIN (FROM silver_ad_events WHERE event_type = 'click') c
    ON c.user_id = i.user_id AND c.ad_id = i.ad_id
    AND c.event_time BETWEEN i.event_time AND i.event_time + INTERVAL 30 MINUTE
"""

STREAM_USER_SESSIONS = f"""
WITH gaps AS (
    SELECT *, {elapsed_seconds("lag(event_time) OVER by_time", "event_time")} > 1800 AS is_new_visit
    FROM silver_ad_events WINDOW by_time AS (PARTITION BY user_id ORDER BY event_time, id)
), numbered AS (
    SELECT *, count(*) FILTER (is_new_visit) OVER (PARTITION BY user_id ORDER BY event_time) visit
    FROM gaps
)
SELECT user_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'conversion') AS conversions,
       sum(cost)::DECIMAL(28, 6) AS cost, sum(revenue)::DECIMAL(28, 6) AS revenue
FROM numbered GROUP BY user_id, visit
"""
