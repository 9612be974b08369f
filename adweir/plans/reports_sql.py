"""DuckDB SQL equivalents of the queries in :mod:`adweir.plans.reports`."""

from adweir.plans.shared_sql import (
    CURRENT_ADVERTISER_DAYS,
    CURRENT_DAYS,
    CURRENT_HOURS,
    CURRENT_MINUTES,
    EVENT_MINUTE,
    new_valid_events_sql,
    event_metric_columns,
    floor_timestamp,
    rollup_metric_columns,
    utc_date,
)

_HOUR = floor_timestamp("window_start", 3_600_000_000)
_METRICS = "impressions, clicks, conversions, ctr, cvr, cost, revenue, roas"
_IS_REPORT_DATE = "metric_date IN (DATE '2026-03-10', DATE '2026-02-28')"


def _campaign_daily_sql(source: str) -> str:
    return f"""
    SELECT metric_date, campaign_id, advertiser_id, {rollup_metric_columns()} FROM {source} GROUP BY ALL"""


def advertiser_daily_sql(source: str) -> str:
    """Return SQL that rolls up current campaign rows of any grain into the advertiser mart."""
    return f"""
    SELECT metric_date, advertiser_id, count(DISTINCT campaign_id) AS campaign_count,
           {rollup_metric_columns()}
    FROM {source} GROUP BY ALL"""


MINUTELY_METRICS = f"""
SELECT {utc_date("event_time")} AS metric_date, {EVENT_MINUTE} AS window_start,
       {EVENT_MINUTE} + INTERVAL 1 MINUTE AS window_end, campaign_id, advertiser_id,
       {event_metric_columns()}
FROM silver_ad_events GROUP BY ALL
"""

COMPACT_MINUTELY_METRICS = f"""
SELECT insert_seq, metric_date, window_start, window_end, campaign_id, advertiser_id, {_METRICS},
       updated_at
FROM {CURRENT_MINUTES}
"""

HOURLY_METRICS = f"""
SELECT metric_date, hour AS window_start, hour + INTERVAL 1 HOUR AS window_end, campaign_id,
       advertiser_id, {rollup_metric_columns()}
FROM (SELECT *, {_HOUR} AS hour FROM {CURRENT_MINUTES}) GROUP BY ALL
"""

DAILY_METRICS = _campaign_daily_sql(CURRENT_HOURS)

ADVERTISER_DAILY = advertiser_daily_sql(CURRENT_DAYS)

DAILY_REPORT_REBUILD = f"""
WITH rebuilt AS (
    SELECT 'hourly' AS mart, * FROM ({HOURLY_METRICS})
    UNION ALL BY NAME SELECT 'daily' AS mart, * FROM ({_campaign_daily_sql(CURRENT_MINUTES)})
    UNION ALL BY NAME SELECT 'advertiser' AS mart, * FROM ({advertiser_daily_sql(CURRENT_MINUTES)})
), stored AS (
    SELECT 'hourly' AS mart, * FROM {CURRENT_HOURS}
    UNION ALL BY NAME SELECT 'daily' AS mart, * FROM {CURRENT_DAYS}
    UNION ALL BY NAME SELECT 'advertiser' AS mart, * FROM {CURRENT_ADVERTISER_DAYS}
)
SELECT mart, metric_date, window_start, campaign_id, advertiser_id, campaign_count, {_METRICS}
FROM (
    SELECT * FROM rebuilt WHERE {_IS_REPORT_DATE}
    UNION ALL BY NAME SELECT * FROM stored WHERE NOT {_IS_REPORT_DATE}
)
"""

REFRESH_STALE_REPORTS = f"""
WITH
changed AS (SELECT metric_date, max(updated_at) t FROM gold_campaign_metrics_minutely GROUP BY 1),
built AS (SELECT metric_date, max(updated_at) t FROM gold_campaign_metrics_daily GROUP BY 1)
SELECT metric_date, campaign_id, advertiser_id,
       CASE WHEN built.t IS NULL THEN 'missing' ELSE 'outdated' END AS reason, {rollup_metric_columns()}
FROM {CURRENT_MINUTES} JOIN changed USING (metric_date) LEFT JOIN built USING (metric_date)
WHERE built.t IS NULL OR changed.t > built.t
GROUP BY ALL
"""

LATE_EVENT_REPLAY = f"""
SELECT {EVENT_MINUTE} AS window_start, campaign_id, advertiser_id,
       count(watermark_time) AS late_events, {event_metric_columns()}
FROM (FROM silver_ad_events UNION ALL BY NAME FROM {new_valid_events_sql("silver_late_events", "id")})
GROUP BY ALL HAVING late_events > 0
"""

CAMPAIGN_SUMMARY = f"""
SELECT campaign_id, advertiser_id, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
       round_even(avg(ctr), 4) AS avg_ctr, round_even(avg(cvr), 4) AS avg_cvr,
       round_even(avg(roas), 4) AS avg_roas
FROM {CURRENT_MINUTES} GROUP BY ALL
"""

TOP_CAMPAIGNS = f"""
SELECT row_number() OVER (ORDER BY impressions DESC, campaign_id, advertiser_id)::INT AS place, *
FROM ({CAMPAIGN_SUMMARY}) QUALIFY place <= 10
"""

RECENT_METRICS = f"""
SELECT row_number() OVER (
           ORDER BY window_start DESC, campaign_id, advertiser_id, insert_seq DESC
       )::INT AS place,
       campaign_id, advertiser_id, {_METRICS}
FROM gold_campaign_metrics_minutely QUALIFY place <= 10
"""
