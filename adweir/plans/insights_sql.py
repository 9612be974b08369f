"""DuckDB SQL equivalents of the queries in :mod:`adweir.plans.insights`, using naive joins."""

from adweir.plans.shared_sql import (
    CURRENT_DAYS,
    CURRENT_HOURS,
    CURRENT_MINUTES,
    MINUTE_KEY,
    event_metric_columns,
    safe_divide,
    elapsed_seconds,
    rollup_metric_columns,
    utc_date,
)

_CONVERSIONS = "(FROM silver_ad_events WHERE event_type = 'conversion')"
_LAG = elapsed_seconds("t.event_time", "c.event_time")
_LEADS_TO = """t.user_id = c.user_id AND t.advertiser_id = c.advertiser_id
    AND t.event_time BETWEEN c.event_time - INTERVAL 168 HOUR AND c.event_time"""

SEGMENT_METRICS = " UNION ALL ".join(
    f"""SELECT advertiser_id, '{dimension}' AS dimension, {dimension} AS dimension_value,
               count(DISTINCT user_id) AS users, {event_metric_columns(28)}
        FROM silver_ad_events GROUP BY ALL"""
    for dimension in ("category", "device_type", "os", "country", "placement")
)

ADVERTISER_DRILLDOWN = " UNION ALL ".join(
    f"""SELECT {utc_date("event_time")} AS metric_date, '{grain}' AS grain, {id_columns},
               count(DISTINCT user_id) AS users, {event_metric_columns(28)}
        FROM silver_ad_events GROUP BY ALL"""
    for grain, id_columns in (
        ("ad", "advertiser_id, campaign_id, ad_id"),
        ("campaign", "advertiser_id, campaign_id, NULL"),
        ("advertiser", "advertiser_id, NULL, NULL"),
        ("total", "NULL, NULL, NULL"),
    )
)

TOP_ADS_PER_CAMPAIGN = f"""
SELECT campaign_id, advertiser_id,
       row_number() OVER (
           PARTITION BY campaign_id, advertiser_id ORDER BY revenue DESC, clicks DESC, ad_id
       )::INT AS place,
       * EXCLUDE (campaign_id, advertiser_id)
FROM (
    SELECT campaign_id, advertiser_id, ad_id, {event_metric_columns(28)} FROM silver_ad_events GROUP BY ALL
)
QUALIFY place <= 3
"""

RESOLVE_ATTRIBUTED_CLICKS = f"""
SELECT c.event_id,
       CASE WHEN coalesce(c.attributed_click_id, '') = '' THEN 'unclaimed'
            WHEN t.id IS NULL THEN 'not_found'
            WHEN t.event_type <> 'click' THEN 'not_a_click'
            WHEN t.user_id <> c.user_id THEN 'other_user'
            WHEN t.event_time > c.event_time THEN 'click_after'
            ELSE 'resolved' END AS status,
       CASE WHEN status = 'resolved' THEN t.campaign_id END AS click_campaign_id,
       CASE WHEN status = 'resolved' THEN {_LAG} END AS lag_seconds,
       c.revenue
FROM {_CONVERSIONS} c
LEFT JOIN (SELECT DISTINCT ON (event_id) * FROM silver_ad_events ORDER BY id) t
    ON t.event_id = c.attributed_click_id
"""

LAST_CLICK_ATTRIBUTION = f"""
SELECT c.event_id, t.event_id AS click_event_id, t.campaign_id AS click_campaign_id,
       {_LAG} AS lag_seconds, coalesce(t.event_id = c.attributed_click_id, false) AS matches_claim,
       c.revenue
FROM {_CONVERSIONS} c LEFT JOIN (FROM silver_ad_events WHERE event_type = 'click') t ON {_LEADS_TO}
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY t.event_time DESC, t.id DESC) = 1
"""

LINEAR_ATTRIBUTION = f"""
SELECT advertiser_id, campaign_id, fsum(share) AS credited_conversions,
       fsum(share * revenue) AS credited_revenue
FROM (
    SELECT c.advertiser_id, coalesce(t.campaign_id, c.campaign_id) AS campaign_id, c.revenue,
           1 / count(*) OVER (PARTITION BY c.id) AS share
    FROM {_CONVERSIONS} c
    LEFT JOIN (FROM silver_ad_events WHERE event_type IN ('impression', 'click')) t ON {_LEADS_TO}
)
GROUP BY ALL
"""

CONVERSION_FUNNEL = f"""
WITH viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'impression') OVER journey AS viewed_at
    FROM silver_ad_events WINDOW journey AS (PARTITION BY campaign_id, advertiser_id, user_id)
), clicked AS (
    SELECT *, min(event_time) FILTER (event_type = 'click' AND event_time >= viewed_at)
        OVER (PARTITION BY campaign_id, advertiser_id, user_id) AS clicked_at
    FROM viewed
)
SELECT campaign_id, advertiser_id,
       count(DISTINCT user_id) FILTER (viewed_at IS NOT NULL) AS viewers,
       count(DISTINCT user_id) FILTER (clicked_at IS NOT NULL) AS clickers,
       count(DISTINCT user_id) FILTER (event_type = 'conversion' AND event_time >= clicked_at)
           AS converters,
       {safe_divide("clickers", "viewers")} AS click_rate,
       {safe_divide("converters", "clickers")} AS conversion_rate
FROM clicked GROUP BY campaign_id, advertiser_id
"""

REACH_FREQUENCY = """
SELECT campaign_id, advertiser_id, frequency, count(*) AS users, max(at_least) AS users_at_least,
       sum(cost)::DECIMAL(28, 6) AS cost
FROM (
    SELECT campaign_id, advertiser_id, count(*) AS frequency, sum(cost) AS cost,
           count(*) OVER (PARTITION BY campaign_id, advertiser_id ORDER BY count(*) DESC) at_least
    FROM silver_ad_events WHERE event_type = 'impression'
    GROUP BY campaign_id, advertiser_id, user_id
)
GROUP BY ALL
"""

CLICK_BURSTS = """
SELECT event_id, user_id, campaign_id, event_time,
       count(*) OVER (
           PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING
       ) AS recent_clicks,
       cost
FROM silver_ad_events WHERE event_type = 'click' QUALIFY recent_clicks >= 10
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE members AS (
    FROM (SELECT DISTINCT session_id, user_id FROM silver_ad_events WHERE session_id <> '')
    QUALIFY count(*) OVER (PARTITION BY session_id) <= 5
),
reached(user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM silver_ad_events
    UNION
    SELECT b.user_id, origin
    FROM reached JOIN members a USING (user_id) JOIN members b USING (session_id)
    WHERE b.user_id > origin
)
SELECT user_id, identity_id, count(*) OVER (PARTITION BY identity_id) AS identity_users,
       sum(events) OVER (PARTITION BY identity_id)::BIGINT AS identity_events
FROM (SELECT user_id, min(origin) AS identity_id FROM reached GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS events FROM silver_ad_events GROUP BY user_id) USING (user_id)
"""

CAMPAIGN_DELIVERY_GAPS = f"""
SELECT *, floor({elapsed_seconds("gap_start", "gap_end")} / 60)::BIGINT AS gap_minutes
FROM (
    SELECT campaign_id, advertiser_id, window_start + INTERVAL 1 MINUTE AS gap_start,
           lead(window_start) OVER (PARTITION BY campaign_id, advertiser_id ORDER BY window_start)
               AS gap_end
    FROM gold_campaign_metrics_minutely
)
WHERE gap_minutes >= 30
"""

CAMPAIGN_SPEND_PACING = f"""
SELECT {MINUTE_KEY},
       sum(cost) OVER (one_day ORDER BY window_start)::DECIMAL(28, 6) AS running_cost,
       sum(revenue) OVER (one_day ORDER BY window_start)::DECIMAL(28, 6) AS running_revenue,
       {safe_divide("running_revenue", "running_cost")} AS running_roas,
       {safe_divide("running_cost", "sum(cost) OVER one_day")} AS spent_share
FROM {CURRENT_MINUTES} WINDOW one_day AS (PARTITION BY metric_date, campaign_id, advertiser_id)
"""

CAMPAIGN_WEEKLY_TREND = f"""
WITH days AS {CURRENT_DAYS},
pairs AS (
    SELECT d.* REPLACE (e.metric_date AS metric_date), e.metric_date - d.metric_date AS age
    FROM days e JOIN days d USING (campaign_id, advertiser_id)
),
this_week AS (
    SELECT metric_date, campaign_id, advertiser_id, {rollup_metric_columns(28)}
    FROM pairs WHERE age BETWEEN 0 AND 6 GROUP BY ALL
),
last_week AS (
    SELECT metric_date, campaign_id, advertiser_id, sum(cost) AS spent
    FROM pairs WHERE age BETWEEN 7 AND 13 GROUP BY ALL
)
SELECT this_week.*, coalesce(spent, 0)::DECIMAL(28, 6) AS previous_cost,
       (cost - spent)::DOUBLE / nullif(spent, 0)::DOUBLE AS cost_change
FROM this_week LEFT JOIN last_week USING (metric_date, campaign_id, advertiser_id)
"""

HOURLY_SPEND_ANOMALIES = f"""
WITH levels AS (
    SELECT *, (cost * 1000000::DECIMAL(20, 0))::HUGEINT::DOUBLE AS units,
           median(units) OVER campaign AS level
    FROM {CURRENT_HOURS} WINDOW campaign AS (PARTITION BY campaign_id, advertiser_id)
    QUALIFY count(*) OVER campaign >= 24
), spreads AS (
    SELECT *, median(abs(units - level)) OVER (PARTITION BY campaign_id, advertiser_id) AS spread
    FROM levels
)
SELECT {MINUTE_KEY}, cost, level / 1e6 AS median_cost, spread / 1e6 AS median_deviation,
       (units - level) / spread AS score
FROM spreads WHERE spread > 0 AND abs(units - level) > 5 * spread
"""
