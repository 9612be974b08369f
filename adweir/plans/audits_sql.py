"""DuckDB SQL reference implementations of the queries in :mod:`adweir.plans.audits`."""

from adweir.plans.reports_sql import MINUTELY_METRICS
from adweir.plans.shared_sql import (
    CURRENT_ADVERTISER_DAYS,
    CURRENT_DAYS,
    CURRENT_HOURS,
    CURRENT_MINUTES,
    IS_VALID,
    new_valid_events_sql,
    safe_divide,
    elapsed_seconds,
    rollup_metric_columns,
    utc_date,
)
from adweir.schemas import EVENT_SCHEMA

_MINUTELY = "gold_campaign_metrics_minutely"
_DAILY_MARTS = ("gold_campaign_metrics_daily", "gold_advertiser_mart_daily")
_MARTS = ("gold_campaign_metrics_hourly", *_DAILY_MARTS)
_ROUTED = ("silver_invalid_events", "silver_duplicate_events", "silver_late_events")
_CONTENT = [name for name in EVENT_SCHEMA if name not in ("event_id", "ingestion_time")]
_NEGATIVE_RATES = "least(ctr, cvr, roas) < 0"

_EVENT_CHECKS = {
    "null_required_fields": """WHERE event_id IS NULL OR event_type IS NULL OR event_time IS NULL
        OR ingestion_time IS NULL OR user_id || campaign_id || ad_id || advertiser_id IS NULL""",
    "invalid_event_type": "WHERE event_type NOT IN ('impression', 'click', 'conversion')",
    "negative_money": "WHERE least(cost, revenue) < 0",
    "conversion_missing_conversion_id": "WHERE event_type = 'conversion' AND conversion_id IS NULL",
    "duplicate_event_id": "GROUP BY event_id HAVING count(*) > 1",
    "duplicate_conversion_id": "GROUP BY conversion_id HAVING count(conversion_id) > 1",
}
_MINUTE_CHECKS = {
    "negative_rates": _NEGATIVE_RATES,
    "negative_money": "least(cost, revenue) < 0",
    "ctr_division_by_zero": "impressions = 0 AND ctr <> 0",
    "cvr_division_by_zero": "clicks = 0 AND cvr <> 0",
    "roas_division_by_zero": "cost = 0 AND roas <> 0",
}


def _check_sql(table: str, check_name: str, clause: str, count_alias: str) -> str:
    return f"""SELECT '{table}_{check_name}' AS check_name, count(*) AS {count_alias}
        FROM (SELECT 1 FROM {table} {clause})"""


def _mismatches_sql(mart_name: str, mart: str, source: str) -> str:
    totals_sql = f"SELECT metric_date, advertiser_id, {rollup_metric_columns(28)} FROM {{}} GROUP BY ALL"
    column_types = dict.fromkeys(("impressions", "clicks", "conversions"), "BIGINT")
    column_types |= dict.fromkeys(("cost", "revenue"), "DECIMAL(28, 6)")
    diff_exprs = [
        f"(coalesce(m.{column}, 0) - coalesce(s.{column}, 0))::{sql_type} AS {column}_diff"
        for column, sql_type in column_types.items()
    ]
    return f"""
    SELECT '{mart_name}' AS mart, metric_date, advertiser_id,
           CASE WHEN m.cost IS NULL THEN 'missing' WHEN s.cost IS NULL THEN 'orphan'
                ELSE 'different' END AS status,
           {", ".join(diff_exprs)}
    FROM ({totals_sql.format(mart)}) m FULL JOIN ({totals_sql.format(source)}) s
        USING (metric_date, advertiser_id)
    WHERE {" OR ".join(f"m.{column} IS DISTINCT FROM s.{column}" for column in column_types)}"""


EVENT_QUALITY_REPORT = " UNION ALL ".join(
    [
        _check_sql(table, name, clause, "n")
        for table in ("silver_ad_events", "ad_events")
        for name, clause in _EVENT_CHECKS.items()
    ]
    + [_check_sql(table, "routed", "", "n") for table in _ROUTED]
)

METRIC_QUALITY_REPORT = " UNION ALL ".join(
    [
        _check_sql(_MINUTELY, name, f"WHERE {predicate}", "violations")
        for name, predicate in _MINUTE_CHECKS.items()
    ]
    + [
        _check_sql(mart, "negative_rates", f"WHERE {_NEGATIVE_RATES}", "n")
        for mart in _DAILY_MARTS
    ]
)

TABLE_ROW_COUNTS = " UNION ALL ".join(
    [f"SELECT '{_MINUTELY}' AS table_name, count(*) AS n FROM {CURRENT_MINUTES}"]
    + [
        f"SELECT '{table}', count(*) FROM {table}"
        for table in ("bronze_ad_events", "silver_ad_events", *_ROUTED, *_MARTS)
    ]
)

METRIC_RATE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, insert_seq, '{rate}' AS rate_name, {rate} AS stored_value,
               {expected} AS expected_value
        FROM {table} WHERE isnan({rate}) OR abs({rate} - expected_value) > 1e-5"""
    for table in (_MINUTELY, *_MARTS)
    for rate, expected in (
        ("ctr", safe_divide("clicks", "impressions")),
        ("cvr", safe_divide("conversions", "clicks")),
        ("roas", safe_divide("revenue", "cost")),
    )
)

MART_RECONCILIATION = " UNION ALL ".join(
    [
        _mismatches_sql("hourly", CURRENT_HOURS, CURRENT_MINUTES),
        _mismatches_sql("daily", CURRENT_DAYS, CURRENT_HOURS),
        _mismatches_sql("advertiser", CURRENT_ADVERTISER_DAYS, CURRENT_DAYS),
    ]
)

MINUTELY_RECONCILIATION = f"""
SELECT * EXCLUDE (mart) FROM ({_mismatches_sql("minutely", CURRENT_MINUTES, f"({MINUTELY_METRICS})")})
"""

INVALID_REASON_REPORT = f"""
WITH rejected AS (
    SELECT {utc_date("processed_at")} AS processed_date, campaign_id,
           list_distinct(validation_errors) AS reasons,
           count(*) OVER (PARTITION BY processed_date) AS on_date
    FROM silver_invalid_events
)
SELECT processed_date, reason, count(*) AS events,
       count(*) FILTER (len(reasons) = 1) AS sole_reason_events,
       count(DISTINCT campaign_id) AS campaigns, count(*) / max(on_date) AS share
FROM (SELECT *, unnest(reasons) AS reason FROM rejected) GROUP BY ALL
"""

ROUTE_HEALTH_DAILY = f"""
SELECT {utc_date("processed_at")} AS route_date, advertiser_id,
       count(*) FILTER (route = 'clean') AS clean_events,
       count(*) FILTER (route = 'invalid') AS invalid_events,
       count(*) FILTER (route = 'duplicate') AS duplicate_events,
       count(*) FILTER (route = 'late') AS late_events,
       count(*) FILTER (route <> 'clean') / count(*) AS rejected_share
FROM (
    SELECT processed_at, advertiser_id, 'clean' AS route FROM silver_ad_events
    UNION ALL SELECT processed_at, advertiser_id, 'invalid' FROM silver_invalid_events
    UNION ALL SELECT detected_at, advertiser_id, 'duplicate' FROM silver_duplicate_events
    UNION ALL SELECT detected_at, advertiser_id, 'late' FROM silver_late_events
)
GROUP BY ALL
"""

LATE_EVENT_IMPACT = f"""
SELECT {utc_date("event_time")} AS metric_date, advertiser_id,
       count(*) FILTER (is_late) AS late_events,
       sum(cost) FILTER (is_late)::DECIMAL(28, 6) AS late_cost,
       sum(revenue) FILTER (is_late)::DECIMAL(28, 6) AS late_revenue,
       count(*) FILTER (NOT is_late) AS on_time_events,
       coalesce(sum(cost) FILTER (NOT is_late), 0)::DECIMAL(28, 6) AS on_time_cost,
       coalesce(sum(revenue) FILTER (NOT is_late), 0)::DECIMAL(28, 6) AS on_time_revenue,
       {safe_divide("on_time_revenue", "on_time_cost")} AS reported_roas,
       {safe_divide("sum(revenue)", "sum(cost)")} AS corrected_roas
FROM (
    SELECT *, false AS is_late FROM silver_ad_events
    UNION ALL BY NAME SELECT *, true AS is_late FROM {new_valid_events_sql("silver_late_events", "id")}
)
GROUP BY 1, 2 HAVING late_events > 0
"""

_DIFFERING = [
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in _CONTENT
]
DUPLICATE_CONFLICTS = f"""
SELECT event_id, copies, variants,
       [name FOR name IN names IF name IS NOT NULL] AS differing_fields, first_seq, last_seq
FROM (
    SELECT event_id, count(*) AS copies, count(DISTINCT row({", ".join(_CONTENT)})) AS variants,
           [{", ".join(_DIFFERING)}] AS names,
           min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq
    FROM ad_events GROUP BY event_id HAVING count(event_id) > 1
)
"""

DUPLICATE_ORIGINALS = f"""
WITH stored_keys(duplicate_key_type, duplicate_key_value, id) AS (
    SELECT 'event_id', event_id, min(id) FROM silver_ad_events GROUP BY 2
    UNION ALL SELECT 'conversion_id', 'event:' || event_id, min(id) FROM silver_ad_events GROUP BY 2
    UNION ALL SELECT 'conversion_id', 'conversion:' || conversion_id, min(id)
    FROM silver_ad_events GROUP BY 2
)
SELECT d.event_id, duplicate_key_type, duplicate_key_value, detected_at,
       s.event_id AS original_event_id, {elapsed_seconds("s.processed_at", "detected_at")} AS gap_seconds,
       CASE WHEN s.id IS NOT NULL THEN d.campaign_id IS NOT DISTINCT FROM s.campaign_id END
           AS same_campaign
FROM silver_duplicate_events d
LEFT JOIN stored_keys k USING (duplicate_key_type, duplicate_key_value)
LEFT JOIN silver_ad_events s ON s.id = k.id
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE conversions AS (FROM ad_events WHERE event_type = 'conversion' AND {IS_VALID}),
links(a, b) AS (
    SELECT arrival_seq, min(arrival_seq) OVER (PARTITION BY event_id) FROM conversions
    UNION SELECT arrival_seq, min(arrival_seq) OVER (PARTITION BY conversion_id) FROM conversions
),
reached(arrival_seq, origin) AS (
    SELECT arrival_seq, arrival_seq FROM conversions
    UNION
    SELECT b, origin FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = arrival_seq
    WHERE b > origin
)
SELECT first_seq, count(*) AS reports, count(DISTINCT event_id) AS event_ids,
       count(DISTINCT conversion_id) AS conversion_ids,
       max(revenue) FILTER (arrival_seq = first_seq) AS first_revenue,
       sum(revenue) FILTER (arrival_seq > first_seq)::DECIMAL(28, 6) AS excess_revenue
FROM conversions JOIN (SELECT arrival_seq, min(origin) AS first_seq FROM reached GROUP BY 1)
    USING (arrival_seq)
GROUP BY first_seq HAVING reports > 1
"""
