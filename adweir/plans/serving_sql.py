"""DuckDB SQL for the expected table totals after the load in :mod:`adweir.plans.serving`."""

from adweir.plans.shared_sql import (
    CURRENT_ADVERTISER_DAYS,
    CURRENT_DAYS,
    CURRENT_HOURS,
    CURRENT_MINUTES,
)

_SERVED_ROWS = {
    "silver_ad_events": "(SELECT DISTINCT ON (event_id) * FROM silver_ad_events ORDER BY id)",
    "gold_campaign_metrics_minutely": CURRENT_MINUTES,
    "gold_campaign_metrics_hourly": CURRENT_HOURS,
    "gold_campaign_metrics_daily": CURRENT_DAYS,
    "gold_advertiser_mart_daily": CURRENT_ADVERTISER_DAYS,
}

SERVING_DATABASE_LOAD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n,
               coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost,
               coalesce(sum(revenue), 0)::DECIMAL(28, 6) AS revenue
        FROM {subquery}""" for table, subquery in _SERVED_ROWS.items()
)
