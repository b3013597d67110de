"""DuckDB reference queries for the output tables of :mod:`shelfrank.streaming.events`."""

from shelfrank.plans.histories_sql import latest_interactions_sql
from shelfrank.plans.ingestion_sql import valid_events_sql

# Deduplicated valid feed events, with points based on the time-decay ramp of a complete log.
DEDUPLICATED_FEED = f"""(
    SELECT DISTINCT *,
           CASE behavior WHEN 'fav' THEN 2 WHEN 'cart' THEN 3 ELSE 1 END * (ts // 3600) AS points
    FROM {valid_events_sql("behavior_feed")}
)"""

LOG_AND_FEED = f"""(
    SELECT user_id, item_id, behavior, ts FROM {valid_events_sql("behavior_log")}
    UNION ALL SELECT user_id, item_id, behavior, ts FROM {DEDUPLICATED_FEED}
)"""

INGESTED_FEED = f"""
SELECT event_id, user_id, item_id, behavior, ts, day, category, shop, brand, sex,
       floor(age / 10)::INT AS age_bucket, ability
FROM {DEDUPLICATED_FEED} LEFT JOIN item_catalog USING (item_id) LEFT JOIN shoppers USING (user_id)
"""

LATEST_INTERACTIONS = latest_interactions_sql(LOG_AND_FEED)

DAILY_HOT_ITEMS = f"""
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, item_id)::INT AS position,
       item_id, count(*) AS event_count
FROM {DEDUPLICATED_FEED} GROUP BY day, item_id QUALIFY position <= 100
"""

HOURLY_TRAFFIC = f"""
SELECT (ts // 3600)::INT AS log_hour, behavior,
       count(*) FILTER (received_ts - ts <= 3600) AS on_time_events,
       count(*) FILTER (received_ts - ts > 3600) AS late_events,
       count(DISTINCT user_id) AS user_count, max(received_ts - ts) AS max_delay
FROM {DEDUPLICATED_FEED} GROUP BY ALL
"""
