"""DuckDB reference queries for the output tables of :mod:`shelfrank.streaming.features`."""

from shelfrank.plans.features_sql import explode_entities_sql
from shelfrank.streaming.events_sql import DEDUPLICATED_FEED

ENTITY_FEATURES = f"""
SELECT entity, entity_id, count(*) AS event_count, sum(points) / 408 AS weight_sum,
       max(max(ts)) OVER () - max(ts) AS last_time
FROM {explode_entities_sql(DEDUPLICATED_FEED)} GROUP BY entity, entity_id
"""

AFFINITY_WINDOWS = f"""
SELECT target_day, user_id, category, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS count_pv,
       count(*) FILTER (behavior = 'fav') AS count_fav,
       count(*) FILTER (behavior = 'cart') AS count_cart,
       count(*) FILTER (behavior = 'buy') AS count_buy
FROM (SELECT *, day + unnest([1, 2, 3, 4]) AS target_day FROM {DEDUPLICATED_FEED})
JOIN item_catalog USING (item_id)
WHERE target_day <= 16 AND category IS NOT NULL GROUP BY ALL
"""
