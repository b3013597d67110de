"""DuckDB reference queries for the exact values that :mod:`shelfrank.plans.estimates` approximates."""

from shelfrank.plans.features_sql import explode_entities_sql
from shelfrank.plans.indexing_sql import pair_contributions_sql
from shelfrank.plans.ingestion_sql import valid_events_sql, weighted_events_sql

_EVENTS = valid_events_sql("behavior_log")

EXACT_REACH = f"""
SELECT entity, entity_id, count(*) AS event_count, count(DISTINCT user_id) AS users_all,
       count(DISTINCT user_id) FILTER (day >= 12) AS users_recent
FROM {explode_entities_sql(_EVENTS)} GROUP BY ALL
"""

MEDIAN_BOUNDS = f"""
SELECT entity, entity_id, count(*) AS event_count,
       list(weight ORDER BY weight)[ceil(0.49 * count(*))::BIGINT] AS lowest,
       list(weight ORDER BY weight)[floor(0.51 * count(*))::BIGINT + 1] AS highest
FROM {explode_entities_sql(weighted_events_sql("behavior_log"))} WHERE entity IN ('item', 'category')
GROUP BY entity, entity_id
"""

EXACT_ITEM_COUNTS = (
    f"SELECT item_id, count(*) AS true_count FROM {_EVENTS} GROUP BY ALL"
)

EXACT_COOCCURRENCE = f"""
SELECT item_id, neighbor_id, sum(term) AS true_weight FROM {pair_contributions_sql(_EVENTS)} GROUP BY ALL
"""

AUDIENCE_OVERLAP = f"""
WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS audience
    FROM (SELECT DISTINCT user_id, item_id FROM {_EVENTS}) QUALIFY audience >= 10
)
SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS shared_users,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM members a JOIN members b USING (user_id) WHERE a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.audience, b.audience HAVING jaccard >= 0.25
"""
