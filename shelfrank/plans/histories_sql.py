"""DuckDB reference queries for :mod:`shelfrank.plans.histories`."""

from shelfrank.plans.ingestion_sql import valid_events_sql, weighted_events_sql

_EVENTS = valid_events_sql("behavior_log")
_ITEM_CODES = "(SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS item_code FROM item_catalog)"


def latest_interactions_sql(events: str) -> str:
    """Return SQL for the latest event of each user-item pair."""
    return f"""
    SELECT user_id, item_id, behavior, ts FROM {events}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, behavior) = 1
    """


USER_SEQUENCES = f"""
SELECT user_id, list(item_id ORDER BY last_hour, item_id) AS item_ids, count(*) AS item_count
FROM (SELECT user_id, item_id, max(ts) // 3600 AS last_hour FROM {_EVENTS} GROUP BY ALL)
SEMI JOIN shoppers USING (user_id)
GROUP BY user_id
"""

LOOKUP_TABLES = f"""
SELECT 'user_activity' AS lookup, user_id AS id, count(*) AS value FROM {_EVENTS} GROUP BY ALL
UNION ALL SELECT 'item_popularity', item_id, count(*) FROM {_EVENTS} GROUP BY ALL
UNION ALL SELECT 'item_code', * FROM {_ITEM_CODES}
"""

EXTENDED_ITEM_CODES = """
SELECT item_id, row_number() OVER (ORDER BY is_new, item_id) - 1 AS item_code, is_new
FROM (SELECT item_id, false AS is_new FROM item_catalog
      UNION ALL SELECT item_id, true FROM serving_catalog ANTI JOIN item_catalog USING (item_id))
"""

ENCODED_SEQUENCES = f"""
SELECT user_id,
       coalesce(list(item_code ORDER BY step) FILTER (item_code IS NOT NULL), []) AS item_codes,
       coalesce(list(item_id ORDER BY step) FILTER (item_code IS NOT NULL), []) AS decoded_ids,
       count(*) - count(item_code) AS unknown_items
FROM (SELECT user_id, unnest(item_ids) AS item_id, unnest(range(item_count)) AS step
      FROM ({USER_SEQUENCES}))
LEFT JOIN {_ITEM_CODES} USING (item_id)
GROUP BY user_id
"""

HISTORY_SETS = f"""
SELECT user_id, list_sort(list(DISTINCT item_id)) AS item_ids,
       coalesce(list_sort(list(DISTINCT category) FILTER (category IS NOT NULL)), []) AS categories
FROM {_EVENTS} LEFT JOIN item_catalog USING (item_id)
GROUP BY user_id
"""

LATEST_INTERACTIONS = latest_interactions_sql(_EVENTS)

PREFERENCE_PROFILES = f"""
SELECT user_id, item_id, max(weight) AS peak_weight,
       coalesce(max(weight) / nullif(sum(max(weight)) OVER (PARTITION BY user_id), 0), 0)
           AS preference
FROM {weighted_events_sql("behavior_log")} SEMI JOIN item_catalog USING (item_id)
GROUP BY user_id, item_id
"""
