"""DuckDB reference queries for :mod:`shelfrank.plans.reports`."""

from shelfrank.operators.feature_matrix import MAIN_FEATURES
from shelfrank.plans.features_sql import HOLDOUT_FEATURES, SERVING_FEATURES
from shelfrank.plans.indexing_sql import index
from shelfrank.plans.ingestion_sql import valid_events_sql
from shelfrank.plans.recommending_sql import retrieval_lists_sql


def _dataset_audit_sql(dataset: str, event_log: str, users: str, items: str) -> str:
    events = valid_events_sql(event_log)
    measure_sources = {
        "log_rows": event_log,
        "null_field": f"{event_log} WHERE (user_id || behavior || item_id || ts) IS NULL",
        "bad_behavior": f"{event_log} WHERE behavior NOT IN ('pv', 'fav', 'cart', 'buy')",
        "bad_ts": f"{event_log} WHERE ts NOT BETWEEN 0 AND 1382399",
        "valid_rows": events,
        "repeated_rows": f"(FROM {events} EXCEPT ALL SELECT DISTINCT * FROM {events})",
        "unlisted_user_rows": f"{events} ANTI JOIN {users} USING (user_id)",
        "unlisted_item_rows": f"{events} ANTI JOIN {items} USING (item_id)",
        "idle_users": f"{users} ANTI JOIN {events} USING (user_id)",
        "untouched_items": f"{items} ANTI JOIN {events} USING (item_id)",
    }
    return " UNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, '{measure}' AS measure, count(*) AS total FROM {source}"
        for measure, source in measure_sources.items()
    )


def _feature_summary_sql(features_query: str) -> str:
    return f"""(
        SELECT feature, avg((value IS NULL)::INT) AS null_share, avg(value) AS mean,
               CASE WHEN stddev_pop(value) < 1e-9 THEN 0 ELSE stddev_pop(value) END AS std
        FROM (SELECT unnest({list(MAIN_FEATURES)}) AS feature,
                     unnest([{", ".join(f"{name}::DOUBLE" for name in MAIN_FEATURES)}]) AS value
              FROM ({features_query}))
        GROUP BY feature
    )"""


DATASET_AUDIT = f"""
{_dataset_audit_sql("training", "behavior_log", "shoppers", "item_catalog")}
UNION ALL {_dataset_audit_sql("serving", "serving_log", "serving_shoppers", "serving_catalog")}
"""

CALENDAR_ACTIVITY = f"""
SELECT moment::DATE AS event_date, hour(moment)::INT AS hour, behavior,
       dayofmonth(moment)::INT AS day_of_month, isodow(moment)::INT AS weekday,
       count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT item_id) AS item_count
FROM (SELECT *, TIMESTAMP '2019-07-05' + to_seconds(ts) AS moment
      FROM {valid_events_sql("(FROM behavior_log UNION ALL FROM serving_log)")})
GROUP BY ALL
"""

DAILY_NOVELTY = f"""
SELECT day, count(DISTINCT user_id) AS active_users, count(*) AS touches,
       count(*) FILTER (is_repeat) AS repeat_touches,
       count(*) FILTER (NOT is_repeat AND is_known) AS known_category_touches,
       count(*) FILTER (NOT is_repeat AND NOT is_known) AS new_category_touches,
       count(*) FILTER (NOT is_repeat) / count(*) AS novel_share
FROM (
    SELECT day, user_id, day > min(day) OVER (PARTITION BY user_id, item_id) AS is_repeat,
           category IS NOT NULL AND day > min(day) OVER (PARTITION BY user_id, category) AS is_known
    FROM (SELECT DISTINCT day, user_id, item_id FROM {valid_events_sql("behavior_log")})
    LEFT JOIN item_catalog USING (item_id)
) GROUP BY day
"""

COLD_START = f"""
SELECT user_id, count(item_id) AS touched_items, count(*) FILTER (is_known) AS known_items,
       count(*) FILTER (is_known AND is_indexed) AS indexed_items,
       CASE WHEN touched_items = 0 THEN 'no_events' WHEN known_items = 0 THEN 'unknown_items'
            WHEN indexed_items = 0 THEN 'not_indexed' ELSE 'covered' END AS status
FROM serving_shoppers FULL JOIN (
    SELECT DISTINCT user_id, item_id, item_id IN (SELECT item_id FROM item_catalog) AS is_known,
           item_id IN (SELECT item_id FROM {index(16)}) AS is_indexed
    FROM {valid_events_sql("serving_log")}
) USING (user_id)
GROUP BY user_id
"""

EXPOSURE = f"""
WITH shown AS MATERIALIZED (
    SELECT item_id, count(*) AS item_slots FROM {retrieval_lists_sql(16)} GROUP BY ALL
), demand AS MATERIALIZED (
    SELECT item_id, count(*) AS events FROM {valid_events_sql("serving_log")} GROUP BY ALL
)
SELECT entity, entity_id, count(*) AS catalog_items, count(item_slots) AS recommended_items,
       coalesce(sum(item_slots), 0)::BIGINT AS slots,
       coalesce(sum(item_slots) / (SELECT sum(item_slots) FROM shown), 0) AS slot_share,
       coalesce(sum(events) / (SELECT sum(events) FROM demand), 0) AS event_share
FROM (SELECT item_id, unnest(['category', 'shop', 'brand']) AS entity,
             unnest([category, shop, brand]) AS entity_id FROM serving_catalog)
LEFT JOIN shown USING (item_id) LEFT JOIN demand USING (item_id)
WHERE entity_id IS NOT NULL GROUP BY entity, entity_id
"""

FEATURE_DRIFT = f"""
SELECT * REPLACE (CASE WHEN drift < 1e-9 THEN 0 ELSE drift END AS drift) FROM (
    SELECT feature, offline.null_share AS offline_null_share,
           serving.null_share AS serving_null_share, offline.mean AS offline_mean,
           serving.mean AS serving_mean, offline.std AS offline_std, serving.std AS serving_std,
           abs(offline.mean - serving.mean) / nullif(offline.std, 0) AS drift
    FROM (SELECT unnest({list(MAIN_FEATURES)}) AS feature)
    LEFT JOIN {_feature_summary_sql(HOLDOUT_FEATURES)} offline USING (feature)
    LEFT JOIN {_feature_summary_sql(SERVING_FEATURES)} serving USING (feature)
)
"""
