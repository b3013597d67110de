"""DuckDB reference queries for the final output tables of :mod:`shelfrank.streaming.recommending`."""

from shelfrank.plans.indexing_sql import index, supported_pairs_sql
from shelfrank.plans.ingestion_sql import weighted_events_sql
from shelfrank.plans.retrieval_sql import candidates
from shelfrank.streaming.events_sql import DEDUPLICATED_FEED, LOG_AND_FEED

USER_PROFILES = f"""
SELECT user_id, item_id, max(points) / 408 AS peak_weight,
       coalesce(max(points) / nullif(sum(max(points)) OVER (PARTITION BY user_id), 0), 0)
           AS preference
FROM {DEDUPLICATED_FEED} SEMI JOIN item_catalog USING (item_id) GROUP BY user_id, item_id
"""

RECOMMENDATIONS = f"""
SELECT user_id, position, item_id, score FROM {candidates(DEDUPLICATED_FEED, index(16), 50)}
"""

COOCCURRENCE = f"""
SELECT item_id, neighbor_id, thousandths / 1000 AS co_weight FROM {supported_pairs_sql(LOG_AND_FEED)}
"""

HOURLY_RECALL = f"""
WITH history AS MATERIALIZED {weighted_events_sql("behavior_log", 15)},
so_far AS (
    SELECT DISTINCT user_id, item_id, unnest(range(ts // 3600 % 24, 24))::INT AS hour
    FROM {DEDUPLICATED_FEED} SEMI JOIN history USING (user_id) ANTI JOIN history USING (user_id, item_id)
    WHERE day = 15
), per_user AS (
    SELECT hour, user_id, count(*) AS pairs, count(position) AS found
    FROM so_far LEFT JOIN {candidates("history", index(15), 50)} USING (user_id, item_id)
    GROUP BY ALL
)
SELECT hour, count(user_id) AS scored_users, coalesce(sum(pairs), 0)::BIGINT AS novel_pairs,
       coalesce(sum(found), 0)::BIGINT AS hits, coalesce(avg(found / pairs), 0) AS recall
FROM (SELECT unnest(range(24))::INT AS hour) LEFT JOIN per_user USING (hour) GROUP BY hour
"""
