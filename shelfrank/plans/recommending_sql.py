"""DuckDB reference queries for :mod:`shelfrank.plans.recommending`."""

from shelfrank.plans.indexing_sql import index
from shelfrank.plans.ingestion_sql import (
    MERGED_CATALOG,
    MERGED_USERS,
    valid_events_sql,
    weighted_events_sql,
)
from shelfrank.plans.retrieval_sql import candidates


def hot(events: str) -> str:
    """Return SQL for the 100 most popular items by event count."""
    return f"""(
        SELECT row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS position, item_id,
               count(*) AS event_count
        FROM {events} GROUP BY item_id ORDER BY 1 LIMIT 100
    )"""


def backfilled_lists_sql(ranked_candidates: str, history: str) -> str:
    """Return SQL for each user's top 50 candidates, backfilled with popular items.

    Both the set of users and item popularity are derived from ``history``.
    """
    return f"""(
        WITH head AS MATERIALIZED (SELECT * FROM {ranked_candidates} WHERE position <= 50),
        offers AS (
            SELECT user_id, length, unnest(hot_ids) AS item_id,
                   unnest(range(len(hot_ids))) AS heat
            FROM (SELECT user_id, count(head.item_id) AS length,
                         (SELECT list(item_id ORDER BY position) FROM {hot(history)}) AS hot_ids
                  FROM (SELECT DISTINCT user_id FROM {history}) LEFT JOIN head USING (user_id)
                  GROUP BY user_id)
        ), taken AS (
            SELECT user_id, item_id FROM head
            UNION SELECT user_id, item_id FROM {history} SEMI JOIN head USING (user_id)
        )
        SELECT user_id, position, item_id, 'retrieval' AS source FROM head
        UNION ALL
        SELECT user_id, (length + row_number() OVER (PARTITION BY user_id ORDER BY heat))::INT
                   AS position,
               item_id, CASE WHEN length = 0 THEN 'cold' ELSE 'fill' END
        FROM offers ANTI JOIN taken USING (user_id, item_id) QUALIFY position <= 50
    )"""


def retrieval_lists_sql(target_day: int) -> str:
    """Return SQL for the serving users' backfilled retrieval lists."""
    history = weighted_events_sql("serving_log", target_day)
    return backfilled_lists_sql(candidates(history, index(target_day), 50), history)


def _interest_sql(target_day: int) -> str:
    return f"""(
        SELECT user_id, item_id,
               list_position(['pv', 'fav', 'cart', 'buy'], behavior) * (ts // 3600) AS points
        FROM {valid_events_sql("(FROM behavior_log UNION ALL FROM serving_log)", target_day)}
    )"""


def _user_top_items_sql(target_day: int) -> str:
    return f"""(
        SELECT user_id,
               row_number() OVER (PARTITION BY user_id ORDER BY sum(points) DESC, item_id)::INT
                   AS position,
               item_id, sum(points) / 408 AS interest
        FROM {_interest_sql(target_day)} SEMI JOIN serving_shoppers USING (user_id)
        GROUP BY user_id, item_id QUALIFY position <= 28
    )"""


def _segment_top_items_sql(target_day: int) -> str:
    return f"""(
        SELECT sex,
               row_number() OVER (
                   PARTITION BY sex ORDER BY coalesce(sum(points), 0) DESC, item_id
               )::INT AS position,
               item_id, coalesce(sum(points), 0) / 408 AS score
        FROM (SELECT item_id, unnest([0, 1]) AS sex FROM ({MERGED_CATALOG}))
        LEFT JOIN (SELECT * FROM {_interest_sql(target_day)} JOIN ({MERGED_USERS}) USING (user_id))
            USING (item_id, sex)
        GROUP BY sex, item_id QUALIFY position <= 500
    )"""


def heuristic_lists_sql(target_day: int) -> str:
    """Return SQL for the heuristic (model-free) recommendation lists."""
    return f"""(
        WITH own AS MATERIALIZED {_user_top_items_sql(target_day)},
        shelves AS MATERIALIZED (SELECT item_id, category FROM ({MERGED_CATALOG})),
        offers AS (
            SELECT user_id, item_id, category, position AS place
            FROM (SELECT user_id, CASE WHEN sex = 0 THEN 0 ELSE 1 END AS sex FROM serving_shoppers)
            JOIN {_segment_top_items_sql(target_day)} USING (sex) JOIN shelves USING (item_id)
        )
        SELECT user_id, position, item_id, 'own' AS source FROM own
        UNION ALL
        SELECT user_id,
               (coalesce(length, 0) + row_number() OVER (PARTITION BY user_id ORDER BY place))::INT
                   AS position,
               item_id, 'segment'
        FROM offers
        ANTI JOIN own USING (user_id, item_id)
        ANTI JOIN (SELECT user_id, category
                   FROM {_interest_sql(target_day)} JOIN shelves USING (item_id))
            USING (user_id, category)
        LEFT JOIN (SELECT user_id, count(*) AS length FROM own GROUP BY ALL) USING (user_id)
        QUALIFY position <= 50
    )"""


POPULAR_ITEMS = f"SELECT * FROM {hot(valid_events_sql('behavior_log'))}"

USER_TOP_ITEMS = f"SELECT * FROM {_user_top_items_sql(16)}"

SEGMENT_TOP_ITEMS = f"SELECT * FROM {_segment_top_items_sql(16)}"

RETRIEVAL_LISTS = f"SELECT * FROM {retrieval_lists_sql(16)}"

HEURISTIC_LISTS = f"SELECT * FROM {heuristic_lists_sql(16)}"

SUBMISSION_LINES = f"""
SELECT user_id, user_id || ',' || string_agg(item_id, ',' ORDER BY position) AS line_text,
       count(*)::INT AS item_count
FROM {heuristic_lists_sql(16)} GROUP BY user_id
"""
