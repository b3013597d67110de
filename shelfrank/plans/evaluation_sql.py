"""DuckDB reference queries for :mod:`shelfrank.plans.evaluation`."""

from shelfrank.plans.indexing_sql import index
from shelfrank.plans.ingestion_sql import valid_events_sql
from shelfrank.plans.recommending_sql import (
    backfilled_lists_sql,
    heuristic_lists_sql,
    hot,
    retrieval_lists_sql,
)
from shelfrank.plans.retrieval_sql import (
    candidates,
    cohort_history_sql,
    labelled_candidates_sql,
    truth,
)

_HISTORY = valid_events_sql("behavior_log", 15)
_CANDIDATES = labelled_candidates_sql("behavior_log", 15)


def _returning_user_truth_sql(log: str, day: int) -> str:
    return f"(SELECT * FROM {truth(log, day)} SEMI JOIN {valid_events_sql(log, day)} USING (user_id))"


def novel_truth_sql(log: str, day: int = 15) -> str:
    """Return SQL for the items that returning users first interacted with on ``day``."""
    return f"""(
        SELECT * FROM {_returning_user_truth_sql(log, day)}
        ANTI JOIN {valid_events_sql(log, day)} USING (user_id, item_id)
    )"""


def recall(recommendations: str, wanted: str) -> str:
    """Return a scalar subquery for mean per-user recall against the ground truth in ``wanted``."""
    return f"""(
        SELECT coalesce(avg(found), 0) FROM (
            SELECT count(listed.item_id) / count(*) AS found
            FROM {wanted} wish LEFT JOIN {recommendations} listed
                ON listed.user_id = wish.user_id AND listed.item_id = wish.item_id
            GROUP BY wish.user_id
        )
    )"""


NOVEL_TRUTH = f"""
SELECT user_id, item_id, user_id IN (SELECT user_id FROM {_HISTORY}) AS has_history
FROM {truth("behavior_log", 15)} ANTI JOIN {_HISTORY} USING (user_id, item_id)
"""

CANDIDATE_COVERAGE = f"""
WITH found AS MATERIALIZED {_CANDIDATES},
lengths AS (SELECT count(*) AS length FROM found GROUP BY user_id)
SELECT (SELECT count(DISTINCT user_id) FROM {truth("behavior_log", 15)}) AS active_users,
       (SELECT count(DISTINCT user_id) FROM {_returning_user_truth_sql("behavior_log", 15)}) AS cohort_users,
       count(DISTINCT user_id) AS candidate_users,
       (SELECT count(*) FROM lengths WHERE length = 301) AS full_users,
       (SELECT count(*) FROM lengths WHERE length < 50) AS short_users,
       count(*) AS candidate_rows, count(*) FILTER (label = 1) AS positive_rows,
       count(DISTINCT item_id) AS candidate_items,
       (SELECT count(DISTINCT item_id) FROM {index(15)}) AS indexed_items,
       (SELECT count(*) FROM item_catalog) AS catalog_items
FROM found
"""

USER_RECALLS = f"""
WITH finished AS MATERIALIZED {backfilled_lists_sql(_CANDIDATES, _HISTORY)}
SELECT user_id, list_length, count(*) AS novel_items, count(position) AS hits,
       count(position) / count(*) AS recall
FROM {novel_truth_sql("behavior_log")} LEFT JOIN finished USING (user_id, item_id)
JOIN (SELECT user_id, count(*)::INT AS list_length FROM finished GROUP BY ALL) USING (user_id)
GROUP BY user_id, list_length
"""

SEGMENT_RECALLS = f"""
SELECT attribute, coalesce(band, 'unknown') AS segment, count(*) AS scored_users,
       sum(hits)::BIGINT AS hits, avg(recall) AS recall
FROM (
    SELECT hits, recall, unnest(['sex', 'ability', 'age', 'activity']) AS attribute,
           unnest([sex::VARCHAR, ability::VARCHAR, floor(age / 10)::INT::VARCHAR,
                   CASE WHEN events < 10 THEN 'light' WHEN events < 100 THEN 'medium'
                        ELSE 'heavy' END]) AS band
    FROM ({USER_RECALLS}) LEFT JOIN shoppers USING (user_id)
    JOIN (SELECT user_id, count(*) AS events FROM {_HISTORY} GROUP BY ALL) USING (user_id)
) GROUP BY ALL
"""

RECALL_CURVE = f"""
WITH cutoffs AS (SELECT [1, 5, 10, 20, 50, 100, 200, 301] AS lengths),
per_user AS (
    SELECT cutoff, user_id, count(*) FILTER (position <= cutoff) AS found, count(*) AS wanted
    FROM (SELECT user_id, position, unnest((FROM cutoffs)) AS cutoff
          FROM {novel_truth_sql("behavior_log")} LEFT JOIN {_CANDIDATES} USING (user_id, item_id))
    GROUP BY ALL
)
SELECT cutoff, count(user_id) AS scored_users, count(*) FILTER (found > 0) AS hit_users,
       coalesce(sum(found), 0)::BIGINT AS hits, coalesce(avg(found / wanted), 0) AS recall
FROM (SELECT unnest(lengths) AS cutoff FROM cutoffs) LEFT JOIN per_user USING (cutoff)
GROUP BY cutoff
"""

MISSED_ITEMS = f"""
SELECT user_id, item_id, uncut.position::BIGINT AS position,
       CASE WHEN uncut.position <= 50 THEN 'top_50' WHEN uncut.position <= 301 THEN 'candidate'
            WHEN uncut.position IS NOT NULL THEN 'cut'
            WHEN item_id IN (SELECT neighbor_id FROM {index(15)}) THEN 'no_path'
            WHEN item_id IN (SELECT item_id FROM {_HISTORY}) THEN 'not_indexed'
            ELSE 'new_item' END AS outcome
FROM {novel_truth_sql("behavior_log")}
LEFT JOIN {candidates(cohort_history_sql("behavior_log", 15), index(15), None)} uncut
    USING (user_id, item_id)
"""

_METHOD_LISTS = {
    "retrieval": retrieval_lists_sql(15),
    "heuristic": heuristic_lists_sql(15),
    "hot": f"""(
        SELECT DISTINCT user_id, unnest(
            (SELECT list(item_id) FROM {hot(valid_events_sql("serving_log", 15))} WHERE position <= 50)
        ) AS item_id FROM {truth("serving_log", 15)}
    )""",
}

RECOMMENDER_COMPARISON = " UNION ALL ".join(f"""(
        WITH finished AS MATERIALIZED {recommendations},
             touched AS MATERIALIZED {_returning_user_truth_sql("serving_log", 15)},
             first_time AS MATERIALIZED {novel_truth_sql("serving_log")}
        SELECT '{method}' AS method, (SELECT count(DISTINCT user_id) FROM touched) AS active_users,
               (SELECT count(DISTINCT user_id) FROM first_time) AS scored_users,
               {recall("finished", "touched")} AS recall,
               {recall("finished", "first_time")} AS novel_recall
    )""" for method, recommendations in _METHOD_LISTS.items())

# Offline evaluation metrics that do not depend on a trained ranker.
UNRANKED_HOLDOUT_RECALLS = f"""
WITH found AS MATERIALIZED {labelled_candidates_sql("serving_log", 15)},
     first_time AS MATERIALIZED {novel_truth_sql("serving_log")}
SELECT (SELECT count(DISTINCT user_id) FROM first_time) AS scored_users,
       {recall("found", "first_time")} AS candidate_recall,
       {recall(backfilled_lists_sql("found", valid_events_sql("serving_log", 15)), "first_time")} AS retrieval_recall,
       {recall("(FROM found WHERE position <= 50)", "first_time")} AS unfilled_recall
"""
