"""DuckDB reference queries for :mod:`shelfrank.plans.retrieval`."""

from shelfrank.plans.indexing_sql import index
from shelfrank.plans.ingestion_sql import valid_events_sql, weighted_events_sql


def truth(event_log: str, day: int) -> str:
    """Return SQL for a day's ground truth: its distinct user-item pairs."""
    return f"(SELECT DISTINCT user_id, item_id FROM {valid_events_sql(event_log)} WHERE day = {day})"


def cohort_history_sql(event_log: str, target_day: int) -> str:
    """Return SQL for the weighted history of the users active on ``target_day``."""
    return f"""(
        SELECT * FROM {weighted_events_sql(event_log, target_day)} SEMI JOIN {truth(event_log, target_day)} USING (user_id)
    )"""


def candidate_paths_sql(
    history: str, neighbor_index: str, points_expr: str = "points"
) -> str:
    """Return SQL for every path from a catalog item in a user's history to an unseen neighbour."""
    return f"""(
        WITH peaks AS MATERIALIZED (
            SELECT user_id, item_id, max({points_expr}) AS peak FROM {history} GROUP BY ALL
        ), profile AS (
            SELECT *, sum(peak) OVER (PARTITION BY user_id) AS total
            FROM peaks SEMI JOIN item_catalog USING (item_id)
        )
        SELECT profile.user_id, neighbor_id AS item_id, profile.item_id AS source_item_id,
               peak * units AS strength, coalesce(peak / nullif(total, 0), 0) AS preference,
               similarity
        FROM profile JOIN {neighbor_index} link ON link.item_id = profile.item_id
        ANTI JOIN peaks seen ON seen.user_id = profile.user_id AND seen.item_id = neighbor_id
    )"""


def candidates(
    history: str, neighbor_index: str, k: int | None, points_expr: str = "points"
) -> str:
    """Return SQL for each user's top ``k`` candidates, or all of them if ``k`` is ``None``."""
    return f"""(
        SELECT user_id, item_id, max(preference * similarity) AS score,
               row_number() OVER (PARTITION BY user_id ORDER BY max(strength) DESC, item_id)::INT
                   AS position
        FROM {candidate_paths_sql(history, neighbor_index, points_expr)} GROUP BY user_id, item_id
        {f"QUALIFY position <= {k}" if k else ""}
    )"""


def labelled_candidates_sql(event_log: str, target_day: int) -> str:
    """Return SQL for each user's top 301 candidates for a holdout day, with labels."""
    return f"""(
        SELECT found.*, (touched.user_id IS NOT NULL)::INT AS label
        FROM {candidates(cohort_history_sql(event_log, target_day), index(target_day), 301)} found
        LEFT JOIN {truth(event_log, target_day)} touched
            ON touched.user_id = found.user_id AND touched.item_id = found.item_id
    )"""


TRAINING_CANDIDATES = f"SELECT * FROM {labelled_candidates_sql('behavior_log', 15)}"

SERVING_CANDIDATES = (
    f"SELECT * FROM {candidates(weighted_events_sql('serving_log'), index(16), 326)}"
)

FLATTENED_CANDIDATES = f"""
SELECT user_id, item_id, score, position - 1 AS list_rank,
       (position - 1) / count(*) OVER (PARTITION BY user_id) AS list_fraction
FROM ({TRAINING_CANDIDATES})
"""

EXPLAINED_CANDIDATES = f"""
SELECT user_id, item_id, position, source_item_id, preference, similarity,
       count(*) OVER (PARTITION BY user_id, item_id) AS path_count
FROM ({SERVING_CANDIDATES})
JOIN {candidate_paths_sql(weighted_events_sql("serving_log"), index(16))} USING (user_id, item_id)
WHERE position <= 50
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY strength DESC, source_item_id) = 1
"""
