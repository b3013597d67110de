"""Brute-force DuckDB reference queries for :mod:`shelfrank.plans.indexing`."""

from shelfrank.plans.ingestion_sql import valid_events_sql


def pair_contributions_sql(events: str) -> str:
    """Return SQL for each known user's contribution to the weight of each of their item pairs."""
    return f"""(
        WITH touches AS MATERIALIZED (
            SELECT user_id, item_id, sum(count(*)) OVER (PARTITION BY user_id) AS activity
            FROM {events} SEMI JOIN shoppers USING (user_id) GROUP BY user_id, item_id
        )
        SELECT user_id, a.item_id, b.item_id AS neighbor_id, 1 / ln(1 + a.activity) AS term
        FROM touches a JOIN touches b USING (user_id) WHERE a.item_id < b.item_id
    )"""


def supported_pairs_sql(events: str, min_support: float = 1.5) -> str:
    """Return SQL for the pairs above ``min_support``, with their weight in ``thousandths``."""
    return f"""(
        SELECT item_id, neighbor_id, floor(sum(term) * 1000 + 0.5)::BIGINT AS thousandths
        FROM {pair_contributions_sql(events)} GROUP BY ALL HAVING sum(term) > {min_support}
    )"""


def _directed_links_sql(events: str, min_support: float = 1.5) -> str:
    return f"""(
        SELECT unnest([pair.item_id, pair.neighbor_id]) AS item_id,
               unnest([pair.neighbor_id, pair.item_id]) AS neighbor_id, thousandths
        FROM {supported_pairs_sql(events, min_support)} pair
    )"""


def index(target_day: int, min_support: float = 1.5, max_neighbors: int = 500) -> str:
    """Return SQL for the neighbour index. ``units`` is the similarity in ten-thousandths."""
    history = valid_events_sql("behavior_log", target_day)
    return f"""(
        SELECT item_id, neighbor_id, units, units / 10000 AS similarity, neighbor_rank FROM (
            SELECT *, (20 * thousandths + popularity) // (2 * popularity) AS units,
                   row_number() OVER (
                       PARTITION BY item_id ORDER BY thousandths DESC, neighbor_id
                   )::INT AS neighbor_rank
            FROM {_directed_links_sql(history, min_support)}
            JOIN (SELECT item_id, count(*) AS popularity FROM {history} GROUP BY ALL)
                USING (item_id)
        ) WHERE neighbor_rank <= {max_neighbors}
    )"""


ITEM_INDEX = f"SELECT * EXCLUDE (units) FROM {index(16)}"

PARTIAL_COOCCURRENCE = f"""
SELECT ((user_id % 8 + 8) % 8)::INT AS user_group, item_id, neighbor_id, sum(term) AS co_weight
FROM {pair_contributions_sql(valid_events_sql("behavior_log"))} GROUP BY ALL
"""

PRUNED_COOCCURRENCE = f"""
SELECT item_id, neighbor_id, thousandths / 1000 AS co_weight FROM {_directed_links_sql(valid_events_sql("behavior_log"))}
"""

INDEX_CHANGES = f"""
SELECT item_id, neighbor_id, earlier.similarity AS old_similarity,
       later.similarity AS new_similarity, earlier.neighbor_rank AS old_rank,
       later.neighbor_rank AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed'
            WHEN old_rank = new_rank AND earlier.units = later.units THEN 'unchanged'
            ELSE 'changed' END AS outcome
FROM {index(15)} earlier FULL JOIN {index(16)} later USING (item_id, neighbor_id)
"""
