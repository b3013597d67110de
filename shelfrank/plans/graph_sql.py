"""DuckDB reference queries for the exact results of :mod:`shelfrank.plans.graph`."""

from shelfrank.plans.indexing_sql import index

# A component ID is its minimum item ID, so traversal starts only from items whose ID is lower
# than all of their neighbours' IDs.
COMPONENTS = f"""
WITH RECURSIVE neighbors AS MATERIALIZED {index(16)},
links AS MATERIALIZED (
    SELECT item_id, neighbor_id FROM neighbors WHERE neighbor_rank <= 10
    INTERSECT SELECT neighbor_id, item_id FROM neighbors WHERE neighbor_rank <= 10
), reached(origin, item_id) AS (
    SELECT item_id, item_id FROM links GROUP BY item_id HAVING item_id < min(neighbor_id)
    UNION SELECT origin, neighbor_id FROM reached JOIN links USING (item_id)
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM (
    SELECT item_id, coalesce(min(origin), item_id) AS component_id
    FROM (SELECT DISTINCT item_id FROM neighbors) LEFT JOIN reached USING (item_id)
    GROUP BY item_id
)
"""

MULTI_HOP_NEIGHBORS = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {index(16)} WHERE neighbor_rank <= 10 AND units > 0),
walks(visited, strength) AS (
    SELECT [item_id, neighbor_id], units * 100000000 FROM links
    UNION ALL
    SELECT list_append(visited, neighbor_id), strength // 10000 * units
    FROM walks JOIN links ON item_id = visited[-1]
    WHERE len(visited) < 4 AND NOT list_contains(visited, neighbor_id)
), best AS (
    SELECT visited[1] AS item_id, visited[-1] AS neighbor_id, strength,
           (len(visited) - 1)::INT AS hops
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY item_id, neighbor_id ORDER BY strength DESC, hops) = 1
)
SELECT item_id, neighbor_id, strength / 1e12 AS score, hops,
       row_number() OVER (PARTITION BY item_id ORDER BY strength DESC, neighbor_id)::INT
           AS neighbor_rank
FROM best QUALIFY neighbor_rank <= 50
"""
