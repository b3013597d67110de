"""DuckDB reference queries for :mod:`shelfrank.plans.experiments`."""

from itertools import product

from shelfrank.plans.evaluation_sql import novel_truth_sql, recall
from shelfrank.plans.indexing_sql import index
from shelfrank.plans.retrieval_sql import candidates, cohort_history_sql

_COHORT = cohort_history_sql("behavior_log", 15)


def _experiment_sql(
    columns: str, history: str, neighbors: str, day: int = 15, points: str = "points"
) -> str:
    return f"""(
        WITH neighbors AS MATERIALIZED {neighbors},
             found AS MATERIALIZED {candidates(history, "neighbors", 301, points)},
             first_time AS MATERIALIZED {novel_truth_sql("behavior_log", day)}
        SELECT {columns},
               {recall("(FROM found WHERE position <= 50)", "first_time")} AS recall_at_50,
               {recall("found", "first_time")} AS candidate_recall
        FROM (SELECT count(*) AS candidate_rows, count(DISTINCT user_id) AS candidate_users,
                     (SELECT count(*) FROM neighbors) AS index_rows,
                     (SELECT count(DISTINCT user_id) FROM first_time) AS scored_users
              FROM found)
    )"""


ROLLING_BACKTEST = " UNION ALL ".join(
    _experiment_sql(
        f"{day} AS target_day, index_rows, candidate_rows, scored_users",
        cohort_history_sql("behavior_log", day),
        index(day),
        day,
    )
    for day in (13, 14, 15)
)

INDEX_SETTINGS = " UNION ALL ".join(
    _experiment_sql(
        f"{setting_id} AS setting, {min_support}::DOUBLE AS min_support, {neighbor_cap} AS neighbor_cap,"
        " index_rows, candidate_rows",
        _COHORT,
        index(15, min_support, neighbor_cap),
    )
    for setting_id, (min_support, neighbor_cap) in enumerate(
        product((0.5, 1.5, 3.0), (50, 300, 500)), 1
    )
)

HISTORY_WINDOWS = " UNION ALL ".join(
    _experiment_sql(
        f"{first_day} AS first_day, candidate_users, candidate_rows",
        f"(FROM {_COHORT} WHERE day >= {first_day})",
        index(15),
    )
    for first_day in (0, 12, 13)
)

# 360360 is divisible by every integer from 1 to 15, so the reciprocal weights are exact integers.
_SCHEME_POINTS = {
    "linear": "points",
    "reciprocal": "base * 360360 // (15 - day)",
    "flat": "base",
}

DECAY_SCHEMES = " UNION ALL ".join(
    _experiment_sql(
        f"'{scheme}' AS scheme, scored_users", _COHORT, index(15), points=points_expr
    )
    for scheme, points_expr in _SCHEME_POINTS.items()
)
