"""DuckDB reference query for :mod:`shelfrank.plans.offline`."""

from shelfrank.plans import (
    features_sql,
    histories_sql,
    indexing_sql,
    ingestion_sql,
    retrieval_sql,
)

_STAGE_QUERIES = {
    "prepare_event_log": ingestion_sql.PREPARED_EVENTS,
    "build_user_sequences": histories_sql.USER_SEQUENCES,
    "build_lookup_tables": histories_sql.LOOKUP_TABLES,
    "build_item_index": indexing_sql.index(15),
    "retrieve_candidates": retrieval_sql.TRAINING_CANDIDATES,
    "build_static_features": features_sql.HOLDOUT_STATIC_FEATURES,
    "item_demographics": features_sql.HOLDOUT_ITEM_DEMOGRAPHICS,
    "build_affinity_features": features_sql.AFFINITY_FEATURES,
    "build_recency_features": features_sql.RECENCY_FEATURES,
    "build_training_set": f"SELECT unnest(range(copies)) FROM ({features_sql.TRAINING_SET})",
}

STAGE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS stage, {stage_number} AS stage_number, count(*) AS row_count FROM ({query})"
    for stage_number, (name, query) in enumerate(_STAGE_QUERIES.items(), 1)
)
