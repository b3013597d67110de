"""Map each job that has an exact result to its reference SQL query."""

from shelfrank.plans import (
    features,
)
from shelfrank.streaming import events as live_events
from shelfrank.streaming import events_sql as live_events_sql
from shelfrank.streaming import features as live_features
from shelfrank.streaming import features_sql as live_features_sql
from shelfrank.streaming import recommending as live_recommending
from shelfrank.streaming import recommending_sql as live_recommending_sql

STREAMING_JOBS = {
    live_events.stream_ingest_feed: live_events_sql.INGESTED_FEED,
    live_events.stream_latest_interactions: live_events_sql.LATEST_INTERACTIONS,
    live_events.stream_daily_hot_items: live_events_sql.DAILY_HOT_ITEMS,
    live_events.stream_hourly_traffic: live_events_sql.HOURLY_TRAFFIC,
    live_features.stream_entity_features: live_features_sql.ENTITY_FEATURES,
    live_features.stream_affinity_windows: live_features_sql.AFFINITY_WINDOWS,
    live_recommending.stream_user_profiles: live_recommending_sql.USER_PROFILES,
    live_recommending.stream_recommendations: live_recommending_sql.RECOMMENDATIONS,
    live_recommending.stream_cooccurrence: live_recommending_sql.COOCCURRENCE,
    live_recommending.stream_recall_monitor: live_recommending_sql.HOURLY_RECALL,
}
