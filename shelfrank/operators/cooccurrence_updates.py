"""Incremental updates to stored co-occurrence from a batch of new events.

A new event lowers its user's weight on all of that user's pairs, so pairs can cross the minimum
support in either direction. Storing every low-weight pair would take quadratic space. Instead:

1. A stored pair gets a signed delta for each active user who has touched both its items.
2. An unstored pair can only gain weight by gaining a user, so only those pairs are fully computed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from shelfrank.operators import cooccurrence as co
from shelfrank.operators.events import filter_by_items
from shelfrank.operators.merging import filter_by_batch_keys
from shelfrank.operators.skew import lookup_join
from shelfrank.sources.schemas import ITEM_PAIR_KEY, USER_ITEM_KEY
from shelfrank.sources.scratch import materialize

# Each user lookup for a pair shuffles one row, which costs about as much as generating this many
# pairs within a task.
_PAIRS_PER_LOOKUP = 4
# Number of pairs sampled to estimate a large batch's lookups. Affects performance only, not results.
_TRIAL_PAIRS = 100_000


def get_active_user_touches(
    interactions: DataFrame, batch: DataFrame, users: DataFrame
) -> DataFrame:
    """Return all touches of the ``users`` that appear in ``batch``.

    ``interactions`` must already include the batch's events. Each row has the user's ``weight``,
    ``width`` and ``old_weight``, plus an ``is_new`` flag for the touch.
    """
    histories = filter_by_batch_keys(
        interactions, filter_by_batch_keys(users, batch, "user_id"), "user_id"
    )
    batch_counts = batch.select(*USER_ITEM_KEY, col("events").alias("added"))
    prior_events = col("events") - coalesce("added", lit(0))
    event_counts = materialize(
        histories.join(batch_counts, USER_ITEM_KEY, "left").withColumn(
            "earlier", prior_events
        )
    )
    user_weights = event_counts.groupBy("user_id").agg(
        _damped_weight("events").alias("weight"),
        _damped_weight("earlier").alias("old_weight"),
        count("*").alias("width"),
    )
    flagged = event_counts.select(*USER_ITEM_KEY, (col("earlier") == 0).alias("is_new"))
    return materialize(lookup_join(flagged, user_weights, "user_id"))


def compute_changed_pairs(
    stored_pairs: DataFrame,
    active_touches: DataFrame,
    touches: DataFrame,
    min_support: float,
) -> DataFrame:
    """Compute the new ``co_weight`` of each pair to upsert into ``stored_pairs``.

    ``touches`` holds the current touches of all users. If lookups would cost more than recomputing
    all pairs among the affected items, those pairs are recomputed instead, with the same result.
    In that case, pairs that fell below ``min_support`` are returned with weight 0.
    """
    touches = materialize(filter_by_batch_keys(touches, active_touches, "item_id"))
    # Cap the width because a recompute handles crawlers with a separate lookup.
    recompute_cost = touches.agg(
        F.sum(least("width", lit(co.CRAWLER_WIDTH)) / 2)
    ).first()[0]
    lookup_budget = (recompute_cost or 0) / _PAIRS_PER_LOOKUP
    max_new_pairs = active_touches.filter("is_new").agg(F.sum("width")).first()[0] or 0
    if (
        max_new_pairs <= lookup_budget
        and _estimate_lookups(stored_pairs, active_touches, touches, max_new_pairs)
        <= lookup_budget
    ):
        candidates = _find_candidate_pairs(stored_pairs, active_touches)
        if co.count_required_lookups(candidates, touches) <= lookup_budget:
            newly_supported = co.prune_cooccurrence(
                _compute_exact_weights(candidates, touches), min_support
            )
            return apply_weight_deltas(stored_pairs, active_touches).unionByName(
                newly_supported
            )
    return recompute_pairs(stored_pairs, touches, min_support)


def apply_weight_deltas(
    stored_pairs: DataFrame, active_touches: DataFrame
) -> DataFrame:
    """Return the active users' stored pairs, replacing their old contributions with current ones."""
    affected_pairs = materialize(_filter_pairs_by_items(stored_pairs, active_touches))
    was_counted = ~(col("one.is_new") | col("other.is_new"))
    delta = col("one.weight") - when(was_counted, col("one.old_weight")).otherwise(0)
    deltas = (
        co.shared_users(affected_pairs, active_touches)
        .groupBy(*ITEM_PAIR_KEY)
        .agg(F.sum(delta).alias("shift"))
    )
    updated_weight = (col("co_weight") + col("shift")).alias("co_weight")
    return affected_pairs.join(deltas, ITEM_PAIR_KEY).select(
        *ITEM_PAIR_KEY, updated_weight
    )


def recompute_pairs(
    stored_pairs: DataFrame, touches: DataFrame, min_support: float
) -> DataFrame:
    """Recompute pairs among the items in ``touches``, zeroing stored pairs that lost support."""
    zeroed_pairs = _filter_pairs_by_items(stored_pairs, touches).withColumn(
        "co_weight", lit(0.0)
    )
    return co.merge_cooccurrence(
        [zeroed_pairs, co.supported_pairs(touches, min_support)]
    )


def _find_candidate_pairs(
    stored_pairs: DataFrame, active_touches: DataFrame
) -> DataFrame:
    """Return the pairs that gained a user and are not already stored."""
    new_pairs = materialize(co.pairs_with_a_new_touch(active_touches))
    return materialize(
        new_pairs.join(
            filter_by_batch_keys(stored_pairs, new_pairs, *ITEM_PAIR_KEY),
            ITEM_PAIR_KEY,
            "anti",
        )
    )


def _estimate_lookups(
    stored_pairs: DataFrame,
    active_touches: DataFrame,
    touches: DataFrame,
    max_new_pairs: int,
) -> int:
    """Estimate the lookups needed for the candidate pairs from a hash sample of the items.

    Enumerating all candidates for an exact count can cost more than a recompute. Returns 0 when
    ``max_new_pairs`` is too small for that to happen.
    """
    if (num_buckets := math.isqrt(max_new_pairs // _TRIAL_PAIRS)) < 2:
        return 0
    item_in_sample, neighbor_in_sample = (
        pmod(xxhash64(key), lit(num_buckets)) == 0 for key in ITEM_PAIR_KEY
    )
    candidates = _find_candidate_pairs(
        stored_pairs.filter(item_in_sample & neighbor_in_sample),
        active_touches.filter(item_in_sample),
    )
    return num_buckets**2 * co.count_required_lookups(
        candidates, touches.filter(item_in_sample)
    )


def _compute_exact_weights(pairs: DataFrame, touches: DataFrame) -> DataFrame:
    pair_users = co.shared_users(pairs, touches)
    return pair_users.groupBy(*ITEM_PAIR_KEY).agg(
        F.sum("one.weight").alias("co_weight")
    )


def _filter_pairs_by_items(pairs: DataFrame, touches: DataFrame) -> DataFrame:
    items = touches.select("item_id").distinct()
    neighbors = items.toDF("neighbor_id")
    return lookup_join(
        filter_by_items(pairs, items), neighbors, "neighbor_id", how="left_semi"
    )


def _damped_weight(events: str) -> Column:
    return try_divide(lit(1), log1p(F.sum(events)))
