"""Item co-occurrence: for each item pair, the total weight of users who interacted with both.

The input is *touches*, ``(user_id, item_id, weight, width)`` with one row per user and item.
``weight`` is the user's contribution to a pair and ``width`` is the user's distinct item count.

Pair generation is quadratic in ``width``, and almost all pairs fall far below any useful support
threshold. :func:`supported_pairs` is exact but avoids most of that work:

1. An item whose total user weight does not exceed the minimum support cannot be in a supported
   pair, so it is filtered out before pair generation.
2. Crawlers are excluded from pair generation as long as their weight on an item stays within a
   reserve. That weight is added back by lookup, only for the few pairs it could push above the
   minimum support. Pairs of items with no crawler activity are pruned at the normal threshold.
3. Pairs are shuffled as one packed partner list per touch, then aggregated and pruned in the task
   that unpacks them. Items with many users are salted, with the salt in the ``lane`` column.
4. When there are many pairs, item ids are replaced by popularity ranks, which pack more compactly.

No step collects a full user history: long histories are split into tiles paired by separate tasks.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions.id_lists import pack_id_lists, sum_partner_weights
from shelfrank.operators.events import filter_by_users
from shelfrank.operators.histories import user_activity
from shelfrank.operators.skew import (
    find_skewed_keys,
    lookup_join,
    add_row_numbers,
    compute_partition_count,
    estimate_salt_counts,
    salted_join,
    repartition_for_fanout,
    top_k_per_group,
    union_all,
)
from shelfrank.sources.schemas import ITEM_PAIR_KEY, USER_ITEM_KEY
from shelfrank.sources.scratch import materialize

MIN_SUPPORT = 1.5

# These five settings affect performance only, not results.
TILE_ITEMS = 256
MIN_LANE_USERS = 1000
CRAWLER_WIDTH = 2048
MAX_EXCLUDED_CRAWLERS = 64
MIN_RANKED_PAIRS = 2_000_000

_HASH_RANGE = 2**31
# Floating-point tolerance for the sums used in pruning decisions.
_TOLERANCE = 1e-9


def build_weighted_touches(interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Build touches for ``users``, weighted by ``1 / ln(1 + events)`` to discount heavy users."""
    user_weights = filter_by_users(user_activity(interactions), users).select(
        "user_id", (1 / log1p("activity")).alias("weight"), "width"
    )
    return salted_join(
        interactions.select("user_id", "item_id"), "inner", user_id=user_weights
    )


def cooccurrence(
    touches: DataFrame,
    tile_items: int = TILE_ITEMS,
    min_lane_users: int = MIN_LANE_USERS,
) -> DataFrame:
    """Compute the unpruned ``co_weight`` of every pair ``item_id < neighbor_id`` sharing a user.

    Pairs are aggregated in the task that unpacks their partner lists. Only the pairs of hot items,
    which would overload a task, are shuffled as rows, after map-side partial aggregation.
    """
    size, pair_count = touches.agg(count("*"), _pair_count(col("width"))).first()
    num_partitions = compute_partition_count(touches.sparkSession, size, pair_count)
    unsalted = touches.withColumns({"lane": lit(0), "floor": lit(-math.inf)})
    partner_lists = _build_partner_lists(unsalted, size, tile_items)

    def aggregate_pairs(lists_df: DataFrame) -> DataFrame:
        totals = sum_partner_weights(lists_df.repartition(num_partitions, "item_id"))
        return totals.select(
            *_canonical_pair("item_id", "partner"), col("weight").alias("co_weight")
        )

    if not (
        hot_items := find_skewed_keys(
            touches, "item_id", max(min_lane_users, size // num_partitions)
        )
    ):
        return aggregate_pairs(partner_lists)
    is_hot = col("item_id").isin(hot_items)
    hot_item_pairs = _sum_pair_weights(
        sum_partner_weights(partner_lists.filter(is_hot))
    )
    return aggregate_pairs(partner_lists.filter(~is_hot)).unionByName(hot_item_pairs)


def merge_cooccurrence(
    dfs: Iterable[DataFrame], *, are_stored: bool = False
) -> DataFrame:
    """Sum unpruned co-occurrence tables computed over disjoint sets of users.

    Set ``are_stored`` for materialized inputs, which are counted first to keep partitions from
    growing too large. Each item's pairs are then co-located unless the item needs salting.
    """
    pairs = union_all(dfs)
    if not are_stored:
        return pairs.groupBy(*ITEM_PAIR_KEY).agg(F.sum("co_weight").alias("co_weight"))
    item, neighbor = map(col, ITEM_PAIR_KEY)
    is_ordered = _item_sort_key(item) <= _item_sort_key(neighbor)
    oriented = pairs.select(
        when(is_ordered, item).otherwise(neighbor).alias("item_id"),
        when(is_ordered, neighbor).otherwise(item).alias("partner"),
        col("co_weight").alias("weight"),
    )
    salted = oriented.withColumn(
        "lane", pmod(F.hash("partner"), estimate_salt_counts(oriented, "item_id"))
    )
    return _sum_pair_weights(
        repartition_for_fanout(salted, "item_id", "lane", groups=pairs.count()), "lane"
    )


def prune_cooccurrence(pairs: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Keep the pairs whose weight is strictly above ``min_support``."""
    return pairs.filter(col("co_weight") > min_support)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions."""
    both_directions = stack(
        lit(2), "item_id", "neighbor_id", "neighbor_id", "item_id"
    ).alias(*ITEM_PAIR_KEY)
    return pairs.select(
        both_directions, *(name for name in pairs.columns if name not in ITEM_PAIR_KEY)
    )


def supported_pairs(
    touches: DataFrame,
    min_support: float = MIN_SUPPORT,
    *,
    tile_items: int = TILE_ITEMS,
    min_lane_users: int = MIN_LANE_USERS,
    crawler_width: int = CRAWLER_WIDTH,
) -> DataFrame:
    """Return the same rows as ``prune_cooccurrence(cooccurrence(touches), min_support)``."""
    touches = materialize(
        touches.withColumn("is_crawler", col("width") > crawler_width)
    )
    size, pair_count, has_crawlers = _estimate_workload(touches, crawler_width)
    reserve = min_support * 2 / 3
    items = _find_frequent_items(touches, size, min_support, reserve, min_lane_users)

    def compute_pairs(frequent_touches: DataFrame) -> DataFrame:
        if not has_crawlers:
            pairs = _sum_pairs_above_floor(
                frequent_touches, size, pair_count, tile_items
            )
            return prune_cooccurrence(pairs, min_support)
        included_touches, excluded_touches, crawler_touches = _split_crawler_touches(
            frequent_touches, reserve
        )
        candidates = materialize(
            _sum_pairs_above_floor(included_touches, size, pair_count, tile_items)
        )
        corrections = _held_back_weights(candidates, excluded_touches, crawler_touches)
        return prune_cooccurrence(
            merge_cooccurrence([candidates, corrections]), min_support
        )

    if pair_count < MIN_RANKED_PAIRS:
        return compute_pairs(_filter_frequent_touches(touches, items))
    ranked_items = materialize(
        add_row_numbers(items, [desc("audience"), "item_id"], "rank")
    )
    return _ranks_to_item_ids(
        compute_pairs(_filter_frequent_touches(touches, ranked_items, "rank")),
        ranked_items,
    )


def approximate_supported_pairs(
    touches: DataFrame,
    max_undercount: float,
    crawler_width: int,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Approximate :func:`supported_pairs`, underestimating weights by at most ``max_undercount``.

    Users with more than ``crawler_width`` items are excluded within that error bound, and their
    weight is not added back.
    """
    touches = materialize(
        touches.withColumn("is_crawler", col("width") > crawler_width)
    )
    size, pair_count, _ = _estimate_workload(touches, crawler_width)
    items = _find_frequent_items(touches, size, min_support, 0.0, MIN_LANE_USERS)
    included_touches, _, _ = _split_crawler_touches(
        _filter_frequent_touches(touches, items), max_undercount
    )
    return prune_cooccurrence(
        _sum_pairs_above_floor(included_touches, size, pair_count, TILE_ITEMS),
        min_support,
    )


def shared_users(pairs: DataFrame, touches: DataFrame) -> DataFrame:
    """Return ``(item_id, neighbor_id, one, other)`` per pair and user who touched both items.

    ``one`` and ``other`` are the user's two rows in ``touches``, which should be materialized. No
    pairs are generated: users of the less popular item are looked up among those of the other.
    """
    touch_structs = touches.select(*USER_ITEM_KEY, struct("*").alias("touch"))
    rarer_first = _order_pairs_by_audience(pairs, touches).select(
        col("rarer.id").alias("item_id"), col("commoner.id").alias("neighbor_id")
    )
    candidates = lookup_join(
        rarer_first, touch_structs.toDF(*USER_ITEM_KEY, "one"), "item_id", how="inner"
    )
    matched = candidates.join(
        touch_structs.toDF("user_id", "neighbor_id", "other"),
        ["user_id", "neighbor_id"],
    )
    return matched.select(*_canonical_pair(*ITEM_PAIR_KEY), "one", "other")


def count_required_lookups(pairs: DataFrame, touches: DataFrame) -> int:
    """Count the rows that :func:`shared_users` would have to look up."""
    return (
        _order_pairs_by_audience(pairs, touches).agg(F.sum("rarer.audience")).first()[0]
        or 0
    )


def pairs_with_a_new_touch(touches: DataFrame) -> DataFrame:
    """Return the distinct item pairs that share a user, where at least one touch ``is_new``."""
    new_touches = touches.filter("is_new").select(
        "user_id", col("item_id").alias("neighbor_id")
    )
    joined = lookup_join(
        touches.select(*USER_ITEM_KEY), new_touches, "user_id", how="inner"
    )
    return (
        joined.filter("item_id != neighbor_id")
        .select(*_canonical_pair(*ITEM_PAIR_KEY))
        .distinct()
    )


def _pair_count(width: Column) -> Column:
    """Return an aggregate over touches that counts the pairs generated at ``width`` items per user."""
    return coalesce(ceil(F.sum(width - 1) / 2), lit(0))


def _estimate_workload(touches: DataFrame, crawler_width: int) -> tuple[int, int, bool]:
    """Return the touch count, the estimated pair count and whether any user is a crawler."""
    capped_width = least("width", lit(crawler_width))
    return touches.agg(
        count("*"), _pair_count(capped_width), bool_or("is_crawler")
    ).first()


def _item_sort_key(item: Column) -> Column:
    """Return the hash-based sort key that determines which item a pair is listed under."""
    return pmod(xxhash64(item), lit(_HASH_RANGE))


def _sum_pair_weights(pairs: DataFrame, *lane: str) -> DataFrame:
    """Sum the weights per pair, sorting by item within partitions for better compression."""
    totals = pairs.groupBy("item_id", *lane, "partner").agg(
        F.sum("weight").alias("co_weight")
    )
    sorted_totals = totals.sortWithinPartitions("item_id", "partner")
    return sorted_totals.select(*_canonical_pair("item_id", "partner"), "co_weight")


def _order_pairs_by_audience(pairs: DataFrame, touches: DataFrame) -> DataFrame:
    """Order each pair by user count as ``(rarer, commoner)``, dropping pairs with untouched items."""
    item_stats = struct(count("*").alias("audience"), col("item_id").alias("id"))
    user_counts = touches.groupBy("item_id").agg(item_stats)
    for join_key, alias in zip(ITEM_PAIR_KEY, ("first", "second")):
        pairs = lookup_join(
            pairs, user_counts.toDF(join_key, alias), join_key, how="inner"
        )
    return pairs.select(
        least("first", "second").alias("rarer"),
        greatest("first", "second").alias("commoner"),
    )


def _find_frequent_items(
    touches: DataFrame,
    size: int,
    min_support: float,
    reserve: float,
    min_lane_users: int,
) -> DataFrame:
    """Find the items whose total weight could exceed ``min_support``.

    ``audience`` is the item's user count and ``lanes`` its number of salt buckets. ``floor`` is its
    pruning threshold: ``min_support`` minus the item's crawler weight, capped at ``reserve``.
    """
    # Salt an item only if it would fill more than a quarter of a partition.
    users_per_salt = max(
        min_lane_users,
        size // (4 * compute_partition_count(touches.sparkSession, size)),
    )
    crawler_weight = F.sum(when(col("is_crawler"), col("weight")).otherwise(0))
    return (
        touches.groupBy("item_id")
        .agg(
            F.sum("weight").alias("support"),
            count("*").alias("audience"),
            ceil(count("*") / users_per_salt).alias("lanes"),
            (min_support - _TOLERANCE - least(crawler_weight, lit(reserve))).alias(
                "floor"
            ),
        )
        .filter(col("support") > min_support - _TOLERANCE)
        .drop("support")
    )


def _filter_frequent_touches(
    touches: DataFrame, items: DataFrame, id_col: str = "item_id"
) -> DataFrame:
    """Keep touches of ``items``, using ``id_col`` as the item id. Unsalted items get ``lane`` 0."""
    salt = when(col("lanes") == 1, 0).otherwise(1 + pmod(xxhash64("user_id"), "lanes"))
    frequent_touches = salted_join(touches, "inner", item_id=items).withColumn(
        "item_id", col(id_col)
    )
    return frequent_touches.select(
        *touches.columns, salt.cast("int").alias("lane"), "floor"
    )


def _ranks_to_item_ids(pairs: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Map pairs of popularity ranks back to pairs of item ids."""
    for join_key, alias in zip(ITEM_PAIR_KEY, ("one", "other")):
        pairs = lookup_join(
            pairs,
            ranked_items.select("rank", "item_id").toDF(join_key, alias),
            join_key,
        )
    return pairs.select(*_canonical_pair("one", "other"), "co_weight")


def _split_crawler_touches(touches: DataFrame, reserve: float) -> tuple[DataFrame, ...]:
    """Return the touches to pair, the excluded crawler touches and all crawler touches."""
    crawler_touches = materialize(touches.filter("is_crawler"))
    excluded_touches = materialize(
        _select_crawlers_within_reserve(crawler_touches, reserve)
    )
    remaining = materialize(
        crawler_touches.join(excluded_touches, USER_ITEM_KEY, "left_anti").drop("width")
    )
    # Recompute widths, since the remaining history needs fewer tiles than the full one.
    widths = remaining.groupBy("user_id").agg(count("*").alias("width"))
    included_touches = touches.filter("NOT is_crawler").unionByName(
        lookup_join(remaining, widths, "user_id")
    )
    return included_touches, excluded_touches, crawler_touches


def _build_partner_lists(touches: DataFrame, size: int, tile_items: int) -> DataFrame:
    """Build ``(item_id, lane, floor, weight, partners)``, covering each user's pairs exactly once.

    Items are sorted in a global hash order, and each pair is listed under its earlier item. A
    user's history is split in that order into blocks of about ``tile_items`` items; a tile pairs
    a block with itself or with a later block. Most users have a single tile.
    """
    num_blocks = ceil(col("width") / tile_items)
    sort_key = _item_sort_key(col("item_id"))
    # Spark slices and sorts arrays without boxing only if the element type is non-nullable.
    non_null_touches = touches.dropna(subset="item_id").withColumn(
        "item_id", coalesce("item_id", lit(0))
    )
    tiled_touches = non_null_touches.select(
        "user_id",
        col("weight").cast("double"),
        "item_id",
        "lane",
        "floor",
        floor(sort_key * num_blocks / _HASH_RANGE).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    ).withColumns({"low": least("block", "other"), "high": greatest("block", "other")})

    in_low_block = col("block") == col("low")
    entry = struct(sort_key.alias("order"), "item_id", "lane", "floor")
    tiles = (
        repartition_for_fanout(tiled_touches, "user_id", "low", "high", rows=size)
        .groupBy("user_id", "low", "high", "weight")
        .agg(
            sort_array(collect_list(when(in_low_block, entry))).alias("owners"),
            collect_list(when(~in_low_block, col("item_id"))).alias("high_items"),
        )
        .withColumn("low_items", col("owners.item_id"))
    )
    later_in_block = F.slice("low_items", col("place") + 2, F.size("low_items"))
    partners = when(col("low") == col("high"), later_in_block).otherwise(
        col("high_items")
    )
    exploded = tiles.select("*", posexplode("owners").alias("place", "owner"))
    partner_lists = exploded.select(
        "owner.*", "weight", partners.alias("partners")
    ).drop("order")
    return pack_id_lists(partner_lists, "partners")


def _sum_pairs_above_floor(
    touches: DataFrame, size: int, pair_count: int, tile_items: int
) -> DataFrame:
    """Sum the weights per pair and keep the totals above the ``floor`` threshold.

    Only pairs that pass the threshold and the partial sums of salted items are shuffled as rows.
    """
    partner_lists = _build_partner_lists(touches, size, tile_items)
    subtotals = sum_partner_weights(
        repartition_for_fanout(
            partner_lists, "item_id", "lane", rows=size, groups=pair_count
        )
    )
    totals = subtotals.groupBy(*_canonical_pair("item_id", "partner")).agg(
        F.sum("weight").alias("co_weight"), F.max("floor").alias("floor")
    )
    return totals.filter(col("co_weight") > col("floor")).drop("floor")


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("item_id"),
        greatest(left_col, right_col).alias("neighbor_id"),
    ]


def _select_crawlers_within_reserve(crawled: DataFrame, reserve: float) -> DataFrame:
    """Select each item's top crawlers by ``width``, up to a cumulative weight of ``reserve``.

    Every item ranks crawlers in the same order. The last-ranked user excluded from a pair is
    therefore excluded on one of its two items along with all the pair's other excluded users, so
    no pair is undercounted by more than ``reserve``.
    """
    top_crawlers = top_k_per_group(
        crawled, "item_id", [desc("width"), "user_id"], MAX_EXCLUDED_CRAWLERS
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("item_id").orderBy("position")
    )
    within_reserve = top_crawlers.withColumn("so_far", cumulative_weight).filter(
        col("so_far") <= reserve
    )
    return within_reserve.select("item_id", "user_id", "weight")


def _held_back_weights(
    pairs: DataFrame, held_back: DataFrame, crawled: DataFrame
) -> DataFrame:
    """Return one row per pair and crawler that touched both items but was excluded on at least one."""
    directed_pairs = symmetrize_pairs(pairs.select(*ITEM_PAIR_KEY))
    candidates = lookup_join(directed_pairs, held_back, "item_id", how="inner")
    neighbor_touches = crawled.select("user_id", col("item_id").alias("neighbor_id"))
    return (
        candidates.join(neighbor_touches, ["user_id", "neighbor_id"], "left_semi")
        .select(
            *_canonical_pair(*ITEM_PAIR_KEY),
            "user_id",
            col("weight").alias("co_weight"),
        )
        .distinct()
        .drop("user_id")
    )
