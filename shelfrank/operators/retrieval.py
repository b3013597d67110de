"""Item-to-item retrieval of unseen candidates from user history and the neighbor index.

A *path* links a history item to one of its neighbors and scores preference times similarity. A
candidate takes the score of its best path. Paths outnumber history rows about 100 to 1, so for
regular users they are never shuffled: neighbor lists are sent to the user's partition as arrays,
then exploded, aggregated and truncated to the top k there. For heavy users (those with long
histories), paths are aggregated by ``(user, candidate)`` across the cluster instead. Both
strategies produce the same result.

Most paths start from a few popular items. Their neighbor lists are broadcast, up to a size limit,
so only the lists of long-tail items are shuffled once per user.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from shelfrank.functions.numbers import to_fixed_point, share
from shelfrank.operators.index import SIMILARITY_DECIMALS
from shelfrank.operators.lists import collect_user_arrays
from shelfrank.operators.sieve import BloomFilter
from shelfrank.operators.skew import (
    get_broadcast_threshold,
    list_join,
    lookup_join,
    add_row_numbers,
    compute_partition_count,
    estimate_salt_counts,
    salted_join,
    repartition_for_fanout,
    top_k_per_group,
    union_all,
)
from shelfrank.sources.schemas import USER_ITEM_KEY
from shelfrank.sources.scratch import materialize

TRAINING_CANDIDATES_PER_USER = 301
SERVING_CANDIDATES_PER_USER = 326

# Maximum history length whose paths are processed in a single task. Affects performance only.
MAX_LOCAL_PROFILE_SIZE = 2048
# Maximum number of neighbor links to broadcast (about 50 MB). Affects performance only.
MAX_BROADCAST_LINKS = 4_000_000

_NEIGHBOR_LIST_COLUMNS = ("neighbor_ids", "units")
# Approximate per-row memory overhead of a neighbor list, measured in links.
_NEIGHBOR_LIST_OVERHEAD = 8


def user_profiles(
    interactions_df: DataFrame, items_df: DataFrame, variants: Sequence[str] = ()
) -> DataFrame:
    """Return peak ``points`` per user and item, with the user's ``total_points`` and ``width``.

    ``width`` is the number of items in the user's history. An item missing from the catalog keeps
    its row so that it is never recommended back, but has null points and adds nothing to the total.

    ``variants`` names columns to use instead of ``points``, all computed with the same joins. A
    null excludes the row from that variant's history. Use :func:`select_profile_variant` to
    extract one variant.
    """
    width_conditions = {f"width_{name}": isnotnull(name) for name in variants} or {
        "width": lit(True)
    }
    points_columns = variants or ["points"]
    catalog_df = items_df.select("item_id", lit(True).alias("catalogued"))
    peak_points_df = lookup_join(interactions_df, catalog_df, "item_id").select(
        *USER_ITEM_KEY,
        *(when(col("catalogued"), col(name)).alias(name) for name in points_columns),
        *(
            is_counted.alias(f"in_{width_column}")
            for width_column, is_counted in width_conditions.items()
        ),
    )
    totals_df = peak_points_df.groupBy("user_id").agg(
        *(F.sum(name).alias(f"total_{name}") for name in points_columns),
        *(
            count_if(f"in_{width_column}").alias(width_column)
            for width_column in width_conditions
        ),
    )
    return lookup_join(peak_points_df.drop("in_width"), totals_df, "user_id")


def select_profile_variant(profiles_df: DataFrame, variant: str) -> DataFrame:
    """Extract one variant from :func:`user_profiles` output, using the standard profile schema."""
    variant_df = profiles_df.filter(f"in_width_{variant}")
    selected_df = variant_df.select(
        *USER_ITEM_KEY, variant, f"total_{variant}", f"width_{variant}"
    )
    return selected_df.toDF(*USER_ITEM_KEY, "points", "total_points", "width")


def compute_preferences(profiles_df: DataFrame) -> DataFrame:
    """Return the catalog items with their ``preference``, which sums to 1 per user or is all 0."""
    return profiles_df.filter(isnotnull("points")).withColumn(
        "preference", share(col("points"), col("total_points"))
    )


def retrieve_top_candidates(
    profiles_df: DataFrame,
    index_df: DataFrame,
    k: int,
    *,
    decimals: int | None = SIMILARITY_DECIMALS,
    explain: bool = False,
    local_width: int = MAX_LOCAL_PROFILE_SIZE,
) -> DataFrame:
    """Return each user's top ``k`` unseen items as ``(user_id, item_id, score, position)``.

    ``profiles_df`` is read more than once, so it should be materialized. ``decimals`` is the
    precision of the index's similarities, used to make equal products tie exactly; pass ``None``
    if they are not rounded. ``explain`` adds each candidate's best path (``source_item_id``,
    ``preference``, ``similarity``) and its ``path_count``.
    """
    (regular_df, *heavy_dfs), num_partitions = _join_neighbor_lists(
        profiles_df, index_df, decimals, local_width
    )
    regular_paths_df = _expand_paths(_add_pruning_threshold(regular_df, k), decimals)
    if not explain:
        regular_paths_df = regular_paths_df.filter(col("strength") >= col("bar"))
    regular_top_df, *heavy_top_dfs = (
        top_k_per_group(
            _aggregate_best_paths(paths_df, explain),
            "user_id",
            _get_candidate_sort_order(),
            k,
        )
        for paths_df in (
            regular_paths_df,
            *(_expand_paths(df, decimals) for df in heavy_dfs),
        )
    )
    # Co-partition both branches so that downstream per-user operations avoid a shuffle.
    return union_all(
        [
            regular_top_df,
            *(df.repartition(num_partitions, "user_id") for df in heavy_top_dfs),
        ]
    )


def retrieve_all_candidates(
    profiles_df: DataFrame,
    index_df: DataFrame,
    *,
    local_width: int = MAX_LOCAL_PROFILE_SIZE,
) -> DataFrame:
    """Like :func:`retrieve_top_candidates` with no top-k limit, to measure what the limit drops."""
    branch_dfs, _ = _join_neighbor_lists(
        profiles_df, index_df, SIMILARITY_DECIMALS, local_width
    )
    regular_df, *heavy_dfs = (
        _aggregate_best_paths(_expand_paths(df, SIMILARITY_DECIMALS), explain=False)
        for df in branch_dfs
    )
    row_index = (
        row_number().over(
            Window.partitionBy("user_id").orderBy(*_get_candidate_sort_order())
        )
        - 1
    )
    ranked_df = union_all(
        [
            regular_df.withColumn("place", row_index.cast("long")),
            *(
                add_row_numbers(
                    df, _get_candidate_sort_order(), "place", by=["user_id"]
                )
                for df in heavy_dfs
            ),
        ]
    )
    return ranked_df.withColumn("position", col("place") + 1).drop("place")


def _get_candidate_sort_order() -> list[Column | str]:
    return [desc("score"), "item_id"]


def _join_neighbor_lists(
    profiles_df: DataFrame, index_df: DataFrame, decimals: int | None, local_width: int
) -> tuple[list[DataFrame], int]:
    """Join history rows to their neighbor lists, for regular users and then heavy users, if any.

    Also returns the partition count for regular users, sized so that each task can aggregate all
    of its paths in memory.
    """
    spark = profiles_df.sparkSession
    is_heavy_user = col("width") > local_width
    user_counts_df = profiles_df.groupBy("item_id").agg(
        count("*").alias("audience"), count_if(is_heavy_user).alias("wide")
    )
    source_items_df = materialize(
        user_counts_df.join(
            _collect_neighbor_lists(index_df, decimals), "item_id", "left"
        )
    )
    link_count = array_size("units")
    path_count = 1 + coalesce(link_count, lit(0))
    # Safe to collect: the number of distinct per-item user counts is about sqrt(history rows).
    histogram = source_items_df.groupBy("audience").agg(
        coalesce(F.sum(link_count + _NEIGHBOR_LIST_OVERHEAD), lit(0)).alias("links"),
        F.sum(path_count * (col("audience") - col("wide"))).alias("ordinary"),
        F.sum(path_count * col("wide")).alias("wide"),
    )
    histogram = sorted(histogram.collect(), reverse=True)
    broadcast_budget = MAX_BROADCAST_LINKS if get_broadcast_threshold(spark) >= 0 else 0
    cumulative_links = zip(histogram, accumulate(bucket.links for bucket in histogram))
    long_tail_threshold = next(
        (
            bucket.audience
            for bucket, total_links in cumulative_links
            if total_links > broadcast_budget
        ),
        0,
    )
    is_long_tail = col("audience") <= long_tail_threshold
    long_tail_df, popular_df = (
        source_items_df.filter(condition & isnotnull("units")).select(
            "item_id", *_NEIGHBOR_LIST_COLUMNS
        )
        for condition in (is_long_tail, ~is_long_tail)
    )

    def join_neighbors(
        df: DataFrame, num_partitions: int, *partition_keys: str
    ) -> DataFrame:
        if not long_tail_threshold:
            return df.repartition(num_partitions, *partition_keys).join(
                broadcast(popular_df), "item_id", "left"
            )
        joined_df = salted_join(df, item_id=long_tail_df).repartition(
            num_partitions, *partition_keys
        )
        if not broadcast_budget:
            return joined_df
        broadcast_df = broadcast(
            popular_df.select(
                "item_id", struct(*_NEIGHBOR_LIST_COLUMNS).alias("shared")
            )
        )
        coalesced_columns = {
            name: coalesce(name, f"shared.{name}") for name in _NEIGHBOR_LIST_COLUMNS
        }
        return (
            joined_df.join(broadcast_df, "item_id", "left")
            .withColumns(coalesced_columns)
            .drop("shared")
        )

    num_regular_partitions = compute_partition_count(
        spark, groups=sum(bucket.ordinary for bucket in histogram)
    )
    branch_dfs = [
        join_neighbors(
            profiles_df.filter(~is_heavy_user), num_regular_partitions, "user_id"
        )
    ]
    if heavy_path_count := sum(bucket.wide for bucket in histogram):
        num_heavy_partitions = compute_partition_count(spark, groups=heavy_path_count)
        branch_dfs.append(
            join_neighbors(
                profiles_df.filter(is_heavy_user), num_heavy_partitions, *USER_ITEM_KEY
            )
        )
    return branch_dfs, num_regular_partitions


def _collect_neighbor_lists(index_df: DataFrame, decimals: int | None) -> DataFrame:
    """Collect each item's neighbors, most similar first. The index's neighbor limit bounds row size."""
    similarity = col("similarity")
    scaled_similarity = (
        similarity
        if decimals is None
        else to_fixed_point(similarity, decimals).cast("int")
    )
    neighbors = sort_array(
        collect_list(struct(scaled_similarity.alias("units"), "neighbor_id")), asc=False
    )
    nested_df = index_df.groupBy("item_id").agg(neighbors.alias("links"))
    return nested_df.select(
        "item_id", col("links.neighbor_id").alias("neighbor_ids"), "links.units"
    )


def _add_pruning_threshold(neighbors_df: DataFrame, k: int) -> DataFrame:
    """Add ``bar``, a lower bound on the strength of the user's ``k``-th best candidate.

    The first ``k + width`` entries of any neighbor list contain at least ``k`` unseen items, so a
    path weaker than the last of those cannot reach the top ``k`` and can be pruned before aggregation.
    """
    lower_bound = col("points") * get("units", (col("width") + (k - 1)).cast("int"))
    threshold = F.max(lower_bound).over(Window.partitionBy("user_id"))
    return neighbors_df.withColumn("bar", coalesce(threshold, lit(-math.inf)))


def _expand_paths(neighbors_df: DataFrame, decimals: int | None) -> DataFrame:
    """Explode neighbor lists into paths, adding a self-loop of infinite ``strength`` per history item.

    The self-loop marks the item as seen within the same aggregation that finds the best path,
    which avoids an anti join.
    """
    scale = 10 ** (decimals or 0)
    neighbor_ids = when(isnotnull("points"), col("neighbor_ids"))
    target_ids = concat(coalesce(neighbor_ids, array()), array("item_id"))
    exploded_df = neighbors_df.select(
        "*", posexplode(target_ids).alias("link", "target")
    )
    scaled_similarity = get("units", col("link"))
    is_seen = col("target") == col("item_id")
    return exploded_df.withColumns(
        {
            "strength": when(is_seen, math.inf).otherwise(
                col("points") * scaled_similarity
            ),
            "full_strength": greatest("total_points", lit(1)) * scale,
            "preference": share(col("points"), col("total_points")),
            "similarity": scaled_similarity / scale,
            "source_item_id": col("item_id"),
            "item_id": col("target"),
        }
    )


def _aggregate_best_paths(paths_df: DataFrame, explain: bool) -> DataFrame:
    aggregations = [F.max(col("strength") / col("full_strength")).alias("score")]
    if explain:
        explain_columns = ("source_item_id", "preference", "similarity")
        best_path = F.min(struct(-col("strength"), *explain_columns))
        aggregations += [
            *(best_path[name].alias(name) for name in explain_columns),
            count("*").alias("path_count"),
        ]
    return (
        paths_df.groupBy("user_id", "item_id")
        .agg(*aggregations)
        .filter(col("score") < math.inf)
    )


def label_candidates(candidates_df: DataFrame, ground_truth_df: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the user has any event on the item in ``ground_truth_df``, else 0."""
    positives_df = (
        ground_truth_df.select("user_id", "item_id")
        .distinct()
        .withColumn("label", lit(1))
    )
    return binarize_labels(list_join(candidates_df, positives_df, *USER_ITEM_KEY))


def binarize_labels(candidates_df: DataFrame) -> DataFrame:
    """Set ``label`` to 0 where it is null or zero, and to 1 otherwise."""
    return candidates_df.withColumn("label", when(col("label") != 0, 1).otherwise(0))


def distinct_candidates(labelled: DataFrame) -> DataFrame:
    """Deduplicate by user and item, keeping the maximum ``score`` and ``label``.

    Duplicates are detected from the keys alone, salted and partitioned by user to bound task size.
    Full rows are shuffled only for users who may have duplicates. The result is backed by
    materialized data, so it is cheap to read again.
    """
    materialized_df = materialize(labelled.select(*USER_ITEM_KEY, "score", "label"))
    salt = pmod(
        F.hash("item_id"), estimate_salt_counts(materialized_df, "user_id")
    ).alias("lane")
    keys_df = repartition_for_fanout(
        materialized_df.select(*USER_ITEM_KEY, salt),
        "user_id",
        "lane",
        groups=materialized_df.count(),
    )
    users_with_duplicates = BloomFilter(
        keys_df.groupBy(*keys_df.columns).count().filter(col("count") > 1), "user_id"
    )
    max_aggregations = (F.max(name).alias(name) for name in ("score", "label"))
    deduplicated_df = materialize(
        users_with_duplicates.passing(materialized_df)
        .groupBy(*USER_ITEM_KEY)
        .agg(*max_aggregations)
    )
    return users_with_duplicates.stopped(materialized_df).unionByName(deduplicated_df)


def nest_candidates(candidates_df: DataFrame) -> DataFrame:
    """Collect each user's top-k list into ``candidates``, an array of item and score structs."""
    lists_df = collect_user_arrays(candidates_df, "position", "item_id", "score")
    entries = arrays_zip("position", arrays_zip("item_id", "score").alias("entry"))
    return lists_df.select("user_id", sort_array(entries)["entry"].alias("candidates"))


def flatten_candidates(nested_df: DataFrame) -> DataFrame:
    """Explode nested lists into rows, with a zero-based rank and that rank divided by list length."""
    exploded_df = nested_df.withColumn("length", size("candidates")).select(
        "user_id", "length", posexplode("candidates").alias("list_rank", "entry")
    )
    return exploded_df.select(
        "user_id",
        "entry.*",
        "list_rank",
        (col("list_rank") / col("length")).alias("list_fraction"),
    )
