"""Ranker feature lists and the joins that add stored features to candidates."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    map_from_entries,
    spark_partition_id,
    struct,
    when,
)

from shelfrank.operators.events import (
    ENTITY_COLUMNS,
    bucketize_age,
    filter_by_users,
    explode_entities,
)
from shelfrank.operators.sieve import BloomFilter
from shelfrank.operators.skew import (
    get_broadcast_threshold,
    can_broadcast,
    lookup_join,
    compute_partition_count,
    salted_join,
)
from shelfrank.sources.schemas import ITEM_ATTRIBUTES, USER_ATTRIBUTES, USER_ITEM_KEY
from shelfrank.sources.scratch import materialize

# Maximum affinity rows collected per user without pruning. Affects performance, not results.
MAX_AFFINITIES_PER_USER = 4096
# Maximum items whose features are broadcast (about 70 MB). Affects performance, not results.
BROADCAST_ITEMS = 100_000
# Approximate memory footprint of a feature row relative to a narrow row.
_ROW_WEIGHT = 3


def _build_feature_names(prefixes: str, suffixes: str) -> tuple[str, ...]:
    return tuple(
        f"{prefix}_{suffix}"
        for prefix in prefixes.split()
        for suffix in suffixes.split()
    )


STATIC_FEATURES = (
    *_build_feature_names("item shop category brand", "count sum"),
    *_build_feature_names("item category", "median std skew"),
    *_build_feature_names("itemnum brandnum shopnum", "undercat"),
    "category_rank",
    "rank_percent",
)

# The 64 inputs of the main ranker.
MAIN_FEATURES = (
    "score",
    *USER_ATTRIBUTES,
    *STATIC_FEATURES,
    *_build_feature_names("user_to_sex user_to_ability user_to_age", "count"),
    *_build_feature_names("item shop brand", "last_time last_time_hour"),
    *_build_feature_names("user_to_category", "count_yestday count_5days"),
    *_build_feature_names(
        "user_to_category user_to_shop user_to_brand",
        "count sum count_pv count_buy count_pv_yestday count_buy_yestday "
        "count_pv_5days count_buy_5days lasttime lastday",
    ),
)

# Production adds ten features to support scoring with models that expect the full set of 74.
PRODUCTION_FEATURES = (
    *MAIN_FEATURES,
    *_build_feature_names("user_to_shop user_to_brand", "count_yestday count_5days"),
    *_build_feature_names(
        "user_to_category user_to_shop user_to_brand",
        "count_fav_5days count_cart_5days",
    ),
)

# The 36 inputs of the second ranker.
SECOND_FEATURES = (
    "score",
    "age",
    "ability",
    *_build_feature_names("item shop category", "count sum"),
    "brand_count",
    *_build_feature_names("category", "median std skew rank"),
    "rank_percent",
    "item_last_time",
    *_build_feature_names("user_to_sex user_to_age", "count"),
    *_build_feature_names("user_to_brand", "count_pv count_pv_5days"),
    *_build_feature_names("user_to_category", "count_yestday count_5days"),
    *_build_feature_names(
        "user_to_category user_to_shop",
        "count sum count_pv count_buy count_pv_yestday count_pv_5days lasttime",
    ),
)


@dataclass(frozen=True)
class ItemFeatureTables:
    """Feature tables computed from the training dataset and shipped with the rankers."""

    static: dict[str, DataFrame]
    recency: DataFrame
    demographics: DataFrame

    def of(self, entity: str) -> DataFrame:
        """Return the static and recency features of items, shops, categories or brands."""
        return self.static[entity].join(
            self._recency_of(entity), ENTITY_COLUMNS[entity], "left"
        )

    def _recency_of(self, entity: str) -> DataFrame:
        return self.recency.filter(col("entity") == entity).select(
            col("entity_id").alias(ENTITY_COLUMNS[entity]),
            col("last_time").alias(f"{entity}_last_time"),
            col("last_time_hour").alias(f"{entity}_last_time_hour"),
        )

    def audience(self, attribute: str) -> DataFrame:
        """Return each item's event count per value of one user attribute."""
        counts = self.demographics.filter(col("attribute") == attribute)
        output_columns = ("item_id", attribute, f"user_to_{attribute}_count")
        return counts.select("item_id", "attribute_value", "event_count").toDF(
            *output_columns
        )

    def audiences(self) -> DataFrame:
        """Return a value-to-event-count map per item and (low-cardinality) user attribute."""
        entry = struct("attribute_value", "event_count")
        count_maps = {
            name: map_from_entries(collect_list(when(col("attribute") == name, entry)))
            for name in USER_ATTRIBUTES
        }
        return self.demographics.groupBy("item_id").agg(
            *(counts.alias(f"events_by_{name}") for name, counts in count_maps.items())
        )

    def per_item(self, items: DataFrame, candidates: DataFrame) -> DataFrame:
        """Denormalize features to one row per item, with shop, category and brand from ``items``.

        These joins run once per item, so candidates need only a single join. Most catalog items
        are never candidates, so a Bloom filter built on the materialized ``candidates`` prunes
        them before any shuffle.
        """
        tables = items, self.static["item"], self._recency_of("item"), self.audiences()
        candidate_items, static, recency, audiences = map(
            BloomFilter(candidates, "item_id").passing, tables
        )
        dimensions = {name: self.of(name) for name in ("shop", "brand")}
        with_dimensions = salted_join(
            candidate_items, category=self.static["category"], **dimensions
        )
        item_stats = static.join(recency, "item_id", "left").join(
            audiences, "item_id", "left"
        )
        return item_stats.join(with_dimensions, "item_id", "full")


def assemble_features(
    candidates: DataFrame,
    users: DataFrame,
    item_features: DataFrame,
    affinity: DataFrame,
    features: Sequence[str] = MAIN_FEATURES,
    max_ties: int = MAX_AFFINITIES_PER_USER,
) -> DataFrame:
    """Add ``features`` from user attributes, :meth:`ItemFeatureTables.per_item` and affinities.

    Unmatched keys yield nulls, and unrequested features are never read. All four inputs should be
    materialized. Candidates are shuffled at most three times: by item to join category, shop and
    brand, by user to join all user features, and by item again to join the wide item features,
    which come last so that they are never shuffled with the candidates. Most candidates refer to
    a few popular items. The features of those items are broadcast, up to a fixed limit, so their
    candidates are only shuffled by user.
    """
    item_attributes = item_features.select("item_id", *ITEM_ATTRIBUTES)
    suffixes = {"event_count": "count", "weight_sum": "sum"}
    measures = {
        dimension: {
            name: measure
            for measure in affinity.drop("user_id", "dimension", "dimension_id").columns
            if (name := f"user_to_{dimension}_{suffixes.get(measure, measure)}")
            in features
        }
        for dimension in ITEM_ATTRIBUTES
    }
    total_rows = sum(table.count() for table in (candidates, item_features, affinity))
    num_partitions = compute_partition_count(
        candidates.sparkSession, groups=_ROW_WEIGHT * total_rows
    )
    pruned_affinity = _prune_affinities(affinity, candidates, item_attributes, max_ties)
    affinity_maps = _build_user_affinity_maps(
        pruned_affinity.repartition(num_partitions, "user_id"), measures
    )
    user_attributes = bucketize_age(users).repartition(num_partitions, "user_id")
    item_stats = item_features.drop(*ITEM_ATTRIBUTES)

    # A user has at most a few hundred candidates, so only the item keys can be skewed.
    def join_user_features(df: DataFrame) -> DataFrame:
        joined = df.join(user_attributes, "user_id", "left").join(
            affinity_maps, "user_id", "left"
        )
        affinity_columns = [
            col(f"ties_{name}")[col(name)].alias(f"tie_{name}") for name in measures
        ]
        return joined.select(*candidates.columns, *USER_ATTRIBUTES, *affinity_columns)

    def join_with_shuffle(df: DataFrame) -> DataFrame:
        join_by_item = partial(
            salted_join, origin=df.select(*USER_ITEM_KEY), tasks=num_partitions
        )
        enriched = join_by_item(df, item_id=item_attributes).repartition(
            num_partitions, "user_id"
        )
        return join_by_item(join_user_features(enriched), item_id=item_stats)

    def join_with_broadcast(df: DataFrame, item_ids: DataFrame) -> DataFrame:
        broadcast_attributes, broadcast_stats = (
            broadcast(table.join(item_ids, "item_id", "left_semi"))
            for table in (item_attributes, item_stats)
        )
        enriched = df.repartition(num_partitions, "user_id").join(
            broadcast_attributes, "item_id", "left"
        )
        return _sort_partitions_by_item(join_user_features(enriched)).join(
            broadcast_stats, "item_id", "left"
        )

    if get_broadcast_threshold(candidates.sparkSession) < 0 or can_broadcast(
        item_features
    ):
        feature_rows = join_with_shuffle(candidates)
    else:
        popular_items, covers_all_items = _get_most_frequent_candidate_items(candidates)
        if covers_all_items:
            feature_rows = join_with_broadcast(candidates, popular_items)
        else:
            popular, long_tail = (
                candidates.join(popular_items, "item_id", how)
                for how in ("semi", "anti")
            )
            feature_rows = join_with_broadcast(popular, popular_items).unionByName(
                join_with_shuffle(long_tail)
            )

    derived_exprs = {
        f"user_to_{name}_count": f"events_by_{name}[{name}]" for name in USER_ATTRIBUTES
    }
    for dimension, requested in measures.items():
        derived_exprs |= {
            name: f"tie_{dimension}.{measure}" for name, measure in requested.items()
        }
    feature_exprs = [f"{derived_exprs.get(name, name)} AS {name}" for name in features]
    return feature_rows.selectExpr(
        *(name for name in candidates.columns if name not in features), *feature_exprs
    )


def _get_most_frequent_candidate_items(candidates: DataFrame) -> tuple[DataFrame, bool]:
    """Return the most frequent item ids within the broadcast limit, and whether all items fit."""
    item_counts = materialize(
        candidates.groupBy("item_id").agg(count("*").alias("offers"))
    )
    # Safe to collect: the number of distinct counts is about the square root of the row count.
    histogram = sorted(item_counts.groupBy("offers").count().collect(), reverse=True)
    cumulative = zip(histogram, accumulate(num_items for _, num_items in histogram))
    cutoff = next(
        (
            row.offers
            for row, running_total in cumulative
            if running_total > BROADCAST_ITEMS
        ),
        0,
    )
    return (
        broadcast(item_counts.filter(col("offers") > cutoff).select("item_id")),
        not cutoff,
    )


def _sort_partitions_by_item(rows: DataFrame) -> DataFrame:
    """Sort each partition by item so that features joined afterwards compress well."""
    # Spark eliminates a sort below a join unless a step in between depends on the physical layout.
    return rows.sortWithinPartitions("item_id").filter(spark_partition_id() >= 0)


def _prune_affinities(
    affinity: DataFrame,
    candidates: DataFrame,
    item_attributes: DataFrame,
    max_ties: int,
) -> DataFrame:
    """For users with over ``max_ties`` affinity rows, keep only those their candidates need."""
    counts = affinity.groupBy("user_id").count()
    heavy_users = materialize(counts.filter(col("count") > max_ties).select("user_id"))
    if heavy_users.isEmpty():
        return affinity
    heavy_candidates = lookup_join(
        filter_by_users(candidates, heavy_users), item_attributes, "item_id"
    )
    join_keys = ["user_id", "dimension", "dimension_id"]
    required = explode_entities(heavy_candidates, ITEM_ATTRIBUTES).select(
        "user_id", "entity", "entity_id"
    )
    unpruned = lookup_join(affinity, heavy_users, "user_id", how="left_anti")
    return unpruned.unionByName(
        materialize(affinity.join(required.toDF(*join_keys), join_keys, "left_semi"))
    )


def _build_user_affinity_maps(
    affinity: DataFrame, measures: dict[str, dict[str, str]]
) -> DataFrame:
    """Build a map from dimension id to the requested measures for each user and dimension."""
    map_columns = []
    for dimension, requested in measures.items():
        entry = struct("dimension_id", struct(*requested.values()))
        entries = collect_list(when(col("dimension") == dimension, entry))
        map_columns.append(map_from_entries(entries).alias(f"ties_{dimension}"))
    return affinity.groupBy("user_id").agg(*map_columns)
