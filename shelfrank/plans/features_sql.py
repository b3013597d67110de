"""DuckDB reference queries for :mod:`shelfrank.plans.features`."""

from itertools import product

from shelfrank.plans.ingestion_sql import valid_events_sql, weighted_events_sql
from shelfrank.plans.retrieval_sql import SERVING_CANDIDATES, labelled_candidates_sql

_PERIOD_SUFFIXES = ("", "_yestday", "_5days")


def _entity_statistics_sql(entity: str, key: str, include_moments: bool) -> str:
    moment_columns = f"""
        , median(weight) AS {entity}_median
        , CASE WHEN count(*) < 2 THEN NULL WHEN stddev_samp(weight) < 1e-9 THEN 0
               ELSE stddev_samp(weight) END AS {entity}_std
        , CASE WHEN count(*) < 3 THEN NULL WHEN min(points) = max(points) THEN 0
               WHEN abs(skewness(points - centre)) < 1e-9 THEN 0
               ELSE skewness(points - centre) END AS {entity}_skew
    """
    return f"""(
        SELECT {key}, count(*) AS {entity}_count, sum(weight) AS {entity}_sum
               {moment_columns if include_moments else ""}
        FROM (SELECT *, round(avg(points) OVER (PARTITION BY {key})) AS centre FROM history)
        GROUP BY {key}
    )"""


def _static_features_sql(target_day: int, catalog: str) -> str:
    """Return SQL for the training dataset's static features, joined on ``catalog``'s attributes."""
    return f"""(
        WITH history AS MATERIALIZED (
            SELECT * FROM {weighted_events_sql("behavior_log", target_day)}
            LEFT JOIN item_catalog USING (item_id)
        ), per_item AS {_entity_statistics_sql("item", "item_id", True)}
        SELECT item_id, item_count, item_sum, shop_count, shop_sum, category_count, category_sum,
               brand_count, brand_sum, item_median, item_std, item_skew, category_median,
               category_std, category_skew, itemnum_undercat, brandnum_undercat, shopnum_undercat,
               category_rank, rank_percent
        FROM (SELECT item_id FROM history UNION SELECT item_id FROM {catalog})
        LEFT JOIN {catalog} USING (item_id)
        LEFT JOIN per_item USING (item_id)
        LEFT JOIN {_entity_statistics_sql("shop", "shop", False)} USING (shop)
        LEFT JOIN {_entity_statistics_sql("category", "category", True)} USING (category)
        LEFT JOIN {_entity_statistics_sql("brand", "brand", False)} USING (brand)
        LEFT JOIN (
            SELECT category, count(*) AS itemnum_undercat,
                   count(DISTINCT [brand]) AS brandnum_undercat,
                   count(DISTINCT [shop]) AS shopnum_undercat
            FROM item_catalog GROUP BY category
        ) USING (category)
        LEFT JOIN (
            SELECT item_id, row_number() OVER (
                       PARTITION BY category ORDER BY item_count DESC NULLS LAST, item_id
                   ) AS category_rank,
                   category_rank / count(*) OVER (PARTITION BY category) AS rank_percent
            FROM item_catalog LEFT JOIN per_item USING (item_id) WHERE category IS NOT NULL
        ) USING (item_id)
    )"""


def _period_counts_sql(period_suffix: str, period_filter: str) -> str:
    behavior_filters = {"": "true"} | {
        f"_{b}": f"behavior = '{b}'" for b in ("pv", "fav", "cart", "buy")
    }
    return ", ".join(
        f"CASE WHEN bool_or({period_filter}) THEN count(*) FILTER ({period_filter} AND {behavior_filter}) END"
        f" AS count{behavior_suffix}{period_suffix}"
        for behavior_suffix, behavior_filter in behavior_filters.items()
    )


def _affinity_sql(log: str, catalog: str, target_day: int) -> str:
    return f"""(
        SELECT user_id, dimension, dimension_id, count(*) AS event_count, sum(weight) AS weight_sum,
               count(*) FILTER (behavior = 'pv') AS count_pv,
               count(*) FILTER (behavior = 'fav') AS count_fav,
               count(*) FILTER (behavior = 'cart') AS count_cart,
               count(*) FILTER (behavior = 'buy') AS count_buy,
               {_period_counts_sql("_yestday", f"day = {target_day - 1}")},
               {_period_counts_sql("_5days", f"day >= {target_day - 4}")},
               (SELECT max(ts) FROM {valid_events_sql(log, target_day)}) - max(ts) AS lasttime,
               max(day) AS lastday
        FROM (SELECT *, unnest(['category', 'shop', 'brand']) AS dimension,
                     unnest([category, shop, brand]) AS dimension_id
              FROM {weighted_events_sql(log, target_day)} JOIN {catalog} USING (item_id))
        WHERE dimension_id IS NOT NULL GROUP BY user_id, dimension, dimension_id
    )"""


def explode_entities_sql(events: str) -> str:
    """Return SQL that explodes each event into one row per non-null item, shop, category and brand."""
    return f"""(
        SELECT * FROM (
            SELECT *, unnest(['item', 'shop', 'category', 'brand']) AS entity,
                   unnest([item_id, shop, category, brand]) AS entity_id
            FROM {events} LEFT JOIN item_catalog USING (item_id)
        ) WHERE entity_id IS NOT NULL
    )"""


def _recency_sql(target_day: int) -> str:
    return f"""(
        SELECT entity, entity_id, max(max(ts)) OVER () - max(ts) AS last_time,
               (last_time // 3600 % 24)::INT AS last_time_hour
        FROM {explode_entities_sql(valid_events_sql("behavior_log", target_day))} GROUP BY entity, entity_id
    )"""


def _demographics_sql(target_day: int) -> str:
    return f"""(
        SELECT item_id, attribute, attribute_value, count(*) AS event_count
        FROM (SELECT item_id, unnest(['sex', 'age', 'ability']) AS attribute,
                     unnest([sex, floor(age / 10)::INT, ability]) AS attribute_value
              FROM {valid_events_sql("behavior_log", target_day)} JOIN shoppers USING (user_id))
        WHERE attribute_value IS NOT NULL GROUP BY ALL
    )"""


def _add_features_sql(
    candidates: str,
    log: str,
    users: str,
    catalog: str,
    target_day: int,
    *extra_affinities: tuple[str, str],
) -> str:
    """Return SQL that adds the other 63 features and ``extra_affinities`` to scored ``candidates``.

    The ``position`` column is dropped.
    """
    columns, joins = [], []
    for name in ("sex", "ability", "age"):
        columns.append(f"by_{name}.event_count AS user_to_{name}_count")
        joins.append(
            f"audience by_{name} ON by_{name}.attribute = '{name}'"
            f" AND by_{name}.item_id = c.item_id AND by_{name}.attribute_value = person.{name}"
        )
    for name, join_key in (
        ("item", "c.item_id"),
        ("shop", "shelf.shop"),
        ("brand", "shelf.brand"),
    ):
        columns += [
            f"{name}_age.{metric} AS {name}_{metric}"
            for metric in ("last_time", "last_time_hour")
        ]
        joins.append(
            f"recency {name}_age ON {name}_age.entity = '{name}' AND {name}_age.entity_id = {join_key}"
        )
    columns += [
        f"to_category.count{suffix} AS user_to_category_count{suffix}"
        for suffix in _PERIOD_SUFFIXES[1:]
    ]
    count_columns = [
        f"count_{behavior}{suffix}"
        for suffix in _PERIOD_SUFFIXES
        for behavior in ("pv", "buy")
    ]
    for name in ("category", "shop", "brand"):
        columns.append(f"to_{name}.event_count AS user_to_{name}_count")
        columns.append(f"to_{name}.weight_sum AS user_to_{name}_sum")
        for metric in (*count_columns, "lasttime", "lastday"):
            columns.append(f"to_{name}.{metric} AS user_to_{name}_{metric}")
        joins.append(
            f"affinity to_{name} ON to_{name}.dimension = '{name}'"
            f" AND to_{name}.user_id = c.user_id AND to_{name}.dimension_id = shelf.{name}"
        )
    columns += [
        f"to_{name}.{metric} AS user_to_{name}_{metric}"
        for name, metric in extra_affinities
    ]
    return f"""
    WITH audience AS MATERIALIZED {_demographics_sql(target_day)},
         recency AS MATERIALIZED {_recency_sql(target_day)},
         affinity AS MATERIALIZED {_affinity_sql(log, catalog, target_day)}
    SELECT c.* EXCLUDE (score, position), c.score, person.sex, person.age, person.ability,
           fixed.* EXCLUDE (item_id), {", ".join(columns)}
    FROM {candidates} c
    LEFT JOIN (SELECT * REPLACE (floor(age / 10)::INT AS age) FROM {users}) person
        ON person.user_id = c.user_id
    LEFT JOIN {catalog} shelf ON shelf.item_id = c.item_id
    LEFT JOIN {_static_features_sql(target_day, catalog)} fixed ON fixed.item_id = c.item_id
    LEFT JOIN {" LEFT JOIN ".join(joins)}
    """


_SAMPLED_CANDIDATES = f"""(
    WITH labelled AS MATERIALIZED {labelled_candidates_sql("behavior_log", 15)},
    drawn AS (
        SELECT ('0x' || md5('1024:' || draw)[:15])::BIGINT % negatives AS number, count(*) AS copies
        FROM (SELECT unnest(range(10 * count(*) FILTER (label = 1))) AS draw,
                     count(*) FILTER (label = 0) AS negatives FROM labelled)
        WHERE negatives > 0 GROUP BY ALL
    ), deck AS (
        SELECT *, row_number() OVER (ORDER BY md5('1024:' || user_id || ':' || item_id)) AS turn
        FROM labelled WHERE label = 0
    )
    SELECT *, 1::BIGINT AS copies FROM labelled WHERE label = 1
    UNION ALL
    SELECT * EXCLUDE (turn)
    FROM deck JOIN (SELECT row_number() OVER (ORDER BY number) AS turn, copies FROM drawn)
        USING (turn)
)"""

_SERVING_TABLES = ("serving_log", "serving_shoppers", "serving_catalog")

STATIC_FEATURES = f"SELECT * FROM {_static_features_sql(16, 'item_catalog')}"

HOLDOUT_STATIC_FEATURES = f"SELECT * FROM {_static_features_sql(15, 'item_catalog')}"

AFFINITY_FEATURES = f"SELECT * FROM {_affinity_sql('behavior_log', 'item_catalog', 15)}"

RECENCY_FEATURES = f"SELECT * FROM {_recency_sql(15)}"

ITEM_DEMOGRAPHICS = f"SELECT * FROM {_demographics_sql(16)}"

HOLDOUT_ITEM_DEMOGRAPHICS = f"SELECT * FROM {_demographics_sql(15)}"

ITEM_SNAPSHOTS = " UNION ALL ".join(f"""
    SELECT {day} AS target_day, item_id, count(*) AS item_count, sum(weight) AS item_sum,
           max(max(ts)) OVER () - max(ts) AS item_last_time
    FROM {weighted_events_sql(f"(SELECT * FROM behavior_log WHERE ts < {day} * 86400)")} GROUP BY item_id
    """ for day in range(1, 17))

TRAINING_SET = _add_features_sql(
    _SAMPLED_CANDIDATES, "behavior_log", "shoppers", "item_catalog", 15
)

HOLDOUT_FEATURES = _add_features_sql(
    labelled_candidates_sql("serving_log", 15), *_SERVING_TABLES, 15
)

SERVING_FEATURES = _add_features_sql(f"({SERVING_CANDIDATES})", *_SERVING_TABLES, 16)

PRODUCTION_FEATURES = _add_features_sql(
    f"({SERVING_CANDIDATES})",
    *_SERVING_TABLES,
    16,
    *product(("shop", "brand"), ("count_yestday", "count_5days")),
    *product(("category", "shop", "brand"), ("count_fav_5days", "count_cart_5days")),
)

EXPORTED_FEATURES = f"""
WITH statistics AS (
    SELECT *, CASE
            WHEN feature LIKE '%undercat' THEN 'category'
            WHEN feature LIKE '%rank%' THEN 'item'
            ELSE split_part(feature, '_', 1) END AS entity
    FROM (UNPIVOT (SELECT item_id, COLUMNS(* EXCLUDE item_id)::DOUBLE FROM ({STATIC_FEATURES}))
          ON COLUMNS(* EXCLUDE item_id) INTO NAME feature VALUE value)
), recency AS MATERIALIZED {_recency_sql(16)}
SELECT DISTINCT entity,
    CASE entity WHEN 'item' THEN item_id WHEN 'shop' THEN shop WHEN 'brand' THEN brand
        ELSE category END AS entity_id,
    feature, 0 AS attribute_value, value
FROM statistics LEFT JOIN item_catalog USING (item_id)
UNION ALL SELECT entity, entity_id, entity || '_last_time', 0, last_time FROM recency
UNION ALL SELECT entity, entity_id, entity || '_last_time_hour', 0, last_time_hour FROM recency
UNION ALL
SELECT 'item', item_id, 'user_to_' || attribute || '_count', attribute_value, event_count
FROM {_demographics_sql(16)}
"""
