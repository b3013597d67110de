"""DuckDB reference queries for :mod:`shelfrank.plans.ingestion`."""


def valid_events_sql(event_log: str, before_day: int = 16) -> str:
    """Return SQL for the valid events before ``before_day``, with a ``day`` column added."""
    return f"""(
        SELECT *, (ts // 86400)::INT AS day FROM {event_log}
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL
          AND behavior IN ('pv', 'fav', 'cart', 'buy') AND ts >= 0 AND ts < {before_day} * 86400
    )"""


def weighted_events_sql(event_log: str, before_day: int = 16) -> str:
    """Return SQL for valid events with a time-decay ``weight`` of ``points / span``.

    The decay is based on the day range of the full log, regardless of ``before_day``.
    """
    return f"""(
        SELECT *, points / span AS weight FROM (
            SELECT *, base * (ts // 3600 - 24 * min(day) OVER ()) AS points,
                   24 * (max(day) OVER () - min(day) OVER () + 2) AS span
            FROM (SELECT *, CASE behavior WHEN 'fav' THEN 2 WHEN 'cart' THEN 3 ELSE 1 END AS base
                  FROM {valid_events_sql(event_log)})
        ) WHERE day < {before_day}
    )"""


def _fields(file_name: str) -> str:
    trimmed_fields = ", ".join(
        f"trim(parts[{n}], ' ' || chr(9) || chr(13)) AS f{n}" for n in (1, 2, 3, 4)
    )
    return f"""(
        SELECT line_id, {trimmed_fields}
        FROM (SELECT line_id, string_split(line_text, ',') AS parts FROM csv_lines
              WHERE file_name = '{file_name}')
        WHERE len(parts) = 4 AND regexp_full_match(f1, '-?[0-9]{{1,18}}')
    )"""


def _records(file_name: str, max_digits: int) -> str:
    optional_int_regex = f"'(-?[0-9]{{1,{max_digits}}})?'"
    return f"""(
        SELECT try_cast(f1 AS BIGINT) AS id, try_cast(f2 AS BIGINT) AS a,
               try_cast(f3 AS BIGINT) AS b, try_cast(f4 AS BIGINT) AS c
        FROM {_fields(file_name)}
        WHERE regexp_full_match(f2, {optional_int_regex}) AND regexp_full_match(f3, {optional_int_regex})
          AND regexp_full_match(f4, {optional_int_regex})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
    )"""


INGESTED_EVENTS = f"""
SELECT * FROM {valid_events_sql(f'''(
    SELECT try_cast(f1 AS BIGINT) AS user_id, try_cast(f2 AS BIGINT) AS item_id,
           f3 AS behavior, try_cast(f4 AS BIGINT) AS ts
    FROM {_fields("user_behavior.csv")}
    WHERE regexp_full_match(f2, '-?[0-9]{{1,18}}') AND regexp_full_match(f4, '-?[0-9]{{1,18}}')
)''')}
"""

INGESTED_USERS_AND_ITEMS = f"""
SELECT 'user' AS kind, id, a::INT AS sex, b::INT AS age, c::INT AS ability
FROM {_records("user.csv", 9)}
UNION ALL BY NAME
SELECT 'item' AS kind, id, a AS category, b AS shop, c AS brand FROM {_records("item.csv", 18)}
"""

PREPARED_EVENTS = f"""
SELECT user_id, item_id, behavior, ts, day, (ts // 3600 % 24)::INT AS hour,
       (behavior = 'pv')::INT AS pv, (behavior = 'fav')::INT AS fav,
       (behavior = 'cart')::INT AS cart, (behavior = 'buy')::INT AS buy, weight,
       category, shop, brand, sex, floor(age / 10)::INT AS age_bucket, ability
FROM {weighted_events_sql("behavior_log")}
LEFT JOIN item_catalog USING (item_id) LEFT JOIN shoppers USING (user_id)
"""

MERGED_CATALOG = """
SELECT later.*,
       CASE WHEN earlier.item_id IS NULL THEN 'inserted'
            WHEN later.category IS NOT DISTINCT FROM earlier.category
             AND later.shop IS NOT DISTINCT FROM earlier.shop
             AND later.brand IS NOT DISTINCT FROM earlier.brand THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM serving_catalog later LEFT JOIN item_catalog earlier ON later.item_id = earlier.item_id
UNION ALL
SELECT *, 'retained' FROM item_catalog ANTI JOIN serving_catalog USING (item_id)
"""

MERGED_USERS = """
SELECT *, true AS is_target FROM serving_shoppers
UNION ALL
SELECT *, false FROM shoppers ANTI JOIN serving_shoppers USING (user_id)
"""

APPENDED_LOGS = f"""
SELECT 'training' AS dataset, * FROM {valid_events_sql("behavior_log")}
UNION ALL
SELECT 'serving', * FROM {valid_events_sql("serving_log")}
"""
