"""Small test datasets. All IDs, events and malformed lines are synthetic."""

import random

from tests.support import at

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def make_minimal_dataset() -> dict[str, list[tuple]]:
    """Return the main and serving datasets and an event feed.

    User histories overlap just enough to build an index at the default minimum support.
    """
    items = [
        (10, 1, 100, 7),
        (20, 1, 100, 8),
        (30, 2, 101, 7),
        (40, 2, 101, None),
        (50, 3, 102, 9),
        (60, None, 102, 9),
    ]
    history = [
        (7, 50, 0),
        (1, 10, 1),
        (1, 20, 2),
        (2, 10, 3),
        (2, 20, 4),
        (3, 30, 5),
        (3, 40, 6),
    ]
    history += [(4, 30, 7), (6, 20, 12), (4, 40, 13), (5, 30, 14), (6, 10, 14)]
    redelivered_event = (1, 5, 20, "pv", at(15, 2), at(15, 2) + 10)
    return {
        "item_catalog": items,
        "shoppers": [
            (1, 0, 25, 3),
            (2, 1, 34, 5),
            (3, 0, 29, 3),
            (4, 1, 41, 7),
            (5, 1, 19, 1),
            (6, 0, 33, 3),
            (7, 0, None, 3),
            (8, 1, 50, 2),
        ],
        "behavior_log": [
            *((user, item, "pv", at(day)) for user, item, day in history),
            (5, 10, "cart", at(12)),
            (5, 40, "buy", at(15, 1)),
            (5, 60, "pv", at(15, 2)),
            (7, 20, "pv", at(15, 3)),
            (1, 50, "pv", at(15, 3)),
            (1, 10, "pv", at(15, 3)),
            (None, 10, "PV", 5),
            (1, 10, "pv", -1),
        ],
        "serving_catalog": [item for item in items if item[0] != 50],
        "serving_shoppers": [(11, 0, 30, 2), (12, 1, 22, 4), (13, 1, 60, 9)],
        "serving_log": [
            (14, 99, "pv", at(8)),
            (12, 60, "pv", at(9)),
            (11, 10, "pv", at(10)),
            (11, 20, "pv", at(15, 3)),
            (11, 20, "pv", at(15, 3)),
            (11, 10, "pv", at(15, 4)),
            (12, 99, "pv", at(15, 4)),
        ],
        "behavior_feed": [
            redelivered_event,
            redelivered_event,
            (2, 5, 60, "cart", at(15, 5), at(15, 7)),
            (3, 9, 10, "fav", at(15, 2) + 60, at(15, 2) + 60),
            (4, 1, 20, "buy", at(1), at(3)),
            (5, 5, 20, "pv", at(15, 2) + 30, at(15, 2) + 30),
            (6, None, 20, "pv", at(15), at(15)),
        ],
    }


def small_shop() -> dict[str, list[tuple]]:
    """Return five users and six items. The serving dataset has the same users and no events."""
    users = [(1, 0, 25, 3), (2, 1, 34, 5), (3, 0, 29, 3), (4, 1, 41, 7), (5, 1, 19, 1)]
    items = [
        (10, 1, 100, 7),
        (20, 1, 100, 8),
        (30, 1, 101, 7),
        (40, 2, 102, 9),
        (50, 2, 102, None),
        (60, 3, 103, 9),
    ]
    events = [
        (1, 10, "pv", at(0)),
        (3, 20, "pv", at(5)),
        (4, 50, "pv", at(9)),
        (2, 10, "pv", at(10)),
        (2, 20, "pv", at(11)),
        (1, 10, "cart", at(12)),
        (2, 30, "buy", at(13, 6)),
        (3, 30, "cart", at(14)),
        (1, 20, "fav", at(14, 12)),
        (3, 40, "pv", at(14, 18)),
        (1, 30, "pv", at(15, 1)),
        (1, 30, "buy", at(15, 2)),
        (1, 10, "pv", at(15, 3)),
        (1, 50, "pv", at(15, 4)),
        (2, 20, "pv", at(15, 5)),
        (4, 10, "pv", at(15, 6)),
    ]
    return {
        "behavior_log": events,
        "shoppers": users,
        "item_catalog": items,
        "serving_shoppers": users,
    }


def make_edge_case_dataset() -> dict[str, list[tuple]]:
    """Return a dataset with extreme and negative IDs, nulls, duplicates and ties.

    The event log starts late and skips a day.
    """
    rng = random.Random(7)
    user_ids = [LONG_MIN, LONG_MAX, *range(-20, 40)]
    item_ids = [LONG_MAX, -5, 0, LONG_MIN, *range(100, 160)]

    def make_users(ids: list[int]) -> list[tuple]:
        sexes = (0, 0, 1, 1, 2, None)
        ages = (-1, 0, 25, 31, 999, None)
        purchasing_powers = (1, 9, None)
        return [
            (user, *map(rng.choice, (sexes, ages, purchasing_powers))) for user in ids
        ]

    def make_items(ids: list[int]) -> list[tuple]:
        categories = (*range(-1, 14), None)
        shops = (LONG_MAX, 1, 2, None)
        brands = (1, 2, None)
        return [(item, *map(rng.choice, (categories, shops, brands))) for item in ids]

    def make_event_log(num_events: int, first_day: int) -> list[tuple]:
        days = [day for day in range(first_day, 16) if day != 9] + [15, 15]
        events = [
            (
                rng.choice(user_ids[:-4]),
                item_ids[int(rng.random() ** 3 * 60)],
                rng.choice(("pv", "pv", "pv", "fav", "cart", "buy")),
                at(rng.choice(days), rng.choice((0, 12, 23))),
            )
            for _ in range(num_events)
        ]
        edge_cases = [
            (37, -5, "cart", at(first_day) + 3599),
            (37, 130, "pv", at(16) - 1),
            (38, 999, "pv", at(4)),
            (38, 0, "pv", at(15)),
            (500, 0, "buy", at(15)),
            *((1, 159, behavior, at(7)) for behavior in ("pv", "buy", "pv", "buy")),
        ]
        invalid_events = [
            (None, 0, "pv", at(3)),
            (1, None, "pv", at(3)),
            (1, 0, None, at(3)),
            (1, 0, "pv", None),
            (None, None, "PV", -1),
            *((1, 0, behavior, at(0)) for behavior in ("Buy", " pv", "", "点击")),
            *(
                (1, 0, "pv", ts)
                for ts in (-1, at(16), 1_562_284_800_000, LONG_MIN, LONG_MAX)
            ),
        ]
        return events + events[:20] + edge_cases + invalid_events

    def get_arrival_ts(event_id: int, ts: int | None) -> int:
        """Return an arrival time that is days late or within a second of the lateness threshold."""
        return at(16) if event_id % 9 == 0 else (ts or 0) % at(16) + 3599 + event_id % 3

    feed = [
        (n, *event, get_arrival_ts(n, event[3]))
        for n, event in enumerate(make_event_log(250, 0))
    ]
    return {
        "behavior_log": make_event_log(800, 2),
        "shoppers": make_users(user_ids[:10] + user_ids[13:]),
        "item_catalog": make_items(item_ids[:5] + item_ids[7:]),
        "serving_log": make_event_log(250, 3),
        "serving_shoppers": make_users(user_ids[::2] + [39, 777]),
        "serving_catalog": make_items(item_ids[2:] + [-99, 555]),
        "behavior_feed": feed + feed[::7],
        "csv_lines": [
            (line_number, *line)
            for line_number, line in enumerate(_make_delivery_lines())
        ],
    }


def _make_delivery_lines() -> list[tuple[str, str]]:
    lines_by_file = {
        "user_behavior.csv": [
            "\ufeff1,2,pv,3",
            "user_id,item_id,behavior,ts",
            "1,2,pv,3",
            "1,2,pv,3",
            " 007 ,\t-2, cart ,1382399\r",
            "1,2,pv,1382400",
            "1,2,pv,-1",
            "1,2,pv,-0",
            "1,2,PV,3",
            "1,2,pv",
            "1,2,pv,3,",
            "1,,pv,3",
            '"1","2","pv","3"',
            "+1,2,pv,3",
            "1,2,pv,3.0",
            "１,2,pv,3",
            "1,2,pv,3\u2028",
            "1,2,pv,3\r1,2,pv,3",
            f"{'9' * 18},2,buy,3",
            f"{'1' * 19},2,buy,3",
            "",
        ],
        "user.csv": [
            "1,0,25,3",
            "2,1,30,4",
            "01,,,",
            "2,1,1234567890,4",
            ",0,25,3",
            "3,NULL,25,3",
            "-4, 2 ,-1,999999999\r",
            "1;0;25;3",
        ],
        "item.csv": [
            "1,2,3,4",
            "5,6,7,",
            "1,2,3,1234567890123",
            "5,6,7,8,9",
            "x,1,1,1",
        ],
        "USER.CSV": ["9,9,9,9"],
    }
    return [
        (file_name, line)
        for file_name, lines in lines_by_file.items()
        for line in lines
    ]
