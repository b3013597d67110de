"""Test reports, experiments and streaming jobs on a dataset small enough to verify by hand.

Before day 15, items 10 and 20 co-occur for users 1, 2 and 6, and items 30 and 40 for users 3 and 4.
Of the users active on day 15, only user 5 gets candidates: 20, then 40. The previously unseen items
that day are 50 for user 1, 40 and 60 for user 5, and 20 for user 7. Day 15 itself adds the
co-occurrence pair (20, 50).
"""

import pytest
from pytest import approx

from shelfrank.plans import estimates
from shelfrank.streaming import events, features
from tests.support import at, rows, write_tables

ONE_SIXTH = 1 / 6
EXPECTED_AUDIT_COUNTS = {
    "log_rows": (20, 7),
    "null_field": (1, 0),
    "bad_behavior": (1, 0),
    "bad_ts": (1, 0),
    "valid_rows": (18, 7),
    "repeated_rows": (0, 1),
    "unlisted_user_rows": (0, 1),
    "unlisted_item_rows": (0, 2),
    "idle_users": (1, 1),
    "untouched_items": (0, 2),
}


def test_audience_overlap_requires_min_jaccard_and_min_audience_size(spark, tmp_path):
    audiences = {1: range(10), 2: range(6, 16), 3: range(13, 23), 4: range(9)}
    event_log = [
        (user, item, "pv", 0) for item, users in audiences.items() for user in users
    ]
    overlap_df = estimates.approx_audience_overlap(
        spark, write_tables(tmp_path, behavior_log=event_log * 2)
    )
    assert rows(overlap_df) == [(1, 2, 4, 0.25)]
