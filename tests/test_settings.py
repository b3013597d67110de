"""Tests that workspace settings apply to its stages and cannot change once a stage is persisted."""

import json

import pytest

from shelfrank.plans import features
from shelfrank.plans.workspace import StaleWorkspaceError, Workspace
from tests.support import rows


@pytest.fixture
def work_with(tmp_path):
    def write_settings(**settings) -> str:
        (tmp_path / "settings.json").write_text(json.dumps(settings))
        return str(tmp_path)

    return write_settings


def test_recent_window_is_read_from_settings(spark, small_shop, work_with):
    affinity = features.build_affinity_features(
        spark, small_shop, work_with(recent_days=[5, 2])
    )
    assert rows(
        affinity.filter("user_id = 2 AND dimension = 'category'"), "count_5days"
    ) == [(3,)]


def test_changing_settings_after_stage_is_persisted_raises(
    spark, small_shop, work_with
):
    features.build_recency_features(spark, small_shop, work_with())
    features.build_recency_features(spark, small_shop, work_with(recent_days=[4, 1]))
    with pytest.raises(StaleWorkspaceError, match="settings"):
        features.build_recency_features(spark, small_shop, work_with(min_support=3.0))


def test_unknown_setting_is_rejected(spark, small_shop, work_with):
    with pytest.raises(TypeError, match="min_suport"):
        Workspace(spark, small_shop, work_with(min_suport=3.0))
