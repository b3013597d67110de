"""Test that columnar gradient boosting trains the same model as MLlib."""

from dataclasses import replace

import pytest
from pytest import approx

from shelfrank.operators import boosting, rankers
from shelfrank.operators.rankers import BoostingConfig, Ranker, fit_ranker
from tests.support import assert_tables_equal, rows

FEATURES = ("whole", "tiny", "huge", "constant")
NO_SAMPLING_PARAMS = BoostingConfig(rounds=7, depth=3, feature_share=1.0)


@pytest.fixture(scope="module")
def examples(spark):
    return spark.range(3001).selectExpr(
        "id AS user_id",
        "1 AS item_id",
        "1 + id % 3 AS copies",
        "int(pmod(hash(id), 40) < id % 13 + id % 7) AS label",
        "nullif(id % 13, 3) AS whole",
        "(id % 7 - 3) * 1e-9 AS tiny",
        "xxhash64(id) AS huge",
        "3 AS constant",
    )


def disable_estimator_fit(monkeypatch) -> None:
    monkeypatch.setattr(rankers, "COLUMNAR_ROWS", 0)
    monkeypatch.delattr("pyspark.ml.base.Estimator.fit")


def test_model_matches_mllib_without_subsampling(
    spark, examples, monkeypatch, tmp_path
):
    expected = fit_ranker(examples, FEATURES, NO_SAMPLING_PARAMS)
    disable_estimator_fit(monkeypatch)
    fit_ranker(examples, FEATURES, NO_SAMPLING_PARAMS).save(spark, str(tmp_path))
    actual = Ranker.load(spark, str(tmp_path))
    assert_tables_equal(actual.score(examples), expected.score(examples))
    assert dict(actual.importances()) == approx(dict(expected.importances()))
    assert (actual.model.getNumTrees, actual.model.getMaxDepth()) == (7, 3)


def test_model_is_independent_of_partitioning_and_caching(examples, monkeypatch):
    disable_estimator_fit(monkeypatch)
    config = replace(NO_SAMPLING_PARAMS, feature_share=0.5)
    expected = fit_ranker(examples, FEATURES, config)
    monkeypatch.setattr(boosting, "_TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 4)
    actual = fit_ranker(examples.repartition(3), FEATURES, config)
    assert rows(actual.score(examples)) == rows(expected.score(examples))


def test_subsamples_rows_independently_per_tree(examples, monkeypatch):
    config = replace(NO_SAMPLING_PARAMS, rounds=3, row_share=0.8)
    train_df = examples.selectExpr(
        "huge AS key", "label", "1 AS copies", "double(tiny)"
    )
    roots = [root for _, root in boosting.train_boosted_trees(train_df, 3001, config)]
    assert [root.weight for root in roots] == approx([2400] * 3, abs=80)
    assert len({root.weight for root in roots}) > 1
    assert all(
        root.weight == sum(child.weight for child in root.children) for root in roots
    )
    disable_estimator_fit(monkeypatch)
    assert (
        rankers.compute_roc_auc(fit_ranker(examples, FEATURES, config).score(examples))
        > 0.65
    )
