"""Tests for ranker accuracy and output invariants."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, explode, expr, lit, when, xxhash64
from pytest import approx
from shelfrank.operators.rankers import (
    BoostingConfig,
    Ranker,
    compute_roc_auc,
    build_feature_vector,
    fit_ranker,
)
from shelfrank.sources.tables import Table
from tests.support import compute_auc, rows

SYNTHETIC_FEATURES = ("signal", "noise", "constant")
FAST_BOOSTING_PARAMS = BoostingConfig(rounds=6, depth=2, feature_share=1.0)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic training data where ``signal`` is null for positives and 0 for negatives."""
    label = (col("id") % 4 == 0).cast("int")
    return spark.range(600).select(
        col("id").alias("user_id"),
        lit(1).alias("item_id"),
        label.alias("label"),
        lit(1).alias("copies"),
        when(label == 0, 0.0).alias("signal"),
        (xxhash64("id") % 100).alias("noise"),
        lit(3).alias("constant"),
    )


@pytest.fixture(scope="module")
def quick_ranker(planted):
    return fit_ranker(planted, SYNTHETIC_FEATURES, FAST_BOOSTING_PARAMS)


def test_ranker_distinguishes_null_from_zero(planted, quick_ranker):
    assert compute_roc_auc(quick_ranker.score(planted)) == 1.0
    assert dict(quick_ranker.importances()) == approx(
        {"signal": 1, "noise": 0, "constant": 0}
    )


def test_reloaded_ranker_resolves_features_by_name(
    spark, planted, quick_ranker, tmp_path
):
    quick_ranker.save(spark, str(tmp_path))
    reloaded = Ranker.load(spark, str(tmp_path))
    assert (reloaded.features, reloaded.settings) == (
        SYNTHETIC_FEATURES,
        FAST_BOOSTING_PARAMS,
    )
    reordered_scores = reloaded.score(planted.select(*reversed(planted.columns)))
    columns = ("user_id", "probability")
    assert rows(reordered_scores, *columns) == rows(
        quick_ranker.score(planted), *columns
    )


def test_truncated_ranker_matches_ranker_trained_for_fewer_rounds(
    spark, planted, quick_ranker
):
    truncated = quick_ranker.first_rounds(spark, 3)
    retrained = fit_ranker(
        planted.repartition(5), SYNTHETIC_FEATURES, truncated.settings
    )
    assert rows(truncated.score(planted)) == rows(retrained.score(planted))


@pytest.mark.parametrize("depth", [1, 5, 8, 9])
def test_batch_scoring_matches_mllib_probabilities(spark, monkeypatch, depth):
    train_df = spark.range(2001).selectExpr(
        "id AS user_id",
        "1 AS item_id",
        "1 AS copies",
        "int(pmod(hash(id), 40) < id % 13 + id % 7) AS label",
        "nullif(id % 13, 3) AS whole",
        "(id % 7 - 3) * 1e-9 AS tiny",
        "xxhash64(id) AS huge",
    )
    config = BoostingConfig(rounds=4, depth=depth, feature_share=1.0, min_leaf_rows=20)
    ranker = fit_ranker(train_df, ["whole", "tiny", "huge"], config)
    # Half-integer values fall exactly on the split thresholds.
    test_df = train_df.withColumn(
        "whole", expr("if(user_id % 50 = 0, double('nan'), whole / 2)")
    )
    mllib_predictions = ranker.model.transform(
        test_df.withColumn("features", build_feature_vector(ranker.features))
    )
    expected = {row.user_id: row.probability[1] for row in mllib_predictions.collect()}
    if depth <= 8:
        monkeypatch.delattr("pyspark.ml.base.Transformer.transform")
    assert dict(rows(ranker.score(test_df), "user_id", "probability")) == approx(
        expected, abs=1e-13
    )


def test_sample_weights_shift_base_rate(planted):
    upweighted = planted.withColumn("copies", 1 + 29 * col("label"))
    assert (
        fit_ranker(upweighted, ["constant"], FAST_BOOSTING_PARAMS)
        .score(upweighted)
        .first()
        .probability
        > 0.8
    )


def test_sample_weights_are_equivalent_to_repeated_rows(planted):
    downsampled = planted.where("label = 1 OR user_id < 53")
    weighted = downsampled.withColumn("copies", 25 - 24 * col("label"))
    repeated = weighted.withColumn("copies", explode(array_repeat(lit(1), "copies")))
    weighted_scores, repeated_scores = (
        rows(
            fit_ranker(train_df, ["signal"], FAST_BOOSTING_PARAMS)
            .score(planted)
            .select("probability")
            .distinct()
        )
        for train_df in (weighted, repeated)
    )
    assert len(weighted_scores) == 2
    np.testing.assert_allclose(weighted_scores, repeated_scores, rtol=1e-9)


def test_empty_training_set_produces_constant_scores(planted):
    with pytest.warns(UserWarning, match="no training rows"):
        ranker = fit_ranker(planted.limit(0), SYNTHETIC_FEATURES, FAST_BOOSTING_PARAMS)
    assert rows(ranker.score(planted).select("probability").distinct()) == [(0.5,)]
    assert {importance for _, importance in ranker.importances()} == {0.0}


def test_auc_counts_ties_as_half_and_is_none_for_single_class(spark):
    scored = spark.createDataFrame(
        [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "label int, probability double"
    )
    assert compute_roc_auc(scored) == 0.875
    assert compute_roc_auc(scored.where("label = 1")) is None


def test_auc_is_exact_across_partitions_without_mllib_evaluator(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.delattr("pyspark.ml.evaluation.Evaluator.evaluate")
    labelled = spark.range(3000).selectExpr("id", "int(id % 7 = 0) AS label")
    scored = labelled.selectExpr(
        "label", "(pmod(hash(id), 80) + 20 * label) / 100 AS probability"
    )
    expected = scored.toPandas()
    assert compute_roc_auc(scored) == approx(
        compute_auc(expected.label, expected.probability), abs=1e-12
    )


def test_auc_writes_no_files_and_is_exact_with_skewed_scores(spark, monkeypatch):
    monkeypatch.delattr("pyspark.sql.readwriter.DataFrameWriter.parquet")
    labelled = spark.range(30_000).selectExpr("id", "int(id % 7 = 0) AS label")
    scored = labelled.selectExpr(
        "label",
        "if(id % 3 = 0, 0.25D, hash(id) % 9000 / 1e4 + label / 10) AS probability",
    )
    expected = scored.toPandas()
    assert compute_roc_auc(scored) == approx(
        compute_auc(expected.label, expected.probability), abs=1e-12
    )
    assert compute_roc_auc(scored.limit(0)) is None


def test_auc_uses_spark_sort_order_for_null_and_special_floats(spark):
    negatives = [None, -np.inf, 0.0, np.inf]
    positives = [-0.0, np.nan]
    records = [(0, score) for score in negatives] + [(1, score) for score in positives]
    scored = spark.createDataFrame(records, "label int, probability double")
    assert compute_roc_auc(scored) == (2.5 + 4) / 8
