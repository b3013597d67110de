"""Gradient-boosted tree rankers that predict whether a user will interact with a candidate."""

import json
import math
import warnings
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    rank,
    when,
)

from shelfrank.operators.boosted_models import as_mllib_model
from shelfrank.operators.boosting import MAX_BINS, BoostingConfig, train_boosted_trees
from shelfrank.operators.forest import MAX_DEPTH, Forest
from shelfrank.operators.skew import compute_partition_count
from shelfrank.sources import folders
from shelfrank.sources.scratch import get_checkpoint_root

# MLlib trees do not accept nulls. The sentinel is below every real value, so one split isolates it.
MISSING_VALUE_SENTINEL = -1e18

# Row count at which the cheaper columnar passes outweigh the startup cost of Python tasks.
COLUMNAR_ROWS = 1_000_000
# Each tree level merges one histogram per partition, so a few large partitions are fastest.
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 1_000_000
# MLlib takes the minimum leaf weight as a fraction of the total, which must be below 0.5.
_MAX_LEAF_SHARE = 0.499
_SAMPLED_SCORES_PER_RANGE = 1000

MAIN_BOOSTING_PARAMS = BoostingConfig()
# Shallower trees on subsampled rows, to decorrelate the errors of the two rankers.
SECOND_BOOSTING_PARAMS = BoostingConfig(
    rounds=120, depth=4, seed=2048, row_share=0.8, feature_share=0.5
)


def build_feature_vector(features: Sequence[str]) -> Column:
    """Assemble the ``features`` columns, in order, into an MLlib vector."""
    return array_to_vector(
        expr(f"array({', '.join(map(_fill_missing_sql, features))})")
    )


def _fill_missing_sql(feature: str) -> str:
    return f"coalesce(double(`{feature}`), {MISSING_VALUE_SENTINEL}D)"


@dataclass(frozen=True)
class Ranker:
    """A trained model and its ordered list of feature columns."""

    model: GBTClassificationModel
    features: tuple[str, ...]
    settings: BoostingConfig

    def score(self, rows: DataFrame, output_column: str = "probability") -> DataFrame:
        """Add the predicted probability of label 1. Feature columns are selected by name."""
        if not 0 < self.settings.depth <= MAX_DEPTH:
            return self._score_row_by_row(rows, output_column)
        forest = Forest.of(self.model, self.settings.depth)

        @arrow_udf("double")
        def predict_probability(*columns: pa.Array) -> pa.Array:
            margins = forest.margins(
                [
                    column.fill_null(MISSING_VALUE_SENTINEL).to_numpy()
                    for column in columns
                ]
            )
            return pa.array((1 + np.tanh(margins)) / 2)

        feature_columns = (
            col(f"`{feature}`").cast("double") for feature in self.features
        )
        return rows.select(
            "*", predict_probability(*feature_columns).alias(output_column)
        )

    def _score_row_by_row(self, rows: DataFrame, output_column: str) -> DataFrame:
        param_overrides = {
            self.model.featuresCol: "_features",
            self.model.probabilityCol: "_classes",
            self.model.rawPredictionCol: "",
            self.model.predictionCol: "",
        }
        assembled_df = rows.withColumn("_features", build_feature_vector(self.features))
        scored_df = self.model.transform(assembled_df, param_overrides)
        return scored_df.select(
            *rows.columns, vector_to_array(col("_classes"))[1].alias(output_column)
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's fraction of the total split gain, in descending order."""
        gains = self.model.featureImportances.toArray().tolist()
        return sorted(
            zip(self.features, gains), key=lambda entry: (-entry[1], entry[0])
        )

    def first_rounds(self, spark: SparkSession, rounds: int) -> "Ranker":
        """Truncate the ranker to its first ``rounds`` trees. Boosting never modifies earlier trees."""
        java_model = self.model._java_obj
        truncated_java_model = (
            spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
                java_model.uid(),
                java_model.trees()[:rounds],
                java_model.treeWeights()[:rounds],
                len(self.features),
                2,
            )
        )
        model = GBTClassificationModel(truncated_java_model)
        return Ranker(model, self.features, replace(self.settings, rounds=rounds))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model, its feature list and its settings to a new directory."""
        self.model.write().session(spark).save(f"{folder}/model")
        metadata = {"features": self.features, "settings": asdict(self.settings)}
        folders.write_text(
            spark, f"{folder}/ranker.json", json.dumps(metadata, indent=2)
        )

    @staticmethod
    def is_saved_in(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` is a directory written by :meth:`save`."""
        return "ranker.json" in folders.list_directory(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ranker":
        """Load a ranker written by :meth:`save`."""
        metadata = json.loads(folders.read_text(spark, f"{folder}/ranker.json"))
        model = GBTClassificationModel.read().session(spark).load(f"{folder}/model")
        return cls(
            model, tuple(metadata["features"]), BoostingConfig(**metadata["settings"])
        )


def fit_ranker(
    rows: DataFrame, features: Sequence[str], settings: BoostingConfig
) -> Ranker:
    """Train a ranker to predict ``label`` from ``features``, with ``copies`` as the sample weight.

    Rows are partitioned and sorted by key first, so the model does not depend on input order or
    partitioning. Large tables use the columnar trainer. Otherwise MLlib trains the model, and
    truncates lineage every ten trees using the cluster's checkpoint directory. The two trainers
    differ only in their random sampling.
    """
    spark = rows.sparkSession
    get_checkpoint_root(spark)
    row_count, total_weight = rows.agg(count("*"), F.sum("copies")).first()
    if not row_count:
        warnings.warn(
            "no training rows; the ranker will score all rows alike", stacklevel=2
        )
        rows = _create_placeholder_rows(spark, features)
        row_count = 2
        total_weight = 2
    estimator = GBTClassifier(
        weightCol="copies",
        maxIter=settings.rounds,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(settings.feature_share),
        minWeightFractionPerNode=min(
            (settings.min_leaf_rows - 0.5) / total_weight, _MAX_LEAF_SHARE
        ),
        maxBins=settings.bins,
    )
    supports_columnar = 0 < settings.depth <= MAX_DEPTH and settings.bins <= MAX_BINS
    if row_count >= COLUMNAR_ROWS and supports_columnar:
        feature_exprs = (
            f"{_fill_missing_sql(name)} AS value_{i}" for i, name in enumerate(features)
        )
        train_df = rows.selectExpr(
            "xxhash64(user_id, item_id) AS key", "label", "copies", *feature_exprs
        )
        model = as_mllib_model(
            spark,
            train_boosted_trees(train_df, row_count, settings),
            estimator,
            len(features),
        )
        return Ranker(model, tuple(features), settings)
    num_partitions = max(
        min(
            math.ceil(row_count / _MIN_PARTITION_ROWS),
            spark.sparkContext.defaultParallelism,
        ),
        math.ceil(row_count / _MAX_PARTITION_ROWS),
    )
    train_df = (
        rows.repartition(num_partitions, "user_id", "item_id")
        .sortWithinPartitions("user_id", "item_id")
        .select(build_feature_vector(features).alias("features"), "label", "copies")
        .checkpoint()
    )
    return Ranker(estimator.fit(train_df), tuple(features), settings)


def _create_placeholder_rows(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Create one row per label, with all other columns constant."""
    constants = dict.fromkeys(("user_id", "item_id", "copies", *features), lit(1))
    return spark.range(2).toDF("label").withColumns(constants)


def compute_roc_auc(scored_df: DataFrame, score: str = "probability") -> float | None:
    """Compute the exact ROC AUC, or return ``None`` unless both classes are present.

    Ties count as half a concordant pair. Scores are bucketed into ranges, and each bucket is
    reduced to its own concordant pairs and its positive and negative counts, which give the
    concordant pairs across buckets. Each row is shuffled at most once. ``scored_df`` is read
    several times, so it should be materialized.
    """
    # Adding 0.0 normalizes -0.0 to 0.0, since the two must tie.
    labeled_df = scored_df.filter(col("label").isin(0, 1)).select(
        (col(score).cast("double") + 0.0).alias("score"),
        (col("label") == 1).alias("is_positive"),
    )
    bounds = _compute_range_bounds(labeled_df)
    splits = [-math.inf, *bounds, math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="score", outputCol="range", handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(labeled_df).withColumn(
        "range", expr("coalesce(int(range), -1)")
    )

    # A frequent score becomes a bucket boundary. Its rows all tie, so they are counted without a sort.
    is_on_boundary = coalesce(col("score").isin(bounds), lit(False))
    pos_count = count_if("is_positive")
    neg_count = count_if(~col("is_positive"))
    boundary_stats_df = (
        bucketed_df.filter(is_on_boundary)
        .groupBy(col("range") - 0.5)
        .agg(pos_count, neg_count, pos_count / 2 * neg_count)
    )
    score_window = Window.partitionBy("range").orderBy("score")
    average_rank = (rank().over(score_window) + count("*").over(score_window)) / 2
    bucket_stats_df = (
        bucketed_df.filter(~is_on_boundary)
        .repartitionById(len(splits), "range")
        .withColumn("rank", when(col("is_positive"), average_rank).otherwise(0))
        .groupBy("range")
        .agg(pos_count, neg_count, F.sum("rank") - pos_count / 2 * (pos_count + 1))
    )

    positives = negatives = concordant_pairs = 0
    for _, bucket_positives, bucket_negatives, bucket_concordant_pairs in sorted(
        boundary_stats_df.union(bucket_stats_df).collect()
    ):
        concordant_pairs += bucket_concordant_pairs + bucket_positives * negatives
        positives = positives + bucket_positives
        negatives = negatives + bucket_negatives
    # Round off floating-point summation error so that models that rank equally well tie exactly.
    return (
        round(concordant_pairs / (positives * negatives), 12)
        if positives and negatives
        else None
    )


def _compute_range_bounds(rows: DataFrame) -> list[float]:
    """Return ascending score boundaries for task-sized buckets. They affect performance only."""
    row_count = max(rows.count(), 1)
    num_buckets = compute_partition_count(rows.sparkSession, groups=row_count)
    sample_df = rows.sample(
        min(1.0, _SAMPLED_SCORES_PER_RANGE * num_buckets / row_count), seed=0
    )
    probabilities = [i / num_buckets for i in range(num_buckets)]
    quantiles = sample_df.approxQuantile("score", probabilities, 0.1 / num_buckets)
    return sorted(set(filter(math.isfinite, quantiles))) or [0.0]
