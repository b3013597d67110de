"""Test random-projection nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from shelfrank.llm.kd_tree import IncrementalNeighbourSearch
from shelfrank.llm.nearest import IndexPartition, ProjectedIndex, chi_square_quantile
from tests.llm.samples import add_conflicting_columns
from tests.support import rows


def make_table(spark, records):
    embeddings_df = spark.createDataFrame(
        list(records), "vec_id long, embedding array<double>"
    )
    return add_conflicting_columns(embeddings_df)


def test_recall_across_many_cells_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    embeddings_df = make_table(spark, enumerate(vectors.tolist()))
    index = ProjectedIndex(embeddings_df, cell_vectors=100)
    result_pdf = index.search(embeddings_df.where("vec_id % 50 = 0")).toPandas()
    recalls = []
    for query_id, neighbours in result_pdf.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        expected_ids = np.argsort(distances, kind="stable")[:10].tolist()
        assert (
            neighbours["rank"].tolist() == list(range(1, 11))
            and neighbours.score.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            neighbours.score, distances[neighbours.vec_id], rtol=1e-14
        )
        assert query_id % 3 or neighbours.vec_id.tolist() == expected_ids
        recalls.append(neighbours.vec_id.isin(expected_ids).mean())
    assert len(recalls) == 60 and np.mean(recalls) >= 0.95


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_records = [
        (0, [1.0, 1.0]),
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (4, [2.0, 1.0]),
        (3, [4.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    embeddings_df = make_table(
        spark, [*valid_records, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    result_df = ProjectedIndex(embeddings_df).search(
        embeddings_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert rows(result_df) == [(0, 1, 4, 1.0), (0, 2, 5, 1.0), (0, 3, 3, 5.0)]


@pytest.mark.parametrize("records", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_empty_result_without_neighbours(spark, records):
    embeddings_df = make_table(spark, records)
    assert ProjectedIndex(embeddings_df).search(embeddings_df).isEmpty()


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(1).normal(size=(500, 3)).round(1)
    squared_distances = np.square(points - points[7]).sum(axis=1)
    batches = list(
        IncrementalNeighbourSearch(points, leaf_size=8).nearest_first(
            points[7], step=16
        )
    )
    indices = np.concatenate([batch for batch, _ in batches])
    assert (
        sorted(indices) == list(range(500))
        and np.diff(squared_distances[indices]).min() > -1e-12
    )
    for num_yielded, (_, lower_bound) in zip(
        np.cumsum([len(batch) for batch, _ in batches]), batches
    ):
        assert (squared_distances[indices[num_yielded:]] >= lower_bound - 1e-12).all()


def test_early_termination_skips_most_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(80, 32)).repeat(100, axis=0) + rng.normal(size=(8000, 32)) / 10
    )
    partition = IndexPartition(np.arange(8000), vectors, rng.normal(size=(32, 12)))
    actual_ids, _ = partition.search(
        0, vectors[0], math.inf, 10, chi_square_quantile(0.98, 12)
    )
    expected_ids = np.argsort(np.linalg.norm(vectors - vectors[0], axis=1))[1:11]
    assert actual_ids.tolist() == expected_ids.tolist() and partition.verified < 800


@pytest.mark.parametrize(
    ("probability", "freedom", "value"),
    [(0.95, 1, 3.841), (0.99, 12, 26.217), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles(probability, freedom, value):
    assert chi_square_quantile(probability, freedom) == pytest.approx(value, abs=1e-3)
