"""Approximate Euclidean nearest neighbour search using random projections (Sun et al., 2014).

Vectors are projected onto ``m`` Gaussian directions. These projections are 2-stable: the squared
projected distance equals the true squared distance times a chi-square variable with ``m`` degrees
of freedom. A search reads candidates from a kd-tree in order of projected distance and verifies
each against the original vectors. It terminates once any vector closer than the current k-th
neighbour would have been seen with probability ``confidence``, which is therefore a lower bound on
the probability of finding each true neighbour.

The top levels of the tree partition the vectors into cells, and each cell's subtree is built in the
task that searches it. A query searches its home cell first. The same test, applied to the distance
found there, determines which other cells must be probed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from shelfrank.llm.arrays import offsets_of, runs
from shelfrank.llm.kd_tree import (
    KdTree,
    IncrementalNeighbourSearch,
    depth_for_leaf_size,
)
from shelfrank.llm.tasks import Batches, broadcast_with_size_check, map_batches
from shelfrank.operators.skew import compute_partition_count, top_k_per_group
from shelfrank.sources.scratch import materialize

NUM_NEIGHBOURS = 10
NUM_PROJECTIONS = 12
CONFIDENCE = 0.98
VECTORS_PER_CELL = 8192
MAX_SAMPLE_VECTORS = 1 << 16

_VECTORS_PER_LEAF = 256
_VERIFY_BATCH_SIZE = 512
_SAMPLES_PER_CELL = 16
_QUERY_BATCH_SIZE = 256


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``."""

    def cdf(value: float) -> float:
        exponents = (
            degrees_of_freedom / 2 + term
            for term in range(4 * degrees_of_freedom + 200)
        )
        log_terms = (
            n * math.log(value / 2) - value / 2 - math.lgamma(n + 1) for n in exponents
        )
        return math.fsum(map(math.exp, log_terms))

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the valid ``(vec_id, embedding)`` rows as double-precision ``(vec_id, vector)``.

    A row is dropped if its id is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite component. Duplicate ids keep the vector that sorts first.
    """
    vectors = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("vector", lambda component: component != 0)
    valid_vectors = vectors.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True)
class _IndexLayout:
    directions: np.ndarray
    top: KdTree

    def project(self, batch: pa.RecordBatch) -> np.ndarray:
        return _to_matrix(batch) @ self.directions


class ProjectedIndex:
    """Nearest neighbour index over the valid vectors of the most common dimension in ``df``.

    See :func:`select_valid_vectors` for the validity rules. The top-level splits are fitted on a
    sample of at most ``sample_vectors`` vectors. A cell with more than about ``cell_vectors``
    vectors, for example due to duplicates, is hash-partitioned into parts that are all searched.
    ``df`` may be empty, and its other columns are ignored.
    """

    def __init__(
        self,
        df: DataFrame,
        projections: int = NUM_PROJECTIONS,
        cell_vectors: int = VECTORS_PER_CELL,
        sample_vectors: int = MAX_SAMPLE_VECTORS,
        seed: int = 0,
    ):
        spark = df.sparkSession
        vectors = materialize(select_valid_vectors(df))
        length_counts = vectors.groupBy(size("vector").alias("length")).count()
        self._length, num_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        vectors = vectors.filter(size("vector") == self._length)

        directions = np.random.default_rng(seed).standard_normal(
            (self._length, projections)
        )
        depth = min(
            depth_for_leaf_size(num_vectors, cell_vectors),
            depth_for_leaf_size(sample_vectors, _SAMPLES_PER_CELL),
        )
        sample_size = min(sample_vectors, 4 * _SAMPLES_PER_CELL << depth)
        top_tree = KdTree(
            _sample_projections(vectors, directions, sample_size, num_vectors), depth
        )
        self._layout = broadcast_with_size_check(
            spark, _IndexLayout(directions, top_tree)
        )

        with_cells = materialize(self._placed(vectors))
        # Safe to broadcast: at most one row per cell, so the sample size limit bounds this table.
        num_parts = ceil(count("*") / (1.25 * cell_vectors)).cast("int").alias("parts")
        self._parts = broadcast(materialize(with_cells.groupBy("cell").agg(num_parts)))
        self._members = self._in_one_part(with_cells)
        self._tasks = max(
            compute_partition_count(spark), num_vectors // (8 * cell_vectors)
        )

    def search(
        self,
        queries: DataFrame,
        k: int = NUM_NEIGHBOURS,
        confidence: float = CONFIDENCE,
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` matches per valid query.

        ``queries`` has the same columns as the indexed table, and a query never matches its own id.
        ``score`` is the exact distance, with ties broken by the smaller ``vec_id``. A query returns
        all other vectors if there are fewer than ``k``, and none if its dimension differs.
        """
        stretch = chi_square_quantile(
            confidence, self._layout.value.directions.shape[1]
        )
        valid_queries = select_valid_vectors(queries).filter(
            size("vector") == self._length
        )
        home_probes = materialize(self._in_one_part(self._placed(valid_queries)))
        home_matches = materialize(
            self._visit(home_probes.withColumn("bound", lit(math.inf)), k, stretch)
        )

        kth_squared_distance = when(count("*") == k, F.max("squared")).alias("bound")
        bounds = home_matches.groupBy(col("query_id").alias("vec_id")).agg(
            kth_squared_distance
        )
        bounded_queries = home_probes.join(bounds, "vec_id", "left").fillna(
            math.inf, "bound"
        )
        candidate_cells = map_batches(
            bounded_queries.select("vec_id", "vector", "bound", "cell", "part"),
            partial(_find_candidate_cells, layout=self._layout, stretch=stretch),
            "vec_id long, vector array<double>, bound double, "
            "home int, home_part int, cells array<int>",
        )
        remaining_probes = (
            candidate_cells.withColumn("cell", explode("cells"))
            .join(self._parts, "cell")
            .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
            .filter((col("cell") != col("home")) | (col("part") != col("home_part")))
        )
        matches = home_matches.unionByName(self._visit(remaining_probes, k, stretch))
        scored = matches.withColumn("score", sqrt("squared"))
        ranked = top_k_per_group(scored, "query_id", ["score", "vec_id"], k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _placed(self, vectors: DataFrame) -> DataFrame:
        assign_cells = partial(_assign_cells, layout=self._layout)
        return map_batches(
            vectors, assign_cells, "vec_id long, vector array<double>, cell int"
        )

    def _in_one_part(self, with_cells: DataFrame) -> DataFrame:
        part = pmod(F.hash("vec_id"), "parts").alias("part")
        return with_cells.join(self._parts, "cell", "left").select(
            "cell", part, "vec_id", "vector"
        )

    def _visit(self, probes: DataFrame, k: int, stretch: float) -> DataFrame:
        """Search one part at a time per task, streaming its queries (rows with a ``bound``)."""
        queries = probes.select(*self._members.columns, "bound").filter(
            isnotnull("part")
        )
        combined = self._members.unionByName(queries, allowMissingColumns=True)
        partitioned = combined.repartition(self._tasks, "cell", "part")
        return map_batches(
            partitioned.sortWithinPartitions("cell", "part", isnotnull("bound")),
            partial(_search_partitions, layout=self._layout, k=k, stretch=stretch),
            "query_id long, vec_id long, squared double",
        )


class IndexPartition:
    """A partition of the indexed vectors, with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._directions = directions
        self._browser = IncrementalNeighbourSearch(
            vectors @ directions, _VECTORS_PER_LEAF
        )
        self.verified = 0

    def search(
        self, query_id: int, query: np.ndarray, bound: float, k: int, stretch: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and squared distances of the top ``k`` found within the squared ``bound``."""
        ids, sq_distances = self._ids[:0], np.empty(0)
        point = query @ self._directions
        for candidates, next_sq_distance in self._browser.nearest_first(
            point, _VERIFY_BATCH_SIZE
        ):
            self.verified += len(candidates)
            diffs = self._vectors[candidates] - query
            exact_sq_distances = np.vecdot(diffs, diffs)
            if (
                is_match := (exact_sq_distances <= bound)
                & (self._ids[candidates] != query_id)
            ).any():
                ids = np.append(ids, self._ids[candidates[is_match]])
                sq_distances = np.append(sq_distances, exact_sq_distances[is_match])
                top_k = np.lexsort((ids, sq_distances))[:k]
                ids = ids[top_k]
                sq_distances = sq_distances[top_k]
                bound = sq_distances[-1] if len(top_k) == k else bound
            if next_sq_distance > _squared_search_radius(point, bound, stretch):
                break
        return ids, sq_distances


def _squared_search_radius(point: np.ndarray, bound: float, stretch: float) -> float:
    """Return the squared projected distance beyond which the chi-square test stops the search.

    The small tolerance covers rounding error, which can give identical vectors different
    projections.
    """
    return stretch * bound + 1e-20 * (point @ point)


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _sample_projections(
    vectors: DataFrame, directions: np.ndarray, sample_size: int, num_vectors: int
) -> np.ndarray:
    def project(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield batch["draw"], list(_to_matrix(batch) @ directions)

    with_sample_key = vectors.withColumn("draw", xxhash64("vec_id") / 2.0**64 + 0.5)
    oversampled = with_sample_key.filter(col("draw") * num_vectors <= 2 * sample_size)
    points = map_batches(oversampled, project, "draw double, point array<double>")
    sample = [row.point for row in points.orderBy("draw").take(sample_size)]
    return np.reshape(sample, (-1, directions.shape[1]))


def _assign_cells(batches: Batches, layout: Broadcast) -> Iterator[tuple]:
    for batch in batches:
        yield *batch.columns, layout.value.top.leaf_of(layout.value.project(batch))


def _find_candidate_cells(
    batches: Batches, layout: Broadcast, stretch: float
) -> Iterator[tuple]:
    top_tree = layout.value.top
    for input_batch in batches:
        for start in range(0, input_batch.num_rows, _QUERY_BATCH_SIZE):
            batch = input_batch.slice(start, _QUERY_BATCH_SIZE)
            cells = [
                np.flatnonzero(
                    top_tree.gaps_to_leaves(point)
                    <= _squared_search_radius(point, bound, stretch)
                )
                for point, bound in zip(
                    layout.value.project(batch), batch["bound"].to_numpy()
                )
            ]
            offsets = offsets_of(list(map(len, cells)))
            yield *batch.columns, pa.ListArray.from_arrays(
                offsets, np.concatenate(cells)
            )


def _search_partitions(
    batches: Batches, layout: Broadcast, k: int, stretch: float
) -> Iterator[tuple]:
    chunks = (batch[rows] for batch in batches for rows in runs(_section_ids(batch)))
    for section_id, section_batches in groupby(
        chunks, lambda chunk: _section_ids(chunk[:1]).item()
    ):
        if section_id % 2 == 0:
            indexed_rows = pa.concat_batches(list(section_batches))
            continue
        partition = IndexPartition(
            indexed_rows["vec_id"].to_numpy(),
            _to_matrix(indexed_rows),
            layout.value.directions,
        )
        for batch in section_batches:
            query_ids = batch["vec_id"].to_numpy()
            queries = zip(query_ids, _to_matrix(batch), batch["bound"].to_numpy())
            ids, sq_distances = zip(
                *(partition.search(*query, k, stretch) for query in queries)
            )
            counts = list(map(len, ids))
            yield query_ids.repeat(counts), np.concatenate(ids), np.concatenate(
                sq_distances
            )


def _section_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return an even id for each part's indexed vectors and the next odd id for its queries."""
    part_key = (
        batch["cell"].to_numpy().astype(np.int64) << 32 | batch["part"].to_numpy()
    )
    return 2 * part_key + batch["bound"].is_valid().to_numpy(zero_copy_only=False)
