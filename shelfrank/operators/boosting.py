"""Gradient boosting for large tables, using one Spark histogram aggregation per tree level.

The algorithm matches MLlib's ``GBTClassifier``: regression trees fit to the log loss gradient,
split by variance reduction at binned thresholds. MLlib accesses several objects per row and level.
Here, rows are cached as columnar blocks with one byte per value, and tasks aggregate one column at
a time. Splits and leaves are derived from the merged histograms, and only those reach the driver.
"""

import math
import operator
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from shelfrank.sources.scratch import materialize, scratch_scope

# Pickle the numeric helpers below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 256
# As in MLlib, bin edges are computed from a bounded sample.
_BIN_EDGE_SAMPLE_ROWS = 20_000

# These four settings affect performance only, not results.
_BATCHES_PER_BLOCK = 8
_HISTOGRAM_LANES = 4
_TREES_PER_CACHE = 5
_TREES_PER_LINEAGE = 50


@dataclass(frozen=True)
class BoostingConfig:
    """Ranker hyperparameters. Each split considers a random subset of the features."""

    rounds: int = 300
    depth: int = 5
    learning_rate: float = 0.1
    seed: int = 1024
    row_share: float = 1.0
    feature_share: float = 0.25
    min_leaf_rows: int = 50
    bins: int = 64


@dataclass
class Node:
    """A tree node with its rows' summed ``weight``, weighted target ``total`` and optional split.

    Bins up to ``edge``, which hold the values up to ``threshold``, go to the left child.
    """

    weight: float = 0.0
    total: float = 0.0
    children: tuple["Node", ...] = ()
    feature: int = -1
    edge: int = -1
    threshold: float = math.nan
    gain: float = -1.0

    @property
    def mean(self) -> float:
        """The node's prediction, or 0 if it has no rows."""
        return self.total / self.weight if self.weight else 0.0


class _Block(NamedTuple):
    """A columnar block of rows, with ``bins`` per feature and labels as ``signs`` of -1 or 1."""

    serial: int
    bins: np.ndarray
    signs: np.ndarray
    copies: np.ndarray
    margins: np.ndarray


def train_boosted_trees(
    examples: DataFrame, size: int, settings: BoostingConfig
) -> list[tuple[float, Node]]:
    """Train gradient-boosted trees and return them as ``(weight, root)`` pairs.

    ``examples`` holds ``size`` materialized rows of ``key``, ``label``, ``copies`` and the features,
    which must be non-null doubles. ``key`` is a hash used to partition and sort the rows, so that
    training is deterministic regardless of input order.
    """
    edges = _compute_bin_edges(examples, size, settings.bins)
    rng = np.random.default_rng(settings.seed % 2**64)
    trees = []
    with scratch_scope():
        base_blocks = _materialize_blocks(examples, edges)
        cached_rdds = []
        try:
            for iteration in range(settings.rounds):
                if iteration % _TREES_PER_CACHE == 0:
                    # Periodically restart from the materialized files to truncate the lineage.
                    if iteration % _TREES_PER_LINEAGE == 0:
                        blocks, num_applied = base_blocks, 0
                    blocks, num_applied = (
                        blocks.map(partial(_update_margins, trees[num_applied:])),
                        iteration,
                    )
                    cached_rdds.append(
                        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                    )
                root = _grow_tree(
                    blocks, trees[num_applied:], iteration, edges, rng, settings
                )
                trees.append((settings.learning_rate if trees else 1.0, root))
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()
    return trees


def _compute_bin_edges(
    examples: DataFrame, size: int, num_bins: int
) -> list[np.ndarray]:
    """Compute weighted quantile bin edges per feature, as midpoints between adjacent values."""
    sample = examples.filter(pmod("key", lit(size)) < _BIN_EDGE_SAMPLE_ROWS).toArrow()
    sample_weights, *columns = (column.to_numpy() for column in sample.columns[2:])
    edges = []
    for column in columns:
        is_finite = np.isfinite(column)
        values, value_indices = np.unique(column[is_finite], return_inverse=True)
        edge_indices = range(len(values) - 1)
        if len(values) > num_bins:
            cum_weights = np.bincount(value_indices, sample_weights[is_finite]).cumsum()
            edge_indices = []
            for index, weight in enumerate((cum_weights[:-1] + cum_weights[1:]) / 2):
                if weight > (len(edge_indices) + 1) * cum_weights[-1] / num_bins:
                    edge_indices.append(index)
        edges.append(((values[:-1] + values[1:]) / 2)[list(edge_indices)])
    return edges


def _materialize_blocks(examples: DataFrame, edges: list[np.ndarray]) -> RDD:
    """Write binned rows to shared files, one per core. Features are binned before the shuffle."""

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.empty((len(batch), len(edges)), np.uint8)
            for feature, column in enumerate(batch.columns[3:]):
                bins[:, feature] = edges[feature].searchsorted(column.to_numpy())
            buffers = [None, pa.py_buffer(bins)]
            binned_rows = pa.Array.from_buffers(
                pa.binary(len(edges)), len(bins), buffers
            )
            yield batch.select([0, 1, 2]).append_column(
                "bins", binned_rows.cast(pa.binary())
            )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(filter(len, batches), _BATCHES_PER_BLOCK):
            table = pa.Table.from_batches(batch_group)
            bins = np.frombuffer(b"".join(table["bins"].to_numpy()), np.uint8).reshape(
                len(table), -1
            )
            columns = bins.T, table["label"].to_numpy(), table["copies"].to_numpy()
            yield pa.record_batch(
                [[column.tobytes()] for column in columns], table.column_names
            )

    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    casts = {"label": expr("tinyint(label)"), "copies": expr("double(copies)")}
    blocks = (
        examples.withColumns(casts)
        .mapInArrow(bin_features, "key long, label byte, copies double, bins binary")
        .repartition(num_partitions, "key")
        .sortWithinPartitions("key", "label", "copies", "bins")
        .select("bins", "label", "copies")
        .mapInArrow(pack_blocks, "bins binary, label binary, copies binary")
        .withColumns(
            {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partitioned = (
        materialize(blocks)
        .repartitionById(num_partitions, "task")
        .sortWithinPartitions("serial")
    )
    return partitioned.rdd.map(_unpack_block)


def _unpack_block(row: Row) -> _Block:
    signs = 2 * np.frombuffer(row.label, np.int8) - 1
    bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(signs))
    return _Block(
        row.serial, bins, signs, np.frombuffer(row.copies), np.zeros(len(signs))
    )


def _grow_tree(
    blocks: RDD,
    pending: Sequence[tuple[float, Node]],
    turn: int,
    edges: list[np.ndarray],
    rng: np.random.Generator,
    settings: BoostingConfig,
) -> Node:
    """Grow the next tree level by level. Block margins do not yet include the ``pending`` trees."""
    root = Node()
    features_per_split = math.ceil(settings.feature_share * len(edges))
    frontier = [root]
    for _ in range(settings.depth):
        feature_subsets = [
            rng.permutation(len(edges))[:features_per_split] for _ in frontier
        ]
        feature_subsets = np.sort(feature_subsets, axis=1)
        histogram_fn = partial(
            _compute_histograms,
            pending,
            turn,
            root,
            frontier,
            feature_subsets,
            settings,
        )
        for node, features, histograms in zip(
            frontier, feature_subsets, blocks.map(histogram_fn).reduce(operator.add)
        ):
            _split_node(node, features, histograms, edges, settings.min_leaf_rows)
        if not (frontier := [child for node in frontier for child in node.children]):
            break
    return root


def _split_node(
    node: Node,
    features: np.ndarray,
    histograms: np.ndarray,
    edges: list[np.ndarray],
    min_rows: int,
) -> None:
    """Split ``node`` in place at the threshold with the largest variance reduction, if any."""
    left = histograms.cumsum(axis=1)
    right = left[:, -1:] - left
    node.weight, node.total = float(left[0, -1].real), float(left[0, -1].imag)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left.imag / left.real - right.imag / right.real
        gains = left.real * right.real * (mean_diff / node.weight) ** 2
    gains[np.minimum(left.real, right.real) < max(min_rows, 1) - 0.5] = 0
    best = np.unravel_index(gains.argmax(), gains.shape)
    # Floating-point summation error gives equal targets a tiny gain, which must not cause a split.
    if gains[best] > (1e-9 * node.mean) ** 2:
        node.feature, node.edge = int(features[best[0]]), int(best[1])
        node.threshold, node.gain = float(edges[node.feature][node.edge]), float(
            gains[best]
        )
        child_stats = complex(left[best]), complex(right[best])
        node.children = tuple(Node(stats.real, stats.imag) for stats in child_stats)


def _compute_histograms(
    pending: Sequence[tuple[float, Node]],
    turn: int,
    root: Node,
    growing: list[Node],
    choices: np.ndarray,
    settings: BoostingConfig,
    block: _Block,
) -> np.ndarray:
    """Sum ``weight + 1j * weight * target`` per node in ``growing``, sampled feature and bin.

    Packing both sums into a complex number accumulates them in a single pass. Adjacent rows update
    separate sub-histograms (lanes) to avoid data-dependency stalls when most rows share a bin.
    """
    targets = block.signs
    weights = block.copies
    num_bins = settings.bins
    if settings.row_share < 1:
        rng = np.random.default_rng([settings.seed % 2**64, turn, block.serial])
        weights = weights * (rng.random(len(weights), np.float32) < settings.row_share)
    if turn:
        targets = (
            4
            * targets
            / (1 + np.exp(2 * targets * _update_margins(pending, block).margins))
        )
    terms = np.empty(len(targets), complex)
    terms.real, terms.imag = weights, weights * targets
    leaf_indices = _assign_leaf_indices(root, block.bins, leaves := [])
    leaf_index_by_id = {id(leaf): index for index, leaf in enumerate(leaves)}
    histograms = np.zeros((*choices.shape, _HISTOGRAM_LANES * num_bins), complex)
    for node, features, node_histograms in zip(growing, choices, histograms):
        row_indices = np.flatnonzero(leaf_indices == leaf_index_by_id[id(node)])
        node_terms = terms.take(row_indices)
        lane_offsets = (row_indices & (_HISTOGRAM_LANES - 1)) * num_bins
        for feature, histogram in zip(features, node_histograms):
            np.add.at(
                histogram,
                block.bins[feature].take(row_indices) + lane_offsets,
                node_terms,
            )
    return histograms.reshape(*choices.shape, _HISTOGRAM_LANES, num_bins).sum(axis=2)


def _update_margins(trees: Sequence[tuple[float, Node]], block: _Block) -> _Block:
    margins = block.margins
    for weight, root in trees:
        leaf_indices = _assign_leaf_indices(root, block.bins, leaves := [])
        margins = margins + np.take(
            [weight * leaf.mean for leaf in leaves], leaf_indices
        )
    return block._replace(margins=margins)


def _assign_leaf_indices(
    node: Node, bins: np.ndarray, leaves: list[Node]
) -> np.ndarray:
    """Append the leaves under ``node`` to ``leaves`` and return each row's leaf index."""
    if not node.children:
        leaves.append(node)
        return np.full(bins.shape[1], len(leaves) - 1, np.uint8)
    left, right = (_assign_leaf_indices(child, bins, leaves) for child in node.children)
    right -= left
    right *= (bins[node.feature] > node.edge).view(np.uint8)
    return np.add(left, right, out=left)
