"""Compact encoding of id lists to reduce shuffle size, and aggregation over the encoded lists.

Each list is sorted, delta-encoded and written as varints: seven data bits per byte, with the high
bit as the continuation flag. Unlike shuffle compression, the savings do not depend on the number
of partitions.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sort_array
from pyspark.sql.types import ArrayType, LongType

# Pickle the numeric helpers below by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds memory use per task; does not affect the result.
_LISTS_PER_BATCH = 4096


def pack_id_lists(df: DataFrame, col_name: str) -> DataFrame:
    """Encode the integer array column ``col_name`` as binary. Arrays and ids must be non-null."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                batch.schema.get_field_index(col_name), col_name, _pack(batch[col_name])
            )

    array_type = ArrayType(LongType(), df.schema[col_name].dataType.containsNull)
    sorted_df = df.withColumn(col_name, sort_array(col(col_name).cast(array_type)))
    return sorted_df.mapInArrow(
        pack_batches, df.withColumn(col_name, lit(None).cast("binary")).schema
    )


def sum_partner_weights(lists_df: DataFrame) -> DataFrame:
    """Sum ``weight`` by ``item_id``, ``lane`` and ``partner`` within each partition.

    ``lists_df`` has packed ``partners`` and a per-item ``floor`` threshold that totals in lane 0
    must exceed. Output is sorted within each partition. A task holds only one batch of lists and
    the partial totals of one lane in memory.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_totals = []
        for batch in batches:
            for start in range(0, len(batch), _LISTS_PER_BATCH):
                chunk = batch.slice(start, _LISTS_PER_BATCH)
                partners = _unpack(chunk["partners"])
                parent_rows = chunk.drop_columns("partners").take(
                    partners.value_parent_indices()
                )
                if not len(parent_rows):
                    continue
                pairs = parent_rows.append_column("partner", partners.flatten())
                totals, last_lane_start = _sum_by_lane(
                    pa.concat_batches([*partial_totals, pairs])
                )
                yield _filter_above_floor(totals.slice(0, last_lane_start))
                partial_totals = [totals.slice(last_lane_start)]
        yield from map(_filter_above_floor, partial_totals)

    sorted_df = lists_df.sortWithinPartitions("item_id", "lane")
    template_df = lists_df.drop("partners").withColumn(
        "partner", lit(None).cast("long")
    )
    partner_col = col("partner").cast(lists_df.schema["item_id"].dataType)
    return sorted_df.mapInArrow(sum_batches, template_df.schema).withColumn(
        "partner", partner_col
    )


def _sum_by_lane(pairs: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
    """Sum pairs sorted by item and lane, returning the totals and the last lane's start index."""
    item, lane, partner, weight = (
        pairs[name].to_numpy() for name in ("item_id", "lane", "partner", "weight")
    )
    run_ids = _prefix_sums(
        ((item[1:] != item[:-1]) | (lane[1:] != lane[:-1])).astype(np.int64)
    )
    keys = run_ids * len(pairs) + np.unique(partner, return_inverse=True)[1]
    order = keys.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    sums = np.add.reduceat(weight[order], starts)
    weight_idx = pairs.schema.get_field_index("weight")
    totals = pairs.take(order[starts]).set_column(
        weight_idx, pairs.field(weight_idx), pa.array(sums)
    )
    return totals, int(run_ids[starts].searchsorted(run_ids[-1]))


def _filter_above_floor(totals: pa.RecordBatch) -> pa.RecordBatch:
    lane, weight, floor = (
        totals[name].to_numpy() for name in ("lane", "weight", "floor")
    )
    return totals.filter(pa.array((lane > 0) | (weight > floor)))


def _pack(lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy().view(np.uint64)
    lengths = lists.value_lengths().to_numpy()
    list_offsets = _prefix_sums(lengths)
    deltas = np.diff(ids, prepend=np.uint64(0))
    list_starts = list_offsets[:-1][lengths > 0]
    deltas[list_starts] = ids[list_starts]
    varint_sizes = np.ones(len(deltas), np.int32)
    for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        varint_sizes += deltas >= 2**bits
    byte_offsets = _prefix_sums(varint_sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(deltas):
        has_more = deltas > 127
        data[positions] = deltas.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        remaining = np.flatnonzero(has_more)
        deltas = deltas.take(remaining) >> 7
        positions = positions.take(remaining) + 1
    buffers = [None, pa.py_buffer(byte_offsets[list_offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def _unpack(packed: pa.Array) -> pa.Array:
    blobs = packed.to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(blobs), np.uint8)
    ends = np.flatnonzero(data < 128)
    deltas = data.take(ends).astype(np.uint64)
    varint_sizes = np.diff(ends, prepend=-1)
    for lookback in range(1, varint_sizes.max(initial=0)):
        remaining = np.flatnonzero(varint_sizes > lookback)
        deltas[remaining] = (deltas.take(remaining) << 7) | (
            data.take(ends.take(remaining) - lookback) & 127
        )
    list_offsets = ends.searchsorted(
        _prefix_sums(np.fromiter(map(len, blobs), np.int64))
    )
    sums = _prefix_sums(deltas)
    ids = sums[1:] - np.repeat(sums[list_offsets[:-1]], np.diff(list_offsets))
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), ids.view(np.int64))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, dtype=values.dtype, out=sums[1:])
    return sums
