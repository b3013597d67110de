"""Interleave sources to target weights with proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks. Block ``j`` of a source with weight
``w`` is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot
is assigned to the released block with the earliest deadline. This meets every deadline, so after
any number ``t`` of slots each source is less than one block away from its target ``w * t``.

Weights, release times, deadlines and slots are all computed in Spark, for any number of sources
and without a sequential pass over the corpus. Weights are exact fractions and are never rounded.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from shelfrank.llm.corpus import deduplicate_by_key, doc_id
from shelfrank.llm.deadlines import JOB, Job, assign_slots, schedule_jobs
from shelfrank.llm.groups import SaltedGroups
from shelfrank.llm.tasks import ROWS_PER_TASK, Batches, map_batches, tuples
from shelfrank.operators.skew import add_row_numbers, compute_partition_count
from shelfrank.sources.scratch import materialize

# Wildcard key in the weights mapping: matches the null source and any unlisted source.
OTHER_SOURCES = "*"
DOCUMENTS_PER_BLOCK = 4
BUDGET_SHARE = 0.8


def compute_balanced_weights(
    docs: DataFrame,
    budget_share: float = BUDGET_SHARE,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Compute the most uniform weights that sample ``budget_share`` of the corpus without repeats.

    Small sources are used in full, and large ones split the remaining budget equally (Chung et al.,
    2023). Returns one ``(source, weight, ratio)`` row per source, including null. ``weight`` is the
    source's share of the slots, since a partial final block occupies a whole slot, and ``ratio`` is
    the same share as an exact fraction string.
    """
    source_sizes = materialize(
        _members(docs).groupBy("source").agg(F.count("*").alias("size"))
    )
    # Safe to collect: n documents yield fewer than sqrt(2 * n) distinct source sizes.
    size_counts = dict(source_sizes.groupBy("size").count().collect())
    remaining_budget = _to_fraction(budget_share) * sum(
        size * count for size, count in size_counts.items()
    )
    blocks_by_size = {}
    remaining_sources = sum(size_counts.values())
    for size, count in sorted(size_counts.items()):
        allocated = min(Fraction(size), remaining_budget / remaining_sources)
        blocks_by_size[size] = (
            math.ceil(allocated / block_documents)
            if allocated == size
            else allocated / block_documents
        )
        remaining_budget = remaining_budget - allocated * count
        remaining_sources = remaining_sources - count
    total_slots = sum(
        blocks_by_size[size] * count for size, count in size_counts.items()
    )
    shares = {
        size: Fraction(num_blocks, total_slots)
        for size, num_blocks in blocks_by_size.items()
    }
    return _with_shares(source_sizes, "size", shares).select(
        "source", "weight", "ratio"
    )


def compute_period_quotas(weights: Mapping[str, float]) -> dict[str, int]:
    """Return each source's block count in the shortest period that matches ``weights`` exactly."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    exact_weights = {name: _to_fraction(weights[name]) for name in sorted(weights)}
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    quotas = {name: int(weight * scale) for name, weight in exact_weights.items()}
    divisor = math.gcd(*quotas.values())
    return {name: quota // divisor for name, quota in quotas.items() if quota}


def earliest_deadline_first(
    quotas: Mapping[str, int],
) -> list[tuple[str, int, int, int]]:
    """Return ``(source, block, release, deadline)`` per slot of a period, breaking ties by name."""
    period = sum(quotas.values())
    jobs = [
        _build_job(source, block, Fraction(quota, period))
        for source, quota in quotas.items()
        for block in range(quota)
    ]
    scheduled = schedule_jobs(sorted(jobs, key=lambda job: job.release))
    return [(job.lane, job.block, job.release, job.deadline) for job, _ in scheduled]


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | DataFrame,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, source, weight, block, release, deadline, slot, position, selected)``.

    ``weights`` gives each source's share of the blocks, either as a mapping by name or as the
    output of :func:`compute_balanced_weights`. The mix ends at the first slot whose source is
    exhausted, and documents before that slot are ``selected``. ``position`` is their sort order; it
    has gaps only after a source's final block, which may be partial.

    Rows are deduplicated by ``doc_id`` and source, and a null id is treated like any other id. A
    null source maps to :data:`OTHER_SOURCES`. Documents from an unweighted source have no slot and
    are not selected. Text and all other columns are ignored. Empty input yields empty output;
    otherwise, a weighted source with no documents raises ``ValueError``.
    """
    is_table = isinstance(weights, DataFrame)
    doc_keys = _members(docs).withColumn(
        "lane", _lane_per_source() if is_table else _lane_for_named_sources(weights)
    )
    doc_keys = materialize(doc_keys)
    lane_sizes = doc_keys.groupBy("lane").agg(F.count("*").alias("size"))
    lanes = (
        _lanes_from_weight_table(lane_sizes, weights)
        if is_table
        else _lanes_from_weight_mapping(lane_sizes, weights)
    )
    slots = _assign_slots(lanes, block_documents)
    end_slot = slots.where("is_empty").agg(F.min("slot")).first()[0] or 0

    shuffle_order = [xxhash64("doc_id", lit(seed)), "doc_id", "source"]
    by_lane = SaltedGroups(doc_keys, "lane", spread_by="doc_id")
    lane_weights = by_lane.summary().join(lanes.select("lane", "weight"), "lane")
    ranked = add_row_numbers(
        materialize(by_lane.attach(lane_weights, "left")),
        shuffle_order,
        "rank",
        by=["lane"],
    )
    with_blocks = ranked.withColumn("block", expr(f"rank div {block_documents:d}"))
    slot = col("slot")
    return with_blocks.join(slots, ["lane", "block"], "left").select(
        "doc_id",
        "source",
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
        (slot * block_documents + col("rank") % block_documents).alias("position"),
        coalesce(slot < end_slot, lit(False)).alias("selected"),
    )


def select_scheduled_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` selected by ``schedule``, with all columns, in schedule order."""
    selected = schedule.where("selected").select(
        struct("doc_id", "source").alias("identity"), "position"
    )
    deduplicated = deduplicate_by_key(docs, doc_id(), _source_column())
    return deduplicated.join(selected, "identity").orderBy("position").select("row.*")


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _members(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), _source_column()).distinct()


def _to_fraction(number: float) -> Fraction:
    """Convert ``number`` to a fraction that round-trips, preferring a simple one such as 1/3."""
    exact = Fraction(float(number))
    simplified = exact.limit_denominator()
    return simplified if float(simplified) == number else exact


def _with_shares(
    df: DataFrame, key: str, shares: Mapping[str | int, Fraction]
) -> DataFrame:
    """Inner-join ``df`` to ``shares`` on ``key``, adding ``weight`` and ``ratio`` columns."""
    columns = {
        key: pa.array(list(shares), to_arrow_type(df.schema[key].dataType)),
        "weight": pa.array(map(float, shares.values()), pa.float64()),
        "ratio": pa.array(map(str, shares.values()), pa.string()),
    }
    return df.join(broadcast(df.sparkSession.createDataFrame(pa.table(columns))), key)


def _lane_per_source() -> Column:
    """Return a non-null key per source, doubling a leading ``*`` to reserve ``*`` for null."""
    return coalesce(regexp_replace("source", r"^\*", "**"), lit(OTHER_SOURCES))


def _lane_for_named_sources(names: Iterable[str]) -> Column:
    return when(col("source").isin(*names), col("source")).otherwise(OTHER_SOURCES)


def _lanes_from_weight_table(lane_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    lanes = materialize(
        weights.withColumn("lane", _lane_per_source()).join(lane_sizes, "lane", "left")
    )
    if (missing := lanes.where(isnull("size")).first()) and not lane_sizes.isEmpty():
        raise ValueError(f"a source has weight but no documents: {missing.source!r}")
    return lanes.where(isnotnull("size"))


def _lanes_from_weight_mapping(
    lane_sizes: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    quotas = compute_period_quotas(weights)
    period = sum(quotas.values())
    shares = {name: Fraction(quota, period) for name, quota in quotas.items()}
    lanes = materialize(_with_shares(lane_sizes, "lane", shares))
    if (
        missing := quotas.keys() - {row.lane for row in lanes.collect()}
    ) and not lane_sizes.isEmpty():
        raise ValueError(
            f"these sources have weight but no documents: {sorted(missing)}"
        )
    return lanes


def _assign_slots(lanes: DataFrame, block_documents: int) -> DataFrame:
    """Assign slots to each lane's blocks and to an empty sentinel block that marks its end."""
    lanes = lanes.withColumn("blocks", expr(f"(size - 1) div {block_documents:d} + 1"))
    num_lanes, total_blocks = lanes.agg(
        F.count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    chunk_start = explode(sequence(lit(0), "blocks", lit(ROWS_PER_TASK)))
    chunks = lanes.select("lane", "ratio", "blocks", chunk_start)
    num_partitions = min(
        1 + total_blocks // ROWS_PER_TASK,
        compute_partition_count(lanes.sparkSession, total_blocks),
    )
    return assign_slots(
        materialize(
            map_batches(chunks.repartition(num_partitions), _generate_jobs, JOB)
        ),
        num_lanes,
    )


def _generate_jobs(batches: Batches) -> Iterator[Iterable]:
    for batch in batches:
        for lane, ratio, num_blocks, chunk_start in tuples(batch):
            share, chunk = Fraction(ratio), range(
                chunk_start, min(chunk_start + ROWS_PER_TASK, num_blocks + 1)
            )
            yield map(
                list,
                zip(
                    *(
                        _build_job(lane, block, share, block == num_blocks)
                        for block in chunk
                    )
                ),
            )


def _build_job(lane: str, block: int, share: Fraction, is_empty: bool = False) -> Job:
    quota, period = share.as_integer_ratio()
    return Job(
        -(-(block + 1) * period // quota),
        lane,
        block,
        block * period // quota,
        is_empty,
    )
