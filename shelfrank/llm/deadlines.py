"""Exact, parallel earliest-deadline-first (EDF) scheduling of jobs that take one slot each.

Jobs are sorted by release time and split into *spans*, each scheduled by one task. That task needs
to know which earlier jobs are still queued. The queue length depends only on the release times,
and a shrinking queue retains its least urgent jobs. The backlog can therefore be reconstructed from
the earlier jobs that are not yet due, given each one's *capacity* (the ``room`` column): the
minimum queue length since its release.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfrank.llm.tasks import Batches, map_batches, tuples
from shelfrank.operators.skew import add_row_numbers
from shelfrank.sources.scratch import materialize, releases_scratch

JOB = "deadline long, lane string, block long, release long, is_empty boolean"
JOBS_PER_SPAN = 1024


class Job(NamedTuple):
    """A request to schedule one block of a lane. Jobs sort by earliest deadline first."""

    deadline: int
    lane: str
    block: int
    release: int
    is_empty: bool


class _Span(NamedTuple):
    start: int
    idle_before: int
    first_queue: int
    shortest_queue: int


def schedule_jobs(
    arrivals: Iterable[Job], start: int = 0, stop: float = math.inf
) -> Iterator[tuple[Job, int]]:
    """Yield ``(job, slot)`` for slots in ``[start, stop)``, given jobs sorted by release time."""
    ready_queue, slot = [], start
    for job in chain(arrivals, [None]):
        while ready_queue and slot < (job.release if job else stop):
            yield heapq.heappop(ready_queue), slot
            slot += 1
        if job:
            slot = max(slot, job.release)
            heapq.heappush(ready_queue, job)


@releases_scratch
def assign_slots(jobs: DataFrame, lanes: int) -> DataFrame:
    """Return ``jobs`` with the ``slot`` that :func:`schedule_jobs` assigns to each job.

    ``jobs`` should be materialized, and ``lanes`` is the number of lanes. All deadlines must be
    feasible. A task holds one span plus the jobs that may be pending at its start, at most two per
    lane in a proportionate-fair schedule.
    """
    span_size = max(JOBS_PER_SPAN, lanes, math.isqrt(jobs.count()))
    ranked_df = add_row_numbers(jobs, ["release", "lane", "block"], "rank")
    ranked_df = materialize(
        ranked_df.selectExpr(f"rank div {span_size:d} AS span", "rank", *Job._fields)
    )
    span_stats_df = ranked_df.groupBy("span").agg(
        F.min("release"), F.max(col("release") - col("rank"))
    )
    spans, idle_slots = [], 0
    for span, start, max_lead in sorted(span_stats_df.collect()):
        spans.append(
            _Span(
                start,
                idle_slots,
                max(0, idle_slots + span * span_size - start),
                max(0, idle_slots - max_lead),
            )
        )
        idle_slots = max(idle_slots, max_lead)
    distributed_df = map_batches(
        _partition_by_span(ranked_df),
        partial(_distribute_jobs, spans=spans),
        f"span long, rank long, room long, {JOB}",
    )
    return map_batches(
        _partition_by_span(distributed_df),
        partial(_schedule_spans, spans=spans),
        f"{JOB}, slot long",
    )


def _partition_by_span(jobs: DataFrame) -> DataFrame:
    return jobs.repartition("span").sortWithinPartitions("span", "rank")


def _group_by_span(batches: Batches) -> Iterator[tuple[int, Iterator[tuple]]]:
    return groupby(chain.from_iterable(map(tuples, batches)), itemgetter(0))


def _distribute_jobs(batches: Batches, spans: list[_Span]) -> Iterator[Iterable]:
    """Emit each job to its own span and, with its capacity, to later spans it may be queued in."""
    for span, rows in _group_by_span(batches):
        arrivals, idle_slots = [], spans[span].idle_before
        for _, rank, *fields in rows:
            job = Job(*fields)
            idle_slots = max(idle_slots, job.release - rank)
            arrivals.append((rank, job, idle_slots + rank - job.release))
        output_rows, min_queue_len = [], math.inf
        for rank, job, queue_len in reversed(arrivals):
            output_rows.append((span, rank, None, *job))
            capacity = min_queue_len
            min_queue_len = min(min_queue_len, queue_len)
            for later_span in range(span + 1, len(spans)):
                capacity = min(capacity, spans[later_span].first_queue)
                if not capacity or job.deadline <= spans[later_span].start:
                    break
                output_rows.append((later_span, rank, capacity, *job))
                capacity = min(capacity, spans[later_span].shortest_queue)
        yield map(list, zip(*output_rows))


def _schedule_spans(batches: Batches, spans: list[_Span]) -> Iterator[Iterable]:
    span_starts = [*(span.start for span in spans), math.inf]
    for span, rows in _group_by_span(batches):
        backlog, arrivals = [], []
        for _, _, capacity, *fields in rows:
            if capacity is None:
                arrivals.append(Job(*fields))
                continue
            heapq.heappush(backlog, Job(*fields))
            while len(backlog) > capacity:
                heapq.heappop(backlog)
        scheduled = schedule_jobs(
            backlog + arrivals, span_starts[span], span_starts[span + 1]
        )
        yield map(list, zip(*((*job, slot) for job, slot in scheduled)))
