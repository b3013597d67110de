"""Test that each source stays within one block of its target share throughout the mix."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import deadlines, mixing
from tests.llm.samples import documents, generate_text
from tests.support import rows


def make_corpus(spark, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, None, None, source) for n, source in enumerate(sources)]
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.sampled_from("abcdefgh"), st.integers(1, 60), min_size=1))
def test_blocks_meet_deadlines_and_lag_stays_under_one_block(quotas):
    period = sum(quotas.values())
    block_counts = Counter()
    slots = mixing.earliest_deadline_first(quotas)
    for slot, (source, block, release, deadline) in enumerate(slots):
        assert release <= slot < deadline and block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] * period - quotas[s] * (slot + 1)) < period
            for s in quotas
        )
    assert block_counts == quotas


def test_mix_matches_sequential_schedule_and_stops_at_first_exhausted_source(spark):
    sizes = {"web": 500, "books": 61, "code": 90, "spam": 5}
    weights = {"web": 5, "books": 3, "code": 2}
    block_counts, expected = Counter(), []
    while True:
        released = [
            s for s in weights if block_counts[s] * 10 // weights[s] <= len(expected)
        ]
        source = min(
            released, key=lambda s: (-(-(block_counts[s] + 1) * 10 // weights[s]), s)
        )
        if (remaining := sizes[source] - 2 * block_counts[source]) <= 0:
            break
        expected.append((len(expected), source, min(remaining, 2)))
        block_counts[source] += 1

    docs_df = make_corpus(spark, **sizes)
    schedule_df = mixing.schedule_sources(docs_df, weights, block_documents=2)
    assert (
        rows(schedule_df.filter("selected").groupBy("slot", "source").count())
        == expected
    )
    assert (
        rows(schedule_df.filter("slot IS NULL"), "source", "selected")
        == [("spam", False)] * 5
    )
    assert rows(schedule_df) == rows(
        mixing.schedule_sources(docs_df.repartition(5), weights, 2)
    )
    mixed_df = mixing.select_scheduled_documents(docs_df, schedule_df)
    assert mixed_df.columns == docs_df.columns
    expected_sources = [source for _, source, count in expected for _ in range(count)]
    assert [row.source for row in mixed_df.collect()] == expected_sources


def test_balanced_weights_fully_include_small_sources(spark):
    docs_df = make_corpus(spark, huge=1500, large=798, small=200, x=1, y=1)
    weights = dict(
        rows(
            mixing.compute_balanced_weights(docs_df, 0.4, block_documents=1),
            "source",
            "weight",
        )
    )
    expected = {"x": 0.001, "y": 0.001, "small": 0.2, "large": 0.399, "huge": 0.399}
    assert weights == pytest.approx(expected)


def test_keeps_thousands_of_small_sources_and_downsamples_largest(spark):
    sizes = {"hot": 6500, None: 3, "*": 2, **{f"s{n}": 1 + n % 12 for n in range(2000)}}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs_df = documents(
        spark, [(n, None, None, source) for n, source in enumerate(sources)]
    )
    schedule = mixing.schedule_sources(
        docs_df, mixing.compute_balanced_weights(docs_df)
    ).collect()
    selected_counts = Counter(row.source for row in schedule if row.selected)
    assert abs(selected_counts.pop("hot") - (sizes.pop("hot") - 0.2 * len(sources))) < 4
    assert selected_counts == sizes
    assert all(row.release <= row.slot < row.deadline for row in schedule)
    assert len({row.position for row in schedule}) == len(sources)

    slots = {}
    escaped_sources = {None: "*", "*": "**"}
    for row in filter(lambda row: row.selected, schedule):
        source_key = escaped_sources.get(row.source, row.source)
        slots[
            deadlines.Job(row.deadline, source_key, row.block, row.release, False)
        ] = row.slot
    assert slots == dict(
        deadlines.schedule_jobs(sorted(slots, key=lambda job: job.release))
    )
    assert sorted(slots.values()) == list(range(len(slots)))


def test_tiny_weight_is_not_rounded_to_zero(spark):
    docs_df = make_corpus(spark, common=200_000, rare=1)
    schedule_df = mixing.schedule_sources(
        docs_df, {"common": 199_999, "rare": 1}, block_documents=1
    )
    rare_df = schedule_df.filter("source = 'rare' AND selected")
    assert rows(rare_df, "weight", "deadline", "slot") == [
        (1 / 200_000, 200_000, 199_999)
    ]


def test_schedules_edge_case_rows(spark):
    records = [
        (1, "", None, "a"),
        (1, "", None, "a"),
        (None, generate_text(0, 100_000), None, "a"),
    ]
    docs_df = documents(spark, [*records, (2, None, None, None), (3, "x", None, "")])
    schedule_df = mixing.schedule_sources(
        docs_df, {"a": 1, "*": 1, "off": 0}, block_documents=1
    )
    assert rows(schedule_df, "position", "weight", "selected") == [
        (n, 0.5, True) for n in range(4)
    ]
    assert rows(
        mixing.select_scheduled_documents(docs_df, schedule_df), "doc_id"
    ) == list(zip([None, 1, 2, 3]))


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    empty_df = make_corpus(spark)
    assert mixing.schedule_sources(
        empty_df, mixing.compute_balanced_weights(empty_df)
    ).isEmpty()
    with pytest.raises(ValueError, match="no documents"):
        mixing.schedule_sources(make_corpus(spark, a=1), {"a": 1, "typo": 1})
    with pytest.raises(ValueError, match="not negative"):
        mixing.compute_period_quotas({"a": -1})
