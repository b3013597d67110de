"""Test the digest index across incremental batches, and the query plan of its anti-join."""

import hashlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import unhex

from shelfrank.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.samples import documents, generate_text
from tests.support import rows

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_deduplicates_edge_case_rows(spark, tmp_path):
    long_text = generate_text(0, 200_000)
    records = [
        (5, "a b"),
        (3, "a \t\r\n b"),
        (4, "a\x0bb"),
        (6, "a b "),
        (7, "a\u00a0b"),
    ]
    records += [
        (1, None),
        (2, ""),
        (9, long_text),
        (10, long_text),
        (11, long_text + "."),
        (12, "z"),
        (12, "z"),
    ]
    records += [(8, "A b"), (None, "z"), (None, "only without an id")]
    docs_df = documents(spark, records)
    index = DigestIndex(spark, str(tmp_path / "it's here"))
    result_df = index.add(docs_df)
    assert rows(result_df, *DEDUP_RESULT_COLUMNS) == [
        (None, None, 1, True),
        (None, 12, 3, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 3, True),
        (4, 3, 3, False),
        (5, 3, 3, False),
        *((doc_id, doc_id, 1, True) for doc_id in (6, 7, 8)),
        (9, 9, 2, True),
        (10, 9, 2, False),
        (11, 11, 1, True),
        (12, 12, 3, False),
        (12, 12, 3, True),
    ]
    assert (
        result_df.filter("doc_id = 3").first().digest == hashlib.sha256(b"a b").digest()
    )
    deduplicated_df = drop_exact_duplicates(docs_df, index)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == list(
        zip([None, 1, 3, 6, 7, 8, 9, 11, 12])
    )


def test_incremental_batches_append_only_new_digests(spark, tmp_path):
    first_batch_df = documents(spark, [(n, f"t{n}") for n in range(10, 40)])
    DigestIndex(spark, str(tmp_path), buckets=3).add(first_batch_df)
    initial_files = set(tmp_path.glob("part-*"))
    for _ in range(2):
        reopened_index = DigestIndex(spark, str(tmp_path))
        result_df = reopened_index.add(
            documents(spark, [(1, "t20"), (2, "new"), (3, "new")])
        )
        assert rows(result_df, *DEDUP_RESULT_COLUMNS) == [
            (1, 20, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist() for path in tmp_path.glob("part-*")
    ]
    assert len(initial_files) == reopened_index.buckets == 3 and initial_files < set(
        tmp_path.glob("part-*")
    )
    assert sum(map(len, digests_per_file)) == 31 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert not spark.catalog.listTables()


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    digests_df = spark.range(5).select(unhex(F.hex("id")).alias("digest"))
    with index.registered() as table:
        index.merged_with(table, digests_df, "left_anti").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_empty_input(spark, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).add(documents(spark, [])).isEmpty()
