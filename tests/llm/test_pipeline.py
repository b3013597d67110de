"""Test each pipeline stage on a corpus with injected invalid and duplicate documents."""

import hashlib
from collections import Counter

import corpus_pipeline
from shelfrank.llm import language_id
from shelfrank.llm.corpus import select_documents
from shelfrank.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.support import rows


def test_each_stage_removes_its_injected_records(spark):
    langs = ("aa", "bb")
    sources = ("web", "web", "web", "books", None)
    clean_records = [
        (n, generate_text(n, 80, langs[n % 2]), langs[n % 2], sources[n % 5])
        for n in range(200)
    ]
    long_text = generate_text("long", 50_000)
    clean_records += [
        (200, long_text, None, "books"),
        (None, generate_text("no id", 80), None, "books"),
    ]
    injected_by_stage = {
        "language_id": [
            (300, None),
            (301, ""),
            (302, "1 2 3"),
            (303, generate_text(0, 80, "unknown")),
        ],
        "exact_dedup": [
            (400, clean_records[0][1]),
            (401, clean_records[1][1].replace(" ", "\n")),
            clean_records[0],
        ],
        "simhash_near_dedup": [
            (500, replace_words(long_text, 7)),
            (501, clean_records[2][1].upper()),
        ],
    }
    records = clean_records + [
        record for injected in injected_by_stage.values() for record in injected
    ]
    docs_df = original_df = documents(spark, records)
    expected_counts = Counter(record[0] for record in records)
    stages = dict(corpus_pipeline.STAGES)
    for stage_name, injected in injected_by_stage.items():
        docs_df = materialize(stages[stage_name](spark, docs_df, ""))
        expected_counts -= Counter(record[0] for record in injected)
        assert Counter(row.doc_id for row in docs_df.collect()) == expected_counts

    mixed_df = materialize(stages["source_mixing"](spark, docs_df, ""))
    assert mixed_df.columns == original_df.columns and set(rows(mixed_df)) <= set(
        rows(original_df)
    )
    source_counts = dict(rows(mixed_df.groupBy("source").count()))
    assert (
        source_counts["books"] >= 40
        and source_counts[None] == 40
        and 76 <= source_counts["web"] <= 88
    )

    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, *_ in rows(mixed_df)
    ]
    assert (
        rows(stages["byte_bpe"](spark, mixed_df, ""), "doc_id", "decoded_sha256")
        == digests
    )


def test_language_filter_matches_predictions_without_shuffle(spark, capsys):
    labelled = [(n, generate_text(n, 80), "aa") for n in range(100, 220)]
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *labelled,
            labelled[0],
            (None, generate_text("no id", 80)),
        ],
    )
    predictions_df = language_id.identify_languages(
        docs_df, language_id.train_identifier(docs_df)
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id") == rows(
        predictions_df.filter("NOT rejected"), "doc_id"
    )
    assert len(labelled) <= filtered_df.count() < docs_df.count()


def test_select_documents_shuffles_each_side_once(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    selected_keys_df = spark.createDataFrame([(1, 2)], "doc_id long, text_hash long")
    select_documents(documents(spark, [(1, "text")]), selected_keys_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
