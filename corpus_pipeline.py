"""Turn raw documents into token ids: filter by language, deduplicate, mix sources and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return rows of ``docs`` with every input column preserved, regardless of its name.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import byte_bpe, exact_dedup, jobs, language_id, mixing, simhash
from shelfrank.llm.corpus import read_table
from shelfrank.sources.scratch import materialize, create_scratch_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the labelled documents.

    Texts that are null, empty or contain no letters are also dropped. A null ``lang`` alone does
    not drop a row, but the result is empty if no row is labelled. Duplicate rows are either all
    kept or all dropped.
    """
    return language_id.drop_rejected(docs, language_id.train_identifier(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are equal up to whitespace, keeping the smallest ``doc_id``.

    Null text is treated as empty.
    """
    index = exact_dedup.DigestIndex(spark, create_scratch_dir(spark))
    return exact_dedup.drop_exact_duplicates(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per SimHash cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance the sources by downsampling the largest, and return the rows in schedule order.

    Null sources count as one source. Rows with the same id and source count as one document.
    """
    return mixing.select_scheduled_documents(
        docs, mixing.schedule_sources(docs, mixing.compute_balanced_weights(docs))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ``ids``, with digests of the ids and of the decoded bytes.

    Null or empty text produces no ids.
    """
    rank_file = jobs.resolve_tokenizer_file(jobs.BYTE_BPE_RANK_FILE)
    return jobs.compute_token_digests(byte_bpe.encode_and_decode(docs, rank_file))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as shared Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
