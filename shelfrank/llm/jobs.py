"""Jobs that run the corpus operators with production settings on the tables in a data folder.

The folder contains ``documents.parquet`` (``doc_id, text, lang, source``), ``pages.parquet``
(``page_id, url, html``) and ``embeddings.parquet`` (``vec_id, embedding``). Jobs write output
files to ``output_dir``, or by default to a scratch directory that is deleted when Spark exits.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from shelfrank.llm import (
    byte_bpe,
    exact_dedup,
    files,
    language_id,
    mixing,
    nearest,
    sharding,
    simhash,
    substring_dedup,
    token_files,
    warc,
)
from shelfrank.llm.corpus import read_table
from shelfrank.llm.words import TOKEN_ID_DTYPE
from shelfrank.operators.skew import lookup_join
from shelfrank.sources import folders
from shelfrank.sources.scratch import create_scratch_dir

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_BPE_RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 2
QUERY_ID_MODULUS = 100


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return f"{folder}/{name}"


def pack_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as seekable Zstandard files and read them back to verify.

    Returns each document's offset in the token stream, its token count and the CRC-32 of its ids.
    """
    folder = output_dir or create_scratch_dir(spark)
    tokenizer_path = resolve_tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(docs, folder, tokenizer_path, END_OF_DOCUMENT_ID)
    stored_tokens = token_files.read_tokens(spark, folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that are exact or near duplicates of earlier ones."""
    return substring_dedup.remove_duplicate_passages(
        read_table(spark, data_dir, "documents")
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shard_bytes: int = sharding.SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    folder = output_dir or create_scratch_dir(spark)
    sharding.write_shards(read_table(spark, data_dir, "documents"), folder, shard_bytes)
    n_bytes = (
        coalesce(octet_length("document.text"), lit(0)).cast("long").alias("n_bytes")
    )
    stored_docs = sharding.read_shards(spark, folder).select(
        "document.doc_id", "shard_id", n_bytes
    )
    return lookup_join(stored_docs, sharding.read_buckets(spark, folder), "shard_id")


def find_exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find exact duplicates after whitespace normalisation and identify the document to keep.

    Pass the ``index_dir`` of earlier runs to also deduplicate against the texts they indexed.
    """
    index = exact_dedup.DigestIndex(spark, index_dir or create_scratch_dir(spark))
    dedup_results = index.add(read_table(spark, data_dir, "documents"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def predict_languages(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of all of them.

    The first run with a ``model_file`` saves the trained model there. Later runs load it, so their
    documents need no labels.
    """
    docs = read_table(spark, data_dir, "documents")
    if model_file and folders.exists(spark, model_file):
        identifier = language_id.LanguageIdentifier.load(spark, model_file)
    else:
        identifier = language_id.train_identifier(docs.filter(~is_held_out()))
        if model_file and identifier.models:
            identifier.save(spark, model_file)
    return language_id.identify_languages(docs, identifier).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def compute_token_digests(tokenized: DataFrame) -> DataFrame:
    """Return each document's token ids, token count, and SHA-256 of the ids and decoded text."""
    return tokenized.select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def round_trip_byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode the documents with byte-level BPE and return digests of both outputs."""
    docs = read_table(spark, data_dir, "documents")
    tokenized = byte_bpe.encode_and_decode(
        docs, resolve_tokenizer_file(BYTE_BPE_RANK_FILE, tokenizer_dir)
    )
    return compute_token_digests(tokenized).drop("ids")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back and return each payload's metadata."""
    folder = output_dir or create_scratch_dir(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.resolve_revisits(warc.read_captures(files.read_manifest(spark, folder)))


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates, linking SimHash fingerprints within a Hamming distance of 2."""
    groups = simhash.near_copy_groups(read_table(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select(
        "doc_id", fingerprint, "component_id", "component_size", "kept"
    )


def mix_sources(
    spark: SparkSession, data_dir: str, budget_share: float = mixing.BUDGET_SHARE
) -> DataFrame:
    """Interleave the sources as evenly as possible and assign each document a position."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.schedule_sources(
        docs, mixing.compute_balanced_weights(docs, budget_share)
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest.ProjectedIndex(embeddings).search(queries)
