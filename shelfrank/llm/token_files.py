"""Read and write token ids as compressed binary files with random access by document.

Each file stores a ``doc_id`` range in the seekable Zstandard format: one frame per document, with
its token ids as two-byte little-endian integers (four bytes for larger vocabularies), followed by
an index frame of document ids and lengths. A manifest records each file's range and token offset.
"""

from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from shelfrank.llm import files
from shelfrank.llm.arrays import offsets_of, slice_by_weight
from shelfrank.llm.corpus import doc_id, text_or_empty
from shelfrank.llm.seekable import FrameReader, FrameWriter
from shelfrank.llm.tasks import (
    SLICE_BYTES,
    Batches,
    broadcast_with_size_check,
    map_batches,
    slice_batches,
    tuples,
)
from shelfrank.llm.text_encoder import TextEncoder
from shelfrank.llm.words import TOKEN_ID_DTYPE
from shelfrank.sources import folders

_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, level: int = 1
) -> None:
    """Tokenize ``docs`` into a new ``folder``, sorted by ``doc_id``, appending ``end_id`` to each.

    Null or empty text is stored as just ``end_id``, and long text is not truncated. Rows that share
    a ``doc_id`` are all stored, ordered by text hash. Rows with a null ``doc_id`` are dropped
    because they cannot be looked up. Empty input produces a manifest with no files. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = folders.read_text(spark, tokenizer_file)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    write_partition = partial(
        _write_file,
        encoder=broadcast_with_size_check(spark, TextEncoder(tokenizer_json)),
        folder=folders.qualify_path(spark, folder),
        id_bytes=2 if max_token_id < 1 << 16 else 4,
        end_id=end_id,
        level=level,
    )
    # The last two keys let the rows of a skewed doc_id span several files.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    rows = (
        docs.select(doc_id(), text_or_empty())
        .dropna()
        .withColumn("origin", spark_partition_id())
    )
    file_stats = map_batches(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin"),
        write_partition,
        "part int, file string, file_bytes long, id_bytes int, "
        "first_doc_id long, last_doc_id long, n_docs long, n_tokens long",
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    files.commit(file_stats.withColumn("start", token_offset), folder)


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for the given ``doc_ids``, or for all documents.

    ``start`` is the document's global token offset, and ``ids`` are packed as little-endian
    unsigned 32-bit integers. Ids that are not stored are skipped. Only the frames of the requested
    documents are decompressed, and a checksum mismatch in any of them fails the job.
    """
    manifest = files.read_manifest(spark, folder)
    requested_ids = (
        None
        if doc_ids is None
        else broadcast_with_size_check(spark, np.unique(list(doc_ids)))
    )
    return map_batches(
        files.repartition_by_file_size(manifest),
        partial(_read_files, wanted=requested_ids),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_file(
    batches: Batches,
    encoder: Broadcast,
    folder: str,
    id_bytes: int,
    end_id: int,
    level: int,
) -> Iterator[Iterator]:
    if (first_batch := next(batches, None)) is None:
        return
    end_token = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    index_chunks = []
    file_name, stream = files.create(folder, ".tokens.zst")
    with stream:
        writer = FrameWriter(stream, level)
        for batch in slice_batches(
            chain([first_batch], batches), "text", 2 * SLICE_BYTES
        ):
            encoded = [
                np.frombuffer(ids + end_token, TOKEN_ID_DTYPE)
                for ids in encoder.value.encode(batch[1])
            ]
            for ids in encoded:
                writer.add(ids.astype(f"<u{id_bytes}").tobytes())
            index_chunks.append(
                np.fromiter(zip(batch[0].to_pylist(), map(len, encoded)), _INDEX_DTYPE)
            )
        index = np.concatenate(index_chunks)
        writer.add(index.tobytes())
        writer.finish()
        file_metadata = (
            TaskContext.get().partitionId(),
            file_name,
            stream.tell(),
            id_bytes,
        )
    yield zip(
        [*file_metadata, *index["doc_id"][[0, -1]], len(index), index["n_tokens"].sum()]
    )


def _read_files(batches: Batches, wanted: Broadcast | None) -> Iterator[tuple]:
    columns = ["location", "start", "id_bytes", "first_doc_id", "last_doc_id"]
    for batch in batches:
        for location, token_offset, id_bytes, first_doc_id, last_doc_id in tuples(
            batch.select(columns)
        ):
            if wanted is None:
                yield from _read_file(location, token_offset, id_bytes, None)
            elif len(
                ids_in_range := wanted.value[
                    (first_doc_id <= wanted.value) & (wanted.value <= last_doc_id)
                ]
            ):
                yield from _read_file(location, token_offset, id_bytes, ids_in_range)


def _read_file(
    location: str, token_offset: int, id_bytes: int, wanted: np.ndarray | None
) -> Iterator[tuple]:
    with files.open_file(location) as file:
        frames = FrameReader(file)
        index = np.frombuffer(frames[-1], _INDEX_DTYPE)
        doc_ids = index["doc_id"]
        lengths = index["n_tokens"]
        starts = token_offset + offsets_of(lengths)
        selected_rows = np.flatnonzero(
            np.isin(doc_ids, doc_ids if wanted is None else wanted)
        )
        for row_slice in slice_by_weight(
            lengths[selected_rows] * TOKEN_ID_DTYPE.itemsize, SLICE_BYTES
        ):
            rows = selected_rows[row_slice]
            stored_ids = (np.frombuffer(frames[row], f"<u{id_bytes}") for row in rows)
            packed_ids = [ids.astype(TOKEN_ID_DTYPE).tobytes() for ids in stored_ids]
            yield doc_ids[rows], starts[rows], lengths[rows], packed_ids
