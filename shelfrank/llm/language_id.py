"""Language identification with one character-level language model per language.

The models use interpolated Kneser-Ney smoothing (Chen and Goodman, 1998) and are stored as arrays
sorted by n-gram hash. Each text is assigned the language with the lowest per-character
cross-entropy, and is rejected if that value exceeds that of almost all calibration texts in the
language.
"""

import io
import json
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import batched, chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    isnotnull,
    length,
    lit,
    row_number,
)

from shelfrank.llm.arrays import hash_multipliers, offsets_of
from shelfrank.llm.corpus import doc_id, text_hash, text_or_empty
from shelfrank.llm.tasks import (
    Batches,
    broadcast_with_size_check,
    filter_batches,
    map_batches,
    slice_batches,
)
from shelfrank.operators.skew import union_all
from shelfrank.sources import folders
from shelfrank.sources.scratch import materialize, scratch_scope

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDER = 4
MAX_TRAINING_DOCUMENTS = 2000
FALSE_REJECTION_RATE = 0.005
MAX_LANGUAGES = 1000
MAX_NGRAMS = 10_000_000

# Each n-gram is packed into one integer, with its last symbol in the lowest bits.
_SYMBOL_BITS = 16
_SPACE_SYMBOL = ord(" ")
_HASH_MULTIPLIER = hash_multipliers(1, "character n-grams")
_SYMBOLS_PER_CHUNK = 1 << 21

_CALIBRATION_INTERVAL = 4
_MIN_CALIBRATION_DOCUMENTS = 20
# Above this text length, entropy varies more with topic than with sampling noise.
_DEVIATION_LENGTH_SCALE = 1000
# Minimum rejection threshold, in median absolute deviations above a language's median entropy.
_MIN_DEVIATIONS = 9


@dataclass(frozen=True)
class HashArray:
    """A read-only map from packed n-grams to floats, stored as two arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a map from distinct ``ngrams``. The hash is injective, so keys never collide."""
        order = np.argsort(hashes := ngrams * _HASH_MULTIPLIER)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Look up ``ngrams`` by binary search, returning ``default`` for missing keys."""
        indices = np.searchsorted(self.hashes[:-1], hashes := ngrams * _HASH_MULTIPLIER)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """One language's model: discounted n-gram probabilities and backoff weights for each order."""

    levels: tuple[tuple[HashArray, HashArray], ...]

    @classmethod
    def of(cls, counts_by_order: list[tuple[np.ndarray, np.ndarray]]) -> "KneserNey":
        """Build a model from each order's distinct n-grams and counts, starting with unigrams.

        The highest order uses raw counts. Lower orders use continuation counts, i.e. the number
        of distinct preceding symbols.
        """
        levels = []
        for ngrams, counts in counts_by_order:
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_ids = np.unique(
                ngrams >> _SYMBOL_BITS, return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted_probs = HashArray.of(
                ngrams, (counts - discount) / totals[context_ids]
            )
            backoff_weights = HashArray.of(
                contexts, discount * np.bincount(context_ids) / totals
            )
            levels.append((discounted_probs, backoff_weights))
        return cls(tuple(levels))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its preceding symbols."""
        probs = np.full(len(ngrams), 2.0**-_SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(self.levels, 1):
            suffix = ngrams & np.uint64(_suffix_mask(order))
            probs = (
                discounted_probs.get(suffix, 0)
                + backoff_weights.get(suffix >> _SYMBOL_BITS, 1) * probs
            )
        return probs


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and median entropies, with a shared rejection threshold."""

    models: dict[str, KneserNey]
    usual_entropy: dict[str, float]
    max_deviation: float

    def identify(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Return the language, score, cross-entropy in bits and rejection flag of each text."""
        if not self.models:
            return tuple(
                np.full(len(texts), value)
                for value in (UNDETERMINED_LANGUAGE, 0.0, None, True)
            )
        bits = np.zeros((len(self.models), len(texts)))
        lengths = np.zeros(len(texts))
        for ngrams, rows, offsets in iter_packed_ngrams(texts):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.intp)
            lengths[rows] += np.diff(offsets)
            for model_bits, model in zip(bits, self.models.values()):
                surprisal = -np.log2(model.probabilities(distinct))
                model_bits[rows] += np.add.reduceat(surprisal.take(codes), offsets[:-1])

        entropies = bits / lengths
        best = entropies.argmin(axis=0)
        entropy = entropies.min(axis=0)
        # Adjacent characters are strongly correlated, so scale by sqrt(length) instead of length.
        score = 1 / np.exp2((entropy - entropies) * np.sqrt(lengths)).sum(axis=0)
        median_entropy = np.array(
            [self.usual_entropy.get(lang, np.inf) for lang in self.models]
        )
        is_outlier = (
            _length_adjusted_deviation(entropy - median_entropy[best], lengths)
            > self.max_deviation
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        return (
            np.where(
                has_letter,
                np.array(list(self.models), object)[best],
                UNDETERMINED_LANGUAGE,
            ),
            np.where(has_letter, score, 0.0),
            np.where(has_letter, entropy, None),
            is_outlier | ~has_letter,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model arrays and calibration parameters to a new NumPy archive."""
        tables = chain.from_iterable(
            chain(*model.levels) for model in self.models.values()
        )
        arrays = chain.from_iterable((table.hashes, table.values) for table in tables)
        metadata = json.dumps(
            [list(self.models), self.usual_entropy, self.max_deviation]
        )
        np.savez(archive := io.BytesIO(), *arrays, description=metadata)
        folders.write_bytes(spark, path, archive.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load an identifier written by :meth:`save`."""
        archive = np.load(io.BytesIO(folders.read_bytes(spark, path)))
        languages, median_entropy, max_deviation = json.loads(
            archive["description"].item()
        )
        arrays = (archive[f"arr_{index}"] for index in range(len(archive) - 1))
        levels = batched(starmap(HashArray, batched(arrays, 2)), 2)
        models = dict(
            zip(languages, map(KneserNey, batched(levels, NGRAM_ORDER)), strict=True)
        )
        return cls(models, median_entropy, max_deviation)


def train_identifier(
    labelled_docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` of at most ``max_documents`` texts per language.

    Whole texts are sampled by hash, so duplicates count once. Rows with a null ``lang`` or a null
    or empty text are ignored. Every fourth text is held out to calibrate the rejection threshold,
    so that the fraction of them rejected is at most ``false_rejection_rate``. With fewer than 20
    calibration texts, only texts without letters are rejected.
    """
    with scratch_scope():
        sample = materialize(_sample_per_language(labelled_docs, max_documents))
        is_calibration = col("draw") % _CALIBRATION_INTERVAL == 0
        identifier = LanguageIdentifier(
            _fit_language_models(sample.where(~is_calibration)), {}, np.inf
        )
        return _calibrate(
            identifier, sample.where(is_calibration), false_rejection_rate
        )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``(doc_id, text_hash, lang_pred, score, cross_entropy, rejected)`` for every row.

    Predictions use the full text and nothing else. ``score`` is the confidence in the predicted
    language, normalised over all languages to the range 0 to 1; ties are broken alphabetically.
    A rejected text still gets its most likely language. Null texts and texts without letters are
    labelled ``und``, scored 0 and rejected, as is every text if the identifier has no models. Rows
    are scored independently, so null and duplicate ids pass through and empty input returns an
    empty result. Other columns are ignored.
    """
    rows = docs.select(doc_id(), text_hash(), text_or_empty())
    return _with_predictions(rows, "doc_id long, text_hash long", identifier)


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return the rows of ``docs`` that :func:`identify_languages` accepts, with all their columns.

    The filter is map-side, so there is no shuffle and duplicate rows are kept or dropped together.
    """
    predicate = partial(
        _iter_accepted_flags,
        identifier=broadcast_with_size_check(docs.sparkSession, identifier),
    )
    return filter_batches(docs, text_or_empty(), predicate)


def iter_packed_ngrams(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-grams ending at each character and at one trailing space, in bounded chunks.

    Each chunk is a tuple of its n-grams, the indices of their source texts and those texts'
    offsets within the chunk.
    """
    text_offsets = offsets_of([len(text) + 1 for text in texts])
    joined = " " * (NGRAM_ORDER - 1) + " ".join(texts) + " "
    for start in range(0, text_offsets[-1], _SYMBOLS_PER_CHUNK):
        chunk = joined[start : start + _SYMBOLS_PER_CHUNK + NGRAM_ORDER - 1]
        symbols = _build_symbol_table().take(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        )
        count = len(symbols) - NGRAM_ORDER + 1
        # Use a strided view to read four big-endian symbols as one integer at every position.
        ngrams = np.ndarray(count, ">u8", symbols, strides=symbols.itemsize).astype(
            np.uint64
        )
        offsets = text_offsets - start
        for prefix_len in range(1, NGRAM_ORDER):
            # Left-pad with spaces the n-grams that extend before the start of their text.
            positions = (offsets[:-1] + prefix_len - 1)[np.diff(offsets) >= prefix_len]
            positions = positions[(positions >= 0) & (positions < count)]
            padding = sum(
                _SPACE_SYMBOL << _SYMBOL_BITS * slot
                for slot in range(prefix_len, NGRAM_ORDER)
            )
            ngrams[positions] = ngrams[positions] & np.uint64(
                _suffix_mask(prefix_len)
            ) | np.uint64(padding)
        offsets = offsets.clip(0, count)
        rows = np.flatnonzero(np.diff(offsets))
        yield ngrams, rows, np.append(offsets[rows], count)


@cache
def _build_symbol_table() -> np.ndarray:
    """Build the lookup table from code points to normalised 16-bit symbols.

    Letters are lowercased, digits map to ``0``, and whitespace and control characters map to a
    space. Code points in the supplementary planes are folded into the surrogate range.
    """
    table = 0xD800 + np.arange(sys.maxunicode + 1) % 0x800
    for code_point in range(1 << _SYMBOL_BITS):
        character = chr(code_point)
        is_blank = character.isspace() or unicodedata.category(character) == "Cc"
        symbol = (
            " " if is_blank else "0" if character.isdigit() else character.lower()[0]
        )
        table[code_point] = ord(symbol)
    return table.astype(">u2")


def _suffix_mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * order) - 1


def _length_adjusted_deviation(
    excess_entropy: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Scale the excess entropy by text length, so that short texts get more tolerance."""
    return excess_entropy / np.sqrt(1 + _DEVIATION_LENGTH_SCALE / lengths)


def _sample_per_language(labelled_docs: DataFrame, max_documents: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes in each language.

    Returns ``(lang, text, draw)``, where ``draw`` is the 1-based rank within the language.
    """
    rows = labelled_docs.select(
        col("lang").cast("string"), text_or_empty(), text_hash()
    )
    rows = rows.where(isnotnull("lang") & (col("text") != ""))
    lang_counts = (
        rows.groupBy("lang")
        .agg(approx_count_distinct("text_hash"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # Downsample to about twice the limit so the window never pulls a large language into one task.
    rates = [
        lit(entry)
        for lang, count in lang_counts
        for entry in (lang, 2 * max_documents / count)
    ]
    rate = create_map(*rates).cast("map<string, double>")[col("lang")]
    downsampled = rows.where(col("text_hash") / 2.0**64 + 0.5 <= rate).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("text_hash"))
    return downsampled.select("lang", "text", rank.alias("draw")).where(
        col("draw") <= max_documents
    )


def _fit_language_models(texts: DataFrame) -> dict[str, KneserNey]:
    partial_counts = map_batches(
        texts, _count_ngrams, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    levels = {NGRAM_ORDER: materialize(totals)}
    for order in range(NGRAM_ORDER - 1, 0, -1):
        suffix = col("gram").bitwiseAND(_suffix_mask(order)).alias("gram")
        levels[order] = levels[order + 1].groupBy("lang", suffix).count()
    level_dfs = (
        level.withColumn("order", lit(order)) for order, level in levels.items()
    )
    ngram_counts = union_all(level_dfs).limit(MAX_NGRAMS + 1).toArrow().to_pandas()
    if len(ngram_counts) > MAX_NGRAMS:
        raise ValueError(
            f"the models have over {MAX_NGRAMS} n-grams; lower max_documents"
        )
    return {
        lang: KneserNey.of(
            [
                (level["gram"].to_numpy().view(np.uint64), level["count"].to_numpy())
                for _, level in lang_ngrams.groupby("order")
            ]
        )
        for lang, lang_ngrams in ngram_counts.groupby("lang")
    }


def _count_ngrams(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for ngrams, _, _ in iter_packed_ngrams(_decode_texts(texts)):
                distinct, counts = np.unique(ngrams, return_counts=True)
                yield pa.repeat(lang, len(distinct)), distinct.view(np.int64), counts


def _calibrate(
    identifier: LanguageIdentifier,
    calibration_docs: DataFrame,
    false_rejection_rate: float,
) -> LanguageIdentifier:
    rows = calibration_docs.select("lang", (length("text") + 1).alias("length"), "text")
    scored = _with_predictions(rows, "lang string, length int", identifier)
    correct = (
        scored.where(col("lang") == col("lang_pred")).dropna().toArrow().to_pandas()
    )
    if len(correct) < _MIN_CALIBRATION_DOCUMENTS:
        return identifier
    medians = correct.groupby("lang")["cross_entropy"].median()
    deviations = _length_adjusted_deviation(
        correct["cross_entropy"] - correct["lang"].map(medians), correct["length"]
    )
    threshold = max(
        deviations.quantile(1 - false_rejection_rate, interpolation="higher"),
        _MIN_DEVIATIONS * deviations.abs().median(),
    )
    return replace(identifier, usual_entropy=medians.to_dict(), max_deviation=threshold)


def _with_predictions(
    rows: DataFrame, passthrough_schema: str, identifier: LanguageIdentifier
) -> DataFrame:
    """Replace the last column of ``rows``, which must be the text, with the prediction columns."""
    predict = partial(
        _predict_batches,
        identifier=broadcast_with_size_check(rows.sparkSession, identifier),
    )
    prediction_schema = (
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    return map_batches(rows, predict, f"{passthrough_schema}, {prediction_schema}")


def _predict_batches(batches: Batches, identifier: Broadcast) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        yield *batch.columns[:-1], *identifier.value.identify(
            _decode_texts(batch["text"])
        )


def _iter_accepted_flags(texts: pa.Array, identifier: Broadcast) -> Iterator[bool]:
    for *_, rejected in _predict_batches(
        iter(pa.table({"text": texts}).to_batches()), identifier
    ):
        yield from (~rejected).tolist()


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]
