"""Fast text-to-token-id encoding on top of a ``tokenizers`` tokenizer.

The library spends most of its time tracking offsets during normalisation and pre-tokenization. To
avoid that, each distinct word is encoded once and cached, and words made of ordinary letters go
directly to the tokenizer's model, using character mappings derived by probing the tokenizer.
"""

import os
import struct
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from tokenizers import Tokenizer

from shelfrank.llm.arrays import to_bytes_list
from shelfrank.llm.words import WordCache

# Latin, Greek and Cyrillic letters. Unicode normalisation handles each one independently.
_ORDINARY_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_TEXT = (
    "It's 9.5, isn't it?! Yes:\nNo\n\n  two  ΣΑΣ Émile's camelCase Straße İz "
    "e\u0301 \u0301x;\t'll \u00a0end.\n1,000 a.b.c  \n"
)


class TextEncoder:
    """Encodes Arrow text arrays as packed token ids, without adding special tokens.

    The fast path is used only if it matches the tokenizer's output on a probe text. Otherwise the
    encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def word_cache(self) -> WordCache | None:
        """The cache of encoded words, or None if this tokenizer requires whole texts."""
        cache = WordCache(self._encode_words)
        probe = " ".join([_PROBE_TEXT, *self._added_tokens])
        fast_path_ids = to_bytes_list(cache.encode(pa.array([probe])))
        return cache if fast_path_ids == [self._encode_whole(probe)] else None

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""
        if self.word_cache:
            return to_bytes_list(self.word_cache.encode(texts))
        raw_texts = to_bytes_list(texts.cast(pa.binary()))
        return [self._encode_whole(text.decode(errors="replace")) for text in raw_texts]

    @property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    def _encode_whole(self, text: str) -> bytes:
        return _pack_ids(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        initial_char_map, inner_char_map = self._spellings
        is_ordinary = frozenset(inner_char_map).issuperset
        tokenize = self.tokenizer.model.tokenize
        translation_table = str.maketrans(inner_char_map)
        encoded = []
        for word in words:
            text = word.decode(errors="replace")
            prefix = initial_char_map.get(text[0])
            rest = text[1:]
            if prefix is not None and rest and is_ordinary(rest):
                tokens = tokenize(prefix + rest.translate(translation_table))
                encoded.append(_pack_ids([token.id for token in tokens]))
            else:
                encoded.append(self._encode_whole(text))
        return encoded

    @cached_property
    def _spellings(self) -> tuple[dict[str, str], dict[str, str]]:
        """Mappings from word-initial and word-internal characters to their model input form."""
        tokenizer = self.tokenizer
        added_tokens = map(str.strip, self._added_tokens)
        if not tokenizer.pre_tokenizer or any(
            not token or token.isalpha() for token in added_tokens
        ):
            return {}, {}

        def build_char_map(prefix: str, characters: list[str]) -> dict[str, str]:
            char_map = {}
            for character in characters:
                word = f"{prefix}{character}a"
                word = (
                    tokenizer.normalizer.normalize_str(word)
                    if tokenizer.normalizer
                    else word
                )
                pieces = [
                    piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)
                ]
                if (
                    len(pieces) == 1
                    and pieces[0].startswith(prefix)
                    and pieces[0].endswith("a")
                ):
                    char_map[character] = pieces[0][len(prefix) : -1]
            return char_map

        return build_char_map("", [" ", "\n", *_ORDINARY_LETTERS]), build_char_map(
            "a", _ORDINARY_LETTERS
        )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
