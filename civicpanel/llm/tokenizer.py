"""Wrappers for public BPE tokenizers that cache by pre-token, so a repeated word is encoded only once.

Text is split into pre-tokens at each space that follows a non-whitespace character. The tokenizers never
merge across these boundaries, so a text's token ids are the concatenation of its pre-tokens' ids.
"""

from __future__ import annotations

import os
import string
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from civicpanel.llm.batches import WordBatch, bytes_to_texts, texts_to_bytes

CACHE_BYTES = 64 << 20
_IDS = pa.list_(pa.int32())
_WORDS_PER_CALL = 1024
# Unicode whitespace, plus the SentencePiece space marker.
_WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u2581"
]
_PROBE_TEXT = (
    "  It's 1984,  isn't it?\n\n\tÉté \u00a0 d'or \r\n a - b ; of the New York 東京 "
)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table marking the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for char_bytes in map(str.encode, _WHITESPACE_CHARS):
        table[
            char_bytes[-2] if len(char_bytes) > 1 else slice(None), char_bytes[-1]
        ] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class Encoder(ABC):
    """A serialised tokenizer with a cache of encoded pre-tokens.

    Broadcast the encoder so that each Python worker parses the file once and reuses its cache across tasks.
    The oldest entries are evicted when the cache exceeds ``cache_bytes``.
    """

    def __init__(self, content: bytes, cache_bytes: int = CACHE_BYTES):
        self._content = content
        self._cache_bytes = cache_bytes
        self._cache: list[pa.RecordBatch] = []

    def __reduce__(self):
        return type(self), (self._content, self._cache_bytes)

    def pre_tokens(self, texts: pa.Array) -> WordBatch:
        """Split the texts into pre-tokens."""
        data, offsets = texts_to_bytes(texts)
        boundaries = np.flatnonzero(self._starts(data, offsets))
        return WordBatch.of(
            bytes_to_texts(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token boundaries, with one element per byte plus one for the end."""
        spaces = np.flatnonzero(data == ord(" "))
        follows_whitespace = _WHITESPACE_SUFFIX_TABLE[
            data.take(spaces - 2, mode="clip"), data.take(spaces - 1, mode="clip")
        ]
        starts = np.zeros(len(data) + 1, bool)
        starts[offsets] = True
        starts[spaces[~follows_whitespace & ~starts[spaces + 1]]] = True
        return starts

    def suits_its_file(self) -> bool:
        """Return whether encoding a probe text by pre-token gives the same ids as the underlying library."""
        return self._agrees_on(_PROBE_TEXT)

    def _agrees_on(self, text: str) -> bool:
        return self.encode(pa.array([text]))[0].tolist() == self.encode_directly(text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, without added special tokens, and each text's offset into them."""
        words = self.pre_tokens(texts)
        ids = self.lookup(words.distinct).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def lookup(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids for each distinct pre-token, encoding only cache misses."""
        cached_ids, hit_indices = [], []
        is_miss = np.ones(len(distinct_words), bool)
        if self._cache:
            cache = pa.Table.from_batches(self._cache)
            input_indices = pc.index_in(cache["word"], value_set=distinct_words)
            cached_ids = cache["ids"].filter(input_indices.is_valid()).chunks
            hit_indices = [input_indices.drop_null().to_numpy()]
            is_miss[hit_indices[0]] = False
        uncached_words = distinct_words.filter(is_miss)
        chunks = (
            uncached_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([pa.array([], _IDS), *map(self._encode_array, chunks)])
        self._remember(uncached_words, ids)
        return pa.concat_arrays([*cached_ids, ids]).take(
            np.argsort(np.concatenate([*hit_indices, np.flatnonzero(is_miss)]))
        )

    def _encode_array(self, words: pa.Array) -> pa.Array:
        return self._encode_each(words.to_numpy(zero_copy_only=False).tolist())

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        if len(words):
            self._cache.append(pa.record_batch({"word": words, "ids": ids}))
        while sum(entry.nbytes for entry in self._cache) > self._cache_bytes:
            del self._cache[0]

    @abstractmethod
    def encode_directly(self, text: str) -> list[int]:
        """Encode a text directly with the underlying tokenizer library."""

    @abstractmethod
    def _encode_each(self, words: list[str]) -> pa.Array:
        """Return a list of token ids for each pre-token."""


class _SentencePieceEncoder(Encoder):
    """Encoder for SentencePiece models. SentencePiece prepends a space to its input, so every pre-token starts with one."""

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def pre_tokens(self, texts: pa.Array) -> WordBatch:
        return super().pre_tokens(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )

    def encode_directly(self, text: str) -> list[int]:
        return self._library.encode(text)

    def _encode_each(self, words: list[str]) -> pa.Array:
        return pa.array(
            self._library.encode([word[1:] for word in words], num_threads=1), _IDS
        )


class _JsonEncoder(Encoder):
    """Encoder for ``tokenizers`` JSON files. Per-call overhead dominates, so words are batched with a delimiter."""

    _DIVIDER = " ~"

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_directly(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_each(self, words: list[str]) -> pa.Array:
        unbatched_indices = [
            i
            for i, word in enumerate(words)
            if word[0] != " " or self._DIVIDER[1] in word
        ]
        batched_indices = sorted(set(range(len(words))).difference(unbatched_indices))
        encoded = [
            self._one_by_one([words[i] for i in unbatched_indices]),
            self._divided([words[i] for i in batched_indices]),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(unbatched_indices + batched_indices)
        )

    def _divided(self, words: list[str]) -> pa.Array:
        delimiter_ids = self.encode_directly(self._DIVIDER)
        ids = np.array(
            self.encode_directly(self._DIVIDER.join(["", *words, ""])), np.int32
        )
        delimiter_indices = (
            np.flatnonzero(ids == delimiter_ids[0]) if len(delimiter_ids) == 1 else []
        )
        if len(delimiter_indices) != len(words) + 1:
            return self._one_by_one(words)
        return pa.ListArray.from_arrays(
            (delimiter_indices - np.arange(len(delimiter_indices))).astype(np.int32),
            np.delete(ids, delimiter_indices),
        )

    def _one_by_one(self, words: list[str]) -> pa.Array:
        return pa.array([self.encode_directly(word) for word in words], _IDS)


class _WordEndEncoder(_JsonEncoder):
    """Encoder for tokenizers that lowercase, drop whitespace and use an end-of-word suffix.

    To reduce cache misses, pre-tokens are also split at newlines, and at full stops and commas after a letter.
    Words containing only ASCII letters need no normaliser, regex or delimiter and go directly to the BPE merges.
    """

    @cached_property
    def _merges_only(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer(self._library.model)
        tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = self._library.model.end_of_word_suffix
        vocabulary = self._library.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    def suits_its_file(self) -> bool:
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        has_word_end_suffix = bool(
            getattr(self._library.model, "end_of_word_suffix", None)
        )
        return has_word_end_suffix and self._agrees_on(
            " ".join([_PROBE_TEXT, *added_tokens])
        )

    def pre_tokens(self, texts: pa.Array) -> WordBatch:
        data, offsets = texts_to_bytes(texts)
        normalised = np.frombuffer(data.tobytes().replace(b"\n", b" "), np.uint8)
        return super().pre_tokens(bytes_to_texts(normalised, offsets))

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = super()._starts(data, offsets)
        punctuation_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        starts[
            punctuation_indices[
                _IS_LETTER[data.take(punctuation_indices - 1, mode="clip")]
            ]
        ] = True
        return starts

    def _encode_array(self, words: pa.Array) -> pa.Array:
        is_ascii_word = pc.match_substring_regex(words, r"\A [A-Za-z]+\z").to_numpy(
            zero_copy_only=False
        )
        ascii_text = (
            texts_to_bytes(words.filter(is_ascii_word))[0].tobytes().lower().decode()
        )
        ids = np.array(
            self._merges_only.encode_batch_fast([ascii_text], add_special_tokens=False)[
                0
            ].ids,
            np.int32,
        )
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != is_ascii_word.sum():
            return super()._encode_array(words)
        ascii_word_ids = pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), ids
        )
        input_indices = np.append(
            np.flatnonzero(is_ascii_word), np.flatnonzero(~is_ascii_word)
        )
        return pa.concat_arrays(
            [ascii_word_ids, super()._encode_array(words.filter(~is_ascii_word))]
        ).take(np.argsort(input_indices))


def load_encoder(path: str, cache_bytes: int = CACHE_BYTES) -> Encoder:
    """Load a ``tokenizers`` file (``.json``) or a SentencePiece model (``.model``).

    Relative paths are resolved against ``TOKENIZER_DIR`` if it is set. Only the calling process needs access
    to the file. Raises ``ValueError`` if encoding a probe text by pre-token differs from encoding it directly.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    encoder_classes = {
        ".json": [_WordEndEncoder, _JsonEncoder],
        ".model": [_SentencePieceEncoder],
    }
    if file.suffix not in encoder_classes:
        raise ValueError(f"{file} is neither a .json nor a .model tokenizer")
    for encoder_class in encoder_classes[file.suffix]:
        encoder = encoder_class(file.read_bytes(), cache_bytes)
        if encoder.suits_its_file():
            return encoder
    raise ValueError(f"{file} gives other ids for a text than for its words")
