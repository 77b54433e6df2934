"""Batch tokenization of texts using a ``tokenizers`` vocabulary file."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tillsight.llm.tasks import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    broadcast_worker_singleton,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SLICE_BYTES = 4 * 2**20

_MAX_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 500
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,!?:;#$%&*"))
# ASCII letters and the UTF-8 lead bytes of two-byte characters from U+00C0 up, none of which are whitespace.
_IS_WORD_START = _IS_LETTER | np.isin(np.arange(256), range(0xC3, 0xE0))


def get_vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    """Return the path of a vocabulary file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_encoder(
    spark: SparkSession, vocabulary_path: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Return a getter for the per-worker encoder. The vocabulary is broadcast, so only the driver needs the file."""
    return broadcast_worker_singleton(
        spark, Encoder, Path(vocabulary_path).read_text(encoding="utf-8"), end_id
    )


class Encoder:
    """Encodes each text as token ids without special tokens, followed by ``end_id``.

    A plain byte-level tokenizer never merges across words, so each distinct word is encoded once
    and cached, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        vocab = self._tokenizer.get_vocab()
        self.id_count = max(end_id, *vocab.values()) + 1
        self._by_words = _supports_word_splitting(self._tokenizer)
        self._token_bytes = np.zeros(self.id_count, np.int32)
        self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        token_ids, offsets = (
            self._encode_words(texts) if self._by_words else self._encode_whole(texts)
        )
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        token_ids = pa.array(
            [encoding.ids for encoding in encodings], self._known_ids.type
        )
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        token_ids = pa.concat_arrays([self._known_ids, self._tokenized(new_words)])
        if self._known_words.nbytes + token_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)

    def _tokenized(self, words: pa.Array) -> pa.ListArray:
        id_chunks = [np.empty(0, np.uint32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words.slice(start, _WORDS_PER_CALL).cast(pa.string()).to_pylist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [word_batch], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
        token_ids = np.concatenate(id_chunks)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]),
            lengths_to_offsets(pc.binary_length(words).to_numpy()),
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never cross a ``_find_word_offsets`` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    safe_chars = set(string.ascii_letters + string.digits + "<|>[]/_")
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            step is None
            for step in (tokenizer.normalizer, tokenizer.truncation, tokenizer.padding)
        )
        and all(set(token.content) <= safe_chars for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These boundaries fall before a space followed by a word, between a letter and punctuation, and
    before a word that starts a line after punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[: len(prev_bytes)] = (prev_bytes == ord(" ")) & _IS_WORD_START[
        next_bytes
    ]
    is_boundary[1 : len(data)] |= _IS_LETTER[prev_bytes] & _IS_PUNCTUATION[next_bytes]
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    is_boundary[
        newlines[
            _IS_PUNCTUATION[data[newlines - 1]] & _IS_WORD_START[data[newlines + 1]]
        ]
        + 1
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
